"""Landed HTTP responses of the poverty-survey API.

A response row is (request_key, status, fetched_at, body). A response is
accepted when its status is 200 and its body is a JSON object; everything
else is rejected and kept aside for retries. Accepted bodies are envelopes
``{"data": [record, ...], "meta": {...}}`` whose records become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Every field of a survey record, with its type.
RECORD_SCHEMA = StructType(
    [
        StructField("location_code", StringType()),
        StructField("location_name", StringType()),
        StructField("admin_level", LongType()),
        StructField("admin1_code", StringType()),
        StructField("admin1_name", StringType()),
        StructField("mpi", DoubleType()),
        StructField("headcount_ratio", DoubleType()),
        StructField("intensity_of_deprivation", DoubleType()),
        StructField("vulnerable_to_poverty", DoubleType()),
        StructField("in_severe_poverty", DoubleType()),
        StructField("reference_period_start", StringType()),
        StructField("reference_period_end", StringType()),
    ]
)

# Envelope with each record kept as raw JSON text, so a record can be typed
# field by field and its actual keys checked.
_RAW_ENVELOPE = StructType([StructField("data", ArrayType(StringType()))])


def is_json_object(body) -> Column:
    """True when the text is one JSON object ('{}' included) and nothing else.

    The parser stops after the first whole value, so the text is read as the
    first item of an array, once alone and once before another item. Both
    counts are right only if the text doesn't close the array itself."""
    body = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return body.rlike(r"^[ \t\r\n]*\{") & F.coalesce(alone & followed, F.lit(False))


def is_accepted(status="status", body="body") -> Column:
    """Null-safe acceptance test: status 200 and a JSON-object body."""
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce((status == 200) & is_json_object(body), F.lit(False))


def rejection_reason(status="status") -> Column:
    """'status' for a NULL or non-200 status, otherwise 'body'."""
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status.isNull() | (status != 200), F.lit("status")).otherwise(F.lit("body"))


def split_failed_batches(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) responses; the two filters are complementary."""
    ok = is_accepted()
    return responses.filter(ok), responses.filter(~ok).withColumn("reason", rejection_reason())


def explode_records(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each accepted body's ``data`` array.

    Adds ``record`` (typed struct of :data:`RECORD_SCHEMA`) and
    ``record_keys`` (the keys the record actually carries), keeping the
    columns in ``keep``. Missing or empty arrays give no rows; a field of
    the wrong JSON type is NULL.
    """
    keep = keep if keep is not None else ["request_key", "fetched_at"]
    envelope = F.from_json(F.col("body"), _RAW_ENVELOPE)
    parsed = typed = F.col("_parsed")
    for field in RECORD_SCHEMA.fields:
        if isinstance(field.dataType, StringType):  # other JSON values would be given as their text
            value = F.try_variant_get("_variant", f"$.{field.name}", "variant")
            is_text = F.schema_of_variant(value) == "STRING"
            typed = typed.withField(field.name, F.when(is_text, parsed[field.name]))
    # Columns of their own, so that a record is parsed once for all its fields.
    return (
        accepted.select(*keep, F.explode(envelope.getField("data")).alias("_raw"))
        .select(*keep, "_raw", F.from_json("_raw", RECORD_SCHEMA).alias("_parsed"), F.try_parse_json("_raw").alias("_variant"))
        .select(
            *keep,
            typed.alias("record"),
            F.json_object_keys(F.col("_raw")).alias("record_keys"),
        )
    )


def scan_json_envelopes(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of accepted responses flattened to columns (all record fields)."""
    keep = keep if keep is not None else ["request_key", "fetched_at"]
    recs = explode_records(accepted, keep)
    return recs.select(*keep, *[F.col("record").getField(f.name).alias(f.name) for f in RECORD_SCHEMA.fields])
