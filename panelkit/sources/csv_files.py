"""Reader for headed CSV files (unzipped bulk downloads).

Columns are found by name in each file's own header, so deliveries may order
them as they like. One pass over the files' lines finds the headers; files
with equal headers are then read together, each column at its place. Cells
may hold line breaks, so a file is read by one task, in order.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.config import FOOD_MISSING_TOKENS


def files_by_header(spark: SparkSession, path: str, encoding: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header lines."""
    lines = spark.read.option("encoding", encoding).text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r["header"]: sorted(r["files"]) for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str],
    encoding: str = "ISO-8859-1",
    missing_tokens=FOOD_MISSING_TOKENS,
) -> DataFrame:
    """Rows of the headed CSV files under ``path`` as text columns
    ``columns``, plus ``file_path`` and ``file_order`` (sorts in file order).

    Header names may differ in case; other columns are ignored, and missing
    tokens become NULL. A file without one of the columns, or a row with more
    or fewer cells than its header, fails the job. No files give an error,
    as with every path that doesn't exist.
    """
    parts = []
    for header, files in files_by_header(spark, path, encoding).items():
        names = [name.lower() for name in next(csv.reader([header]), [])]
        if lacking := [c for c in columns if c.lower() not in names]:
            raise ValueError(f"{files[0]} lacks columns {lacking}")
        raw = (
            spark.read.option("header", True)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .schema(", ".join(f"_{i} string" for i in range(len(names))))
            .csv(files)
        )
        cells = [F.when(~F.col(f"_{names.index(c.lower())}").isin(list(missing_tokens)), F.col(f"_{names.index(c.lower())}")).alias(c) for c in columns]
        order = F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id())
        parts.append(raw.select(*cells, F.col("_metadata.file_path").alias("file_path"), order.alias("file_order")))
    return reduce(DataFrame.unionByName, parts)
