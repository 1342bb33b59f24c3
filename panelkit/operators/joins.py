"""The panel's three left outer equi-joins.

Only sides with a proven size bound are broadcast: the per-year benchmark
table has at most one row per year of the configured range by construction,
and code lists are broadcast only after :func:`broadcast_if_small` has
counted them under a row bound. Everything else is left to Spark's
size-checked join selection (broadcast below
``spark.sql.autoBroadcastJoinThreshold``, sort-merge join above it, with
AQE re-planning and skew splitting at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import year_text_key


LOOKUP_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check is a bounded probe (``limit(max_rows + 1).count()``), cheap on
    a code list. A larger side is returned unmarked, so Spark plans a
    sort-merge join (or broadcasts it anyway if its statistics are small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_benchmarks(panel: DataFrame, bench: DataFrame, time: str = "year") -> DataFrame:
    """Many-to-one join of the per-year benchmark row onto each panel row.

    ``bench`` has one row per year of a bounded range, so it is broadcast.
    """
    return panel.join(F.broadcast(bench), time, "left")


def join_on_panel_key(spine: DataFrame, other: DataFrame, keys=("country_code", "year")) -> DataFrame:
    return spine.join(other, list(keys), "left")


def join_on_period_year(
    spine: DataFrame, other: DataFrame, entity: str = "country_code", time: str = "year", period: str = "report_year"
) -> DataFrame:
    """Join rows whose period text starts with the spine year's text.

    Equivalent to ``CAST(year AS STRING) = LEFT(period, 4)``, written as an
    equi-join on a derived BIGINT key so Spark can hash or sort on it.
    """
    o = other.withColumn("__period_year", year_text_key(F.col(period))).withColumnRenamed(entity, "__entity")
    cond = [spine[entity] == o["__entity"], spine[time] == o["__period_year"]]
    return spine.join(o, cond, "left").drop("__period_year", "__entity")
