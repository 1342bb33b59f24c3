"""Gap filling over years and the provenance of filled values.

All fills use a running frame (partition start to current row), so several
filled columns in one ``select`` share a single Window operator, and the
backward fill is a running frame over the reversed order rather than a
quadratic unbounded-following frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(by: list[str], order: Column | str, descending: bool = False):
    o = F.col(order) if isinstance(order, str) else order
    o = o.desc() if descending else o.asc()
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carried(c: Column | str, by: list[str], order: str = "year") -> Column:
    """Latest non-NULL value of ``c`` up to the current row, per ``by``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.last(c, ignorenulls=True).over(_running(by, order))


def fill_forward(df: DataFrame, cols: list[str], by: list[str], order: str = "year") -> DataFrame:
    """Carry the last observation forward; leading gaps stay NULL."""
    return df.withColumns({c: carried(c, by, order) for c in cols})


def fill_backward(df: DataFrame, cols: list[str], by: list[str], order: str = "year") -> DataFrame:
    """Fill from the next observation (useful after a forward fill, where
    only leading gaps remain)."""
    w = _running(by, order, descending=True)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def fill_forward_global(df: DataFrame, cols: list[str], order: str = "year") -> DataFrame:
    """Forward fill down the whole table (no partition key).

    Runs in a single task: use it only on tables with one row per period,
    whose size is bounded by the period range.
    """
    return fill_forward(df, cols, [], order)


def stamp_observed(metric: Column | str, time: str = "year") -> Column:
    """The row's year where the metric is not NULL, otherwise NULL."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.when(m.isNotNull(), F.col(time))


def last_observed_period(metric: Column | str, by: list[str], order: str = "year") -> Column:
    """The year a carried-forward value was observed in (BIGINT)."""
    return carried(stamp_observed(metric, order), by, order).cast("long")
