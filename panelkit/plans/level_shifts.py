"""Years in which an economy's indicator jumps to a new level or trend."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.indicators import indicator_long_table

LEAST_RUN = 3
#: What another run must save, in units of the noise between neighbours.
PRICE = 20.0
#: Numbers in one array while many series are cut at a time.
TOGETHER = 1 << 20


def line_misfits(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum of squared distances from the best line of the values i to j - 1
    of each series (a row of ``x`` and ``y``), at [series, i, j]; infinite for
    fewer than LEAST_RUN values."""
    series, n = x.shape
    misfit = np.full((series, n + 1, n + 1), np.inf)
    # Means and moments about them grow value by value (Welford), for all i at once.
    mean_x, mean_y, xx, yy, xy = np.zeros((5, series, n))
    for size in range(1, n + 1):
        i = np.arange(n - size + 1)
        a, b = x[:, size - 1 :], y[:, size - 1 :]
        mean_x, mean_y, xx, yy, xy = (m[:, : len(i)] for m in (mean_x, mean_y, xx, yy, xy))
        off_x, off_y = a - mean_x, b - mean_y
        mean_x = mean_x + off_x / size
        mean_y = mean_y + off_y / size
        xx = xx + off_x * (a - mean_x)
        yy = yy + off_y * (b - mean_y)
        xy = xy + off_x * (b - mean_y)
        if size >= LEAST_RUN:
            misfit[:, i, i + size] = np.maximum(yy - xy * xy / xx, 0.0)
    return misfit


def lines_at(x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each series, the best line of its values ``first`` to ``last`` - 1 at ``place``."""
    at = np.arange(x.shape[1])
    inside = (at >= first[:, None]) & (at < last[:, None])
    mean_x, mean_y = (np.where(inside, c, 0.0).sum(axis=1) / (last - first) for c in (x, y))
    off_x, off_y = (np.where(inside, c - mean[:, None], 0.0) for c, mean in ((x, mean_x), (y, mean_y)))
    return mean_y + (off_x * off_y).sum(axis=1) / (off_x * off_x).sum(axis=1) * (place - mean_x)


def level_shifts(years: np.ndarray, values: np.ndarray) -> list[tuple[int, float]]:
    """The shifts of one series, see :func:`shifts_together`: year and jump."""
    _, year, jump = shifts_together(years[None, :], values[None, :])
    return list(zip(year.tolist(), jump.tolist(), strict=True))


def shifts_together(years: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each series (a row) into runs of at least LEAST_RUN values, each with
    its own line, such that the squared distances from the lines and the price
    of the runs are least together. Returns series, first year of each run
    after the first, and how far its line lies from the previous one there.

    Fewer runs win a tie, then earlier cuts. Ties are totals that differ by
    less than rounding errors.
    """
    n = values.shape[1]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if n < 2 * LEAST_RUN:
        return found[0]
    x, y = years - years[:, :1] * 1.0, values - values.mean(axis=1, keepdims=True)
    between = y[:, :-2] + (y[:, 2:] - y[:, :-2]) * (x[:, 1:-1] - x[:, :-2]) / (x[:, 2:] - x[:, :-2])
    price = PRICE * 2 / 3 * ((y[:, 1:-1] - between) ** 2).mean(axis=1)
    slack = 1e-12 * (values * values).sum(axis=1)
    misfit = line_misfits(x, y)
    # best[k][series, i]: least misfit of the values from i on, in k + 1 runs.
    best = [misfit[:, :, n]]
    least = best[0][:, 0]
    # Where the price of the runs alone is above the least total, more can't win.
    while (len(best) + 1) * LEAST_RUN <= n and (len(best) * price <= least + slack).any():
        best.append((misfit + best[-1][:, None, :]).min(axis=2))
        least = np.minimum(least, best[-1][:, 0] + (len(best) - 1) * price)
    totals = np.stack([own[:, 0] + k * price for k, own in enumerate(best)], axis=1)
    more_runs = (totals <= (least + slack)[:, None]).argmax(axis=1)
    for runs in range(1, len(best)):
        of = np.flatnonzero(more_runs == runs)
        edges = [np.zeros(len(of), np.int64)]
        for left in range(runs, 0, -1):
            options = misfit[of, edges[-1]] + best[left - 1][of]
            edges.append((options <= (options.min(axis=1) + slack[of])[:, None]).argmax(axis=1))
        edges.append(np.full(len(of), n))
        for a, b, c in zip(edges, edges[1:], edges[2:], strict=False):
            place = x[of, b]
            found.append((of, years[of, b], lines_at(x[of], y[of], b, c, place) - lines_at(x[of], y[of], a, b, place)))
    series, year, jump = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((year, series))
    return series[order], year[order], jump[order]


def shifts_of(points: pa.Array) -> pa.Array:
    """The shifts (year, jump) of each list of ``points`` (year, value). Series
    of one length are cut together."""
    years, values = (points.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("year", "value"))
    edges = points.offsets.to_numpy().astype(np.int64)
    starts, sizes = edges[:-1] - edges[0], np.diff(edges)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for n in np.unique(sizes):
        alike = np.flatnonzero(sizes == n)
        step = max(1, TOGETHER // int(n + 1) ** 2)
        for at in range(0, len(alike), step):
            own = alike[at : at + step]
            places = starts[own][:, None] + np.arange(n)
            series, year, jump = shifts_together(years[places], values[places])
            found.append((own[series], year, jump))
    series, year, jump = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(series, kind="stable")
    ends = np.concatenate(([0], np.cumsum(np.bincount(series, minlength=len(points)))))
    shifts = pa.StructArray.from_arrays([pa.array(year[order]), pa.array(jump[order])], ["year", "jump"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shifts)


def indicator_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Level shifts of every economy's indicators. A series has a value a
    year at most, so each is a short array and many pass at a time."""
    values = indicator_long_table(spark, folder).filter("value is not null")
    series = values.groupBy("country_code", "indicator").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points"))
    found = F.arrow_udf(shifts_of, "array<struct<year:long,jump:double>>")("points")
    long = series.filter(F.size("points") >= 2 * LEAST_RUN).select("country_code", "indicator", F.size("points").cast("long").alias("n_values"), F.inline(found))
    return long.select("country_code", "indicator", "year", "jump", "n_values")
