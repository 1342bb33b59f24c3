"""Release a newly built panel only if it keeps what the last one had, so a
partial fetch can't replace a good panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.plans.refresh import PANEL_TABLE, Refresh

KEY = ["country_code", "year"]
LABELS = ["country_code", "country_name"]


def lost_cells(old: DataFrame, new: DataFrame) -> list[tuple[str, int, int, int]]:
    """For each column of the panel but its labels: how many cells have a
    value in the old and in the new panel, and how many lost theirs.
    ``year`` stands for the whole row. Both panels are read once, and only
    the counts reach the driver."""
    columns = [c for c in old.columns if c not in LABELS]
    sides = [panel.select(*KEY, F.struct(*columns).alias(name)) for panel, name in ((old, "old"), (new, "new"))]
    counts = []
    for c in columns:
        before, after = F.col(f"old.{c}"), F.col(f"new.{c}")
        counts += [F.count(before), F.count(after), F.count(F.when(after.isNull(), before))]
    found = sides[0].join(sides[1], KEY, "full").agg(*counts).first()
    return [(c, *found[3 * i : 3 * i + 3]) for i, c in enumerate(columns)]


def release_panel(refresh: Refresh, max_loss: float = 0.05) -> DataFrame:
    """Build a new panel and publish it if no column lost more than
    ``max_loss`` of the values that it has in the last release.

    Returns a row for each column: column_name, n_old, n_new, n_lost,
    share_lost and whether it passed. A panel that doesn't pass is written,
    but readers keep the last release, and so does the next comparison. The
    first panel of all is always published, as there is nothing to lose.
    """
    new = refresh.build()
    old = refresh.store.read(PANEL_TABLE) if refresh.store.exists(PANEL_TABLE) else new.limit(0)
    rows = []
    for column, n_old, n_new, n_lost in lost_cells(old, new):
        share = n_lost / n_old if n_old else 0.0
        rows.append((column, n_old, n_new, n_lost, share, share <= max_loss))
    if all(row[-1] for row in rows):
        refresh.release()
    schema = "column_name string, n_old long, n_new long, n_lost long, share_lost double, passed boolean"
    return refresh.spark.createDataFrame(rows, schema)
