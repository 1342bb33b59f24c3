"""Views of the panel, counted and compared cell by cell in Python."""

from panelkit.plans import analytics
from panelkit.plans.panel import PANEL_MEASURES, lazy_panel
from panelkit.plans.refresh import current_panel


def test_diff_lists_exactly_the_cells_that_differ(spark, small_dir):
    old, new = (
        {(r.country_code, r.year): r for r in lazy_panel(spark, small_dir, as_of=t).collect()}
        for t in (analytics.DEFAULT_T1, analytics.DEFAULT_T2)
    )
    expected = set()
    for key in old.keys() | new.keys():
        for c in PANEL_MEASURES:
            before, after = (side[key][c] if key in side else None for side in (old, new))
            if before != after:
                expected.add((*key, c, before, after))
    got = [tuple(r) for r in analytics.panel_diff_between_dates(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_completeness_counts_filled_cells(spark, small_dir):
    rows = [r for r in current_panel(spark, small_dir).collect() if r.year == 2020]
    got = analytics.panel_completeness_by_year(spark, small_dir).filter("year = 2020").collect()
    filled = {c: sum(r[c] is not None for r in rows) for c in PANEL_MEASURES}
    assert {r.column_name: (r.n_rows, r.n_filled, r.share) for r in got} == {c: (len(rows), n, n / len(rows)) for c, n in filled.items()}
