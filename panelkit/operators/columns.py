"""Projections, lookups and per-row picks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import round_half_away


def filter_members(df: DataFrame, col: str, values) -> DataFrame:
    """Exact, case-sensitive membership; ``values`` is a list or a one-column DataFrame."""
    if isinstance(values, DataFrame):
        right = values.select(F.col(values.columns[0]).alias(col)).distinct()
        return df.join(right, col, "left_semi")
    return df.filter(F.col(col).isin(list(values)))


def select_observations(df: DataFrame, series=None, entities=None, years=None) -> DataFrame:
    """Restrict records by series, economy and a half-open [lo, hi) year range."""
    if series is not None:
        df = df.filter(F.col("series").isin(list(series)))
    if entities is not None:
        df = df.filter(F.col("economy").isin(list(entities)))
    if years is not None:
        lo, hi = years
        df = df.filter((F.col("year") >= lo) & (F.col("year") < hi))
    return df


def project_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns; a missing one is an analysis error."""
    return df.select(*cols)


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    return df.toDF(*names)


def rename_mapped(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by dict; keys that are not columns are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


#: Blanks and hyphens become underscores; brackets go.
_NAME_CHARACTERS = str.maketrans(" -", "__", "()")


def column_name(label: str) -> str:
    """The column name of a printed item label."""
    return label.translate(_NAME_CHARACTERS).lower()


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Lower-case names, spaces and hyphens to '_', parentheses removed."""
    names = [column_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"sanitized column names collide: {names}")
    return df.toDF(*names)


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Lookup in a short literal map; NULL on a miss."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(map_literal(mapping), c)


def label(c: Column | str, mapping: dict[str, str]) -> Column:
    """Lookup that returns the input itself on a miss."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(recode(c, mapping), c)


def pick_peer_benchmark(group: Column | str, choices: list[tuple[str, str]], default: str) -> Column:
    """One benchmark column per row by peer group, with a default column."""
    group = F.col(group) if isinstance(group, str) else group
    expr = None
    for g, colname in choices:
        expr = (F.when(group == g, F.col(colname)) if expr is None else expr.when(group == g, F.col(colname)))
    return F.col(default) if expr is None else expr.otherwise(F.col(default))


@dataclass(frozen=True)
class MeasureSpec:
    """One output measure: ``source`` column, carried forward or not,
    divided by ``divide_by`` and rounded half away from zero to ``digits``
    (``digits=None``: no scaling, cast to BIGINT, as for data years)."""

    name: str
    source: str
    filled: bool = False
    divide_by: float = 1.0
    digits: int | None = 4


def project_measures(specs: list[MeasureSpec], by: list[str], order: str = "year", keep: Column | None = None) -> list[Column]:
    """Columns for a final projection driven by per-column specs. Filled
    measures carry the last non-NULL value forward per ``by``; when ``keep``
    is given, only rows where it holds feed the fills."""
    from panelkit.operators.fill import carried

    cols = []
    for spec in specs:
        src = F.col(spec.source)
        if spec.filled:
            src = carried(F.when(keep, src) if keep is not None else src, by, order)
        if spec.digits is None:
            cols.append(src.cast("long").alias(spec.name))
            continue
        if spec.divide_by != 1.0:
            src = src / F.lit(float(spec.divide_by))
        cols.append(round_half_away(src, spec.digits).alias(spec.name))
    return cols
