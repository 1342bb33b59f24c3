"""Common lines held against brute force. All texts are made up."""

import collections
import random

import pytest

from panelkit.llm.common_lines import LineIndex, drop_common_lines, keyed_lines, newest_first
from panelkit.sources.store import TableStore
from pyspark.sql import functions as F

LEAST_CHARS, LEAST_DOCS = 10, 3
SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(docs):
    held = collections.defaultdict(list)
    for i, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            held[line].append(i)
    result = []
    for i, text in docs:
        lines = (text or "").split("\n")
        common = [len(key(line)) >= LEAST_CHARS and len(held[key(line)]) >= LEAST_DOCS for line in lines]
        last = [max((x for x in held[key(line)] if x is not None), default=None) for line in lines]
        kept = [line for line, c, x in zip(lines, common, last, strict=True) if not c or i == x]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    lines = [f"line number {n} of the menu" for n in range(12)] + ["short", "", "  LINE number 3 of the MENU\t", "é" * 10, "é" * 9, "É" * 10, "x" * 100_000]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randrange(1, 9)))) for i in range(60)]
    return rows + [(60, None), (61, ""), (62, "\n\n"), rows[5], (None, rows[7][1]), (None, rows[7][1])]


def rows_of(df):
    return sorted(((r.doc_id, r.text, r.lines.total, r.lines.dropped) for r in df.collect()), key=str)


def test_common_lines_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(*t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, lines string, key int")
    kept = drop_common_lines(docs, LEAST_CHARS, LEAST_DOCS)
    assert sorted(r.key for r in kept.collect()) == list(range(len(texts)))
    assert rows_of(kept) == sorted(brute_force(texts), key=str)
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_index_merges_runs_and_serves_later_batches(spark, texts, store_root):
    """Adding rows in batches, with the index opened anew each time, knows
    the same lines as one batch, from fewer runs than batches."""
    texts = [t for t in texts if t[0] is not None]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    lines = keyed_lines(docs, LEAST_CHARS)
    for batch in reversed(newest_first(lines, 5)):
        index = LineIndex(TableStore(spark, store_root), LEAST_DOCS, fan_in=2)
        index.add(batch)
    assert len(index.runs) < 5
    whole = LineIndex(TableStore(spark, f"{store_root}/whole"), LEAST_DOCS)
    whole.add(lines)
    assert sorted(map(tuple, index.common().collect())) == sorted(map(tuple, whole.common().collect())) != []


def test_a_later_call_knows_earlier_lines(spark, store_root):
    store, notice = TableStore(spark, store_root), "this notice stands on every page"
    first = spark.createDataFrame([(i, notice) for i in (1, 2)], "doc_id long, text string")
    later = spark.createDataFrame([(i, notice) for i in (3, 4)], "doc_id long, text string")
    assert [r[1] for r in rows_of(drop_common_lines(first, LEAST_CHARS, LEAST_DOCS, store=store))] == [notice, notice]
    assert [r[1] for r in rows_of(drop_common_lines(later, LEAST_CHARS, LEAST_DOCS, store=store))] == ["", notice]
