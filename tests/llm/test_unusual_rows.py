"""Rows that are rare but valid: huge ids, no ids, long blanks, many equal
rows. All are made up for these tests."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import archives, mixing, near_vectors, packing, quality_rules


def test_pages_with_huge_ids_are_archived(spark, tmp_path):
    html = "<p>" + "word " * 300 + "</p>"
    pages = [(2**62, "http://a/", html), (5, "http://b/", html), (None, None, None), (2**63 - 1, "http://a/", "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.archived_pages(spark, str(tmp_path)).collect()}
    size = len(html)
    assert got == {2**62: ("response", None, size), 5: ("revisit", 2**62, size), None: ("response", None, 0), 2**63 - 1: ("response", None, 2)}


def test_vectors_without_an_id_keep_their_links(spark):
    rows = [(None, [1.0, 0.0], 1), (7, [1.0, 0.01], 1), (3, [1.0, 0.02], 1), (None, [0.0, 1.0], 1), (9, [0.0, 1.0], 2)]
    linked = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {(r.vec_id, r.embedding[0]): (r.n_links, r.component_id) for r in linked.collect()}
    assert got == {(None, 1.0): (2, 3), (7, 1.0): (2, 3), (3, 1.0): (2, 3), (None, 0.0): (0, None), (9, 0.0): (0, 9)}


def test_recall_is_measured_on_links_between_different_vectors():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 8)).astype(np.float32)
    x[1::300] = x[::300] + 0.01  # three links among 900 vectors
    x /= np.linalg.norm(x, axis=1)[:, None]
    graph = near_vectors.SmallWorld(x)
    beam = near_vectors.audited_beam(graph, x, 0.999, 0.99)
    query, vector = graph.within(x, 0.999, beam)
    assert (query != vector).sum() == 6


def test_long_blank_runs_are_tokenized(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    assert pieces.agg(F.sum("length")).first()[0] == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1


def test_equal_rows_at_the_cut_add_up_to_the_target(spark):
    docs = spark.createDataFrame([(1, "word", "a")] * 1000 + [(2, "x " * 600, "b")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1, 2))
    taken = mixed.filter("source = 'a'").agg(F.sum("mix.taken"), F.first("mix.target"), F.sum("mix.copies")).first()
    assert abs(taken[0] - taken[1]) <= 10 and taken[0] == taken[2]


def test_cuts_leave_whole_characters(spark):
    shared = "é" * 120
    docs = spark.createDataFrame([(1, f"one €{shared}"), (2, f"two ₤{shared} end"), (3, "three")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert kept[3] == "three" and "�" not in "".join(kept.values())
    assert kept[1].startswith("one") and kept[2].startswith("two") and kept[2].endswith(" end") and "é" not in kept[1]


def test_scratch_tables_of_earlier_stages_go(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    first = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert {r.doc_id for r in first.collect()} == {1, 3}
    made = list(corpus_pipeline._SCRATCH)
    second = corpus_pipeline.cut_repeats(spark, first, "")  # still reads the first one's tables
    assert {r.doc_id for r in second.collect()} == {1, 3}
    corpus_pipeline.cut_repeats(spark, docs, "")
    assert made and not set(made) & set(corpus_pipeline._SCRATCH)


def test_repeated_phrases_alone_make_an_outlier(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, 300)) for _ in range(80)]
    phrases = " ".join(f"w{n}" for n in rng.integers(0, 10**6, 180)) + " buy it right now" * 30
    rows = [(i, text, "en", "s") for i, text in enumerate([*texts, phrases])]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {80}
    assert not any(r.base_failed for r in got)
