"""The training-data operators on small rows, held against brute force. All
texts, pages and vectors are made up for these tests."""

import collections
import hashlib
import heapq
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import archives, main_text, mixing, near_texts, near_vectors, packing, quality_classifier, quality_rules, repeats, suffix_tree
from panelkit.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, size string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    shared = " ".join(words(2, 60))
    rows = [
        " ".join(base), " ".join(base), " ".join(near), " ".join(near[:100]), None, "", " \t\n", "one two", "ONE  two\n",
        f"before {shared} after", f"{shared}\n{' '.join(words(3, 80))}", "é" * 150 + " " + "é" * 150, "x" * 5000, "# * | <b> " * 30,
    ]
    return [(i, t) for i, t in enumerate(rows)] + [(0, rows[0]), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with a column named like one that operators add."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "ab"[(i or 0) % 2], "own") for i, t in texts], DOCS)


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        mixing.mix_sources(none), packing.pack_documents(none, tokenizer), near_texts.link_texts(none), repeats.remove_repeats(none),
        quality_rules.apply_quality_rules(none), suffix_tree.score_texts(none, F.lit(True)),
        quality_classifier.score_quality(none, none, F.lit(True)),
        near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


def test_mix_meets_each_target(docs):
    rows = mixing.mix_sources(docs.drop("size")).select("source", "mix.*").collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= len(own)
        assert all(r.taken <= 3 * r.size for r in own)


def test_packing_covers_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, window=64).collect()
    ids = [np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4") for _, t in texts]
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    for p in pieces:
        assert any(i == p.doc_id and zlib.crc32(x[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for (i, _), x in zip(texts, ids, strict=True))
    filled = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


def test_one_common_length_is_cut_to_fill_windows():
    plan = packing.plan_windows({700: 1000}, 1024)
    filled = collections.Counter()
    for k in range(1000):
        placed = list(plan.places(700, k))
        assert sum(n for _, n, _, _ in placed) == 700
        for _, n, sequence, _ in placed:
            filled[sequence] += n
    assert sorted(filled.values())[1:] == [1024] * (len(filled) - 1)


def test_text_links_equal_brute_force(docs, texts):
    def ngrams(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(i, ngrams(t)) for i, t in texts if i is not None]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_texts.link_texts(docs.select("doc_id", "text")).filter("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), component[i]) for i, s in sets}
    assert len(got) == len(sets)


def test_repeats_equal_brute_force(docs, texts):
    bodies = [(t or "").encode() for _, t in texts]
    seen = collections.Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    expected = collections.Counter()
    for (i, _), b in zip(texts, bodies, strict=True):
        gone = {j + k for j in range(len(b) - 199) if seen[b[j : j + 200]] > 1 for k in range(200)}
        expected[i, bytes(c for j, c in enumerate(b) if j not in gone)] += 1
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == expected


def test_rows_of_one_sign_and_common_passages_equal_brute_force(spark, monkeypatch):
    license_text = " ".join(words(21, 120))
    rows = [f"{i} {license_text} {' '.join(words(i, i % 7))}" for i in range(40)] + ["." * n for n in (199, 200, 201, 900)]
    rows += ["a" + "." * 200 + "b", "-=" * 300, "=" + "-=" * 99 + "-", "only once " + "~" * 200, "abc" * 70, " ".join(words(22, 90)) * 2]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    bodies = [t.encode() for t in rows]
    seen = collections.Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(bodies):
        gone = {j + k for j in range(len(b) - 199) if seen[b[j : j + 200]] > 1 for k in range(200)}
        expected[i] = bytes(c for j, c in enumerate(b) if j not in gone)
    for common, remembered in ((1000, 200_000), (10, 3)):
        monkeypatch.setattr(repeats, "COMMON_PLACES", common)
        monkeypatch.setattr(repeats, "REMEMBERED", remembered)
        assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + rng.normal(size=(300, 16)) * 0.2
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x.astype(np.float32))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, rows[0][1], 0), rows[1]]
    got = near_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    every = rows + [odd[4]]
    units = np.array([r[1] for r in every], dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & np.equal.outer([r[2] for r in every], [r[2] for r in every])
    links = {r[0]: int(n) - 1 for r, n in zip(every, near.sum(1), strict=True)}
    assert {r.vec_id: r.n_links for r in got} == links | dict.fromkeys((900, 901, 902, 903), 0)


def test_components_of_a_long_path(spark):
    got = connected_components(spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1</p>" * 60, "short", None]
    pages = [(i, f"http://www.a.org/{i % 2}", html[i % 3]) for i in range(9)] + [(None, None, "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.lit(10**9)))
    archives.write_archives(df, str(tmp_path / "warc"))
    got = archives.capture_histories(archives.read_captures(spark, str(tmp_path / "warc"))).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert sorted((r.page_id or -1, r.payload_digest) for r in got) == sorted((i or -1, hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages)
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {0: 6, 3: 6}


def test_loser_tree_merges_like_a_heap():
    rng = random.Random(0)
    for k in range(12):
        runs = [sorted((rng.randrange(30), i, j) for j in range(rng.randrange(9))) for i in range(k)]
        assert list(archives.merge_runs(runs)) == list(heapq.merge(*runs))


def test_main_text_drops_a_sites_template(spark):
    page = "<body><div><ul><li>Home<li>About</ul></div><article><h1>T &amp; {0}</h1><p>First\n line {0}<p>Same<div class='comments'><p>Nice!</div></article><div>Call us</div>"
    rows = [(i, "http://h.org/", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://h.org/x", "<div>Call us</div><div>Only text")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T & {i}\nFirst line {i}\nSame" for i in range(8)} | {8: "", 9: "Only text"}


def test_rules_reject_junk_and_keep_the_rest(spark):
    rows = [(i, ". ".join(words(i, 200)), "en", "s") for i in range(60)] + [(60, "| * # " * 100 + " ".join(words(7, 300)), "en", "s"), (61, "a b c " * 50, "en", "s")]
    got = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {60, 61}


def test_next_byte_probabilities_sum_to_one(docs):
    texts = [b"the cat sat", b"the hat", b""]
    keys, n = np.unique(suffix_tree.grams(texts)[0], return_counts=True)
    rows = collections.Counter()
    for key, count in zip(keys.tolist(), n.tolist(), strict=True):
        for d in range(suffix_tree.DEPTH + 1):
            rows[d, (key >> 8) % 256**d, key % 256] += count
    tree = suffix_tree.SuffixTree.smoothed(*(np.array(c) for c in zip(*[(*k, v) for k, v in rows.items()], strict=True)))
    for context in (b"\n\n\nthe", b"zzzzzz"):
        codes = np.array([int.from_bytes(context[-suffix_tree.DEPTH :] + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert abs((10 ** tree.score(codes)).sum() - 1) < 1e-9


def test_long_contexts_stay_beside_any_amount_of_other_text(spark):
    rng = random.Random(6)
    text = " ".join(rng.choice(["1-----a", "2-----b"]) for _ in range(400)).encode()
    keys, n = np.unique(suffix_tree.grams([text])[0], return_counts=True)
    counts = [*zip(keys.tolist(), n.tolist(), n.tolist(), strict=True), (int.from_bytes(b"zzzzzzzz", "big"), 10**12, 10**12)]
    got = {r.key: r.log_p for r in suffix_tree.gram_scores(spark.createDataFrame(counts, "key long, n long, uses long")).collect()}
    assert all(got[int.from_bytes(run, "big")] > np.log10(0.9) for run in (b" 1-----a", b" 2-----b"))


def test_a_rare_language_scores_alike_beside_more_text(spark, monkeypatch):
    """Other text of any size takes no states from a small, well attested language."""
    rng = random.Random(5)
    rare = [(i, " ".join(rng.choice(["qalunaaq", "qalunerit", "zuqarpoq", "zuqallu"]) for _ in range(60)), True) for i in range(20)]
    common = [(i, " ".join(words(i, 1000)), True) for i in range(100, 300)]
    asked = [(-1, "qalunaaq zuqarpoq qalunerit zuqallu", False)]

    def score(rows):
        docs = spark.createDataFrame(rows + asked, "doc_id long, text string, learnt boolean")
        return suffix_tree.score_texts(docs, F.col("learnt")).filter("doc_id = -1").first()["score"]

    alone = score(rare)
    beside = score(rare + common)
    assert beside > alone - 4
    monkeypatch.setattr(suffix_tree, "CORE", 50)
    assert abs(score(rare + common) - beside) < 1e-6


def test_an_article_under_many_addresses_keeps_its_text(spark):
    page = "<ul><li>Home</ul><article><h1>T {0}</h1><div><p>Body {0}</div><table><tr><td>Cell {0}</table></article><div>Shown {1} times</div>"
    rows = [(i, f"http://h.org/a?from={i}", page.format(max(i, 10), i)) for i in range(60)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "T {0}\nBody {0}\nCell {0}".format(max(i, 10)) for i in range(60)}


def test_a_box_on_few_of_many_pages_is_template(spark, monkeypatch):
    page = "<div><p>Text {0}</div><div>Section {1}</div>"
    rows = [(i, "http://h.org/", page.format(i, i % 20)) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for common in (1000, 8):
        monkeypatch.setattr(main_text, "COMMON_PLACES", common)
        assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {i: f"Text {i}" for i in range(200)}


def test_one_copy_of_each_text_stays_whatever_its_id(spark):
    a, b, c = (" ".join(words(i, 80)) for i in (11, 12, 13))
    rows = [(None, a), (None, a), (None, b), (4, b), (3, b + " more"), (5, c), (5, "another text under the same id"), (6, None), (7, None)]
    got = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter([(None, a), (3, b + " more"), *rows[5:]])


def test_a_target_just_below_a_whole_epoch_takes_it(spark):
    rows = [(1, "a b c d e f", "x"), (2, "g h", "y")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(5, 2)).select("source", "mix.*")
    assert {r.source: r.taken for r in mixed.collect()} == {"x": 6, "y": 2}


def test_classifier_on_held_out_labels(spark, data_dir):
    scores = quality_classifier.document_quality(spark, data_dir).filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
