"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the step
before kept and returns those that it keeps, with the same columns; the last
returns the pieces of the training sequences. ``run`` applies them all and
stores each step's result, so a lost executor costs one step at most.
"""

from __future__ import annotations

import functools
import os
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.mixing import mixed_documents, word_count
from panelkit.llm.near_texts import link_texts
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_classifier import score_quality
from panelkit.llm.repeats import remove_repeats
from panelkit.sources.store import delete_scratch, materialize, recorded_scratch
from panelkit.sources.tables import scan_table

#: Intermediate tables of earlier stages that may still be on disk.
_SCRATCH: list[str] = []


def tidy(stage):
    """A stage that first deletes the intermediate tables of earlier ones.
    Its documents are stored by then; those of a plan that still reads such
    tables stay."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_scratch(spark, _SCRATCH, keep=docs)
        with recorded_scratch() as made:
            kept = stage(spark, docs, sf_dir)
        _SCRATCH.extend(made)
        return kept

    return run_stage


@tidy
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.3 or more."""
    good = scan_table(spark, sf_dir, "labels").filter("quality = 1")
    return score_quality(docs, good, F.lit(True)).filter("score >= 0.3").drop("score")


@tidy
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    id if any has one. Texts are told apart by themselves, so ids may be
    missing or repeated. Documents without words all stay."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    texts = keyed.filter(word_count(F.col("text")) > 0).select(F.col("text_key").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    links = link_texts(materialize(texts, "different-texts")).select(F.col("doc_id").alias("text_key"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = (
        keyed.groupBy("text_key").agg(F.min(by_id).alias("first")).join(links, "text_key")
        .groupBy("component_id").agg(F.min("first").alias("first")).select("first.*")
    )
    same = (keyed["text_key"] == first["text_key"]) & keyed["doc_id"].eqNullSafe(first["doc_id"])
    kept = keyed.join(first, same, "left_semi").dropDuplicates(["text_key"]).drop("text_key")
    return kept.unionByName(docs.filter(word_count(F.col("text")) == 0))


def whole_characters(kept: pd.Series, spans: pd.Series) -> pd.Series:
    """The text left of each document, without the rest of any character that
    a cut went through. ``spans`` are the bytes cut out."""

    def decode(left: bytes, cuts) -> str:
        starts, ends = [s for s, _ in cuts], [e for _, e in cuts]
        lengths = [s - e for s, e in zip(starts, [0, *ends], strict=False)]
        places = [0, *accumulate(lengths), len(left)]
        return "".join(left[a:b].decode(errors="ignore") for a, b in pairwise(places))

    return pd.Series([decode(k, s) for k, s in zip(kept, spans, strict=True)], dtype=object)


@tidy
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur again.
    A document that consists of such passages goes."""
    cut = remove_repeats(docs)
    text = F.pandas_udf(whole_characters, "string")("kept", "spans")
    left = cut.filter((F.size("spans") == 0) | (F.length("kept") > 0)).withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*[f"`{c}`" for c in docs.columns])


@tidy
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the sources' target weights, repeats as rows."""
    return mixed_documents(docs)


@tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents in ``sf_dir`` through all stages."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
