"""Mix the documents of several sources to target weights.

Every document gets a hash-random key. A source's keys are split into equal
ranges, and a running sum over the ranges' word totals finds the range in
which the source's budget runs out. Only that range is sorted, for the key
at which to cut. A document is then taken or not by its own key, so texts
are never shuffled and a source of any size needs no single large sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.words import WORD_PATTERN
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: Key ranges of each source.
RANGES = 1 << 12


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: float) -> DataFrame:
    """Share the words of all sources by weight.

    ``sizes`` has one row per source (source, source_size). Sources take the
    weights in turn, by code point with null last. A target stops at
    ``max_epochs`` times its source's size, and what is left over goes to
    the others by weight. Sources fill up in order of size per weight, so
    running sums in that order give the level that the rest share.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn("open_level", F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level")))
        .withColumn("shared", F.min("open_level").over(everything)["level"])
        .select(
            "source", "source_size",
            F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def mixing_cuts(sized: DataFrame, weights: tuple[int, ...], max_epochs: float) -> DataFrame:
    """Per source: target, whole epochs to take, and the key at which the
    last, partial epoch ends.

    ``sized`` has source, mix_key and size. ``cut_words`` of the
    ``cut_size`` words at the cut key itself are still taken.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    sources = (
        sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        # A budget rounded up to all words is one more whole epoch.
        .withColumn("full", (F.col("source_size") > 0) & (F.col("budget") >= F.col("source_size")))
        .withColumn("epochs", F.col("epochs") + F.col("full").cast("int"))
        .withColumn("budget", F.when(F.col("full"), F.lit(0)).otherwise(F.col("budget")).cast("long")).drop("full")
    )
    sources = materialize(sources, "mix-sources")

    key_range = F.shiftrightunsigned("mix_key", 64 - (RANGES.bit_length() - 1))
    by_range = sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, 0)
    last_range = (
        by_range.withColumn("upto", F.sum("words").over(running)).alias("r")
        .join(sources.select("source", "budget").alias("s"), F.expr("r.source <=> s.source"))
        .filter("upto > budget and upto - words <= budget")
        .select("r.source", "key_range", "budget", (F.col("upto") - F.col("words")).alias("before_range"))
    )
    by_key = Window.partitionBy("source").orderBy("order_key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        sized.withColumn("key_range", key_range).alias("d")
        .join(last_range.alias("l"), F.expr("d.source <=> l.source and d.key_range = l.key_range"))
        .groupBy("l.source", "mix_key", "budget", "before_range").agg(F.sum("size").alias("cut_size"))
        .withColumn("order_key", unsigned_order("mix_key"))
        .withColumn("upto", F.col("before_range") + F.sum("cut_size").over(by_key))
        .filter("upto > budget and upto - cut_size <= budget")
        .select(F.col("source").alias("cut_source"), F.col("order_key").alias("cut_key"), "cut_size",
                (F.col("budget") - F.col("upto") + F.col("cut_size")).alias("cut_words"))
    )
    # A source whose budget covers every word of its last epoch has no cut:
    # that happens only with no words left to take.
    return sources.join(cuts, F.expr("source <=> cut_source"), "left").drop("cut_source")


def unsigned_order(key: str) -> Column:
    """A 64-bit key, ordered as its bits without a sign are."""
    return F.col(key).bitwiseXOR(F.lit(-(2**63)))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3.0, seed: int = 1
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source and any others) with what
    the mix takes of it.

    Adds struct ``mix``: size (words), source_size, target (words asked of
    its source), taken (words the mix takes, repeats counted) and copies
    (how often the whole document goes in, the one at the cut rounded).
    Sources share the words of all documents by weight; a source with too
    few repeats its documents, ``max_epochs`` times at most. The document at
    the cut gives only the words that its source still lacks. Reruns with
    the same seed agree. Repeated rows have equal keys, and share what is
    taken at the cut: their words add up to it, whatever the rounding. Null texts have no words; a null source is a
    source of its own; no rows give no rows.
    """
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("mix_key"),
        word_count(docs["text"]).alias("size"),
        # Spreads rows evenly over 0 to 1, so that shares of equal rows add up.
        ((F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)) * 0.6180339887498949 + F.spark_partition_id() * 0.7548776662466927) % 1).alias("spread"),
    )
    sized = materialize(keyed.select(F.col("row.source").alias("source"), "mix_key", "size"), "mix-sizes")
    cuts = materialize(mixing_cuts(sized, weights, max_epochs), "mix-cuts")

    place = unsigned_order("mix_key")
    share = F.col("cut_words") / F.col("cut_size")
    alone = F.col("cut_size") <= F.col("size")
    chosen = F.floor(share + F.col("spread")).cast("int")
    at_cut = F.when(alone, F.least("cut_words", "size")).otherwise(F.floor(F.col("size") * share + F.col("spread")))
    rest = F.when(place < F.col("cut_key"), F.col("size")).when(place == F.col("cut_key"), at_cut).otherwise(F.lit(0))
    once_more = F.when(place < F.col("cut_key"), 1).when(
        place == F.col("cut_key"), F.when(alone, F.round(share).cast("int")).otherwise(chosen)
    ).otherwise(0)
    return keyed.join(cuts, F.expr("row.source <=> source")).select(
        "row.*",
        F.struct(
            "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + rest).cast("long").alias("taken"),
            (F.col("epochs") + once_more).cast("int").alias("copies"),
        ).alias("mix"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, a row for each copy, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    return mixed.withColumn("copy", F.explode(F.expr("array_repeat(0, mix.copies)"))).select(*[f"`{c}`" for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document, for all documents."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")
