"""Quality rules over text statistics, with robust multivariate outliers.

Fixed rules reject texts that are too short or that repeat themselves. The
rest are compared with their own kind: for each language and source, the
minimum covariance determinant estimates the centre and spread of the
statistics from the documents that lie closest together, and a document too
far from that centre (Mahalanobis distance) is rejected. All steps are
column expressions and partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import WORD_PATTERN
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"

#: Least spread of each transformed statistic. Documents of one source can
#: agree to the last digit, and a difference below this says nothing.
LEAST_SPREAD = {"log_length": 0.5, "log_word_length": 0.1, "symbol_rate": 0.04, "dup_line_rate": 0.1, "repeat_rate": 0.1}
FEATURES = tuple(LEAST_SPREAD)

#: Median, 97.5th and 99.999th percentile of chi-square with five degrees of freedom.
CHI2_MEDIAN, CHI2_975, CHI2_99999 = 4.351, 12.833, 30.856


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, with n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words of each whole ``text``. A null
    text has none of each."""
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    own = [docs[f"`{c}`"] for c in docs.columns if c != "text"]
    parts = docs.select(
        F.struct(*own).alias("row"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    # Three-word windows as numbers, in order; the last two words start none.
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    parts = parts.select(
        "row", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at")))))
    parts = parts.withColumn("placed", placed).drop("windows")
    again = F.filter(
        "placed",
        lambda x, i: F.get("placed", i - 1)["w"].eqNullSafe(x["w"]) | F.get("placed", i + 1)["w"].eqNullSafe(x["w"]),
    )
    parts = parts.withColumn("at", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("placed")
    # Each window found twice covers the words up to the next such window, three at most.
    covered = F.aggregate(
        F.transform("at", lambda x, i: F.least(F.coalesce(F.get("at", i + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n,
    )
    return parts.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def transformed() -> dict[str, Column]:
    """The statistics on scales on which ordinary texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "log_length": F.log(words),
        "log_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbol_rate": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "dup_line_rate": F.sqrt(F.col("n_dup_lines") / words),
        "repeat_rate": F.sqrt(F.col("n_repeat_words") / words),
    }


def centre_and_whitening(rows: DataFrame) -> DataFrame:
    """Per kind: the mean of the features, and the matrix that turns their
    covariance into independent units. It is the inverse of the Cholesky
    factor, written out for each entry."""
    n = len(FEATURES)
    grouped = rows.groupBy("kind").agg(
        *[F.avg(f).alias(f"mean_{i}") for i, f in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}{j}") for i in range(n) for j in range(i + 1)],
    )
    grouped = grouped.withColumns({
        f"cov_{i}{j}": F.col(f"cov_{i}{j}") + (LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0)
        for i in range(n) for j in range(i + 1)
    })
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}{j}") - sum((F.col(f"low_{i}{k}") * F.col(f"low_{j}{k}") for k in range(j)), F.lit(0.0))
            grouped = grouped.withColumn(f"low_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"low_{j}{j}"))
    for j in range(n):
        for i in range(j, n):
            known = sum((F.col(f"low_{i}{k}") * F.col(f"white_{k}{j}") for k in range(j, i)), F.lit(0.0))
            grouped = grouped.withColumn(f"white_{i}{j}", ((1.0 if i == j else 0.0) - known) / F.col(f"low_{i}{i}"))
    return grouped.select("kind", *[c for c in grouped.columns if c.startswith(("mean_", "white_"))])


def distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its kind's centre."""
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        unit = sum(((F.col(FEATURES[j]) - F.col(f"mean_{j}")) * F.col(f"white_{i}{j}") for j in range(i + 1)), F.lit(0.0))
        total = total + unit * unit
    return total


def robust_centres(rows: DataFrame, support: float, steps: int) -> DataFrame:
    """Minimum covariance determinant per ``kind`` of the features.

    Concentration steps: keep the ``support`` share of rows closest to the
    centre, estimate centre and covariance anew, and repeat; each step can
    only lower the determinant. The first centre is the median. At last all
    rows within the 97.5th percentile give the final estimate.
    """
    middle = rows.groupBy("kind").agg(*[
        c for i, f in enumerate(FEATURES)
        for c in (F.percentile_approx(f, 0.5).alias(f"mean_{i}"), F.percentile_approx(f, [0.25, 0.75]).alias(f"quarter_{i}"))
    ])
    for i, f in enumerate(FEATURES):
        # 1.349: the quartiles' distance in standard deviations of a normal distribution
        spread = (F.col(f"quarter_{i}")[1] - F.col(f"quarter_{i}")[0]) / 1.349
        middle = middle.withColumns({
            f"white_{i}{j}": 1 / F.sqrt(spread * spread + LEAST_SPREAD[f] ** 2) if i == j else F.lit(0.0) for j in range(i + 1)
        })
    centres = materialize(middle, "centres")
    for step in range(steps + 1):
        away = rows.join(centres, "kind").select("kind", *FEATURES, distance().alias("distance"))
        levels = materialize(
            away.groupBy("kind").agg(F.percentile_approx("distance", [0.5, support]).alias("levels")), "levels"
        )
        within = F.col("levels")[1]
        if step == steps:
            within = F.greatest(within, F.col("levels")[0] * (CHI2_975 / CHI2_MEDIAN))
        near = away.join(levels, "kind").filter(F.col("distance") <= within)
        centres = materialize(centre_and_whitening(near), "centres")
    return centres


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    cutoff: float = CHI2_99999,
    support: float = 0.75,
    steps: int = 3,
) -> DataFrame:
    """Statistics of ``docs`` (text, lang, source and any others but the
    names added here) and whether each document passes.

    Adds the statistics of :func:`text_statistics`, ``base_failed`` (fewer
    than ``min_words`` words, or more than ``max_repeat_share`` of them in
    repeated three-word windows), ``outlier_distance`` (null where
    base_failed) and ``kept``. A document passes if its squared distance
    from the centre of its language and source is at most ``cutoff``, which
    one ordinary text in 100,000 exceeds.
    Copies count once in the estimates, so a mass of them does not make the
    others outliers. Null languages and sources are kinds of their own;
    repeated rows get equal results; no rows give no rows.
    """
    kind = F.xxhash64(F.col("lang").isNull(), F.col("lang"), F.col("source").isNull(), F.col("source"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    rows = text_statistics(docs).withColumns(transformed() | {"base_failed": failed, "kind": kind})
    rows = materialize(rows, "text-statistics")
    distinct = materialize(rows.filter(~F.col("base_failed")).select("kind", *FEATURES).distinct(), "statistic-vectors")
    centres = robust_centres(distinct, support, steps)
    added = [c for c in rows.columns if c not in (*FEATURES, "kind", "base_failed")]
    return (
        rows.join(centres, "kind", "left")
        .withColumn("outlier_distance", F.when(~F.col("base_failed"), distance()))
        .select(*added, "base_failed", "outlier_distance",
                (~F.col("base_failed") & (F.col("outlier_distance") <= cutoff)).alias("kept"))
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs).drop("lang", "source")
