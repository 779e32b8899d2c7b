"""Quality rules: fixed limits, then robust outliers among texts of the same kind.

Each text is described by a few statistics.  Within every language and source,
the minimum-covariance-determinant method finds the mean and covariance of the
three quarters of texts that lie closest together, and texts far from them in
Mahalanobis distance are rejected.  Outliers themselves therefore do not widen
what counts as usual.  Where a language and source have too few texts, all texts
of the language are the measure, and for rare languages all texts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_root
from tidemark.sources.inputs import read_input

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
# Share of a group that the estimates rest on, and rounds of reselecting it.
CORE, ROUNDS = 0.75, 4
# The covariance of the closest 75% of a four-dimensional normal distribution
# is smaller than the whole one's by this factor.
CORE_FACTOR = 1.49
# Squared distance above which a text is rejected; a normal text exceeds it
# with a chance below one in ten million.
LIMIT = 40.0
# Groups with fewer texts are too small to judge by; a wider group takes their place.
FEWEST_TEXTS = 50
# Statistics that hardly vary count as varying by this much.
LEAST_SPREAD = 0.05
AXES = ("length", "word_size", "symbols", "repeats")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add to each row the statistics of its whole text (a null text is empty).

    ``n_repeat_words`` counts words that lie in a window of three words which
    occurs twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.col("words")[i], F.col("words")[i + 1], F.col("words")[i + 2]).alias("h"),
                           i.alias("at")))
    again = F.filter("windows", lambda w, i: (w["h"] == F.get("windows", i - 1)["h"])
                     | (w["h"] == F.get("windows", i + 1)["h"]))
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(
        F.get("places", i + 1) - p, F.lit(3)))), F.lit(0), lambda total, n: total + n)
    return (docs.withColumn("words", F.filter(F.split(text, SPACE_RUN), lambda w: w != ""))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
            .withColumn("windows", F.when(F.col("n_words") > 3, F.sort_array(windows)))
            .withColumn("places", F.sort_array(F.transform(again, lambda w: w["at"])))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("words", "windows", "places"))


def _distance(means: str, spread: str) -> Column:
    """Squared Mahalanobis distance of a row's axes, by Cholesky factors of the covariance.

    ``means`` and ``spread`` are struct columns; entry ``s10`` is the covariance
    of axes 1 and 0.  The factors are small closed expressions over the group's
    own row, so no matrix leaves the query.
    """
    size = len(AXES)
    low: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(spread)[f"s{i}{j}"]
            for k in range(j):
                rest = rest - low[i, k] * low[j, k]
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD ** 2))) if i == j else rest / low[j, j]
        value = F.col(AXES[i]) - F.col(means)[AXES[i]]
        for k in range(i):
            value = value - low[i, k] * solved[k]
        solved.append(value / low[i, i])
    return sum((v * v for v in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the axes per group."""
    spread = [(F.covar_pop(AXES[i], AXES[j]) + (LEAST_SPREAD ** 2 if i == j else 0)).alias(f"s{i}{j}")
              for i in range(len(AXES)) for j in range(i + 1)]
    return rows.groupBy("group").agg(F.struct(*[F.avg(a).alias(a) for a in AXES]).alias("means"),
                                     F.struct(*spread).alias("spread"))


def _measures(rows: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Per combination of groups, the narrowest one with enough texts as ``measure`` (null if none)."""
    sizes = rows.groupBy(*levels).agg(F.count("*").alias("texts")).checkpoint()
    found = sizes
    for level in levels:
        found = found.join(sizes.groupBy(level).agg(F.sum("texts").alias(f"{level}_texts")), level)
    return found.select(*levels, F.coalesce(*[
        F.when(F.col(f"{level}_texts") >= FEWEST_TEXTS, name)
        for level, name in zip(levels, _names(levels))]).alias("measure")).checkpoint()


def _names(levels: tuple[str, ...]) -> list[Column]:
    """Names of a row's groups that differ between levels."""
    return [F.concat(F.lit(f"{i} "), F.col(level)) for i, level in enumerate(levels)]


def robust_distances(rows: DataFrame, wider: tuple[str, ...] = ()) -> DataFrame:
    """Add ``distance``, squared and robust, to rows with ``group`` and the axes.

    The first core is chosen around the medians, scaled by the median
    deviations; each round then keeps the rows nearest to the last estimates,
    which never enlarges the covariance's determinant.  Rows of groups below
    ``FEWEST_TEXTS`` are measured by the first group in the columns ``wider``
    that is large enough; without any they get distance 0.
    """
    levels = ("group", *wider)
    measures = _measures(rows, levels)
    judged, rows = rows.join(measures, [*levels]), rows.select(
        *AXES, F.explode(F.array(*_names(levels))).alias("group")).join(
        measures.select(F.col("measure").alias("group")).distinct(), "group", "left_semi")
    middle = rows.groupBy("group").agg(
        *[F.percentile_approx(a, 0.5, 1000).alias(f"mid_{a}") for a in AXES]).checkpoint()
    off = rows.join(middle, "group")
    scale = off.groupBy("group").agg(*[
        F.greatest(F.percentile_approx(F.abs(F.col(a) - F.col(f"mid_{a}")), 0.5, 1000),
                   F.lit(LEAST_SPREAD)).alias(f"mad_{a}") for a in AXES]).checkpoint()
    measured = off.join(scale, "group").withColumn("distance", sum(
        (F.pow((F.col(a) - F.col(f"mid_{a}")) / F.col(f"mad_{a}"), F.lit(2)) for a in AXES), F.lit(0.0)))
    for _ in range(ROUNDS):
        edge = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = measured.join(edge, "group").where("distance <= edge")
        estimates = _estimates(core).checkpoint()
        measured = rows.join(estimates, "group").withColumn("distance", _distance("means", "spread"))
    return judged.join(estimates.withColumnRenamed("group", "measure"), "measure", "left").withColumn(
        "distance", F.coalesce(_distance("means", "spread") / CORE_FACTOR, F.lit(0.0))
    ).drop("measure", "means", "spread")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of every text and whether to keep it.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  Returns one row per row: ``doc_id``, the statistics,
    ``base_failed`` (fewer than 50 words, or more than half of the words in
    repeated windows), ``kept`` and ``distance``.  Texts that fail the fixed
    limits take no part in the estimates.  A null language or source is a
    group like any other.  Fewer than ``FEWEST_TEXTS`` texts in all are judged
    by the fixed limits only.
    """
    shared_root(docs.sparkSession)
    language, source = (F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = (text_statistics(docs.select("doc_id", "text", F.concat_ws("\n", language, source).alias("group"),
                                        language.alias("language"), F.lit("").alias("corpus")))
            .select("doc_id", "group", "language", "corpus", *counts,
                    ((F.col("n_words") < FEWEST_WORDS)
                     | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"))
            .withColumn("length", F.log(F.col("n_words") + 1.0))
            .withColumn("word_size", F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1.0))
            .withColumn("symbols", F.log1p(10.0 * F.col("n_symbols") / F.greatest("n_words", F.lit(1))))
            .withColumn("repeats", F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))))
            .checkpoint())
    judged = robust_distances(rows.where("not base_failed"), ("language", "corpus")).select(
        "doc_id", *counts, "base_failed", (F.col("distance") <= LIMIT).alias("kept"), "distance")
    return judged.union(rows.where("base_failed").select(
        "doc_id", *counts, "base_failed", F.lit(False), F.lit(None).cast("double")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every row of ``documents``."""
    return judge_quality(read_input(spark, sf_dir, "documents"))
