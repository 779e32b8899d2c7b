"""Toxicity of texts by two language models, one per class of labelled documents.

The models spell words: each gives the chance of the next letter after the
letters of the word so far.  Each count is lowered by ``DISCOUNT``, and what
that frees is dealt out by the frequencies of both classes together after the
same letters, so rare spellings speak for neither side.  Stems with many endings
and words never seen whole are recognised by their beginnings.  Contexts end with
the word: phrases of ordinary words give no evidence.

Toxic texts are mostly ordinary language with a few expressions of their own.
A word therefore weighs in as a mixture, ``TOXIC_SHARE`` of it from the toxic
model, and a document's evidence is the mean over its words.  A logistic curve,
fitted on labelled documents that the compared model has not seen, turns the
evidence into a score between 0 and 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import prefix_hashes
from tidemark.session import new_work_dir, shared_root
from tidemark.sources.inputs import read_input

DISCOUNT = 2
TOXIC_SHARE = 0.001
# A document is called toxic from this score on.
THRESHOLD = 0.3
HELD_OUT, CALIBRATION = 2, 3


def fold(doc_id: Column) -> Column:
    """One of four parts of the documents, fixed by their id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4))


CELLS = ("ordinary", "toxic", "ordinary_apart", "toxic_apart")


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of every word per batch: by class, apart for the calibration part."""
    for batch in batches:
        found = [Counter() for _ in CELLS]
        for text, toxic, apart in zip(batch["text"], batch["toxic"], batch["apart"]):
            if text:
                found[2 * int(apart) + int(toxic)].update(text.encode("utf-8", "surrogatepass").lower().split())
        words = list(set().union(*found))
        yield pd.DataFrame({"word": words, **{c: [n[w] for w in words] for c, n in zip(CELLS, found)}})


def _count_spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same counts for every beginning of the words."""
    for batch in batches:
        spelling, before = prefix_hashes(b" ".join(batch["word"]).decode("utf-8", "surrogatepass"))
        word = np.cumsum(before == 0) - 1
        keys, first, where = np.unique(spelling, return_index=True, return_inverse=True)
        yield pd.DataFrame({"spelling": keys.view(np.int64), "before": before[first].view(np.int64), **{
            c: np.bincount(where, batch[c].to_numpy()[word], len(keys)).astype(np.int64) for c in CELLS}})


def _class_ratios(counts: DataFrame, toxic: Column, ordinary: Column) -> DataFrame:
    """log(toxic / ordinary) chance of each spelling's last letter, where toxic
    texts hold the spelling more often than the discount."""
    counts = counts.select("spelling", "before", toxic.alias("t"), ordinary.alias("o"))
    before = counts.groupBy("before").agg(
        F.sum("t").alias("all_t"), F.sum("o").alias("all_o"),
        F.sum(F.least("t", F.lit(DISCOUNT))).alias("rest_t"),
        F.sum(F.least("o", F.lit(DISCOUNT))).alias("rest_o"))
    shared = (F.col("t") + F.col("o")) / (F.col("all_t") + F.col("all_o"))

    def chance(n: str) -> Column:
        kept = F.greatest(F.col(n) - DISCOUNT, F.lit(0))
        return F.when(F.col(f"all_{n}") > 0, (kept + F.col(f"rest_{n}") * shared)
                      / F.col(f"all_{n}")).otherwise(shared)
    return (counts.where(F.col("t") > DISCOUNT).join(before, "before")
            .select("spelling", F.log(chance("t") / chance("o")).alias("ratio")))


Model = tuple[np.ndarray, np.ndarray]


def _entries(ratios: DataFrame) -> Model:
    """All spellings in ascending order, and their ratios."""
    rows = ratios.toPandas()
    keys = rows["spelling"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["ratio"].to_numpy(dtype=np.float32)[order]


class RatioTable:
    """Looks up the ratios of spellings; the leading bits of a spelling tell where to start."""

    def __init__(self, entries: Model) -> None:
        # The last entry ends every search.
        self.keys = np.append(entries[0], np.uint64(2**64 - 1))
        self.ratios = np.append(entries[1], np.float32(0))
        bits = len(self.keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(2**bits, dtype=np.uint64) << self.shift)

    def __call__(self, spelling: np.ndarray) -> np.ndarray:
        """The ratio of each spelling; 0 for those not in the table."""
        at = self.first[spelling >> self.shift]
        behind = np.flatnonzero(self.keys[at] < spelling)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < spelling[behind]]
        return np.where(self.keys[at] == spelling, self.ratios[at], 0)


def text_evidence(text: str | None, models: list[RatioTable]) -> list[float]:
    """Mean log-likelihood ratio per word under each model; 0 without words."""
    spelling, before = prefix_hashes(text)
    if not len(spelling):
        return [0.0] * len(models)
    starts = np.flatnonzero(before == 0)
    out = []
    for ratios in models:
        word = np.add.reduceat(ratios(spelling), starts)
        out.append(float(np.log1p(TOXIC_SHARE * np.expm1(np.clip(word, -30, 30))).mean()))
    return out


def _evidence(models) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only the entries travel; each task lays out its own tables.
        tables = [RatioTable(m) for m in models.value]
        for batch in batches:
            both = np.array([text_evidence(text, tables) for text in batch["text"]],
                            dtype=float).reshape(-1, 2)
            out = batch.drop(columns="text")
            yield out.assign(evidence=both[:, 0], evidence_apart=both[:, 1])
    return score


def fit_logistic(x: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through counts of both labels at ``x``.

    One pseudo-count of each label at either end keeps the slope finite when
    the labels are perfectly separated or one of them is missing.
    """
    x = np.concatenate([x, [-12.0, 0.0]])
    ones, zeros = np.concatenate([ones, [0, 1]]), np.concatenate([zeros, [1, 0]])
    features = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.array([1.0, 5.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (ones - (ones + zeros) * p) - 0.01 * weights
        hessian = (features * ((ones + zeros) * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


# Blocks of the filter below.  At 16 bytes each this bounds what is broadcast to some 10 MB.
MOST_BLOCKS = 2**19


def _likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without nearly all of those whose ``doc_id`` is not in ``wanted``; none that is gets lost.

    A Bloom filter of the wanted ids, kept as a table of 64-bit blocks, drops
    rows before they are shuffled.  The join that follows removes what it lets
    through by mistake; with more ids than the filter is made for, that is more.
    """
    blocks = min(MOST_BLOCKS, max(1, wanted.count() // 4))
    spread = F.xxhash64("doc_id")
    block = F.pmod(F.shiftright(spread, 24), F.lit(blocks))
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(xxhash64(doc_id), {at}) & 63 as int))" for at in (0, 6, 12, 18)))
    known = wanted.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_bits"))
    return (rows.withColumn("_at", block).withColumn("_own", bits)
            .join(F.broadcast(known), (F.col("_at") == F.col("_block"))
                  & (F.col("_bits").bitwiseAND(F.col("_own")) == F.col("_own")), "left_semi").drop("_at", "_own"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learn from the labelled ones outside the held-out part.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; null means unlabelled, and 1 wins if a document is
    labelled twice).  Returns one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` and ``predicted``.  Null and blank texts carry no
    evidence and get the curve's lowest score.  Without any usable label all
    texts do.
    """
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = (labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").cast("int").alias("toxic"))
             .where(fold(F.col("doc_id")) != HELD_OUT))
    counts = (_likely_in(texts, known).join(known, "doc_id")
              .select("text", "toxic", (fold(F.col("doc_id")) == CALIBRATION).alias("apart"))
              .mapInPandas(_count_words, f"word binary, {', '.join(f'{c} int' for c in CELLS)}")
              # Words that start alike meet in one partition, so most spellings are summed there.
              .withColumn("head", F.substring("word", 1, 3)).repartition("head")
              .groupBy("head", "word").agg(*[F.sum(c).alias(c) for c in CELLS]).drop("head")
              .mapInPandas(_count_spellings, f"spelling long, before long, {', '.join(f'{c} long' for c in CELLS)}")
              .groupBy("spelling", "before").agg(*[F.sum(c).alias(c) for c in CELLS]))
    folder = new_work_dir(spark, "spellings")
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)
    whole = _entries(_class_ratios(counts, F.col("toxic") + F.col("toxic_apart"),
                                       F.col("ordinary") + F.col("ordinary_apart")))
    part = _entries(_class_ratios(counts, F.col("toxic"), F.col("ordinary")))
    models = spark.sparkContext.broadcast([whole, part])
    scored = texts.mapInPandas(
        _evidence(models), "doc_id long, evidence double, evidence_apart double").checkpoint()

    def level(evidence: str) -> Column:
        return F.log(F.greatest(F.col(evidence), F.lit(0.0)) + 1e-5)
    seen = (scored.join(known, "doc_id").where(fold(F.col("doc_id")) == CALIBRATION)
            .groupBy(F.round(level("evidence_apart"), 1).alias("x"))
            .agg(F.sum("toxic").alias("ones"), F.sum(1 - F.col("toxic")).alias("zeros")).toPandas())
    slope, intercept = fit_logistic(*(seen[c].to_numpy(dtype=float) for c in ("x", "ones", "zeros")))
    score = 1 / (1 + F.exp(-(level("evidence") * slope + intercept)))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False))
                         .alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from ``labels``."""
    return score_toxicity(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))
