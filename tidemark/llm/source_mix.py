"""Mix documents so that each source supplies its target share of words.

Every document has a fixed random place (a hash of its id).  A source's extra
words come from its documents below a threshold place.  The threshold is found
from histograms: words summed by source and hash bucket show in which bucket
the target falls, and only that bucket is divided further, so documents are
never sorted and rerunning gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root
from tidemark.sources.inputs import read_input

WORD = r"[^\x20\x09-\x0D]+"
# No source gives more than this many times its own words.
MOST_REPEATS = 3
# A place has 60 bits; each histogram divides a bucket by the next 12.
PLACE_BITS, BUCKET_BITS = 60, 12


def source_targets(sizes: DataFrame, weight: Column, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Targets that share the sum of all sizes by weight, within each source's limit.

    ``sizes`` has one row per ``source`` with ``source_size``.  A source whose
    share exceeds ``most_repeats`` times its size gets that much; what it
    leaves is shared among the others by weight.  Sources reach their limits
    in the order of limit per weight, so one pass in that order settles all.
    """
    # One row per source, so a single window over all of them stays small.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sizes = (sizes.withColumn("weight", weight)
             .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size"))
             .withColumn("left", F.sum("source_size").over(everything) + F.col("limit")
                         - F.sum("limit").over(by_limit))
             .withColumn("share", F.col("left") * F.col("weight")
                         / (F.sum("weight").over(everything) + F.col("weight")
                            - F.sum("weight").over(by_limit)))
             .withColumn("open", F.col("share") < F.col("limit")))
    # All sources from the first one below its limit on share at the same rate.
    rate = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"),
                                                F.col("share") / F.col("weight")).alias("r"))
                 ).over(everything)["col2"]
    return sizes.select("source", "source_size",
                        F.when(F.col("open"), F.least("limit", rate * F.col("weight")))
                        .otherwise(F.col("limit")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken and the place below
    which they are taken once more."""
    wanted = targets.select(
        "key", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                       .otherwise(0)).alias("copies"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("bucket"))
    along = Window.partitionBy("key").orderBy("bucket")
    found, shift = None, PLACE_BITS
    while shift > 0:
        inside = sized.join(wanted.select("key", "copies", "rest", F.col("bucket").alias("inside")), "key")
        inside = inside.where(F.shiftright("place", shift) == F.col("inside"))
        shift -= BUCKET_BITS
        summed = (inside.groupBy("key", "copies", "rest", F.shiftright("place", shift).alias("bucket"))
                  .agg(F.sum("size").alias("words"), F.min("place").alias("low"),
                       F.max("place").alias("high"))
                  .withColumn("before", F.sum("words").over(along) - F.col("words")))
        # The bucket in which the target falls: the last one that starts at or below it.
        edge = (summed.where("before <= rest").groupBy("key")
                .agg(F.max_by(F.struct("copies", (F.col("rest") - F.col("before")).alias("rest"), "bucket",
                                       "words", "low", "high"), "bucket").alias("edge"))
                .select("key", "edge.*").checkpoint())
        # One place left: take it if that comes nearer to the target.
        settled = edge.where("low = high").select(
            "key", "copies", (F.col("low") + (2 * F.col("rest") >= F.col("words")).cast("long"))
            .alias("below"))
        found = settled if found is None else found.union(settled)
        wanted = edge.where("low < high").select("key", "copies", "rest", "bucket")
        if wanted.isEmpty():
            break
    return found


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Sources in code-point order, null last, weigh 1, 2, 3 and so on
    in turns.  Returns one row per row of ``docs``: ``doc_id``, ``size`` (words,
    0 for a null text), ``source_size``, ``target`` and ``taken``.  Documents
    are taken whole, up to three times, so a source's words differ from its
    target by half a document at most; rows with the same ``doc_id`` are taken
    together.
    """
    shared_root(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long")),
                             64 - PLACE_BITS).alias("place")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = source_targets(sizes, (turn - 1) % 3 + 1).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source").checkpoint()
    plan = targets.join(_thresholds(sized, targets), "key")
    again = (F.col("place") < F.col("below")).cast("long")
    return sized.join(plan, "key").select("doc_id", "size", "source_size", "target",
                                          (F.col("size") * (F.col("copies") + again)).alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every row of ``documents`` to meet the sources' targets."""
    return mix_sources(read_input(spark, sf_dir, "documents"))
