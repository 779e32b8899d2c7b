"""Running aggregates along a long ordered sequence without a single-task window.

A window ``partitionBy(p).orderBy(o)`` sends every row of ``p`` to one task.
When ``p`` has few values (topic partitions, loads) each task would sort a
large share of the data.  Here the order column is cut into fixed blocks:
per-block aggregates form a small table whose prefix is computed with an
ordinary window, and the running value inside a block only ever sees one
block's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Consecutive order values per block.
BLOCK_SIZE = 1 << 16


def running_max_before(df: DataFrame, partition_cols: list[str], order_col: str,
                       value_col: str, out: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the max of ``value_col`` over rows of the same partition
    with a smaller ``order_col`` (null for the first row).

    ``order_col`` must be an integer column, unique within a partition.  The
    input is shuffled once, by (partition, block): the running maximum inside
    the block and the block's own maximum are windows over that one
    exchange; the maxima of earlier blocks come from the small table of
    block maxima and are joined back on the same keys.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    block = Window.partitionBy(*partition_cols, "_blk")
    rows = (df.withColumn("_blk", blk)
            .withColumn("_inblock", F.max(value_col).over(
                block.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_bmax", F.max(value_col).over(block)))
    prior = (rows.groupBy(*partition_cols, "_blk").agg(F.max("_bmax").alias("_bmax"))
             .withColumn("_prior", F.max("_bmax").over(
                 Window.partitionBy(*partition_cols).orderBy("_blk")
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .select(*partition_cols, "_blk", "_prior"))
    return (rows.join(prior, [*partition_cols, "_blk"], "left")
            .withColumn(out, F.greatest("_prior", "_inblock"))
            .drop("_blk", "_prior", "_inblock", "_bmax"))
