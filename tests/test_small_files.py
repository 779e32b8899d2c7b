"""Files of the message table hold little besides their rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidemark.sources.lake import MESSAGE_TABLE_LAYOUT, writer_options


def test_bloom_filters_are_as_small_as_their_file(spark, tmp_path):
    rows = spark.range(500, numPartitions=1).select(F.col("id").alias("clientId"), (F.col("id") % 7).alias("processId"))
    rows.write.options(**writer_options(MESSAGE_TABLE_LAYOUT)).parquet(str(tmp_path / "t"))
    file, = [str(p) for p in (tmp_path / "t").glob("*.parquet")]
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = sum(group.column(i).total_compressed_size for i in range(group.num_columns))
    # Both filters are there: some KB, not the 64 KB each that one for a large file takes.
    assert columns + 2_000 < os.path.getsize(file) < columns + 20_000
