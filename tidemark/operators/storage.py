"""Reports over a listing of table data files, and compaction planning.

A listing row describes one data or delete file.  A file listed twice,
identically, counts once (rows sharing a file_path are copies).  All reports
are grouped aggregations with map-side combining; the one sequential step,
first-fit-decreasing bin packing, runs per table partition over two numeric
columns only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import pickle_by_value

DATA = "DATA"
POSITION_DELETES = "POSITION_DELETES"
EQUALITY_DELETES = "EQUALITY_DELETES"
DELETE_CONTENTS = (POSITION_DELETES, EQUALITY_DELETES)

# Compaction defaults: the message table's target and the engine defaults
# used when a spec leaves them unset.
MESSAGE_TABLE_TARGET_BYTES = 512_000
DEFAULT_TARGET_BYTES = 536_870_912
DEFAULT_OPEN_FILE_COST = 4_194_304

_PART = ["table_name", "partition_value"]


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per file path (copies of a listing row collapse).

    Copies are identical, so all columns are compared and filters on any of
    them still reach the scan.
    """
    return listing.distinct()


def _is_data() -> F.Column:
    return F.col("content") == DATA


def live_data_files(files: DataFrame) -> DataFrame:
    """DATA files holding at least one record."""
    return files.where(_is_data() & (F.col("record_count") > 0))


def file_inventory(files: DataFrame) -> DataFrame:
    """DATA files with rows: path, table, partition, record count and size."""
    return live_data_files(files).select("file_path", "table_name", "partition_value",
                                         "record_count", "file_size_bytes")


def compaction_plan(files: DataFrame, target_bytes: int = MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Per table partition: live data files and bytes in, files out at the target."""
    return (live_data_files(files).groupBy(*_PART)
            .agg(F.count(F.lit(1)).alias("files_before"),
                 F.sum("file_size_bytes").alias("total_bytes"),
                 F.sum("record_count").alias("total_records"))
            .withColumn("files_after", F.greatest(
                F.ceil(F.col("total_bytes") / F.lit(target_bytes)), F.lit(1)).cast("bigint")))


def small_file_report(files: DataFrame, target_bytes: int = MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Per table: DATA files below the target and the bytes they hold."""
    small = F.col("file_size_bytes") < target_bytes
    return (files.where(_is_data()).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(small, 1)).alias("n_small"),
                 F.coalesce(F.sum(F.when(small, F.col("file_size_bytes"))), F.lit(0))
                 .cast("bigint").alias("small_bytes"))
            .withColumn("small_share", (F.col("n_small") / F.col("n_files")).cast("double")))


def table_storage_summary(files: DataFrame) -> DataFrame:
    """Per table: data and delete files, bytes, rows, partitions, add times."""
    return (files.groupBy("table_name")
            .agg(F.count(F.when(_is_data(), 1)).alias("data_files"),
                 F.count(F.when(F.col("content").isin(*DELETE_CONTENTS), 1)).alias("delete_files"),
                 F.sum("file_size_bytes").alias("total_bytes"),
                 F.coalesce(F.sum(F.when(_is_data(), F.col("record_count"))), F.lit(0))
                 .cast("bigint").alias("data_records"),
                 (F.countDistinct("partition_value")
                  + F.max(F.col("partition_value").isNull().cast("int"))).cast("bigint")
                 .alias("n_partitions"),
                 F.min("added_at").alias("first_added"), F.max("added_at").alias("last_added")))


def partition_storage_skew(files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest partitions by bytes: a distributed take-ordered."""
    order = [F.desc("total_bytes"), F.asc("table_name"), F.asc_nulls_last("partition_value")]
    top = (files.groupBy(*_PART)
           .agg(F.sum("file_size_bytes").alias("total_bytes"), F.count(F.lit(1)).alias("n_files"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "table_name", "partition_value", "total_bytes", "n_files")


def duplicate_file_listings(listing: DataFrame) -> DataFrame:
    """File paths listed more than once."""
    return (listing.groupBy("file_path")
            .agg(F.max("table_name").alias("table_name"), F.count(F.lit(1)).alias("n_listings"))
            .where(F.col("n_listings") > 1))


def files_added_per_load(files: DataFrame) -> DataFrame:
    """Per table and load: files, bytes and data rows added."""
    return (files.groupBy("table_name", "load_id")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("file_size_bytes").alias("total_bytes"),
                 F.coalesce(F.sum(F.when(_is_data(), F.col("record_count"))), F.lit(0))
                 .cast("bigint").alias("data_records")))


def delete_file_ratio(files: DataFrame) -> DataFrame:
    """Per table with data: delete files by kind and their share of bytes."""
    is_delete = F.col("content").isin(*DELETE_CONTENTS)
    return (files.groupBy("table_name")
            .agg(F.count(F.when(_is_data(), 1)).alias("n_data"),
                 F.count(F.when(F.col("content") == POSITION_DELETES, 1)).alias("n_position_deletes"),
                 F.count(F.when(F.col("content") == EQUALITY_DELETES, 1)).alias("n_equality_deletes"),
                 F.coalesce(F.sum(F.when(is_delete, F.col("file_size_bytes"))), F.lit(0))
                 .cast("bigint").alias("delete_bytes"),
                 F.sum("file_size_bytes").alias("_total"))
            .where(F.col("n_data") > 0)
            .withColumn("delete_byte_share", (F.col("delete_bytes") / F.col("_total")).cast("double"))
            .drop("_total"))


def catalog_file_coverage(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Tables in the catalog or the listing, with whether and how many files."""
    per_table = (files.groupBy("table_name")
                 .agg(F.count(F.lit(1)).alias("n_files"),
                      F.sum("file_size_bytes").alias("total_bytes")))
    known = catalog.select("table_name", F.lit(True).alias("in_catalog"))
    return (known.join(per_table, "table_name", "full_outer")
            .select("table_name", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.col("n_files").isNotNull().alias("has_files"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes")))


# --- first-fit decreasing --------------------------------------------------

def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item (1-based, in opening order) and each bin's final total.

    ``sizes`` must already be in packing order (largest first).  A max
    segment tree over the bins' remaining room finds the first bin that fits
    in O(log n), so a partition with many files packs in O(n log n).
    """
    n = len(sizes)
    size = 1
    while size < max(n, 1):
        size *= 2
    tree = np.full(2 * size, -1, dtype=np.int64)  # remaining room; -1 = bin not open
    bins = np.zeros(n, dtype=np.int64)
    opened = 0
    for i in range(n):
        need = int(sizes[i])
        if tree[1] >= need:
            node = 1
            while node < size:
                node = 2 * node if tree[2 * node] >= need else 2 * node + 1
            slot = node - size
        else:
            slot = opened
            opened += 1
            node = slot + size
            tree[node] = capacity
        tree[node] -= need
        bins[i] = slot
        node //= 2
        while node:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
            node //= 2
    totals = np.bincount(bins, weights=sizes, minlength=opened).astype(np.int64)
    return bins + 1, totals[bins]


def compaction_bin_packing(files: DataFrame, target_bytes: int = MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Assign each small data file of a partition to an output file by
    first-fit decreasing under ``target_bytes``.

    Packing is sequential within one table partition, so each partition is
    one ``applyInPandas`` group holding only (path, size) of its small files.
    """
    candidates = (live_data_files(files).where(F.col("file_size_bytes") < target_bytes)
                  .select(*_PART, "file_path", "file_size_bytes"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["file_size_bytes", "file_path"], ascending=[False, True])
        sizes = group["file_size_bytes"].to_numpy(dtype=np.int64)
        bin_no, bin_bytes = first_fit_decreasing(sizes, target_bytes)
        return pd.DataFrame({"file_path": group["file_path"].to_numpy(),
                             "table_name": group["table_name"].to_numpy(),
                             "partition_value": group["partition_value"].to_numpy(),
                             "bin_no": bin_no.astype(np.int32),
                             "bin_bytes": bin_bytes})

    schema = ("file_path string, table_name string, partition_value string, bin_no int, "
              "bin_bytes bigint")
    pickle_by_value(__name__)
    return candidates.groupBy(*_PART).applyInPandas(pack, schema)
