"""Writing and reading lake tables: plain Parquet laid out by partition fields.

Tables are written with partition columns derived from the spec's
transforms, zstd compression and optional per-column Parquet bloom filters.
Reads always give the schema (so partition values such as ``'007'`` stay
text) and add the partition fields back as columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.partitioning import with_partition_fields


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table."""
    partition_fields: tuple[tuple[str, str], ...] = ()   # (source column, transform)
    compression: str = "zstd"
    bloom_filters: tuple[tuple[str, float], ...] = ()    # (column, false-positive rate)
    extra_options: dict = field(default_factory=dict)


# The message table: hourly partitions, bloom filters on the lookup columns.
MESSAGE_TABLE_LAYOUT = Layout(
    partition_fields=(("processedDatetime", "hour"),),
    bloom_filters=(("clientId", 0.01), ("processId", 0.1)),
)


def writer_options(layout: Layout) -> dict[str, str]:
    """Parquet writer options for a layout: compression and bloom filters."""
    opts = {"compression": layout.compression}
    for col, fpp in layout.bloom_filters:
        opts[f"parquet.bloom.filter.enabled#{col}"] = "true"
        opts[f"parquet.bloom.filter.fpp#{col}"] = str(fpp)
        # Candidates from 1 MB down to 2 KB, each half as large as the one before: a small file keeps a small filter.
        opts[f"parquet.bloom.filter.candidates.number#{col}"] = "10"
        # Parquet leaves the filter out where a dictionary holds all values.
        opts[f"parquet.enable.dictionary#{col}"] = "false"
    if layout.bloom_filters:
        # Filters grow with the values they hold instead of taking 1 MB each.
        opts["parquet.bloom.filter.adaptive.enabled"] = "true"
    opts.update(layout.extra_options)
    return opts


def write_table(df: DataFrame, path: str, layout: Layout, mode: str = "append") -> list[str]:
    """Write ``df`` laid out by ``layout``; returns the partition column names.

    Rows are rebalanced by partition value before the write: adaptive
    execution merges small partitions so each writes few files, and splits a
    large one (a busy hour, a hot type) over several tasks near the advisory
    partition size, so no single task writes a whole hot partition.
    """
    out, names = with_partition_fields(df, list(layout.partition_fields))
    if names:
        out = out.hint("rebalance", *names)
    # An overwrite replaces the whole location, also partitions the new rows do not have.
    w = out.write.mode(mode).options(**writer_options(layout)).option("partitionOverwriteMode", "static")
    if names:
        w = w.partitionBy(*names)
    w.parquet(path)
    return names


def publish_folder(spark: SparkSession, aside: str, target: str) -> None:
    """Make what was written ``aside`` visible as ``target`` in one step."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(aside).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path_of(target).getParent())
    # A rename onto a folder would put the new one inside it.
    if fs.exists(path_of(target)) or not fs.rename(path_of(aside), path_of(target)):
        raise FileExistsError(f"could not publish {target}")


def folder_beside(target: str) -> str:
    """A new folder next to ``target`` that readers of the parent folder do not see."""
    parent, _, _ = target.rstrip("/").rpartition("/")
    return f"{parent}/_writing-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, path: str, schema: StructType,
               partition_names: list[str] = ()) -> DataFrame:
    """Read a table written by :func:`write_table`, partition fields as text."""
    full = StructType(list(schema.fields) + [StructField(n, StringType(), True)
                                             for n in partition_names])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def create_table(spark: SparkSession, path: str, schema: StructType, layout: Layout = Layout()) -> None:
    """Create an empty table with ``schema`` at ``path`` (no rows, no files
    beyond the write's own markers); an existing table is left alone."""
    empty = spark.createDataFrame([], schema)
    write_table(empty, path, layout, mode="ignore")


def append_rows(df: DataFrame, path: str, layout: Layout = Layout()) -> None:
    """Append rows to the table at ``path``."""
    write_table(df, path, layout, mode="append")


def scan_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """All current rows of a table, by catalog name (``namespace.name``) or by
    location.  A location is read with ``schema`` when given, so a table that
    moved or whose files carry older types still reads under its declared
    schema."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", name_or_path).parquet(name_or_path)
