"""Delete rows from a table by rewriting only the files that hold them.

Each append or delete is a version folder.  A rewritten file lies below a folder
that names the file it replaces, so the names alone tell which files are in
force: all but those that a later version replaces.  Files without a deleted row
are neither read in full nor written again, and a version appears in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.partitioning import field_name, with_partition_fields
from tidemark.model import extended_schema
from tidemark.session import path_has_entries
from tidemark.sources.lake import Layout, folder_beside, publish_folder, writer_options

# The folder of files that replace none.
NONE = "none"


class RewritableTable:
    """A partitioned table at ``path``; the first column of ``schema`` is never null in a row."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, layout: Layout):
        self.spark, self.path, self.schema, self.layout = spark, path, schema, layout
        self.names = [field_name(source, transform) for source, transform in layout.partition_fields]

    def _files(self) -> DataFrame:
        full = extended_schema(self.schema, ("version", "integer"), ("replaces", "string"), *[(n, "string") for n in self.names])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def _in_force(self) -> DataFrame:
        """Rows of the files in force, with the ``file`` that holds them."""
        files = self._files()
        # One name per rewritten file.  As literals they keep those files from being read.
        replaced = [r[0] for r in files.select("replaces").distinct().collect() if r[0] != NONE]
        rows = files.where(~F.col("_metadata.file_name").isin(replaced)) if replaced else files
        # A row without key stands for a file whose rows are all gone.
        return (rows.where(F.col(self.schema.names[0]).isNotNull())
                .select(*self.schema.names, *self.names, F.col("_metadata.file_name").alias("file")))

    def read(self) -> DataFrame:
        """All rows, with the partition columns as text."""
        return self._in_force().drop("file")

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as a new version."""
        rows, _ = with_partition_fields(rows, list(self.layout.partition_fields))
        self._publish(rows.withColumn("replaces", F.lit(NONE)).hint("rebalance", *self.names))

    def delete(self, condition: Column) -> int:
        """Delete all rows for which ``condition`` is true; returns the number of files written again.

        The search for them is an ordinary scan, so partitions, statistics and
        Bloom filters keep it from most files.  Nothing to delete changes nothing.
        """
        rows = self._in_force()
        hit = [r[0] for r in rows.where(condition).select("file").distinct().collect()]
        if hit:
            # One task a file, each no larger than the file was.
            touched = rows.where(F.col("file").isin(hit))
            left = touched.where(~F.coalesce(condition, F.lit(False))).withColumnRenamed("file", "replaces")
            gone = self.spark.createDataFrame([(name,) for name in hit], "replaces string")
            self._publish(left.unionByName(gone, allowMissingColumns=True).repartition(len(hit), "replaces"))
        return len(hit)

    def _publish(self, rows: DataFrame) -> None:
        version = 0
        if path_has_entries(self.spark, self.path):
            version = (self._files().agg(F.max("version")).first()[0] or 0) + 1
        target = f"{self.path}/version={version}"
        aside = folder_beside(target)
        (rows.select(*self.schema.names, "replaces", *self.names).write.options(**writer_options(self.layout))
         .partitionBy("replaces", *self.names).parquet(aside))
        publish_folder(self.spark, aside, target)
