"""Keyed tables that are kept up to date by merges, in buckets that split as they grow.

A row's bucket is a beginning of its key's hash, written in bits.  A merge reads
and writes only the buckets that hold one of its keys, as files of a new version
folder.  A bucket that has grown beyond its size is written as several, with one
or more bits added to its name, so that a task never rewrites more than a set
number of rows, however large the tables get.  A bucket is in force until a later
version writes it again or splits it, which the names alone tell.

Files are written aside and renamed together: readers see all of a version or
nothing, and a version that is there is not written again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.model import extended_schema
from tidemark.session import is_folder, path_has_entries
from tidemark.sources.lake import folder_beside, publish_folder

MAX_ROWS = 1_000_000
_BITS = 64


class KeyedStore:
    """Tables below ``path`` with one row per ``keys``, which are never null.

    ``table`` names the key column that tells tables apart; each has buckets of
    its own.  ``schema`` is that of the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], table: str | None = None,
                 max_rows: int = MAX_ROWS):
        self.spark, self.path, self.schema, self.keys, self.max_rows = spark, path, schema, keys, max_rows
        self.table = F.col(table) if table else F.lit("rows")

    def buckets(self, up_to: int | None = None) -> dict[str, int]:
        """Buckets in force after version ``up_to`` (or the newest), and the version that wrote each.

        They are metadata: at most one for every ``max_rows`` / 4 rows or so."""
        if not path_has_entries(self.spark, self.path):
            return {}
        files = self._files() if up_to is None else self._files().where(F.col("version") <= up_to)
        listed = files.groupBy("bucket").agg(F.max("version").alias("version"))
        newest = {r.bucket: r.version for r in listed.collect()}
        # What was split stays so: a bucket is out of force once any longer name begins with its own.
        split = {bucket[:end] for bucket in newest for end in range(bucket.rindex("@") + 1, len(bucket))}
        return {b: v for b, v in newest.items() if b not in split}

    def _files(self) -> DataFrame:
        full = extended_schema(self.schema, ("version", "long"), ("bucket", "string"))
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def _rows(self, buckets: dict[str, int]) -> DataFrame:
        """Rows of some buckets; the filter is on partition values, so no other file is read."""
        wanted = [f"{version}/{bucket}" for bucket, version in buckets.items()]
        # A row without a key keeps the place of a bucket that holds none.
        return self._files().where(F.concat_ws("/", "version", "bucket").isin(wanted)).where(
            F.col(self.keys[0]).isNotNull())

    def read(self, up_to: int | None = None) -> DataFrame:
        """All rows as they stood after version ``up_to`` (or the newest), with the ``version`` that wrote them."""
        buckets = self.buckets(up_to)
        if not buckets:
            return self.spark.createDataFrame([], extended_schema(self.schema, ("version", "long")))
        return self._rows(buckets).drop("bucket")

    def _placed(self, rows: DataFrame, buckets: dict[str, int]) -> DataFrame:
        """``rows`` with the bucket in force that takes their key."""
        first = F.concat(self.table, F.lit("@"))
        if not buckets:
            return rows.withColumn("bucket", first)
        tables = {b[:b.rindex("@") + 1] for b in buckets}
        depths = sorted({len(b) - b.rindex("@") - 1 for b in buckets})
        names = F.array(*[F.concat(first, F.substring(self._hash(), 1, depth)) for depth in depths])
        in_force = self.spark.createDataFrame([(b,) for b in buckets], "bucket string")
        return (rows.where(first.isin(list(tables))).withColumn("bucket", F.explode(names))
                .join(in_force, "bucket", "left_semi")
                .unionByName(rows.where(~first.isin(list(tables))).withColumn("bucket", first)))

    def _hash(self) -> Column:
        return F.lpad(F.bin(F.xxhash64(*self.keys)), _BITS, "0")

    def merge(self, version: int, changes: DataFrame, result: Callable[[Column, Column], Column]) -> None:
        """Merge ``changes``, one row per key, into the tables as ``version``.

        ``result`` gets the stored row and the change of a key as structs, either
        of them null if there is none, and gives the struct to store, or null for none.
        """
        if is_folder(self.spark, f"{self.path}/version={version}"):
            return
        buckets = self.buckets(version - 1)
        new = self._placed(changes, buckets).select("bucket", *self.keys, F.struct(*changes.columns).alias("_new")).persist()
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        known = {b: buckets[b] for b in touched if b in buckets}
        old = (self._rows(known) if known else self.spark.createDataFrame(
            [], extended_schema(self.schema, ("bucket", "string"))))
        old = old.select("bucket", *self.keys, F.struct(*self.schema.names).alias("_old"))
        rows = (old.join(new, ["bucket", *self.keys], "full_outer")
                .select("bucket", result(F.col("_old"), F.col("_new")).alias("_row")).where("_row is not null")
                .select("bucket", "_row.*").persist())
        self._publish(version, self._split(rows, touched))
        rows.unpersist()
        new.unpersist()

    def _split(self, rows: DataFrame, touched: list[str]) -> DataFrame:
        """Rows in buckets of half the largest size on average, with a row without key for each bucket."""
        sizes = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
        more = {b: math.ceil(math.log2(2 * sizes[b] / self.max_rows)) if sizes.get(b, 0) > self.max_rows else 0
                for b in touched}
        plan = self.spark.createDataFrame(list(more.items()), "bucket string, _more int")
        bits = F.substr(self._hash(), F.length(F.substring_index("bucket", "@", -1)) + 1, F.col("_more"))
        spread = rows.join(plan, "bucket").withColumn("bucket", F.concat("bucket", bits)).drop("_more")
        every = plan.select("bucket", "_more", F.explode(F.expr("sequence(0L, shiftleft(1L, _more) - 1)")).alias("_i")).select(
            F.concat("bucket", F.when(F.col("_more") > 0, F.expr("lpad(bin(_i), _more, '0')")).otherwise("")).alias("bucket"))
        return spread.unionByName(every, allowMissingColumns=True)

    def _publish(self, version: int, rows: DataFrame) -> None:
        target = f"{self.path}/version={version}"
        aside = folder_beside(target)
        rows.select(*self.schema.names, "bucket").repartition("bucket").write.partitionBy("bucket").parquet(aside)
        publish_folder(self.spark, aside, target)
