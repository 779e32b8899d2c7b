"""Jobs over the data-file listing of lake tables and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import storage as S
from tidemark.sources import inputs


def listing(spark: SparkSession, root: str) -> DataFrame:
    """The raw data-file listing."""
    return inputs.read_input(spark, root, inputs.DATA_FILES)


def files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct files (a file listed twice, identically, counts once)."""
    return S.distinct_files(listing(spark, root))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Live data files of every table."""
    return S.file_inventory(files(spark, root))


def compaction_plan(spark: SparkSession, root: str,
                    target_bytes: int = S.MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Small-file compaction plan per table partition."""
    return S.compaction_plan(files(spark, root), target_bytes)


def compaction_bin_packing(spark: SparkSession, root: str,
                           target_bytes: int = S.MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Output file of each small data file by first-fit decreasing."""
    return S.compaction_bin_packing(files(spark, root), target_bytes)


def small_file_report(spark: SparkSession, root: str,
                      target_bytes: int = S.MESSAGE_TABLE_TARGET_BYTES) -> DataFrame:
    """Small data files per table."""
    return S.small_file_report(files(spark, root), target_bytes)


def table_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Storage summary per table."""
    return S.table_storage_summary(files(spark, root))


def partition_storage_skew(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest table partitions by bytes."""
    return S.partition_storage_skew(files(spark, root), k=20)


def duplicate_file_listings(spark: SparkSession, root: str) -> DataFrame:
    """Files the listing reports more than once."""
    return S.duplicate_file_listings(listing(spark, root))


def files_added_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rows each load added per table."""
    return S.files_added_per_load(files(spark, root))


def delete_file_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Delete-file build-up per table."""
    return S.delete_file_ratio(files(spark, root))


def catalog_file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tables without files and files of unknown tables."""
    catalog = inputs.read_input(spark, root, inputs.CATALOG_TABLES)
    return S.catalog_file_coverage(catalog, files(spark, root))


# Reference SQL (DuckDB) for these jobs, over the listing registered as a view.
_FILES = "WITH f AS (SELECT DISTINCT * FROM data_files)\n"

FILE_INVENTORY_SQL = _FILES + """
SELECT file_path, table_name, partition_value, record_count, file_size_bytes
FROM f WHERE content = 'DATA' AND record_count > 0
"""

COMPACTION_PLAN_SQL = _FILES + """
SELECT table_name, partition_value, count(*) AS files_before, sum(file_size_bytes) AS total_bytes,
       sum(record_count) AS total_records,
       greatest(ceil(sum(file_size_bytes) / 512000.0), 1)::BIGINT AS files_after
FROM f WHERE content = 'DATA' AND record_count > 0
GROUP BY table_name, partition_value
"""

SMALL_FILE_REPORT_SQL = _FILES + """
SELECT table_name, count(*) AS n_files,
       count(*) FILTER (WHERE file_size_bytes < 512000) AS n_small,
       coalesce(sum(file_size_bytes) FILTER (WHERE file_size_bytes < 512000), 0) AS small_bytes,
       (count(*) FILTER (WHERE file_size_bytes < 512000))::DOUBLE / count(*) AS small_share
FROM f WHERE content = 'DATA' GROUP BY table_name
"""

TABLE_STORAGE_SUMMARY_SQL = _FILES + """
SELECT table_name,
       count(*) FILTER (WHERE content = 'DATA') AS data_files,
       count(*) FILTER (WHERE content IN ('POSITION_DELETES', 'EQUALITY_DELETES')) AS delete_files,
       sum(file_size_bytes) AS total_bytes,
       coalesce(sum(record_count) FILTER (WHERE content = 'DATA'), 0) AS data_records,
       count(DISTINCT coalesce(partition_value, '<null>')) AS n_partitions,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM f GROUP BY table_name
"""

PARTITION_STORAGE_SKEW_SQL = _FILES + """
SELECT row_number() OVER (ORDER BY total_bytes DESC, table_name, partition_value NULLS LAST)::INT AS rank,
       table_name, partition_value, total_bytes, n_files
FROM (SELECT table_name, partition_value, sum(file_size_bytes) AS total_bytes, count(*) AS n_files
      FROM f GROUP BY ALL)
ORDER BY rank LIMIT 20
"""

DUPLICATE_FILE_LISTINGS_SQL = """
SELECT file_path, any_value(table_name) AS table_name, count(*) AS n_listings
FROM data_files GROUP BY file_path HAVING count(*) > 1
"""

FILES_ADDED_PER_LOAD_SQL = _FILES + """
SELECT table_name, load_id, count(*) AS n_files, sum(file_size_bytes) AS total_bytes,
       coalesce(sum(record_count) FILTER (WHERE content = 'DATA'), 0) AS data_records
FROM f GROUP BY table_name, load_id
"""

DELETE_FILE_RATIO_SQL = _FILES + """
SELECT table_name,
       count(*) FILTER (WHERE content = 'DATA') AS n_data,
       count(*) FILTER (WHERE content = 'POSITION_DELETES') AS n_position_deletes,
       count(*) FILTER (WHERE content = 'EQUALITY_DELETES') AS n_equality_deletes,
       coalesce(sum(file_size_bytes) FILTER (WHERE content <> 'DATA'), 0) AS delete_bytes,
       coalesce(sum(file_size_bytes) FILTER (WHERE content <> 'DATA'), 0)::DOUBLE
           / sum(file_size_bytes) AS delete_byte_share
FROM f GROUP BY table_name HAVING count(*) FILTER (WHERE content = 'DATA') > 0
"""

CATALOG_FILE_COVERAGE_SQL = _FILES + """
, t AS (SELECT table_name, count(*) AS n_files, sum(file_size_bytes) AS total_bytes
        FROM f GROUP BY table_name)
SELECT coalesce(c.table_name, t.table_name) AS table_name, c.table_name IS NOT NULL AS in_catalog,
       t.table_name IS NOT NULL AS has_files, coalesce(t.n_files, 0) AS n_files,
       coalesce(t.total_bytes, 0) AS total_bytes
FROM catalog_tables c FULL OUTER JOIN t ON c.table_name = t.table_name
"""
