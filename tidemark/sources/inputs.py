"""Reading the raw input tables of a lake: one Parquet dataset per table.

Every input lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Readers only declare the scan; column pruning and filters are left to
Catalyst, which pushes them into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "topic_records"
OFFSET_COMMITS = "offset_commits"
LANDED_LINES = "landed_lines"
LEGACY_ROWS = "legacy_rows"
CHANGE_LOG = "change_log"
DATA_FILES = "data_files"
CATALOG_TABLES = "catalog_tables"
TABLE_SPECS = "table_specs"


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one input table."""
    return spark.read.parquet(table_path(root, name))
