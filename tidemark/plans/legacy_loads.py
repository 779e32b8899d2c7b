"""Jobs that load rows exported from an older table layout.

The export has ``id, type, message, datetime, processId INT, clientId INT,
qty INT, score FLOAT, note, seen``.  The jobs load it into the canonical
message table, into the six-column script table, rebuild a table from the
message model, and read it under evolved specs.  Every job is one projection
over the export; the ones that write use the shared work area.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tidemark.operators import evolution as E
from tidemark.operators.reconcile import Catalog, Table, rebuild
from tidemark.sources import inputs
from tidemark.sources.lake import append_rows, create_table
from tidemark.session import new_work_dir

LOG = logging.getLogger(__name__)

# Canonical message table: only id is required.
CANONICAL_SPEC = [
    E.Column("id", "bigint", True), E.Column("type", "string"), E.Column("message", "string"),
    E.Column("rawDatetime", "string"), E.Column("processId", "bigint"),
    E.Column("clientId", "bigint"), E.Column("processedDatetime", "timestamp_ntz"),
]
# The six-column table of the SQL scripts, all nullable.
SCRIPT_TABLE = [
    E.Column("id", "bigint"), E.Column("type", "string"), E.Column("message", "string"),
    E.Column("datetime", "string"), E.Column("processId", "bigint"), E.Column("clientId", "bigint"),
]
# Fields of the message model, all nullable.
MODEL_FIELDS = [E.Column(c.name, c.type) for c in CANONICAL_SPEC]


def legacy_rows(spark: SparkSession, root: str) -> DataFrame:
    """The exported rows of the older layout."""
    return inputs.read_input(spark, root, inputs.LEGACY_ROWS)


def canonical_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows in the canonical spec; rows without id are routed away."""
    rows = E.drop_required_violations(legacy_rows(spark, root), CANONICAL_SPEC)
    return E.enforce_required(E.conform(rows, CANONICAL_SPEC), CANONICAL_SPEC)


def null_id_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Export rows whose required id is null, unchanged, with the reason."""
    return E.required_violations(legacy_rows(spark, root), CANONICAL_SPEC, "null_id")


def positional_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows as a positional insert into the six-column script table gives them."""
    return E.insert_by_position(legacy_rows(spark, root), SCRIPT_TABLE)


def _load(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Create the target table from the rows' schema when missing, append the
    rows and read the table back."""
    path = f"{new_work_dir(spark, name)}/table"
    create_table(spark, path, rows.schema)
    append_rows(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def load_to_spec(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into the canonical table (created from the spec when
    missing), columns matched by name and cast, required id enforced."""
    return _load(spark, canonical_rows(spark, root), "canonical_load")


def enforce_required_id(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows the canonical load refuses (null id) to a rejects table."""
    return _load(spark, null_id_rejects(spark, root), "canonical_rejects")


def batch_insert_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Append the export to the six-column script table by column position."""
    return _load(spark, positional_rows(spark, root), "script_table")


MODEL_TABLE = "legacy.messages"


def rebuild_table_from_model(spark: SparkSession, root: str, catalog: Catalog | None = None) -> DataFrame:
    """Drop the catalog's message table, whatever its columns, recreate it from the
    model's fields and fill it from the export.  A second run gives the same content.

    Without a ``catalog`` the table is built in a database of this run's own.
    """
    catalog = catalog or Catalog(spark, new_work_dir(spark, "model_table"), f"model_{uuid.uuid4().hex[:8]}_")
    columns = [E.Column(c.name, c.type.removesuffix("_ntz")) for c in MODEL_FIELDS]
    rebuild(catalog, Table(MODEL_TABLE, columns), legacy_rows(spark, root))
    return catalog.rows(MODEL_TABLE)


def evolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Export rows read under a spec that drops note and adds region."""
    df = legacy_rows(spark, root)
    wanted = [(f.name, f.dataType) for f in df.schema.fields if f.name != "note"]
    wanted.append(("region", StringType()))
    schema, _ = E.evolve_schema(df.schema, wanted)
    return E.read_under(df, schema)


# Type changes requested by the newer spec of the exported table.
REQUESTED_TYPES = {"qty": LongType(), "score": DoubleType(), "id": IntegerType(),
                   "clientId": DoubleType()}


def widen_types(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with safe promotions applied (qty to bigint, score to double);
    every refused change is logged as a warning."""
    rows, refused = widen_types_with_report(spark, root)
    for change in refused:
        LOG.warning("%s stays %s: a change to %s could lose values", change.column, change.old_type, change.new_type)
    return rows


def widen_types_with_report(spark: SparkSession, root: str):
    """Export rows with safe promotions, and the refused type changes."""
    df = legacy_rows(spark, root)
    wanted = [(f.name, REQUESTED_TYPES.get(f.name, f.dataType)) for f in df.schema.fields]
    schema, changes = E.evolve_schema(df.schema, wanted)
    refused = [c for c in changes if not c.applied]
    return E.read_under(df, schema), refused


# Reference SQL (DuckDB) for these jobs, over the export registered as a view.
POSITIONAL_INSERT_SQL = """
SELECT id, type, message, datetime, processId::BIGINT AS processId, clientId::BIGINT AS clientId
FROM legacy_rows
"""

CANONICAL_LOAD_SQL = """
SELECT id, type, message, NULL::VARCHAR AS rawDatetime, processId::BIGINT AS processId,
       clientId::BIGINT AS clientId, NULL::TIMESTAMP AS processedDatetime
FROM legacy_rows WHERE id IS NOT NULL
"""

NULL_ID_REJECTS_SQL = """
SELECT *, 'null_id' AS reason FROM legacy_rows WHERE id IS NULL
"""

MODEL_TABLE_SQL = """
SELECT id, type, message, NULL::VARCHAR AS rawDatetime, processId::BIGINT AS processId,
       clientId::BIGINT AS clientId, NULL::TIMESTAMP AS processedDatetime
FROM legacy_rows
"""

EVOLVED_COLUMNS_SQL = """
SELECT id, type, message, datetime, processId, clientId, qty, score, seen, NULL::VARCHAR AS region
FROM legacy_rows
"""

WIDENED_TYPES_SQL = """
SELECT id, type, message, datetime, processId, clientId, qty::BIGINT AS qty, score::DOUBLE AS score,
       note, seen
FROM legacy_rows
"""
