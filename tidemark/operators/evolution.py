"""Loading rows into a declared schema and evolving a table's schema.

Columns are matched by exact name.  Loading casts every declared column to
its declared type and fills columns the input lacks with typed nulls;
evolution adds new columns as nullable, drops omitted ones and widens int to
bigint and float to double, reporting any other type change and keeping the
old type.  All of this is one projection: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegerType, LongType,
                               StructField, StructType)

_SAFE = {(IntegerType(), LongType()), (FloatType(), DoubleType())}


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False


def conform(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Rows under the declared columns: matched by name, cast, missing as null."""
    have = set(df.columns)
    return df.select(*[(F.col(c.name) if c.name in have else F.lit(None)).cast(c.type).alias(c.name)
                       for c in columns])


def insert_by_position(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Rows for a plain positional insert: the first len(columns) input columns
    fill the target columns in order, each cast to the target type."""
    source = df.columns[:len(columns)]
    return df.select(*[F.col(s).cast(c.type).alias(c.name) for s, c in zip(source, columns)])


def required_violations(df: DataFrame, columns: list[Column], reason: str = "null_id") -> DataFrame:
    """Input rows (unchanged) whose required columns hold null, with ``reason``."""
    required = [c.name for c in columns if c.required]
    cond = F.lit(False)
    for name in required:
        cond = cond | F.col(name).isNull()
    return df.where(cond).withColumn("reason", F.lit(reason))


def drop_required_violations(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Rows whose required columns all hold values."""
    cond = F.lit(True)
    for c in columns:
        if c.required:
            cond = cond & F.col(c.name).isNotNull()
    return df.where(cond)


def enforce_required(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Fail the write if a required column holds null (a guard on every write)."""
    return df.select(*[
        F.coalesce(F.col(c.name), F.raise_error(F.lit(f"required column {c.name} is null")))
        .cast(df.schema[c.name].dataType).alias(c.name)
        if c.required else F.col(c.name) for c in columns] +
        [F.col(n) for n in df.columns if n not in {c.name for c in columns}])


@dataclass(frozen=True)
class TypeChange:
    column: str
    old_type: str
    new_type: str
    applied: bool


def evolve_schema(current: StructType, wanted: list[tuple[str, DataType]]
                  ) -> tuple[StructType, list[TypeChange]]:
    """New schema after reconciling ``current`` with ``wanted`` (name, type).

    Kept columns keep their order, new ones are appended as nullable in the
    order given, omitted ones are dropped; only safe promotions apply.
    """
    want = dict(wanted)
    fields, changes = [], []
    for f in current.fields:
        if f.name not in want:
            continue
        new_type = want[f.name]
        if new_type != f.dataType:
            applied = (f.dataType, new_type) in _SAFE
            changes.append(TypeChange(f.name, f.dataType.simpleString(), new_type.simpleString(),
                                      applied))
            if applied:
                f = StructField(f.name, new_type, f.nullable)
        fields.append(f)
    have = {f.name for f in current.fields}
    fields += [StructField(n, t, True) for n, t in wanted if n not in have]
    return StructType(fields), changes


def read_under(df: DataFrame, schema: StructType) -> DataFrame:
    """Old rows read under an evolved schema: added columns null, types widened."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])
