"""Partition transforms of table specs and the names of their fields.

A partition field has a source column and a transform.  Transform names are
matched without regard to case.  Supported: identity, year, month, day, hour,
void (also spelled alwaysnull).  bucket and truncate are known but not
implemented; any other name is unsupported.  Time transforms read the
wall-clock fields of the value (no zone shift) and render text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.event_time import wall_clock_text

# Rendered text of each time transform (built by ``wall_clock_text``).
TIME_FORMATS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd-HH",
}
VOID_TRANSFORMS = ("void", "alwaysnull")
SUPPORTED_TRANSFORMS = ("identity",) + tuple(TIME_FORMATS) + VOID_TRANSFORMS
UNIMPLEMENTED_TRANSFORMS = ("bucket", "truncate")


class PartitionSpecError(ValueError):
    """A partition transform that cannot be applied."""


def field_name(source: str, transform: str) -> str:
    """Partition field name: the column (identity), column_null (void), else column_transform."""
    t = transform.lower()
    if t == "identity":
        return source
    if t in VOID_TRANSFORMS:
        return f"{source}_null"
    return f"{source}_{t}"


def field_name_col(source: Column, transform: Column) -> Column:
    """Column form of :func:`field_name` for spec tables."""
    t = F.lower(transform)
    return (F.when(t == "identity", source)
            .when(t.isin(*VOID_TRANSFORMS), F.concat(source, F.lit("_null")))
            .otherwise(F.concat(source, F.lit("_"), t)))


def transform_value(col: Column, transform: str) -> Column:
    """The partition value of ``col`` under ``transform``."""
    t = transform.lower()
    if t == "identity":
        return col
    if t in TIME_FORMATS:
        return wall_clock_text(col, t)
    if t in VOID_TRANSFORMS:
        return F.lit(None).cast("string")
    if t in UNIMPLEMENTED_TRANSFORMS:
        raise PartitionSpecError(f"transform {transform!r} is not implemented")
    raise PartitionSpecError(f"transform {transform!r} is not supported")


def with_partition_fields(df, fields: list[tuple[str, str]]):
    """Add one column per partition field (source, transform); returns (df, names)."""
    names = []
    for source, transform in fields:
        name = field_name(source, transform)
        df = df.withColumn(name, transform_value(F.col(source), transform))
        names.append(name)
    return df, names
