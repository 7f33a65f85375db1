"""Rename, cast and select columns by a list given as data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import calendar_date, strict_long

#: Source column, source type, target column, target type; types as Spark SQL writes them.
ColumnMapping = tuple[str, str, str, str]


def converted(column: Column, source_type: str, target_type: str) -> Column:
    """``column`` in the target type, null where a value doesn't convert.

    Text becomes a date by its first ten characters, and a 64-bit integer only when it
    is a sign and digits; all other pairs of types follow Spark's own casts.
    """
    if source_type == target_type:
        return column
    if source_type == "string" and target_type == "date":
        return calendar_date(column)
    if source_type == "string" and target_type == "bigint":
        return strict_long(column)
    return column.try_cast(target_type)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """``df`` with all column names in lower case; a ``ValueError`` when two names would become one."""
    names = [name.lower() for name in df.columns]
    clashing = sorted({name for name in names if names.count(name) > 1})
    if clashing:
        raise ValueError(f"columns {clashing} differ only in case: {df.columns}")
    return df.toDF(*names)


def map_columns(df: DataFrame, mappings: Iterable[ColumnMapping]) -> DataFrame:
    """Exactly the target columns of ``mappings``, in their order; rows stay as they are.

    Source names match whatever their case, an exact match first.  A source that is missing,
    or that matches several columns, raises a ``ValueError``.
    """
    # Columns are renamed by place, so names that differ only in case can't be mixed up.
    names = df.columns
    placed = df.toDF(*[f"c{i}" for i in range(len(names))])
    out = []
    for source, source_type, target, target_type in mappings:
        found = ([i for i, name in enumerate(names) if name == source]
                 or [i for i, name in enumerate(names) if name.lower() == source.lower()])
        if len(found) != 1:
            raise ValueError(f"column {source!r} matches {len(found)} of {names}")
        column = F.col(f"c{found[0]}")
        if placed.schema[found[0]].dataType.simpleString() != source_type:
            column = column.try_cast(source_type)
        out.append(converted(column, source_type, target_type).alias(target))
    return placed.select(*out)
