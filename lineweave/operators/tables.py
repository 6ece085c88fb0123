"""Table operators of the car listing job: rename, filter, select, stamp and union.

Each takes and returns a DataFrame and compiles to plain projections and filters, so Catalyst
pushes filters and column pruning into the scans below them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMP_COLUMN = "processedDDTM"


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def filter_not_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose `column` is not NULL and differs exactly (case and spaces count) from `value`."""
    return df.where(F.col(column) != F.lit(value))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def stamp_literal(at: dt.datetime | None = None):
    """A zone-less timestamp literal; `at` defaults to now, taken once when the plan is built."""
    at = at or dt.datetime.now()
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_processed_time(df: DataFrame, at: dt.datetime | None = None, name: str = STAMP_COLUMN) -> DataFrame:
    """Append one zone-less timestamp column, equal on every row."""
    return df.withColumn(name, stamp_literal(at))


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate by column position, keeping duplicates and the left side's names and types."""
    right = right.select(*[F.col(r).cast(l.dataType).alias(l.name)
                           for l, r in zip(left.schema.fields, right.columns)])
    return left.union(right)


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate columns of exactly the same names (case counts), keeping duplicates; other names are an error."""
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(f"column names differ: {left.columns} and {right.columns}")
    places = [right.columns.index(name) for name in left.columns]
    by_place = right.toDF(*[f"c{i}" for i in range(len(places))])  # names that differ only in case stay apart
    return left.union(by_place.select(*[f"c{i}" for i in places]))


def merge_filter_stamp(source: DataFrame, local_rows: DataFrame, column: str, excluded: str,
                       keep: Sequence[str], at: dt.datetime | None = None) -> DataFrame:
    """Source rows plus local rows by position, rows equal to `excluded` dropped, columns `keep`, stamped."""
    merged = union_all(source, local_rows)
    return stamp_processed_time(select_columns(filter_not_equal(merged, column, excluded), keep), at)
