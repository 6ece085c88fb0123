"""Car listing sources: CSV files landed as whole-file text, CSV files on disk, in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions.csv import field_at, raw_fields, split_lines

LISTING_COLUMNS = ("model", "manufacturer")


def _lines(car_files: DataFrame) -> DataFrame:
    """One row per non-empty line after the header: file_id, line_no (1-based), line."""
    return (car_files
            .select("file_id", F.posexplode(split_lines(F.col("body"))).alias("pos", "line"))
            .where((F.col("pos") > 0) & (F.col("line") != ""))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def scan_car_files(car_files: DataFrame) -> DataFrame:
    """Parse landed CSV files (`file_id`, `body`) into listings.

    One row per non-empty line after the header: `file_id`, then the first and second fields as
    `model` and `manufacturer`, kept as text exactly (no trimming, no type inference). Empty and
    quoted empty fields and missing fields are NULL; fields after the second are ignored.
    """
    fields = _lines(car_files).select("file_id", raw_fields(F.col("line")).alias("fields"))
    return fields.select("file_id", field_at(F.col("fields"), 0).alias("model"),
                         field_at(F.col("fields"), 1).alias("manufacturer"))


def quarantine_car_lines(car_files: DataFrame, expected_fields: int = 2) -> DataFrame:
    """Lines after the header whose field count differs from `expected_fields`.

    Blank lines are skipped. Returns `file_id, line_no, line, n_fields`.
    """
    lines = _lines(car_files).withColumn("n_fields", F.size(raw_fields(F.col("line"))))
    return (lines.where(F.col("n_fields") != expected_fields)
            .select("file_id", "line_no", "line", "n_fields"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row; every column is text and empty fields are NULL."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def local_table(spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """A small in-memory table of string columns, planned as a local relation.

    It is meant for a handful of rows to combine with large tables. The rows travel as an Arrow
    table, so the plan holds them as a `LocalRelation` (a node kind lineage keeps) and Spark
    folds them into the query instead of scanning an RDD.
    """
    rows = [tuple(r) for r in rows]
    table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(columns)})
    return spark.createDataFrame(table)


def local_relation(local_rows: DataFrame) -> DataFrame:
    """The listing columns `model, manufacturer` of an in-memory table, rows unchanged."""
    return local_rows.select(*LISTING_COLUMNS)
