"""Car listing sources and table operators, on small made-up listings."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lineweave.operators import tables as T
from lineweave.sources import cars as C

AT = dt.datetime(2024, 9, 12, 13, 0, 46, 880141)
# Made-up listings standing in for a landed CSV file and the in-memory rows of the car job.
CSV_ROWS = [("Model S", "Tesla"), ("Model 3", "Tesla"), ("Mustang", "Ford"), ("Civic", "Honda")]
LOCAL_ROWS = [("i8", "BMW"), ("A4", "Audi"), ("911", "Porsche"), ("Corolla", "Toyota")]


@pytest.fixture(scope="module")
def csv_dir():
    folder = tempfile.mkdtemp(prefix="cars-")
    with open(os.path.join(folder, "cars.csv"), "w") as f:
        f.write("model,manufacturer\n" + "".join(f"{m},{b}\n" for m, b in CSV_ROWS))
        f.write("007,audi\n,\nSpyder,\n")
    return folder


def test_car_query(spark, csv_dir):
    source = C.read_csv(spark, csv_dir)
    local = C.local_table(spark, LOCAL_ROWS)
    result = T.merge_filter_stamp(source, local, "manufacturer", "Audi", ["model", "manufacturer"], AT)
    rows = result.collect()
    assert result.columns == ["model", "manufacturer", "processedDDTM"]
    assert dict(result.dtypes)["processedDDTM"] == "timestamp_ntz"
    assert {r["processedDDTM"] for r in rows} == {AT}
    assert sorted((r["model"], r["manufacturer"]) for r in rows) == sorted(
        CSV_ROWS + [r for r in LOCAL_ROWS if r[1] != "Audi"] + [("007", "audi")])


def test_union_by_position_and_by_name(spark):
    left = C.local_table(spark, [("a", "X"), ("a", "X")])
    swapped = C.local_table(spark, [("Y", "b")], ["manufacturer", "model"])
    by_position = T.union_all(left, swapped).collect()
    assert [tuple(r) for r in by_position] == [("a", "X"), ("a", "X"), ("Y", "b")]
    by_name = T.union_by_name(left, swapped).collect()
    assert [tuple(r) for r in by_name][-1] == ("b", "Y")


def test_rename_select_filter(spark):
    df = C.local_table(spark, [("m", "Audi"), ("n", "audi"), ("o", None), ("p", " Audi")])
    assert T.rename_columns(df, ["car_model", "car_maker"]).columns == ["car_model", "car_maker"]
    assert T.select_columns(df, ["manufacturer", "model"]).columns == ["manufacturer", "model"]
    kept = [r["model"] for r in T.filter_not_equal(df, "manufacturer", "Audi").collect()]
    assert sorted(kept) == ["n", "p"]


# Made-up landed files: quoting, CRLF endings, blank lines, odd field counts, a header-only file.
BODIES = [
    (1, 'model,manufacturer\r\n"Quorin, Longway",Ulmar\r\n"Orsin ""Limited""",Lunaris\r\n\r\n007,""\r\n'),
    (2, "model,manufacturer\nBrivon Hybrid\nA,B,C\n,Audi\nx,y"),
    (3, "model,manufacturer\n"),
    (4, "model,manufacturer\nx,y\nx,y\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(BODIES, "file_id long, body string")


def test_scan_car_files(files):
    rows = sorted(((r["file_id"], r["model"], r["manufacturer"]) for r in C.scan_car_files(files).collect()), key=str)
    assert rows == sorted([
        (1, "Quorin, Longway", "Ulmar"), (1, 'Orsin "Limited"', "Lunaris"), (1, "007", None),
        (2, "Brivon Hybrid", None), (2, "A", "B"), (2, None, "Audi"), (2, "x", "y"),
        (4, "x", "y"), (4, "x", "y")], key=str)


def test_quarantine(files):
    rows = sorted((r["file_id"], r["line_no"], r["line"], r["n_fields"]) for r in C.quarantine_car_lines(files).collect())
    assert rows == [(2, 2, "Brivon Hybrid", 1), (2, 3, "A,B,C", 3)]


def test_stamp_is_constant(spark):
    df = spark.range(1000).withColumn("x", F.col("id"))
    stamped = T.stamp_processed_time(df, AT)
    assert stamped.select("processedDDTM").distinct().count() == 1
