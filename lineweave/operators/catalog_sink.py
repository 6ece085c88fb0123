"""The metadata catalog as an output format, so that request tables are written to it like to any other store.

    spark.dataSource.register(catalog_format(send))
    in_sending_order(requests).write.format("catalog").option("record", folder).mode("append").save()

`send` is a picklable function of a request row that returns a status and the response text. Every answer is kept
under the `record` folder, which all executors must reach. A run first looks there and sends only what the catalog
has not accepted yet (status 200 to 299). It stops a flow at its first request that is not accepted, since later
ones may refer to it; other flows go on. Answers are recorded every few seconds, so only an executor that is lost in
between makes later attempts repeat some of them.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# Ship this module's classes to Python workers by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Send = Callable[[Row], tuple[int, str]]

BUCKETS = 64  # parts of the record; a task holds one at a time. A record keeps the number that it began with.
SECONDS_UNRECORDED = 5.0  # a fast catalog thus gets few large files of answers, a slow one loses no more time
RECORDED_AT_ONCE = 100_000  # at most
ANSWERS = "flow_id long, seq int, endpoint string, run long, status int, response string, error string"
_ANSWER_COLUMNS = pa.schema([("flow_id", pa.int64()), ("seq", pa.int32()), ("endpoint", pa.string()), ("run", pa.int64()),
                             ("status", pa.int32()), ("response", pa.string()), ("error", pa.string())])


def _accepted(status: int | None) -> bool:
    return status is not None and 200 <= status < 300


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class _Record:
    """The answers of one bucket: what was accepted, and which flows this run must leave alone."""

    def __init__(self, folder: str, bucket: int, run: int):
        self.files, root = _located(folder)
        self.folder, self.run, self.answers, self.saved_at = f"{root}/bucket={bucket}", run, [], time.monotonic()
        self.accepted: set[tuple] = set()
        self.stopped: set = set()
        for file in self.files.get_file_info(fs.FileSelector(self.folder, allow_not_found=True)):
            if file.base_name.endswith(".parquet") and not file.base_name.startswith("_"):
                with self.files.open_input_file(file.path) as source:
                    for a in pq.ParquetFile(source).read(["flow_id", "seq", "run", "status"]).to_pylist():
                        self._note(a)

    def _note(self, answer: dict) -> None:
        if _accepted(answer["status"]):
            self.accepted.add((answer["flow_id"], answer["seq"]))
        elif answer["run"] == self.run:  # also when a task is tried again
            self.stopped.add(answer["flow_id"])

    def wants(self, row: Row) -> bool:
        return row.flow_id not in self.stopped and (row.flow_id, row.seq) not in self.accepted

    def add(self, row: Row, status: int | None, response: str | None, error: str | None) -> None:
        answer = {"flow_id": row.flow_id, "seq": row.seq, "endpoint": row.endpoint, "run": self.run, "status": status,
                  "response": response, "error": error}
        self._note(answer)
        self.answers.append(answer)
        if len(self.answers) >= RECORDED_AT_ONCE or time.monotonic() - self.saved_at > SECONDS_UNRECORDED:
            self.save()

    def save(self) -> None:
        """Write the new answers as one file, which readers see only when it is whole."""
        if self.answers:
            self.files.create_dir(self.folder, recursive=True)
            name = f"{uuid.uuid4().hex}.parquet"
            with self.files.open_output_stream(f"{self.folder}/_{name}") as target:
                pq.write_table(pa.Table.from_pylist(self.answers, _ANSWER_COLUMNS), target)
            self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}")
            self.answers = []
        self.saved_at = time.monotonic()


@dataclass
class SentCount(WriterCommitMessage):
    accepted: int
    refused: int


class CatalogWriter(DataSourceWriter):
    def __init__(self, send: Send, folder: str, run: int):
        self.send, self.folder, self.run = send, folder, run

    def write(self, iterator: Iterator[Row]) -> SentCount:
        count, bucket, record, last = SentCount(0, 0), None, None, None
        try:
            for row in iterator:
                if last and row.flow_id == last[0] and row.seq < last[1]:
                    raise ValueError(f"requests of flow {row.flow_id} are out of order; use in_sending_order")
                last = (row.flow_id, row.seq)
                if record is None or (row.flow_id or 0) % BUCKETS != bucket:
                    if record:
                        record.save()
                    bucket = (row.flow_id or 0) % BUCKETS
                    record = _Record(self.folder, bucket, self.run)
                if record.wants(row):
                    try:
                        status, response, error = *self.send(row), None
                    except Exception as failure:  # the failure is the recorded result
                        status, response, error = None, None, f"{type(failure).__name__}: {failure}"
                    record.add(row, status, response, error)
                    count.accepted += _accepted(status)
                    count.refused += not _accepted(status)
        finally:
            if record:
                record.save()
        return count

    def commit(self, messages: list[SentCount | None]) -> None:
        """Leave one line about the run, which also makes the folder exist after a run without requests."""
        files, root = _located(self.folder)
        files.create_dir(f"{root}/_runs", recursive=True)
        done = [m for m in messages if m]
        with files.open_output_stream(f"{root}/_runs/{self.run}.json") as target:
            target.write(b'{"accepted":%d,"refused":%d}\n' % (sum(m.accepted for m in done), sum(m.refused for m in done)))


def catalog_format(send: Send, name: str = "catalog") -> type[DataSource]:
    """An output format that gives every request row to `send`.

    Options: `record`, the folder of answers, and `run`, a number that grows from run to run (default: the time).
    """
    class CatalogFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite: bool) -> CatalogWriter:
            if overwrite:
                raise ValueError("the catalog can only be appended to")
            return CatalogWriter(send, self.options["record"].rstrip("/"), int(self.options.get("run", time.time_ns() // 1_000_000)))

    return CatalogFormat


def in_sending_order(requests: DataFrame) -> DataFrame:
    """Requests (flow_id, seq, endpoint and whatever `send` needs) with each flow in one task and in order."""
    bucket = F.pmod(F.coalesce("flow_id", F.lit(0)), F.lit(BUCKETS))
    return requests.repartition(bucket).sortWithinPartitions(bucket, "flow_id", "seq")


def sent_requests(spark: SparkSession, record: str) -> DataFrame:
    """One row per request ever sent: endpoint, n_sent, accepted_run (NULL if never accepted) and its last status."""
    answers = spark.read.schema(f"{ANSWERS}, bucket int").parquet(record)
    return answers.groupBy("flow_id", "seq").agg(
        F.max("endpoint").alias("endpoint"), F.count(F.lit(1)).cast("int").alias("n_sent"),
        F.min(F.when(F.col("status").between(200, 299), F.col("run"))).alias("accepted_run"),
        F.max_by("status", "run").alias("status"))
