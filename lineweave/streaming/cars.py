"""Continuous ingest of landed car listing files.

Files arrive as rows of (`file_id`, `path`, `received_at`, `body`). Each micro-batch parses its
files into listings (`listings` table, with file_id) and sets aside lines without exactly two
fields (`quarantine` table). The file source records processed input files in the query
checkpoint, and each batch overwrites its own `batch_id` partition, so every file is parsed once
across restarts while two files with equal bodies both count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lineweave.session import spread
from lineweave.sources.cars import quarantine_car_lines, scan_car_files
from lineweave.streaming.batches import read_all, run_until_caught_up, stream_table, write_batch


class CarFileBatches:
    """foreachBatch handler writing listings and quarantined lines of each micro-batch."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = spread(batch.select("file_id", "body"))
        write_batch(scan_car_files(files), f"{self.output_dir}/listings", batch_id)
        write_batch(quarantine_car_lines(files), f"{self.output_dir}/quarantine", batch_id)


def car_file_stream_ingest(spark: SparkSession, car_files_path: str, schema: StructType, output_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed file available now; returns all listings ingested so far."""
    stream = stream_table(spark, car_files_path, schema, max_files_per_trigger)
    run_until_caught_up(stream, CarFileBatches(output_dir), checkpoint_dir)
    return read_all(spark, f"{output_dir}/listings")
