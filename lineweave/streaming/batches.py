"""Building blocks for restartable micro-batch jobs.

Each micro-batch writes its rows into its own `batch_id=<n>` partition with overwrite, so a batch
that Spark replays after a failure replaces its earlier, possibly partial, output instead of adding
to it. State that spans batches lives in the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under `path` as a stream; a single file is read through a glob matching only it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_all(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """Every row of a batch-partitioned table, without the batch_id column."""
    try:
        return spark.read.parquet(table_dir).drop("batch_id")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process everything available now in micro-batches, then stop; a rerun resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
