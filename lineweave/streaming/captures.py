"""Continuous jobs over the stream of plan captures.

Captures arrive as Parquet files; a flow may arrive several times (exact copies, or re-deliveries
hours later). Every job emits each flow once, across micro-batches and restarts, and none depends on
the order in which files are read:

* Repeats are dropped by flow_id with Spark's own stream state, which lives in the query checkpoint, so a
  restart neither loses nor repeats a flow. Copies of a flow agree in all but their arrival time.
* Where the arrival time counts, it is settled apart from the copies: the earliest one is taken from a
  narrow table of all arrivals, and a flow is on time if any of its copies is.
* Sinks are exactly-once: the Parquet file sink, or a foreachBatch writer that overwrites its own
  `batch_id` partition, so a replayed batch replaces its earlier output.

Output folders (under `output_dir`): `captures` (one copy per flow) and `arrivals`, plus `lineage/<table>` for the
lineage export, or `window_members` for the windowed activity counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineweave import DEFAULT_PREFIX
from lineweave.operators.export import write_lineage
from lineweave.plans.export import lineage_from_captures
from lineweave.streaming.batches import read_all, stream_table

WINDOW_LENGTH_HOURS = 1
DEFAULT_LATENESS_HOURS = 2


def window_members(captures: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Flows counted in their hourly capture window: received at most `lateness_hours` after it closed."""
    start = F.date_trunc("hour", F.col("captured_at")).cast("timestamp_ntz")
    deadline = start + F.expr(f"INTERVAL {WINDOW_LENGTH_HOURS + lateness_hours} HOURS")
    return (captures.withColumn("window_start", start)
            .where(F.col("received_at") <= deadline)
            .select("domain", "window_start", "flow_id", "app_name"))


def window_counts(members: DataFrame) -> DataFrame:
    """Per (domain, window_start): counted flows and distinct apps."""
    return members.groupBy("domain", "window_start").agg(F.count(F.lit(1)).alias("n_flows"),
                                                         F.countDistinct("app_name").alias("n_apps"))


class LineageBatches:
    """foreachBatch handler: lineage tables and requests of the new flows of one micro-batch."""

    def __init__(self, output_dir: str, prefix: str = DEFAULT_PREFIX):
        self.output_dir = output_dir
        self.prefix = prefix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        qualified = lineage_from_captures(batch, self.prefix).checkpoint()
        write_lineage(qualified, f"{self.output_dir}/lineage", self.prefix, partition=f"batch_id={batch_id}",
                      mode="overwrite")


def _run_to_files(rows: DataFrame, path: str, checkpoint_dir: str) -> None:
    query = (rows.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_plan_dedup(spark: SparkSession, plans_path: str, schema: StructType, output_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each flow once to `output_dir`/captures; returns that table with each flow's earliest arrival."""
    stream = lambda: stream_table(spark, plans_path, schema, max_files_per_trigger)
    _run_to_files(stream().dropDuplicates(["flow_id"]), f"{output_dir}/captures", f"{checkpoint_dir}/captures")
    _run_to_files(stream().select("flow_id", "received_at"), f"{output_dir}/arrivals", f"{checkpoint_dir}/arrivals")
    earliest = spark.read.parquet(f"{output_dir}/arrivals").groupBy("flow_id").agg(F.min("received_at").alias("received_at"))
    captures = spark.read.schema(schema).parquet(f"{output_dir}/captures").drop("received_at")
    return captures.join(earliest, "flow_id").select(*schema.names)


def plan_stream_lineage(spark: SparkSession, plans_path: str, schema: StructType, output_dir: str,
                        checkpoint_dir: str, prefix: str = DEFAULT_PREFIX,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Export each flow's lineage once as captures stream in; returns all requests written so far."""
    flows = stream_table(spark, plans_path, schema, max_files_per_trigger).dropDuplicates(["flow_id"])
    query = (flows.writeStream.foreachBatch(LineageBatches(output_dir, prefix))
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_all(spark, f"{output_dir}/lineage/requests")


def stream_domain_activity_windows(spark: SparkSession, plans_path: str, schema: StructType, output_dir: str,
                                   checkpoint_dir: str, lateness_hours: int = DEFAULT_LATENESS_HOURS,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Count flows per domain and hourly window, without those of which no copy was received before the window
    closed plus `lateness_hours`; returns the counts over everything read so far."""
    on_time = window_members(stream_table(spark, plans_path, schema, max_files_per_trigger), lateness_hours)
    _run_to_files(on_time.dropDuplicates(["flow_id"]), f"{output_dir}/window_members", checkpoint_dir)
    return window_counts(spark.read.parquet(f"{output_dir}/window_members"))
