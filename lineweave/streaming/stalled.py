"""Alarms for query executions that started but did not end within a time limit, while event logs keep arriving.

Spark's stream state holds the first start and the earliest end of every execution, whichever way their lines come
in. The clock is the latest landing time of any line. A batch looks only at executions that it changed and at those
that were still waiting before it, which are few.

Every batch writes its own partition of three tables under `output_dir`: `changed` and `waiting`, from which the
next batch goes on, and `alarms`, a log of alarms raised and taken back. A batch that is replayed after a failure
writes the same rows again, so no alarm is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineweave.sources.event_logs import ENDED, STARTED, moment, parse_events, whole_number
from lineweave.streaming.batches import stream_table, write_batch

LIMIT = dt.timedelta(minutes=2)
WAITING = "app_id string, execution_id long, started_at timestamp_ntz, alarmed boolean"
ALARMS = "app_id string, execution_id long, started_at timestamp_ntz, raised boolean, batch_id int"


def execution_times(event_logs: DataFrame) -> DataFrame:
    """app_id, execution_id, started_at, ended_at and seen_at, the latest landing time; lines of no execution have a NULL number."""
    events = parse_events(event_logs)
    time = F.when(~F.col("bad"), whole_number("$[0].time"))
    timed = events.select("app_id", "line_id", "landed_at", time.alias("time"), F.when(time.isNotNull(), F.col("execution_id")).alias("execution_id"),
                          F.col("event").endswith(STARTED).alias("starts"), F.col("event").endswith(ENDED).alias("ends"))
    return (timed.groupBy("app_id", "execution_id")
            .agg(F.min_by("time", F.when(F.col("starts"), F.col("line_id"))).alias("started"), F.min(F.when(F.col("ends"), F.col("time"))).alias("ended"),
                 F.max("landed_at").alias("seen_at"))
            .select("app_id", "execution_id", moment(F.col("started")).alias("started_at"), moment(F.col("ended")).alias("ended_at"), "seen_at"))


class Watch:
    """foreachBatch handler: brings the waiting executions up to date and notes which alarms that changes."""

    def __init__(self, output_dir: str, limit: dt.timedelta = LIMIT):
        self.output_dir, self.limit = output_dir, F.lit(limit)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, self.output_dir
        write_batch(batch, f"{folder}/changed", batch_id)
        changed = spark.read.parquet(f"{folder}/changed/batch_id={batch_id}")
        clock = spark.read.parquet(f"{folder}/changed").where(F.col("batch_id") <= batch_id).agg(F.max("seen_at")).first()[0]
        before = spark.read.schema(WAITING).parquet(f"{folder}/waiting/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], WAITING)
        due = F.col("started_at") + self.limit
        open_ = changed.where(F.col("execution_id").isNotNull() & F.col("started_at").isNotNull() & (F.col("ended_at").isNull() | (F.col("ended_at") > due)))
        key = ["app_id", "execution_id"]
        waiting = (before.join(changed, key, "left_anti").select(*key, "started_at").unionByName(open_.select(*key, "started_at"))
                   .withColumn("alarmed", due < F.lit(clock).cast("timestamp_ntz")))
        write_batch(waiting, f"{folder}/waiting", batch_id)
        now, earlier = (rows.where("alarmed").drop("alarmed") for rows in (spark.read.parquet(f"{folder}/waiting/batch_id={batch_id}"), before))
        raised, taken_back = (one.join(other, [*key, "started_at"], "left_anti") for one, other in ((now, earlier), (earlier, now)))
        write_batch(raised.withColumn("raised", F.lit(True)).unionByName(taken_back.withColumn("raised", F.lit(False))), f"{folder}/alarms", batch_id)


def stalled_executions(spark: SparkSession, logs_path: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                       limit: dt.timedelta = LIMIT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the event logs that have arrived, keep the alarms up to date, and return those that stand: app_id, execution_id, started_at."""
    times = execution_times(stream_table(spark, logs_path, schema, max_files_per_trigger))
    query = (times.writeStream.foreachBatch(Watch(output_dir, limit)).outputMode("update")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    log = spark.read.schema(ALARMS).parquet(f"{output_dir}/alarms")
    return (log.groupBy("app_id", "execution_id", "started_at").agg(F.max_by("raised", "batch_id").alias("raised"))
            .where("raised").drop("raised"))
