"""Session helpers: building a session, reading input tables and choosing shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and coalesces small shuffle
# partitions at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stream state (one entry per flow ever seen) lives in RocksDB on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# A task sorts its share of a node table several times; each 100,000 nodes take some 200 MB for that.
ROWS_PER_TASK = 200_000


def build_session(app_name: str = "lineweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored under `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables (`spark.checkpoint.dir`)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the shared folder for one run of `job_name`."""
    return f"{shared_dir(spark)}/lineweave/{job_name}/{uuid.uuid4().hex}"


def partitions_for(rows: DataFrame) -> int:
    """Into how many partitions to deal `rows`, so that a task's share, and the memory to sort it, stays the same however many there are.

    Counts the rows, which for stored tables takes no more than their metadata.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def materialize_by_flow(df: DataFrame, path: str, n_buckets: int | None = None, key: str = "flow_id") -> DataFrame:
    """Write `df` as a table bucketed by `key` at `path` and read it back.

    Every later window or aggregate keyed by `key` reads the buckets as they lie, so the table can
    feed many outputs without another shuffle; the write also cuts the lineage behind it. The
    table is registered in the session catalog under a generated name. If `df` is already dealt out by
    `key`, give its number of partitions as `n_buckets`, so that each task writes one file.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"lineweave_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, key).option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over at least `min_partitions` tasks when it arrives in fewer.

    A few large files (or one Parquet row group of whole-file texts) would otherwise be parsed by
    a handful of tasks. Inputs already split into enough partitions are returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
