"""Catalog entities that earlier exports left behind.

The catalog keeps one entity per qualified name, and an export only adds and replaces. When a job changes, the
entities that only its earlier flows had stay, although nothing feeds them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators import entities as E


def flow_times(plan_nodes: DataFrame) -> DataFrame:
    """One row per flow: flow_id and `flow_at`, the latest time at which one of its rows was captured."""
    return plan_nodes.groupBy("flow_id").agg(F.max("captured_at").alias("flow_at"))


def stale_catalog_entities(qualified: DataFrame, times: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per entity that some flow of a domain had and the domain's latest flow lacks, with the last flow that had it.

    `qualified` holds the surviving nodes of all flows. Only processes and the datasets between them can become
    stale: the flow entity and its input and output are named after the domain alone, so every flow renews them.
    Flows are ordered by time, then id; a flow without a time comes before all others.
    """
    entities = F.array(F.struct("type_name", "qualified_name"),
                       F.struct(F.lit(f"{prefix}_spark_data_type").alias("type_name"), F.get("outputs", F.lit(0)).alias("qualified_name")))
    sent = (E.process_rows(qualified, prefix).join(times, "flow_id")
            .select("domain", F.struct("flow_at", "flow_id").alias("flow"), F.explode(entities).alias("e")))
    # Both aggregates combine within each task first, so a domain with very many flows is no burden to one task.
    # Every flow has a root, so a domain's latest flow is also the latest one among its entities.
    last = sent.groupBy("domain", "e.qualified_name").agg(F.max(F.struct("flow", "e.type_name")).alias("last")).checkpoint()
    latest = last.groupBy("domain").agg(F.max("last.flow").alias("latest"))
    return (last.join(latest, "domain").where("last.flow.flow_id != latest.flow_id")
            .select("domain", "qualified_name", "last.type_name",
                    F.col("last.flow.flow_id").alias("last_flow_id"), F.col("last.flow.flow_at").alias("last_captured_at")))
