"""Whole lineage exports: from recorded plan nodes, and from captured plan text.

Both write every intermediate table a data team needs to audit a run (quarantined flows, flows
without lineage, scanned nodes, entity tables) and the ordered catalog requests. Intermediate
results that several tables read are written once as tables bucketed by flow_id: every later
per-flow step reads the buckets in place without another shuffle, and the write cuts the lineage so
a lost executor only recomputes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators import graph as G
from lineweave.operators.export import write_lineage
from lineweave.plans import capture as P
from lineweave.plans.scan import parse_nodes, scan_lines
from lineweave.session import materialize_by_flow, partitions_for


def _lineage_from_checked(checked: DataFrame, prefix: str) -> DataFrame:
    valid = G.rows_of_valid_flows(checked)
    return G.qualify_nodes(G.prune_unsupported(G.label_nodes(G.link_nodes(valid))), prefix)


def node_lineage_export(plan_nodes: DataFrame, output_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """plan_nodes -> lineage tables and requests under `output_dir`; returns the requests.

    Writes: quarantine (node rows of invalid flows with their status), unsupported_roots (valid
    flows whose root kind yields no lineage), nodes (qualified surviving nodes), processes,
    datasets, flows, relationships and requests.
    """
    n = partitions_for(plan_nodes)
    checked = materialize_by_flow(G.with_flow_status(G.dedup_plan_nodes(plan_nodes)), f"{output_dir}/_checked", n)
    (checked.where(F.col("_status") != G.STATUS_OK).withColumnRenamed("_status", "status")
     .drop("_n_nodes", "_flow_domain", "_prev_depth").write.parquet(f"{output_dir}/quarantine"))
    (checked.where((F.col("_status") == G.STATUS_OK) & (F.col("node_id") == 0) & ~G.is_supported())
     .select("flow_id", F.col("_flow_domain").alias("domain"), F.col("op").alias("root_op"))
     .write.parquet(f"{output_dir}/unsupported_roots"))
    qualified = materialize_by_flow(_lineage_from_checked(checked, prefix), f"{output_dir}/nodes", n)
    return write_lineage(qualified, output_dir, prefix)


def scanned_nodes(captures: DataFrame) -> DataFrame:
    """Plan nodes of deduplicated captures that can be scanned and have a domain."""
    usable = (P.with_scan_status(captures)
              .where(F.col("status").isin(P.STATUS_OK, P.STATUS_TRUNCATED) & F.col("domain").isNotNull()))
    return parse_nodes(scan_lines(usable))


def lineage_from_captures(captures: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Qualified lineage nodes of captures that hold one copy per flow."""
    nodes = scanned_nodes(captures)
    checked = G.with_flow_status(G.dedup_plan_nodes(nodes, repartition=False))
    return _lineage_from_checked(checked, prefix)


def plan_text_lineage_export(plans: DataFrame, output_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """plans -> lineage tables and requests under `output_dir`; returns the requests.

    Keeps the first-received capture per flow, records each flow's scan status, writes the scanned
    plan-node table, then builds lineage as `node_lineage_export` does. Flows whose text is empty
    or malformed, or that have no domain, give no requests.
    """
    captures = materialize_by_flow(P.dedup_captures(plans), f"{output_dir}/_captures")
    P.plan_scan_status(captures).write.parquet(f"{output_dir}/scan_status")
    nodes = materialize_by_flow(scanned_nodes(captures), f"{output_dir}/plan_nodes")
    checked = G.with_flow_status(G.dedup_plan_nodes(nodes, repartition=False))
    qualified = materialize_by_flow(_lineage_from_checked(checked, prefix), f"{output_dir}/nodes")
    return write_lineage(qualified, output_dir, prefix)
