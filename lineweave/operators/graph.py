"""Lineage structure: clean recorded plan nodes and turn them into labelled, pruned, named trees.

Input is a `plan_nodes` table (`flow_id, domain, node_id, depth, op, columns, condition, by_name,
allow_missing_col`, optionally more). The first step hash-partitions rows by `flow_id`; every later
step is a window or aggregate keyed by `flow_id` (plus other keys), so the whole chain runs on that
one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX, SUPPORTED_OPS
from lineweave.operators.trees import (with_child_index, with_parent_ids, with_parent_values,
                                       with_subtree_end)
from lineweave.session import partitions_for

NODE_COLUMNS = ("flow_id", "domain", "node_id", "depth", "op", "columns", "condition", "by_name",
                "allow_missing_col")
LINKED_COLUMNS = NODE_COLUMNS + ("parent_id", "child_index")
LABELLED_COLUMNS = LINKED_COLUMNS + ("label",)
QUALIFIED_COLUMNS = LABELLED_COLUMNS + ("qualified_name",)

STATUS_OK = "ok"


def dedup_plan_nodes(plan_nodes: DataFrame, repartition: bool = True) -> DataFrame:
    """Collapse rows equal in every column, leaving the rows hash-partitioned by `flow_id`.

    The number of partitions grows with the table. Pass `repartition=False` when the input is already
    hash-partitioned by flow_id.
    """
    return (plan_nodes.repartition(partitions_for(plan_nodes), "flow_id") if repartition else plan_nodes).dropDuplicates()


def with_flow_status(nodes: DataFrame) -> DataFrame:
    """Row-level view of each flow's validation result (`_status`, `_flow_domain`, `_n_nodes`).

    Also keeps `_prev_depth`, the depth of the row before in node_id order, which pruning reuses.

    Everything comes from one ordering of each flow's rows by (node_id, depth): equal neighbouring
    node_ids reveal conflicts and distinct nodes, and the previous row's depth checks each step.
    The flow-wide facts are window aggregates over the same ordering, so a single sort serves all.
    """
    ordered = Window.partitionBy("flow_id").orderBy("node_id", "depth")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_node = F.lag("node_id").over(ordered)
    prev_depth = F.lag("depth").over(ordered)
    x = (nodes
         .withColumn("_prev_depth", prev_depth)
         .withColumn("_repeat", F.coalesce(prev_node == F.col("node_id"), F.lit(False)).cast("int"))
         .withColumn("_bad_step", F.when(F.col("_prev_depth").isNull(), F.col("depth") != 1).otherwise(
             (F.col("depth") < 2) | (F.col("depth") > F.col("_prev_depth") + 1)).cast("int")))
    n_nodes = F.count(F.when(F.col("_repeat") == 0, 1)).over(whole)
    status = (F.when(F.max("_repeat").over(whole) > 0, "conflict")
              .when((F.min("node_id").over(whole) != 0) | (F.max("node_id").over(whole) != n_nodes - 1), "gap")
              .when(F.max("_bad_step").over(whole) > 0, "bad_depth")
              .when(F.max("domain").over(whole).isNull(), "no_domain")
              .otherwise(STATUS_OK))
    return (x.withColumn("_n_nodes", n_nodes.cast("int"))
            .withColumn("_flow_domain", F.max("domain").over(whole))
            .withColumn("_status", status)
            .drop("_repeat", "_bad_step"))


def validate_flows(nodes: DataFrame) -> DataFrame:
    """One row per flow: `flow_id, domain, n_nodes, status`.

    `nodes` must be free of exact repeats (see `dedup_plan_nodes`). The status is the first that
    applies: 'conflict' (a node_id with two different rows), 'gap' (node_ids not exactly
    0..n_nodes-1), 'bad_depth' (node 0 not at depth 1, or a later node below 2 or more than one
    level under its predecessor), 'no_domain' (no domain), else 'ok'.
    """
    return (with_flow_status(nodes)
            .groupBy("flow_id")
            .agg(F.first("_flow_domain").alias("domain"), F.first("_n_nodes").alias("n_nodes"),
                 F.first("_status").alias("status")))


def rows_of_valid_flows(checked: DataFrame) -> DataFrame:
    """The rows of valid flows in the result of `with_flow_status`, all with their flow's domain."""
    return (checked.where(F.col("_status") == STATUS_OK).withColumn("domain", F.col("_flow_domain"))
            .drop("_status", "_n_nodes", "_flow_domain"))


def split_valid(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of valid flows, rows of other flows with their `status`), both partitioned by flow_id."""
    checked = with_flow_status(nodes)
    valid = rows_of_valid_flows(checked)
    quarantined = (checked.where(F.col("_status") != STATUS_OK)
                   .withColumnRenamed("_status", "status").drop("_n_nodes", "_flow_domain", "_prev_depth"))
    return valid, quarantined


def valid_nodes(plan_nodes: DataFrame) -> DataFrame:
    """Rows of flows that form a valid pre-order tree, exact repeats removed."""
    return split_valid(dedup_plan_nodes(plan_nodes))[0]


def link_nodes(nodes: DataFrame) -> DataFrame:
    """Add `parent_id` (nearest earlier node one level up) and `child_index` (0-based among siblings).

    `nodes` must hold valid flows only.
    """
    return with_child_index(with_parent_ids(nodes))


def label_nodes(linked: DataFrame) -> DataFrame:
    """Add `label` = depth and child_index joined by '_' (the root is '1_0')."""
    return linked.withColumn("label", F.concat_ws("_", F.col("depth"), F.col("child_index")))


def is_supported(op_col="op"):
    """True for the node kinds lineage keeps (exact, case-sensitive)."""
    return F.col(op_col).isin(*SUPPORTED_OPS)


def with_pruned_flag(nodes: DataFrame, out: str = "pruned") -> DataFrame:
    """Flag nodes of unsupported kinds and every node in their subtrees.

    A node is pruned when some unsupported node at or before it has a subtree reaching past it:
    the running maximum of subtree ends over unsupported nodes, in node_id order.
    """
    prev = "_prev_depth" if "_prev_depth" in nodes.columns else None
    ended = with_subtree_end(nodes, out="_end", prev=prev)
    reach = F.when(~is_supported(), F.coalesce(F.col("_end"), F.lit(2 ** 31 - 1)))
    window = Window.partitionBy("flow_id").orderBy("node_id").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    running = F.max(reach).over(window)
    flagged = ended.withColumn(out, F.coalesce(running > F.col("node_id"), F.lit(False)))
    return flagged.drop("_end", "_prev_depth")


def prune_unsupported(labelled: DataFrame) -> DataFrame:
    """Keep nodes of supported kinds whose ancestors are all supported; other columns unchanged."""
    return with_pruned_flag(labelled).where(~F.col("pruned")).drop("pruned")


def qualify_nodes(pruned: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add `qualified_name` = prefix_op_label@domain, the node's catalog key."""
    return pruned.withColumn("qualified_name",
                             F.concat(F.lit(prefix + "_"), F.col("op"), F.lit("_"), F.col("label"),
                                      F.lit("@"), F.col("domain")))


def unique_labels(pruned: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """As `qualify_nodes`, but labels are depth and node_id, so names are unique within a flow."""
    relabelled = pruned.withColumn("label", F.concat_ws("_", F.col("depth"), F.col("node_id")))
    return qualify_nodes(relabelled, prefix)


def with_parent_labels(qualified: DataFrame) -> DataFrame:
    """Add `parent_label` and `parent_qualified_name` from each node's parent (NULL for the root)."""
    return with_parent_values(qualified, {"parent_label": "label",
                                          "parent_qualified_name": "qualified_name"})


def lineage_nodes(plan_nodes: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """plan_nodes -> surviving, labelled and qualified nodes: dedup, validate, link, label, prune, qualify."""
    return qualify_nodes(prune_unsupported(label_nodes(link_nodes(valid_nodes(plan_nodes)))), prefix)


def unsupported_root_flows(plan_nodes: DataFrame) -> DataFrame:
    """Valid flows whose root kind is unsupported, so they yield no lineage: `flow_id, domain, root_op`."""
    flow_domain = F.max("domain").over(Window.partitionBy("flow_id"))
    return (valid_nodes(plan_nodes)
            .withColumn("_flow_domain", flow_domain)
            .where((F.col("node_id") == 0) & ~is_supported())
            .select("flow_id", F.col("_flow_domain").alias("domain"), F.col("op").alias("root_op")))
