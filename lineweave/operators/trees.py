"""Tree primitives over flat pre-order node tables.

A plan tree is stored flat: one row per node with `flow_id`, a 0-based pre-order `node_id` and a
`depth` (root 1). These helpers answer tree questions with window functions partitioned by
`flow_id`, never with self-joins, so the work per flow is a sort of that flow's rows and no pair
of nodes is ever materialised. When the input is already hash-partitioned by `flow_id`, none of
them adds a shuffle.

The recurring trick is a *running value per key*: each node row is expanded (one `explode`) into
an asking row plus the rows it offers, each under some key; partitioned by (`flow_id`, key) and
ordered by position, every asking row takes the last value offered at or before it (or, in
descending order, the first one after it). Offering rows are copies of the node's row with the
detail columns blanked, so a sort moves little more than keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = (Window.unboundedPreceding, Window.currentRow)
_INTERNAL = ("_e",)


def _running(partition: list, order: list) -> Window:
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(*_UNBOUNDED)


def _entry(key: Column, offer: int, **values: Column) -> Column:
    return F.struct(key.cast("int").alias("k"), F.lit(offer).alias("offer"),
                    *[v.alias(name) for name, v in values.items()])


def _expand(nodes: DataFrame, entries: Column, keep: tuple[str, ...] = ("flow_id", "node_id", "depth")) -> DataFrame:
    """One row per entry of `entries`; columns outside `keep` are NULL on offering rows."""
    exploded = nodes.withColumn("_e", F.explode(entries))
    blanked = [F.col(c) if c in keep else F.when(F.col("_e.offer") == 0, F.col(c)).alias(c)
               for c in nodes.columns]
    return exploded.select(*blanked, "_e")


def with_parent_ids(nodes: DataFrame, out: str = "parent_id") -> DataFrame:
    """Add the nearest earlier node (by `node_id`) whose depth is one less: the parent in a pre-order tree.

    Every node asks under key depth and offers itself under key depth + 1; the answer is the last
    node offered before it under the same key. NULL for a root.
    """
    entries = F.array(_entry(F.col("depth"), 0), _entry(F.col("depth") + 1, 1))
    x = _expand(nodes, entries)
    offered = F.when(F.col("_e.offer") == 1, F.col("node_id"))
    window = _running(["flow_id", "_e.k"], ["node_id", "_e.offer"])
    return (x.withColumn(out, F.last(offered, ignorenulls=True).over(window))
            .where(F.col("_e.offer") == 0).drop(*_INTERNAL))


def with_child_index(nodes: DataFrame, parent: str = "parent_id", out: str = "child_index") -> DataFrame:
    """Add the 0-based position of each node among the nodes with the same parent, by `node_id`."""
    window = Window.partitionBy("flow_id", parent).orderBy("node_id")
    return nodes.withColumn(out, (F.row_number().over(window) - 1).cast("int"))


def with_subtree_end(nodes: DataFrame, out: str = "subtree_end", carry: dict[str, Column] | None = None,
                     prev: str | None = None) -> DataFrame:
    """Add the `node_id` where each node's subtree ends: the first later node with depth <= its own.

    NULL when the subtree runs to the end of the flow. In pre-order a subtree is the node_id range
    [node_id, subtree_end). A node j closes the subtrees of depths depth(j) .. depth(j-1), so it
    offers itself under each of those keys; because depth rises by at most one per step, these
    offers total at most twice the node count. Each node asks under key = its depth for the first
    offer after it. `carry` maps output names to expressions evaluated on the closing node.
    `prev` names a column already holding the previous node's depth, which saves a sort.
    """
    carry = carry or {}
    previous = F.col(prev) if prev else F.lag("depth").over(Window.partitionBy("flow_id").orderBy("node_id"))
    x = nodes.withColumn("_prev", previous)
    closes = F.when(F.col("_prev").isNotNull() & (F.col("depth") <= F.col("_prev")),
                    F.sequence(F.col("depth"), F.col("_prev"))).otherwise(F.array().cast("array<int>"))
    values = dict(carry)
    entries = F.concat(F.array(_entry(F.col("depth"), 0, **{n: F.lit(None) for n in values})),
                       F.transform(closes, lambda k: _entry(k, 1, **values)))
    x = _expand(x, entries).drop("_prev")
    # Descending order: the rows before an asking row are the later nodes, nearest last.
    window = _running(["flow_id", "_e.k"], [F.col("node_id").desc(), F.col("_e.offer")])
    offered = F.when(F.col("_e.offer") == 1, F.struct(F.col("node_id").alias("at"),
                                                     *[F.col(f"_e.{n}").alias(n) for n in values]))
    result = x.withColumn("_close", F.last(offered, ignorenulls=True).over(window)).where(F.col("_e.offer") == 0)
    result = result.withColumn(out, F.col("_close.at"))
    for name in values:
        result = result.withColumn(name, F.col(f"_close.{name}"))
    return result.drop("_close", *_INTERNAL)


def with_parent_values(nodes: DataFrame, values: dict[str, str], parent: str = "parent_id") -> DataFrame:
    """Copy columns of each node's parent onto the node: `values` maps new names to parent columns.

    A node asks under key parent_id and offers its own values under key node_id, in one unordered
    window per (flow_id, key); roots get NULL.
    """
    offered = {dst: F.col(src) for dst, src in values.items()}
    entries = F.array(_entry(F.col(parent), 0, **{d: F.lit(None).cast(nodes.schema[s].dataType)
                                                  for d, s in values.items()}),
                      _entry(F.col("node_id"), 1, **offered))
    x = _expand(nodes, entries, keep=("flow_id", "node_id", "depth", parent))
    window = Window.partitionBy("flow_id", "_e.k")
    for dst in values:
        x = x.withColumn(dst, F.first(F.col(f"_e.{dst}"), ignorenulls=True).over(window))
    return x.where(F.col("_e.offer") == 0).drop(*_INTERNAL)


def with_child_values(nodes: DataFrame, value: Column, out: str, order: str = "child_index",
                      parent: str = "parent_id") -> DataFrame:
    """Add `out`: the array of `value` over each node's children, ordered by `order`; [] for leaves."""
    item = F.struct(F.col(order).alias("o"), value.alias("v"))
    entries = F.array(_entry(F.col("node_id"), 0, item=F.lit(None).cast(nodes.select(item).schema[0].dataType)),
                      _entry(F.col(parent), 1, item=item))
    x = _expand(nodes, F.filter(entries, lambda e: e["k"].isNotNull()), keep=("flow_id", "node_id", "depth"))
    window = Window.partitionBy("flow_id", "_e.k")
    gathered = F.transform(F.array_sort(F.collect_list(F.col("_e.item")).over(window)), lambda s: s["v"])
    return x.withColumn(out, gathered).where(F.col("_e.offer") == 0).drop(*_INTERNAL)


def with_ancestors_at(nodes: DataFrame, values: dict[str, str] | None = None, include_self: bool = False) -> DataFrame:
    """One row per (node, proper ancestor): `ancestor_id`, `distance` and optional ancestor columns.

    Node i at depth d asks under keys 1 .. d-1 and offers itself under key d; the ancestor at depth
    k is the last node at or before i offered under k. The output has one row per pair, the size of
    the answer itself. With `include_self`, each node also appears as its own ancestor at distance 0.
    """
    values = values or {}
    offered = {dst: F.col(src) for dst, src in values.items()}
    blank = {dst: F.lit(None).cast(nodes.schema[src].dataType) for dst, src in values.items()}
    upper = F.col("depth") if include_self else F.col("depth") - 1
    asks = F.when(upper >= 1, F.sequence(F.lit(1), upper)).otherwise(F.array().cast("array<int>"))
    entries = F.concat(F.array(_entry(F.col("depth"), 1, **offered)), F.transform(asks, lambda k: _entry(k, 0, **blank)))
    x = _expand(nodes.select("flow_id", "node_id", "depth", *values.values()), entries)
    window = _running(["flow_id", "_e.k"], ["node_id", F.col("_e.offer").desc()])
    found = F.last(F.when(F.col("_e.offer") == 1, F.struct(F.col("node_id").alias("id"),
                                                            *[F.col(f"_e.{d}").alias(d) for d in values])),
                   ignorenulls=True).over(window)
    rows = x.withColumn("_found", found).where(F.col("_e.offer") == 0)
    return rows.select("flow_id", "node_id", F.col("_found.id").alias("ancestor_id"),
                       (F.col("depth") - F.col("_e.k")).cast("int").alias("distance"),
                       *[F.col(f"_found.{d}").alias(d) for d in values])
