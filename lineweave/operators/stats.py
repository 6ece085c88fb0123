"""Reports over recorded plans and the lineage built from them.

Every report is an aggregate or window keyed by flow, domain or another column, with partial
aggregation before each shuffle, so a hot key (one domain may hold a large share of all rows) is
combined map-side instead of landing in one task. Approximate reports use mergeable sketches
(HyperLogLog, quantile summaries) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.operators import graph as G
from lineweave.operators.trees import with_ancestors_at, with_subtree_end
from lineweave.plans import capture as P

HOUR_US = 3_600_000_000


# ---------------------------------------------------------------------------- captures

def lag_seconds(captured: Column, received: Column) -> Column:
    """Whole seconds from capture to arrival, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", captured, received)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")


def daily_domain_activity(captures: DataFrame) -> DataFrame:
    """Per (domain, capture day): flows, distinct apps, flows received more than an hour late."""
    late = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("received_at")) > HOUR_US
    return (captures.groupBy("domain", F.to_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_flows"), F.countDistinct("app_name").alias("n_apps"),
                 F.count(F.when(late, 1)).alias("n_late")))


def capture_lag_by_domain(captures: DataFrame) -> DataFrame:
    """Per domain: flows, largest lag in seconds, flows later than one hour and than one day."""
    lag = lag_seconds(F.col("captured_at"), F.col("received_at"))
    return (captures.withColumn("_lag", lag).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("n_flows"), F.max("_lag").alias("max_lag_s"),
                 F.count(F.when(F.col("_lag") > 3600, 1)).alias("n_over_1h"),
                 F.count(F.when(F.col("_lag") > 86400, 1)).alias("n_over_1d")))


def duplicate_plan_groups(captures: DataFrame) -> DataFrame:
    """Groups of flows whose analyzed plans are equal once attribute ids ('#12', '#12L') are removed.

    Plans are grouped by a SHA-256 digest of the normal form, so only 32 bytes per flow cross the
    shuffle instead of the plan text.
    """
    usable = P.with_scan_status(captures).where(F.col("status").isin(P.STATUS_OK, P.STATUS_TRUNCATED))
    normal = F.regexp_replace(F.array_join("analyzed", "\n"), r"#\d+L?", "")
    return (usable.withColumn("_form", F.sha2(normal, 256)).groupBy("_form")
            .agg(F.min("flow_id").alias("group_id"), F.count(F.lit(1)).alias("n_flows"),
                 F.countDistinct("domain").alias("n_domains"), F.countDistinct("app_name").alias("n_apps"))
            .where(F.col("n_flows") >= 2).drop("_form"))


# ---------------------------------------------------------------------------- recorded nodes

def flagged_nodes(plan_nodes: DataFrame) -> DataFrame:
    """All deduplicated node rows with `_status`, `_flow_domain` and `surviving` (valid and kept)."""
    checked = G.with_flow_status(G.dedup_plan_nodes(plan_nodes))
    # Depths of invalid flows mean nothing and may be huge; pruning must not walk through them.
    checked = checked.withColumn("_prev_depth", F.when(F.col("_status") == G.STATUS_OK, F.col("_prev_depth")))
    flagged = G.with_pruned_flag(checked)
    return flagged.withColumn("surviving", (F.col("_status") == G.STATUS_OK) & ~F.col("pruned"))


def domain_flow_counts(plan_nodes: DataFrame) -> DataFrame:
    """Per domain: flows, node rows, valid flows and surviving nodes."""
    rows = flagged_nodes(plan_nodes)
    return (rows.groupBy("domain")
            .agg(F.countDistinct("flow_id").alias("n_flows"), F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(F.when(F.col("_status") == G.STATUS_OK, F.col("flow_id"))).alias("n_valid_flows"),
                 F.count(F.when(F.col("surviving"), 1)).alias("n_surviving_nodes")))


def flow_shape_groups(valid: DataFrame) -> DataFrame:
    """Valid flows grouped by tree shape ('depth:op' per node in node_id order, space separated)."""
    items = F.array_sort(F.collect_list(F.struct("node_id", F.concat_ws(":", "depth", "op").alias("s"))))
    shapes = (valid.groupBy("flow_id")
              .agg(F.concat_ws(" ", F.transform(items, lambda x: x["s"])).alias("shape"),
                   F.max("domain").alias("domain")))
    return (shapes.groupBy("shape")
            .agg(F.count(F.lit(1)).alias("n_flows"), F.countDistinct("domain").alias("n_domains"),
                 F.min("flow_id").alias("first_flow_id")))


def flow_shape_stats(valid: DataFrame) -> DataFrame:
    """Per valid flow: n_nodes, max_depth, n_leaves, max_fanout and n_surviving."""
    linked = G.with_pruned_flag(G.link_nodes(valid))
    next_depth = F.lead("depth").over(Window.partitionBy("flow_id").orderBy("node_id"))
    fanout = F.when(F.col("parent_id").isNotNull(),
                    F.count(F.lit(1)).over(Window.partitionBy("flow_id", "parent_id")))
    rows = linked.select("flow_id", "depth", "pruned", next_depth.alias("_next"), fanout.alias("_fanout"))
    is_leaf = F.col("_next").isNull() | (F.col("_next") <= F.col("depth"))
    return (rows.groupBy("flow_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_nodes"), F.max("depth").cast("int").alias("max_depth"),
                 F.count(F.when(is_leaf, 1)).cast("int").alias("n_leaves"),
                 F.coalesce(F.max("_fanout"), F.lit(0)).cast("int").alias("max_fanout"),
                 F.count(F.when(~F.col("pruned"), 1)).cast("int").alias("n_surviving")))


def op_kind_coverage(labelled: DataFrame) -> DataFrame:
    """Per domain of valid flows: nodes, survivors, flows, flows without survivors, coverage."""
    flows = (G.with_pruned_flag(labelled).groupBy("flow_id")
             .agg(F.max("domain").alias("domain"), F.count(F.lit(1)).alias("n_nodes"),
                  F.count(F.when(~F.col("pruned"), 1)).alias("n_surviving")))
    return (flows.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("n_flows"), F.count(F.when(F.col("n_surviving") == 0, 1)).alias("n_empty_flows"),
                 F.sum("n_nodes").alias("n_nodes"), F.sum("n_surviving").alias("n_surviving"))
            .withColumn("coverage", F.col("n_surviving") / F.col("n_nodes")))


def pruned_node_summary(labelled: DataFrame) -> DataFrame:
    """Per op of removed nodes (own kind or an ancestor's): removed count and flows holding one."""
    return (G.with_pruned_flag(labelled).where(F.col("pruned")).groupBy("op")
            .agg(F.count(F.lit(1)).alias("n_removed"), F.countDistinct("flow_id").alias("n_flows")))


# ---------------------------------------------------------------------------- surviving nodes

def filter_condition_usage(survivors: DataFrame) -> DataFrame:
    """Per distinct filter condition text: nodes, flows and domains using it."""
    return (survivors.where(F.col("op") == "Filter").groupBy("condition")
            .agg(F.count(F.lit(1)).alias("n_nodes"), F.countDistinct("flow_id").alias("n_flows"),
                 F.countDistinct("domain").alias("n_domains")))


def flows_reading_column(survivors: DataFrame, column: str) -> DataFrame:
    """Flows with data-source scans whose column list holds `column` exactly."""
    reading = survivors.where((F.col("op") == "LogicalRelation") & F.array_contains("columns", column))
    return reading.groupBy("flow_id").agg(F.max("domain").alias("domain"),
                                          F.count(F.lit(1)).cast("int").alias("n_nodes"))


def top_domains_by_processes(survivors: DataFrame, n: int = 10) -> DataFrame:
    """The `n` domains with the most surviving nodes, ranked; ties go to the smaller domain."""
    per_domain = survivors.groupBy("domain").agg(F.count(F.lit(1)).alias("n_processes"),
                                                 F.countDistinct("flow_id").alias("n_flows"))
    order = [F.col("n_processes").desc(), F.col("domain").asc_nulls_last()]
    top = per_domain.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "domain", "n_processes", "n_flows")


def name_collisions_within_flow(qualified: DataFrame) -> DataFrame:
    """Qualified names held by two or more nodes of one flow, with those node_ids."""
    return (qualified.groupBy("flow_id", "qualified_name")
            .agg(F.count(F.lit(1)).cast("int").alias("n_nodes"), F.array_sort(F.collect_list("node_id")).alias("node_ids"))
            .where(F.col("n_nodes") >= 2))


def domain_collisions_across_flows(qualified: DataFrame) -> DataFrame:
    """Domains with two or more flows: flows, distinct names, names found in two or more flows.

    Every flow has one root, so counting roots counts flows.
    """
    per_name = qualified.groupBy("domain", "qualified_name").agg(
        F.countDistinct("flow_id").alias("_flows"), F.count(F.when(F.col("node_id") == 0, 1)).alias("_roots"))
    shared = F.col("qualified_name").isNotNull() & (F.col("_flows") >= 2)
    return (per_name.groupBy("domain").agg(F.sum("_roots").alias("n_flows"), F.count("qualified_name").alias("n_process_names"),
                                           F.count(F.when(shared, 1)).alias("n_shared_names"))
            .where(F.col("n_flows") >= 2))


def node_ancestors(survivors: DataFrame) -> DataFrame:
    """Every (surviving node, proper ancestor) pair with its distance."""
    return with_ancestors_at(survivors)


def node_paths(survivors: DataFrame) -> DataFrame:
    """Each surviving node's path of labels from the root, joined by '/', and its length."""
    steps = F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("o"), F.col("label").alias("l"))))
    return (with_ancestors_at(survivors, {"label": "label"}, include_self=True).groupBy("flow_id", "node_id")
            .agg(F.array_join(F.transform(steps, lambda s: s["l"]), "/").alias("path"),
                 F.count(F.lit(1)).cast("int").alias("n_steps")))


def subtree_sizes(survivors: DataFrame) -> DataFrame:
    """Per surviving node: surviving nodes in its subtree (itself included) and how many are leaves.

    Survivors form a pre-order sequence; a subtree is the range from the node to its subtree end,
    so both counts are differences of running counts taken at the two ends.
    """
    ordered = Window.partitionBy("flow_id").orderBy("node_id")
    whole = Window.partitionBy("flow_id")
    next_depth = F.lead("depth").over(ordered)
    x = (survivors.select("flow_id", "node_id", "depth")
         .withColumn("_leaf", (next_depth.isNull() | (next_depth <= F.col("depth"))).cast("int"))
         .withColumn("_rank", F.row_number().over(ordered) - 1)
         .withColumn("_leaves_before", F.sum("_leaf").over(ordered) - F.col("_leaf"))
         .withColumn("_total", F.count(F.lit(1)).over(whole))
         .withColumn("_total_leaves", F.sum("_leaf").over(whole)))
    ended = with_subtree_end(x, out="_end", carry={"_end_rank": F.col("_rank"), "_end_leaves": F.col("_leaves_before")})
    return ended.select(
        "flow_id", "node_id",
        (F.coalesce("_end_rank", "_total") - F.col("_rank")).cast("int").alias("subtree_size"),
        (F.coalesce("_end_leaves", "_total_leaves") - F.col("_leaves_before")).cast("int").alias("n_sources"))


# ---------------------------------------------------------------------------- approximate reports

def approx_distinct_names_per_domain(qualified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per domain: estimated distinct qualified names (HyperLogLog++) and exact flows with survivors, by their roots."""
    return qualified.groupBy("domain").agg(F.approx_count_distinct("qualified_name", rsd).alias("est_names"),
                                           F.count(F.when(F.col("node_id") == 0, 1)).alias("n_flows"))


def approx_depth_quantiles(shape_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Flow count and approximate 50th, 90th and 99th percentiles of max_depth over valid flows."""
    q = F.percentile_approx("max_depth", [0.5, 0.9, 0.99], accuracy)
    return (shape_stats.agg(F.count(F.lit(1)).alias("n_flows"), q.alias("_q"))
            .select("n_flows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def column_heavy_hitters(survivors: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Projection output expressions making up at least `min_share` of all entries.

    Counts are exact: one distributed count per entry with map-side combining, so a hot
    expression is combined before the shuffle and the error is zero. The per-entry counts are
    checkpointed and the total is summed from them, so the nodes are read once.
    """
    entries = survivors.where(F.col("op") == "Project").select(F.explode("columns").alias("entry"))
    counts = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return (counts.where(F.col("est_count") >= F.lit(min_share * total))
            .select("entry", "est_count", (F.col("est_count") / F.lit(float(total) if total else None)).alias("share")))


# ---------------------------------------------------------------------------- export checks

def request_counts_by_phase(requests: DataFrame) -> DataFrame:
    """Per phase: endpoint, requests and flows."""
    return requests.groupBy("phase").agg(F.first("endpoint").alias("endpoint"), F.count(F.lit(1)).alias("n_requests"),
                                         F.countDistinct("flow_id").alias("n_flows"))


def flow_invariants(qualified: DataFrame, processes: DataFrame, datasets: DataFrame,
                    relationships: DataFrame, requests: DataFrame) -> DataFrame:
    """Per flow: counts of nodes and of each lineage output, and whether they agree with the tree.

    Each table is counted per flow_id and the counts are joined on flow_id; all inputs share the
    flow_id partitioning, so the joins need no further shuffle of the inputs.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("flow_id").agg(F.count(F.lit(1)).cast("int").alias(name))

    sums = counted(qualified, "n_nodes")
    for df, name in [(processes, "n_processes"), (datasets, "n_datasets"), (relationships, "n_relationships"),
                     (requests, "n_requests")]:
        sums = sums.join(counted(df, name), "flow_id", "left")
    sums = sums.fillna(0, ["n_processes", "n_datasets", "n_relationships", "n_requests"])
    ok = ((F.col("n_processes") == F.col("n_nodes")) & (F.col("n_datasets") == F.col("n_nodes") + 1)
          & (F.col("n_relationships") == F.col("n_nodes") - 1) & (F.col("n_requests") == 3 * F.col("n_nodes") + 1))
    return sums.withColumn("ok", ok)


_REF = "array<struct<typeName string, uniqueAttributes struct<qualifiedName string>>>"
_ONE_REF = "struct<typeName string, uniqueAttributes struct<qualifiedName string>>"


def body_references(requests: DataFrame) -> DataFrame:
    """Every entity reference inside request bodies: flow_id, seq, ref_name, ref_type."""
    return (requests.select("flow_id", "seq", F.explode(_references(F.col("body"))).alias("r"))
            .select("flow_id", "seq", F.col("r.uniqueAttributes.qualifiedName").alias("ref_name"),
                    F.col("r.typeName").alias("ref_type")))


def _references(body: Column) -> Column:
    """The references in a body: the process inputs and outputs, flow members and relationship ends."""
    v = F.parse_json(body)
    lists = [F.try_variant_get(v, path, _REF) for path in
             ("$.entity.attributes.inputs", "$.entity.attributes.outputs",
              "$.entity.attributes.relatedPicoSparkEntities")]
    singles = [F.try_variant_get(v, path, _ONE_REF) for path in ("$.end1", "$.end2")]
    refs = F.concat(*[F.coalesce(x, F.array().cast(_REF)) for x in lists],
                    F.filter(F.array(*singles), lambda x: x.isNotNull()))
    return F.filter(refs, lambda r: r["uniqueAttributes"]["qualifiedName"].isNotNull())


def unresolved_references(requests: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """References whose name is not the qualified_name of an earlier request of the same flow.

    Each request row is expanded into the name it offers and the names its body asks for; within
    each (flow_id, name), a running count of offers taken before the asking row says whether the
    name was already sent.

    A task sorts its share of these names. For many requests, give `n_partitions` in proportion to
    them, so that this share stays the same; the default is `spark.sql.shuffle.partitions`.
    """
    offer = F.struct(F.col("qualified_name").alias("name"), F.lit(1).alias("offer"),
                     F.lit(None).cast("string").alias("ref_type"))
    asks = F.transform(_references(F.col("body")), lambda r: F.struct(
        r["uniqueAttributes"]["qualifiedName"].alias("name"), F.lit(0).alias("offer"), r["typeName"].alias("ref_type")))
    rows = (requests.select("flow_id", "seq", F.explode(F.concat(F.array(offer), asks)).alias("e"))
            .select("flow_id", "seq", "e.*"))
    if n_partitions:
        rows = rows.repartition(n_partitions, "flow_id", "name")
    window = (Window.partitionBy("flow_id", "name").orderBy("seq", "offer")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_seen", F.sum("offer").over(window))
            .where((F.col("offer") == 0) & (F.col("_seen") == 0))
            .select("flow_id", F.col("seq").cast("int").alias("seq"), F.col("name").alias("ref_name"), "ref_type"))
