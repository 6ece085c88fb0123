"""Lineage entities built from qualified nodes: processes, datasets, flows and relationships.

Input is the output of `graph.lineage_nodes` (or `graph.qualify_nodes`): surviving nodes with
`parent_id, child_index, label, qualified_name`, partitioned by `flow_id`. Every step is a window
or aggregate keyed by `flow_id`, so none adds a shuffle.

Names (`P` is the prefix, `l` a label, `d` the domain):

| Entity          | type_name                      | qualified_name           | name                           |
| --------------- | ------------------------------ | ------------------------ | ------------------------------ |
| Project         | P_spark_project_type           | P_Project_l@d            | P_project_l                    |
| Filter          | P_spark_filter_type            | P_Filter_l@d             | P_filter_l                     |
| Union           | P_spark_union_type             | P_Union_l@d              | P_union_l                      |
| LocalRelation   | P_spark_LocalRelation_type     | P_LocalRelation_l@d      | P_local_relation_l@d           |
| LogicalRelation | P_spark_LogicalRelation_type   | P_LogicalRelation_l@d    | P_logicalRelation_l@d          |
| edge dataset    | P_spark_data_type              | P_spark_data_lp-lc@d     | same                           |
| output / input  | P_spark_data_type              | P_spark_data_output@d    | same (input likewise)          |
| flow            | P_spark_flow_type              | P_spark_flow@d           | same                           |
| relationship    | P_x_P                          |                          |                                |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators.graph import with_parent_labels
from lineweave.operators.trees import with_child_values

# Per node kind: catalog type suffix and the stem of the display name. The two relation kinds
# also append '@domain' to the display name.
PROCESS_KINDS = {
    "Project": ("project", "project", False),
    "Filter": ("filter", "filter", False),
    "Union": ("union", "union", False),
    "LocalRelation": ("LocalRelation", "local_relation", True),
    "LogicalRelation": ("LogicalRelation", "logicalRelation", True),
}

PROCESS_COLUMNS = ("flow_id", "node_id", "type_name", "qualified_name", "name")


def _by_op(values: dict[str, Column], default=None) -> Column:
    expr = None
    for op, value in values.items():
        expr = F.when(F.col("op") == op, value) if expr is None else expr.when(F.col("op") == op, value)
    return expr.otherwise(default)


def data_name(prefix: str, middle: Column) -> Column:
    """Name of a dataset entity: P_spark_data_<middle>@domain."""
    return F.concat(F.lit(f"{prefix}_spark_data_"), middle, F.lit("@"), F.col("domain"))


def edge_name(prefix: str, parent_label: Column, child_label: Column) -> Column:
    return data_name(prefix, F.concat(parent_label, F.lit("-"), child_label))


def _extra(df: DataFrame) -> list[str]:
    """Helper columns (names starting with '_') passed through from the input."""
    return [c for c in df.columns if c.startswith("_")]


def process_rows(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One process per surviving node, with inputs and outputs.

    Columns: flow_id, domain, node_id, op, type_name, qualified_name, name, columns, condition,
    is_all (the union's allow_missing_col flag), by_name, inputs, outputs, parent_id.
    `inputs` lists the edge datasets of the surviving children in child order, or the flow's input
    dataset for a node without surviving children; `outputs` is the edge to the parent, or the
    flow's output dataset for the root.
    """
    extra = _extra(qualified)
    nodes = with_parent_labels(qualified)
    nodes = nodes.withColumn("_edge", F.when(F.col("parent_id").isNotNull(),
                                             edge_name(prefix, F.col("parent_label"), F.col("label"))))
    nodes = with_child_values(nodes, F.col("_edge"), "_child_edges")
    type_name = _by_op({op: F.lit(f"{prefix}_spark_{suffix}_type")
                        for op, (suffix, _, _) in PROCESS_KINDS.items()})
    name = _by_op({op: (F.concat(F.lit(f"{prefix}_{stem}_"), F.col("label"), F.lit("@"), F.col("domain"))
                        if with_domain else F.concat(F.lit(f"{prefix}_{stem}_"), F.col("label")))
                   for op, (_, stem, with_domain) in PROCESS_KINDS.items()})
    inputs = F.when(F.size("_child_edges") > 0, F.col("_child_edges")).otherwise(
        F.array(data_name(prefix, F.lit("input"))))
    outputs = F.array(F.coalesce(F.col("_edge"), data_name(prefix, F.lit("output"))))
    return nodes.select(
        "flow_id", "domain", "node_id", "op", type_name.alias("type_name"), "qualified_name",
        name.alias("name"),
        F.when(F.col("op").isin("Project", "LocalRelation", "LogicalRelation"), F.col("columns")).alias("columns"),
        F.when(F.col("op") == "Filter", F.col("condition")).alias("condition"),
        F.when(F.col("op") == "Union", F.col("allow_missing_col")).alias("is_all"),
        F.when(F.col("op") == "Union", F.col("by_name")).alias("by_name"),
        inputs.alias("inputs"), outputs.alias("outputs"), "parent_id",
        F.col("parent_qualified_name").alias("_parent_qualified_name"), *extra)


def processes_of_kind(processes: DataFrame, op: str) -> DataFrame:
    """The processes of one node kind with that kind's detail columns."""
    details = {"Project": ["columns"], "Filter": ["condition"], "Union": ["is_all", "by_name"],
               "LocalRelation": ["columns"], "LogicalRelation": ["columns"]}[op]
    return processes.where(F.col("op") == op).select(*PROCESS_COLUMNS, *details)


def process_inputs(processes: DataFrame) -> DataFrame:
    return processes.select("flow_id", "node_id", "inputs")


def process_outputs(processes: DataFrame) -> DataFrame:
    return processes.select("flow_id", "node_id", "outputs")


def edge_datasets(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One dataset per parent-child edge between surviving nodes, keyed by the child."""
    nodes = with_parent_labels(qualified).where(F.col("parent_id").isNotNull())
    name = edge_name(prefix, F.col("parent_label"), F.col("label"))
    return nodes.select("flow_id", "domain", F.col("node_id").alias("child_id"), "parent_id",
                        F.lit(f"{prefix}_spark_data_type").alias("type_name"),
                        name.alias("qualified_name"), name.alias("name"), *_extra(qualified))


def boundary_datasets(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The output and the input dataset of each flow with survivors; all leaves share the input."""
    roots = qualified.where(F.col("parent_id").isNull())
    rows = roots.select("flow_id", "domain", F.explode(F.array(F.lit("output"), F.lit("input"))).alias("role"),
                        *_extra(qualified))
    name = data_name(prefix, F.col("role"))
    return rows.select("flow_id", "domain", "role", F.lit(f"{prefix}_spark_data_type").alias("type_name"),
                       name.alias("qualified_name"), name.alias("name"), *_extra(qualified))


def flow_entities(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One flow per plan with survivors; `members` are the processes' names in node_id order."""
    members = F.transform(F.array_sort(F.collect_list(F.struct("node_id", "qualified_name"))),
                          lambda s: s["qualified_name"])
    root_domain = F.max(F.when(F.col("parent_id").isNull(), F.col("domain")))
    flows = qualified.groupBy("flow_id").agg(root_domain.alias("domain"), members.alias("members"))
    name = F.concat(F.lit(f"{prefix}_spark_flow@"), F.col("domain"))
    return flows.select("flow_id", "domain", F.lit(f"{prefix}_spark_flow_type").alias("type_name"),
                        name.alias("qualified_name"), name.alias("name"), "members",
                        F.size("members").cast("int").alias("n_members"))


def process_relationships(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One containment link per edge: end1 is the parent (the container), end2 the child."""
    nodes = with_parent_labels(qualified).where(F.col("parent_id").isNotNull())
    return nodes.select("flow_id", "parent_id", F.col("node_id").alias("child_id"),
                        F.lit(f"{prefix}_x_{prefix}").alias("type_name"),
                        F.col("parent_qualified_name").alias("end1"), F.col("qualified_name").alias("end2"),
                        *_extra(qualified))


def flow_node_counts(qualified: DataFrame) -> DataFrame:
    """Surviving node count per flow."""
    return qualified.groupBy("flow_id").agg(F.count(F.lit(1)).cast("int").alias("n_nodes"))
