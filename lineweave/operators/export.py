"""Catalog export: render entity rows as JSON request bodies and order them into requests.

Bodies are built with `to_json(struct(...))`, which escapes every string and leaves out NULL
fields. Requests of a flow are numbered so that every entity is sent before anything refers to it:

| phase | content            | order          | endpoint     |
| ----- | ------------------ | -------------- | ------------ |
| 1     | output dataset     |                | entity       |
| 2     | input dataset      |                | entity       |
| 3     | edge datasets      | child node_id  | entity       |
| 4     | processes          | node_id        | entity       |
| 5     | flow               |                | entity       |
| 6     | relationships      | child node_id  | relationship |
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators import entities as E

# Fixed description attribute per entity kind.
DESCRIPTIONS = {
    "output": "Data written by the final operation of a Spark flow",
    "input": "Data read by the source operations of a Spark flow",
    "edge": "Intermediate data passed from one Spark operation to the next",
    "Project": "Spark projection: computes the listed output expressions",
    "Filter": "Spark filter: keeps the rows that satisfy the condition",
    "Union": "Spark union: concatenates the rows of its inputs",
    "LocalRelation": "Spark in-memory relation with the listed columns",
    "LogicalRelation": "Spark data source scan with the listed columns",
    "flow": "Spark flow: every operation of one recorded query",
}

RENDER_COLUMNS = ("flow_id", "kind", "node_id", "type_name", "qualified_name", "body")
REQUEST_COLUMNS = ("flow_id", "domain", "seq", "phase", "endpoint", "type_name", "qualified_name", "body")


@dataclass(frozen=True)
class LineageTables:
    """The entity tables of a set of flows, all keyed by flow_id."""
    processes: DataFrame
    edges: DataFrame
    boundaries: DataFrame
    flows: DataFrame
    relationships: DataFrame


def build_tables(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> LineageTables:
    """Entity tables of `qualified` nodes; each row carries its node's `_rank`, the flow's `_n` and `_flow_domain`.

    Request numbers follow from each node's rank among its flow's N surviving nodes (root first):
    datasets 1 (output), 2 (input) and rank + 1 (edge to a node), processes N + 1 + rank,
    the flow 2N + 2 and relationships 2N + 1 + rank, where rank runs 1..N by node_id. Computing them
    per row keeps the numbering free of any window over the combined request rows.
    """
    by_flow = Window.partitionBy("flow_id")
    ranked = (qualified
              .withColumn("_rank", F.row_number().over(Window.partitionBy("flow_id").orderBy("node_id")))
              .withColumn("_n", F.count(F.lit(1)).over(by_flow))
              .withColumn("_flow_domain", F.max(F.when(F.col("parent_id").isNull(), F.col("domain"))).over(by_flow)))
    processes = E.process_rows(ranked, prefix)
    edges = E.edge_datasets(ranked, prefix)
    boundaries = E.boundary_datasets(ranked, prefix)
    flows = E.flow_entities(ranked, prefix)
    relationships = E.process_relationships(ranked, prefix)
    return LineageTables(processes=processes, edges=edges, boundaries=boundaries, flows=flows,
                         relationships=relationships)


def reference(type_name: str, name: Column) -> Column:
    """An entity reference: {"typeName": ..., "uniqueAttributes": {"qualifiedName": name}}."""
    return F.struct(F.lit(type_name).alias("typeName"),
                    F.struct(name.alias("qualifiedName")).alias("uniqueAttributes"))


def _entity_body(type_name: Column, attributes: Column) -> Column:
    return F.to_json(F.struct(F.struct(type_name.alias("typeName"), attributes.alias("attributes")).alias("entity")))


def _description(key: Column) -> Column:
    expr = None
    for k, text in DESCRIPTIONS.items():
        expr = F.when(key == k, F.lit(text)) if expr is None else expr.when(key == k, F.lit(text))
    return expr


def _request(kind: str, phase: int, seq: Column, node_id: Column, type_name: Column, qualified_name: Column,
             body: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(phase).alias("phase"), seq.cast("int").alias("seq"),
                    node_id.cast("int").alias("node_id"), type_name.alias("type_name"),
                    qualified_name.alias("qualified_name"), body.alias("body"))


def _dataset_body(type_name: Column, name: Column, role: str) -> Column:
    attributes = F.struct(name.alias("qualifiedName"), name.alias("name"),
                          F.lit(DESCRIPTIONS[role]).alias("description"), F.col("domain").alias("domain"))
    return _entity_body(type_name, attributes)


def payload_rows(tables: LineageTables, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every entity row rendered: flow_id, _flow_domain, kind, node_id, type_name, qualified_name, body,
    phase and _seq (the request number within the flow).

    Edge datasets and relationships are projections of the process rows (an edge is named by the
    child's output, a relationship joins the parent's and the child's names), and a root also
    yields the flow's output and input datasets. So one `explode` over the process rows produces
    every request but the flow's, in one pass; flows come from their own table.
    """
    data_type, process_type = F.lit(f"{prefix}_spark_data_type"), f"{prefix}_spark_process_type"
    p = tables.processes
    n, rank, is_root = F.col("_n"), F.col("_rank"), F.col("parent_id").isNull()
    no_node = F.lit(None)

    process_attributes = F.struct(
        F.col("qualified_name").alias("qualifiedName"), F.col("name").alias("name"),
        _description(F.col("op")).alias("description"),
        F.col("columns").alias("columns"), F.col("condition").alias("condition"),
        F.col("is_all").alias("isAll"), F.col("by_name").alias("byName"),
        F.transform("inputs", lambda name: reference(f"{prefix}_spark_data_type", name)).alias("inputs"),
        F.transform("outputs", lambda name: reference(f"{prefix}_spark_data_type", name)).alias("outputs"))
    process = _request("process", 4, n + 1 + rank, F.col("node_id"), F.col("type_name"), F.col("qualified_name"),
                       _entity_body(F.col("type_name"), process_attributes))

    edge = F.get(F.col("outputs"), 0)
    edge_dataset = F.when(~is_root, _request("dataset", 3, rank + 1, F.col("node_id"), data_type, edge,
                                             _dataset_body(data_type, edge, "edge")))
    end1, end2 = F.col("_parent_qualified_name"), F.col("qualified_name")
    relationship_type = F.lit(f"{prefix}_x_{prefix}")
    relationship_body = F.to_json(F.struct(relationship_type.alias("typeName"),
                                           reference(process_type, end1).alias("end1"),
                                           reference(process_type, end2).alias("end2")))
    relationship = F.when(~is_root, _request("relationship", 6, 2 * n + 1 + rank, F.col("node_id"), relationship_type,
                                             F.lit(None).cast("string"), relationship_body))
    boundary = {role: E.data_name(prefix, F.lit(role)) for role in ("output", "input")}
    output_dataset = F.when(is_root, _request("dataset", 1, F.lit(1), no_node, data_type, boundary["output"],
                                              _dataset_body(data_type, boundary["output"], "output")))
    input_dataset = F.when(is_root, _request("dataset", 2, F.lit(2), no_node, data_type, boundary["input"],
                                             _dataset_body(data_type, boundary["input"], "input")))
    entries = F.filter(F.array(output_dataset, input_dataset, edge_dataset, process, relationship),
                       lambda e: e.isNotNull())
    per_node = (p.select("flow_id", "_flow_domain", F.explode(entries).alias("e"))
                .select("flow_id", "_flow_domain", "e.kind", "e.node_id", "e.type_name", "e.qualified_name",
                        "e.body", "e.phase", F.col("e.seq").alias("_seq")))

    f = tables.flows
    flow_attributes = F.struct(
        F.col("qualified_name").alias("qualifiedName"), F.col("name").alias("name"),
        F.lit(DESCRIPTIONS["flow"]).alias("description"), F.col("domain").alias("domain"),
        F.transform("members", lambda name: reference(process_type, name)).alias("relatedPicoSparkEntities"))
    flows = f.select("flow_id", F.col("domain").alias("_flow_domain"), F.lit("flow").alias("kind"),
                     F.lit(None).cast("int").alias("node_id"), "type_name", "qualified_name",
                     _entity_body(F.col("type_name"), flow_attributes).alias("body"), F.lit(5).alias("phase"),
                     (2 * F.col("n_members") + 2).cast("int").alias("_seq"))
    return per_node.unionByName(flows)


def render_payloads(tables: LineageTables, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One JSON request body per dataset, process, flow and relationship row."""
    return payload_rows(tables, prefix).select(*RENDER_COLUMNS)


def export_requests(tables: LineageTables, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every request of every flow, numbered 1..3N+1 per flow in dependency order."""
    rows = payload_rows(tables, prefix)
    return rows.select("flow_id", F.col("_flow_domain").alias("domain"), F.col("_seq").cast("int").alias("seq"),
                       F.col("phase").cast("int").alias("phase"),
                       F.when(F.col("phase") == 6, "relationship").otherwise("entity").alias("endpoint"),
                       "type_name", "qualified_name", "body")


def public(df: DataFrame) -> DataFrame:
    """The table without helper columns (names starting with '_')."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def datasets_table(tables: LineageTables) -> DataFrame:
    """Boundary and edge datasets in one table: role is 'output', 'input' or 'edge'."""
    edges = tables.edges.select("flow_id", "domain", F.lit("edge").alias("role"), "child_id", "type_name",
                                "qualified_name", "name")
    boundaries = tables.boundaries.select("flow_id", "domain", "role", F.lit(None).cast("int").alias("child_id"),
                                          "type_name", "qualified_name", "name")
    return boundaries.unionByName(edges)


def write_lineage(qualified: DataFrame, output_dir: str, prefix: str = DEFAULT_PREFIX,
                  partition: str = "", mode: str = "errorifexists") -> DataFrame:
    """Write the entity tables and the ordered requests of `qualified` nodes under `output_dir`.

    Tables: processes, datasets, flows, relationships (each keyed by flow_id) and requests, each
    file of which holds whole flows sorted by (flow_id, seq). `partition` (such as 'batch_id=3') places
    every table's rows in that sub-folder. Returns the requests as written.
    """
    spark = qualified.sparkSession
    suffix = f"/{partition}" if partition else ""
    tables = build_tables(qualified, prefix)
    for name, table in [("processes", tables.processes), ("datasets", datasets_table(tables)),
                        ("flows", tables.flows), ("relationships", tables.relationships)]:
        public(table).write.mode(mode).parquet(f"{output_dir}/{name}{suffix}")
    requests = export_requests(tables, prefix)
    # Hash by flow_id, then sort: each file holds whole flows in (flow_id, seq) order, with one
    # shuffle and no sampling pass over the requests.
    (requests.repartition("flow_id").sortWithinPartitions("flow_id", "seq")
     .write.mode(mode).parquet(f"{output_dir}/requests{suffix}"))
    return spark.read.parquet(f"{output_dir}/requests{suffix}")
