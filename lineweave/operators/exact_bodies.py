"""Request bodies as exact texts, so that two exports can be compared as strings.

Keys come in a fixed order, descriptions in a fixed wording, and NULL fields are left out. `to_json` writes no
white space and escapes only quotes, backslashes and control characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators.export import RENDER_COLUMNS, LineageTables, datasets_table, reference

KIND_WORDS = {"Union": "union", "LocalRelation": "local relation", "LogicalRelation": "logical relation"}


def _described(subject: str | Column) -> Column:
    return F.concat(F.lit("A description for the "), F.lit(subject))


def _entity(type_name: Column, *attributes: Column) -> Column:
    return F.to_json(F.struct(F.struct(type_name.alias("typeName"), F.struct(*attributes).alias("attributes")).alias("entity")))


def _rows(table: DataFrame, kind: str, node_id: Column, qualified_name: Column, body: Column) -> DataFrame:
    return table.select("flow_id", F.lit(kind).alias("kind"), node_id.cast("int").alias("node_id"), "type_name",
                        qualified_name.cast("string").alias("qualified_name"), body.alias("body")).select(*RENDER_COLUMNS)


def exact_payloads(tables: LineageTables, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per dataset, process, flow and relationship, with its request body."""
    type_name, unique, none = F.col("type_name"), F.col("qualified_name"), F.lit(None)
    named = (unique.alias("qualifiedName"), F.col("name"))
    refer = lambda column, kind: F.transform(column, lambda n: reference(f"{prefix}_spark_{kind}_type", n))

    data = _rows(datasets_table(tables), "dataset", F.col("child_id"), unique, _entity(type_name, F.col("domain"), *named, _described("spark_data").alias("description")))
    flows = _rows(tables.flows, "flow", none, unique, _entity(
        type_name, F.col("domain"), *named, _described("spark_flow").alias("description"), refer("members", "process").alias("relatedEntities")))

    by_kind = F.create_map(*[F.lit(x) for pair in KIND_WORDS.items() for x in pair])
    description = (F.when(F.col("op") == "Filter", "This is a filter entity for Spark")
                   .when(F.col("op") == "Project", F.concat(F.lit("This is an project for the "), type_name))
                   .otherwise(_described(by_kind[F.col("op")])))
    processes = _rows(tables.processes, "process", F.col("node_id"), unique, _entity(
        type_name, *named, description.alias("description"), F.col("columns"), F.col("condition"), F.col("is_all").alias("isAll"),
        F.col("by_name").alias("byName"), refer("inputs", "data").alias("inputs"), refer("outputs", "data").alias("outputs")))

    ends = [reference(f"{prefix}_spark_process_type", F.col(end)).alias(end) for end in ("end2", "end1")]
    links = _rows(tables.relationships, "relationship", F.col("child_id"), none, F.to_json(F.struct(type_name.alias("typeName"), *ends)))
    return data.unionByName(processes).unionByName(flows).unionByName(links)
