"""Catalog type definitions: JSON documents holding arrays of type-definition objects.

Each array element has the arrays enumDefs, structDefs, classificationDefs, entityDefs,
relationshipDefs and businessMetadataDefs. Documents are split by Python's strict JSON parser, which
rejects trailing text and lets the last of repeated keys win; numbers keep their text. Later steps pick
fields out of the elements with Spark's VARIANT type.
"""

from __future__ import annotations

import json
import re
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lineweave import DEFAULT_PREFIX

ERROR_INVALID_JSON = "invalid_json"
ERROR_NOT_ARRAY = "not_array"
TYPEDEF_ENDPOINT = "types/typedefs"


_SPLIT = StructType([StructField("error", StringType()), StructField("bodies", ArrayType(StringType()))])
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")  # valid in JSON, but not in UTF-8 unless escaped


class _Number(str):
    """A number as it was written; as a number it might be rounded."""


def _compact(value) -> str:
    if type(value) is _Number:
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(key)}:{_compact(item)}" for key, item in value.items()) + "}"
    return _LONE_SURROGATE.sub(lambda c: f"\\u{ord(c[0]):04x}", json.dumps(value, ensure_ascii=False))


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def split_array(doc: str) -> tuple[str | None, list[str]]:
    """(error, compact JSON of each element) of a JSON document."""
    try:
        value = json.loads(doc, parse_float=_Number, parse_int=_Number, parse_constant=_reject)
        if not isinstance(value, list):
            return ERROR_NOT_ARRAY, []
        return None, [_compact(element) for element in value]
    except (ValueError, RecursionError):
        return ERROR_INVALID_JSON, []


@arrow_udf(_SPLIT)
def _split_arrays(docs: pa.Array) -> pa.Array:
    split = [split_array(doc.as_py()) for doc in docs]
    return pa.StructArray.from_arrays([pa.array([e for e, _ in split], pa.string()),
                                       pa.array([b for _, b in split], pa.list_(pa.string()))], ["error", "bodies"])


def scan_typedefs(docs: DataFrame) -> DataFrame:
    """Split each document (`doc_id`, `doc`) into its array elements.

    One row per element: `doc_id, ordinal` (0-based), `body` (the element as compact JSON) and
    `error` NULL. A document that is not valid JSON (blank included) gives one row with error
    'invalid_json'; valid JSON that is not an array gives one with 'not_array'. An empty array and
    a NULL document give no rows.
    """
    split = docs.where(F.col("doc").isNotNull()).select("doc_id", _split_arrays("doc").alias("s"))
    elements = F.transform("s.bodies", lambda body, i: F.struct(i.alias("ordinal"), body.alias("body"), F.lit(None).cast("string").alias("error")))
    failure = F.array(F.struct(F.lit(None).cast("int").alias("ordinal"), F.lit(None).cast("string").alias("body"), F.col("s.error").alias("error")))
    return split.select("doc_id", F.explode(F.when(F.col("s.error").isNull(), elements).otherwise(failure)).alias("e")).select("doc_id", "e.*")


def _element(body_col: str = "body"):
    return F.try_parse_json(F.col(body_col))


def entity_defs(scanned: DataFrame) -> DataFrame:
    """Entity definitions of error-free elements: doc_id, ordinal, name, def (variant)."""
    defs = F.try_variant_get(_element(), "$.entityDefs", "array<variant>")
    return (scanned.where(F.col("error").isNull())
            .select("doc_id", "ordinal", F.explode(defs).alias("def"))
            .select("doc_id", "ordinal", F.try_variant_get("def", "$.name", "string").alias("name"), "def"))


def relationship_defs(scanned: DataFrame) -> DataFrame:
    """Relationship definitions of error-free elements: doc_id, ordinal, name, def (variant)."""
    defs = F.try_variant_get(_element(), "$.relationshipDefs", "array<variant>")
    return (scanned.where(F.col("error").isNull())
            .select("doc_id", "ordinal", F.explode(defs).alias("def"))
            .select("doc_id", "ordinal", F.try_variant_get("def", "$.name", "string").alias("name"), "def"))


def attribute_catalog(scanned: DataFrame) -> DataFrame:
    """One row per declared attribute of each entity definition.

    Columns: doc_id, ordinal, type_name, attribute, attribute_type, is_optional (NULL if absent).
    """
    attrs = F.try_variant_get("def", "$.attributeDefs", "array<variant>")
    return (entity_defs(scanned)
            .select("doc_id", "ordinal", F.col("name").alias("type_name"), F.explode(attrs).alias("a"))
            .select("doc_id", "ordinal", "type_name",
                    F.try_variant_get("a", "$.name", "string").alias("attribute"),
                    F.try_variant_get("a", "$.typeName", "string").alias("attribute_type"),
                    F.try_variant_get("a", "$.isOptional", "boolean").alias("is_optional")))


def definition_refs(scanned: DataFrame) -> DataFrame:
    """Named definitions with the names they build on: doc_id, ordinal, name, ref (NULL if none).

    Entity definitions refer to their superTypes, relationship definitions to their two end types.
    """
    entities = entity_defs(scanned).where(F.col("name").isNotNull()).select(
        "doc_id", "ordinal", "name",
        F.explode_outer(F.try_variant_get("def", "$.superTypes", "array<string>")).alias("ref"))
    ends = F.array(F.try_variant_get("def", "$.endDef1.type", "string"),
                   F.try_variant_get("def", "$.endDef2.type", "string"))
    relationships = relationship_defs(scanned).where(F.col("name").isNotNull()).select(
        "doc_id", "ordinal", "name", F.explode_outer(F.filter(ends, lambda x: x.isNotNull())).alias("ref"))
    return entities.unionByName(relationships)


def order_check(scanned: DataFrame) -> DataFrame:
    """Per (doc_id, name): defined_at, n_refs (references to names defined in the doc) and ok.

    ok means every such reference is defined at an ordinal before the referring definition.
    """
    refs = definition_refs(scanned)
    defined = refs.groupBy("doc_id", "name").agg(F.min("ordinal").alias("defined_at"))
    targets = defined.select("doc_id", F.col("name").alias("ref"), F.col("defined_at").alias("ref_at"))
    joined = refs.join(targets, ["doc_id", "ref"], "left")
    per_name = joined.groupBy("doc_id", "name").agg(
        F.count("ref_at").cast("int").alias("n_refs"),
        F.coalesce(F.bool_and(F.when(F.col("ref_at").isNotNull(), F.col("ref_at") < F.col("ordinal"))),
                   F.lit(True)).alias("ok"))
    return defined.join(per_name, ["doc_id", "name"]).select(
        "doc_id", "name", F.col("defined_at").cast("int").alias("defined_at"), "n_refs", "ok")


def supertype_closure(scanned: DataFrame) -> DataFrame:
    """Every (doc_id, type_name, ancestor) reachable through superTypes, with the fewest edges.

    Breadth-first: each round joins the newest pairs with the edges and keeps pairs not seen before.
    The loop ends with the first round that finds none, after at most as many rounds as a document
    has names.
    """
    edges = (entity_defs(scanned).where(F.col("name").isNotNull())
             .select("doc_id", F.col("name").alias("type_name"),
                     F.explode(F.try_variant_get("def", "$.superTypes", "array<string>")).alias("ancestor"))
             .where(F.col("ancestor").isNotNull()).distinct())
    edges = edges.checkpoint()
    found = edges.withColumn("distance", F.lit(1))
    frontier = found
    for distance in count(2):
        step = (frontier.alias("f").join(edges.alias("e"), (F.col("f.doc_id") == F.col("e.doc_id"))
                                         & (F.col("f.ancestor") == F.col("e.type_name")))
                .select(F.col("f.doc_id").alias("doc_id"), F.col("f.type_name").alias("type_name"),
                        F.col("e.ancestor").alias("ancestor")).distinct())
        new = step.join(found, ["doc_id", "type_name", "ancestor"], "left_anti").withColumn("distance", F.lit(distance))
        new = new.checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new)
        frontier = new
    return found.select("doc_id", "type_name", "ancestor", F.col("distance").cast("int").alias("distance"))


def registration_requests(scanned: DataFrame) -> DataFrame:
    """Number the error-free elements 1.. in (doc_id, ordinal) order as 'types/typedefs' requests.

    Sequence numbers come from per-document counts, so only one row per document passes through
    the single ordered window. Error rows keep their error and get no seq or endpoint.
    """
    good = scanned.where(F.col("error").isNull())
    per_doc = good.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_doc.select("doc_id", (F.sum("n").over(Window.orderBy("doc_id")) - F.col("n")).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("ordinal"))
    numbered = (good.join(offsets, "doc_id")
                .select("doc_id", "ordinal", (F.col("offset") + rank).cast("int").alias("seq"),
                        F.lit(TYPEDEF_ENDPOINT).alias("endpoint"), "body", "error"))
    errors = scanned.where(F.col("error").isNotNull()).select(
        "doc_id", "ordinal", F.lit(None).cast("int").alias("seq"), F.lit(None).cast("string").alias("endpoint"),
        "body", "error")
    return numbered.unionByName(errors)


def default_typedef_docs(spark: SparkSession, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The nine type definitions lineage needs, as one document (`doc_id` 0, `doc`), in dependency order."""
    p = prefix
    data, process = f"{p}_spark_data_type", f"{p}_spark_process_type"

    def attr(name, type_name):
        return {"name": name, "typeName": type_name, "isOptional": True, "cardinality": "SINGLE",
                "isUnique": False, "isIndexable": False}

    def entity(name, description, supers, attributes):
        return {"enumDefs": [], "structDefs": [], "classificationDefs": [], "relationshipDefs": [],
                "businessMetadataDefs": [],
                "entityDefs": [{"name": name, "description": description, "superTypes": supers,
                                "attributeDefs": attributes}]}

    elements = [
        entity(data, "Data passed between Spark operations", ["DataSet"], [attr("domain", "string")]),
        entity(process, "A Spark operation", ["Process"],
               [attr("inputs", f"array<{data}>"), attr("outputs", f"array<{data}>")]),
        entity(f"{p}_spark_project_type", "Spark projection", [process], [attr("columns", "array<string>")]),
        entity(f"{p}_spark_filter_type", "Spark filter", [process], [attr("condition", "string")]),
        entity(f"{p}_spark_union_type", "Spark union", [process], [attr("isAll", "boolean"), attr("byName", "boolean")]),
        entity(f"{p}_spark_LocalRelation_type", "Spark in-memory relation", [process],
               [attr("columns", "array<string>")]),
        entity(f"{p}_spark_LogicalRelation_type", "Spark data source scan", [process],
               [attr("columns", "array<string>")]),
        entity(f"{p}_spark_flow_type", "All operations of one Spark query", [process],
               [attr("domain", "string"), attr("relatedPicoSparkEntities", f"array<{process}>")]),
        {"enumDefs": [], "structDefs": [], "classificationDefs": [], "entityDefs": [], "businessMetadataDefs": [],
         "relationshipDefs": [{
             "name": f"{p}_x_{p}", "typeVersion": "1.0", "relationshipCategory": "AGGREGATION",
             "relationshipLabel": f"__{p}_x_{p}", "propagateTags": "NONE",
             "endDef1": {"type": process, "name": "sourceEntity", "isContainer": True, "cardinality": "SET",
                         "isLegacyAttribute": False},
             "endDef2": {"type": process, "name": "targetEntity", "isContainer": False, "cardinality": "SINGLE",
                         "isLegacyAttribute": False}}]},
    ]
    return spark.createDataFrame([(0, json.dumps(elements))], "doc_id long, doc string")
