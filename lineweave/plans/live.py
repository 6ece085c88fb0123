"""Lineage of a query at hand: from a DataFrame to catalog requests in one call, without running the query."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators.export import build_tables, export_requests
from lineweave.operators.publish import Transport, publish
from lineweave.plans.export import lineage_from_captures
from lineweave.sources import typedefs as D

_LIST_LIMIT = "spark.sql.debug.maxToStringFields"


def capture_query(query: DataFrame, domain: str, flow_id: int = 0) -> DataFrame:
    """One row (flow_id, domain, plan_text) with the printed plans of a query, which is planned but not run.

    The session's limit on printed lists is lifted meanwhile, so no column is cut off.
    """
    spark = query.sparkSession
    limit = spark.conf.get(_LIST_LIMIT)
    spark.conf.set(_LIST_LIMIT, str(2 ** 31 - 1))
    try:
        with redirect_stdout(StringIO()) as printed:
            query.explain(extended=True)
    finally:
        spark.conf.set(_LIST_LIMIT, limit)
    return spark.createDataFrame([(flow_id, domain, printed.getvalue())], "flow_id long, domain string, plan_text string")


def lineage_requests(query: DataFrame, domain: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The query's own requests, as `export_requests` numbers them; none if its last operation is of an unsupported kind."""
    return export_requests(build_tables(lineage_from_captures(capture_query(query, domain), prefix), prefix), prefix)


def default_typedefs(query: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Numbered requests that define the catalog types which lineage uses."""
    return D.registration_requests(D.scan_typedefs(D.default_typedef_docs(query.sparkSession, prefix)))


def query_requests(query: DataFrame, domain: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Type definitions (phase 0) and then every request of the query: seq, phase, endpoint, type_name, qualified_name, body."""
    types = default_typedefs(query, prefix).checkpoint()
    body = F.parse_json("body")
    defined = F.coalesce(*[F.try_variant_get(body, f"$.{kind}[0].name", "string") for kind in ("entityDefs", "relationshipDefs")])
    first = types.select("seq", F.lit(0).alias("phase"), "endpoint", defined.alias("type_name"), F.lit(None).cast("string").alias("qualified_name"), "body")
    own = lineage_requests(query, domain, prefix).withColumn("seq", (F.col("seq") + types.count()).cast("int"))
    return first.unionByName(own.select(first.columns))


def publish_query(query: DataFrame, domain: str, transport: Transport, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Send the type definitions and then the query's lineage over `transport`; returns one response per request."""
    return publish(default_typedefs(query, prefix), lineage_requests(query, domain, prefix), transport)
