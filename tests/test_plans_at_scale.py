"""Lineage over many flows built from `orders`: one flow per order, its tree one of the seven shapes.

The expected counts for sf0.001 follow from the shapes and the order keys.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lineweave.operators import export as X
from lineweave.operators import graph as G
from shapes import SHAPES


def test_counts_over_orders(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "orders.parquet")).select("o_orderkey")
    # One row per node of each shape, joined to the orders whose key selects that shape.
    shape_nodes = spark.createDataFrame(
        [(number, node_id, depth, op) for number, shape in SHAPES.items() for node_id, (depth, op) in enumerate(shape)],
        "shape int, node_id int, depth int, op string")
    nodes = (orders.join(F.broadcast(shape_nodes), F.pmod(F.col("o_orderkey"), F.lit(7)) == F.col("shape"))
             .select(F.col("o_orderkey").alias("flow_id"),
                     F.concat(F.lit("d"), F.col("o_orderkey").cast("string"), F.lit(".example")).alias("domain"),
                     "node_id", "depth", "op", F.array(F.lit("c")).alias("columns"),
                     F.lit(None).cast("string").alias("condition"), F.lit(None).cast("boolean").alias("by_name"),
                     F.lit(None).cast("boolean").alias("allow_missing_col")))
    assert nodes.select("flow_id").distinct().count() == 1500 and nodes.count() == 6642
    qualified = G.lineage_nodes(nodes, "pico").cache()
    assert qualified.select("flow_id").distinct().count() == 1286
    assert qualified.count() == 4930
    assert qualified.select("qualified_name").distinct().count() == 4502
    tables = X.build_tables(qualified, "pico")
    assert tables.edges.count() == 3644
    assert X.export_requests(tables, "pico").count() == 16076
