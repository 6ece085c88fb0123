"""Rebuilding tables: in which order, what is out of date, and whether one table affects another.

Steps are rows of table lineage, `source_table` to `target_table`. Tables that affect each other cannot be put in
order, so they form one group. Everything else follows from the groups, whose steps have no cycle.

All loops work on tables of steps, one Spark job a round, and end when a round finds nothing new. The number of
rounds depends on how long chains of tables are, not on how many tables there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(steps: DataFrame, source: str = "source_table", target: str = "target_table") -> DataFrame:
    return steps.select(F.col(source).alias("source"), F.col(target).alias("target")).where("source != target").distinct().checkpoint()


def _ends(edges: DataFrame, column: str, name: str) -> DataFrame:
    return edges.select(F.col(column).alias(name)).distinct()


def _on_cycles(edges: DataFrame) -> DataFrame:
    """The edges that are left when tables without a source or without a target are removed again and again."""
    size = edges.count()
    while size:
        edges = edges.join(_ends(edges, "target", "source"), "source", "left_semi").join(_ends(edges, "source", "target"), "target", "left_semi").checkpoint()
        before, size = size, edges.count()
        if size == before:
            break
    return edges


def _least_ancestors(edges: DataFrame) -> DataFrame:
    """`table` and `least`, the smallest table among those that affect it and itself."""
    tables = edges.select(F.explode(F.array("source", "target")).alias("table")).distinct()
    newest = least = tables.withColumn("least", F.col("table")).checkpoint()
    while not newest.isEmpty():
        passed = newest.withColumnRenamed("table", "source").join(edges, "source").groupBy(F.col("target").alias("table")).agg(F.min("least").alias("offered"))
        joined = least.join(passed, "table", "left").select("table", F.least("least", "offered").alias("least"), (F.col("offered") < F.col("least")).alias("changed")).checkpoint()
        newest, least = joined.where("changed").select("table", "least"), joined.select("table", "least")
    return least


def table_groups(steps: DataFrame) -> DataFrame:
    """`table` and `group_name` of every table that affects others which affect it in turn.

    The smallest table among all that affect a table leads its own group: every member is affected by it, and those
    that also affect it are found backwards. Found groups are taken out until no cycle is left.
    """
    edges = _on_cycles(_edges(steps))
    groups = _ends(edges, "source", "table").withColumn("group_name", F.col("table")).limit(0).checkpoint()
    while not edges.isEmpty():
        least = _least_ancestors(edges)
        within = (edges.join(least.select(F.col("table").alias("source"), F.col("least").alias("of_source")), "source")
                  .join(least.select(F.col("table").alias("target"), F.col("least").alias("of_target")), "target")
                  .where("of_source = of_target").select("source", "target").checkpoint())
        newest = members = least.where("table = least").select("table", F.col("least").alias("group_name")).checkpoint()
        while not newest.isEmpty():
            before = within.join(newest.withColumnRenamed("table", "target"), "target").select(F.col("source").alias("table"), "group_name").distinct()
            newest = before.join(members, "table", "left_anti").checkpoint()
            members = members.unionByName(newest)
        members = members.checkpoint()
        groups = groups.unionByName(members)
        left = edges.join(members.select(F.col("table").alias("source")), "source", "left_anti").join(members.select(F.col("table").alias("target")), "target", "left_anti")
        edges = _on_cycles(left.checkpoint())
    lone = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return groups.join(lone, "group_name", "left_semi").select("table", "group_name")


def rebuild_order(steps: DataFrame) -> DataFrame:
    """One row per table: its group, the group's size, and `level`; tables of one level can be rebuilt at the same time.

    A table's level is above those of everything that it is built from, its own group aside.
    """
    tables = steps.select(F.explode(F.array("source_table", "target_table")).alias("table")).distinct()
    grouped = tables.join(table_groups(steps), "table", "left").withColumn("group_name", F.coalesce("group_name", "table")).checkpoint()
    named = [grouped.select(F.col("table").alias(f"{end}_table"), F.col("group_name").alias(end)) for end in ("source", "target")]
    edges = _edges(steps.join(named[0], "source_table").join(named[1], "target_table"), "source", "target")
    waiting, level = _ends(grouped, "group_name", "group_name").checkpoint(), 0
    levels = waiting.withColumn("level", F.lit(0)).limit(0)
    while not waiting.isEmpty():
        fed = waiting.join(_ends(edges, "target", "group_name"), "group_name", "left_semi").checkpoint()
        levels = levels.unionByName(waiting.join(fed, "group_name", "left_anti").withColumn("level", F.lit(level)))
        edges = edges.join(fed.withColumnRenamed("group_name", "source"), "source", "left_semi").checkpoint()
        waiting, level = fed, level + 1
    sizes = grouped.groupBy("group_name").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return grouped.join(sizes, "group_name").join(levels, "group_name").select(F.col("table").alias("table_name"), "group_name", "group_size", "level")


def _reached(start: DataFrame, edges: DataFrame) -> DataFrame:
    """`at` and `hub` for every place that `start` holds or that edges `here` to `there` lead to from one, each pair once."""
    newest = found = start.distinct().checkpoint()
    while not newest.isEmpty():
        ahead = newest.join(edges, newest["at"] == edges["here"]).select(F.col("there").alias("at"), "hub").distinct()
        newest = ahead.join(found, ["at", "hub"], "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found


def reachability_index(steps: DataFrame) -> DataFrame:
    """Two lists of numbers per table, `reaches` and `reached_by`.

    One table affects a different one exactly if its `reaches` and the other's `reached_by` share a number. A number
    stands for a group of tables through which one gets from the first to the second.

    The levels of the rebuild order are cut in half. A way from the lower into the upper half leaves the lower one at
    some table, a hub: below, tables note the hubs that they reach, and above, those that reach them. Both halves are
    then cut again, all at the same time, so a table notes hubs once for each halving.
    """
    order = rebuild_order(steps).checkpoint()
    number = F.xxhash64("group_name")
    groups = order.select("group_name", "level", number.alias("g")).distinct()
    ends = [order.select(F.col("table_name").alias(f"{end}_table"), number.alias(end), F.col("level").alias(f"{end}_level")) for end in ("source", "target")]
    edges = (steps.join(ends[0], "source_table").join(ends[1], "target_table").where("source != target")
             .select("source", "target", "source_level", "target_level").distinct().checkpoint())
    own = groups.select(F.col("g").alias("at"), F.col("g").alias("hub"))
    down, up = [own], [own]
    width = 1 << max(0, order.agg(F.max("level")).first()[0] or 0).bit_length()
    while width > 1:
        part = lambda end, size: F.floor(F.col(f"{end}_level") / size)
        inside = edges.where(part("source", width // 2) == part("target", width // 2))
        crossing = edges.where((part("source", width) == part("target", width)) & (part("source", width // 2) != part("target", width // 2)))
        down.append(_reached(crossing.select(F.col("source").alias("at"), F.col("source").alias("hub")),
                             inside.select(F.col("target").alias("here"), F.col("source").alias("there"))))
        up.append(_reached(crossing.select(F.col("target").alias("at"), F.col("source").alias("hub")),
                           inside.select(F.col("source").alias("here"), F.col("target").alias("there"))))
        width //= 2

    def listed(parts: list[DataFrame], name: str) -> DataFrame:
        every = parts[0]
        for more in parts[1:]:
            every = every.unionByName(more)
        return every.checkpoint().groupBy(F.col("at").alias("g")).agg(F.collect_set("hub").alias(name))

    return (order.select("table_name", number.alias("g")).join(listed(down, "reaches"), "g").join(listed(up, "reached_by"), "g")
            .select("table_name", "reaches", "reached_by"))


def outdated_tables(writes: DataFrame) -> DataFrame:
    """Tables whose latest write is older than that of something they are built from, directly or through others.

    Output: table_name, written_at, n_newer_sources and `distance`, the fewest steps to a table with a newer source.
    """
    latest = (writes.groupBy(F.col("target_table").alias("table_name"))
              .agg(F.max_by(F.struct("captured_at", "sources"), F.struct("captured_at", "app_id", "execution_id")).alias("w"))
              .select("table_name", F.col("w.captured_at").alias("written_at"), "w.sources").checkpoint())
    steps = (latest.select("table_name", "written_at", F.explode("sources").alias("source")).where("source != table_name")
             .join(latest.select(F.col("table_name").alias("source"), F.col("written_at").alias("source_at")), "source").checkpoint())
    newer = steps.where("source_at > written_at").groupBy("table_name").agg(F.count(F.lit(1)).cast("int").alias("n_newer_sources")).checkpoint()
    newest = found = newer.select("table_name", F.lit(0).alias("distance"))
    distance = 0
    while not newest.isEmpty():
        distance += 1
        fed = steps.join(newest.select(F.col("table_name").alias("source")), "source", "left_semi").select("table_name").distinct()
        newest = fed.join(found, "table_name", "left_anti").withColumn("distance", F.lit(distance)).checkpoint()
        found = found.unionByName(newest)
    return (found.join(latest, "table_name").join(newer, "table_name", "left")
            .select("table_name", "written_at", F.coalesce("n_newer_sources", F.lit(0)).alias("n_newer_sources"), "distance"))
