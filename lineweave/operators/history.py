"""The metadata catalog as of a moment, and how many names a domain used over any span of days.

A domain has the entities that its latest flow sent. A flow is valid from its own time to that of the domain's next
flow, and of flows with the same time only the one with the greatest id is ever valid.

Neighbours in time are found within a day first, and days are linked by their first and last flows, so a domain
with very many flows is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators import entities as E

SKETCH_BITS = 14  # a standard error of 0.8 %


def sent_entities(qualified: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """domain, flow_id, type_name and qualified_name of every entity that a flow sends, each once."""
    entity = lambda kind, name: F.struct(F.lit(f"{prefix}_spark_{kind}_type").alias("type_name"), name.alias("qualified_name"))
    always = F.array(F.struct("type_name", "qualified_name"), entity("data", F.get("outputs", F.lit(0))))
    of_root = F.array(entity("data", E.data_name(prefix, F.lit("input"))), entity("flow", F.concat(F.lit(f"{prefix}_spark_flow@"), "domain")))
    listed = F.when(F.col("parent_id").isNull(), F.concat(always, of_root)).otherwise(always)
    return E.process_rows(qualified, prefix).select("domain", "flow_id", F.explode(listed).alias("e")).select("domain", "flow_id", "e.*").distinct()


def flow_spans(qualified: DataFrame, times: DataFrame) -> DataFrame:
    """domain, flow_id, valid_from and valid_to of every flow that was ever valid, with `previous` and `next`, its neighbours' ids."""
    flow = F.struct(F.col("flow_at").alias("at"), F.col("flow_id").alias("id"))
    valid = (qualified.where("parent_id is null").join(times, "flow_id").groupBy("domain", "flow_at").agg(F.max("flow_id").alias("flow_id"))
             .select("domain", F.to_date("flow_at").alias("day"), flow.alias("flow")).checkpoint())
    by_day = Window.partitionBy("domain").orderBy("day")
    days = (valid.groupBy("domain", "day").agg(F.min("flow").alias("first"), F.max("flow").alias("last"))
            .select("domain", "day", F.lag("last").over(by_day).alias("day_before"), F.lead("first").over(by_day).alias("day_after")))
    within = Window.partitionBy("domain", "day").orderBy("flow")
    near = valid.select("domain", "day", "flow", F.lag("flow").over(within).alias("before"), F.lead("flow").over(within).alias("after"))
    linked = near.join(days, ["domain", "day"]).select("domain", "flow", F.coalesce("before", "day_before").alias("before"), F.coalesce("after", "day_after").alias("after"))
    return linked.select("domain", F.col("flow.id").alias("flow_id"), F.col("flow.at").alias("valid_from"), F.col("after.at").alias("valid_to"),
                         F.col("before.id").alias("previous"), F.col("after.id").alias("next"))


def catalog_history(qualified: DataFrame, times: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per domain, entity and unbroken span in which the domain has the entity.

    Output: domain, qualified_name, type_name, valid_from and valid_to, which is NULL while the entity is still there.
    """
    spans = flow_spans(qualified, times).checkpoint()
    sent = sent_entities(qualified, prefix).join(spans.drop("domain"), "flow_id").checkpoint()
    has = sent.select(F.col("flow_id").alias("other"), F.col("qualified_name").alias("name"))
    neighbour = lambda side: has.withColumnRenamed("other", side).withColumnRenamed("name", "qualified_name").withColumn(f"in_{side}", F.lit(True))
    edges = (sent.join(neighbour("previous"), ["previous", "qualified_name"], "left").join(neighbour("next"), ["next", "qualified_name"], "left")
             .where("in_previous is null or in_next is null")
             .select("domain", "qualified_name", "type_name", "valid_from", F.to_date("valid_from").alias("day"), F.col("in_previous").isNull().alias("starts"),
                     F.when(F.col("in_next").isNull(), F.struct("valid_to")).alias("end")).checkpoint())
    # The end that belongs to a start is the first one from there on, on the same day or a later one.
    entity = ["domain", "qualified_name"]
    onwards = Window.partitionBy(*entity, "day").orderBy("valid_from").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy(*entity).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = (edges.groupBy(*entity, "day").agg(F.min_by("end", F.when(F.col("end").isNotNull(), F.col("valid_from"))).alias("first_end"))
            .select(*entity, "day", F.first("first_end", ignorenulls=True).over(later).alias("later_end")))
    closed = edges.withColumn("same_day", F.first("end", ignorenulls=True).over(onwards)).where("starts").join(days, [*entity, "day"])
    return closed.select(*entity, "type_name", "valid_from", F.coalesce("same_day", "later_end")["valid_to"].alias("valid_to"))


def entities_at(moments: DataFrame, qualified: DataFrame, times: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The rows of `moments` (domain, moment) with every entity that the domain has then, as type_name and qualified_name.

    Each flow is listed under the days on which it is valid, so a moment meets only the flows of its day.
    """
    asked = moments.withColumn("day", F.to_date("moment"))
    last = F.lit(asked.agg(F.max("day")).first()[0]).cast("date")
    spans = flow_spans(qualified, times).select("domain", "flow_id", "valid_from", "valid_to")
    first, until = F.to_date("valid_from"), F.least(F.to_date("valid_to"), last)
    listed = spans.where(first <= until).withColumn("day", F.explode(F.sequence(first, until)))
    valid = asked.join(listed, ["domain", "day"]).where("valid_from <= moment and (valid_to is null or moment < valid_to)")
    return valid.select("domain", "moment", "flow_id").join(sent_entities(qualified, prefix).drop("domain"), "flow_id").drop("flow_id")


def daily_name_sketches(qualified: DataFrame, times: DataFrame) -> DataFrame:
    """domain, day and `names`, a HyperLogLog sketch of the process names that the domain used that day."""
    dated = qualified.select("flow_id", "domain", "qualified_name").join(times, "flow_id")
    return dated.groupBy("domain", F.to_date("flow_at").alias("day")).agg(F.hll_sketch_agg("qualified_name", SKETCH_BITS).alias("names"))


def distinct_names_by_span(sketches: DataFrame) -> DataFrame:
    """domain, first_day, last_day and est_names for every span between two days on which the domain has a sketch."""
    ends = sketches.select("domain", F.col("day").alias("last_day"), "names")
    spans = sketches.select("domain", F.col("day").alias("first_day")).join(ends, "domain").where("first_day <= last_day")
    grown = Window.partitionBy("domain", "first_day").orderBy("last_day")
    return spans.select("domain", "first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("names").over(grown)).alias("est_names"))
