"""Mixing documents of many sources to target weights, within a budget of tokens.

Sources form a tree: a domain has languages, a language has sources. The budget flows down the tree in
proportion to the weights of siblings. A branch that cannot use its share, because it holds too few tokens
even when each document is repeated the permitted number of times, leaves the rest to its siblings in
proportion to their weights. Only what all siblings together cannot use goes back to the level above.

Each source then gives whole epochs of its documents and a prefix of one more. An epoch's order follows from
a seed, so a selection can be repeated exactly. The last document of the prefix is found without sorting a
source: token counts per slice of the order tell in which slice the budget runs out, and only that slice,
some ten thousand documents, is added up one by one.

Everything is made of built-in functions. What is joined to the documents is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.session import read_table

LEVELS = ("domain", "lang", "source")
#: Target weights of the values of each level; values that are not listed weigh 1.
WEIGHTS: dict[str, dict[str, float]] = {"lang": {"en": 3.0}}
MAX_EPOCHS = 4
SEED = 20
BYTES_PER_TOKEN = 4
SLICE_DOCUMENTS = 10_000
BROADCAST_SOURCES = 50_000  # more sources than that are joined by a shuffle

_OWN = ("_domain", "_lang", "_source")


def source_domain(source: str = "source") -> Column:
    """The family that a source belongs to: its name without the number at its end."""
    return F.regexp_replace(source, "[0-9]+$", "")


def _described(documents: DataFrame, text_column: str) -> DataFrame:
    """The rows as `_row`, beside their levels, null as empty, their estimated tokens and a hash of their content."""
    return documents.select(
        F.struct("*").alias("_row"), F.coalesce(source_domain(), F.lit("")).alias("_domain"),
        F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"),
        F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text_column), F.lit(0)) / BYTES_PER_TOKEN)).alias("_tokens"),
        F.xxhash64("doc_id", text_column).alias("_content"))


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    known = weights.get(level, {})
    if not known:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.col(f"_{level}")), F.lit(1.0)).cast("double")


def source_budgets(sources: DataFrame, budget: float | None, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """Adds `budget` to `sources`, which has the three levels and `tokens`; without a budget, all tokens are spent anew.

    Siblings are ordered by how much each can take per unit of weight. Going through them in that order, one
    is full if it takes less than its share of what the fuller ones before it have left.
    """
    for level in LEVELS:
        sources = sources.withColumn(f"w_{level}", F.greatest(_weight(level, weights), F.lit(0.0)))
    wanted = (F.col("w_domain") > 0) & (F.col("w_lang") > 0) & (F.col("w_source") > 0)
    nodes = sources.withColumn("room", F.when(wanted, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0))
    given = nodes.agg((F.lit(float(budget)) if budget is not None else F.sum("tokens").cast("double")).alias("budget"))
    parents: list[str] = []
    for level in LEVELS:
        keys = [*parents, f"_{level}"]
        branch = nodes.groupBy(*keys).agg(F.sum("room").alias("room"), F.max(f"w_{level}").alias("w")).where("room > 0")
        branch = branch.join(given, parents) if parents else branch.join(F.broadcast(given))  # a single row
        siblings = Window.partitionBy(*parents)
        before = siblings.orderBy(F.col("room") / F.col("w"), f"_{level}").rowsBetween(Window.unboundedPreceding, -1)
        room, weight = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("room", "w"))
        full = F.col("room") * (F.sum("w").over(siblings) - weight) <= F.col("w") * (F.col("budget") - room)
        branch = branch.withColumn("full", full)
        left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(siblings)
        given = branch.select(*keys, F.when(F.col("full"), F.col("room")).otherwise(left * F.col("w") / open_weight).alias("budget"))
        parents = keys
    return sources.join(given, parents, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def _order(seed: int) -> Column:
    """A document's place in the unfinished epoch of its source, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "_content"), 2)


def selection(described: DataFrame, budget: float | None, weights: dict[str, dict[str, float]], max_epochs: int, seed: int) -> DataFrame:
    """One row per source: the whole `epochs` it gives, and `until`, the last place that counts in the next one."""
    sources = described.groupBy(*_OWN).agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    shares = source_budgets(sources.checkpoint(), budget, weights, max_epochs).select(
        *_OWN, F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("epochs"), "budget", "tokens",
        F.ceil(F.col("n") / SLICE_DOCUMENTS).alias("slices"))
    shares = shares.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))).checkpoint()
    placed = described.join(_small(shares), list(_OWN)).select(*_OWN, "_tokens", "rest", "slices", _order(seed).alias("place"))
    placed = placed.withColumn("slice", F.floor(F.col("place") / 2.0 ** 62 * F.col("slices")))
    in_order = Window.partitionBy(*_OWN).orderBy("slice")
    last = (placed.groupBy(*_OWN, "slice", "rest").agg(F.sum("_tokens").alias("t"))
            .withColumn("before", F.sum("t").over(in_order) - F.col("t")).where("before <= rest")
            .groupBy(*_OWN).agg(F.max(F.struct("slice", "before")).alias("last")))
    running = F.sum("_tokens").over(Window.partitionBy(*_OWN).orderBy("place"))  # equal places count together
    slices = placed.join(_small(last.checkpoint()), list(_OWN))
    fitting = (slices.where(F.col("slice") == F.col("last.slice")).withColumn("total", running + F.col("last.before"))
               .where("total <= rest").groupBy(*_OWN).agg(F.max("place").alias("until")))
    # Where not even the slice's first document fits, the prefix ends with the slice before.
    ends = last.select(*_OWN, "last.slice").join(shares, list(_OWN)).join(fitting, list(_OWN), "left")
    start = F.floor(F.col("slice") * F.lit(2.0 ** 62) / F.col("slices")).cast("long") - 1
    return ends.select(*_OWN, "epochs", F.coalesce("until", start).alias("until")).checkpoint()


def _small(sources: DataFrame) -> DataFrame:
    """A table of one row per source, to be sent to every task if it is as small as expected."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix(documents: DataFrame, budget: float | None = None, weights: dict[str, dict[str, float]] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED, text_column: str = "text") -> DataFrame:
    """The selected rows of `documents` as structs `row`, one for each `epoch` (from 0), with their estimated `n_tokens`.

    `documents` has doc_id, text, lang and source; other columns are kept as they are. The budget is in tokens of four
    bytes and is never exceeded; by default it equals what the documents hold. Null languages and sources
    count as empty ones, and null and empty texts as one token. Rows that are equal altogether are selected
    together. Branches of weight 0 give nothing.
    """
    described = _described(documents, text_column)
    narrow = described.select(*_OWN, "_tokens", "_content").checkpoint()
    chosen = selection(narrow, budget, weights, max_epochs, seed)
    joined = described.join(_small(chosen), list(_OWN))
    copies = F.col("epochs") + (_order(seed) <= F.col("until")).cast("int")
    return (joined.withColumn("_copies", copies).where("_copies > 0")
            .select(F.col("_row").alias("row"), F.explode(F.expr("sequence(0, _copies - 1)")).alias("epoch"),
                    F.col("_tokens").alias("n_tokens")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a training run of as many tokens as there are would see, and in which epoch."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("row.doc_id", "row.lang", "row.source", "epoch", "n_tokens")
