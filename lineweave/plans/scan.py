"""Turn printed analyzed plans into plan-node rows.

Each line of an analyzed plan is one node. Its prefix (leading spaces and ':', '+', '-') gives the
depth: 1 + prefix length / 3. Spark prints a subquery two levels below the node that holds it; a
line at least two levels deeper than the last kept line therefore starts a subquery, which is
dropped up to the next line at most one level below that kept line. Kept lines are numbered in
order as node_ids. The op is the first word after the prefix, with 'Relation' read as
'LogicalRelation'.

Details are taken as text: a node's bracketed list, split at top-level commas, becomes `columns`;
the predicate of a Filter (or Join) becomes `condition`; attribute ids such as '#12' or '#12L'
that follow a name are removed if the plan declares them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.plans.capture import STATUS_OK, STATUS_TRUNCATED, with_scan_status

SCANNED_COLUMNS = ("flow_id", "domain", "node_id", "depth", "op", "columns", "condition", "by_name",
                   "allow_missing_col")

def split_top_level(text: Column) -> Column:
    """Split text at commas outside (), [] and {}; items are trimmed, blank text gives [].

    The text is cut at every comma first; a fold over the pieces then joins those that lie within
    brackets, keeping the nesting depth as it goes.
    """
    def count(piece: Column, brackets: str) -> Column:
        return F.length(piece) - F.length(F.translate(piece, brackets, ""))

    start = F.struct(F.lit(0).alias("d"), F.array().cast("array<string>").alias("open"), F.array().cast("array<string>").alias("items"))

    def step(acc, piece):
        depth = acc["d"] + count(piece, "([{") - count(piece, ")]}")
        held = F.concat(acc["open"], F.array(piece))
        ends = depth <= 0
        return F.struct(depth.alias("d"), F.when(ends, F.array().cast("array<string>")).otherwise(held).alias("open"),
                        F.when(ends, F.concat(acc["items"], F.array(F.array_join(held, ",")))).otherwise(acc["items"]).alias("items"))

    rest = lambda acc: F.when(F.size(acc["open"]) > 0, F.concat(acc["items"], F.array(F.array_join(acc["open"], ",")))).otherwise(acc["items"])
    items = F.transform(F.aggregate(F.split(text, ",", -1), start, step, rest), lambda item: F.trim(item))
    return F.when(F.trim(text) == "", F.array().cast("array<string>")).otherwise(items)


#: An attribute that is a whole item of a list, or that an alias ends with.
_DECLARED = r"(?:\bAS [^,\[\]]*?|[\[,]\s*(?:`[^`]*`|[^\s,()\[\]]+))#(\d+)L?(?=[,\]])"


def declared_ids(lines: Column) -> Column:
    """Attribute ids declared in a plan: those of whole items and of aliases in the bracketed lists of its nodes."""
    lists = F.transform(lines, lambda x: F.regexp_extract(x, r"(\[.*\])", 1))
    return F.array_distinct(F.flatten(F.transform(lists, lambda x: F.regexp_extract_all(x, F.lit(_DECLARED), 1))))


def strip_declared_ids(text: Column, declared: Column) -> Column:
    """Remove only the attribute ids in `declared`; a literal such as 'Brand#1' keeps an undeclared id."""
    ids = F.concat(F.lit(r"(?<=[\p{L}\p{N}_`)])#(?:"), F.array_join(declared, "|"), F.lit(r")L?(?!\d)"))
    return F.when(F.size(declared) > 0, F.regexp_replace(text, ids, F.lit(""))).otherwise(text)


def kept_flags(depths: Column) -> Column:
    """Per line: kept (True) unless it lies in a subquery under the last kept line."""
    start = F.struct(F.lit(-1).alias("last"), F.array().cast("array<boolean>").alias("keep"))

    def step(acc, d):
        keep = (acc["last"] < 0) | (d <= acc["last"] + 1)
        return F.struct(F.when(keep, d).otherwise(acc["last"]).alias("last"),
                        F.concat(acc["keep"], F.array(keep)).alias("keep"))

    return F.aggregate(depths, start, step, lambda acc: acc["keep"])


def scan_lines(captures: DataFrame) -> DataFrame:
    """One row per kept line: flow_id, domain, declared (the plan's attribute ids), node_id, depth,
    text (the line without its prefix)."""
    with_depth = captures.withColumn(
        "_lines", F.transform("analyzed", lambda x: F.struct(
            x.alias("line"),
            (F.length(F.regexp_extract(x, r"^[ :+\-]*", 0)) / 3 + 1).cast("int").alias("depth"))))
    flags = kept_flags(F.transform("_lines", lambda s: s["depth"]))
    kept = F.filter(F.arrays_zip(F.col("_lines").alias("l"), flags.alias("k")), lambda z: z["k"])
    return (with_depth.select("flow_id", "domain", declared_ids(F.col("analyzed")).alias("declared"),
                              F.posexplode(kept).alias("node_id", "_z"))
            .select("flow_id", "domain", "declared", F.col("node_id").cast("int").alias("node_id"),
                    F.col("_z.l.depth").alias("depth"),
                    F.regexp_replace(F.col("_z.l.line"), r"^[ :+\-]*", "").alias("text")))


def parse_nodes(lines: DataFrame) -> DataFrame:
    """Kind and details of each scanned line."""
    word = F.regexp_extract("text", r"^([^\s\[(]+)", 1)
    op = F.when(word == "Relation", F.lit("LogicalRelation")).otherwise(word)
    bracketed = F.regexp_extract("text", r"^[^\[]*\[(.*)\][^\]]*$", 1)
    has_list = F.regexp_like(F.col("text"), F.lit(r"^[^\[]*\[.*\]"))
    union_flags = r"^Union\s+(true|false),\s*(true|false)"
    is_union = F.regexp_like(F.col("text"), F.lit(union_flags))
    condition = (F.when(F.col("_op") == "Filter", F.regexp_extract("text", r"^Filter\s+(.*)$", 1))
                 .when(F.col("_op") == "Join", F.regexp_extract("text", r"^Join\s+[^,]*,\s*(.*)$", 1)))
    # These list what they output last, behind groupings or rows.
    lists = split_top_level(F.regexp_extract("text", r"^[^\[]*(\[.*\])[^\]]*$", 1))
    last = F.regexp_extract(F.element_at(lists, -1), r"^\[(.*)\]$", 1)
    bracketed = F.when(F.col("_op").isin("Aggregate", "Expand", "Generate"), last).otherwise(bracketed)
    columns = F.when(has_list & F.col("_op").isin("Project", "LogicalRelation", "LocalRelation", "Aggregate",
                                                   "Window", "Generate", "Expand"),
                     split_top_level(strip_declared_ids(bracketed, F.col("declared"))))
    return (lines.withColumn("_op", op)
            .select("flow_id", "domain", "node_id", "depth", F.col("_op").alias("op"), columns.alias("columns"),
                    F.nullif(strip_declared_ids(condition, F.col("declared")), F.lit("")).alias("condition"),
                    F.when(is_union, F.regexp_extract("text", union_flags, 1).cast("boolean")).alias("by_name"),
                    F.when(is_union, F.regexp_extract("text", union_flags, 2).cast("boolean"))
                    .alias("allow_missing_col")))


def scannable(captures: DataFrame) -> DataFrame:
    """Captures (one per flow) whose status is 'ok' or 'truncated', with their analyzed lines."""
    return with_scan_status(captures).where(F.col("status").isin(STATUS_OK, STATUS_TRUNCATED))


def plan_scan(captures: DataFrame) -> DataFrame:
    """Captures (one per flow) -> plan-node rows of their analyzed plans."""
    return parse_nodes(scan_lines(scannable(captures))).select(*SCANNED_COLUMNS)
