"""Delivered plan captures: keep one copy per flow, cut out the analyzed plan, classify it.

A capture is a row of `plans` (`flow_id, domain, app_name, captured_at, received_at, plan_text`).
`plan_text` is usually the extended explain output with the sections '== Parsed Logical Plan ==',
'== Analyzed Logical Plan ==' (its first line is the output schema), '== Optimized Logical Plan =='
and '== Physical Plan =='; some captures hold the bare analyzed tree only.

All text handling is done with built-in array and string expressions on each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANALYZED_HEADER = "== Analyzed Logical Plan =="

STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUS_TRUNCATED = "truncated"
STATUS_OK = "ok"


def dedup_captures(plans: DataFrame) -> DataFrame:
    """One row per flow_id: the copy received first. Copies differ only in received_at.

    `min_by` is a plain aggregate, so each task combines its copies before the shuffle by flow_id.
    Select the needed columns before calling this: the kept copy is carried as one struct, which
    column pruning cannot see into.
    """
    earliest = F.min_by(F.struct(*plans.columns), F.col("received_at"))
    return plans.groupBy("flow_id").agg(earliest.alias("_c")).select("_c.*")


def is_blank(text: Column) -> Column:
    return text.isNull() | F.regexp_like(text, F.lit(r"^\s*$"))


def analyzed_lines(text: Column) -> Column:
    """The analyzed plan's lines.

    With a header line exactly '== Analyzed Logical Plan ==': the lines after the schema line that
    follows it, up to the next empty line or line starting with '== '. Without one: every line of
    the text, trailing line breaks removed.
    """
    lines = F.split(text, "\n", -1)
    header_at = F.array_position(lines, ANALYZED_HEADER)
    after = F.slice(lines, (header_at + 2).cast("int"), F.greatest(F.size(lines), F.lit(1)))
    stops = F.filter(F.transform(after, lambda x, i: F.when((x == "") | x.startswith("== "), i)),
                     lambda i: i.isNotNull())
    section = F.when(F.size(stops) > 0, F.slice(after, 1, F.array_min(stops))).otherwise(after)
    bare = F.split(F.regexp_replace(text, r"[\r\n]+$", ""), "\n", -1)
    return F.when(header_at > 0, section).otherwise(bare)


def schema_line(text: Column) -> Column:
    """The line after the analyzed header (the output schema), or NULL without a header."""
    lines = F.split(text, "\n", -1)
    header_at = F.array_position(lines, ANALYZED_HEADER)
    return F.when(header_at > 0, F.get(lines, header_at.cast("int")))


def extract_sections(captures: DataFrame) -> DataFrame:
    """`flow_id, schema_line, analyzed_text` for each capture whose text is not blank."""
    return (captures.where(~is_blank(F.col("plan_text")))
            .select("flow_id", schema_line(F.col("plan_text")).alias("schema_line"),
                    F.array_join(analyzed_lines(F.col("plan_text")), "\n").alias("analyzed_text")))


def _count(line: Column, char: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(char), F.lit("")))


def scan_status(text: Column, lines: Column) -> Column:
    """'empty', 'malformed' (a line with unbalanced () or []), 'truncated' ('... N more fields'), or 'ok'."""
    unbalanced = F.exists(lines, lambda x: (_count(x, "(") != _count(x, ")")) | (_count(x, "[") != _count(x, "]")))
    truncated = F.exists(lines, lambda x: F.regexp_like(x, F.lit(r"\.\.\. \d+ more fields")))
    return (F.when(is_blank(text), STATUS_EMPTY)
            .when(unbalanced, STATUS_MALFORMED)
            .when(truncated, STATUS_TRUNCATED)
            .otherwise(STATUS_OK))


def with_scan_status(captures: DataFrame) -> DataFrame:
    """Add `analyzed` (the analyzed lines), `status` and `n_lines` (NULL when empty)."""
    lines = analyzed_lines(F.col("plan_text"))
    with_lines = captures.withColumn("analyzed", lines)
    status = scan_status(F.col("plan_text"), F.col("analyzed"))
    return (with_lines.withColumn("status", status)
            .withColumn("n_lines", F.when(F.col("status") != STATUS_EMPTY, F.size("analyzed")).cast("int")))


def plan_scan_status(captures: DataFrame) -> DataFrame:
    """`flow_id, status, n_lines` per capture."""
    return with_scan_status(captures).select("flow_id", "status", "n_lines")
