"""Column expressions for CSV text held in string columns.

Fields are comma-separated; a field in double quotes may hold commas, and a doubled quote inside
it stands for one quote. Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field as written, after the comma before it: a quoted run that a comma or the line's end follows, with
# doubled quotes inside, or a run without commas. The quantifiers never give back what they took, so long
# fields need no stack.
_FIELDS = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_lines(body: Column) -> Column:
    """The lines of a text as an array: split at '\\n', one trailing '\\r' dropped from each."""
    return F.transform(F.split(body, "\n", -1), lambda line: F.regexp_replace(line, r"\r\z", ""))


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), F.lit(1))


def unquote(field: Column) -> Column:
    """A field's value: surrounding quotes removed, doubled quotes undone, empty text as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def field_at(fields: Column, index: int) -> Column:
    """The value of field `index` (0-based) of a line's raw fields; NULL when missing or empty."""
    return unquote(F.get(fields, F.lit(index)))
