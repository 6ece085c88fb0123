"""Finding and masking credentials in texts.

Three patterns catch credentials that look like themselves: a value assigned to a telling name, an access
key id, and a long run of hexadecimal digits. Everything else is judged by its randomness: a window slides
over each long unbroken string, and its Shannon entropy is held against the threshold of the character
class that the window belongs to. The counts behind the entropy change by one character in and one out, so
the cost does not depend on the window's width. An allow-list suppresses strings that are random-looking
but harmless, such as UUIDs, and ordinary words joined by signs. Where a pattern matches a part of an
unbroken string, what is left before and after it is judged like strings of their own.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from lineweave.session import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGNED_LENGTH = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Least entropy in bits per character that makes a window suspicious, by character class. Digits alone
#: are numbers, not keys.
THRESHOLDS = {"digits": float("inf"), "hex": 3.0, "letters": 4.1, "mixed": 3.7}
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    # Joined words; no two alternatives match the same text, so a failing match is given up in linear time.
    re.compile(r"(?:(?:[A-Z]?[a-z]*|[A-Z]{2,}|[0-9]{1,4})[-_/=+])*(?:[A-Z]?[a-z]*|[A-Z]{2,}|[0-9]{1,4})"),
    re.compile(r".*EXAMPLE.*"),  # keys made for documentation say so
)
MASK = "[secret]"

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def _character_class(character: str) -> str:
    if character.isdigit():
        return "digits"
    return "hex" if character in "abcdefABCDEF" else "letters" if character.isalpha() else "mixed"


CLASSES = {chr(c): _character_class(chr(c)) for c in range(128)}


def suspicious_windows(candidate: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Joined runs of windows whose entropy reaches the threshold of their character class."""
    counts: dict[str, int] = {}
    classes = dict.fromkeys(THRESHOLDS, 0)
    total, found = 0.0, []  # total: sum of n * log2(n) over the window's character counts
    for i, entering in enumerate(candidate):
        n = counts.get(entering, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[entering] = n + 1
        classes[CLASSES[entering]] += 1
        if i >= window:
            leaving = candidate[i - window]
            n = counts[leaving]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[leaving] = n - 1
            classes[CLASSES[leaving]] -= 1
        if i >= window - 1:
            digits, letters = classes["digits"], classes["hex"] + classes["letters"]
            kind = ("mixed" if classes["mixed"] or digits and classes["letters"] else
                    "letters" if not digits else "hex" if letters else "digits")
            if log2(window) - total / window >= THRESHOLDS[kind]:
                start = i - window + 1
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
    return found


def _outside(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of `spans` that none of `others` covers; both are sorted, and `spans` do not overlap."""
    parts, first = [], 0
    for start, end in spans:
        while first < len(others) and others[first][1] <= start:
            first += 1
        at = first
        while start < end and at < len(others) and others[at][0] < end:
            if start < others[at][0]:
                parts.append((start, others[at][0]))
            start = max(start, others[at][1])
            at += 1
        if start < end:
            parts.append((start, end))
    return parts


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """`kind`, `start` and `end` of every finding in code points, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= ASSIGNED_LENGTH]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_DIGITS.finditer(text)]
    patterned = sorted((start, end) for _, start, end in found)
    for start, end in _outside([m.span() for m in CANDIDATE.finditer(text)], patterned):
        if not any(allowed.fullmatch(text, start, end) for allowed in ALLOWED):
            found += [("entropy", start + a, start + b) for a, b in suspicious_windows(text[start:end])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: str) -> Column:
    """The findings in a text column as an array of `kind`, `start`, `end`; null texts have none."""
    @arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py() or "")] for t in texts],
                        _ARROW_SPANS)

    return spans(F.col(text))


@arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    def mask(text: str | None) -> str | None:
        pieces, at = [], 0
        for _, start, end in find_spans(text or ""):
            if start >= at:
                pieces += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*pieces, text[at:]]) if pieces else text

    return pa.array([mask(t.as_py()) for t in texts], pa.string())


def mask_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every finding replaced by `[secret]`; overlapping findings by one.

    Texts without a finding, null ones included, stay as they are. Finding and replacing are one step, so a
    task needs a single Python process.
    """
    return documents.withColumn(text_column, _masked(text_column))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]],
                        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
