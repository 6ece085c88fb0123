"""The language of web pages, from their text and from what surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely the page's text is in each language, the
language its markup declares, the suffix of its address, and the languages that its host otherwise writes in.
None is trusted blindly. How often a declaration or a suffix goes with each language is counted over all
pages, by the language that their text alone suggests. A host with few pages borrows from its domain, and the
domain from the whole collection. A page's own vote is taken out of every count that is held against it.

The text model holds frequencies of three-byte sequences, counted over all documents with a known language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from lineweave.session import read_table

BINS = 1 << 15
ENOUGH = 60  # three-byte sequences beyond which more text adds no certainty; neighbours are not independent
SMOOTHING = 0.5
HELD = 64  # languages whose counts a task adds up before it passes them on
BORROWED = 5.0  # pages' worth of votes that a host takes from its domain, and a domain from everywhere
NOT_TEXT = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def _sequences(text: str) -> np.ndarray:
    """Bins of all three-byte sequences of a lower-case text; digits, signs and blanks count as one blank."""
    data = np.frombuffer(" ".join(re.findall(r"[^\W\d_]+", text.lower())).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return ((codes * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and bin, added up within the task for a bounded number of languages at a time."""
    totals: dict[str, np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(counts[held])],
                                             ["lang", "bin", "n"])
        totals.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if lang not in totals:
                if len(totals) == HELD:
                    yield from passed_on()
                totals[lang] = np.zeros(BINS, np.int64)
            np.add.at(totals[lang], _sequences(text.as_py()), 1)
    yield from passed_on()


def text_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of every bin (rows) in each of them (columns).

    Documents without text or language are skipped. The model has one row per bin, whatever the data's size.
    """
    known = documents.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    rows = known.mapInArrow(_counted, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((BINS, len(languages)), SMOOTHING)
    counts[rows["bin"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=0))


def text_evidence(html: str, model: tuple[list[str], np.ndarray]) -> Column:
    """Log likelihoods of a page's visible text, one per language; all zero where there is none."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf(ArrayType(DoubleType()))
    def evidence(pages: pa.Array) -> pa.Array:
        languages, table = shared.value
        out = []
        for page in pages:
            found = _sequences(NOT_TEXT.sub(" ", page.as_py() or ""))
            counts = np.bincount(found, minlength=BINS)
            held = np.flatnonzero(counts)
            mean = counts[held] @ table[held] / max(1, len(found))
            out.append((mean - mean.max(initial=-np.inf)) * min(len(found), ENOUGH))
        return pa.array(out, pa.list_(pa.float64()))

    return evidence(F.col(html))


def address_parts(url: str) -> dict[str, Column]:
    """Host, domain (its last two labels) and suffix of an address; empty where it has no host."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return {"host": host, "domain": F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0), "suffix": F.regexp_extract(host, r"[^.]*$", 0)}


def declared_language(html: str) -> Column:
    """The main part of the language that the markup declares, such as `en` for `en-GB`; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))


def _votes(pages: DataFrame, key: str, n: int) -> DataFrame:
    """For each value of `key` how many pages' texts suggest each language, and any language at all."""
    counts = pages.groupBy(key, "guess").agg(F.count("guess").alias("n"))
    known = F.collect_list(F.when(F.col("guess").isNotNull(), F.struct("guess", "n")))
    found = counts.groupBy(key).agg(F.map_from_entries(known).alias("found"), F.sum("n").alias(f"{key}_total"))
    every = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0)))
    return found.select(key, every.alias(f"{key}_votes"), f"{key}_total")


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "page_id") -> DataFrame:
    """One row per row of `pages` (id, url, html): id, `lang`, its `probability`, and `text_lang`, what the text alone suggests.

    Pages without text, address or declaration are judged by what is left. `text_lang` is null without text,
    and `lang` is null if the model knows no language. Repeated rows are judged alike; equal probabilities go
    to the alphabetically first language.
    """
    languages, n = model[0], len(model[0])
    if not n:
        return pages.select(id_column, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"))
    read = pages.select(F.col(id_column), declared_language("html").alias("declared"), text_evidence("html", model).alias("text"),
                        *[part.alias(name) for name, part in address_parts("url").items()])
    best = F.array_position("text", F.array_max("text")).cast("int") - 1
    read = read.withColumn("guess", F.when(F.array_min("text") < F.array_max("text"), best)).checkpoint()

    total = dict(read.where("guess is not null").groupBy("guess").count().collect())  # one row per language
    everywhere = F.array(*[F.lit((total.get(i, 0) + 1) / (sum(total.values()) + n)) for i in range(n)])
    joined = read
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(_votes(read, key, n), key)
    own = F.col("guess").isNotNull().cast("int")

    def share(key: str, i: Column, above: Column) -> Column:
        votes = F.get(f"{key}_votes", i) - F.coalesce((F.col("guess") == i).cast("int"), F.lit(0))
        return (votes + BORROWED * above) / (F.col(f"{key}_total") - own + BORROWED)

    def score(text: Column, i: Column) -> Column:
        overall = F.get(everywhere, i)
        found = text + F.log(share("host", i, share("domain", i, overall)))
        for key in ("declared", "suffix"):  # how much more often the sign goes with this language than chance has it
            found += F.when(F.col(key) == "", 0.0).otherwise(F.log(share(key, i, overall) / overall))
        return found

    judged = joined.withColumn("scores", F.transform("text", score)).withColumn("top", F.array_max("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    names = F.array(*map(F.lit, languages))
    return judged.select(id_column, F.get(names, F.array_position("scores", F.col("top")).cast("int") - 1).alias("lang"),
                         (1 / odds).alias("probability"), F.get(names, F.col("guess")).alias("text_lang"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with texts of known language as the model."""
    return identify(read_table(spark, tables_dir, "pages"), text_model(read_table(spark, tables_dir, "documents")))
