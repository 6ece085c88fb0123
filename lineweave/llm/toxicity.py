"""Toxicity scores from a small weighted grammar over clauses.

An insulting word alone says little: it may be denied, or quoted from somebody else. So each clause is read
as a sequence of word classes (insult, threat, target, negation, report) by a chain of finite-state
transducers. One marks insults and threats that a negation precedes, one those that follow a verb of
reporting, one those that are aimed at somebody. They are composed into a single machine whose output names
every match, such as "insult aimed" or "threat negated".

A text's evidence is how much of each kind of match it holds, weighted by how telling the words are. The
weights of the words and of the kinds are both learned from labelled documents: which words set toxic
documents apart is counted over a bounded sample of them, and a logistic regression turns the evidence into
a probability. A word counts once per word before it, so text that was copied many times does not make its
words look telling. Word beginnings are learned too, since inflected forms are rare one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from lineweave.session import read_table

#: Words known beforehand, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron stupid scum loser dumb imbecile idiota estúpido imbécile dummkopf trottel",
    "threat": "kill hurt shoot stab strangle töten erschießen tuer frapper matar golpear",
    "target": "you your he him she her they them du dich dir ihr euch tu te toi vous tú ti usted ustedes",
    "negation": "not no never nobody isn don nicht kein keine nie ne pas jamais nunca ningún",
    "report": "said says wrote called claims quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
KNOWN_WEIGHT = 3.0  # of an insult or threat that no label speaks about

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_LABELS = 20_000  # labelled documents used for training at most
LEAST_TEXTS = 3  # toxic documents that hold a telling word
LEAST_CONTEXTS = 5  # different words before it there
LEAST_WEIGHT = 3.0  # log of how much more frequent it is there than in others
BEGINNINGS = (4, 5)
NEGATION_REACH = 3  # words

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")


@dataclass(frozen=True)
class Transducer:
    """A machine that rewrites one symbol at a time; `step` maps a state and a symbol to the next state and the output."""

    start: object
    step: dict[tuple, tuple]

    def run(self, symbols: Iterable[str]) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            state, written = self.step[state, symbol]
            out.append(written)
        return out


def transducer(symbols: Iterable[str], states: Iterable, start, rule) -> Transducer:
    """Tabulate `rule(state, symbol) -> (next state, output)`."""
    return Transducer(start, {(state, symbol): rule(state, symbol) for state in states for symbol in symbols})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that gives what `second` makes of the output of `first`."""
    step, waiting = {}, [(first.start, second.start)]
    seen = set(waiting)
    symbols = {symbol for _, symbol in first.step}
    while waiting:
        a, b = state = waiting.pop()
        for symbol in symbols:
            next_a, between = first.step[a, symbol]
            next_b, written = second.step[b, between]
            step[state, symbol] = ((next_a, next_b), written)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                waiting.append((next_a, next_b))
    return Transducer((first.start, second.start), step)


def _is_match(symbol: str) -> bool:
    return symbol.split()[0] in ("insult", "threat")


def clause_grammar() -> Transducer:
    """Negation, then reported speech, then targets."""
    symbols = {*WORDS, "other"}

    def negation(left: int, symbol: str):
        if symbol == "negation":
            return NEGATION_REACH, symbol
        return max(0, left - 1), f"{symbol} negated" if left and _is_match(symbol) else symbol

    def report(reported: bool, symbol: str):
        return reported or symbol == "report", f"{symbol} reported" if reported and _is_match(symbol) else symbol

    def target(aimed: bool, symbol: str):
        return aimed or symbol == "target", f"{symbol} aimed" if aimed and _is_match(symbol) else symbol

    machine = transducer(symbols, range(NEGATION_REACH + 1), 0, negation)
    for rule in (report, target):
        written = {out for _, out in machine.step.values()}
        machine = compose(machine, transducer(written, (False, True), False, rule))
    return machine


GRAMMAR = clause_grammar()
KINDS = sorted({out for _, out in GRAMMAR.step.values() if _is_match(out)})


class Evidence:
    """Reads texts with a lexicon of telling words and beginnings (`stem*`)."""

    def __init__(self, learned: dict[str, float]):
        self.classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
        self.weights = {w: KNOWN_WEIGHT for w, kind in self.classes.items() if _is_match(kind)} | learned
        self.lengths = sorted({len(w) - 1 for w in learned if w.endswith("*")}, reverse=True)

    def weight(self, word: str) -> float:
        if found := self.weights.get(word):
            return found
        return next((w for n in self.lengths if len(word) > n and (w := self.weights.get(word[:n] + "*"))), 0.0)

    def __call__(self, text: str) -> list[float]:
        """For each kind of match the logarithm of one plus the weights of its words."""
        text, totals = text.lower(), dict.fromkeys(KINDS, 0.0)
        telling = {word: w for word in set(WORD.findall(text)) if (w := self.weight(word))}
        if telling:
            for clause in CLAUSE.split(text):
                words = WORD.findall(clause)
                if telling.keys() & words:
                    symbols = [self.classes.get(w, "other") if w in self.classes or w not in telling else "insult" for w in words]
                    for word, kind in zip(words, GRAMMAR.run(symbols)):
                        if kind in totals:
                            totals[kind] += telling[word]
        return [log1p(total) for total in totals.values()]


def _forms(word: Column) -> Column:
    """A word and its beginnings, which end in a star; null where the word is no longer than that."""
    return F.array(word, *[F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in BEGINNINGS])


def telling_words(labelled: DataFrame, text_column: str, label_column: str) -> dict[str, float]:
    """Words and beginnings that set toxic documents apart, with their weights.

    Most words are ruled out by the number of documents they occur in, which needs no large shuffle. Only for
    the others is it counted how many different words they follow.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text_column, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    read = labelled.select(F.col(label_column).alias("toxic"), words.alias("words"))
    sizes = {r.toxic: r for r in read.groupBy("toxic").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.size("words")).alias("words")).collect()}
    if set(sizes) != {0, 1} or not sizes[0].words or not sizes[1].words:
        return {}

    def weight(toxic: str, clean: str, unit: str) -> Column:
        return F.log((F.col(toxic) + 0.5) / sizes[1][unit]) - F.log((F.col(clean) + 0.5) / sizes[0][unit])

    once = read.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform("words", _forms)))).alias("form"))
    toxic = once.where("toxic = 1").groupBy("form").agg(F.count(F.lit(1)).alias("t")).where(F.col("t") >= LEAST_TEXTS)
    toxic = toxic.where("form is not null").checkpoint()
    # The sample bounds the number of forms, so they can be sent to every task.
    clean = once.where("toxic = 0").join(F.broadcast(toxic.select("form")), "form").groupBy("form").agg(F.count(F.lit(1)).alias("c"))
    suspects = (toxic.join(clean, "form", "left").na.fill(0, ["c"])
                .where(weight("t", "c", "texts") >= LEAST_WEIGHT - 1).select("form").checkpoint())

    pairs = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))
    contexts = (read.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.before", F.explode(_forms(F.col("p.word"))).alias("form"))
                .join(F.broadcast(suspects), "form").distinct())
    counts = contexts.groupBy("form").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    found = counts.where(F.col("t") >= LEAST_CONTEXTS).select("form", weight("t", "c", "words").alias("w"))
    return {r.form: r.w for r in found.where(F.col("w") >= LEAST_WEIGHT).collect()}


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Bias and weights of a logistic regression, by Newton's method; no weight is below zero."""
    x = np.hstack([np.ones((len(features), 1)), features])
    w, penalty = np.zeros(x.shape[1]), np.r_[1e-3, np.full(features.shape[1], ridge)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        w[1:] = np.maximum(w[1:], 0)
    return w


@dataclass(frozen=True)
class Model:
    """What training gives: telling words and the regression's bias and weights."""

    words: dict[str, float]
    weights: tuple[float, ...]

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic; null and empty texts have the bias alone."""
        shared = SparkSession.active().sparkContext.broadcast((self.words, self.weights))

        @arrow_udf(DoubleType())
        def scores(texts: pa.Array) -> pa.Array:
            words, (bias, *weights) = shared.value
            read = Evidence(words)
            sums = (bias + sum(a * b for a, b in zip(weights, read(t.as_py() or ""))) for t in texts)
            return pa.array([1 / (1 + exp(-max(-30.0, min(30.0, s)))) for s in sums], pa.float64())

        return scores(text)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_labels: int = MAX_LABELS) -> Model:
    """Learn from at most `max_labels` labelled documents, drawn by a hash of their ids.

    Null ids and labels are skipped. Without both toxic and other documents the words known beforehand decide.
    """
    drawn = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
             .groupBy(id_column).agg(F.max(label_column).cast("long").alias("_toxic"))
             .orderBy(F.xxhash64(id_column), id_column).limit(max_labels))
    sample = (documents.select(F.col(id_column), F.col(text_column).alias("_text"))
              .join(F.broadcast(drawn), id_column).checkpoint())  # at most max_labels narrow rows
    words = telling_words(sample, "_text", "_toxic")
    shared = documents.sparkSession.sparkContext.broadcast(words)

    @arrow_udf(ArrayType(DoubleType()))
    def evidence(texts: pa.Array) -> pa.Array:
        read = Evidence(shared.value)
        return pa.array([read(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    rows = sample.select(evidence("_text").alias("x"), "_toxic").collect()
    labels_seen = {r["_toxic"] for r in rows}
    if labels_seen != {0, 1}:
        return Model(words, (-log(19), *[1.0] * len(KINDS)))
    return Model(words, tuple(fit_logistic(np.array([r.x for r in rows]), np.array([r["_toxic"] for r in rows], float)).tolist()))


def held_out(id_column: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id, whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted for every document; labels of held-out documents are not learned from."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")  # larger batches of texts only cost memory
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
