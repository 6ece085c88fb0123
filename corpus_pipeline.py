"""Turns a collection of documents into token sequences for training a language model.

Each stage gets the documents that the stage before kept and returns them with the same columns; the last one
returns their tokens. Results are written between stages, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm import bpe, mixing, secrets, simhash, toxicity
from lineweave.session import new_run_dir, read_table


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python 4 MB at a time unless the session says otherwise; larger batches only cost memory."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not rejected as toxic, judged by a model learned from the labelled ones among them."""
    use_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return docs.where(toxicity.train(docs, labels).score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that repeat an id count as one document, of which the text with the smallest hash stays. Rows without
    an id cannot be named as anybody's duplicate and stay.
    """
    use_small_batches(spark)
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = (docs.join(kept, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(row, F.xxhash64("text")).alias("row")).select("row.*"))
    return first.unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced and their lengths brought up to date."""
    use_small_batches(spark)
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions wanted for training; one that several epochs need comes once for each."""
    return mixing.mix(docs).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and the token ids of every document."""
    use_small_batches(spark)
    return docs.select("doc_id", "lang", "source", bpe.encode("text", bpe.vocabulary_path()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
