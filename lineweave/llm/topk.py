"""Exact nearest neighbours by inner product, found with global histograms of all scores.

Sorting every score of a query would move as many rows as there are vectors. Instead each query's k-th
highest score is located first. All candidates are scored where they lie and only counts per score range
are combined; the range that holds the k-th score is divided again until few scores or a single value are
left in it. One more pass keeps the candidates at or above that range, and no task passes on more than k of
them per query, ties going to the smaller id.

Queries are taken in blocks of bounded size, which every task gets as a whole; candidates never move.
Vectors become integers, so scores are exact and do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.session import new_run_dir, read_table

K = 10
SCALE = 1024
QUERIES_AT_ONCE = 2048  # expected size of a block of queries
CANDIDATES_AT_ONCE = 2048
BINS = 1024
FEW = 4  # times k: scores left in a range that are no longer worth dividing


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """`id` and `v`, the components as floor(scale * x); without null vectors and such with null or non-finite components."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of `width` integers; shorter vectors end in zeros, and what is longer meets only zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = column < width
    out[np.repeat(np.arange(len(sizes)), sizes)[fits], column[fits]] = values[fits]
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products; in floating point, which is faster, where that is exact."""
    if not queries.size or not candidates.size:
        return np.zeros((len(queries), len(candidates)), np.int64)
    if float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1] < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the candidates: their ids, all scores, and which count (a query's own row does not)."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
            part = batch.slice(at, CANDIDATES_AT_ONCE)
            own = part.column("id").to_numpy()
            yield own, _scores(queries, _matrix(part.column("v"), queries.shape[1])), own[None, :] != ids[:, None]


def _histogram(block, low, high, step):
    """Counts of each query's scores from `low` to below `high` in ranges of `step`, at most BINS; only ranges that hold any are passed on."""
    def run(batches):
        ids, queries = block.value
        counts = np.zeros(len(ids) * BINS, np.int64)
        row = np.arange(len(ids))[:, None] * BINS
        for _, scores, others in _scored(batches, ids, queries):
            place = (scores - low[:, None]) // step[:, None]
            inside = others & (scores >= low[:, None]) & (scores < high[:, None])
            counts += np.bincount((row + place)[inside], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held // BINS), pa.array(held % BINS), pa.array(counts[held])],
                                         ["query", "bin", "n"])
    return run


def _best(block, least, k):
    """Each query's candidates that reach `least`, at most k from a task."""
    def run(batches):
        ids, queries = block.value
        kept = [np.empty(0, np.int64)] * 3
        for own, scores, others in _scored(batches, ids, queries):
            query, candidate = np.nonzero(others & (scores >= least[:, None]))
            found = (query, own[candidate], scores[query, candidate])
            kept = [np.concatenate(pair) for pair in zip(kept, found)]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [c[order] for c in kept]
            first = np.searchsorted(kept[0], kept[0])
            kept = [c[np.arange(len(first)) - first < k] for c in kept]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
                                         ["query_id", "vec_id", "score"])
    return run


def _least_wanted(candidates: DataFrame, block, bound: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that at least k others reach, if there are so many, and few more than k exceed."""
    n = len(bound)
    low, high, above = -bound, bound + 1, np.zeros(n, np.int64)  # scores lie in [low, high); `above` are higher
    done = np.zeros(n, bool)
    while not done.all():
        step = np.maximum(1, -(-(high - low) // BINS))
        found = candidates.mapInArrow(_histogram(block, low, high, step), "query long, bin long, n long")
        from_top = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        wanted = F.lit(k) - F.element_at(F.lit(above.tolist()), (F.col("query") + 1).cast("int"))
        # One row per query of the block: the highest range with which the count reaches k.
        reached = (found.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("until", F.sum("n").over(from_top))
                   .where(F.col("until") >= wanted).groupBy("query").agg(F.max(F.struct("bin", "n", "until")).alias("r"))
                   .select("query", "r.*").collect())
        short = ~done
        for query, place, count, until in reached:
            short[query] = False
            if not done[query]:
                low[query] += place * step[query]
                high[query] = min(high[query], low[query] + step[query])
                above[query] += until - count
                done[query] = step[query] == 1 or above[query] + count <= FEW * k
        done |= short  # fewer than k candidates: all of them are wanted
    return low


def top_k(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
          k: int = K, scale: int = SCALE) -> DataFrame:
    """Each query's k best candidates: query_id, rank (from 1), vec_id, score.

    Every usable row of `vectors` is a candidate for every row of `queries` but those with the same id.
    Equal scores rank by smaller id. With fewer than k candidates all are returned. Vectors that are null or
    hold null or non-finite components take no part; where lengths differ, the missing components are zero.
    Rows that repeat an id are separate candidates; of queries that repeat an id one is answered.
    Scaled components must be small enough for every product to fit a long.
    """
    spark = vectors.sparkSession
    candidates = whole_vectors(vectors, id_column, vector_column, scale)
    asked = whole_vectors(queries, id_column, vector_column, scale).groupBy("id").agg(F.max("v").alias("v")).checkpoint()
    n_blocks = max(1, ceil(asked.count() / QUERIES_AT_ONCE))
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = candidates.agg(F.sqrt(F.max(norm))).first()[0] or 0.0
    output = new_run_dir(spark, "top_k")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(output)
    for number in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).collect()
        if not rows:
            continue
        ids, width = np.array([r.id for r in rows]), max(len(r.v) for r in rows)
        matrix = np.array([r.v + [0] * (width - len(r.v)) for r in rows], np.int64).reshape(len(rows), width)
        bound = np.ceil(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)) * longest * (1 + 1e-9)).astype(np.int64) + 1
        block = spark.sparkContext.broadcast((ids, matrix))
        least = _least_wanted(candidates, block, bound, k)
        candidates.mapInArrow(_best(block, least, k), schema).write.mode("append").parquet(output)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(schema).parquet(output).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
