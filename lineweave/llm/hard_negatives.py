"""Hard negatives for training an embedding model: rows of other labels that score nearly as high as the positives.

Each anchor has positives, its best matches of the same label. For a positive with score p, the negatives wanted
are the best rows of other labels whose scores lie in a window below p: high enough to be hard, and far enough
from p not to be mislabelled positives.

Scoring every row against every anchor is mostly wasted, since few rows fall into a window. Anchors are joined to
a spanning tree of least total distance. Once a row's score at a parent anchor is known to lie between two
bounds, its score at the child differs from them by at most the length of the tree's edge times the row's norm.
Only rows whose bounds overlap a window that is still open are scored at the child; the rest pass their bounds on.

Anchors are taken in blocks of bounded size, which every task gets as a whole; the rows never move. No task passes
on more rows than a window can return. Vectors become integers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineweave.session import new_run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # percent of the positive's score
ANCHORS_AT_ONCE = 1024
ROWS_AT_ONCE = 512
MOSTLY = 0.05  # share of rows from which on scoring all of them is cheaper than picking
OPEN = np.int64(2 ** 62)  # beyond every score


def spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each anchor's parent (its own for the root, the first) and distance to it, and the anchors by depth."""
    n = len(anchors)
    parent, distance, depth = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n, np.int64)
    waiting, newest = np.ones(n, bool), 0
    distance[0] = 0
    for _ in range(n - 1):
        waiting[newest] = False
        to_newest = np.sqrt(((anchors - anchors[newest]) ** 2).sum(axis=1))
        nearer = waiting & (to_newest < distance)
        distance[nearer], parent[nearer] = to_newest[nearer], newest
        newest = int(np.where(waiting, distance, np.inf).argmin())
        depth[newest] = depth[parent[newest]] + 1
    distance += 1e-9 * np.sqrt((anchors ** 2).sum(axis=1))  # room for rounding
    return parent, distance, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to `width` at least."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _exact_type(anchors: np.ndarray, rows: np.ndarray) -> type:
    """Floating point, which is faster, where no inner product can be rounded."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    return np.float64 if largest < 2 ** 53 else np.int64


def _best_in_windows(block, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
    """The k best rows of each window from the rows of one task; windows are given per anchor, both ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, parent, distance, levels = block.value
        least = low.copy()  # rises to the k-th best score found so far
        kept = np.empty((4, 0), np.int64)  # anchor, window, row, score
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                own, own_labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                rows = _matrix(part.column("v"), anchors.shape[1])
                norms = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
                rows = rows[:, :anchors.shape[1]]  # what is cut off meets only zeros
                exact = _exact_type(anchors, rows)
                rows, own_anchors = rows.astype(exact), anchors.astype(exact)
                bounds = np.empty((2, len(ids), len(own)))  # of every row's score at every anchor
                bounds[0, 0], bounds[1, 0] = -np.inf, np.inf
                found = []
                for level in levels:
                    reach = distance[level, None] * norms + 1
                    lowest, highest = bounds[0, parent[level]] - reach, bounds[1, parent[level]] + reach
                    usable = ((labels[level, None] == own_labels) == same_label) & (ids[level, None] != own)
                    wanted = usable & (highest >= least[level].min(axis=1)[:, None]) & (lowest <= high[level].max(axis=1)[:, None])
                    anchor, row = np.nonzero(wanted)
                    if level[0] == 0 or wanted.mean() > MOSTLY:
                        lowest = highest = own_anchors[level] @ rows.T
                        scores = lowest[anchor, row]
                    else:
                        scores = np.einsum("ij,ij->i", own_anchors[level[anchor]], rows[row])
                        lowest[anchor, row] = highest[anchor, row] = scores
                    bounds[0, level], bounds[1, level] = lowest, highest
                    anchor = level[anchor]
                    hit, window = np.nonzero((scores[:, None] >= least[anchor]) & (scores[:, None] <= high[anchor]))
                    found.append(np.stack([anchor[hit], window, own[row[hit]], scores[hit].astype(np.int64)]))
                kept = np.concatenate([kept, *found], axis=1)
                kept = kept[:, np.lexsort((kept[2], -kept[3], kept[1], kept[0]))]
                place = kept[0] * low.shape[1] + kept[1]
                rank = np.arange(len(place)) - np.searchsorted(place, place)
                kept, place, rank = kept[:, rank < k], place[rank < k], rank[rank < k]
                least.flat[place[rank == k - 1]] = kept[3, rank == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), *map(pa.array, kept[1:])], ["anchor_id", "place", "id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    An anchor's positives are its `positives` best rows of the same label, and each has up to `negatives` rows of
    other labels whose scores lie within `window` percent of its own, best first. Equal scores rank by smaller id.
    A positive without a row in its window has no row in the result; neither has one with a negative score, whose
    window is empty. Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Where lengths differ, the missing components are zero. Rows that repeat an id are separate candidates, but
    never for an anchor of that id; of anchors that repeat an id one is answered.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
        finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
                .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("v")))

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.max(F.struct("label", "v")).alias("a")).select("id", "a.*").checkpoint()
    n_blocks = max(1, ceil(asked.count() / ANCHORS_AT_ONCE))
    output = new_run_dir(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(output)
    found_schema = "anchor_id long, place long, id long, score long"
    for number in range(n_blocks):
        block_rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).collect()
        if not block_rows:
            continue
        ids, labels = (np.array([r[c] for r in block_rows], np.int64) for c in ("id", "label"))
        width = max(1, *(len(r.v) for r in block_rows))
        matrix = np.array([r.v + [0] * (width - len(r.v)) for r in block_rows], np.int64).reshape(-1, width)
        block = spark.sparkContext.broadcast((ids, labels, matrix, *spanning_tree(matrix.astype(float))))

        everything = np.full((len(ids), 1), OPEN)
        best = rows.mapInArrow(_best_in_windows(block, -everything, everything, positives, True), found_schema)
        # At most `positives` rows for each anchor of the block.
        chosen = _ranked(best, positives).select("anchor_id", F.col("rank").alias("p"), F.col("id").alias("positive_id"),
                                                 F.col("score").alias("positive_score")).collect()
        if not chosen:
            continue
        low, high = np.full((len(ids), positives), OPEN), np.full((len(ids), positives), -OPEN)
        at = {anchor: i for i, anchor in enumerate(ids.tolist())}
        for anchor, p, _, score in chosen:
            low[at[anchor], p - 1], high[at[anchor], p - 1] = -(-window[0] * score // 100), window[1] * score // 100
        mined = _ranked(rows.mapInArrow(_best_in_windows(block, low, high, negatives, False), found_schema), negatives)
        named = spark.createDataFrame(chosen, "anchor_id long, p int, positive_id long, positive_score long")
        (mined.join(named.withColumn("place", F.col("p").cast("long") - 1), ["anchor_id", "place"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(output))
    return spark.read.schema(schema).parquet(output)
