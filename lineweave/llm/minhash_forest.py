"""Near-duplicate documents by MinHash signatures in a forest of sorted orders.

A document is the set of its distinct five-word sequences. Its signature holds one byte for each of 128 hash
functions, taken from the function's minimum over the set, so two signatures agree in about as many places as
the sets have in common. Reading the places in another sequence gives another order of the same signatures, and
in each order documents that share a prefix lie next to each other. Links are found in two steps.

1. Neighbours: in a few orders every signature is compared with the one before it, which shares its longest
   prefix. Everybody's best neighbour is measured on the full sets. This joins most groups of copies, however
   large, with one measurement per document.
2. Regions: all documents that share a prefix form a region. Only pairs of documents that are not in one group
   yet are looked at, so a region whose documents all belong together costs nothing. Small regions list their
   similar-looking pairs. Larger ones, such as many copies that each differ a little too much from the others,
   would list very many; there the full sets come to the region, which passes on nothing but links. A region that
   is crowded is left to longer prefixes, of which there are more orders, so that similar pairs still meet. What is
   crowded even then is compared in blocks of bounded size.

With these depths and orders a pair of similarity 0.85 meets with a probability above 99.999 %. Every pair that
looks similar is measured on the full sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructType

from lineweave.operators.components import connected_components
from lineweave.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 85  # percent of the union that two sets have in common
PLACES = 128
LEAST_ALIKE = 84  # places in which signatures of similar sets agree, six standard deviations below the mean
NEIGHBOUR_ORDERS = 4
DEPTHS = ((4, 24), (8, 64), (12, 128))  # length of the shared prefix and number of orders
FEW = 32  # documents of one region whose pairs are listed
CROWDED = 4096  # documents of one region that are compared in one go
SET_BYTES = 16 << 20  # expected size of a bucket of sets
REGION_BYTES = 64 << 20  # size of the sets of one region that are compared in one go
SENT_IDS = 2_000_000  # ids, 16 MB, up to which documents are looked up where they lie instead of being shuffled
HASHES_AT_ONCE = 2048

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_random = np.random.default_rng(42)
_WORD_FACTORS = _random.integers(0, 2 ** 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_FACTORS = _random.integers(0, 2 ** 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word sequences of a text as sorted 64-bit hashes; a text with fewer words is one sequence."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed += hashes[i:i + n] * _WORD_FACTORS[i]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(items: np.ndarray) -> np.ndarray:
    """One byte per hash function, taken from its minimum over the items."""
    least = np.full(PLACES, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(items), HASHES_AT_ONCE):
        least = np.minimum(least, (items[at:at + HASHES_AT_ONCE, None] * _HASH_FACTORS).min(axis=0))
    return (least >> np.uint64(20)).astype(np.uint8)


def _form(items: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(items.tobytes()))))


@arrow_udf(StructType().add("n", LongType()).add("form", LongType()).add("signature", BinaryType()))
def _signed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        items = shingles(text.as_py())
        rows.append((len(items), _form(items), signature(items).tobytes()) if len(items) else (0, None, None))
    n, form, signatures = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(form, pa.int64()), pa.array(signatures, pa.binary())],
                                      ["n", "form", "signature"])


@arrow_udf(StructType().add("form", LongType()).add("items", BinaryType()))
def _sets(texts: pa.Array) -> pa.Array:
    sets = [shingles(text.as_py()) for text in texts]
    return pa.StructArray.from_arrays([pa.array([_form(s) for s in sets], pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())], ["form", "items"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets share SIMILARITY percent of their union."""
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < SIMILARITY * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= SIMILARITY * (len(small) + len(large) - common)


def _measure(_, sets: pa.Table, pairs: pa.Table) -> pa.Table:
    held = dict(zip(sets["form"].to_pylist(), (np.frombuffer(s.as_buffer(), np.uint64) for s in sets["items"].combine_chunks())))
    linked = [similar(held[a], held[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]
    return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def full_sets(forms: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """`form` and `items`, the whole set, of each form in `forms`; other texts with the same ids may come along."""
    members = forms.join(classes, "form").select("member").distinct().checkpoint()
    if members.count() <= SENT_IDS:
        members = F.broadcast(members)
    read = documents.join(members, documents["id"].eqNullSafe(members["member"]), "left_semi")
    return read.select(_sets("text").alias("s")).select("s.*")


def measured_links(pairs: DataFrame, documents: DataFrame, classes: DataFrame, buckets: int) -> DataFrame:
    """The pairs `a`, `b` of forms whose full sets are similar.

    Forms fall into buckets, and all pairs between two buckets are measured together. A set travels once to each
    bucket that holds partners of it, not once per partner.
    """
    bucket = lambda form: F.pmod(F.xxhash64(form), F.lit(buckets))
    dealt = pairs.withColumn("cell", bucket("a") * buckets + bucket("b"))
    wanted = dealt.select("cell", F.explode(F.array("a", "b")).alias("form")).distinct()
    sets = full_sets(wanted.select("form").distinct(), documents, classes)
    held = wanted.join(sets, "form").select(F.col("cell").alias("needed_in"), "form", "items")
    return held.groupBy("needed_in").cogroup(dealt.groupBy("cell")).applyInArrow(_measure, "a long, b long").checkpoint()


def _alike(signatures: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the signatures at each two positions agree in LEAST_ALIKE places."""
    out = np.zeros(len(one), bool)
    for at in range(0, len(one), 1 << 16):
        part = slice(at, at + (1 << 16))
        out[part] = (signatures[one[part]] == signatures[other[part]]).sum(axis=1, dtype=np.uint8) >= LEAST_ALIKE
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PLACES)


def _with_previous(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row of a sorted order with the row before it, where the two look similar."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        order, forms, labels = rows["order"].to_numpy(), rows["form"].to_numpy(), _matrix(rows["label"])
        at = np.flatnonzero(order[1:] == order[:-1])
        same = (labels[at] == labels[at + 1]).sum(axis=1)
        at, same = at[same >= LEAST_ALIKE], same[same >= LEAST_ALIKE]
        yield pa.RecordBatch.from_arrays([pa.array(forms[at]), pa.array(forms[at + 1]), pa.array(same)], ["a", "b", "same"])
        last = rows.slice(rows.num_rows - 1).to_batches()[0]


def neighbour_pairs(classes: DataFrame) -> DataFrame:
    """For every form the most similar of its neighbours in the sorted orders, as pairs `a` < `b`."""
    turned = lambda o: F.concat(F.substring("signature", o * PLACES // NEIGHBOUR_ORDERS + 1, PLACES),
                                F.substring("signature", 1, o * PLACES // NEIGHBOUR_ORDERS))
    orders = F.array(*[F.struct(F.lit(o).alias("order"), turned(o).alias("label")) for o in range(NEIGHBOUR_ORDERS)])
    rows = classes.select("form", F.explode(orders).alias("o")).select("form", "o.*")
    ordered = rows.repartitionByRange("order", "label").sortWithinPartitions("order", "label")
    near = ordered.mapInArrow(_with_previous, "a long, b long, same long")
    both = near.select(F.explode(F.array(F.struct("a", "b", "same"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "same"))).alias("p"))
    best = both.groupBy("p.a").agg(F.max_by("p.b", F.struct("p.same", "p.b")).alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def order_places(depth: int, orders: int) -> np.ndarray:
    """The places that the first `depth` steps of each order read; no place twice before all were read."""
    random = np.random.default_rng(depth)
    rounds = [random.permutation(PLACES)[:PLACES // depth * depth].reshape(-1, depth) for _ in range(-(-orders // (PLACES // depth)))]
    return np.concatenate(rounds)[:orders]


def _prefixes(depth: int, orders: int) -> Column:
    """A number for the prefix of each order, equal for equal prefixes; its last byte is the order."""
    places = order_places(depth, orders)
    factors = np.random.default_rng(depth).integers(0, 2 ** 64, places.shape, dtype=np.uint64)

    @arrow_udf("array<long>")
    def prefixes(signatures: pa.Array) -> pa.Array:
        read = _matrix(signatures)[:, places].astype(np.uint64)
        numbers = ((read * factors).sum(axis=2, dtype=np.uint64) << np.uint64(8) | np.arange(orders, dtype=np.uint64)).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * orders), pa.array(numbers.ravel()))

    return prefixes("signature")


def _undecided_pairs(places: np.ndarray):
    """Pairs within each cell that look similar and belong to different groups, in the first order that they share.

    Rows arrive sorted by cell. Each is held against those that follow it, first one further on, then two, and
    so on, for all cells of a batch at once; a cell that a batch cuts off waits for the next one. Where the rows
    bring their full sets, only pairs that are really similar are passed on, and only as many as join the groups.
    """
    def run(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest, batch])
            cells = rows["cell"].to_numpy()
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            yield compare(rows.slice(0, whole).combine_chunks())
            rest = rows.slice(whole).to_batches()
        if rest:
            yield compare(pa.Table.from_batches(rest).combine_chunks())

    def compare(rows):
        cells, order, group, chunk, within, forms = (rows[c].to_numpy() for c in ("cell", "order", "component", "chunk", "within", "form"))
        signatures, group, found = _matrix(rows["signature"]), group.copy(), []
        at, step = np.arange(len(cells)), 0
        while len(at):
            step += 1
            at = at[at + step < len(cells)]
            at = at[cells[at] == cells[at + step]]
            open_ = at[(group[at] != group[at + step]) & (within[at] | (chunk[at] != chunk[at + step]))]
            open_ = open_[_alike(signatures, open_, open_ + step)]
            if len(open_):
                agree = np.array_split(signatures[open_] == signatures[open_ + step], len(open_) // 2048 + 1)
                first = np.concatenate([part[:, places].all(axis=2).argmax(axis=1) for part in agree])
                open_ = open_[first == order[open_]]
                if "items" in rows.column_names:
                    open_ = open_[joining(open_, open_ + step, group, rows["items"].combine_chunks())]
                found.append((forms[open_], forms[open_ + step]))
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def joining(one, other, group, items):
        """Which of the pairs are similar; `group` is brought up to date, and pairs within a group are passed over."""
        out = np.zeros(len(one), bool)
        for i, (a, b) in enumerate(zip(one.tolist(), other.tolist())):
            if group[a] != group[b] and similar(*(np.frombuffer(items[at].as_buffer(), np.uint64) for at in (a, b))):
                out[i] = True
                group[group == group[b]] = group[a]
        return out

    return run


def _cells(members: DataFrame, signed: DataFrame, crowded: int) -> DataFrame:
    """The members of each region, sorted by cell; a crowded region is cut into chunks, and each two share a cell."""
    chunks = F.ceil(F.greatest(F.col("size") / crowded, F.col("bytes") / REGION_BYTES))
    cut = members.withColumn("chunk", F.pmod(F.xxhash64("form"), chunks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    dealt = cut.select("form", "component", F.col("region").bitwiseAND(255).alias("order"), "chunk", (F.col("chunk") == F.col("other")).alias("within"),
                       F.xxhash64("region", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"))
    return dealt.join(signed, "form").repartition("cell").sortWithinPartitions("cell")


def region_links(grouped: DataFrame, documents: DataFrame, classes: DataFrame, buckets: int, level: int,
                 crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """Links between different groups within the regions of one depth, and the forms in regions that are too crowded for it.

    `grouped` has form, n, component and signature. At the last depth no region is too crowded.
    """
    depth, orders = DEPTHS[level]
    compare = _undecided_pairs(order_places(depth, orders))
    keys = grouped.select("form", "n", "component", F.explode(_prefixes(depth, orders)).alias("region"))
    regions = (keys.groupBy("region").agg(F.count(F.lit(1)).alias("size"), (8 * F.sum("n")).alias("bytes"),
                                          F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("region", "size", "bytes"))
    members = keys.join(regions, "region").checkpoint()
    signed = grouped.select("form", "signature")
    few = _cells(members.where(F.col("size") <= FEW), signed, crowded)
    links = measured_links(few.mapInArrow(compare, "a long, b long").checkpoint(), documents, classes, buckets)
    many = members.where(F.col("size") > FEW)
    left = many.where(F.col("size") > crowded).select("form").distinct()
    here = many if level == len(DEPTHS) - 1 else many.where(F.col("size") <= crowded)
    whole = full_sets(here.select("form").distinct(), documents, classes).dropDuplicates(["form"])
    found = _cells(here, signed.join(whole, "form"), crowded).mapInArrow(compare, "a long, b long")
    return links.unionByName(found), left


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED) -> DataFrame:
    """One row per row of `documents`: its id, `n_shingles` and `component_id`, the smallest id reachable over similar texts.

    Null, empty and blank texts have no sequences and are linked with nothing. Rows that repeat an id are each
    reported with the group of their own text. Rows without an id are linked like others but name no group, so a
    group that only they form has a null `component_id`.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "4m")  # larger batches of texts only cost memory
    read = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = read.select("id", _signed("text").alias("s")).select("id", "s.*").checkpoint()
    classes = (signed.where("n > 0").groupBy("form")
               .agg(F.min("id").alias("member"), F.max("n").alias("n"), F.max("signature").alias("signature")).checkpoint())
    buckets = 1 + (classes.agg(F.sum("n")).first()[0] or 0) * 8 // SET_BYTES

    links = measured_links(neighbour_pairs(classes), read, classes, buckets)
    active = classes.select("form", "n", "signature")
    for level in range(len(DEPTHS)):
        joined = connected_components(links, "a", "b").withColumnRenamed("node", "form")
        grouped = active.join(joined, "form", "left").withColumn("component", F.coalesce("component", "form"))
        found, left = region_links(grouped, read, classes, buckets, level, crowded)
        links = links.unionByName(found).checkpoint()
        active = active.join(left, "form", "left_semi").checkpoint()
        if active.isEmpty():
            break
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "form")
    lowest = classes.join(joined, "form", "left").withColumn("component", F.coalesce("component", "form"))
    named = lowest.groupBy("component").agg(F.min("member").alias("component_id"))
    final = lowest.join(named, "component").select("form", "component_id")
    return (signed.join(final, "form", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("form").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_shingles, component_id and `kept` of every document; one document of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
