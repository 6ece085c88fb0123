"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint is the bitwise majority over the hashes of its word shingles, so small edits
change few bits. Two documents are linked when their fingerprints differ in at most two bits, and a
class is everything reachable over such links.

Finding the links without comparing all pairs takes two observations about a 64-bit fingerprint cut
into three segments of 22, 21 and 21 bits:

* two flipped bits leave at least one segment untouched (pigeonhole), and
* the other segments differ by two bits at most. Padded to 23 bits, such words always have a codeword
  of the perfect binary Golay code in common within distance 4 of both. A word has one codeword that
  near, or six.

So every fingerprint gets up to 18 keys: an exact segment with the index of a codeword near the next
segment, 33 bits in all. Fingerprints that share a key are compared and linked if they really are
close. Keys that very many fingerprints share are not expanded into pairs: their members are linked
through common one-bit neighbours, which finds exactly the same links (two fingerprints are within two
bits just when some value is within one bit of both) in groups of 65 at most.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from lineweave.operators.components import connected_components
from lineweave.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWDED = 64  # fingerprints under one key beyond which pairs are not listed
HASHES_AT_ONCE = 1 << 16

#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text that is null or holds no word.

    A-Z count as a-z, words are what ASCII white space separates, and every occurrence of a shingle
    votes. A text with fewer than `width` words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    votes, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, HASHES_AT_ONCE):
        until = min(n, at + HASHES_AT_ONCE)
        pieces = zip(starts[at:until].tolist(), ends[at + width - 1:until + width - 1].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in pieces), np.uint64, until - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, width: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed long."""
    @arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(F.col(text))


def _syndrome(word: int) -> int:
    """Remainder of a 23-bit word by the generator polynomial; 0 for codewords."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << (bit - 11)
    return word


@lru_cache(1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome the error patterns of four bits at most, their number, and each 12-bit value's remainder."""
    unit = [_syndrome(1 << b) for b in range(23)]
    patterns = defaultdict(list)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            remainder = 0
            for b in bits:
                remainder ^= unit[b]
            patterns[remainder].append(sum(1 << b for b in bits))
    table = np.zeros((2048, 6), np.int64)
    for remainder, found in patterns.items():
        table[remainder, :len(found)] = found
    counts = np.array([len(patterns[s]) for s in range(2048)])
    high = np.array([_syndrome(v << 11) for v in range(4096)])
    return table, counts, high


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (0 to 4095) of all codewords within distance 4 of 23-bit words, as rows of six, and which of the six count."""
    table, counts, high = golay_tables()
    remainder = high[words >> 11] ^ (words & 2047)
    return (words[:, None] ^ table[remainder]) >> 11, np.arange(6) < counts[remainder][:, None]


def candidate_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to 18 keys per fingerprint, as rows of 18, and which of them count; close fingerprints share one."""
    parts = [(fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys, valid = [], []
    for i, part in enumerate(parts):
        near, real = near_codewords(parts[(i + 1) % 3])
        keys.append((i << 34) | (part[:, None] << 12) | near)
        valid.append(real)
    return np.hstack(keys), np.hstack(valid)


@arrow_udf(ArrayType(LongType()))
def _candidate_keys(values: pa.Array) -> pa.Array:
    keys, valid = candidate_keys(values.to_numpy(zero_copy_only=False).view(np.uint64))
    offsets = np.concatenate(([0], np.cumsum(valid.sum(axis=1)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[valid]))


def _links(fingerprints: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of distinct fingerprints within two bits of each other, enough of them to connect every class."""
    keys = fingerprints.select("fp", F.explode(_candidate_keys("fp")).alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(sizes, "key").checkpoint()
    few = shared.where(F.col("n") <= CROWDED).select("key", F.col("fp").alias("a"))
    compared = (few.join(few.select("key", F.col("a").alias("b")), "key").where("a < b")
                .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b"))
    flipped = F.expr("transform(sequence(0, 63), b -> fp ^ shiftleft(1L, b))")
    crowd = (shared.where(F.col("n") > CROWDED).select("fp").distinct()
             .select("fp", F.explode(F.concat(F.array("fp"), flipped)).alias("neighbour")))
    hubs = crowd.groupBy("neighbour").agg(F.collect_set("fp").alias("around")).select(
        F.array_min("around").alias("a"), F.explode("around").alias("b"))
    return compared.unionByName(hubs.where("a < b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of `documents`: its id, `fingerprint` (signed long) and `component_id`.

    `component_id` is the smallest id reachable over links of two differing bits at most, the row's
    own included. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Rows that repeat an id are each fingerprinted and reported. A null id is reported with its
    fingerprint; it names no class, so a class that only null ids form has a null `component_id`.
    """
    signed = documents.select(F.col(id_column), fingerprint_column(text_column, width).alias("fp")).checkpoint()
    classes = signed.groupBy("fp").agg(F.min(id_column).alias("member")).checkpoint()
    linked = connected_components(_links(classes), "a", "b").withColumnRenamed("node", "fp")
    lowest = classes.join(linked, "fp").groupBy("component").agg(F.min("member").alias("lowest"))
    final = (classes.join(linked.join(lowest, "component"), "fp", "left")
             .select("fp", F.coalesce("lowest", "member").alias("component_id")))
    return (signed.join(final, "fp", "left")
            .select(F.col(id_column), F.col("fp").alias("fingerprint"), "component_id"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
