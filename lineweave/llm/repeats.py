"""Exact removal of long byte strings that occur more than once in a collection.

A byte goes when some string of `length` bytes that covers it also starts at another place, in the same
document or in another one. Sorting all suffixes of the whole collection would move every byte many
times, so the work is narrowed first, without losing a repeat:

1. Every window of `length` bytes has an anchor: the half-length string inside it with the smallest
   hash. Equal windows have equal anchors at equal offsets, so only places whose anchor occurs at least
   twice can repeat. Neighbouring windows share an anchor, which leaves about one row per hundred bytes.
2. Windows with a common anchor form a stretch. A stretch found twice in full is a repeat in full, and
   one copy of it stands for all the others from here on.
3. Different stretches with the same anchor may still share windows. Their texts are brought together
   by anchor, their suffixes are sorted in two stages, and neighbours in that order are compared.

The two stages: a suffix smaller than its successor is sorted directly. The others follow from those,
since removing the first byte of such a suffix gives one already placed: scanning the buckets of first
bytes in order puts each predecessor at the next free place of its own bucket.

An anchor with very many different stretches would need one large sort. Its windows are counted by
digest instead, which combines before the shuffle and spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from lineweave.session import read_table

LENGTH = 400
CROWDED = 4096  # different stretches of one anchor beyond which windows are counted by digest
SORTED_AT_ONCE = 2 << 20  # bytes of stretches whose suffixes are sorted together
BLOCK = 1 << 20  # windows of one document handled at a time
POSITION_BITS = np.uint64((1 << 24) - 1)
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random odd values for the 256 bytes, and the powers of the multiplier and of its inverse modulo 2^64."""
    def powers(base: int, n: int) -> np.ndarray:
        out, filled = np.ones(n, np.uint64), 1
        while filled < n:
            more = min(filled, n - filled)
            out[filled:filled + more] = out[:more] * np.uint64(pow(base, filled, 1 << 64))
            filled += more
        return out

    values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = BLOCK + 2 * LENGTH + 1
    return values, powers(MULTIPLIER, n), powers(pow(MULTIPLIER, -1, 1 << 64), n)


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, from running minima within blocks of that width."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def stretches(data: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hashes of all windows of `length` bytes, with the first and last window start of each stretch."""
    values, power, inverse = _hash_tables()
    gram = length // 2
    for at in range(0, len(data) - length + 1, BLOCK):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, BLOCK + length - 1), at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[part] * power[:len(part)], dtype=np.uint64)])
        hashes = (sums[gram:] - sums[:-gram]) * inverse[:len(part) - gram + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        places = np.arange(len(hashes), dtype=np.uint64)
        smallest = _sliding_smallest((hashes & ~POSITION_BITS) | places, length - gram + 1)
        first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        last = np.append(first[1:], len(smallest)) - 1
        yield hashes[(smallest[first] & POSITION_BITS).astype(np.int64)], first + at, last + at


def _each_document(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, bytes, tuple]]:
    for i, text in enumerate(batch.column("data")):
        data = text.as_py() or b""
        if len(data) >= length:
            for found in stretches(data, length):
                yield i, data, found


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, _, (hashes, _, _) in _each_document(batch, length)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])
    return run


def _stretch_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for i, data, (hashes, first, last) in _each_document(batch, length):
                content = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b + length])
                                       for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
                rows.append(np.full(len(first), i))
                columns.append((hashes.view(np.int64), content.view(np.int64), first, last))
            if rows:
                anchor, content, first, last = (pa.array(np.concatenate(c)) for c in zip(*columns))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.concatenate(rows))), anchor, content, first, last],
                    ["doc", "anchor", "content", "first", "last"])
    return run


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[list[int]]:
    """For each text the starts of its windows of `length` bytes that also start elsewhere in `texts`.

    The suffixes at window starts are sorted in two stages and compared with their neighbours.
    """
    data = b"\0".join(texts) + b"\0"
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate(([0], np.cumsum(sizes[:-1] + 1))) if len(texts) else sizes
    ends = begins + sizes
    byte = np.frombuffer(data, np.uint8).astype(np.int16)
    # Is a suffix smaller than its successor? Equal first bytes leave that to the successor; an end is smallest.
    step = np.sign(np.diff(byte, append=0))
    step[ends - 1 + (sizes == 0)] = -1
    step[ends] = -1
    decided = np.where(step != 0, np.arange(len(step)), len(step))
    smaller = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    # Window starts, and behind the last one of each text what is needed to reach a directly sorted suffix.
    window = np.zeros(len(data), bool)
    for a, b in zip(begins.tolist(), (ends - length + 1).tolist()):
        window[a:max(a, b)] = True
    needed = window.copy()
    reach = np.where(smaller, np.arange(len(data)), len(data))
    reach[ends] = ends
    reach = np.minimum.accumulate(reach[::-1])[::-1]
    for a, b in zip(begins.tolist(), (ends - length).tolist()):
        if b >= a:
            needed[b:reach[b] + 1] = True
    needed[ends] = False

    direct = np.flatnonzero(needed & smaller).tolist()
    keys = {p: data[p:p + length] for p in direct}
    direct.sort(key=keys.__getitem__)
    del keys
    by_first: list[list[int]] = [[] for _ in range(256)]
    for p in direct:
        by_first[data[p]].append(p)
    follows = (needed & ~smaller).tobytes()  # placed by their successors
    waiting: list[list[int]] = [[] for _ in range(256)]
    for end in ends.tolist():
        if end and follows[end - 1]:
            waiting[data[end - 1]].append(end - 1)
    order: list[int] = []
    for first in range(256):
        for bucket in (waiting[first], by_first[first]):
            for p in bucket:  # the first of the two grows while it is read
                if p and follows[p - 1]:
                    waiting[data[p - 1]].append(p - 1)
            order += bucket

    ranked = np.array(order, np.int64)
    ranked = ranked[window[ranked]].tolist()
    repeated = set()
    for p, q in zip(ranked, ranked[1:]):
        if data[p:p + length] == data[q:q + length]:
            repeated.update((p, q))
    out: list[list[int]] = [[] for _ in texts]
    places = np.array(sorted(repeated), np.int64)
    owners = np.searchsorted(begins, places, side="right") - 1
    for owner, p in zip(owners.tolist(), (places - begins[owners]).tolist() if len(places) else []):
        out[owner].append(p)
    return out


def _runs(starts: list[int]) -> list[dict]:
    """Consecutive numbers as first and last."""
    if not starts:
        return []
    a = np.array(starts)
    cut = np.flatnonzero(np.diff(a) > 1)
    return [{"a": int(x), "b": int(y)} for x, y in zip(a[np.concatenate(([0], cut + 1))], a[np.append(cut, len(a) - 1)])]


RUNS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
SHARED_ROW = "anchor long, content long, runs array<struct<a:long,b:long>>"


def _compare_stretches(length: int):
    """Rows arrive ordered by anchor; whole anchors are sorted together, a bounded number of bytes at a time."""
    def compared(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [_runs(starts) for starts in repeated_windows([text for _, _, text in held], length)]
        kept = [(a, c, runs) for (a, c, _), runs in zip(held, found) if runs]
        anchors, contents, runs = zip(*kept) if kept else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()), pa.array(runs, RUNS)],
                                          ["anchor", "content", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "part"))):
                if size >= SORTED_AT_ONCE and row[0] != held[-1][0]:
                    yield compared(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield compared(held)
    return run


@arrow_udf(BinaryType())
def _cut_out(data: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside the spans, which are ordered and do not overlap."""
    def rest(whole: bytes | None, gone: list[dict] | None) -> bytes:
        whole, kept, at = whole or b"", [], 0
        for span in gone or []:
            kept.append(whole[at:span["start"]])
            at = span["end"]
        return b"".join([*kept, whole[at:]])

    return pa.array([rest(d.as_py(), s.as_py()) for d, s in zip(data, spans)], pa.binary())


def repeated_spans(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """For keyed documents (`doc`, `data`): `doc` and `spans`, the maximal byte runs that repeats cover."""
    anchors = documents.select("data").mapInArrow(_anchors(length), "anchor long")
    common = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").checkpoint()
    found = (documents.mapInArrow(_stretch_rows(length), f"doc {documents.schema['doc'].dataType.simpleString()}, "
                                  "anchor long, content long, first long, last long")
             .join(common, "anchor").checkpoint())
    contents = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "last")).alias("place"))
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    contents = contents.join(variants, "anchor").checkpoint()

    whole = contents.where("n > 1").select("anchor", "content", F.array(F.struct(
        F.lit(0).cast("long").alias("a"), (F.col("place.last") - F.col("place.first")).alias("b"))).alias("runs"))
    wanted = (contents.where("variants > 1").select("place.doc", F.struct(
        "anchor", "content", "variants", F.col("place.first").alias("first"), F.col("place.last").alias("last")).alias("s"))
        .groupBy("doc").agg(F.collect_list("s").alias("stretches")))
    parts = (documents.join(wanted.hint("shuffle_hash"), "doc").select("data", F.explode("stretches").alias("s"))
             .select("s.anchor", "s.content", "s.variants",
                     F.expr(f"substring(data, int(s.first + 1), int(s.last - s.first + {length}))").alias("part")))
    parts = parts.checkpoint()
    sorted_parts = parts.where(F.col("variants") <= crowded).repartition("anchor").sortWithinPartitions("anchor")
    similar = sorted_parts.select("anchor", "content", "part").mapInArrow(_compare_stretches(length), SHARED_ROW)
    windows = (parts.where(F.col("variants") > crowded)
               .select("anchor", "content", "part", F.explode(F.expr(f"sequence(0, length(part) - {length})")).alias("at"))
               .select("anchor", "content", "at", F.expr(f"unhex(md5(substring(part, at + 1, {length})))").alias("window")))
    seen_twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    counted = (windows.join(seen_twice, "window").groupBy("anchor", "content")
               .agg(F.transform(F.collect_set("at"), lambda at: F.struct(
                   at.cast("long").alias("a"), at.cast("long").alias("b"))).alias("runs")))
    shared = whole.unionByName(similar).unionByName(counted)

    covered = (found.join(shared, ["anchor", "content"]).select("doc", "first", F.explode("runs").alias("r"))
               .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct(
                   (F.col("first") + F.col("r.a")).alias("start"),
                   (F.col("first") + F.col("r.b") + length).alias("end")))).alias("runs")))
    merged = F.expr("""
        aggregate(runs, cast(array() as array<struct<start:bigint,end:bigint>>), (done, r) ->
            if(size(done) > 0 and r.start <= element_at(done, -1).end,
               concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
               concat(done, array(r))))""")
    return covered.select("doc", merged.alias("spans"))


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = LENGTH) -> DataFrame:
    """One row per row of `documents`: its id, `n_bytes`, the removed `spans` (UTF-8 byte offsets) and `kept`, the other bytes.

    Null texts count as empty. Rows that repeat an id, or are equal altogether, are places of their
    own: their long strings repeat each other. `kept` is binary, since a span may end inside a character.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    keyed = documents.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")).alias("doc"),
                             data.alias("data"))
    spans = repeated_spans(keyed, length)
    return (keyed.join(spans.hint("shuffle_hash"), "doc", "left")
            .select(F.col("doc.id").alias(id_column), F.length("data").cast("long").alias("n_bytes"),
                    F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("spans"),
                    _cut_out("data", "spans").alias("kept")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left, as text and as a digest of its bytes.

    In `kept_text` a character that a removed passage cut apart is replaced by U+FFFD.
    """
    cleaned = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
