"""Conversations in a prefix trie: which openings are shared, by how many, and what storing each once would save.

Every distinct opening, a sequence of first turns, is a node. Each task puts its conversations into a z-fast
trie, which holds one compacted node for a stretch of turns without a branch. A node is found in a hash table
under its handle, the prefix whose length is the number with the most trailing zero bits on the node's stretch.
A fat binary search over such lengths finds the node where a conversation leaves the trie in logarithmically
many look-ups. Conversations are inserted in batches, equal ones once. When its input ends or the trie grows too
large, a task passes on the nodes, expanded to one per turn, and Spark adds up what the tasks found.

A prefix stands for its turns as a 128-bit hash that continues the hash of the prefix one turn shorter, so the
texts themselves are read once and never travel.

Sums over subtrees need no walk through the levels. Each node belongs to its smallest member, whose own nodes
are the last ones on its path. It reports their sum once to every node above them, which takes no more rows than
there are turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType

NODES_AT_ONCE = 200_000  # expanded nodes that a task holds before it passes them on


def fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths; `path[d]` is the hash of the first d turns, so equal hashes mean equal prefixes.

    A node has the lists `extent` (a path that runs through it) and `children`, the depth `top` of the node above
    it and its own depth `end`. `count` and `least` tell how many conversations end there and their smallest id.
    """

    def __init__(self):
        self.nodes: list[dict] = []
        self.handles: dict[bytes, dict] = {}
        self.size = 0  # nodes after expansion

    def _add(self, extent, sizes, top: int, end: int) -> dict:
        node = {"extent": extent, "sizes": sizes, "top": top, "end": end, "count": 0, "least": None, "children": {}}
        self.nodes.append(node)
        self._name(node)
        return node

    def _name(self, node: dict) -> None:
        self.handles[node["extent"][fattest(node["top"], node["end"])]] = node

    def exit_node(self, path) -> tuple[dict | None, int]:
        """The deepest node on the path, and how many turns the path shares with the trie beyond or within it."""
        low, high, found = 0, len(path) - 1, self.handles.get(path[0])
        if found is None:
            return None, 0
        while low < high:
            middle = fattest(low, high)
            node = self.handles.get(path[middle])
            if node is None:
                high = middle - 1
            elif node["end"] < len(path) and path[node["end"]] == node["extent"][node["end"]]:
                low, found = node["end"], node
            else:
                return node, self._shared(node["extent"], path, middle, min(node["end"], len(path) - 1))
        below = found["children"].get(path[low + 1]) if low + 1 < len(path) else None
        if below is None:
            return found, low
        return below, self._shared(below["extent"], path, low + 1, min(below["end"], len(path) - 1))

    @staticmethod
    def _shared(one, other, low: int, high: int) -> int:
        """The greatest depth from `low` to `high` at which two paths are still equal; they are at `low`."""
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if one[middle] == other[middle] else (low, middle - 1)
        return low

    def insert(self, path, sizes, count: int, least) -> None:
        last = len(path) - 1
        node, shared = self.exit_node(path)
        if node is None:
            node = self._add(path, sizes, -1, 0)  # the root
            self.size += 1
        if shared < node["end"]:
            node = self._split(node, shared)
        if last > shared:
            below = self._add(path, sizes, shared, last)
            node["children"][path[shared + 1]] = below
            self.size += last - shared
            node = below
        node["count"] += count
        node["least"] = least if node["least"] is None else min(node["least"], least)

    def _split(self, node: dict, depth: int) -> dict:
        """Cut a node's stretch at `depth`; the part below becomes a new node, which takes over the children."""
        below = {**node, "top": depth}
        self.nodes.append(below)
        node.update(end=depth, count=0, least=None, children={below["extent"][depth + 1]: below})
        self._name(node)
        self._name(below)
        return node

    def expanded(self) -> Iterator[tuple]:
        """path hash, hash above, depth, size of the last turn, conversations at or below and the smallest of them."""
        for node in sorted(self.nodes, key=lambda n: -n["end"]):
            below = node["children"].values()
            node["count"] += sum(child["count"] for child in below)
            node["least"] = min([child["least"] for child in below] + [node["least"]] * (node["least"] is not None))
            for depth in range(node["top"] + 1, node["end"] + 1):
                yield (node["extent"][depth], node["extent"][depth - 1] if depth else None, depth,
                       node["sizes"][depth - 1] if depth else 0, node["count"], node["least"])


_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
                    ("n_convs", pa.int64()), ("conv_id", pa.int64())])


def _local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on(trie):
        rows = list(trie.expanded())
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 10_000]), _NODES)], schema=_NODES)

    trie = ZFastTrie()
    for batch in batches:
        distinct: dict[bytes, list] = {}
        for conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
            entry = distinct.setdefault(path[-1], [path, sizes, 0, conv_id])
            entry[2:] = entry[2] + 1, min(entry[3], conv_id)
        for entry in distinct.values():
            trie.insert(*entry)
            if trie.size >= NODES_AT_ONCE:
                yield from passed_on(trie)
                trie = ZFastTrie()
    yield from passed_on(trie)


@arrow_udf(ArrayType(BinaryType()))
def _paths(turns: pa.Array) -> pa.Array:
    """The hash of every prefix, the empty one first."""
    out = []
    for hashes in turns.to_pylist():
        path = [b""]
        for turn in hashes:
            path.append(xxhash.xxh3_128_digest(path[-1] + turn))
        out.append(path)
    return pa.array(out, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, `path` (prefix hashes, from depth 0) and `sizes` (code points of each text) of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("hash"),
                            F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        hashed = conversations.where("conv_id is not null").select("conv_id").distinct().join(hashed, "conv_id", "full")
    gathered = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", _paths("t.hash").alias("path"), F.col("t.size").alias("sizes"))


def _digest_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined ids of each node; rows come sorted by node and id, so one state is enough."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if node != current:
                if current is not None:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    A node is named by `conv_id`, its smallest member, and `depth`, its number of turns; `parent_conv_id` is the
    name of the opening one turn shorter. Further columns: `n_convs` members; `n_children`; `n_leaves` childless
    nodes at or below it; `saved_tokens`, the characters that need not be stored or read again if every opening at
    or below it is kept once; `ends_sha256`, a digest of the sorted ids of the conversations that end there.

    Turns follow `turn`, null first; of equal numbers a hash of role and text decides, and repeated rows stay. A
    null role or text counts as empty. Rows without a conv_id belong to no conversation and are left out.
    `conversations` (conv_id) adds those without a turn, which end at the root. Without any conversation the
    result is empty. One conversation has to fit in memory, as hashes.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    found = paths.mapInArrow(_local_tries, "node binary, parent binary, depth long, chars long, n_convs long, conv_id long")
    nodes = (found.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("chars").alias("chars"),
                                       F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    saved, leaf = (F.col("n_convs") - 1) * F.col("chars"), (F.col("n_children") == 0).cast("long")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = counted.withColumn("own_saved", F.sum(saved).over(upwards)).withColumn("own_leaves", F.sum(leaf).over(upwards))
    owners = counted.groupBy("conv_id").agg(F.min("depth").cast("int").alias("first_own"), F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves"))
    from_below = (paths.join(owners, "conv_id").select("saved", "leaves", F.explode(F.expr("slice(path, 1, first_own)")).alias("node"))
                  .groupBy("node").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))

    ends = (paths.select(F.element_at("path", -1).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_of_sorted, "node binary, ends_sha256 string"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.join(from_below, "node", "left").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("own_saved") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
