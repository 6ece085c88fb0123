"""Finding similar jobs: near-duplicate plans and clusters of plan shapes.

Two plans are near duplicates when the sets of their five-word sequences, attribute ids removed, have a
Jaccard similarity of 0.8 or more. MinHash bands propose candidates, and no pair counts before it is measured.
Identical plans are merged first, so copies of a common plan are one entry from then on. Groups are the
connected components of the measured links.

Shape clusters describe each valid flow by counts of node kinds and tree measures and group them
with Spark ML's k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.operators.components import connected_components
from lineweave.plans import capture as P

DEFAULT_BANDS = 24
DEFAULT_ROWS = 3
SHINGLE_WORDS = 5
SIMILARITY = 0.8
CLUSTER_OPS = ("Project", "Filter", "Union", "LogicalRelation", "LocalRelation", "Join", "Aggregate", "Sort",
               "Window", "SubqueryAlias")


def minhash_signature(tokens: Column, n_hashes: int) -> Column:
    """For each of `n_hashes` seeded hash functions, the minimum hash over the token set."""
    seeds = F.array(*[F.lit(i) for i in range(n_hashes)])
    return F.transform(seeds, lambda s: F.array_min(F.transform(tokens, lambda t: F.xxhash64(s, t))))


def distinct_plans(captures: DataFrame) -> DataFrame:
    """`form` (hash of the text without attribute ids) and `words`, the hashed word sequences, of each different plan."""
    words = F.col("words")
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return (captures.withColumn("form", F.sha2(F.array_join("words", " "), 256)).groupBy("form").agg(F.first("words").alias("words"))
            .select("form", F.array_distinct(shingles).alias("shingles")))


def _measured(pairs: DataFrame, plans: DataFrame) -> DataFrame:
    """The pairs `a`, `b` of forms whose shingle sets have a Jaccard similarity of SIMILARITY or more."""
    left, right = (plans.select(F.col("form").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("a", "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    similarity = common / (F.size("a_set") + F.size("b_set") - common)
    return pairs.distinct().join(left, "a").join(right, "b").where(similarity >= SIMILARITY).select("a", "b").checkpoint()


def sketch(signature: Column) -> Column:
    """Three bits of each hash of a signature, 18 hashes to a number, so that signatures can be compared without moving them."""
    pack = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda bits, h: F.shiftleft(bits, 3).bitwiseOR(h.bitwiseAND(F.lit(7).cast("long"))))
    return F.transform(F.sequence(F.lit(1), F.size(signature), F.lit(18)), lambda at: pack(F.slice(signature, at, F.lit(18))))


def may_be_similar(one: Column, other: Column, n_hashes: int) -> Column:
    """False if two sketches differ in more bits than those of similar sets do, but for one pair in a billion."""
    differing = sum((F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(-(-n_hashes // 18))), F.lit(0))
    # Each hash differs with a probability of 1 - SIMILARITY at most, and then in half of its three bits.
    mean, variance = 1.5 * (1 - SIMILARITY), 3 * (1 - SIMILARITY) - (1.5 * (1 - SIMILARITY)) ** 2
    return differing <= F.lit(mean * n_hashes + 7.5 * (variance * n_hashes) ** 0.5)


def similar_pairs(plans: DataFrame, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Pairs `a`, `b` of similar forms, enough of them to connect every group.

    Forms that share a band are candidates. Each is first measured against the band's smallest form only, which
    joins most groups with a few links per plan. Pairs are listed only between forms of a band that are still in
    different groups after that. Short sketches rule out most candidates before their shingles are fetched.
    """
    near = lambda one, other: may_be_similar(F.col(one), F.col(other), bands * rows)
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("signature", b * rows + 1, rows)))
    signed = plans.select("form", minhash_signature(F.col("shingles"), bands * rows).alias("signature")).checkpoint()
    keys = signed.select("form", sketch(F.col("signature")).alias("sketch"), F.explode(band_keys).alias("key")).checkpoint()
    smallest = keys.groupBy("key").agg(F.min_by("sketch", "form").alias("a_sketch"), F.min("form").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = keys.join(smallest, "key").checkpoint()
    links = _measured(shared.where((F.col("a") < F.col("form")) & near("a_sketch", "sketch")).select("a", F.col("form").alias("b")), plans)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "form")
    labelled = shared.select("key", "form", "sketch").join(groups, "form", "left").withColumn("component", F.coalesce("component", "form"))
    undecided = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = labelled.join(undecided, "key").checkpoint()
    one, other = (left.select("key", F.col("form").alias(c), F.col("component").alias(f"of_{c}"), F.col("sketch").alias(f"{c}_sketch")) for c in ("a", "b"))
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & near("a_sketch", "b_sketch"))
    return links.unionByName(_measured(pairs.select("a", "b"), plans))


def near_duplicate_groups(captures: DataFrame, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Groups of two or more flows whose plans are identical or nearly the same.

    With 24 bands of 3 hashes, plans of similarity 0.8 share none with a probability below 1 in 10 million.
    Output: group_id (smallest flow_id), n_flows, n_domains, n_apps.
    """
    usable = P.with_scan_status(captures).where(F.col("status").isin(P.STATUS_OK, P.STATUS_TRUNCATED))
    text = F.regexp_replace(F.array_join("analyzed", " "), r"#\d+L?", "")
    read = usable.select("flow_id", "domain", "app_name", F.split(F.trim(text), r"\s+").alias("words"))
    # From here on a short number stands for each form; the checkpoint fixes it.
    plans = distinct_plans(read).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    pairs = similar_pairs(plans.select(F.col("number").alias("form"), "shingles"), bands, rows)
    linked = plans.select("form", "number").join(connected_components(pairs, "a", "b").withColumnRenamed("node", "number"), "number", "left")
    labels = linked.select("form", F.coalesce("component", "number").alias("label"))
    flows = read.select("flow_id", "domain", "app_name", F.sha2(F.array_join("words", " "), 256).alias("form"))
    return (flows.join(labels, "form").groupBy("label")
            .agg(F.min("flow_id").alias("group_id"), F.count(F.lit(1)).alias("n_flows"),
                 F.countDistinct("domain").alias("n_domains"), F.countDistinct("app_name").alias("n_apps"))
            .where(F.col("n_flows") >= 2).drop("label"))


def shape_features(valid: DataFrame, shape_stats: DataFrame) -> DataFrame:
    """Per valid flow: domain, counts of the common node kinds and of all others, plus tree measures."""
    counts = [F.count(F.when(F.col("op") == op, 1)).alias(f"n_{op}") for op in CLUSTER_OPS]
    other = F.count(F.when(~F.col("op").isin(*CLUSTER_OPS), 1)).alias("n_other")
    per_flow = valid.groupBy("flow_id").agg(F.max("domain").alias("domain"), *counts, other)
    return per_flow.join(shape_stats, "flow_id")


def shape_clusters(valid: DataFrame, shape_stats: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign every valid flow to one of `k` clusters of similar plan shape (k-means on log-scaled features).

    Output: flow_id, domain, cluster, n_nodes, max_depth, n_surviving.
    """
    features = shape_features(valid, shape_stats)
    names = [f"n_{op}" for op in CLUSTER_OPS] + ["n_other", "n_nodes", "max_depth", "n_leaves", "max_fanout",
                                                 "n_surviving"]
    scaled = features.select("flow_id", "domain", "n_nodes", "max_depth", "n_surviving",
                             *[F.log1p(F.col(n).cast("double")).alias(f"f_{n}") for n in names])
    vectors = VectorAssembler(inputCols=[f"f_{n}" for n in names], outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(vectors)
    return (model.transform(vectors)
            .select("flow_id", "domain", F.col("cluster").cast("int").alias("cluster"), "n_nodes", "max_depth",
                    "n_surviving"))
