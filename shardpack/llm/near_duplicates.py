"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Candidates come from tensored banding.  Two small collections of hashes are computed per document,
each hash built from a few minhashes; every pair of one hash from either collection is the key of a
table.  So `BANDS` squared tables need only twice `BANDS` hashes.  A pair at the threshold shares a
key with probability above 0.9998.  All candidates are confirmed on their full shingle sets.

Documents with equal sets are one node from the start.  Shingles that no other candidate has bound
the similarity that a node can reach; buckets drop the nodes that cannot reach the threshold with any
of the others.  In each bucket every node is then compared with one of them, the hub, which has the
fewest shingles of its own; what that links becomes one component.  This is repeated with another hub
for the nodes that are still apart.  At last, nodes of different components are compared if they share
one of their rarest shingles early enough to reach the threshold.  So a large group of copies costs a few
comparisons for each member, and no link is skipped.

A document of fewer than five words has its whole word sequence as its only shingle.  One without
words is linked with nothing.  Rows with equal ids count as one document; rows without an id stay
alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardpack.llm import documents, words
from shardpack.session import checkpoint_dir

SHINGLE = 5
SIMILARITY_PERCENT = 75
#: Hashes in each of the two collections, and minhashes joined into one hash.
BANDS, MINHASHES = 12, 2
#: Hubs that a bucket's nodes are compared with before those still apart are compared with each other.
HUBS = 2
_FACTORS = words.mix(np.arange(1, 2 * BANDS * MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "n_shingles long, low long, high long, bands array<long>"


def shingle(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and for each text the number of its first."""
    found, bounds = words.hash_words(texts, ~words.SPACES)
    sizes = np.diff(bounds)
    full = np.flatnonzero(words.windows_inside(bounds, SHINGLE))
    hashes, owner = words.hash_windows(found, SHINGLE)[full], np.searchsorted(bounds, full, "right") - 1
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE - 1):
        more = sizes[short] > i
        whole[more] = words.mix(whole[more] * np.uint64(31) + found[bounds[short[more]] + i])
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    keys = words.mix(hashes ^ words.mix(owner.astype(np.uint64)))
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[order[1:][keys[order[1:]] == keys[order[:-1]]]] = False
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketch(texts: pa.Array) -> list[pa.Array]:
    """Size, fingerprint and band hashes of each text's shingle set."""
    hashes, bounds = shingle(texts)
    sizes, filled = np.diff(bounds), np.flatnonzero(np.diff(bounds))
    low, high = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    bands = np.zeros((len(texts), 2 * BANDS), np.uint64)
    if len(filled):
        first = bounds[filled]
        low[filled] = np.add.reduceat(words.mix(hashes + np.uint64(1)), first).view(np.int64)
        high[filled] = np.add.reduceat(words.mix(hashes ^ np.uint64(0x5555)), first).view(np.int64)
        for band in range(2 * BANDS):
            joined = np.full(len(filled), band, np.uint64)
            for factor in _FACTORS[band * MINHASHES : (band + 1) * MINHASHES]:
                joined = words.mix(joined * np.uint64(31) + np.minimum.reduceat(hashes * factor, first))
            bands[filled, band] = joined
    offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, 2 * BANDS, 0))]).astype(np.int32)
    return [pa.array(sizes, pa.int64()), pa.array(low), pa.array(high), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[filled].view(np.int64).ravel()))]


def table_keys(nodes: DataFrame) -> DataFrame:
    """One row (key, node, n_shingles) for each node and each table key that it shares with another node."""
    hashes = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = hashes.join(shared, "hash").groupBy("node", "n_shingles").agg(F.collect_list(F.struct("band", "hash")).alias("found"))
    first, second = F.filter("found", lambda x: x["band"] < BANDS), F.filter("found", lambda x: x["band"] >= BANDS)
    keys = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a["hash"], b["hash"]))))
    keys = found.select(F.explode(keys).alias("key"), "node", "n_shingles")
    return keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets are similar enough."""
    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches):
        for batch in batches:
            for part in documents.slices(batch, 2):
                (one, at_one), (two, at_two) = shingle(part.column(2)), shingle(part.column(3))
                owner = lambda bounds: np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
                keys = np.concatenate([words.mix(one ^ words.mix(owner(at_one))), words.mix(two ^ words.mix(owner(at_two)))])
                who = np.concatenate([owner(at_one), owner(at_two)]).astype(np.int64)
                order = np.argsort(keys)
                equal = keys[order][1:] == keys[order][:-1]
                common = np.bincount(who[order[1:][equal]], minlength=len(part))
                union = np.diff(at_one) + np.diff(at_two) - common
                yield part.select([0, 1]).filter(pa.array(100 * common >= SIMILARITY_PERCENT * union))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.select("a", "b").schema)


def connect(links: DataFrame) -> DataFrame:
    """Component, the smallest reachable node, of every node with a link (a, b)."""
    both = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    found = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        near = both.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = found.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("lower"))
        ends = found.select(F.col("node").alias("lower"), F.col("component").alias("end"))
        moved = lower.join(ends, "lower").select("node", "old", F.least("lower", "end").alias("component")).checkpoint()
        found = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return found


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """One row (node, shingle) for each distinct shingle of each node's text."""

    def run(batches):
        for batch in batches:
            for part in documents.slices(batch, 1):
                hashes, bounds = shingle(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.repeat(np.arange(len(part)), np.diff(bounds)))), pa.array(hashes.view(np.int64))], names=["node", "shingle"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingle long")


def count_own(texts: DataFrame) -> DataFrame:
    """How many shingles of a node no other node has, as n_own; nodes without such shingles are left out."""
    return _explode_shingles(texts).groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("n_own"))


def can_reach(n_common: str, one: str, two: str) -> Column:
    """Whether sets of two sizes are similar enough if they have that many shingles in common."""
    return F.expr(f"{100 + SIMILARITY_PERCENT} * ({n_common}) >= {SIMILARITY_PERCENT} * (({one}) + ({two}))")


def meet_in_rarest(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, for `nodes` (node, component, n_shingles).

    A node's shingles are put in order, the rarest first.  The first one that two similar nodes have in
    common leaves each of them enough shingles, itself included, to reach the threshold.  So copies of one
    text with many edits of their own never meet, however many there are.
    """
    found = _explode_shingles(texts.join(nodes.select("node"), "node")).checkpoint()
    shared = found.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    whole = Window.partitionBy("node")
    later = F.count("*").over(whole) - F.row_number().over(whole.orderBy("n", "shingle")) + 1
    least = f"{SIMILARITY_PERCENT} * n_shingles / 100"  # the smallest set that can be similar
    entries = found.join(shared, "shingle").withColumn("later", later).drop("n").join(nodes, "node").where(can_reach("later", "n_shingles", least)).checkpoint()
    for _ in range(2):  # what the smallest set with the same shingle rules out may leave other shingles to one component
        groups = entries.groupBy("shingle", "component").agg(F.min("n_shingles").alias("smallest"), F.count("*").alias("n"))
        groups = groups.groupBy("shingle").agg(F.min("smallest").alias("smallest"), F.max_by("component", "n").alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
        entries = entries.select("shingle", "node", "component", "n_shingles", "later").join(groups, "shingle")
        entries = entries.where(can_reach("later", "n_shingles", f"greatest(smallest, {least})")).checkpoint()
    one, two = (side.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n_shingles", "later"))) for side, x in ((entries.where("component <> main"), "a"), (entries, "b")))
    met = one.join(two, "shingle").where((F.col("component_a") != F.col("component_b")) & can_reach("least(later_a, later_b)", "n_shingles_a", "n_shingles_b"))
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))


def find_components(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Component of every node that is similar to another one; `nodes` has node, n_shingles and bands."""
    keys = table_keys(nodes).checkpoint()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(keys.select("node").distinct(), "node").checkpoint()
    common = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    apart = keys.join(count_own(texts), "node", "left").select("key", "node", F.col("node").alias("component"), "n_shingles", common.alias("n_common")).checkpoint()
    tried = links = keys.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)

    def compare(pairs: DataFrame) -> DataFrame:
        """Try the pairs (a, b) not tried before, and return all components after that."""
        nonlocal tried, links
        pairs = pairs.distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
        tried, links = tried.union(pairs), links.union(_similar(pairs, texts).checkpoint())
        return connect(links)

    for turn in range(HUBS):
        smallest = apart.groupBy("key").agg(F.min("n_shingles").alias("smallest"))
        apart = apart.join(smallest, "key").where(can_reach("n_common", "n_shingles", "smallest")).drop("smallest")
        order = F.struct(F.col("n_shingles") - F.col("n_common"), F.xxhash64("node", F.lit(turn)))
        hubs = apart.groupBy("key").agg(F.min_by(F.struct(*(F.col(c).alias(f"{c}_hub") for c in ("node", "component", "n_shingles", "n_common"))), order).alias("hub")).select("key", "hub.*")
        met = apart.join(hubs, "key").where((F.col("component") != F.col("component_hub")) & can_reach("least(n_common, n_common_hub)", "n_shingles", "n_shingles_hub"))
        found = compare(met.select(F.least("node", "node_hub").alias("a"), F.greatest("node", "node_hub").alias("b")))
        placed = apart.withColumnRenamed("component", "old").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
        apart = placed.join(mixed, "key").select(apart.columns).checkpoint()
    return compare(meet_in_rarest(apart.select("node", "component", "n_shingles").distinct().checkpoint(), texts))


def group(docs: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, n_shingles, component_id and kept, true for one id of each group."""
    checkpoint_dir(docs.sparkSession)
    sketched = documents.annotate(docs, lambda: sketch, _SKETCH, keep=["doc_id"]).checkpoint()
    same = ["low", "high", "n_shingles"]
    sets = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).checkpoint()
    components = find_components(sets.select("node", "n_shingles", "bands"), docs)
    placed = sets.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = sketched.select("doc_id", *same).join(placed, same, "left")
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def group_documents_job(spark, tables_dir: str) -> DataFrame:
    """Find the group of near duplicates that each document belongs to."""
    return group(documents.read_documents(spark, tables_dir))
