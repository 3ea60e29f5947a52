"""Group spelling variants: words that differ by one letter and are much rarer than their counterpart.

Words are arranged in a trie by how often they have the letters of one group, of the next group, and so
on.  A word that differs by one inserted, deleted or replaced letter has at most one letter more in one
group and one fewer in another.  So a depth-first search may follow one surplus and one deficit on its
way down, and compares the words at the leaves letter by letter.

The upper part of the trie is spread over tasks.  A node with more than `NODE_WORDS` words is split by
its next letter group; words looked for go to every node that their surplus and deficit still reach.
A task holds the words of one node and streams past them those looked for.

Words are compared as they are given; null words are ignored, and equal ones count together.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents, words
from shardpack.session import checkpoint_dir, ship_package

#: Letters counted together, the most telling groups first; all others form one more group.
GROUPS = ("e", "n", "i", "a", "t", "r", "o", "h", "s", "u", "l", "d", "c", "èéêë", "m", "g", "bp", "fvw", "jkqxyz")
SHORTEST, LEAST_COUNT, TIMES = 6, 5, 5
#: Words of a trie node that one task holds, and those below which a node is searched word by word.
NODE_WORDS, LEAF_WORDS = 20_000, 6
#: Searches that go down the trie together.
_TOGETHER = 1 << 18


def _find_runs(texts: pa.Array, shortest: int) -> pa.Array:
    """The runs of letters A to Z, a to z and À to ÿ of at least `shortest` letters, with A to Z in lower case."""
    data, offsets = words.text_bytes(texts)
    accented = np.zeros(len(data), bool)  # both bytes of the characters from À to ÿ
    accented[:] = data == 0xC3
    accented[1:] |= accented[:-1].copy()
    small = words.LOWER[data]
    inside = accented | ((small >= 0x61) & (small <= 0x7A))
    starts, ends = words.find_words(inside.view(np.uint8), offsets, np.arange(256) == 1)
    firsts = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # characters before each byte
    long = firsts[ends] - firsts[starts] >= shortest
    starts, ends = starts[long], ends[long]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] = 1
    edges[ends] -= 1
    kept = small[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(kept))


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """How often (n) each word of at least `shortest` letters occurs in the texts; null texts have none."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in documents.slices(batch, 0, 4 * documents.SLICE_BYTES)):
            found = _find_runs(pc.fill_null(part.column(0), ""), shortest).value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Letters:
    """Words as numbers of their letters, one word after the other."""

    def __init__(self, found: pa.Array):
        self.codes = np.frombuffer("".join(found.to_pylist()).encode("utf-32-le"), np.uint32)
        self.sizes = pc.utf8_length(found).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def count_groups(self) -> np.ndarray:
        """A row for each word with its number of letters of each group."""
        table = np.full(256, len(GROUPS))
        for number, group in enumerate(GROUPS):
            table[[ord(letter) for letter in group]] = number
        width = len(GROUPS) + 1
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        groups = np.where(self.codes < 256, table[np.minimum(self.codes, 255)], len(GROUPS))
        return np.bincount(owner * width + groups, minlength=len(self.sizes) * width).reshape(-1, width)


def are_near(one: _Letters, a: np.ndarray, two: _Letters, b: np.ndarray) -> np.ndarray:
    """Whether words `a` of `one` and `b` of `two` differ by exactly one inserted, deleted or replaced letter."""
    size_a, size_b = one.sizes[a], two.sizes[b]
    shorter = np.minimum(size_a, size_b)

    def common(first: np.ndarray, second: np.ndarray, way: int) -> np.ndarray:
        """Equal letters from two places on, forwards or backwards."""
        equal, going = np.zeros(len(a), np.int64), np.flatnonzero(shorter > 0)
        done = 0
        while len(going):
            going = going[one.codes[first[going] + way * done] == two.codes[second[going] + way * done]]
            equal[going] += 1
            done += 1
            going = going[shorter[going] > done]
        return equal

    near = np.abs(size_a - size_b) <= 1
    a, b, size_a, size_b, shorter = a[near], b[near], size_a[near], size_b[near], shorter[near]
    start = common(one.starts[a], two.starts[b], 1)
    end = common(one.starts[a] + size_a - 1, two.starts[b] + size_b - 1, -1)
    near[near] = (start + end >= shorter - (size_a == size_b)) & ((start < shorter) | (size_a != size_b))
    return near


class Trie:
    """Words by their letter-group counts from one level on, searched with a budget of one surplus and one deficit."""

    def __init__(self, found: pa.Array, level: int):
        self.letters, self.level = _Letters(found), level
        counts = self.letters.count_groups()[:, level:]
        self.order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(found))
        counts = counts[self.order]
        self.base = int(counts.max(initial=0)) + 1
        node, self.children, self.words_of = np.zeros(len(found), np.int64), [], [np.array([0, len(found)])]
        for count in counts.T:  # children[d]: parent and count of each node of the next level, in order
            key = node * self.base + count
            new = np.append(True, key[1:] != key[:-1])
            self.children.append(key[new])
            self.words_of.append(np.append(np.flatnonzero(new), len(found)))
            node = np.cumsum(new) - 1

    def search(self, found: pa.Array, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and a near word of the trie, by their places in the arrays given."""
        letters = _Letters(found)
        counts = letters.count_groups()[:, self.level :]
        who = np.arange(len(found))
        waiting, out = [(0, who, np.zeros(len(found), np.int64), surplus, deficit)], [(who[:0], who[:0])]
        while waiting:
            depth, who, node, surplus, deficit = waiting.pop()
            if len(who) > _TOGETHER:
                waiting += [(depth, *(x[half] for x in (who, node, surplus, deficit))) for half in (slice(_TOGETHER), slice(_TOGETHER, None))]
                continue
            first = self.words_of[depth][node]
            n = self.words_of[depth][node + 1] - first
            leaf = n <= LEAF_WORDS if depth < len(self.children) else np.ones(len(who), bool)
            if leaf.any():
                n = n[leaf]
                one = np.repeat(who[leaf], n)
                two = self.order[np.repeat(first[leaf], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                near = are_near(letters, one, self.letters, two)
                out.append((one[near], two[near]))
                who, node, surplus, deficit = (x[~leaf] for x in (who, node, surplus, deficit))
            if not len(who):
                continue
            count, nodes, steps = counts[who, depth], self.children[depth], []
            for change, able in ((0, slice(None)), (1, surplus > 0), (-1, deficit > 0)):
                new = count[able] + change
                key = node[able] * self.base + new
                at = np.minimum(np.searchsorted(nodes, key), len(nodes) - 1)
                there = (nodes[at] == key) & (new >= 0) & (new < self.base)
                steps.append((who[able][there], at[there], surplus[able][there] - (change > 0), deficit[able][there] - (change < 0)))
            waiting.append((depth + 1, *map(np.concatenate, zip(*steps, strict=True))))
        return tuple(map(np.concatenate, zip(*out, strict=True)))


def _spread(counted: DataFrame) -> DataFrame:
    """Words with the trie node that holds them (searched false), and with each node that a search must visit."""
    held = counted.select("word", "n", F.lit("").alias("node"))
    sought = counted.select("word", F.lit("").alias("node"), F.lit(1).alias("surplus"), F.lit(1).alias("deficit"))
    for group in GROUPS:
        # There are at most words / NODE_WORDS nodes to split, and each has few children.
        nodes = held.groupBy("node").agg((F.count("*") > NODE_WORDS).alias("split")).checkpoint()
        if nodes.where("split").isEmpty():
            break
        count = F.length("word") - F.length(F.translate("word", group, ""))
        below = lambda number: F.when(F.col("split"), F.concat("node", number.cast("string"), F.lit(","))).otherwise(F.col("node")).alias("node")
        ways = F.when(
            F.col("split"),
            F.filter(F.array(F.lit(0), F.lit(1), F.lit(-1)), lambda way: (way == 0) | ((way > 0) & (F.col("surplus") > 0)) | ((way < 0) & (F.col("deficit") > 0) & (count > 0))),
        ).otherwise(F.array(F.lit(0)))
        way = F.col("way")
        sought = sought.join(F.broadcast(nodes), "node").withColumn("way", F.explode(ways)).select(
            "word", below(count + way), (F.col("surplus") - F.greatest(way, F.lit(0))).alias("surplus"), (F.col("deficit") + F.least(way, F.lit(0))).alias("deficit")
        ).checkpoint()
        held = held.join(F.broadcast(nodes), "node").select("word", "n", below(count)).checkpoint()
    return held.select("node", F.lit(False).alias("searched"), "word", "n", F.lit(0).alias("surplus"), F.lit(0).alias("deficit")).union(
        sought.select("node", F.lit(True), "word", F.lit(0), "surplus", "deficit")
    )


def find_near(counted: DataFrame) -> DataFrame:
    """For each word (word, n) that has near words: how many (n_near), and the most frequent (near, near_n), the first in order of ties."""
    ship_package(counted.sparkSession)
    checkpoint_dir(counted.sparkSession)
    ordered = _spread(counted).repartition("node").sortWithinPartitions("node", "searched")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, trie = None, [], None
        for batch in batches:
            node, searched = batch.column("node").dictionary_encode(), batch.column("searched").to_numpy(zero_copy_only=False)
            kind = node.indices.to_numpy() * 2 + searched
            starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])).tolist() if len(kind) else []
            for start, end in zip(starts, [*starts[1:], len(kind)], strict=True):
                part, path = batch.slice(start, end - start), node.dictionary[int(kind[start]) // 2].as_py()
                if path != current:
                    current, held, trie = path, [], None
                if not searched[start]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if trie is None:
                    own = pa.Table.from_batches(held).combine_chunks()
                    names, counts = own["word"].combine_chunks(), own["n"].to_numpy()
                    trie = Trie(names, path.count(","))
                one, two = trie.search(part.column("word"), part.column("surplus").to_numpy(), part.column("deficit").to_numpy())
                if len(one):
                    yield best_of(part.column("word"), one, names, two, counts)

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n")).alias("best")
    found = ordered.mapInArrow(run, "word string, n_near long, near string, near_n long").groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.near", "best.near_n")


def best_of(sought: pa.Array, one: np.ndarray, held: pa.Array, two: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """For each word of `sought` in the pairs (one, two): the number of pairs, and the most frequent near word."""
    rank = np.empty(len(held), np.int64)
    rank[pc.sort_indices(held).to_numpy()] = np.arange(len(held))
    order = np.lexsort([rank[two], -counts[two], one])
    one, two = one[order], two[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
    columns = [sought.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one)))), held.take(pa.array(two[first])), pa.array(counts[two[first]])]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "near", "near_n"])


def group_variants(counted: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word with its form, the most frequent near word if that occurs `times` as often, and its root, where its forms end."""
    counted = counted.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    near = find_near(counted)
    is_form = F.col("near_n") >= times * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # a root is `times` as frequent as its word, so few rounds reach the last
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").checkpoint()
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next IS NOT NULL").isEmpty():
            return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
