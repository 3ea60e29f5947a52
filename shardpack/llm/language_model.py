"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair follows the first
word, how often the word occurs at all, and an equal share for each known word and for all unknown
ones together.  The weights of the mix depend on how frequent the first word is.  They are learned by
expectation-maximisation on documents whose counts are left out of the estimates for that purpose;
afterwards all training documents count.

Words are lower-cased (ASCII) and split at white space; every text ends with an end mark, which also
stands before the first word.  A null or empty text consists of the end mark alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import blocks, documents, words
from shardpack.session import checkpoint_dir

END = np.uint64(0x0E5D0FADC0FFEE11)
#: Roles of documents: scored only, counted, and counted as well as used to learn the weights.
SCORED, COUNTED, TUNING = 0, 1, 2
#: One in this many training documents learns the weights.
TUNING_SHARE = 8
_ASKED = "bucket int, kind int, block long, role int, hashes binary, counts binary"
_ANSWERED = "block long, kind int, bucket int, counts binary, left_out binary, types long, tokens long"


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the pairs that each forms with the one before, and where texts begin."""
    found, bounds = words.hash_words(texts, ~words.SPACES)
    ends = bounds[1:] + np.arange(len(texts))
    tokens = np.empty(len(found) + len(texts), np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word], tokens[ends] = found, END
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), np.concatenate([[0], ends + 1])


def _one_text(table: pa.Table) -> pa.Array:
    return table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)


def _ask(packed: DataFrame, bits: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block, role, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for kind, hashes in enumerate(read_tokens(_one_text(blocks.unpack(data)))[:2]):
                    items, counts = np.unique(hashes, return_counts=True)
                    counts = counts.astype(np.uint32)
                    rows = [(bucket, kind, block, role, blocks.write_sorted(items[own]), blocks.write_numbers(counts[own])) for bucket, own in blocks.by_bucket(items, bits)]
                    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["bucket", "kind", "block", "role", "hashes", "counts"])

    return packed.mapInArrow(run, _ASKED)


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all blocks for each item that a block asked about, and totals of the bucket."""
    rows = asked.to_pylist()
    hashes = [blocks.read_sorted(r["hashes"]) for r in rows]
    counts = np.concatenate([blocks.read_numbers(r["counts"], np.uint32) for r in rows])
    role = np.repeat([r["role"] for r in rows], [len(h) for h in hashes])
    items, at = np.unique(np.concatenate(hashes), return_inverse=True)
    every = np.bincount(at, counts * (role != SCORED), len(items)).astype(np.uint64)
    tuning = np.bincount(at, counts * (role == TUNING), len(items)).astype(np.uint64)
    out, start = [], 0
    for row, own in zip(rows, hashes, strict=True):
        slots = at[start : start + len(own)]
        start += len(own)
        out.append({"block": row["block"], "kind": row["kind"], "bucket": row["bucket"], "counts": blocks.write_numbers(every[slots]), "left_out": blocks.write_numbers(tuning[slots]) if row["role"] == TUNING else None, "types": 0, "tokens": 0})
    kept = every - tuning
    for block, these in ((-1, every), (-2, kept)):
        out.append({"block": block, "kind": rows[0]["kind"], "bucket": rows[0]["bucket"], "counts": None, "left_out": None, "types": int((these > 0).sum()), "tokens": int(these.sum())})
    fields = [("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("counts", pa.binary()), ("left_out", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())]
    return pa.Table.from_pylist(out, pa.schema(fields))


def _counts(hashes: np.ndarray, answers: list[dict], kind: int, column: str) -> np.ndarray:
    """The answered counts of one kind, for each token."""
    parts = sorted((r["bucket"], r[column]) for r in answers if r["kind"] == kind)
    return np.concatenate([blocks.read_numbers(data, np.uint64) for _, data in parts])[np.unique(hashes, return_inverse=True)[1]].astype(np.float64)


def _estimates(word: np.ndarray, pair: np.ndarray, bounds: np.ndarray, total: int, types: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size class of the word before each token, and both estimates relative to the equal share."""
    ends = word[bounds[1] - 1]
    before = np.concatenate([[ends], word[:-1]])
    follows = np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0)
    return np.ceil(np.log2(before + 1)).astype(np.int64), follows * (types + 1), word / max(1, total) * (types + 1)


def _bin(ratio: np.ndarray) -> np.ndarray:
    """Eighths of powers of two from 1000 on; 0 for none."""
    return np.where(ratio > 0, np.round(8 * np.log2(np.maximum(ratio, 1e-9))).astype(np.int64) + 1000, 0)


def learn_weights(events: list[tuple[int, int, int, int]], rounds: int = 60) -> dict[int, np.ndarray]:
    """Weights of pair, word and equal share for each size class, from counts of binned estimates."""
    found = {}
    table = np.array(events, np.int64).reshape(-1, 4)
    for size in np.unique(table[:, 0]):
        rows = table[table[:, 0] == size]
        likely = np.column_stack([np.where(rows[:, i] > 0, 2.0 ** ((rows[:, i] - 1000) / 8), 0) for i in (1, 2)] + [np.ones(len(rows))])
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = likely * weights
            weights = (parts / parts.sum(1, keepdims=True) * rows[:, 3:]).sum(0) / rows[:, 3].sum()
        found[int(size)] = np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum()
    return found


def weight_table(weights: dict[int, np.ndarray]) -> np.ndarray:
    """Weights for all size classes; one that had no events takes those of the nearest class that had."""
    out = np.full((66, 3), 1 / 3)
    for size in range(1, 66):
        if known := [k for k in weights if k]:
            out[size] = weights[min(known, key=lambda k: abs(k - size))]
    out[0] = weights.get(0, np.array([0.0, 0.5, 0.5]))
    out[0] = [0, *(out[0, 1:] / out[0, 1:].sum())]  # no pair can follow a word that was never seen
    return out


def score(docs: DataFrame, role: str) -> DataFrame:
    """Score all documents; `role` is an SQL expression that gives SCORED, COUNTED or TUNING.

    Returns doc_id, role, n_tokens, n_known, train_tokens, base_score, the log10 probability under
    add-one smoothed word counts, and score, that of the interpolated model.
    """
    checkpoint_dir(docs.sparkSession)
    packed = blocks.pack(docs, role).checkpoint()
    asked = _ask(packed, blocks.bucket_bits(packed))
    answers = asked.groupBy("bucket", "kind").applyInArrow(_answer, _ANSWERED).checkpoint()
    totals = {r["block"]: (r["types"] or 0, r["tokens"] or 0) for r in answers.where("block < 0 AND kind = 0").groupBy("block").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect()}
    (types, total), (fewer_types, fewer) = totals.get(-1, (0, 0)), totals.get(-2, (0, 0))

    def tune(table: pa.Table, rows: list[dict]) -> pa.Table:
        tokens, pairs, bounds = read_tokens(_one_text(table))
        word, pair = (_counts(h, rows, kind, "counts") - _counts(h, rows, kind, "left_out") for kind, h in enumerate((tokens, pairs)))
        size, follows, alone = _estimates(word, pair, bounds, fewer, fewer_types)
        events, n = np.unique(np.column_stack([size, _bin(follows), _bin(alone)]), axis=0, return_counts=True)
        return pa.table({"size": events[:, 0], "pair": events[:, 1], "word": events[:, 2], "n": n})

    tuning = blocks.with_answers(packed.where(F.col("role") == TUNING), answers.where("left_out IS NOT NULL"), tune, "size long, pair long, word long, n long")
    events = tuning.groupBy("size", "pair", "word").agg(F.sum("n")).collect()
    weights = weight_table(learn_weights([tuple(r) for r in events]))

    def apply(table: pa.Table, rows: list[dict]) -> pa.Table:
        tokens, pairs, bounds = read_tokens(_one_text(table))
        word, pair = (_counts(h, rows, kind, "counts") for kind, h in enumerate((tokens, pairs)))
        size, follows, alone = _estimates(word, pair, bounds, total, types)
        mixed = (weights[size] * np.column_stack([follows, alone, np.ones(len(word))])).sum(1) / (types + 1)
        add = lambda values: np.add.reduceat(values, bounds[:-1])
        return pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()), "n_tokens": np.diff(bounds), "n_known": add((word > 0).astype(np.int64)), "train_tokens": np.full(len(table), total),
            "base_score": add(np.log10((word + 1) / (total + types + 1))), "score": add(np.log10(mixed)),
        })

    return blocks.with_answers(packed, answers.where("block >= 0"), apply, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts_job(spark, tables_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    fold = documents.fold(F.col("doc_id"), 7)
    docs = documents.read_documents(spark, tables_dir).withColumn("role", F.when(fold == 2, SCORED).when(F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_SHARE)) == 0, TUNING).otherwise(COUNTED))
    return score(docs, "role").withColumn("held_out", fold == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
