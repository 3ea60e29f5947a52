"""Packing into sequences, against the tokenizer itself and against best fit done piece by piece."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shardpack.llm import packing, tokens


def _best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences used when each piece, the longest first, goes to the smallest gap that holds it."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=capacity)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_sweep_uses_as_many_sequences_as_best_fit(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([1, 1, 2, 3, 7, draw.randint(1, 50), 50, 33]) for _ in range(draw.randint(0, 300))]
    filled, used = defaultdict(list), Counter()
    for length, rank, n, each, sequence, offset in packing.sweep(Counter(lengths), 50):
        assert rank == used[length]
        used[length] += n
        for i in range(n):
            filled[sequence + i // each].append((offset + i % each * length, length))
    assert used == Counter(lengths)
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(parts[-1]) <= 50
    assert len(filled) == _best_fit(lengths, 50)


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    texts = ["Hello, world! It's  a\ttest of spaces", None, "", "Été ΣΑΣ 東京 👍 é", "a<|endoftext|>b <|startoftext|>", "word " * 300, "x" * 5000, "\x1c a\x1fb", "x" * 5000]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    expected = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 100)):
            expected[i if i != 2 else None, piece, start, tuple(ids[start : start + 100])] += 1
    packed = packing.pack(packing.cut(docs, tokens.load_vocabulary(), 100, with_ids=True), 100).checkpoint()
    rows = packed.collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["token_ids"])) for r in rows) == expected
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) and r["length"] == len(r["token_ids"]) for r in rows)
    sequences = {r["sequence_id"]: r["token_ids"] for r in packing.join_pieces(packed).collect()}
    assert all(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["token_ids"] for r in rows)
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows) and max(map(len, sequences.values())) <= 100
    assert packing.pack(packing.cut(docs.limit(0), tokens.load_vocabulary())).count() == 0
