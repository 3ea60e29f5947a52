"""Encode texts with a word-level byte-pair vocabulary, and decode them again.

The distinct words of a slice of texts form a trie.  One depth-first walk finds, for every
prefix, the last token of its encoding; a prefix that many words share is thus encoded once, and
the tokens of a word are read backwards from these last tokens.  A token can end a prefix exactly
if merging the token before it and the token itself leaves both as they are.

The vocabulary is a `tokenizers` JSON file of a BPE model with word ends: texts are lower-cased,
white space is dropped, and no token spans two words.  A null or empty text has no tokens.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents

WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 4 << 20
#: What is remembered before it starts afresh: bytes of words and their ids, and pairs of tokens.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 32 << 20, 100_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of texts under one vocabulary, given as the content of its JSON file."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.ids = model["vocab"]
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in self.special.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(len(s.removesuffix(WORD_END)) for s in self.ids)
        self._words = regex.compile(pattern)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._characters = byte_characters()
        self._stable: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Join neighbouring symbols, the best-ranked pair first, until no pair can be joined."""
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            del ranks[at]
            symbols[at] += symbols.pop(at + 1)
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if not token.endswith(WORD_END):
            return list(token)
        *start, last = token.removesuffix(WORD_END)
        return [*start, last + WORD_END]

    def stable(self, before: str, token: str) -> bool:
        """Whether `token` after the token `before` (or at a word's start) stays as it is."""
        known = self._stable.get((before, token))
        if known is None:
            if len(self._stable) >= REMEMBERED_PAIRS:
                self._stable.clear()
            known = self.merge(self._symbols(before) + self._symbols(token)) == [*filter(None, [before]), token]
            self._stable[before, token] = known
        return known

    def _last(self, word: str, depth: int, last: list[str], end: str = "") -> str:
        """The last token of the word's first `depth` characters, given those of all shorter prefixes."""
        ids, known = self.ids, self._stable
        for start in range(depth - 1, max(0, depth - self.longest) - 1, -1):
            token = word[start:depth] + end
            if token in ids:
                stable = known.get((last[start], token))
                if stable or (stable is None and self.stable(last[start], token)):
                    return token
        raise ValueError(f"the vocabulary cannot encode {word!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, given in byte characters.

        Sorted words are the trie written out in depth-first order: each shares its first
        characters, and their last tokens, with the word before it.
        """
        found, last, previous = {}, [""], ""  # last[d]: the last token of the first d characters
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word)) - 1
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :]
            for depth in range(shared + 1, len(word)):
                last.append(self._last(word, depth, last))
            token = self._last(word, len(word), last, WORD_END)
            tokens, at = [self.ids[token]], len(word) - len(token) + len(WORD_END)
            while at:
                tokens.append(self.ids[last[at]])
                at -= len(last[at])
            found[word], previous = tokens[::-1], word
        return found

    def _split(self, piece: str) -> list[str | int]:
        """Words in byte characters, and ids of special tokens, of a piece without white space."""
        if piece.isascii() and piece.isprintable() and "<" not in piece:  # such characters stand for themselves
            plain = piece.lower()
            return [plain] if plain.isalpha() else self._words.findall(plain)
        out: list[str | int] = []
        for part in self._specials.split(piece) if self._specials else [piece]:
            if part in self.special:
                out.append(self.special[part])
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self._words.findall(plain):
                out.append("".join(map(self._characters.__getitem__, word.encode())))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = [[w for piece in _WHITE_SPACE.split(t) if piece for w in self._split(piece)] for t in texts]
        encoded = self.encode_words({w for parts in split for w in parts if isinstance(w, str)})
        return [[i for w in parts for i in (encoded[w] if isinstance(w, str) else [w])] for parts in split]


class WordMemory:
    """Token ids of texts from those of their distinct words, each of which is encoded once and remembered.

    `encode_words` gives the ids of each word of a list; no token may span white space.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], remembered_bytes: int | None = None):
        self._encode_words, self._most = encode_words, REMEMBERED_BYTES if remembered_bytes is None else remembered_bytes
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        at = pc.index_in(found.dictionary, self._words)
        new = found.dictionary.filter(at.is_null())
        places = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self._words), len(self._words) + len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, pa.array(self._encode_words(new.to_pylist()), self._ids.type)])
        ids = self._ids.take(pa.array(places).take(found.indices))
        bounds = split.offsets.to_numpy().astype(np.int64)
        ends = ids.offsets.to_numpy()[bounds - bounds[0]]
        if self._words.nbytes + self._ids.nbytes > self._most:
            self._words, self._ids = self._words[:0], self._ids[:0]
        return pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), ids.flatten())


@functools.lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> tuple[WordTokenizer, pa.Array]:
    """The tokenizer of a worker process, kept from one task to the next, and the string of each id."""
    tokenizer = WordTokenizer(vocabulary)
    return tokenizer, pa.array([tokenizer.strings.get(i) for i in range(max(tokenizer.strings) + 1)])


def decode(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The tokens' strings with blanks between them; word ends stay visible."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), " ")


def load_vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add token_ids, and decoded, the text that these ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        tokenizer, strings = _tokenizer(shared.value)
        memory = WordMemory(tokenizer.encode)  # forgotten after the task, as later tasks may need the room otherwise

        def transform(texts: pa.Array) -> list[pa.Array]:
            ids = memory.encode(texts)
            return [ids, decode(ids, strings)]

        return transform

    return documents.annotate(docs, make, "token_ids array<int>, decoded string", keep, slice_bytes=SLICE_BYTES)


def tokenize_documents_job(spark, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return the number of tokens and digests of ids and text."""
    encoded = encode_documents(documents.read_documents(spark, tables_dir), load_vocabulary(), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
