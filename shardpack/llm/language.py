"""Tell the language of a text from its words, and from parts of words it has not seen.

A word known from training texts adds its log frequency in each language.  An unseen word backs
off to its character n-grams, from the longest to the shortest, and uses the first length of which
any n-gram is known.  The language with the highest sum wins.

A text that is null or has no letter gets the language `und` and score 0.  Very long texts are
read whole.  Without any labelled text every document is `und`.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents

UNKNOWN = "und"
LONGEST_GRAM = 5
#: Training reads about this many labelled texts, but no fewer of any language than the second number, and a passage of so many characters of each longer one.
TRAINING_TEXTS, LEAST_TEXTS, TRAINING_CHARS = 1500, 200, 20_000
#: Words remembered by a task before it starts afresh.
REMEMBERED = 250_000


def letters(token: str) -> str:
    """The letters of a token, in lower case."""
    inner = token.strip(punctuation)
    return (inner if inner.isalpha() else "".join(filter(str.isalpha, inner))).lower()


def grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies in each language: `rows` has words at 0 and character n-grams of length n at n."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.languages = sorted({lang for lang, _ in texts})
        words = {lang: Counter() for lang in self.languages}
        for lang, text in texts:
            words[lang].update(filter(None, map(letters, text.split())))
        parts = lambda found, size: Counter(chain.from_iterable(grams(word, size) for word in found))
        counts = [[words[x] if size == 0 else parts(words[x], size) for x in self.languages] for size in range(LONGEST_GRAM + 1)]
        self.rows, logs, start = [], [], 0
        for table in counts:
            items = list(dict.fromkeys(chain.from_iterable(table)))
            self.rows.append({item: start + i for i, item in enumerate(items)})
            values = np.array([[found.get(item, 0) + 0.5 for found in table] for item in items]).reshape(len(items), len(table))
            logs.append(np.log(values / values.sum(0)).astype(np.float32))
            start += len(items)
        self.logs = np.concatenate(logs)

    def find(self, word: str) -> list[int]:
        """Rows of `logs` whose mean scores the word: its own, or those of its longest known n-grams."""
        own = self.rows[0].get(word)
        if own is not None:
            return [own]
        for size in range(LONGEST_GRAM, 0, -1):
            known = self.rows[size]
            if found := [known[gram] for gram in grams(word, size) if gram in known]:
                return found
        return []


class _Scores(dict):
    """Row of `matrix` for each token; row 0 is for tokens without letters, the last column counts the others."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.matrix = model, np.zeros((1, len(model.languages) + 1), np.float32)
        self.found, self.sizes = [], []

    def __missing__(self, token: str) -> int:
        word = letters(token)
        self[token] = row = len(self.matrix) + len(self.sizes) if word else 0
        if word:
            rows = self.model.find(word)
            self.found += rows
            self.sizes.append(len(rows))
        return row

    def complete(self) -> np.ndarray:
        """The matrix with the tokens that have been looked up since the last call."""
        if self.sizes:
            sizes = np.array(self.sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.bincount(owner, column, len(sizes)) / np.maximum(sizes, 1) for column in self.model.logs[self.found].T]
            self.matrix = np.vstack([self.matrix, np.column_stack([*sums, np.ones(len(sizes))]).astype(np.float32)])
            self.found, self.sizes = [], []
        return self.matrix


def predictor(model: LanguageModel):
    """A transform from texts to their languages and scores."""
    rows = _Scores(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        nonlocal rows
        if len(rows) > REMEMBERED:
            rows = _Scores(model)
        names, scores = [], []
        found = [np.fromiter(map(rows.__getitem__, tokens), np.int64, len(tokens)) for tokens in map(str.split, texts.to_pylist())]
        matrix = rows.complete()
        for row in found:
            *sums, n = matrix[row].sum(0, dtype=np.float64) if len(row) else (0.0,) * matrix.shape[1]
            if not n or not sums:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = np.exp(np.array(sums) - max(sums))
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best] / chances.sum()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return predict


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang of a bounded sample of the labelled rows of each language, however rare."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([])
    most = max(LEAST_TEXTS, TRAINING_TEXTS // len(counts))
    shares = rows.sparkSession.createDataFrame([(lang, int(min(1.0, most / n) * 1_000_000_000 + 1)) for lang, n in counts.items()], "lang string, __share long")
    place = F.pmod(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(1_000_000_000))
    # A row delivered many times counts once, so that it cannot fill the sample.
    sample = rows.select("lang", "doc_id", "text").join(F.broadcast(shares), "lang").where(place < F.col("__share"))
    sample = sample.select("lang", "doc_id", documents.passage(F.col("text"), F.col("doc_id"), TRAINING_CHARS).alias("text")).distinct()
    return LanguageModel([(r["lang"], r["text"]) for r in sample.orderBy("doc_id", "lang", "text").collect()])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score, the probability of that language among those learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return documents.annotate(docs, lambda: predictor(shared.value), "lang_pred string, score double", keep)


def identify_languages_job(spark, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of those with a known one."""
    docs = documents.read_documents(spark, tables_dir).withColumn("held_out", documents.fold(F.col("doc_id"), 4) == 2)
    return identify(docs, fit(docs.where(~F.col("held_out"))), keep=["doc_id", "held_out"])
