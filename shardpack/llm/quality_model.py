"""Score the quality of documents with a byte-level convolutional network trained on labels.

Whole texts are scored, of any length.  A null text counts as empty.  The labels used for training
are a bounded, evenly spread sample, half of it good and half bad as far as there are enough; with
no labels of either kind every document scores 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents, words
from shardpack.llm.convolution import ByteNetwork

#: Training reads about this many texts of either label, and a passage of so many characters of each longer one.
TRAINING_TEXTS, TRAINING_CHARS = 800, 6000
GOOD = 0.7


def fit(docs: DataFrame, labels: DataFrame) -> ByteNetwork | None:
    """Train on documents whose `quality` in `labels` is 1 (good) or 0 (bad)."""
    marked = labels.select("doc_id", "quality")
    chosen = [documents.labelled_sample(marked.where(F.col("quality") == q), "doc_id", TRAINING_TEXTS) for q in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(F.col("text").isNotNull())
    passage = documents.passage(F.col("text"), F.col("doc_id"), TRAINING_CHARS)
    rows = sample.select("doc_id", passage.alias("text"), "quality").orderBy("doc_id").collect()
    answers = np.array([r["quality"] for r in rows])
    return ByteNetwork().fit([r["text"].encode() for r in rows], answers) if len({*answers}) == 2 else None


def score(docs: DataFrame, network: ByteNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """Add score, the probability that a text is good, and predicted, 1 if it is good enough to keep."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        def transform(texts: pa.Array) -> list[pa.Array]:
            scores = shared.value.score(*words.text_bytes(texts)) if shared.value else np.full(len(texts), 0.5)
            return [pa.array(scores, pa.float64()), pa.array((scores >= GOOD).astype(np.int32))]

        return transform

    return documents.annotate(docs, make, "score double, predicted int", keep)


def score_quality_job(spark, tables_dir: str) -> DataFrame:
    """Score every document, learning from three quarters of the labelled ones."""
    docs = documents.read_documents(spark, tables_dir).withColumn("held_out", documents.fold(F.col("doc_id"), 4) == 2)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(documents.fold(F.col("doc_id"), 4) != 2)
    return score(docs, fit(docs, labels), keep=["doc_id", "held_out"])
