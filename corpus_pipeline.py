"""Prepare a corpus for training: known language, no near duplicates, no benchmark text, no personal data, tokens.

Each stage takes the documents that the one before it kept and returns them with the same columns;
the last adds `token_ids` and `decoded`.  Between stages the documents are written as Parquet below
the session's checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpack.llm import decontaminate, documents, language, near_duplicates, personal_data, tokens
from shardpack.session import scratch_path


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of `docs` for which the columns that `judge` adds meet the condition, whatever their other columns are called."""
    own = {c: c if c in ("doc_id", "text") else f"__column_{i}" for i, c in enumerate(docs.columns)}
    return judge(docs.toDF(*own.values())).where(condition).select(*(F.col(new).alias(old) for old, new in own.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, which have no language."""
    model = language.fit(docs)
    return _keep(docs, lambda d: language.identify(d, model), f"lang_pred <> '{language.UNKNOWN}'") if model.languages else docs


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once; documents without an id stay."""
    kept = near_duplicates.group(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    once = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("__once", once).where("__once = 1").select(docs.columns)
    return named.union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _keep(docs, lambda d: decontaminate.judge(decontaminate.find_items(d, items)), "NOT contaminated")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the name of its kind in place of personal data, and count characters anew."""
    redacted = personal_data.redact_documents(docs, personal_data.fit(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and the text that they decode to."""
    return tokens.encode_documents(docs, tokens.load_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`."""
    docs = documents.read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
