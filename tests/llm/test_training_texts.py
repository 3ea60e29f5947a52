"""Models learn from long texts too, and from all of their parts."""

from pyspark.sql import functions as F

from shardpack.llm import documents, language, quality_model


def test_a_label_that_only_long_texts_have_is_learned(spark):
    good, bad = "a calm and tidy page about rivers. ", "zzq!! $$ buy %% now zzq!! "
    docs = spark.createDataFrame([(i, bad * 400 if i % 2 else good * 5) for i in range(80)] + [(80, None), (81, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality_model.score(docs, quality_model.fit(docs, labels)).where("doc_id < 80").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in rows)
    assert quality_model.score(docs.limit(0), None).count() == 0


def test_passages_come_from_all_parts_of_long_texts(spark):
    text = "".join(chr(0x4E00 + i) for i in range(1000))
    docs = spark.createDataFrame([(i, text) for i in range(300)] + [(None, "short"), (1, None)], "doc_id long, text string")
    found = [r[0] for r in docs.select(documents.passage(F.col("text"), F.col("doc_id"), 100)).collect()]
    places = [text.index(p) for p in found[:300]]
    assert found[300:] == ["short", None] and all(len(p) == 100 for p in found[:300])
    assert min(places) < 50 and max(places) > 850 and max(places) <= 900


def test_language_of_long_texts_is_learned_beyond_their_beginning(spark):
    # Made-up languages: each long text begins with the same filler.
    filler = "12 34 " * 5000
    rows = [(i, filler + word * 8000, lang) for i, (word, lang) in enumerate([("oka ", "x"), ("ilu ", "y")] * 10)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert "oka" in model.rows[0] and "ilu" in model.rows[0]
