"""The corpus pipeline on documents that the test makes up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 7)))
    texts = [" ".join(word() for _ in range(80)) for _ in range(30)]
    item = " ".join(word() for _ in range(20))
    rows = [(i, t, "en", "own") for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "own"), (101, texts[4] + " end", "en", "own"), (102, "12 34 !", None, "own"), (103, f"some {item} words", "en", "own"), (104, None, "en", "own")]
    rows += [(105, texts[5][::-1] + " mail some.one@example.org now", "en", "own")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(30), 105}
    assert "some.one@example.org" not in found[105]["text"] and "<email>" in found[105]["text"]
    assert all(len(r["token_ids"]) >= 80 for r in found.values() if r["doc_id"] < 30)
