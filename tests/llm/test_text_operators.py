"""Operators that judge or change one text at a time, on rows built here."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shardpack.llm import decontaminate, language, personal_data, quality_rules, secrets, tokens
from shardpack.llm.convolution import ByteNetwork

# Made up for these tests, as are all addresses, numbers and keys below.
ODD = [None, "", " \n\t", "a", "漢字 ½ 🎉", "x" * 30_000, "same words again " * 400, "\x00\x1c\x7f"]


@pytest.fixture()
def odd_documents(spark):
    return spark.createDataFrame([(i, t, "own", 0.5) for i, t in enumerate(ODD)] + [(3, "a", "own", 0.5), (None, "b", None, None)], "doc_id long, text string, items string, score double")


def test_personal_data_patterns():
    text = "mail a.b@c.de.@x, 10.0.0.255 or 10.0.0.256, card 4111 1111-1111 1111, call +1 (555) 010-9999."
    found = [(kind, text[s:e]) for kind, s, e in personal_data.find_patterns(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.find_patterns("@" * 50_000 + "1" * 50_000) == []
    assert personal_data.redact("to a@b.c now", [{"kind": "email", "start": 3, "end": 8}]) == "to <email> now"


def test_secret_patterns():
    text = "API_KEY = 'abc123XYZ' AKIA" + "A1" * 8 + " " + "0f" * 12 + " token: ab"
    assert [(kind, text[s:e]) for kind, s, e in secrets.find_patterns(text)] == [("assign", "API_KEY = 'abc123XYZ"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]


def test_tokens_equal_the_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    own, strings = tokens._tokenizer(tokens.load_vocabulary())
    memory = tokens.WordMemory(own.encode)
    texts = [t or "" for t in ODD] + ["It's UNBELIEVABLE, isn't it?", "ΑΣ İ <|endoftext|>é", "a\u0085b c d 12½", "a\u3000b\x1cc\u00a0 'S", "a<|endoftext|> b"]
    for _ in range(3):  # from new words, from known ones, and after both are forgotten
        found = memory.encode(pa.array(["left out", *texts])[1:])
        for text, ids, decoded in zip(texts, found.to_pylist(), tokens.decode(found, strings).to_pylist(), strict=True):
            assert ids == library.encode(text, add_special_tokens=False).ids
            assert decoded == library.decode(ids, skip_special_tokens=False)
        memory._most = 0


def test_statistics_of_a_text():
    names = [f.split()[0] for f in quality_rules.COUNTS.split(", ")]
    texts = ["one two three four five\none two three four five\n \n \nx # y", "", "é|é"]
    rows = [dict(zip(names, r, strict=True)) for r in zip(*(c.to_pylist() for c in quality_rules.count_texts(pa.array(texts))), strict=True)]
    assert (rows[0]["n_words"], rows[0]["n_dup_lines"], rows[0]["n_repeat_words"], rows[0]["n_symbols"]) == (13, 1, 10, 1)
    assert set(rows[1].values()) == {0}
    assert (rows[2]["n_words"], rows[2]["word_chars"]) == (1, 3)


def test_cutoffs_limit_false_rejections():
    assert quality_rules.choose_cutoff({0: 1000, 9: 0}, {9: 50}, 0.01, 0.01) == 8
    assert quality_rules.choose_cutoff({0: 20}, {9: 50}, 0.01, 0.01) is None  # too few good documents to tell
    assert quality_rules.choose_cutoff({0: 900, 9: 100}, {9: 50}, 0.01, 0.01) is None


def test_texts_without_words_are_judged_by_cutoffs_of_every_length_class(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, " ".join(f"w{i}" for i in range(12)))], "doc_id long, text string")
    cutoffs = {(size, name): 5000 for size in range(len(quality_rules.LENGTH_CLASSES)) for name in quality_rules.STATISTICS}
    judged = quality_rules.judge(quality_rules.measure(texts, ["doc_id"]).checkpoint(), cutoffs)
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judged.collect()} == {1: (True, False), 2: (True, False), 3: (True, False), 4: (False, True)}


def test_language_model_backs_off_to_parts_of_words():
    predict = language.predictor(language.LanguageModel([("en", "the thing that thinks")] * 3 + [("de", "der schnee schmilzt schnell")] * 3))
    languages, scores = predict(pa.array(["thinking", "schneeschmelze", "12 ?!", ""]))
    assert languages.to_pylist() == ["en", "de", "und", "und"]
    assert all(0 <= s <= 1 for s in scores.to_pylist())


def test_network_learns_a_local_mark():
    random = np.random.default_rng(0)
    plain = ["".join(random.choice(list("abcde fgh"), 300)) for _ in range(120)]
    marked = [t[:150] + "##" + t[150:] if i % 2 else t for i, t in enumerate(plain)]
    labels = np.array([1 - i % 2 for i in range(120)])
    network = ByteNetwork().fit([t.encode() for t in marked[:80]], labels[:80], epochs=30)
    held = b"".join(t.encode() for t in marked[80:])
    scores = network.score(np.frombuffer(held, np.uint8), np.cumsum([0, *(len(t) for t in marked[80:])]))
    assert ((scores > 0.5) == labels[80:]).mean() > 0.9


def test_benchmark_passages(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"so {passage.upper()} it"), (2, "w1 w2 w3"), (3, None), (4, "short one here"), (5, " ".join(passage.split()[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (11, "Short one"), (12, None), (13, "")], "item_id long, text string")
    for block_bytes in (10, 1 << 20):  # several blocks, and one
        rows = {r["doc_id"]: r for r in decontaminate.judge(decontaminate.find_items(docs, items, block_bytes=block_bytes)).collect()}
        assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"], rows[i]["contaminated"]) for i in range(1, 6)] == [
            (22, 20, ["10"], True), (3, 0, [], False), (0, 0, [], False), (3, 2, ["11"], True), (12, 0, [], False)]


def test_odd_rows_and_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([], "item_id long, text string")
    for docs in (odd_documents, odd_documents.limit(0)):
        n = docs.count()
        assert decontaminate.find_items(docs, items).count() == n
        assert quality_rules.judge(quality_rules.measure(docs), {}).where("kept").count() <= n
        assert personal_data.find(docs, None).count() == secrets.find(docs, None).count() == n
        assert language.identify(docs, language.LanguageModel([])).where("lang_pred = 'und' AND score = 0").count() == n
        assert tokens.encode_documents(docs, tokens.load_vocabulary()).count() == n


def test_few_known_secrets_are_learned_from(spark):
    draw = np.random.default_rng(3)
    key = lambda: "".join(draw.choice(list("abcdefghjkmnpqrstuvwxyz23456789"), 24))
    # Made-up keys: 12 that a pattern confirms, among many texts with long names only.
    texts = [f"deploy with password: {key()} today" if i % 50 == 0 else f"see the page chapter_{i:04d}_of_the_book for more" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secrets.fit(docs)
    assert model is not None
    assert secrets.fit(docs.where("doc_id % 50 > 0")) is None


def test_threshold_finds_the_promised_share_of_known_secrets():
    draw = np.random.default_rng(4)
    # Made-up runs: secrets look like the other runs, so their probabilities are low.
    examples = ["".join(draw.choice(list("abcdef0123456789"), 20)).encode() for _ in range(800)]
    labels = (np.arange(800) % 20 == 0).astype(np.int64)
    model = secrets.SecretModel(examples, labels, {0: 760, 1: 40})
    held = [x for x, label in zip(examples, labels, strict=True) if label][3::4]
    assert model.judge(held).mean() >= secrets.RECALL
    assert model.recall >= secrets.RECALL and 0 < model.precision < 0.5


def test_personal_data_is_learned_wherever_it_stands(spark):
    # Made-up texts: the first are full of numbers, only the last hold an address.
    texts = ["12 345 678 " * 500] * 8 + [f"write to person{i}@mail.example soon" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tagger = personal_data.fit(docs)
    assert tagger is not None
    text = "write to person77@mail.example soon"
    tags = tagger.tag(personal_data.read_windows(text, personal_data.cores(text)))
    assert (tags == 1 + personal_data.KINDS.index("email")).any()


def test_rare_languages_are_learned(spark):
    texts = [("en", f"the thing that thinks {i}") for i in range(20_000)] + [("de", "der schnee schmilzt schnell")] + [("fr", "la neige fond vite " * 2000)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, lang string, text string")
    assert language.fit(docs).languages == ["de", "en", "fr"]
