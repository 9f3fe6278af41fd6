"""Learned jobs: held-out accuracy on made-up rows, exact encodings, and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from exposcope.llm import byte_bpe, language_id, language_model, quality_model, secret_scan
from exposcope.session import new_work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["sch", "ung", "ein", "ver", "ich"]}
ODD = [None, "", "  \n", "123 !?", "<|endoftext|> don't", "日本語 🙂 é", "x" * 40_000, "a\x00b\u0085c"]


def sentence(rng: random.Random, lang: str, n: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, data string")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 60)]
    return table(spark, rows + [(1000 + i, t, None, 0.5, "x") for i, t in enumerate(ODD)])


def test_encoding_equals_tiktoken(docs):
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.encode_documents(docs, RANKS).collect():
        assert r.ids == other.encode_ordinary(texts[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_languages_of_unseen_rows(docs):
    profiles = language_id.learn_profiles(docs.filter("doc_id < 60"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, profiles).collect()}
    assert all(got[i] == ("aa", "bb")[i % 2] for i in range(60, 120))
    assert [got[1000 + i] for i in range(4)] == ["und"] * 4


def test_quality_learned_without_negatives(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = sentence(rng, "aa")
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! "), None, None, None))
    features = quality_model.feature_rows(table(spark, rows)).cache()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300)], "doc_id long, quality int")
    model = quality_model.learn(features.filter("doc_id < 300"), labels)
    scores = features.filter("doc_id >= 300").select("doc_id", quality_model.quality(model).alias("score")).collect()
    assert np.mean([(r.score >= quality_model.GOOD_FROM) == (r.doc_id % 4 > 0) for r in scores]) > 0.98
    assert quality_model.learn(features, labels.filter("quality = 5"))[0] == [0.0] * len(quality_model.FEATURES)


def test_secrets(spark):
    # All credentials here are made up for the test.
    rng = random.Random(6)

    def value(n: int) -> str:
        return "".join(rng.choices("0123456789abcdef", k=n))

    rows = []
    for i in range(400):
        secret = f"password={value(18)}" if i % 2 else f"order {rng.randrange(10**15, 10**16)}"
        rows.append((i, f"{sentence(rng, 'aa', 8)} {secret} {sentence(rng, 'aa', 8)}", None, None, None))
    rows += [(1000, 'é API-KEY="x" api_KEY : "abcd1234" ſecret=12345678', None, None, None)]
    rows += [(1001, "AKIA" + "B2" * 6 + " AKIASHORT " + "f" * 33, None, None, None), (1002, None, None, None, None)]
    # No pattern names this one, but it looks like those that follow "password".
    rows += [(1003, f"{sentence(rng, 'aa', 8)} passcode={value(18)} {sentence(rng, 'aa', 8)}", None, None, None)]
    docs = table(spark, rows)
    network = secret_scan.learn_network(docs.filter("doc_id < 1000"))
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs, network).collect()}
    assert all(got[i].n_assign == i % 2 for i in range(400))
    assert sum("model" in got[i].spans for i in range(0, 400, 2)) < 10
    # The patterns take ASCII letters only; the network may still report the last one.
    assert got[1000].n_assign == 1
    assert got[1000].base_sha256 == hashlib.sha256(b"assign:14:33").hexdigest()
    assert got[1001].spans == "access:0:16,hex:27:60"
    assert got[1002].spans == "" and got[1002].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert "model" in got[1003].spans


def test_all_findings_teach(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "PART_FINDINGS", 2000)
    # Made-up order numbers and passwords.
    text = F.concat(F.lit("order "), F.col("id") + 10**15, F.lit(" has password="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = secret_scan.labelled_findings(docs).distinct().groupBy("label").count().collect()
    assert min(r["count"] for r in found) > 5000
    network = secret_scan.learn_network(docs)
    assert 0.75 < network.findings / sum(r["count"] for r in found) < 0.85
    assert 0 < network.threshold < 1


def test_frequent_secrets_without_a_pattern_are_found(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    rows = []
    for i in range(600):
        value = "".join(rng.choices("0123456789abcdef", k=18))
        found = (f"password={value}", f"order {rng.randrange(10**15, 10**16)}", f"passcode={value}")[i % 3]
        rows.append((i, f"{sentence(rng, 'aa', 8)} {found} {sentence(rng, 'aa', 8)}", None, None, None))
    docs = table(spark, rows)
    got = {r.doc_id: "model" in r.spans for r in secret_scan.find_secrets(docs, secret_scan.learn_network(docs)).collect()}
    assert sum(got[i] for i in range(2, 600, 3)) > 180
    assert sum(got[i] for i in range(1, 600, 3)) < 10


def test_secrets_of_any_form_and_harmless_runs(spark):
    # All credentials here are made up for the test.
    rng = random.Random(10)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def value(characters: str, n: int) -> str:
        return "".join(rng.choices(characters, k=n))

    rows = []
    for i in range(900):
        found = [
            f"password={value(letters, rng.randrange(8, 40))}", f"token: {value(letters[:26], 20)}", value("0123456789abcdef", 40),
            f"order {rng.randrange(10**15)}", f"example.org/docs/part{i}/page{i % 9}", f"on 2026-04-{10 + i % 20} and later",
        ][i % 6]
        rows.append((i, f"{sentence(rng, 'aa', 8)} {found} {sentence(rng, 'aa', 8)}", None, None, None))
    path = "/".join(["srv", "data", "archive"] * 5)
    key = value(letters, 30)
    secrets = ["pwd: Xk29dLq1", "passcode=correcthorsebatterystaple", f"{path}/{key}", "x" * 300 + key]
    harmless = [f"{path}/chapter12", "example.org/docs/chapter12/page3", "order 4087441028983991", "2026-04-12T101500Z", "straightforward"]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(secrets + harmless)]
    docs = table(spark, rows)
    network = secret_scan.learn_network(docs.filter("doc_id < 1000"))
    got = {r.doc_id: "model" in r.spans for r in secret_scan.find_secrets(docs, network).collect()}
    assert [got[1000 + i] for i in range(len(secrets + harmless))] == [True] * len(secrets) + [False] * len(harmless)


def test_language_model(docs):
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.expr("doc_id < 100"), RANKS).collect()}
    seen = [r for i, r in rows.items() if 100 <= i < 120]
    assert len(rows) == 128 and all(np.isfinite(r.score) and r.score < 0 for r in rows.values())
    assert np.mean([r.score - r.base_score for r in seen]) > 0
    assert rows[1000].n_tokens == rows[1001].n_tokens == 1


def test_language_model_learns_from_every_text(spark, monkeypatch):
    # Two made-up vocabularies; the start is drawn from few texts, and the second comes in one long text only.
    monkeypatch.setattr(language_model, "FIT_TEXTS", 3)
    monkeypatch.setattr(language_model, "STEPS", 20)
    rng = random.Random(8)
    rows = [(i, sentence(rng, "aa"), None, None, None) for i in range(40)]
    docs = table(spark, rows + [(99, " ".join(["x"] * 3000 + ["zebra quartz"] * 3000), None, None, None)])
    with open(RANKS, "rb") as file:
        rank_file = file.read()
    subwords = language_model.Subwords(rank_file)
    path = new_work_dir(spark, "test-texts")
    language_model.encode_texts(docs, F.lit(True), rank_file, path)
    ids = np.concatenate(subwords.encode([language_model.words_of(r.text.encode()) for r in docs.collect()]))
    quartz = subwords.encode([[b"quartz"]])[0]
    pieces = np.bincount(ids, minlength=subwords.size)
    subwords.bpe = None
    model = language_model.train_model(spark.read.parquet(path), subwords, pieces)
    # The components share out every occurrence of every id.
    assert np.allclose(model.counts.sum(axis=1), pieces, rtol=1e-3, atol=1e-3)
    unseen = model.p["embed"][pieces == 0]
    assert np.allclose(unseen, unseen[0]) and not np.allclose(model.p["embed"][quartz], unseen[0], atol=1e-3)


def test_every_id_is_scored_once_and_sums_to_one():
    model = language_model.AttentionModel(40)
    model.smooth(np.arange(40.0))
    model.prepare(np.arange(40) % 2 == 0)
    rng = np.random.default_rng(7)
    lengths = np.array([1, 15, 16, 17, 32, 33, 48, 49, 300])
    ids = rng.integers(0, 39, lengths.sum())
    together = np.stack(model.log_probabilities(ids, lengths))
    ends = np.cumsum(lengths)
    alone = [np.stack(model.log_probabilities(ids[e - n : e], np.array([n]))) for e, n in zip(ends, lengths, strict=True)]
    assert np.allclose(together, np.concatenate(alone, axis=1), atol=1e-4)
    each = [10 ** model.log_probabilities(np.array([5, 6, i]), np.array([3]))[0][2] for i in range(40)]
    start = 10 ** model.log_probabilities(np.array([5, 6, 7]), np.array([3]))[1][2]
    assert sum(each) == pytest.approx(1, abs=1e-4) and sum(each[::2]) == pytest.approx(start, abs=1e-4)
    # The layout for reading gives what the form for training gives.
    x = rng.integers(0, 39, (3, language_model.WINDOW))
    shares = model.mixture(x)
    assert np.allclose(shares / shares.sum(axis=1, keepdims=True), model.shares(x)[0].reshape(shares.shape), atol=1e-5)


def test_scoring_reads_each_id_once():
    class Counted(np.ndarray):
        read = 0

        def take(self, at, axis=None):
            return self[at]

        def __getitem__(self, at):
            Counted.read += np.size(at)
            return self.view(np.ndarray)[at]

    model = language_model.AttentionModel(40)
    model.smooth(np.arange(40.0))
    model.prepare(np.arange(40) % 2 == 0)
    model.table = model.table.view(Counted)
    lengths = np.array([4000, 1000])
    model.log_probabilities(np.random.default_rng(5).integers(0, 39, lengths.sum()), lengths)
    # Windows overlap, but what they share is looked up once.
    assert lengths.sum() <= Counted.read < 1.1 * lengths.sum()


def test_every_text_fits_the_attention(spark):
    model = language_model.AttentionModel(40)
    model.smooth(np.arange(40.0))
    model.prepare(np.arange(40) % 2 == 0)
    ids = np.random.default_rng(9).integers(0, 39, 3 * language_model.WINDOW).astype(np.uint16)
    ids[-1] = model.start  # every text has an end, which also precedes the first
    # The step over a text follows the same gradients as the form for training.
    x, y = (part.reshape(-1, language_model.WINDOW) for part in (np.append(np.uint16(model.start), ids[:-1]), ids))
    shares, kept = model.shares(x)
    responsible = shares * model.components[y]
    responsible /= responsible.sum(axis=-1, keepdims=True)
    fit = language_model.TextFit(model)
    fit.step(np.append(np.uint16(model.start), ids))
    for name, gradient in model.gradients(x, (shares - responsible) / np.float32(x.size), kept).items():
        assert np.allclose(np.sqrt(fit.squares[name]), np.abs(gradient), rtol=1e-2, atol=1e-6), name
    start = {name: weights.copy() for name, weights in model.p.items()}
    texts = spark.createDataFrame([(bytearray(ids.tobytes()),)], "ids binary")
    language_model.learn_texts(texts, SimpleNamespace(type=np.dtype(np.uint16)), model)
    assert all(np.allclose(model.p[name], fit.model.p[name], atol=1e-5) for name in start)
    assert not any(np.allclose(model.p[name], start[name]) for name in start)


def test_text_probabilities_sum_to_at_most_one(spark):
    # Every text of up to two words from a made-up vocabulary whose words begin alike.
    vocabulary = ["zorb", "zorbel", "zorbelix", "qua", "quaver", "xyzzy"]
    texts = ["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)]
    rows = [(i, vocabulary[i % 5], None, None, None) for i in range(200)]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    scored = language_model.score_documents(table(spark, rows), F.expr("doc_id < 1000"), RANKS)
    total = sum(10**r.score for r in scored.collect() if r.doc_id >= 1000)
    assert 0.25 < total <= 1.0001


def test_base_scores(docs):
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 3 for w in words)
    total, size = sum(counts.values()), len(counts)
    for r in language_model.score_documents(docs, F.expr("doc_id % 3 != 0"), RANKS).collect():
        words = texts[r.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + size + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert byte_bpe.encode_documents(empty, RANKS).count() == 0
    assert language_id.identify_languages(empty, language_id.learn_profiles(empty)).count() == 0
    assert secret_scan.find_secrets(empty, secret_scan.learn_network(empty)).count() == 0
    assert language_model.score_documents(empty, F.lit(True), RANKS).count() == 0
