"""Deduplication, sharding, mixing and rules against plain-Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from exposcope.llm import exact_dedup, mixing, near_dedup, quality_rules, sharding

SCHEMA = "doc_id long, text string, lang string, source string, key string, size long, node long, data string"


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", "x", None, 1, None) for i, t in enumerate(texts)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "É", "é", "A b\nA b\n\nA b"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(30, 300))]
        for changes in (0, 0, 1, 2, 3, 5, 9, 20):
            copy = list(base)
            for at in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy).upper() if changes == 0 and rng.random() < 0.5 else " ".join(copy))
    texts.append(" ".join(rng.choice(words) for _ in range(30_000)))
    texts.append(" ".join(["same"] * 500))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(made_up_texts()), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in enumerate(made_up_texts()):
        groups[(text or "").encode().lower()].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_copies_within_and_across_partitions(spark):
    # Most rows are copies of one text, dealt over all partitions; one pair shares a partition, one doesn't.
    texts = ["common"] * 300 + ["near pair"] * 2 + [f"single {i}" for i in range(97)] + ["far pair"]
    rows = list(enumerate(["far pair", *texts])) + [(None, "no id"), (None, "NO ID"), (7, "common"), (None, None)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), "doc_id long, text string")
    sizes = Counter((text or "").lower() for _, text in rows)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.group_size) for r in found) == Counter((i, sizes[(t or "").lower()]) for i, t in rows)
    assert all(r.keep_id is None and not r.kept for r in found if r.doc_id is None)


def test_a_fingerprint_is_sent_once_per_partition(spark):
    prints = spark.createDataFrame([(5,)] * 1000 + [(i,) for i in range(100, 120)], "fingerprint long").coalesce(1)
    sent = exact_dedup.messages(prints, 8).collect()
    assert sum(m.n for m in sent) == 21


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], [0, 1, 1 << 47], rng.integers(0, 1 << 40, 1000)):
        ordered = np.sort(np.array(values, np.int64))
        k, quotients, remainders = exact_dedup.golomb_encode(ordered)
        assert (exact_dedup.golomb_decode(len(ordered), k, quotients, remainders) == ordered).all()


@pytest.mark.parametrize(("run", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, run, percent):
    sets = []
    for text in made_up_texts():
        words = (text or "").encode().lower().split()
        n = len(words) - run + 1
        sets.append({tuple(words[i : i + run]) for i in range(n)} if n > 0 else {tuple(words)} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(docs, run, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_odd_sketches_count_differing_samples():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 32, (50, near_dedup.SAMPLES), np.uint32)
    b = a.copy()
    b[:, :20] += np.uint32(1)
    differing = np.bitwise_count((near_dedup.odd_sketches(a) ^ near_dedup.odd_sketches(b)).view(np.uint64)).sum(axis=1)
    assert 30 < differing.mean() < 41


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_documents(docs, shards=5).collect()
    texts = made_up_texts()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_rebalancing_moves_few_slots():
    slot_bytes = {slot: 100 + slot % 7 for slot in range(800)}
    first = sharding.rebalance(slot_bytes, {slot: slot % 8 for slot in range(800)}, 8)
    more = sharding.rebalance(slot_bytes, first, 10)
    load = Counter()
    for slot, shard in more.items():
        load[shard] += slot_bytes[slot]
    assert set(load) == set(range(10)) and max(load.values()) - min(load.values()) <= 106
    assert sum(first[s] != more[s] for s in first) < 200
    assert set(sharding.rebalance(slot_bytes, more, 3).values()) == {0, 1, 2}


def test_mix_meets_its_targets(docs):
    # One text longer than all others together leaves sums that no choice can reach.
    docs = docs.filter("text IS NULL OR length(text) < 5000")
    rows = mixing.mix_documents(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r.size == len((made_up_texts()[r.doc_id] or "").encode().split())
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect())


def test_short_texts_fill_what_a_very_long_one_leaves():
    lengths, counts = np.array([200, 2_000_000]), np.array([20_000, 1])
    taken = mixing.choose_counts(lengths, counts, 3_000_000)
    assert (taken <= counts).all() and (lengths * taken).sum() == 3_000_000


def test_targets_share_what_small_sources_cannot_give():
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets([0, 0]) == [0, 0]


def test_rule_measures(docs):
    def expected(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.split()]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    for r in quality_rules.judge_documents(docs).collect():
        text = made_up_texts()[r.doc_id] or ""
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_one_bad_document_does_not_condemn_a_host(spark):
    judged = [("good", False)] * 500 + [("small", True)] + [("bad", True)] * 400
    rates = quality_rules.host_rates(spark.createDataFrame(judged, "host string, failed boolean"))
    rate = {r.host: r.host_rate for r in rates.collect()}
    assert rate["good"] < 0.05 < rate["small"] < rate["bad"]


def test_a_bad_host_takes_its_passing_texts_with_it(spark):
    # Made-up hosts: each text of 30 different words passes; symbols count against its host only.
    plain = " ".join(f"word{i}" for i in range(30))
    rows = [(f"good{h}", plain) for h in range(20) for _ in range(40)] + [("good0", "short")] * 3
    rows += [("bad", plain)] * 10 + [("bad", plain + " #### ||||")] * 30 + [("tiny", "short"), ("tiny", plain)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {(rows[r.doc_id][0], r.base_failed): r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert not kept["bad", False] and kept["tiny", False] and all(kept[f"good{h}", False] for h in range(20))
    assert not kept["tiny", True] and not kept["good0", True]


def test_empty_tables(empty):
    for run in (
        exact_dedup.exact_duplicates,
        near_dedup.near_duplicates,
        lambda d: sharding.shard_documents(d, 4),
        mixing.mix_documents,
        quality_rules.judge_documents,
    ):
        assert run(empty).count() == 0
