"""Whitening against numpy over the same rows, with unusable vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from exposcope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, index string, x int, deviation string"
BAD = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 1.0], [0.0, float("-inf"), 1.0], [1.0, 2.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i if i % 50 else None, v, "a", 1, "b") for i, v in enumerate(vectors)], SCHEMA)


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3))).astype(np.float32)
    good = np.concatenate([good, good[:1].repeat(150, axis=0)])
    result = whitening.whiten(table(spark, BAD + good.tolist()).repartition(7), components=2)

    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = (x - sums / n) @ directions[:, ::-1][:, :2] / np.sqrt(values[::-1][:2])
    assert result.n == n and result.identity_error < 1e-9
    assert result.explained == pytest.approx(values[::-1][:2] / values.sum())

    got = result.rows.collect()
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(int(r.deviation) for r in got) == sorted(deviation.tolist())
    at = {r.vec_id: np.array(r.whitened) for r in got if r.vec_id is not None}
    ids = [i for i in range(len(BAD), len(BAD) + n) if i % 50]
    assert sorted(at) == ids
    ours, theirs = np.stack([at[i] for i in ids]), whitened[[i - len(BAD) for i in ids]]
    sign = np.sign((ours * theirs).sum(axis=0))
    assert np.allclose(ours * sign, theirs, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], BAD[:5], [[1.0, 2.0]], [[1.0, 2.0]] * 40])
def test_rows_that_do_not_differ_have_no_component(spark, vectors):
    result = whitening.whiten(table(spark, vectors))
    assert result.rows.count() == 0 and result.explained == []


def test_flat_directions_are_left_out(spark):
    vectors = [[float(i % 9), 1.0, 2.0 * (i % 9)] for i in range(90)]
    result = whitening.whiten(table(spark, vectors))
    assert result.explained == pytest.approx([1.0]) and result.rows.count() == 90
