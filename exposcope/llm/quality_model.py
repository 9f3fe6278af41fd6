"""A quality classifier learned from trusted positives and unlabelled web text.

The risk is the non-negative unbiased one of positive-unlabelled learning
(Kiryo et al. 2017): negatives are never shown; what unlabelled text would
cost as negatives, less the positives' estimated share of that cost, stands
for them and is kept from falling below zero.

Defined results: a null or empty text has all features 0 and a score like any
other; repeated rows are scored each; without any trusted positive every score
is the class prior; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import draw_rows, map_slices, utf8

# The classifier is fitted on at most this many positives and as many unlabelled rows, drawn by hash.
FIT_ROWS = 20_000
STEPS = 1500
LEARNING_RATE = 0.05
# Texts count as good from this score on.
GOOD_FROM = 0.3
BOUNDARY_SHARE = 0.02

FEATURES = (
    "words", "word_length", "capitals", "digits", "exclamations", "bars", "symbols",
    "repeated_words", "same_next_word", "repeated_lines", "lines",
)


def _without(kept: bytes) -> bytes:
    return bytes(b for b in range(256) if b not in kept)


_NOT_CAPITALS, _NOT_DIGITS = _without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _without(b"0123456789")
_NOT_SYMBOLS = _without(b"#$%&*<>@^~{}[]\\")


def features(data: bytes) -> list[float]:
    """Ratios of a whole text, on a scale where a few in a hundred already show."""
    words, lines = data.split(), data.split(b"\n")
    n, size = max(len(words), 1), max(len(data), 1)
    ratios = [
        len(data.translate(None, _NOT_CAPITALS)) / size,
        len(data.translate(None, _NOT_DIGITS)) / size,
        data.count(b"!") / n,
        data.count(b"|") / n,
        len(data.translate(None, _NOT_SYMBOLS)) / n,
        1 - len(set(words)) / n if words else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        len(lines) / n if words else 0.0,
    ]
    return [float(np.log1p(len(words))), len(data) / n, *np.log1p(30 * np.array(ratios)).tolist()]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset on plain features that minimise the non-negative risk of the logistic loss."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (p, u))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        at_p, at_u = 1 / (1 + np.exp(-np.clip(p @ w, -30, 30))), 1 / (1 + np.exp(-np.clip(u @ w, -30, 30)))
        as_negative = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        grad_negative = (u * at_u[:, None]).mean(axis=0) - prior * (p * at_p[:, None]).mean(axis=0)
        grad_positive = prior * (p * (at_p - 1)[:, None]).mean(axis=0)
        # Below zero the fit has gone too far on the negative side and steps back there.
        grad = grad_positive + grad_negative if as_negative >= 0 else -grad_negative
        grad = grad + 1e-4 * w
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad * grad
        w = w - LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ mean)


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` per row."""

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        return {"features": pa.array([features(x) for x in part.column("data").to_pylist()], pa.list_(pa.float64()))}

    return map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], "features array<double>")


def _sample(rows: DataFrame) -> np.ndarray:
    drawn = draw_rows(rows.select("doc_id", "features"), FIT_ROWS)
    return np.array([r.features for r in drawn], float).reshape(-1, len(FEATURES))


def learn(rows: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """Fit on the feature rows given and the ``doc_id, quality`` labels among them.

    The class prior is the share of good rows among all that are labelled.
    """
    judged = labels.filter("quality IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    labelled = rows.join(judged, "doc_id")
    prior = labelled.agg(F.avg("quality")).first()[0]
    positive = _sample(labelled.filter("quality = 1"))
    if not len(positive):
        prior = min(max(prior or 0.5, 0.01), 0.99)
        return [0.0] * len(FEATURES), float(np.log(prior / (1 - prior)))
    prior = min(float(prior), 0.99)
    weights, offset = fit(positive, _sample(rows), prior)
    weights = [float(w) for w in weights]
    # The boundary lies where all rows part into the prior's shares, amid the rows next to it.
    shares = [float(np.clip(1 - prior + side, 0, 1)) for side in (-BOUNDARY_SHARE, BOUNDARY_SHARE)]
    around = rows.agg(F.percentile_approx(log_odds((weights, offset)), shares, 10_000)).first()[0]
    return weights, offset - sum(around) / 2 + float(np.log(GOOD_FROM / (1 - GOOD_FROM)))


def log_odds(model: tuple[list[float], float]) -> Column:
    weights, offset = model
    total = F.lit(offset)
    for i, weight in enumerate(weights):
        total = total + F.col("features")[i] * F.lit(weight)
    return total


def quality(model: tuple[list[float], float]) -> Column:
    """The probability that a row's ``features`` are those of a good text."""
    return 1 / (1 + F.exp(-log_odds(model)))
