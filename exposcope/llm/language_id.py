"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent runs of one to three letters, most
frequent first; white space, digits and marks all count as one word boundary.
A text is ranked the same way, and its language is the profile that its own
most frequent n-grams are least out of place in. Profiles are counted over all
training rows, and every whole text is read.

Defined results: a null text, or one without a letter, is ``und`` with score
0; equal distances give the language whose name sorts first; without any
training row every text is ``und``; repeated rows count and are judged each;
rows without a language teach nothing; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, slices, utf8

# N-grams in a language's profile, and those of a text that are looked up in it.
PROFILE_GRAMS = 400
TEXT_GRAMS = 300
UNKNOWN = "und"
BOUNDARY = 32
# Distinct n-grams a task gathers before it adds them up.
GATHER_GRAMS = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(data: bytes) -> np.ndarray:
    """All runs of one to three letters and boundaries of a text, each as one number; empty without letters."""
    points = np.frombuffer(data.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, np.int64)
    # One boundary before, between and after words.
    keep = np.concatenate([[True], is_letter | np.concatenate([[False], is_letter[:-1]])])
    points = np.concatenate([[BOUNDARY], np.where(is_letter, points, BOUNDARY)]).astype(np.int64)[keep]
    if points[-1] != BOUNDARY:
        points = np.append(points, BOUNDARY)
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    return np.concatenate([points[points != BOUNDARY], pairs, triples])


def ranked(found: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent numbers, most frequent first, equal counts by number."""
    values, counts = np.unique(found, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:most]]


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all rows with a language, added up within each task first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0

        def add_up() -> None:
            for lang, parts in waiting.items():
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                if lang in totals:
                    old_values, old_counts = totals[lang]
                    both, where = np.unique(np.concatenate([old_values, values]), return_inverse=True)
                    summed = np.zeros(len(both), np.int64)
                    np.add.at(summed, where, np.concatenate([old_counts, counts]))
                    values, counts = both, summed
                totals[lang] = values, counts
            waiting.clear()

        for part in slices(batches):
            for lang, data in zip(part.column("lang").to_pylist(), part.column("data").to_pylist(), strict=True):
                found = grams(data)
                waiting.setdefault(lang, []).append(found)
                size += len(found)
                if size > GATHER_GRAMS:
                    add_up()
                    size = 0
        add_up()
        for lang, (values, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(values), pa.string()), "gram": values, "n": counts})

    rows = docs.filter("lang IS NOT NULL").select("lang", utf8().alias("data"))
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Profiles:
    """The profiles of all languages as one table of ranks."""

    def __init__(self, by_language: dict[str, list[int]]):
        self.languages = sorted(by_language)
        self.known = np.unique(np.array([g for grams_ in by_language.values() for g in grams_], np.int64))
        # The last row stands for n-grams that no profile has.
        self.ranks = np.full((len(self.known) + 1, len(self.languages)), PROFILE_GRAMS, np.int32)
        for column, lang in enumerate(self.languages):
            own = by_language[lang]
            self.ranks[np.searchsorted(self.known, own), column] = np.arange(len(own))

    def judge(self, data: bytes) -> tuple[str, float]:
        """The language and how well its profile fits, from 0 to 1."""
        found = ranked(grams(data), TEXT_GRAMS)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        at = np.where(self.known[at] == found, at, len(self.known))
        ranks = self.ranks[at]
        places = np.arange(len(found))[:, None]
        distance = np.where(ranks == PROFILE_GRAMS, PROFILE_GRAMS, np.abs(ranks - places)).sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE_GRAMS * len(found))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles from the ``text`` and ``lang`` of all rows; the driver receives PROFILE_GRAMS rows per language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = gram_counts(docs).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_GRAMS)
    by_language: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        by_language.setdefault(row.lang, []).append(row.gram)
    return Profiles(by_language)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` per row."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        judged = [shared.value.judge(data) for data in part.column("data").to_pylist()]
        return {
            "lang_pred": pa.array([lang for lang, _ in judged], pa.string()),
            "score": pa.array([score for _, score in judged], pa.float64()),
        }

    return map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], "lang_pred string, score double")
