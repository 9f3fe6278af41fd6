"""Near-duplicates by MinHash bands, checked with odd sketches and confirmed on full shingle sets.

A document's set holds the distinct runs of SHINGLE_WORDS words of its whole
text, A-Z lower-cased; a shorter text is one run. Documents whose sets have a
Jaccard similarity of at least ``min_percent`` / 100 are linked, and linked
documents form groups.

1. Documents with the same set become one class; only classes are compared.
2. Each class gets BANDS * BAND_ROWS MinHash samples. The samples are folded
   into an odd sketch: every sample flips one bit, so the number of bits in
   which two sketches differ tells how many samples differ.
3. In every bucket of equal bands, each class is compared with the bucket's
   smallest, and what stays apart with one drawn member per bucket. That joins
   nearly all of a large group with few links per member.
4. What a bucket still holds outside its main group is compared with all
   other groups in it, so no link between different groups is missed.

Pairs are dropped when their sketches differ far more than a linked pair's
can. The same parity bitmap over the whole shingle set drops most others that
are nearly similar enough: it differs in no more bits than the sets differ in
shingles, so no link is lost there. The rest are confirmed on the sets
themselves (as 64-bit hashes). A linked pair at the threshold shares no band
with a probability of about 1e-5.

Defined results: null, empty and white-space texts have an empty set and are
linked with nothing; a row without ``doc_id`` belongs to the group of its text
and is not kept; repeated rows are one class; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import likely_in, map_slices, utf8
from exposcope.operators.identity import component_labels
from exposcope.session import new_work_dir

BANDS = 24
BAND_ROWS = 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8  # 64 bits each
# Sketches of linked pairs differ in about 40 bits at a similarity of 0.85, with a deviation of about 7.
# Fewer links than one in a million differ in more bits than this, at thresholds of 0.8 and above.
MAX_SKETCH_BITS = 96
PARITY_WORDS = 16  # 64 bits each, of the bitmap over the whole set
# What a class is compared by before its set is read.
MEASURES = ("n_shingles", "sketch", "parity")

# Words whose hashes a worker remembers; beyond it the memory starts afresh.
MEMORY_ENTRIES = 500_000

_rng = np.random.default_rng(20_240_229)
_MULTIPLY = _rng.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_ADD = _rng.integers(0, 1 << 32, SAMPLES, np.uint32)
_MIX = (_rng.integers(0, 1 << 63, 16, np.uint64) << np.uint64(1)) | np.uint64(1)

_memory: dict[bytes, int] = {}


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[8]
    x = (x ^ (x >> np.uint64(29))) * _MIX[9]
    return x ^ (x >> np.uint64(32))


def shingle_set(data: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = data.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < shingle_words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    if len(_memory) > MEMORY_ENTRIES:
        _memory.clear()
    for word in set(words):
        if word not in _memory:
            _memory[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(_memory.__getitem__, words), np.uint64, len(words))
    n = len(words) - shingle_words + 1
    runs = np.zeros(n, np.uint64)
    for i in range(shingle_words):
        runs = _scramble(runs + hashes[i : i + n] * _MIX[i % 8])
    return np.unique(runs)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES hash functions over a set that isn't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        part = low[start : start + 2048]
        # A multiplication keeps low bits low, so the samples are compared after folding high bits in.
        values = part[:, None] * _MULTIPLY + _ADD
        values ^= values >> np.uint32(15)
        np.minimum(smallest, values.min(axis=0), out=smallest)
    return smallest


def parity_bits(values: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of 64-bit words in which every value flips one bit."""
    flips = np.bincount((values % np.uint64(words * 64)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One row of SKETCH_WORDS 64-bit words per row of samples: the parity of the samples that fall on each bit."""
    mixed = _scramble(samples.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * _MIX[10])
    return np.stack([parity_bits(row, SKETCH_WORDS) for row in mixed])


def band_values(samples: np.ndarray) -> np.ndarray:
    """One 64-bit value per band and row of samples."""
    rows = samples.reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
    values = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for i in range(BAND_ROWS):
        values = _scramble(values * _MIX[11] + rows[:, :, i])
    return values.view(np.int64)


def _nested(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch, parity`` per row; an empty set has no ``set_key``."""

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(data, shingle_words) for data in part.column("data").to_pylist()]
        samples = np.stack([min_hashes(s) if len(s) else np.zeros(SAMPLES, np.uint32) for s in sets])
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
            "bands": _nested(band_values(samples)),
            "sketch": _nested(odd_sketches(samples)),
            "parity": _nested(np.stack([parity_bits(s, PARITY_WORDS) for s in sets])),
        }

    rows = docs.select("doc_id", utf8().alias("data"))
    added = "n_shingles long, set_key string, bands array<long>, sketch array<long>, parity array<long>"
    return map_slices(rows, compute, ["doc_id"], added)


def differing_bits(a: str, b: str, words: int) -> Column:
    """In how many bits two bitmap columns differ."""
    total = F.lit(0)
    for i in range(words):
        total = total + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return total


def could_link(a: str, b: str, min_percent: int) -> Column:
    """Whether sizes, sketches and parities allow the similarity; ``a`` and ``b`` are prefixes of their columns."""
    n_a, n_b = F.col(f"{a}_n_shingles"), F.col(f"{b}_n_shingles")
    # Sets as similar as this differ in at most (100 - p) / (100 + p) of their summed sizes.
    differing = differing_bits(f"{a}_parity", f"{b}_parity", PARITY_WORDS)
    return (
        (100 * F.least(n_a, n_b) >= min_percent * F.greatest(n_a, n_b))
        & (differing_bits(f"{a}_sketch", f"{b}_sketch", SKETCH_WORDS) <= MAX_SKETCH_BITS)
        & ((100 + min_percent) * differing <= (100 - min_percent) * (n_a + n_b))
    )


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}_{c}" for c in df.columns])


def shingle_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles`` for the documents named in ``nodes``."""
    texts = docs.select(F.col("doc_id").alias("node"), utf8().alias("data"))

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(x, shingle_words).view(np.int64) for x in part.column("data").to_pylist()]
        return {"shingles": pa.array(sets, pa.list_(pa.int64()))}

    chosen = likely_in(texts, "node", nodes).join(nodes, "node", "left_semi")
    return map_slices(chosen, compute, ["node"], "shingles array<long>")


class Steps:
    """The steps of one run over a table of documents; each result is written before the next step reads it."""

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int):
        self.docs, self.shingle_words, self.min_percent = docs, shingle_words, min_percent
        self.folder = new_work_dir(docs.sparkSession, "near-dedup")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return df.sparkSession.read.parquet(f"{self.folder}/{name}")

    def likely(self, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """The distinct ``hi, lo`` pairs whose sizes and sketches allow a link."""
        known = classes.select("node", *MEASURES)
        hi, lo = prefixed(known, "hi"), prefixed(known, "lo")
        both = pairs.distinct().join(hi, F.col("hi") == F.col("hi_node")).join(lo, F.col("lo") == F.col("lo_node"))
        return both.filter(could_link("hi", "lo", self.min_percent)).select("hi", "lo")

    def confirm(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        pairs = self.stored(pairs, f"{name}-pairs")
        nodes = pairs.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
        sets = self.stored(shingle_sets(self.docs, nodes, self.shingle_words), f"{name}-sets")
        shared = F.size(F.array_intersect("a", "b"))
        checked = pairs.join(sets.toDF("hi", "a"), "hi").join(sets.toDF("lo", "b"), "lo")
        linked = checked.filter(100 * shared >= self.min_percent * (F.size("a") + F.size("b") - shared))
        return self.stored(linked.select("hi", "lo").distinct(), f"{name}-links")

    def unsettled(self, members: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """The members of buckets that hold several groups, each with its group's ``root`` and its bucket's ``main`` one."""
        groups = self.stored(component_labels(links), f"{name}-groups")
        rooted = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        firsts = groups.select(F.col("node").alias("first"), F.col("root").alias("main"))
        placed = rooted.join(firsts, "first", "left").withColumn("main", F.coalesce("main", "first"))
        spans = placed.groupBy("band", "value").agg(F.min("root").alias("r0"), F.max("root").alias("r1"))
        mixed = spans.filter("r0 < r1").select("band", "value")
        return self.stored(placed.join(mixed, ["band", "value"], "left_semi"), f"{name}-unsettled")


def ordered(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id, kept, set_key``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    row with that id is kept.
    """
    steps = Steps(docs, shingle_words, min_percent)
    rows = steps.stored(signatures(docs, shingle_words), "signatures")
    filled = rows.filter("set_key IS NOT NULL")
    keys = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    classes = steps.stored(
        filled.join(keys.filter("node IS NOT NULL"), [filled.set_key == keys.set_key, filled.doc_id == keys.node])
        .select("node", "bands", *MEASURES)
        .dropDuplicates(["node"]),
        "classes",
    )

    # Buckets of one class hold no pair.
    banded = classes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    members = steps.stored(banded.join(buckets.filter("first < last").drop("last"), ["band", "value"]), "members")

    with_first = members.filter("node > first").select(F.col("node").alias("hi"), F.col("first").alias("lo"))
    links = steps.confirm(steps.likely(with_first, classes), "first")

    # Groups that the smallest member leaves apart mostly meet in a member drawn anew in every band.
    rest = steps.unsettled(members, links, "first")
    drawn = rest.groupBy("band", "value").agg(F.min_by("node", F.xxhash64("node", "band")).alias("other"))
    with_drawn = rest.join(drawn, ["band", "value"]).filter("node != other").select(*ordered("node", "other"))
    links = links.unionByName(steps.confirm(steps.likely(with_drawn, classes), "drawn"))

    # What is still outside its bucket's main group is compared with all that is not in its own group.
    rest = steps.unsettled(rest.select(*members.columns), links, "drawn")
    rest = rest.join(classes.select("node", *MEASURES), "node")
    outside, every = prefixed(rest.filter("root != main"), "a"), prefixed(rest, "b")
    apart = (
        (F.col("a_band") == F.col("b_band"))
        & (F.col("a_value") == F.col("b_value"))
        & (F.col("a_root") != F.col("b_root"))
        & ((F.col("b_root") == F.col("b_main")) | (F.col("a_node") < F.col("b_node")))
        & could_link("a", "b", min_percent)
    )
    pairs = outside.join(every, apart).select(*ordered("a_node", "b_node")).distinct()
    all_links = steps.stored(links.unionByName(steps.confirm(pairs, "last")), "links")

    labels = component_labels(all_links)
    roots = keys.join(labels, "node", "left").select("set_key", F.coalesce("root", "node").alias("component"))
    out = rows.join(roots, "set_key", "left").withColumn(
        "component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    )
    return out.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
        "set_key",
    )
