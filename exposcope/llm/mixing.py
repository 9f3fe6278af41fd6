"""Mix sources to target weights by fitting a subset sum to each budget.

Each source has a budget of words. Whole copies of the source are taken while
they fit. What is left of the budget is met exactly where possible: documents
are counted by length, every length gives its proportional share, and a
bounded knapsack over the lengths fills the remaining words. Which documents
of a length are taken is decided by a seeded hash.

Defined results: a null text has no words; documents without a source form the
last source; rows that repeat a ``doc_id`` are chosen each for itself, in a
stable order; a source without words has the target 0; other columns are not
read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, utf8
from exposcope.session import new_work_dir

# Each source's weight, repeated over the sources in order of their names, null last.
WEIGHTS = (5, 2, 1)
# The mix is this share of all words.
MIX_SHARE = 1.5
# No source and no document is taken more often than this.
MAX_COPIES = 2
SEED = 17
# The seeded hash is cut into this many ranges, so that a length that very many documents share is ranked in parts.
HASH_RANGES = 1024
# The knapsack fills at most this many words. Whole documents are added before it until less is left or none fits.
KNAPSACK_WORDS = 200_000


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE) -> list[float]:
    """Words wanted of each source; what a source cannot give is shared among the others by weight."""
    own = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    most = MAX_COPIES * np.array(sizes, float)
    wanted, capped = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    total = share * float(sum(sizes))
    while not capped.all():
        free = total - most[capped].sum()
        wanted = np.where(capped, most, free * own / own[~capped].sum())
        above = ~capped & (wanted > most)
        if not above.any():
            break
        capped |= above
    return [float(x) for x in np.minimum(wanted, most)]


def fill(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as they can.

    Bounded knapsack over reachable sums. ``best[s]`` is the item that first
    reached the sum s; a length's count is split into powers of two, so that
    each part is used once.
    """
    taken = np.zeros(len(lengths), np.int64)
    items: list[tuple[int, int, int]] = []
    for i, (length, count) in enumerate(zip(lengths.tolist(), available.tolist(), strict=True)):
        count, part = min(count, budget // length), 1
        while count > 0:
            part = min(part, count)
            items.append((length * part, i, part))
            count -= part
            part *= 2
    best = np.full(budget + 1, -1, np.int32)
    best[0] = len(items)
    for number, (words, _, _) in enumerate(items):
        if words <= budget:
            fresh = (best[: budget + 1 - words] >= 0) & (best[words:] < 0)
            best[words:][fresh] = number
            if best[budget] >= 0:
                break
    at = int(np.flatnonzero(best >= 0)[-1])
    while at:
        words, i, part = items[best[at]]
        taken[i] += part
        at -= words
    return taken


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length for a budget below the words of all."""
    total = int((lengths * counts).sum())
    order = np.argsort(-lengths, kind="stable")
    lengths, counts = lengths[order], counts[order]
    taken = (counts * (budget / max(total, 1))).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    # One more document of a length at a time, longest first, until the knapsack can take over.
    for i in range(len(lengths)):
        if left <= KNAPSACK_WORDS // 2:
            break
        if taken[i] < counts[i] and lengths[i] <= left:
            taken[i] += 1
            left -= int(lengths[i])
    # Where much is still left, as beside a very long document, as many of each length as fit.
    for i in range(len(lengths)):
        if left <= KNAPSACK_WORDS:
            break
        free, length = int(counts[i] - taken[i]), int(lengths[i])
        more = min(free, max(0, left - KNAPSACK_WORDS // 2) // length)
        if more < free and left - more * length > max(KNAPSACK_WORDS, length - 1):
            more += 1
        taken[i] += more
        left -= more * length
    taken += fill(lengths, counts - taken, min(left, KNAPSACK_WORDS))
    result = np.empty_like(taken)
    result[order] = taken
    return result


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, draw`` per row; ``draw`` is the seeded hash that orders documents of one length."""
    rows = docs.select("doc_id", "source", utf8().alias("data"))
    sized = map_slices(
        rows, lambda part: {"size": [len(x.split()) for x in part.column("data").to_pylist()]}, ["doc_id", "source"], "size long"
    )
    return sized.withColumn("draw", F.xxhash64("doc_id", F.lit(SEED)))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, source, size, source_size, target, copies, taken``; ``taken`` is copies times size."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "mixing")
    word_counts(docs).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("range", F.pmod("draw", F.lit(HASH_RANGES)).cast("int"))

    # One row per source: their names, not the documents, order and weigh them.
    by_source = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    by_source.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    wanted = targets([r["size"] for r in by_source])
    plan = spark.createDataFrame(
        [(r.source, r["size"], t) for r, t in zip(by_source, wanted, strict=True)],
        "source string, source_size long, target double",
    )

    def pick(table: pd.DataFrame) -> pd.DataFrame:
        source_size, target = int(table.source_size[0]), float(table.target[0])
        whole = int(target // source_size) if source_size else 0
        budget = round(target - whole * source_size)
        lengths, counts = table["size"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
        more = np.zeros(len(table), np.int64)
        if 0 < budget < source_size:
            more[lengths > 0] = choose_counts(lengths[lengths > 0], counts[lengths > 0], budget)
        elif budget:
            whole += 1
        return table.assign(whole=whole, more=more)[["source", "size", "source_size", "target", "whole", "more"]]

    lengths = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    chosen = (
        lengths.join(plan, lengths.source.eqNullSafe(plan.source))
        .select(lengths.source, "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(pick, "source string, size long, source_size long, target double, whole int, more long")
    )

    # Ranges of the hash before the one where a length's count is reached are taken whole.
    in_range = rows.groupBy("source", "size", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_range.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    cuts = starts.join(
        chosen, starts.source.eqNullSafe(chosen.source) & (starts["size"] == chosen["size"])
    ).select(
        starts.source.alias("s"), starts["size"].alias("z"), starts["range"].alias("r"),
        "source_size", "target", "whole", (F.col("more") - F.col("start")).alias("more"),
    )
    inside = Window.partitionBy("source", "size", "range").orderBy("draw", "doc_id")
    ranked = rows.withColumn("place", F.row_number().over(inside))
    joined = ranked.join(
        cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("range") == F.col("r"))
    )
    copies = (F.col("whole") + (F.col("place") <= F.col("more")).cast("int")).cast("int")
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
