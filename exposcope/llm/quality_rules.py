"""Quality rules judged per host.

Every document is measured and tested against rules for single texts. Two of
them drop the document itself. Failures of any rule, also of milder ones that
say little about a single text, are added up per host, and each host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to the
hosts themselves, so that a host with few documents is not condemned by one of
them. A host whose rate is surely several times the common one is dropped whole.

Defined results: a null or empty text has no words and fails; documents
without a host form one group of their own; repeated rows count each; other
columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, utf8
from exposcope.session import new_work_dir

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Signs that count against a host only: many symbols, repeated lines, and words of an unusual mean length.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES_PER_WORD = 0.03
MEAN_WORD_CHARS = (3, 12)
# A host is dropped if its failure rate, less so many standard deviations, is more than so many times that of all hosts.
DEVIATIONS = 2.0
MAX_TIMES_COMMON_RATE = 3.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of WINDOW_WORDS words that the text has more than once."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Rank ever longer runs: equal numbers mean equal runs of 2, then 4, then 8 words.
    width = 1
    while width < WINDOW_WORDS:
        pairs = ids[:-width] * (len(words) + 1) + ids[width:]
        values, ids = np.unique(pairs, return_inverse=True)
        if len(values) == len(pairs):
            return 0
        width *= 2
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW_WORDS:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(data: bytes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text's UTF-8 bytes."""
    words = data.split()
    chars = len(b"".join(words).translate(None, CONTINUATION))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        chars,
        len(data.translate(None, NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the measures of every row."""

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        rows = [measure(data) for data in part.column("data").to_pylist()]
        names = [m.split()[0] for m in MEASURES.split(", ")]
        return {name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)}

    rows = docs.select("doc_id", F.col("source").alias("host"), utf8().alias("data"))
    return map_slices(rows, compute, ["doc_id", "host"], MEASURES)


def fails() -> Column:
    """The rules for single texts: too few words, or too many inside repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def counts_against_host() -> Column:
    """Whether a text fails any rule, the milder ones included."""
    words = F.greatest("n_words", F.lit(1))
    shortest, longest = MEAN_WORD_CHARS
    return (
        F.col("base_failed")
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * words)
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES_PER_WORD * words)
        | ~F.col("word_chars").between(shortest * words, longest * words)
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: ``n_docs, n_failed, host_rate, host_condemned``, the rate shrunk with the beta prior of all hosts.

    ``judged`` has ``host`` and whether a text ``failed``.

    The prior's mean and weight come from the hosts' own rates by the method
    of moments; rates that vary no more than chance give a prior as heavy as
    all documents, which leaves every host at the common rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.sum("n_docs").alias("n"),
        F.count(F.lit(1)).alias("k"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum(F.col("n_docs") * rate * rate).alias("square"),
    )
    n, k, mean, square = moments.first()  # one row of totals
    if not n:
        n, k, mean, square = 0, 0, 0.0, 0.0
    between = square / max(n, 1) - mean**2 - mean * (1 - mean) * k / max(n, 1)
    weight = min(float(n), max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else float(n)
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    deviation = F.sqrt(shrunk * (1 - shrunk) / (F.col("n_docs") + F.lit(weight + 1)))
    condemned = shrunk - DEVIATIONS * deviation > MAX_TIMES_COMMON_RATE * mean
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("host_rate"), condemned.alias("host_condemned"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per row: the measures, ``base_failed``, the host's shrunk failure rate and ``kept``."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "quality-rules")
    measured(docs).withColumn("base_failed", fails()).write.parquet(path)
    judged = spark.read.parquet(path)
    rates = host_rates(judged.withColumn("failed", counts_against_host())).withColumnRenamed("host", "rated")
    joined = judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
    kept = ~F.col("base_failed") & ~F.col("host_condemned")
    return joined.withColumn("kept", kept).drop("rated", "n_docs", "n_failed", "host_condemned")
