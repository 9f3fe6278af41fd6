"""Exact duplicates by an exchange of compressed fingerprints.

Each partition sorts the distinct fingerprints of its texts, cuts the list by
owner and sends every owner its part as Golomb-Rice coded gaps. An owner answers
each partition with a bitmap of the fingerprints that others sent too. Only texts
marked there, or repeated within their partition, are shuffled, grouped by their
bytes and so verified.

Texts are equal when they are identical after lower-casing A-Z. Defined
results: a null text counts as empty, and empty texts are equal; a group
without any ``doc_id`` has a null ``keep_id``; rows that repeat the kept row's
``doc_id`` and text are all marked kept; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import likely_in, map_slices, utf8
from exposcope.session import new_work_dir

FINGERPRINT_BITS = 48
# Fingerprints that one owner compares: about 8 bytes each in its memory.
OWNER_ROWS = 500_000


def golomb_encode(sorted_values: np.ndarray) -> tuple[int, bytes, bytes]:
    """``(k, quotients, remainders)``: the gaps of a sorted list, quotients in unary, remainders in k bits."""
    gaps = np.diff(sorted_values, prepend=0)
    k = int(max(0, np.log2(max(1.0, float(gaps.mean()) * 0.69)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    low = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    return k, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def golomb_decode(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(remainders, np.uint8))[: n * k].reshape(n, k).astype(np.int64)
    return np.cumsum((high << k) + low @ (1 << np.arange(k, dtype=np.int64)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, fingerprint`` per row."""

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        digests = [hashlib.sha256(data.lower()).digest() for data in part.column("data").to_pylist()]
        short = [int.from_bytes(d[:8], "big") >> (64 - FINGERPRINT_BITS) for d in digests]
        return {
            "text_sha256": pa.array([d.hex() for d in digests], pa.string()),
            "fingerprint": pa.array(short, pa.int64()),
        }

    return map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], "text_sha256 string, fingerprint long")


# ``again`` has a bit for each sent fingerprint: whether the partition itself holds it more than once.
MESSAGE = "owner int, part int, n int, k int, quotients binary, remainders binary, again binary"


def messages(prints: DataFrame, owners: int) -> DataFrame:
    """Each partition's message to each owner; a fingerprint is sent once, however many copies the partition holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = [np.empty(0, np.int64)], 0
        for batch in batches:
            if batch.num_rows:
                found.append(batch.column(0).to_numpy())
                part = batch.column(1)[0].as_py()
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        order = np.argsort(values % owners, kind="stable")
        values, counts = values[order], counts[order]
        present, starts = np.unique(values % owners, return_index=True)
        for owner, own, copies in zip(present, np.split(values, starts[1:]), np.split(counts, starts[1:]), strict=False):
            k, quotients, remainders = golomb_encode(own // owners)
            again = np.packbits(copies > 1).tobytes()
            row = [int(owner), part, len(own), k, quotients, remainders, again]
            types = [pa.int32()] * 4 + [pa.binary()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, types, strict=True)],
                names=[field.split()[0] for field in MESSAGE.split(", ")],
            )

    return prints.select("fingerprint", F.spark_partition_id().alias("part")).mapInArrow(run, MESSAGE)


def _answer(lists: pa.Table) -> pa.Table:
    """An owner's bitmap for each partition: one bit per sent fingerprint, set if others sent it too."""
    rows = lists.to_pylist()
    sent = [golomb_decode(m["n"], m["k"], m["quotients"], m["remainders"]) for m in rows]
    _, group, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(counts[group] > 1, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table(
        {
            "owner": pa.array([m["owner"] for m in rows], pa.int32()),
            "part": pa.array([m["part"] for m in rows], pa.int32()),
            "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary()),
        }
    )


def marked_fingerprints(answered: DataFrame, owners: int) -> DataFrame:
    """The fingerprints whose bit is set in the partition's own bitmap or in the owner's."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.to_pylist():
                values = golomb_decode(m["n"], m["k"], m["quotients"], m["remainders"]) * owners + m["owner"]
                either = np.frombuffer(m["again"], np.uint8) | np.frombuffer(m["shared"], np.uint8)
                marked = values[np.unpackbits(either)[: m["n"]] == 1]
                yield pa.RecordBatch.from_arrays([pa.array(marked, pa.int64())], names=["fingerprint"])

    return answered.mapInArrow(run, "fingerprint long").distinct()


def suspects(prints: DataFrame, folder: str) -> DataFrame:
    """The distinct fingerprints that more than one row has, found by the exchange; messages are kept in ``folder``."""
    owners = max(8, -(-prints.count() // OWNER_ROWS))
    # Written once, so that the answers fit the lists that they are joined to.
    messages(prints, owners).write.parquet(f"{folder}/messages")
    sent = prints.sparkSession.read.parquet(f"{folder}/messages")
    answers = sent.drop("again").groupBy("owner").applyInArrow(_answer, "owner int, part int, shared binary")
    return marked_fingerprints(sent.join(answers, ["owner", "part"]), owners)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256``; of equal texts the largest ``doc_id`` stays."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    fingerprints(docs).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    suspects(prints, folder).write.parquet(f"{folder}/suspects")
    marked = spark.read.parquet(f"{folder}/suspects")

    doubtful = prints.join(marked, "fingerprint", "left_semi").select("doc_id").distinct()
    every = docs.select("doc_id", utf8().alias("data"))
    every = likely_in(every.filter("doc_id IS NOT NULL"), "doc_id", doubtful).unionByName(every.filter("doc_id IS NULL"))
    texts = every.join(doubtful, every.doc_id.eqNullSafe(doubtful.doc_id), "left_semi")
    lowered = map_slices(
        texts, lambda part: {"lowered": [x.lower() for x in part.column("data").to_pylist()]}, ["doc_id"], "lowered binary"
    )
    groups = lowered.groupBy("lowered").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.filter("group_size > 1").select(
        F.sha2("lowered", 256).alias("text_sha256"), "keep_id", "group_size"
    )
    joined = prints.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(False)).alias("kept"),
        "text_sha256",
    )
