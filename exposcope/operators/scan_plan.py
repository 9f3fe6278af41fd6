"""The next scan: the targets of all waiting requests, merged so that no address is scanned twice.

An address range is its first address and the number of leading bits that its
addresses share. A range lies inside another one if that one is among its at
most 33 shorter or equal prefixes, so containment is an equality join, never a
comparison of all ranges with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.functions.targets import CIDR_PATTERN, IPV4_PATTERN
from exposcope.operators.targets import target_resolve

# Ranges this wide number at most 2**17, so they may go to every task. Of longer prefixes
# a key gets at most 2**16 ranges, so no task of a shuffled join gets more of one key.
WIDE_BITS = 16


def with_range(targets: DataFrame) -> DataFrame:
    """Add ``first`` and ``bits`` of the addresses in ``target``; NULL if it names none."""
    parts = F.split("target", "[./]")
    octets = [F.get(parts, i).cast("int") for i in range(4)]
    bits = F.coalesce(F.get(parts, 4).cast("int"), F.lit(32))
    shaped = F.col("target").rlike(CIDR_PATTERN) | F.col("target").rlike(IPV4_PATTERN)
    # ``when`` keeps host names from being read as numbers.
    possible = F.when(shaped, (F.greatest(*octets) <= 255) & (bits <= 32)).otherwise(F.lit(False))
    address = sum((octet.cast("long") * (1 << 8 * (3 - i)) for i, octet in enumerate(octets)), F.lit(0))
    return targets.withColumn("bits", F.when(possible, bits)).withColumn(
        "first", F.when(possible, start_of(address, "bits"))
    )


def start_of(address: Column, bits: str) -> Column:
    """The first address that shares the leading ``bits`` with the given one."""
    return address - address % F.expr(f"shiftleft(1L, 32 - {bits})")


def widest_ranges(ranges: DataFrame) -> DataFrame:
    """For each distinct range the widest of all that it lies in: ``first, bits, in_first, in_bits``."""

    def covering(lowest: int, highest: int) -> tuple[DataFrame, DataFrame]:
        lengths = F.sequence(F.lit(lowest), F.least("bits", F.lit(highest)))
        inner = ranges.filter(F.col("bits") >= lowest).select("first", "bits", F.explode(lengths).alias("in_bits"))
        wider = ranges.filter(F.col("bits").between(lowest, highest))
        named = wider.select(F.col("first").alias("in_first"), F.col("bits").alias("in_bits"))
        return inner.withColumn("in_first", start_of(F.col("first"), "in_bits")), named

    inner, wide = covering(0, WIDE_BITS)
    found = inner.join(F.broadcast(wide), ["in_first", "in_bits"])
    inner, narrow = covering(WIDE_BITS + 1, 32)
    found = found.unionByName(inner.join(narrow, ["in_first", "in_bits"]))
    widest = found.groupBy("first", "bits").agg(F.min(F.struct("in_bits", "in_first")).alias("widest"))
    return widest.select("first", "bits", "widest.in_first", "widest.in_bits")


def range_text(first: str, bits: str) -> Column:
    octets = [F.expr(f"shiftright({first}, {shift}) & 255") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *[o.cast("string") for o in octets]), F.lit("/"), F.col(bits).cast("string"))


def scan_plan(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per range or name to scan: ``target, requests, waiting_since``.

    A request waits until a run names it. Its targets are those that
    ``target_resolve`` gives it. Ranges inside wider ones are dropped and count
    for these; what is no range stands for itself, ignoring case.
    """
    waiting = requests.join(runs.select("request_id"), "request_id", "left_anti")
    resolved = target_resolve(waiting).join(waiting.select("request_id", "submitted_at"), "request_id")
    wanted = with_range(resolved.select("request_id", "submitted_at", F.explode("active").alias("target")))

    ranged = wanted.filter("first IS NOT NULL").select("request_id", "submitted_at", "first", "bits")
    widest = widest_ranges(ranged.select("first", "bits").distinct())
    merged = ranged.join(widest, ["first", "bits"]).withColumn("target", range_text("in_first", "in_bits"))
    named = wanted.filter("first IS NULL").withColumn("target", F.lower("target"))
    columns = ["target", "request_id", "submitted_at"]
    return merged.select(*columns).unionByName(named.select(*columns)).groupBy("target").agg(
        F.count_distinct("request_id").alias("requests"), F.min("submitted_at").alias("waiting_since")
    )
