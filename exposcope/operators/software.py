"""Which hosts run outdated software, by the versions that scans reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def release(version: str) -> Column:
    """The numbers in a version, as an array that sorts like releases: ``8.09p1`` is 8, 9, 1.

    Numbers may have any length, so each is its digits without leading zeros, led by how many there are.
    """
    digits = F.regexp_extract_all(version, F.lit("([0-9]+)"))

    def number(run: Column) -> Column:
        short = F.regexp_replace(run, "^0+(?=[0-9])", "")
        return F.struct(F.length(short).alias("length"), short.alias("digits"))

    return F.transform(digits, number)


def outdated_software(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per host and product, the lowest release in the host's latest session, if any session saw a newer one.

    Findings are folded to distinct releases before they meet anything else,
    so a product that most hosts run costs no more than its releases.
    """
    known = records.select("ip", "session_id", "product", release("version").alias("release")).join(
        runs.select("session_id", "started_at"), "session_id"
    )
    released = known.filter(F.col("product").rlike(r"\S") & (F.size("release") > 0))

    newest_first = Window.partitionBy("product").orderBy(F.col("release").desc())
    releases = released.select("product", "release").distinct()
    ranked = releases.select(
        "product",
        "release",
        F.first("release").over(newest_first).alias("newest"),
        (F.row_number().over(newest_first) - 1).cast("long").alias("releases_behind"),
    )

    latest = known.groupBy("ip").agg(F.max(F.struct("started_at", "session_id")).alias("latest"))
    current = released.join(latest.select("ip", "latest.session_id"), ["ip", "session_id"])
    lowest = current.groupBy("ip", "product").agg(F.min("release").alias("release"))
    behind = lowest.join(ranked.filter("releases_behind > 0"), ["product", "release"])
    return behind.select(
        "ip",
        "product",
        F.array_join("release.digits", ".").alias("release"),
        F.array_join("newest.digits", ".").alias("newest"),
        "releases_behind",
    )
