"""Daily summaries of the hosts seen, from which any range of days can be counted.

A summary is a HyperLogLog sketch of at most 32 KB: the union of sketches is the
sketch of all their hosts, in whatever order they are combined, so a host seen
on several days counts once. The standard error is 0.6%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**15 registers of one byte.
SKETCH_BITS = 15


def write_daily_sketches(runs: DataFrame, records: DataFrame, path: str) -> None:
    """Store one summary per day and country: ``day, country, findings, hosts``.

    Days that have no record in ``records`` keep their stored summaries. After
    an append, pass all records of the days that it touched.
    """
    # Few rows a session and host are left for the join.
    pairs = records.groupBy("session_id", "country", "ip").agg(F.count("*").alias("_n"))
    dated = pairs.join(runs.select("session_id", F.to_date("started_at").alias("day")), "session_id")
    daily = dated.groupBy("day", "country").agg(
        F.sum("_n").alias("findings"), F.hll_sketch_agg("ip", SKETCH_BITS).alias("hosts")
    )
    daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day"
    ).parquet(path)


def exposure_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per country, the findings and the estimated distinct hosts from ``first`` to ``last``, both included."""
    chosen = sketches.filter(F.col("day").between(first, last))
    return chosen.groupBy("country").agg(
        F.sum("findings").alias("findings"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).cast("double").alias("hosts"),
    )


def trailing_exposure(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For each stored day and country the same over the ``days`` calendar days that end on that day."""
    # A country has one row a day, so even the largest one's window is short.
    trailing = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return sketches.select(
        "day",
        "country",
        F.sum("findings").over(trailing).alias(f"findings_{days}d"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts").over(trailing)).cast("double").alias(f"hosts_{days}d"),
    )
