"""Daily summaries: exact findings, estimated hosts within 5%, and days that keep their summaries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from exposcope.operators.sketches import exposure_between, trailing_exposure, write_daily_sketches
from exposcope.session import new_work_dir
from exposcope.sources.tables import Tables


def test_trailing_days(spark, data_dir):
    t = Tables(spark, data_dir)
    path = new_work_dir(spark, "test-sketches")
    write_daily_sketches(t.scan_runs, t.scan_records, path)
    started = {r.session_id: r.started_at.date() for r in t.scan_runs.collect()}
    seen = defaultdict(list)
    for r in t.scan_records.collect():
        if r.session_id in started:
            seen[started[r.session_id], r.country].append(r.ip)
    got = trailing_exposure(spark.read.parquet(path)).collect()
    assert {(r.day, r.country) for r in got} == set(seen) and len(got) == len(seen)
    for r in got:
        days = [seen.get((r.day - dt.timedelta(days=i), r.country), []) for i in range(30)]
        assert r.findings_30d == sum(map(len, days))
        assert abs(r.hosts_30d / len(set().union(*days)) - 1) < 0.05


def test_many_hosts_and_later_appends(spark):
    # Made-up hosts: each day has 60,000, half of them also seen the day before.
    t0 = dt.datetime(2026, 1, 31)
    runs = spark.createDataFrame([(i, t0 + dt.timedelta(days=i)) for i in range(3)], "session_id long, started_at timestamp_ntz")
    hosts = spark.range(180_000).select(F.floor(F.col("id") / 60_000).alias("session_id"), (F.col("id") % 60_000).alias("n"))
    records = hosts.select("session_id", F.lit("DE").alias("country"), (F.col("n") + 30_000 * F.col("session_id")).cast("string").alias("ip"))
    path = new_work_dir(spark, "test-sketches")
    write_daily_sketches(runs, records, path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.max(F.length("hosts"))).first()[0] <= 65_536
    before = {r.day: r.hosts for r in stored.collect()}

    (row,) = exposure_between(stored, t0.date(), t0.date() + dt.timedelta(days=1)).collect()
    assert row.findings == 120_000 and abs(row.hosts / 90_000 - 1) < 0.05

    third = records.filter("session_id = 2")
    write_daily_sketches(runs, third.unionByName(third.limit(5)), path)
    after = {r.day: (r.findings, r.hosts) for r in spark.read.parquet(path).collect()}
    assert [after[day][1] == before[day] for day in sorted(before)][:2] == [True, True]
    assert sorted(n for n, _ in after.values()) == [60_000, 60_000, 60_005]
