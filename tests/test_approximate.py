"""Estimates within their stated error, and a sample that does not depend on the data layout."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from exposcope.operators.approximate import approx_distinct_hosts, approx_risk_quantiles, findings_sample
from exposcope.operators.rules import with_catalog_rule


def _records(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/scan_records.parquet")


def test_distinct_hosts_within_five_percent(spark, data_dir):
    records = _records(spark, data_dir)
    exact = {r.country: (r.h, r.n) for r in records.groupBy("country").agg(
        F.count_distinct("ip").alias("h"), F.count(F.lit(1)).alias("n")).collect()}
    got = approx_distinct_hosts(records).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        hosts, findings = exact[r.country]
        assert r.findings == findings
        assert abs(r.hosts_estimate - hosts) <= 0.05 * hosts


def test_quantiles_have_ranks_near_the_target(spark, data_dir):
    records = _records(spark, data_dir)
    catalog = spark.read.parquet(f"{data_dir}/service_catalog.parquet")
    values = {}
    for r in with_catalog_rule(records.select("service", "risk_score"), catalog).collect():
        values.setdefault(r.service_key, []).append(r.risk_score)
    for r in approx_risk_quantiles(records, catalog).collect():
        xs = sorted(values[r.service_key])
        n = len(xs)
        assert r.findings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


def test_sample_is_reproducible_and_layout_free(spark, data_dir):
    records = _records(spark, data_dir)
    a = {r.record_id for r in findings_sample(records).collect()}
    b = {r.record_id for r in findings_sample(records.repartition(5, "ip")).collect()}
    assert a == b
    n = records.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert len({r.record_id for r in findings_sample(records, seed=7).collect()} ^ a) > 0 or n < 200


def test_sample_rate_on_generated_ids(spark):
    ids = spark.range(0, 400_000).withColumnRenamed("id", "record_id")
    full = ids.select(
        "record_id", F.lit(1).cast("long").alias("session_id"), F.lit("ip").alias("ip"), F.lit("1").alias("port"),
        F.lit("ssh").alias("service"), F.lit(1.0).alias("risk_score"), F.lit("Low").alias("severity"),
    )
    k = findings_sample(full).count()
    assert abs(k - 4000) <= 4 * math.sqrt(0.01 * 0.99 * 400_000)
