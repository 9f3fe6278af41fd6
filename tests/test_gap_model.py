"""The reputation gap model learns a planted signal and scores every host without a usable lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposcope.operators.gap_model import held_out_auc, host_features, labelled_hosts, reputation_gap_model

RECORD_DDL = "ip string, session_id bigint, port string, service string"
REP_DDL = "ip string, lookup_ok boolean, malicious_reports bigint, fetched_at timestamp_ntz"


def _made_up(spark, catalog):
    # Made-up history: hosts exposing telnet are the malicious ones; a tenth of
    # the hosts failed their lookup and a tenth were never looked up.
    records, reputation = [], []
    for i in range(600):
        ip = f"10.{i // 200}.{(i // 20) % 10}.{i % 20}"
        bad = i % 3 == 0
        services = ["telnet", "ssh"] if bad else ["https", "ssh"]
        for s, svc in enumerate(services * (1 + i % 2)):
            records.append((ip, i % 7, str(20 + s), svc))
        if i % 10 == 1:
            reputation.append((ip, False, 0, None))
        elif i % 10 != 2:
            reputation.append((ip, True, 5 if bad else 0, dt.datetime(2026, 1, 1)))
    return spark.createDataFrame(records, RECORD_DDL), spark.createDataFrame(reputation, REP_DDL)


def test_planted_signal_is_found_on_held_out_hosts(spark, odd_dir):
    catalog = spark.read.parquet(f"{odd_dir}/service_catalog.parquet")
    records, reputation = _made_up(spark, catalog)
    features, names = host_features(records, catalog)
    assert held_out_auc(labelled_hosts(features, reputation), names) > 0.9


def test_every_gap_host_is_scored(spark, odd_dir):
    catalog = spark.read.parquet(f"{odd_dir}/service_catalog.parquet")
    records, reputation = _made_up(spark, catalog)
    scored = reputation_gap_model(records, reputation, catalog)
    rows = scored.collect()
    assert len(rows) == 120
    assert {r.lookup_state for r in rows} == {"failed", "never"}
    assert all(0.0 <= r.malicious_probability <= 1.0 for r in rows)
    telnet = {r.ip for r in records.filter(F.col("service") == "telnet").select("ip").distinct().collect()}
    high = [r.malicious_probability for r in rows if r.ip in telnet]
    low = [r.malicious_probability for r in rows if r.ip not in telnet]
    assert min(high) > max(low)
