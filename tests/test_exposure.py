"""Exposure times and scores as of the scan, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from exposcope.operators.exposure import (
    host_exposure_score,
    remediation_times,
    reputation_at_scan,
    session_diff_report,
)
from exposcope.operators.rules import catalog_drift
from exposcope.sources.tables import Tables

CATALOG = "service_key string, bonus int, vulnerability string, cve_ref string, cvss double, action string"
T0 = dt.datetime(2026, 3, 28, 12)


class Rows:
    """The tables' rows, and the service key of a record."""

    def __init__(self, runs, records, catalog):
        self.runs = {r.session_id: r.started_at for r in runs.collect()}
        self.records = [r for r in records.collect() if r.session_id in self.runs]
        self.bonus = {r.service_key: r.bonus for r in catalog.collect()}

    def key(self, service: str) -> str:
        name = service.strip().lower()
        return name if name in self.bonus else "unknown"


def expected_times(rows: Rows) -> dict:
    services = defaultdict(lambda: defaultdict(set))
    for r in rows.records:
        services[r.ip][rows.runs[r.session_id], r.session_id].add(rows.key(r.service))
    lasted = defaultdict(list)
    for sessions in services.values():
        order = sorted(sessions)
        opened = {}
        for at in order:
            for key in set(opened) - sessions[at]:
                lasted[key].append((at[0] - opened.pop(key)) / dt.timedelta(days=1))
            for key in sessions[at] - set(opened):
                opened[key] = at[0]
        for key in opened:
            lasted[key].append(None)
    result = {}
    for key, days in lasted.items():
        closed = [d for d in days if d is not None]
        mean = sum(closed) / len(closed) if closed else None
        result[key] = (len(days), len(closed), len(days) - len(closed), mean, max(closed, default=None))
    return result


def check_times(runs, records, catalog):
    got = {r[0]: tuple(r)[1:] for r in remediation_times(runs, records, catalog).collect()}
    expected = expected_times(Rows(runs, records, catalog))
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert values[:3] == expected[key][:3] and values[3:] == pytest.approx(expected[key][3:])


def test_remediation_times(spark, data_dir):
    t = Tables(spark, data_dir)
    check_times(t.scan_runs, t.scan_records, t.service_catalog)


def test_a_host_in_every_session_is_split(spark):
    # Made-up sessions: a service comes and goes at one host.
    runs = spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=7 * (i // 2), microseconds=i // 2)) for i in range(200)],
        "session_id long, started_at timestamp_ntz",
    )
    records = [(i, "10.0.0.1", " HTTP " if i % 7 < 4 else "ssh") for i in range(200)] * 2
    catalog = spark.createDataFrame([("http", 1, "", "", 1.0, ""), ("unknown", 0, "", "", 0.0, "")], CATALOG)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_times(runs, spark.createDataFrame(records, "session_id long, ip string, service string"), catalog)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def severity(risk: int) -> str:
    return next(name for least, name in ((9, "Critical"), (7, "High"), (4, "Medium"), (1, "Low")) if risk >= least)


def test_a_lookup_at_the_start_counts_and_a_later_one_does_not(spark):
    runs = spark.createDataFrame([(i, T0 + dt.timedelta(days=i)) for i in range(4)], "session_id long, started_at timestamp_ntz")
    records = spark.createDataFrame(
        [(i, i, "10.0.0.1", "http") for i in range(4)] + [(9, 9, "10.0.0.1", "http")],
        "record_id long, session_id long, ip string, service string",
    )
    body = '{"data":{"attributes":{"last_analysis_stats":{"malicious":%d}}}}'
    responses = [(1, 200, body % 5), (1, 200, body % 5), (2, 404, "{}"), (2.5, 200, body % 1)]
    responses = spark.createDataFrame(
        [("10.0.0.1", T0 + dt.timedelta(days=d), status, text) for d, status, text in responses],
        "ip string, fetched_at timestamp_ntz, status int, body string",
    )
    catalog = spark.createDataFrame([("http", 1, "", "", 1.0, ""), ("unknown", 0, "", "", 0.0, "")], CATALOG)
    got = {r.record_id: (r.malicious_reports, r.risk_score) for r in reputation_at_scan(runs, records, responses, catalog).collect()}
    assert got == {0: (0, 2), 1: (5, 7), 2: (5, 7), 3: (1, 3)}


def test_host_exposure_score(spark, data_dir):
    t = Tables(spark, data_dir)
    rows = Rows(t.scan_runs, t.scan_records, t.service_catalog)
    hosts = defaultdict(list)
    for r in rows.records:
        hosts[r.ip].append((rows.runs[r.session_id], r.session_id, rows.key(r.service), r.malicious_reports))
    expected = []
    for ip, seen in hosts.items():
        latest = max(seen)[:2]
        worst = min((key for at, session, key, _ in seen if (at, session) == latest), key=lambda k: (-rows.bonus[k], k))
        malicious = max(row[3] for row in seen)
        days = (max(seen)[0].date() - min(seen)[0].date()).days + 1
        risk = min(10, 1 + rows.bonus[worst] + malicious)
        expected.append((risk + 1 - 1 / days, malicious, ip, worst, days, risk))
    expected.sort(key=lambda row: (-row[0], -row[1], row[2]))
    got = host_exposure_score(t.scan_runs, t.scan_records, t.service_catalog).orderBy("rank").collect()
    assert [(r.score, r.malicious, r.ip, r.worst_service, r.days_exposed, r.risk) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))


def expected_changes(runs, records) -> set:
    hosts = defaultdict(dict)
    for r in records.collect():
        hosts[r.session_id][r.ip] = max(r.risk_score, hosts[r.session_id].get(r.ip, 0))
    over = defaultdict(list)
    for r in runs.collect():
        if r.session_id in hosts:
            over[frozenset(r.targets)].append((r.started_at, r.session_id))
    found = set()
    for sessions in over.values():
        ordered = [session for _, session in sorted(sessions)]
        for before, after in zip(ordered, ordered[1:], strict=False):
            found |= {(after, before, ip, "appeared", hosts[after][ip]) for ip in hosts[after].keys() - hosts[before].keys()}
            found |= {(after, before, ip, "disappeared", None) for ip in hosts[before].keys() - hosts[after].keys()}
    return found


def test_session_diff_report(spark, data_dir):
    t = Tables(spark, data_dir)
    got = [tuple(r) for r in session_diff_report(t.scan_runs, t.scan_records).collect()]
    assert set(got) == expected_changes(t.scan_runs, t.scan_records) and len(set(got)) == len(got)


def test_targets_are_compared_as_sets(spark):
    # Made-up sessions; the last but one has no records.
    targets = [["a", "b"], ["b", "a", "a"], ["a", None], [None, "a"], ["a"], ["b", "a"], ["a", "b"]]
    rows = [(i, T0 + dt.timedelta(hours=i), of) for i, of in enumerate(targets)]
    runs = spark.createDataFrame(rows, "session_id long, started_at timestamp_ntz, targets array<string>")
    found = [(i, f"10.0.0.{i // 2 + j}", float(j)) for i in (0, 1, 2, 3, 4, 6) for j in range(2)]
    records = spark.createDataFrame(found, "session_id long, ip string, risk_score double")
    got = {tuple(r) for r in session_diff_report(runs, records).collect()}
    assert got == expected_changes(runs, records) and {r[:2] for r in got} == {(6, 1)}


def test_catalog_drift(spark, data_dir):
    t = Tables(spark, data_dir)
    rows = Rows(t.scan_runs, t.scan_records, t.service_catalog)
    current = {r.service_key: (r.vulnerability, r.cve_ref, r.cvss) for r in t.service_catalog.collect()}
    groups = defaultdict(list)
    for r in t.scan_records.collect():
        key, old = rows.key(r.service), (r.vulnerability, r.cve_ref, r.cvss)
        if old != current[key]:
            groups[key, *old, *current[key]].append((r.ip, r.session_id))
    expected = {(*k, len(v), len({ip for ip, _ in v}), len({s for _, s in v})) for k, v in groups.items()}
    assert {tuple(r) for r in catalog_drift(t.scan_records, t.service_catalog).collect()} == expected
