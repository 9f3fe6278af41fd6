"""Outdated releases and closed ports, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

from exposcope.operators.software import outdated_software
from exposcope.plans import queries
from exposcope.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1)


def expected_outdated(runs, records) -> set[tuple]:
    started = {r.session_id: r.started_at for r in runs}
    known = [r for r in records if r.session_id in started]
    latest, releases, current = {}, defaultdict(set), defaultdict(list)
    for r in known:
        latest[r.ip] = max(latest.get(r.ip, (dt.datetime.min, 0)), (started[r.session_id], r.session_id))
    for r in known:
        numbers = tuple(int(x) for x in re.findall("[0-9]+", r.version or ""))
        if numbers and (r.product or "").strip():
            releases[r.product].add(numbers)
            if r.session_id == latest[r.ip][1]:
                current[r.ip, r.product].append(numbers)
    out = set()
    for (ip, product), found in current.items():
        newer = [x for x in releases[product] if x > min(found)]
        if newer:
            out.add((ip, product, ".".join(map(str, min(found))), ".".join(map(str, max(newer))), len(newer)))
    return out


def test_outdated_software_of_the_tables(spark, data_dir):
    t = Tables(spark, data_dir)
    found = queries.outdated_software(spark, data_dir).collect()
    expected = expected_outdated(t.scan_runs.collect(), t.scan_records.collect())
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_releases_compare_by_number(spark):
    runs = spark.createDataFrame([(1, T0), (2, T0), (3, T0 - dt.timedelta(1))], "session_id long, started_at timestamp_ntz")
    huge = "9" * 40
    rows = [
        ("a", 1, "ssh", "8.10"), ("a", 2, "ssh", "8.09p1"), ("a", 2, "ssh", "8.9.1"), ("a", 2, "ssh", "10"),
        ("b", 3, "ssh", "8.10"), ("c", 1, "web", "1.0"), ("d", 1, "web", "1.0.1"), ("e", 1, "web", f"1.0.{huge}"),
        ("f", 1, " ", "1"), ("f", 1, None, "1"), ("g", 1, "web", "beta"), ("g", 1, "web", None), ("h", 9, "ssh", "99"),
        ("i", 3, "web", "0.1"), ("i", 1, "ssh", None),
    ]
    records = spark.createDataFrame(rows, "ip string, session_id long, product string, version string")
    found = {tuple(r) for r in outdated_software(runs, records).collect()}
    assert found == expected_outdated(runs.collect(), records.collect())
    assert ("a", "ssh", "8.9.1", "10", 2) in found and ("d", "web", "1.0.1", f"1.0.{huge}", 1) in found
