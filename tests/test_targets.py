"""Target requests: split, validate and resolve, against a plain-Python reading of the rules."""

from __future__ import annotations

import re

from exposcope.operators.targets import DEFAULT_TARGETS, target_resolve, target_split, target_validate
from tests.conftest import same_rows

CIDR = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}/[0-9]{1,2}", re.ASCII)
QUAD = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", re.ASCII)
HOST = re.compile(r"[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?(\.[A-Za-z]{2,})+", re.ASCII)


def items(raw):
    if raw is None:
        return []
    parts = re.split(r",|\r\n|\n|\r", raw)
    return [p.strip() for p in parts if p.strip()]


def kind(t):
    if CIDR.fullmatch(t):
        return "cidr"
    if QUAD.fullmatch(t):
        return "ipv4" if all(int(g) <= 255 for g in t.split(".")) else "invalid"
    if HOST.fullmatch(t):
        return "hostname"
    return "invalid"


def _requests(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/scan_requests.parquet")


def test_split_and_validate_match_python(spark, data_dir):
    requests = _requests(spark, data_dir)
    rows = requests.select("request_id", "raw").collect()
    split = [(r.request_id, i, t) for r in rows for i, t in enumerate(items(r.raw))]
    assert same_rows(target_split(requests).collect(), split)
    validated = [(rid, pos, t, kind(t), kind(t) != "invalid") for rid, pos, t in split]
    assert same_rows(target_validate(requests).collect(), validated)


def test_resolve_matches_python(spark, data_dir):
    requests = _requests(spark, data_dir)
    expected = []
    for r in requests.select("request_id", "raw").collect():
        its = items(r.raw)
        valid = [t for t in its if kind(t) != "invalid"]
        rejected = [t for t in its if kind(t) == "invalid"]
        expected.append((r.request_id, valid or DEFAULT_TARGETS, rejected, not valid))
    got = target_resolve(requests).collect()
    assert len(got) == requests.count()
    assert same_rows(got, expected)


def test_hand_written_request(spark):
    raw = " 10.0.0.1 ,\tscan.example.org\r\n\r\n,10.0.0.1,\r999.1.1.1, bad host ,::1\n"
    requests = spark.createDataFrame([(1, raw), (2, None), (3, " , \n")], "request_id bigint, raw string")
    split = sorted(tuple(r) for r in target_split(requests).collect())
    assert split == [
        (1, 0, "10.0.0.1"),
        (1, 1, "scan.example.org"),
        (1, 2, "10.0.0.1"),
        (1, 3, "999.1.1.1"),
        (1, 4, "bad host"),
        (1, 5, "::1"),
    ]
    resolved = {r.request_id: r for r in target_resolve(requests).collect()}
    assert resolved[1].active == ["10.0.0.1", "scan.example.org", "10.0.0.1"]
    assert resolved[1].rejected == ["999.1.1.1", "bad host", "::1"]
    assert resolved[2].active == DEFAULT_TARGETS and resolved[2].used_default
    assert resolved[3].rejected == []
