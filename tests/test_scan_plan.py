"""The scan plan against Python's ipaddress module, on the given requests and on made-up ones."""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections import defaultdict

import pytest

from exposcope.operators.scan_plan import scan_plan
from exposcope.operators.targets import target_resolve

T0 = dt.datetime(2026, 5, 1)


def network(target: str):
    if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}(/[0-9]{1,2})?", target):
        return None
    address, _, bits = target.partition("/")
    octets = [int(o) for o in address.split(".")]
    if max(octets) > 255 or int(bits or 32) > 32:
        return None
    return ipaddress.ip_network((bytes(octets), int(bits or 32)), strict=False)


def expected(requests, runs) -> set:
    scanned = {r.request_id for r in runs.collect()}
    times = {r.request_id: r.submitted_at for r in requests.collect()}
    wanted = defaultdict(set)
    for row in target_resolve(requests).collect():
        if row.request_id not in scanned:
            for target in row.active:
                wanted[network(target) or target.lower()].add(row.request_id)
    found = defaultdict(set)
    for target, ids in wanted.items():
        if not isinstance(target, str):
            # The widest requested range that holds this one.
            wider = (target.supernet(new_prefix=bits) for bits in range(target.prefixlen + 1))
            target = str(next(n for n in wider if n in wanted))
        found[target] |= ids
    return {(target, len(ids), min(times[i] for i in ids)) for target, ids in found.items()}


@pytest.mark.parametrize("everything", [False, True])
def test_nested_and_odd_ranges(spark, everything):
    # Made-up requests.
    lists = [
        "10.1.2.3, 10.1.2.0/24", "10.1.0.0/16\n10.1.2.77/25", "010.001.002.003", "192.168.1.0/32,192.168.1.0",
        "192.168.1.1", "300.1.1.1/24, 10.0.0.0/33", "Host.Example.net, host.example.NET", "255.255.255.255/31",
        "255.255.255.254", "172.16.5.9/17, 172.16.127.255, 172.16.128.0", None, "10.2.0.0/15, 10.3.255.255",
    ]
    lists += ["0.0.0.0/0"] * everything
    rows = [(i, T0 + dt.timedelta(hours=-i), raw) for i, raw in enumerate(lists)]
    requests = spark.createDataFrame(rows, "request_id long, submitted_at timestamp_ntz, raw string")
    runs = spark.createDataFrame([(4,), (None,)], "request_id long")
    got = {tuple(r) for r in scan_plan(requests, runs).collect()}
    assert got == expected(requests, runs)
    assert ("0.0.0.0/0" in {r[0] for r in got}) == everything
