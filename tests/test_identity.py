"""Asset identity groups against a union-find over the same links."""

from __future__ import annotations

from exposcope.operators.identity import asset_identity_groups
from tests.conftest import same_rows


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ips = set()
    for ip, hostname in rows:
        ips.add(ip)
        find(("ip", ip))
        if hostname is not None and hostname != ip:
            a, b = find(("ip", ip)), find(("name", hostname.lower()))
            if a != b:
                parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = []
    for ip in ips:
        group = members[find(("ip", ip))]
        group_ips = sorted(v for k, v in group if k == "ip")
        out.append((ip, group_ips[0], len(group_ips), sum(1 for k, _ in group if k == "name")))
    return out


def test_matches_union_find(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/scan_records.parquet")
    got = asset_identity_groups(records).collect()
    assert same_rows(got, union_find(records.select("ip", "hostname").collect()))


def test_long_chain_and_star(spark):
    # A chain ip0 - n0 - ip1 - n1 - ... of 300 links, a star around one name, and a loner.
    rows = []
    for i in range(150):
        rows.append((f"10.1.{i // 250}.{i % 250}", f"chain-{i}.example.net"))
        rows.append((f"10.1.{(i + 1) // 250}.{(i + 1) % 250}", f"CHAIN-{i}.example.net"))
    rows += [(f"10.2.0.{i}", "hub.example.net") for i in range(40)]
    rows += [("10.3.0.1", "10.3.0.1"), ("10.3.0.2", None)]
    records = spark.createDataFrame(rows, "ip string, hostname string")
    got = asset_identity_groups(records).collect()
    assert same_rows(got, union_find(rows))
    chain = {r.ip: r for r in got}
    assert chain["10.1.0.150"].ips == 151 and chain["10.1.0.150"].names == 150
    assert chain["10.3.0.1"].ips == 1 and chain["10.3.0.1"].names == 0
