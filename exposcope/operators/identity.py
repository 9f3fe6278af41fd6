"""Asset identity: IP addresses that share host names belong to one asset.

The ips and the (lower-cased) host names of the history form a graph; each
record whose host name is set and differs from its ip links the two. The
groups are its connected components, found with the alternating
large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Every round is a handful of joins and
map-side-combined aggregations over the edge list, and the number of rounds
grows with the logarithm of the component size, not with the length of the
longest chain. Each round's edges are checkpointed to the session's
checkpoint folder, which keeps the plan small and makes a lost executor
recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.session import work_root

# Node labels: ip nodes sort before every host-name node, so the smallest
# node of a component is always its smallest ip.
IP_TAG = "0"
NAME_TAG = "1"


def identity_edges(records: DataFrame) -> DataFrame:
    """Distinct ``(hi, lo)`` node pairs, ``hi > lo``, one per linked ip and host name."""
    linked = records.filter(F.col("hostname").isNotNull() & (F.col("hostname") != F.col("ip")))
    pairs = linked.select(
        F.concat(F.lit(IP_TAG), F.col("ip")).alias("a"),
        F.concat(F.lit(NAME_TAG), F.lower(F.col("hostname"))).alias("b"),
    )
    return pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.filter(F.col("v") > F.col("u"))
    return larger.join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(smallest, "hi")
    moved = joined.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = smallest.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node is both a centre (``lo``) and a leaf (``hi``),
    and no leaf has two centres.
    """
    centres = edges.select(F.col("lo").alias("n"))
    leaves = edges.select(F.col("hi").alias("n"))
    if centres.join(leaves, "n", "left_semi").limit(1).count() > 0:
        return False
    return edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count() == 0


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge; ``root`` is the smallest node of its component."""
    work_root(edges.sparkSession)
    current = edges.checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return leaves.unionByName(roots)


def asset_identity_groups(records: DataFrame) -> DataFrame:
    """One row per distinct ip: the smallest ip of its component, and the ips and names in it.

    An ip without links is a group of its own (``ips`` 1, ``names`` 0).
    """
    labels = component_labels(identity_edges(records))
    sizes = labels.groupBy("root").agg(
        F.count(F.when(F.col("node").startswith(IP_TAG), F.lit(1))).alias("ips"),
        F.count(F.when(F.col("node").startswith(NAME_TAG), F.lit(1))).alias("names"),
    )
    ips = records.select(F.concat(F.lit(IP_TAG), F.col("ip")).alias("node")).distinct()
    grouped = ips.join(labels, "node", "left").join(sizes, "root", "left")
    return grouped.select(
        F.substring("node", 2, 1 << 30).alias("ip"),
        F.substring(F.coalesce("root", "node"), 2, 1 << 30).alias("group_ip"),
        F.coalesce("ips", F.lit(1)).cast("long").alias("ips"),
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
    )
