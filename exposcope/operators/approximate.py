"""Cheap estimates over the whole history: distinct hosts, risk quantiles and a reproducible sample.

All three are single-pass, map-side-combined jobs. The estimates keep a
fixed-size sketch per group (HyperLogLog++ registers, a quantile summary),
so memory does not grow with the rows of a group, and a country or service
holding a third of all findings is still reduced in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.operators.rules import with_catalog_rule

# Relative standard deviation of the distinct-count sketch. 0.01 keeps the
# estimate within 5% at more than four standard deviations; the sketch is a
# few kilobytes per group.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260101

# Hash values are spread over [0, SAMPLE_BUCKETS); a row is kept when its
# value falls below fraction * SAMPLE_BUCKETS.
SAMPLE_BUCKETS = 1 << 30


def approx_distinct_hosts(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per country (null is its own group): estimated distinct ips and the exact finding count."""
    return records.groupBy("country").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("hosts_estimate"),
        F.count(F.lit(1)).alias("findings"),
    )


def approx_risk_quantiles(records: DataFrame, catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per service key: exact finding count and approximate median and 90th percentile risk.

    The service key is the catalog key of the cleaned service name, or
    ``unknown``. Each quantile is a risk value of the group whose rank is
    within ``n / accuracy`` of the target rank.
    """
    keyed = with_catalog_rule(records.select("service", "risk_score"), catalog)
    agg = keyed.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("findings"),
        F.percentile_approx("risk_score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "service_key",
        "findings",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def sample_condition(key: Column | str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    """True for a pseudo-random ``fraction`` of key values, the same for a given seed.

    The choice depends only on the key and the seed, never on how the rows
    are split into partitions or files, so a rerun or a re-partitioned table
    gives the same sample.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(F.lit(seed), k), F.lit(SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def findings_sample(records: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each record kept independently with probability ``fraction``, decided by a hash of its ``record_id``."""
    return records.filter(sample_condition("record_id", fraction, seed)).select(
        "record_id", "session_id", "ip", "port", "service", "risk_score", "severity"
    )
