"""Repair of stored findings whose reputation lookup had failed when they were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.functions import severity
from exposcope.sources.reputation import REPUTATION_COLUMNS

COUNTS = REPUTATION_COLUMNS[:4]


def without_reputation() -> Column:
    """Whether a record carries the values of a failed lookup."""
    empty = [F.col(c) == 0 for c in COUNTS] + [F.col(c) == "Unknown" for c in ("country", "network")]
    result = F.lit(True)
    for condition in empty:
        result = result & condition
    return F.coalesce(result, F.lit(False))


def repaired_records(records: DataFrame, reputation: DataFrame) -> DataFrame:
    """The records to repair, whole and with their new values, and ``old_risk`` and ``old_severity``.

    A record is repaired when it carries no reputation and its ip has a usable
    lookup by now. The failed one had counted as no malicious report, so these
    are added to the stored risk: the service rule of that time stays in force.
    """
    known = reputation.filter("lookup_ok").select("ip", *[F.col(c).alias(f"_new_{c}") for c in REPUTATION_COLUMNS])
    found = records.filter(without_reputation()).join(known, "ip")
    risk = F.least(F.lit(10.0), F.col("risk_score") + F.col("_new_malicious_reports"))
    changed = {c: F.col(f"_new_{c}") for c in REPUTATION_COLUMNS} | {"risk_score": risk, "severity": severity(risk)}
    return found.select(
        *[changed.get(c, F.col(c)).alias(c) for c in records.columns],
        F.col("risk_score").alias("old_risk"),
        F.col("severity").alias("old_severity"),
    )


def repaired_history(records: DataFrame, repaired: DataFrame) -> DataFrame:
    """Every record once: repaired ones with their new values, all others as they are."""
    # Only records without reputation can have been repaired, so the others need no join.
    kept = records.filter(without_reputation()).join(repaired.select("record_id"), "record_id", "left_anti")
    return records.filter(~without_reputation()).unionByName(kept).unionByName(repaired.select(*records.columns))
