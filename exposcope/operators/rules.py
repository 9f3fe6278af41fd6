"""Service rules: catalog lookup, rescoring, severity labels and catalog coverage.

The service catalog is a small, fixed lookup table. It is broadcast only
after its size is checked (``small_side``), so every lookup below is a
map-side hash join with no shuffle of the findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.functions import risk_score, service_key, severity
from exposcope.session import small_side

CATALOG_COLUMNS = ["service_key", "bonus", "vulnerability", "cve_ref", "cvss", "action"]
FALLBACK_KEY = "unknown"


def with_catalog_rule(df: DataFrame, catalog: DataFrame, service_col: str = "service") -> DataFrame:
    """Attach the catalog rule of each row's service.

    The key is the service lower-cased and stripped; a key missing from the
    catalog takes the ``unknown`` rule and ``service_key`` becomes
    ``unknown``. Adds ``service_key, bonus, vulnerability, cve_ref, cvss,
    action``; the row count never changes (catalog keys are unique).
    """
    rules = small_side(catalog.select(*CATALOG_COLUMNS))
    keys = rules.select(F.col("service_key").alias("_known"))
    keyed = df.withColumn("_key", service_key(service_col)).join(
        keys, F.col("_key") == F.col("_known"), "left"
    )
    keyed = keyed.withColumn("service_key", F.coalesce(F.col("_known"), F.lit(FALLBACK_KEY))).drop("_key", "_known")
    return keyed.join(rules, "service_key", "left")


def service_lookup(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each stored finding with the current rule of its service."""
    looked = with_catalog_rule(records.select("record_id", "service"), catalog)
    return looked.select("record_id", "service", *CATALOG_COLUMNS)


# DuckDB form of the service key; the class lists the same whitespace as
# ``exposcope.functions.text.PY_WHITESPACE`` in RE2 syntax.
_WS_RE2 = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_KEY_SQL = f"lower(regexp_replace(service, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'))"

SERVICE_LOOKUP_SQL = f"""
WITH k AS (SELECT record_id, service, {_KEY_SQL} AS key FROM scan_records)
SELECT k.record_id, k.service, c.service_key, c.bonus, c.vulnerability, c.cve_ref, c.cvss, c.action
FROM k JOIN service_catalog c
  ON c.service_key = CASE WHEN k.key IN (SELECT service_key FROM service_catalog) THEN k.key ELSE 'unknown' END
"""


def rescore(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records with ``service_key``, ``bonus`` and the ``risk_score`` recomputed
    from the current catalog and the stored malicious count (as ``new_risk``)."""
    looked = with_catalog_rule(records, catalog)
    return looked.withColumn("new_risk", risk_score("bonus", "malicious_reports"))


def risk_scores(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each stored finding's risk under the current catalog: ``min(10, 1 + bonus + malicious)``."""
    scored = rescore(records.select("record_id", "service", "malicious_reports"), catalog)
    return scored.select("record_id", "service_key", "bonus", F.col("new_risk").alias("risk_score"))


RISK_SCORE_SQL = f"""
WITH k AS (SELECT record_id, malicious_reports, {_KEY_SQL} AS key FROM scan_records),
m AS (SELECT k.*, c.service_key, c.bonus FROM k JOIN service_catalog c
  ON c.service_key = CASE WHEN k.key IN (SELECT service_key FROM service_catalog) THEN k.key ELSE 'unknown' END)
SELECT record_id, service_key, bonus, CAST(least(10, 1 + bonus + malicious_reports) AS INTEGER) AS risk_score FROM m
"""


def severity_classify(records: DataFrame) -> DataFrame:
    """The severity label of each stored risk score (the stored label is ignored)."""
    return records.select("record_id", "risk_score", severity("risk_score").alias("severity_label"))


SEVERITY_CLASSIFY_SQL = """
SELECT record_id, risk_score,
       CASE WHEN risk_score >= 9 THEN 'Critical' WHEN risk_score >= 7 THEN 'High' WHEN risk_score >= 4 THEN 'Medium'
            WHEN risk_score >= 1 THEN 'Low' ELSE 'Informational' END AS severity_label
FROM scan_records
"""


def rescore_audit(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored findings whose risk score or severity disagrees with rescoring today."""
    cols = records.select("record_id", "session_id", "service", "malicious_reports", "risk_score", "severity")
    scored = rescore(cols, catalog).withColumn("new_severity", severity("new_risk"))
    differs = (F.col("risk_score") != F.col("new_risk")) | ~F.col("severity").eqNullSafe(F.col("new_severity"))
    return scored.filter(F.coalesce(differs, F.lit(True))).select(
        "record_id",
        "session_id",
        "service",
        F.col("risk_score").alias("stored_risk"),
        F.col("severity").alias("stored_severity"),
        F.col("new_risk").alias("risk_score"),
        F.col("new_severity").alias("severity"),
    )


HISTORY_RESCORE_AUDIT_SQL = f"""
WITH k AS (SELECT record_id, session_id, service, malicious_reports, risk_score AS stored_risk,
                  severity AS stored_severity, {_KEY_SQL} AS key FROM scan_records),
m AS (SELECT k.*, CAST(least(10, 1 + c.bonus + k.malicious_reports) AS INTEGER) AS risk_score FROM k
      JOIN service_catalog c
      ON c.service_key = CASE WHEN k.key IN (SELECT service_key FROM service_catalog) THEN k.key ELSE 'unknown' END),
s AS (SELECT *, CASE WHEN risk_score >= 9 THEN 'Critical' WHEN risk_score >= 7 THEN 'High'
              WHEN risk_score >= 4 THEN 'Medium' WHEN risk_score >= 1 THEN 'Low' ELSE 'Informational' END AS severity
      FROM m)
SELECT record_id, session_id, service, stored_risk, stored_severity, risk_score, severity FROM s
WHERE stored_risk <> risk_score OR stored_severity IS DISTINCT FROM severity
"""


def catalog_drift(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored findings whose vulnerability, reference or CVSS is not the catalog's any more, by the old values."""
    rule = ["vulnerability", "cve_ref", "cvss"]
    stored = records.select("session_id", "ip", "service", *[F.col(c).alias(f"old_{c}") for c in rule])
    looked = with_catalog_rule(stored, catalog)
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in rule]
    drifted = looked.filter(~(same[0] & same[1] & same[2]))
    return drifted.groupBy("service_key", *[f"old_{c}" for c in rule], *rule).agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("ip").alias("hosts"),
        F.count_distinct("session_id").alias("sessions"),
    )


def unmatched_services(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Service keys in the history that no catalog rule matches (``unknown`` itself matches)."""
    keys = small_side(catalog.select(F.col("service_key").alias("_key")))
    keyed = records.select("session_id", "ip", "service", service_key("service").alias("_key"))
    unmatched = keyed.join(keys, "_key", "left_anti")
    return unmatched.groupBy(F.col("_key").alias("service_key")).agg(
        F.count_distinct("service").alias("spellings"),
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("ip").alias("hosts"),
        F.count_distinct("session_id").alias("sessions"),
    )


UNMATCHED_SERVICES_SQL = f"""
SELECT {_KEY_SQL} AS service_key, count(DISTINCT service)::BIGINT AS spellings, count(*)::BIGINT AS findings,
       count(DISTINCT ip)::BIGINT AS hosts, count(DISTINCT session_id)::BIGINT AS sessions
FROM scan_records WHERE {_KEY_SQL} NOT IN (SELECT service_key FROM service_catalog) GROUP BY 1
"""


def service_trend(runs: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Findings, hosts and sessions per calendar day and service key.

    Records are folded to (session, service key, ip) first; that much smaller
    table is what meets the sessions table.
    """
    keyed = with_catalog_rule(records.select("session_id", "ip", "service"), catalog)
    folded = keyed.groupBy("session_id", "service_key", "ip").agg(F.count(F.lit(1)).alias("_n"))
    dated = folded.join(
        runs.select("session_id", F.to_date("started_at").alias("day")), "session_id", "inner"
    )
    return dated.groupBy("day", "service_key").agg(
        F.sum("_n").cast("long").alias("findings"),
        F.count_distinct("ip").alias("hosts"),
        F.count_distinct("session_id").alias("sessions"),
    )


SERVICE_TREND_SQL = f"""
WITH k AS (SELECT session_id, ip, {_KEY_SQL} AS key FROM scan_records),
m AS (SELECT k.session_id, k.ip,
             CASE WHEN k.key IN (SELECT service_key FROM service_catalog) THEN k.key ELSE 'unknown' END AS service_key
      FROM k)
SELECT CAST(r.started_at AS DATE) AS day, m.service_key, count(*)::BIGINT AS findings,
       count(DISTINCT m.ip)::BIGINT AS hosts, count(DISTINCT m.session_id)::BIGINT AS sessions
FROM m JOIN scan_runs r USING (session_id) GROUP BY 1, 2
"""
