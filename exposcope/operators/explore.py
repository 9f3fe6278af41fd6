"""Exploring stored findings: filters, search, alert lists, filter choices and KPIs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcope.functions import is_alert
from exposcope.operators.positions import positions, ranks

# The 19 finding columns, in their fixed order.
FINDING_COLUMNS = [
    "ip",
    "hostname",
    "port",
    "service",
    "product",
    "version",
    "malicious_reports",
    "suspicious_count",
    "harmless_count",
    "community_score",
    "country",
    "network",
    "categories",
    "risk_score",
    "severity",
    "vulnerability",
    "cve_ref",
    "cvss",
    "action",
]

# Columns shown by the findings review table.
REVIEW_COLUMNS = [
    "ip",
    "hostname",
    "port",
    "service",
    "product",
    "version",
    "risk_score",
    "severity",
    "vulnerability",
    "cve_ref",
    "cvss",
    "malicious_reports",
    "country",
    "action",
]

# Columns shown by the alert list.
ALERT_COLUMNS = [
    "ip",
    "port",
    "service",
    "vulnerability",
    "severity",
    "risk_score",
    "cve_ref",
    "cvss",
    "malicious_reports",
    "country",
    "action",
]


def filter_condition(
    ip: str | None = None,
    service: str | None = None,
    severities: Iterable[str] = (),
    min_risk: float | None = None,
) -> Column:
    """AND of the given conditions; an empty severity set means no severity filter.

    Comparisons are exact (no trimming or case folding); NULL never passes:
    a NULL comparison is dropped by a filter and not counted by
    ``count(when(...))``. The conjuncts are left bare so that each reaches
    the Parquet scan as a pushed filter.
    """
    cond = F.lit(True)
    if ip is not None:
        cond = cond & (F.col("ip") == F.lit(ip))
    if service is not None:
        cond = cond & (F.col("service") == F.lit(service))
    sev = list(severities)
    if sev:
        cond = cond & F.col("severity").isin(*sev)
    if min_risk is not None:
        cond = cond & (F.col("risk_score") >= F.lit(min_risk))
    return cond


def findings_filter(
    records: DataFrame,
    ip: str | None = None,
    service: str | None = None,
    severities: Iterable[str] = (),
    min_risk: float | None = None,
) -> DataFrame:
    """Findings passing the review filter, with the 14 review columns.

    Written as a plain ``filter`` so the equality and range predicates are
    pushed into the Parquet scan.
    """
    return records.filter(filter_condition(ip, service, severities, min_risk)).select(
        "record_id", "session_id", *REVIEW_COLUMNS
    )


FINDINGS_FILTER_SQL = """
SELECT record_id, session_id, ip, hostname, port, service, product, version, risk_score, severity,
       vulnerability, cve_ref, cvss, malicious_reports, country, action
FROM scan_records WHERE service = 'ssh' AND risk_score >= 2
"""


def _search_text(df: DataFrame, name: str) -> Column:
    """The text a value is searched as: integers plainly, doubles in shortest
    form with at least one decimal, strings as stored."""
    c = F.col(name)
    dtype = df.schema[name].dataType.simpleString()
    if dtype == "string":
        return c
    return c.cast("string")


def search_condition(df: DataFrame, needle: str, columns: Iterable[str] = FINDING_COLUMNS) -> Column:
    """True when the lower-cased needle is a literal substring of any searched value.

    A blank needle matches every row; other needles are used unstripped.
    """
    if needle.strip() == "":
        return F.lit(True)
    lowered = F.lit(needle.lower())
    hits = [F.coalesce(F.lower(_search_text(df, c)).contains(lowered), F.lit(False)) for c in columns]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return cond


def findings_search(records: DataFrame, needle: str) -> DataFrame:
    """Stored findings that contain ``needle`` in any of the 19 finding values, ignoring case."""
    return records.filter(search_condition(records, needle)).select(
        "record_id", "session_id", "ip", "service", "product"
    )


def findings_search_sql(needle: str) -> str:
    """DuckDB statement equal to :func:`findings_search` for ``needle``."""
    lit = needle.lower().replace("'", "''")
    texts = []
    for c in FINDING_COLUMNS:
        texts.append(f"coalesce(contains(lower(CAST({c} AS VARCHAR)), '{lit}'), false)")
    cond = " OR ".join(texts) if needle.strip() else "true"
    return f"SELECT record_id, session_id, ip, service, product FROM scan_records WHERE {cond}"


# The standard search of the findings review page.
DEFAULT_SEARCH_TEXT = "café s"

FINDINGS_SEARCH_SQL = findings_search_sql(DEFAULT_SEARCH_TEXT)


def alert_findings(records: DataFrame) -> DataFrame:
    """Every High or Critical finding with its rank in the session by risk, then record id."""
    alerts = records.filter(is_alert("severity")).select("record_id", "session_id", *ALERT_COLUMNS)
    ranked = positions(alerts, ["session_id"], [("risk_score", False)], "record_id")
    return ranked.select("record_id", "session_id", F.col("rank").cast("int").alias("rank"), *ALERT_COLUMNS)


ALERT_FINDINGS_SQL = """
SELECT record_id, session_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY risk_score DESC, record_id) AS INTEGER) AS rank,
       ip, port, service, vulnerability, severity, risk_score, cve_ref, cvss, malicious_reports, country, action
FROM scan_records WHERE severity IN ('High', 'Critical')
"""


def filter_facets(records: DataFrame) -> DataFrame:
    """The choices a findings filter offers per session, in long form.

    ``('ip', v)`` per distinct ip and ``('service', v)`` per distinct service,
    ordered by code point; plus ``('min_risk', v)`` and ``('max_risk', w)``
    with ``w = v + 1`` when the two are equal.
    """
    values = (
        records.select(
            "session_id",
            F.explode(
                F.array(
                    F.struct(F.lit("ip").alias("facet"), F.col("ip").alias("value")),
                    F.struct(F.lit("service").alias("facet"), F.col("service").alias("value")),
                )
            ).alias("f"),
        )
        .select("session_id", "f.facet", "f.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    listed = ranks(values, ["session_id", "facet"], [F.col("value").asc()], "pos").withColumn("pos", F.col("pos") - 1)

    bounds = records.groupBy("session_id").agg(
        F.min("risk_score").cast("long").alias("_lo"), F.max("risk_score").cast("long").alias("_hi")
    )
    bounds = bounds.filter(F.col("_lo").isNotNull()).withColumn(
        "_hi", F.when(F.col("_hi") == F.col("_lo"), F.col("_lo") + 1).otherwise(F.col("_hi"))
    )
    slider = bounds.select(
        "session_id",
        F.explode(
            F.array(
                F.struct(F.lit("min_risk").alias("facet"), F.col("_lo").cast("string").alias("value")),
                F.struct(F.lit("max_risk").alias("facet"), F.col("_hi").cast("string").alias("value")),
            )
        ).alias("f"),
    ).select("session_id", "f.facet", F.lit(0).alias("pos"), "f.value")
    return listed.select("session_id", "facet", F.col("pos").cast("int"), "value").unionByName(slider)


FILTER_FACETS_SQL = """
WITH v AS (
  SELECT DISTINCT session_id, 'ip' AS facet, ip AS value FROM scan_records WHERE ip IS NOT NULL
  UNION SELECT DISTINCT session_id, 'service', service FROM scan_records WHERE service IS NOT NULL),
b AS (
  SELECT session_id, CAST(min(risk_score) AS BIGINT) AS lo, CAST(max(risk_score) AS BIGINT) AS hi
  FROM scan_records GROUP BY session_id HAVING min(risk_score) IS NOT NULL)
SELECT session_id, facet, CAST(row_number() OVER (PARTITION BY session_id, facet ORDER BY value) - 1 AS INTEGER) AS pos, value FROM v
UNION ALL SELECT session_id, 'min_risk', 0, CAST(lo AS VARCHAR) FROM b
UNION ALL SELECT session_id, 'max_risk', 0, CAST(CASE WHEN hi = lo THEN lo + 1 ELSE hi END AS VARCHAR) FROM b
"""


def filtered_kpis(
    records: DataFrame,
    ip: str | None = None,
    service: str | None = None,
    severities: Iterable[str] = (),
    min_risk: float | None = None,
    needle: str = "",
) -> DataFrame:
    """Headline numbers of a filtered view per session, in one pass over the rows.

    ``avg_risk`` is the mean risk of the passing rows rounded to one decimal
    with halves to even (``rint(x * 10) / 10``), 0.0 when none pass.
    """
    passing = filter_condition(ip, service, severities, min_risk) & search_condition(records, needle)
    p = F.col("_p")
    flagged = records.withColumn("_p", passing)
    out = flagged.groupBy("session_id").agg(
        F.count(F.when(p, F.lit(1))).alias("shown"),
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.when(p, F.col("ip"))).alias("hosts"),
        F.count(F.when(p & is_alert("severity"), F.lit(1))).alias("high_critical"),
        F.avg(F.when(p, F.col("risk_score"))).alias("_avg"),
    )
    return out.select(
        "session_id",
        "shown",
        "total",
        "hosts",
        "high_critical",
        F.coalesce(F.rint(F.col("_avg") * 10) / 10, F.lit(0.0)).alias("avg_risk"),
    )


FILTERED_KPIS_SQL = """
SELECT session_id,
       count(*) FILTER (WHERE service = 'http' AND risk_score >= 3)::BIGINT AS shown,
       count(*)::BIGINT AS total,
       count(DISTINCT ip) FILTER (WHERE service = 'http' AND risk_score >= 3)::BIGINT AS hosts,
       count(*) FILTER (WHERE service = 'http' AND risk_score >= 3 AND severity IN ('High','Critical'))::BIGINT
         AS high_critical,
       coalesce(round_even(avg(risk_score) FILTER (WHERE service = 'http' AND risk_score >= 3) * 10, 0) / 10, 0.0)
         AS avg_risk
FROM scan_records GROUP BY session_id
"""


def top_exposed_hosts(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most High/Critical findings across the whole history.

    The per-ip aggregate is combined map-side; the final ``orderBy().limit()``
    is a distributed top-k (each task keeps ``k`` rows).
    """
    per_ip = records.groupBy("ip").agg(
        F.count(F.when(is_alert("severity"), F.lit(1))).alias("alerts"),
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("risk_score").alias("max_risk"),
    )
    top = per_ip.orderBy(F.col("alerts").desc(), F.col("max_risk").desc_nulls_last(), F.col("ip").asc()).limit(k)
    # At most k rows reach this window.
    order = Window.orderBy(F.col("alerts").desc(), F.col("max_risk").desc_nulls_last(), F.col("ip").asc())
    return top.select(F.row_number().over(order).alias("rank"), "ip", "alerts", "findings", "sessions", "max_risk")


TOP_EXPOSED_HOSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, max_risk DESC NULLS LAST, ip) AS INTEGER) AS rank, *
FROM (
  SELECT ip, count(*) FILTER (WHERE severity IN ('High','Critical'))::BIGINT AS alerts, count(*)::BIGINT AS findings,
         count(DISTINCT session_id)::BIGINT AS sessions, max(risk_score) AS max_risk
  FROM scan_records GROUP BY ip
  ORDER BY alerts DESC, max_risk DESC NULLS LAST, ip LIMIT 20)
"""
