"""Per-session and per-host summaries of stored findings.

Every function takes the findings table (``scan_records`` shape: one row per
scored port of a host in a session, keyed by ``record_id``) and groups by
``session_id`` so all sessions are answered by one job. Aggregations are
declared with built-in functions; Spark combines them map-side before the
shuffle, so a host or session holding a large share of the rows is reduced
in every task before it is exchanged.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables of
the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcope.functions import band, is_alert, severity_rank
from exposcope.functions.scoring import SEVERITY_ORDER
from exposcope.operators.positions import ranks


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- overview


def overview_kpis(records: DataFrame) -> DataFrame:
    """Six headline numbers per session: hosts, open ports, services, max risk,
    High/Critical findings and the highest malicious-report count."""
    return records.groupBy("session_id").agg(
        F.count_distinct("ip").alias("hosts"),
        F.count(F.lit(1)).alias("open_ports"),
        F.count_distinct("service").alias("services"),
        F.max("risk_score").cast("int").alias("max_risk"),
        _count_if(is_alert("severity")).alias("high_critical"),
        F.max("malicious_reports").alias("max_malicious"),
    )


OVERVIEW_KPIS_SQL = """
SELECT session_id, count(DISTINCT ip)::BIGINT AS hosts, count(*)::BIGINT AS open_ports,
       count(DISTINCT service)::BIGINT AS services, CAST(max(risk_score) AS INTEGER) AS max_risk,
       count(*) FILTER (WHERE severity IN ('High', 'Critical'))::BIGINT AS high_critical,
       max(malicious_reports)::BIGINT AS max_malicious
FROM scan_records GROUP BY session_id
"""


def severity_distribution(records: DataFrame) -> DataFrame:
    """Findings per severity level and their share of the session's labelled rows."""
    counted = (
        records.filter(F.col("severity").isin(*SEVERITY_ORDER))
        .groupBy("session_id", "severity")
        .agg(F.count(F.lit(1)).alias("findings"))
    )
    # At most five rows per session reach this window.
    per_session = Window.partitionBy("session_id")
    return counted.select(
        "session_id",
        "severity",
        severity_rank("severity").alias("level_order"),
        "findings",
        (F.col("findings") / F.sum("findings").over(per_session)).alias("share"),
    )


SEVERITY_DISTRIBUTION_SQL = """
SELECT session_id, severity,
       CAST(list_position(['Critical','High','Medium','Low','Informational'], severity) AS INTEGER) AS level_order,
       count(*)::BIGINT AS findings,
       count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS share
FROM scan_records WHERE severity IN ('Critical','High','Medium','Low','Informational')
GROUP BY session_id, severity
"""

# ---------------------------------------------------------------- per host


def ports_per_host(records: DataFrame) -> DataFrame:
    """Rows per (session, ip); a port reported twice counts twice."""
    return records.groupBy("session_id", "ip").agg(F.count(F.lit(1)).alias("ports"))


PORTS_PER_HOST_SQL = """
SELECT session_id, ip, count(*)::BIGINT AS ports FROM scan_records GROUP BY session_id, ip
"""


def max_risk_per_host(records: DataFrame) -> DataFrame:
    """Highest risk per (session, ip) and its colour band."""
    agg = records.groupBy("session_id", "ip").agg(F.max("risk_score").alias("max_risk"))
    return agg.withColumn("band", band("max_risk"))


MAX_RISK_PER_HOST_SQL = """
SELECT session_id, ip, max(risk_score) AS max_risk,
       CASE WHEN max(risk_score) >= 9 THEN 'Critical' WHEN max(risk_score) >= 7 THEN 'High'
            WHEN max(risk_score) >= 4 THEN 'Medium' ELSE 'Low' END AS band
FROM scan_records GROUP BY session_id, ip
"""


def reputation_per_host(records: DataFrame) -> DataFrame:
    """Maximum (not sum) of the three reputation counts per (session, ip)."""
    return records.groupBy("session_id", "ip").agg(
        F.max("malicious_reports").alias("malicious"),
        F.max("suspicious_count").alias("suspicious"),
        F.max("harmless_count").alias("harmless"),
    )


REPUTATION_PER_HOST_SQL = """
SELECT session_id, ip, max(malicious_reports) AS malicious, max(suspicious_count) AS suspicious,
       max(harmless_count) AS harmless
FROM scan_records GROUP BY session_id, ip
"""


def _host_rollup(records: DataFrame, with_details: bool) -> DataFrame:
    """Per (session, ip) aggregates, computed in two levels.

    Level one groups by (session, ip, severity) so the most frequent severity
    can be found without collecting rows; level two folds those partial rows
    into one row per host. The tie rule for the mode (lowest first record_id)
    is encoded in the ordering struct of ``max_by``.
    """
    level1_aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.min("record_id").alias("_first"),
        F.max("risk_score").alias("_max_risk"),
        F.max("malicious_reports").alias("_max_mal"),
    ]
    if with_details:
        level1_aggs += [
            F.min_by("hostname", F.when(F.col("hostname").isNotNull(), F.col("record_id"))).alias("_host"),
            F.min(F.when(F.col("hostname").isNotNull(), F.col("record_id"))).alias("_host_rid"),
            F.collect_set("service").alias("_services"),
        ]
    level1 = records.groupBy("session_id", "ip", "severity").agg(*level1_aggs)

    level2_aggs = [
        F.sum("_n").alias("ports"),
        F.max("_max_risk").alias("max_risk"),
        F.max_by("severity", F.struct(F.col("_n"), -F.col("_first"))).alias("top_severity"),
        F.max("_max_mal").alias("max_malicious"),
    ]
    if with_details:
        level2_aggs += [
            F.min_by("_host", "_host_rid").alias("hostname"),
            F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_services")))), ", ").alias(
                "services"
            ),
        ]
    return level1.groupBy("session_id", "ip").agg(*level2_aggs)


def host_summary(records: DataFrame) -> DataFrame:
    """One row per host of each session: first hostname, port count, sorted
    services, worst malicious count, highest risk, most frequent severity, and
    the host's rank in its session by risk (then ip)."""
    hosts = _host_rollup(records, with_details=True)
    return ranks(hosts, ["session_id"], [F.col("max_risk").desc(), F.col("ip").asc()]).select(
        "session_id",
        "ip",
        "hostname",
        "ports",
        "services",
        "max_malicious",
        "max_risk",
        "top_severity",
        F.col("rank").cast("int").alias("rank"),
    )


_MODE_CTE = """
sev AS (
  SELECT session_id, ip, severity, count(*) AS n, min(record_id) AS first_id
  FROM scan_records GROUP BY session_id, ip, severity),
mode AS (
  SELECT session_id, ip, severity AS top_severity FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, ip ORDER BY n DESC, first_id) AS rn FROM sev)
  WHERE rn = 1)
"""

HOST_SUMMARY_SQL = f"""
WITH {_MODE_CTE},
first_host AS (
  SELECT session_id, ip, arg_min(hostname, record_id) AS hostname
  FROM scan_records WHERE hostname IS NOT NULL GROUP BY session_id, ip),
agg AS (
  SELECT session_id, ip, count(*)::BIGINT AS ports,
         array_to_string(list_sort(list_distinct(list(service))), ', ') AS services,
         max(malicious_reports) AS max_malicious, max(risk_score) AS max_risk
  FROM scan_records GROUP BY session_id, ip)
SELECT a.session_id, a.ip, f.hostname, a.ports, a.services, a.max_malicious, a.max_risk, m.top_severity,
       CAST(row_number() OVER (PARTITION BY a.session_id ORDER BY a.max_risk DESC, a.ip) AS INTEGER) AS rank
FROM agg a JOIN mode m USING (session_id, ip) LEFT JOIN first_host f USING (session_id, ip)
"""


def host_exposure(records: DataFrame) -> DataFrame:
    """Per host of each session: port count, highest risk, most frequent
    severity and worst malicious count (a risk-versus-exposure view)."""
    return _host_rollup(records, with_details=False).select(
        "session_id", "ip", "ports", "max_risk", "top_severity", "max_malicious"
    )


HOST_EXPOSURE_SQL = f"""
WITH {_MODE_CTE}
SELECT a.session_id, a.ip, count(*)::BIGINT AS ports, max(a.risk_score) AS max_risk,
       any_value(m.top_severity) AS top_severity, max(a.malicious_reports) AS max_malicious
FROM scan_records a JOIN mode m USING (session_id, ip) GROUP BY a.session_id, a.ip
"""


def host_service_heatmap(records: DataFrame) -> DataFrame:
    """The full host-by-service grid of each session with the highest risk, 0.0 where absent.

    Each host has one row with its own services and their risks, and receives its
    session's list of services by a many-to-one join. The services it lacks are
    added there, so only findings are moved between tasks, never the grid, and
    a session with many hosts is spread over many tasks.
    """
    cells = (
        records.filter(F.col("ip").isNotNull() & F.col("service").isNotNull())
        .groupBy("session_id", "ip", "service")
        .agg(F.coalesce(F.max("risk_score"), F.lit(0.0)).alias("max_risk"))
    )
    hosts = cells.groupBy("session_id", "ip").agg(F.collect_list(F.struct("service", "max_risk")).alias("_own"))
    services = cells.groupBy("session_id").agg(F.collect_set("service").alias("_services"))
    lacking = F.transform(
        F.array_except("_services", "_own.service"), lambda s: F.struct(s.alias("service"), F.lit(0.0).alias("max_risk"))
    )
    return hosts.join(services, "session_id").select("session_id", "ip", F.inline(F.concat("_own", lacking)))


HOST_SERVICE_HEATMAP_SQL = """
WITH cells AS (
  SELECT session_id, ip, service, max(risk_score) AS max_risk FROM scan_records
  WHERE ip IS NOT NULL AND service IS NOT NULL GROUP BY session_id, ip, service),
h AS (SELECT DISTINCT session_id, ip FROM cells),
s AS (SELECT DISTINCT session_id, service FROM cells)
SELECT h.session_id, h.ip, s.service, coalesce(c.max_risk, 0.0) AS max_risk
FROM h JOIN s USING (session_id) LEFT JOIN cells c USING (session_id, ip, service)
"""


def distinct_hosts(records: DataFrame) -> DataFrame:
    """Distinct hosts of each session with their first record id and row count."""
    return records.groupBy("session_id", "ip").agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("ports")
    )


DISTINCT_HOSTS_SQL = """
SELECT session_id, ip, min(record_id) AS first_record_id, count(*)::BIGINT AS ports
FROM scan_records GROUP BY session_id, ip
"""

# ---------------------------------------------------------------- other facets


def country_risk(records: DataFrame) -> DataFrame:
    """Findings and highest risk per known country of each session."""
    known = records.filter(F.col("country").isNotNull() & (F.col("country") != "Unknown"))
    return known.groupBy("session_id", "country").agg(
        F.count(F.lit(1)).alias("findings"), F.max("risk_score").alias("max_risk")
    )


COUNTRY_RISK_SQL = """
SELECT session_id, country, count(*)::BIGINT AS findings, max(risk_score) AS max_risk
FROM scan_records WHERE country IS NOT NULL AND country <> 'Unknown' GROUP BY session_id, country
"""


def cve_reference(records: DataFrame) -> DataFrame:
    """Distinct vulnerability references per session by CVSS descending, with a CVSS band."""
    refs = records.select("session_id", "service", "vulnerability", "cve_ref", "cvss", "action").distinct()
    order = Window.partitionBy("session_id").orderBy(
        F.col("cvss").desc_nulls_last(),
        F.col("service").asc_nulls_first(),
        F.col("vulnerability").asc_nulls_first(),
        F.col("cve_ref").asc_nulls_first(),
        F.col("action").asc_nulls_first(),
    )
    return refs.select(
        "session_id",
        F.row_number().over(order).alias("rank"),
        "service",
        "vulnerability",
        "cve_ref",
        "cvss",
        "action",
        band("cvss").alias("band"),
    )


CVE_REFERENCE_SQL = """
WITH d AS (SELECT DISTINCT session_id, service, vulnerability, cve_ref, cvss, action FROM scan_records)
SELECT session_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY cvss DESC NULLS LAST,
            service ASC NULLS FIRST, vulnerability ASC NULLS FIRST, cve_ref ASC NULLS FIRST,
            action ASC NULLS FIRST) AS INTEGER) AS rank,
       service, vulnerability, cve_ref, cvss, action,
       CASE WHEN cvss >= 9 THEN 'Critical' WHEN cvss >= 7 THEN 'High' WHEN cvss >= 4 THEN 'Medium'
            ELSE 'Low' END AS band
FROM d
"""


def top_cvss_services(records: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` distinct (service, cvss) pairs with the highest CVSS in each session.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per session in
    each task before the shuffle.
    """
    pairs = records.select("session_id", "service", "cvss").distinct()
    order = Window.partitionBy("session_id").orderBy(F.col("cvss").desc_nulls_last(), F.col("service").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("session_id", "rank", "service", "cvss")


TOP_CVSS_SERVICES_SQL = """
SELECT * FROM (
  SELECT session_id,
         CAST(row_number() OVER (PARTITION BY session_id ORDER BY cvss DESC NULLS LAST, service) AS INTEGER) AS rank,
         service, cvss
  FROM (SELECT DISTINCT session_id, service, cvss FROM scan_records))
WHERE rank <= 15
"""


def reputation_coverage(records: DataFrame) -> DataFrame:
    """Per session: hosts, hosts with at least one unenriched record, and their share.

    A record is unenriched when its four counts are 0 and both country and
    network are exactly 'Unknown' (the defaults of a failed lookup).
    """
    unenriched = (
        (F.col("malicious_reports") == 0)
        & (F.col("suspicious_count") == 0)
        & (F.col("harmless_count") == 0)
        & (F.col("community_score") == 0)
        & (F.col("country") == "Unknown")
        & (F.col("network") == "Unknown")
    )
    flagged = records.select("session_id", "ip", F.coalesce(unenriched, F.lit(False)).alias("_u"))
    per_host = flagged.groupBy("session_id", "ip").agg(F.max("_u").alias("_u"))
    out = per_host.groupBy("session_id").agg(
        F.count("ip").alias("hosts"), _count_if(F.col("_u") & F.col("ip").isNotNull()).alias("unenriched_hosts")
    )
    return out.withColumn("share", F.col("unenriched_hosts") / F.col("hosts"))


REPUTATION_COVERAGE_SQL = """
SELECT session_id, count(DISTINCT ip)::BIGINT AS hosts,
       count(DISTINCT ip) FILTER (WHERE malicious_reports = 0 AND suspicious_count = 0 AND harmless_count = 0
             AND community_score = 0 AND country = 'Unknown' AND network = 'Unknown')::BIGINT AS unenriched_hosts,
       (count(DISTINCT ip) FILTER (WHERE malicious_reports = 0 AND suspicious_count = 0 AND harmless_count = 0
             AND community_score = 0 AND country = 'Unknown' AND network = 'Unknown'))
         / count(DISTINCT ip) AS share
FROM scan_records GROUP BY session_id
"""
