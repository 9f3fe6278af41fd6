"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per input (see ``exposcope.sources.tables``).
Nothing large is collected; the caller decides whether to show, count or write.
The jobs only read the folder. ``alert_outbox`` writes its outbox table, and
``asset_identity_groups`` its per-round checkpoints, to fresh folders under
the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcope.operators import (
    alerts,
    approximate,
    backfill,
    explore,
    exposure,
    gap_model,
    identity,
    rules,
    scan_plan as planning,
    sketches,
    software,
    summaries,
    targets,
    technique_search as word_index,
    techniques,
)
from exposcope.session import new_work_dir, work_root
from exposcope.sources.tables import Tables

# Parameters of the standard views.
REVIEW_FILTER = {"service": "ssh", "severities": (), "min_risk": 2}
KPI_FILTER = {"service": "http", "severities": (), "min_risk": 3}
SEARCH_TEXT = explore.DEFAULT_SEARCH_TEXT


# ---------------------------------------------------------------- alerts and reports


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_digest(Tables(spark, data_dir).scan_records)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return alerts.report_rows(t.scan_runs, t.scan_records)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox of alert messages to a fresh folder and read it back; nothing is sent."""
    t = Tables(spark, data_dir)
    messages = alerts.alert_outbox(t.scan_runs, t.scan_records, t.mail_contacts)
    path = new_work_dir(spark, "outbox")
    alerts.write_outbox(messages, alerts.alert_lines(t.scan_records), path)
    return spark.read.parquet(f"{path}/messages").select(*messages.columns)


# ---------------------------------------------------------------- techniques


def technique_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.technique_ingest(Tables(spark, data_dir).threat_objects)


def technique_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.technique_score(Tables(spark, data_dir).threat_objects)


def critical_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.critical_techniques(Tables(spark, data_dir).threat_objects)


def top_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.top_techniques(Tables(spark, data_dir).threat_objects)


def technique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.technique_count(Tables(spark, data_dir).threat_objects)


def technique_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.technique_score_distribution(Tables(spark, data_dir).threat_objects)


def current_technique_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return techniques.current_technique_ranking(Tables(spark, data_dir).threat_objects)


def technique_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the current techniques in a fresh folder and find the ten that best match each service rule."""
    t = Tables(spark, data_dir)
    path = new_work_dir(spark, "technique-index")
    word_index.write_index(t.threat_objects, path)
    return word_index.search(t.service_catalog, "service_key", "vulnerability", path)


# ---------------------------------------------------------------- exploring findings


def top_exposed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_exposed_hosts(Tables(spark, data_dir).scan_records)


def findings_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.findings_filter(Tables(spark, data_dir).scan_records, **REVIEW_FILTER)


def findings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.findings_search(Tables(spark, data_dir).scan_records, SEARCH_TEXT)


def alert_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.alert_findings(Tables(spark, data_dir).scan_records)


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_facets(Tables(spark, data_dir).scan_records)


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filtered_kpis(Tables(spark, data_dir).scan_records, **KPI_FILTER)


# ---------------------------------------------------------------- per-session summaries


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.overview_kpis(Tables(spark, data_dir).scan_records)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.severity_distribution(Tables(spark, data_dir).scan_records)


def ports_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.ports_per_host(Tables(spark, data_dir).scan_records)


def max_risk_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.max_risk_per_host(Tables(spark, data_dir).scan_records)


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.host_summary(Tables(spark, data_dir).scan_records)


def host_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.host_exposure(Tables(spark, data_dir).scan_records)


def host_service_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.host_service_heatmap(Tables(spark, data_dir).scan_records)


def reputation_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.reputation_per_host(Tables(spark, data_dir).scan_records)


def country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_risk(Tables(spark, data_dir).scan_records)


def cve_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cve_reference(Tables(spark, data_dir).scan_records)


def top_cvss_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_cvss_services(Tables(spark, data_dir).scan_records)


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.distinct_hosts(Tables(spark, data_dir).scan_records)


def reputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.reputation_coverage(Tables(spark, data_dir).scan_records)


# ---------------------------------------------------------------- history


def remediation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exposure.remediation_times(t.scan_runs, t.scan_records, t.service_catalog)


def host_exposure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exposure.host_exposure_score(t.scan_runs, t.scan_records, t.service_catalog)


def session_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exposure.session_diff_report(t.scan_runs, t.scan_records)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.catalog_drift(t.scan_records, t.service_catalog)


def reputation_at_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exposure.reputation_at_scan(t.scan_runs, t.scan_records, t.reputation_responses, t.service_catalog)


def daily_exposure_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries in a fresh folder and count the hosts of the last 30 days from them."""
    t = Tables(spark, data_dir)
    path = new_work_dir(spark, "daily-exposure")
    sketches.write_daily_sketches(t.scan_runs, t.scan_records, path)
    return sketches.trailing_exposure(spark.read.parquet(path))


# ---------------------------------------------------------------- service rules


def service_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.service_trend(t.scan_runs, t.scan_records, t.service_catalog)


def unmatched_services(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.unmatched_services(t.scan_records, t.service_catalog)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.risk_scores(t.scan_records, t.service_catalog)


def severity_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.severity_classify(Tables(spark, data_dir).scan_records)


def service_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.service_lookup(t.scan_records, t.service_catalog)


def history_rescore_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rules.rescore_audit(t.scan_records, t.service_catalog)


def outdated_software(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return software.outdated_software(t.scan_runs, t.scan_records)


# ---------------------------------------------------------------- targets


def target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_split(Tables(spark, data_dir).scan_requests)


def target_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_validate(Tables(spark, data_dir).scan_requests)


def target_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_resolve(Tables(spark, data_dir).scan_requests)


def scan_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return planning.scan_plan(t.scan_requests, t.scan_runs)


# ---------------------------------------------------------------- ingest and enrichment


# ---------------------------------------------------------------- estimates, coverage and identity


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_hosts(Tables(spark, data_dir).scan_records)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approximate.approx_risk_quantiles(t.scan_records, t.service_catalog)


def findings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.findings_sample(Tables(spark, data_dir).scan_records)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.asset_identity_groups(Tables(spark, data_dir).scan_records)
