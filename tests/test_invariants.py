"""Per-session jobs answer each session as if it were run alone; severity counts add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exposcope.operators import explore, summaries
from tests.conftest import same_rows

PER_SESSION = {
    "overview_kpis": summaries.overview_kpis,
    "severity_distribution": summaries.severity_distribution,
    "host_summary": summaries.host_summary,
    "host_exposure": summaries.host_exposure,
    "cve_reference": summaries.cve_reference,
    "top_cvss_services": summaries.top_cvss_services,
    "filter_facets": explore.filter_facets,
    "alert_findings": explore.alert_findings,
}


@pytest.fixture(scope="module")
def records(spark, test_data_dir):
    return spark.read.parquet(f"{test_data_dir}/odd/scan_records.parquet")


@pytest.mark.parametrize("name", sorted(PER_SESSION))
def test_each_session_as_if_alone(spark, records, name):
    job = PER_SESSION[name]
    busiest = [r.session_id for r in records.groupBy("session_id").count().orderBy(F.desc("count"), "session_id").limit(3).collect()]
    together = job(records)
    for sid in busiest:
        alone = job(records.filter(F.col("session_id") == sid)).collect()
        assert same_rows(together.filter(F.col("session_id") == sid).collect(), alone)


def test_severity_counts_add_up(records):
    dist = summaries.severity_distribution(records).groupBy("session_id").agg(F.sum("findings").alias("n"))
    labelled = records.filter(F.col("severity").isin("Critical", "High", "Medium", "Low", "Informational"))
    counts = labelled.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    assert same_rows(dist.collect(), counts.collect())
