"""Physical plans: no Python in the hot path, filters reach the scan, the catalog is broadcast."""

from __future__ import annotations

import pytest

from exposcope.operators.summaries import host_service_heatmap
from exposcope.plans import queries as q

READ_ONLY = [
    name
    for name in dir(q)
    if not name.startswith("_")
    and callable(getattr(q, name))
    and getattr(getattr(q, name), "__module__", "") == q.__name__
]


def _plan(df) -> str:
    """The formatted physical plan, with full scan details."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, odd_dir, name):
    plan = _plan(getattr(q, name)(spark, odd_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def _pushed(plan: str) -> str:
    return plan.split("PushedFilters:")[1].split("\n")[0]


def test_filter_and_columns_reach_the_scan(spark, odd_dir):
    plan = _plan(q.findings_filter(spark, odd_dir))
    assert "EqualTo(service,ssh), GreaterThanOrEqual(risk_score,2.0)" in _pushed(plan)
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "record_id:bigint" in schema
    assert "categories" not in schema and "network" not in schema


def test_catalog_join_is_a_broadcast(spark, odd_dir):
    plan = _plan(q.service_lookup(spark, odd_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_not_a_full_sort(spark, odd_dir):
    plan = _plan(q.top_exposed_hosts(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan


def test_alert_filter_reaches_the_scan(spark, odd_dir):
    plan = _plan(q.alert_findings(spark, odd_dir))
    assert "In(severity, [Critical,High])" in _pushed(plan)


def test_heatmap_moves_no_grid(spark):
    records = spark.range(9).selectExpr("1 AS session_id", "string(id) AS ip", "string(id % 3) AS service", "1.0D AS risk_score")
    plan = host_service_heatmap(records)._jdf.queryExecution().executedPlan().toString()
    # The rows of the grid are made last: what is above them in the plan moves nothing.
    assert "Exchange" not in plan[: plan.index("Generate")]
