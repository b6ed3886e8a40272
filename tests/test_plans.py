"""Plan checks: no Python UDFs, no cartesian products, date filters pushed
into the scan, and per-task top-n before the country shuffle."""

from __future__ import annotations

import pytest

from shopsignals.plans import reports

RUNNERS = [
    name for name in dir(reports)
    if not name.startswith("_") and getattr(getattr(reports, name), "__module__", "") == reports.__name__
]
SKIP = {"shared_ip_customer_groups_report", "churn_model_report", "rfm_clusters_report",
        "fraud_anomaly_scores_report", "product_demand_forecast_report"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(RUNNERS) - SKIP))
def test_no_python_udf_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_date_filter_reaches_scan(spark, sf001):
    plan = _plan(reports.customer_spending_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_login_window_reaches_scan(spark, sf001):
    plan = _plan(reports.suspicious_logins_report(spark, sf001))
    assert "GreaterThanOrEqual(login_date" in plan


def test_top_spenders_limits_before_shuffle(spark, sf001):
    plan = reports.top_spenders_report(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.customer_spending_report(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:timestamp,total_amount:double>" in plan


GLOBAL_TOTALS = {"approx_top_products_report", "raw_quality_report"}
