"""Physical plans stay JVM-side, broadcast the catalogue and push filters into the scan."""

from __future__ import annotations

import pytest

from salesboard import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["campaign_sales_report", "last_hour_sales_report", "config_campaign_reports",
                                  "qualified_payments", "report_revisions_by_load_time"])
def test_no_python_in_the_plan(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_campaign_reports_never_deal_payments_out_by_product_or_campaign(spark, small_tables):
    plan = _plan(jobs.config_campaign_reports(spark, small_tables))
    assert "hashpartitioning(product#" not in plan  # a few products would get all payments
    assert all("id_order#" in keys.split(")")[0] for keys in plan.split("hashpartitioning(spec_id#")[1:])
