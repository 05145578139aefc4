"""Work on campaigns is dealt out by order, to more tasks when there are more payments."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesboard import config, jobs
from salesboard.operators import campaign
from salesboard.plans.campaigns import campaign_specs
from salesboard.plans.refresh import snapshot_input
from salesboard.sources.tables import read_campaigns, read_payments, read_products


def _cohorts(spark, tables):
    return campaign.CampaignCohorts(read_payments(spark, tables), read_products(spark, tables),
                                    campaign_specs(read_campaigns(spark, tables)))


def test_tasks_grow_in_number_with_the_payments(spark, small_tables, monkeypatch):
    monkeypatch.setattr(campaign, "PAYMENTS_PER_TASK", 200)
    rows = _cohorts(spark, small_tables).rows_by_order().select("id_order", F.spark_partition_id().alias("task"))
    assert rows.groupBy("task").count().agg(F.max("count")).first()[0] < 4 * 200
    assert rows.groupBy("id_order").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


def test_reports_do_not_depend_on_the_number_of_tasks(spark, small_tables, monkeypatch):
    names = ("config_campaign_reports", "plan_completion_by_campaign", "payment_method_mix")
    found = lambda: [Counter(getattr(jobs, n)(spark, small_tables).collect()) for n in names]
    in_one_task = found()
    monkeypatch.setattr(campaign, "PAYMENTS_PER_TASK", 200)
    assert found() == in_one_task


def test_the_dashboard_input_is_summed_in_more_tasks_for_more_payments(spark, small_tables, monkeypatch):
    payments, products = read_payments(spark, small_tables), read_products(spark, small_tables)
    monkeypatch.setattr(campaign, "PAYMENTS_PER_TASK", 100)
    used, _ = snapshot_input(payments, products, config.DEFAULT_NOW)
    assert used.rdd.getNumPartitions() > payments.count() // 100
