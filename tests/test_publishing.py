"""Loaders refuse bad schemas; publishing one report keeps the others."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from salesboard import config, jobs
from salesboard.functions.timefn import wall_clock_of
from salesboard.plans import refresh
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import SchemaMismatch, read_payments, read_products


def test_loader_job_fails_on_a_lossy_stored_type(spark, small_tables, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(os.path.join(small_tables, "products.parquet"), folder / "products.parquet")
    bad = read_payments(spark, small_tables).withColumn("amt", F.col("amt").cast("double"))
    bad.coalesce(1).write.parquet(str(folder / "payments.parquet"))
    with pytest.raises(SchemaMismatch, match="amt"):
        jobs.load_payments(spark, str(folder))
    with pytest.raises(SchemaMismatch):
        jobs.campaign_sales_report(spark, str(folder))


def test_publishing_one_report_keeps_the_others(spark, small_tables, tmp_path):
    pay, prod = read_payments(spark, small_tables), read_products(spark, small_tables)
    snapshot = CommittedTable(spark, str(tmp_path / "snapshot"))
    first = refresh.dashboard_refresh(pay, prod, config.default_now_utc(), snapshot).collect()
    later = config.default_now_utc() + dt.timedelta(minutes=5)
    published = refresh.publish_report(pay, prod, "last_hour", later, snapshot).collect()
    assert {r["report"] for r in published} == {"last_hour"}
    assert {r["last_update"] for r in published} == {"07/30/2025, 23:35:30"}
    after = refresh.read_snapshot(snapshot).collect()
    untouched = sorted(tuple(r) for r in first if r["report"] != "last_hour")
    assert sorted(tuple(r) for r in after if r["report"] != "last_hour") == untouched
    assert sorted(tuple(r) for r in after if r["report"] == "last_hour") == sorted(tuple(r) for r in published)
    with pytest.raises(ValueError):
        refresh.publish_report(pay, prod, "weekly", later, snapshot)


def test_reduced_snapshot_gives_the_same_reports(spark, odd_tables):
    pay, prod = read_payments(spark, odd_tables), read_products(spark, odd_tables)
    now = wall_clock_of(config.default_now_utc(), config.ZONE)
    reduced, catalogue = refresh.snapshot_input(pay, prod, now)
    rows = lambda *tables: sorted(map(tuple, refresh.dashboard_reports(*tables, now).collect()), key=str)
    assert rows(reduced, catalogue) == rows(pay, prod)
    assert reduced.count() < pay.count()


def test_snapshot_keeps_only_the_time_of_earlier_payments(spark, odd_tables):
    now = wall_clock_of(config.default_now_utc(), config.ZONE)
    reduced, _ = refresh.snapshot_input(read_payments(spark, odd_tables), read_products(spark, odd_tables), now)
    earlier = reduced.where("payment_id is null")
    assert not earlier.isEmpty() and earlier.where("loaded_at is not null").isEmpty()
