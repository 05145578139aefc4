"""Streams over tables that Spark wrote as folders, with late rows and a restart."""

from __future__ import annotations

import shutil

import pytest

from salesboard import jobs
from salesboard.sources.tables import read_payment_feed, read_payments
from tests.sqlcheck import assert_same_rows

BATCH = {
    "stream_first_payments": "order_first_payments",
    "stream_campaign_sales": "campaign_sales_report",
    "stream_config_campaign_reports": "config_campaign_reports",
    "stream_recent_sales": "last_hour_sales_report",
    "stream_dashboard_refresh": "dashboard_refresh",
    "stream_ingest_payment_feed": "ingest_payment_feed",
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_stream_over_folders_equals_batch(spark, small_tables, tmp_path, name):
    tables = tmp_path / "tables"
    tables.mkdir()
    for other in ("products", "campaigns", "order_exclusions"):
        shutil.copy(f"{small_tables}/{other}.parquet", tables)
    payments, feed = read_payments(spark, small_tables), read_payment_feed(spark, small_tables)
    for late in (False, True):  # the later run continues from where the first one stopped
        payments.where((payments.payment_id % 3 == 0) == late).repartition(2).write.mode("append").parquet(f"{tables}/payments.parquet")
        feed.where((feed.feed_offset % 3 == 0) == late).repartition(2).write.mode("append").parquet(f"{tables}/payment_feed.parquet")
        found = getattr(jobs, name)(spark, str(tables)).collect()
    assert_same_rows(found, getattr(jobs, BATCH[name])(spark, str(tables)).collect(), name)
