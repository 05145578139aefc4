"""Signed changes add up to the report at every moment, in batches of any kind and over restarts."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesboard import jobs
from salesboard.sources.tables import read_payments
from tests.ledger import Ledger, grouped, measures, rows_of
from tests.sqlcheck import assert_same_rows


def day_values(tables, campaign, loaded_by):
    ledger = Ledger(tables, campaign["segment"], campaign["category"], campaign["min_amount"], loaded_by=loaded_by)
    rows = ledger.cohort(campaign["start_date"], campaign["end_date"])
    return {(campaign["campaign_id"], day): measures(part) for day, part in grouped(rows, lambda r: r["transaction_date"].date()).items()}


def copy_tables(source, folder, *names):
    for name in names:
        shutil.copy(f"{source}/{name}.parquet", folder)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_changes_add_up_to_the_report_at_any_time(spark, request, tmp_path, tables):
    source = request.getfixturevalue(tables)
    copy_tables(source, tmp_path, "products", "campaigns")
    payments = read_payments(spark, source)
    for late in (2, 0, 1):  # not in the order of loading; each run continues the one before
        payments.where(payments.payment_id % 3 == late).repartition(2).write.mode("append").parquet(f"{tmp_path}/payments.parquet")
        found = jobs.stream_report_changes(spark, str(tmp_path)).collect()
    assert len({tuple(r)[:3] for r in found}) == len(found)
    assert all(any(tuple(r)[3:]) for r in found)
    loaded = sorted({r["loaded_at"] for r in rows_of(source, "payments")})
    for by in (loaded[len(loaded) // 3], dt.datetime(2025, 7, 29, 12), loaded[-1]):
        sums = {}
        for r in found:
            if r["loaded_at"] <= by:
                key = (r["campaign_id"], r["day"])
                sums[key] = tuple(a + b for a, b in zip(sums.get(key, (0,) * 6), tuple(r)[3:]))
        expected = {}
        for campaign in rows_of(source, "campaigns"):
            expected |= day_values(source, campaign, by)
        assert {key: value for key, value in sums.items() if any(value)} == expected


def test_campaign_stream_follows_its_campaigns_over_a_restart(spark, small_tables, tmp_path):
    copy_tables(small_tables, tmp_path, "products", "order_exclusions")
    campaigns = pq.read_table(f"{small_tables}/campaigns.parquet")
    payments = read_payments(spark, small_tables)
    for late, rows in ((False, campaigns.slice(2)), (True, pa.concat_tables([campaigns.slice(3), campaigns.slice(0, 3)]))):
        pq.write_table(rows, f"{tmp_path}/campaigns.parquet")
        payments.where((payments.payment_id % 3 == 0) == late).write.mode("append").parquet(f"{tmp_path}/payments.parquet")
        found = jobs.stream_config_campaign_reports(spark, str(tmp_path))
    assert_same_rows(found.collect(), jobs.config_campaign_reports(spark, str(tmp_path)).collect(), "moved and added campaigns")
