"""The live dashboard equals one refresh over the merged payments, and refreshes without new messages."""

from __future__ import annotations

import datetime as dt
import shutil
import time

from salesboard import config, jobs
from salesboard.plans import refresh
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import read_payment_feed, read_payments, read_products
from salesboard.streaming.live import LiveDashboard, with_clock
from salesboard.streaming.sources import payment_feed_stream


def split_feed(spark, source, folder, late):
    feed = read_payment_feed(spark, source)
    feed.where((feed.feed_offset % 3 == 0) == late).repartition(2).write.mode("append").parquet(f"{folder}/payment_feed.parquet")


def test_live_dashboard_equals_a_refresh_over_merged_payments(spark, odd_tables, tmp_path):
    for name in ("payments", "products"):
        shutil.copy(f"{odd_tables}/{name}.parquet", tmp_path)
    for late in (False, True):  # the later run continues from where the first one stopped
        split_feed(spark, odd_tables, tmp_path, late)
        found = jobs.stream_live_dashboard(spark, str(tmp_path)).collect()
    merged = jobs.merge_feed_into_payments(spark, odd_tables)
    snapshot = CommittedTable(spark, str(tmp_path / "snapshot"))
    assert found == refresh.dashboard_refresh(merged, read_products(spark, odd_tables), config.default_now_utc(), snapshot).collect()


def test_it_refreshes_without_new_messages(spark, small_tables, tmp_path):
    split_feed(spark, small_tables, tmp_path, True)
    start = config.default_now_utc()
    moments = iter(start + dt.timedelta(minutes=i) for i in range(1000))
    board = LiveDashboard(read_payments(spark, small_tables), read_products(spark, small_tables), str(tmp_path / "board"), start)
    query = board.start(with_clock(payment_feed_stream(spark, str(tmp_path))), str(tmp_path / "checkpoint"),
                        trigger={"processingTime": "1 second"}, clock=lambda: next(moments))
    give_up = time.monotonic() + 240
    while len(query.recentProgress) < 4 and query.isActive and time.monotonic() < give_up:
        time.sleep(0.5)
    query.stop()
    assert query.exception() is None and len(query.recentProgress) >= 4
    stamps = {r.last_update for r in refresh.read_snapshot(board.published).select("last_update").distinct().collect()}
    assert len(stamps) == 1 and stamps.pop() >= "07/30/2025, 23:32:30"
