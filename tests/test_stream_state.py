"""Streams keep every order's payments on disk, since history outgrows the executors' heap."""

from __future__ import annotations

import shutil

from salesboard import jobs
from salesboard.operators import campaign
from salesboard.sources.tables import read_payments, read_products
from salesboard.streaming import payments
from salesboard.streaming.payments import start_recent_sales
from salesboard.streaming.sources import payments_stream
from salesboard.streaming.state import PARTITIONS, STORE_SETTINGS


def test_orders_are_kept_on_disk_and_the_session_stays_as_it_was(spark, small_tables, tmp_path):
    query = start_recent_sales(payments_stream(spark, small_tables), read_products(spark, small_tables),
                               str(tmp_path / "state"), str(tmp_path / "checkpoint"), trigger={"availableNow": True})
    query.awaitTermination()
    stores = [store for progress in query.recentProgress for store in progress["stateOperators"]]
    assert stores and all(any(name.startswith("rocksdb") for name in store["customMetrics"]) for store in stores)
    assert all(spark.conf.get(name, None) is None for name in STORE_SETTINGS)


def test_a_longer_history_is_dealt_to_more_tasks(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(campaign, "PAYMENTS_PER_TASK", 200)
    shutil.copytree(small_tables, tmp_path / "tables")  # a folder of its own, so that the stream starts anew
    before, started = spark.conf.get(PARTITIONS), []
    start = payments.start_keyed

    def noted(*args):
        started.append(start(*args))
        return started[-1]

    monkeypatch.setattr(payments, "start_keyed", noted)
    changes = jobs.stream_report_changes(spark, str(tmp_path / "tables"))
    stored = read_payments(spark, small_tables).count()
    stores = [store for progress in started[0].recentProgress for store in progress["stateOperators"]]
    assert stores and all(store["numShufflePartitions"] > stored // 200 > int(before) for store in stores)
    assert changes.rdd.getNumPartitions() > changes.count() // 200
    assert spark.conf.get(PARTITIONS) == before
