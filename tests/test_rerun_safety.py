"""Jobs that write can be run again, or resumed, without changing their result."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from salesboard import jobs
from salesboard.plans import feed, publishing, refresh
from salesboard.sources.storage import CommitConflict, CommittedTable
from salesboard.sources.tables import read_payment_feed, read_payments, read_refresh_runs
from tests.sqlcheck import normalise


def test_merge_is_idempotent(spark, small_tables, tmp_path):
    payments = read_payments(spark, small_tables)
    typed = feed.typed_payments(feed.parse_messages(read_payment_feed(spark, small_tables)))
    table = CommittedTable(spark, str(tmp_path / "merged"))
    first = normalise(feed.merge_missing(payments, typed, table).collect())
    parts_after_first = table.parts()
    second = normalise(feed.merge_missing(payments, typed, table).collect())
    assert first == second
    assert table.parts() == parts_after_first  # nothing new was committed
    inserted = len(first) - payments.count()
    assert inserted == feed.missing_feed_payments(payments, typed).count() > 0
    assert len({r[0] for r in first}) == payments.select("payment_id").distinct().count() + inserted


def test_uncommitted_part_is_invisible(spark, small_tables, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"))
    rows = read_payments(spark, small_tables).limit(10)
    table.replace(rows)
    # A writer that stopped after writing its part but before committing it.
    rows.write.parquet(str(tmp_path / "t" / "parts" / "stopped-run"))
    assert table.read().count() == 10
    table.append(rows)
    assert table.read().count() == 20
    table.replace(rows.limit(3))
    assert table.read().count() == 3


def test_commits_have_one_order_whatever_the_clocks_say(spark, tmp_path, monkeypatch):
    names = iter(f"{clock}-{i}" for i, clock in enumerate(("2030", "1999", "2010", "1970")))
    monkeypatch.setattr("salesboard.sources.storage.run_token", lambda: next(names))
    slow, fast = (CommittedTable(spark, str(tmp_path / "t")) for _ in range(2))
    fast.replace(spark.range(1))
    slow.replace(spark.range(2))  # its clock is far behind, but it comes second
    assert fast.read().count() == 2
    with pytest.raises(CommitConflict):
        fast.append(spark.range(3), after=1)
    slow.append(spark.range(4), after=2)
    assert (fast.read().count(), fast.version()) == (6, 3)


def test_writers_at_once_lose_and_repeat_nothing(spark, tmp_path):
    store = CommittedTable(spark, str(tmp_path / "t"))
    labels = [publishing.refresh_label(i, i) for i in range(60)]

    def work(seed):
        writer = publishing.RefreshWriter(store)
        return {label: writer.publish("part", label) for label in random.Random(seed).sample(labels, len(labels))}

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(work, range(4)))
    assert sorted(found[0].values()) == list(range(1, 61)) and all(f == found[0] for f in found)


def test_published_refreshes_are_those_of_the_history(spark, small_tables, tmp_path):
    history = jobs.dashboard_history_backfill(spark, small_tables)
    runs = read_refresh_runs(spark, small_tables)
    few = runs.where("run_id % 60 = 0 or run_id > 715")
    store = CommittedTable(spark, str(tmp_path / "store"))
    history = history.join(few.select("run_id"), "run_id", "left_semi")
    newest_last = few.where("run_id > 700")
    publishing.publish_refreshes(history.where("run_id > 700"), newest_last, store)
    publishing.publish_refreshes(history, few, store)  # older refreshes come late
    publishing.publish_refreshes(history, few, store)
    found = publishing.published_refreshes(store).collect()
    assert sorted(r.commit_number for r in found) == list(range(1, few.count() + 1))
    current = max(few.collect(), key=lambda r: (r.requested_at, r.run_id)).run_id
    assert [r.run_id for r in found if r.is_current] == [current]
    totals = history.groupBy("run_id").agg(
        F.count("*"), *(F.max(F.expr(f"case when report = 'campaign' and bucket = 'Total' then {m} end")) for m in ("total_sales", "total_cash")))
    assert normalise((r.run_id, r.snapshot_rows, r.total_sales, r.total_cash) for r in found) == normalise(totals.collect())
    shown = publishing.current_refresh(store).collect()
    assert normalise(shown) == normalise(history.where(F.col("run_id") == current).select(*refresh.SNAPSHOT_COLUMNS).collect())
