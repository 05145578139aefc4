"""Streams equal their batch versions, whatever the arrival order, batch sizes or restarts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesboard import config
from salesboard.operators.payments import order_first_payments, qualify
from salesboard.plans import reports
from salesboard.plans.feed import parse_messages, typed_payments
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import read_payment_feed, read_payments, read_products
from salesboard.streaming import feed as feed_stream
from salesboard.streaming import payments as streams
from salesboard.streaming.sources import payment_feed_stream, payments_stream
from salesboard.streaming.state import BatchParts
from tests.sqlcheck import assert_same_rows

ONCE = {"availableNow": True}


def _split(src: str, dst: str, name: str, pieces: int, shuffle: bool) -> list[str]:
    """Write ``name`` as ``pieces`` files; shuffled rows make earlier payments arrive later."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows) if shuffle else np.arange(table.num_rows)
    paths = []
    for i, idx in enumerate(np.array_split(order, pieces)):
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arriving(tmp_path, small_tables):
    """A folder where payment files arrive in two waves; returns (folder, second_wave_mover)."""
    staging, live = tmp_path / "staging", tmp_path / "live"
    staging.mkdir()
    live.mkdir()
    files = _split(small_tables, str(staging), "payments", 5, shuffle=True)
    for f in files[:2]:
        os.rename(f, live / os.path.basename(f))

    def second_wave():
        for f in files[2:]:
            os.rename(f, live / os.path.basename(f))

    return str(live), second_wave


def _run(query):
    query.awaitTermination()


def test_first_payments_stream_equals_batch(spark, small_tables, tmp_path, arriving):
    folder, second_wave = arriving
    products = read_products(spark, small_tables)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _run(streams.start_first_payments(payments_stream(spark, folder, max_files=1), products, state, ckpt,
                                      trigger=ONCE, compact_every=2))
    second_wave()  # the stream stopped; new files arrive; it restarts from its checkpoint
    _run(streams.start_first_payments(payments_stream(spark, folder, max_files=1), products, state, ckpt,
                                      trigger=ONCE, compact_every=2))
    assert streams.first_payment_parts(spark, state).compacted.latest_label() == "3"
    got = streams.read_first_payments(spark, state).collect()
    rows = qualify(read_payments(spark, small_tables), products, category=config.CATEGORY,
                   min_amount=config.MIN_AMOUNT, segment="new")
    assert_same_rows(got, order_first_payments(rows).collect(), "first payments")


@pytest.mark.parametrize("segment", ["new", "renewal"])
def test_campaign_stream_equals_batch(spark, small_tables, tmp_path, arriving, segment):
    folder, second_wave = arriving
    products = read_products(spark, small_tables)
    spec, excluded = streams.single_campaign_spec(segment)
    exclusions = None
    if excluded:
        from salesboard.operators.campaign import exclusion_list

        exclusions = exclusion_list(spark, list(excluded), 0)
    published = CommittedTable(spark, str(tmp_path / "published"))

    def run():
        _run(streams.start_campaign_reports(payments_stream(spark, folder, max_files=2), products, [spec],
                                            str(tmp_path / "parts"), published, str(tmp_path / "ckpt"),
                                            trigger=ONCE, exclusions=exclusions, compact_every=2))

    run()
    second_wave()
    run()
    got = streams.read_campaign_reports(published).collect()
    pay = read_payments(spark, small_tables)
    if segment == "new":
        expected = reports.campaign_sales(pay, products)
    else:
        expected = reports.renewal_sales(pay, products)
    assert [tuple(r) for r in got] == [tuple(r) for r in expected.collect()]


def test_recent_sales_stream_applies_bound_when_read(spark, small_tables, tmp_path, arriving):
    folder, second_wave = arriving
    products = read_products(spark, small_tables)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _run(streams.start_recent_sales(payments_stream(spark, folder, max_files=1), products, state, ckpt,
                                    trigger=ONCE))
    second_wave()
    _run(streams.start_recent_sales(payments_stream(spark, folder, max_files=1), products, state, ckpt,
                                    trigger=ONCE))
    pay = read_payments(spark, small_tables)
    for now in (config.DEFAULT_NOW, config.DEFAULT_NOW.replace(hour=12)):
        got = streams.read_recent_sales(spark, state, now).collect()
        expected = reports.last_hour_sales(pay, products, now=now).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_replayed_batch_replaces_its_own_part(spark, small_tables, tmp_path):
    parts = BatchParts(spark, str(tmp_path / "parts"), streams.PAYMENT_ROWS)
    pay = read_payments(spark, small_tables).limit(50)
    parts.write(pay, 0)
    parts.write(pay, 1)
    parts.write(pay, 1)  # the same micro-batch run again after a failure
    assert parts.read().count() == 100
    parts.compact(1)
    parts.write(pay, 2)
    parts.write(pay, 2)
    assert parts.read().count() == 150
    assert parts.read(before_batch=2).count() == 100
    assert parts.read(before_batch=1).count() == 50


def test_feed_stream_equals_batch(spark, small_tables, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    _split(small_tables, str(folder), "payment_feed", 4, shuffle=False)
    tables = feed_stream.FeedTables(spark, str(tmp_path / "state"))
    _run(feed_stream.start_feed_ingest(payment_feed_stream(spark, str(folder), max_files=1), tables,
                                       str(tmp_path / "ckpt"), trigger=ONCE, compact_every=2))
    messages = parse_messages(read_payment_feed(spark, small_tables))
    assert_same_rows(tables.payments().collect(), typed_payments(messages).collect(), "typed feed")
    columns = ("feed_offset", "received_at", "topic_partition", "payload", "reason")
    assert_same_rows(tables.quarantine().collect(), messages.where("reason is not null").select(*columns).collect(), "quarantine")
