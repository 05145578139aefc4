"""Checkout messages as they must be read. All payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesboard import jobs
from salesboard.plans.feed import merge_missing, parse_messages, typed_payments
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import PAYMENTS, struct_of

FEED = "feed_offset long, received_at timestamp_ntz, payload string"
# payload, reason, amount, local time
MESSAGES = [
    ('{"payment_id":5,"amt":12345678.9}', None, Decimal("12345678.90"), None),
    ('\t{"payment_id":5,"amt":1.00499999999999}\n', None, Decimal("1.00"), None),
    ('{"payment_id":5,"amt":"-$1,234.50"}', None, Decimal("-1234.50"), None),
    ('{"payment_id":5,"amt":null,"amount":3}', None, None, None),
    ('{"payment_id":5,"amount":3}', None, Decimal("3.00"), None),
    ('{"payment_id":5,"transaction_date":1753777709000}', None, None, dt.datetime(2025, 7, 29, 1, 28, 29)),
    ('{"payment_id":5,"transaction_date":"1753777709000"}', "bad_time", None, None),
    ('{"payment_id":5,"transaction_date":"2025-07-29 01:28:29\\n"}', "bad_time", None, None),
    ('{"payment_id":5,"amt":1e7}', None, Decimal("10000000.00"), None),
    ('{"payment_id":5,"amt":-2.5E-1}', None, Decimal("-0.25"), None),
    ('{"payment_id":5,"amt":"1e7"}', "bad_amount", None, None),
    ('{"payment_id":5,"amt":"12.00\\n"}', "bad_amount", None, None),
    ('{"payment_id":5,"amt":true}', "bad_amount", None, None),
    ('{"payment_id":5,"amt":[1]}', "bad_amount", None, None),
    ('{"payment_id":5,"amt":"N/A"}', "bad_amount", None, None),
    ('{"payment_id":"5"}', "no_payment_id", None, None),
    ("{'payment_id':5}", "not_json", None, None),
    ('{"payment_id":5} {"payment_id":6}', "not_json", None, None),
    ('{"payment_id":5} trailing}', "not_json", None, None),
    ("[1]", "not_json", None, None),
    (None, "not_json", None, None),
]


def test_messages_are_read_by_their_json_types(spark):
    rows = spark.createDataFrame([(i, None, m[0]) for i, m in enumerate(MESSAGES)], FEED)
    found = parse_messages(rows).orderBy("feed_offset").collect()
    assert [(r.payload, r.reason, r.amt, r.transaction_date) for r in found] == MESSAGES


def test_java_compiles_the_parser_and_it_parses_a_payload_twice_at_most(spark):
    found = parse_messages(spark.createDataFrame([], FEED))._jdf.queryExecution()
    code = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenString(found.executedPlan())
    assert max(int(part.split(";")[0]) for part in code.split("maxMethodCodeSize:")[1:]) <= 8000
    assert found.optimizedPlan().toString().count("parseJson(") == 2


def test_quarantine_can_be_read_back(spark, small_tables):
    jobs.ingest_payment_feed(spark, small_tables)
    rejected = {r.reason: r.messages for r in jobs.feed_quarantine_summary(spark, small_tables).collect()}
    stored = jobs.quarantine_table(spark, small_tables).read().groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in stored} == rejected


def test_a_merged_payment_gives_way_to_the_loaded_one(spark, tmp_path):
    feed = spark.createDataFrame([(1, dt.datetime(2025, 7, 30), '{"payment_id":5,"amt":20}')], FEED)
    typed, inserted = typed_payments(parse_messages(feed)), CommittedTable(spark, str(tmp_path / "merged"))
    empty = spark.createDataFrame([], struct_of(PAYMENTS))
    merged = merge_missing(empty, typed, inserted)
    assert [r.payment_id for r in merged.collect()] == [5]
    assert merge_missing(merged.withColumn("memo", merged.payment_method).select(*empty.columns), typed, inserted).count() == 1


@pytest.mark.parametrize("first, second", [("campaign", "renewal"), ("renewal", "campaign")])
def test_two_publishers_keep_both_reports(spark, small_tables, tmp_path, monkeypatch, first, second):
    """The second publisher works through while the first is between computing and committing."""
    from salesboard import config
    from salesboard.plans import refresh
    from salesboard.sources.tables import read_payments, read_products

    tables = read_payments(spark, small_tables), read_products(spark, small_tables)
    snapshot, other = CommittedTable(spark, str(tmp_path / "s")), CommittedTable(spark, str(tmp_path / "s"))
    append = snapshot.append

    def interrupted(rows, label=None):
        refresh.publish_report(*tables, second, config.default_now_utc(), other)
        return append(rows, label)

    monkeypatch.setattr(snapshot, "append", interrupted)
    refresh.publish_report(*tables, first, config.default_now_utc(), snapshot)
    assert {r.report for r in refresh.read_snapshot(snapshot).collect()} == {first, second}
