"""Repaired payments, refunds and closing figures, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import shutil
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesboard import jobs
from salesboard.plans.books import match_refunds, net_campaign_reports, repair_payments
from salesboard.sources.tables import read_payment_feed, read_payments, read_products
from tests.ledger import Ledger, grouped, rows_of
from tests.sqlcheck import assert_same_rows, normalise

BOOK = ("id_order", "transaction_date", "product")


def repaired(payments, products):
    names = grouped(products, lambda p: p["product"])
    plain = lambda name: re.sub(r"\s+", " ", name.lower().strip())
    alike = grouped(names, plain)
    only = lambda rows, c: next(iter(values)) if len(values := {r[c] for r in rows} - {None}) == 1 else None
    for p in {p["payment_id"]: p for p in payments}.values():
        name, ts = p["product"], p["transaction_date"]
        if name is not None and name not in names and len(alike.get(plain(name), ())) == 1:
            name = alike[plain(name)][0]
        rows = names.get(name, [])
        problem = ("no_time" if ts is None else "future_time" if ts > p["loaded_at"] else "no_amount" if p["amt"] is None
                   else None if rows and len({r["category"] for r in rows} - {None}) < 2 else "ambiguous_product" if rows else "unknown_product")
        yield (p["payment_id"], (p["id_order"] or "").strip() or None, ts, name, only(rows, "category"), only(rows, "num_payments"),
               p["amt"], p["payment_method"], p["loaded_at"], problem)


def reversed_charges(payments):
    """Ids of reversed charges, and of refunds that reverse none."""
    rows = [p for p in {p["payment_id"]: p for p in payments}.values() if p["amt"] and all(p[c] is not None for c in BOOK)]
    groups, found, idle = grouped(rows, lambda p: (p["id_order"], p["product"], abs(p["amt"]))), set(), set()
    for part in groups.values():
        for refund in sorted((p for p in part if p["amt"] < 0), key=lambda p: (p["transaction_date"], p["payment_id"])):
            able = [(p["transaction_date"], p["payment_id"]) for p in part
                    if p["amt"] > 0 and p["payment_id"] not in found and p["transaction_date"] <= refund["transaction_date"]]
            (found if able else idle).add(max(able)[1] if able else refund["payment_id"])
    return found, idle


def net_reports(t):
    back, _ = reversed_charges(rows_of(t, "payments"))
    excluded = defaultdict(set)
    for e in rows_of(t, "order_exclusions"):
        excluded[e["campaign_id"]].add(e["id_order"].strip())
    for c in rows_of(t, "campaigns"):
        rows = Ledger(t, c["segment"], c["category"], c["min_amount"]).cohort(c["start_date"], c["end_date"], excluded[c["campaign_id"]])
        for bucket, part in [*grouped(rows, lambda r: r["transaction_date"].strftime("%Y-%m-%d")).items(), ("Total", rows)]:
            sums = [f(x) for x in (part, [r for r in part if r["payment_id"] in back])
                    for f in (lambda x: sum(r["sales"] for r in x), lambda x: sum((r["amt"] for r in x), Decimal(0)))]
            yield c["campaign_id"], bucket, *sums, sums[0] - sums[2], sums[1] - sums[3]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_repaired_payments(spark, request, tables):
    t = request.getfixturevalue(tables)
    found = jobs.repair_payments(spark, t)
    assert_same_rows(found.collect(), list(repaired(rows_of(t, "payments"), rows_of(t, "products"))), "repaired")
    again = repair_payments(found, read_products(spark, t).unionByName(read_products(spark, t)))
    assert_same_rows(again.collect(), found.collect(), "repaired twice")
    assert jobs.book_table(spark, t, "repaired_payments").read().where("problem is not null").count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_net_reports(spark, request, tables):
    t = request.getfixturevalue(tables)
    assert_same_rows(jobs.net_campaign_reports(spark, t).collect(), list(net_reports(t)), "net reports")


def test_net_reports_find_sales_once(spark, small_tables):
    plan = jobs.net_campaign_reports(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_net_reports_of_payments_without_an_id(spark):
    at, day = (lambda d: dt.datetime(2025, 7, d, 9)), dt.date
    rows = [(None, "a", at(1), "p", 50), (None, "a", at(1), "p", 50), (2, "a", at(2), "p", 30), (2, "a", at(2), "p", 30), (3, "a", at(3), "p", -30),  # made up
            (None, None, at(2), "p", 70), (None, "b", None, "p", 20), (5, "b", at(2), "p", 40), (6, "b", at(3), "p", -40)]
    payments = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], "payment_id long, id_order string, transaction_date timestamp_ntz, product string, amt decimal(18,2)")
    products = spark.createDataFrame([("p", "c", 1)], "product string, category string, num_payments int")
    campaigns = spark.createDataFrame([(1, "all", day(2025, 7, 1), day(2025, 7, 9), "c", Decimal(10)), (2, "all", day(2024, 7, 1), day(2024, 7, 9), "c", Decimal(10))],
                                      "campaign_id long, segment string, start_date date, end_date date, category string, min_amount decimal(18,2)")
    excluded = spark.createDataFrame([], "campaign_id long, id_order string")
    found = {tuple(r)[:2]: tuple(map(int, tuple(r)[2:])) for r in net_campaign_reports(payments, products, campaigns, excluded).collect()}
    assert found == {(1, "2025-07-01"): (1, 100, 0, 0, 1, 100), (1, "2025-07-02"): (0, 60, 0, 60, 0, 0), (1, "Total"): (1, 160, 0, 60, 1, 100), (2, "Total"): (0,) * 6}


def test_refunds_pair_up_with_the_latest_open_charge(spark):
    at = lambda minute: dt.datetime(2025, 7, 1, 9, minute)
    amounts = [-5, 5, 5, -5, 5, -5, -5, -5, 5, 5, -5]  # made up: more refunds than charges in between
    rows = [(i, "o", at(i // 2), "p", Decimal(a)) for i, a in enumerate(amounts)]
    rows += [(50, "o", at(0), "q", Decimal(5)), (51, "o", at(3), "p", Decimal(-7)), (52, None, at(3), "p", Decimal(-5))]
    schema = "payment_id long, id_order string, transaction_date timestamp_ntz, product string, amt decimal(18,2)"
    found = match_refunds(spark.createDataFrame(rows + rows[:3], schema)).collect()
    charges, idle = reversed_charges([dict(zip(("payment_id", *BOOK, "amt"), r)) for r in rows])
    assert {r.payment_id for r in found if r.amt > 0} == charges
    assert {r.payment_id for r in found if r.amt < 0} == idle


def test_closing_figures_ignore_repeated_rows(spark, odd_tables, tmp_path):
    for name in ("products", "campaigns", "order_exclusions"):
        shutil.copy(f"{odd_tables}/{name}.parquet", tmp_path)
    payments, feed = read_payments(spark, odd_tables), read_payment_feed(spark, odd_tables)
    payments.write.parquet(f"{tmp_path}/payments.parquet")
    feed.write.parquet(f"{tmp_path}/payment_feed.parquet")
    first = jobs.close_campaign_books(spark, str(tmp_path)).collect()
    feed.where("feed_offset % 5 = 0").withColumn("feed_offset", feed.feed_offset + 10**9).write.mode("append").parquet(f"{tmp_path}/payment_feed.parquet")
    assert normalise(jobs.close_campaign_books(spark, str(tmp_path)).collect()) == normalise(first)
    # The figures are the net reports over the repaired payments and a catalogue without repeats.
    book = tmp_path / "book"
    book.mkdir()
    for name in ("campaigns", "order_exclusions"):
        shutil.copy(f"{odd_tables}/{name}.parquet", book)
    merged = [r.asDict() for r in jobs.merge_feed_into_payments(spark, str(tmp_path)).collect()]
    columns = ("payment_id", "id_order", "transaction_date", "product", "category", "num_payments", "amt", "payment_method", "loaded_at", "problem")
    usable = [dict(zip(columns, r)) for r in repaired(merged, rows_of(odd_tables, "products")) if r[-1] is None]
    catalogue = {r["product"]: (r["product"], r["category"], r["num_payments"]) for r in usable}
    pq.write_table(spark.createDataFrame([tuple(r[c] for c in payments.columns) for r in usable], payments.schema).toArrow(), book / "payments.parquet")
    pq.write_table(spark.createDataFrame(list(catalogue.values()), "product string, category string, num_payments int").toArrow(), book / "products.parquet")
    assert_same_rows([tuple(r)[:8] for r in first if r.total_sales or r.bucket == "Total"], [r for r in net_reports(str(book)) if r[2] or r[1] == "Total"], "closing")
    reported = {(r.campaign_id, r.bucket): (r.total_sales, r.total_cash) for r in jobs.config_campaign_reports(spark, odd_tables).collect()}
    assert {(r.campaign_id, r.bucket): (r.reported_sales, r.reported_cash) for r in first if (r.campaign_id, r.bucket) in reported} == reported


def test_only_payments_with_a_refund_are_looked_at(spark, small_tables):
    plan = match_refunds(read_payments(spark, small_tables))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(payment_id#") == 1


def test_repaired_payments_are_written_once(spark, odd_tables):
    jobs.repair_payments(spark, odd_tables)
    parts = [jobs.book_table(spark, odd_tables, name).parts()[0] for name in ("repaired_payments", "payments_with_a_problem")]
    assert len({part.rsplit("/", 1)[0] for part in parts}) == 1
