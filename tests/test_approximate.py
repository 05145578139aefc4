"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesboard import config, jobs
from salesboard.functions.timefn import day_of, elapsed_seconds_fraction, hour_of
from salesboard.operators.payments import qualify
from salesboard.plans.campaigns import _cohorts
from salesboard.plans.feed import parse_messages
from salesboard.sources.tables import (
    read_campaigns,
    read_order_exclusions,
    read_payment_feed,
    read_payments,
    read_products,
)


def _rank_ok(values, answer, q):
    """``answer`` is a value whose 1-based position in sorted ``values`` lies within 0.01 n of q n.

    For small groups q n can fall between two positions by more than 0.01 n
    (n = 10, q = 0.95 gives 9.5), where no value can qualify; there the
    nearest position (within one) is the best any answer can do.
    """
    n = len(values)
    s = sorted(values)
    positions = [i + 1 for i, v in enumerate(s) if v == answer]
    return any(abs(p - q * n) <= max(0.01 * n, 1.0) + 1e-9 for p in positions)


def _nearest_rank(values, answer, q):
    """``answer`` stands within 0.01 n of position q n, or at the nearest position where none is that close."""
    target, n = q * len(values), len(values)
    nearest = min(abs(p - target) for p in range(1, n + 1))
    return any(v == answer and abs(p - target) <= max(0.01 * n, nearest) + 1e-9 for p, v in enumerate(sorted(values), 1))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_daily_active_orders_within_bounds(spark, request, tables):
    src = request.getfixturevalue(tables)
    got = {r["day"]: r for r in jobs.approx_daily_active_orders(spark, src).collect()}
    rows = qualify(read_payments(spark, src), read_products(spark, src), category=config.CATEGORY,
                   min_amount=config.MIN_AMOUNT, segment="all", row_filter=F.col("transaction_date").isNotNull())
    exact = {r["day"]: r for r in rows.groupBy(day_of(F.col("transaction_date")).alias("day"))
             .agg(F.count("*").alias("n"), F.count_distinct("id_order").alias("d")).collect()}
    assert set(got) == set(exact)
    errors = []
    for day, e in exact.items():
        assert got[day]["payments"] == e["n"]
        if e["d"]:
            err = abs(got[day]["orders_estimate"] - e["d"]) / e["d"]
            assert err <= 0.10
            errors.append(err)
    assert sum(errors) / max(len(errors), 1) <= 0.03


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_sale_amount_quantiles_within_bounds(spark, request, tables):
    src = request.getfixturevalue(tables)
    got = {r["campaign_id"]: r for r in jobs.approx_sale_amount_quantiles(spark, src).collect()}
    cohorts = _cohorts(read_payments(spark, src), read_products(spark, src), read_campaigns(spark, src),
                       read_order_exclusions(spark, src))
    amounts: dict = {}
    for r in cohorts.cohort().select("report_id", F.col("sale.amt").alias("amt")).collect():
        amounts.setdefault(r["report_id"], []).append(r["amt"])
    for cid, row in got.items():
        values = amounts.get(cid, [])
        assert row["sales"] == len(values)
        if not values:
            assert row["p50"] is None and row["p90"] is None
            continue
        assert _rank_ok(values, row["p50"], 0.5)
        assert _rank_ok(values, row["p90"], 0.9)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_feed_latency_quantiles_within_bounds(spark, request, tables):
    src = request.getfixturevalue(tables)
    got = {r["hour"]: r for r in jobs.approx_feed_latency_quantiles(spark, src).collect()}
    m = parse_messages(read_payment_feed(spark, src)).where("reason is null and transaction_date is not null")
    lat: dict = {}
    for r in m.select(hour_of(F.col("received_at")).alias("h"),
                      elapsed_seconds_fraction(F.col("transaction_date"), F.col("received_at")).alias("l")).collect():
        lat.setdefault(r["h"], []).append(r["l"])
    assert set(got) == set(lat)
    for h, row in got.items():
        assert row["messages"] == len(lat[h])
        assert _nearest_rank(lat[h], row["p50_seconds"], 0.5) and _nearest_rank(lat[h], row["p95_seconds"], 0.95)
        assert not math.isnan(row["p50_seconds"])
