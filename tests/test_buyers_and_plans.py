"""Buyer, payment-plan and restatement reports return what the plain-Python ledger works out."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from salesboard import jobs
from tests.ledger import Ledger, grouped, measures, rows_of
from tests.sqlcheck import assert_same_rows

MONTH = dt.timedelta(days=30)


def buyers_of(t):
    links = defaultdict(set)
    for link in rows_of(t, "order_buyers"):
        links[link["id_order"]].add(link["buyer_id"])
    return links


def sales(t):
    """(campaign, sale row) of every campaign's cohort, exclusions removed."""
    excluded = defaultdict(set)
    for e in rows_of(t, "order_exclusions"):
        excluded[e["campaign_id"]].add(e["id_order"].strip())
    for c in rows_of(t, "campaigns"):
        ledger = Ledger(t, c["segment"], c["category"], c["min_amount"])
        yield from ((c, ledger, row) for row in ledger.cohort(c["start_date"], c["end_date"], excluded[c["campaign_id"]]) if row["sales"])


def won_buyers(t):
    links, won = buyers_of(t), defaultdict(dict)
    for c, _, row in sales(t):
        for buyer in links[row["id_order"]]:
            own = won[c["campaign_id"]]
            own[buyer] = min(row["transaction_date"], own.get(buyer, row["transaction_date"]))
    return won


def renewals(t):
    links, won = buyers_of(t), won_buyers(t)
    for c in rows_of(t, "campaigns"):
        own, first = won[c["campaign_id"]], {}
        for row in Ledger(t, "renewal", c["category"], c["min_amount"]).rows:
            for buyer in links[row["id_order"]] if row["sales"] and row["transaction_date"] else ():
                if buyer in own and row["transaction_date"] > own[buyer]:
                    first[buyer] = min(row["transaction_date"], first.get(buyer, row["transaction_date"]))
        total = 0
        for month, bought in sorted(grouped(first.values(), lambda ts: ts.strftime("%Y-%m")).items()):
            total += len(bought)
            yield c["campaign_id"], month, len(own), len(bought), total / len(own)


def repeat_buyers(t):
    links, found = buyers_of(t), defaultdict(list)
    for c, _, row in sales(t):
        for buyer in links[row["id_order"]]:
            found[buyer].append((c, row))
    for buyer, bought in found.items():
        held = {c["campaign_id"]: c for c, _ in bought}
        if len(held) > 1:
            times = [row["transaction_date"] for _, row in bought]
            apart = any(a["end_date"] < b["start_date"] for a in held.values() for b in held.values())
            yield buyer, len(held), sorted(held), len({row["id_order"] for _, row in bought}), min(times), max(times), apart


def buyer_values(t):
    links, payments = buyers_of(t), {p["payment_id"]: p for p in rows_of(t, "payments")}
    until = max(p["loaded_at"] for p in payments.values())
    paid = defaultdict(list)
    for p in payments.values():
        for buyer in links[p["id_order"]] if p["transaction_date"] and p["amt"] is not None else ():
            paid[buyer].append(p)
    for campaign, won in won_buyers(t).items():
        value, n = 0.0, 0
        while counted := [b for b, at in won.items() if at + (n + 1) * MONTH <= until]:
            inside = {b: [p["amt"] for p in paid[b] if won[b] + n * MONTH <= p["transaction_date"] < won[b] + (n + 1) * MONTH] for b in counted}
            cash = sum((sum(x) for x in inside.values()), Decimal(0))
            value += float(cash) / len(counted)
            yield campaign, n, len(counted), sum(any(a > 0 for a in x) for x in inside.values()), cash, value
            n += 1


def completion(t):
    counts = defaultdict(lambda: [0, 0])
    for c, ledger, row in sales(t):
        if (row["num_payments"] or 0) > 1:
            if not hasattr(ledger, "paid"):
                ledger.paid = grouped(ledger.rows, lambda r: (r["id_order"], r["product"]))
            done = len({r["payment_id"] for r in ledger.paid[row["id_order"], row["product"]]}) >= row["num_payments"]
            found = counts[c["campaign_id"], row["num_payments"]]
            found[0], found[1] = found[0] + 1, found[1] + done
    return [(*key, orders, done, done / orders) for key, (orders, done) in counts.items()]


def unpaid(t):
    rows = [r for r in Ledger(t, "all").rows if r["id_order"] is not None and (r["num_payments"] or 0) > 1]
    months = defaultdict(lambda: [set(), 0, Decimal(0)])
    for plan, part in grouped(rows, lambda r: (r["id_order"], r["product"])).items():
        dated = [(r["transaction_date"], r["amt"]) for r in part if r["transaction_date"]]
        for k in range(len({r["payment_id"] for r in part}) + 1, max(r["num_payments"] for r in part) + 1) if dated else ():
            start, amount = min(dated)
            month = months[(start.date() + (k - 1) * MONTH).strftime("%Y-%m")]
            month[0].add(plan)
            month[1], month[2] = month[1] + 1, month[2] + amount
    return [(month, len(plans), count, cash) for month, (plans, count, cash) in months.items()]


EXPECTED = {
    "buyer_renewals_by_campaign": renewals,
    "repeat_buyers_across_campaigns": repeat_buyers,
    "buyer_value_by_month": buyer_values,
    "plan_completion_by_campaign": completion,
    "unpaid_instalments_by_month": unpaid,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_ledger(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    expected = list(EXPECTED[name](folder))
    assert expected
    assert_same_rows(getattr(jobs, name)(spark, folder).collect(), expected, name)


def test_days_restated_by_late_payments(spark, small_tables):
    clock = sorted((r.local_now, r.run_id) for r in jobs.refresh_run_clock(spark, small_tables).collect())
    latest = min(run for run in clock if run[0] == clock[-1][0])
    expected = []
    for c in rows_of(small_tables, "campaigns"):
        shown = {}
        for day in (c["start_date"] + dt.timedelta(days=i) for i in range((c["end_date"] - c["start_date"]).days + 1)):
            first = next((run for run in clock if run[0].date() > day), None)
            values = []
            for now, _ in (first, latest) if first else ():
                if now not in shown:
                    rows = Ledger(small_tables, c["segment"], c["category"], c["min_amount"], loaded_by=now).cohort(c["start_date"], c["end_date"])
                    shown[now] = grouped(rows, lambda r: r["transaction_date"].date())
                values += measures(shown[now].get(day, []))
            if first:
                expected.append((c["campaign_id"], day, first[1], latest[1], *values))
    assert_same_rows(jobs.campaign_day_restatement(spark, small_tables).collect(), expected, "restatement")
