"""Campaign scorecards, breakdowns and replays of past refreshes, against the plain-Python ledger."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from salesboard import config, jobs
from tests.ledger import Ledger, grouped, measures, report, rows_of
from tests.sqlcheck import assert_same_rows
from tests.test_jobs_match_ledger import CURRENT, PRIOR, RENEWAL, aligned, midnight

HOUR = dt.timedelta(hours=1)


def cash(rows):
    return sum((r["amt"] for r in rows), Decimal(0))


def sold(rows):
    return sum(r["sales"] for r in rows)


class Campaign:
    """A configured campaign with the rows that its report counts, before and after exclusions."""

    def __init__(self, tables, row, excluded):
        self.id, self.start, self.end, self.prior, self.least = row["campaign_id"], row["start_date"], row["end_date"], row["prior_campaign_id"], row["min_amount"]
        self.ledger = Ledger(tables, row["segment"], row["category"], row["min_amount"])
        self.all_rows = self.ledger.cohort(self.start, self.end)
        self.excluded = excluded
        self.rows = [r for r in self.all_rows if r["id_order"] not in excluded]
        self.days = (self.end - self.start).days + 1


def campaigns_of(tables):
    excluded = defaultdict(set)
    for e in rows_of(tables, "order_exclusions"):
        excluded[e["campaign_id"]].add(e["id_order"].strip())
    return {row["campaign_id"]: Campaign(tables, row, excluded[row["campaign_id"]]) for row in rows_of(tables, "campaigns")}


def with_prior(tables):
    known = campaigns_of(tables)
    return [(c, known[c.prior]) for c in known.values() if c.prior in known]


def plan_mix(t):
    for c in campaigns_of(t).values():
        pif, _, pp, _, total, money = measures(c.rows)
        yield c.id, pif, pp, total - pif - pp, total, money, float(money) / total if total else None


def exclusion_effect(t):
    for c in campaigns_of(t).values():
        gone = [r for r in c.all_rows if r["id_order"] in c.excluded]
        yield c.id, len({r["id_order"] for r in gone}), sold(gone), cash(gone)


def versus_prior(t):
    for pair in with_prior(t):
        for n in range(max(c.days for c in pair)):
            days = [c.start + dt.timedelta(days=n) if n < c.days else None for c in pair]
            rows = [[r for r in c.rows if r["transaction_date"].date() == day] for c, day in zip(pair, days)]
            yield pair[0].id, n + 1, *days, *(f(part) for part in rows for f in (sold, cash))


def pacing(t):
    for pair in with_prior(t):
        for h in range(24 * pair[0].days):
            rows = [[r for r in c.rows if r["transaction_date"] < midnight(c.start) + (h + 1) * HOUR] for c in pair]
            yield pair[0].id, h, *(f(part) for part in rows for f in (sold, cash))


def followthrough(t):
    for c in campaigns_of(t).values():
        orders = grouped(c.ledger.rows, lambda r: r["id_order"])
        for sale in c.rows:
            if sale["sales"] and (sale["num_payments"] or 0) > 1:
                rows = orders[sale["id_order"]]
                last = max(r["transaction_date"] for r in rows if r["transaction_date"])
                yield c.id, sale["id_order"], sale["num_payments"], len(rows), cash(rows), last, len(rows) >= sale["num_payments"]


def refunds(t):
    payments = [p for p in rows_of(t, "payments") if p["amt"] is not None]
    for c in campaigns_of(t).values():
        orders = {r["id_order"] for r in c.rows}
        own = [p for p in payments if p["id_order"] in orders]
        back = [p for p in own if p["amt"] < 0]
        yield c.id, len(orders), len({p["id_order"] for p in back}), cash(back), sum(0 <= p["amt"] <= c.least for p in own)


def categories(t):
    for category in {p["category"] for p in rows_of(t, "products")}:
        yield category, *measures(Ledger(t, "all", category).cohort(*CURRENT))


def both_segments(t):
    new, renewed = (grouped(Ledger(t, s).cohort(*days), lambda r: r["id_order"]) for s, days in (("new", CURRENT), ("renewal", RENEWAL)))
    sale_at = lambda rows: next(r["transaction_date"] for r in rows if r["sales"])
    return [(o, sale_at(new[o]), sale_at(renewed[o]), cash(new[o]), cash(renewed[o])) for o in new.keys() & renewed.keys()]


def order_ledger(t):
    for order, rows in grouped(Ledger(t).cohort(*CURRENT), lambda r: r["id_order"]).items():
        sale = next(r for r in rows if r["sales"])
        n = sale["num_payments"]
        yield order, sale["transaction_date"], sale["product"], "pif" if n == 1 else "pp" if (n or 0) > 1 else "other", len(rows), cash(rows)


def reconciliation(t):
    ledger, day = Ledger(t), CURRENT[0]
    while day <= CURRENT[1]:
        on_day = lambda rows: [r for r in rows if r["transaction_date"] and r["transaction_date"].date() == day]
        every, counted = on_day(ledger.rows), on_day(ledger.cohort(*CURRENT))
        unowned = [r for r in every if r["id_order"] is None]
        yield day, cash(every), cash(counted), cash(unowned), cash(every) - cash(counted) - cash(unowned)
        day += dt.timedelta(days=1)


def undated(t):
    for order, rows in grouped(Ledger(t, "all").rows, lambda r: r["id_order"]).items():
        if order is not None and any(r["sales"] and r["transaction_date"] is None for r in rows):
            yield order, len(rows), cash(rows), min((r["transaction_date"] for r in rows if r["transaction_date"]), default=None)


def minutes(t):
    rows = [r for r in Ledger(t).rows if r["transaction_date"]]
    return [(minute, *measures(part)) for minute, part in grouped(rows, lambda r: r["transaction_date"].replace(second=0, microsecond=0)).items()]


def sliding(t):
    end = midnight(config.SLIDING_DAY)
    near = [r for r in Ledger(t).rows if r["transaction_date"] and end - HOUR <= r["transaction_date"] < end + 24 * HOUR]
    for m in (end + dt.timedelta(minutes=i) for i in range(1440)):
        yield m, *measures([r for r in near if m - dt.timedelta(minutes=59) <= r["transaction_date"] < m + dt.timedelta(minutes=1)])


EXPECTED = {
    "plan_mix_by_campaign": plan_mix,
    "exclusion_effect_by_campaign": exclusion_effect,
    "campaign_vs_prior_by_day": versus_prior,
    "campaign_pacing_by_hour": pacing,
    "instalment_followthrough": followthrough,
    "cohort_refund_audit": refunds,
    "category_campaign_summary": categories,
    "cross_segment_orders": both_segments,
    "cohort_order_ledger": order_ledger,
    "campaign_cash_reconciliation": reconciliation,
    "orders_lost_to_null_time": undated,
    "sales_by_minute": minutes,
    "sliding_hour_sales": sliding,
    "like_for_like_prior_to_date": lambda t: report(Ledger(t, "new", until=aligned(CURRENT[0], PRIOR[0])).cohort(*PRIOR)),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_ledger(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder).collect(), list(EXPECTED[name](folder)), name)


def shown_at(tables, now):
    """The five reports of a refresh, from the payments loaded by then."""
    ledger = partial(Ledger, tables, loaded_by=now)
    cutoff = midnight(PRIOR[0]) + (now - midnight(CURRENT[0]))
    recent = [r for r in ledger().rows if r["transaction_date"] and r["transaction_date"] >= now - HOUR]
    return {
        "campaign": report(ledger().cohort(*CURRENT)),
        "prior_to_date": report(ledger("all", until=cutoff).cohort(*PRIOR)),
        "prior_full": report(ledger("all").cohort(*PRIOR)),
        "last_hour": report(recent, "%Y-%m-%d %H:%M:00"),
        "renewal": report(ledger("renewal").cohort(*RENEWAL, config.RENEWAL_EXCLUDED_ORDERS)),
    }


def test_replays_show_what_each_refresh_did(spark, small_tables):
    clock = {r.run_id: r for r in jobs.refresh_run_clock(spark, small_tables).collect()}
    runs = sorted(clock)[:: len(clock) // 5]
    shown = {run: shown_at(small_tables, clock[run].local_now) for run in runs}
    of_runs = lambda name: getattr(jobs, name)(spark, small_tables).where(F.col("run_id").isin(runs)).collect()
    total = lambda name: [(run, *shown[run][name][-1][1:]) for run in runs]
    assert_same_rows(of_runs("refresh_replay_prior_to_date"), total("prior_to_date"), "prior to date")
    assert_same_rows(of_runs("refresh_replay_trailing_hour"), total("last_hour"), "trailing hour")
    every = [(run, name, *row, clock[run].last_update) for run in runs for name, rows in shown[run].items() for row in rows]
    assert_same_rows(of_runs("dashboard_history_backfill"), every, "history")
