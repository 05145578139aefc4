"""Jobs return what the plain-Python ledger works out, on real and on odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesboard import config, jobs
from salesboard.plans import reports
from salesboard.sources.tables import read_payments, read_products
from tests.ledger import Ledger, grouped, measures, report, rows_of
from tests.sqlcheck import assert_same_rows

NOW = config.DEFAULT_NOW
CURRENT, PRIOR = (config.CURRENT_START, config.CURRENT_END), (config.PRIOR_START, config.PRIOR_END)
RENEWAL = (config.RENEWAL_START, config.RENEWAL_END)
FLAGGED = ("payment_id", "id_order", "transaction_date", "product", "amt", "num_payments", "sales")


def midnight(day):
    return dt.datetime.combine(day, dt.time())


def aligned(current, prior):
    return midnight(prior) + (NOW - midnight(current))


def flagged(rows):
    return [tuple(r[c] for c in FLAGGED) for r in rows]


def trailing(ledger):
    since = NOW - dt.timedelta(minutes=config.LAST_HOUR_MINUTES)
    return [r for r in ledger.rows if r["transaction_date"] is not None and r["transaction_date"] >= since]


def campaigns(tables, build):
    excluded = {}
    for e in rows_of(tables, "order_exclusions"):
        excluded.setdefault(e["campaign_id"], set()).add((e["id_order"] or "").strip())
    return [(c["campaign_id"], *row) for c in rows_of(tables, "campaigns") for row in build(c, excluded)]


def own_report(tables):
    def build(c, excluded):
        ledger = Ledger(tables, c["segment"], c["category"], c["min_amount"])
        return report(ledger.cohort(c["start_date"], c["end_date"], excluded.get(c["campaign_id"], ())))

    return campaigns(tables, build)


def prior_reports(tables):
    known = {c["campaign_id"]: c for c in rows_of(tables, "campaigns")}

    def build(c, excluded):
        p = known.get(c["prior_campaign_id"])
        if p is None:
            return []
        ledger = Ledger(tables, p["segment"], p["category"], p["min_amount"], until=aligned(c["start_date"], p["start_date"]))
        return report(ledger.cohort(p["start_date"], p["end_date"], excluded.get(p["campaign_id"], ())))

    return campaigns(tables, build)


def method_mix(tables):
    plan = lambda n: "pif" if n == 1 else "pp" if n is not None and n > 1 else "other"
    groups = grouped(Ledger(tables).cohort(*CURRENT), lambda r: (r["payment_method"], plan(r["num_payments"])))
    return [(*key, *measures(rows)[4:]) for key, rows in groups.items()]


def months(tables):
    for segment in ("new", "renewal"):
        rows = [r for r in Ledger(tables, segment).rows if r["transaction_date"]]
        yield from ((segment, month, *measures(part)) for month, part in grouped(rows, lambda r: r["transaction_date"].strftime("%Y-%m")).items())


EXPECTED = {
    "campaign_sales_report": lambda t: report(Ledger(t).cohort(*CURRENT)),
    "hourly_sales_report": lambda t: report(Ledger(t).cohort(*CURRENT), "%Y-%m-%d %H:00:00"),
    "prior_campaign_to_date_report": lambda t: report(Ledger(t, "all", until=aligned(CURRENT[0], PRIOR[0])).cohort(*PRIOR)),
    "prior_campaign_full_report": lambda t: report(Ledger(t, "all").cohort(*PRIOR)),
    "renewal_sales_report": lambda t: report(Ledger(t, "renewal").cohort(*RENEWAL, config.RENEWAL_EXCLUDED_ORDERS)),
    "last_hour_sales_report": lambda t: report(trailing(Ledger(t)), "%Y-%m-%d %H:%M:00"),
    "qualified_payments": lambda t: flagged(Ledger(t).rows),
    "cohort_payments": lambda t: flagged(Ledger(t).cohort(*CURRENT)),
    "trailing_window_payments": lambda t: flagged(trailing(Ledger(t))),
    "order_first_payments": lambda t: [
        (o, r["transaction_date"], r["product"], r["num_payments"], r["amt"]) for o, r in Ledger(t).first.items()
    ],
    "order_cohort": lambda t: [(r["id_order"], r["transaction_date"], r["num_payments"]) for r in Ledger(t).cohort(*CURRENT) if r["sales"]],
    "product_mix_report": lambda t: [
        (p, *measures(rows)[4:], len(rows)) for p, rows in grouped(Ledger(t).cohort(*CURRENT), lambda r: r["product"]).items()
    ],
    "payment_method_mix": method_mix,
    "sales_by_day": lambda t: [
        (day, *measures(rows)) for day, rows in grouped(Ledger(t).rows, lambda r: r["transaction_date"] and r["transaction_date"].date()).items()
    ],
    "monthly_sales_history": lambda t: list(months(t)),
    "config_campaign_reports": own_report,
    "config_prior_to_date_reports": prior_reports,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_ledger(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder).collect(), EXPECTED[name](folder), name)


def test_past_refreshes_show_what_was_loaded_by_then(spark, small_tables):
    got = jobs.report_revisions_by_load_time(spark, small_tables)
    clock = {r["run_id"]: r["local_now"] for r in jobs.refresh_run_clock(spark, small_tables).collect()}
    runs = sorted(clock)[:: len(clock) // 4]
    expected = [(run, *row) for run in runs for row in report(Ledger(small_tables, loaded_by=clock[run]).cohort(*CURRENT))]
    assert_same_rows(got.where(F.col("run_id").isin(runs)).collect(), expected, "revisions")


@pytest.mark.parametrize("build", [reports.qualified_payments, reports.cohort_payments])
def test_flags_do_not_depend_on_where_rows_stand(spark, small_tables, build):
    payments, products = read_payments(spark, small_tables), read_products(spark, small_tables)
    moved = payments.repartition(7).join(payments.select("payment_id").distinct(), "payment_id")
    assert_same_rows(build(moved, products).collect(), build(payments, products).collect(), "moved rows")
