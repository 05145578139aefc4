"""Breakdowns of the current campaign report and order-level views behind it.

All of them reuse the cohort engine: sales come from each cohort order's sale
(one row per order), cash and payment counts from the cohort's payment rows.
Summing any of them reproduces the campaign report's total row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.timefn import date_lit, day_of, hour_of
from salesboard.operators.measures import in_display_order, measure_inputs
from salesboard.operators.payments import first_payments, qualify
from salesboard.plans.reports import REPORT_COLUMNS, campaign_cohorts, prior_campaign_to_date


def _plan_label(n):
    return F.when(n == 1, F.lit("pif")).when(n > 1, F.lit("pp")).otherwise(F.lit("other"))


def _current(payments, products, **kw):
    return campaign_cohorts(payments, products, start=config.CURRENT_START, end=config.CURRENT_END,
                            segment="new", **kw)


def hourly_sales_report(payments, products) -> DataFrame:
    """The current campaign report at hourly grain (``YYYY-MM-DD HH:00:00``), total row last."""
    cohorts = _current(payments, products, bucket=hour_of)
    return in_display_order(cohorts.reports().select(*REPORT_COLUMNS))


def like_for_like_prior_to_date(payments, products, now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """The prior campaign to the same elapsed time, new products only."""
    return prior_campaign_to_date(payments, products, now=now, segment="new")


def _cash():
    """Cash of a collapsed row: its amount times its copies."""
    return F.col("amt") * F.col("copies")


def cohort_order_ledger(payments, products) -> DataFrame:
    """One line per order won in the current campaign: its sale, plan, payments and cash in the campaign."""
    rows = _current(payments, products).joined_rows()
    per_order = rows.groupBy("id_order").agg(
        F.min("sale").alias("sale"), F.sum("copies").alias("payments"), F.sum(_cash()).alias("cash"))
    return per_order.select(
        "id_order",
        F.col("sale.transaction_date").alias("sale_at"),
        F.col("sale.product").alias("sale_product"),
        _plan_label(F.col("sale.num_payments")).alias("plan"),
        F.col("payments").cast("bigint").alias("payments"),
        F.col("cash").cast("decimal(28,2)").alias("cash"),
    )


def product_mix_report(payments, products) -> DataFrame:
    """Current campaign sales, cash and payment count by product as written."""
    rows = _current(payments, products).joined_rows()
    return rows.groupBy("product").agg(
        F.sum(F.col("is_sale").cast("int")).cast("bigint").alias("sales"),
        F.sum(_cash()).cast("decimal(28,2)").alias("cash"),
        F.sum("copies").cast("bigint").alias("payments"),
    )


def payment_method_mix(payments, products) -> DataFrame:
    """Current campaign sales and cash by payment method and plan type."""
    rows = _current(payments, products, payload=("payment_method",)).joined_rows()
    return rows.groupBy("payment_method", _plan_label(F.col("num_payments")).alias("plan")).agg(
        F.sum(F.col("is_sale").cast("int")).cast("bigint").alias("sales"),
        F.sum(_cash()).cast("decimal(28,2)").alias("cash"),
    )


def campaign_cash_reconciliation(payments, products, *, start=config.CURRENT_START, end=config.CURRENT_END,
                                 segment="new", category=config.CATEGORY,
                                 min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Per campaign day: all qualifying cash, the cohort report's cash, NULL-order cash and the rest."""
    ts = F.col("transaction_date")
    lo, hi = date_lit(start), date_lit(end)
    in_days = ts.isNotNull() & day_of(ts).between(lo, hi)
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment,
                   row_filter=in_days)
    all_cash = rows.groupBy(day_of(ts).alias("day")).agg(
        F.sum("amt").alias("all_cash"),
        F.sum(F.when(F.col("id_order").isNull(), F.col("amt"))).alias("null_order_cash"),
    )
    cohorts = campaign_cohorts(payments, products, start=start, end=end, segment=segment, category=category,
                               min_amount=min_amount)
    joined = cohorts.joined_rows()
    cohort_cash = joined.groupBy(day_of(ts).alias("day")).agg(
        F.sum(F.col("amt") * F.col("copies")).alias("cohort_cash"))
    days = payments.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    z = F.lit(0).cast("decimal(28,2)")
    out = days.join(all_cash, "day", "left").join(cohort_cash, "day", "left").select(
        "day",
        F.coalesce(F.col("all_cash").cast("decimal(28,2)"), z).alias("all_cash"),
        F.coalesce(F.col("cohort_cash").cast("decimal(28,2)"), z).alias("cohort_cash"),
        F.coalesce(F.col("null_order_cash").cast("decimal(28,2)"), z).alias("null_order_cash"),
    )
    return out.withColumn(
        "other_cash", (F.col("all_cash") - F.col("cohort_cash") - F.col("null_order_cash")).cast("decimal(28,2)")
    ).orderBy("day")


def orders_lost_to_null_time(payments, products, *, segment="all", category=config.CATEGORY,
                             min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Orders whose first qualifying payment has no time, so no cohort can include them."""
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    per_order = rows.where(F.col("id_order").isNotNull()).groupBy("id_order").agg(
        F.min(F.struct("transaction_date", "product", "num_payments", "amt", "payment_id")).alias("sale"),
        F.count("*").alias("qualified_rows"),
        F.sum("amt").alias("cash"),
        F.min("transaction_date").alias("first_dated_at"),
    )
    return per_order.where(F.col("sale.transaction_date").isNull()).select(
        "id_order",
        F.col("qualified_rows").cast("bigint").alias("qualified_rows"),
        F.col("cash").cast("decimal(28,2)").alias("cash"),
        "first_dated_at",
    )


def first_sale_inputs(rows: DataFrame, bucket, keep_null_time: bool = True) -> DataFrame:
    """Measure inputs over all of ``rows``: every row's cash and every order's sale."""
    ts = F.col("transaction_date")
    cash = rows if keep_null_time else rows.where(ts.isNotNull())
    sales = first_payments(rows)
    if not keep_null_time:
        sales = sales.where(F.col("sale.transaction_date").isNotNull())
    return measure_inputs(
        cash.select(bucket(ts).alias("bucket"), "num_payments", "amt"),
        sales.select(bucket(F.col("sale.transaction_date")).alias("bucket"),
                     F.col("sale.num_payments").alias("num_payments")),
        ["bucket"],
    )


__all__ = [
    "campaign_cash_reconciliation",
    "cohort_order_ledger",
    "first_sale_inputs",
    "hourly_sales_report",
    "like_for_like_prior_to_date",
    "orders_lost_to_null_time",
    "payment_method_mix",
    "product_mix_report",
]
