"""The dashboard's reports and the payment-level views behind them.

* ``campaign_sales``        daily new-product sales of orders won in the campaign
* ``prior_campaign_to_date`` the earlier campaign cut at the same elapsed time
* ``prior_campaign_full``   the whole earlier campaign, all products
* ``last_hour_sales``       per-minute sales over a trailing window, newest first
* ``renewal_sales``         daily renewal sales, less named orders

Each returns ``bucket`` (text) and six measures, bucket rows in display order
followed by a ``Total`` row that is present even when there are no buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.timefn import day_of, minute_of, ntz, shift_minutes
from salesboard.operators.campaign import CampaignCohorts, CampaignSpec, exclusion_list
from salesboard.operators.measures import MEASURES, in_display_order, measure_inputs, summarize_with_totals
from salesboard.operators.payments import (
    QUALIFIED_COLUMNS,
    first_payments,
    flag_sales,
    order_first_payments,
    qualify,
)

REPORT_COLUMNS = ("bucket", *MEASURES)
_SINGLE = 0  # report id of a stand-alone report inside the multi-campaign engine


def aligned_cutoff(now: dt.datetime, start: dt.date, current_start: dt.date) -> dt.datetime:
    """``start`` midnight plus the whole seconds from ``current_start`` midnight to ``now``."""
    elapsed = now.replace(microsecond=0) - dt.datetime.combine(current_start, dt.time())
    return dt.datetime.combine(start, dt.time()) + dt.timedelta(seconds=int(elapsed.total_seconds()))


def campaign_cohorts(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date,
    end: dt.date,
    segment: str,
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
    cutoff: dt.datetime | None = None,
    exclude_orders: Sequence[str] = (),
    bucket: Callable[[Column], Column] = day_of,
    payload: Sequence[str] = (),
) -> CampaignCohorts:
    """The cohort engine for one campaign."""
    spec = CampaignSpec(_SINGLE, segment, category, Decimal(min_amount), start, end, cutoff, _SINGLE)
    exclusions = (
        exclusion_list(payments.sparkSession, list(exclude_orders), _SINGLE) if exclude_orders else None
    )
    return CampaignCohorts(payments, products, [spec], exclusions, bucket=bucket, payload=payload)


def _single_report(cohorts: CampaignCohorts, newest_first: bool = False) -> DataFrame:
    return in_display_order(cohorts.reports().select(*REPORT_COLUMNS), newest_first=newest_first)


def campaign_sales(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date = config.CURRENT_START,
    end: dt.date = config.CURRENT_END,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
    exclude_orders: Sequence[str] = (),
    bucket: Callable[[Column], Column] = day_of,
) -> DataFrame:
    """Daily sales and cash of orders won during a campaign, with a total row.

    The cohort is the orders whose first qualifying payment falls on a campaign
    day; their qualifying payments dated on campaign days are summed by day.
    """
    return _single_report(
        campaign_cohorts(payments, products, start=start, end=end, segment=segment, category=category,
                         min_amount=min_amount, exclude_orders=exclude_orders, bucket=bucket)
    )


def prior_campaign_to_date(
    payments: DataFrame,
    products: DataFrame,
    *,
    now: dt.datetime = config.DEFAULT_NOW,
    start: dt.date = config.PRIOR_START,
    end: dt.date = config.PRIOR_END,
    current_start: dt.date = config.CURRENT_START,
    segment: str = "all",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """The earlier campaign's report, cut at the time the current one has run.

    Payments after the aligned cutoff (or without a time) are removed before
    sales are chosen, exactly as if the report had been run back then.
    """
    cutoff = aligned_cutoff(now, start, current_start)
    return _single_report(
        campaign_cohorts(payments, products, start=start, end=end, segment=segment, category=category,
                         min_amount=min_amount, cutoff=cutoff)
    )


def prior_campaign_full(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date = config.PRIOR_START,
    end: dt.date = config.PRIOR_END,
    segment: str = "all",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """The earlier campaign's complete report (renewals included by default)."""
    return campaign_sales(payments, products, start=start, end=end, segment=segment, category=category,
                          min_amount=min_amount)


def renewal_sales(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date = config.RENEWAL_START,
    end: dt.date = config.RENEWAL_END,
    exclude_orders: Sequence[str] = config.RENEWAL_EXCLUDED_ORDERS,
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """Daily renewal sales and cash, with the listed orders removed after the cohort is formed."""
    return campaign_sales(payments, products, start=start, end=end, segment="renewal", category=category,
                          min_amount=min_amount, exclude_orders=exclude_orders)


# -- trailing window ---------------------------------------------------------


class TrailingWindow:
    """Qualifying payments from ``now - minutes`` on (inclusive, no upper bound).

    Sales are still chosen over all history, but only for orders active in the
    window: history is semi-joined (NULL-safe, so the NULL order counts as one)
    to the window's order ids, so the full-history
    aggregation touches only those orders.
    """

    def __init__(self, payments, products, *, now, minutes, segment, category, min_amount):
        self.lower = shift_minutes(ntz(now), F.lit(-int(minutes)))
        common = dict(category=category, min_amount=min_amount, segment=segment)
        self.window_rows = qualify(payments, products, row_filter=F.col("transaction_date") >= self.lower,
                                   **common)
        active = self.window_rows.select(F.col("id_order").alias("active_id")).distinct()
        history = qualify(payments, products, **common)
        self.history = history.join(active, history["id_order"].eqNullSafe(active["active_id"]),
                                    "left_semi")

    def flagged_rows(self) -> DataFrame:
        """Window rows with sales flags computed over the active orders' history."""
        flagged = flag_sales(self.history)
        return flagged.where(F.col("transaction_date") >= self.lower).select(*QUALIFIED_COLUMNS)

    def measure_inputs(self, bucket: Callable[[Column], Column] = minute_of) -> DataFrame:
        sales = first_payments(self.history).where(F.col("sale.transaction_date") >= self.lower)
        return measure_inputs(
            self.window_rows.select(bucket(F.col("transaction_date")).alias("bucket"), "num_payments", "amt"),
            sales.select(bucket(F.col("sale.transaction_date")).alias("bucket"),
                         F.col("sale.num_payments").alias("num_payments")),
            ["bucket"],
        )


def last_hour_sales(
    payments: DataFrame,
    products: DataFrame,
    *,
    now: dt.datetime = config.DEFAULT_NOW,
    minutes: int = config.LAST_HOUR_MINUTES,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """Per-minute sales and cash over the trailing window, newest first, with a total row.

    There is no cohort: instalments of old orders and NULL order ids count.
    """
    window = TrailingWindow(payments, products, now=now, minutes=minutes, segment=segment,
                            category=category, min_amount=min_amount)
    return in_display_order(summarize_with_totals(window.measure_inputs()), newest_first=True)


def trailing_window_payments(
    payments: DataFrame,
    products: DataFrame,
    *,
    now: dt.datetime = config.DEFAULT_NOW,
    minutes: int = config.LAST_HOUR_MINUTES,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """The payments the live report counts, with sale flags chosen over all history."""
    return TrailingWindow(payments, products, now=now, minutes=minutes, segment=segment, category=category,
                          min_amount=min_amount).flagged_rows()


# -- payment and order views -------------------------------------------------


def qualified_payments(
    payments: DataFrame,
    products: DataFrame,
    *,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """Catalogue-joined qualifying payments with each order's sale flagged (``sales`` = 1)."""
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    return flag_sales(rows).select(*QUALIFIED_COLUMNS)


def first_qualified_payments(
    payments: DataFrame,
    products: DataFrame,
    *,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """Each order's first qualifying payment (the NULL order id included)."""
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    return order_first_payments(rows)


def order_cohort(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date = config.CURRENT_START,
    end: dt.date = config.CURRENT_END,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """Orders whose sale falls on a campaign day: ``id_order, sale_at, num_payments``."""
    cohorts = campaign_cohorts(payments, products, start=start, end=end, segment=segment, category=category,
                               min_amount=min_amount)
    return cohorts.cohort().select(
        "id_order",
        F.col("sale.transaction_date").alias("sale_at"),
        F.col("sale.num_payments").alias("num_payments"),
    )


def cohort_payments(
    payments: DataFrame,
    products: DataFrame,
    *,
    start: dt.date = config.CURRENT_START,
    end: dt.date = config.CURRENT_END,
    segment: str = "new",
    category: str = config.CATEGORY,
    min_amount: Decimal = config.MIN_AMOUNT,
) -> DataFrame:
    """The payments a campaign report sums, each with its sale flag."""
    cohorts = campaign_cohorts(payments, products, start=start, end=end, segment=segment, category=category,
                               min_amount=min_amount)
    return cohorts.flagged_cohort_rows().select(*QUALIFIED_COLUMNS)
