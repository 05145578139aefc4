"""Sales over all history, without a campaign cohort, at several grains."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.timefn import day_of, minute_of, month_text, ntz, shift_minutes
from salesboard.operators.measures import MEASURES, measure_inputs, measure_type, summarize
from salesboard.operators.payments import first_payments, qualify
from salesboard.plans.views import first_sale_inputs


def sales_by_day(payments, products, *, segment="new", category=config.CATEGORY,
                 min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Daily sales and cash over all history; NULL times form one group with day NULL."""
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    return summarize(first_sale_inputs(rows, day_of), ["bucket"]).withColumnRenamed("bucket", "day")


def sales_by_minute(payments, products, *, segment="new", category=config.CATEGORY,
                    min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Per-minute sales and cash over all history (rows with a time only)."""
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    inputs = first_sale_inputs(rows, minute_of, keep_null_time=False)
    return summarize(inputs, ["bucket"]).withColumnRenamed("bucket", "minute")


def monthly_sales_history(payments, products, *, category=config.CATEGORY,
                          min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Monthly sales and cash per segment; sales are chosen within each segment."""
    parts = []
    for segment in ("new", "renewal"):
        rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
        parts.append(first_sale_inputs(rows, month_text, keep_null_time=False)
                     .withColumn("segment", F.lit(segment)))
    inputs = parts[0].unionByName(parts[1])
    return summarize(inputs, ["segment", "bucket"]).withColumnRenamed("bucket", "month")


def sliding_hour_sales(payments, products, *, day: dt.date = config.SLIDING_DAY,
                       minutes: int = config.LAST_HOUR_MINUTES, segment="new", category=config.CATEGORY,
                       min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Trailing-window measures at every minute of a day, as the live report showed them.

    Minute sums are computed once for the day plus the look-back; each is
    fanned out to the window ends it belongs to and summed per window end.
    Sales are chosen over all history, but only for orders active in that span.
    """
    ts = F.col("transaction_date")
    first_minute = dt.datetime.combine(day, dt.time())
    lower = shift_minutes(ntz(first_minute), F.lit(-(int(minutes) - 1)))
    upper = ntz(first_minute + dt.timedelta(days=1))
    common = dict(category=category, min_amount=min_amount, segment=segment)
    span = qualify(payments, products, row_filter=(ts >= lower) & (ts < upper), **common)
    active = span.select(F.col("id_order").alias("active_id")).distinct()
    history = qualify(payments, products, **common)
    history = history.join(active, history["id_order"].eqNullSafe(active["active_id"]), "left_semi")
    sales = first_payments(history).where((F.col("sale.transaction_date") >= lower)
                                          & (F.col("sale.transaction_date") < upper))
    inputs = measure_inputs(
        span.select(minute_of(ts).alias("bucket"), "num_payments", "amt"),
        sales.select(minute_of(F.col("sale.transaction_date")).alias("bucket"),
                     F.col("sale.num_payments").alias("num_payments")),
        ["bucket"],
    )
    per_minute = summarize(inputs, ["bucket"])
    # Each minute's sums count towards the window ending at that minute and
    # the next minutes - 1 minutes; fanning them out and summing per window
    # end replaces an unpartitioned running window.
    spread = per_minute.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(int(minutes) - 1))).alias("k"), *MEASURES,
    ).select(shift_minutes(F.col("bucket"), F.col("k")).alias("minute_end"), *MEASURES)
    day_start, day_end = ntz(first_minute), ntz(first_minute + dt.timedelta(days=1))
    windows = (spread.where((F.col("minute_end") >= day_start) & (F.col("minute_end") < day_end))
               .groupBy("minute_end").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    grid = payments.sparkSession.range(1440).select(
        shift_minutes(day_start, F.col("id")).alias("minute_end"))
    return grid.join(windows, "minute_end", "left").select(
        "minute_end", *[F.coalesce(F.col(m), F.lit(0)).cast(measure_type(m)).alias(m) for m in MEASURES]
    ).orderBy("minute_end")


def approx_daily_active_orders(payments, products, *, segment="all", category=config.CATEGORY,
                               min_amount: Decimal = config.MIN_AMOUNT, rsd: float = 0.01) -> DataFrame:
    """Payments per day (exact) and distinct paying orders per day (HyperLogLog++ estimate)."""
    ts = F.col("transaction_date")
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment,
                   row_filter=ts.isNotNull())
    return rows.groupBy(day_of(ts).alias("day")).agg(
        F.count("*").cast("bigint").alias("payments"),
        F.approx_count_distinct("id_order", rsd).cast("double").alias("orders_estimate"),
    )
