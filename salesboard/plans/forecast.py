"""Forecast a running campaign's final sales and cash from its pacing so far.

For every refresh run and every campaign running at that moment:

* **to date** -- the campaign's report totals as the dashboard could know them
  then: payments loaded by the refresh and dated by it (sales chosen over those
  rows only), computed for all runs in one pass (``operators.replay``);
* **pace** -- from earlier campaigns of the same segment that ended before this
  one started: the share of their final sales (and cash) reached after the same
  elapsed time since their start, pooled over those campaigns; within an hour
  the share is taken to grow evenly;
* **forecast** -- to-date divided by pace (NULL while the pace is zero or no
  earlier campaign exists).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.timefn import date_lit, elapsed_seconds, start_of_day
from salesboard.operators.campaign import CampaignCohorts
from salesboard.operators.payments import qualify
from salesboard.operators.replay import RefreshSlots, per_run, replay_cohort_report
from salesboard.plans.campaigns import campaign_exclusions, campaign_specs
from salesboard.plans.refresh import refresh_run_clock


def pacing_curves(payments: DataFrame, products: DataFrame, campaigns: DataFrame,
                  order_exclusions: DataFrame) -> DataFrame:
    """Per campaign and elapsed hour: cumulative sales and cash and the campaign's totals."""
    cohorts = CampaignCohorts(payments, products, campaign_specs(campaigns), campaign_exclusions(order_exclusions))

    def hour(ts):
        return F.floor(elapsed_seconds(start_of_day(F.col("start_date")), ts) / 3600).cast("int")

    cash = cohorts.cohort_rows().select("report_id", hour(F.col("transaction_date")).alias("h"), "amt",
                                        F.lit(0).alias("s"))
    sales = cohorts.cohort().select("report_id", hour(F.col("sale.transaction_date")).alias("h"),
                                    F.lit(0).cast("decimal(18,2)").alias("amt"), F.lit(1).alias("s"))
    hourly = cash.unionByName(sales).groupBy("report_id", "h").agg(F.sum("s").alias("s"), F.sum("amt").alias("c"))
    grid = cohorts.campaigns.select(
        "report_id", F.explode(F.sequence(F.lit(0), (F.datediff("end_date", "start_date") + 1) * 24 - 1)).alias("h"))
    upto = Window.partitionBy("report_id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("report_id")
    return grid.join(hourly, ["report_id", "h"], "left").select(
        F.col("report_id").alias("campaign_id"), "h",
        F.sum(F.coalesce("s", F.lit(0))).over(upto).alias("cum_sales"),
        F.sum(F.coalesce("c", F.lit(0))).over(upto).alias("cum_cash"),
        F.sum(F.coalesce("s", F.lit(0))).over(whole).alias("total_sales"),
        F.sum(F.coalesce("c", F.lit(0))).over(whole).alias("total_cash"),
    )


def pooled_pace(curves: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and elapsed hour: the pooled share reached by earlier same-segment campaigns."""
    rows = campaigns.collect()
    pairs = [(c["campaign_id"], p["campaign_id"]) for c in rows for p in rows
             if p["segment"] == c["segment"] and p["end_date"] < c["start_date"]]
    spark = curves.sparkSession
    if not pairs:
        return spark.createDataFrame([], "campaign_id bigint, h int, pace_sales double, pace_cash double")
    pair_df = spark.createDataFrame(pairs, "campaign_id bigint, past_id bigint")
    own_hours = curves.select("campaign_id", "h")
    last_hour = curves.groupBy("campaign_id").agg(F.max("h").alias("last_h"))
    past = curves.select(F.col("campaign_id").alias("past_id"), F.col("h").alias("ph"), "cum_sales", "cum_cash",
                         "total_sales", "total_cash")
    past_last = last_hour.select(F.col("campaign_id").alias("past_id"), F.col("last_h").alias("past_last"))
    aligned = (
        own_hours.join(pair_df, "campaign_id")
        .join(past_last, "past_id")
        .withColumn("ph", F.least("h", "past_last"))
        .join(past, ["past_id", "ph"])
    )
    pooled = aligned.groupBy("campaign_id", "h").agg(
        F.sum("cum_sales").alias("cs"), F.sum("total_sales").alias("ts"),
        F.sum("cum_cash").alias("cc"), F.sum("total_cash").alias("tc"))
    return pooled.select(
        "campaign_id", "h",
        F.when(F.col("ts") > 0, F.col("cs") / F.col("ts")).cast("double").alias("pace_sales"),
        F.when(F.col("tc") > 0, F.col("cc") / F.col("tc")).cast("double").alias("pace_cash"),
    )


def to_date_by_run(payments: DataFrame, products: DataFrame, campaigns: DataFrame, order_exclusions: DataFrame,
                   clock: DataFrame) -> DataFrame:
    """Per run and running campaign: report totals from payments loaded and dated by the refresh."""
    slots = RefreshSlots(clock.select("run_id", "local_now"))
    exclusions = campaign_exclusions(order_exclusions)
    running = clock.select("run_id", F.col("local_now").cast("date").alias("day"))
    days = campaigns.select("campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    active = running.join(days, "day").select("run_id", "campaign_id")
    ids = {r["campaign_id"] for r in active.select("campaign_id").distinct().collect()}
    parts = []
    ts = F.col("transaction_date")
    for spec in campaign_specs(campaigns):
        if spec.report_id not in ids:
            continue
        rows = qualify(payments, products, category=spec.category, min_amount=spec.min_amount,
                       segment=spec.segment, before=start_of_day(date_lit(spec.end + dt.timedelta(days=1))))
        visible = F.when(ts.isNotNull(), F.greatest(F.col("loaded_at"), ts))
        excluded = exclusions.where(F.col("exclusion_key") == F.lit(spec.report_id)).select("id_order")
        slot_rows = replay_cohort_report(rows, slots, start=spec.start, end=spec.end, visible=visible,
                                         excluded=excluded)
        totals = per_run(slot_rows, slots, with_buckets=False)
        parts.append(totals.select("run_id", F.lit(spec.report_id).cast("bigint").alias("campaign_id"),
                                   "total_sales", "total_cash"))
    if not parts:
        return payments.sparkSession.createDataFrame(
            [], "run_id bigint, campaign_id bigint, total_sales bigint, total_cash decimal(28,2)")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(active, ["run_id", "campaign_id"])


def campaign_total_forecast(payments: DataFrame, products: DataFrame, campaigns: DataFrame,
                            order_exclusions: DataFrame, refresh_runs: DataFrame) -> DataFrame:
    """Per refresh run and running campaign: to-date totals, pooled pace and forecast finals."""
    clock = refresh_run_clock(refresh_runs).select("run_id", "local_now")
    return forecast_at(payments, products, campaigns, order_exclusions, clock)


def forecast_at(payments: DataFrame, products: DataFrame, campaigns: DataFrame, order_exclusions: DataFrame,
                clock: DataFrame) -> DataFrame:
    """The forecast for the moments in ``clock`` (``run_id, local_now`` wall clock)."""
    to_date = to_date_by_run(payments, products, campaigns, order_exclusions, clock)
    pace = pooled_pace(pacing_curves(payments, products, campaigns, order_exclusions), campaigns)
    starts = campaigns.select("campaign_id", "start_date", "end_date")
    hours = (clock.join(to_date, "run_id").join(starts, "campaign_id")
             .withColumn("elapsed_hour", F.least(
                 F.greatest(F.floor(elapsed_seconds(start_of_day(F.col("start_date")), F.col("local_now")) / 3600),
                            F.lit(0)),
                 (F.datediff("end_date", "start_date") + 1) * 24 - 1).cast("int")))
    hourly = Window.partitionBy("campaign_id").orderBy("h")
    pace = pace.select("campaign_id", F.col("h").alias("elapsed_hour"), *[
        F.struct(F.coalesce(F.lag(c).over(hourly), F.lit(0.0)).alias("before"), F.col(c).alias("after")).alias(c)
        for c in ("pace_sales", "pace_cash")])
    part = F.pmod(elapsed_seconds(start_of_day(F.col("start_date")), F.col("local_now")), F.lit(3600)) / 3600
    joined = hours.join(pace, ["campaign_id", "elapsed_hour"], "left").withColumns({
        c: F.col(f"{c}.before") + (F.col(f"{c}.after") - F.col(f"{c}.before")) * part
        for c in ("pace_sales", "pace_cash")})
    return joined.select(
        "run_id", "campaign_id", "elapsed_hour",
        F.col("total_sales").alias("sales_to_date"),
        F.col("total_cash").alias("cash_to_date"),
        "pace_sales", "pace_cash",
        F.when(F.col("pace_sales") > 0, F.col("total_sales") / F.col("pace_sales")).alias("forecast_sales"),
        F.when(F.col("pace_cash") > 0, F.col("total_cash").cast("double") / F.col("pace_cash"))
        .cast("decimal(28,2)").alias("forecast_cash"),
    )
