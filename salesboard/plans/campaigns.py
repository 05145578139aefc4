"""Reports for every campaign configured in the campaigns table.

The campaigns table is a small configuration table: it is collected (after a
row-count check) into report specs, and all campaigns are then evaluated by one
cohort plan. Staff exclusions apply per campaign, matched on the trimmed id.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.text import strip_blanks
from salesboard.functions.timefn import elapsed_seconds, start_of_day
from salesboard.operators.campaign import CampaignCohorts, CampaignSpec
from salesboard.operators.measures import MEASURES, in_display_order
from salesboard.operators.payments import sale_key
from salesboard.plans.reports import aligned_cutoff

CAMPAIGN_REPORT_COLUMNS = ("campaign_id", "bucket", *MEASURES)


def campaign_specs(campaigns: DataFrame) -> list[CampaignSpec]:
    """One spec per campaigns row; it uses its own id for exclusions."""
    rows = campaigns.collect()
    return [
        CampaignSpec(r["campaign_id"], r["segment"], r["category"], Decimal(r["min_amount"]),
                     r["start_date"], r["end_date"], None, r["campaign_id"])
        for r in rows
    ]


def prior_to_date_specs(campaigns: DataFrame, now: dt.datetime) -> list[CampaignSpec]:
    """For each campaign with a prior one: the prior's spec, cut at the aligned time, keyed by the current id."""
    rows = {r["campaign_id"]: r for r in campaigns.collect()}
    specs = []
    for c in rows.values():
        p = rows.get(c["prior_campaign_id"]) if c["prior_campaign_id"] is not None else None
        if p is None:
            continue
        cutoff = aligned_cutoff(now, p["start_date"], c["start_date"])
        specs.append(CampaignSpec(c["campaign_id"], p["segment"], p["category"], Decimal(p["min_amount"]),
                                  p["start_date"], p["end_date"], cutoff, p["campaign_id"]))
    return specs


def campaign_exclusions(order_exclusions: DataFrame) -> DataFrame:
    """``exclusion_key, id_order``: excluded ids with surrounding white space removed, once each."""
    return order_exclusions.select(
        F.col("campaign_id").alias("exclusion_key"), strip_blanks(F.col("id_order")).alias("id_order")
    ).distinct()


def _cohorts(payments, products, campaigns, order_exclusions, **kw) -> CampaignCohorts:
    return CampaignCohorts(payments, products, campaign_specs(campaigns), campaign_exclusions(order_exclusions),
                           **kw)


def _as_campaign_report(reports: DataFrame) -> DataFrame:
    out = reports.withColumnRenamed("report_id", "campaign_id").select(*CAMPAIGN_REPORT_COLUMNS)
    return in_display_order(out, ["campaign_id"])


def config_campaign_reports(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Daily report (with a total row) for every configured campaign, less its exclusions."""
    return _as_campaign_report(_cohorts(payments, products, campaigns, order_exclusions).reports())


def config_prior_to_date_reports(payments, products, campaigns, order_exclusions,
                                 now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """For each campaign with a prior one, the prior's report cut at the same elapsed time."""
    specs = prior_to_date_specs(campaigns, now)
    if not specs:
        return _empty_campaign_report(payments)
    cohorts = CampaignCohorts(payments, products, specs, campaign_exclusions(order_exclusions))
    return _as_campaign_report(cohorts.reports())


def _empty_campaign_report(payments: DataFrame) -> DataFrame:
    return payments.sparkSession.createDataFrame(
        [], "campaign_id bigint, bucket string, pif_sales bigint, pif_cash decimal(28,2), pp_sales bigint, "
            "pp_cash decimal(28,2), total_sales bigint, total_cash decimal(28,2)")


def _totals(cohorts: CampaignCohorts, apply_exclusions: bool = True) -> DataFrame:
    """One total row per campaign (zeros when it has no rows): ``report_id`` and the measures."""
    return cohorts.totals(apply_exclusions)


def plan_mix_by_campaign(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Scorecard per campaign: sales by plan type, cash and cash per sale."""
    t = _totals(_cohorts(payments, products, campaigns, order_exclusions))
    return t.select(
        F.col("report_id").alias("campaign_id"),
        "pif_sales",
        "pp_sales",
        (F.col("total_sales") - F.col("pif_sales") - F.col("pp_sales")).alias("other_sales"),
        "total_sales",
        "total_cash",
        F.when(F.col("total_sales") > 0, F.col("total_cash").cast("double") / F.col("total_sales"))
        .alias("cash_per_sale"),
    ).orderBy("campaign_id")


def exclusion_effect_by_campaign(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Orders, sales and cash each campaign's exclusions remove from its report.

    Exclusions remove whole cohort orders, so the removed measures are the
    measures of the excluded cohort orders alone -- computed in one pass over
    the unexcluded cohort instead of running the report twice.
    """
    cohorts = _cohorts(payments, products, campaigns, order_exclusions)
    excl = cohorts.exclusions.select("exclusion_key", "id_order", F.lit(True).alias("excluded"))
    cohort = (cohorts.cohort(apply_exclusions=False)
              .join(excl, ["exclusion_key", "id_order"], "left")
              .where(F.col("excluded")))
    removed_orders = cohort.groupBy("report_id").agg(F.count("*").alias("excluded_orders"))
    removed_cash = (
        cohorts.in_range_rows()
        .join(cohort.select("report_id", "id_order"), ["report_id", "id_order"], "left_semi")
        .groupBy("report_id").agg(F.sum("amt").alias("removed_cash"))
    )
    return (
        cohorts.campaigns.select("report_id")
        .join(removed_orders, "report_id", "left")
        .join(removed_cash, "report_id", "left")
        .select(
            F.col("report_id").alias("campaign_id"),
            F.coalesce("excluded_orders", F.lit(0)).cast("bigint").alias("excluded_orders"),
            F.coalesce("excluded_orders", F.lit(0)).cast("bigint").alias("removed_sales"),
            F.coalesce("removed_cash", F.lit(0)).cast("decimal(28,2)").alias("removed_cash"),
        )
        .orderBy("campaign_id")
    )


def _campaign_pairs(campaigns: DataFrame) -> DataFrame:
    """Campaigns that name a prior one, beside the prior's dates."""
    prior = campaigns.select(
        F.col("campaign_id").alias("prior_campaign_id"),
        F.col("start_date").alias("prior_start"),
        F.col("end_date").alias("prior_end"),
    )
    return campaigns.where(F.col("prior_campaign_id").isNotNull()).join(prior, "prior_campaign_id")


def campaign_vs_prior_by_day(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Each campaign beside its prior, day 1 against day 1."""
    measures = _cohorts(payments, products, campaigns, order_exclusions).bucket_measures()
    days = measures.select(F.col("report_id"), F.col("bucket").cast("date").alias("day"), "total_sales", "total_cash")
    pairs = _campaign_pairs(campaigns)
    length = F.greatest(F.datediff("end_date", "start_date"), F.datediff("prior_end", "prior_start")) + 1
    grid = pairs.select(
        "campaign_id", "prior_campaign_id", "start_date", "end_date", "prior_start", "prior_end",
        F.explode(F.sequence(F.lit(1), length)).alias("day_number"),
    ).select(
        "campaign_id", "prior_campaign_id", F.col("day_number").cast("int").alias("day_number"),
        F.when(F.date_add("start_date", F.col("day_number") - 1) <= F.col("end_date"),
               F.date_add("start_date", F.col("day_number") - 1)).alias("current_day"),
        F.when(F.date_add("prior_start", F.col("day_number") - 1) <= F.col("prior_end"),
               F.date_add("prior_start", F.col("day_number") - 1)).alias("prior_day"),
    )
    cur = days.select(F.col("report_id").alias("campaign_id"), F.col("day").alias("current_day"),
                      F.col("total_sales").alias("current_sales"), F.col("total_cash").alias("current_cash"))
    pri = days.select(F.col("report_id").alias("prior_campaign_id"), F.col("day").alias("prior_day"),
                      F.col("total_sales").alias("prior_sales"), F.col("total_cash").alias("prior_cash"))
    return (
        grid.join(cur, ["campaign_id", "current_day"], "left")
        .join(pri, ["prior_campaign_id", "prior_day"], "left")
        .select(
            "campaign_id", "day_number", "current_day", "prior_day",
            F.coalesce("current_sales", F.lit(0)).cast("bigint").alias("current_sales"),
            F.coalesce("current_cash", F.lit(0)).cast("decimal(28,2)").alias("current_cash"),
            F.coalesce("prior_sales", F.lit(0)).cast("bigint").alias("prior_sales"),
            F.coalesce("prior_cash", F.lit(0)).cast("decimal(28,2)").alias("prior_cash"),
        )
        .orderBy("campaign_id", "day_number")
    )


def campaign_pacing_by_hour(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Cumulative sales and cash by hour since start, for each campaign and its prior."""
    cohorts = _cohorts(payments, products, campaigns, order_exclusions)

    def hour_index(ts):
        return F.floor(elapsed_seconds(start_of_day(F.col("start_date")), ts) / 3600).cast("int")

    cash = cohorts.cohort_rows().select("report_id", "start_date", F.col("transaction_date").alias("ts"),
                                        "amt", F.lit(0).alias("sales"))
    sales = cohorts.cohort().select("report_id", "start_date", F.col("sale.transaction_date").alias("ts"),
                                    F.lit(0).cast("decimal(18,2)").alias("amt"), F.lit(1).alias("sales"))
    hourly = (
        cash.unionByName(sales)
        .groupBy("report_id", hour_index(F.col("ts")).alias("hour"))
        .agg(F.sum("sales").alias("sales"), F.sum("amt").alias("cash"))
    )
    pairs = _campaign_pairs(campaigns)
    grid = pairs.select(
        "campaign_id", "prior_campaign_id",
        F.explode(F.sequence(F.lit(0), (F.datediff("end_date", "start_date") + 1) * 24 - 1)).alias("elapsed_hour"),
    )
    cur = hourly.select(F.col("report_id").alias("campaign_id"), F.col("hour").alias("elapsed_hour"),
                        F.col("sales").alias("cur_s"), F.col("cash").alias("cur_c"))
    pri = hourly.select(F.col("report_id").alias("prior_campaign_id"), F.col("hour").alias("elapsed_hour"),
                        F.col("sales").alias("pri_s"), F.col("cash").alias("pri_c"))
    upto = Window.partitionBy("campaign_id").orderBy("elapsed_hour").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(cur, ["campaign_id", "elapsed_hour"], "left").join(pri, ["prior_campaign_id", "elapsed_hour"],
                                                                           "left")
    return joined.select(
        "campaign_id",
        F.col("elapsed_hour").cast("int").alias("elapsed_hour"),
        F.sum(F.coalesce("cur_s", F.lit(0))).over(upto).cast("bigint").alias("current_sales"),
        F.sum(F.coalesce("cur_c", F.lit(0))).over(upto).cast("decimal(28,2)").alias("current_cash"),
        F.sum(F.coalesce("pri_s", F.lit(0))).over(upto).cast("bigint").alias("prior_sales"),
        F.sum(F.coalesce("pri_c", F.lit(0))).over(upto).cast("decimal(28,2)").alias("prior_cash"),
    ).orderBy("campaign_id", "elapsed_hour")


def instalment_followthrough(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Payment-plan orders won in each campaign: payments made and cash collected over all history."""
    cohorts = _cohorts(payments, products, campaigns, order_exclusions, bounded=False)
    per_order = cohorts.rows.groupBy("spec_id", "id_order").agg(
        F.min(sale_key()).alias("sale"),
        F.count("*").alias("payments_made"),
        F.sum("amt").alias("cash_collected"),
        F.max("transaction_date").alias("last_payment_at"),
    )
    cohort = cohorts.cohort().where(F.col("sale.num_payments") > 1).select("report_id", "spec_id", "id_order")
    return (
        cohort.join(per_order, ["spec_id", "id_order"])
        .select(
            F.col("report_id").alias("campaign_id"),
            "id_order",
            F.col("sale.num_payments").alias("num_payments"),
            F.col("payments_made").cast("bigint").alias("payments_made"),
            F.col("cash_collected").cast("decimal(28,2)").alias("cash_collected"),
            "last_payment_at",
            (F.col("payments_made") >= F.col("sale.num_payments")).alias("complete"),
        )
    )


def cohort_refund_audit(payments, products, campaigns, order_exclusions) -> DataFrame:
    """Refunds and small payments of each campaign's cohort orders, which its report leaves out."""
    cohorts = _cohorts(payments, products, campaigns, order_exclusions)
    cohort = cohorts.cohort().select("report_id", "id_order", "report_min_amount")
    highest_min = max(Decimal(s.min_amount) for s in cohorts.specs)
    amt = F.col("amt")
    candidates = payments.where((amt < 0) | ((amt >= 0) & (amt <= F.lit(highest_min)))).select("id_order", "amt")
    per = (
        candidates.join(cohort, "id_order")
        .groupBy("report_id")
        .agg(
            F.count_distinct(F.when(amt < 0, F.col("id_order"))).alias("refund_orders"),
            F.sum(F.when(amt < 0, amt)).alias("refund_cash"),
            F.count(F.when((amt >= 0) & (amt <= F.col("report_min_amount")), 1)).alias("small_payments"),
        )
    )
    sizes = cohort.groupBy("report_id").agg(F.count("*").alias("cohort_orders"))
    return (
        cohorts.campaigns.select("report_id")
        .join(sizes, "report_id", "left")
        .join(per, "report_id", "left")
        .select(
            F.col("report_id").alias("campaign_id"),
            F.coalesce("cohort_orders", F.lit(0)).cast("bigint").alias("cohort_orders"),
            F.coalesce("refund_orders", F.lit(0)).cast("bigint").alias("refund_orders"),
            F.coalesce("refund_cash", F.lit(0)).cast("decimal(28,2)").alias("refund_cash"),
            F.coalesce("small_payments", F.lit(0)).cast("bigint").alias("small_payments"),
        )
        .orderBy("campaign_id")
    )


def approx_sale_amount_quantiles(payments, products, campaigns, order_exclusions,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of first-payment amounts per campaign.

    ``percentile_approx`` keeps a bounded sketch per campaign (relative rank
    error ``1 / accuracy``) and always returns one of the input amounts.
    """
    cohorts = _cohorts(payments, products, campaigns, order_exclusions)
    q = (
        cohorts.cohort()
        .groupBy("report_id")
        .agg(F.count("*").alias("sales"),
             F.percentile_approx("sale.amt", [0.5, 0.9], accuracy).alias("q"))
    )
    return (
        cohorts.campaigns.select("report_id")
        .join(q, "report_id", "left")
        .select(
            F.col("report_id").alias("campaign_id"),
            F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        )
        .orderBy("campaign_id")
    )


def category_campaign_summary(payments, products, *, start=config.CURRENT_START, end=config.CURRENT_END,
                              segment: str = "all", min_amount=config.MIN_AMOUNT) -> DataFrame:
    """The campaign's total row computed for every catalogue category."""
    categories = [r["category"] for r in products.select("category").distinct().collect()]
    if not categories:
        return payments.sparkSession.createDataFrame([], "category string, " + ", ".join(
            f"{m} {'decimal(28,2)' if m.endswith('cash') else 'bigint'}" for m in MEASURES))
    specs = [CampaignSpec(c, segment, c, Decimal(min_amount), start, end) for c in categories if c is not None]
    cohorts = CampaignCohorts(payments, products, specs)
    return _totals(cohorts).withColumnRenamed("report_id", "category").orderBy("category")


def cross_segment_orders(payments, products) -> DataFrame:
    """Orders that are a sale in both the new-product and the renewal campaign reports."""
    specs = [
        CampaignSpec("new", "new", config.CATEGORY, config.MIN_AMOUNT, config.CURRENT_START, config.CURRENT_END),
        CampaignSpec("renewal", "renewal", config.CATEGORY, config.MIN_AMOUNT, config.RENEWAL_START,
                     config.RENEWAL_END),
    ]
    rows = CampaignCohorts(payments, products, specs).joined_rows()
    per_side = rows.groupBy("report_id", "id_order").agg(
        F.min("sale.transaction_date").alias("sale_at"), F.sum(F.col("amt") * F.col("copies")).alias("cash"))
    is_new, is_ren = F.col("report_id") == "new", F.col("report_id") == "renewal"
    both = per_side.groupBy("id_order").agg(
        F.max(F.when(is_new, F.col("sale_at"))).alias("new_sale_at"),
        F.max(F.when(is_ren, F.col("sale_at"))).alias("renewal_sale_at"),
        F.max(F.when(is_new, F.col("cash"))).alias("new_cash"),
        F.max(F.when(is_ren, F.col("cash"))).alias("renewal_cash"),
        F.sum(is_new.cast("int")).alias("n_new"), F.sum(is_ren.cast("int")).alias("n_ren"),
    )
    return both.where((F.col("n_new") > 0) & (F.col("n_ren") > 0)).select(
        "id_order", "new_sale_at", "renewal_sale_at",
        F.col("new_cash").cast("decimal(28,2)").alias("new_cash"),
        F.col("renewal_cash").cast("decimal(28,2)").alias("renewal_cash"),
    )


__all__ = [
    "approx_sale_amount_quantiles",
    "campaign_pacing_by_hour",
    "campaign_vs_prior_by_day",
    "category_campaign_summary",
    "cohort_refund_audit",
    "config_campaign_reports",
    "config_prior_to_date_reports",
    "cross_segment_orders",
    "exclusion_effect_by_campaign",
    "instalment_followthrough",
    "plan_mix_by_campaign",
]
