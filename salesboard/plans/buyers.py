"""Reports that follow buyers from one order to the next.

Orders and buyers are linked many to many: a link can be repeated, an order can have two buyers and then counts for
both, and a guest's order has none and counts for nobody. Order ids are compared exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.timefn import elapsed_seconds, month_text, ntz
from salesboard.operators.campaign import CampaignCohorts
from salesboard.plans.campaigns import campaign_exclusions, campaign_specs

#: Length of a buyer's month.
MONTH_DAYS = 30


def _links(order_buyers: DataFrame) -> DataFrame:
    return order_buyers.select("id_order", "buyer_id").where(F.col("buyer_id").isNotNull()).distinct()


def _buyer_sales(payments, products, campaigns, order_exclusions, order_buyers) -> DataFrame:
    """``report_id, buyer_id, id_order, sale_at`` and the campaign's days: the sales each campaign made to each buyer."""
    cohorts = CampaignCohorts(payments, products, campaign_specs(campaigns), campaign_exclusions(order_exclusions))
    return cohorts.cohort().join(_links(order_buyers), "id_order").select(
        "report_id", "buyer_id", "id_order", F.col("sale.transaction_date").alias("sale_at"), "start_date", "end_date")


def _won_buyers(*tables: DataFrame) -> DataFrame:
    """``report_id, buyer_id, won_at``: every campaign's buyers, each won at the first sale there."""
    return _buyer_sales(*tables).groupBy("report_id", "buyer_id").agg(F.min("sale_at").alias("won_at"))


def buyer_renewals_by_campaign(payments, products, campaigns, order_exclusions, order_buyers) -> DataFrame:
    """Of the buyers each campaign won, how many bought a renewal afterwards, by month of their first one.

    A renewal is an order's first payment for a renewal product, at any time after the buyer was won and whatever
    order it belongs to. ``renewed_share`` adds up the months so far.
    """
    won = _won_buyers(payments, products, campaigns, order_exclusions, order_buyers)
    renewals = CampaignCohorts(payments, products, [replace(s, segment="renewal") for s in campaign_specs(campaigns)], bounded=False)
    # Campaigns with one category and minimum share their renewals, which are therefore linked to buyers once.
    bought = renewals.sales().join(_links(order_buyers), "id_order").select("spec_id", "buyer_id", F.col("sale.transaction_date").alias("renewed_at"))
    later = (
        won.join(renewals.campaigns.select("report_id", "spec_id"), "report_id").join(bought, ["spec_id", "buyer_id"])
        .where(F.col("renewed_at") > F.col("won_at"))
        .groupBy("report_id", "buyer_id").agg(F.min("renewed_at").alias("renewed_at"))
    )
    months = later.groupBy("report_id", month_text(F.col("renewed_at")).alias("month")).agg(F.count("*").alias("renewed_buyers"))
    so_far = F.sum("renewed_buyers").over(Window.partitionBy("report_id").orderBy("month"))
    buyers = won.groupBy("report_id").agg(F.count("*").alias("buyers"))
    return months.join(buyers, "report_id").select(
        F.col("report_id").alias("campaign_id"), "month", "buyers", "renewed_buyers",
        (so_far.cast("double") / F.col("buyers")).alias("renewed_share"),
    ).orderBy("campaign_id", "month")


def repeat_buyers_across_campaigns(payments, products, campaigns, order_exclusions, order_buyers) -> DataFrame:
    """Buyers who are a sale in more than one campaign, and whether two of these had no day in common."""
    sales = _buyer_sales(payments, products, campaigns, order_exclusions, order_buyers)
    # One row per buyer and order first: an account with very many orders is then counted, not collected.
    orders = sales.groupBy("buyer_id", "id_order").agg(
        F.collect_set("report_id").alias("ids"), F.min("sale_at").alias("first_at"), F.max("sale_at").alias("last_at"),
        F.max("start_date").alias("last_start"), F.min("end_date").alias("first_end"))
    per_order = orders.groupBy("buyer_id").agg(
        F.count("*").alias("orders"), F.min("first_at").alias("first_sale_at"), F.max("last_at").alias("last_sale_at"),
        (F.max("last_start") > F.min("first_end")).alias("returned"))
    ids = orders.select("buyer_id", F.explode("ids").alias("id")).groupBy("buyer_id").agg(F.array_sort(F.collect_set("id")).alias("campaign_ids"))
    return ids.where(F.size("campaign_ids") > 1).join(per_order, "buyer_id").select(
        "buyer_id", F.size("campaign_ids").cast("bigint").alias("campaigns"), "campaign_ids", "orders", "first_sale_at", "last_sale_at", "returned")


def buyer_value_by_month(payments, products, campaigns, order_exclusions, order_buyers) -> DataFrame:
    """What each campaign's buyers paid per month since they were won, refunds taken off, over all their orders.

    Months have 30 days and count only for buyers who finished them by the last loading of payments, so that recent
    months do not look poor. ``lifetime_value`` adds up the months' cash per buyer.
    """
    loaded_until = payments.agg(F.max("loaded_at")).first()[0]
    if loaded_until is None:
        loaded_until = dt.datetime.min
    months = lambda start, end: F.floor(elapsed_seconds(start, end) / F.lit(MONTH_DAYS * 86_400)).cast("int")
    won = _won_buyers(payments, products, campaigns, order_exclusions, order_buyers)
    won = won.withColumn("finished", months(F.col("won_at"), ntz(loaded_until))).where("finished > 0")
    ts = F.col("transaction_date")
    paid = (
        payments.where(ts.isNotNull() & F.col("amt").isNotNull()).select("payment_id", "id_order", "transaction_date", "amt").distinct()
        .join(_links(order_buyers), "id_order").join(won, "buyer_id").where(ts >= F.col("won_at"))
        .withColumn("month_number", months(F.col("won_at"), ts)).where(F.col("month_number") < F.col("finished"))
        .groupBy("report_id", "buyer_id", "month_number").agg(F.sum("amt").alias("cash"), F.max((F.col("amt") > 0).cast("int")).alias("paying"))
        .groupBy("report_id", "month_number").agg(F.sum("cash").alias("cash"), F.sum("paying").alias("paying"))
    )
    counted = won.select("report_id", F.explode(F.sequence(F.lit(0), F.col("finished") - 1)).alias("month_number"))
    buyers = counted.groupBy("report_id", "month_number").agg(F.count("*").alias("buyers"))
    cash = F.coalesce("cash", F.lit(0)).cast("decimal(28,2)")
    so_far = F.sum(F.col("net_cash").cast("double") / F.col("buyers")).over(Window.partitionBy("report_id").orderBy("month_number"))
    return buyers.join(paid, ["report_id", "month_number"], "left").select(
        F.col("report_id").alias("campaign_id"), "report_id", "month_number", "buyers",
        F.coalesce("paying", F.lit(0)).cast("bigint").alias("paying_buyers"), cash.alias("net_cash"),
    ).withColumn("lifetime_value", so_far).drop("report_id").orderBy("campaign_id", "month_number")
