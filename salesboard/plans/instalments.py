"""Payment plans: instalments still to come, and plans paid to the end.

The catalogue says how many payments a plan has. A payment loaded twice is one instalment, and refunds undo none.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.timefn import day_of, month_text
from salesboard.operators.campaign import CampaignCohorts
from salesboard.operators.payments import qualify
from salesboard.plans.campaigns import campaign_exclusions, campaign_specs

#: Days from one instalment to the next.
INSTALMENT_DAYS = 30


def unpaid_instalments_by_month(payments: DataFrame, products: DataFrame, *, category: str = config.CATEGORY,
                                min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Cash that payment plans still have to bring, by the month in which it falls due, overdue months included.

    A plan is an order and a product. It starts with its earliest payment, and every instalment is expected to be
    like that one. Plans without any payment time have no due dates and are left out.
    """
    ts = F.col("transaction_date")
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment="all")
    plans = rows.where((F.col("num_payments") > 1) & F.col("id_order").isNotNull()).groupBy("id_order", "product").agg(
        F.max("num_payments").alias("length"), F.count_distinct("payment_id").cast("int").alias("paid"),
        F.min(F.when(ts.isNotNull(), F.struct("transaction_date", "amt"))).alias("first"))
    due = lambda number: F.date_add(day_of(F.col("first.transaction_date")), (number - 1) * INSTALMENT_DAYS)
    unpaid = plans.where(F.col("first").isNotNull() & (F.col("paid") < F.col("length"))).select(
        "first", "paid", F.explode(F.sequence(F.col("paid") + 1, F.col("length"))).alias("number"))
    month = month_text(due(F.col("number")))
    # Two instalments of one plan can fall due in one month; the earlier of them stands for the plan.
    first_there = (F.col("number") == F.col("paid") + 1) | (month != month_text(due(F.col("number") - 1)))
    return unpaid.select(month.alias("month"), F.col("first.amt").alias("amt"), first_there.cast("int").alias("plans")).groupBy("month").agg(
        F.sum("plans").cast("bigint").alias("plans"), F.count("*").cast("bigint").alias("instalments"),
        F.sum("amt").cast("decimal(28,2)").alias("cash")).orderBy("month")


def plan_completion_by_campaign(payments, products, campaigns, order_exclusions) -> DataFrame:
    """How many of each campaign's payment-plan orders have paid all instalments, by the length of the plan.

    Only payments for the product that was sold count, whenever they were made.
    """
    cohorts = CampaignCohorts(payments, products, campaign_specs(campaigns), campaign_exclusions(order_exclusions), bounded=False)
    of_plan = (F.col("sale.num_payments") > 1) & (F.col("product") == F.col("sale.product"))
    plans = cohorts.rows_with_sale().where(of_plan).groupBy(
        "spec_id", "id_order", day_of(F.col("sale.transaction_date")).alias("sold_on"), F.col("sale.num_payments").alias("length"),
    ).agg(F.count_distinct("payment_id").alias("paid"))
    paid = plans.join(cohorts.campaigns, "spec_id").where(F.col("sold_on").between(F.col("start_date"), F.col("end_date"))).join(
        cohorts.exclusions, ["exclusion_key", "id_order"], "left_anti")
    completed = F.sum((F.col("paid") >= F.col("length")).cast("bigint"))
    return paid.groupBy(F.col("report_id").alias("campaign_id"), F.col("length").alias("num_payments")).agg(
        F.count("*").alias("orders"), completed.alias("completed_orders"), (completed.cast("double") / F.count("*")).alias("completion_share"),
    ).orderBy("campaign_id", "num_payments")
