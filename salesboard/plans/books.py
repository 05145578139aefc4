"""Clean books: repaired payments, refunds taken off, and the final figures of every campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.operators.campaign import CampaignCohorts
from salesboard.operators.measures import CASH_TYPE, COUNT_TYPE
from salesboard.plans.campaigns import campaign_exclusions, campaign_specs, config_campaign_reports

REPAIRED_COLUMNS = ("payment_id", "id_order", "transaction_date", "product", "category", "num_payments", "amt",
                    "payment_method", "loaded_at", "problem")
#: White space of every script, at both ends.
_ENDS = r"(?U)^\s+|\s+$"


def _same_name(name: Column) -> Column:
    """Product names that differ in case and white space only give the same text."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), _ENDS, ""), r"(?U)\s+", " ")


def resolved_catalogue(products: DataFrame) -> DataFrame:
    """One row per product name: the category and the plan on which its catalogue rows agree, NULL where they do not.

    ``ambiguous`` marks names with several categories.
    """
    agreed = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    return products.where(F.col("product").isNotNull()).groupBy("product").agg(
        agreed("category"), agreed("num_payments"), F.coalesce(F.min("category") != F.max("category"), F.lit(False)).alias("ambiguous"))


def repair_payments(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Each payment once, with a clean order id and the catalogue's name, category and plan; ``problem`` says what
    cannot be repaired.

    A name that the catalogue does not list exactly becomes the only one it could mean. Repairing repaired payments
    changes nothing, and neither do repeated payments or catalogue rows.
    """
    row = F.struct(*[c for c in ("id_order", "transaction_date", "product", "amt", "payment_method", "loaded_at")])
    once = payments.groupBy("payment_id").agg(F.min(row).alias("p")).select("payment_id", "p.*")
    known = resolved_catalogue(products)
    meant = known.groupBy(_same_name(F.col("product")).alias("_key")).agg(F.count("*").alias("_names"), F.min("product").alias("_meant")).where("_names = 1")
    named = (
        once.withColumnRenamed("product", "written").join(known.select(F.col("product").alias("_exact")), F.col("written") == F.col("_exact"), "left")
        .join(meant, _same_name(F.col("written")) == F.col("_key"), "left")
        .withColumn("found", F.coalesce("_exact", "_meant"))
    )
    ts, order = F.col("transaction_date"), F.regexp_replace("id_order", _ENDS, "")
    problem = (
        F.when(ts.isNull(), "no_time").when(ts > F.col("loaded_at"), "future_time").when(F.col("amt").isNull(), "no_amount")
        .when(F.col("found").isNull(), "unknown_product").when(F.col("ambiguous"), "ambiguous_product")
    )
    return named.join(known, F.col("found") == F.col("product"), "left").select(
        "payment_id", F.when(order != "", order).alias("id_order"), "transaction_date", F.coalesce("found", "written").alias("product"),
        "category", "num_payments", "amt", "payment_method", "loaded_at", problem.alias("problem"))


def match_refunds(payments: DataFrame) -> DataFrame:
    """``payment_id, amt, reversed_by``: charges that a refund reverses, and refunds that reverse none.

    A refund reverses the latest charge of its order, product and amount that is not reversed yet, so charges and
    refunds pair up like brackets. The number of open charges at each event gives its depth, and at one depth charges
    and refunds alternate: a charge belongs to the refund that follows it there. Only payments that have a refund of
    their order, product and amount are looked at.
    """
    key = ["id_order", "product", "size"]
    rows = payments.where(" and ".join(f"{c} is not null" for c in ("id_order", "product", "transaction_date", "amt")) + " and amt <> 0")
    events = rows.select("payment_id", "id_order", "product", "transaction_date", "amt", F.abs("amt").alias("size"))
    events = events.join(events.where("amt < 0").select(*key).distinct(), key, "left_semi").dropDuplicates(["payment_id"])
    step = F.when(F.col("amt") > 0, 1).otherwise(-1)
    in_time = [F.col("transaction_date"), step.desc(), F.col("payment_id")]  # a charge can be reversed at its own moment
    so_far = Window.partitionBy(*key).orderBy(*in_time).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("balance", F.sum(step).over(so_far)).withColumn("lowest", F.least(F.lit(0), F.min("balance").over(so_far)))
    events = events.withColumn("before_lowest", F.coalesce(F.lag("lowest").over(Window.partitionBy(*key).orderBy(*in_time)), F.lit(0)))
    idle = (F.col("amt") < 0) & (F.col("lowest") < F.col("before_lowest"))  # no charge was open
    depth = F.col("balance") - F.col("lowest") + F.when(F.col("amt") < 0, 1).otherwise(0)
    events = events.withColumns({"idle": idle, "depth": F.when(~idle, depth)})
    following = F.lead(F.struct("payment_id", "amt")).over(Window.partitionBy(*key, "depth").orderBy(*in_time))
    return events.withColumn("next", following).where(F.col("idle") | ((F.col("amt") > 0) & (F.col("next.amt") < 0))).select(
        "payment_id", "amt", F.when(~F.col("idle"), F.col("next.payment_id")).alias("reversed_by"))


def net_campaign_reports(payments, products, campaigns, order_exclusions, matched: DataFrame | None = None) -> DataFrame:
    """Every campaign's daily report with refunds taken off the day of the payment they reverse.

    A refund that comes after the campaign still counts, and none moves a sale to another payment. ``matched`` is
    what ``match_refunds`` gives for the same payments, if it is known already.
    """
    matched = match_refunds(payments) if matched is None else matched
    cohorts = CampaignCohorts(payments, products, campaign_specs(campaigns), campaign_exclusions(order_exclusions))
    back = matched.where("amt > 0").select("payment_id", F.lit(True).alias("back"))  # each charge once
    taken_off = lambda value, kind: F.when(F.col("back"), value).otherwise(0).cast(kind)
    rows = cohorts.joined_rows().join(back, "payment_id", "left").withColumns({
        "refunded_sales": taken_off(F.col("is_sale").cast("int"), COUNT_TYPE), "refunded_cash": taken_off(F.col("amt") * F.col("copies"), CASH_TYPE)})
    sales, cash = F.col("refunded_sales"), F.col("refunded_cash").cast(CASH_TYPE)
    return cohorts.reports(rows=rows, sums=("refunded_sales", "refunded_cash")).select(
        F.col("report_id").alias("campaign_id"), "bucket", "total_sales", "total_cash", sales.alias("refunded_sales"), cash.alias("refunded_cash"),
        (F.col("total_sales") - sales).alias("net_sales"), (F.col("total_cash") - cash).cast(CASH_TYPE).alias("net_cash"))


def closing_report(repaired: DataFrame, payments, products, campaigns, order_exclusions, matched: DataFrame | None = None) -> DataFrame:
    """Each campaign's final figures from repaired payments, beside those that the dashboard reported.

    ``repaired`` holds the usable payments of ``repair_payments``; the rest are the tables as they are.
    """
    final = net_campaign_reports(repaired, resolved_catalogue(products), campaigns, order_exclusions, matched)
    reported = config_campaign_reports(payments, products, campaigns, order_exclusions).select(
        "campaign_id", "bucket", F.col("total_sales").alias("reported_sales"), F.col("total_cash").alias("reported_cash"))
    kind = lambda c: COUNT_TYPE if c.endswith("_sales") else CASH_TYPE
    both = final.join(reported, ["campaign_id", "bucket"], "full")
    return both.select("campaign_id", "bucket", *[F.coalesce(c, F.lit(0)).cast(kind(c)).alias(c) for c in both.columns if c not in ("campaign_id", "bucket")])
