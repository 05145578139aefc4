"""What arriving payments change in campaign reports, as signed measures.

A late payment can become its order's first one. It then moves the order's sale to another day, and can bring all of
the order's cash into a campaign or take it out. Seen from one order, though, a campaign's report has a simple life:

* The order belongs to the campaign until a qualifying payment dated before the campaign (or without a time) arrives,
  and never again afterwards. Until then every payment on a campaign day counts from its arrival on.
* Its sale is the earliest of these payments so far, so it moves whenever an earlier one arrives.

So each payment adds its cash once and takes it away at most once, and sales move along the running minimum of an
order's arrivals. The changes of any set of orders add up: a report at any time is the plain sum of the changes up to
then, and after new payments only their orders have to be looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.timefn import day_of
from salesboard.operators.campaign import CampaignCohorts
from salesboard.operators.measures import MEASURES, measure_aggregates
from salesboard.operators.payments import sale_key

CHANGE_KEYS = ("report_id", "day", "loaded_at")


def report_changes(cohorts: CampaignCohorts, order_keys: Sequence[str] = ("id_order",), sign: Column | None = None) -> DataFrame:
    """``report_id, day, loaded_at`` and six signed measures: what the payments loaded then changed on that day.

    The payments of ``cohorts`` need a ``loaded_at``. Rows whose measures are all zero are left out. ``sign`` is a
    factor for the rows of an order, made of its ``order_keys``.
    """
    keys = [*order_keys, "report_id"]
    ts, day = F.col("transaction_date"), day_of(F.col("transaction_date"))
    rows = cohorts.rows_by_order().join(cohorts.campaigns, "spec_id").where(ts.isNull() | (day <= F.col("end_date")))
    if cohorts.exclusions is not None:
        rows = rows.join(cohorts.exclusions, ["exclusion_key", "id_order"], "left_anti")
    losing = F.when(ts.isNull() | (day < F.col("start_date")), F.col("loaded_at"))
    counted = (
        rows.withColumn("lost_at", F.min(losing).over(Window.partitionBy(*keys)))
        .where(day.between(F.col("start_date"), F.col("end_date")))
        .where(F.col("lost_at").isNull() | (F.col("loaded_at") < F.col("lost_at")))
    )
    # At most one row for each order and moment of arrival, however many payments arrived then.
    arrivals = counted.groupBy(*keys, "loaded_at", "lost_at").agg(F.min(sale_key()).alias("earliest"))
    so_far = Window.partitionBy(*keys).orderBy("loaded_at")
    sales = (
        arrivals.withColumn("sale", F.min("earliest").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumns({"before": F.lag("sale").over(so_far), "last": F.lead("loaded_at").over(so_far).isNull()})
        .where(F.col("last") | F.col("before").isNull() | (F.col("sale") != F.col("before")))
    )
    factor = F.lit(1) if sign is None else sign

    def change(at: Column, payment: str, amount: Column, count: int, when: Column) -> Column:
        return F.when(when, F.struct(
            at.alias("loaded_at"), day_of(F.col(f"{payment}transaction_date")).alias("day"),
            F.col(f"{payment}num_payments").alias("num_payments"), (factor * amount).cast("decimal(28,2)").alias("amt"),
            (factor * F.lit(count)).alias("sales")))

    at, lost_at, nothing = F.col("loaded_at"), F.col("lost_at"), F.lit(0)
    moved = F.col("before").isNull() | (F.col("sale") != F.col("before"))
    cash_changes = F.array(change(at, "", F.col("amt"), 0, F.lit(True)), change(lost_at, "", -F.col("amt"), 0, lost_at.isNotNull()))
    sale_changes = F.array(
        change(at, "sale.", nothing, 1, moved),
        change(at, "before.", nothing, -1, moved & F.col("before").isNotNull()),
        change(lost_at, "sale.", nothing, -1, F.col("last") & lost_at.isNotNull()),
    )
    changes = counted.select("report_id", F.explode(cash_changes).alias("c")).unionByName(sales.select("report_id", F.explode(sale_changes).alias("c")))
    summed = changes.where(F.col("c").isNotNull()).select("report_id", "c.*").groupBy(*CHANGE_KEYS).agg(*measure_aggregates())
    return summed.where(" or ".join(f"{m} <> 0" for m in MEASURES))
