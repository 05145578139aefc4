"""Report measures: sales and cash split by paid-in-full and payment-plan.

A report row is built from two kinds of input rows, unioned and aggregated in a
single pass (with map-side partial aggregation):

* payment rows contribute their ``amt`` to cash;
* sale rows (one per order, its first qualifying payment) contribute 1 to sales.

Both carry the catalogue ``num_payments`` of their product: exactly 1 is paid
in full (``pif``), above 1 is a payment plan (``pp``); NULL, 0 or negative plans
count in the totals only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("pif_sales", "pif_cash", "pp_sales", "pp_cash", "total_sales", "total_cash")
COUNT_TYPE = "bigint"
CASH_TYPE = "decimal(28,2)"
TOTAL_LABEL = "Total"


def zero_amt() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def measure_type(name: str) -> str:
    return CASH_TYPE if name.endswith("_cash") else COUNT_TYPE


def measure_inputs(
    cash_rows: DataFrame,
    sale_rows: DataFrame,
    keys: Sequence[str],
    plan: str = "num_payments",
    amount: str = "amt",
) -> DataFrame:
    """Union cash contributions and sale contributions into ``keys, plan, amt, sales``."""
    cash = cash_rows.select(
        *keys, F.col(plan).alias("num_payments"), F.col(amount).alias("amt"), F.lit(0).alias("sales")
    )
    sales = sale_rows.select(
        *keys, F.col(plan).alias("num_payments"), zero_amt().alias("amt"), F.lit(1).alias("sales")
    )
    return cash.unionByName(sales)


def measure_aggregates(plan: str = "num_payments", sales: str = "sales", amount: str = "amt") -> list[Column]:
    n, s, a = F.col(plan), F.col(sales), F.col(amount)
    return [
        F.sum(F.when(n == 1, s).otherwise(0)).cast(COUNT_TYPE).alias("pif_sales"),
        F.sum(F.when(n == 1, a).otherwise(zero_amt())).cast(CASH_TYPE).alias("pif_cash"),
        F.sum(F.when(n > 1, s).otherwise(0)).cast(COUNT_TYPE).alias("pp_sales"),
        F.sum(F.when(n > 1, a).otherwise(zero_amt())).cast(CASH_TYPE).alias("pp_cash"),
        F.sum(s).cast(COUNT_TYPE).alias("total_sales"),
        F.sum(a).cast(CASH_TYPE).alias("total_cash"),
    ]


def summarize(inputs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row per key with the six measures."""
    return inputs.groupBy(*keys).agg(*measure_aggregates())


def zero_filled(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(measure_type(col)).alias(col)


def total_rows(
    report: DataFrame,
    group_keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    bucket: str = "bucket",
    label: str = TOTAL_LABEL,
) -> DataFrame:
    """The ``Total`` row(s): each measure summed over the report's bucket rows.

    Built as a separate global (or per-group) aggregate so that an empty report
    still gets its all-zero total; ``groups`` lists the groups that must appear
    even without bucket rows.
    """
    sums = [F.sum(m).alias(m) for m in MEASURES]
    if group_keys:
        totals = report.groupBy(*group_keys).agg(*sums)
        if groups is not None:
            totals = groups.select(*group_keys).distinct().join(totals, list(group_keys), "left")
    else:
        totals = report.agg(*sums)
    return totals.select(*group_keys, F.lit(label).alias(bucket), *[zero_filled(m) for m in MEASURES])


def with_total_rows(
    report: DataFrame,
    group_keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    bucket: str = "bucket",
) -> DataFrame:
    """Bucket rows (bucket cast to text) followed by their total row(s)."""
    body = report.select(*group_keys, F.col(bucket).cast("string").alias(bucket), *MEASURES)
    return body.unionByName(total_rows(body, group_keys, groups, bucket))


def summarize_with_totals(
    inputs: DataFrame,
    group_keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    bucket: str = "bucket",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Bucket rows and ``Total`` rows from a single ``rollup`` over the measure inputs.

    ``inputs`` has ``group_keys``, ``bucket`` and the measure input columns;
    bucket rows with a NULL bucket are dropped, so buckets must not be NULL.
    One zero row per group (from ``groups``, or a single row when there are no
    group keys) makes every group's total present even without input rows.
    ``sums`` names further columns of ``inputs`` to add up in the same pass.
    Returns ``group_keys, bucket`` (text), the six measures and ``sums``.
    """
    spark = inputs.sparkSession
    bucket_type = inputs.schema[bucket].dataType
    zero_cols = [
        F.lit(None).cast(bucket_type).alias(bucket), F.lit(None).cast("int").alias("num_payments"),
        zero_amt().alias("amt"), F.lit(0).alias("sales"), *[F.lit(0).cast(inputs.schema[c].dataType).alias(c) for c in sums],
    ]
    if group_keys:
        if groups is None:
            raise ValueError("groups are needed to give every group a total row")
        pads = groups.select(*group_keys, *zero_cols)
    else:
        pads = spark.range(1).select(*zero_cols)
    data = inputs.select(*group_keys, bucket, "num_payments", F.col("amt").cast("decimal(28,2)").alias("amt"),
                         "sales", *sums)
    rolled = data.unionByName(pads.withColumn("amt", F.col("amt").cast("decimal(28,2)"))).rollup(
        *group_keys, bucket
    ).agg(*measure_aggregates(), *[F.sum(c).alias(c) for c in sums], F.grouping(bucket).alias("_total"),
          *([F.grouping(group_keys[0]).alias("_all")] if group_keys else []))
    keep = (F.col("_total") == 1) | F.col(bucket).isNotNull()
    if group_keys:
        keep = keep & (F.col("_all") == 0)
    return rolled.where(keep).select(
        *group_keys,
        F.when(F.col("_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col(bucket).cast("string")).alias(bucket),
        *MEASURES, *sums,
    )


def in_display_order(report: DataFrame, group_keys: Sequence[str] = (), newest_first: bool = False,
                     bucket: str = "bucket") -> DataFrame:
    """Buckets oldest (or newest) first within each group, the total row last.

    A finished report has one row per bucket (days, hours or minutes of a
    campaign), so it is sorted in a single partition; a global ``orderBy``
    would add a sampling job for range partitioning.
    """
    b = F.col(bucket)
    return report.coalesce(1).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in group_keys],
        (b == TOTAL_LABEL).asc(),
        b.desc() if newest_first else b.asc(),
    )
