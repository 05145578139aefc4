"""Campaign cohorts: the orders a campaign won and the payments its report counts.

A campaign report is defined by a *ranking spec* -- segment, category, minimum
amount and an optional time cutoff, which together decide which payments
qualify and therefore which payment is each order's sale -- plus a range of
calendar days and an optional set of excluded orders.

* The **cohort** is the set of non-NULL orders whose sale falls on a campaign
  day (a NULL sale time keeps an order out).
* The report's **payments** are the cohort orders' qualifying payments dated on
  a campaign day: an in-range instalment adds cash but no sale, an instalment of
  an order sold before the campaign adds nothing.
* Exclusions remove whole orders after the cohort is formed, so they never
  change another order's sale.

Many campaigns are evaluated in one plan: payments are joined once to a small
broadcast table of catalogue rows per spec, and a small broadcast campaigns table
maps specs to day ranges. An order's sale depends on all of its payments, so
payments are shuffled once, by order, into partitions of a steady size: more
payments make more tasks, not larger ones. Scan-level bounds (smallest minimum
amount, latest campaign day) are pushed into Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.text import in_segment
from salesboard.functions.timefn import date_lit, day_of, start_of_day
from salesboard.operators.measures import TOTAL_LABEL, summarize_with_totals
from salesboard.operators.payments import SALE_ORDER, flag_sales, sale_key

#: So many payments are looked at in one task.
PAYMENTS_PER_TASK = 250_000


def task_count(payments: DataFrame) -> int:
    """How many partitions to deal ``payments`` to, so that more of them make more tasks, not larger ones."""
    return 1 + payments.count() // PAYMENTS_PER_TASK


@dataclass(frozen=True)
class CampaignSpec:
    """One report to compute: ``report_id`` names it in multi-report output."""

    report_id: object
    segment: str
    category: str
    min_amount: Decimal
    start: dt.date
    end: dt.date
    cutoff: dt.datetime | None = None
    exclusion_key: object | None = None

    def rank_key(self) -> tuple:
        return (self.segment, self.category, Decimal(self.min_amount), self.cutoff)


def key_type(values: Iterable[object]) -> T.DataType:
    """The column type for report or exclusion keys."""
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, int) for v in values):
        return T.LongType()
    return T.StringType()


def report_keys(spark, specs: Sequence[CampaignSpec]) -> DataFrame:
    """One row per report: its ``report_id``."""
    schema = T.StructType([T.StructField("report_id", key_type(s.report_id for s in specs), False)])
    return spark.createDataFrame([(s.report_id,) for s in specs], schema)


def _spec_frames(spark, specs: Sequence[CampaignSpec]) -> tuple[DataFrame, DataFrame]:
    rank_ids: dict[tuple, int] = {}
    for s in specs:
        rank_ids.setdefault(s.rank_key(), len(rank_ids))
    rank_schema = T.StructType([
        T.StructField("spec_id", T.IntegerType(), False),
        T.StructField("segment", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("min_amount", T.DecimalType(18, 2), False),
        T.StructField("cutoff", T.TimestampNTZType(), True),
    ])
    ranks = spark.createDataFrame(
        [(i, k[0], k[1], k[2], k[3]) for k, i in rank_ids.items()], rank_schema
    )
    report_type = key_type(s.report_id for s in specs)
    excl_type = key_type(s.exclusion_key for s in specs)
    campaign_schema = T.StructType([
        T.StructField("report_id", report_type, False),
        T.StructField("spec_id", T.IntegerType(), False),
        T.StructField("start_date", T.DateType(), False),
        T.StructField("end_date", T.DateType(), False),
        T.StructField("exclusion_key", excl_type, True),
        T.StructField("report_min_amount", T.DecimalType(18, 2), False),
    ])
    campaigns = spark.createDataFrame(
        [(s.report_id, rank_ids[s.rank_key()], s.start, s.end, s.exclusion_key, Decimal(s.min_amount))
         for s in specs],
        campaign_schema,
    )
    return ranks, campaigns


class CampaignCohorts:
    """Lazily built DataFrames for a set of campaign reports over one input.

    ``exclusions`` has columns ``exclusion_key, id_order`` (ids already cleaned);
    a campaign uses the rows whose key equals its ``exclusion_key``.
    ``bucket`` maps a payment time to the report's bucket (day by default).
    """

    def __init__(
        self,
        payments: DataFrame,
        products: DataFrame,
        specs: Sequence[CampaignSpec],
        exclusions: DataFrame | None = None,
        bucket: Callable[[Column], Column] = day_of,
        payload: Sequence[str] = (),
        bounded: bool = True,
    ):
        if not specs:
            raise ValueError("at least one campaign is required")
        self.specs = list(specs)
        self.bucket = bucket
        self.payload = tuple(payload)
        spark = payments.sparkSession
        self.ranks, campaigns = _spec_frames(spark, self.specs)
        self.campaigns = F.broadcast(campaigns)  # one row per report, built from parameters
        self.exclusions = (
            exclusions.select("exclusion_key", "id_order").distinct()
            if exclusions is not None
            else None
        )

        ts = F.col("transaction_date")
        self.first_day = min(s.start for s in self.specs)
        self.last_day = max(s.end for s in self.specs)
        lowest_min = min(Decimal(s.min_amount) for s in self.specs)
        after_last_day = max(s.end for s in self.specs) + dt.timedelta(days=1)
        scan = payments.where(F.col("amt") > F.lit(lowest_min))
        if bounded:
            scan = scan.where(ts.isNull() | (ts < start_of_day(date_lit(after_last_day))))
        self.payments = payments
        self.scan = scan
        self.catalogue = products.join(F.broadcast(self.ranks), "category").where(
            in_segment(F.col("product"), F.col("segment"))
        ).select("product", "num_payments", "spec_id", "min_amount", "cutoff")
        self.rows = self._qualifying(scan)

    def _qualifying(self, payments: DataFrame) -> DataFrame:
        """``payments`` joined to the catalogue rows under which they qualify, one row per ranking spec."""
        ts, cut = F.col("transaction_date"), F.col("cutoff")
        return (
            payments.join(F.broadcast(self.catalogue), "product")
            .where(F.col("amt") > F.col("min_amount"))
            .where(cut.isNull() | (ts.isNotNull() & (ts <= cut)))
            .drop("min_amount", "cutoff")
        )

    @cached_property
    def tasks(self) -> int:
        """How many partitions to deal the orders to."""
        return task_count(self.payments)

    def rows_by_order(self) -> DataFrame:
        """``rows`` of non-NULL orders, all rows of an order in one partition.

        They are dealt out before the join with the catalogue, which repeats a payment for every spec.
        """
        names = F.broadcast(self.catalogue.select("product"))
        owned = self.scan.where(F.col("id_order").isNotNull()).join(names, "product", "left_semi")
        return self._qualifying(owned.repartition(self.tasks, "id_order"))

    def rows_with_sale(self) -> DataFrame:
        """``rows_by_order``, each row with its order's sale in its ranking spec as ``sale``."""
        whole_order = Window.partitionBy("spec_id", "id_order")
        return self.rows_by_order().withColumn("sale", F.min(sale_key(*self.payload)).over(whole_order))

    # -- orders -----------------------------------------------------------
    def sales(self) -> DataFrame:
        """Each order's sale per ranking spec: ``spec_id, id_order, sale``."""
        return self.rows.groupBy("spec_id", "id_order").agg(F.min(sale_key(*self.payload)).alias("sale"))

    def cohort(self, apply_exclusions: bool = True) -> DataFrame:
        """Cohort orders: ``report_id, id_order, sale`` (plus campaign columns)."""
        rows = self.joined_rows(apply_exclusions)
        return rows.where(sale_key(*self.payload).eqNullSafe(F.col("sale"))).select(
            "spec_id", "id_order", "sale", *[c for c in self.campaigns.columns if c != "spec_id"])

    # -- payments ---------------------------------------------------------
    def in_range_rows(self) -> DataFrame:
        """Qualifying payments dated on their campaign's days, one row per campaign."""
        ts = F.col("transaction_date")
        return (
            self.rows.where(ts.isNotNull())
            .join(self.campaigns, "spec_id")
            .where(day_of(ts).between(F.col("start_date"), F.col("end_date")))
        )

    def cohort_rows(self, apply_exclusions: bool = True, with_sale: bool = False) -> DataFrame:
        """The payments each campaign report counts (repeated rows stay repeated)."""
        rows = self.in_range_rows()
        cohort = self.cohort(apply_exclusions)
        if with_sale:
            return rows.join(cohort.select("report_id", "id_order", "sale"), ["report_id", "id_order"])
        return rows.join(cohort.select("report_id", "id_order"), ["report_id", "id_order"], "left_semi")

    def flagged_cohort_rows(self, apply_exclusions: bool = True) -> DataFrame:
        """Cohort payments with ``sales`` = 1 on exactly one row per order.

        A cohort order's sale lies on the campaign's days and precedes all its
        other payments, so it is the first of the rows that the report counts.
        """
        return flag_sales(self.cohort_rows(apply_exclusions), ("report_id", "id_order"))

    # -- reports ----------------------------------------------------------
    def joined_rows(self, apply_exclusions: bool = True) -> DataFrame:
        """Cohort payments collapsed to distinct rows, each with its order's sale.

        Columns: ``report_id, spec_id, id_order``, the sale-ordering columns and
        any payload, ``copies`` (identical rows collapsed), ``sale`` and
        ``is_sale`` (true on the one distinct row that is the order's sale).
        """
        ts = F.col("transaction_date")
        sold_at = F.col("sale.transaction_date")
        first, after_last = (start_of_day(date_lit(d)) for d in (self.first_day, self.last_day + dt.timedelta(days=1)))
        distinct_rows = (
            self.rows_with_sale().where((sold_at >= first) & (ts < after_last))
            .groupBy("spec_id", "id_order", *SALE_ORDER, *self.payload, "sale")
            .agg(F.count("*").alias("copies"))
        )
        joined = (
            distinct_rows.join(self.campaigns, "spec_id")
            .where(day_of(ts).between(F.col("start_date"), F.col("end_date"))
                   & day_of(sold_at).between(F.col("start_date"), F.col("end_date")))
        )
        if apply_exclusions and self.exclusions is not None:
            joined = joined.join(self.exclusions, ["exclusion_key", "id_order"], "left_anti")
        is_sale = F.lit(True)
        for c in SALE_ORDER:
            is_sale = is_sale & F.col(c).eqNullSafe(F.col(f"sale.{c}"))
        return joined.withColumn("is_sale", is_sale)

    def measure_inputs(self, apply_exclusions: bool = True, rows: DataFrame | None = None, sums: Sequence[str] = ()) -> DataFrame:
        """``report_id, bucket, num_payments, amt, sales`` in one pass over the cohort payments.

        The distinct row that is an order's sale carries the sale; cash is
        the amount times the copy count. ``rows`` are the ``joined_rows``, if
        they were given further columns; ``sums`` names those to keep.
        """
        rows = self.joined_rows(apply_exclusions) if rows is None else rows
        return rows.select(
            "report_id",
            self.bucket(F.col("transaction_date")).alias("bucket"),
            "num_payments",
            (F.col("amt") * F.col("copies")).cast("decimal(28,2)").alias("amt"),
            F.col("is_sale").cast("int").alias("sales"),
            *sums,
        )

    def reports(self, apply_exclusions: bool = True, rows: DataFrame | None = None, sums: Sequence[str] = ()) -> DataFrame:
        """Bucket rows plus one ``Total`` row per report (zeros when it has no rows).

        Bucket rows and totals come from one ``rollup`` over the measure
        inputs; one zero row per report guarantees every report its total.
        Further columns of ``rows`` can be added up beside the measures, as in ``measure_inputs``.
        """
        return summarize_with_totals(self.measure_inputs(apply_exclusions, rows, sums), ["report_id"],
                                     self.campaigns.select("report_id"), sums=sums)

    def bucket_measures(self, apply_exclusions: bool = True) -> DataFrame:
        """One row per report and bucket with rows (bucket as text)."""
        return self.reports(apply_exclusions).where(F.col("bucket") != F.lit(TOTAL_LABEL))

    def totals(self, apply_exclusions: bool = True) -> DataFrame:
        """One total row per report: ``report_id`` and the measures."""
        return self.reports(apply_exclusions).where(F.col("bucket") == F.lit(TOTAL_LABEL)).drop("bucket")


def exclusion_list(spark, ids: Sequence[str], key: object = None) -> DataFrame:
    """Exclusions from a literal list of order ids (which must not contain NULL)."""
    if any(i is None for i in ids):
        raise ValueError("excluded order ids must not contain NULL")
    schema = T.StructType([
        T.StructField("exclusion_key", key_type([key]), True),
        T.StructField("id_order", T.StringType(), False),
    ])
    return spark.createDataFrame([(key, str(i)) for i in ids], schema)
