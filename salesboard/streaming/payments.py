"""Streaming versions of the sales reports.

Payments arrive in any order and in micro-batches of any size. A late payment
can become an order's first one, which moves its sale to another bucket and
can move all of the order's cash into or out of a cohort, so no report row is
final and no watermark may drop late rows.

The campaign and trailing-window streams keep every order's payments in Spark's
state store (see ``orders``), dealt to ``tasks`` partitions at least: give them
``stream_tasks`` of the payments' folder, so that a long history makes more
tasks, not larger ones. A micro-batch writes what its orders change, as
signed measures, and a report is the sum of these few rows. The first-payment
stream writes each order's earliest payment per batch and takes the minimum.
The dashboard stream keeps every qualifying payment and recomputes all reports.
Per-batch rows are stored as parts that a replayed batch overwrites (see
``state.BatchParts``); reports are replaced as a whole in a ``CommittedTable``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesboard import config
from salesboard.functions.timefn import EPOCH_NTZ, minute_of, ntz, shift_minutes
from salesboard.operators.campaign import CampaignCohorts, CampaignSpec, key_type, report_keys, task_count
from salesboard.operators.changes import CHANGE_KEYS, report_changes
from salesboard.operators.measures import MEASURES, in_display_order, measure_type, summarize_with_totals, with_total_rows
from salesboard.operators.payments import first_payments, qualify
from salesboard.plans.refresh import SNAPSHOT_SCHEMA, dashboard_rows, in_report_order
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import PAYMENTS, struct_of
from salesboard.streaming.orders import SIGN, before_and_after, orders_with_payments
from salesboard.streaming.state import BatchParts, start_keyed

PAYMENT_ROWS = struct_of(PAYMENTS)

FIRST_SCHEMA = T.StructType([
    T.StructField("id_order", T.StringType()),
    T.StructField("sale", T.StructType([
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("product", T.StringType()),
        T.StructField("num_payments", T.IntegerType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("payment_id", T.LongType()),
    ])),
])


def measure_fields() -> list[T.StructField]:
    return [T.StructField(m, T.DecimalType(28, 2) if m.endswith("cash") else T.LongType()) for m in MEASURES]


def _report_schema(key: tuple[str, T.DataType] | None = None) -> T.StructType:
    fields = [T.StructField(key[0], key[1])] if key else []
    return T.StructType([*fields, T.StructField("bucket", T.StringType()), *measure_fields()])


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str, tasks: int = 1) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_keyed(stream.sparkSession, writer, tasks)


# -- each order's first qualifying payment -------------------------------------


def _earliest_per_order(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id_order").agg(F.min("sale").alias("sale"))


def first_payment_parts(spark, state_root: str) -> BatchParts:
    """Per-batch earliest payments; compaction keeps one row per order."""
    return BatchParts(spark, state_root, FIRST_SCHEMA, reducer=_earliest_per_order)


def start_first_payments(stream: DataFrame, products: DataFrame, state_root: str, checkpoint: str, *,
                         trigger: dict, segment: str = "new", category: str = config.CATEGORY,
                         min_amount: Decimal = config.MIN_AMOUNT, compact_every: int = 20) -> StreamingQuery:
    """Keep each order's first qualifying payment current as payments stream in."""
    spark = stream.sparkSession
    parts = first_payment_parts(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = qualify(batch, products, category=category, min_amount=min_amount, segment=segment)
        parts.write(first_payments(rows), batch_id)
        parts.maybe_compact(batch_id, compact_every)

    return _start(stream, handle, checkpoint, trigger, "first_payments")


def read_first_payments(spark, state_root: str) -> DataFrame:
    """The current first payment of every order: the minimum over all batches."""
    current = _earliest_per_order(first_payment_parts(spark, state_root).read())
    return current.select(
        "id_order", F.col("sale.transaction_date").alias("sale_at"), F.col("sale.product").alias("product"),
        F.col("sale.num_payments").alias("num_payments"), F.col("sale.amt").alias("amt"),
    )


# -- campaign reports ------------------------------------------------------------


def report_change_parts(spark, root: str, specs: Sequence[CampaignSpec], timed: bool = False) -> BatchParts:
    """Per-batch changes of campaign reports; ``timed`` keeps the time at which each payment was loaded."""
    keys = [T.StructField("report_id", key_type(s.report_id for s in specs)), T.StructField("day", T.DateType())]
    keys += [T.StructField("loaded_at", T.TimestampNTZType())] if timed else []
    schema = T.StructType([*keys, *measure_fields()])

    def add_up(parts: DataFrame) -> DataFrame:
        sums = parts.groupBy(*[k.name for k in keys]).agg(*[F.sum(m).cast(measure_type(m)).alias(m) for m in MEASURES])
        return sums.where(" or ".join(f"{m} <> 0" for m in MEASURES))

    return BatchParts(spark, root, schema, reducer=add_up)


def start_report_changes(stream: DataFrame, products: DataFrame, specs: Sequence[CampaignSpec], parts: BatchParts,
                         checkpoint: str, *, trigger: dict, exclusions: DataFrame | None = None,
                         compact_every: int = 20, after_batch: Callable[[], None] = lambda: None,
                         tasks: int = 1) -> StreamingQuery:
    """Write what every micro-batch of payments changes in the campaigns' daily reports, as signed measures."""
    orders = orders_with_payments(stream, products, sorted({s.category for s in specs}), min(Decimal(s.min_amount) for s in specs))
    timed = "loaded_at" in parts.schema.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders_now = batch.where(F.col("id_order").isNotNull()).persist()  # else every use would go through the state again
        rows = before_and_after(orders_now)
        if not timed:
            rows = rows.withColumn("loaded_at", ntz(EPOCH_NTZ))
        changes = report_changes(CampaignCohorts(rows, products, specs, exclusions), ("id_order", SIGN), F.col(SIGN))
        parts.write(parts.reducer(changes), batch_id)
        orders_now.unpersist()
        parts.maybe_compact(batch_id, compact_every)
        after_batch()

    return _start(orders, handle, checkpoint, trigger, "report_changes", tasks)


def read_report_changes(parts: BatchParts) -> DataFrame:
    """One row per report, day and loading time that changed; rows up to any time add up to the report then."""
    rows = parts.read()
    return parts.reducer(rows.repartition(task_count(rows), *CHANGE_KEYS))


def start_campaign_reports(stream: DataFrame, products: DataFrame, specs: Sequence[CampaignSpec],
                           state_root: str, published: CommittedTable, checkpoint: str, *, trigger: dict,
                           exclusions: DataFrame | None = None, key_name: str | None = None,
                           compact_every: int = 20, tasks: int = 1) -> StreamingQuery:
    """Keep daily campaign reports current; restate days when late payments arrive.

    Each batch adds its changes, one row per changed day, and publishes the sums of all changes as a whole. The state
    belongs to these ``specs``: give other ones a folder and a checkpoint of their own (see ``definition_key``).
    """
    parts = report_change_parts(stream.sparkSession, state_root, specs)
    publish = lambda: publish_campaign_reports(parts, specs, published, key_name)
    return start_report_changes(stream, products, specs, parts, checkpoint, trigger=trigger, exclusions=exclusions,
                                compact_every=compact_every, after_batch=publish, tasks=tasks)


def publish_campaign_reports(parts: BatchParts, specs: Sequence[CampaignSpec], published: CommittedTable,
                             key_name: str | None = None) -> None:
    """Replace the published reports by the sums of all changes, with a total row for every report."""
    days = parts.reducer(parts.read()).select("report_id", F.col("day").cast("string").alias("bucket"), *MEASURES)
    reports_df = with_total_rows(days, ["report_id"], report_keys(parts.spark, specs))
    published.replace(reports_df.withColumnRenamed("report_id", key_name) if key_name else reports_df.drop("report_id"))


def read_campaign_reports(published: CommittedTable, key_name: str | None = None,
                          key_type: T.DataType = T.LongType()) -> DataFrame:
    schema = _report_schema((key_name, key_type) if key_name else None)
    return in_display_order(published.read(schema), [key_name] if key_name else [])


def single_campaign_spec(segment: str = "new") -> tuple[CampaignSpec, tuple[str, ...]]:
    """The dashboard's current campaign (``new``) or renewal campaign (``renewal``) and its excluded orders."""
    if segment == "renewal":
        return (CampaignSpec(0, "renewal", config.CATEGORY, config.MIN_AMOUNT, config.RENEWAL_START,
                             config.RENEWAL_END, None, 0), config.RENEWAL_EXCLUDED_ORDERS)
    return CampaignSpec(0, segment, config.CATEGORY, config.MIN_AMOUNT, config.CURRENT_START,
                        config.CURRENT_END, None, 0), ()


# -- trailing window -------------------------------------------------------------

WINDOW_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("num_payments", T.IntegerType()),
    T.StructField("amt", T.DecimalType(28, 2)),
    T.StructField("sales", T.LongType()),
])


def _add_up_moments(parts: DataFrame) -> DataFrame:
    """One row per payment time and plan, in order of time, so that files outside a window are skipped unread."""
    sums = parts.groupBy("transaction_date", "num_payments").agg(F.sum("amt").cast("decimal(28,2)").alias("amt"), F.sum("sales").alias("sales"))
    return sums.where("amt <> 0 or sales <> 0").repartitionByRange("transaction_date").sortWithinPartitions("transaction_date")


def _window_parts(spark, root: str) -> tuple[BatchParts, BatchParts]:
    """Signed cash and sales by payment time, and the earliest payments without an order id."""
    return (BatchParts(spark, f"{root}/moments", WINDOW_SCHEMA, reducer=_add_up_moments),
            BatchParts(spark, f"{root}/unowned", FIRST_SCHEMA, reducer=_earliest_per_order))


def start_recent_sales(stream: DataFrame, products: DataFrame, state_root: str, checkpoint: str, *,
                       trigger: dict, segment: str = "new", category: str = config.CATEGORY,
                       min_amount: Decimal = config.MIN_AMOUNT, compact_every: int = 20,
                       tasks: int = 1) -> StreamingQuery:
    """Keep the cash and the sales of every moment, from which the trailing-window report is read.

    A new payment adds its cash, and where it becomes its order's first one, the sale leaves the moment it had before.
    Payments without an order id count as one order; only the earliest of them is kept for its sale.
    """
    moments, unowned = _window_parts(stream.sparkSession, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = qualify(before_and_after(batch), products, category=category, min_amount=min_amount, segment=segment)
        cash = rows.select("transaction_date", "num_payments", (F.col("amt") * F.col(SIGN)).alias("amt"), F.lit(0).alias("sales"))
        first = first_payments(rows.where(F.col("id_order").isNotNull()), ("id_order", SIGN))
        sales = first.select("sale.transaction_date", "sale.num_payments", F.lit(0).alias("amt"), F.col(SIGN).alias("sales"))
        moments.write(_add_up_moments(cash.unionByName(sales).where(F.col("transaction_date").isNotNull())), batch_id)
        unowned.write(first_payments(rows.where(F.col("id_order").isNull())), batch_id)
        for parts in (moments, unowned):
            parts.maybe_compact(batch_id, compact_every)

    orders = orders_with_payments(stream, products, [category], min_amount)
    return _start(orders, handle, checkpoint, trigger, "recent_sales", tasks)


def read_recent_sales(spark, state_root: str, now: dt.datetime, minutes: int = config.LAST_HOUR_MINUTES) -> DataFrame:
    """The trailing-window report at ``now`` over all payments received so far, reading that window only."""
    moments, unowned = _window_parts(spark, state_root)
    first = _earliest_per_order(unowned.read()).select("sale.transaction_date", "sale.num_payments", F.lit(0).cast("decimal(28,2)").alias("amt"), F.lit(1).cast("bigint").alias("sales"))
    rows = moments.read().unionByName(first).where(F.col("transaction_date") >= shift_minutes(ntz(now), F.lit(-int(minutes))))
    return in_display_order(summarize_with_totals(rows.withColumn("bucket", minute_of(F.col("transaction_date")))), newest_first=True)


# -- whole dashboard -----------------------------------------------------------------


def start_dashboard(stream: DataFrame, products: DataFrame, state_root: str, published: CommittedTable,
                    checkpoint: str, *, trigger: dict,
                    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
                    zone: str = config.ZONE, compact_every: int = 20) -> StreamingQuery:
    """Recompute and republish all five reports on every trigger from the payments received so far."""
    spark = stream.sparkSession
    parts = BatchParts(spark, state_root, PAYMENT_ROWS)
    names = products.where(F.col("category") == F.lit(config.CATEGORY)).select("product").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts.write(batch.where(F.col("amt") > F.lit(config.MIN_AMOUNT)).join(names, "product", "left_semi"),
                    batch_id)
        parts.maybe_compact(batch_id, compact_every)
        publish_dashboard(parts, products, published, clock(), zone)

    return _start(stream, handle, checkpoint, trigger, "dashboard")


def publish_dashboard(parts: BatchParts, products: DataFrame, published: CommittedTable, now_utc: dt.datetime,
                      zone: str = config.ZONE) -> None:
    published.replace(dashboard_rows(parts.read(), products, now_utc, zone))


def read_dashboard(published: CommittedTable) -> DataFrame:
    return in_report_order(published.read(SNAPSHOT_SCHEMA))
