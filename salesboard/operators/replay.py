"""Reports as they stood at each past dashboard refresh, in one pass.

Replaying a report for every refresh run by filtering payments per run would
read the data once per run, and joining payments to runs would multiply the
rows by the number of runs. Instead each payment gets a *visibility slot*: the
first refresh time at or after which it counts (``loaded_at``, or a later moment
for time cutoffs). Changes are then expressed as deltas per slot and summed
cumulatively over the (small) grid of slots, buckets and plan classes:

* an order's sale as of slot ``k`` is the running minimum of its sale key over
  its slots, computed on one row per (order, slot) -- a window bounded by the
  number of refresh times, however many payments an order has;
* cohort membership and cash follow from that, and only their changes are
  emitted.

Refresh times come from the small refresh-runs table; values are assigned to
slots through a broadcast lookup keyed by wall-clock hour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.timefn import day_of, hour_of, ntz
from salesboard.operators.measures import CASH_TYPE, COUNT_TYPE, MEASURES, TOTAL_LABEL, zero_filled
from salesboard.operators.payments import sale_key

def plan_class(n: Column) -> Column:
    """1 paid in full, 2 payment plan, 0 other (NULL, zero or negative plans)."""
    return F.when(n == 1, F.lit(1)).when(n > 1, F.lit(2)).otherwise(F.lit(0))


class RefreshSlots:
    """The distinct refresh times, in order; slot ``k`` is the ``k``-th time.

    ``runs`` needs ``run_id`` and ``local_now`` (wall clock, whole seconds).
    Counting the refresh times before a value uses a small broadcast table
    keyed by wall-clock hour -- the number of times before that hour and the
    (few) times inside it -- so each row costs one hash probe and a comparison
    with a handful of times, all in built-in expressions.
    """

    def __init__(self, runs: DataFrame):
        spark = runs.sparkSession
        rows = runs.select("local_now").distinct().collect()
        self.times: list[dt.datetime] = sorted(r["local_now"] for r in rows)
        self.count = len(self.times)
        frame = spark.createDataFrame(list(enumerate(self.times)), "slot int, local_now timestamp_ntz")
        self.run_slots = runs.join(frame, "local_now").select("run_id", "slot", "local_now")
        self.first_hour = self.times[0].replace(minute=0, second=0, microsecond=0) if self.times else None
        hours = []
        if self.times:
            last_hour = self.times[-1].replace(minute=0, second=0, microsecond=0)
            h, i = self.first_hour, 0
            while h <= last_hour:
                nxt = h + dt.timedelta(hours=1)
                inside = [t for t in self.times[i:] if t < nxt]
                hours.append((h, i, inside))
                i += len(inside)
                h = nxt
        self.hours = spark.createDataFrame(
            hours, "_hour timestamp_ntz, _base int, _inside array<timestamp_ntz>")

    def slots_before(self, df: DataFrame, value: Column, out: str, inclusive: bool = False) -> DataFrame:
        """Add ``out``: the number of refresh times before ``value`` (at or before, if ``inclusive``).

        Read as a slot, it is the first refresh at or after ``value``
        (``self.count`` when there is none, or when ``value`` is NULL).
        """
        if not self.times:
            return df.withColumn(out, F.lit(0))
        v = F.col("_value")
        inside = F.size(F.filter("_inside", (lambda t: t <= v) if inclusive else (lambda t: t < v)))
        probed = df.withColumn("_value", value).withColumn("_hour", hour_of(v)).join(self.hours, "_hour", "left")
        slot = (
            F.when(F.col("_base").isNotNull(), F.col("_base") + inside)
            .when(F.col("_hour") < ntz(self.first_hour), F.lit(0))
            .otherwise(F.lit(self.count))
        )
        return probed.withColumn(out, slot.cast("int")).drop("_value", "_hour", "_base", "_inside")


def _cumulate(deltas: DataFrame, slots: RefreshSlots) -> DataFrame:
    """Per slot and bucket: the running sums of the deltas up to that slot.

    Running sums are taken where deltas occur, then each non-empty value is
    spread over the slots up to the next change with ``sequence``. One
    ``rollup`` gives the bucket rows (text buckets) and each slot's ``Total``
    row; slots with nothing get their zero total in ``per_run``.
    """
    agg = deltas.groupBy("slot", "bucket", "plan").agg(
        F.sum("d_sales").alias("d_sales"), F.sum("d_cash").alias("d_cash"), F.sum("d_rows").alias("d_rows"))
    by_line = Window.partitionBy("bucket", "plan").orderBy("slot")
    upto = by_line.rowsBetween(Window.unboundedPreceding, 0)
    running = agg.select(
        "bucket", "plan", "slot",
        (F.coalesce(F.lead("slot").over(by_line), F.lit(slots.count)) - 1).alias("last_slot"),
        F.sum("d_sales").over(upto).alias("sales"),
        F.sum("d_cash").over(upto).alias("cash"),
        F.sum("d_rows").over(upto).alias("rows"),
    )
    # A line with no rows carries no sales or cash either (a sale is itself one
    # of its line's rows), so only live ranges are spread over their slots.
    cum = running.where(F.col("rows") != 0).select(
        "bucket", "plan", F.explode(F.sequence("slot", "last_slot")).alias("slot"), "sales", "cash", "rows"
    )
    p, s, c = F.col("plan"), F.col("sales"), F.col("cash")
    rolled = cum.rollup("slot", "bucket").agg(
        F.sum(F.when(p == 1, s).otherwise(0)).cast(COUNT_TYPE).alias("pif_sales"),
        F.sum(F.when(p == 1, c).otherwise(0)).cast(CASH_TYPE).alias("pif_cash"),
        F.sum(F.when(p == 2, s).otherwise(0)).cast(COUNT_TYPE).alias("pp_sales"),
        F.sum(F.when(p == 2, c).otherwise(0)).cast(CASH_TYPE).alias("pp_cash"),
        F.sum(s).cast(COUNT_TYPE).alias("total_sales"),
        F.sum(c).cast(CASH_TYPE).alias("total_cash"),
        F.grouping("slot").alias("_all"),
        F.grouping("bucket").alias("_total"),
    )
    return rolled.where(F.col("_all") == 0).select(
        "slot",
        F.when(F.col("_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("bucket").cast("string")).alias("bucket"),
        *MEASURES,
    )


def replay_cohort_report(
    rows: DataFrame,
    slots: RefreshSlots,
    *,
    start: dt.date,
    end: dt.date,
    visible: Column,
    bucket: Callable[[Column], Column] = day_of,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Cohort report rows (``slot, bucket, measures``) as of every refresh slot.

    ``rows`` are the report's qualifying payments (any dates); ``visible`` is
    the moment a row starts to count; ``excluded`` lists ``id_order`` values
    removed after the cohort is formed.
    """
    ts = F.col("transaction_date")
    lo, hi = F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")
    r = rows.where(F.col("id_order").isNotNull()).withColumn("_visible", visible).where(F.col("_visible").isNotNull())
    r = slots.slots_before(r, F.col("_visible"), "slot").where(F.col("slot") < slots.count)
    if excluded is not None:
        r = r.join(excluded.select("id_order").distinct(), "id_order", "left_anti")

    by_order = Window.partitionBy("id_order").orderBy("slot")
    upto = by_order.rowsBetween(Window.unboundedPreceding, 0)
    versions = (
        r.groupBy("id_order", "slot").agg(F.min(sale_key()).alias("m"))
        .select("id_order", "slot", F.min("m").over(upto).alias("sale"))
    )
    sale_ts = F.col("sale.transaction_date")
    versions = versions.select(
        "id_order", "slot",
        (sale_ts.isNotNull() & day_of(sale_ts).between(lo, hi)).alias("member"),
        bucket(sale_ts).alias("sale_bucket"),
        plan_class(F.col("sale.num_payments")).alias("sale_plan"),
    )
    cash = (
        r.where(ts.isNotNull() & day_of(ts).between(lo, hi))
        .groupBy("id_order", "slot", bucket(ts).alias("bucket"), plan_class(F.col("num_payments")).alias("plan"))
        .agg(F.sum("amt").alias("amt"), F.count("*").alias("n"))
    )
    # Every line (order, bucket, plan) is followed at every slot where the order
    # changes. A member order's sale row is one of its own in-range rows, so the
    # sale sits on exactly one of its lines; sales and cash are both per-line
    # values, and their deltas come from one window pass.
    combos = cash.select("id_order", "bucket", "plan").distinct()
    by_line = Window.partitionBy("id_order", "bucket", "plan").orderBy("slot")
    line_upto = by_line.rowsBetween(Window.unboundedPreceding, 0)
    lines = (
        versions.join(combos, "id_order")
        .join(cash, ["id_order", "slot", "bucket", "plan"], "left")
        .select(
            "id_order", "slot", "bucket", "plan", "member",
            (F.col("member") & (F.col("sale_bucket") == F.col("bucket")) & (F.col("sale_plan") == F.col("plan")))
            .cast("int").alias("s"),
            F.sum(F.coalesce("amt", F.lit(0))).over(line_upto).alias("c"),
            F.sum(F.coalesce("n", F.lit(0))).over(line_upto).alias("k"),
        )
        .select(
            "id_order", "slot", "bucket", "plan", "s",
            F.when(F.col("member"), F.col("c")).otherwise(F.lit(0)).alias("v"),
            F.when(F.col("member"), F.col("k")).otherwise(F.lit(0)).alias("vn"),
        )
    )
    deltas = lines.select(
        "slot", "bucket", "plan",
        (F.col("s") - F.coalesce(F.lag("s").over(by_line), F.lit(0))).alias("d_sales"),
        (F.col("v") - F.coalesce(F.lag("v").over(by_line), F.lit(0))).cast("decimal(28,2)").alias("d_cash"),
        (F.col("vn") - F.coalesce(F.lag("vn").over(by_line), F.lit(0))).alias("d_rows"),
    ).where((F.col("d_sales") != 0) | (F.col("d_cash") != 0) | (F.col("d_rows") != 0))
    return _cumulate(deltas, slots)


def replay_trailing_report(
    rows: DataFrame,
    slots: RefreshSlots,
    *,
    minutes: int,
    bucket: Callable[[Column], Column],
) -> DataFrame:
    """Trailing-window report rows (``slot, bucket, measures``) as of every refresh slot.

    At slot ``k`` the rows loaded by then with ``transaction_date`` at or after
    ``t_k - minutes`` count (no upper bound), and an order's sale is chosen over
    all its rows loaded by then. A row counts over a contiguous range of slots,
    so it contributes a +/- pair of deltas.
    """
    ts = F.col("transaction_date")
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))
    r = slots.slots_before(rows, F.col("loaded_at"), "slot").where(F.col("slot") < slots.count)

    # Orders with a row inside some refresh's window; only their sales can count.
    first_lower = slots.times[0] - dt.timedelta(minutes=int(minutes)) if slots.times else None
    recent = r.where(ts >= ntz(first_lower)) if first_lower else r.limit(0)
    active = recent.select(F.col("id_order").alias("active_id")).distinct()
    history = r.join(active, r["id_order"].eqNullSafe(active["active_id"]), "left_semi")

    by_order = Window.partitionBy("id_order").orderBy("slot")
    upto = by_order.rowsBetween(Window.unboundedPreceding, 0)
    versions = (
        history.groupBy("id_order", "slot").agg(F.min(sale_key()).alias("m"))
        .select("id_order", "slot", F.min("m").over(upto).alias("sale"),
                F.coalesce(F.lead("slot").over(by_order), F.lit(slots.count)).alias("next_slot"))
        .where(F.col("sale.transaction_date").isNotNull())
    )
    versions = slots.slots_before(versions, F.col("sale.transaction_date") + window, "out", inclusive=True)
    sale_spans = versions.select(
        F.col("slot").alias("a"), F.least("next_slot", "out").alias("b"),
        bucket(F.col("sale.transaction_date")).alias("bucket"),
        plan_class(F.col("sale.num_payments")).alias("plan"),
        F.lit(1).alias("s"), F.lit(0).cast("decimal(18,2)").alias("c"), F.lit(0).alias("n"),
    )
    cash = slots.slots_before(recent, ts + window, "out", inclusive=True)
    cash_spans = cash.groupBy(
        F.col("slot").alias("a"), F.col("out").alias("b"), bucket(ts).alias("bucket"),
        plan_class(F.col("num_payments")).alias("plan"),
    ).agg(F.lit(0).alias("s"), F.sum("amt").alias("c"), F.count("*").alias("n"))
    spans = sale_spans.unionByName(cash_spans.select(*sale_spans.columns)).where(F.col("a") < F.col("b"))
    deltas = spans.select(
        F.explode(F.array(
            F.struct(F.col("a").alias("slot"), F.col("s").alias("d_sales"), F.col("c").alias("d_cash"),
                     F.col("n").alias("d_rows")),
            F.when(F.col("b") < slots.count,
                   F.struct(F.col("b").alias("slot"), (-F.col("s")).alias("d_sales"), (-F.col("c")).alias("d_cash"),
                            (-F.col("n")).alias("d_rows"))),
        )).alias("e"), "bucket", "plan",
    ).where(F.col("e").isNotNull()).select(
        F.col("e.slot").alias("slot"), "bucket", "plan", F.col("e.d_sales").alias("d_sales"),
        F.col("e.d_cash").cast("decimal(28,2)").alias("d_cash"), F.col("e.d_rows").alias("d_rows"),
    )
    return _cumulate(deltas, slots)


def per_run(slot_report: DataFrame, slots: RefreshSlots, with_buckets: bool = True) -> DataFrame:
    """Expand slot rows to run rows; every run gets its ``Total`` row (zeros when empty).

    One left join: a slot with rows brings its bucket rows and its total, a
    slot with none brings a single empty row, which becomes a zero total.
    """
    joined = slots.run_slots.select("run_id", "slot").join(slot_report, "slot", "left")
    out = joined.select(
        "run_id", F.coalesce(F.col("bucket"), F.lit(TOTAL_LABEL)).alias("bucket"),
        *[zero_filled(m) for m in MEASURES])
    return out if with_buckets else out.where(F.col("bucket") == F.lit(TOTAL_LABEL)).drop("bucket")
