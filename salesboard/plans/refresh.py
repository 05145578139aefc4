"""Dashboard refreshes: the clock of each run, one refresh, and replays of past runs.

A refresh computes the five dashboard reports for one moment from one input
snapshot and publishes them as one table. Replays answer "what did the
dashboard show at each past refresh, given the payments loaded by then?" for
every run at once (see ``operators.replay``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard import config
from salesboard.functions.text import in_segment
from salesboard.functions.timefn import (
    date_lit,
    elapsed_seconds,
    local_wall_clock,
    minute_of,
    ntz,
    shift_minutes,
    shift_seconds,
    stamp_text,
    start_of_day,
    wall_clock_of,
)
from salesboard.operators.measures import MEASURES, TOTAL_LABEL
from salesboard.operators.payments import qualify
from salesboard.operators.campaign import CampaignCohorts, CampaignSpec, exclusion_list, task_count
from salesboard.operators.replay import RefreshSlots, per_run, replay_cohort_report, replay_trailing_report
from salesboard.plans import reports
from salesboard.sources.storage import CommittedTable, work_root
from salesboard.sources.tables import PAYMENTS, PRODUCTS

SNAPSHOT_COLUMNS = ("report", "bucket", *MEASURES, "last_update")


def refresh_run_clock(refresh_runs: DataFrame, *, current_start: dt.date = config.CURRENT_START,
                      prior_start: dt.date = config.PRIOR_START) -> DataFrame:
    """Per refresh: local wall clock, freshness stamp, elapsed campaign seconds and aligned prior cutoff."""
    local_now = local_wall_clock(F.col("requested_at"), F.col("zone"))
    with_now = refresh_runs.select("run_id", local_now.alias("local_now"))
    elapsed = elapsed_seconds(start_of_day(date_lit(current_start)), F.col("local_now"))
    return with_now.select(
        "run_id", "local_now",
        stamp_text(F.col("local_now")).alias("last_update"),
        elapsed.alias("elapsed_seconds"),
        shift_seconds(start_of_day(date_lit(prior_start)), elapsed).alias("prior_cutoff"),
    )


# -- one refresh -------------------------------------------------------------


def report_frame(payments: DataFrame, products: DataFrame, report: str, now: dt.datetime) -> DataFrame:
    """One dashboard report at ``now`` (business wall clock), by its name."""
    build = {
        "campaign": lambda: reports.campaign_sales(payments, products),
        "prior_to_date": lambda: reports.prior_campaign_to_date(payments, products, now=now),
        "prior_full": lambda: reports.prior_campaign_full(payments, products),
        "last_hour": lambda: reports.last_hour_sales(payments, products, now=now),
        "renewal": lambda: reports.renewal_sales(payments, products),
    }
    return build[report]()


def dashboard_cohort_specs(now: dt.datetime) -> list[CampaignSpec]:
    """The four campaign-style dashboard reports as specs of one cohort plan, keyed by report name."""
    cutoff = reports.aligned_cutoff(now, config.PRIOR_START, config.CURRENT_START)
    return [
        CampaignSpec("campaign", "new", config.CATEGORY, config.MIN_AMOUNT, config.CURRENT_START,
                     config.CURRENT_END),
        CampaignSpec("prior_to_date", "all", config.CATEGORY, config.MIN_AMOUNT, config.PRIOR_START,
                     config.PRIOR_END, cutoff),
        CampaignSpec("prior_full", "all", config.CATEGORY, config.MIN_AMOUNT, config.PRIOR_START,
                     config.PRIOR_END),
        CampaignSpec("renewal", "renewal", config.CATEGORY, config.MIN_AMOUNT, config.RENEWAL_START,
                     config.RENEWAL_END, None, "renewal"),
    ]


def dashboard_reports(payments: DataFrame, products: DataFrame, now: dt.datetime) -> DataFrame:
    """All five reports at ``now``: ``report, bucket`` and the measures.

    The four campaign-style reports are specs of one cohort plan (two scans
    between them); the trailing-hour report has its own plan.
    """
    exclusions = exclusion_list(payments.sparkSession, list(config.RENEWAL_EXCLUDED_ORDERS), "renewal")
    cohort = CampaignCohorts(payments, products, dashboard_cohort_specs(now), exclusions).reports()
    hour = reports.last_hour_sales(payments, products, now=now)
    return cohort.withColumnRenamed("report_id", "report").unionByName(
        hour.select(F.lit("last_hour").alias("report"), *hour.columns))


def snapshot_input(payments: DataFrame, products: DataFrame, now: dt.datetime, category: str = config.CATEGORY,
                   min_amount=config.MIN_AMOUNT) -> tuple[DataFrame, DataFrame]:
    """Read the input once: the payments the reports at ``now`` need, and the catalogue, checkpointed.

    A report sums payments of its campaign days or of the trailing hour, which
    are kept as they are, copies included. Of all others it needs only when
    each order first paid, to tell when the order was sold. So these become one
    row per order and product with the earliest time, and a second one where
    that has no time (a report cut at a moment ignores undated rows).

    The reliable checkpoint (in ``spark.checkpoint.dir``) pins one consistent
    snapshot for all five reports and cuts their lineage back to the source.
    """
    work_root(payments.sparkSession)  # the checkpoint goes to the session's shared checkpoint folder
    catalogue = products.select(*[f.name for f in PRODUCTS]).checkpoint(eager=True)
    names = catalogue.where(F.col("category") == F.lit(category)).select("product").distinct()
    ts = F.col("transaction_date")
    summed = ts >= shift_minutes(ntz(now), F.lit(-config.LAST_HOUR_MINUTES))
    for spec in dashboard_cohort_specs(now):
        after_end = start_of_day(date_lit(spec.end + dt.timedelta(days=1)))
        summed = summed | ((ts >= start_of_day(date_lit(spec.start))) & (ts < after_end))

    summed = F.coalesce(summed, F.lit(False))
    rows = payments.where(F.col("amt") > F.lit(min_amount)).join(F.broadcast(names), "product", "left_semi")
    earlier = rows.where(~summed).repartition(task_count(payments), "id_order", "product").groupBy("id_order", "product").agg(
        F.min(ts).alias("dated"), F.max(ts.isNull()).alias("undated"), F.max("amt").alias("amt"))
    no_time = F.lit(None).cast("timestamp_ntz")
    times = F.when(F.col("undated") & F.col("dated").isNotNull(), F.array(no_time, "dated")).when(
        F.col("undated"), F.array(no_time)).otherwise(F.array("dated"))
    earlier = earlier.select("id_order", "product", "amt", F.explode(times).alias("transaction_date"))
    columns = [f.name for f in PAYMENTS]
    used = rows.where(summed).select(*columns).unionByName(earlier, allowMissingColumns=True).select(*columns)
    return used.checkpoint(eager=True), catalogue


def dashboard_rows(payments: DataFrame, products: DataFrame, now_utc: dt.datetime,
                   zone: str = config.ZONE) -> DataFrame:
    """All five reports for one moment, tagged by report and stamped with ``last_update``."""
    now = wall_clock_of(now_utc, zone)
    stamp = now.strftime("%m/%d/%Y, %H:%M:%S")
    return dashboard_reports(payments, products, now).select(
        "report", "bucket", *MEASURES, F.lit(stamp).alias("last_update"))


def dashboard_refresh(payments: DataFrame, products: DataFrame, now_utc: dt.datetime, snapshot: CommittedTable,
                      zone: str = config.ZONE) -> DataFrame:
    """Compute all five reports from one snapshot of the input and replace the published snapshot.

    Readers of ``snapshot`` see the previous snapshot or the new one, never a
    mix. Returns the snapshot as published.
    """
    pay, prod = snapshot_input(payments, products, wall_clock_of(now_utc, zone))
    snapshot.replace(dashboard_rows(pay, prod, now_utc, zone))
    return read_snapshot(snapshot)


def _snapshot_schema():
    fields = [T.StructField("report", T.StringType()), T.StructField("bucket", T.StringType())]
    for m in MEASURES:
        fields.append(T.StructField(m, T.DecimalType(28, 2) if m.endswith("cash") else T.LongType()))
    fields.append(T.StructField("last_update", T.StringType()))
    return T.StructType(fields)


SNAPSHOT_SCHEMA = _snapshot_schema()


def in_report_order(snapshot: DataFrame) -> DataFrame:
    """Reports in dashboard order; buckets in each report's display order, totals last."""
    order = F.array_position(F.array(*[F.lit(n) for n in config.REPORT_NAMES]), F.col("report"))
    b = F.col("bucket")
    newest_first = F.col("report") == "last_hour"
    return snapshot.orderBy(order, (b == TOTAL_LABEL).asc(),
                            F.when(newest_first, b).desc_nulls_last(), F.when(~newest_first, b).asc_nulls_last())


def publish_report(payments: DataFrame, products: DataFrame, report: str, now_utc: dt.datetime,
                   snapshot: CommittedTable, zone: str = config.ZONE) -> DataFrame:
    """Replace one report's rows in the snapshot table, keeping the other reports' rows.

    Each report is committed as a part of its own that names the report, so
    publishers of different reports cannot undo each other, and no reader sees
    a report half replaced. Returns the published rows of that report.
    """
    if report not in config.REPORT_NAMES:
        raise ValueError(f"unknown report {report!r}; expected one of {config.REPORT_NAMES}")
    now = wall_clock_of(now_utc, zone)
    stamp = now.strftime("%m/%d/%Y, %H:%M:%S")
    fresh = report_frame(payments, products, report, now).select(
        F.lit(report).alias("report"), "bucket", *MEASURES, F.lit(stamp).alias("last_update"))
    snapshot.append(fresh, label=report)
    return read_snapshot(snapshot).where(F.col("report") == F.lit(report))


def read_snapshot(snapshot: CommittedTable) -> DataFrame:
    """The published reports, each from the last commit that holds it."""
    newer: list[str] = []
    rows = snapshot.spark.createDataFrame([], SNAPSHOT_SCHEMA)
    for commit in reversed(snapshot.commits()):
        if commit.label not in newer:
            found = snapshot.spark.read.schema(SNAPSHOT_SCHEMA).parquet(commit.part)
            rows = rows.unionByName(found.where(~F.col("report").isin(newer)) if newer else found)
        if commit.label is not None:
            newer.append(commit.label)
    return in_report_order(rows)


# -- replays of past refreshes -------------------------------------------------


def _slots(refresh_runs: DataFrame) -> tuple[RefreshSlots, DataFrame]:
    clock = refresh_run_clock(refresh_runs)
    return RefreshSlots(clock.select("run_id", "local_now")), clock


def _cohort_replay(payments, products, slots, *, start, end, segment, cutoff_shift_days=None,
                   exclude=(), category=config.CATEGORY, min_amount=config.MIN_AMOUNT):
    ts = F.col("transaction_date")
    after_end = start_of_day(date_lit(end + dt.timedelta(days=1)))
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment,
                   before=after_end)
    if cutoff_shift_days is None:
        visible = F.col("loaded_at")
    else:
        shifted = ts + F.make_dt_interval(F.lit(int(cutoff_shift_days)))
        visible = F.when(ts.isNotNull(), F.greatest(F.col("loaded_at"), shifted))
    excluded = None
    if exclude:
        excluded = payments.sparkSession.createDataFrame([(i,) for i in exclude], "id_order string")
    return replay_cohort_report(rows, slots, start=start, end=end, visible=visible, excluded=excluded)


def _trailing_replay(payments, products, slots, *, bucket, minutes=config.LAST_HOUR_MINUTES, segment="new",
                     category=config.CATEGORY, min_amount=config.MIN_AMOUNT):
    rows = qualify(payments, products, category=category, min_amount=min_amount, segment=segment)
    return replay_trailing_report(rows, slots, minutes=minutes, bucket=bucket)


def report_revisions_by_load_time(payments, products, refresh_runs) -> DataFrame:
    """The current campaign report as each refresh would have shown it, from payments loaded by then."""
    slots, _ = _slots(refresh_runs)
    slot_rows = _cohort_replay(payments, products, slots, start=config.CURRENT_START, end=config.CURRENT_END,
                               segment="new")
    return per_run(slot_rows, slots).orderBy("run_id", (F.col("bucket") == TOTAL_LABEL), "bucket")


def refresh_replay_prior_to_date(payments, products, refresh_runs) -> DataFrame:
    """The prior campaign's to-date totals at every refresh: the year-over-year pacing line."""
    slots, _ = _slots(refresh_runs)
    shift = (config.CURRENT_START - config.PRIOR_START).days
    slot_rows = _cohort_replay(payments, products, slots, start=config.PRIOR_START, end=config.PRIOR_END,
                               segment="all", cutoff_shift_days=shift)
    return per_run(slot_rows, slots, with_buckets=False).orderBy("run_id")


def refresh_replay_trailing_hour(payments, products, refresh_runs) -> DataFrame:
    """The last-hour totals each refresh would have shown, from payments loaded by then."""
    slots, _ = _slots(refresh_runs)
    slot_rows = _trailing_replay(payments, products, slots, bucket=lambda ts: F.lit("all"))
    return per_run(slot_rows, slots, with_buckets=False).orderBy("run_id")


def dashboard_history(payments, products, refresh_runs) -> DataFrame:
    """Every past refresh's five reports, from payments loaded by then: ``run_id, report, bucket, ...``."""
    slots, clock = _slots(refresh_runs)
    shift = (config.CURRENT_START - config.PRIOR_START).days
    replays = {
        "campaign": _cohort_replay(payments, products, slots, start=config.CURRENT_START,
                                   end=config.CURRENT_END, segment="new"),
        "prior_to_date": _cohort_replay(payments, products, slots, start=config.PRIOR_START,
                                        end=config.PRIOR_END, segment="all", cutoff_shift_days=shift),
        "prior_full": _cohort_replay(payments, products, slots, start=config.PRIOR_START, end=config.PRIOR_END,
                                     segment="all"),
        "last_hour": _trailing_replay(payments, products, slots, bucket=minute_of),
        "renewal": _cohort_replay(payments, products, slots, start=config.RENEWAL_START,
                                  end=config.RENEWAL_END, segment="renewal",
                                  exclude=config.RENEWAL_EXCLUDED_ORDERS),
    }
    stamps = clock.select("run_id", "last_update")
    parts = [per_run(rows, slots).select("run_id", F.lit(name).alias("report"), "bucket", *MEASURES)
             for name, rows in replays.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(stamps, "run_id")
