"""Runnable jobs: each takes a SparkSession and a directory of Parquet tables.

A job reads the tables it needs with the typed loaders, runs one plan with its
default parameters and returns the result DataFrame (nothing is collected).
The plans themselves take DataFrames and keyword parameters; use them directly
for other campaigns, dates or sources.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesboard import config
from salesboard.functions.formatting import format_report
from salesboard.plans import audits, books, buyers, campaigns, feed, forecast, history, instalments, publishing, refresh, reports, restatement, views
from salesboard.streaming import feed as feed_stream
from salesboard.streaming import payments as payment_streams
from salesboard.streaming.live import LiveDashboard, with_clock
from salesboard.streaming.minutes import MinuteArchive
from salesboard.streaming.orders import definition_key
from salesboard.streaming.sources import payment_feed_stream, payments_stream, stream_tasks
from salesboard.sources.storage import CommittedTable, run_token, stored, work_path, write_partitions
from salesboard.sources.tables import (
    read_campaigns,
    read_order_buyers,
    read_order_exclusions,
    read_payment_feed,
    read_payments,
    read_payments_as_stored,
    read_products,
    read_refresh_runs,
)


def _pp(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_payments(spark, source), read_products(spark, source)


def _ppce(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (read_payments(spark, source), read_products(spark, source), read_campaigns(spark, source),
            read_order_exclusions(spark, source))


# -- dashboard reports -------------------------------------------------------


def campaign_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily new-product sales of orders won in the current campaign, with a total row."""
    return reports.campaign_sales(*_pp(spark, source))


def prior_campaign_to_date_report(spark: SparkSession, source: str) -> DataFrame:
    """The prior campaign cut off at the elapsed time of the current one."""
    return reports.prior_campaign_to_date(*_pp(spark, source))


def prior_campaign_full_report(spark: SparkSession, source: str) -> DataFrame:
    """The whole prior campaign, all products of the category."""
    return reports.prior_campaign_full(*_pp(spark, source))


def last_hour_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Per-minute new-product sales over the trailing hour, newest first."""
    return reports.last_hour_sales(*_pp(spark, source))


def renewal_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily renewal sales of the renewal campaign, less named orders."""
    return reports.renewal_sales(*_pp(spark, source))


def formatted_campaign_report(spark: SparkSession, source: str) -> DataFrame:
    """The current campaign report as displayed: accounting text under the dashboard's headings."""
    return format_report(reports.campaign_sales(*_pp(spark, source)))


# -- payment and order views -------------------------------------------------


def qualified_payments(spark: SparkSession, source: str) -> DataFrame:
    """Qualifying new-product payments with each order's sale flagged."""
    return reports.qualified_payments(*_pp(spark, source))


def order_first_payments(spark: SparkSession, source: str) -> DataFrame:
    """Each order's first qualifying payment."""
    return reports.first_qualified_payments(*_pp(spark, source))


def order_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Orders won during the current campaign."""
    return reports.order_cohort(*_pp(spark, source))


def cohort_payments(spark: SparkSession, source: str) -> DataFrame:
    """The payments the current campaign report sums."""
    return reports.cohort_payments(*_pp(spark, source))


def trailing_window_payments(spark: SparkSession, source: str) -> DataFrame:
    """The payments the last-hour report counts."""
    return reports.trailing_window_payments(*_pp(spark, source))


# -- configured campaigns ----------------------------------------------------


def config_campaign_reports(spark: SparkSession, source: str) -> DataFrame:
    """Daily report of every configured campaign, less its staff exclusions."""
    return campaigns.config_campaign_reports(*_ppce(spark, source))


def config_prior_to_date_reports(spark: SparkSession, source: str) -> DataFrame:
    """Each prior campaign's report cut at the elapsed time of the campaign it is compared with."""
    return campaigns.config_prior_to_date_reports(*_ppce(spark, source))


def plan_mix_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Per-campaign scorecard of sales by plan type and cash per sale."""
    return campaigns.plan_mix_by_campaign(*_ppce(spark, source))


def exclusion_effect_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Orders, sales and cash removed from each campaign's report by staff exclusions."""
    return campaigns.exclusion_effect_by_campaign(*_ppce(spark, source))


def campaign_vs_prior_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Each campaign beside its prior one, day by day."""
    return campaigns.campaign_vs_prior_by_day(*_ppce(spark, source))


def campaign_pacing_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Cumulative sales and cash by elapsed hour for each campaign and its prior."""
    return campaigns.campaign_pacing_by_hour(*_ppce(spark, source))


def instalment_followthrough(spark: SparkSession, source: str) -> DataFrame:
    """Payments made and cash collected by each campaign's payment-plan orders."""
    return campaigns.instalment_followthrough(*_ppce(spark, source))


def cohort_refund_audit(spark: SparkSession, source: str) -> DataFrame:
    """Refunds and small payments of each campaign's cohort orders."""
    return campaigns.cohort_refund_audit(*_ppce(spark, source))


def approx_sale_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per campaign."""
    return campaigns.approx_sale_amount_quantiles(*_ppce(spark, source))


def category_campaign_summary(spark: SparkSession, source: str) -> DataFrame:
    """The current campaign's totals for every catalogue category."""
    return campaigns.category_campaign_summary(*_pp(spark, source))


def cross_segment_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders that are a sale in both the new-product and the renewal reports."""
    return campaigns.cross_segment_orders(*_pp(spark, source))


def _with_buyers(spark: SparkSession, source: str) -> tuple[DataFrame, ...]:
    return *_ppce(spark, source), read_order_buyers(spark, source)


def buyer_renewals_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Of the buyers each campaign won, how many bought a renewal afterwards, by month."""
    return buyers.buyer_renewals_by_campaign(*_with_buyers(spark, source))


def repeat_buyers_across_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Buyers who are a sale in more than one campaign."""
    return buyers.repeat_buyers_across_campaigns(*_with_buyers(spark, source))


def buyer_value_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Net cash per buyer that each campaign won, month by month since then."""
    return buyers.buyer_value_by_month(*_with_buyers(spark, source))


def plan_completion_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Share of each campaign's payment-plan orders that paid all instalments, by plan length."""
    return instalments.plan_completion_by_campaign(*_ppce(spark, source))


def unpaid_instalments_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Payment-plan cash still to come, by the month it falls due."""
    return instalments.unpaid_instalments_by_month(*_pp(spark, source))


def campaign_day_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Each campaign day as first reported after its end, beside the latest report."""
    return restatement.campaign_day_restatement(*_pp(spark, source), read_campaigns(spark, source), read_refresh_runs(spark, source))


# -- breakdowns of the current campaign ----------------------------------------


def hourly_sales_report(spark: SparkSession, source: str) -> DataFrame:
    """The current campaign report by hour."""
    return views.hourly_sales_report(*_pp(spark, source))


def like_for_like_prior_to_date(spark: SparkSession, source: str) -> DataFrame:
    """The prior campaign to date, new products only."""
    return views.like_for_like_prior_to_date(*_pp(spark, source))


def cohort_order_ledger(spark: SparkSession, source: str) -> DataFrame:
    """One line per order won in the current campaign."""
    return views.cohort_order_ledger(*_pp(spark, source))


def product_mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Current campaign sales and cash by product."""
    return views.product_mix_report(*_pp(spark, source))


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    """Current campaign sales and cash by payment method and plan type."""
    return views.payment_method_mix(*_pp(spark, source))


def campaign_cash_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per campaign day: qualifying cash against the cash the report counts."""
    return views.campaign_cash_reconciliation(*_pp(spark, source))


def orders_lost_to_null_time(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose first qualifying payment has no time."""
    return views.orders_lost_to_null_time(*_pp(spark, source))


# -- history -----------------------------------------------------------------


def sales_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Daily sales and cash over all history."""
    return history.sales_by_day(*_pp(spark, source))


def sales_by_minute(spark: SparkSession, source: str) -> DataFrame:
    """Per-minute sales and cash over all history."""
    return history.sales_by_minute(*_pp(spark, source))


def monthly_sales_history(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sales and cash per segment."""
    return history.monthly_sales_history(*_pp(spark, source))


def sliding_hour_sales(spark: SparkSession, source: str) -> DataFrame:
    """Trailing-hour measures at every minute of a day."""
    return history.sliding_hour_sales(*_pp(spark, source))


def approx_daily_active_orders(spark: SparkSession, source: str) -> DataFrame:
    """Payments and estimated distinct paying orders per day."""
    return history.approx_daily_active_orders(*_pp(spark, source))


# -- data quality -------------------------------------------------------------


def late_payments_audit(spark: SparkSession, source: str) -> DataFrame:
    """Payments loaded over an hour late or dated after loading."""
    return audits.late_payments_audit(read_payments(spark, source))


def unmatched_products_audit(spark: SparkSession, source: str) -> DataFrame:
    """Payment product names the catalogue does not list exactly."""
    return audits.unmatched_products_audit(*_pp(spark, source))


def product_dimension_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue products listed more than once."""
    return audits.product_dimension_conflicts(read_products(spark, source))


def payments_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Counts of each kind of dirty payment row."""
    return audits.payments_quality_profile(*_pp(spark, source))


def duplicate_payment_rows(spark: SparkSession, source: str) -> DataFrame:
    """Payment ids loaded more than once."""
    return audits.duplicate_payment_rows(read_payments_as_stored(spark, source))


def exclusion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Whether each staff exclusion names a known order and repeats an earlier one."""
    return audits.exclusion_audit(read_order_exclusions(spark, source), read_payments(spark, source))


def renewal_product_flags(spark: SparkSession, source: str) -> DataFrame:
    """Each catalogue product classified as renewal or new."""
    return audits.renewal_product_flags(read_products(spark, source))


def formatted_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Every payment amount in accounting text."""
    return audits.formatted_amounts(read_payments(spark, source))


def load_payments(spark: SparkSession, source: str) -> DataFrame:
    """The payment fact table in its fixed typed schema, after a schema check."""
    return read_payments(spark, source)


def load_products(spark: SparkSession, source: str) -> DataFrame:
    """The product catalogue in its fixed typed schema, after a schema check."""
    return read_products(spark, source)


# -- live checkout feed -------------------------------------------------------


def _messages(spark: SparkSession, source: str) -> DataFrame:
    """The parsed feed, stored so that no payload is parsed twice; only rejected messages keep their payload."""
    parsed = feed.parse_messages(read_payment_feed(spark, source))
    return stored(parsed.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))), "parsed_feed")


def ingest_payment_feed(spark: SparkSession, source: str) -> DataFrame:
    """Parse the feed, publish the typed table and the quarantine, and return the typed table as written."""
    messages = _messages(spark, source)
    quarantine_table(spark, source).replace(feed.quarantine(messages))
    typed = CommittedTable(spark, work_path(spark, "payment_feed_typed", _source_key(source)))
    typed.replace(feed.typed_payments(messages))
    return typed.read()


def quarantine_table(spark: SparkSession, source: str) -> CommittedTable:
    """The rejected messages of the last feed ingestion of ``source``."""
    return CommittedTable(spark, work_path(spark, "payment_feed_quarantine", _source_key(source)))


def feed_quarantine_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rejected feed messages counted by reason."""
    return feed.quarantine_summary(_messages(spark, source))


def merge_feed_into_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments plus the feed payments the warehouse lacks; re-running inserts nothing twice."""
    table = feed_merge_table(spark, source)
    return feed.merge_missing(read_payments(spark, source), feed.typed_payments(_messages(spark, source)), table)


def feed_warehouse_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Each feed payment against its warehouse copies."""
    return feed.reconcile(read_payments(spark, source), feed.typed_payments(_messages(spark, source)))


def approx_feed_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 95th-percentile feed delay per hour of arrival."""
    return feed.latency_quantiles(_messages(spark, source))


def _source_key(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def feed_merge_table(spark: SparkSession, source: str) -> CommittedTable:
    """The committed table of feed payments inserted into the payments of ``source``."""
    return CommittedTable(spark, work_path(spark, "merged_feed_payments", _source_key(source)))


def campaign_total_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast final sales and cash of each running campaign at every refresh, from its pacing."""
    return forecast.campaign_total_forecast(*_ppce(spark, source), read_refresh_runs(spark, source))


# -- clean books ---------------------------------------------------------------------


def book_table(spark: SparkSession, source: str, name: str) -> CommittedTable:
    """A table that repairing payments or closing the books of ``source`` wrote last."""
    return CommittedTable(spark, work_path(spark, name, _source_key(source)))


def _publish(spark: SparkSession, source: str, name: str, rows: DataFrame) -> DataFrame:
    table = book_table(spark, source, name)
    table.replace(rows)
    return table.read(rows.schema)


def _publish_repaired(spark: SparkSession, source: str, repaired: DataFrame, usable: str, with_problem: str) -> DataFrame:
    """Write repaired payments once, as two tables: usable ones and those with a problem. Returns the usable ones."""
    folder = work_path(spark, "repair", run_token())
    flagged = repaired.withColumn("usable", F.col("problem").isNull())
    flagged.write.partitionBy("usable").parquet(folder)
    written = spark.read.schema(flagged.schema).parquet(folder)
    for name, flag in ((usable, "true"), (with_problem, "false")):
        rows = written.where(f"usable = {flag}").drop("usable")
        if rows.isEmpty():  # then it has no folder
            _publish(spark, source, name, rows)
        else:
            book_table(spark, source, name).commit(f"{folder}/usable={flag}", "replace")
    return book_table(spark, source, usable).read(repaired.schema)


def repair_payments(spark: SparkSession, source: str) -> DataFrame:
    """Each payment once, repaired for reporting; usable ones and those with a problem are also written as tables."""
    repaired = books.repair_payments(*_pp(spark, source))
    usable = _publish_repaired(spark, source, repaired, "repaired_payments", "payments_with_a_problem")
    return usable.unionByName(book_table(spark, source, "payments_with_a_problem").read(repaired.schema))


def _match_refunds(spark: SparkSession, source: str, name: str, payments: DataFrame) -> DataFrame:
    """Matched refunds; those that reverse no charge are written to a table for review."""
    matched = stored(books.match_refunds(payments), "matched_refunds")
    _publish(spark, source, name, matched.where("amt < 0").select("payment_id", "amt"))
    return matched


def net_campaign_reports(spark: SparkSession, source: str) -> DataFrame:
    """Every campaign's daily report after refunds."""
    payments, *others = _ppce(spark, source)
    return books.net_campaign_reports(payments, *others, _match_refunds(spark, source, "refunds_without_charge", payments))


def close_campaign_books(spark: SparkSession, source: str) -> DataFrame:
    """Final figures of every campaign from all payments, repaired and less refunds, beside the reported ones.

    Writes the rejected messages, the repaired payments, those with a problem, refunds that reverse no charge, and the report.
    """
    payments, products, *others = _ppce(spark, source)
    messages = _messages(spark, source)
    quarantine_table(spark, source).replace(feed.quarantine(messages))
    merged = feed.merge_missing(payments, feed.typed_payments(messages), feed_merge_table(spark, source))
    usable = _publish_repaired(spark, source, books.repair_payments(merged, products), "closing_payments", "closing_payments_with_a_problem")
    matched = _match_refunds(spark, source, "closing_refunds_without_charge", usable)
    bare = usable.drop("category", "num_payments", "problem")
    return _publish(spark, source, "closing_report", books.closing_report(bare, payments, products, *others, matched))


# -- dashboard refreshes ----------------------------------------------------------


def snapshot_table(spark: SparkSession, source: str) -> CommittedTable:
    """The published dashboard snapshot for the tables of ``source``."""
    return CommittedTable(spark, work_path(spark, "dashboard_snapshot", _source_key(source)))


def refresh_run_clock(spark: SparkSession, source: str) -> DataFrame:
    """Local time, stamp, elapsed seconds and aligned prior cutoff of every refresh run."""
    return refresh.refresh_run_clock(read_refresh_runs(spark, source))


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """All five reports for one moment from one input snapshot, published as a whole."""
    return refresh.dashboard_refresh(*_pp(spark, source), config.default_now_utc(),
                                     snapshot_table(spark, source))


def publish_report_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Replace the current campaign report's rows in the published snapshot."""
    return refresh.publish_report(*_pp(spark, source), "campaign", config.default_now_utc(),
                                  snapshot_table(spark, source))


def report_revisions_by_load_time(spark: SparkSession, source: str) -> DataFrame:
    """The current campaign report as shown at every refresh, from payments loaded by then."""
    return refresh.report_revisions_by_load_time(*_pp(spark, source), read_refresh_runs(spark, source))


def refresh_replay_prior_to_date(spark: SparkSession, source: str) -> DataFrame:
    """The prior campaign's to-date totals at every refresh."""
    return refresh.refresh_replay_prior_to_date(*_pp(spark, source), read_refresh_runs(spark, source))


def refresh_replay_trailing_hour(spark: SparkSession, source: str) -> DataFrame:
    """The last-hour totals at every refresh."""
    return refresh.refresh_replay_trailing_hour(*_pp(spark, source), read_refresh_runs(spark, source))


def dashboard_history_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild every past refresh's snapshot; written partitioned by run, each run replacing only its own."""
    path = work_path(spark, "dashboard_history", _source_key(source))
    history_rows = refresh.dashboard_history(*_pp(spark, source), read_refresh_runs(spark, source))
    write_partitions(history_rows, path, "run_id")
    return spark.read.parquet(path).select(F.col("run_id").cast("bigint"), *refresh.SNAPSHOT_COLUMNS)


def publish_concurrent_refreshes(spark: SparkSession, source: str) -> DataFrame:
    """Publish every past refresh from several writers at once, and return what the store then holds."""
    runs = read_refresh_runs(spark, source)
    store = CommittedTable(spark, work_path(spark, "published_refreshes", _source_key(source)))
    publishing.publish_refreshes(refresh.dashboard_history(*_pp(spark, source), runs), runs, store)
    return publishing.published_refreshes(store)


# -- streams -------------------------------------------------------------------------
#
# Each stream job runs its streaming query over the files present in the table
# folder (availableNow trigger), with its checkpoint and state kept in the work
# folder under a key of the source, so running it again continues from where
# the previous run stopped. Deployed continuously, the same queries take a
# processing-time trigger instead: ``EVERY_MINUTE``, the dashboard's refresh interval.

RUN_ONCE = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "60 seconds"}


def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, _source_key(source))
    return f"{base}/state", f"{base}/checkpoint"


def stream_first_payments(spark: SparkSession, source: str) -> DataFrame:
    """Each order's first qualifying payment, kept current from the payment stream."""
    state, checkpoint = _stream_dirs(spark, "first_payments", source)
    query = payment_streams.start_first_payments(payments_stream(spark, source), read_products(spark, source),
                                                 state, checkpoint, trigger=RUN_ONCE)
    query.awaitTermination()
    return payment_streams.read_first_payments(spark, state)


def _campaign_stream(spark: SparkSession, source: str, name: str, specs: list, exclusions: DataFrame | None = None,
                     key_name: str | None = None) -> DataFrame:
    """Run a campaign report stream over the payments present, and return the published reports.

    Its state is kept under what it computes: with other campaigns, exclusions or products it starts anew.
    """
    products = read_products(spark, source)
    key = definition_key(specs, products, *([exclusions] if exclusions is not None else []))
    state, checkpoint = _stream_dirs(spark, f"{name}/{key}", source)
    published = CommittedTable(spark, f"{state}/published")
    query = payment_streams.start_campaign_reports(payments_stream(spark, source), products, specs, f"{state}/changes",
                                                   published, checkpoint, trigger=RUN_ONCE, exclusions=exclusions,
                                                   key_name=key_name, tasks=stream_tasks(spark, source))
    query.awaitTermination()
    if not published.exists():
        parts = payment_streams.report_change_parts(spark, f"{state}/changes", specs)
        payment_streams.publish_campaign_reports(parts, specs, published, key_name)
    return payment_streams.read_campaign_reports(published, key_name)


def stream_campaign_sales(spark: SparkSession, source: str) -> DataFrame:
    """The current campaign's daily report, republished after every micro-batch."""
    return _campaign_stream(spark, source, "campaign_sales", [payment_streams.single_campaign_spec("new")[0]])


def stream_config_campaign_reports(spark: SparkSession, source: str) -> DataFrame:
    """Every configured campaign's daily report, republished after every micro-batch."""
    return _campaign_stream(spark, source, "config_campaign_reports", campaigns.campaign_specs(read_campaigns(spark, source)),
                            campaigns.campaign_exclusions(read_order_exclusions(spark, source)), "campaign_id")


def stream_report_changes(spark: SparkSession, source: str) -> DataFrame:
    """What arriving payments changed in every campaign's daily report, as signed measures per loading time."""
    products, specs = read_products(spark, source), campaigns.campaign_specs(read_campaigns(spark, source))
    state, checkpoint = _stream_dirs(spark, f"report_changes/{definition_key(specs, products)}", source)
    parts = payment_streams.report_change_parts(spark, state, specs, timed=True)
    payment_streams.start_report_changes(payments_stream(spark, source), products, specs, parts, checkpoint,
                                         trigger=RUN_ONCE, tasks=stream_tasks(spark, source)).awaitTermination()
    return payment_streams.read_report_changes(parts).withColumnRenamed("report_id", "campaign_id")


def stream_recent_sales(spark: SparkSession, source: str) -> DataFrame:
    """The trailing-hour report read at the default moment, from the payments streamed so far."""
    products = read_products(spark, source)
    state, checkpoint = _stream_dirs(spark, f"recent_sales/{definition_key([], products)}", source)
    query = payment_streams.start_recent_sales(payments_stream(spark, source), products, state, checkpoint,
                                               trigger=RUN_ONCE, tasks=stream_tasks(spark, source))
    query.awaitTermination()
    return payment_streams.read_recent_sales(spark, state, config.DEFAULT_NOW)


def stream_dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """All five reports republished on each trigger; this run's trigger time is the default moment."""
    state, checkpoint = _stream_dirs(spark, "dashboard", source)
    published = CommittedTable(spark, f"{state}/published")
    products = read_products(spark, source)
    query = payment_streams.start_dashboard(payments_stream(spark, source), products, f"{state}/payments",
                                            published, checkpoint, trigger=RUN_ONCE,
                                            clock=config.default_now_utc)
    query.awaitTermination()
    parts = payment_streams.BatchParts(spark, f"{state}/payments", payment_streams.PAYMENT_ROWS)
    payment_streams.publish_dashboard(parts, products, published, config.default_now_utc())
    return payment_streams.read_dashboard(published)


def _ingested_feed(spark: SparkSession, source: str) -> feed_stream.FeedTables:
    """The feed's tables after ingesting the messages present."""
    state, checkpoint = _stream_dirs(spark, "feed_ingest", source)
    tables = feed_stream.FeedTables(spark, state)
    feed_stream.start_feed_ingest(payment_feed_stream(spark, source), tables, checkpoint, trigger=RUN_ONCE).awaitTermination()
    return tables


def stream_ingest_payment_feed(spark: SparkSession, source: str) -> DataFrame:
    """Typed feed payments from continuous ingestion, one per payment id."""
    return _ingested_feed(spark, source).payments()


def stream_feed_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Every message that continuous ingestion rejects, with its reason."""
    return _ingested_feed(spark, source).quarantine()


def stream_live_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """All five reports over the warehouse's payments and the feed messages present, at the default moment."""
    state, checkpoint = _stream_dirs(spark, "live_dashboard", source)
    board = LiveDashboard(*_pp(spark, source), state, config.default_now_utc())
    board.start(payment_feed_stream(spark, source), checkpoint, trigger=RUN_ONCE, clock=config.default_now_utc).awaitTermination()
    board.refresh(config.default_now_utc())
    return refresh.read_snapshot(board.published)


def run_live_dashboard(spark: SparkSession, source: str) -> StreamingQuery:
    """Keep the live dashboard running: take in messages and refresh every minute, also without any. Stop the query to end it."""
    state, checkpoint = _stream_dirs(spark, "live_dashboard_continuous", source)
    board = LiveDashboard(*_pp(spark, source), state, dt.datetime.now(dt.timezone.utc))
    return board.start(with_clock(payment_feed_stream(spark, source)), checkpoint, trigger=EVERY_MINUTE)


def _minute_archive(spark: SparkSession, source: str, state: str) -> MinuteArchive:
    """The archive of all minutes of the current campaign's days."""
    first = dt.datetime.combine(config.CURRENT_START, dt.time(0, 0))
    last = dt.datetime.combine(config.CURRENT_END, dt.time(23, 59))
    return MinuteArchive(read_products(spark, source), state, first, last)


def stream_live_minutes(spark: SparkSession, source: str) -> DataFrame:
    """All five reports at every minute of the current campaign, as payments loaded by then gave them."""
    state, checkpoint = _stream_dirs(spark, "live_minutes", source)
    archive = _minute_archive(spark, source, state)
    archive.start(payments_stream(spark, source), checkpoint, trigger=RUN_ONCE).awaitTermination()
    archive.publish(archive.last)
    return archive.read()


def run_live_minutes(spark: SparkSession, source: str) -> StreamingQuery:
    """Publish every minute of the current campaign as it ends, also without payments. Stop the query to end it."""
    state, checkpoint = _stream_dirs(spark, "live_minutes_continuous", source)
    return _minute_archive(spark, source, state).start(
        with_clock(payments_stream(spark, source)), checkpoint, trigger=EVERY_MINUTE,
        clock=lambda: dt.datetime.now(dt.timezone.utc))
