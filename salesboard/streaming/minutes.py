"""The dashboard of every minute of a campaign, each published once and kept.

Payments stream in and are stored; publishing is separate, and works on minutes that are over. All minutes that are due
are replayed in one pass from the payments loaded by then, and committed together with the last of them as the label.
That label is the only progress there is: after a stop, publishing goes on with the minute after it, and a second
publisher that works on the same minutes fails to commit. Payments that arrive later change later minutes only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesboard import config
from salesboard.functions.timefn import elapsed_seconds, ntz, ntz_from_epoch_seconds, wall_clock_of
from salesboard.plans.refresh import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, dashboard_history, in_report_order, snapshot_input
from salesboard.sources.storage import CommittedTable
from salesboard.sources.tables import PAYMENTS, struct_of
from salesboard.streaming.state import BatchParts

MINUTE = dt.timedelta(minutes=1)
#: A file holds the minutes of so long a time, so that readers of single minutes open few files.
FILE_SPAN = dt.timedelta(hours=12)
MINUTES_SCHEMA = T.StructType([T.StructField("minute", T.TimestampNTZType()), *SNAPSHOT_SCHEMA.fields])


def minute_refreshes(payments: DataFrame, products: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """All five reports at every whole minute from ``first`` to ``last``, from payments loaded by that minute.

    Minutes are business wall clock, as payments are; read as UTC, each of them exists exactly once.
    """
    start, end = (int(m.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 for m in (first, last))
    runs = payments.sparkSession.range(start, end + 1).select(
        F.col("id").alias("run_id"), F.timestamp_seconds(F.col("id") * 60).alias("requested_at"), F.lit("UTC").alias("zone"))
    history = dashboard_history(payments, products, runs)
    return history.select(ntz_from_epoch_seconds(F.col("run_id") * 60).alias("minute"), *SNAPSHOT_COLUMNS)


class MinuteArchive:
    """The refreshes of all minutes from ``first`` to ``last`` (business wall clock), kept under ``root``."""

    def __init__(self, products: DataFrame, root: str, first: dt.datetime, last: dt.datetime, zone: str = config.ZONE):
        self.products, self.first, self.last, self.zone = products, first, last, zone
        self.payments = BatchParts(products.sparkSession, f"{root}/payments", struct_of(PAYMENTS), self._reduced)
        self.published = CommittedTable(products.sparkSession, f"{root}/minutes")

    def _reduced(self, payments: DataFrame) -> DataFrame:
        """What later minutes need: of payments that every later minute sees, most orders' first one only."""
        done = self.published_until()
        if done is None:
            return payments
        seen, _ = snapshot_input(payments.where(F.col("loaded_at") <= ntz(done)), self.products, done)
        return seen.unionByName(payments.where(F.col("loaded_at") > ntz(done)))

    def published_until(self) -> dt.datetime | None:
        """The newest published minute."""
        label = self.published.latest_label()
        return dt.datetime.fromisoformat(label) if label else None

    def publish(self, now: dt.datetime) -> None:
        """Publish every minute up to ``now`` that is not published yet."""
        version, done = self.published.version(), self.published_until()
        begin, end = done + MINUTE if done else self.first, min(now.replace(second=0, microsecond=0), self.last)
        if begin <= end:
            rows = minute_refreshes(self.payments.read(), self.products, begin, end)
            # The minutes are known, so their files are too. Spark would compute all reports once more to find even ranges.
            file = F.floor(elapsed_seconds(ntz(begin), F.col("minute")) / int(FILE_SPAN.total_seconds())).cast("int")
            placed = rows.repartitionById(1 + (end - begin) // FILE_SPAN, file) if begin < end else rows.coalesce(1)
            self.published.append(placed, label=end.isoformat(), after=version)

    def start(self, payments: DataFrame, checkpoint: str, *, trigger: dict, clock: Callable[[], dt.datetime] | None = None,
              settled: dt.timedelta = MINUTE, compact_every: int = 20) -> StreamingQuery:
        """Take in payments; with a ``clock`` (UTC), also publish on every micro-batch.

        A minute is published ``settled`` after it ended, when the payments loaded by then have arrived as files. With a
        clock, each micro-batch has to take in all files there are, so the stream may not limit them.
        """
        names = self.products.where(F.col("category") == F.lit(config.CATEGORY)).select("product").distinct()

        def handle(batch: DataFrame, batch_id: int) -> None:
            qualifying = batch.where(F.col("amt") > F.lit(config.MIN_AMOUNT)).join(names, "product", "left_semi")
            self.payments.write(qualifying, batch_id)
            self.payments.maybe_compact(batch_id, compact_every)
            if clock:
                self.publish(wall_clock_of(clock() - settled, self.zone))

        return (payments.writeStream.queryName("live_minutes").foreachBatch(handle)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def current(self) -> DataFrame:
        """The newest published minute's reports, as a whole."""
        commit = self.published.log.read(self.published.version())
        rows = self.published.spark.read.schema(MINUTES_SCHEMA).parquet(commit.part)
        return in_report_order(rows.where(F.col("minute") == ntz(commit.label)).select(*SNAPSHOT_COLUMNS))

    def read(self) -> DataFrame:
        """Every published minute's reports."""
        return self.published.read(MINUTES_SCHEMA)
