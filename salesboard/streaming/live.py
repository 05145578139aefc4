"""The live dashboard: checkout messages in, all five reports out, every minute.

Messages are taken in like the feed ingestion does, and those payments that the warehouse does not have yet join the
warehouse's own. The warehouse's part of the reports' input is worked out once, when the stream starts: payments of the
reports' days, and of every other order only its first. A refresh then reads that and the feed's payments, not history.

A stream without new data runs no micro-batch, but a report of the last hour changes all the same. Run with a clock
(``with_clock``), the stream refreshes on every trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesboard import config
from salesboard.functions.timefn import wall_clock_of
from salesboard.plans.feed import feed_rows_for_payments
from salesboard.plans.refresh import dashboard_rows, snapshot_input
from salesboard.sources.storage import CommittedTable, stored
from salesboard.streaming.feed import FeedTables


def with_clock(stream: DataFrame) -> DataFrame:
    """The stream plus one row of NULLs a second, so that every trigger has something to run for."""
    ticks = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return stream.unionByName(ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema.fields]))


class LiveDashboard:
    """The dashboard over the warehouse's ``payments`` and a feed, published as a whole in ``published``.

    ``now_utc`` is when it starts: refreshes may not be for an earlier moment.
    """

    def __init__(self, payments: DataFrame, products: DataFrame, root: str, now_utc: dt.datetime, zone: str = config.ZONE):
        spark = payments.sparkSession
        self.zone = zone
        self.warehouse, self.products = snapshot_input(payments, products, wall_clock_of(now_utc, zone))
        ids = payments.select("payment_id").distinct().repartitionByRange("payment_id").sortWithinPartitions("payment_id")
        self.feed = FeedTables(spark, root, known=stored(ids, "warehouse_payment_ids"), zone=zone)
        self.published = CommittedTable(spark, f"{root}/published")

    def refresh(self, now_utc: dt.datetime) -> None:
        """Replace the published reports by those at ``now_utc``."""
        payments = self.warehouse.unionByName(feed_rows_for_payments(self.feed.payments()))
        self.published.replace(dashboard_rows(payments, self.products, now_utc, self.zone))

    def start(self, messages: DataFrame, checkpoint: str, *, trigger: dict,
              clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc), compact_every: int = 20) -> StreamingQuery:
        """Take in messages and refresh on every micro-batch, at the moment that ``clock`` gives."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            self.feed.take_in(batch.where(F.col("feed_offset").isNotNull()), batch_id, compact_every)
            self.refresh(clock())

        return (messages.writeStream.queryName("live_dashboard").foreachBatch(handle)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
