"""Continuous ingestion of the checkout feed.

Each micro-batch is parsed like the batch job; invalid messages go to the
quarantine parts. A valid payment is written only when no earlier batch holds
the same payment id with a smaller offset, and readers keep the smallest
offset per id, so the result is exact even when copies arrive out of offset
order. Parts are written per batch id, so a replayed batch replaces its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesboard import config
from salesboard.plans.feed import QUARANTINE_SCHEMA, parse_messages, quarantine, typed_payments
from salesboard.streaming.state import BatchParts

TYPED_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("id_order", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("product", T.StringType()),
    T.StructField("amt", T.DecimalType(18, 2)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("feed_offset", T.LongType()),
])


class FeedTables:
    """What feed ingestion writes: typed payments, and the messages that cannot be read.

    ``known`` lists payment ids that are not to be taken in again (a table sorted by ``payment_id``). Payment ids of a
    batch stand close together, so only a small part of it is read.
    """

    def __init__(self, spark, root: str, known: DataFrame | None = None, zone: str = config.ZONE):
        self.typed = BatchParts(spark, f"{root}/typed", TYPED_SCHEMA)
        self.rejected = BatchParts(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.known, self.zone = known, zone

    def take_in(self, batch: DataFrame, batch_id: int, compact_every: int) -> None:
        messages = parse_messages(batch, self.zone).persist()  # both tables read it; without it every filter would parse again
        self.rejected.write(quarantine(messages), batch_id)
        seen = (self.typed.read(before_batch=batch_id).groupBy("payment_id")
                .agg(F.min("feed_offset").alias("seen_offset")))
        fresh = typed_payments(messages).join(seen, "payment_id", "left").where(
            F.col("seen_offset").isNull() | (F.col("feed_offset") < F.col("seen_offset")))
        if self.known is not None:
            low, high = messages.agg(F.min("payment_id"), F.max("payment_id")).first()
            fresh = fresh.join(self.known.where(F.col("payment_id").between(low, high)), "payment_id", "left_anti")
        self.typed.write(fresh, batch_id)
        messages.unpersist()
        for parts in (self.typed, self.rejected):
            parts.maybe_compact(batch_id, compact_every)

    def payments(self) -> DataFrame:
        """One row per payment id: the copy with the smallest offset among all batches."""
        fields = [c for c in TYPED_SCHEMA.fieldNames() if c not in ("payment_id", "feed_offset")]
        first = self.typed.read().groupBy("payment_id").agg(F.min(F.struct("feed_offset", *fields)).alias("f"))
        return first.select("payment_id", *[F.col(f"f.{c}").alias(c) for c in fields],
                            F.col("f.feed_offset").alias("feed_offset"))

    def quarantine(self) -> DataFrame:
        """Every rejected message once, with its reason and its payload as received."""
        return self.rejected.read()


def start_feed_ingest(stream: DataFrame, tables: FeedTables, checkpoint: str, *, trigger: dict,
                      compact_every: int = 20) -> StreamingQuery:
    return (stream.writeStream.queryName("feed_ingest")
            .foreachBatch(lambda batch, batch_id: tables.take_in(batch, batch_id, compact_every))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
