"""The live checkout feed: parse, quarantine, deduplicate, merge and reconcile.

Every payload is parsed into a variant, which keeps JSON types and exact numbers,
and tells an absent field from a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard import config
from salesboard.functions.parsing import EPOCH_MS_PATTERN, parse_amount, parse_local_time
from salesboard.functions.timefn import elapsed_seconds_fraction, hour_of
from salesboard.sources.storage import CommitConflict, CommittedTable, stored
from salesboard.sources.tables import PAYMENTS, struct_of

REASONS = ("not_json", "no_payment_id", "bad_time", "bad_amount")

TYPED_FEED_COLUMNS = ("payment_id", "id_order", "transaction_date", "product", "amt", "payment_method",
                      "received_at", "feed_offset")

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _payload_value(payload: Column) -> Column:
    """The payload as a variant, if it is one JSON value and nothing else.

    The parser stops at the end of the first value. What may follow it cannot
    close both an array and an object, so a payload that parses inside each of
    them is a single value.
    """
    single = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    boxed = F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}")))
    return F.when(boxed.isNotNull(), F.try_variant_get(single, "$[0]", "variant"))


def _field(m: Column, key: str, kind: str = "string") -> Column:
    return F.try_variant_get(m, f"$.{key}", kind)


def _amount(given: Column, kind: Column) -> Column:
    """The amount in cents that a variant of the type ``kind`` holds; NULL when unreadable."""
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(number, F.try_variant_get(given, "$", "decimal(18,2)")).when(kind == "STRING", parse_amount(F.try_variant_get(given, "$", "string")))


def _is_integer(m: Column, key: str) -> Column:
    return F.schema_of_variant(_field(m, key, "variant")) == "BIGINT"


def parse_messages(feed: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """One row per message with its parsed fields and ``reason`` (NULL when valid).

    Store the result before filtering it: Spark moves a filter on ``reason`` below the parse and parses again there.

    What several columns need is found in a step before them. As one expression it would be repeated in each of them, and
    the code that Spark makes of it would grow beyond the 8,000 bytes up to which Java compiles a method.
    """
    partition = F.col("topic_partition") if "topic_partition" in feed.columns else F.lit(None).cast("int").alias("topic_partition")
    values = feed.select("feed_offset", "received_at", partition, "payload", _payload_value(F.col("payload")).alias("value"))
    parsed = values.withColumn("m", F.when(F.schema_of_variant("value").startswith("OBJECT"), F.col("value")))
    m, time_text, ts, pid, amt, kind = (F.col(c) for c in ("m", "time_text", "transaction_date", "payment_id", "amt", "amount_kind"))
    fields = parsed.withColumns({
        "payment_id": F.when(_is_integer(m, "payment_id"), _field(m, "payment_id", "bigint")),
        "time_text": _field(m, "transaction_date"),
        "given": F.coalesce(_field(m, "amt", "variant"), _field(m, "amount", "variant")),
    }).withColumn("amount_kind", F.schema_of_variant("given"))
    # Epoch milliseconds come as a JSON integer, every other form as text.
    is_text = F.schema_of_variant(_field(m, "transaction_date", "variant")) == "STRING"
    typed = fields.withColumns({
        "transaction_date": F.when(is_text != time_text.rlike(EPOCH_MS_PATTERN), parse_local_time(time_text, zone)),
        "amt": _amount(F.col("given"), kind),
    })
    reason = (
        F.when(m.isNull(), F.lit("not_json"))
        .when(pid.isNull(), F.lit("no_payment_id"))
        .when(time_text.isNotNull() & ts.isNull(), F.lit("bad_time"))
        .when((kind != "VOID") & amt.isNull(), F.lit("bad_amount"))
    )
    return typed.select(
        "feed_offset", "received_at", "topic_partition", "payload", "payment_id", _field(m, "id_order").alias("id_order"),
        "transaction_date", _field(m, "product").alias("product"), "amt", _field(m, "method").alias("payment_method"),
        reason.alias("reason"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid messages, each once, with the first reason that applies."""
    return messages.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


def typed_payments(messages: DataFrame) -> DataFrame:
    """One row per payment id among valid messages, taken from its smallest feed offset.

    A grouped ``min`` over ``(feed_offset, fields...)`` of valid messages keeps
    the earliest copy and combines re-sent copies map-side.
    """
    fields = [c for c in TYPED_FEED_COLUMNS if c not in ("payment_id", "feed_offset")]
    valid = F.col("reason").isNull()
    first = messages.groupBy("payment_id").agg(
        F.min(F.when(valid, F.struct("feed_offset", *fields))).alias("f"))
    return first.where(F.col("f").isNotNull()).select(
        "payment_id", *[F.col(f"f.{c}").alias(c) for c in fields], F.col("f.feed_offset").alias("feed_offset"))


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages by reason: count and first and last offset."""
    return quarantine(messages).groupBy("reason").agg(
        F.count("*").cast("bigint").alias("messages"),
        F.min("feed_offset").alias("first_offset"),
        F.max("feed_offset").alias("last_offset"),
    )


def feed_rows_for_payments(typed: DataFrame) -> DataFrame:
    """Typed feed payments in the payments schema; ``loaded_at`` is when the message arrived."""
    return typed.select(
        "payment_id", "id_order", "transaction_date", "product", "amt", "payment_method",
        F.col("received_at").alias("loaded_at"),
    )


def missing_feed_payments(payments: DataFrame, typed: DataFrame) -> DataFrame:
    """Feed payments whose id no payments row has."""
    return feed_rows_for_payments(typed).join(payments.select("payment_id"), "payment_id", "left_anti")


PAYMENTS_SCHEMA = struct_of(PAYMENTS)


def merge_missing(payments: DataFrame, typed: DataFrame, inserted: CommittedTable) -> DataFrame:
    """Insert feed payments absent from ``payments`` and from earlier inserts, then return the merged rows.

    ``inserted`` holds only the rows this merge added, as committed parts, so
    the warehouse table itself is never copied. A re-run finds every id already
    present and commits nothing, of two runs at once the second looks again
    before it inserts, and a run stopped before its commit leaves an
    uncommitted part that readers ignore. An inserted payment gives way once the
    warehouse has loaded it itself.
    """
    while True:
        version = inserted.version()
        part = stored(missing_feed_payments(payments.unionByName(inserted.read(PAYMENTS_SCHEMA)), typed), "feed_payments_to_insert")
        try:
            if not part.isEmpty():
                inserted.append(part, after=version)
            break
        except CommitConflict:  # another run inserted meanwhile, perhaps the same payments: look again
            continue
    still_missing = inserted.read(PAYMENTS_SCHEMA).join(payments.select("payment_id"), "payment_id", "left_anti")
    return payments.unionByName(still_missing)


def reconcile(payments: DataFrame, typed: DataFrame) -> DataFrame:
    """Each feed payment against its warehouse copies: ``feed_only``, ``match`` or ``mismatch``.

    Warehouse rows are compared with the feed row on the payments side of a
    join keyed by payment id, then reduced per id; copies of a payment combine
    map-side, so a heavily copied id does not gather in one task.
    """
    f = typed.select("payment_id", *[F.col(c).alias(f"feed_{c}") for c in
                                     ("id_order", "transaction_date", "product", "amt")])
    same = F.lit(True)
    for c in ("id_order", "transaction_date", "product", "amt"):
        same = same & F.col(c).eqNullSafe(F.col(f"feed_{c}"))
    per_id = (
        payments.select("payment_id", "id_order", "transaction_date", "product", "amt")
        .join(f, "payment_id")
        .groupBy("payment_id")
        .agg(F.count("*").alias("warehouse_rows"), F.min(same.cast("int")).alias("all_same"))
    )
    return typed.select("payment_id").join(per_id, "payment_id", "left").select(
        "payment_id",
        F.coalesce("warehouse_rows", F.lit(0)).cast("bigint").alias("warehouse_rows"),
        F.when(F.col("warehouse_rows").isNull(), F.lit("feed_only"))
        .when(F.col("all_same") == 1, F.lit("match"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


#: Steps of the grid of quantiles from which a rank is picked.
RANKS = 200


def latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile feed delay per hour of arrival.

    Each is the delay at the rank nearest to ``q`` times the hour's messages. Spark's estimate takes fixed shares
    only and rounds ranks up, so a whole grid of them is estimated, fine enough to hit every rank of a small hour.
    Invalid and undated messages contribute NULL delays, which the aggregates skip.
    """
    usable = F.col("reason").isNull() & F.col("transaction_date").isNotNull()
    latency = F.when(usable, elapsed_seconds_fraction(F.col("transaction_date"), F.col("received_at")))
    shares = [(i - 0.25) / RANKS for i in range(1, RANKS + 1)]  # a little below i / RANKS, which may fall on a rank
    per_hour = (
        messages.select(hour_of(F.col("received_at")).alias("hour"), latency.alias("latency"))
        .groupBy("hour")
        .agg(F.count("latency").cast("bigint").alias("messages"), F.percentile_approx("latency", shares, accuracy).alias("grid"))
    )

    def at(q: float) -> Column:
        rank = F.greatest(F.lit(1), F.floor(F.col("messages") * q + 0.5))
        return F.element_at("grid", F.floor(rank * RANKS / F.col("messages")).cast("int"))

    return per_hour.where(F.col("messages") > 0).select("hour", "messages", at(0.5).alias("p50_seconds"), at(0.95).alias("p95_seconds"))
