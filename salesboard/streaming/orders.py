"""The keyed state of the sales streams: every order's qualifying payments.

A late payment can become its order's first one and move the order's sale and cash, so an order can only be judged by
all of its payments. Spark keeps them per order in the stream's state store and hands a micro-batch the orders that got
a payment, each with all of its payments. What such a batch changes is what its orders give now minus what they gave
before, so a batch costs what its orders cost, whatever history holds.

Every payment is marked with the time of the batch that brought it. Spark logs that time before it runs the batch, so a
batch that runs again after a failure tells new payments from earlier ones as it did the first time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.operators.campaign import CampaignSpec
from salesboard.sources.tables import PAYMENTS

SIGN = "sign"


def orders_with_payments(stream: DataFrame, products: DataFrame, categories: Sequence[str], min_amount: Decimal) -> DataFrame:
    """A stream of the orders that get a payment, each with all of its payments so far.

    Only payments above ``min_amount`` for a product of ``categories`` are kept. Payments without an order id belong
    to no order; each is handed on by itself. Run it in update mode.
    """
    names = products.where(F.col("category").isin(*categories)).select("product").distinct()
    unowned = F.when(F.col("id_order").isNull(), F.col("payment_id")).alias("unowned")
    return (
        stream.where(F.col("amt") > F.lit(min_amount)).join(names, "product", "left_semi")
        .withColumn("arrived", F.current_timestamp())
        .groupBy("id_order", unowned)
        .agg(F.collect_list(F.struct(*[f.name for f in PAYMENTS if f.name != "id_order"], "arrived")).alias("payments"))
        .select("id_order", "payments", F.current_timestamp().alias("batch_time"))
    )


def before_and_after(orders: DataFrame) -> DataFrame:
    """The payments of a micro-batch's orders twice: as they are now (``sign`` 1), and as they were before it (-1)."""
    rows = orders.select("id_order", "batch_time", F.explode("payments").alias("p"))
    signs = F.when(F.col("p.arrived") == F.col("batch_time"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
    return rows.select("id_order", "p.*", F.explode(signs).alias(SIGN)).drop("arrived")


def definition_key(specs: Sequence[CampaignSpec], *tables: DataFrame) -> str:
    """A name for what a stream computes, to keep its state under.

    It depends on the campaigns and on the rows of small tables such as the catalogue, not on their order. With another
    definition a stream starts anew from the first payment, since what it stored answers another question.
    """
    parts = sorted(repr(s) for s in specs)
    for table in tables:
        row = F.xxhash64(*table.columns).cast("decimal(38,0)")
        parts.append(repr(tuple(table.agg(F.count(F.lit(1)), F.sum(row)).first())))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
