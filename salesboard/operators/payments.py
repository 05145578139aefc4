"""Qualified payments and each order's first qualifying payment (its sale).

A payment qualifies for a report when its product is in the catalogue under the
report's category and segment, and its amount is strictly above the report's
minimum. An order's *sale* is its earliest qualifying payment over all history,
ordered by ``transaction_date`` (NULL earliest), then product, plan, amount and
payment id, NULLs first. Rows tied on all of these are identical copies of one
payment, so every output that names the sale is fully determined.

The sale is found with a grouped ``min`` over a struct of that ordering key.
Unlike a ``row_number`` window over ``id_order``, the aggregate combines rows
map-side before the shuffle, so a hot order id (the NULL id, or any id holding a
large share of rows) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.text import in_segment

# The ordering that picks an order's sale; extra payload fields follow it.
SALE_ORDER = ("transaction_date", "product", "num_payments", "amt", "payment_id")


def sale_key(*payload: str) -> Column:
    """Struct whose minimum is the order's sale row (NULL fields sort first)."""
    return F.struct(*[F.col(c) for c in (*SALE_ORDER, *payload)])


def report_catalogue(products: DataFrame, category: str, segment: str) -> DataFrame:
    """Catalogue rows of one category and segment: ``product, num_payments``.

    Repeated catalogue rows stay repeated, so a payment joins each copy.
    """
    return products.where(
        (F.col("category") == F.lit(category)) & in_segment(F.col("product"), segment)
    ).select("product", "num_payments")


def qualify(
    payments: DataFrame,
    products: DataFrame,
    *,
    category: str,
    min_amount,
    segment: str,
    cutoff: Column | None = None,
    before: Column | None = None,
    row_filter: Column | None = None,
) -> DataFrame:
    """Payments joined to their report catalogue rows.

    ``cutoff`` keeps only rows with a time at or before it (applied before any
    sale is chosen). ``before`` drops rows dated at or after it but keeps NULL
    times; it is an optimisation for cohort reports, where later rows can never
    be an order's first. ``row_filter`` is any extra predicate on payment
    columns. All three sit directly above the scan, so Catalyst pushes them into
    Parquet.
    """
    ts = F.col("transaction_date")
    rows = payments.where(F.col("amt") > F.lit(min_amount))
    if cutoff is not None:
        rows = rows.where(ts.isNotNull() & (ts <= cutoff))
    if before is not None:
        rows = rows.where(ts.isNull() | (ts < before))
    if row_filter is not None:
        rows = rows.where(row_filter)
    return rows.join(report_catalogue(products, category, segment), "product")


def first_payments(rows: DataFrame, keys: Sequence[str] = ("id_order",), payload: Sequence[str] = ()) -> DataFrame:
    """One row per order (per ``keys``) holding its sale as struct column ``sale``."""
    return rows.groupBy(*keys).agg(F.min(sale_key(*payload)).alias("sale"))


def order_first_payments(rows: DataFrame) -> DataFrame:
    """``id_order, sale_at, product, num_payments, amt`` of each order's sale (NULL id included)."""
    return first_payments(rows).select(
        "id_order",
        F.col("sale.transaction_date").alias("sale_at"),
        F.col("sale.product").alias("product"),
        F.col("sale.num_payments").alias("num_payments"),
        F.col("sale.amt").alias("amt"),
    )


def flag_sales(rows: DataFrame, keys: Sequence[str] = ("id_order",)) -> DataFrame:
    """Add ``sales``: 1 on exactly one row per order (its sale), 0 elsewhere.

    Identical rows are collapsed to one with a copy count, each order's first
    row is found among them, and the match goes by the values of the whole row.
    Where a row stood in its file or partition plays no part, and the join is
    spread evenly whatever the order sizes, since its key holds the payment id.
    """
    columns = rows.columns
    rest = [c for c in columns if c not in SALE_ORDER]
    distinct_rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    winners = (
        distinct_rows.groupBy(*keys)
        .agg(F.min(sale_key(*rest)).alias("_sale"))
        .select(*[F.col(f"_sale.{c}").alias(f"_{c}") for c in (*SALE_ORDER, *rest)], F.lit(1).alias("_first"))
    )
    same_row = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    copy_number = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return (
        distinct_rows.join(winners, same_row, "left")
        .select(*columns, "_first", copy_number.alias("_copy"))
        .select(*columns, (F.col("_first").isNotNull() & (F.col("_copy") == 1)).cast("int").alias("sales"))
    )


QUALIFIED_COLUMNS = ("payment_id", "id_order", "transaction_date", "product", "amt", "num_payments", "sales")
