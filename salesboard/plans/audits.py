"""Data-quality audits: rows that change or silently escape the sales reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard import config
from salesboard.functions.formatting import format_cash, format_count
from salesboard.functions.text import has_surrounding_blanks, is_renewal, segment_of, strip_blanks
from salesboard.functions.timefn import elapsed_seconds_fraction, shift_minutes

LATE_MINUTES = 60


def _catalogue_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("product").alias("known_product")).distinct()


def late_payments_audit(payments: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Payments loaded more than an hour after they happened, or dated after they were loaded.

    Copies of one payment id are identical, so each id is reported once; the
    per-id aggregate combines copies map-side.
    """
    ts, loaded = F.col("transaction_date"), F.col("loaded_at")
    late = loaded > shift_minutes(ts, F.lit(late_minutes))
    future = ts > loaded
    flagged = payments.where(ts.isNotNull() & (late | future)).groupBy("payment_id").agg(
        F.min("transaction_date").alias("transaction_date"), F.min("loaded_at").alias("loaded_at"))
    minutes = (elapsed_seconds_fraction(F.col("transaction_date"), F.col("loaded_at")) / 60).cast("bigint")
    return flagged.select(
        "payment_id", "transaction_date", "loaded_at",
        minutes.alias("delay_minutes"),
        F.when(F.col("transaction_date") > F.col("loaded_at"), F.lit("future")).otherwise(F.lit("late"))
        .alias("kind"),
    )


def unmatched_products_audit(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Product names in payments that the catalogue does not list exactly, with the cash dropped."""
    known = _catalogue_names(products)
    unmatched = payments.join(known, payments["product"] == known["known_product"], "left_anti")
    return unmatched.groupBy("product").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("cash"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    )


def _distinct_with_null(c: str):
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def product_dimension_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue products listed more than once: copies, distinct categories and plans."""
    g = products.groupBy("product").agg(
        F.count("*").alias("copies"),
        _distinct_with_null("category").alias("categories"),
        _distinct_with_null("num_payments").alias("plans"),
    ).where(F.col("copies") > 1)
    return g.select(
        "product",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("categories").cast("bigint").alias("categories"),
        F.col("plans").cast("bigint").alias("plans"),
        ((F.col("categories") == 1) & (F.col("plans") == 1)).alias("identical"),
    )


QUALITY_METRICS = (
    "rows", "repeated_rows", "null_id_order", "padded_id_order", "null_transaction_date", "null_product",
    "unmatched_product", "null_amt", "nonpositive_amt", "at_most_min_amount", "future_dated", "late_loaded",
)


def payments_quality_profile(payments: DataFrame, products: DataFrame,
                             min_amount: Decimal = config.MIN_AMOUNT) -> DataFrame:
    """Counts of each kind of dirty payment row, one row per metric (all twelve always present).

    Rows that share a payment id are identical copies, so the number of
    distinct rows is the number of distinct payment ids -- counted on one
    narrow column instead of comparing whole rows.
    """
    known = _catalogue_names(products).withColumn("matched", F.lit(1))
    p = payments.join(known, payments["product"] == known["known_product"], "left")
    ts, amt, loaded = F.col("transaction_date"), F.col("amt"), F.col("loaded_at")

    def n(cond):
        return F.count(F.when(cond, 1))

    agg = p.agg(
        F.count("*").alias("rows"),
        F.count_distinct("payment_id").alias("distinct_ids"),
        n(F.col("id_order").isNull()).alias("null_id_order"),
        n(has_surrounding_blanks(F.col("id_order"))).alias("padded_id_order"),
        n(ts.isNull()).alias("null_transaction_date"),
        n(F.col("product").isNull()).alias("null_product"),
        n(F.col("product").isNotNull() & F.col("matched").isNull()).alias("unmatched_product"),
        n(amt.isNull()).alias("null_amt"),
        n(amt <= 0).alias("nonpositive_amt"),
        n((amt > 0) & (amt <= F.lit(min_amount))).alias("at_most_min_amount"),
        n(ts > loaded).alias("future_dated"),
        n(loaded > shift_minutes(ts, F.lit(LATE_MINUTES))).alias("late_loaded"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_ids"))
    pairs = ", ".join(f"'{m}', cast({m} as bigint)" for m in QUALITY_METRICS)
    return agg.selectExpr(f"stack({len(QUALITY_METRICS)}, {pairs}) as (metric, value)")


def duplicate_payment_rows(payments_as_stored: DataFrame) -> DataFrame:
    """Payment ids loaded more than once, whether the copies are identical, and the cash they add.

    Identity is tested by comparing the smallest and largest whole row of each
    id, which a map-side partial aggregate computes without gathering copies.
    """
    cols = [c for c in payments_as_stored.columns]
    row = F.struct(*[F.col(c) for c in cols])
    g = payments_as_stored.groupBy("payment_id").agg(
        F.count("*").alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"), F.min("amt").alias("amt")
    ).where(F.col("copies") > 1)
    identical = F.col("lo").eqNullSafe(F.col("hi"))
    return g.select(
        "payment_id",
        F.col("copies").cast("bigint").alias("copies"),
        identical.alias("identical"),
        F.when(identical & F.col("amt").isNotNull(), (F.col("copies") - 1) * F.col("amt"))
        .cast("decimal(28,2)").alias("extra_cash"),
    )


def exclusion_audit(order_exclusions: DataFrame, payments: DataFrame) -> DataFrame:
    """Does each staff exclusion name a known order, and does it repeat an earlier one?"""
    ex = order_exclusions.select("exclusion_id", "campaign_id", strip_blanks(F.col("id_order")).alias("clean_id"))
    ids = ex.select(F.col("clean_id").alias("id_order")).distinct()
    matched = payments.join(ids, "id_order", "left_semi").groupBy(F.col("id_order").alias("clean_id")).agg(
        F.count("*").alias("matched_rows"))
    first = ex.groupBy("clean_id", "campaign_id").agg(F.min("exclusion_id").alias("first_id"))
    return (
        ex.join(matched, "clean_id", "left")
        .join(first, ["clean_id", "campaign_id"])
        .select(
            "exclusion_id", "campaign_id", "clean_id",
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
            (F.col("exclusion_id") > F.col("first_id")).alias("repeated"),
        )
    )


def renewal_product_flags(products: DataFrame, category: str = config.CATEGORY) -> DataFrame:
    """Each catalogue row classified as renewal or new, and whether it is in the report category."""
    return products.select(
        "product", "category", "num_payments",
        is_renewal(F.col("product")).alias("is_renewal"),
        segment_of(F.col("product")).alias("segment"),
        (F.col("category") == F.lit(category)).alias("in_report_category"),
    )


def formatted_amounts(payments: DataFrame) -> DataFrame:
    """Every payment amount in the dashboard's accounting text, for cash and for counts."""
    return payments.select("payment_id", "amt", format_cash(F.col("amt")).alias("cash_text"),
                           format_count(F.col("amt")).alias("count_text"))
