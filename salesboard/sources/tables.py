"""Typed loaders for the sales tables.

Each loader checks the stored schema (Parquet footers only, no data scan)
before building the read, fails the job on a missing column or on a type that
cannot be read losslessly as the declared one, and casts once at the source so
every downstream plan sees fixed types. Projection and filters placed later are
still pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source table lacks a required column or stores it as an incompatible type."""


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    required: bool = True


PAYMENTS = (
    Field("payment_id", T.LongType(), required=False),
    Field("id_order", T.StringType()),
    Field("transaction_date", T.TimestampNTZType()),
    Field("product", T.StringType()),
    Field("amt", T.DecimalType(18, 2)),
    Field("payment_method", T.StringType(), required=False),
    Field("loaded_at", T.TimestampNTZType(), required=False),
)

PRODUCTS = (
    Field("product", T.StringType()),
    Field("category", T.StringType()),
    Field("num_payments", T.IntegerType()),
)

CAMPAIGNS = (
    Field("campaign_id", T.LongType()),
    Field("name", T.StringType(), required=False),
    Field("segment", T.StringType()),
    Field("start_date", T.DateType()),
    Field("end_date", T.DateType()),
    Field("prior_campaign_id", T.LongType(), required=False),
    Field("category", T.StringType()),
    Field("min_amount", T.DecimalType(18, 2)),
)

ORDER_EXCLUSIONS = (
    Field("exclusion_id", T.LongType()),
    Field("id_order", T.StringType()),
    Field("campaign_id", T.LongType()),
    Field("reason", T.StringType(), required=False),
    Field("excluded_at", T.TimestampNTZType(), required=False),
)

ORDER_BUYERS = (
    Field("link_id", T.LongType(), required=False),
    Field("id_order", T.StringType()),
    Field("buyer_id", T.LongType()),
)

REFRESH_RUNS = (
    Field("run_id", T.LongType()),
    Field("requested_at", T.TimestampType()),
    Field("zone", T.StringType()),
)

PAYMENT_FEED = (
    Field("feed_offset", T.LongType()),
    Field("received_at", T.TimestampNTZType()),
    Field("topic_partition", T.IntegerType(), required=False),
    Field("payload", T.StringType()),
)

_INTEGRAL_WIDTH = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    """Whether every value of ``src`` reads as the same value of ``dst``."""
    if src == dst:
        return True
    if isinstance(dst, T.StringType):
        return isinstance(src, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(dst, T.TimestampNTZType):
        return isinstance(src, (T.TimestampNTZType, T.DateType))
    if isinstance(dst, T.DecimalType):
        if isinstance(src, T.DecimalType):
            return src.scale <= dst.scale and src.precision - src.scale <= dst.precision - dst.scale
        width = _INTEGRAL_WIDTH.get(type(src))
        return width is not None and width <= dst.precision - dst.scale
    if type(dst) in _INTEGRAL_WIDTH:
        width = _INTEGRAL_WIDTH.get(type(src))
        return width is not None and width <= _INTEGRAL_WIDTH[type(dst)]
    return False


def conform(df: DataFrame, fields: tuple[Field, ...], table: str, keep_extra: bool = False) -> DataFrame:
    """Check ``df``'s schema against ``fields`` and cast to the declared types.

    Optional fields that are absent come back as typed NULLs; extra source
    columns are dropped unless ``keep_extra``.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in fields:
        if field.name not in stored:
            if field.required:
                problems.append(f"{field.name}: missing")
        elif not _lossless(stored[field.name], field.dtype):
            problems.append(
                f"{field.name}: stored as {stored[field.name].simpleString()}, "
                f"cannot be read losslessly as {field.dtype.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    from pyspark.sql import functions as F

    cols = [
        (F.col(f.name) if stored[f.name] == f.dtype else F.col(f.name).cast(f.dtype)).alias(f.name)
        if f.name in stored
        else F.lit(None).cast(f.dtype).alias(f.name)
        for f in fields
    ]
    if keep_extra:
        declared = {f.name for f in fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under a directory of Parquet tables."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str, fields: tuple[Field, ...]) -> DataFrame:
    return conform(spark.read.parquet(table_path(source, name)), fields, name)


def read_payments(spark: SparkSession, source: str) -> DataFrame:
    """The payment fact table in the report schema (``memo`` and other extras dropped)."""
    return read_table(spark, source, "payments", PAYMENTS)


def read_payments_as_stored(spark: SparkSession, source: str) -> DataFrame:
    """The payment fact table with declared types checked and every stored column kept."""
    return conform(spark.read.parquet(table_path(source, "payments")), PAYMENTS, "payments", keep_extra=True)


def read_products(spark: SparkSession, source: str) -> DataFrame:
    """The product catalogue, rows kept exactly as stored."""
    return read_table(spark, source, "products", PRODUCTS)


def read_campaigns(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "campaigns", CAMPAIGNS)


def read_order_exclusions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "order_exclusions", ORDER_EXCLUSIONS)


def read_order_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Which buyer placed each order; an order can have several buyers, and a link can be repeated."""
    return read_table(spark, source, "order_buyers", ORDER_BUYERS)


def read_refresh_runs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "refresh_runs", REFRESH_RUNS)


def read_payment_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "payment_feed", PAYMENT_FEED)


def struct_of(fields: tuple[Field, ...]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype, True) for f in fields])
