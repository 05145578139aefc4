"""Stream readers for the payment table and the checkout feed.

A stream watches everything named ``<table>*.parquet`` in a folder. That may be
single files, or tables that Spark wrote as folders of part files: new files
beside the first and new parts inside a folder both arrive as new micro-batches.
The stored schema is checked with a static read first and the stream is declared
with it, as file streams require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesboard.operators.campaign import task_count
from salesboard.sources.tables import PAYMENT_FEED, PAYMENTS, conform, struct_of


def table_glob(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}*.parquet"


def _stream(spark: SparkSession, folder: str, name: str, fields, max_files: int | None) -> DataFrame:
    stored = spark.read.parquet(table_glob(folder, name)).schema
    conform(spark.createDataFrame([], stored), fields, name)
    reader = spark.readStream.schema(stored)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(table_glob(folder, name)), fields, name)


def payments_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files in ``folder``, in the report schema."""
    return _stream(spark, folder, "payments", PAYMENTS, max_files)


def stream_tasks(spark: SparkSession, folder: str) -> int:
    """How many partitions to deal the orders of a payment stream to, by the payments that ``folder`` holds now."""
    return task_count(spark.read.parquet(table_glob(folder, "payments")))


def payment_feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Checkout feed messages arriving as Parquet files in ``folder``."""
    return _stream(spark, folder, "payment_feed", PAYMENT_FEED, max_files)


PAYMENTS_SCHEMA = struct_of(PAYMENTS)
