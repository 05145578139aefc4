"""Every minute's dashboard equals a refresh over the payments loaded by then, over batches, compaction and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesboard import config
from salesboard.plans.refresh import SNAPSHOT_COLUMNS
from salesboard.sources.storage import CommitConflict
from salesboard.sources.tables import read_products
from salesboard.streaming.minutes import MinuteArchive

FIRST, LAST = dt.datetime(2025, 7, 25), dt.datetime(2025, 7, 30, 23, 59)
STOP = dt.datetime(2025, 7, 28, 12, 0)


def test_two_publishers_cannot_publish_a_minute_twice(spark, small_tables, tmp_path, monkeypatch):
    archive, other = (MinuteArchive(read_products(spark, small_tables), str(tmp_path), FIRST, LAST) for _ in range(2))
    archive.publish(FIRST)
    monkeypatch.setattr(other.published, "version", lambda: 0)
    monkeypatch.setattr(other, "published_until", lambda: None)
    with pytest.raises(CommitConflict):
        other.publish(FIRST)
    assert archive.read().select("minute").distinct().count() == 1


def test_files_hold_half_days_of_minutes(spark, small_tables, tmp_path):
    archive = MinuteArchive(read_products(spark, small_tables), str(tmp_path), FIRST, FIRST + dt.timedelta(hours=30))
    archive.publish(archive.last)
    files = archive.read().groupBy(F.input_file_name().alias("file")).agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    half_days = [FIRST + i * dt.timedelta(hours=12) for i in range(3)]
    assert [tuple(r)[1:] for r in files.orderBy("first").collect()] == [
        (start, min(start + dt.timedelta(hours=11, minutes=59), archive.last)) for start in half_days]
