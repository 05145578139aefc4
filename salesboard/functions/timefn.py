"""Wall-clock time expressions.

Payment times are business-local wall-clock values stored as ``timestamp_ntz``.
Every expression here works on those values directly, so results never change
with ``spark.sql.session.timeZone`` -- including across a daylight-saving gap of
the session zone, where ``date_trunc``, ``date_format`` and ``timestampdiff``
on ``timestamp_ntz`` silently shift by an hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A ``date`` literal from a date or ISO text."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")


def day_of(ts: Column) -> Column:
    """Calendar day of a wall-clock time."""
    return ts.cast("date")


def minute_of(ts: Column) -> Column:
    """The wall-clock time with seconds and fractions dropped."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def hour_of(ts: Column) -> Column:
    """The wall-clock time with minutes, seconds and fractions dropped."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_text(ts: Column) -> Column:
    """Calendar month as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def start_of_day(day: Column) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def seconds_interval(seconds: Column) -> Column:
    """A day-time interval of a (possibly negative, possibly fractional) number of seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def shift_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` moved by a signed number of seconds, on the wall clock."""
    return ts + seconds_interval(seconds)


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` moved by a signed number of minutes, on the wall clock."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return (end - start).cast("bigint")


def elapsed_seconds_fraction(start: Column, end: Column) -> Column:
    """Seconds, with microsecond fractions, from ``start`` to ``end`` as a double."""
    iv = end - start
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """UTC wall clock (``timestamp_ntz``) of a number of seconds since the epoch."""
    return ntz(EPOCH_NTZ) + seconds_interval(seconds)


def local_wall_clock(instant: Column, zone: Column, whole_seconds: bool = True) -> Column:
    """Wall-clock time in ``zone`` of a ``timestamp`` instant.

    The instant is turned into epoch microseconds (zone-free), optionally cut to
    whole seconds, and re-read as UTC wall clock before ``convert_timezone``
    moves it to ``zone``. No step consults the session time zone.
    """
    micros = F.unix_micros(instant)
    seconds = F.floor(micros / F.lit(1_000_000)) if whole_seconds else micros / F.lit(1_000_000)
    return F.convert_timezone(F.lit("UTC"), zone, ntz_from_epoch_seconds(seconds))


def stamp_text(ts: Column) -> Column:
    """``MM/DD/YYYY, HH:MM:SS`` with two-digit fields and a 24-hour clock."""
    return F.format_string(
        "%02d/%02d/%04d, %02d:%02d:%02d",
        F.month(ts), F.dayofmonth(ts), F.year(ts), F.hour(ts), F.minute(ts),
        F.floor(F.second(ts)).cast("int"),
    )


def wall_clock_of(now_utc: dt.datetime, zone: str) -> dt.datetime:
    """Driver-side helper for a scalar parameter: the naive wall clock of an aware
    (or UTC-naive) instant in ``zone``, cut to whole seconds."""
    from zoneinfo import ZoneInfo

    if now_utc.tzinfo is None:
        now_utc = now_utc.replace(tzinfo=dt.timezone.utc)
    local = now_utc.astimezone(ZoneInfo(zone))
    return local.replace(tzinfo=None, microsecond=0)
