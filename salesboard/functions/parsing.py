"""Lenient-but-exact readers for values that arrive as text in checkout messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesboard.functions.timefn import ntz_from_epoch_seconds

# Patterns end in \z, since $ would also match before a final line break.

# Accepted amount text: optional '-', optional '$', digits (plain or with thousands
# commas), optional decimals -- e.g. 400.50, -400.50, $1,234.00, -$90.00.
AMOUNT_PATTERN = r"^-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?\z"

# Accepted time text, all business-local wall clock.
ISO_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
ISO_SPACE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
US_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"
# Integer epoch milliseconds: a UTC instant.
EPOCH_MS_PATTERN = r"^-?\d{1,15}\z"


def parse_amount(text: Column) -> Column:
    """Amount text as ``decimal(18,2)`` rounded to cents; NULL when unreadable."""
    digits = F.regexp_replace(text, r"[$,]", "")
    return F.when(text.rlike(AMOUNT_PATTERN), digits.try_cast("decimal(18,2)"))


def parse_local_time(text: Column, zone: str) -> Column:
    """Time text as business-local ``timestamp_ntz``; NULL when unreadable.

    ISO forms and ``MM/DD/YYYY HH:MM:SS`` are already wall clock; epoch
    milliseconds are a UTC instant, moved onto ``zone``'s wall clock.
    """
    iso = F.regexp_replace(text, "T", " ")
    us = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) ", "$3-$1-$2 ")
    epoch_ms = text.try_cast("bigint")
    from_epoch = F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz_from_epoch_seconds(epoch_ms / F.lit(1000)))
    return (
        F.when(text.rlike(ISO_T_PATTERN) | text.rlike(ISO_SPACE_PATTERN), iso.try_cast("timestamp_ntz"))
        .when(text.rlike(US_PATTERN), us.try_cast("timestamp_ntz"))
        .when(text.rlike(EPOCH_MS_PATTERN), from_epoch)
    )
