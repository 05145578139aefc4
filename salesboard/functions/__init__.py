"""Column expressions: wall-clock time, product text and display formats."""

from salesboard.functions.formatting import format_cash, format_count, whole_part
from salesboard.functions.text import in_segment, is_renewal, segment_of, strip_blanks
from salesboard.functions.timefn import (
    day_of,
    elapsed_seconds,
    hour_of,
    local_wall_clock,
    minute_of,
    month_text,
    shift_minutes,
    shift_seconds,
    stamp_text,
    start_of_day,
)

__all__ = [
    "day_of",
    "elapsed_seconds",
    "format_cash",
    "format_count",
    "hour_of",
    "in_segment",
    "is_renewal",
    "local_wall_clock",
    "minute_of",
    "month_text",
    "segment_of",
    "shift_minutes",
    "shift_seconds",
    "stamp_text",
    "start_of_day",
    "strip_blanks",
    "whole_part",
]
