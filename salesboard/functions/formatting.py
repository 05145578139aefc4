"""Accounting-style display text for amounts and counts.

A value is truncated toward zero to a whole number ``n``; ``n = 0`` or a missing
value shows as ``-``, negatives are wrapped in parentheses and cash carries a
leading ``$`` outside them: ``$1,234``, ``$(1,234)``, ``-``. Values never round
up. Everything stays a JVM expression, so formatting a column costs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_part(x: Column) -> Column:
    """``x`` truncated toward zero; NULL for NULL, NaN or out-of-range input.

    Casting a decimal or double to an integral type truncates (a cast to
    ``decimal(p,0)`` would round half-up instead); ``try_cast`` turns NaN and
    overflow into NULL rather than failing the job under ANSI mode.
    """
    return x.try_cast("bigint")


def _accounting(x: Column, prefix: str) -> Column:
    n = whole_part(x)
    digits = F.format_number(F.abs(n), 0)
    return (
        F.when(n.isNull() | (n == 0), F.lit("-"))
        .when(n > 0, F.concat(F.lit(prefix), digits))
        .otherwise(F.concat(F.lit(prefix + "("), digits, F.lit(")")))
    )


def format_cash(x: Column) -> Column:
    """``$1,234``, ``$(1,234)`` or ``-``."""
    return _accounting(x, "$")


def format_count(x: Column) -> Column:
    """``1,234``, ``(1,234)`` or ``-``."""
    return _accounting(x, "")


# Column headings of a displayed report, in order (bucket first).
DISPLAY_NAMES = {
    "bucket": "Date",
    "pif_sales": "PIF Sales",
    "pif_cash": "PIF Cash",
    "pp_sales": "PP Sales",
    "pp_cash": "PP Cash",
    "total_sales": "Total Sales",
    "total_cash": "Total Cash",
}


def format_report(report):
    """A report as the dashboard displays it: headings renamed, counts and cash as accounting text.

    Formatting is applied row by row to the stored values, so a displayed
    total may differ from the sum of displayed (truncated) rows.
    """
    cols = [F.col("bucket").alias(DISPLAY_NAMES["bucket"])]
    for name in ("pif_sales", "pif_cash", "pp_sales", "pp_cash", "total_sales", "total_cash"):
        fmt = format_cash if name.endswith("_cash") else format_count
        cols.append(fmt(F.col(name)).alias(DISPLAY_NAMES[name]))
    extra = [c for c in report.columns if c not in DISPLAY_NAMES]
    return report.select(*[F.col(c) for c in extra], *cols)
