"""Default report parameters of the sales dashboard.

These are the values the dashboard's five reports use; every report function
takes them as keyword arguments so other campaigns are one call away.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Product category the reports cover, and the amount a payment must exceed.
CATEGORY = "Coaching"
MIN_AMOUNT = Decimal("10")

# Business time zone whose wall clock defines "now" and all stored times.
ZONE = "America/Phoenix"

# Current new-product campaign (inclusive days).
CURRENT_START = dt.date(2025, 7, 25)
CURRENT_END = dt.date(2025, 7, 30)

# Earlier campaign it is compared with (inclusive days).
PRIOR_START = dt.date(2024, 8, 3)
PRIOR_END = dt.date(2024, 8, 8)

# Renewal campaign (inclusive days) and the orders staff removed from its report.
RENEWAL_START = dt.date(2025, 7, 24)
RENEWAL_END = dt.date(2025, 7, 30)
RENEWAL_EXCLUDED_ORDERS = ("263078239425", "259027239151")

# Look-back of the live report, in minutes.
LAST_HOUR_MINUTES = 60

# Moment used when a job is run without an explicit "now": late on the last
# evening of the current campaign, business-local wall clock.
DEFAULT_NOW = dt.datetime(2025, 7, 30, 23, 30, 30)

# Day replayed minute by minute by the sliding-hour job.
SLIDING_DAY = dt.date(2025, 7, 30)

# Report names used in dashboard snapshots, in display order.
REPORT_NAMES = ("campaign", "prior_to_date", "prior_full", "last_hour", "renewal")


def default_now_utc(zone: str = ZONE) -> dt.datetime:
    """``DEFAULT_NOW`` as an aware UTC instant."""
    from zoneinfo import ZoneInfo

    return DEFAULT_NOW.replace(tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)
