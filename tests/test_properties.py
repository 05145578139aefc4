"""Randomised checks of the campaign report against a plain-Python brute force.

The generated payments are made up for the test: a handful of orders and
products, NULL ids and times, copies of rows, ties and refunds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from salesboard.plans import reports
from salesboard.sources.tables import PAYMENTS, PRODUCTS, struct_of

START, END = dt.date(2025, 7, 25), dt.date(2025, 7, 27)
PRODUCTS_ROWS = [
    ("Full", "Coaching", 1),
    ("Plan", "Coaching", 3),
    ("Odd", "Coaching", None),
    ("Twin", "Coaching", 1),
    ("Twin", "Coaching", 1),
    ("Plan renewal", "Coaching", 2),
    ("Shop", "Retail", 1),
]

times = st.one_of(
    st.none(),
    st.builds(lambda d, m: dt.datetime(2025, 7, 23) + dt.timedelta(days=d, minutes=m),
              st.integers(0, 6), st.sampled_from([0, 1, 90, 1439])),
)
payment = st.tuples(
    st.sampled_from(["a", "b", "c", "d", None]),
    times,
    st.sampled_from(["Full", "Plan", "Odd", "Twin", "Plan renewal", "Shop", "Gone", None]),
    st.sampled_from([Decimal("-50.00"), Decimal("10.00"), Decimal("10.01"), Decimal("250.50"), None]),
)


def brute_force(rows):
    """The report, computed the obvious way."""
    catalogue = [p for p in PRODUCTS_ROWS if p[1] == "Coaching" and "renewal" not in p[0].lower()]
    joined = [(pid, o, t, pr, a, n) for pid, o, t, pr, a in rows for name, _, n in catalogue
              if pr == name and a is not None and a > 10]

    def key(r):
        pid, o, t, pr, a, n = r
        return ((t is not None, t or dt.datetime.min), (pr is not None, pr or ""), (n is not None, n or 0),
                (a is not None, a or 0), (pid is not None, pid or 0))

    first = {}
    for r in joined:
        if r[1] not in first or key(r) < key(first[r[1]]):
            first[r[1]] = r
    cohort = {o for o, r in first.items() if o is not None and r[2] is not None and START <= r[2].date() <= END}
    days = {}
    for r in joined:
        if r[1] in cohort and r[2] is not None and START <= r[2].date() <= END:
            d = days.setdefault(r[2].date().isoformat(), [0, Decimal(0), 0, Decimal(0), 0, Decimal(0)])
            n, amt = r[5], r[4]
            d[5] += amt
            if n == 1:
                d[1] += amt
            elif n is not None and n > 1:
                d[3] += amt
    for o in cohort:
        r = first[o]
        d = days[r[2].date().isoformat()]
        d[4] += 1
        if r[5] == 1:
            d[0] += 1
        elif r[5] is not None and r[5] > 1:
            d[2] += 1
    out = [(k, *v) for k, v in sorted(days.items())]
    total = [sum((row[i] for row in out), Decimal("0.00") if i % 2 == 0 else 0) for i in range(1, 7)]
    return out + [("Total", *total)]


NON_EMPTY = [
    ("a", dt.datetime(2025, 7, 25, 1), "Full", Decimal("250.50")),
    ("a", dt.datetime(2025, 7, 26, 1), "Plan", Decimal("250.50")),
    ("b", None, "Plan", Decimal("10.01")),
    ("b", dt.datetime(2025, 7, 25, 2), "Plan", Decimal("250.50")),
    ("c", dt.datetime(2025, 7, 24, 23, 59), "Twin", Decimal("250.50")),
    ("c", dt.datetime(2025, 7, 27, 0, 1), "Twin", Decimal("10.01")),
    ("d", dt.datetime(2025, 7, 27, 0, 0), "Odd", Decimal("250.50")),
    (None, dt.datetime(2025, 7, 26, 0, 0), "Full", Decimal("250.50")),
]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=5, max_size=30), st.data())
@example(NON_EMPTY, None)
def test_campaign_report_matches_brute_force(spark, rows, data):
    # Repeat some rows as identical copies, as loads do.
    copies = data.draw(st.lists(st.integers(0, len(rows) - 1), max_size=5)) if data else [0, 3, 3]
    numbered = [(i + 1, *r) for i, r in enumerate(rows)]
    numbered += [numbered[i] for i in copies]
    pay = spark.createDataFrame([(*r, "card", dt.datetime(2025, 8, 1)) for r in numbered], struct_of(PAYMENTS))
    prod = spark.createDataFrame(PRODUCTS_ROWS, struct_of(PRODUCTS))
    got = [tuple(r) for r in reports.campaign_sales(pay, prod, start=START, end=END).collect()]
    expected = brute_force(numbered)
    assert got == expected
