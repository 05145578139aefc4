"""Hand-worked cases: each row of the fixture below exercises one rule of the reports.

All rows are made up for the test: invented orders, products and amounts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.functions import format_cash, format_count
from salesboard.functions.timefn import elapsed_seconds, minute_of, ntz, stamp_text
from salesboard.plans import reports
from salesboard.sources.tables import PAYMENTS, PRODUCTS, SchemaMismatch, conform, struct_of

D = Decimal
T = dt.datetime

PRODUCT_ROWS = [
    ("Course Full", "Coaching", 1),
    ("Course Plan", "Coaching", 3),
    ("Course RENEWAL", "Coaching", 1),
    ("Renewal Plan", "Coaching", 6),
    ("Course Unknown", "Coaching", None),
    ("Course Twin", "Coaching", 1),
    ("Course Twin", "Coaching", 1),
    ("Book", "Retail", 1),
]

PAYMENT_ROWS = [
    ("A", T(2025, 7, 25, 0, 0, 0), "Course Full", D("1000.75")),
    ("A", T(2025, 7, 26, 10, 0, 0), "Course Full", D("-1000.75")),
    ("A", T(2025, 7, 29, 9, 0, 0), "Renewal Plan", D("90.00")),
    ("B", T(2025, 7, 25, 9, 0, 0), "Course Plan", D("400.50")),
    ("B", T(2025, 7, 27, 9, 0, 0), "Course Plan", D("400.50")),
    ("C", T(2025, 7, 20, 12, 0, 0), "Course Plan", D("400.00")),
    ("C", T(2025, 7, 30, 23, 10, 5), "Course Plan", D("400.00")),
    ("D", T(2025, 7, 24, 8, 0, 0), "Course Full", D("10.00")),
    ("D", T(2025, 7, 26, 8, 0, 0), "Course Full", D("990.00")),
    ("E", T(2025, 7, 26, 11, 0, 0), "Course Unknown", D("50.00")),
    ("F", T(2025, 7, 26, 12, 0, 0), "Book", D("30.00")),
    ("G", T(2025, 7, 26, 13, 0, 0), "Missing", D("70.00")),
    ("H", T(2025, 7, 28, 10, 0, 0), "Course Plan", D("400.00")),
    ("H", T(2025, 7, 28, 10, 0, 0), "Course Full", D("1000.00")),
    ("I", T(2025, 7, 28, 11, 0, 0), "Course Twin", D("100.00")),
    ("J", T(2025, 7, 30, 23, 59, 59), "Course Full", D("1000.00")),
    ("K", T(2025, 7, 31, 0, 0, 0), "Course Full", D("1000.00")),
    (None, T(2025, 7, 30, 23, 10, 40), "Course Full", D("200.00")),
    ("L", T(2025, 7, 30, 22, 30, 30), "Course Plan", D("300.00")),
    ("M", T(2025, 7, 30, 22, 30, 29), "Course Plan", D("300.00")),
    ("N", T(2025, 7, 24, 9, 0, 0), "Course RENEWAL", D("500.00")),
    ("X", T(2025, 7, 25, 9, 0, 0), "Course RENEWAL", D("500.00")),
    ("P", T(2024, 8, 3, 10, 0, 0), "Course Full", D("900.00")),
    ("Q", T(2024, 8, 4, 10, 0, 0), "Course RENEWAL", D("450.00")),
    ("R", T(2024, 8, 8, 23, 30, 30), "Course Plan", D("350.00")),
    ("S", T(2024, 8, 8, 23, 30, 31), "Course Plan", D("350.00")),
    ("T", None, "Course Full", D("900.00")),
    ("T", T(2024, 8, 5, 10, 0, 0), "Course Full", D("900.00")),
]

NOW = T(2025, 7, 30, 23, 30, 30)


def _r(bucket, *m):
    return (bucket, m[0], D(m[1]), m[2], D(m[3]), m[4], D(m[5]))


EXPECTED = {
    "campaign": [
        _r("2025-07-25", 1, "1000.75", 1, "400.50", 2, "1401.25"),
        _r("2025-07-26", 1, "990.00", 0, "0.00", 2, "1040.00"),
        _r("2025-07-27", 0, "0.00", 0, "400.50", 0, "400.50"),
        _r("2025-07-28", 2, "1200.00", 0, "400.00", 2, "1600.00"),
        _r("2025-07-30", 1, "1000.00", 2, "600.00", 3, "1600.00"),
        _r("Total", 5, "4190.75", 3, "1801.00", 9, "6041.75"),
    ],
    "prior_to_date": [
        _r("2024-08-03", 1, "900.00", 0, "0.00", 1, "900.00"),
        _r("2024-08-04", 1, "450.00", 0, "0.00", 1, "450.00"),
        _r("2024-08-05", 1, "900.00", 0, "0.00", 1, "900.00"),
        _r("2024-08-08", 0, "0.00", 1, "350.00", 1, "350.00"),
        _r("Total", 3, "2250.00", 1, "350.00", 4, "2600.00"),
    ],
    "prior_full": [
        _r("2024-08-03", 1, "900.00", 0, "0.00", 1, "900.00"),
        _r("2024-08-04", 1, "450.00", 0, "0.00", 1, "450.00"),
        _r("2024-08-08", 0, "0.00", 2, "700.00", 2, "700.00"),
        _r("Total", 2, "1350.00", 2, "700.00", 4, "2050.00"),
    ],
    "last_hour": [
        _r("2025-07-31 00:00:00", 1, "1000.00", 0, "0.00", 1, "1000.00"),
        _r("2025-07-30 23:59:00", 1, "1000.00", 0, "0.00", 1, "1000.00"),
        _r("2025-07-30 23:10:00", 1, "200.00", 0, "400.00", 1, "600.00"),
        _r("2025-07-30 22:30:00", 0, "0.00", 1, "300.00", 1, "300.00"),
        _r("Total", 3, "2200.00", 1, "700.00", 4, "2900.00"),
    ],
    "renewal": [
        _r("2025-07-24", 1, "500.00", 0, "0.00", 1, "500.00"),
        _r("2025-07-29", 0, "0.00", 1, "90.00", 1, "90.00"),
        _r("Total", 1, "500.00", 1, "90.00", 2, "590.00"),
    ],
}


@pytest.fixture(scope="module")
def fixture_tables(spark):
    pay = spark.createDataFrame(
        [(i + 1, o, t, p, a, "card", T(2025, 8, 1)) for i, (o, t, p, a) in enumerate(PAYMENT_ROWS)],
        struct_of(PAYMENTS),
    )
    prod = spark.createDataFrame(PRODUCT_ROWS, struct_of(PRODUCTS))
    return pay, prod


def _report(name, pay, prod):
    if name == "campaign":
        return reports.campaign_sales(pay, prod)
    if name == "prior_to_date":
        return reports.prior_campaign_to_date(pay, prod, now=NOW)
    if name == "prior_full":
        return reports.prior_campaign_full(pay, prod)
    if name == "last_hour":
        return reports.last_hour_sales(pay, prod, now=NOW)
    return reports.renewal_sales(pay, prod, exclude_orders=["X"])


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows_and_order(spark, fixture_tables, name):
    got = [tuple(r) for r in _report(name, *fixture_tables).collect()]
    assert got == EXPECTED[name]


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_empty_input_gives_a_zero_total_row(spark, fixture_tables, name):
    pay, prod = fixture_tables
    got = [tuple(r) for r in _report(name, pay.limit(0), prod).collect()]
    assert got == [_r("Total", 0, "0.00", 0, "0.00", 0, "0.00")]


def test_input_order_and_partitioning_do_not_matter(spark, fixture_tables):
    pay, prod = fixture_tables
    shuffled = pay.repartition(7).orderBy(F.rand(3))
    for name in EXPECTED:
        assert [tuple(r) for r in _report(name, shuffled, prod).collect()] == EXPECTED[name]


def test_cutoff_before_the_campaign_leaves_only_the_total(spark, fixture_tables):
    pay, prod = fixture_tables
    early = reports.prior_campaign_to_date(pay, prod, now=T(2025, 7, 24, 12, 0, 0))
    assert [tuple(r) for r in early.collect()] == [_r("Total", 0, "0.00", 0, "0.00", 0, "0.00")]


def test_null_excluded_order_is_rejected(spark, fixture_tables):
    with pytest.raises(ValueError):
        reports.renewal_sales(*fixture_tables, exclude_orders=["X", None]).collect()


FORMATS = [
    (None, "-", "-"),
    (float("nan"), "-", "-"),
    (0.0, "-", "-"),
    (0.99, "-", "-"),
    (-0.99, "-", "-"),
    (1.0, "$1", "1"),
    (999.99, "$999", "999"),
    (1234567.5, "$1,234,567", "1,234,567"),
    (-1234.99, "$(1,234)", "(1,234)"),
]


def test_accounting_formats(spark):
    df = spark.createDataFrame([(x,) for x, _, _ in FORMATS], "x double")
    got = df.select(format_cash(F.col("x")), format_count(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(c, n) for _, c, n in FORMATS]
    dec = spark.createDataFrame([(D("-1234.99"),), (D("999.99"),)], "x decimal(18,2)")
    assert [tuple(r) for r in dec.select(format_cash(F.col("x"))).collect()] == [("$(1,234)",), ("$999",)]


def test_wall_clock_math_ignores_the_session_zone(spark):
    # The session zone is America/New_York, where 02:30 on 2025-03-09 does not exist.
    df = spark.range(1).select(ntz("2025-03-09 00:00:00").alias("s"), ntz("2025-03-09 02:30:45.5").alias("t"))
    row = df.select(elapsed_seconds(F.col("s"), F.col("t")).alias("e"), minute_of(F.col("t")).alias("m"),
                    stamp_text(F.col("t")).alias("stamp")).first()
    assert row["e"] == 9045
    assert row["m"] == T(2025, 3, 9, 2, 30)
    assert row["stamp"] == "03/09/2025, 02:30:45"


def test_schema_check_rejects_lossy_types(spark):
    bad_amount = spark.createDataFrame([("1", T(2025, 1, 1), "p", 1.5)],
                                       "id_order string, transaction_date timestamp_ntz, product string, amt double")
    with pytest.raises(SchemaMismatch, match="amt"):
        conform(bad_amount, PAYMENTS, "payments")
    missing = spark.createDataFrame([("1", "p")], "id_order string, product string")
    with pytest.raises(SchemaMismatch, match="transaction_date: missing"):
        conform(missing, PAYMENTS, "payments")
    widened = spark.createDataFrame([(1, "1", T(2025, 1, 1), "p", 5)],
                                    "payment_id int, id_order string, transaction_date timestamp_ntz, "
                                    "product string, amt int")
    out = conform(widened, PAYMENTS, "payments")
    assert dict(out.dtypes)["amt"] == "decimal(18,2)" and dict(out.dtypes)["payment_id"] == "bigint"
