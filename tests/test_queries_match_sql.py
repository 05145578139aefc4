"""Every job with a SQL statement of its result returns exactly that result.

The statements stand beside each plan, in ``*_sql`` modules. They are checked on
real and on odd tables (NULL keys, repeated rows, repeated catalogue rows).
"""

from __future__ import annotations

import pytest

from salesboard import jobs
from salesboard.plans import audits_sql
from tests.sqlcheck import assert_same_rows, sql_rows

CASES = {
    "late_payments_audit": audits_sql.LATE_PAYMENTS_AUDIT_SQL,
    "unmatched_products_audit": audits_sql.UNMATCHED_PRODUCTS_AUDIT_SQL,
    "product_dimension_conflicts": audits_sql.PRODUCT_DIMENSION_CONFLICTS_SQL,
    "payments_quality_profile": audits_sql.PAYMENTS_QUALITY_PROFILE_SQL,
    "duplicate_payment_rows": audits_sql.DUPLICATE_PAYMENT_ROWS_SQL,
    "exclusion_audit": audits_sql.EXCLUSION_AUDIT_SQL,
    "renewal_product_flags": audits_sql.RENEWAL_PRODUCT_FLAGS_SQL,
    "formatted_amounts": audits_sql.FORMATTED_AMOUNTS_SQL,
    "load_payments": audits_sql.LOAD_PAYMENTS_SQL,
    "load_products": audits_sql.LOAD_PRODUCTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_matches_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, tables_dir).collect()
    assert_same_rows(got, sql_rows(tables_dir, CASES[name]), name)


FEED_CASES = {
    "ingest_payment_feed": "INGEST_PAYMENT_FEED_SQL",
    "feed_quarantine_summary": "FEED_QUARANTINE_SUMMARY_SQL",
    "feed_warehouse_reconciliation": "FEED_WAREHOUSE_RECONCILIATION_SQL",
    "merge_feed_into_payments": "MERGE_FEED_INTO_PAYMENTS_SQL",
}


@pytest.mark.parametrize("name", sorted(FEED_CASES))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_feed_matches_sql(spark, request, tables, name):
    from salesboard.plans import feed_sql

    tables_dir = request.getfixturevalue(tables)
    got = getattr(jobs, name)(spark, tables_dir).collect()
    assert_same_rows(got, sql_rows(tables_dir, getattr(feed_sql, FEED_CASES[name])), name)
