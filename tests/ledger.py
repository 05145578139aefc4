"""The sales rules in plain Python over small tables, to hold the Spark jobs against."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from salesboard import config


def rows_of(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _nulls_first(value):
    return (value is not None, value if value is not None else 0)


def _belongs(product: str, segment: str) -> bool:
    return segment == "all" or ("renewal" in product.lower()) == (segment == "renewal")


class Ledger:
    """Payments with their plans; each order's first one that counts is its sale."""

    def __init__(self, tables_dir: str, segment="new", category=config.CATEGORY, least=config.MIN_AMOUNT, until=None, loaded_by=None):
        plans: dict[str, list] = {}
        for p in rows_of(tables_dir, "products"):
            if p["product"] is not None and p["category"] == category and _belongs(p["product"], segment):
                plans.setdefault(p["product"], []).append(p["num_payments"])
        self.rows = [
            {**p, "num_payments": n, "sales": 0}
            for p in rows_of(tables_dir, "payments")
            if p["amt"] is not None and p["amt"] > least
            and (until is None or p["transaction_date"] is not None and p["transaction_date"] <= until)
            and (loaded_by is None or p["loaded_at"] <= loaded_by)
            for n in plans.get(p["product"], [])
        ]
        self.first: dict = {}
        order = ("transaction_date", "product", "num_payments", "amt", "payment_id")
        for row in sorted(self.rows, key=lambda r: [_nulls_first(r[c]) for c in order]):
            if self.first.setdefault(row["id_order"], row) is row:
                row["sales"] = 1

    def cohort(self, start: dt.date, end: dt.date, excluded=()) -> list[dict]:
        """The rows on campaign days of orders whose sale lies on one."""
        inside = lambda r: r["transaction_date"] is not None and start <= r["transaction_date"].date() <= end
        return [r for r in self.rows if inside(r) and r["id_order"] is not None and r["id_order"] not in excluded and inside(self.first[r["id_order"]])]


def measures(rows: list[dict]) -> tuple:
    out = []
    for counts in (lambda n: n == 1, lambda n: n is not None and n > 1, lambda n: True):
        kept = [r for r in rows if counts(r["num_payments"])]
        out += [sum(r["sales"] for r in kept), sum((r["amt"] for r in kept), Decimal(0))]
    return tuple(out)


def grouped(rows: list[dict], key) -> dict:
    groups: dict = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def report(rows: list[dict], pattern: str = "%Y-%m-%d") -> list[tuple]:
    """A bucket's measures for each row of a dashboard report, then the total."""
    by_bucket = grouped(rows, lambda r: r["transaction_date"].strftime(pattern))
    return [(bucket, *measures(part)) for bucket, part in by_bucket.items()] + [("Total", *measures(rows))]
