"""Hand-made raw tables with the edge cases the reports must get right.

All ids, names and amounts are made up for the tests. Twelve orders cover:
early, on time exactly at the promise, late on the promised day (0 days),
2/5/10/11 days late, shipped but undelivered yet reviewed, canceled without
items, unavailable with an item, unreviewed with a zero price and NULL state,
a NULL status with an orphan customer; plus an orphan item line, a product
with NULL category, an untranslated category, an averaged score of 2.5 and a
customer with three orders.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from orderlens.sources.schemas import RAW_SCHEMAS

_ARROW = {
    "string": pa.string(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "double": pa.float64(),
}


def _ts(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime.strptime(text, "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d")


ORDERS = [
    ("o01", "c01", "delivered", "2018-01-01 10:00", "2018-01-01 11:00", "2018-01-02 09:00", "2018-01-05 12:00", "2018-01-10"),
    ("o02", "c02", "delivered", "2018-01-03 23:00", "2018-01-04 01:00", "2018-01-05 09:00", "2018-01-10 00:00", "2018-01-10"),
    ("o03", "c03", "delivered", "2018-01-03 08:00", "2018-01-03 09:00", "2018-01-04 09:00", "2018-01-10 14:00", "2018-01-10"),
    ("o04", "c04", "delivered", "2018-01-04 08:00", "2018-01-04 09:00", "2018-01-05 09:00", "2018-01-12 08:00", "2018-01-10"),
    ("o05", "c05", "delivered", "2018-01-04 08:00", "2018-01-04 09:00", "2018-01-05 09:00", "2018-01-15 09:00", "2018-01-10"),
    ("o06", "c06", "delivered", "2018-02-01 08:00", "2018-02-01 09:00", "2018-02-02 09:00", "2018-02-20 09:00", "2018-02-10"),
    ("o07", "c07", "delivered", "2018-02-01 08:00", "2018-02-01 09:00", "2018-02-02 09:00", "2018-02-21 09:00", "2018-02-10"),
    ("o08", "c08", "shipped", "2018-02-02 08:00", "2018-02-02 09:00", "2018-02-03 09:00", None, "2018-02-20"),
    ("o09", "c09", "canceled", "2018-02-03 08:00", None, None, None, "2018-02-20"),
    ("o10", "c10", "unavailable", "2018-02-03 08:00", "2018-02-03 09:00", None, None, "2018-02-20"),
    ("o11", "c11", "delivered", "2018-03-01 08:00", "2018-03-01 09:00", "2018-03-02 09:00", "2018-03-05 09:00", "2018-03-20"),
    ("o12", "c99", None, "2018-03-02 08:00", "2018-03-02 09:00", None, None, "2018-03-20"),
]

CUSTOMERS = [
    ("c01", "u1", 1000, "sao paulo", "SP"), ("c02", "u2", 1001, "sao paulo", "SP"),
    ("c03", "u1", 2000, "rio", "RJ"), ("c04", "u3", 2001, "rio", "RJ"), ("c05", "u4", 3000, "bh", "MG"),
    ("c06", "u5", 1002, "sao paulo", "SP"), ("c07", "u1", 1003, "sao paulo", "SP"),
    ("c08", "u6", 9999, "nowhere", "XX"), ("c09", "u7", 1004, "sao paulo", "SP"),
    ("c10", "u8", 1005, "sao paulo", "SP"), ("c11", "u9", 1006, "sao paulo", None),
]

ITEMS = [
    ("o01", 1, "p1", "s1", "10.00", "1.00"), ("o01", 2, "p1", "s1", "10.00", "1.00"),
    ("o02", 1, "p1", "s1", "20.00", "2.00"), ("o02", 2, "p2", "s2", "30.00", "3.00"),
    ("o03", 1, "p3", "s1", "40.00", "4.00"), ("o04", 1, "p4", "s2", "50.00", "5.00"),
    ("o05", 1, "p1", "s1", "60.00", "6.00"), ("o06", 1, "p2", "s2", "70.00", "7.00"),
    ("o07", 1, "p2", "s2", "80.00", "8.00"), ("o08", 1, "p1", "s1", "90.00", "9.00"),
    ("o10", 1, "p1", "s1", "15.00", "1.50"), ("o11", 1, "p2", "s2", "0.00", "2.50"),
    ("oXX", 1, "pX", "s1", "5.00", "0.50"),
]

REVIEWS = [("o01", 5), ("o02", 4), ("o02", 1), ("o03", 3), ("o04", 2), ("o05", 1), ("o05", 2),
           ("o06", 1), ("o07", 1), ("o08", 1), ("o09", 1)]

PAYMENTS = [("o01", 1, "credit_card", 2, "22.00"), ("o02", 1, "credit_card", 1, "40.00"),
            ("o02", 2, "voucher", 1, "15.00"), ("o05", 1, "boleto", 1, "66.00"),
            ("o06", 1, "credit_card", 3, "77.00"), ("oYY", 1, "debit_card", 1, "9.00")]

PRODUCTS = [("p1", "cama"), ("p2", "bebes"), ("p3", None), ("p4", "sem_traducao")]
TRANSLATION = [("cama", "bed"), ("bebes", "baby")]


def _rows() -> dict[str, list[tuple]]:
    orders = [(o, c, s, *[_ts(t) for t in ts]) for (o, c, s, *ts) in ORDERS]
    items = [(o, n, p, s, _ts("2018-01-01"), Decimal(pr), Decimal(fr)) for (o, n, p, s, pr, fr) in ITEMS]
    reviews = [(f"r{i:02d}", o, sc, None, None, _ts("2018-03-01"), _ts("2018-03-02 10:00"))
               for i, (o, sc) in enumerate(REVIEWS)]
    payments = [(o, q, t, n, Decimal(v)) for (o, q, t, n, v) in PAYMENTS]
    products = [(p, c, 10, 100, 1, 500, 10, 10, 10) for (p, c) in PRODUCTS]
    return {
        "shop_orders": orders,
        "order_customers": CUSTOMERS,
        "order_items": items,
        "order_payments": payments,
        "order_reviews": reviews,
        "products": products,
        "category_translation": TRANSLATION,
        "sellers": [("s1", 1000, "sao paulo", "SP"), ("s2", 2000, "rio", "RJ")],
        "geolocation": [(1000, -23.5, -46.6, "sao paulo", "SP")],
    }


def write_edge_tables(root: str) -> str:
    """Write the nine raw tables as Parquet files under ``root``."""
    os.makedirs(root, exist_ok=True)
    for name, rows in _rows().items():
        schema = RAW_SCHEMAS[name]
        arrow = pa.schema([pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=t) for f, c, t in zip(schema.fields, cols, arrow.types)})
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    return root
