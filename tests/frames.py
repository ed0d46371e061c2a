"""Helpers to run reference SQL in DuckDB and compare result frames."""

from __future__ import annotations

import datetime
import math
import os
import re
import tempfile

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from orderlens.plans.catalog import model_layer
from orderlens.plans.reference_sql import model_reference_sql, reference_sql
from orderlens.sources.raw import RAW_TABLE_NAMES


def duck(sql: str, root: str, more: dict[str, str] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in ({n: os.path.join(root, f"{n}.parquet") for n in RAW_TABLE_NAMES} | (more or {})).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def expected_frame(spark, name: str, root: str) -> pd.DataFrame:
    """DuckDB's answer to a report's statement; the tables of the model layer come from Spark."""
    over_model = model_reference_sql()
    if name not in over_model:
        return duck(reference_sql()[name], root)
    layer = model_layer(spark, root)
    tables = {
        "business_orders": layer.business_orders, "order_items_agg": layer.items_agg, "order_payments_agg": layer.payments_agg,
        "order_reviews_agg": layer.reviews_agg, "order_category": layer.category, "order_facts": layer.facts,
        "order_delivery": layer.delivery, "order_delay": layer.delay, "order_item_detail": layer.item_detail,
    }
    folder, sql = tempfile.mkdtemp(prefix="orderlens-model-"), over_model[name]
    needed = [t for t in tables if re.search(rf"\b{t}\b", sql)]
    for table in needed:
        pq.write_table(tables[table].toArrow(), os.path.join(folder, f"{table}.parquet"))
    return duck(sql, root, {t: os.path.join(folder, f"{t}.parquet") for t in needed})


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "hour") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (1, f"{x:.6f}") for x in row)


def rows_of(pdf: pd.DataFrame, ordered: bool):
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return rows if ordered else sorted(rows, key=_key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual, ordered), rows_of(expected, ordered)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, x, y in zip(actual.columns, ra, re):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"row {i} col {c}: {x} != {y}\n{ra}\n{re}"
            else:
                assert x == y, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re}"
