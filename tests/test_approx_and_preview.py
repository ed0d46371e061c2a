"""Reports without a closed SQL form: approximate cuts within their rank
bounds (and everything else exact given the cut), and the table preview
against a pandas brute force."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir

from orderlens.plans import catalog
from orderlens.sources.raw import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def _rank_ok(values: np.ndarray, cut: float, q: float, tol: float) -> bool:
    n = len(values)
    first, last = (values < cut).sum() + 1, (values <= cut).sum()
    return first <= math.ceil((q + tol) * n) and last >= math.floor((q - tol) * n) and (values == cut).any()


def test_customer_segments_approx(spark, root):
    rfm = catalog.customer_rfm(spark, root).toPandas()
    got = catalog.customer_segments_approx(spark, root).toPandas()
    t = got.threshold.iloc[0]
    assert (got.threshold == t).all()
    assert _rank_ok(rfm.monetary.to_numpy(), t, 0.8, 0.01)
    high = rfm.monetary >= t
    seg = np.where(rfm.frequency == 1, np.where(high, "single_high", "single_regular"),
                   np.where(high, "repeat_high", "repeat_regular"))
    exp = rfm.assign(segment=seg).groupby("segment").agg(customers=("frequency", "size"),
                                                          f=("frequency", "mean"), m=("monetary", "mean"))
    got = got.set_index("segment").sort_index()
    assert list(got.index) == list(exp.index)
    assert (got.customers == exp.customers).all()
    assert np.allclose(got.avg_frequency, exp.f.round(2)) and np.allclose(got.avg_monetary, exp.m, atol=0.0051)


def test_price_histogram_approx(spark, root):
    prices = RawTables(spark, root).items.select("price").toPandas().price.astype(float).to_numpy()
    got = catalog.price_histogram_approx(spark, root).toPandas()
    cut = got.cut.iloc[0]
    assert _rank_ok(prices, cut, 0.99, 0.001)
    kept = prices[(prices > 0) & (prices < cut)]
    lo, hi = kept.min(), kept.max()
    width = (hi - lo) / 50
    bins = np.minimum(np.floor((kept - lo) / width), 49).astype(int)
    assert list(got.bin) == list(range(50))
    assert list(got.rows) == list(np.bincount(bins, minlength=50))
    assert got.rows.sum() == len(kept)


def test_monthly_customers_approx(spark, root):
    facts = catalog.order_facts(spark, root).toPandas()
    exact = facts.groupby("purchase_month").agg(orders=("order_id", "size"),
                                                customers=("customer_unique_id", "nunique"))
    got = catalog.monthly_customers_approx(spark, root).toPandas().set_index("purchase_month")
    assert list(got.index) == list(exact.index)
    assert (got.orders == exact.orders).all() and (got.customers <= got.orders).all()
    assert (abs(got.customers - exact.customers) <= 0.05 * exact.customers).all()


def _jsonable(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v
    return v


def test_table_preview(spark, root):
    got = catalog.table_preview(spark, root).collect()
    raw = RawTables(spark, root)
    for name in catalog.PREVIEWED_TABLES:
        pdf = raw.table(name).toPandas()
        cols = list(pdf.columns)
        keys = [pdf[c].isna() for c in cols]
        order = pdf.assign(**{f"_n{i}": ~k for i, k in enumerate(keys)})
        by = [x for i, c in enumerate(cols) for x in (f"_n{i}", c)]
        top = order.sort_values(by, na_position="first", kind="mergesort").head(5)
        rows = sorted((r for r in got if r.table_name == name), key=lambda r: r.row_no)
        assert [r.row_no for r in rows] == list(range(1, len(top) + 1))
        for r, (_, exp) in zip(rows, top.iterrows()):
            doc = json.loads(r.row_json)
            present = {c for c in cols if _jsonable(exp[c]) is not None}
            assert set(doc) == present
            for c in present:
                v = exp[c]
                if isinstance(v, pd.Timestamp):
                    assert pd.Timestamp(doc[c]) == v
                elif isinstance(v, str):
                    assert doc[c] == v
                else:
                    assert float(doc[c]) == pytest.approx(float(v))
