"""The two-pass exact quantile against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.functions.quantiles import exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.01, 0.5, 0.8, 0.99, 1.0])
def test_matches_numpy(spark, q):
    rng = np.random.default_rng(7)
    # Made-up values with many ties and a long tail.
    values = np.round(np.concatenate([rng.exponential(50, 20000), np.full(3000, 10.0), [0.0, 0.0, 5e4]]), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantile(df, "x", q, accuracy=10_000).first()[0]
    assert got == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9)


def test_nulls_ignored_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    assert exact_quantile(df, "x", 0.5).first()[0] == 2.0
    assert [r[0] for r in exact_quantile(df.filter("x > 10"), "x", 0.5).collect()] == [None]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 101, 4000])
@pytest.mark.parametrize("q", [0.2, 0.8, 0.99])
def test_small_inputs(spark, n, q):
    values = [float((i * 37) % 11) for i in range(n)]  # made-up values with ties
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantile(df, "x", q).first()[0] == pytest.approx(float(np.quantile(values, q)), abs=1e-9)
