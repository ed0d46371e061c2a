"""Proportion tests against direct formulas and the logistic model against a
NumPy IRLS fit of the same design on the collected modelling rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir

from orderlens.functions.normal import format_p_value
from orderlens.operators import stats
from orderlens.plans import catalog, jobs


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def _counts(spark, root):
    c = {r.is_late: (r.orders, r.bad_orders) for r in catalog.two_sample_counts(spark, root).collect()}
    (n0, b0), (n1, b1) = c[0], c[1]
    return n0, b0, n1, b1


def test_ztest_and_interval_match_formulas(spark, root):
    n0, b0, n1, b1 = _counts(spark, root)
    r0, r1, p = b0 / n0, b1 / n1, (b0 + b1) / (n0 + n1)
    z = (r0 - r1) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
    row = catalog.two_proportion_ztest(spark, root).first()
    assert (row.n0, row.bad0, row.n1, row.bad1) == (n0, b0, n1, b1)
    assert row.z == pytest.approx(z, rel=1e-12) and row.z < 0
    assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
    se = math.sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0)
    ci = catalog.proportion_diff_ci(spark, root).first()
    assert ci.diff_pp == pytest.approx(100 * (r1 - r0), rel=1e-12)
    assert ci.ci_low_pp == pytest.approx(100 * (r1 - r0 - 1.959963984540054 * se), rel=1e-12)
    assert ci.ci_high_pp == pytest.approx(100 * (r1 - r0 + 1.959963984540054 * se), rel=1e-12)


def _design(pdf):
    cats = sorted(pdf.category.unique())[:-1]
    states = sorted(pdf.customer_state.unique())[:-1]
    cols = [np.ones(len(pdf)), pdf.is_late.to_numpy(float), np.log1p(pdf.order_value.to_numpy(float))]
    cols += [(pdf.category == c).to_numpy(float) for c in cats]
    cols += [(pdf.customer_state == s).to_numpy(float) for s in states]
    return np.column_stack(cols)


def _irls(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        w = mu * (1 - mu)
        info = x.T @ (x * w[:, None])
        step = np.linalg.pinv(info) @ (x.T @ (y - mu))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            break
    mu = 1 / (1 + np.exp(-(x @ beta)))
    info = x.T @ (x * (mu * (1 - mu))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.pinv(info)))


def test_glm_matches_numpy_irls(spark, root):
    dataset = catalog.model_dataset(spark, root)
    pdf = dataset.toPandas()
    beta, se = _irls(_design(pdf), pdf.bad.to_numpy(float))
    fit = stats.fit_bad_review_glm(dataset)
    late, late_se, late_p = fit.coefficient("is_late")
    value, value_se, _ = fit.coefficient("log1p_order_value")
    # Separated state levels make the optimum flat along their own directions;
    # the reported terms are still pinned down tightly.
    assert late == pytest.approx(beta[1], rel=1e-3)
    assert late_se == pytest.approx(se[1], rel=1e-2)
    assert value == pytest.approx(beta[2], rel=1e-2, abs=1e-3)
    assert late_p == pytest.approx(math.erfc(abs(late / late_se) / math.sqrt(2)), rel=1e-9)
    odds = catalog.late_odds_ratio(spark, root).first()
    assert odds.rows == len(pdf) and odds.odds_ratio == pytest.approx(math.exp(beta[1]), rel=1e-3)

    x = _design(pdf)
    x0, x1 = x.copy(), x.copy()
    x0[:, 1], x1[:, 1] = 0.0, 1.0
    p0 = (1 / (1 + np.exp(-(x0 @ beta)))).mean() * 100
    p1 = (1 / (1 + np.exp(-(x1 @ beta)))).mean() * 100
    rates = stats.adjusted_rates(fit).first()
    assert rates.on_time_pct == pytest.approx(p0, rel=1e-3)
    assert rates.late_pct == pytest.approx(p1, rel=1e-3)
    assert rates.gap_pp == pytest.approx(p1 - p0, rel=1e-2)


def test_p_value_text():
    assert format_p_value(1e-80) == "< 0.001"
    assert format_p_value(0.0123456789) == "0.0123457"
    assert format_p_value(0.5) == "0.5"
    assert format_p_value(None) is None


def test_statistics_summary_document(spark, root, scratch):
    row = jobs.statistical_validation(spark, root, scratch).first()
    ci = catalog.proportion_diff_ci(spark, root).first()
    assert row.unadjusted_gap_pp == round(ci.diff_pp, 2)
    assert row.p_value == "< 0.001"
    assert row.model_orders == catalog.model_dataset(spark, root).count()
    assert row.adjusted_gap_pp == pytest.approx(row.adjusted_late_pct - row.adjusted_on_time_pct, abs=0.011)
