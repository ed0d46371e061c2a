"""Year and state selectors of the dashboard measures against a pandas brute force."""

from __future__ import annotations

import pytest
from conftest import data_dir

from orderlens.operators import dashboard as dash
from orderlens.plans import catalog


@pytest.fixture(scope="module")
def facts(spark):
    return catalog.order_facts(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def pdf(facts):
    return facts.toPandas()


def brute(pdf, year, state):
    lifetime = pdf.dropna(subset=["customer_unique_id"]).groupby("customer_unique_id").order_id.nunique()
    sel = pdf
    if year is not None:
        sel = sel[sel.order_purchase_timestamp.dt.year == year]
    if state is not None:
        sel = sel[sel.customer_state == state]
    cust = sel.customer_unique_id.dropna().unique()
    delivered = sel.order_delivered_customer_date.notna().sum()
    reviewed = sel.review_score.notna().sum()
    return {
        "orders": len(sel),
        "customers": len(cust),
        "goods_gmv": sel.goods_gmv.sum(min_count=1),
        "on_time_rate": (sel.is_late == 0).sum() / delivered if delivered else None,
        "good_rate": (sel.review_score >= 4).sum() / reviewed if reviewed else None,
        "repeat_rate": (lifetime.loc[cust] >= 2).sum() / len(cust) if len(cust) else None,
    }


@pytest.mark.parametrize("year,state", [(None, None), (2017, None), (None, "SP"), (2018, "RJ"), (2016, "AC")])
def test_filtered_kpis(spark, facts, pdf, year, state):
    row = dash.filtered_kpis(facts, year, state).first().asDict()
    exp = brute(pdf, year, state)
    assert row["orders"] == exp["orders"] and row["customers"] == exp["customers"]
    for key in ("goods_gmv", "on_time_rate", "good_rate", "repeat_rate"):
        if exp[key] is None or exp[key] != exp[key]:
            assert row[key] is None
        else:
            assert row[key] == pytest.approx(float(exp[key]), rel=1e-9)
    # The same numbers come from the single-measure reports.
    assert dash.kpi_orders_customers(facts, year, state).first().orders == row["orders"]
    assert dash.repeat_rate(facts, year, state).first().repeat_rate == row["repeat_rate"]
    assert dash.on_time_rate(facts, year, state).first().on_time_rate == row["on_time_rate"]
    assert dash.good_rate(facts, year, state).first().good_rate == row["good_rate"]


def test_year_filter_reaches_the_scan(spark):
    df = dash.kpi_orders_customers(catalog.model_layer(spark, data_dir("sf0.01")).facts, year=2017)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_purchase_timestamp" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_heatmap_keeps_lifetime_top6_under_filters(spark, facts):
    m = catalog.model_layer(spark, data_dir("sf0.01"))
    amounts = dash.order_category_amounts(m.raw.orders, m.category_lines)
    top = {r.category for r in dash.category_top6(m.facts, amounts).collect()}
    heat = dash.category_month_heatmap(m.facts, amounts, year=2018, state="SP")
    assert {r.category for r in heat.collect()} <= top
    assert all(r.purchase_year == 2018 for r in heat.collect())
