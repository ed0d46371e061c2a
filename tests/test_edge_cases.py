"""Reports over the hand-made edge-case tables against hand-computed answers."""

from __future__ import annotations

import pytest
from edge_tables import write_edge_tables
from frames import assert_same, expected_frame, spark_frame

from orderlens.plans import catalog, jobs
from orderlens.plans.reference_sql import model_reference_sql, reference_sql


@pytest.fixture(scope="module")
def edge_root(tmp_path_factory):
    return write_edge_tables(str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_counts(spark, edge_root):
    row = catalog.fulfilment_funnel(spark, edge_root).first()
    assert (row.created, row.approved, row.shipped, row.delivered) == (12, 11, 9, 8)
    assert row.approval_pct == 91.67 and row.ship_pct == 81.82 and row.deliver_pct == 72.73


def test_delay_days_and_late_flags(spark, edge_root):
    facts = {r.order_id: (r.delay_days, r.is_late) for r in catalog.order_facts(spark, edge_root).collect()}
    assert facts["o01"] == (-5, 0)
    assert facts["o02"] == (0, 0)  # delivered exactly at the promised timestamp
    assert facts["o03"] == (0, 1)  # late on the promised day
    assert facts["o04"] == (2, 1) and facts["o05"] == (5, 1)
    assert facts["o06"] == (10, 1) and facts["o07"] == (11, 1) and facts["o11"] == (-15, 0)
    assert facts["o08"] == (None, None)
    assert sum(1 for d, late in facts.values() if late == 1) == 5


def test_delay_buckets(spark, edge_root):
    got = {r.bucket: (r.orders, r.avg_score, r.bad_pct, r.sort_key) for r in catalog.delay_buckets(spark, edge_root).collect()}
    assert got == {
        "on_time": (2, 3.75, 0.0, -1),
        "late_lt_1d": (1, 3.0, 0.0, 0),
        "late_1_2d": (1, 2.0, 100.0, 2),
        "late_3_5d": (1, 1.5, 100.0, 5),
        "late_6_10d": (1, 1.0, 100.0, 10),
        "late_ge_11d": (1, 1.0, 100.0, 11),
    }
    assert sum(v[0] for v in got.values()) == 7  # reviewed delivered orders


def test_order_category_bridge(spark, edge_root):
    got = sorted(rows(catalog.order_category(spark, edge_root)))
    assert got == [("o01", "bed"), ("o02", "baby"), ("o02", "bed"), ("o05", "bed"), ("o06", "baby"),
                   ("o07", "baby"), ("o08", "bed"), ("o10", "bed"), ("o11", "baby")]


def test_category_experience_without_thresholds(spark, edge_root):
    from orderlens.operators.delay import SCORE_UNIT, category_experience
    m = catalog.model_layer(spark, edge_root)
    got = {r.category: (r.on_time_orders, r.late_orders, r.on_time_sum / SCORE_UNIT, r.late_sum / SCORE_UNIT)
           for r in category_experience(m.category, m.delay).collect()}
    assert got == {"baby": (1, 2, 2.5, 2), "bed": (2, 1, 7.5, 1.5)}


def test_category_scores_round_exact_ties(spark):
    from orderlens.operators.delay import category_delay_risk, category_score_gap
    # Means of three reviews: late orders score 1.985 on average, those on time 5.
    total = round(1.985 * 3 * 200)
    sums = [total // 200 + (k < total % 200) for k in range(200)]
    assert sum(sums) / 3 / 200 == pytest.approx(1.985)
    rows = [(f"l{k}", 1, n / 3) for k, n in enumerate(sums)] + [(f"t{k}", 0, 5.0) for k in range(200)]
    delay = spark.createDataFrame(rows, "order_id string, is_late int, review_score double")
    category = delay.select("order_id").selectExpr("order_id", "'toys' AS category")
    risk = category_delay_risk(category, delay).first()
    assert (risk.on_time_score, risk.late_score, risk.score_drop) == (5.0, 1.99, 3.02)
    assert category_score_gap(category, delay).first().score_gap == -3.02


def test_monthly_sales(spark, edge_root):
    got = sorted(rows(catalog.monthly_sales(spark, edge_root)))
    assert got == [("2018-01", 5, 220.0, 242.0, 48.4), ("2018-02", 3, 240.0, 264.0, 88.0), ("2018-03", 1, 0.0, 2.5, 2.5)]


def test_rfm_and_segment_threshold(spark, edge_root):
    got = {r.customer_unique_id: (r.frequency, r.monetary) for r in catalog.customer_rfm(spark, edge_root).collect()}
    assert got == {"u1": (3, 154.0), "u2": (1, 55.0), "u3": (1, 55.0), "u4": (1, 66.0), "u5": (1, 77.0),
                   "u6": (1, 99.0), "u9": (1, 2.5)}
    seg = {r.segment: r.customers for r in catalog.customer_segments(spark, edge_root).collect()}
    # P80 = 94.60: u6 (99.00) is single_high, u1 (154.00, 3 orders) repeat_high
    assert seg == {"single_regular": 5, "single_high": 1, "repeat_high": 1}


def test_category_gmv_at_both_grains(spark, edge_root):
    got = {r.category: (r.order_gmv, r.category_gmv) for r in catalog.category_top6(spark, edge_root).collect()}
    assert got == {"baby": (200.0, 180.0), "bed": (235.0, 205.0)}


def test_repeat_rate_and_model_rows(spark, edge_root):
    row = catalog.repeat_rate(spark, edge_root).first()
    assert (row.customers, row.repeat_customers) == (9, 1)
    ids = sorted(r.order_id for r in catalog.model_dataset(spark, edge_root).collect())
    assert ids == ["o01", "o05", "o06", "o07"]


def test_model_layer_counts(spark, edge_root, scratch):
    row = jobs.build_model_layer(spark, edge_root, scratch).first()
    assert (row.order_facts_rows, row.order_delay_rows, row.item_detail_rows, row.orders_without_customer) == (12, 8, 14, 1)
    assert catalog.order_item_detail(spark, edge_root).count() == 14


def test_referential_checks(spark, edge_root):
    got = dict(rows(catalog.referential_orphans(spark, edge_root)))
    assert got == {"items_to_orders": 1, "payments_to_orders": 1, "items_to_products": 1, "orders_to_customers": 1}
    verdict = catalog.referential_verdict(spark, edge_root).first()
    assert verdict.total_orphans == 4 and verdict.passed is False


def test_state_names(spark, edge_root):
    got = dict((r.customer_state, r.state_name) for r in catalog.state_full_name(spark, edge_root).collect())
    assert got == {"SP": "Sao Paulo", "RJ": "Rio de Janeiro", "MG": "Minas Gerais", "XX": None, None: None}


@pytest.mark.parametrize("name", sorted(reference_sql() | model_reference_sql()))
def test_reference_sql_on_edge_tables(spark, edge_root, name):
    actual = spark_frame(getattr(catalog, name)(spark, edge_root))
    expected = expected_frame(spark, name, edge_root)
    assert_same(actual, expected, ordered=name == "category_score_gap")


def test_delivery_lanes(spark, edge_root):
    # o02 ships from both seller states, so it counts in two lanes; o11 has a NULL customer state.
    assert rows(catalog.delivery_lane_delay(spark, edge_root)) == [
        ("RJ", "SP", False, 3, 2, 66.67, 15.33, 3, 66.67),
        ("SP", "SP", True, 2, 0, 0.0, 5.5, 2, 0.0),
        ("RJ", "RJ", True, 1, 1, 100.0, 8.0, 1, 100.0),
        ("RJ", None, False, 1, 0, 0.0, 4.0, 0, None),
        ("SP", "MG", False, 1, 1, 100.0, 11.0, 1, 100.0),
        ("SP", "RJ", False, 1, 1, 100.0, 7.0, 1, 0.0),
    ]


def values(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns or df.columns).collect()}


def test_business_orders(spark, edge_root):
    # Without the canceled o09, the unavailable o10 and o12, which has no status.
    assert set(values(catalog.business_orders(spark, edge_root))) == {f"o{k:02d}" for k in (*range(1, 9), 11)}


def test_item_and_payment_sums(spark, edge_root):
    assert values(catalog.order_items_agg(spark, edge_root)) == {
        "o01": (2, 1, 20, 2, 22), "o02": (2, 2, 50, 5, 55), "o03": (1, 1, 40, 4, 44), "o04": (1, 1, 50, 5, 55), "o05": (1, 1, 60, 6, 66),
        "o06": (1, 1, 70, 7, 77), "o07": (1, 1, 80, 8, 88), "o08": (1, 1, 90, 9, 99), "o10": (1, 1, 15, 1.5, 16.5), "o11": (1, 1, 0, 2.5, 2.5),
        "oXX": (1, 1, 5, 0.5, 5.5)}
    assert values(catalog.order_payments_agg(spark, edge_root)) == {
        "o01": (1, 1, 22, 2), "o02": (2, 2, 55, 1), "o05": (1, 1, 66, 1), "o06": (1, 1, 77, 3), "oYY": (1, 1, 9, 1)}


def test_order_delivery_and_delay(spark, edge_root):
    found = values(catalog.order_delivery(spark, edge_root), "order_id", "is_approved", "is_shipped", "is_delivered", "is_on_time",
                   "actual_delivery_days", "estimated_delivery_days", "delay_days", "is_late")
    assert len(found) == 12 and found["o01"] == (1, 1, 1, 1, 4, 9, -5, 0) and found["o03"] == (1, 1, 1, 0, 7, 7, 0, 1)
    assert found["o08"] == (1, 1, 0, None, None, 18, None, None) and found["o09"] == (0, 0, 0, None, None, 17, None, None)
    assert values(catalog.order_delay(spark, edge_root)) == {
        "o01": ("u1", "SP", "delivered", 22, 5, -5, 0), "o02": ("u2", "SP", "delivered", 55, 2.5, 0, 0), "o03": ("u1", "RJ", "delivered", 44, 3, 0, 1),
        "o04": ("u3", "RJ", "delivered", 55, 2, 2, 1), "o05": ("u4", "MG", "delivered", 66, 1.5, 5, 1), "o06": ("u5", "SP", "delivered", 77, 1, 10, 1),
        "o07": ("u1", "SP", "delivered", 88, 1, 11, 1), "o11": ("u9", None, "delivered", 2.5, None, -15, 0)}


def test_sales_by_state_payment_and_score(spark, edge_root):
    assert values(catalog.state_sales(spark, edge_root)) == {
        "SP": (4, 3, 220, 55), "RJ": (2, 2, 90, 45), "MG": (1, 1, 60, 60), "XX": (1, 1, 90, 90), None: (1, 1, 0, 0)}
    assert values(catalog.payment_type_summary(spark, edge_root)) == {
        "credit_card": (3, 3, 139, 2), "voucher": (1, 1, 15, 1), "boleto": (1, 1, 66, 1), "debit_card": (1, 1, 9, 1)}
    assert values(catalog.score_distribution(spark, edge_root)) == {1: (6, 54.55), 2: (2, 18.18), 3: (1, 9.09), 4: (1, 9.09), 5: (1, 9.09)}
    assert values(catalog.purchase_frequency(spark, edge_root)) == {1: (6, 85.71), 3: (1, 14.29)}


def test_selected_heatmap_keeps_the_overall_top_categories(spark, edge_root):
    # Baby: o02 in January, o06 and o07 in February, o11 in March.
    assert rows(catalog.category_month_heatmap(spark, edge_root, 2018, "SP")) == [
        ("baby", 2018, 1, 30.0), ("baby", 2018, 2, 150.0), ("bed", 2018, 1, 40.0), ("bed", 2018, 2, 15.0)]
    assert rows(catalog.category_month_heatmap(spark, edge_root, 2017)) == []
