"""Promise, overdue, stage, return and selection reports against answers computed by hand from the edge tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from edge_tables import write_edge_tables

from orderlens.operators.stats import late_effect_within_sellers
from orderlens.plans import catalog


@pytest.fixture(scope="module")
def edge_root(tmp_path_factory):
    return write_edge_tables(str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_promise_days_by_lane(spark, edge_root):
    # o02 arrives at midnight of day 7, so 7 days would do; o03 arrives in the afternoon of day 7 and needs 8.
    assert rows(catalog.promise_days_by_lane(spark, edge_root)) == {
        ("RJ", "SP", 3, 8.33, 33.33, 21), ("SP", "SP", 2, 8.0, 100.0, 7), ("RJ", "RJ", 1, 6.0, 0.0, 9),
        ("RJ", None, 1, 19.0, 100.0, 5), ("SP", "MG", 1, 6.0, 0.0, 12), ("SP", "RJ", 1, 7.0, 0.0, 8)}
    needed = {}
    for target in (0, 33, 50, 67, 100):
        lanes = {(r.seller_state, r.customer_state): r.needed_days for r in catalog.promise_days_by_lane(spark, edge_root, target).collect()}
        needed[target] = lanes["RJ", "SP"]
    assert needed == {0: 0, 33: 7, 50: 20, 67: 21, 100: 21}


def test_overdue_order_queue(spark, edge_root):
    def queue(*day):
        return rows(catalog.overdue_order_queue(spark, edge_root, datetime(*day)))

    assert queue(2018, 2, 22) == set()
    assert queue(2018, 2, 24) == {("o08", "u6", "XX", 99.0, 4, "notify")}
    # o12 has a NULL status, no customer record and no lines; canceled and unavailable orders never show up.
    assert queue(2018, 3, 26) == {("o08", "u6", "XX", 99.0, 34, "manual"), ("o12", None, None, None, 6, "manual")}
    # o06 and o07 were still under way.
    assert {r[0] for r in queue(2018, 2, 14)} == {"o06", "o07"}


def test_delivery_stage_breakdown(spark, edge_root):
    (row,) = catalog.delivery_stage_breakdown(spark, edge_root).collect()
    assert tuple(row)[:6] == ("late", 8, 5, 62.5, 100.0, 57.14)
    assert (row.approval_days, row.handover_days) == (9 / 24 / 8, 198 / 24 / 8)


def test_late_first_order_return(spark, edge_root):
    # u1 orders again 27 days after the first delivery, and once before it.
    assert rows(catalog.late_first_order_return(spark, edge_root, 30)) == {(0, 2, 1, 50.0), (1, 2, 0, 0.0)}
    assert rows(catalog.late_first_order_return(spark, edge_root, 20)) == {(0, 2, 0, 0.0), (1, 2, 0, 0.0)}
    assert rows(catalog.late_first_order_return(spark, edge_root, 400)) == set()


def test_late_effect_within_sellers(spark):
    # Late and bad, late and not bad, on time and bad, on time and not bad, per seller and month.
    cells = {("s1", "2018-01"): (2, 1, 1, 4), ("s1", "2018-02"): (1, 1, 2, 2), ("s2", "2018-01"): (5, 0, 0, 0)}
    orders = [(f"{seller}{month}{cell}{k}", seller, month, int(cell < 2), 1.5 if cell % 2 == 0 else 2.5)
              for (seller, month), counts in cells.items() for cell, n in enumerate(counts) for k in range(n)]
    delay = spark.createDataFrame([(o, m, late, score) for o, _, m, late, score in orders] + [("two", "2018-01", 1, 1.0), ("none", "2018-01", 1, None)],
                                  "order_id string, purchase_month string, is_late int, review_score double")
    items = spark.createDataFrame([(o, s) for o, s, *_ in orders] * 2 + [("two", "s1"), ("two", "s2"), ("none", "s1")], "order_id string, seller_id string")
    row = late_effect_within_sellers(delay, items).first()
    assert (row.groups, row.orders, row.crude_odds_ratio) == (2, 14, 3.0)
    assert row.odds_ratio == pytest.approx((8 / 8 + 2 / 6) / (1 / 8 + 2 / 6))
    turned = late_effect_within_sellers(delay.withColumn("is_late", 1 - delay.is_late), items).first()
    assert turned.odds_ratio == pytest.approx(1 / row.odds_ratio)
    assert tuple(late_effect_within_sellers(delay.limit(0), items).first()) == (0, 0, None, None)


def test_dashboard_selections(spark, edge_root):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in catalog.dashboard_selections(spark, edge_root).collect()}
    assert len(found) == 12 and {k[1] for k in found} == {None, 2018}
    total = found[True, None, True, None]
    assert total == found[False, 2018, True, None] and total[:3] == (12, 9, 475.0) and total[6] == 1 / 9
    # o11 has no state, o12 no customer record.
    assert found[True, None, False, None] == (2, 1, 0.0, 0.0, 1.0, None, 0.0)
    assert tuple(catalog.filtered_kpis(spark, edge_root, 2018, "SP").first()) == found[False, 2018, False, "SP"]
