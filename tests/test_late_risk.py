"""The late-delivery model: what it may know, by hand from the edge tables, and how well it ranks."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import data_dir
from edge_tables import write_edge_tables
from pyspark.sql import functions as F

from orderlens.operators.late_risk import LateRisk, known_at, late_delivery_risk, seller_record
from orderlens.sources.raw import RawTables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return RawTables(spark, write_edge_tables(str(tmp_path_factory.mktemp("edge"))))


def test_seller_record_holds_earlier_deliveries_only(edge):
    found = {r.order_id: (r.deliveries, r.late) for r in seller_record(edge.orders, edge.items).collect()}
    # s1 delivered o01, o02, o03 and o05 in January, the last two late; s2 delivered o02 and o04, then o06 and o07.
    assert found == {"o01": (0, 0), "o02": (0, 0), "o03": (0, 0), "o04": (0, 0), "o05": (0, 0), "o06": (2, 1), "o07": (2, 1),
                     "o08": (4, 2), "o10": (4, 2), "o11": (4, 3)}


def test_labels_are_those_known_at_the_cut(edge):
    # o05 was still under way, past its promise; o08 on had promises ahead.
    assert {r.order_id: r.label for r in known_at(edge.orders, datetime(2018, 1, 13)).collect()} == {"o01": 0, "o02": 0, "o03": 1, "o04": 1, "o05": 1}


def test_own_outcome_never_changes_a_prediction(spark, edge):
    def scores(**changes):
        raw = RawTables(spark, edge.root)
        raw.orders = edge.orders.withColumns({c: F.when(F.col("order_id") == "o11", F.expr(v)).otherwise(F.col(c)) for c, v in changes.items()}) if changes else edge.orders
        return {r.order_id: r.p_late for r in late_delivery_risk(raw, datetime(2018, 2, 3)).scored.collect()}

    before = scores()
    assert set(before) == {"o09", "o10", "o11", "o12"} and all(0 <= p <= 1 for p in before.values())
    for day in ("2018-01-01", "2018-03-01", "2018-09-01"):
        changed = scores(order_status="'canceled'", order_delivered_carrier_date=f"timestamp_ntz'{day} 10:00:00'",
                         order_delivered_customer_date=f"timestamp_ntz'{day} 12:00:00'", order_approved_at="NULL")
        assert changed["o11"] == pytest.approx(before["o11"], abs=1e-12)


def test_nothing_to_learn_from(edge):
    found = late_delivery_risk(edge, datetime(2016, 1, 1))
    assert {r.p_late for r in found.scored.collect()} == {0.5} and found.scored.count() == 12


def test_ranking_quality_counts_ties_half(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.7, 0), (0.2, None)]
    risk = LateRisk(spark.createDataFrame(rows, "p_late double, is_late int"), {})
    assert risk.ranking_quality() == pytest.approx((3 + 1.5) / 6)
    assert LateRisk(risk.scored.where("is_late = 1"), {}).ranking_quality() is None


def test_ranks_about_as_well_as_the_promise(spark):
    risk = late_delivery_risk(RawTables(spark, data_dir("sf0.01")))
    promise = LateRisk(risk.scored.withColumn("p_late", -F.col("promise_days")), {})
    assert risk.ranking_quality() > promise.ranking_quality() - 0.05
