"""Means, rate gaps and score gaps are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import rounded_quotient
from orderlens.operators import delay, sales, stats
from orderlens.plans.jobs import _write_csv


@pytest.mark.parametrize(("num", "den", "digits", "expected"), [
    ("99.99", 20000, 2, 0.0), ("100.00", 20000, 2, 0.01), ("-100.00", 20000, 2, -0.01), ("0.07", 2, 2, 0.04),
    ("7.00", 2, 0, 4.0), ("-7.00", 2, 0, -4.0), ("0.00", 3, 2, 0.0), ("5.00", 0, 2, None), (None, 3, 2, None),
])
def test_rounded_quotient(spark, num, den, digits, expected):
    frame = spark.createDataFrame([(num and Decimal(num), den)], "num decimal(18,2), den long")
    assert frame.select(rounded_quotient(F.col("num"), "den", digits, scale=2)).first()[0] == expected


def test_mean_price_just_below_a_tie(spark):
    # 99.99 and 19,999 free lines: the mean is 0.0049995.
    lines = spark.range(20000).select(
        F.lit("o").alias("order_id"), F.lit("c").alias("category"),
        F.when(F.col("id") == 0, F.lit(Decimal("99.99"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("price"))
    orders = spark.createDataFrame([("o", "delivered")], "order_id string, order_status string")
    assert sales.category_sales_top(orders, lines).first().avg_price == 0.0


def test_score_gap_on_a_tie(spark):
    # On time 200 x 5; late 197 x 3 and 3 x 4: means 5 and 3.015, a gap of exactly 1.985.
    rows = [(f"o{k}", 0, 5.0) for k in range(200)] + [(f"l{k}", 1, 4.0 if k < 3 else 3.0) for k in range(200)]
    delayed = spark.createDataFrame(rows, "order_id string, is_late int, review_score double")
    category = delayed.select("order_id", F.lit("c").alias("category"))
    assert delay.category_score_gap(category, delayed).first().score_gap == -1.99
    assert delay.category_delay_risk(category, delayed).first().score_drop == 1.99


def test_more_categories_than_the_report_holds(spark):
    # 24 categories with 30 orders a side; category k has k late bad reviews, the last two are tied.
    rows = [(f"{k:02}-{late}-{n}", f"c{k:02}", late, 1.0 if late and n < min(k, 22) else 5.0) for k in range(24) for late in (0, 1) for n in range(30)]
    frame = spark.createDataFrame(rows, "order_id string, category string, is_late int, review_score double")
    found = delay.category_delay_risk(frame.select("order_id", "category"), frame.drop("category")).collect()
    assert [r.category for r in found] == ["c22", "c23", *(f"c{k:02}" for k in range(21, 8, -1))]
    assert [r.risk for r in found][:3] == [22.0, 22.0, 21.0]


def test_no_reviews_give_no_test_result(spark):
    none = spark.createDataFrame([], "order_id string, is_late int, review_score double")
    row = stats.two_proportion_ztest(none).first()
    assert row.z is None and row.p_value is None


def test_exports_keep_padding_and_quotes(spark, scratch):
    frame = spark.createDataFrame([(" SP ", 'a "b", c'), ("RJ", "x")], "state string, note string")
    assert sorted(map(tuple, _write_csv(frame, f"{scratch}/csv").collect())) == [(" SP ", 'a "b", c'), ("RJ", "x")]
