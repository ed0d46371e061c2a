"""Open orders, missed promises, zip prefix points, review words and cleaned tables against answers worked out by hand.

All rows, review texts and points are made up for these tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from edge_tables import write_edge_tables
from frames import assert_same, duck, spark_frame

from orderlens.operators.geography import zip_prefix_points
from orderlens.operators.reviews import late_review_words
from orderlens.operators.trouble import daily_open_orders, missed_promise_watch
from orderlens.plans import catalog
from orderlens.plans.cleaning import CLEAN_RAW_TABLES_SQL, clean_raw_tables
from orderlens.sources.raw import RAW_TABLE_NAMES, RawTables, read_table
from orderlens.sources.schemas import RAW_SCHEMAS


def orders_frame(spark, rows):
    """Orders from (id, status, purchase, carrier, delivery, promise)."""
    return spark.createDataFrame([(o, f"c{o}", status, bought, None, carrier, arrived, promised) for o, status, bought, carrier, arrived, promised in rows],
                                 RAW_SCHEMAS["shop_orders"])


def day(n, hour=0):
    return datetime(2018, 1, 1) + timedelta(days=n - 1, hours=hour)


def test_daily_open_orders(spark):
    orders = orders_frame(spark, [
        ("1", "delivered", day(1, 9), day(2, 9), day(4), day(3)),      # arrives at midnight, so it still waits at the end of day 3
        ("2", None, day(1, 10), None, None, day(2)),                    # never handed over
        ("3", "canceled", day(1, 10), None, None, day(2)),
        ("4", "delivered", day(4, 9), None, day(4, 20), day(9)),        # there and back in a day
        ("5", "delivered", day(4, 9), day(3, 9), day(3, 20), day(2)),   # times before the purchase: never open
        ("6", "shipped", day(5, 9), day(5, 10), None, None),
    ])
    assert [tuple(r) for r in daily_open_orders(orders).orderBy("day").collect()] == [
        (date(2018, 1, 1), 2, 2, 0, 0, 100.0), (date(2018, 1, 2), 0, 1, 1, 1, None), (date(2018, 1, 3), 0, 1, 1, 2, None),
        (date(2018, 1, 4), 2, 1, 0, 1, 50.0), (date(2018, 1, 5), 1, 1, 1, 1, None)]
    assert daily_open_orders(orders.limit(0)).collect() == []


def test_missed_promise_watch(spark):
    def promises(week, in_time, missed, state):
        return [(f"{week}{state}{k}", "delivered", day(1), day(1), day(7 * week + 1) if k < in_time else None, day(7 * week + 1 + k % 7), state)
                for k in range(in_time + missed)]

    # 1 January 2018 is a Monday. The ninth week before no longer counts, and the last week is not over.
    rows = promises(0, 3, 3, "SP") + promises(1, 8, 2, "SP") + promises(9, 5, 5, "SP") + promises(9, 1, 0, None) + promises(10, 2, 0, "SP")
    orders = orders_frame(spark, [r[:6] for r in rows] + [("last", "canceled", day(70), None, None, day(64)), ("next", "created", day(71), None, None, day(90))])
    customers = spark.createDataFrame([(f"c{r[0]}", r[6]) for r in rows if r[6]], "customer_id string, customer_state string")
    found = {(r.week, r.customer_state): tuple(r)[2:] for r in missed_promise_watch(orders, customers).collect()}
    assert found == {
        (date(2018, 1, 1), "SP"): (6, 3, 0, 0, None), (date(2018, 1, 8), "SP"): (10, 2, 6, 3, -1.2534),
        (date(2018, 3, 5), "SP"): (10, 5, 10, 2, 1.4064), (date(2018, 3, 5), None): (1, 0, 0, 0, None)}


def test_zip_prefix_points(spark):
    customers = spark.createDataFrame([(1,), (15,), (15,), (16,), (99,)], "customer_zip_code_prefix int")
    sellers = spark.createDataFrame([(20,)], "seller_zip_code_prefix int")
    points = [(10, -20.0, -50.0), (10, -20.0, -50.0), (10, -10.0, -40.0), (20, 6.0, -34.0), (30, 48.0, 2.0), (40, None, -40.0)]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    ten, twenty = (-15.0, -45.0), (6.0, -34.0)
    assert {tuple(r) for r in zip_prefix_points(customers, sellers, geolocation).collect()} == {
        (1, 10, 0, *ten), (10, 10, 2, *ten), (15, 10, 0, *ten), (16, 20, 0, *twenty), (20, 20, 1, *twenty), (30, 20, 0, *twenty),
        (40, 20, 0, *twenty), (99, 20, 0, *twenty)}
    nowhere = zip_prefix_points(customers, sellers, geolocation.limit(0)).collect()
    assert len(nowhere) == 5 and {tuple(r)[1:] for r in nowhere} == {(None, 0, None, None)}


def test_late_review_words(spark):
    orders = orders_frame(spark, [("late", "delivered", day(1), None, day(9), day(5)), ("ok", "delivered", day(1), None, day(4), day(5)),
                                  ("open", "shipped", day(1), None, None, day(5))])
    reviews = spark.createDataFrame([
        ("r1", "late", 1, "NÃO", "não chegou, não!"), ("r1", "late", 1, "NÃO", "não chegou, não!"),
        ("r2", "late", 2, None, "nao CHEGOU2dias"), ("r3", "late", 3, None, "chegou"), ("r4", "ok", 1, "chegou", None), ("r5", "ok", 1, None, "H̱ ruim"),
        ("r6", "ok", 1, None, "10/10 ́"), ("r7", "open", 1, None, "chegou"), ("r1", "ok", 2, "", "ruim"),
    ], "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    found = {r.word: tuple(r)[1:] for r in late_review_words(orders, reviews).collect()}
    assert {w: c[:2] for w, c in found.items()} == {"não": (1, 0), "chegou": (2, 1), "nao": (1, 0), "dias": (1, 0), "ẖ": (0, 1), "ruim": (0, 2)}
    # Two reviews of late orders have words, three of orders on time.
    assert found["chegou"][2] == pytest.approx(2.1203, abs=1e-9) and found["ruim"][2] == pytest.approx(-2.1203, abs=1e-9)
    assert late_review_words(orders, reviews.limit(0)).collect() == []


def test_clean_raw_tables(spark, scratch):
    root = write_edge_tables(f"{scratch}/tables")
    raw = RawTables(spark, root)
    items, points = raw.items, raw.geolocation
    pq.write_table(items.union(items.where("order_id IN ('o03', 'oXX')")).union(items.where("order_id = 'o03'")).toArrow(), f"{root}/order_items.parquet")
    far = points.selectExpr("geolocation_zip_code_prefix", "48D", "2D", "geolocation_city", "CAST(NULL AS STRING)")
    pq.write_table(points.union(points).union(far).union(far).toArrow(), f"{root}/geolocation.parquet")

    found = {r.table_name: tuple(r)[1:] for r in clean_raw_tables(spark, root, f"{scratch}/clean").collect()}
    assert set(found) == set(RAW_TABLE_NAMES)
    assert (found["order_items"], found["geolocation"]) == ((16, 12, 2, 0, 2), (4, 1, 0, 2, 1))
    assert found["order_payments"] == (6, 5, 1, 0, 0) and found["shop_orders"] == (12, 12, 0, 0, 0)
    aside = spark.read.parquet(f"{scratch}/clean/set_aside/order_items.parquet").select("table_name", "reason", "n_rows", "order_id").collect()
    assert {tuple(r) for r in aside} == {("order_items", "orphan", 2, "oXX"), ("order_items", "copy", 2, "o03")}
    assert spark.read.parquet(f"{scratch}/clean/model/order_facts").count() == 12
    assert_same(spark_frame(catalog.monthly_sales(spark, f"{scratch}/clean")), spark_frame(catalog.monthly_sales(spark, write_edge_tables(f"{scratch}/first"))))
    again = clean_raw_tables(spark, f"{scratch}/clean", f"{scratch}/again").collect()
    assert all(r.rows_read == r.kept == found[r.table_name][1] for r in again)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_clean_raw_tables_counts(spark, scratch, table_set):
    root = data_dir(table_set)
    assert_same(spark_frame(clean_raw_tables(spark, root, scratch)), duck(CLEAN_RAW_TABLES_SQL, root))
    assert read_table(spark, scratch, "order_items").schema == RAW_SCHEMAS["order_items"]
