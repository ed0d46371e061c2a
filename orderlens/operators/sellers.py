"""Seller-side delivery performance and seller-to-customer state lanes.

One seller can hold a large share of all item lines. Every per-seller
aggregate here runs a partial (map-side) aggregation before its shuffle, so
a hot seller contributes one partial row per task instead of all its lines
to one reducer; the distinct (seller, order) pairs are shuffled on both
columns, which spreads a hot seller's orders over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.flags import is_bad
from orderlens.functions.numeric import count_pct, money, round_half_up


def seller_delivery_performance(items: DataFrame, facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: lines and goods value, and for its orders the late and bad-review rates.

    An order counts once for each seller with a line in it. Orders missing
    from the orders table count in lines and goods value only.
    """
    lines = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("goods_gmv")
    )
    pairs = items.select("seller_id", "order_id").distinct()
    flags = facts.select("order_id", "order_delivered_customer_date", "is_late", "review_score")
    per_order = pairs.join(flags, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count(F.when(F.col("is_late") == 1, 1)).alias("late"),
        F.count("review_score").alias("reviewed"),
        F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad"),
    )
    states = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    joined = lines.join(per_order, "seller_id", "left").join(states, "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_state",
        "lines",
        money("goods_gmv").alias("goods_gmv"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        F.coalesce("late", F.lit(0)).alias("late"),
        count_pct("late", "delivered").alias("late_pct"),
        F.coalesce("reviewed", F.lit(0)).alias("reviewed"),
        count_pct("bad", "reviewed").alias("bad_pct"),
    )


SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH l AS (SELECT seller_id, COUNT(*) AS lines, SUM(price) AS goods_gmv FROM order_items GROUP BY seller_id),
p AS (SELECT s.seller_id, COUNT(*) AS orders, COUNT(f.order_delivered_customer_date) AS delivered,
             COUNT(CASE WHEN f.is_late = 1 THEN 1 END) AS late, COUNT(f.review_score) AS reviewed,
             COUNT(CASE WHEN f.review_score <= 2 THEN 1 END) AS bad
      FROM (SELECT DISTINCT seller_id, order_id FROM order_items) s
      JOIN order_facts f ON f.order_id = s.order_id GROUP BY s.seller_id)
SELECT l.seller_id, se.seller_state, l.lines, CAST(l.goods_gmv AS DOUBLE) AS goods_gmv,
       COALESCE(p.orders, 0) AS orders, COALESCE(p.delivered, 0) AS delivered, COALESCE(p.late, 0) AS late,
       CASE WHEN p.delivered > 0 THEN (p.late * 20000 + p.delivered) // (2 * p.delivered) / 100.0 END AS late_pct,
       COALESCE(p.reviewed, 0) AS reviewed,
       CASE WHEN p.reviewed > 0 THEN (p.bad * 20000 + p.reviewed) // (2 * p.reviewed) / 100.0 END AS bad_pct
FROM l LEFT JOIN p ON p.seller_id = l.seller_id LEFT JOIN sellers se ON se.seller_id = l.seller_id"""


def order_lanes(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct ``(order_id, seller_state)`` of all lines; lines of unknown sellers come from a NULL state."""
    states = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    return (
        items.select("order_id", "seller_id").distinct()
        .join(states, "seller_id", "left")
        .select("order_id", "seller_state")
        .distinct()
    )


def delivery_lane_delay(items: DataFrame, delay: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per (seller state, customer state) lane: delivered orders, late %, delivery days, bad-review %.

    A delivered order counts once in each lane its goods travel: once per
    distinct seller state among its lines. Lines of sellers missing from the
    sellers table travel from a NULL state. The distinct ``(order, state)``
    pairs are shuffled on both columns, so a state holding a large share of
    sellers is spread before the per-lane aggregate combines map-side.
    """
    rows = order_lanes(items, sellers).join(
        delay.select("order_id", "customer_state", "is_late", "actual_delivery_days", "review_score"), "order_id"
    )
    per_lane = rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("is_late") == 1, 1)).alias("late"),
        F.avg("actual_delivery_days").alias("avg_days"),
        F.count("review_score").alias("reviewed"),
        F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad"),
    )
    return per_lane.select(
        "seller_state",
        "customer_state",
        (F.col("seller_state").eqNullSafe(F.col("customer_state")) & F.col("seller_state").isNotNull())
        .alias("same_state"),
        "delivered",
        "late",
        count_pct("late", "delivered").alias("late_pct"),
        round_half_up("avg_days").alias("avg_delivery_days"),
        "reviewed",
        count_pct("bad", "reviewed").alias("bad_pct"),
    ).orderBy(F.col("delivered").desc(), F.col("seller_state").asc_nulls_last(), F.col("customer_state").asc_nulls_last())


DELIVERY_LANE_DELAY_SQL = """
WITH st AS (SELECT seller_id, MAX(seller_state) AS seller_state FROM sellers GROUP BY seller_id),
lanes AS (SELECT DISTINCT i.order_id, st.seller_state
          FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
          LEFT JOIN st ON st.seller_id = i.seller_id),
g AS (SELECT l.seller_state, d.customer_state, COUNT(*) AS delivered,
             COUNT(CASE WHEN d.is_late = 1 THEN 1 END) AS late, AVG(d.actual_delivery_days) AS avg_days,
             COUNT(d.review_score) AS reviewed, COUNT(CASE WHEN d.review_score <= 2 THEN 1 END) AS bad
      FROM lanes l JOIN order_delay d ON d.order_id = l.order_id
      GROUP BY l.seller_state, d.customer_state)
SELECT seller_state, customer_state,
       COALESCE(seller_state = customer_state, FALSE) AS same_state,
       delivered, late,
       (late * 20000 + delivered) // (2 * delivered) / 100.0 AS late_pct,
       ROUND(avg_days, 2) AS avg_delivery_days, reviewed,
       CASE WHEN reviewed > 0 THEN (bad * 20000 + reviewed) // (2 * reviewed) / 100.0 END AS bad_pct
FROM g"""
