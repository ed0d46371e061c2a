"""Delivery-delay reports and their effect on reviews, overall and per category.

Inputs are ``order_delay`` (orders with a customer delivery time, any status)
and, per category, the distinct ``(order_id, category)`` bridge, so an order
counts once in each of its categories and never once per item line.
Rates of counts are computed from exact integers; rounding is half away from
zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import (
    DEFAULT_DELAY_EDGES,
    delay_bucket,
    delay_sort_key,
    is_bad,
    is_business,
)
from orderlens.functions.numeric import count_pct, money, round_half_up, rounded_quotient

_DEC = "decimal(38,0)"
#: Order scores are added up in this part of a point, which any number of reviews up to 20 divides.
SCORE_UNIT = 232_792_560


def reviewed(delay: DataFrame) -> DataFrame:
    """Delivered orders with an order-level review score."""
    return delay.filter(F.col("review_score").isNotNull())


def delay_overview(delay: DataFrame) -> DataFrame:
    """One row: delivered, late, late %, mean days late of late orders (same-day late = 0)."""
    late = F.col("is_late") == 1
    counts = delay.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(late, 1)).alias("late"),
        F.avg(F.when(late, F.col("delay_days"))).alias("avg_late_days"),
    )
    return counts.select(
        "delivered",
        "late",
        count_pct("late", "delivered").alias("late_pct"),
        round_half_up("avg_late_days").alias("avg_late_days"),
    )


def delay_summary_kpi(delay: DataFrame) -> DataFrame:
    """One row: delivered, late, late %, mean order score of delivered orders that have one."""
    counts = delay.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("is_late") == 1, 1)).alias("late"),
        F.avg("review_score").alias("avg_score"),
    )
    return counts.select(
        "delivered",
        "late",
        count_pct("late", "delivered").alias("late_pct"),
        round_half_up("avg_score").alias("avg_score"),
    )


def delay_experience(delay: DataFrame) -> DataFrame:
    """Reviewed delivered orders by late flag: orders, mean score, bad-review %."""
    agg = reviewed(delay).groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_score"),
        F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad"),
    )
    return agg.select(
        "is_late",
        "orders",
        round_half_up("avg_score").alias("avg_score"),
        count_pct("bad", "orders").alias("bad_pct"),
    ).orderBy("is_late")


def delay_buckets(delay: DataFrame, edges: tuple[int, ...] = DEFAULT_DELAY_EDGES) -> DataFrame:
    """Reviewed delivered orders in ordered delay buckets: orders, mean score, bad %, sort key."""
    late, days = F.col("is_late"), F.col("delay_days")
    tagged = reviewed(delay).select(
        delay_bucket(late, days, edges).alias("bucket"),
        delay_sort_key(late, days).alias("key"),
        "review_score",
    )
    agg = tagged.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_score"),
        F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad"),
        F.min("key").alias("sort_key"),
    )
    return agg.select(
        "bucket",
        "orders",
        round_half_up("avg_score").alias("avg_score"),
        count_pct("bad", "orders").alias("bad_pct"),
        F.col("sort_key").cast("int").alias("sort_key"),
    ).orderBy("sort_key", "bucket")


def category_experience(category: DataFrame, delay: DataFrame) -> DataFrame:
    """Per category: on-time / late reviewed orders, bad counts and sums of scores (in units) per side.

    Only three columns of ``order_delay`` travel through the join; the bridge
    and the delay rows are both keyed by ``order_id``.
    """
    rated = reviewed(delay).select("order_id", "is_late", "review_score")
    pairs = category.join(rated, "order_id")
    on_time, late = F.col("is_late") == 0, F.col("is_late") == 1
    bad = is_bad(F.col("review_score"))
    # An order's score can be the mean of several reviews; whole units keep ties exact.
    score = F.round(F.col("review_score") * SCORE_UNIT).cast("decimal(12,0)")
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(on_time, 1)).alias("on_time_orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.count(F.when(on_time & bad, 1)).alias("on_time_bad"),
        F.count(F.when(late & bad, 1)).alias("late_bad"),
        F.sum(F.when(on_time, score)).alias("on_time_sum"),
        F.sum(F.when(late, score)).alias("late_sum"),
    )


def _rate_gap(bad1: Column, n1: Column, bad0: Column, n0: Column) -> tuple[Column, Column]:
    """Exact ``bad1/n1 - bad0/n0`` numerator over ``n1 * n0`` as a decimal quotient."""
    num = bad1.cast(_DEC) * n0.cast(_DEC) - bad0.cast(_DEC) * n1.cast(_DEC)
    return num, n1.cast(_DEC) * n0.cast(_DEC)


def _score_gap(exp_sum: str, exp_orders: str, other_sum: str, other_orders: str) -> Column:
    """Difference of two mean scores, rounded once."""
    n, m = (F.col(c).cast("decimal(12,0)") for c in (exp_orders, other_orders))
    return rounded_quotient((F.col(exp_sum) * m - F.col(other_sum) * n).cast(_DEC), n * m * F.lit(SCORE_UNIT).cast("decimal(10,0)"))


def _mean_score(total: str, orders: Column) -> Column:
    return rounded_quotient(F.col(total), orders.cast("decimal(12,0)") * F.lit(SCORE_UNIT).cast("decimal(10,0)"))


def _risk_columns(exp: DataFrame) -> DataFrame:
    n0, n1 = F.col("on_time_orders"), F.col("late_orders")
    num, den = _rate_gap(F.col("late_bad"), n1, F.col("on_time_bad"), n0)
    return exp.select(
        "category",
        "on_time_orders",
        "late_orders",
        _mean_score("on_time_sum", n0).alias("on_time_score"),
        _mean_score("late_sum", n1).alias("late_score"),
        _score_gap("on_time_sum", "on_time_orders", "late_sum", "late_orders").alias("score_drop"),
        rounded_quotient(num * 100, den).alias("bad_lift_pp"),
        # late_orders x (br1 - br0) = num / n0
        rounded_quotient(num, n0, digits=0).alias("risk"),
    )


def category_risk_measures(category: DataFrame, delay: DataFrame, min_orders: int = 30) -> DataFrame:
    """Risk measures of every category with at least ``min_orders`` on each side."""
    exp = category_experience(category, delay).filter(
        (F.col("on_time_orders") >= min_orders) & (F.col("late_orders") >= min_orders)
    )
    return _risk_columns(exp)


def category_delay_risk(
    category: DataFrame, delay: DataFrame, min_orders: int = 30, k: int = 15
) -> DataFrame:
    """Top-k categories by expected extra bad reviews from late delivery.

    risk = late orders x (late bad rate - on-time bad rate), a ranking measure.
    """
    return (
        category_risk_measures(category, delay, min_orders)
        .orderBy(F.col("risk").desc(), F.col("category").asc())
        .limit(k)
    )


def category_goods(orders: DataFrame, category_lines: DataFrame) -> DataFrame:
    """Goods value per category over business orders' item lines (copies kept)."""
    business = orders.filter(is_business(F.col("order_status"))).select("order_id")
    return (
        category_lines.join(business, "order_id", "left_semi")
        .groupBy("category")
        .agg(F.sum("price").alias("goods_gmv"))
    )


def category_priority(
    category: DataFrame,
    delay: DataFrame,
    orders: DataFrame,
    category_lines: DataFrame,
    min_orders: int = 30,
    k: int = 20,
) -> DataFrame:
    """Top-k categories by late-delivery risk with business goods value, late orders, lift."""
    risk = category_risk_measures(category, delay, min_orders)
    goods = category_goods(orders, category_lines)
    # Both sides are per-category aggregates (one row per category).
    return (
        risk.join(goods, "category")
        .select("category", money("goods_gmv").alias("goods_gmv"), "late_orders", "bad_lift_pp", "risk")
        .orderBy(F.col("risk").desc(), F.col("category").asc())
        .limit(k)
    )


def category_priority_top3(priority: DataFrame) -> DataFrame:
    """The first three priority rows with their rank (the governance short list)."""
    top = priority.orderBy(F.col("risk").desc(), F.col("category").asc()).limit(3)
    rank = F.row_number().over(Window.orderBy(F.col("risk").desc(), F.col("category").asc()))
    return top.select(rank.cast("int").alias("rank"), *priority.columns)


def category_score_gap(category: DataFrame, delay: DataFrame, min_orders: int = 200) -> DataFrame:
    """Late minus on-time mean score per category with enough reviewed orders, worst first."""
    exp = category_experience(category, delay).filter(F.col("orders") >= min_orders)
    return exp.select(
        "category",
        "orders",
        _score_gap("late_sum", "late_orders", "on_time_sum", "on_time_orders").alias("score_gap"),
    ).orderBy(F.col("score_gap").asc_nulls_last(), F.col("category").asc())


def state_delay_experience(delay: DataFrame) -> DataFrame:
    """Per customer state (as stored): delivered, late rate, and bad-review rates by late flag.

    bad_lift_pp = late bad % - on-time bad %, from exact counts; NULL when a
    side has no reviewed orders.
    """
    late, on_time = F.col("is_late") == 1, F.col("is_late") == 0
    scored, bad = F.col("review_score").isNotNull(), is_bad(F.col("review_score"))
    agg = delay.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(on_time & scored, 1)).alias("n0"),
        F.count(F.when(on_time & bad, 1)).alias("b0"),
        F.count(F.when(late & scored, 1)).alias("n1"),
        F.count(F.when(late & bad, 1)).alias("b1"),
    )
    num, den = _rate_gap(F.col("b1"), F.col("n1"), F.col("b0"), F.col("n0"))
    return agg.select(
        "customer_state",
        "delivered",
        "late",
        count_pct("late", "delivered").alias("late_pct"),
        count_pct("b0", "n0").alias("on_time_bad_pct"),
        count_pct("b1", "n1").alias("late_bad_pct"),
        rounded_quotient(num * 100, den).alias("bad_lift_pp"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


def _pct_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN (({num}) * 20000 + ({den})) // (2 * ({den})) / 100.0 END"


DELAY_OVERVIEW_SQL = f"""
WITH c AS (SELECT COUNT(*) AS delivered, COUNT(CASE WHEN is_late = 1 THEN 1 END) AS late,
                  AVG(CASE WHEN is_late = 1 THEN delay_days END) AS d FROM order_delay)
SELECT delivered, late, {_pct_sql('late', 'delivered')} AS late_pct, ROUND(d, 2) AS avg_late_days FROM c"""

DELAY_SUMMARY_KPI_SQL = f"""
WITH c AS (SELECT COUNT(*) AS delivered, COUNT(CASE WHEN is_late = 1 THEN 1 END) AS late,
                  AVG(review_score) AS s FROM order_delay)
SELECT delivered, late, {_pct_sql('late', 'delivered')} AS late_pct, ROUND(s, 2) AS avg_score FROM c"""

DELAY_EXPERIENCE_SQL = f"""
WITH c AS (SELECT is_late, COUNT(*) AS orders, AVG(review_score) AS s,
                  COUNT(CASE WHEN review_score <= 2 THEN 1 END) AS bad
           FROM order_delay WHERE review_score IS NOT NULL GROUP BY is_late)
SELECT is_late, orders, ROUND(s, 2) AS avg_score, {_pct_sql('bad', 'orders')} AS bad_pct
FROM c ORDER BY is_late"""

DELAY_BUCKETS_SQL = f"""
WITH t AS (SELECT CASE WHEN is_late = 0 THEN 'on_time' WHEN delay_days = 0 THEN 'late_lt_1d'
                       WHEN delay_days <= 2 THEN 'late_1_2d' WHEN delay_days <= 5 THEN 'late_3_5d'
                       WHEN delay_days <= 10 THEN 'late_6_10d' ELSE 'late_ge_11d' END AS bucket,
                  CASE WHEN is_late = 0 THEN -1 ELSE delay_days END AS k, review_score
           FROM order_delay WHERE review_score IS NOT NULL),
c AS (SELECT bucket, COUNT(*) AS orders, AVG(review_score) AS s,
             COUNT(CASE WHEN review_score <= 2 THEN 1 END) AS bad, MIN(k) AS sort_key
      FROM t GROUP BY bucket)
SELECT bucket, orders, ROUND(s, 2) AS avg_score, {_pct_sql('bad', 'orders')} AS bad_pct,
       CAST(sort_key AS INTEGER) AS sort_key
FROM c ORDER BY sort_key"""

_CATEGORY_EXPERIENCE_SQL = """
SELECT b.category, COUNT(*) AS orders,
       COUNT(CASE WHEN d.is_late = 0 THEN 1 END) AS n0, COUNT(CASE WHEN d.is_late = 1 THEN 1 END) AS n1,
       COUNT(CASE WHEN d.is_late = 0 AND d.review_score <= 2 THEN 1 END) AS b0,
       COUNT(CASE WHEN d.is_late = 1 AND d.review_score <= 2 THEN 1 END) AS b1,
       AVG(CASE WHEN d.is_late = 0 THEN d.review_score END) AS s0,
       AVG(CASE WHEN d.is_late = 1 THEN d.review_score END) AS s1
FROM order_category b JOIN order_delay d ON d.order_id = b.order_id
WHERE d.review_score IS NOT NULL
GROUP BY b.category"""

_CATEGORY_RISK_SQL = f"""
SELECT category, n0 AS on_time_orders, n1 AS late_orders, ROUND(s0, 2) AS on_time_score,
       ROUND(s1, 2) AS late_score, ROUND(s0 - s1, 2) AS score_drop,
       ROUND(CAST(b1 * n0 - b0 * n1 AS DECIMAL(38, 0)) * 100 / CAST(n1 * n0 AS DECIMAL(38, 0)), 2) AS bad_lift_pp,
       ROUND(CAST(b1 * n0 - b0 * n1 AS DECIMAL(38, 0)) / CAST(n0 AS DECIMAL(38, 0)), 0) AS risk
FROM ({_CATEGORY_EXPERIENCE_SQL}) e WHERE n0 >= 30 AND n1 >= 30"""

CATEGORY_DELAY_RISK_SQL = f"""
SELECT * FROM ({_CATEGORY_RISK_SQL}) r ORDER BY risk DESC, category LIMIT 15"""

_CATEGORY_PRIORITY_SQL = f"""
SELECT r.category, CAST(g.goods_gmv AS DOUBLE) AS goods_gmv, r.late_orders, r.bad_lift_pp, r.risk
FROM ({_CATEGORY_RISK_SQL}) r
JOIN (SELECT category, SUM(price) AS goods_gmv FROM order_item_detail
      WHERE order_status NOT IN ('canceled', 'unavailable') AND category IS NOT NULL
      GROUP BY category) g ON g.category = r.category
ORDER BY r.risk DESC, r.category LIMIT 20"""

CATEGORY_PRIORITY_SQL = _CATEGORY_PRIORITY_SQL

CATEGORY_PRIORITY_TOP3_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY risk DESC, category) AS INTEGER) AS rank, *
FROM ({_CATEGORY_PRIORITY_SQL}) p ORDER BY risk DESC, category LIMIT 3"""

CATEGORY_SCORE_GAP_SQL = f"""
SELECT category, orders, ROUND(s1 - s0, 2) AS score_gap
FROM ({_CATEGORY_EXPERIENCE_SQL}) e WHERE orders >= 200
ORDER BY score_gap ASC NULLS LAST, category"""

STATE_DELAY_EXPERIENCE_SQL = f"""
WITH c AS (SELECT customer_state, COUNT(*) AS delivered, COUNT(CASE WHEN is_late = 1 THEN 1 END) AS late,
                  COUNT(CASE WHEN is_late = 0 AND review_score IS NOT NULL THEN 1 END) AS n0,
                  COUNT(CASE WHEN is_late = 0 AND review_score <= 2 THEN 1 END) AS b0,
                  COUNT(CASE WHEN is_late = 1 AND review_score IS NOT NULL THEN 1 END) AS n1,
                  COUNT(CASE WHEN is_late = 1 AND review_score <= 2 THEN 1 END) AS b1
           FROM order_delay GROUP BY customer_state)
SELECT customer_state, delivered, late, {_pct_sql('late', 'delivered')} AS late_pct,
       {_pct_sql('b0', 'n0')} AS on_time_bad_pct, {_pct_sql('b1', 'n1')} AS late_bad_pct,
       CASE WHEN n0 > 0 AND n1 > 0 THEN
         ROUND(CAST(b1 * n0 - b0 * n1 AS DECIMAL(38, 0)) * 100 / CAST(n1 * n0 AS DECIMAL(38, 0)), 2) END AS bad_lift_pp
FROM c ORDER BY customer_state NULLS LAST"""
