"""Delivery promises: what each lane would need, which orders are overdue, and where late orders lose their time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import EXCLUDED_STATUSES, is_bad
from orderlens.functions.numeric import count_pct, money, rounded_quotient
from orderlens.operators.sellers import order_lanes

TARGET_PCT = 95

#: Days past the promise from which customers are told, and from which staff takes over.
NOTIFY_DAYS, MANUAL_DAYS = 3, 6
DEFAULT_AS_OF = datetime(2018, 8, 1)


def needed_promise_days(delivered: Column, purchased: Column) -> Column:
    """Whole days after the purchase date at whose start an order had arrived, at least 0."""
    days = F.datediff(delivered, purchased)
    after_midnight = (delivered > F.date_trunc("day", delivered)).cast("int")
    return F.greatest(days + after_midnight, F.lit(0))


def promise_days_by_lane(items: DataFrame, delay: DataFrame, sellers: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Per lane from seller state to customer state: the promise that ``target`` percent of its orders would have met.

    A delivered order counts once in each lane it travels. ``needed_days`` is an
    exact order statistic: orders are counted per lane and needed days first, so
    only a lane's distinct numbers of days are sorted, however many orders it has.
    """
    need = needed_promise_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    orders = delay.select("order_id", "customer_state", "estimated_delivery_days", "is_late", need.alias("need"))
    lane = ["seller_state", "customer_state"]
    per_day = order_lanes(items, sellers).join(orders, "order_id").groupBy(*lane, "need").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("estimated_delivery_days").alias("promised"),
        F.count(F.when(F.col("is_late") == 0, 1)).alias("on_time"),
    )
    by_lane = Window.partitionBy(*lane)
    reached = per_day.withColumns({"met": F.sum("orders").over(by_lane.orderBy("need")), "total": F.sum("orders").over(by_lane)})
    enough = F.lit(100) * F.col("met") >= F.lit(target) * F.col("total")
    needed = F.min(F.when(enough, F.col("need"))) if target > 0 else F.lit(0)
    return reached.groupBy(*lane).agg(
        F.sum("orders").alias("delivered"), F.sum("promised").alias("promised"), F.sum("on_time").alias("on_time"), needed.cast("int").alias("needed_days"),
    ).select(
        *lane, "delivered", rounded_quotient(F.col("promised").cast("decimal(38,0)"), "delivered").alias("promised_days"),
        count_pct("on_time", "delivered").alias("on_time_pct"), "needed_days")


def overdue_order_queue(orders: DataFrame, customers: DataFrame, items: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open orders at least three days past their promised date at ``as_of``, with what to do about each.

    An order is open if it was purchased by then, had not arrived and is neither
    canceled nor unavailable. Customer and value are NULL where the order has no
    customer record or no lines.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    arrived, status = F.col("order_delivered_customer_date"), F.col("order_status")
    overdue = F.datediff(at, F.col("order_estimated_delivery_date"))
    queue = orders.where(
        (F.col("order_purchase_timestamp") <= at) & (arrived.isNull() | (arrived > at))
        & (status.isNull() | ~status.isin(*EXCLUDED_STATUSES)) & (overdue >= NOTIFY_DAYS)
    ).select("order_id", "customer_id", overdue.cast("int").alias("days_overdue"))
    # The queue is a small part of all orders; their lines are picked before they are added up.
    value = items.join(queue.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("order_value"))
    return (
        queue.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left").join(value, "order_id", "left")
        .select("order_id", "customer_unique_id", "customer_state", money("order_value").alias("order_value"), "days_overdue",
                F.when(F.col("days_overdue") < MANUAL_DAYS, "notify").otherwise("manual").alias("action"))
    )


def _days_between(start: str, end: str) -> Column:
    """Elapsed days with their fraction."""
    return F.expr(f"cast(cast({end} - {start} as interval second) as decimal(24, 6))").cast("double") / 86400


def delivery_stage_breakdown(delay: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders by whether the seller handed them over in time: lateness, bad reviews and mean days per stage.

    The seller's time is up at the latest ``shipping_limit_date`` of the order's
    lines. Orders without a carrier time or without lines are ``unknown``.
    """
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    carrier = F.col("order_delivered_carrier_date")
    handover = F.when(carrier.isNull() | F.col("limit").isNull(), "unknown").when(carrier > F.col("limit"), "late").otherwise("on_time")
    stages = {
        "approval_days": _days_between("order_purchase_timestamp", "order_approved_at"),
        "handover_days": _days_between("order_approved_at", "order_delivered_carrier_date"),
        "transit_days": _days_between("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    counts = delay.join(limits, "order_id", "left").groupBy(handover.alias("handover")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("is_late") == 1, 1)).alias("late"),
        F.count("review_score").alias("reviewed"),
        F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad"),
        *(F.avg(days).alias(name) for name, days in stages.items()),
    )
    # At most three rows, so one task sees them all.
    late_total = F.sum("late").over(Window.partitionBy())
    return counts.withColumn("late_total", late_total).select(
        "handover", "delivered", "late", count_pct("late", "delivered").alias("late_pct"),
        count_pct("late", "late_total").alias("late_share_pct"), count_pct("bad", "reviewed").alias("bad_pct"), *stages)


PROMISE_DAYS_BY_LANE_SQL = """
WITH lanes AS (SELECT DISTINCT i.order_id, s.seller_state FROM order_items i LEFT JOIN sellers s ON s.seller_id = i.seller_id),
o AS (SELECT l.seller_state, d.customer_state, d.is_late, d.estimated_delivery_days AS promised,
             GREATEST(0, date_diff('day', CAST(d.order_purchase_timestamp AS DATE), CAST(d.order_delivered_customer_date AS DATE))
               + CASE WHEN CAST(d.order_delivered_customer_date AS TIME) > TIME '00:00:00' THEN 1 ELSE 0 END) AS need
      FROM lanes l JOIN order_delay d ON d.order_id = l.order_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_state, customer_state ORDER BY need) AS k,
             COUNT(*) OVER (PARTITION BY seller_state, customer_state) AS n FROM o)
SELECT seller_state, customer_state, COUNT(*) AS delivered, ROUND(SUM(promised)::DECIMAL(18, 0) / COUNT(*), 2) AS promised_days,
       (COUNT(CASE WHEN is_late = 0 THEN 1 END) * 20000 + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS on_time_pct,
       CAST(MIN(CASE WHEN 100 * k >= 95 * n THEN need END) AS INTEGER) AS needed_days
FROM r GROUP BY ALL"""

OVERDUE_ORDER_QUEUE_SQL = """
SELECT o.order_id, c.customer_unique_id, c.customer_state,
       (SELECT CAST(SUM(price + freight_value) AS DOUBLE) FROM order_items i WHERE i.order_id = o.order_id) AS order_value,
       CAST(DATE '2018-08-01' - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS days_overdue,
       CASE WHEN DATE '2018-08-01' - CAST(o.order_estimated_delivery_date AS DATE) <= 5 THEN 'notify' ELSE 'manual' END AS action
FROM shop_orders o LEFT JOIN order_customers c ON c.customer_id = o.customer_id
WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-08-01' AND COALESCE(o.order_delivered_customer_date > TIMESTAMP '2018-08-01', TRUE)
  AND COALESCE(o.order_status NOT IN ('canceled', 'unavailable'), TRUE)
  AND DATE '2018-08-01' - CAST(o.order_estimated_delivery_date AS DATE) >= 3"""

DELIVERY_STAGE_BREAKDOWN_SQL = """
WITH l AS (SELECT order_id, MAX(shipping_limit_date) AS upto FROM order_items GROUP BY order_id),
d AS (SELECT d.*, CASE WHEN d.order_delivered_carrier_date > l.upto THEN 'late' WHEN d.order_delivered_carrier_date <= l.upto THEN 'on_time'
                       ELSE 'unknown' END AS handover
      FROM order_delay d LEFT JOIN l ON l.order_id = d.order_id)
SELECT handover, COUNT(*) AS delivered, SUM(is_late)::BIGINT AS late, ROUND(SUM(is_late) * 100.0 / COUNT(*), 2) AS late_pct,
       ROUND(SUM(is_late) * 100.0 / NULLIF((SELECT SUM(is_late) FROM d), 0), 2) AS late_share_pct,
       ROUND(COUNT(CASE WHEN review_score <= 2 THEN 1 END) * 100.0 / NULLIF(COUNT(review_score), 0), 2) AS bad_pct,
       AVG(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 86400e6 AS approval_days,
       AVG(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6 AS handover_days,
       AVG(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400e6 AS transit_days
FROM d GROUP BY handover"""
