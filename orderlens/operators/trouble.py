"""Early signs of delivery trouble: how many orders wait each day, and where more promises are missed than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import EXCLUDED_STATUSES
from orderlens.functions.numeric import count_pct

BASE_WEEKS = 8


def _not_called_off(status: Column) -> Column:
    return status.isNull() | ~status.isin(*EXCLUDED_STATUSES)


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders placed, and those that wait at its end for the seller, the carrier or past their promise.

    Canceled and unavailable orders are left out. An order waits from its
    purchase day to the day before it arrives; ``late_pct`` follows the orders
    placed that day to their delivery. Each order becomes a few changes of the
    counts, which are added up per day before the shuffle, so only one row per
    calendar day is left to be summed up in order.
    """
    bought, arrived, carrier, promised = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_delivered_customer_date", "order_delivered_carrier_date", "order_estimated_delivery_date"))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")

    def from_purchase_on(day: Column) -> Column:
        """The day, or the purchase day if that is later; NULL stays NULL, which greatest() alone would skip."""
        return F.when(day.isNotNull(), F.greatest(bought, day))

    kept = orders.where(_not_called_off(F.col("order_status")) & F.col("order_purchase_timestamp").isNotNull()).select(
        bought.alias("bought"), from_purchase_on(arrived).alias("closed"), from_purchase_on(F.least(arrived, carrier)).alias("handed"),
        from_purchase_on(promised).alias("due"), arrived.isNotNull().cast("int").alias("delivered"),
        F.coalesce(late, F.lit(False)).cast("int").alias("late"))

    counts = ("placed", "delivered", "late", "open", "to_hand_over", "overdue")

    def change(day: Column, **values: Column | int) -> Column:
        """One change of the counts; a day that never comes is NULL and dropped."""
        return F.struct(day.alias("day"), *(F.lit(values.get(c, 0)).cast("long").alias(c) for c in counts))

    overdue = F.col("closed").isNull() | (F.col("due") < F.col("closed"))
    changes = F.array(
        change(F.col("bought"), placed=1, delivered=F.col("delivered"), late=F.col("late"), open=1, to_hand_over=1),
        change(F.col("closed"), open=-1),
        change(F.col("handed"), to_hand_over=-1),
        change(F.when(overdue, F.col("due")), overdue=1),
        change(F.when(overdue & F.col("due").isNotNull(), F.col("closed")), overdue=-1),
    )
    per_day = kept.select(F.inline(changes)).where("day IS NOT NULL").groupBy("day").agg(*(F.sum(c).alias(c) for c in counts))
    span = kept.agg(F.min("bought").alias("first"), F.max("bought").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    running = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("open", "to_hand_over", "overdue")}
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("placed", F.lit(0)).alias("placed"), running["to_hand_over"].alias("to_hand_over"),
        (running["open"] - running["to_hand_over"]).alias("in_transit"), running["overdue"].alias("overdue"),
        count_pct("late", "delivered").alias("late_pct"))


def missed_promise_watch(orders: DataFrame, customers: DataFrame, base_weeks: int = BASE_WEEKS) -> DataFrame:
    """Per week and customer state: promised dates missed, and the z value of their share against the weeks before.

    A promise counts in the week, from Monday, that holds its date. It is missed
    if the order came later or never; canceled and unavailable orders do not
    count. Only weeks that were over at the latest purchase are shown. ``z`` is
    NULL without orders in the weeks before, or if all or none were missed.
    """
    promised = F.col("order_estimated_delivery_date")
    week = F.to_date(F.date_trunc("week", promised))
    in_time = F.coalesce(F.col("order_delivered_customer_date") <= promised, F.lit(False))
    latest = orders.agg(F.max("order_purchase_timestamp")).scalar()
    weekly = (
        orders.where(_not_called_off(F.col("order_status")) & (F.date_add(week, 7) <= latest))
        .select("customer_id", week.alias("week"), (~in_time).cast("long").alias("missed"))
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("week", "customer_state").agg(F.count(F.lit(1)).alias("due"), F.sum("missed").alias("missed"))
    )
    # One row per week and state by now.
    before = Window.partitionBy("customer_state").orderBy(F.unix_date("week")).rangeBetween(-7 * base_weeks, -7)
    watched = weekly.select(
        "*", F.coalesce(F.sum("due").over(before), F.lit(0)).alias("base_due"), F.coalesce(F.sum("missed").over(before), F.lit(0)).alias("base_missed"))
    due, missed, base_due, base_missed = (F.col(c).cast("double") for c in ("due", "missed", "base_due", "base_missed"))
    both = (missed + base_missed) / (due + base_due)
    comparable = (F.col("base_due") > 0) & (both > 0) & (both < 1)
    z = F.when(comparable, (missed / due - base_missed / F.when(comparable, base_due)) / F.sqrt(
        both * (1 - both) * (1 / due + 1 / F.when(comparable, base_due))))
    return watched.select("week", "customer_state", "due", "missed", "base_due", "base_missed", F.round(z, 4).alias("z"))


DAILY_OPEN_ORDERS_SQL = """
WITH o AS (SELECT order_purchase_timestamp AS bought, order_delivered_carrier_date AS carrier, order_delivered_customer_date AS arrived,
                  order_estimated_delivery_date AS promised
           FROM shop_orders WHERE COALESCE(order_status NOT IN ('canceled', 'unavailable'), TRUE)),
days AS (SELECT CAST(UNNEST(generate_series(MIN(CAST(bought AS DATE)), MAX(CAST(bought AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
w AS (SELECT d.day, o.*, d.day + INTERVAL 1 DAY AS day_end, COALESCE(arrived >= d.day + INTERVAL 1 DAY, TRUE) AS is_open
      FROM days d JOIN o ON o.bought < d.day + INTERVAL 1 DAY)
SELECT day, COUNT(CASE WHEN bought >= day THEN 1 END) AS placed,
       COUNT(CASE WHEN is_open AND COALESCE(carrier >= day_end, TRUE) THEN 1 END) AS to_hand_over,
       COUNT(CASE WHEN is_open AND carrier < day_end THEN 1 END) AS in_transit,
       COUNT(CASE WHEN is_open AND promised < day_end THEN 1 END) AS overdue,
       ROUND(COUNT(CASE WHEN bought >= day AND arrived > promised THEN 1 END) * 100.0
             / NULLIF(COUNT(CASE WHEN bought >= day THEN arrived END), 0), 2) AS late_pct
FROM w GROUP BY day"""

MISSED_PROMISE_WATCH_SQL = """
WITH d AS (SELECT CAST(date_trunc('week', order_estimated_delivery_date) AS DATE) AS week, c.customer_state,
                  COUNT(*) AS due, COUNT(*) - COUNT(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 END) AS missed
           FROM shop_orders o LEFT JOIN order_customers c ON c.customer_id = o.customer_id
           WHERE COALESCE(order_status NOT IN ('canceled', 'unavailable'), TRUE) GROUP BY ALL),
b AS (SELECT d.week, d.customer_state, d.due, d.missed, COALESCE(SUM(p.due), 0)::BIGINT AS base_due, COALESCE(SUM(p.missed), 0)::BIGINT AS base_missed
      FROM d LEFT JOIN d p ON p.customer_state IS NOT DISTINCT FROM d.customer_state AND p.week < d.week AND p.week >= d.week - 56
      WHERE d.week + 7 <= (SELECT MAX(order_purchase_timestamp) FROM shop_orders) GROUP BY ALL),
s AS (SELECT *, (missed + base_missed) / (due + base_due)::DOUBLE AS p FROM b)
SELECT week, customer_state, due, missed, base_due, base_missed,
       CASE WHEN base_due > 0 AND p > 0 AND p < 1
            THEN ROUND((missed / due::DOUBLE - base_missed / base_due::DOUBLE) / sqrt(p * (1 - p) * (1.0::DOUBLE / due + 1.0::DOUBLE / base_due)), 4) END AS z
FROM s"""
