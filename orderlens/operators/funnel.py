"""Fulfilment funnel reports over all orders (any status).

Stages are counted from timestamp presence, each on its own, so a later stage
may include orders that lack an earlier timestamp. Reviews are not a funnel
stage: undelivered orders can be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import count_pct

STAGES = ("created", "approved", "shipped", "delivered")


def _stage_counts(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("created"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("shipped"),
        F.count("order_delivered_customer_date").alias("delivered"),
    )


def fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """One row: stage counts, approval % of created, ship and deliver % of approved."""
    return _stage_counts(orders).select(
        *STAGES,
        count_pct("approved", "created").alias("approval_pct"),
        count_pct("shipped", "approved").alias("ship_pct"),
        count_pct("delivered", "approved").alias("deliver_pct"),
    )


def funnel_stage_retention(orders: DataFrame) -> DataFrame:
    """Funnel in long form: orders per stage, loss against the previous stage, % of created.

    The one-row count aggregate is unpivoted with ``stack``; the previous
    stage is a column of the same row, so no window is needed.
    """
    counts = _stage_counts(orders)
    rows = ", ".join(
        f"{i + 1}, '{stage}', {stage}, {STAGES[i - 1] if i else stage}" for i, stage in enumerate(STAGES)
    )
    long = counts.select(
        "created",
        F.expr(f"stack({len(STAGES)}, {rows}) AS (stage_no, stage, orders, previous)"),
    )
    return long.select(
        F.col("stage_no").cast("int").alias("stage_no"),
        "stage",
        F.col("orders").cast("long").alias("orders"),
        (F.col("previous") - F.col("orders")).cast("long").alias("loss"),
        count_pct("orders", "created").alias("retention_pct"),
    )


def review_coverage(facts: DataFrame) -> DataFrame:
    """Delivered orders (any status), how many carry a review score, and the share."""
    delivered = facts.filter(F.col("order_delivered_customer_date").isNotNull())
    counts = delivered.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count("review_score").alias("reviewed"),
    )
    return counts.select("delivered", "reviewed", count_pct("reviewed", "delivered").alias("coverage_pct"))


def monthly_fulfilment(orders: DataFrame) -> DataFrame:
    """Per purchase month: created orders and % approved, shipped, delivered of created."""
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")
    counts = orders.groupBy(month).agg(
        F.count(F.lit(1)).alias("created"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("shipped"),
        F.count("order_delivered_customer_date").alias("delivered"),
    )
    return counts.select(
        "purchase_month",
        "created",
        count_pct("approved", "created").alias("approval_pct"),
        count_pct("shipped", "created").alias("ship_pct"),
        count_pct("delivered", "created").alias("deliver_pct"),
    ).orderBy("purchase_month")


def _pct_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN (({num}) * 20000 + ({den})) // (2 * ({den})) / 100.0 END"


FULFILMENT_FUNNEL_SQL = f"""
WITH c AS (SELECT COUNT(*) AS created, COUNT(order_approved_at) AS approved,
                  COUNT(order_delivered_carrier_date) AS shipped,
                  COUNT(order_delivered_customer_date) AS delivered FROM shop_orders)
SELECT created, approved, shipped, delivered,
       {_pct_sql('approved', 'created')} AS approval_pct,
       {_pct_sql('shipped', 'approved')} AS ship_pct,
       {_pct_sql('delivered', 'approved')} AS deliver_pct
FROM c"""

FUNNEL_STAGE_RETENTION_SQL = f"""
WITH c AS (SELECT COUNT(*) AS created, COUNT(order_approved_at) AS approved,
                  COUNT(order_delivered_carrier_date) AS shipped,
                  COUNT(order_delivered_customer_date) AS delivered FROM shop_orders),
s AS (SELECT 1 AS stage_no, 'created' AS stage, created AS orders, created AS created FROM c
      UNION ALL SELECT 2, 'approved', approved, created FROM c
      UNION ALL SELECT 3, 'shipped', shipped, created FROM c
      UNION ALL SELECT 4, 'delivered', delivered, created FROM c)
SELECT stage_no, stage, orders,
       COALESCE(LAG(orders) OVER (ORDER BY stage_no) - orders, 0) AS loss,
       {_pct_sql('orders', 'created')} AS retention_pct
FROM s ORDER BY stage_no"""

REVIEW_COVERAGE_SQL = f"""
WITH c AS (SELECT COUNT(*) AS delivered, COUNT(review_score) AS reviewed
           FROM order_facts WHERE order_delivered_customer_date IS NOT NULL)
SELECT delivered, reviewed, {_pct_sql('reviewed', 'delivered')} AS coverage_pct FROM c"""

MONTHLY_FULFILMENT_SQL = f"""
WITH c AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, COUNT(*) AS created,
                  COUNT(order_approved_at) AS approved, COUNT(order_delivered_carrier_date) AS shipped,
                  COUNT(order_delivered_customer_date) AS delivered
           FROM shop_orders GROUP BY 1)
SELECT purchase_month, created, {_pct_sql('approved', 'created')} AS approval_pct,
       {_pct_sql('shipped', 'created')} AS ship_pct, {_pct_sql('delivered', 'created')} AS deliver_pct
FROM c ORDER BY purchase_month"""
