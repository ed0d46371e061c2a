"""Core sales reports: monthly sales, top categories, states, payment types, scores.

Scope of each report is stated in its docstring: business orders exclude
canceled / unavailable (and NULL-status) orders; payment and review reports
work at row grain over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import is_business
from orderlens.functions.numeric import count_pct, money, round_half_up, rounded_quotient


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Business orders with item lines per purchase month: orders, goods value, value, mean value."""
    base = facts.filter(is_business(F.col("order_status")) & F.col("goods_gmv").isNotNull())
    agg = base.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("goods_gmv").alias("goods_gmv"),
        F.sum("order_value").alias("order_value"),
    )
    return agg.select(
        "purchase_month",
        "orders",
        money("goods_gmv").alias("goods_gmv"),
        money("order_value").alias("order_value"),
        rounded_quotient(F.col("order_value"), "orders", scale=2).alias("avg_order_value"),
    )


def category_sales_top(orders: DataFrame, category_lines: DataFrame, k: int = 15) -> DataFrame:
    """Top-k English categories by goods value over business orders' item lines.

    ``category_lines`` holds item lines (copies kept) with their translated
    category. Business orders are applied as a semi join, so no order column
    is carried along.
    """
    business = orders.filter(is_business(F.col("order_status"))).select("order_id")
    lines = category_lines.join(business, "order_id", "left_semi")
    agg = lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("goods_gmv"),
        F.count("price").alias("priced"),
    )
    return (
        agg.select(
            "category",
            "orders",
            "items",
            money("goods_gmv").alias("goods_gmv"),
            rounded_quotient(F.col("goods_gmv"), "priced", scale=2).alias("avg_price"),
        )
        .orderBy(F.col("goods_gmv").desc(), F.col("category").asc())
        .limit(k)
    )


def state_sales(facts: DataFrame) -> DataFrame:
    """Business orders per customer state (as stored): orders, real customers, goods value."""
    base = facts.filter(is_business(F.col("order_status")))
    agg = base.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("goods_gmv").alias("goods_gmv"),
        F.count("goods_gmv").alias("valued"),
    )
    return agg.select(
        "customer_state",
        "orders",
        "customers",
        money("goods_gmv").alias("goods_gmv"),
        rounded_quotient(F.col("goods_gmv"), "valued", scale=2).alias("gmv_per_order"),
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per payment type at payment-row grain: rows, distinct orders, total paid, mean installments."""
    agg = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("payment_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    return agg.select(
        "payment_type",
        "payments",
        "orders",
        round_half_up("payment_value").alias("payment_value"),
        round_half_up("avg_installments").alias("avg_installments"),
    ).orderBy(F.col("payment_value").desc(), F.col("payment_type").asc_nulls_last())


def with_share(counts: DataFrame, count_col: str, share_col: str = "share_pct") -> DataFrame:
    """Add ``count * 100 / total`` (2 decimals) to a small per-value count table.

    The total is a window over the whole (already aggregated, bounded) result,
    so the raw table is not scanned again.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, count_pct(F.col(count_col), total))


def score_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per score with percentage share of all review rows."""
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    return with_share(counts, "reviews").orderBy("review_score")
