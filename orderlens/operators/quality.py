"""Data-quality and exploration reports over the raw tables.

Each profile reads its table once: all per-column NULL counts of a table are
one aggregate, unpivoted afterwards, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import count_pct, money
from orderlens.functions.quantiles import exact_quantile
from orderlens.operators.sales import with_share


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _stack_counts(agg: DataFrame, columns: list[str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot a one-row aggregate of per-column counts into (name, value) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select("*", F.expr(f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})")).select(
        name_col, value_col, *[c for c in agg.columns if c not in columns]
    )


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: NULL count and share of rows, only columns with gaps."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
        )
        long = _stack_counts(agg, cols, "column_name", "missing")
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("missing").cast("long").alias("missing"),
                count_pct(F.col("missing"), F.col("__rows")).alias("missing_pct"),
            )
        )
    return _union_all(frames).filter(F.col("missing") > 0).orderBy("table_name", "column_name")


ORDER_STAGE_TIMESTAMPS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def order_timestamp_missing(orders: DataFrame) -> DataFrame:
    """NULL count, total and share of the approval, carrier and delivery timestamps."""
    cols = list(ORDER_STAGE_TIMESTAMPS)
    agg = orders.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
    )
    long = _stack_counts(agg, cols, "column_name", "missing")
    return long.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        "total",
        count_pct("missing", "total").alias("missing_pct"),
    )


def customer_uniqueness(customers: DataFrame) -> DataFrame:
    """Customer records, distinct real persons, and the difference."""
    agg = customers.agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("customer_unique_id").alias("unique_customers")
    )
    return agg.select("records", "unique_customers", (F.col("records") - F.col("unique_customers")).alias("extra_records"))


def order_key_uniqueness(orders: DataFrame) -> DataFrame:
    """Row count against distinct order ids, and whether they agree."""
    agg = orders.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("distinct_orders"))
    return agg.select("rows", "distinct_orders", (F.col("rows") == F.col("distinct_orders")).alias("is_unique"))


def orders_per_customer_record(orders: DataFrame) -> DataFrame:
    """Histogram of orders per per-order customer record id (shows it cannot measure repurchase)."""
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return per.groupBy("order_count").agg(F.count(F.lit(1)).alias("customer_records")).orderBy("order_count")


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status (exact; NULL its own row) with share of all orders."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return with_share(counts, "orders").orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())


def price_sanity(items: DataFrame) -> DataFrame:
    """Lines with a non-positive price and the highest price."""
    return items.agg(
        F.count(F.when(F.col("price") <= 0, 1)).alias("non_positive_lines"),
        money(F.max("price")).alias("max_price"),
    )


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per score (copies included; NULL its own row)."""
    return reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews")).orderBy("review_score")


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """All orders per purchase month, any status."""
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")
    return orders.groupBy(month).agg(F.count(F.lit(1)).alias("orders")).orderBy("purchase_month")


def _histogram(items: DataFrame, cut: DataFrame, bins: int) -> DataFrame:
    """Equal-width bins of prices in (0, cut); ``cut`` is a one-row frame with column ``cut``.

    Bin ids 0..bins-1 are generated by ``range`` (bins rows, a parameter), so
    every bin is listed even when empty. Bin edges use the double prices of
    the kept range; the top value falls into the last bin.
    """
    spark = items.sparkSession
    price = F.col("price").cast("double")
    kept = items.select(price.alias("p")).crossJoin(F.broadcast(cut)).filter(
        (F.col("p") > 0) & (F.col("p") < F.col("cut"))
    )
    stats = kept.agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count(F.lit(1)).alias("n"),
                     F.first("cut").alias("cut")).filter(F.col("n") > 0)
    stats = stats.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("start"),
        F.when(F.col("lo") == F.col("hi"), F.lit(1.0) / bins).otherwise(
            (F.col("hi") - F.col("lo")) / bins).alias("width"),
        "cut",
    )
    # One-row parameter frame: broadcasting it is bounded by construction.
    binned = kept.select("p").crossJoin(F.broadcast(stats)).select(
        F.least(F.floor((F.col("p") - F.col("start")) / F.col("width")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("start") + F.col("bin") * F.col("width")).alias("low"),
            (F.col("start") + (F.col("bin") + 1) * F.col("width")).alias("high"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            "cut",
        )
        .orderBy("bin")
    )


def price_histogram(items: DataFrame, quantile: float = 0.99, bins: int = 50) -> DataFrame:
    """Equal-width histogram of positive prices below the exact price quantile.

    The cut is the exactly interpolated quantile over all lines (copies and
    zero prices included), found in two distributed passes.
    """
    cut = exact_quantile(items, "price", quantile, alias="cut")
    return _histogram(items, cut, bins).drop("cut")


def price_histogram_approx(
    items: DataFrame, quantile: float = 0.99, bins: int = 50, accuracy: int = 100_000
) -> DataFrame:
    """As :func:`price_histogram` with the cut from ``percentile_approx`` (constant memory).

    ``accuracy`` 100,000 keeps the rank error under n / 100,000, inside the
    0.1% the report allows; the cut is always a price of some line.
    """
    cut = items.agg(
        F.percentile_approx(F.col("price").cast("double"), quantile, accuracy).alias("cut")
    )
    return _histogram(items, cut, bins)


def payment_type_share_collapsed(payments: DataFrame, min_share: float = 0.03) -> DataFrame:
    """Payment rows per type, types under ``min_share`` of all rows merged into 'other'."""
    counts = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))
    total = F.sum("payments").over(Window.partitionBy())
    # ``counts`` has one row per payment type, a small domain.
    tagged = counts.withColumn("total", total).withColumn(
        "minor", F.col("payments") < F.lit(min_share) * F.col("total")
    )
    major = tagged.filter(~F.col("minor")).select("payment_type", "payments", "total")
    minor = (
        tagged.filter(F.col("minor"))
        .groupBy()
        .agg(F.sum("payments").alias("payments"), F.max("total").alias("total"))
        .filter(F.col("payments") > 0)
        .select(F.lit("other").alias("payment_type"), "payments", "total")
    )
    # A real type named 'other' that is not minor keeps its own row.
    merged = major.unionByName(minor)
    return merged.select(
        "payment_type",
        F.col("payments").cast("long").alias("payments"),
        count_pct("payments", "total").alias("share_pct"),
    ).orderBy(F.col("payments").desc(), F.col("payment_type").asc_nulls_last())


def top_states(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customer states (as stored) with most orders; orders without a customer drop out."""
    joined = orders.select("customer_id").join(customers.select("customer_id", "customer_state"), "customer_id")
    return (
        joined.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("customer_state").asc_nulls_last())
        .limit(k)
    )


def top_categories(category_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k English categories with most item lines (copies and orphan orders included)."""
    return (
        category_lines.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("category").asc())
        .limit(k)
    )


def order_time_span(orders: DataFrame) -> DataFrame:
    """First and last purchase time and the calendar days between them."""
    agg = orders.agg(
        F.min("order_purchase_timestamp").alias("first_order"), F.max("order_purchase_timestamp").alias("last_order")
    )
    return agg.select("first_order", "last_order", F.datediff("last_order", "first_order").alias("days_span"))


def referential_orphans(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Distinct dangling keys of four relations, via anti joins on distinct keys."""

    def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
        keys = child.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
        dangling = keys.join(parent.select(F.col(parent_key).alias("k")), "k", "left_anti")
        return dangling.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")

    return _union_all([
        orphans(items, "order_id", orders, "order_id", "items_to_orders"),
        orphans(payments, "order_id", orders, "order_id", "payments_to_orders"),
        orphans(items, "product_id", products, "product_id", "items_to_products"),
        orphans(orders, "customer_id", customers, "customer_id", "orders_to_customers"),
    ])


def referential_verdict(orphans: DataFrame) -> DataFrame:
    """One row: total orphans over the checks and whether it is zero."""
    agg = orphans.agg(F.coalesce(F.sum("orphans"), F.lit(0)).cast("long").alias("total_orphans"))
    return agg.select("total_orphans", (F.col("total_orphans") == 0).alias("passed"))


# Full microsecond precision for timestamps in JSON (the default keeps milliseconds).
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def table_preview(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """First n rows of each table sorted by all columns (NULL first), as JSON objects.

    Each table is a distributed top-n (``TakeOrderedAndProject``), never a
    full sort; NULL fields are left out of the JSON.
    """
    frames = []
    for name, df in tables.items():
        order = [F.col(c).asc_nulls_first() for c in df.columns]
        top = df.orderBy(*order).limit(n)
        rank = F.row_number().over(Window.orderBy(*order))
        frames.append(
            top.select(
                F.lit(name).alias("table_name"),
                rank.cast("int").alias("row_no"),
                F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("row_json"),
            )
        )
    return _union_all(frames)


def _pct_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN (({num}) * 20000 + ({den})) // (2 * ({den})) / 100.0 END"


ORDER_TIMESTAMP_MISSING_SQL = f"""
WITH c AS (SELECT COUNT(*) AS total, COUNT(*) - COUNT(order_approved_at) AS a,
                  COUNT(*) - COUNT(order_delivered_carrier_date) AS b,
                  COUNT(*) - COUNT(order_delivered_customer_date) AS d FROM shop_orders),
l AS (SELECT 'order_approved_at' AS column_name, a AS missing, total FROM c
      UNION ALL SELECT 'order_delivered_carrier_date', b, total FROM c
      UNION ALL SELECT 'order_delivered_customer_date', d, total FROM c)
SELECT column_name, missing, total, {_pct_sql('missing', 'total')} AS missing_pct FROM l"""

CUSTOMER_UNIQUENESS_SQL = """
SELECT COUNT(*) AS records, COUNT(DISTINCT customer_unique_id) AS unique_customers,
       COUNT(*) - COUNT(DISTINCT customer_unique_id) AS extra_records FROM order_customers"""

ORDER_KEY_UNIQUENESS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT order_id) AS distinct_orders,
       COUNT(*) = COUNT(DISTINCT order_id) AS is_unique FROM shop_orders"""

ORDERS_PER_CUSTOMER_RECORD_SQL = """
SELECT order_count, COUNT(*) AS customer_records
FROM (SELECT customer_id, COUNT(*) AS order_count FROM shop_orders GROUP BY customer_id) t
GROUP BY order_count ORDER BY order_count"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, COUNT(*) AS orders,
       {_pct_sql('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS share_pct
FROM shop_orders GROUP BY order_status"""

PRICE_SANITY_SQL = """
SELECT COUNT(CASE WHEN price <= 0 THEN 1 END) AS non_positive_lines, CAST(MAX(price) AS DOUBLE) AS max_price
FROM order_items"""

REVIEW_SCORE_COUNTS_SQL = """
SELECT review_score, COUNT(*) AS reviews FROM order_reviews GROUP BY review_score ORDER BY review_score"""

MONTHLY_ORDER_COUNTS_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, COUNT(*) AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1"""

PRICE_HISTOGRAM_SQL = """
WITH c AS (SELECT quantile_cont(CAST(price AS DOUBLE), 0.99) AS cut FROM order_items),
k AS (SELECT CAST(price AS DOUBLE) AS p FROM order_items, c WHERE price > 0 AND CAST(price AS DOUBLE) < cut),
s AS (SELECT CASE WHEN MIN(p) = MAX(p) THEN MIN(p) - 0.5 ELSE MIN(p) END AS start,
             CASE WHEN MIN(p) = MAX(p) THEN 1.0 / 50 ELSE (MAX(p) - MIN(p)) / 50 END AS width
      FROM k HAVING COUNT(*) > 0),
b AS (SELECT CAST(LEAST(FLOOR((p - start) / width), 49) AS INTEGER) AS bin FROM k, s),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT g.bin, start + g.bin * width AS low, start + (g.bin + 1) * width AS high,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS rows
FROM g, s ORDER BY g.bin"""

PAYMENT_TYPE_SHARE_COLLAPSED_SQL = f"""
WITH c AS (SELECT payment_type, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM order_payments GROUP BY payment_type),
m AS (SELECT CASE WHEN n < 0.03 * total THEN 'other' ELSE payment_type END AS payment_type, n, total,
             n < 0.03 * total AS minor FROM c)
SELECT payment_type, SUM(n) AS payments, {_pct_sql('SUM(n)', 'MAX(total)')} AS share_pct
FROM m GROUP BY payment_type, minor"""

TOP_STATES_SQL = """
SELECT c.customer_state, COUNT(*) AS orders
FROM shop_orders o JOIN order_customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_state ORDER BY orders DESC, c.customer_state ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_SQL = """
SELECT t.product_category_name_english AS category, COUNT(*) AS lines
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN category_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1 ORDER BY lines DESC, category LIMIT 10"""

ORDER_TIME_SPAN_SQL = """
SELECT MIN(order_purchase_timestamp) AS first_order, MAX(order_purchase_timestamp) AS last_order,
       CAST(CAST(MAX(order_purchase_timestamp) AS DATE) - CAST(MIN(order_purchase_timestamp) AS DATE) AS INTEGER) AS days_span
FROM shop_orders"""

REFERENTIAL_ORPHANS_SQL = """
SELECT 'items_to_orders' AS check_name, COUNT(DISTINCT i.order_id) AS orphans
FROM order_items i WHERE i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'payments_to_orders', COUNT(DISTINCT p.order_id)
FROM order_payments p WHERE p.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'items_to_products', COUNT(DISTINCT i.product_id)
FROM order_items i WHERE i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'orders_to_customers', COUNT(DISTINCT o.customer_id)
FROM shop_orders o WHERE o.customer_id NOT IN (SELECT customer_id FROM order_customers WHERE customer_id IS NOT NULL)"""

REFERENTIAL_VERDICT_SQL = f"""
SELECT CAST(SUM(orphans) AS BIGINT) AS total_orphans, SUM(orphans) = 0 AS passed
FROM ({REFERENTIAL_ORPHANS_SQL}) o"""
