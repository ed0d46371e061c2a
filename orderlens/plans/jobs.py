"""Batch jobs that write outputs: raw load, model build, BI exports, the
statistics summary, the dashboard document, the analysis query packs and the
count validation.

Every job takes the folder of raw tables and an output folder; when no output
folder is given, a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``) is used. Writes go through Spark's file commit
protocol, so a job that loses executors recomputes the lost partitions and a
half-written folder is never marked complete. Jobs return what they wrote,
read back with the written schema.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.flags import bad_flag, stage_flag
from orderlens.functions.normal import p_value_text
from orderlens.functions.numeric import decimals_to_double, round_half_up
from orderlens.functions.states import country, state_name
from orderlens.operators import customers as cust
from orderlens.operators import dashboard as dash
from orderlens.operators import delay as dl
from orderlens.operators import funnel as fn
from orderlens.operators import sales
from orderlens.operators import stats
from orderlens.operators.late_risk import DEFAULT_CUT, LateRisk, late_delivery_risk
from orderlens.operators.model import ModelLayer
from orderlens.plans.catalog import model_layer
from orderlens.session import new_run_dir
from orderlens.sources import raw as raw_sources
from orderlens.sources.csv_files import read_csv, write_csv


class ValidationError(AssertionError):
    """Raised when checked counts differ from their expected values."""


# ---- raw load and model build ---------------------------------------------------

def load_raw_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the nine raw tables below ``target`` and report rows per stored table."""
    target = target or new_run_dir(spark, "raw-tables")
    return raw_sources.load_raw_tables(spark, root, target)


def load_raw_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the nine raw tables from header CSV files, build the order model on them, and return the stored reviews.

    Tables go to ``target`` and replace earlier ones, the model to
    ``<target>/model``. Reports run on ``target`` as on any folder of raw tables.
    """
    target = target or new_run_dir(spark, "raw-tables")
    raw_sources.load_raw_tables(spark, root, target, "csv")
    store_model(spark, target, f"{target}/model")
    return raw_sources.read_table(spark, target, "order_reviews", "parquet")


@dataclass
class StoredModel:
    """Paths of the stored model tables and the model layer read from them."""

    facts_path: str
    category_path: str
    layer: ModelLayer


def store_model(spark: SparkSession, root: str, target: str) -> StoredModel:
    """Write ``order_facts`` (partitioned by purchase month) and ``order_category``.

    Later reports read the stored tables, so the order-grain joins run once.
    The remaining model tables are registered as temporary views over them:
    business_orders, order_items_agg, order_payments_agg, order_reviews_agg,
    order_delivery, order_delay, order_item_detail, order_facts, order_category.
    """
    layer = model_layer(spark, root)
    facts_path, category_path = f"{target}/order_facts", f"{target}/order_category"
    # A rebuild replaces all months. Rows of a month meet, so that it gets few files; adaptive execution splits large months.
    by_month = layer.facts.hint("rebalance", "purchase_month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("purchase_month").parquet(facts_path)
    layer.category.write.mode("overwrite").parquet(category_path)
    stored = ModelLayer(
        layer.raw,
        facts=spark.read.parquet(facts_path).select(*layer.facts.columns),
        category=spark.read.parquet(category_path),
    )
    views = {
        "business_orders": stored.business_orders,
        "order_items_agg": stored.items_agg,
        "order_payments_agg": stored.payments_agg,
        "order_reviews_agg": stored.reviews_agg,
        "order_category": stored.category,
        "order_facts": stored.facts,
        "order_delivery": stored.delivery,
        "order_delay": stored.delay,
        "order_item_detail": stored.item_detail,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return StoredModel(facts_path, category_path, stored)


def model_counts(facts: DataFrame) -> DataFrame:
    """Verification counts of the model layer from the order facts alone.

    Item-detail rows are each order's line count, or 1 for an order without
    lines, so they are counted without building the item-grain join.
    """
    return facts.agg(
        F.count(F.lit(1)).alias("order_facts_rows"),
        F.count("order_delivered_customer_date").alias("order_delay_rows"),
        F.coalesce(F.sum(F.coalesce(F.col("item_count"), F.lit(1))), F.lit(0)).cast("long").alias("item_detail_rows"),
        F.count(F.when(F.col("customer_unique_id").isNull(), 1)).alias("orders_without_customer"),
    )


def build_model_layer(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and store the model layer, then report its verification counts."""
    stored = store_model(spark, root, target or new_run_dir(spark, "model"))
    return model_counts(stored.layer.facts)


# ---- BI exports ----------------------------------------------------------------

def _write_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def order_facts_export(facts: DataFrame) -> DataFrame:
    """The order-grain BI table: facts with state name, country, bad and stage flags."""
    score = F.col("review_score")
    out = facts.select(
        "order_id", "customer_unique_id", "customer_state",
        state_name(F.col("customer_state")).alias("state_name"),
        country().alias("country"),
        "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        "purchase_month", "item_count", "product_count", "goods_gmv", "freight_total", "order_value",
        "payment_count", "payment_total", "max_installments", "review_score", "review_count",
        "actual_delivery_days", "estimated_delivery_days", "delay_days", "is_late",
        bad_flag(score).alias("is_bad"),
        stage_flag(F.col("order_approved_at")).alias("is_approved"),
        stage_flag(F.col("order_delivered_carrier_date")).alias("is_shipped"),
        stage_flag(F.col("order_delivered_customer_date")).alias("is_delivered"),
    )
    return decimals_to_double(out)


def order_category_export(facts: DataFrame, amounts: DataFrame) -> DataFrame:
    """The order-by-category BI table: category amounts per order with order attributes."""
    order_cols = facts.select("order_id", "customer_state", "purchase_month", "review_score", "is_late", "delay_days")
    out = amounts.join(order_cols, "order_id").select(
        "order_id", "category", "customer_state", "purchase_month",
        F.col("category_goods"), F.col("category_freight"),
        (F.col("category_goods") + F.col("category_freight")).alias("category_value"),
        "review_score", "is_late", "delay_days",
        bad_flag(F.col("review_score")).alias("is_bad"),
    )
    return decimals_to_double(out)


def export_order_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the order-grain BI file as a header CSV folder (UTF-8) and read it back."""
    path = target or new_run_dir(spark, "order-facts-csv")
    return _write_csv(order_facts_export(model_layer(spark, root).facts), path)


def export_order_category(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the order-by-category BI file as a header CSV folder (UTF-8) and read it back."""
    m = model_layer(spark, root)
    amounts = dash.order_category_amounts(m.raw.orders, m.category_lines)
    path = target or new_run_dir(spark, "order-category-csv")
    return _write_csv(order_category_export(m.facts, amounts), path)


# ---- statistics summary ------------------------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("unadjusted_gap_pp", T.DoubleType()),
    T.StructField("ci_low_pp", T.DoubleType()),
    T.StructField("ci_high_pp", T.DoubleType()),
    T.StructField("p_value", T.StringType()),
    T.StructField("model_orders", T.LongType()),
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("adjusted_on_time_pct", T.DoubleType()),
    T.StructField("adjusted_late_pct", T.DoubleType()),
    T.StructField("adjusted_gap_pp", T.DoubleType()),
])


def statistics_summary(layer: ModelLayer) -> DataFrame:
    """One row: unadjusted gap with CI and p-value, model rows, odds ratio, adjusted rates.

    The z-test, CI and adjusted rates are one-row aggregates combined as
    scalar subqueries; the model is fitted once and its odds ratio and row
    count enter as literals.
    """
    dataset = stats.model_dataset(layer.category, layer.delay)
    fit = stats.fit_bad_review_glm(dataset)
    coef, _, _ = fit.coefficient("is_late")
    rates = stats.adjusted_rates(fit)
    ci = stats.proportion_diff_ci(layer.delay)
    z = stats.two_proportion_ztest(layer.delay).select("p_value")
    p = z.select("p_value").scalar()
    r = rates.select(F.struct("on_time_pct", "late_pct", "gap_pp").alias("r")).scalar()
    # Each scalar subquery is referenced once; fields are read from its column.
    row = ci.select("*", p.alias("p"), r.alias("r")).select(
        round_half_up("diff_pp").alias("unadjusted_gap_pp"),
        round_half_up("ci_low_pp").alias("ci_low_pp"),
        round_half_up("ci_high_pp").alias("ci_high_pp"),
        p_value_text(F.col("p")).alias("p_value"),
        F.lit(fit.rows).cast("long").alias("model_orders"),
        round_half_up(F.lit(math.exp(coef))).alias("odds_ratio"),
        round_half_up("r.on_time_pct").alias("adjusted_on_time_pct"),
        round_half_up("r.late_pct").alias("adjusted_late_pct"),
        round_half_up("r.gap_pp").alias("adjusted_gap_pp"),
    )
    return row


def statistical_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compute the statistics summary and write it as one JSON document."""
    return _write_statistics(model_layer(spark, root), target or new_run_dir(spark, "statistics-summary"))


def _write_statistics(layer: ModelLayer, path: str) -> DataFrame:
    statistics_summary(layer).coalesce(1).write.mode("overwrite").json(path)
    return layer.raw.spark.read.schema(SUMMARY_SCHEMA).json(path)


def late_delivery_risk_model(spark: SparkSession, root: str, cut: datetime = DEFAULT_CUT, target: str | None = None) -> DataFrame:
    """Score all orders placed from ``cut`` on by their chance to arrive late, and store the scores.

    How well the scores rank late orders first is stored beside them as
    ``<target>/quality``, next to the ranking by the shortest promise alone.
    """
    target = target or new_run_dir(spark, "late-risk")
    risk = late_delivery_risk(raw_sources.RawTables(spark, root), cut)
    risk.scored.write.mode("overwrite").parquet(f"{target}/scores")
    stored = LateRisk(spark.read.parquet(f"{target}/scores").withColumn("short_promise", -F.col("promise_days")), risk.coefficients)
    quality = [(stored.ranking_quality(), stored.ranking_quality("short_promise"), risk.coefficients)]
    spark.createDataFrame(quality, "by_model double, by_promise double, coefficients map<string, double>").coalesce(1).write.mode("overwrite").json(
        f"{target}/quality")
    return stored.scored.select("order_id", "p_late", "is_late")


# ---- dashboard document ------------------------------------------------------------------

def _ordered_list(df: DataFrame, key: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Collect a small result into one array of structs, ordered by ``key``."""
    item = F.struct(*[F.col(src).alias(dst) for src, dst in fields])
    collected = df.agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), item.alias("v")))).alias("xs"))
    return collected.select(F.transform("xs", lambda x: x["v"]).alias("items"))


def dashboard_bundle(layer: ModelLayer, statistics: DataFrame) -> DataFrame:
    """The dashboard document as one row of nested columns.

    Every part is an aggregate of bounded size (two late groups, six buckets,
    one row per month, the top-20 categories) and enters the row as a scalar
    subquery.
    """
    kpi = dl.delay_summary_kpi(layer.delay).select(
        F.struct(
            F.col("delivered").alias("deliveredOrders"),
            F.col("late").alias("delayedOrders"),
            F.col("late_pct").alias("delayRate"),
            F.col("avg_score").alias("averageScore"),
        ).alias("summary")
    )
    comparison = _ordered_list(
        dl.delay_experience(layer.delay), "is_late",
        [("is_late", "delayed"), ("orders", "orders"), ("avg_score", "score"), ("bad_pct", "badRate")],
    ).withColumnRenamed("items", "delayComparison")
    monthly = _ordered_list(
        sales.monthly_sales(layer.facts), "purchase_month",
        [("purchase_month", "month"), ("orders", "orders"), ("goods_gmv", "gmv"), ("avg_order_value", "aov")],
    ).withColumnRenamed("items", "monthly")
    buckets = _ordered_list(
        dl.delay_buckets(layer.delay), "sort_key",
        [("bucket", "bucket"), ("orders", "orders"), ("avg_score", "score"), ("bad_pct", "badRate"),
         ("sort_key", "sortKey")],
    ).withColumnRenamed("items", "delayBuckets")
    priority_rows = dl.category_priority(layer.category, layer.delay, layer.raw.orders, layer.category_lines)
    ranked = priority_rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("risk").desc(), F.col("category").asc()))
    )
    priority = _ordered_list(
        ranked, "rank",
        [("category", "category"), ("goods_gmv", "gmv"), ("late_orders", "delayedOrders"),
         ("bad_lift_pp", "badRateLift"), ("risk", "risk")],
    ).withColumnRenamed("items", "priority")
    funnel = fn.fulfilment_funnel(layer.raw.orders).select(
        F.struct("created", "approved", "shipped", "delivered").alias("funnel")
    )
    analysis = statistics.select(
        F.struct(
            F.col("adjusted_gap_pp").alias("adjustedGap"),
            F.col("odds_ratio").alias("oddsRatio"),
            F.array("ci_low_pp", "ci_high_pp").alias("confidenceInterval"),
            F.col("p_value").alias("pValue"),
        ).alias("analysis")
    )
    parts = [comparison, monthly, buckets, priority, funnel, analysis]
    return kpi.select("summary", *[part.select(part.columns[0]).scalar().alias(part.columns[0]) for part in parts])


def export_dashboard_bundle(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the dashboard's nested metric document (one JSON object) and read it back.

    Its parts read the order facts that are stored first as ``<target>-model``.
    """
    path = target or new_run_dir(spark, "dashboard-bundle")
    layer = store_model(spark, root, f"{path}-model").layer
    statistics = _write_statistics(layer, f"{path}-statistics")
    bundle = dashboard_bundle(layer, statistics)
    bundle.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(bundle.schema).json(path)


# ---- analysis query packs ------------------------------------------------------------------

def analysis_query_pack(spark: SparkSession, root: str) -> DataFrame:
    """Run the four analysis packs (core sales, funnel, customer frequency, delay).

    Output: one row per result row, ``(pack, query, row_no, row_json)``, with
    row_no following each report's own order. Every report here is a small
    aggregate, so numbering its rows in one window partition is bounded. All
    reports read one stored copy of the order facts.
    """
    m = store_model(spark, root, new_run_dir(spark, "query-pack-model")).layer
    rfm = cust.customer_rfm(m.facts)
    packs = [
        ("core_sales", "monthly_sales", sales.monthly_sales(m.facts), ["purchase_month"]),
        ("core_sales", "category_sales_top", sales.category_sales_top(m.raw.orders, m.category_lines),
         [F.col("goods_gmv").desc(), F.col("category")]),
        ("core_sales", "state_sales", sales.state_sales(m.facts), [F.col("customer_state").asc_nulls_last()]),
        ("core_sales", "payment_type_summary", sales.payment_type_summary(m.raw.payments),
         [F.col("payment_value").desc(), F.col("payment_type")]),
        ("core_sales", "score_distribution", sales.score_distribution(m.raw.reviews), ["review_score"]),
        ("funnel", "fulfilment_funnel", fn.fulfilment_funnel(m.raw.orders), ["created"]),
        ("funnel", "review_coverage", fn.review_coverage(m.facts), ["delivered"]),
        ("funnel", "monthly_fulfilment", fn.monthly_fulfilment(m.raw.orders), ["purchase_month"]),
        ("customer_frequency", "purchase_frequency", cust.purchase_frequency(rfm), ["frequency"]),
        ("customer_frequency", "customer_segments", cust.customer_segments(rfm), ["segment"]),
        ("delay", "delay_overview", dl.delay_overview(m.delay), ["delivered"]),
        ("delay", "delay_experience", dl.delay_experience(m.delay), ["is_late"]),
        ("delay", "delay_buckets", dl.delay_buckets(m.delay), ["sort_key"]),
        ("delay", "category_delay_risk", dl.category_delay_risk(m.category, m.delay),
         [F.col("risk").desc(), F.col("category")]),
    ]
    frames = []
    for pack, name, df, order in packs:
        cols = df.columns
        frames.append(
            df.select(
                F.lit(pack).alias("pack"),
                F.lit(name).alias("query"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
                F.to_json(F.struct(*cols)).alias("row_json"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---- validation ----------------------------------------------------------------------------

VALIDATION_SCHEMA = "source string, metric string, actual bigint, expected bigint, ok boolean"


def order_counts(orders: DataFrame) -> DataFrame:
    """One row: created, delivered and late (strictly after the promise) order counts."""
    delivered = F.col("order_delivered_customer_date")
    return orders.agg(
        F.count(F.lit(1)).alias("created"),
        F.count(delivered).alias("delivered"),
        F.count(F.when(delivered > F.col("order_estimated_delivery_date"), 1)).alias("late"),
    )


def validate_counts(
    spark: SparkSession, orders: DataFrame, bundle: DataFrame, expected: dict[str, int]
) -> DataFrame:
    """Compare created / delivered / late in the data and in the dashboard document.

    Collects the six check rows (a fixed, tiny result) and raises
    :class:`ValidationError` when any differs from ``expected``.
    """
    data = order_counts(orders).first()
    doc = bundle.select(
        F.col("funnel.created").alias("created"),
        F.col("summary.deliveredOrders").alias("delivered"),
        F.col("summary.delayedOrders").alias("late"),
    ).first()
    rows = []
    for source, values in (("data", data), ("bundle", doc)):
        for metric in ("created", "delivered", "late"):
            actual = None if values is None or values[metric] is None else int(values[metric])
            exp = int(expected[metric])
            rows.append((source, metric, actual, exp, actual == exp))
    result = spark.createDataFrame(rows, VALIDATION_SCHEMA)
    failed = [r for r in rows if not r[4]]
    if failed:
        raise ValidationError(f"count checks failed: {failed}")
    return result
