"""Every report as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables (``<root>/<table>.parquet``).
Each function opens the tables lazily, builds the model layer it needs and
returns the report as a lazy DataFrame with its documented columns; money
is converted from exact decimals to double only here, on output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.numeric import decimals_to_double
from orderlens.operators import customers as cust
from orderlens.operators import dashboard as dash
from orderlens.operators import delay as dl
from orderlens.operators import funnel as fn
from orderlens.operators import geography as geo
from orderlens.operators import promises as prom
from orderlens.operators import quality as qa
from orderlens.operators import reviews as rv
from orderlens.operators import sales
from orderlens.operators import sellers as sel
from orderlens.operators import stats
from orderlens.operators import trouble
from orderlens.operators.model import ModelLayer
from orderlens.sources.raw import RawTables

# Columns of the order-grain subsets that the model reports expose.
ORDER_DELAY_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "order_status",
    "order_value", "review_score", "delay_days", "is_late",
)
ITEM_DETAIL_COLUMNS = (
    "order_id", "order_status", "customer_state", "purchase_month", "goods_gmv", "order_item_id",
    "product_id", "seller_id", "price", "freight_value", "product_category_name", "category",
)

# Raw tables profiled for gaps and previewed, in report order.
PROFILED_TABLES = ("order_customers", "shop_orders", "order_items", "order_payments", "products", "sellers")
PREVIEWED_TABLES = ("order_customers", "shop_orders", "order_items", "order_payments", "order_reviews", "sellers")


def model_layer(spark: SparkSession, root: str) -> ModelLayer:
    return ModelLayer(RawTables(spark, root))


def _out(df: DataFrame) -> DataFrame:
    return decimals_to_double(df)


# ---- model layer -----------------------------------------------------------

def business_orders(spark: SparkSession, root: str) -> DataFrame:
    return model_layer(spark, root).business_orders


def order_items_agg(spark: SparkSession, root: str) -> DataFrame:
    return _out(model_layer(spark, root).items_agg)


def order_payments_agg(spark: SparkSession, root: str) -> DataFrame:
    return _out(model_layer(spark, root).payments_agg)


def order_reviews_agg(spark: SparkSession, root: str) -> DataFrame:
    return model_layer(spark, root).reviews_agg


def order_category(spark: SparkSession, root: str) -> DataFrame:
    return model_layer(spark, root).category


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return _out(model_layer(spark, root).facts)


def order_delivery(spark: SparkSession, root: str) -> DataFrame:
    return model_layer(spark, root).delivery


def order_delay(spark: SparkSession, root: str) -> DataFrame:
    return _out(model_layer(spark, root).delay.select(*ORDER_DELAY_COLUMNS))


def order_item_detail(spark: SparkSession, root: str) -> DataFrame:
    return _out(model_layer(spark, root).item_detail.select(*ITEM_DETAIL_COLUMNS))


# ---- core sales --------------------------------------------------------------

def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales(model_layer(spark, root).facts)


def category_sales_top(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return sales.category_sales_top(m.raw.orders, m.category_lines)


def state_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.state_sales(model_layer(spark, root).facts)


def payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_type_summary(RawTables(spark, root).payments)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.score_distribution(RawTables(spark, root).reviews)


# ---- funnel ------------------------------------------------------------------

def fulfilment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return fn.fulfilment_funnel(RawTables(spark, root).orders)


def funnel_stage_retention(spark: SparkSession, root: str) -> DataFrame:
    return fn.funnel_stage_retention(RawTables(spark, root).orders)


def review_coverage(spark: SparkSession, root: str) -> DataFrame:
    return fn.review_coverage(model_layer(spark, root).facts)


def monthly_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return fn.monthly_fulfilment(RawTables(spark, root).orders)


# ---- customers ---------------------------------------------------------------

def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_rfm(model_layer(spark, root).facts)


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return cust.purchase_frequency(customer_rfm(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_segments(customer_rfm(spark, root))


def customer_segments_approx(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_segments_approx(customer_rfm(spark, root))


def late_first_order_return(spark: SparkSession, root: str, window_days: int = 180) -> DataFrame:
    raw = RawTables(spark, root)
    return cust.late_first_order_return(raw.orders, raw.customers, window_days)


# ---- delay -------------------------------------------------------------------

def delay_overview(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_overview(model_layer(spark, root).delay)


def delay_summary_kpi(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_summary_kpi(model_layer(spark, root).delay)


def delay_experience(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_experience(model_layer(spark, root).delay)


def delay_buckets(spark: SparkSession, root: str) -> DataFrame:
    return dl.delay_buckets(model_layer(spark, root).delay)


def category_delay_risk(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return dl.category_delay_risk(m.category, m.delay)


def category_priority(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return dl.category_priority(m.category, m.delay, m.raw.orders, m.category_lines)


def category_priority_top3(spark: SparkSession, root: str) -> DataFrame:
    return dl.category_priority_top3(category_priority(spark, root))


def category_score_gap(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return dl.category_score_gap(m.category, m.delay)


# ---- statistics --------------------------------------------------------------

def two_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.two_sample_counts(model_layer(spark, root).delay)


def two_proportion_ztest(spark: SparkSession, root: str) -> DataFrame:
    return stats.two_proportion_ztest(model_layer(spark, root).delay)


def proportion_diff_ci(spark: SparkSession, root: str) -> DataFrame:
    return stats.proportion_diff_ci(model_layer(spark, root).delay)


def model_dataset(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return stats.model_dataset(m.category, m.delay)


def bad_review_glm(spark: SparkSession, root: str) -> DataFrame:
    return stats.bad_review_glm(stats.fit_bad_review_glm(model_dataset(spark, root)))


def late_odds_ratio(spark: SparkSession, root: str) -> DataFrame:
    return stats.late_odds_ratio(stats.fit_bad_review_glm(model_dataset(spark, root)))


def adjusted_rates(spark: SparkSession, root: str) -> DataFrame:
    return stats.adjusted_rates(stats.fit_bad_review_glm(model_dataset(spark, root)))


# ---- dashboard ---------------------------------------------------------------

def kpi_orders_customers(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.kpi_orders_customers(model_layer(spark, root).facts, year, state)


def kpi_gmv_per_order(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.kpi_gmv_per_order(model_layer(spark, root).facts, year, state)


def on_time_rate(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.on_time_rate(model_layer(spark, root).facts, year, state)


def on_time_status_split(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    m = model_layer(spark, root)
    return dash.on_time_status_split(m.facts, m.category, year, state)


def good_rate(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.good_rate(model_layer(spark, root).facts, year, state)


def good_status_split(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    m = model_layer(spark, root)
    return dash.good_status_split(m.facts, m.category, year, state)


def customer_order_count(spark: SparkSession, root: str) -> DataFrame:
    return dash.customer_order_count(model_layer(spark, root).facts)


def repeat_rate(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.repeat_rate(model_layer(spark, root).facts, year, state)


def frequency_band(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.frequency_band(model_layer(spark, root).facts, year, state)


def _amounts(m: ModelLayer) -> DataFrame:
    return dash.order_category_amounts(m.raw.orders, m.category_lines)


def category_top6(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return dash.category_top6(m.facts, _amounts(m))


def category_window_max(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    m = model_layer(spark, root)
    return dash.category_window_max(m.facts, _amounts(m), year, state)


def category_month_heatmap(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    m = model_layer(spark, root)
    return dash.category_month_heatmap(m.facts, _amounts(m), year, state)


def state_top4(spark: SparkSession, root: str) -> DataFrame:
    return dash.state_top4(model_layer(spark, root).facts)


def state_gmv(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return dash.state_gmv(model_layer(spark, root).facts, year)


def state_gmv_rank(spark: SparkSession, root: str) -> DataFrame:
    return dash.state_gmv_rank(model_layer(spark, root).facts)


def monthly_gmv_orders(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return dash.monthly_gmv_orders(model_layer(spark, root).facts, state)


def weekly_orders(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.weekly_orders(model_layer(spark, root).facts, year, state)


def order_years(spark: SparkSession, root: str) -> DataFrame:
    return dash.order_years(RawTables(spark, root).orders)


def filtered_kpis(spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> DataFrame:
    return dash.filtered_kpis(model_layer(spark, root).facts, year, state)


def dashboard_selections(spark: SparkSession, root: str) -> DataFrame:
    return dash.dashboard_selections(model_layer(spark, root).facts)


def state_full_name(spark: SparkSession, root: str) -> DataFrame:
    return dash.state_full_name(RawTables(spark, root).customers)


# ---- data quality --------------------------------------------------------------

def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return qa.missing_profile({name: raw.table(name) for name in PROFILED_TABLES})


def order_timestamp_missing(spark: SparkSession, root: str) -> DataFrame:
    return qa.order_timestamp_missing(RawTables(spark, root).orders)


def customer_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return qa.customer_uniqueness(RawTables(spark, root).customers)


def order_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return qa.order_key_uniqueness(RawTables(spark, root).orders)


def orders_per_customer_record(spark: SparkSession, root: str) -> DataFrame:
    return qa.orders_per_customer_record(RawTables(spark, root).orders)


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return qa.order_status_distribution(RawTables(spark, root).orders)


def price_sanity(spark: SparkSession, root: str) -> DataFrame:
    return qa.price_sanity(RawTables(spark, root).items)


def review_score_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.review_score_counts(RawTables(spark, root).reviews)


def monthly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.monthly_order_counts(RawTables(spark, root).orders)


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return qa.price_histogram(RawTables(spark, root).items)


def price_histogram_approx(spark: SparkSession, root: str) -> DataFrame:
    return qa.price_histogram_approx(RawTables(spark, root).items)


def payment_type_share_collapsed(spark: SparkSession, root: str) -> DataFrame:
    return qa.payment_type_share_collapsed(RawTables(spark, root).payments)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return qa.top_states(raw.orders, raw.customers)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return qa.top_categories(model_layer(spark, root).category_lines)


def order_time_span(spark: SparkSession, root: str) -> DataFrame:
    return qa.order_time_span(RawTables(spark, root).orders)


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return qa.referential_orphans(raw.orders, raw.customers, raw.items, raw.payments, raw.products)


def referential_verdict(spark: SparkSession, root: str) -> DataFrame:
    return qa.referential_verdict(referential_orphans(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return qa.table_preview({name: raw.table(name) for name in PREVIEWED_TABLES})


def monthly_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return dash.monthly_customers_approx(model_layer(spark, root).facts)


# ---- sellers and states ------------------------------------------------------------

def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return sel.seller_delivery_performance(m.raw.items, m.facts, m.raw.sellers)


def delivery_lane_delay(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return sel.delivery_lane_delay(m.raw.items, m.delay, m.raw.sellers)


def state_delay_experience(spark: SparkSession, root: str) -> DataFrame:
    return dl.state_delay_experience(model_layer(spark, root).delay)


def delivery_distance_delay(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    r = m.raw
    return geo.delivery_distance_delay(m.delay, r.items, r.customers, r.sellers, r.geolocation)


def promise_days_by_lane(spark: SparkSession, root: str, target: float = prom.TARGET_PCT) -> DataFrame:
    m = model_layer(spark, root)
    return prom.promise_days_by_lane(m.raw.items, m.delay, m.raw.sellers, target)


def overdue_order_queue(spark: SparkSession, root: str, as_of: datetime = prom.DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables(spark, root)
    return prom.overdue_order_queue(raw.orders, raw.customers, raw.items, as_of)


def delivery_stage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return prom.delivery_stage_breakdown(m.delay, m.raw.items)


def late_effect_within_sellers(spark: SparkSession, root: str) -> DataFrame:
    m = model_layer(spark, root)
    return stats.late_effect_within_sellers(m.delay, m.raw.items)


def daily_open_orders(spark: SparkSession, root: str) -> DataFrame:
    return trouble.daily_open_orders(RawTables(spark, root).orders)


def missed_promise_watch(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return trouble.missed_promise_watch(raw.orders, raw.customers)


def zip_prefix_points(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return geo.zip_prefix_points(raw.customers, raw.sellers, raw.geolocation)


# ---- reviews -------------------------------------------------------------------------

def review_answer_time(spark: SparkSession, root: str) -> DataFrame:
    return rv.review_answer_time(model_layer(spark, root).raw.reviews)


def late_review_words(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return rv.late_review_words(raw.orders, raw.reviews)
