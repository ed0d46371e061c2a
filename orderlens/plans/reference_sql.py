"""Reference SQL of the reports, as an independent statement of what each returns.

Each entry is one DuckDB ``SELECT``, over the raw tables or over the tables of
the model layer, registered as views under their own names. The tests run both
engines on the same tables and compare. Reports that are checked by hand, and
those without a closed SQL form, have no entry.
"""

from __future__ import annotations
from orderlens.operators import dashboard as dash_sql
from orderlens.operators import delay as delay_sql
from orderlens.operators import funnel as funnel_sql
from orderlens.operators import geography as geo_sql
from orderlens.operators import promises as promises_sql
from orderlens.operators import quality as quality_sql
from orderlens.operators import reviews as reviews_sql
from orderlens.operators import sellers as sellers_sql
from orderlens.operators import stats as stats_sql
from orderlens.operators import trouble as trouble_sql
from orderlens.plans.catalog import PROFILED_TABLES
from orderlens.sources.schemas import RAW_SCHEMAS


def _missing_profile_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for field in RAW_SCHEMAS[table].fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"COUNT(*) - COUNT({field.name}) AS missing, COUNT(*) AS total FROM {table}"
            )
    union = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, column_name, missing, "
        "(missing * 20000 + total) // (2 * total) / 100.0 AS missing_pct "
        f"FROM ({union}) t WHERE missing > 0 ORDER BY table_name, column_name"
    )


MISSING_PROFILE_SQL = _missing_profile_sql()


def reference_sql() -> dict[str, str]:
    """Statements over the raw tables, per report name."""
    return {
        "fulfilment_funnel": funnel_sql.FULFILMENT_FUNNEL_SQL,
        "funnel_stage_retention": funnel_sql.FUNNEL_STAGE_RETENTION_SQL,
        "monthly_fulfilment": funnel_sql.MONTHLY_FULFILMENT_SQL,
        "weekly_orders": dash_sql.WEEKLY_ORDERS_SQL,
        "order_years": dash_sql.ORDER_YEARS_SQL,
        "state_full_name": dash_sql.STATE_FULL_NAME_SQL,
        "missing_profile": MISSING_PROFILE_SQL,
        "order_timestamp_missing": quality_sql.ORDER_TIMESTAMP_MISSING_SQL,
        "customer_uniqueness": quality_sql.CUSTOMER_UNIQUENESS_SQL,
        "order_key_uniqueness": quality_sql.ORDER_KEY_UNIQUENESS_SQL,
        "orders_per_customer_record": quality_sql.ORDERS_PER_CUSTOMER_RECORD_SQL,
        "order_status_distribution": quality_sql.ORDER_STATUS_DISTRIBUTION_SQL,
        "price_sanity": quality_sql.PRICE_SANITY_SQL,
        "review_score_counts": quality_sql.REVIEW_SCORE_COUNTS_SQL,
        "monthly_order_counts": quality_sql.MONTHLY_ORDER_COUNTS_SQL,
        "price_histogram": quality_sql.PRICE_HISTOGRAM_SQL,
        "payment_type_share_collapsed": quality_sql.PAYMENT_TYPE_SHARE_COLLAPSED_SQL,
        "top_states": quality_sql.TOP_STATES_SQL,
        "top_categories": quality_sql.TOP_CATEGORIES_SQL,
        "order_time_span": quality_sql.ORDER_TIME_SPAN_SQL,
        "referential_orphans": quality_sql.REFERENTIAL_ORPHANS_SQL,
        "referential_verdict": quality_sql.REFERENTIAL_VERDICT_SQL,
        "review_answer_time": reviews_sql.REVIEW_ANSWER_TIME_SQL,
        "overdue_order_queue": promises_sql.OVERDUE_ORDER_QUEUE_SQL,
        "daily_open_orders": trouble_sql.DAILY_OPEN_ORDERS_SQL,
        "missed_promise_watch": trouble_sql.MISSED_PROMISE_WATCH_SQL,
        "zip_prefix_points": geo_sql.ZIP_PREFIX_POINTS_SQL,
        "late_review_words": reviews_sql.LATE_REVIEW_WORDS_SQL,
    }


def model_reference_sql() -> dict[str, str]:
    """Statements over the model layer and the raw tables, per report name."""
    return {
        "review_coverage": funnel_sql.REVIEW_COVERAGE_SQL,
        "delay_overview": delay_sql.DELAY_OVERVIEW_SQL,
        "delay_summary_kpi": delay_sql.DELAY_SUMMARY_KPI_SQL,
        "delay_experience": delay_sql.DELAY_EXPERIENCE_SQL,
        "delay_buckets": delay_sql.DELAY_BUCKETS_SQL,
        "category_delay_risk": delay_sql.CATEGORY_DELAY_RISK_SQL,
        "category_priority": delay_sql.CATEGORY_PRIORITY_SQL,
        "category_priority_top3": delay_sql.CATEGORY_PRIORITY_TOP3_SQL,
        "category_score_gap": delay_sql.CATEGORY_SCORE_GAP_SQL,
        "two_sample_counts": stats_sql.TWO_SAMPLE_COUNTS_SQL,
        "proportion_diff_ci": stats_sql.PROPORTION_DIFF_CI_SQL,
        "model_dataset": stats_sql.MODEL_DATASET_SQL,
        "kpi_orders_customers": dash_sql.KPI_ORDERS_CUSTOMERS_SQL,
        "kpi_gmv_per_order": dash_sql.KPI_GMV_PER_ORDER_SQL,
        "on_time_rate": dash_sql.ON_TIME_RATE_SQL,
        "on_time_status_split": dash_sql.ON_TIME_STATUS_SPLIT_SQL,
        "good_rate": dash_sql.GOOD_RATE_SQL,
        "good_status_split": dash_sql.GOOD_STATUS_SPLIT_SQL,
        "customer_order_count": dash_sql.CUSTOMER_ORDER_COUNT_SQL,
        "repeat_rate": dash_sql.REPEAT_RATE_SQL,
        "frequency_band": dash_sql.FREQUENCY_BAND_SQL,
        "category_top6": dash_sql.CATEGORY_TOP6_SQL,
        "category_window_max": dash_sql.CATEGORY_WINDOW_MAX_SQL,
        "category_month_heatmap": dash_sql.CATEGORY_MONTH_HEATMAP_SQL,
        "state_top4": dash_sql.STATE_TOP4_SQL,
        "state_gmv": dash_sql.STATE_GMV_SQL,
        "state_gmv_rank": dash_sql.STATE_GMV_RANK_SQL,
        "monthly_gmv_orders": dash_sql.MONTHLY_GMV_ORDERS_SQL,
        "filtered_kpis": dash_sql.FILTERED_KPIS_SQL,
        "seller_delivery_performance": sellers_sql.SELLER_DELIVERY_PERFORMANCE_SQL,
        "state_delay_experience": delay_sql.STATE_DELAY_EXPERIENCE_SQL,
        "delivery_distance_delay": geo_sql.DELIVERY_DISTANCE_DELAY_SQL,
        "delivery_lane_delay": sellers_sql.DELIVERY_LANE_DELAY_SQL,
        "promise_days_by_lane": promises_sql.PROMISE_DAYS_BY_LANE_SQL,
        "delivery_stage_breakdown": promises_sql.DELIVERY_STAGE_BREAKDOWN_SQL,
        "dashboard_selections": dash_sql.DASHBOARD_SELECTIONS_SQL,
        "late_effect_within_sellers": stats_sql.LATE_EFFECT_WITHIN_SELLERS_SQL,
    }
