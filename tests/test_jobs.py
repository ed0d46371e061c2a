"""Writing jobs: stored tables, CSV exports read back exactly, the dashboard
document, the analysis packs and the count validation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from frames import assert_same, spark_frame

from orderlens.plans import catalog, jobs
from orderlens.sources.raw import RAW_TABLE_NAMES, RawTables


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_load_raw_tables_counts_stored_rows(spark, root, scratch):
    got = dict((r.table_name, r.row_count) for r in jobs.load_raw_tables(spark, root, scratch).collect())
    assert set(got) == set(RAW_TABLE_NAMES)
    for name in RAW_TABLE_NAMES:
        assert got[name] == pq.ParquetFile(os.path.join(root, f"{name}.parquet")).metadata.num_rows
    again = dict((r.table_name, r.row_count) for r in jobs.load_raw_tables(spark, root, scratch).collect())
    assert again == got  # a rerun replaces the stored copies


def test_build_model_layer_registers_views(spark, root, scratch):
    counts = jobs.build_model_layer(spark, root, scratch).first()
    facts = catalog.order_facts(spark, root)
    assert counts.order_facts_rows == facts.count()
    assert counts.order_delay_rows == facts.filter("order_delivered_customer_date IS NOT NULL").count()
    assert counts.item_detail_rows == catalog.order_item_detail(spark, root).count()
    assert counts.orders_without_customer == facts.filter("customer_unique_id IS NULL").count()
    stored = spark.table("order_facts")
    assert_same(spark_frame(jobs.decimals_to_double(stored)), spark_frame(facts))


def test_order_facts_export_round_trip(spark, root, scratch):
    back = jobs.export_order_facts(spark, root, scratch)
    expected = jobs.order_facts_export(catalog.model_layer(spark, root).facts)
    assert back.columns[:5] == ["order_id", "customer_unique_id", "customer_state", "state_name", "country"]
    assert len(back.columns) == 30
    assert_same(spark_frame(back), spark_frame(expected))
    with open(next(os.path.join(scratch, f) for f in sorted(os.listdir(scratch)) if f.endswith(".csv")),
              encoding="utf-8") as fh:
        assert fh.readline().startswith("order_id,customer_unique_id")


def test_order_category_export_round_trip(spark, root, scratch):
    back = jobs.export_order_category(spark, root, scratch)
    m = catalog.model_layer(spark, root)
    amounts = jobs.dash.order_category_amounts(m.raw.orders, m.category_lines)
    assert_same(spark_frame(back), spark_frame(jobs.order_category_export(m.facts, amounts)))
    pairs = back.select("order_id", "category")
    assert pairs.count() == pairs.distinct().count()


def test_dashboard_bundle_and_validation(spark, root, scratch):
    bundle = jobs.export_dashboard_bundle(spark, root, os.path.join(scratch, "bundle"))
    assert bundle.columns == ["summary", "delayComparison", "monthly", "delayBuckets", "priority", "funnel", "analysis"]
    row = bundle.first()
    funnel = catalog.fulfilment_funnel(spark, root).first()
    assert row.funnel.created == funnel.created
    assert [b.bucket for b in row.delayBuckets][0] == "on_time"
    assert [m.month for m in row.monthly] == sorted(m.month for m in row.monthly)
    assert len(row.priority) <= 20
    late = catalog.delay_overview(spark, root).first().late
    expected = {"created": funnel.created, "delivered": funnel.delivered, "late": late}
    orders = RawTables(spark, root).orders
    result = jobs.validate_counts(spark, orders, bundle, expected)
    assert all(r.ok for r in result.collect()) and result.count() == 6
    with pytest.raises(jobs.ValidationError):
        jobs.validate_counts(spark, orders, bundle, {**expected, "late": late + 1})


def test_analysis_query_pack(spark, root):
    packs = jobs.analysis_query_pack(spark, root)
    got = {(r.pack, r.query) for r in packs.select("pack", "query").distinct().collect()}
    assert ("delay", "delay_buckets") in got and ("core_sales", "monthly_sales") in got
    assert len({p for p, _ in got}) == 4
    buckets = packs.filter("query = 'delay_buckets'").orderBy("row_no").collect()
    assert buckets[0].row_json.startswith('{"bucket":"on_time"')


def test_a_rebuild_drops_months_that_are_gone(spark, scratch):
    import pyarrow.parquet as pq
    from edge_tables import write_edge_tables

    from orderlens.plans import jobs

    root, target = write_edge_tables(f"{scratch}/tables"), f"{scratch}/model"
    before = jobs.build_model_layer(spark, root, target).first().order_facts_rows
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").where("order_id < 'o05'")
    kept = orders.count()
    fewer = write_edge_tables(f"{scratch}/fewer")
    pq.write_table(orders.toArrow(), f"{fewer}/shop_orders.parquet")
    assert jobs.build_model_layer(spark, fewer, target).first().order_facts_rows == kept < before
