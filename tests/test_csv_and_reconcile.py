"""CSV files give back what was written, reports run on them, and exports add up to the raw tables.

The texts with quotes, line breaks and padding are made up for these tests.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from edge_tables import write_edge_tables
from frames import assert_same, spark_frame

from orderlens.plans import catalog, jobs, reconcile
from orderlens.sources.csv_files import read_csv, write_csv
from orderlens.sources.raw import RAW_TABLE_NAMES, RawTables, read_table, table_path

TEXTS = [None, "", " ", "a,b", 'say "hi"', '"', '""', "\\", 'a\\"b,', "two\nlines", "two\r\nlines", "\r", "  padded\t", "null", "NULL", "#1", "\u00e9", "e\u0301", "😀"]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(k, text, TEXTS[-k]) for k, text in enumerate(TEXTS)], "k int, a string, b string").selectExpr(
        "*", "timestamp_ntz'2018-01-02 03:04:05.000006' AS at", "1234567890123456.78BD AS money", "0.1D + 0.2D AS x")
    write_csv(df, scratch)
    back = read_csv(spark, scratch, df.schema)
    assert back.dtypes == df.dtypes and sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_a_damaged_value_stops_the_load(spark, scratch):
    write_csv(spark.createDataFrame([("many",)], "n string"), scratch)
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_csv(spark, scratch, spark.createDataFrame([], "n int").schema).collect()


@pytest.fixture
def csv_root(spark, scratch):
    """The edge tables as CSV, their reviews with odd texts."""
    root = write_edge_tables(f"{scratch}/parquet")
    reviews = RawTables(spark, root).reviews.collect()
    odd = [(*r[:3], TEXTS[k % len(TEXTS)], TEXTS[-1 - k], *r[5:]) for k, r in enumerate(reviews)]
    pq.write_table(spark.createDataFrame(odd, RawTables(spark, root).reviews.schema).toArrow(), f"{root}/order_reviews.parquet")
    for name in RAW_TABLE_NAMES:
        write_csv(read_table(spark, root, name), table_path(f"{scratch}/csv", name, "csv"))
    return root, f"{scratch}/csv"


def test_load_raw_csv(spark, scratch, csv_root):
    parquet, csv = csv_root
    for _ in range(2):  # loading again replaces the tables
        reviews = jobs.load_raw_csv(spark, csv, f"{scratch}/stored")
    for name in RAW_TABLE_NAMES:
        stored, source = (read_table(spark, root, name) for root in (f"{scratch}/stored", parquet))
        assert stored.schema == source.schema and sorted(map(repr, stored.collect())) == sorted(map(repr, source.collect()))
    assert reviews.count() == RawTables(spark, parquet).reviews.count()
    for report in (catalog.order_facts, catalog.delay_buckets):
        expected = spark_frame(report(spark, parquet))
        assert_same(spark_frame(report(spark, csv)), expected)
        assert_same(spark_frame(report(spark, f"{scratch}/stored")), expected)


def test_exports_keep_empty_texts_and_line_breaks(spark, scratch):
    root = write_edge_tables(f"{scratch}/tables")
    customers = RawTables(spark, root).customers
    odd = customers.selectExpr("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                               "CASE customer_id WHEN 'c01' THEN '' WHEN 'c02' THEN 'S\nP' ELSE customer_state END AS customer_state")
    pq.write_table(odd.toArrow(), f"{root}/order_customers.parquet")
    facts = {r.order_id: r.customer_state for r in jobs.export_order_facts(spark, root, f"{scratch}/facts").collect()}
    assert len(facts) == 12 and (facts["o01"], facts["o02"], facts["o11"]) == ("", "S\nP", None)
    category = {r.order_id: r.customer_state for r in jobs.export_order_category(spark, root, f"{scratch}/category").collect()}
    assert (category["o01"], category["o02"], category["o11"]) == ("", "S\nP", None)


def test_reconcile_bi_exports(spark, scratch, monkeypatch):
    root = write_edge_tables(f"{scratch}/tables")
    found = {(r.export_name, r.measure): (float(r.raw_total), r.ok) for r in reconcile.reconcile_bi_exports(spark, root, f"{scratch}/out").collect()}
    # Lines and payments of unknown orders do not count; o03 and o04 have no translated category.
    assert found == {
        ("order_facts", "orders"): (12, True), ("order_facts", "delivered"): (8, True), ("order_facts", "late"): (5, True),
        ("order_facts", "goods"): (475, True), ("order_facts", "freight"): (50, True), ("order_facts", "paid"): (220, True),
        ("order_facts", "reviews"): (11, True), ("order_category", "goods"): (385, True), ("order_category", "freight"): (41, True)}

    def without_one(spark, root, path):
        return jobs.export_order_facts(spark, root, path).where("order_id <> 'o01'")

    monkeypatch.setattr(reconcile, "export_order_facts", without_one)
    with pytest.raises(jobs.ValidationError, match="goods"):
        reconcile.reconcile_bi_exports(spark, root, f"{scratch}/again")
    assert spark.read.parquet(f"{scratch}/again/report").where("not ok").count() == 6
