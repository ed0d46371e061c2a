"""Prove that the exported BI files hold the raw tables' totals.

Both files are written and read back. Their totals must equal those of the raw
rows, which are added up here without the model tables, so an order multiplied by
a join, or lost by one, shows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.jobs import ValidationError, export_order_category, export_order_facts
from orderlens.session import new_run_dir
from orderlens.sources.raw import RawTables

TOTAL = "decimal(28,2)"
REPORT = "export_name string, measure string, raw_total decimal(28,2), exported_total decimal(28,2), ok boolean"


def _sum(column: str) -> Column:
    """Sum to the cent; exported amounts are doubles of whole cents."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(18,2)")), F.lit(0)).cast(TOTAL).alias(column)


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1)).cast(TOTAL)


def _order_totals() -> list[Column]:
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return [F.count(F.lit(1)).cast(TOTAL).alias("orders"), _count(delivered.isNotNull()).alias("delivered"), _count(delivered > promised).alias("late")]


def raw_totals(raw: RawTables) -> dict[str, list[DataFrame]]:
    """One-row totals per export, over all raw rows of known orders."""
    ids = raw.orders.select("order_id")

    def known(rows: DataFrame) -> DataFrame:
        return rows.join(ids, "order_id", "left_semi")

    named = raw.products.join(raw.translation.where("product_category_name_english is not null"), "product_category_name", "left_semi")
    lines = [_sum("price").alias("goods"), _sum("freight_value").alias("freight")]
    return {
        "order_facts": [
            raw.orders.agg(*_order_totals()), known(raw.items).agg(*lines), known(raw.payments).agg(_sum("payment_value").alias("paid")),
            known(raw.reviews).agg(F.count(F.lit(1)).cast(TOTAL).alias("reviews"))],
        "order_category": [known(raw.items).join(named.select("product_id"), "product_id", "left_semi").agg(*lines)],
    }


def reconcile_bi_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write both BI files, compare their totals with the raw rows and store the comparison as ``<target>/report``.

    One row per export and measure. Raises :class:`ValidationError` after the
    report is stored if any total differs.
    """
    target = target or new_run_dir(spark, "reconciled-exports")
    facts = export_order_facts(spark, root, f"{target}/order_facts")
    category = export_order_category(spark, root, f"{target}/order_category")
    exported = {
        "order_facts": [facts.agg(
            *_order_totals(), _sum("goods_gmv").alias("goods"), _sum("freight_total").alias("freight"), _sum("payment_total").alias("paid"),
            _sum("review_count").alias("reviews"))],
        "order_category": [category.agg(_sum("category_goods").alias("goods"), _sum("category_freight").alias("freight"))],
    }

    def totals(parts: list[DataFrame]) -> dict:
        return {measure: value for part in parts for measure, value in part.first().asDict().items()}

    rows = []
    for name, parts in raw_totals(RawTables(spark, root)).items():
        expected, found = totals(parts), totals(exported[name])
        rows += [(name, measure, value, found[measure], value == found[measure]) for measure, value in expected.items()]
    spark.createDataFrame(rows, REPORT).coalesce(1).write.mode("overwrite").parquet(f"{target}/report")
    if failed := [row for row in rows if not row[-1]]:
        raise ValidationError(f"exports differ from the raw tables: {failed}")
    return spark.read.schema(REPORT).parquet(f"{target}/report")
