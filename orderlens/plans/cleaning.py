"""Store the raw tables without rows that would count twice or belong nowhere."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.geo import WIDE_COUNTRY_BOX, in_country
from orderlens.plans.jobs import store_model
from orderlens.session import new_run_dir
from orderlens.sources.raw import RAW_TABLE_NAMES, RawTables, table_path

#: Tables whose rows belong to an order.
TABLES_OF_ORDERS = ("order_items", "order_payments", "order_reviews")

REPORT = "table_name string, rows_read long, kept long, orphans long, outside long, copies long"


def sorted_out(raw: RawTables, name: str) -> DataFrame:
    """Distinct rows of a table with the number of their copies and, unless they are kept, the ``reason``.

    Copies are counted before the shuffle, so a row repeated any number of times
    stays small.
    """
    table = raw.table(name)
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    reason = F.lit(None).cast("string")
    if name in TABLES_OF_ORDERS:
        known = raw.orders.select("order_id").distinct().withColumn("known", F.lit(True))
        rows = rows.join(known, "order_id", "left")
        reason = F.when(F.col("known").isNull(), "orphan")
    if name == "geolocation":
        inside = in_country(F.col("geolocation_lat"), F.col("geolocation_lng"), WIDE_COUNTRY_BOX)
        reason = F.when(~F.coalesce(inside, F.lit(False)), "outside")
    return rows.select(*table.columns, "n_rows", reason.alias("reason"))


def clean_raw_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the nine raw tables cleaned, build the order model on them, and report rows per table and outcome.

    Set aside are, for the first reason that applies: lines, payments and reviews
    of unknown orders (``orphan``), geolocation points far outside the country
    (``outside``), and all but one of equal rows (``copy``). Values stay as they
    are. Below ``target`` lie the cleaned tables, under their own names and
    replacing earlier ones, the order model in ``model``, and per table the rows set
    aside in ``set_aside``, each once with its reason and the number of such rows.
    """
    target = target or new_run_dir(spark, "clean-tables")
    raw = RawTables(spark, root)
    report = []
    for name in RAW_TABLE_NAMES:
        columns = raw.table(name).columns
        # Read by two writes and a count; parts lost with an executor are computed again.
        rows = sorted_out(raw, name).persist(StorageLevel.DISK_ONLY)
        rows.where("reason IS NULL").select(columns).write.mode("overwrite").parquet(table_path(target, name))
        aside = rows.where("reason IS NOT NULL OR n_rows > 1").select(
            F.lit(name).alias("table_name"), F.coalesce("reason", F.lit("copy")).alias("reason"),
            F.when(F.col("reason").isNull(), F.col("n_rows") - 1).otherwise(F.col("n_rows")).alias("n_rows"), *columns)
        aside.write.mode("overwrite").parquet(table_path(f"{target}/set_aside", name))
        of_reason = {r: F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n_rows"))), F.lit(0)) for r in ("orphan", "outside")}
        copies = F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("n_rows") - 1)), F.lit(0))
        report.append((name, *rows.agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)), F.count_if(F.col("reason").isNull()), of_reason["orphan"], of_reason["outside"], copies).first()))
        rows.unpersist()
    store_model(spark, target, f"{target}/model")
    return spark.createDataFrame(report, REPORT)


def _counts_sql(name: str) -> str:
    keep, reason = "TRUE", None
    if name in TABLES_OF_ORDERS:
        keep, reason = "COALESCE(order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL), FALSE)", "orphans"
    if name == "geolocation":
        keep, reason = "COALESCE(geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34, FALSE)", "outside"
    out = {r: f"COUNT(*) - SUM({keep}::INT)" if r == reason else "0" for r in ("orphans", "outside")}
    kept = f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name} WHERE {keep}))"
    return (f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, {kept} AS kept, {out['orphans']} AS orphans, {out['outside']} AS outside, "
            f"SUM({keep}::INT) - {kept} AS copies FROM {name}")


CLEAN_RAW_TABLES_SQL = "\nUNION ALL ".join(map(_counts_sql, RAW_TABLE_NAMES))
