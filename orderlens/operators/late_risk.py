"""Which orders will arrive late, predicted from what is known when they are placed.

Features of an order: time until the promised date, distance to its farthest
seller, weight and volume of its goods, month, and what its sellers had delivered
by the day before, and how much of it late. The model is MLlib's logistic
regression, fitted on orders whose promised date had passed at the cut.

An order's own status and later times enter neither its features nor, after the
cut, the fit, so they never change its prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import late_flag
from orderlens.operators.geography import order_seller_distance
from orderlens.session import shared_dir
from orderlens.sources.raw import RawTables

DEFAULT_CUT = datetime(2018, 5, 1)

#: A seller's late share starts from this many deliveries at the usual share.
PRIOR_DELIVERIES, PRIOR_LATE = 20, 0.1

MONTHS = [f"month_{m}" for m in range(1, 13)]
FEATURES = [
    "promise_days", "log_promise_days", "log_distance_km", "no_distance", "log_weight_g", "log_volume_cm3", "no_size",
    "log_seller_deliveries", "seller_late_share", *MONTHS]


def seller_record(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: deliveries of its sellers, and late ones, known before the day it was placed.

    Deliveries are added up per seller and day first, so the running sums of the
    largest seller have one row a day. An order that is said to arrive before it
    was placed counts for no record, so none counts for its own.
    """
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    sold = items.select("order_id", "seller_id").distinct().join(
        orders.select("order_id", purchase.cast("date").alias("day"), F.when(delivered >= purchase, delivered.cast("date")).alias("arrival"),
                      late_flag(delivered, F.col("order_estimated_delivery_date")).alias("is_late")), "order_id")
    arrived = sold.where("arrival is not null").groupBy("seller_id", F.col("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("is_late").alias("late"))
    asked = sold.select("seller_id", "day").distinct().select("*", F.lit(0).cast("long").alias("deliveries"), F.lit(0).cast("long").alias("late"))
    days = arrived.unionByName(asked).groupBy("seller_id", "day").agg(F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late"))
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select("seller_id", "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("deliveries", "late")))
    return sold.select("order_id", "seller_id", "day").join(record, ["seller_id", "day"]).groupBy("order_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late"))


def goods_size(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: weight and volume of all lines; NULL where no product of the order has any."""
    volume = F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")
    sizes = products.select("product_id", F.col("product_weight_g").cast("double").alias("weight"), volume.alias("volume"))
    return items.select("order_id", "product_id").join(sizes, "product_id").groupBy("order_id").agg(
        F.sum("weight").alias("weight"), F.sum("volume").alias("volume"))


def order_features(raw: RawTables) -> DataFrame:
    """One row per order with all :data:`FEATURES`, none of them NULL, beside the times of the orders table."""
    distance = order_seller_distance(raw.orders, raw.items, raw.customers, raw.sellers, raw.geolocation).select("order_id", "distance_km")
    joined = (
        raw.orders.join(distance, "order_id", "left").join(goods_size(raw.items, raw.products), "order_id", "left")
        .join(seller_record(raw.orders, raw.items), "order_id", "left").na.fill(0, ["deliveries", "late"]))
    promise = F.greatest(F.expr(
        "cast(cast(order_estimated_delivery_date - order_purchase_timestamp as interval second) as decimal(24, 6))").cast("double") / 86400, F.lit(0.0))

    def log(column: str):
        return F.log1p(F.coalesce(F.col(column), F.lit(0.0)))

    month = F.month("order_purchase_timestamp")
    return joined.select(
        "order_id", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        promise.alias("promise_days"), F.log1p(promise).alias("log_promise_days"),
        log("distance_km").alias("log_distance_km"), F.col("distance_km").isNull().cast("double").alias("no_distance"),
        log("weight").alias("log_weight_g"), log("volume").alias("log_volume_cm3"), F.col("weight").isNull().cast("double").alias("no_size"),
        F.log1p("deliveries").alias("log_seller_deliveries"),
        ((F.col("late") + PRIOR_LATE * PRIOR_DELIVERIES) / (F.col("deliveries") + PRIOR_DELIVERIES)).alias("seller_late_share"),
        *((month == m).cast("double").alias(name) for m, name in enumerate(MONTHS, 1)))


def known_at(features: DataFrame, cut: datetime) -> DataFrame:
    """Orders to learn from, with ``label`` 1 if late as seen at ``cut``.

    Their promised date had passed, and they had reached the customer or at least
    the carrier; what had not arrived by then was late already.
    """
    at = F.lit(cut).cast("timestamp_ntz")
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    sent = (delivered < at) | (F.col("order_delivered_carrier_date") < at)
    return features.where((F.col("order_purchase_timestamp") < at) & (promised < at) & sent).withColumn(
        "label", F.coalesce(delivered > promised, F.lit(True)).cast("double"))


@dataclass
class LateRisk:
    """``scored`` has ``order_id, p_late, is_late, promise_days``; ``coefficients`` are NULL-free, empty if there was nothing to learn."""

    scored: DataFrame
    coefficients: dict[str, float]

    def ranking_quality(self, by: str = "p_late") -> float | None:
        """Chance that a late order has a larger ``by`` than one on time, ties counting half; None without both kinds."""
        arrived = self.scored.where("is_late is not null").select(F.col(by).cast("double").alias("rank"), F.col("is_late").cast("double").alias("label"))
        if arrived.select("label").distinct().count() < 2:
            return None
        return BinaryClassificationEvaluator(rawPredictionCol="rank", labelCol="label", numBins=0).evaluate(arrived)


def late_delivery_risk(raw: RawTables, cut: datetime = DEFAULT_CUT) -> LateRisk:
    """Learn from orders placed before ``cut`` and score all later ones, whatever their status.

    Where no late or no punctual order is known at the cut, all get the same chance.
    """
    spark = raw.orders.sparkSession
    shared_dir(spark)  # make sure a checkpoint folder is configured
    # Features are needed for the fit, its counts and the scores, so their joins run once.
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(order_features(raw)).drop(*FEATURES[1:]).checkpoint()
    training = known_at(vectors, cut)
    counts = training.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("late")).first()
    new = vectors.where(F.col("order_purchase_timestamp") >= F.lit(cut).cast("timestamp_ntz"))
    if 0 < counts.late < counts.n:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(training.select("features", "label"))
        new = model.transform(new).withColumn("p_late", vector_to_array("probability")[1])
        coefficients = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    else:
        new, coefficients = new.withColumn("p_late", F.lit((counts.late + 1) / (counts.n + 2))), {}
    is_late = late_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    return LateRisk(new.select("order_id", "p_late", is_late.alias("is_late"), "promise_days"), coefficients)
