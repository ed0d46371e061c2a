"""Late deliveries by the distance goods travel from seller to customer.

Geolocation holds many points per zip prefix, exact copies among them, and a
few points far outside the country. Each prefix is represented by the mean
of its distinct points inside the country's bounding box. An order's
distance is the great-circle distance from its customer's prefix point to
the prefix point of its farthest seller; it is unknown when the customer or
any seller of the order has no point, and such orders are reported in their
own band so every delivered order counts once.

Scale: the distinct points are shuffled on all three columns, so a prefix
holding a large share of rows is spread before its mean is combined
map-side. The seller join sees a hot seller; AQE splits its partition (or
broadcasts the per-seller side when its measured size is small). The
per-order aggregate is keyed by order and so never concentrates on one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.geo import COUNTRY_BOX, EARTH_RADIUS_KM, WIDE_COUNTRY_BOX, haversine_km, in_country
from orderlens.functions.numeric import count_pct, round_half_up

# Lower edges of the distance bands in km; the last band is open-ended.
DISTANCE_EDGES_KM = (0, 50, 200, 500, 1000, 2000)
UNKNOWN_BAND = "unknown"


def distance_band_labels(edges: tuple[int, ...] = DISTANCE_EDGES_KM) -> list[str]:
    """Band labels in order, e.g. ``0-50 km`` ... ``2000+ km``."""
    inner = [f"{lo}-{hi} km" for lo, hi in zip(edges, edges[1:])]
    return inner + [f"{edges[-1]}+ km"]


def _band(km: Column, edges: tuple[int, ...]) -> tuple[Column, Column]:
    labels = distance_band_labels(edges)
    label = F.when(km.isNull(), F.lit(UNKNOWN_BAND))
    start = F.when(km.isNull(), F.lit(None).cast("int"))
    for lo, hi, name in zip(edges, edges[1:], labels):
        label = label.when(km < hi, F.lit(name))
        start = start.when(km < hi, F.lit(lo))
    return label.otherwise(F.lit(labels[-1])), start.otherwise(F.lit(edges[-1]))


def zip_points(geolocation: DataFrame) -> DataFrame:
    """``(zip_prefix, lat, lng)``: mean of each prefix's distinct in-country points."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (
        geolocation.filter(in_country(lat, lng))
        .select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"), lat.alias("lat"), lng.alias("lng"))
        .distinct()
    )
    return points.groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def zip_prefix_points(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One map point for every zip prefix of customers, sellers and geolocation.

    A prefix with points of its own gets their mean, each distinct point counted
    once; one without borrows the point of the nearest prefix number, the lower of
    two equally near. ``point_prefix`` says whose point it is.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    own = (
        geolocation.where(in_country(lat, lng, WIDE_COUNTRY_BOX))
        .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), lat.alias("lat"), lng.alias("lng")).distinct()
        .groupBy("zip_code_prefix").agg(
            F.count(F.lit(1)).alias("own_points"),
            F.struct(F.first("zip_code_prefix").alias("prefix"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).alias("point"))
    )
    prefixes = (
        customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .union(sellers.select("seller_zip_code_prefix")).union(geolocation.select("geolocation_zip_code_prefix"))
        .where("zip_code_prefix IS NOT NULL").distinct()
    )
    # Prefixes have five digits, so these windows order 100,000 rows at most, whatever the number of customers.
    upward = Window.orderBy("zip_code_prefix")
    below = F.last("point", ignorenulls=True).over(upward)
    above = F.first("point", ignorenulls=True).over(upward.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    near = prefixes.join(own, "zip_code_prefix", "left").select(
        "zip_code_prefix", F.coalesce("own_points", F.lit(0)).alias("own_points"), below.alias("below"), above.alias("above"))
    to_above, to_below = F.col("above.prefix") - F.col("zip_code_prefix"), F.col("zip_code_prefix") - F.col("below.prefix")
    point = F.when(to_above < to_below, F.col("above")).otherwise(F.coalesce("below", "above"))
    return near.select("zip_code_prefix", point.alias("point"), "own_points").select(
        "zip_code_prefix", F.col("point.prefix").alias("point_prefix"), "own_points",
        F.col("point.lat").alias("latitude"), F.col("point.lng").alias("longitude"))


ZIP_PREFIX_POINTS_SQL = """
WITH own AS (SELECT prefix, COUNT(*) AS n, AVG(lat) AS lat, AVG(lng) AS lng
             FROM (SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
                   WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) GROUP BY prefix),
p AS (SELECT customer_zip_code_prefix AS prefix FROM order_customers UNION SELECT seller_zip_code_prefix FROM sellers
      UNION SELECT geolocation_zip_code_prefix FROM geolocation),
near AS (SELECT p.prefix, arg_min(own.prefix, (abs(own.prefix - p.prefix), own.prefix)) AS point_prefix
         FROM p LEFT JOIN own ON TRUE WHERE p.prefix IS NOT NULL GROUP BY p.prefix)
SELECT near.prefix AS zip_code_prefix, near.point_prefix,
       COALESCE(CASE WHEN near.point_prefix = near.prefix THEN own.n END, 0) AS own_points, own.lat AS latitude, own.lng AS longitude
FROM near LEFT JOIN own ON own.prefix = near.point_prefix"""


def order_seller_distance(delay: DataFrame, items: DataFrame, customers: DataFrame,
                          sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``(order_id, customer_id, distance_km)`` of delivered orders; NULL when not locatable."""
    points = zip_points(geolocation)
    cust = (
        customers.groupBy("customer_id").agg(F.max("customer_zip_code_prefix").alias("zip_prefix"))
        .join(points, "zip_prefix")
        .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    )
    sell = (
        sellers.groupBy("seller_id").agg(F.max("seller_zip_code_prefix").alias("zip_prefix"))
        .join(points, "zip_prefix")
        .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    )
    pairs = items.select("order_id", "seller_id").distinct().join(sell, "seller_id", "left")
    keys = delay.select("order_id", "customer_id").distinct().join(cust, "customer_id", "left")
    km = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    per_order = (
        keys.join(pairs, "order_id", "left")
        .groupBy("order_id", "customer_id")
        .agg(
            F.count("seller_id").alias("sellers"),
            F.count(km).alias("located"),
            F.max(km).alias("far_km"),
        )
    )
    known = (F.col("sellers") > 0) & (F.col("located") == F.col("sellers"))
    return per_order.select("order_id", "customer_id", F.when(known, F.col("far_km")).alias("distance_km"))


def delivery_distance_delay(delay: DataFrame, items: DataFrame, customers: DataFrame,
                            sellers: DataFrame, geolocation: DataFrame,
                            edges: tuple[int, ...] = DISTANCE_EDGES_KM) -> DataFrame:
    """Per distance band: delivered and late orders, late %, mean delivery days and mean distance."""
    dist = order_seller_distance(delay, items, customers, sellers, geolocation)
    rows = delay.select("order_id", "customer_id", "is_late", "actual_delivery_days").join(
        dist, ["order_id", "customer_id"], "left"
    )
    label, start = _band(F.col("distance_km"), edges)
    per_band = rows.groupBy(label.alias("distance_band"), start.alias("band_start_km")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("is_late") == 1, 1)).alias("late"),
        F.avg("actual_delivery_days").alias("avg_days"),
        F.avg("distance_km").alias("avg_km"),
    )
    return per_band.select(
        "distance_band",
        "band_start_km",
        "delivered",
        "late",
        count_pct("late", "delivered").alias("late_pct"),
        round_half_up("avg_days").alias("avg_delivery_days"),
        round_half_up("avg_km").alias("avg_distance_km"),
    ).orderBy(F.col("band_start_km").asc_nulls_last())


def _band_sql(edges: tuple[int, ...] = DISTANCE_EDGES_KM) -> tuple[str, str]:
    labels = distance_band_labels(edges)
    label = [f"WHEN distance_km IS NULL THEN '{UNKNOWN_BAND}'"]
    start = ["WHEN distance_km IS NULL THEN NULL"]
    for lo, hi, name in zip(edges, edges[1:], labels):
        label.append(f"WHEN distance_km < {hi} THEN '{name}'")
        start.append(f"WHEN distance_km < {hi} THEN {lo}")
    return (
        f"CASE {' '.join(label)} ELSE '{labels[-1]}' END",
        f"CASE {' '.join(start)} ELSE {edges[-1]} END",
    )


_LABEL_SQL, _START_SQL = _band_sql()
_SOUTH, _NORTH, _WEST, _EAST = COUNTRY_BOX

DELIVERY_DISTANCE_DELAY_SQL = f"""
WITH pts AS (
  SELECT zip_prefix, AVG(lat) AS lat, AVG(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation
    WHERE geolocation_lat BETWEEN {_SOUTH} AND {_NORTH} AND geolocation_lng BETWEEN {_WEST} AND {_EAST}) d
  GROUP BY zip_prefix),
cust AS (
  SELECT c.customer_id, p.lat AS c_lat, p.lng AS c_lng
  FROM (SELECT customer_id, MAX(customer_zip_code_prefix) AS zip_prefix FROM order_customers GROUP BY customer_id) c
  JOIN pts p ON p.zip_prefix = c.zip_prefix),
sell AS (
  SELECT s.seller_id, p.lat AS s_lat, p.lng AS s_lng
  FROM (SELECT seller_id, MAX(seller_zip_code_prefix) AS zip_prefix FROM sellers GROUP BY seller_id) s
  JOIN pts p ON p.zip_prefix = s.zip_prefix),
keys AS (
  SELECT k.order_id, k.customer_id, c.c_lat, c.c_lng
  FROM (SELECT DISTINCT order_id, customer_id FROM order_delay) k
  LEFT JOIN cust c ON c.customer_id = k.customer_id),
pairs AS (
  SELECT i.order_id, i.seller_id, s.s_lat, s.s_lng
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
  LEFT JOIN sell s ON s.seller_id = i.seller_id),
km AS (
  SELECT order_id, customer_id, seller_id,
         2 * {EARTH_RADIUS_KM} * ASIN(CASE WHEN h > 1.0 THEN 1.0 ELSE h END) AS d
  FROM (SELECT k.order_id, k.customer_id, p.seller_id, SQRT(
             POWER(SIN(RADIANS(p.s_lat - k.c_lat) / 2), 2)
             + COS(RADIANS(k.c_lat)) * COS(RADIANS(p.s_lat)) * POWER(SIN(RADIANS(p.s_lng - k.c_lng) / 2), 2)
        ) AS h
        FROM keys k LEFT JOIN pairs p ON p.order_id = k.order_id) k),
per_order AS (
  SELECT order_id, customer_id,
         CASE WHEN COUNT(seller_id) > 0 AND COUNT(d) = COUNT(seller_id) THEN MAX(d) END AS distance_km
  FROM km GROUP BY order_id, customer_id),
rows AS (
  SELECT r.is_late, r.actual_delivery_days, o.distance_km
  FROM order_delay r
  LEFT JOIN per_order o ON o.order_id = r.order_id AND o.customer_id = r.customer_id),
b AS (
  SELECT {_LABEL_SQL} AS distance_band, {_START_SQL} AS band_start_km,
         COUNT(*) AS delivered, COUNT(CASE WHEN is_late = 1 THEN 1 END) AS late,
         AVG(actual_delivery_days) AS avg_days, AVG(distance_km) AS avg_km
  FROM rows GROUP BY 1, 2)
SELECT distance_band, band_start_km, delivered, late,
       CASE WHEN delivered > 0 THEN (late * 20000 + delivered) // (2 * delivered) / 100.0 END AS late_pct,
       ROUND(avg_days, 2) AS avg_delivery_days, ROUND(avg_km, 2) AS avg_distance_km
FROM b"""
