"""Distance bands and review answer times on hand-made rows, against brute force.

All ids, zip prefixes and coordinates are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.geo import COUNTRY_BOX, EARTH_RADIUS_KM, haversine_km
from orderlens.operators import geography as geo
from orderlens.operators import reviews as rv

GEO = [
    (100, -23.5, -46.6), (100, -23.5, -46.6), (100, -23.7, -46.8),  # exact copy, mean of distinct
    (100, 40.0, -3.7),                                                # outside the country: dropped
    (200, -22.9, -43.2),
    (300, -3.7, -38.5),
    (400, 10.0, 10.0),                                                # only an outside point
]
CUSTOMERS = [("c1", 100), ("c2", 200), ("c3", 400), ("c4", None), ("c5", 100), ("c5", 300)]
SELLERS = [("s1", 100), ("s2", 300), ("s3", 999)]
ITEMS = [("o1", "s1"), ("o1", "s1"), ("o2", "s1"), ("o2", "s2"), ("o3", "s1"), ("o4", "s3"),
         ("o5", "s1"), ("o5", "s3"), ("o7", "s1"), ("o9", "s1"), ("o10", "s2")]
# (order_id, customer_id, is_late, actual_delivery_days); o1 appears twice, o6 has no items.
DELAY = [("o1", "c1", 0, 3), ("o1", "c1", 0, 3), ("o2", "c2", 1, 20), ("o3", "c3", 0, 5),
         ("o4", "c1", 1, 9), ("o5", "c1", 0, 4), ("o6", "c2", 0, 2), ("o7", None, 1, 30),
         ("o9", "c5", 1, 15), ("o10", "c5", 0, 6)]


def _hav(p, q):
    (la1, lo1), (la2, lo2) = p, q
    a = (math.sin(math.radians(la2 - la1) / 2) ** 2
         + math.cos(math.radians(la1)) * math.cos(math.radians(la2)) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(math.sqrt(a), 1.0))


def _expected_bands():
    south, north, west, east = COUNTRY_BOX
    pts = {}
    for z, la, lo in set(GEO):
        if south <= la <= north and west <= lo <= east:
            pts.setdefault(z, []).append((la, lo))
    mean = {z: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for z, v in pts.items()}
    czip, szip = {}, {}
    for c, z in CUSTOMERS:
        if z is not None:
            czip[c] = max(czip.get(c, z), z)
    for s, z in SELLERS:
        szip[s] = z
    sellers_of = {}
    for o, s in set(ITEMS):
        sellers_of.setdefault(o, set()).add(s)

    def distance(order, cust):
        cp = mean.get(czip.get(cust))
        ss = sellers_of.get(order, set())
        if cp is None or not ss or any(mean.get(szip.get(s)) is None for s in ss):
            return None
        return max(_hav(cp, mean[szip[s]]) for s in ss)

    edges = geo.DISTANCE_EDGES_KM
    labels = geo.distance_band_labels(edges)
    bands = {}
    for o, c, late, days in DELAY:
        km = distance(o, c)
        if km is None:
            key = (geo.UNKNOWN_BAND, None)
        else:
            i = max(j for j, lo in enumerate(edges) if km >= lo)
            key = (labels[i], edges[i])
        bands.setdefault(key, []).append((late, days, km))
    out = []
    for (label, start), rows in bands.items():
        n, lt = len(rows), sum(r[0] for r in rows)
        kms = [r[2] for r in rows if r[2] is not None]
        out.append((label, start, n, lt, math.floor((lt * 20000 + n) / (2 * n)) / 100.0,
                    round(sum(r[1] for r in rows) / n, 2), round(sum(kms) / len(kms), 2) if kms else None))
    return sorted(out, key=lambda r: (r[1] is None, r[1] or 0))


def test_distance_bands_match_brute_force(spark):
    geoloc = spark.createDataFrame(GEO, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    customers = spark.createDataFrame(CUSTOMERS, "customer_id string, customer_zip_code_prefix int")
    sellers = spark.createDataFrame(SELLERS, "seller_id string, seller_zip_code_prefix int")
    items = spark.createDataFrame(ITEMS, "order_id string, seller_id string")
    delay = spark.createDataFrame(DELAY, "order_id string, customer_id string, is_late int, actual_delivery_days int")
    got = [tuple(r) for r in geo.delivery_distance_delay(delay, items, customers, sellers, geoloc).collect()]
    want = _expected_bands()
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert math.isclose(g[5], w[5])
        assert (g[6] is None and w[6] is None) or math.isclose(g[6], w[6], rel_tol=1e-9)
    assert sum(g[2] for g in got) == len(DELAY)
    assert dict((g[0], g[2]) for g in got)[geo.UNKNOWN_BAND] == 5


def test_zip_points_drop_copies_and_outside_points(spark):
    geoloc = spark.createDataFrame(GEO, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    got = {r.zip_prefix: (r.lat, r.lng) for r in geo.zip_points(geoloc).collect()}
    assert set(got) == {100, 200, 300}
    assert math.isclose(got[100][0], -23.6) and math.isclose(got[100][1], -46.7)


def _ts(day: int, seconds: float = 0.0) -> datetime:
    return datetime(2018, 3, day) + timedelta(seconds=seconds)


REVIEWS = [
    ("r1", "o1", 5, _ts(1), _ts(1, 3600)),              # answered after one hour
    ("r1", "o1", 5, _ts(1), _ts(1, 3600)),              # exact copy: counts once
    ("r2", "o2", 5, _ts(1), _ts(2)),                    # exactly one day
    ("r3", "o3", 1, _ts(1), _ts(4)),                    # exactly three days
    ("r4", "o4", 1, _ts(1), _ts(4, 0.000001)),          # just over three days
    ("r5", "o5", 1, _ts(1), None),                      # unanswered
    ("r6", "o6", None, _ts(2), _ts(12)),                # NULL score
    ("r1", "o7", 2, _ts(3), _ts(3, 7200)),              # repeated review id on another order
]


def test_review_answer_time_matches_brute_force(spark):
    schema = T.StructType([
        T.StructField("review_id", T.StringType()), T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ])
    got = [tuple(r) for r in rv.review_answer_time(spark.createDataFrame(REVIEWS, schema)).collect()]
    groups = {}
    for _, _, score, created, answered in set(REVIEWS):
        gap = None if answered is None else (answered - created) / timedelta(days=1)
        groups.setdefault(score, []).append(gap)
    want = []
    for score in sorted(groups, key=lambda s: (s is None, s or 0)):
        gaps = [g for g in groups[score] if g is not None]
        n = len(gaps)

        def pct(k):
            return math.floor((k * 20000 + n) / (2 * n)) / 100.0 if n else None

        want.append((score, len(groups[score]), n, round(sum(gaps) / n, 2) if n else None,
                     round(max(gaps), 2) if n else None,
                     pct(sum(g <= 1 for g in gaps)), pct(sum(g <= 3 for g in gaps))))
    assert got == want
    assert got[0][:3] == (1, 3, 2) and got[0][5:] == (0.0, 50.0)


def test_distance_of_a_missing_point_is_null(spark):
    df = spark.createDataFrame([(-23.5, -46.6, None, None), (-23.5, -46.6, -23.5, -46.6)],
                               "a double, b double, c double, d double")
    got = [r.km for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()]
    assert got[0] is None and got[1] == 0.0
