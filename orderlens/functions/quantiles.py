"""Exact interpolated quantiles without gathering the whole column in one task.

Spark's exact ``percentile`` merges one counter per distinct value into a
single final task. Here the quantile is found in two passes instead:

1. one aggregate gives the row count n and, from a Greenwald-Khanna sketch
   (``percentile_approx``, rank error at most n / ``accuracy``), two values
   whose ranks bracket the target rank q (n - 1) by a margin wider than the
   sketch's error;
2. a second aggregate groups the values below the bracket into one row,
   those above into another, and only the values inside the bracket (a few ranks at small n, about 6e-6 n at large
   n, grouped by value) are ranked exactly to pick the two neighbours and
   interpolate.

Both passes are distributed aggregates; the ranking step sees only the
narrow band. The result is the same value as linear interpolation at
position q (n - 1) over the sorted column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 1_000_000
# Margins (fractions of n) probed around the target in one sketch pass. The
# smallest margin worth at least the sketch's rank error plus three ranks is
# used, so the exactly ranked band stays a few ranks wide at small n and about
# 3e-6 n at large n.
MARGINS = (1e-6, 3e-6, 1e-5, 3e-5, 1e-4, 3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 0.1, 0.3, 1.0)


def exact_quantile(
    df: DataFrame,
    value: Column | str,
    q: float,
    alias: str = "quantile",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One-row frame with the exact linearly interpolated ``q`` quantile of ``value``.

    NULL values are ignored; the result is NULL for an empty input.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    probes = [max(q - m, 0.0) for m in MARGINS] + [min(q + m, 1.0) for m in MARGINS]
    sketch = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in probes]), accuracy).alias("br"),
    )
    n = F.col("n")
    lo, hi = F.lit(None).cast("double"), F.lit(None).cast("double")
    for i, m in reversed(list(enumerate(MARGINS))):
        enough = F.lit(m) * n >= n / F.lit(float(accuracy)) + 3
        lo_i = F.lit(None).cast("double") if q - m <= 0 else F.col("br")[i]
        hi_i = F.lit(None).cast("double") if q + m >= 1 else F.col("br")[len(MARGINS) + i]
        lo, hi = F.when(enough, lo_i).otherwise(lo), F.when(enough, hi_i).otherwise(hi)
    sketch = sketch.select(n.alias("n"), lo.alias("lo"), hi.alias("hi"), (F.lit(q) * (n - 1)).alias("pos"))
    # The sketch is one row: the broadcast cross join only attaches its values
    # to each row (no pairs are formed) and is computed once.
    tagged = values.crossJoin(F.broadcast(sketch))
    tier = (
        F.when(F.col("lo").isNotNull() & (F.col("v") < F.col("lo")), 0)
        .when(F.col("hi").isNotNull() & (F.col("v") > F.col("hi")), 2)
        .otherwise(1)
    )
    # One grouped pass: every value below the bracket collapses into one row,
    # every value above into another, band values stay one row per value.
    grouped = tagged.groupBy(tier.alias("tier"), F.when(tier == 1, F.col("v")).alias("v")).agg(
        F.count(F.lit(1)).alias("c"), F.first("pos").alias("pos")
    )
    # The grouped rows are the band (see MARGINS) plus two, so ranking them in
    # one window partition is bounded.
    before = F.sum("c").over(Window.orderBy("tier", "v").rowsBetween(Window.unboundedPreceding, -1))
    ranked = grouped.filter(F.col("tier") < 2).withColumn("start", F.coalesce(before, F.lit(0))).filter(
        F.col("tier") == 1
    )
    pos = F.col("pos")
    k0, k1 = F.floor(pos), F.ceil(pos)

    def covers(k: Column) -> Column:
        return (F.col("start") <= k) & (k < F.col("start") + F.col("c"))

    picked = ranked.agg(
        F.max(F.when(covers(k0), F.col("v"))).alias("v0"),
        F.max(F.when(covers(k1), F.col("v"))).alias("v1"),
        F.first("pos").alias("pos"),
    )
    frac = F.col("pos") - F.floor(F.col("pos"))
    return picked.select((F.col("v0") + frac * (F.col("v1") - F.col("v0"))).alias(alias))
