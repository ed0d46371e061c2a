"""Is late delivery associated with bad reviews? Proportion tests and a logistic model.

The two-sample counts, z statistic and confidence interval are column
arithmetic over a two-row aggregate. The logistic regression is MLlib's
``GeneralizedLinearRegression`` (binomial family, logit link), fitted by
iteratively reweighted least squares: each iteration is one distributed pass
over the modelling rows, and only the coefficient vector and its covariance
reach the driver. Adjusted rates are predictions averaged by Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.flags import is_bad
from orderlens.functions.normal import Z_975, normal_quantile, two_sided_normal_p
from orderlens.operators.delay import reviewed
from orderlens.session import shared_dir

# Terms reported from the fitted model; their estimates do not depend on which
# category / state level is the reference.
REPORTED_TERMS = ("is_late", "log1p_order_value")


def two_sample_counts(delay: DataFrame) -> DataFrame:
    """Reviewed delivered orders and bad-review counts per late flag."""
    return (
        reviewed(delay)
        .groupBy("is_late")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(is_bad(F.col("review_score")), 1)).alias("bad_orders"),
        )
        .orderBy("is_late")
    )


def _sample_row(counts: DataFrame) -> DataFrame:
    """Pivot the (at most) two count rows into one row n0, bad0, n1, bad1 (0 when absent)."""
    def pick(flag: int, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_late") == flag, F.col(col))), F.lit(0)).cast("long")

    return counts.agg(
        pick(0, "orders").alias("n0"),
        pick(0, "bad_orders").alias("bad0"),
        pick(1, "orders").alias("n1"),
        pick(1, "bad_orders").alias("bad1"),
    )


def two_proportion_ztest(delay: DataFrame) -> DataFrame:
    """Pooled two-sided z-test of on-time vs late bad-review rates (on time first)."""
    row = _sample_row(two_sample_counts(delay))
    n0, b0, n1, b1 = (F.col(c).cast("double") for c in ("n0", "bad0", "n1", "bad1"))
    pooled = F.try_divide(b0 + b1, n0 + n1)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    valid = (F.col("n0") > 0) & (F.col("n1") > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(valid, (b0 / n0 - b1 / n1) / se)
    withz = row.select("n0", "bad0", "n1", "bad1", z.alias("z"))
    return withz.select("*", two_sided_normal_p(F.col("z")).alias("p_value"))


def proportion_diff_ci(delay: DataFrame, level: float = 0.95) -> DataFrame:
    """Late minus on-time bad rate in points with an unpooled normal interval (unrounded)."""
    c = Z_975 if level == 0.95 else normal_quantile(level)
    row = _sample_row(two_sample_counts(delay))
    n0, b0, n1, b1 = (F.col(x).cast("double") for x in ("n0", "bad0", "n1", "bad1"))
    r0, r1 = b0 / n0, b1 / n1
    d = r1 - r0
    se = F.sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0)
    valid = (F.col("n0") > 0) & (F.col("n1") > 0)
    return row.select(
        F.when(valid, d * 100).alias("diff_pp"),
        F.when(valid, (d - F.lit(c) * se) * 100).alias("ci_low_pp"),
        F.when(valid, (d + F.lit(c) * se) * 100).alias("ci_high_pp"),
    )


def model_dataset(category: DataFrame, delay: DataFrame) -> DataFrame:
    """Modelling rows: reviewed delivered orders with state, value and exactly one category."""
    single = (
        category.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("category").alias("category"))
        .filter(F.col("n") == 1)
        .select("order_id", "category")
    )
    rows = reviewed(delay).filter(
        F.col("customer_state").isNotNull() & F.col("order_value").isNotNull()
    ).select("order_id", "review_score", "is_late", "order_value", "customer_state")
    return rows.join(single, "order_id").select(
        "order_id",
        F.when(is_bad(F.col("review_score")), 1).otherwise(0).alias("bad"),
        F.col("is_late").cast("int").alias("is_late"),
        F.col("order_value").cast("double").alias("order_value"),
        "category",
        "customer_state",
    )


@dataclass
class GlmFit:
    """A fitted bad-review model with its feature pipeline."""

    model: object
    rows: int
    spark: SparkSession
    design: DataFrame

    def coefficient(self, term: str) -> tuple[float, float, float]:
        """(estimate, standard error, Wald p-value) of a reported term."""
        i = REPORTED_TERMS.index(term)
        estimate = float(self.model.coefficients[i])
        se = float(self.model.summary.coefficientStandardErrors[i])
        # Two-sided normal tail from erfc keeps tiny p-values that 1 - cdf rounds to 0.
        p = math.erfc(abs(estimate / se) / math.sqrt(2.0)) if se > 0 else float("nan")
        return estimate, se, p


def _feature_pipeline() -> Pipeline:
    # Levels are indexed alphabetically and the last one is dropped as the
    # reference, so the encoding is deterministic across runs.
    indexer = StringIndexer(
        inputCols=["category", "customer_state"],
        outputCols=["category_idx", "state_idx"],
        stringOrderType="alphabetAsc",
        handleInvalid="error",
    )
    encoder = OneHotEncoder(
        inputCols=["category_idx", "state_idx"], outputCols=["category_vec", "state_vec"], dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=["is_late", "log1p_order_value", "category_vec", "state_vec"], outputCol="features"
    )
    return Pipeline(stages=[indexer, encoder, assembler])


def _prepare(dataset: DataFrame) -> DataFrame:
    return dataset.select(
        F.col("bad").cast("double").alias("bad"),
        F.col("is_late").cast("double").alias("is_late"),
        F.log1p("order_value").alias("log1p_order_value"),
        "category",
        "customer_state",
    )


def fit_bad_review_glm(dataset: DataFrame, max_iter: int = 50, tol: float = 1e-8) -> GlmFit:
    """Fit ``bad ~ is_late + log1p(order_value) + C(category) + C(state)``, logit link, no penalty.

    The prepared rows are written once for the encoding, and label and feature
    vector once for the fit (both below the session's checkpoint folder), so that no
    iteration repeats a join or the encoding, and a lost executor replays neither.
    """
    shared_dir(dataset.sparkSession)  # make sure a checkpoint folder is configured
    prepared = _prepare(dataset).checkpoint(eager=True)
    design = _feature_pipeline().fit(prepared).transform(prepared).select("bad", "is_late", "features").checkpoint(eager=True)
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        labelCol="bad",
        featuresCol="features",
        fitIntercept=True,
        regParam=0.0,
        maxIter=max_iter,
        tol=tol,
        solver="irls",
        linkPredictionCol="link",
    )
    model = glm.fit(design)
    return GlmFit(
        model=model,
        rows=int(model.summary.numInstances),
        spark=dataset.sparkSession,
        design=design,
    )


def bad_review_glm(fit: GlmFit) -> DataFrame:
    """Estimate, standard error and Wald p-value of the reported terms."""
    rows = [(t, *fit.coefficient(t)) for t in REPORTED_TERMS]
    return fit.spark.createDataFrame(rows, "term string, coefficient double, std_error double, p_value double")


def late_odds_ratio(fit: GlmFit) -> DataFrame:
    """Adjusted odds ratio of a bad review for late orders, its p-value and the rows fitted."""
    coef, _, p = fit.coefficient("is_late")
    return fit.spark.createDataFrame(
        [(math.exp(coef), p, fit.rows)], "odds_ratio double, p_value double, rows bigint"
    )


def adjusted_rates(fit: GlmFit) -> DataFrame:
    """Mean predicted bad probability with every order set on time vs late, in percent.

    A row's predictor without its own lateness is the same in both scenarios, so one
    pass over the fitted rows gives both means.
    """
    effect, _, _ = fit.coefficient("is_late")
    link = F.col("link") - F.lit(effect) * F.col("is_late")

    def mean_prediction(flag: int) -> Column:
        return F.avg(1 / (1 + F.exp(-(link + F.lit(effect * flag))))) * 100

    return fit.model.transform(fit.design).agg(mean_prediction(0).alias("on_time_pct"), mean_prediction(1).alias("late_pct")).withColumn(
        "gap_pp", F.col("late_pct") - F.col("on_time_pct"))


def late_effect_within_sellers(delay: DataFrame, items: DataFrame) -> DataFrame:
    """Odds ratio of a bad review for late orders, compared only within the same seller and purchase month.

    One row: groups with both late and on-time orders, their orders, the crude
    odds ratio, and the Mantel-Haenszel one, which adds up the groups. Orders of
    several sellers are left out. A ratio is NULL if its denominator is 0.
    """
    single = items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"), F.max("seller_id").alias("other")).where("seller_id = other")
    late, bad = F.col("is_late") == 1, is_bad(F.col("review_score"))
    cells = {"a": late & bad, "b": late & ~bad, "c": ~late & bad, "d": ~late & ~bad}
    groups = reviewed(delay).join(single, "order_id").groupBy("seller_id", "purchase_month").agg(
        *(F.count(F.when(cell, 1)).cast("double").alias(name) for name, cell in cells.items())
    ).where("a + b > 0 and c + d > 0").withColumn("n", F.expr("a + b + c + d"))
    return groups.agg(
        F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
        F.expr("try_divide(sum(a) * sum(d), sum(b) * sum(c))").alias("crude_odds_ratio"),
        F.expr("try_divide(sum(a * d / n), sum(b * c / n))").alias("odds_ratio"))


LATE_EFFECT_WITHIN_SELLERS_SQL = """
WITH s AS (SELECT order_id, MIN(seller_id) AS seller_id FROM order_items GROUP BY order_id HAVING COUNT(DISTINCT seller_id) = 1),
g AS (SELECT s.seller_id, d.purchase_month, COUNT(*) * 1.0::DOUBLE AS n, SUM((is_late = 1 AND review_score <= 2)::INT)::DOUBLE AS a,
             SUM((is_late = 1 AND review_score > 2)::INT)::DOUBLE AS b, SUM((is_late = 0 AND review_score <= 2)::INT)::DOUBLE AS c,
             SUM((is_late = 0 AND review_score > 2)::INT)::DOUBLE AS d
      FROM order_delay d JOIN s ON s.order_id = d.order_id WHERE review_score IS NOT NULL GROUP BY ALL HAVING MAX(is_late) > MIN(is_late))
SELECT COUNT(*) AS groups, COALESCE(SUM(n), 0)::BIGINT AS orders, SUM(a) * SUM(d) / NULLIF(SUM(b) * SUM(c), 0) AS crude_odds_ratio,
       SUM(a * d / n) / NULLIF(SUM(b * c / n), 0) AS odds_ratio FROM g"""

TWO_SAMPLE_COUNTS_SQL = """
SELECT is_late, COUNT(*) AS orders, COUNT(CASE WHEN review_score <= 2 THEN 1 END) AS bad_orders
FROM order_delay WHERE review_score IS NOT NULL GROUP BY is_late ORDER BY is_late"""

_SAMPLE_ROW_SQL = f"""
SELECT COALESCE(SUM(CASE WHEN is_late = 0 THEN orders END), 0) AS n0,
       COALESCE(SUM(CASE WHEN is_late = 0 THEN bad_orders END), 0) AS bad0,
       COALESCE(SUM(CASE WHEN is_late = 1 THEN orders END), 0) AS n1,
       COALESCE(SUM(CASE WHEN is_late = 1 THEN bad_orders END), 0) AS bad1
FROM ({TWO_SAMPLE_COUNTS_SQL}) c"""

TWO_PROPORTION_Z_SQL = f"""
WITH s AS ({_SAMPLE_ROW_SQL}),
p AS (SELECT *, (bad0 + bad1) * 1.0 / (n0 + n1) AS pooled FROM s)
SELECT CAST(n0 AS BIGINT) AS n0, CAST(bad0 AS BIGINT) AS bad0, CAST(n1 AS BIGINT) AS n1, CAST(bad1 AS BIGINT) AS bad1,
       (bad0 * 1.0 / n0 - bad1 * 1.0 / n1) / sqrt(pooled * (1 - pooled) * (1.0 / n0 + 1.0 / n1)) AS z
FROM p"""

PROPORTION_DIFF_CI_SQL = f"""
WITH s AS ({_SAMPLE_ROW_SQL}),
r AS (SELECT bad0 * 1.0 / n0 AS r0, bad1 * 1.0 / n1 AS r1, n0, n1 FROM s)
SELECT (r1 - r0) * 100 AS diff_pp,
       (r1 - r0 - 1.959963984540054 * sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0)) * 100 AS ci_low_pp,
       (r1 - r0 + 1.959963984540054 * sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0)) * 100 AS ci_high_pp
FROM r"""

MODEL_DATASET_SQL = """
SELECT d.order_id, CASE WHEN d.review_score <= 2 THEN 1 ELSE 0 END AS bad, d.is_late,
       CAST(d.order_value AS DOUBLE) AS order_value, s.category, d.customer_state
FROM order_delay d
JOIN (SELECT order_id, MIN(category) AS category FROM order_category GROUP BY order_id HAVING COUNT(*) = 1) s
  ON s.order_id = d.order_id
WHERE d.review_score IS NOT NULL AND d.customer_state IS NOT NULL AND d.order_value IS NOT NULL"""
