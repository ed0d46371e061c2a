"""How fast reviews are answered, and what customers of late orders complain about.

A review is answered when it has an answer time; the gap is measured from
its creation time (midnight of the creation day) to the answer, in days.
Exact copies of a review row count once. The grouping key has a handful of
values, one of which holds most rows, so the aggregate combines map-side
and ships one partial row per score and task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.flags import is_bad
from orderlens.functions.numeric import count_pct, round_half_up

_MICROS_PER_DAY = 86_400_000_000


def review_answer_time(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered, mean and longest answer days, % answered within 1 and 3 days."""
    rows = reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
    ).distinct()
    gap = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    per_score = rows.select("review_score", gap.alias("gap_us")).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("gap_us").alias("answered"),
        F.avg(F.col("gap_us") / F.lit(float(_MICROS_PER_DAY))).alias("avg_days"),
        F.max("gap_us").alias("max_us"),
        F.count(F.when(F.col("gap_us") <= _MICROS_PER_DAY, 1)).alias("within_1d"),
        F.count(F.when(F.col("gap_us") <= 3 * _MICROS_PER_DAY, 1)).alias("within_3d"),
    )
    return per_score.select(
        "review_score",
        "reviews",
        "answered",
        round_half_up("avg_days").alias("avg_answer_days"),
        round_half_up(F.col("max_us") / F.lit(float(_MICROS_PER_DAY))).alias("max_answer_days"),
        count_pct("within_1d", "answered").alias("within_1d_pct"),
        count_pct("within_3d", "answered").alias("within_3d_pct"),
    ).orderBy(F.col("review_score").asc_nulls_last())


REVIEW_ANSWER_TIME_SQL = """
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
           FROM order_reviews),
g AS (SELECT review_score, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS gap_us FROM r),
s AS (SELECT review_score, COUNT(*) AS reviews, COUNT(gap_us) AS answered,
             AVG(gap_us / 86400000000.0) AS avg_days, MAX(gap_us) AS max_us,
             COUNT(CASE WHEN gap_us <= 86400000000 THEN 1 END) AS d1,
             COUNT(CASE WHEN gap_us <= 3 * 86400000000 THEN 1 END) AS d3
      FROM g GROUP BY review_score)
SELECT review_score, reviews, answered, ROUND(avg_days, 2) AS avg_answer_days,
       ROUND(max_us / 86400000000.0, 2) AS max_answer_days,
       CASE WHEN answered > 0 THEN (d1 * 20000 + answered) // (2 * answered) / 100.0 END AS within_1d_pct,
       CASE WHEN answered > 0 THEN (d3 * 20000 + answered) // (2 * answered) / 100.0 END AS within_3d_pct
FROM s"""


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as one character where Unicode has one; Spark has no function for it."""
    return texts.str.normalize("NFC")


def late_review_words(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Words of bad reviews, by how much more often they occur where the order came late.

    ``log_odds`` compares the odds that a bad review of a late order holds the
    word with the odds for one of an order on time, half a review added to each
    count. Case and the way accents are encoded do not matter. Common words are
    counted per task before they are shuffled.
    """
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    delivered = orders.where("order_delivered_customer_date IS NOT NULL").select("order_id", late.alias("late"))
    # Copies of a review count once; max() gives the same text in every run.
    judged = (
        reviews.where(is_bad(F.col("review_score")))
        .groupBy("review_id", "order_id").agg(F.max(F.struct("review_comment_title", "review_comment_message")).alias("texts"))
        .join(delivered, "order_id").select("late", F.concat_ws("\n", "texts.*").alias("text")).where(r"text RLIKE '\\p{L}'")
    )
    words = F.regexp_extract_all("text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    line = _composed(F.array_join(F.transform(words, F.lower), " "))
    per_word = judged.select("late", F.explode(F.array_distinct(F.split(line, " "))).alias("word")).groupBy("word").agg(
        F.count_if("late").alias("late_reviews"), F.count_if(~F.col("late")).alias("on_time_reviews"))
    sides = judged.agg(F.struct(F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("on_time"))).scalar()

    def log_odds(count: str, side: str):
        return F.log((F.col(count) + 0.5) / (sides[side] - F.col(count) + 0.5))

    return per_word.select(
        "word", "late_reviews", "on_time_reviews",
        F.round(log_odds("late_reviews", "late") - log_odds("on_time_reviews", "on_time"), 4).alias("log_odds"))


LATE_REVIEW_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, order_id, concat_ws(chr(10), review_comment_title, review_comment_message) AS text
           FROM order_reviews WHERE review_score <= 2),
t AS (SELECT r.review_id, r.order_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
             UNNEST(list_distinct(list_transform(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'), lambda w: nfc_normalize(lower(w))))) AS word
      FROM r JOIN shop_orders o ON o.order_id = r.order_id WHERE o.order_delivered_customer_date IS NOT NULL),
n AS (SELECT COUNT(DISTINCT CASE WHEN late THEN (review_id, order_id) END) AS late, COUNT(DISTINCT CASE WHEN NOT late THEN (review_id, order_id) END) AS on_time
      FROM t),
c AS (SELECT word, COUNT(CASE WHEN late THEN 1 END) AS a, COUNT(CASE WHEN NOT late THEN 1 END) AS b FROM t GROUP BY word)
SELECT word, a AS late_reviews, b AS on_time_reviews,
       ROUND(ln((a + 0.5) / (n.late - a + 0.5)) - ln((b + 0.5) / (n.on_time - b + 0.5)), 4) AS log_odds
FROM c, n"""
