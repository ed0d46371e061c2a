"""Business definitions as column expressions.

* late: delivered strictly after the promised timestamp; NULL when undelivered.
* on time: delivered at or before the promised timestamp; NULL when undelivered.
* bad review: order-level score <= 2; good review: score >= 4; an averaged
  score such as 2.5 or 3.5 is neither.
* business order: status present and not canceled / unavailable (exact match).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that take an order out of business (sales) metrics.
EXCLUDED_STATUSES = ("canceled", "unavailable")

# Order statuses the marketplace emits; anything else is invalid on ingest.
KNOWN_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")

BAD_SCORE_MAX = 2
GOOD_SCORE_MIN = 4

# Upper edges (in whole days late) of the delay buckets after the on-time one.
DEFAULT_DELAY_EDGES = (0, 2, 5, 10)


def is_business(status: Column) -> Column:
    """True for orders that count in sales metrics; NULL status is excluded."""
    return status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES)


def late_flag(delivered: Column, promised: Column) -> Column:
    """1 late, 0 on time or early, NULL when not delivered."""
    return F.when(delivered.isNull(), F.lit(None).cast("int")).when(delivered > promised, 1).otherwise(0)


def on_time_flag(delivered: Column, promised: Column) -> Column:
    """1 delivered at or before the promise, 0 later, NULL when not delivered."""
    return F.when(delivered.isNull(), F.lit(None).cast("int")).when(delivered <= promised, 1).otherwise(0)


def stage_flag(ts: Column) -> Column:
    """1 when the stage timestamp is present, whatever the status says."""
    return F.when(ts.isNotNull(), 1).otherwise(0)


def bad_flag(score: Column) -> Column:
    """1 bad (score <= 2), 0 scored otherwise, NULL when unscored."""
    return F.when(score <= BAD_SCORE_MAX, 1).when(score.isNotNull(), 0)


def is_bad(score: Column) -> Column:
    return score <= BAD_SCORE_MAX


def is_good(score: Column) -> Column:
    return score >= GOOD_SCORE_MIN


def delay_bucket_labels(edges: Sequence[int] = DEFAULT_DELAY_EDGES) -> list[str]:
    """Bucket keys in order: on time, late the same day, then one per edge span."""
    labels = ["on_time", "late_lt_1d"]
    prev = edges[0]
    for edge in edges[1:]:
        labels.append(f"late_{prev + 1}_{edge}d")
        prev = edge
    labels.append(f"late_ge_{prev + 1}d")
    return labels


def delay_bucket(is_late: Column, delay_days: Column, edges: Sequence[int] = DEFAULT_DELAY_EDGES) -> Column:
    """Delay bucket key, tested in order: on time, same-day late, <= each edge, beyond.

    Same-day lateness (delivered after the promised time but on the promised
    calendar day) has ``delay_days`` 0 and gets its own bucket.
    """
    labels = delay_bucket_labels(edges)
    expr = F.when(is_late == 0, labels[0]).when(delay_days <= edges[0], labels[1])
    for edge, label in zip(edges[1:], labels[2:-1]):
        expr = expr.when(delay_days <= edge, label)
    return expr.otherwise(labels[-1])


def delay_sort_key(is_late: Column, delay_days: Column) -> Column:
    """Per-order sort key for buckets: -1 on time, else the days late."""
    return F.when(is_late == 0, F.lit(-1)).otherwise(delay_days)
