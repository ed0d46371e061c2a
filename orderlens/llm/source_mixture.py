"""Mix sources to target weights by fitting word budgets with subset sums.

Documents are counted by source and exact length. For each source the counts
alone decide how many documents of each length to take: whole copies first, an
even part of every length next, where what one length cannot use goes to the
next longer one, and a bounded knapsack over lengths for what then remains of
the budget, less than the longest document. Seeded hashes then choose the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
SEED = 17

#: Hash buckets that spread the choice among equally long documents of one source over tasks.
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` of all words. No source gets more than ``max_copies``
    times its size; what that leaves over goes to the others by weight.
    """
    # One row per source: small enough for windows without partitions.
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_level = everything.orderBy("level", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*map(F.lit, map(float, weights)))
    return (
        sizes
        .withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", max_copies * F.col("source_size").cast("double"))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("left", total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
        # Sources fill up in the order of their level; the first that does not sets the level of all after it.
        .withColumn("reached", F.when(F.col("left") / F.col("weight_left") < F.col("level"), F.col("left") / F.col("weight_left")))
        .withColumn("target", F.when(F.col("reached").isNull(), F.col("cap")).otherwise(F.col("weight") * F.max("reached").over(everything)))
        .select("source", "source_size", "target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as found."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.zeros(len(lengths), np.int64)
    if budget <= 0:
        return taken
    order = np.argsort(lengths, kind="stable")
    # Words due so far, times ``total``: always less than one document of the length just dealt with.
    due = 0
    for k in order:
        length, n = int(lengths[k]), int(counts[k])
        if length:
            taken[k], due = divmod(due + n * length * budget, length * total)
        else:
            taken[k] = n * budget // total
    rest = due // total
    # reached[s]: the chunk (length, copies) that first made the sum s.
    reached = np.full(rest + 1, -1, np.int64)
    reached[0] = 0
    chunks = [(-1, 0)]
    # Long ones first: few documents then fill the rest.
    for k in order[::-1]:
        if not 0 < lengths[k] <= rest or reached[rest] >= 0:
            continue
        left, copies = min(int(counts[k] - taken[k]), rest // int(lengths[k])), 1
        while left and reached[rest] < 0:
            copies = min(copies, left)
            words = copies * int(lengths[k])
            if words <= rest:
                new = np.flatnonzero((reached[:rest + 1 - words] >= 0) & (reached[words:] < 0)) + words
                reached[new] = len(chunks)
                chunks.append((k, copies))
            left -= copies
            copies *= 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        k, copies = chunks[reached[at]]
        taken[k] += copies
        at -= copies * int(lengths[k])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document and how many documents of each length get one more, for one source."""
    lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    total, budget = int((lengths * counts).sum()), round(float(rows["target"].iloc[0]))
    copies = budget // total if total else 0
    return rows.assign(copies=copies, extra=fit_counts(lengths, counts, budget - copies * total))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES, seed: int = SEED,
) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words the mix takes of it.

    ``taken`` is ``size`` times the document's copies in the mix (``copies``,
    at most ``max_copies``). The same rows and seed give the same mix.

    Null and empty texts have size 0 and take nothing. Documents without a
    source form one source. Of documents with equal ids any may be chosen.
    An empty table gives an empty mix. Other columns are ignored.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        order.alias("place"), F.pmod(order, F.lit(BUCKETS)).alias("bucket"))
    # Null sources take part in joins under a flag of their own.
    sized = sized.withColumn("named", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit("")))
    key = ["named", "source", "size"]
    by_bucket = sized.groupBy(*key, "bucket").agg(F.count(F.lit(1)).alias("in_bucket"))
    by_length = by_bucket.groupBy(*key).agg(F.sum("in_bucket").alias("n"))
    sizes = by_length.groupBy("named", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(
        sizes.select(F.when(F.col("named"), F.col("source")).alias("source"), "source_size"), weights, total_share, max_copies,
    ).select(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("source"), "source_size", "target")
    plan = by_length.join(targets, ["named", "source"]).groupBy("named", "source").applyInPandas(
        _plan, "named boolean, source string, size long, n long, source_size long, target double, copies long, extra long")
    before = F.sum("in_bucket").over(Window.partitionBy(*key).orderBy("bucket")) - F.col("in_bucket")
    quotas = (
        by_bucket.withColumn("before", before).join(plan, key)
        .select(*key, "bucket", "source_size", "target", "copies", (F.col("extra") - F.col("before")).alias("quota"))
        # Dealt by bucket as well, or the documents would follow the coarser key and equally long ones meet in one task.
        .repartition(*key, "bucket"))
    rank = F.row_number().over(Window.partitionBy(*key, "bucket").orderBy("place", "doc_id"))
    return (
        sized.join(quotas, [*key, "bucket"])
        .withColumn("copies", F.col("copies") + (rank <= F.col("quota")).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))
