"""Near-duplicate vectors, found through the order of their nearest reference points.

Some vectors that lie well apart serve as pivots. Each vector is described by
its nearest pivots, and every pivot lists the vectors near it. Vectors that
share enough pivots are compared by cosine, in double precision.

Pairs that share ``SHARED_PIVOTS`` of their ``NEAREST_PIVOTS`` also share one of
the first ``NEAREST_PIVOTS - SHARED_PIVOTS + 1`` when all lists are read in one
order. So a vector stands in that many lists only, and a pair counts in the
first list it shares. A list too long for one task is cut into blocks, and each
pair of blocks is compared on its own. Only sums and groups leave a task, never
pairs; one vector stands for all its exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.checkpoints import checkpointed
from orderlens.llm.near_duplicates import components, linked_groups

MIN_COSINE = 0.98
NEAREST_PIVOTS = 8
SHARED_PIVOTS = 3

#: The number of pivots follows the square root of the number of vectors between these bounds.
PIVOTS = (64, 4096)
#: Pivots are chosen among this many vectors for each, none nearer to another than this cosine.
PIVOT_CHOICE, PIVOT_COSINE = 3, 0.6

BLOCK_VECTORS = 1024
TASK_POSTINGS = 16384

FOUND = T.StructType([T.StructField("node", T.LongType()), T.StructField("n_links", T.LongType()), T.StructField("group", T.LongType())])


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; dividing by the largest component first keeps squares finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: list[list[float]], n: int) -> dict[int, np.ndarray]:
    """At most ``n`` pivots for each vector length, no two of them alike; random ones where too few are."""
    pivots = {}
    for length in {len(v) for v in vectors}:
        found = directions(np.array([v for v in vectors if len(v) == length], dtype=float))
        chosen: list[int] = []
        for k, row in enumerate(found):
            if len(chosen) < n and (not chosen or (found[chosen] @ row).max() < PIVOT_COSINE):
                chosen.append(k)
        pivots[length] = found[chosen]
    return pivots


def pivots_for(pivots: dict[int, np.ndarray], length: int) -> np.ndarray:
    known = pivots.get(length, np.zeros((0, length)))
    if len(known) < PIVOTS[0]:
        known = np.vstack([known, np.random.default_rng(length).normal(size=(PIVOTS[0] - len(known), length))])
        pivots[length] = known = directions(known)
    return known


def _vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.values.to_numpy(zero_copy_only=False).astype(float), column.offsets.to_numpy()


def _nearest(pivots: dict[int, np.ndarray]):
    """Adds the numbers of each vector's nearest pivots, nearest first."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = _vectors(batch.column("embedding"))
            lengths = np.diff(offsets)
            described = np.zeros((len(batch), NEAREST_PIVOTS), np.int32)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                similar = directions(values[offsets[rows][:, None] + np.arange(length)]) @ pivots_for(pivots, int(length)).T
                described[rows] = np.argsort(-similar, axis=1, kind="stable")[:, :NEAREST_PIVOTS]
            at = np.arange(len(batch) + 1, dtype=np.int32) * NEAREST_PIVOTS
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(described.ravel()))], names=[*batch.schema.names, "pivots"])

    return nearest


def _has(pivots: np.ndarray) -> np.ndarray:
    """A row for each vector and a column for each pivot, 1 where the vector has it; -1 stands for none."""
    known, at = np.unique(pivots, return_inverse=True)
    has = np.zeros((len(pivots), len(known)), np.float32)
    has[np.arange(len(pivots))[:, None], at.reshape(pivots.shape)] = 1
    return has[:, known >= 0]


def _links(min_cosine: float):
    """Compares the vectors of each list, or of two of its blocks: links of each vector, and the group it falls in."""
    def links(postings: pa.Table) -> pa.Table:
        postings = postings.sort_by([("list", "ascending"), ("low", "ascending"), ("high", "ascending"), ("node", "ascending")]).combine_chunks()
        key = [postings.column(c).to_numpy() for c in ("list", "low", "high")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in key], axis=0)) + 1
        node, copies, pivot, block = (postings.column(c).to_numpy() for c in ("node", "copies", "pivot", "block"))
        values, offsets = _vectors(postings.column("embedding").combine_chunks())
        described = postings.column("pivots").combine_chunks().values.to_numpy().reshape(-1, NEAREST_PIVOTS)
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(node)]):
            if end - start < 2:
                continue
            rows = directions(values[offsets[start]:offsets[end]].reshape(end - start, -1))
            linked = rows @ rows.T >= min_cosine
            np.fill_diagonal(linked, False)
            if key[1][start] != key[2][start]:  # each block meets itself elsewhere
                linked &= block[start:end, None] != block[start:end]
            if not linked.any():  # most lists have no near vectors
                continue
            # Enough pivots in common, and none before this list's: that list has the pair.
            near = _has(described[start:end])
            before = _has(np.where(described[start:end] < pivot[start], described[start:end], -1))
            linked &= (near @ near.T >= SHARED_PIVOTS) & (before @ before.T == 0)
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            groups = linked_groups(linked[np.ix_(some, some)])
            found.append((node[start + some], linked[some] @ copies[start:end], node[start + some[groups]]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=FOUND.names)

    return links


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: the others linked with it, its component, and whether it is the one kept.

    Vectors (``vec_id``, ``embedding``, ``label``) are linked if their labels
    are equal and their cosine is at least ``min_cosine``. ``component_id`` is the
    smallest ``vec_id`` that can be reached over links; that vector is ``kept``.

    A vector without label, and one that is null, empty, zero or has a null or
    non-finite component, is linked with nothing and kept; so are vectors of
    different length. Equal vectors are linked with one another. A row without
    ``vec_id`` gets one from a hash of its vector, above all usual ids, also in
    the result. An empty table gives no rows; other columns are ignored.
    """
    values = F.col("embedding")
    own_id = F.xxhash64(values, "label").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    usable = (
        F.col("label").isNotNull() & values.isNotNull() & F.exists(values, lambda x: x != 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    number = vectors.schema["embedding"].dataType.elementType
    # Two hashes tell different vectors apart; adding 0 makes -0.0 equal to 0.0.
    plain = F.transform(values, lambda x: x + F.lit(0).cast(number))
    rows = checkpointed(vectors.select(
        F.coalesce(F.col("vec_id").cast("long"), own_id).alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.when(F.coalesce(usable, F.lit(False)), plain).alias("embedding"),
    ).withColumns({"copy_a": F.xxhash64("label", "embedding"), "copy_b": F.xxhash64(F.lit(1), "embedding", "label")}))
    comparable = rows.where("embedding is not null")
    groups = comparable.groupBy("copy_a", "copy_b").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    one_each = checkpointed(
        comparable.withColumnRenamed("vec_id", "node").join(groups, ["copy_a", "copy_b", "node"])
        .select("node", "copies", "label", "embedding", "copy_a").dropDuplicates(["node", "copy_a"]))

    n = one_each.count()
    n_pivots = int(min(max(2 * n ** 0.5, PIVOTS[0]), PIVOTS[1]))
    sample = one_each.orderBy("copy_a", "node").limit(PIVOT_CHOICE * n_pivots).select("embedding").collect()
    one_each = one_each.drop("copy_a")
    described = checkpointed(one_each.mapInArrow(
        _nearest(choose_pivots([r.embedding for r in sample], n_pivots)), T.StructType([*one_each.schema, T.StructField("pivots", T.ArrayType(T.IntegerType()))])))
    read = NEAREST_PIVOTS - SHARED_PIVOTS + 1
    postings = described.withColumn("pivot", F.explode(F.slice(F.array_sort("pivots"), 1, read))).withColumn(
        "list", F.xxhash64("label", "pivot", F.size("embedding"))).drop("label")

    long_lists = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks")).where("blocks > 1")
    last = F.coalesce("blocks", F.lit(1)) - 1
    blocks = postings.join(long_lists, "list", "left").withColumn("block", F.pmod(F.xxhash64("node"), last + 1).cast("int"))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        *postings.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tasks = max(1, n * read // TASK_POSTINGS)
    found = checkpointed(
        pairs.groupBy(F.pmod(F.xxhash64("list", "low", "high"), F.lit(tasks)).alias("task")).applyInArrow(_links(min_cosine), FOUND))

    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    component = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    answers = groups.join(links, "node", "left").join(component, "node", "left").select(
        "copy_a", "copy_b", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return (
        rows.join(answers, ["copy_a", "copy_b"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
