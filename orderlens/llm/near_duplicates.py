"""Near-duplicate documents: similarity sketches, banding, exact verification, components.

A sketch has ``COORDINATES`` bins. In each round every shingle is hashed to one
bin with a value that grows with the round; the smallest value of a bin counts.
After as many random rounds as there are bins, one round is spent on each bin,
so every bin of every text fills, and texts of many shingles fill theirs in a
few rounds. Two sketches agree in a bin with the probability of the sets'
Jaccard similarity.

Texts that agree in a band of bins are candidates. They are compared with the
first text of their bucket. Buckets that still hold texts apart form groups,
whose texts are compared block by block within tasks. A link
counts only if the full shingle sets confirm it. One text stands for all its
exact copies, and pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.checkpoints import checkpointed
from orderlens.llm.document_ids import document_id
from orderlens.llm.text_buffers import LOWER, WORD_BASE, Texts, mix, range_hashes, slices, split_words, texts_of, window_starts, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 256
BANDS, BAND_ROWS = 32, 4
SKETCH_WORDS = COORDINATES // 64

#: Texts of a group that are compared at once come in two blocks of at most this size.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 23
#: Shingles that more texts have are counted by matrix products, so many at a time.
FEW_OWNERS, MATRIX_COLUMNS = 4, 4096

SKETCHES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("copy_a", T.LongType()),
    T.StructField("copy_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    *(T.StructField(f"bits_{k}", T.LongType()) for k in range(SKETCH_WORDS)),
])
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the text each belongs to, and two hashes of every text's word sequence."""
    data = LOWER[texts.data]
    words = split_words(Texts(data, texts.offsets))
    hashes, first = word_hashes(data, words), words.first
    starts = np.flatnonzero(window_starts(first, SHINGLE_WORDS))
    # A text of fewer words is one shingle.
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    ends = np.concatenate([starts + SHINGLE_WORDS, first[short + 1]])
    starts = np.concatenate([starts, first[short]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    owners = np.searchsorted(first, starts, "right") - 1
    copies = [range_hashes(hashes, first[:-1], first[1:], WORD_BASE + 2 * seed) for seed in (1, 2)]
    return range_hashes(hashes, starts, ends, WORD_BASE), owners, *copies


def distinct_counts(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each owner; owner and hash share 64 bits."""
    bits = np.uint64(max(1, int(n).bit_length()))
    packed = np.sort(owners.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits)
    new = np.ones(len(packed), dtype=bool)
    new[1:] = packed[1:] != packed[:-1]
    return np.bincount((packed[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)


def sketch(hashes: np.ndarray, owners: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The sketches of ``n`` texts; rows of texts without shingles stay empty."""
    bins = np.full(n * coordinates, EMPTY)
    for turn in range(2 * coordinates):
        if not len(hashes):
            break
        values = mix(hashes + np.uint64((turn + 1) * WORD_BASE & (1 << 64) - 1))
        at = (values % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(bins, owners * coordinates + at, np.uint64(turn) << np.uint64(54) | values >> np.uint64(10))
        open_texts = (bins.reshape(n, coordinates) == EMPTY).any(axis=1)
        still = open_texts[owners]
        hashes, owners = hashes[still], owners[still]
    return bins.reshape(n, coordinates)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        n = len(batch)
        hashes, owners, copy_a, copy_b = shingles(texts)
        counts = distinct_counts(hashes, owners, n)
        bins = sketch(hashes, owners, n)
        rows = bins[:, :BANDS * BAND_ROWS].reshape(n * BANDS, BAND_ROWS)
        bands = range_hashes(rows.ravel(), np.arange(n * BANDS) * BAND_ROWS, np.arange(1, n * BANDS + 1) * BAND_ROWS, WORD_BASE).reshape(n, BANDS)
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))[counts > 0]
        # One bit of every bin: two sketches then agree in (1 + similarity) / 2 of the bits.
        bits = np.packbits((mix(bins) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(counts.astype(np.int64)), pa.array(copy_a.view(np.int64)), pa.array(copy_b.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
            *(pa.array(np.ascontiguousarray(bits[:, k])) for k in range(SKETCH_WORDS))], names=SKETCHES.names)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in slices(batches, "text_a"):
            sides = []
            for texts in (left, texts_of(batch.column("text_b"))):
                hashes, owners, _, _ = shingles(texts)
                sides.append((hashes, np.searchsorted(owners, np.arange(len(batch) + 1))))
            linked = np.zeros(len(batch), dtype=bool)
            for k in range(len(batch)):
                x, y = (np.unique(hashes[at[k]:at[k + 1]]) for hashes, at in sides)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked[k] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return confirm


def _may_link(x: str, y: str, percent: int) -> Column:
    """False only where sizes rule a link out, or sketches do by five standard deviations."""
    agree = (1 + percent / 100) / 2
    least = COORDINATES * agree - 5 * sqrt(COORDINATES * agree * (1 - agree))
    differing = sum((F.bit_count(F.col(f"{x}.bits_{k}").bitwiseXOR(F.col(f"{y}.bits_{k}"))) for k in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing <= int(COORDINATES - least))


def shared_counts(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many distinct hashes each two of ``n`` owners have in common.

    Hashes of few owners are counted pair by pair, those of many by matrix products.
    """
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(hashes)))
    counts = np.diag(np.bincount(owners, minlength=n)).astype(np.float32)
    few = sizes <= FEW_OWNERS
    for size in range(2, FEW_OWNERS + 1):
        rows = owners[starts[few & (sizes == size)][:, None] + np.arange(size)]
        for k in range(1, size):
            for j in range(k):
                both = np.bincount(rows[:, j] * n + rows[:, k], minlength=n * n).reshape(n, n) if len(rows) else 0
                counts += both + np.transpose(both)
    many = np.flatnonzero(~few)
    for part in np.split(many, range(MATRIX_COLUMNS, len(many), MATRIX_COLUMNS)):
        column = np.repeat(np.arange(len(part)), sizes[part])
        place = np.repeat(starts[part] - np.append(0, np.cumsum(sizes[part])[:-1]), sizes[part]) + np.arange(len(column))
        has = np.zeros((n, len(part)), np.float32)
        has[owners[place], column] = 1
        outside = has @ has.T
        np.fill_diagonal(outside, 0)
        counts += outside
    return counts


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the least row that can be reached."""
    least = np.arange(len(linked))
    while True:
        nearer = np.minimum(least, np.where(linked, least, len(linked)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == least).all():
            return least
        least = nearer


def _links_of_blocks(percent: int):
    def links(texts: pa.Table) -> pa.Table:
        keys = ["group", "low", "high"]
        texts = texts.sort_by([(c, "ascending") for c in [*keys, "doc_id"]])
        values = [texts.column(c).to_numpy() for c in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        found = [(np.zeros(0, np.int64),) * 2]
        for start, end in zip([0, *cuts], [*cuts, len(texts)]):
            ids = texts.column("doc_id")[start:end].to_numpy()
            hashes, owners, _, _ = shingles(texts_of(texts.column("text")[start:end]))
            both = shared_counts(hashes, owners, end - start)
            own = np.diag(both)
            least = linked_groups(100 * both >= percent * (own[:, None] + own - both))
            found.append((ids[least], ids))
        a, b = (np.concatenate(column) for column in zip(*found))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return links


def _links_in_groups(texts: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is linked within each ``group``, by full shingle sets.

    Large groups are cut into blocks of bounded size, and each two blocks are
    compared in a task; a text is linked only with the least it can reach there.
    """
    length = F.octet_length("text")
    sizes = texts.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("bytes")).select(
        "group", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"), "bytes")
    sizes = checkpointed(sizes)
    total = sizes.agg(F.sum(F.col("bytes") * F.col("blocks"))).first()[0] or 0
    blocks = texts.join(sizes.drop("bytes"), "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "text")
    tasks = F.lit(int(total // BLOCK_BYTES) + 1)
    return checkpointed(pairs.groupBy(F.pmod(F.xxhash64("group", "low", "high"), tasks).alias("task")).applyInArrow(_links_of_blocks(percent), LINKS))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Labels travel along links and then along labels, so the number of rounds
    grows with the logarithm of a component's diameter in practice.
    """
    links = links.select("a", "b").where("a <> b")
    both = checkpointed(links.union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    while True:
        labels = checkpointed(labels)
        near = (
            both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == labels.node).select("node", "component", F.least("component", "near").alias("next")))
        far = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = checkpointed(near.join(far, "next").select("node", "component", F.least("next", "far").alias("next")))
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: its number of distinct shingles, its component, and whether it is the one kept.

    Documents are linked if ``100 * intersection >= similarity_percent * union``
    holds for their sets of five-word shingles (lower-cased A-Z; a text of fewer
    words is one shingle). ``component_id`` is the smallest ``doc_id`` that can
    be reached over links; that document is ``kept``.

    Null, empty and wordless texts have no shingles, are linked with nothing
    and are kept. Rows with equal ``doc_id`` are taken as one document in links
    and answered row by row. A row without an id gets the one that
    ``document_id`` gives it, also in the result. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(document_id(docs).alias("doc_id"), "text")
    sketches = checkpointed(texts.mapInArrow(_sketches, SKETCHES))
    bits = [f"bits_{k}" for k in range(SKETCH_WORDS)]
    filled = sketches.where("n_shingles > 0")
    copies = filled.groupBy("copy_a", "copy_b").agg(F.min(F.struct("doc_id", "n_shingles", *bits, "bands")).alias("one"))
    # One text for all its exact copies, in each of its buckets.
    placed = checkpointed(
        copies.select("one.*").select(F.explode("bands").alias("bucket"), F.struct("doc_id", "n_shingles", *bits).alias("x")))
    leaders = placed.groupBy("bucket").agg(F.min("x").alias("y"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = checkpointed(placed.join(leaders, "bucket"))
    involved = shared.select(F.col("x.doc_id").alias("doc_id")).distinct()
    read = checkpointed(texts.join(involved, "doc_id").dropDuplicates(["doc_id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("y.doc_id").alias("a"), F.col("x.doc_id").alias("b")).distinct()
        return checkpointed(
            pairs.join(read.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(read.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(similarity_percent), LINKS))

    links = confirmed(shared.where((F.col("x.doc_id") != F.col("y.doc_id")) & _may_link("x", "y", similarity_percent)))
    # Buckets whose texts are not yet in one component: compare all texts that such buckets bring together.
    found = components(links)
    labelled = shared.join(found, F.col("x.doc_id") == F.col("node"), "left").select("bucket", "x.doc_id", F.coalesce("component", "x.doc_id").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket", "low")
    # Texts of a bucket meet in the group of its least component, and buckets with the same one are compared together.
    texts_apart = labelled.join(split, "bucket").select("doc_id", F.col("low").alias("group")).distinct().join(read, "doc_id").select("doc_id", "group", "text")
    found = components(links.union(_links_in_groups(texts_apart, similarity_percent)))

    grouped = copies.select("copy_a", "copy_b", F.col("one.doc_id").alias("node")).join(found, "node", "left").select(
        "copy_a", "copy_b", F.coalesce("component", "node").alias("component"))
    return (
        sketches.join(grouped, ["copy_a", "copy_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))
