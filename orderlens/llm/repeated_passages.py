"""Remove word passages that an earlier document already has.

Every document is cut into non-overlapping reference blocks of half a window,
so each window of the document holds one of its blocks whole. The blocks are
indexed and probed with every rolling window of all documents. A block that
another document hits is extended: the full windows around it are looked up,
and those that also start in a document with a smaller id join up to maximal
repeats, which are removed.

Probes and lookups travel as packed arrays, one row per chunk of documents and
bucket of hashes. A chunk sends each distinct hash once and settles repeats
within itself, so a passage in very many documents costs a bucket one entry per
chunk and not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_buffers import Texts, Words, mix, slices, split_words, window_hashes, window_starts, word_hashes

WINDOW_WORDS = 50
#: Words whose hashes a task holds at once.
CHUNK_WORDS = 3_000_000
BUCKETS_PER_PARTITION = 4
NO_ID = np.iinfo(np.int64).max

#: Hashes of a chunk in one bucket. ``docs`` and ``places`` belong to the first of them; without hashes they are settled.
PACKED = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("hashes", T.BinaryType()),
    T.StructField("docs", T.BinaryType()),
    T.StructField("places", T.BinaryType()),
])
PLACES = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("places", T.ArrayType(T.IntegerType()))])
KEPT = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
])


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)


def _packed(buckets: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket. Hashes come in order of bucket; the first ``len(docs)`` of all have a document, in any order."""
    own = buckets[:len(docs)]
    order = np.argsort(own, kind="stable")
    docs, places, named = docs[order], places[order], hashes[:len(docs)][order]
    rest, others = buckets[len(docs):], hashes[len(docs):]
    order = np.argsort(rest, kind="stable")
    others = others[order]
    at, to = (np.searchsorted(np.sort(x), np.arange(n_buckets + 1)) for x in (own, rest))
    rows = [k for k in range(n_buckets) if at[k] < at[k + 1] or to[k] < to[k + 1]]
    yield pa.RecordBatch.from_arrays([
        pa.array(rows, pa.int32()),
        pa.array([named[at[k]:at[k + 1]].tobytes() + others[to[k]:to[k + 1]].tobytes() for k in rows], pa.binary()),
        pa.array([docs[at[k]:at[k + 1]].tobytes() for k in rows], pa.binary()),
        pa.array([places[at[k]:at[k + 1]].tobytes() for k in rows], pa.binary())], names=PACKED.names)


def _settled(docs: np.ndarray, places: np.ndarray, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Places that need no lookup, dealt by document."""
    buckets = docs % n_buckets
    order = np.argsort(buckets, kind="stable")
    docs, places = docs[order], places[order]
    at = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    rows = [k for k in range(n_buckets) if at[k] < at[k + 1]]
    if rows:
        yield pa.RecordBatch.from_arrays([
            pa.array(rows, pa.int32()), pa.array([None] * len(rows), pa.binary()),
            pa.array([docs[at[k]:at[k + 1]].tobytes() for k in rows], pa.binary()),
            pa.array([places[at[k]:at[k + 1]].tobytes() for k in rows], pa.binary())], names=PACKED.names)


def _chunks(parts: Iterator[tuple[np.ndarray, ...]], chunk_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Join arrays until they hold ``chunk_words`` entries or more."""
    kept, size = [], 0
    for part in parts:
        kept.append(part)
        size += len(part[0])
        if size >= chunk_words:
            yield tuple(map(np.concatenate, zip(*kept, strict=True)))
            kept, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*kept, strict=True)))


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the hashes and where each distinct one begins in it."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new)


def _probe(window: int, n_buckets: int, chunk_words: int):
    """Index the reference blocks of a chunk and all its rolling windows of that size."""
    size = (window + 1) // 2

    def windows(batches):
        for batch, texts in slices(batches):
            words = split_words(texts)
            hashes = window_hashes(word_hashes(texts.data, words), size)
            # Shorter texts have no window to remove.
            long = np.repeat(np.diff(words.first) >= window, np.diff(words.first))[:len(hashes)]
            starts = np.flatnonzero(window_starts(words.first, size) & long)
            owner = np.searchsorted(words.first, starts, "right") - 1
            places = (starts - words.first[owner]).astype(np.int32)
            yield hashes[starts], _ids(batch)[owner], places

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, docs, places in _chunks(windows(batches), chunk_words):
            order, heads = _groups(hashes)
            ordered = docs[order]
            shared = np.minimum.reduceat(ordered, heads) < np.maximum.reduceat(ordered, heads)
            alone = np.ones(len(hashes), dtype=bool)
            alone[order] = np.repeat(~shared, np.diff(np.append(heads, len(order))))
            block = places % size == 0
            yield from _settled(docs[block & ~alone], places[block & ~alone], n_buckets)
            # Each distinct hash once; that of a block with its place.
            first = np.zeros(len(hashes), dtype=bool)
            first[order[heads]] = True
            blocks, others = np.flatnonzero(block & alone), np.flatnonzero(first & ~(block & alone))
            sent = hashes[np.concatenate([blocks, others])]
            buckets = ((sent >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int32)
            yield from _packed(buckets, sent.astype(np.uint32), docs[blocks], places[blocks], n_buckets)

    return probe


def _by_document(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    ids, heads = np.unique(docs, return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(docs)).astype(np.int32)), pa.array(places.astype(np.int32)))
    return pa.table([pa.array(ids), lists], names=PLACES.names)


def _unpacked(table: pa.Table, kind: type) -> Iterator[tuple[np.ndarray | None, np.ndarray, np.ndarray]]:
    for hashes, docs, places in zip(table["hashes"], table["docs"], table["places"], strict=True):
        hashes = None if hashes.as_py() is None else np.frombuffer(hashes.as_py(), kind)
        yield hashes, np.frombuffer(docs.as_py(), np.int64), np.frombuffer(places.as_py(), np.int32)


def _hit_blocks(table: pa.Table) -> pa.Table:
    """Blocks whose hash another chunk or another place has as well."""
    parts = list(_unpacked(table, np.uint32))
    sent = np.sort(np.concatenate([np.zeros(0, np.uint32), *(h for h, _, _ in parts if h is not None)]))
    often = np.append(np.unique(sent[1:][sent[1:] == sent[:-1]]), np.uint32(0))
    blocks = np.concatenate([np.zeros(0, np.uint32), *(h[:len(d)] for h, d, _ in parts if h is not None)])
    hit = often[np.searchsorted(often[:-1], blocks)] == blocks
    hits = np.split(hit, np.cumsum([len(d) for h, d, _ in parts if h is not None]))
    found = [(d, p) if h is None else (d[own := hits.pop(0)], p[own]) for h, d, p in parts]
    return _by_document(*map(np.concatenate, zip(*found, strict=True)))


def _smallest_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def _look_up(window: int, n_buckets: int, chunk_words: int):
    """Send every window that holds a hit block, for the smallest document of the chunk that has it."""
    size = (window + 1) // 2

    def windows(batches):
        for batch in batches:
            for rows, texts in slices(iter([batch.filter(pc.is_valid(batch.column("places")))])):
                words = split_words(texts)
                of_words = word_hashes(texts.data, words)
                hashes = window_hashes(of_words, window, seed=1)
                if not len(hashes):
                    continue
                # Neighbouring windows mostly share their smallest part, so a passage stays in a few buckets.
                parts = _smallest_ahead(window_hashes(of_words, size), window - size + 1)
                hits = rows.column("places")
                owner = np.repeat(np.arange(len(rows)), pc.list_value_length(hits).to_numpy(zero_copy_only=False))
                at = words.first[owner] + hits.flatten().to_numpy(zero_copy_only=False)
                marks = np.zeros(len(hashes) + window + 1, np.int64)
                np.add.at(marks, np.maximum(at - (window - size), 0), 1)
                np.add.at(marks, at + 1, -1)
                starts = np.flatnonzero((np.cumsum(marks)[:len(hashes)] > 0) & window_starts(words.first, window))
                owner = np.searchsorted(words.first, starts, "right") - 1
                yield hashes[starts], _ids(rows)[owner], (starts - words.first[owner]).astype(np.int32), mix(parts[starts])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, docs, places, parts in _chunks(windows(batches), chunk_words):
            order, heads = _groups(hashes)
            smallest = np.empty(len(hashes), np.int64)
            smallest[order] = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.append(heads, len(order))))
            first = docs == smallest
            yield from _settled(docs[~first], places[~first], n_buckets)
            buckets = (parts[first] % np.uint64(n_buckets)).astype(np.int32)
            yield from _packed(buckets, hashes[first], docs[first], places[first], n_buckets)

    return look_up


def _repeated(table: pa.Table) -> pa.Table:
    """Starts of windows that a document with a smaller id has too."""
    parts = list(_unpacked(table, np.uint64))
    found = [(d, p) for h, d, p in parts if h is None]
    sent = [part for part in parts if part[0] is not None]
    if sent:
        hashes, docs, places = map(np.concatenate, zip(*sent, strict=True))
        order, heads = _groups(hashes)
        docs, places = docs[order], places[order]
        later = docs > np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(docs))))
        found.append((docs[later], places[later]))
    return _by_document(*map(np.concatenate, zip(*found, strict=True)))


def _without(texts: Texts, words: Words, gone: np.ndarray) -> pa.Array:
    """The words that are not gone, joined by one space."""
    kept = np.flatnonzero(~gone)
    owner = np.searchsorted(words.first, kept, "right") - 1
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    marks = np.zeros(len(texts.data) + 2, np.int8)
    marks[words.starts[kept]] += 1
    # The byte after a word becomes the space before the next one.
    np.subtract.at(marks, words.ends[kept] + ~last, 1)
    inside = np.cumsum(marks, dtype=np.int8)[:len(texts.data)] > 0
    data = texts.data.copy()
    data[words.ends[kept[~last]]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(inside)])[texts.offsets]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[inside]))


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words = split_words(texts)
            repeats = batch.column("places")
            owner = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(repeats), 0).to_numpy(zero_copy_only=False))
            at = words.first[owner] + repeats.flatten().to_numpy(zero_copy_only=False)
            marks = np.zeros(len(words.starts) + window + 1, np.int64)
            np.add.at(marks, at, 1)
            np.add.at(marks, at + window, -1)
            gone = np.cumsum(marks)[:len(words.starts)] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _without(texts, words, gone), pa.array(np.diff(words.first)), pa.array(removed)], names=KEPT.names)

    return remove


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """One row per document: ``text`` without repeated passages, its number of words before and of words removed.

    A window is ``window_words`` consecutive words (separated by ASCII white
    space, compared as they are). Each word in a window that also starts in a
    document with a smaller ``doc_id`` is removed; what is left is joined by
    single spaces. Windows are judged on the input, so the order of removal
    does not matter. They are compared by 64-bit hashes.

    Null, empty and wordless texts become empty. Repeated rows are answered row
    by row and are no originals of each other; different texts must not share
    an id. A document without an id is kept whole and is nobody's original.
    An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    n_buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def resolved(packed: DataFrame, decide) -> DataFrame:
        places = packed.groupBy("bucket").applyInArrow(decide, PLACES)
        return places.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))

    hits = resolved(texts.mapInArrow(_probe(window_words, n_buckets, chunk_words), PACKED), _hit_blocks)
    looked_up = texts.join(hits, "doc_id", "left").mapInArrow(_look_up(window_words, n_buckets, chunk_words), PACKED)
    repeats = resolved(looked_up, _repeated)
    return texts.join(repeats, "doc_id", "left").mapInArrow(_remove(window_words), KEPT)
