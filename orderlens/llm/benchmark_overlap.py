"""Find benchmark passages in training documents with suffix arrays.

Every run of consecutive documents is a shard. A shard's suffix array holds the
word sequences that start at each of its positions, sorted; all windows of the
benchmark are binary-searched in it, which gives every occurrence and its
place. Words that no benchmark item has end a sequence early, so only positions
that could start a match are sorted.

The benchmark is read in blocks of bounded size and each block is searched over
all documents in the same pass over the data; no shuffle is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_buffers import LOWER, Texts, byte_table, slices, split_words, texts_of, word_hashes

#: Words are runs of letters a-z (after lower-casing A-Z), digits and non-ASCII characters.
WORD_BYTES = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

WINDOW = 10
BLOCK_CHARS = 16_000_000

FOUND = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("items_sha256", T.StringType()),
    T.StructField("contaminated", T.BooleanType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.LongType()),
    T.StructField("longest_match_start", T.LongType()),
])
CARRIED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("hits", T.BinaryType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


class ItemBlock:
    """Windows of some benchmark items as sequences of word numbers."""

    def __init__(self, ids: list, texts: list[str], window: int):
        raw = texts_of(pa.array(texts, pa.string()))
        data = LOWER[raw.data]
        words = split_words(Texts(data, raw.offsets), WORD_BYTES)
        self.window = window
        self.vocabulary, numbers = np.unique(word_hashes(data, words), return_inverse=True)
        counts = np.diff(words.first)
        self.ids = np.array(["" if i is None else str(i) for i in ids], dtype=object)
        self.named = np.array([i is not None for i in ids], dtype=bool)
        rows, items, places = [], [], []
        for item in np.flatnonzero(counts):
            own = numbers[words.first[item]:words.first[item + 1]] + 1
            size = min(window, len(own))
            for place in range(len(own) - size + 1):
                row = np.zeros(window, ">u4")
                row[:size] = own[place:place + size]
                rows.append(row)
                items.append(item)
                places.append(place)
        self.rows = np.array(rows, ">u4").reshape(-1, window)
        self.items, self.places = np.array(items, np.int64), np.array(places, np.int64)
        self.sizes = (self.rows > 0).sum(axis=1)

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (word position, window number) at which a window stands within one text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows) or not len(hashes):
            return none
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        numbers = np.zeros(len(hashes) + self.window, ">u4")
        numbers[:len(hashes)] = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        # A sequence ends at the next unknown word or at the end of its text.
        stops = np.zeros(len(hashes) + 1, dtype=bool)
        stops[:-1] = numbers[:len(hashes)] == 0
        stops[first[1:]] = True
        ends = np.flatnonzero(stops)
        reach = ends[np.searchsorted(ends, np.arange(1, len(hashes) + 1))] - np.arange(len(hashes))
        reach[stops[:-1] & (numbers[:len(hashes)] == 0)] = 0
        starts = np.flatnonzero(reach >= self.sizes.min())
        if not len(starts):
            return none
        ahead = np.arange(self.window)
        suffixes = numbers[starts[:, None] + ahead]
        suffixes[ahead >= reach[starts][:, None]] = 0
        as_text = f"S{4 * self.window}"
        keys = np.ascontiguousarray(suffixes).view(as_text).ravel()
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        after = self.rows.copy()
        after[ahead >= self.sizes[:, None]] = 0xFFFFFFFF
        low = np.searchsorted(keys, np.ascontiguousarray(self.rows).view(as_text).ravel(), "left")
        high = np.searchsorted(keys, np.ascontiguousarray(after).view(as_text).ravel(), "right")
        count = high - low
        windows = np.repeat(np.arange(len(self.rows)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return starts[np.repeat(low, count) + inside], windows


def _longest(spans: np.ndarray) -> tuple[int, int]:
    """Length and start of the longest (start, end) span; the first one on ties."""
    if not len(spans):
        return 0, -1
    sizes = spans[:, 1] - spans[:, 0]
    best = np.lexsort((spans[:, 0], -sizes))[0]
    return int(sizes[best]), int(spans[best, 0])


def _verbatim(positions: np.ndarray, windows: np.ndarray, block: ItemBlock) -> np.ndarray:
    """Join occurrences that continue each other in the same item to maximal (start, end) matches."""
    if not len(positions):
        return np.zeros((0, 2), np.int64)
    shift = positions - block.places[windows]
    order = np.lexsort((positions, shift, block.items[windows]))
    p, s, i = positions[order], shift[order], block.items[windows][order]
    new = np.ones(len(p), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (i[1:] != i[:-1]) | (p[1:] != p[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(p)) - 1
    return np.stack([p[heads], p[tails] + block.sizes[windows][order][tails]], axis=1)


def _search(block: ItemBlock, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            data = LOWER[texts.data]
            words = split_words(Texts(data, texts.offsets), WORD_BYTES)
            positions, windows = block.occurrences(word_hashes(data, words), words.first)
            spans = _verbatim(positions, windows, block)
            docs = np.searchsorted(words.first, spans[:, 0], "right") - 1
            found = np.searchsorted(words.first, positions, "right") - 1
            pairs = np.unique(np.stack([found, block.items[windows]], axis=1), axis=0)
            hits, items = batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
            for doc in np.unique(docs):
                own = spans[docs == doc] - words.first[doc]
                hits[doc] = (hits[doc] or b"") + own.astype("<i8").tobytes()
                named = [x for x in pairs[pairs[:, 0] == doc][:, 1] if block.named[x]]
                items[doc] = sorted({*(items[doc] or []), *block.ids[named]})
            if last:
                yield _digests(batch.column("doc_id"), np.diff(words.first), hits, items)
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                    names=CARRIED.names)

    return search


def _digests(doc_ids: pa.Array, n_words: np.ndarray, hits: list, items: list) -> pa.RecordBatch:
    rows = []
    for n, spans, ids in zip(n_words, hits, items, strict=True):
        spans, ids = np.frombuffer(spans or b"", "<i8").reshape(-1, 2), ids or []
        n_hit = 0
        if len(spans):
            cover = np.zeros(n + 1, np.int64)
            np.add.at(cover, spans[:, 0], 1)
            np.add.at(cover, spans[:, 1], -1)
            n_hit = int((np.cumsum(cover)[:n] > 0).sum())
        size, start = _longest(spans)
        rows.append((int(n), n_hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), n_hit > 0, ids, size, start if size else None))
    columns = list(zip(*rows, strict=True))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [doc_ids.cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=FOUND.names)


def item_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks of about ``block_chars`` characters (one item at least), one at a time."""
    ids, texts, size, any_block = [], [], 0, False
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        if ids and size + len(row.text) > block_chars:
            any_block = True
            yield ItemBlock(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if ids or not any_block:
        yield ItemBlock(ids, texts, window)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: how many of its words stand in a benchmark window, and of which items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. ``n_hit`` counts document words inside an occurrence,
    ``item_ids`` lists the items found (as sorted strings; items without an id
    count as hits but are not listed), ``longest_match`` is the longest
    verbatim match in words and ``longest_match_start`` its first word.

    Null or wordless texts have no words and no hits. An empty benchmark finds
    nothing. Repeated rows are answered row by row; other columns of either
    table are ignored.
    """
    state = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
        F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("item_ids"))
    before = None
    for block in item_blocks(benchmark, window, block_chars):
        if before is not None:
            state = state.mapInArrow(_search(before, last=False), CARRIED)
        before = block
    return state.mapInArrow(_search(before, last=True), FOUND)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without any benchmark window, with all their columns; ``doc_id`` must be unique."""
    bad = benchmark_overlap(docs, benchmark, window).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
