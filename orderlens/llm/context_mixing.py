"""Score texts with a language model of logistically mixed bit predictors.

A text is coded word by word, a word byte by byte and a byte in the bits of a
prefix code. Every context (the last bytes of the word, all of it so far, and
what kind of text it stands in) predicts the next bit from hashed counts over
the whole training corpus. The predictions are mixed in the logistic domain by
weights that a gate selects, and the result is refined by a table of how often
such predictions came true. Both are fitted to every word of the corpus.

The kind of text is the group of the last common word. Common words that follow
one another form a group, so groups tell languages and styles apart. Nothing
else reaches over a word's start: each task codes every distinct pair of group
and word once for a run of texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.checkpoints import checkpointed
from orderlens.llm.text_buffers import LOWER, Texts, Words, mix, slices, split_words, texts_of, word_hashes

#: Contexts: how many bytes back (None: the word so far), whether the group counts, and the binary logarithm of the hash slots.
CONTEXTS = ((1, True, 16), (2, True, 18), (3, False, 18), (5, False, 19), (None, False, 19), (None, True, 20))
SEGMENT_SLOTS = 1 << 14
#: The most common words are grouped. They are looked for among those that make up this part of a few megabytes of text.
COMMON_WORDS = 128
COMMON_SHARE = 1 / 4096
GROUPS = 6
#: Words that make up at least this part of the corpus are counted by every task itself; there can be no more than its inverse.
FREQUENT_SHARE = 1 / (1 << 21)
SLICE_BYTES = 3 << 20
#: Letters further back in a word are coded for each word of its own.
LAST_SHARED = 254
#: Words that begin alike stand together in this order, so they are coded faster.
IN_ORDER = [("group", "ascending"), ("word", "ascending")]

END = "\n"
STOP = 0x20
LEVELS = (1, 3, 12, 100)
LIMIT = 12.0
CELLS = 24
#: How often the mixing weights are tried on the whole corpus, and how much they are held to the plain mean.
TURNS, HOLD = 3, 1.0

GROUP_STEP = 0x9E3779B97F4A7C15
END_HASH = word_hashes(np.array([ord(END)], np.uint8), Words(np.array([0]), np.array([1]), np.array([0, 1])))[0]

COUNTED = T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("group", T.IntegerType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
SUMMED = "place int, value double"
SEGMENTS = T.StructType([T.StructField("segment", T.IntegerType()), T.StructField("counts", T.BinaryType())])
SUMS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("log_counts", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])
#: A text's sums over frequent words, or another of its words.
PARTS = T.StructType([
    T.StructField("row", T.LongType()),
    T.StructField("hash", T.LongType()),
    T.StructField("group", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("times", T.LongType()),
    T.StructField("sums", SUMS),
])
CODED = T.StructType([T.StructField("row", T.LongType()), *SUMS.fields])


class Groups:
    """Groups of common words, by the hash of the word; group 0 is that of no common word."""

    def __init__(self, common: np.ndarray, follow: np.ndarray):
        """``common`` has the sorted hashes, ``follow`` how often each comes next after each other one."""
        follow = follow + follow.T
        group = np.arange(len(common))
        while len(follow) > 1:
            # Merge the two groups that follow one another most, against what their sizes would give.
            sizes = follow.sum(axis=1)
            lift = (follow + 0.01) / (np.outer(sizes, sizes) / max(follow.sum(), 1) + 1)
            np.fill_diagonal(lift, -1)
            a, b = sorted(np.unravel_index(np.argmax(lift), lift.shape))
            if len(follow) <= GROUPS and lift[a, b] < 1:
                break
            follow[a] += follow[b]
            follow[:, a] += follow[:, b]
            follow = np.delete(np.delete(follow, b, 0), b, 1)
            group[group == b] = a
            group[group > b] -= 1
        self.words, self.group = common, group + 1

    def before(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The group of the last common word before each token of a text."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        last = np.where(self.words[at] == hashes, np.arange(1, len(hashes) + 1), 0)
        last = np.concatenate([[0], np.maximum.accumulate(last)[:-1]])
        begin = np.repeat(first[:-1], np.diff(first))
        return np.where(last > begin, self.group[at[last - 1]], 0)


@dataclass
class Tokens:
    """Tokens of a run of texts: the number of each among the distinct (group, word) pairs, which are spelled once."""

    first: np.ndarray
    number: np.ndarray
    distinct: np.ndarray
    groups: np.ndarray
    spelled: Texts


def tokens(texts: Texts, groups: Groups | None) -> Tokens:
    """Words with A-Z lower-cased, and one end of text after each text's words."""
    # The end stands after the last text once, as a word of its own.
    data = np.append(LOWER[texts.data], np.uint8(ord(END)))
    words = split_words(Texts(data[:-1], texts.offsets))
    starts, ends = np.append(words.starts, len(data) - 1), np.append(words.ends, len(data))
    hashes = word_hashes(data, Words(starts, ends, words.first))
    first = words.first + np.arange(len(texts) + 1)
    order = np.full(first[-1], len(starts) - 1)
    is_word = np.ones(len(order), dtype=bool)
    is_word[first[1:] - 1] = False
    order[is_word] = np.arange(len(starts) - 1)
    hashes = hashes[order]
    group = np.zeros(len(order), np.int64) if groups is None else groups.before(hashes, first)
    _, example, number = np.unique(_pair_keys(hashes, group), return_index=True, return_inverse=True)
    return Tokens(first, number, hashes[example], group[example], _cut(data, starts[order[example]], ends[order[example]]))


def _pair_keys(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return hashes + groups.astype(np.uint64) * np.uint64(GROUP_STEP)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return Texts(data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets)


def _strings(texts: Texts) -> pa.Array:
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets.astype(np.int32)), pa.py_buffer(texts.data))


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common words of every run of texts; there can be no more than the inverse of their share."""
    for _, texts in slices(batches, size=SLICE_BYTES):
        found = tokens(texts, None)
        times = np.bincount(found.number, minlength=len(found.distinct))
        common = (times >= COMMON_SHARE * len(found.number)) & (found.distinct != END_HASH)
        yield pa.RecordBatch.from_arrays([pa.array(found.distinct[common].view(np.int64)), pa.array(times[common])], names=["hash", "n"])


def _following(common: np.ndarray):
    """How often each common word is the next one after each other, in all texts of a task."""
    def following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follow = np.zeros(len(common) ** 2, np.int64)
        for _, texts in slices(batches, size=SLICE_BYTES):
            found = tokens(texts, None)
            place = np.minimum(np.searchsorted(common, found.distinct), len(common) - 1)
            place = np.where(common[place] == found.distinct, place, -1)[found.number]
            at = np.flatnonzero(place >= 0)
            owner = np.searchsorted(found.first, at, "right")
            same = owner[1:] == owner[:-1]
            follow += np.bincount(place[at[:-1][same]] * len(common) + place[at[1:][same]], minlength=len(follow))
        pair = np.flatnonzero(follow)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(follow[pair])], names=["pair", "n"])

    return following


def word_groups(docs: DataFrame) -> Groups:
    """Group the common words of all texts by how they follow one another; only their counts reach the driver."""
    often = docs.mapInArrow(_common, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(COMMON_WORDS)
    common = np.sort(np.array([r.hash for r in often.collect()], np.int64).view(np.uint64))
    follow = np.zeros(len(common) ** 2)
    if len(common):
        for pair, n in docs.mapInArrow(_following(common), "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
            follow[pair] = n
    return Groups(common, follow.reshape(len(common), len(common)))


def _count(groups: Groups):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, size=SLICE_BYTES):
            found = tokens(texts, groups)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.distinct.view(np.int64)), pa.array(found.groups.astype(np.int32)), _strings(found.spelled),
                pa.array(np.bincount(found.number, minlength=len(found.distinct)))], names=COUNTED.names)

    return count


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and length for each byte; frequent bytes take fewer bits."""
    heap = [(int(n) + 1, byte, (byte,)) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    codes, sizes = np.zeros(256, np.uint64), np.zeros(256, np.int64)
    while len(heap) > 1:
        (n, tie, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for byte in right:
            codes[byte] |= np.uint64(1) << np.uint64(sizes[byte])
        sizes[list(left + right)] += 1
        heapq.heappush(heap, (n + m, tie, left + right))
    return codes, sizes


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte is coded in all words of this partition, with the stop after each."""
    counts = np.zeros(256)
    for batch in batches:
        words, times = texts_of(batch.column("word")), batch.column("n").to_numpy()
        counts += np.bincount(words.data, np.repeat(times, np.diff(words.offsets)), 256)
        counts[STOP] += times.sum()
    yield _summands(counts)


def _summands(values: np.ndarray) -> pa.RecordBatch:
    place = np.flatnonzero(values)
    return pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(values[place])], names=["place", "value"])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of what every partition found, of a fixed size."""
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out


class Spelling:
    """The bits of some words with the hash slots of their contexts.

    Nothing but the group and the word so far tells the contexts of a letter, so
    the letters that a word begins with like the word before it are coded once
    for both. That saves most where words come in order; the sums over words are
    the same in any order.
    """

    def __init__(self, words: Texts, groups: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        sizes = np.diff(words.offsets) + 1
        ends = np.cumsum(sizes)
        starts = ends - sizes
        data = np.full(int(sizes.sum()), STOP, np.uint8)
        inside = np.ones(len(data), dtype=bool)
        inside[ends - 1] = False
        data[inside] = words.data
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.code = code
        begin = starts[self.owner]
        place = np.arange(len(data)) - begin
        # All bytes of the word so far: a sum of one hash per byte and place.
        steps = mix(data.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps, dtype=np.uint64)])

        # Place by place, a letter that is not new is the one before it.
        new = _new_letters(data, sizes, groups, begin, place)
        order = np.argsort(np.minimum(place, LAST_SHARED + 1).astype(np.uint8), kind="stable")
        new = new[order]
        self.letter = np.empty(len(data), np.int64)
        self.letter[order] = np.cumsum(new) - 1
        at = order[new]
        self.data, place = data[at], place[at]
        group = groups.astype(np.uint64)[self.owner[at]]
        recent = {0: np.zeros(len(at), np.uint64), None: sums[at] - sums[begin[at]]}
        for back in range(1, 6):
            before = np.where(place < back, 0, data[np.maximum(at - back, 0)]).astype(np.uint64)
            recent[back] = recent[back - 1] | before << np.uint64(8 * back)
        self.contexts = [mix(recent[back] + (group + np.uint64(k + 1)) * np.uint64(GROUP_STEP) if grouped else recent[back] + np.uint64(k)) for k, (back, grouped, _) in enumerate(CONTEXTS)]

    def times(self, times: np.ndarray) -> np.ndarray:
        """How often each letter is coded, from how often each word is."""
        return np.bincount(self.letter, times[self.owner], len(self.data))

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Bit by bit of the code: the bytes that have one, the bit, and its slot in every table."""
        codes, sizes = self.code[0][self.data], self.code[1][self.data]
        at, node = np.arange(len(self.data)), np.ones(len(self.data), np.uint64)
        while len(at):
            # The last merge of the code is its first bit.
            sizes -= 1
            bit = codes >> sizes.astype(np.uint64) & np.uint64(1)
            step = node * np.uint64(GROUP_STEP)
            yield at, bit.astype(np.float32), [
                ((context[at] ^ step) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - size)).view(np.int64)
                for context, (_, _, size) in zip(self.contexts, CONTEXTS, strict=True)]
            more = np.flatnonzero(sizes > 0)
            node = (node << np.uint64(1) | bit)[more]
            at, codes, sizes = at[more], codes[more], sizes[more]


def _new_letters(data: np.ndarray, sizes: np.ndarray, groups: np.ndarray, begin: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where a word no longer begins like the word before it, or belongs to another group."""
    before = np.concatenate([[0], np.where(groups[1:] == groups[:-1], sizes[:-1], 0)])[:len(sizes)]
    before = np.repeat(before, sizes)
    differs = np.cumsum((place >= before) | (data != data[np.arange(len(data)) - before]))
    until = np.concatenate([[0], differs])[begin]
    return (differs > until) | (place > LAST_SHARED)


def _in_blocks(words: Texts, groups: np.ndarray, code, size: int = 1 << 17) -> Iterator[tuple[int, int, Spelling]]:
    row = 0
    while row < len(words):
        end = min(max(int(np.searchsorted(words.offsets, words.offsets[row] + size, "right")) - 1, row + 1), len(words))
        at = words.offsets[row:end + 1]
        yield row, end, Spelling(Texts(words.data[at[0]:at[-1]], at - at[0]), groups[row:end], code)
        row = end


def _count_bits(code):
    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Zeros and ones seen in every slot of every table by the words of this partition."""
        counts = [np.zeros(2 << size, np.float32) for _, _, size in CONTEXTS]
        seen = False
        for batch in batches:
            times = batch.column("n").to_numpy()
            for row, end, spelling in _in_blocks(texts_of(batch.column("word")), batch.column("group").to_numpy(), code):
                seen = True
                weight = spelling.times(times[row:end]).astype(np.float32)
                for at, bit, slots in spelling.bits():
                    for table, own in zip(counts, slots, strict=True):
                        np.add.at(table, 2 * own + bit.astype(np.int64), weight[at])
        if seen:
            flat = np.concatenate(counts).reshape(-1, 2 * SEGMENT_SLOTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array([x.tobytes() for x in flat], pa.binary())], names=SEGMENTS.names)

    return count_bits


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_py(), np.float32)
            sums[segment] = sums[segment] + part if segment in sums else part.astype(np.float64)
    for segment, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=SEGMENTS.names)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Predictions of every context, gated weights and the refinement table."""

    def __init__(self, code: tuple[np.ndarray, np.ndarray]):
        self.code = code
        self.tables: list[np.ndarray] = []
        # The gate: how often the two contexts of the whole word were seen, and the longest other one.
        self.gates = (len(LEVELS) + 1) ** 3
        self.weights = np.full((len(CONTEXTS), self.gates), 1 / len(CONTEXTS), np.float32)
        centers = _squash((np.arange(CELLS + 1) / CELLS * 2 - 1) * LIMIT)
        self.ones = np.tile(centers, self.gates) * 20
        self.seen = np.full(self.gates * (CELLS + 1), 20.0)

    def keep(self, counts: list[np.ndarray]) -> None:
        """Keep predictions in hundredths, and how often the context was seen in the lowest three bits."""
        for table in counts:
            zeros, ones = table.reshape(-1, 2).T
            level = np.searchsorted(LEVELS, zeros + ones, "right")
            self.tables.append((np.rint(100 * self._predicted(zeros, ones)).astype(np.int16) << 3 | level).astype(np.int16))

    @staticmethod
    def _predicted(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return np.clip(np.log((ones + 0.02) / (zeros + 0.02)), -LIMIT, LIMIT).astype(np.float32)

    def _gate(self, levels: list[np.ndarray]) -> np.ndarray:
        gate = levels[-1].astype(np.int64)
        for level in levels[-2:-4:-1]:
            gate = gate * (len(LEVELS) + 1) + level
        return gate

    def mixed(self, found: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        out = np.zeros(len(gate), np.float32)
        for weights, own in zip(self.weights, found, strict=True):
            out += weights[gate] * own
        return np.clip(out, -LIMIT, LIMIT)

    def refined(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The mean of a prediction and how often such predictions came true, between the two nearest cells."""
        at = (x / LIMIT + 1) / 2 * CELLS
        low = np.minimum(at.astype(np.int64), CELLS - 1)
        part = at - low
        rates, low = (self.ones / self.seen).astype(np.float32), low + gate * (CELLS + 1)
        return (_squash(x) + rates[low] * (1 - part) + rates[low + 1] * part) / 2

    def fit(self, vocabulary: DataFrame, counts: list[np.ndarray]) -> None:
        """Fit the weights of every gate, and then the refinement table, to all words.

        Each turn tries the weights on the whole vocabulary and takes a Newton
        step from the best ones so far, or half the last step where that one was
        too long. Only sums of a fixed size reach the driver.
        """
        shared = vocabulary.sparkSession.sparkContext.broadcast([self._left_out(table) for table in counts])
        n, cells = len(CONTEXTS), CELLS + 1
        sizes = np.array([1, n, n * n, cells, cells]) * self.gates
        prior = self.ones.reshape(-1, cells), self.seen.reshape(-1, cells)
        tried = self.weights.T.astype(np.float64)
        best, least = tried.copy(), np.full(self.gates, np.inf)
        ones, seen = (own.copy() for own in prior)
        step = np.zeros_like(tried)
        for _ in range(TURNS):
            self.weights = tried.T.astype(np.float32)
            sums = _summed(vocabulary.mapInArrow(_try_weights(self, shared), SUMMED), sizes.sum())
            loss, slope, bend, came_true, came = np.split(sums, np.cumsum(sizes)[:-1])
            away = tried - 1 / n
            loss = loss + HOLD / 2 * (away ** 2).sum(axis=1)
            better = loss < least
            best[better], least[better] = tried[better], loss[better]
            ones[better] = (prior[0] + came_true.reshape(-1, cells))[better]
            seen[better] = (prior[1] + came.reshape(-1, cells))[better]
            bend = bend.reshape(n, n, -1).transpose(2, 0, 1) + HOLD * np.eye(n)
            newton = np.linalg.solve(bend, (slope.reshape(n, -1).T - HOLD * away)[:, :, None])[:, :, 0]
            step = np.where(better[:, None], newton, step / 2)
            # Rounded, so that the order in which tasks are summed up does not matter.
            tried = np.round(best + step, 4)
        shared.destroy()
        self.weights, self.ones, self.seen = best.T.astype(np.float32), np.round(ones.ravel(), 3), np.round(seen.ravel(), 3)

    def _left_out(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each slot predicts for a zero and for a one that is left out of its counts once, and how often it was seen."""
        (zeros, ones), (fewer_zeros, fewer_ones) = table.reshape(-1, 2).T, np.maximum(table - 1, 0).reshape(-1, 2).T
        predicted = np.stack([self._predicted(fewer_zeros, ones), self._predicted(zeros, fewer_ones)], axis=1)
        level = np.searchsorted(LEVELS, np.stack([fewer_zeros + ones, zeros + fewer_ones], axis=1), "right")
        return predicted.ravel(), level.astype(np.uint8).ravel()

    def sums(self, left_out: list[tuple[np.ndarray, np.ndarray]], words: Texts, groups: np.ndarray, times: np.ndarray) -> np.ndarray:
        """By gate: the loss of the weights, its slope and bend, and how often predictions of every size came true.

        Each word is left out of the counts once.
        """
        n = len(CONTEXTS)
        loss, slope, bend = np.zeros(self.gates), np.zeros((n, self.gates)), np.zeros((n, n, self.gates))
        came_true, came = np.zeros(len(self.ones)), np.zeros(len(self.seen))
        for row, end, spelling in _in_blocks(words, groups, self.code):
            weight = spelling.times(times[row:end])
            for at, bit, slots in spelling.bits():
                slots = [2 * own + bit.astype(np.int64) for own in slots]
                gate = self._gate([level[own] for (_, level), own in zip(left_out[-3:], slots[-3:], strict=True)])
                # Bits of one gate stand together, so that runs are summed up.
                order = np.argsort(gate.astype(np.min_scalar_type(self.gates)), kind="stable")
                gate, bit, mass = gate[order], bit[order], weight[at[order]]
                found = [predicted[own[order]] for (predicted, _), own in zip(left_out, slots, strict=True)]
                runs = np.flatnonzero(np.diff(gate, prepend=-1))
                there = gate[runs]
                x = self.mixed(found, gate)
                one = _squash(x)
                loss[there] += np.add.reduceat(mass * np.logaddexp(0, np.where(bit > 0, -x, x)), runs)
                wrong, spread = mass * (bit - one), mass * one * (1 - one)
                for k, own in enumerate(found):
                    slope[k, there] += np.add.reduceat(wrong * own, runs)
                    part = spread * own
                    for j in range(k + 1):
                        bend[k, j, there] += np.add.reduceat(part * found[j], runs)
                cell = np.rint((x / LIMIT + 1) / 2 * CELLS).astype(np.int64) + gate * (CELLS + 1)
                came_true += np.bincount(cell, mass * bit, len(came_true))
                came += np.bincount(cell, mass, len(came))
        for k in range(n):
            bend[:k, k] = bend[k, :k]
        return np.concatenate([loss, slope.ravel(), bend.ravel(), came_true, came])

    def log10_probability(self, words: Texts, groups: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words))
        for row, end, spelling in _in_blocks(words, groups, self.code):
            logs = np.zeros(len(spelling.data))
            for at, bit, slots in spelling.bits():
                packed = [table[own] for table, own in zip(self.tables, slots, strict=True)]
                gate = self._gate([own & 7 for own in packed])
                x = self.mixed([(own >> 3) * np.float32(0.01) for own in packed], gate)
                one = np.clip(self.refined(x, gate), 1e-6, 1 - 1e-6)
                logs[at] += np.log10(np.where(bit > 0, one, 1 - one))
            out[row:end] = np.bincount(spelling.owner, logs[spelling.letter], end - row)
        return out


def _try_weights(mixer: Mixer, left_out: Broadcast):
    def try_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            total = total + mixer.sums(left_out.value, texts_of(batch.column("word")), batch.column("group").to_numpy(), batch.column("n").to_numpy())
        yield _summands(total)

    return try_weights


@dataclass
class LanguageModel:
    """Token counts of the training corpus and what was learned from them."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    groups: Groups
    mixer: Mixer
    frequent: pa.Table


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every text of ``docs``; null texts count as empty ones.

    Counts, groups of common words, the prefix code and the mixing weights all
    come from the whole corpus.
    """
    docs = docs.select("text")
    groups = word_groups(docs)
    vocabulary = docs.mapInArrow(_count(groups), COUNTED).groupBy("hash", "group", "word").agg(F.sum("n").alias("n"))
    vocabulary = checkpointed(vocabulary.sortWithinPartitions(*(name for name, _ in IN_ORDER)))
    counts = checkpointed(vocabulary.groupBy("hash").agg(F.sum("n").alias("count")))
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()

    code = prefix_code(_summed(vocabulary.mapInArrow(_count_bytes, SUMMED), 256))
    # Each task sends whole tables, so a few partitions are counted together.
    fewer = max(1, vocabulary.rdd.getNumPartitions() // 4)
    segments = vocabulary.coalesce(fewer).mapInArrow(_count_bits(code), SEGMENTS).repartition("segment").mapInArrow(_add_up, SEGMENTS).toArrow()
    flat = np.zeros(sum(2 << size for _, _, size in CONTEXTS), np.float32)
    for segment, part in zip(segments["segment"].to_pylist(), segments["counts"], strict=True):
        flat[2 * segment * SEGMENT_SLOTS:2 * (segment + 1) * SEGMENT_SLOTS] = np.frombuffer(part.as_py(), np.float32)
    tables = np.split(flat, np.cumsum([2 << size for _, _, size in CONTEXTS])[:-1])
    mixer = Mixer(code)
    mixer.fit(vocabulary, tables)
    mixer.keep(tables)

    often = counts.where(F.col("count") >= F.lit(n_tokens * FREQUENT_SHARE))
    frequent = vocabulary.join(F.broadcast(often), "hash").select("hash", "group", "word", "count").toArrow().sort_by(IN_ORDER)
    keys = _pair_keys(frequent["hash"].to_numpy().view(np.uint64), frequent["group"].to_numpy())
    scores = mixer.log10_probability(texts_of(frequent["word"]), frequent["group"].to_numpy())
    frequent = pa.table({"key": keys, "count": frequent["count"], "score": scores}).sort_by("key")
    return LanguageModel(counts, n_tokens, n_distinct, groups, mixer, frequent)


def _sum_up(groups: Groups, frequent: pa.Table):
    """Sum over the frequent words of each text, and list its other words."""
    keys, counts, scores = (frequent[name].to_numpy() for name in ("key", "count", "score"))
    logs = np.log10(counts + 1.0)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, size=SLICE_BYTES):
            found = tokens(texts, groups)
            owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
            own = _pair_keys(found.distinct, found.groups)
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            known = keys[at] == own if len(keys) else np.zeros(len(own), dtype=bool)
            at, seen = at[found.number], known[found.number]
            n_known, log_counts, score = (np.bincount(owner[seen], x, len(texts)) for x in (np.ones(seen.sum()), logs[at[seen]], scores[at[seen]]))
            rows = batch.column("row").to_numpy()
            sums = pa.StructArray.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(found.first)), pa.array(np.diff(texts.offsets)), pa.array(n_known.astype(np.int64)),
                pa.array(log_counts), pa.array(score)], SUMS.names)
            # Sums are dealt by a hash of their row.
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), pa.array(mix(rows.astype(np.uint64) + np.uint64(1)).view(np.int64)), pa.nulls(len(rows), pa.int32()),
                pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.int64()), sums], names=PARTS.names)
            pairs, times = np.unique(owner[~seen].astype(np.uint64) << np.uint64(32) | found.number[~seen].astype(np.uint64), return_counts=True)
            words = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[(pairs >> np.uint64(32)).astype(np.int64)]), pa.array(found.distinct[words].view(np.int64)),
                pa.array(found.groups[words].astype(np.int32)), _strings(found.spelled).take(pa.array(words)), pa.array(times),
                pa.nulls(len(words), sums.type)], names=PARTS.names)

    return sum_up


def _code(mixer: Mixer):
    """Sums pass; a word that joined rows share is coded once for all of them."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_word = pc.is_valid(batch.column("times"))
            sums, words = batch.filter(pc.invert(is_word)), batch.filter(is_word).sort_by(IN_ORDER)
            yield pa.RecordBatch.from_arrays([sums.column("row"), *sums.column("sums").flatten()], names=CODED.names)
            group = words.column("group").to_numpy()
            keys = _pair_keys(words.column("hash").to_numpy().view(np.uint64), group)
            other = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            scores = mixer.log10_probability(texts_of(words.column("word").filter(pa.array(other))), group[other])[np.cumsum(other) - 1]
            times, count = words.column("times").to_numpy(), pc.fill_null(words.column("count"), 0).to_numpy()
            none = np.zeros(len(words), np.int64)
            yield pa.RecordBatch.from_arrays([
                words.column("row"), pa.nulls(len(words), pa.int64()), pa.array(none), pa.array(none), pa.array(np.where(count > 0, times, 0)),
                pa.array(times * np.log10(count + 1.0)), pa.array(times * scores)], names=CODED.names)

    return code


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document with the model's ``score``, the log10 probability of its whole text.

    ``base_score`` is that of single tokens with one added to each count,
    ``n_known`` counts tokens of the training corpus, ``bits_per_byte`` is the
    size of the coded text over its size (null for an empty text).

    A token is a word with A-Z lower-cased, or the end that each text has, so
    null and empty texts have one token. A model of no texts knows no token.
    Repeated rows are answered row by row; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = rows.mapInArrow(_sum_up(model.groups, model.frequent), PARTS)
    coded = parts.join(model.counts, "hash", "left").mapInArrow(_code(model.mixer), CODED)
    return (
        coded.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(k).alias(k) for k in SUMS.names[1:]))
        .select(
            "doc_id", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_distinct + 1)))).alias("base_score"),
            "score", F.try_divide(-F.col("score") * F.log2(F.lit(10.0)), F.col("n_bytes")).alias("bits_per_byte")))
