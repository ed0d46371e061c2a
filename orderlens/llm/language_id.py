"""Language identification with a Bloom filter that answers for all languages at once.

Each slot of the filter holds one bit per language. An n-gram is looked up with
a few hashes and the slots are combined with AND, which leaves the set of
languages that contain the n-gram. The shares of a text's n-grams found per
language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_buffers import Texts, byte_table, mix, slices

UNDETERMINED = "und"

#: The filter is learned from about this many labelled texts per language and so many n-grams of each.
TEXTS_PER_LANGUAGE = 20_000
GRAMS_PER_LANGUAGE = 40_000
HASHES = 3
SLOTS_PER_GRAM = 12

#: Texts of which no language knows this share of n-grams are in none of them.
MIN_KNOWN_SHARE = 0.2

LETTERS = byte_table([*range(0x61, 0x7B), *range(0x80, 0x100)])

GRAMS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())])
PREDICTED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("held_out", T.BooleanType()),
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("known_share", T.DoubleType()),
])


def _padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case the texts and set a space before and after each."""
    for batch in batches:
        text = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(batch.column("text"), "")), "", " ")
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of four bytes within words and across one space, and where each text's begin."""
    letters = LETTERS[texts.data]
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[texts.offsets[:-1][texts.offsets[:-1] < len(kept)]] = True
    data = np.where(letters, texts.data, 0x20)[kept].astype(np.uint32)
    offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    found = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    inside = np.ones(len(found) + 3, dtype=bool)
    for back in (1, 2, 3):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    return found[inside[:len(found)]], np.concatenate([[0], np.cumsum(inside)])[offsets]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each n-gram per language in this partition."""
    kept: dict[str, list] = {}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    for batch, texts in slices(_padded(batches)):
        found, first = grams(texts)
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        owner = np.repeat(np.arange(len(langs)), np.diff(first))
        for lang in set(langs):
            parts = kept.setdefault(lang, [])
            parts.append(np.unique(found[(langs == lang)[owner]], return_counts=True))
            if len(parts) > 16:
                kept[lang] = [merged(parts)]
    for lang, parts in kept.items():
        keys, counts = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)], names=GRAMS.names)


class LanguageFilter:
    """Bit-sliced Bloom filter over (n-gram, language), 64 languages to a row of slots."""

    def __init__(self, languages: list[str], members: list[np.ndarray]):
        self.languages = languages
        largest = max(map(len, members), default=1)
        self.bits = max(10, int(np.ceil(np.log2(SLOTS_PER_GRAM * max(1, largest)))))
        width = next(k for k in (8, 16, 32, 64) if k >= min(64, len(languages)))
        self.width = width
        self.slots = np.zeros((-(-len(languages) // 64) or 1, 1 << self.bits), f"u{width // 8}")
        self.false_positives = np.zeros(len(languages))
        for k, own in enumerate(members):
            bit = self.slots.dtype.type(1 << k % 64)
            for at in self._places(own):
                np.bitwise_or.at(self.slots[k // 64], at, bit)
            self.false_positives[k] = ((self.slots[k // 64] & bit) > 0).mean() ** HASHES

    def _places(self, found: np.ndarray) -> list[np.ndarray]:
        spread = mix(found.astype(np.uint64) + np.uint64(1))
        mask = np.uint64((1 << self.bits) - 1)
        return [((spread >> np.uint64(k * 20)) & mask).astype(np.int64) for k in range(HASHES)]

    def shares(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams per language (texts x languages)."""
        out = np.zeros((len(first) - 1, len(self.languages)))
        total = np.maximum(np.diff(first), 1)
        places = self._places(found)
        for row, slots in enumerate(self.slots):
            masks = slots[places[0]]
            for at in places[1:]:
                masks &= slots[at]
            for k in range(64 * row, min(64 * row + 64, len(self.languages))):
                hit = np.concatenate([[0], np.cumsum((masks >> masks.dtype.type(k % 64)) & masks.dtype.type(1), dtype=np.int64)])
                wrong = self.false_positives[k]
                out[:, k] = np.clip(((hit[first[1:]] - hit[first[:-1]]) / total - wrong) / (1 - wrong), 0, 1)
        return out


def learn_filter(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without a language or text are passed over.

    Of a language with more texts than ``texts_per_language`` about that many
    are taken, by a hash of their id. An n-gram belongs to every language in
    which it is at least half as frequent as in the language that uses it most.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilter([], [])
    parts = 1 << 20
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(parts, parts * texts_per_language // sizes[k] + 1)))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)
    counts = sample.mapInArrow(_count, GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The n-grams most frequent per text of their language; the limit bounds what the driver receives.
    texts = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(sizes[k], texts_per_language)))), F.col("lang"))
    rows = counts.orderBy(F.desc(F.col("n") / texts), "lang", "gram").limit(4 * grams_per_language * len(languages)).toPandas()
    number = {lang: k for k, lang in enumerate(languages)}
    keys, at = np.unique(rows["gram"].to_numpy(np.int64), return_inverse=True)
    rates = np.zeros((len(languages), len(keys)))
    rates[rows["lang"].map(number).to_numpy(np.int64), at] = rows["n"].to_numpy(float)
    rates /= np.maximum(rates.sum(axis=1, keepdims=True), 1)
    members = []
    for own in rates:
        chosen = np.flatnonzero((own > 0) & (2 * own >= rates.max(axis=0, initial=0)))
        members.append(keys[chosen[np.argsort(-own[chosen], kind="stable")][:grams_per_language]])
    return LanguageFilter(languages, members)


def _decide(model: LanguageFilter, text: pa.Array, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each text's language (that after the last one: undetermined), its score and its known share."""
    shares = model.shares(*grams(texts))
    letters = pc.match_substring_regex(text, r"\pL").to_numpy(zero_copy_only=False)
    if not model.languages:
        return np.zeros(len(letters), np.int64), np.zeros(len(letters)), np.zeros(len(letters))
    top = shares.max(axis=1)
    return (
        np.where(letters, shares.argmax(axis=1), len(model.languages)),
        np.where(letters, top / np.maximum(shares.sum(axis=1), 1e-12), 0.0),
        np.where(letters, top, 0.0))


def _predict(model: LanguageFilter):
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(_padded(batches)):
            best, score, known = _decide(model, batch.column("text"), texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score), pa.array(known)],
                names=PREDICTED.names)

    return predict


def identify(docs: DataFrame, model: LanguageFilter, held_out=None) -> DataFrame:
    """One row per document: ``lang_pred``, ``score`` (its part of all languages' shares) and ``known_share``.

    ``known_share`` is the share of the text's n-grams that the predicted
    language has; it is near zero for text in no learned language. Null texts,
    texts without a letter, and all texts if no language was learned, are
    ``und`` with score 0. Ties go to the language with more labelled texts.
    Repeated rows are answered row by row; other columns are ignored.
    """
    flag = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", flag.alias("held_out")).mapInArrow(_predict(model), PREDICTED)


def keep_known_languages(docs: DataFrame, model: LanguageFilter, min_known_share: float = MIN_KNOWN_SHARE) -> DataFrame:
    """Documents in a learned language, with all their columns.

    A document goes if its text is null, has no letter, or if no language knows
    ``min_known_share`` of its n-grams. A text too short for an n-gram stays.
    If no language was learned, there is nothing to judge by and all rows stay.
    """
    if not model.languages:
        return docs
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bare = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch.column("text")], names=["row", "text"])
            for rows, texts in slices(_padded(iter([bare]))):
                best, _, known = _decide(model, rows.column("text"), texts)
                short = np.diff(grams(texts)[1]) == 0
                stays = (best < len(model.languages)) & (short | (known >= min_known_share))
                yield batch.take(rows.column("row").filter(pa.array(stays))).select(columns)

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is kept from learning, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
