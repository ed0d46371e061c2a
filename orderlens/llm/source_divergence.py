"""How the sources of each language differ in their words.

Every source gives each common word of its language a share of its text, in
billionths. The distance of two shares ``p`` and ``q`` is
``(p - q)**2 // (p + q)``. Two sources are compared over all common words, and
each source with its whole language word by word, which shows what it writes
more often than the others do.

Sources are compared in pairs of arrays of word numbers and counts, both sorted
by number. Numbers are looked up in the longer array, each search going on from
the last hit; words that one source or both lack cost nothing more than their
number. Arrays are cut into shards of the language's words, so that none grows
with the vocabulary, and all arithmetic is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.checkpoints import checkpointed

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: Words that a task counts before it hands them on.
COUNTED_TERMS = 200_000
#: A shard has at most two to this power words.
SHARD_BITS = 13

# ASCII letters and everything beyond ASCII; lower-casing bytes changes A-Z only.
TERM = re.compile(rb"[a-z\x80-\xff]+")
COUNTS = "lang string, source string, term string, n long, n_docs long"
DISTANCES = "lang string, source string, item string, value long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word, per language and source, added up over many documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in counts.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms,
                pa.array(n.values(), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())], names=["lang", "source", "term", "n", "n_docs"])
        counts.clear()

    held = 0
    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            if not text.is_valid:
                continue
            n, n_docs = counts.setdefault((lang, source), (Counter(), Counter()))
            found = Counter(map(itemgetter(0), TERM.finditer(text.as_buffer().to_pybytes().lower())))
            held -= len(n)
            n.update(found)
            n_docs.update(found.keys())
            held += len(n)
            if held > COUNTED_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + SCALE * (count + 2) // (total + 2 * terms)``, divided in two steps that stay within 64 bits."""
    whole = np.int64(total + 2 * terms)
    high, rest = np.divmod((counts + 2) * 100_000, whole)
    return 1 + high * 10_000 + rest * 10_000 // whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merged_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], terms: int, size: int) -> int:
    """Distance over the ``size`` words of a shard of two sources' ``(word numbers, counts)``, both sorted by number."""
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    p, q = shares(a[1], totals[0], terms), shares(b[1], totals[1], terms)
    p0, q0 = (shares(np.zeros(1, np.int64), total, terms) for total in totals)
    at = np.searchsorted(b[0], a[0])
    both = at < len(b[0])
    both[both] = b[0][at[both]] == a[0][both]
    alone = np.ones(len(b[0]), dtype=bool)
    alone[at[both]] = False
    neither = size - len(a[0]) - int(alone.sum())
    return int(distance(p[both], q[at[both]]).sum() + distance(p[~both], q0).sum() + distance(p0, q[alone]).sum() + neither * distance(p0, q0)[0])


def _pair_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = {}
        for name in ("ids_a", "counts_a", "ids_b", "counts_b"):
            column = batch.column(name)
            lists[name] = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        numbers = [batch.column(name).to_pylist() for name in ("total_a", "total_b", "terms", "size")]
        values = []
        for k, (total_a, total_b, terms, size) in enumerate(zip(*numbers)):
            ids_a, counts_a, ids_b, counts_b = (values_[at[k]:at[k + 1]] for at, values_ in lists.values())
            values.append(merged_distance((ids_a, counts_a), (ids_b, counts_b), (total_a, total_b), terms, size))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "source", "item")), pa.array(values, pa.int64())],
                                         names=["lang", "source", "item", "value"])


def _share(count: str, total: str) -> Column:
    """The same share as a column."""
    return F.expr(f"1 + cast({count} + 2 as decimal(25, 0)) * {SCALE} div cast({total} + 2 * terms as decimal(25, 0))")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets every source apart: ``lang, source, part, item, value, rank``.

    ``part`` is ``pair`` with another source of the language as ``item``, or
    ``term`` with a word that the source uses more than the language does;
    ``rank`` counts from the largest ``value``, equal ones in order of ``item``.
    All pairs are returned, and ``top_terms`` words of each source.

    Words are runs of letters (A-Z lower-cased) and of characters beyond ASCII.
    A language's words are those in at least ``min_documents`` of its
    documents. Shares start from two occurrences, so that no word has none.

    Null languages and sources count as empty ones, null texts have no words.
    A source without any common word still takes part in the pairs; where the
    language has none, all distances are 0. Repeated rows are documents of their
    own. An empty table gives no rows; other columns are ignored.
    """
    read = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = checkpointed(
        read.mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    common = checkpointed(
        counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("docs")).where(F.col("docs") >= min_documents)
        .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id"))
    ).withColumn("shard", F.shiftright("id", SHARD_BITS))
    counts = checkpointed(counted.join(common, ["lang", "term"]).select("lang", "source", "shard", "id", "term", "n", "lang_n"))

    languages = common.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = checkpointed(
        read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"]))

    shards = common.groupBy("lang", "shard").agg(F.count(F.lit(1)).alias("size"))
    arrays = counts.groupBy("lang", "source", "shard").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("words"))
    no_words = F.array().cast("array<bigint>")
    # Every source has a row for every shard of its language, also without words in it.
    grid = checkpointed(
        groups.join(shards, "lang").join(arrays, ["lang", "source", "shard"], "left")
        .select("lang", "source", "shard", "total", "terms", "size", F.coalesce("words.id", no_words).alias("ids"), F.coalesce("words.n", no_words).alias("counts")))
    others = grid.select("lang", "shard", F.col("source").alias("item"), F.col("total").alias("total_b"), F.col("ids").alias("ids_b"), F.col("counts").alias("counts_b"))
    merged = (
        grid.withColumnsRenamed({"total": "total_a", "ids": "ids_a", "counts": "counts_a"})
        .join(others, ["lang", "shard"]).where("source < item").mapInArrow(_pair_distances, DISTANCES))
    # Where a language has no common word there are no shards, and all its pairs are 0.
    wordless = groups.where("terms = 0").select("lang", "source")
    no_distance = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").where("source < item").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = checkpointed(merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).unionByName(no_distance))
    pairs = pairs.union(pairs.select("lang", "item", "source", "value"))

    words = (
        counts.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
        .union(words.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(columns)))
