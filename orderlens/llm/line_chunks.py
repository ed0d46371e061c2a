"""Remove chunks of lines that repeat across the corpus.

Every run of ``MIN_LINES`` lines is a chunk, at each line of a text, so a
repeated passage is found from its first line to its last wherever it stands.
Chunks whose hash occurs more than once are compared byte by byte, and all but
the first of equal ones are removed. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.checkpoints import checkpointed
from orderlens.llm.document_ids import document_id

MIN_LINES = 2


def _chunk(start, min_lines: int) -> F.Column:
    return F.concat_ws("\n", *(F.get("lines", start + k) for k in range(min_lines)))


def _chunks(docs: DataFrame, min_lines: int) -> DataFrame:
    """(doc_id, start, hash) of every ``min_lines`` lines in a row that are not all blank."""
    return (
        docs.select("doc_id", F.split("text", "\n", -1).alias("lines")).where(F.size("lines") >= min_lines)
        .select("doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("lines") - min_lines), lambda i: _chunk(i, min_lines))).alias("start", "chunk"))
        .where(F.col("chunk").rlike(r"[^ \t-\r]"))
        .select("doc_id", "start", F.xxhash64("chunk").alias("hash")))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """(doc_id, gone): numbers of the lines in repeated chunks, for each document that has any."""
    docs = docs.select(document_id(docs).alias("doc_id"), "text")
    found = _chunks(docs, min_lines)
    often = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1")
    alike = checkpointed(found.join(often, "hash").select("doc_id", "start", "hash", "first"))
    # The text of each such chunk, cut from its document; a hash that stands for several texts proves nothing.
    wanted = alike.groupBy("doc_id").agg(F.collect_list(F.struct("start", "hash")).alias("wanted"))
    mixed = (
        docs.join(wanted, "doc_id").select(F.split("text", "\n", -1).alias("lines"), "wanted")
        .select(F.explode(F.transform("wanted", lambda c: F.struct(c["hash"].alias("hash"), _chunk(c["start"], min_lines).alias("chunk")))).alias("c"))
        .groupBy("c.hash").agg(F.min("c.chunk").alias("low"), F.max("c.chunk").alias("high")).where("low < high").select("hash"))
    # Chunks that overlap the first one are no copies of it.
    is_copy = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + min_lines)
    return (
        # Two texts share a 64-bit hash so rarely that ``mixed`` is empty or tiny at any size.
        alike.where(is_copy).join(F.broadcast(mixed), "hash", "left_anti")
        .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.expr(f"sequence(start, start + {min_lines - 1})")))).alias("gone")))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """All columns of the documents with ``text`` without repeated chunks, ``n_lines`` before and ``n_removed`` lines.

    A line goes if it stands in ``min_lines`` lines in a row that occur before,
    in a smaller ``doc_id`` or further up in the text. Chunks of blank lines
    only are left alone. A text that is removed whole becomes empty.

    A null text stays null with no lines, an empty one has one line. Documents
    must have unique ids; rows with equal ids are taken as one text when chunks
    are compared. Rows without an id come after those with one, equal texts
    among them as one. Columns named like the two counts are replaced.
    """
    gone = repeated_lines(docs, min_lines).select(F.col("doc_id").alias("gone_from"), "gone")
    lines = F.split("text", "\n", -1)
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    marked = docs.join(gone, document_id(docs) == gone["gone_from"], "left")
    left = F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["gone"]), lambda i: F.get(lines, i)), "\n")
    return marked.select(
        *(F.when(gone["gone"].isNull(), docs["text"]).otherwise(left).alias("text") if c == "text" else docs[c] for c in others),
        F.coalesce(F.when(docs["text"].isNotNull(), F.size(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone["gone"]), F.lit(0)).cast("long").alias("n_removed"))
