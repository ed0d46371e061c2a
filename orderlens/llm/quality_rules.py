"""Quality rules for texts: a threshold table compiled into one Spark projection.

All measures are built-in SQL functions, so no text leaves the JVM. A rule
bounds the ratio of two measures; add a row to ``RULES`` to add a rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "aux", "avec", "dans", "de", "des", "du", "elle", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "sur", "un", "une",
    "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """``low <= measure / per <= high`` must hold for texts of ``from_words`` words or more."""

    name: str
    measure: str
    per: str
    low: float
    high: float
    from_words: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", 0.0, 0.5),
    Rule("stop_words", "n_stop_words", "n_words", 0.03, 1.0, 50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _repeated_words(hashes: str) -> str:
    """SQL for the number of words in windows that occur twice or more, given the array of word hashes.

    Windows are compared by 64-bit hashes. Each is packed with its position
    into one long, so that sorting puts equal windows side by side; a text
    without equal windows stops at the distinct count.
    """
    window = ", ".join(f"get({hashes}, i + {k})" for k in range(WINDOW))
    return f"""
      aggregate(
        transform(
          array(if(size({hashes}) < {WINDOW}, array(), transform(sequence(0, size({hashes}) - {WINDOW}), i -> xxhash64({window})))),
          windows -> if(
            size(array_distinct(windows)) = size(windows), 0L,
            aggregate(
              transform(
                array(sort_array(transform(windows, (w, i) -> shiftleft(w, cast(length(bin(size(windows))) as int)) + i))),
                packed -> sort_array(transform(
                  filter(packed, (p, i) ->
                    shiftright(p, cast(length(bin(size(windows))) as int)) = shiftright(get(packed, i - 1), cast(length(bin(size(windows))) as int))
                    or shiftright(p, cast(length(bin(size(windows))) as int)) = shiftright(get(packed, i + 1), cast(length(bin(size(windows))) as int))),
                  p -> p & (shiftleft(1L, cast(length(bin(size(windows))) as int)) - 1)))
              )[0],
              named_struct('words', 0L, 'end', 0L),
              (found, at) -> named_struct('words', found.words + at + {WINDOW} - greatest(found.end, at), 'end', at + {WINDOW}),
              found -> found.words))),
        0L, (a, b) -> a + b)"""


def measures(text: Column) -> dict[str, Column]:
    """Counts from the text that need no word list."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    return {
        "words": F.array_remove(F.split(text, SPACE, -1), ""),
        "lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
    }


def quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """One row per document: its counts, whether the base rule fails, and whether it is kept.

    ``base_failed`` is true below ``min_words`` words, or if more than
    ``max_repeated_percent`` of the words stand in five-word windows that occur
    twice or more in the text. ``kept`` needs the base rule and every row of
    ``rules``; ``failed_rules`` names the rules that do not hold.

    Null, empty and wordless texts have zero counts and are not kept. Repeated
    rows are answered row by row; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    counted = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", *(c.alias(k) for k, c in measures(F.col("text")).items()))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            "n_exclamations",
            F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("n_repeat_words", F.expr(_repeated_words("hashes"))))
    failed = F.array_compact(F.array(*(
        F.when(
            (F.col("n_words") >= rule.from_words)
            & ~F.coalesce(F.try_divide(F.col(rule.measure), F.col(rule.per)).between(rule.low, rule.high), F.lit(True)),
            F.lit(rule.name))
        for rule in rules)))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        counted.withColumn("base_failed", base).withColumn("failed_rules", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules", "n_lines", "n_stop_words"))
