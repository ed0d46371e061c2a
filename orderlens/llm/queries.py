"""The corpus operators applied to the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings`` below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import benchmark_overlap as overlap
from orderlens.llm import (
    context_mixing,
    language_id,
    line_chunks,
    near_duplicates,
    page_text,
    pivot_index,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_divergence,
    source_mixture,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage."""
    return overlap.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.secret_spans(_table(spark, root, "documents"))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Article text of each web page."""
    return page_text.extract_main_text(_table(spark, root, "pages"))


def language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), language_id.is_held_out(4, 2)
    return language_id.identify(docs, language_id.learn_filter(docs.where(~held_out)), held_out)


def quality_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_rules.quality(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document in a mix of all sources."""
    return source_mixture.mix_sources(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), similarity_percent=85)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without chunks of lines that repeat across the corpus."""
    return line_chunks.remove_repeated_chunks(_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a model learned from six sevenths of them."""
    docs, held_out = _table(spark, root, "documents"), language_id.is_held_out(7, 2)
    scored = context_mixing.score(docs, context_mixing.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the words that set each source apart."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return pivot_index.near_duplicate_vectors(_table(spark, root, "embeddings"))
