"""Prepare ``documents`` for training in five stages, each written before the next one reads it.

Documents in no known language go first. Chunks of lines that repeat across
documents are removed, one document of each group of near duplicates stays,
documents with benchmark passages go, and the rest is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import benchmark_overlap, language_id, line_chunks, near_duplicates, source_mixture
from orderlens.llm.document_ids import document_id
from orderlens.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, or all if none is labelled; those without an id get one for the later stages."""
    kept = language_id.keep_known_languages(docs, language_id.learn_filter(docs))
    return kept.withColumn("doc_id", document_id(kept))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without chunks of lines that an earlier one has; those that nothing is left of go.

    ``n_chars`` follows the text where there is such a column.
    """
    # Columns of the documents that are named like the counts of lines keep their values under other names.
    other_name = {c: f"own {c}" for c in docs.columns if c.lower() in ("n_lines", "n_removed")}
    cleaned = line_chunks.remove_repeated_chunks(docs.withColumnsRenamed(other_name))
    cleaned = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*(cleaned[f"`{other_name.get(c, c)}`"].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return benchmark_overlap.remove_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it; ``copy`` counts from 1 and replaces a column of that name."""
    mix = source_mixture.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("mixed_id"), F.col("copies").cast("int").alias("times"))
    columns = [docs[f"`{c}`"] for c in docs.columns if c.lower() != "copy"]
    return docs.join(mix, docs["doc_id"] == mix["mixed_id"]).select(*columns, F.explode(F.sequence(F.lit(1), mix["times"])).alias("copy"))


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("mixed_by_source", mixed_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``root``; their results stay in the shared folder of the run."""
    target = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
