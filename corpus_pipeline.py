"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes a Spark session, the output of the previous stage and the input table directory. Every stage except
the last preserves its input columns, including extra columns with arbitrary names. All stages accept an empty
DataFrame and texts of any length. Null or empty texts are never treated as duplicates or as contaminated, and they
produce no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from slipcast.llm import bpe
from slipcast.llm.decontamination import remove_contaminated
from slipcast.llm.inputs import read_table, load_word_tokenizer
from slipcast.llm.jaccard import JaccardJoin, SimilarityConfig
from slipcast.llm.substrings import remove_repeats
from slipcast.llm.toxicity import ToxicityModel
from slipcast.sources.scratch import scratch_folder, scratch_scope


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, prior: float | None = None
) -> DataFrame:
    """Train a classifier on the documents marked toxic in ``labels`` and drop the documents it predicts as toxic.

    No negative examples are required, and nothing is dropped if there are no positive ones. ``prior`` is the fraction
    of toxic documents and is determined as in ``ToxicityModel.fit``.
    """
    return ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels"), prior
    ).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` (nulls last) in each near-duplicate cluster, and one copy of identical rows."""
    return JaccardJoin(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    ).one_per_group()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the lowest ``doc_id`` containing it, and update ``n_chars``."""
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, or part of a long item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its token ids, token count and decoded text."""
    return bpe.encode(docs, load_word_tokenizer(), with_decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping only each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
