"""Corpus job entry points. Each reads full tables, such as ``documents``, ``labels`` and ``benchmark``, from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    floor,
    length,
    log2,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from slipcast.llm import bpe
from slipcast.llm.conversation_repair import ConversationRepair
from slipcast.llm.decontamination import find_contamination
from slipcast.llm.fingerprints import fingerprint_texts
from slipcast.llm.inputs import read_table, load_word_tokenizer
from slipcast.llm.jaccard import JaccardJoin, SimilarityConfig
from slipcast.llm.language_model import score_texts
from slipcast.llm.lexical_search import rank_documents
from slipcast.llm.licenses import scan_licenses
from slipcast.llm.preferences import format_preferences
from slipcast.llm.quality import QualityModel
from slipcast.llm.substrings import find_repeats
from slipcast.llm.suffix_dedup import DEFAULT_WINDOW_BYTES, remove_repeated_windows
from slipcast.llm.toxicity import ToxicityModel


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out one of seven folds."""
    return score_texts(_read_texts(spark, folder), held_out=_in_fold(2, of=7))


def near_duplicate_groups(
    spark: SparkSession, folder: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates by shingle similarity, labeling each document with the lowest id in its connected component."""
    return JaccardJoin(
        _read_texts(spark, folder), SimilarityConfig(shingle_words, threshold)
    ).groups()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document, returning the deduplicated text and the removed spans."""
    return find_repeats(_read_texts(spark, folder))


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both outputs for comparing tokenizer runs."""
    return bpe.encode(
        _read_texts(spark, folder),
        load_word_tokenizer(tokenizer_dir),
        with_decoded=True,
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses whose notice or text appears in each document."""
    return scan_licenses(_read_texts(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint for each document that can be used to locate shared passages."""
    return fingerprint_texts(_read_texts(spark, folder))


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's quality, holding out the labels of one of four folds from training."""
    docs = _read_texts(spark, folder)
    held_out = _in_fold(2, of=4)
    size_bucket = floor(log2(zeroifnull(octet_length("text")) + 1))
    model = QualityModel.fit(
        docs,
        read_table(spark, folder, "labels").filter(~held_out),
        metadata=[size_bucket],
    )
    return _select_predictions(model.score(docs), held_out, threshold)


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.5, prior: float | None = None
) -> DataFrame:
    """Score every document's toxicity, holding out the texts and labels of one of five folds from training.

    ``prior`` is the fraction of toxic documents. Set it if you have a better estimate than the labels or texts provide.
    """
    docs = _read_texts(spark, folder)
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        docs.filter(~held_out),
        read_table(spark, folder, "labels").filter(~held_out),
        prior,
    )
    return _select_predictions(model.score(docs), held_out, threshold)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items appear in each document."""
    return find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations in the ``chosen`` and ``rejected`` tables as prompts with two masked completions."""
    return format_preferences(
        read_table(spark, folder, "chosen"), read_table(spark, folder, "rejected")
    )


def ranked_documents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    return rank_documents(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark"), k
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Apply minimum-cost edits so each conversation's roles alternate, and report its errors and an edit audit log."""
    return ConversationRepair(read_table(spark, folder, "conversations")).pages()


def repeated_windows(
    spark: SparkSession, folder: str, width: int = DEFAULT_WINDOW_BYTES
) -> DataFrame:
    """Report how much of each document is covered by duplicate ``width``-byte windows, with a digest of the remainder."""
    return remove_repeated_windows(_read_texts(spark, folder), width).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id``, so that other tools can reproduce the holdout split."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
