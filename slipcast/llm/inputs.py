"""Load the input tables and tokenizer vocabulary for the corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slipcast.llm.bpe import Tokenizer


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_word_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the 49k end-of-word BPE tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
