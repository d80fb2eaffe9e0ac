"""Detect documents that contain an exact or approximate copy of a benchmark item.

The benchmark is indexed and broadcast, so documents are searched within their partitions without a shuffle. A
benchmark too large for one index is split into slices, each requiring one pass over the documents. Between passes,
only the matches are materialized, keyed by a digest of the document text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    from_json,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    to_json,
    transform,
)

from slipcast.llm.blocks import Columns, map_blocks
from slipcast.llm.edit_search import EditDistanceIndex, words_to_symbols
from slipcast.llm.words import TokenizedTexts, lengths_to_offsets
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_running_sums
from slipcast.sources.scratch import materialize

# Target text size of a benchmark slice, accurate to within one item. The index is about 20 times larger.
SLICE_BYTES = 4 << 20
ITEM_BYTES = 16
MATCHES_SCHEMA = "array<struct<item_id: bigint, part: struct<start: bigint, end: bigint>, edits: int, end_word: bigint>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching against benchmark items.

    A passage matches an item if at most ``edit_rate`` of the item's words are inserted, deleted or substituted. Exact
    matches are always found, and ``recall`` is the minimum recall for matches at the maximum edit distance. Items
    longer than ``part_words`` words are also split into equal parts of at most that length to detect partial matches.
    """

    edit_rate: float = 0.2
    recall: float = 0.98
    part_words: int = 72

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.part_words > 0
        ):
            raise ValueError(
                "edit_rate must be from 0 to below 0.5, recall between 0 and 1, and part_words positive."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per input row with a ``contaminated`` flag, the matched ``item_ids`` and their ``matches``.

    Each match covers a full item of any length and reports the minimum word-level edit distance (``edits``) and the
    word offset where the first such match ends (``end_word``). ``partial_matches`` reports the same for parts of long
    items that have no full match, with ``part`` giving the word span within the item. Case and punctuation are ignored,
    and each character counts as a word in scripts without spaces. An item consisting of one common word matches nearly
    every document, so filter out such items first.

    Texts are never truncated. Null or empty texts match nothing. Null ids and duplicate documents are preserved,
    duplicate items count once, and other columns are ignored. Empty ``docs`` gives an empty result, and an empty
    ``benchmark`` marks every document as clean.
    """
    matched = _with_matches(docs.select("doc_id", "text"), benchmark, tolerance)
    matched = matched.select(
        "others.doc_id", array_sort(array_distinct("matches")).alias("found")
    )

    def drop_part_field(match: Column) -> Column:
        return struct(
            *[match[name].alias(name) for name in ("item_id", "edits", "end_word")]
        )

    def is_partial(match: Column) -> Column:
        return ~exists(
            "whole",
            lambda full_match: full_match["item_id"].eqNullSafe(match["item_id"]),
        )

    return matched.withColumn("whole", F.filter("found", _is_full_match)).select(
        "doc_id",
        (size("whole") > 0).alias("contaminated"),
        array_distinct("whole.item_id").alias("item_ids"),
        transform("whole", drop_part_field).alias("matches"),
        F.filter("found", is_partial).alias("partial_matches"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    keep_partial: bool = False,
) -> DataFrame:
    """Drop rows with a full match or, unless ``keep_partial`` is set, a partial match. All columns are preserved."""
    is_contaminated = (
        exists("matches", _is_full_match) if keep_partial else size("matches") > 0
    )
    clean_docs = _with_matches(docs, benchmark, tolerance).filter(~is_contaminated)
    return clean_docs.select(
        *[
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def _is_full_match(match: Column) -> Column:
    return match["part"].isNull()


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return each row's ``text``, its remaining columns packed into an ``others`` struct, and its ``matches``."""
    df = docs.select("text", struct("*").dropFields("text").alias("others"))
    no_matches = array().cast(MATCHES_SCHEMA)
    *prior_slices, last_slice = _split_benchmark(benchmark)
    if not prior_slices:
        return _search_slice(
            df.withColumn("matches", no_matches), last_slice, tolerance
        )

    texts = df.select("text", no_matches.alias("matches"))
    digest = sha2("text", 256).alias("digest")
    hits = (
        materialize(
            _search_slice(texts, items, tolerance).select(digest, explode("matches"))
        )
        for items in prior_slices
    )
    # Serialize the matches to JSON so Spark knows their size and can broadcast them when they are small.
    matches_by_digest = materialize(
        union_all(hits)
        .groupBy("digest")
        .agg(to_json(collect_set("col")).alias("known"))
    )
    df = lookup(
        df.select("*", digest, "others.doc_id"),
        matches_by_digest,
        "digest",
        "left",
        spread_by="doc_id",
    )
    prior_matches = coalesce(from_json("known", MATCHES_SCHEMA), no_matches)
    return _search_slice(
        df.select("text", "others", prior_matches.alias("matches")),
        last_slice,
        tolerance,
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    items = benchmark.select("item_id", "text").dropna(subset="text")
    sized_items = items.withColumn(
        "size", octet_length("text").cast("bigint") + ITEM_BYTES
    )
    if (sized_items.agg(F.sum("size")).first()[0] or 0) <= SLICE_BYTES:
        return [items]
    running_sizes = with_running_sums(
        sized_items.distinct().withColumn("all", lit(0)),
        ["all"],
        items.columns,
        ["size"],
    )
    sliced_items = materialize(
        running_sizes.withColumn("slice", ceil(col("running_size") / SLICE_BYTES))
    )
    slice_ids = sorted(sliced_items.select("slice").distinct().collect())
    return [
        sliced_items.filter(col("slice") == slice_id).select(*items.columns)
        for (slice_id,) in slice_ids
    ]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(texts).folded().with_unspaced_split()


def _search_slice(
    df: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Append the matches for one benchmark slice to ``matches``, which must be the last column."""
    table = items.toArrow()
    metadata = []
    patterns = []
    words = _tokenize(table["text"].combine_chunks())
    for item_id, symbols in zip(
        table["item_id"].to_pylist(),
        np.split(words_to_symbols(words), words.offsets[1:-1]),
    ):
        if len(symbols):
            metadata.append({"item_id": item_id})
            patterns.append(symbols)
        if len(symbols) > tolerance.part_words:
            parts = np.array_split(
                symbols, math.ceil(len(symbols) / tolerance.part_words)
            )
            spans = pairwise(lengths_to_offsets(list(map(len, parts))).tolist())
            metadata += [
                {"item_id": item_id, "part": {"start": start, "end": end}}
                for start, end in spans
            ]
            patterns += parts
    index = EditDistanceIndex(patterns, tolerance.edit_rate, tolerance.recall)
    broadcast_index = df.sparkSession.sparkContext.broadcast((index, metadata))

    def search_block(block: pa.RecordBatch) -> Columns:
        (local_index, local_metadata), matches = (
            broadcast_index.value,
            block["matches"].to_pylist(),
        )
        for (row, pattern_id), (edits, end_word) in local_index.search(
            _tokenize(block["text"])
        ).items():
            matches[row].append(
                {**local_metadata[pattern_id], "edits": edits, "end_word": end_word}
            )
        return [*block.columns[:-1], matches]

    return map_blocks(df, search_block, df.schema.toNullable())
