"""Exact substring deduplication: remove all bytes in windows that occur more than once (Lee et al., 2022).

The suffixes of all texts are sorted by their first ``width`` bytes only. The groups that remain tied are exactly the
duplicate windows. Shuffling every suffix would move ``width`` times the corpus size, so instead:

1. Suffixes are bucketed by their window's anchor (minimizer). A run of suffixes with the same anchor is shuffled as one
   text *segment* (the ``stretch`` column). Runs with a unique anchor are skipped, since their windows cannot recur.
2. Identical segments are deduplicated and counted, so any number of copies is sorted as a single text.
3. Buckets that are still oversized are split using more of the bytes that their windows share around the anchor.
4. Each task radix-sorts the suffixes of a few megabytes of buckets, and the ties are joined back to the texts.

Anchors only determine partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from slipcast.llm.blocks import (
    Columns,
    StoredBlocks,
    make_batch_builder,
    materialize_blobs,
)
from slipcast.llm.suffix_sort import iter_anchored_runs, sort_suffixes
from slipcast.llm.words import lengths_to_offsets, concat_ranges, utf8_bytes
from slipcast.operators.joins import lookup
from slipcast.sources.scratch import materialize

DEFAULT_WINDOW_BYTES = 400
# Target number of segment bytes per sort. A sort covers whole buckets, each limited to MAX_BUCKET_BYTES.
SORT_BYTES = 1 << 20
MAX_BUCKET_BYTES = 2 << 20
SORTS_PER_PARTITION = 8
# Each split of an oversized bucket reduces its maximum run length by this factor.
SPLIT_FACTOR = 8
SEGMENT_SCHEMA = (
    "block bigint, starts array<int>, stretch binary, phase int, bucket bigint"
)
REPEAT_SCHEMA = "digest binary, first int, n_windows int"
REPORT_SCHEMA = "doc_id bigint, n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_windows(
    docs: DataFrame, width: int = DEFAULT_WINDOW_BYTES
) -> DataFrame:
    """Remove duplicate windows, returning ``n_bytes``, ``removed_spans`` and the ``kept`` bytes for each input row.

    A byte is removed if it lies in a ``width``-byte window that also occurs elsewhere, in the same text or another. All
    occurrences are removed, including overlapping ones. Windows never cross text boundaries and are matched against the
    original input, not the output. Spans are maximal and use 0-based UTF-8 byte offsets. A span may split a multibyte
    character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to a string.

    A null text is treated as empty, and a text shorter than one window is unchanged. Long texts are not truncated and
    need a few times their size in memory. Each row is a separate text, so duplicate rows are all emptied. A null
    ``doc_id`` passes through, other columns are ignored, and empty input produces an empty result.
    """
    if width < 1:
        raise ValueError("A window needs at least one byte.")
    blocks = StoredBlocks(docs.select("doc_id", "text"))
    anchors = materialize(
        blocks.each(
            partial(_count_anchors, width), "block bigint, anchor bigint, n_runs bigint"
        )
    )
    shared_anchors = materialize_blobs(
        anchors.groupBy("anchor")
        .agg(F.sum("n_runs").alias("n_runs"))
        .filter("n_runs > 1")
        .select("anchor")
    )
    candidate_anchors = lookup(
        anchors.drop("n_runs"), shared_anchors, "anchor", "semi", spread_by="block"
    )
    segments = materialize_blobs(
        blocks.meet(
            candidate_anchors, partial(_extract_segments, width), SEGMENT_SCHEMA
        ).withColumn("digest", _segment_digest())
    )
    repeats = _find_repeated_windows(
        segments.withColumn("n_copies", F.size("starts")), width, width
    )
    matches = lookup(
        segments.select("digest", "block", "starts"),
        repeats,
        "digest",
        spread_by="block",
    )
    return blocks.meet(
        matches.drop("digest"), partial(_build_report, width), REPORT_SCHEMA
    )


def _segment_digest() -> Column:
    """Return the segment's SHA-256 digest, the join key between a segment and its duplicate windows."""
    return unhex(sha2("stretch", 256))


def _count_anchors(width: int, number: int, block: pa.RecordBatch) -> Columns:
    anchor_batches = [
        runs.anchors for runs in iter_anchored_runs(*utf8_bytes(block["text"]), width)
    ]
    anchors, n_runs = np.unique(
        np.concatenate([np.empty(0, np.int64), *anchor_batches]), return_counts=True
    )
    return [np.full(len(anchors), number), anchors, n_runs]


def _extract_segments(
    width: int, number: int, block: pa.RecordBatch, called: pa.Table
) -> Columns:
    """Return the block's distinct segments whose anchor is in ``called``, each with all of its start offsets."""
    data, offsets = utf8_bytes(block["text"])
    text = data.tobytes()
    candidate_anchors = np.sort(called["anchor"].to_numpy())
    starts_by_segment = defaultdict(list)
    for runs in (
        iter_anchored_runs(data, offsets, width) if len(candidate_anchors) else ()
    ):
        is_candidate = (
            candidate_anchors.take(
                candidate_anchors.searchsorted(runs.anchors), mode="clip"
            )
            == runs.anchors
        )
        for start, size, anchor_offset, anchor in zip(
            *(field[is_candidate].tolist() for field in runs)
        ):
            starts_by_segment[
                text[start : start + size + width - 1], anchor_offset, anchor
            ].append(start)
    return [
        [number] * len(starts_by_segment),
        list(starts_by_segment.values()),
        *([key[field] for key in starts_by_segment] for field in range(3)),
    ]


def _find_repeated_windows(
    stretches: DataFrame, width: int, max_run_length: int
) -> DataFrame:
    """Return the duplicate windows per segment ``digest``, as ranges of ``n_windows`` starting at ``first``."""
    distinct_segments = materialize_blobs(
        stretches.groupBy("bucket", "phase", "stretch").agg(
            F.sum("n_copies").alias("n_copies")
        )
    )
    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        F.sum(length("stretch")).alias("load")
    )
    n_bytes, max_bucket_size = bucket_sizes.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("load"))
    ).first()
    # Once every run is a single window, each bucket holds one distinct segment and cannot be split further.
    if max_bucket_size <= MAX_BUCKET_BYTES or max_run_length == 1:
        return materialize_blobs(_sort(distinct_segments, width, n_bytes))

    skewed_buckets = materialize(
        bucket_sizes.filter(col("load") > MAX_BUCKET_BYTES).select("bucket")
    )
    regular_segments, skewed_segments = (
        lookup(distinct_segments, skewed_buckets, "bucket", how, spread_by="stretch")
        for how in ("anti", "semi")
    )
    split_run_length = math.ceil(max_run_length / SPLIT_FACTOR)
    subsegments = materialize_blobs(
        _split_segments(skewed_segments, width, split_run_length)
    )
    subsegment_repeats = _find_repeated_windows(subsegments, width, split_run_length)
    matches = lookup(
        subsegments.select("digest", "parent", "offset"),
        subsegment_repeats,
        "digest",
        spread_by="parent",
    )
    parent_repeats = matches.selectExpr(
        "parent AS digest", "offset + first AS first", "n_windows"
    )
    return materialize_blobs(
        _sort(regular_segments, width, n_bytes).union(parent_repeats)
    )


def _split_segments(stretches: DataFrame, width: int, run_length: int) -> DataFrame:
    """Split segments into subsegments of at most ``run_length`` windows, grouping windows into bands by anchor offset.

    All windows in a band share ``width - run_length + 1`` bytes around the anchor, which determine the new bucket key.
    """
    n_windows = f"length(stretch) - {width - 1}"
    bands = expr(
        f"sequence(int((phase - ({n_windows}) + 1) div {run_length}), int(phase div {run_length}))"
    )
    shared_start = col("phase") - col("band") * run_length
    first_window = greatest(shared_start - (run_length - 1), lit(0))
    last_window = least(shared_start, expr(n_windows) - 1)
    subsegments = stretches.withColumn("parent", _segment_digest()).withColumn(
        "band", explode(bands)
    )
    return subsegments.select(
        "parent",
        "n_copies",
        first_window.alias("offset"),
        (col("phase") - first_window).alias("phase"),
        xxhash64(
            "band", substring("stretch", shared_start + 1, width - run_length + 1)
        ).alias("bucket"),
        substring(
            "stretch", first_window + 1, last_window - first_window + width
        ).alias("stretch"),
    ).withColumn("digest", _segment_digest())


def _sort(stretches: DataFrame, width: int, n_bytes: int) -> DataFrame:
    n_partitions = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_sorts = max(SORTS_PER_PARTITION * n_partitions, math.ceil(n_bytes / SORT_BYTES))
    partition_key = pmod(xxhash64("bucket"), lit(n_sorts))
    keyed_segments = stretches.select(
        partition_key.alias("sort"), "stretch", "n_copies"
    )
    build_batch = make_batch_builder(REPEAT_SCHEMA)
    return (
        keyed_segments.repartition("sort")
        .withColumn("digest", _segment_digest())
        .groupBy("sort")
        .applyInArrow(
            lambda group: pa.table(build_batch(_find_duplicate_suffixes(group, width))),
            REPEAT_SCHEMA,
        )
    )


def _find_duplicate_suffixes(stretches: pa.Table, width: int) -> Columns:
    """Sort the segments' suffixes and return the ranges of those whose window occurs more than once in the corpus."""
    data, offsets = utf8_bytes(stretches["stretch"].combine_chunks())
    lengths = np.diff(offsets)
    suffixes, is_group_start = sort_suffixes(
        data, concat_ranges(offsets[:-1], lengths - width + 1), width
    )
    row_by_byte = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    group_ids = np.cumsum(is_group_start) - 1
    n_occurrences = np.bincount(
        group_ids, stretches["n_copies"].to_numpy()[row_by_byte[suffixes]]
    )
    duplicate_starts = np.sort(suffixes[n_occurrences[group_ids] > 1])
    rows, starts, ends = _merge_spans(
        row_by_byte[duplicate_starts], duplicate_starts, duplicate_starts + 1
    )
    return [
        stretches["digest"].take(rows).combine_chunks(),
        starts - offsets[rows],
        ends - starts,
    ]


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Both ``starts`` and ``rows`` must be in ascending order."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (rows[1:] != rows[:-1])
    return (
        rows[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )


def _build_report(
    width: int, _: int, block: pa.RecordBatch, repeats: pa.Table
) -> Columns:
    data, offsets = utf8_bytes(block["text"])
    n_occurrences = pc.list_value_length(repeats["starts"]).to_numpy()
    starts = pc.list_flatten(repeats["starts"]).to_numpy() + repeats[
        "first"
    ].to_numpy().repeat(n_occurrences)
    ends = starts + repeats["n_windows"].to_numpy().repeat(n_occurrences) + (width - 1)
    order = np.argsort(starts)
    rows, starts, ends = _merge_spans(
        offsets.searchsorted(starts[order], side="right") - 1,
        starts[order],
        ends[order],
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    span_offsets = rows.searchsorted(np.arange(len(block) + 1))

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    buffers = [
        None,
        pa.py_buffer(offsets - lengths_to_offsets(ends - starts)[span_offsets]),
        pa.py_buffer(retained_bytes),
    ]
    deduplicated_texts = pa.Array.from_buffers(
        pa.large_binary(), len(block), buffers
    ).cast(pa.binary())
    return [
        block["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        deduplicated_texts,
    ]
