"""Remove duplicate passages using content-defined chunking.

A rolling gear hash (Xia et al., "Ddelta", 2014) is computed over the bytes of each text. In every window of
``MAX_CHUNK_WORDS`` consecutive word ends, the one with the minimum hash becomes a chunk boundary. Boundaries therefore
depend only on local content, and an insertion shifts only the nearby ones.

Chunks are only a few words long, so little of a duplicate passage is missed at its edges. Such short phrases also recur
by chance, so a chunk counts as a duplicate only within a run of chunks whose digests occurred before in the same order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slipcast.llm.blocks import Columns, StoredBlocks
from slipcast.llm.words import (
    HASH_MULTIPLIER,
    count_pairs,
    digests,
    lengths_to_offsets,
    rolling_min,
)

# One pseudorandom value per byte value. The hash is 16 bits wide, so a byte is shifted out after 16 more bytes.
GEAR_TABLE = digests(bytes([byte]) for byte in range(256)).astype(np.uint16)
GEAR_WINDOW = 16
MAX_CHUNK_WORDS = 8
# Chunking can differ in a passage's first 16 and last 7 words, so any passage over 50 words contains a run this long.
MIN_RUN_WORDS = 28
REPORT_SCHEMA = (
    "doc_id bigint, text string, n_chunks bigint, n_removed_chunks bigint, n_removed_chars bigint,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)


def find_repeats(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return one row per document with its deduplicated ``text`` and the removed spans as 0-based code point offsets.

    The first occurrence of a passage is kept: the earliest position in the lowest ``doc_id``. Removed text is always
    part of a verbatim match of at least ``min_words`` words with an earlier passage.

    A null text stays null and has no chunks. A null ``doc_id`` sorts last. Rows with the same ``doc_id`` are treated as
    one document and are not deduplicated against each other. Texts are never truncated. Other columns are ignored, and
    empty input produces an empty result.
    """

    def build_report(
        block: pa.RecordBatch, chunks: Chunks, is_duplicate: np.ndarray
    ) -> Columns:
        texts, spans = chunks.cut(block["text"], is_duplicate)
        counts = [
            np.bincount(rows, minlength=len(block))
            for rows in (chunks.rows, chunks.rows[is_duplicate])
        ]
        return [
            block["doc_id"],
            texts,
            *counts,
            [sum(end - start for start, end in row_spans) for row_spans in spans],
            spans,
        ]

    return _with_repeats(
        docs.select("doc_id", "text"), min_words, build_report, REPORT_SCHEMA
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in ``find_repeats``. Rows whose text becomes empty are kept."""

    def replace_text(
        block: pa.RecordBatch, chunks: Chunks, is_duplicate: np.ndarray
    ) -> Columns:
        texts, _ = chunks.cut(block["text"], is_duplicate)
        return [
            texts if name == "text" else column
            for name, column in zip(block.column_names, block.columns)
        ]

    return _with_repeats(docs, min_words, replace_text, docs.schema)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every position. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """The chunks of a block's texts, as parallel arrays of row index, byte range in the text, word count and digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        # Padding with spaces resets the rolling hash, so chunk boundaries do not depend on the preceding text.
        texts = texts.fill_null("").cast(pa.large_binary())
        joined = (b" " * GEAR_WINDOW).join([b"", *texts.to_pylist(), b""])
        text_starts = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + GEAR_WINDOW)
            + GEAR_WINDOW
        )
        data = np.frombuffer(joined, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_starts, word_ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_starts, text_starts))
        )

        packed_keys = gear_hashes(data)[word_ends - 1].astype(
            np.int64
        ) << 32 | np.arange(len(rows))
        min_indices = rolling_min(packed_keys, MAX_CHUNK_WORDS) & 0xFFFFFFFF
        is_chunk_end = np.diff(rows, append=len(texts)) > 0
        is_chunk_end[
            min_indices[rows[: len(min_indices)] == rows[MAX_CHUNK_WORDS - 1 :]]
        ] = True
        last_words = np.flatnonzero(is_chunk_end)
        n_words = np.diff(last_words, prepend=-1)
        starts = word_starts[last_words - n_words + 1]
        ends = word_ends[last_words]
        rows = rows[last_words]
        hashes = digests(
            joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return cls(
            rows, starts - text_starts[rows], ends - text_starts[rows], n_words, hashes
        )

    def runs(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest runs of at least ``min_words`` words that start or end at each chunk.

        Returns the first chunk index, last chunk index and digest of each run.
        """
        word_offsets = lengths_to_offsets(self.n_words)
        chunk_indices = np.arange(len(self.rows))
        first_chunks = np.concatenate(
            [
                chunk_indices,
                np.searchsorted(
                    word_offsets, word_offsets[1:] - min_words, side="right"
                )
                - 1,
            ]
        )
        last_chunks = np.concatenate(
            [
                np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1,
                chunk_indices,
            ]
        )
        rows = np.append(self.rows, -1)
        is_same_row = rows[first_chunks] == rows[last_chunks]
        first_chunks, last_chunks, _ = count_pairs(
            first_chunks[is_same_row], last_chunks[is_same_row]
        )
        # Polynomial hash of the chunk digests: a difference of prefix sums, divided by the power at the run's start.
        powers = np.cumprod(np.full(len(chunk_indices), HASH_MULTIPLIER))
        inverse_powers = np.cumprod(
            np.full(len(chunk_indices), pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.digests * powers)]
        )
        return (
            first_chunks,
            last_chunks,
            (prefix_sums[last_chunks + 1] - prefix_sums[first_chunks])
            * inverse_powers[first_chunks],
        )

    def cut(
        self, texts: pa.Array, is_removed: np.ndarray
    ) -> tuple[list[str | None], list[list[tuple[int, int]]]]:
        """Return the texts without the flagged chunks, and the removed spans. Whitespace around a span is kept."""
        results = texts.to_pylist()
        spans = [[] for _ in range(len(texts))]
        masked_rows = np.where(is_removed, self.rows, -1)
        first_chunks = np.flatnonzero(
            is_removed & (np.diff(masked_rows, prepend=-1) != 0)
        )
        last_chunks = np.flatnonzero(
            is_removed & (np.diff(masked_rows, append=-1) != 0)
        )
        byte_spans = np.column_stack(
            [self.rows[first_chunks], self.starts[first_chunks], self.ends[last_chunks]]
        ).tolist()
        for row, row_spans in groupby(byte_spans, key=lambda span: span[0]):
            data = results[row].encode()
            bounds = [
                0,
                *(bound for span in row_spans for bound in span[1:]),
                len(data),
            ]
            parts = [data[start:end].decode() for start, end in pairwise(bounds)]
            char_offsets = lengths_to_offsets([len(part) for part in parts]).tolist()
            results[row], spans[row] = "".join(parts[::2]), list(
                zip(char_offsets[1::2], char_offsets[2::2])
            )
        return results, spans


class _ChunkRuns:
    """A block's chunk runs, their distinct digests (``keys``) and the minimum ``doc_id`` per digest (``owners``)."""

    def __init__(self, block: pa.RecordBatch, min_words: int):
        self.chunks = Chunks.of(block["text"])
        self.firsts, self.lasts, run_digests = self.chunks.runs(min_words)
        max_id = np.iinfo(np.int64).max
        self.ids = (
            block["doc_id"]
            .cast(pa.int64())
            .fill_null(max_id)
            .to_numpy()[self.chunks.rows[self.firsts]]
        )
        self.keys, self.which = np.unique(run_digests, return_inverse=True)
        self.owners = np.full(len(self.keys), max_id)
        np.minimum.at(self.owners, self.which, self.ids)

    def repeated_chunks(self, global_min_ids: np.ndarray) -> np.ndarray:
        """Flag chunks in runs that also occur in a lower ``doc_id``, or earlier in the same text without overlap."""
        row_run_keys = self.chunks.rows[self.firsts] << 32 | self.which
        _, first_indices, inverse = np.unique(
            row_run_keys, return_index=True, return_inverse=True
        )
        is_duplicate = (global_min_ids[self.which] < self.ids) | (
            self.lasts[first_indices[inverse]] < self.firsts
        )
        n_bounds = len(self.chunks.rows) + 1
        start_counts = np.bincount(self.firsts[is_duplicate], minlength=n_bounds)
        return (
            np.cumsum(
                start_counts
                - np.bincount(self.lasts[is_duplicate] + 1, minlength=n_bounds)
            )[:-1]
            > 0
        )


def _with_repeats(
    docs: DataFrame, min_words: int, build_output: Callable, schema: StructType | str
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")

    def get_min_doc_ids(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = _ChunkRuns(block, min_words)
        return runs.keys, runs.owners

    def deduplicate_block(
        block: pa.RecordBatch, _: np.ndarray, to_totals: Callable
    ) -> Columns:
        runs = _ChunkRuns(block, min_words)
        return build_output(
            block, runs.chunks, runs.repeated_chunks(to_totals(runs.owners))
        )

    blocks = StoredBlocks(docs)
    return blocks.map(
        deduplicate_block, schema, [blocks.totals(get_min_doc_ids, np.minimum)]
    )
