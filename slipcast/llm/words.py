"""Flat-array tokenization for a batch of texts, with token and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Matches one character, plus its combining marks, from scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\pM*"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``ids[offsets[i]:offsets[i + 1]]`` indexes the batch ``vocabulary`` for text ``i``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts produce no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )._without_empty()

    @classmethod
    def from_lists(cls, hash_lists: pa.ListArray) -> TokenizedTexts:
        """Build from an entire column produced by ``hashed_lists``. The vocabulary holds token hashes."""
        return cls(
            hash_lists.values.dictionary,
            hash_lists.values.indices.to_numpy(),
            hash_lists.offsets.to_numpy(),
        )

    def hashed_lists(self) -> pa.ListArray:
        """Return each text's token hashes as a dictionary-encoded list column."""
        return pa.ListArray.from_arrays(
            self.offsets,
            pa.DictionaryArray.from_arrays(self.ids, self.vocabulary_hashes),
        )

    def folded(self) -> TokenizedTexts:
        """Apply NFKD normalization and case folding, strip punctuation, and drop tokens that become empty."""
        lowered = pc.utf8_lower(
            pc.utf8_upper(pc.utf8_normalize(self.vocabulary, "NFKD"))
        )
        stripped = pc.replace_substring_regex(
            pc.replace_substring(lowered, "ß", "ss"), r"[^\pL\pN\pM]+", ""
        )
        encoded = stripped.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.offsets
        )._without_empty()

    def with_unspaced_split(self) -> TokenizedTexts:
        """Split scripts written without spaces into one token per character."""
        subtokens = TokenizedTexts.split(
            pc.replace_substring_regex(
                self.vocabulary, UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        )
        if subtokens.lengths.max(initial=0) <= 1:
            return self
        n_subtokens = subtokens.lengths[self.ids]
        ids = subtokens.ids[concat_ranges(subtokens.offsets[self.ids], n_subtokens)]
        return TokenizedTexts(
            subtokens.vocabulary, ids, lengths_to_offsets(n_subtokens)[self.offsets]
        )

    def _without_empty(self) -> TokenizedTexts:
        empty_idx = np.flatnonzero(self.ids == self.vocabulary.index("").as_py())
        return TokenizedTexts(
            self.vocabulary,
            np.delete(self.ids, empty_idx),
            self.offsets - np.searchsorted(empty_idx, self.offsets),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each token."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return digests(
            self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token, stable across batches."""
        return self.vocabulary_hashes[self.ids]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. Nulls are treated as empty strings."""
    _, offsets, data = pa.concat_arrays(
        [texts.fill_null("").cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def digests(values: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 digest of each value."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    combined = hashes.copy()
    for shift in range(1, n):
        combined *= HASH_MULTIPLIER
        combined[:-shift] += hashes[shift:]
    return combined


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices that reconstruct the input.

    A value sort is several times faster than an argsort, so each hash's low bits are replaced with its index before
    sorting. The few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        reorder = np.argsort(sorted_hashes, kind="stable")
        order = order[reorder]
        sorted_hashes = sorted_hashes[reorder]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes.compress(is_first), inverse


def count_pairs(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, id) pairs and their counts. Ids must be below 2**32."""
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | ids.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sliding-window minimum, computed in O(log ``window_size``) passes."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
