"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file."""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache, cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from slipcast.llm.blocks import Columns, map_blocks
from slipcast.llm.words import TokenizedTexts, lengths_to_offsets, concat_ranges

MAX_FILE_BYTES = 64 << 20
# Entries per cache generation. Each worker keeps two generations of recently encoded pieces.
CACHED_PIECES = 250_000
MAX_CACHED_LENGTH = 64
PRIVATE_USE_CHARACTER = "\ue000"
# Split pattern that the format specifies for a ByteLevel pre-tokenizer with ``use_regex``.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for end-of-word-suffix vocabularies. It drops whitespace, so each distinct word can be encoded once.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer step that collapses whitespace to a single space. It is redundant with ``WORD_PATTERN``.
COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_SYMBOL = [
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
]
SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_TO_SYMBOL)}


def encode(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``token_ids`` and, optionally, the ``decoded`` text.

    A null or empty text has no tokens. No truncation or padding is applied and no tokens are added. Rows with a null
    ``doc_id`` and duplicate rows pass through, and other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_tokenizer.value.encode(batch["text"])
        return [
            batch["doc_id"],
            ids.value_lengths(),
            ids,
            *([broadcast_tokenizer.value.decode(ids)] if with_decoded else []),
        ]

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_blocks(docs.select("doc_id", "text"), encode_batch, schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` to ``text``. Null and unknown ids are skipped, and a null list gives an empty string."""
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return map_blocks(
        encoded.select("doc_id", "token_ids"),
        lambda batch: [
            batch["doc_id"],
            broadcast_tokenizer.value.decode(batch["token_ids"]),
        ],
        "doc_id bigint, text string",
    )


class Tokenizer:
    """A byte-level BPE tokenizer. Unsupported ``tokenizer.json`` options raise ``ValueError``.

    Unicode versions disagree about recently added characters. Text that contains any is therefore normalized and split
    by the ``tokenizers`` library, which defines the format. All other text uses Python's faster Unicode tables.
    """

    def __init__(self, path: str | Path):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor.")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_component(
            model,
            "BPE",
            unset=("dropout", "continuing_subword_prefix", "ignore_merges"),
        )
        for token in added_tokens:
            _validate_component(token, None, unset=("single_word", "lstrip", "rstrip"))
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.n_ids = max(id_to_token) + 1
        self.byte_ids = [vocab[symbol] for symbol in BYTE_TO_SYMBOL]
        self.last_byte_ids = [vocab[symbol + word_suffix] for symbol in BYTE_TO_SYMBOL]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ranks = {
            vocab[left] * self.n_ids + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged_ids = [vocab[left + right] for left, right in merges]
        normalizer_steps = _get_steps(config["normalizer"], "normalizers")
        self.pattern = regex.compile(
            _get_split_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        # Words can be encoded independently unless a replacement or a special token could span a word boundary.
        per_word_steps = [
            step for step in normalizer_steps if step != COLLAPSE_WHITESPACE_STEP
        ]
        self.by_word = (
            self.pattern.pattern == WORD_PATTERN
            and all(step["type"] != "Replace" for step in per_word_steps)
            and not any(map(str.isspace, "".join(self.special_ids)))
        )
        normalizer_steps = per_word_steps if self.by_word else normalizer_steps
        self.normalizers = [_build_normalizer(step) for step in normalizer_steps]
        self.library_steps = _build_library_tokenizer(
            normalizer_steps, self.pattern.pattern
        )

        # Without a decoder, the format joins the raw vocabulary strings with spaces.
        strings = [id_to_token.get(token_id) for token_id in range(self.n_ids)]
        self.separator = b" "
        if config["decoder"]:
            _validate_component(config["decoder"], "ByteLevel")
            strings, self.separator = [
                string and _token_to_bytes(string) for string in strings
            ], b""
        self.strings = pa.array(strings, pa.large_binary())
        self._recent, self._older = {}, {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.by_word:
            units = TokenizedTexts.split(texts)
            pieces, piece_offsets = self._pieces_of_words(units.vocabulary)
        else:
            units = TokenizedTexts(
                texts.fill_null(""), np.arange(len(texts)), np.arange(len(texts) + 1)
            )
            pieces_by_text = list(
                map(
                    self._pieces,
                    units.vocabulary.to_pylist(),
                    _has_new_characters(units.vocabulary),
                )
            )
            pieces, piece_offsets = chain.from_iterable(
                pieces_by_text
            ), lengths_to_offsets(list(map(len, pieces_by_text)))
        encoded = [self._recent.get(piece) or self._remember(piece) for piece in pieces]
        ids = np.frombuffer(b"".join(encoded), np.intc)
        lengths = (
            np.diff(
                lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))[
                    piece_offsets
                ]
            )
            // ids.itemsize
        )
        ordered_ids = ids[
            concat_ranges(lengths_to_offsets(lengths)[units.ids], lengths[units.ids])
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[units.ids])[units.offsets], ordered_ids
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Concatenate the vocabulary strings of each list of ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        strings = self.strings.take(pa.array(ids, mask=(ids < 0) | (ids >= self.n_ids)))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            np.flatnonzero(strings.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        token_lists = pa.LargeListArray.from_arrays(offsets, strings.drop_null())
        joined = pc.binary_join(
            token_lists, pa.scalar(self.separator, pa.large_binary())
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a piece's bytes in O(n log n), lowest rank first and leftmost first on ties.

        The symbols form a doubly linked list, and a heap holds the rank and position of each mergeable pair. Deletion
        is lazy: a merge leaves its neighbors' entries in the heap, and they are skipped if their rank is stale.
        """
        get_rank = self.ranks.get
        vocab_size = self.n_ids
        end = len(piece)
        symbols = [self.byte_ids[byte] for byte in piece]
        symbols[-1] = self.last_byte_ids[piece[-1]]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [
            get_rank(left * vocab_size + right)
            for left, right in zip(symbols, symbols[1:])
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            merged = symbols[pos] = self.merged_ids[rank]
            removed_pos = next_pos[pos]
            symbols[removed_pos] = ranks[removed_pos] = None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            ranks[pos] = rank = (
                get_rank(merged * vocab_size + symbols[right]) if right < end else None
            )
            if rank is not None:
                heapq.heappush(heap, (rank, pos))
            if left >= 0:
                ranks[left] = rank = get_rank(symbols[left] * vocab_size + merged)
                if rank is not None:
                    heapq.heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _pieces(self, text: str, is_new: bool) -> list[str | int]:
        """Pre-tokenize text into pieces and special token ids. Special tokens are extracted before normalization."""
        pieces = []
        for index, segment in enumerate(self._special_pattern.split(text)):
            if index % 2:
                pieces.append(self.special_ids[segment])
            elif is_new:
                normalized = self.library_steps.normalizer.normalize_str(segment)
                pieces += [
                    piece
                    for piece, _ in self.library_steps.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
            else:
                for normalize in self.normalizers:
                    segment = normalize(segment)
                pieces += self.pattern.findall(segment)
        return pieces

    def _pieces_of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' pieces and per-word offsets. A word of only the letters a-z is already a single piece."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        is_plain &= not any(map(str.isalpha, self.special_ids))
        is_new = _has_new_characters(words)
        is_other = ~is_plain & ~is_new
        words, n_pieces = words.to_numpy(zero_copy_only=False), np.ones(
            len(words), np.int64
        )
        new_pieces, n_pieces[is_new] = self._split_together(words[is_new], is_new=True)
        other_pieces, n_pieces[is_other] = self._split_together(
            words[is_other], is_new=False
        )
        pieces = np.repeat(words, n_pieces)
        pieces[np.repeat(is_new, n_pieces)], pieces[np.repeat(is_other, n_pieces)] = (
            new_pieces,
            other_pieces,
        )
        return pieces, lengths_to_offsets(n_pieces)

    def _split_together(
        self, words: np.ndarray, is_new: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' pieces and per-word counts, split in one call using a delimiter that no word contains."""
        delimiter = PRIVATE_USE_CHARACTER
        all_chars = "".join(words)
        while delimiter in all_chars:
            delimiter += delimiter
        pieces = np.array(
            self._pieces(f" {delimiter} ".join(["", *words, ""]), is_new), object
        )
        delimiter_indices = np.flatnonzero(pieces == delimiter)
        return np.delete(pieces, delimiter_indices), np.diff(delimiter_indices) - 1

    def _remember(self, piece: str | int) -> bytes:
        """Return the packed ids of a piece that missed the recent cache, and cache them if eligible."""
        if isinstance(piece, int):
            return array("i", [piece]).tobytes()
        encoding = (
            self._older.pop(piece, None)
            or array("i", self.merge(piece.encode())).tobytes()
        )
        if len(self._recent) >= CACHED_PIECES:
            self._recent, self._older = {}, self._recent
        if len(piece) <= MAX_CACHED_LENGTH:
            self._recent[piece] = encoding
        return encoding


def _validate_component(
    part: dict, kind: str | None, unset: tuple[str, ...] = ()
) -> None:
    if part.get("type", kind) != kind or any(part.get(option) for option in unset):
        raise ValueError(
            f"Unsupported tokenizer: expected {kind or 'a token'} without {', '.join(unset) or 'more'}."
        )


def _get_steps(part: dict | None, list_key: str) -> list[dict]:
    return [] if part is None else part.get(list_key, [part])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        return _lower_case
    _validate_component(step, "Replace")
    pattern = step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    return partial(regex.sub, pattern, step["content"].replace("\\", "\\\\"))


def _build_library_tokenizer(
    normalizer_steps: list[dict], pattern: str
) -> tokenizers.Tokenizer:
    """Build a ``tokenizers.Tokenizer`` with the given normalizer steps and split pattern, and an empty vocabulary."""
    config = {
        "normalizer": {"type": "Sequence", "normalizers": normalizer_steps},
        "pre_tokenizer": {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
            "invert": True,
        },
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return tokenizers.Tokenizer.from_str(json.dumps(config))


@cache
def _new_character_pattern() -> str:
    """Return a regex matching any character that was not in the Basic Multilingual Plane as of Unicode 3.2."""
    is_assigned = [
        unicodedata.ucd_3_2_0.category(chr(code_point)) not in ("Cn", "Cs")
        for code_point in range(0x10000)
    ]
    ranges = np.flatnonzero(np.diff(is_assigned, prepend=False, append=False)).reshape(
        -1, 2
    )
    return (
        "[^"
        + "".join(rf"\x{{{start:x}}}-\x{{{end - 1:x}}}" for start, end in ranges)
        + "]"
    )


def _has_new_characters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _new_character_pattern()).to_numpy(
        zero_copy_only=False
    )


def _lower_case(text: str) -> str:
    """Lowercase per character, as the format does. ``str.lower`` alone would give a word-final sigma its final form."""
    return text.replace("Σ", "σ").lower()


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [
            {"type": "ByteLevel", "add_prefix_space": False, **options}
        ] if options.get("use_regex", True):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Unsupported tokenizer: expected one split pattern and a byte-level alphabet."
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes. Tokens outside the byte-level alphabet, such as special tokens, are UTF-8 encoded."""
    if all(symbol in SYMBOL_TO_BYTE for symbol in token):
        return bytes(SYMBOL_TO_BYTE[symbol] for symbol in token)
    return token.encode()
