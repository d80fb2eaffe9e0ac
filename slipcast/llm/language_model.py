"""Score texts with an n-gram language model trained on the corpus and evaluated as a weighted backoff automaton.

The model keeps every n-gram of the training texts, so it is as large as the corpus and stays distributed. Each block
of documents fetches the counts of the n-grams it contains and uses them to build only the part of the automaton
reachable from its texts. The construction follows Allauzen, Mohri and Roark, "Generalized Algorithms for
Constructing Statistical Language Models" (2003).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from slipcast.llm.blocks import Columns, StoredBlocks
from slipcast.llm.words import (
    TokenizedTexts,
    digests,
    distinct_hashes,
    ngram_hashes,
    lengths_to_offsets,
)

SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,"
    " score double, perplexity double"
)
ROOT_STATE = 0
# Heaps' law exponent: the number of distinct words following a context grows roughly as this power of its count.
NOVELTY_POWER = 0.8
LANE_TOKENS = 128


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: float = 6.0,
) -> DataFrame:
    """Train a model on the rows that are not ``held_out`` and return each row's log10 probability as ``score``.

    A text is tokenized into ASCII-lowercased words plus one end token. A token seen c times among N training tokens,
    V of them distinct, has unigram probability (c + 1) / (N + V + 1); ``base_score`` uses only these probabilities.
    Given a context h of up to ``order - 1`` tokens, its probability is (c(h, token) + m * p) / (c(h) + m), where p is
    its probability given the next shorter context and m = ``smoothing`` * c(h) ** ``NOVELTY_POWER``.

    Every input row is counted and scored, including duplicates and rows with a null ``doc_id``. A null or empty text
    consists of just the end token, and a null ``held_out`` is treated as false. Without training rows, every score is
    0. Texts are never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order must be at least 1 and smoothing above 0.")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    blocks = StoredBlocks(
        docs.select("doc_id", "text", is_held_out.alias("held_out")), _split_words
    )
    counts = [
        blocks.totals(partial(_count_ngrams, length=length), np.add)
        for length in range(1, order + 1)
    ]
    n_distinct, n_training = (
        counts[0].agg(zeroifnull(F.sum("n_keys")), zeroifnull(F.sum("total"))).first()
    )
    return blocks.map(
        partial(_score_block, Smoothing(n_training, n_distinct, smoothing)),
        SCORE_SCHEMA,
        counts,
    )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities."""

    n_training: int
    n_distinct: int
    strength: float

    def without_history(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_training + self.n_distinct + 1)

    def backoff_share(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass each context reserves for backoff, which is 1 for an unseen context."""
        return self.strength / (self.strength + context_counts ** (1 - NOVELTY_POWER))


class TokenStream:
    """A block's tokens in one flat array. The end token also precedes each text, as context for its first word."""

    def __init__(self, block: pa.RecordBatch):
        words = TokenizedTexts.from_lists(block["words"])
        lengths = words.lengths + 2
        self.starts = lengths_to_offsets(lengths)[:-1]
        self.labels = np.full(lengths.sum(), len(words.vocabulary), np.int32)
        self.labels[np.arange(len(words.ids)) + 2 * words.rows + 1] = words.ids
        # Hash the end token as a space, which no word can contain.
        self.hashes = np.append(words.vocabulary.to_numpy(), digests([b" "]))[
            self.labels
        ]
        self.places = (
            np.arange(len(self.labels)) - np.repeat(self.starts, lengths)
        ).astype(np.int32)
        self.is_training = np.repeat(
            ~block["held_out"].to_numpy(zero_copy_only=False), lengths
        ) & (self.places > 0)

    def ngrams(
        self, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes, their training counts, and each occurrence's end position and n-gram index."""
        ends = np.flatnonzero(self.places >= length - 1)
        keys, ngram_ids = distinct_hashes(
            ngram_hashes(self.hashes, length)[ends - length + 1]
        )
        return (
            keys,
            np.bincount(ngram_ids[self.is_training[ends]], minlength=len(keys)),
            ends,
            ngram_ids,
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.places > 0, values, 0), self.starts)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton whose states are n-gram contexts.

    A regular arc consumes one token. A failure arc consumes none and backs off to the next shorter context.
    """

    order: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @staticmethod
    def arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) << 32 | labels

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off until an arc matches. The root has an arc for every label."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.arcs.get_indexer(
                self.arc_keys(states[pending], labels[pending])
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: TokenStream) -> np.ndarray:
        """Return the log10 probability of each token, in stream order.

        The stream is split into chunks that are processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so starting each chunk that many tokens early puts it in the correct state at its first token.
        """
        n_tokens = len(tokens.labels)
        chunk_starts = np.arange(0, n_tokens, LANE_TOKENS)
        states = np.full(len(chunk_starts), ROOT_STATE)
        weights = np.empty((len(chunk_starts), LANE_TOKENS))
        for offset in range(1 - self.order, LANE_TOKENS):
            idx = np.clip(chunk_starts + offset, 0, n_tokens - 1)
            states, weights[:, max(offset, 0)] = self.step(
                np.where(tokens.places[idx], states, ROOT_STATE), tokens.labels[idx]
            )
        return weights.ravel()[:n_tokens]


def _split_words(block: pa.RecordBatch) -> pa.RecordBatch:
    return block.drop_columns("text").append_column(
        "words", TokenizedTexts.split(pc.ascii_lower(block["text"])).hashed_lists()
    )


def _count_ngrams(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    return TokenStream(block).ngrams(length)[:2]


def _build_automaton(
    tokens: TokenStream, to_totals: tuple[Callable, ...], smoothing: Smoothing
) -> tuple[BackoffAutomaton, np.ndarray]:
    """Build the automaton reachable from ``tokens`` and return it with each token's corpus-wide training count."""
    order = len(to_totals)
    arcs = []
    failures = [(np.array([ROOT_STATE]), np.zeros(1))]
    # The prev_* variables describe the (n-1)-grams, starting with the empty n-gram (the root state).
    prev_ngram_ids = np.zeros(len(tokens.labels), np.int32)
    prev_state_offset = ROOT_STATE
    n_states = 1
    prev_counts = prev_probs = prev_backoffs = token_counts = None
    for length, to_global_counts in enumerate(to_totals, 1):
        _, local_counts, ends, ngram_ids = tokens.ngrams(length)
        counts = to_global_counts(local_counts)
        representative_ends = np.empty(len(counts), np.int64)
        representative_ends[ngram_ids] = ends
        contexts = prev_ngram_ids[representative_ends - 1]
        suffixes = prev_ngram_ids[representative_ends]
        if length == 1:
            probs = smoothing.without_history(counts)
            has_arc = counts >= 0
            token_counts = counts[ngram_ids]
        else:
            backoff = prev_backoffs[contexts]
            frequencies = counts / np.maximum(prev_counts[contexts], 1)
            probs = (1 - backoff) * frequencies + backoff * prev_probs[suffixes]
            has_arc = counts > 0
        keys = BackoffAutomaton.arc_keys(
            prev_state_offset + contexts, tokens.labels[representative_ends]
        )
        targets = (
            n_states + np.arange(len(counts), dtype=np.int32)
            if length < order
            else prev_state_offset + suffixes
        )
        arcs.append((keys[has_arc], targets[has_arc], np.log10(probs[has_arc])))
        if length < order:
            prev_counts, prev_probs = counts, probs
            prev_backoffs = smoothing.backoff_share(counts)
            failures.append((prev_state_offset + suffixes, np.log10(prev_backoffs)))
            prev_ngram_ids[ends], prev_state_offset, n_states = (
                ngram_ids,
                n_states,
                n_states + len(counts),
            )
    keys, targets, weights = map(np.concatenate, zip(*arcs))
    return (
        BackoffAutomaton(
            order,
            pd.Index(keys),
            targets,
            weights,
            *map(np.concatenate, zip(*failures)),
        ),
        token_counts,
    )


def _score_block(
    smoothing: Smoothing, block: pa.RecordBatch, _: np.ndarray, *to_totals: Callable
) -> Columns:
    tokens = TokenStream(block)
    automaton, counts = _build_automaton(tokens, to_totals, smoothing)
    n_tokens = tokens.sum_by_text(np.ones_like(counts))
    scores = tokens.sum_by_text(automaton.traverse(tokens))
    return [
        block["doc_id"],
        block["held_out"],
        n_tokens,
        tokens.sum_by_text(np.sign(counts)),
        np.full(len(block), smoothing.n_training),
        tokens.sum_by_text(np.log10(smoothing.without_history(counts))),
        scores,
        10 ** (-scores / n_tokens),
    ]
