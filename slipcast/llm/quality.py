"""Text quality classifier based on a factorization machine (Rendle, "Factorization Machines", 2010).

Features are hashed words, structural text statistics and optional metadata. Each pair of features interacts through
the dot product of their latent vectors, so that, for example, heavy capitalization can be weighted differently in
short and long texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from slipcast.functions.draws import SEED
from slipcast.llm.blocks import map_blocks
from slipcast.llm.learning import (
    SPARSE_ROW_SCHEMA,
    Adam,
    SparseRows,
    sample_ids,
    fetch_sample,
    get_valid_labels,
    sigmoid,
)
from slipcast.llm.words import TokenizedTexts, count_pairs

# Word classes whose fraction of a text is a feature: all caps, no letters, digits, symbols, sentence ends, very short.
WORD_CLASS_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"^\PL+$",
    r"\pN",
    r"[^\pL\pN\pM.,'’-]",
    r"[.?!]$",
    r"^.{1,3}$",
)
N_STATISTICS = len(WORD_CLASS_PATTERNS) + 6
WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
N_FEATURES = N_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labeled sample; each row has at most ``N_FEATURES`` values."""

    max_rows: int = 10_000
    rank: int = 8
    n_steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.03
    weight_decay: float = 1e-4


@dataclass(frozen=True)
class FactorizationMachine:
    """margin = bias + sum of w[i] x[i] + sum over i < j of <v[i], v[j]> x[i] x[j], with v a column of ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._margins(rows, self._factor_sums(rows))

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        sums = self._factor_sums(rows)
        n_features = len(self.weights)
        errors = (sigmoid(self._margins(rows, sums)) - labels) / len(labels)
        interaction_terms = np.array(
            [
                rows.dot_transposed(errors * factor_sums, n_features)
                for factor_sums in sums
            ]
        )
        self_terms = self.factors * _square_values(rows).dot_transposed(
            errors, n_features
        )
        return [
            errors.sum(keepdims=True),
            rows.dot_transposed(errors, n_features),
            interaction_terms - self_terms,
        ]

    def _factor_sums(self, rows: SparseRows) -> np.ndarray:
        return np.array([rows.dot(factor) for factor in self.factors])

    def _margins(self, rows: SparseRows, sums: np.ndarray) -> np.ndarray:
        """Compute margins in linear time: the pairwise term is (square of the sum - sum of the squares) / 2."""
        interactions = (sums**2).sum(axis=0) - _square_values(rows).dot(
            (self.factors**2).sum(axis=0)
        )
        return self.bias + rows.dot(self.weights) + interactions / 2


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: Sequence[Column | str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        config: QualityTrainingConfig = QualityTrainingConfig(),
    ) -> QualityModel:
        """Train a model to predict the ``quality`` column of ``labels``.

        ``metadata`` lists categorical document columns, with null treated as its own category. Labels that are null or
        have no matching document are ignored. With no valid labels, every text scores 0.5.
        """
        sampled_ids = sample_ids(
            get_valid_labels(docs, labels, "quality"), config.max_rows, "quality"
        )
        sample = map_blocks(
            fetch_sample(_select_inputs(docs, metadata), sampled_ids),
            lambda batch: [
                batch["doc_id"],
                batch["label"],
                *describe(batch).to_columns(),
            ],
            f"doc_id bigint, label int, {SPARSE_ROW_SCHEMA}",
        )
        table = sample.toArrow().sort_by("doc_id")
        return cls(
            fit_factorization_machine(
                SparseRows.from_table(table), table["label"].to_numpy(), config
            ),
            metadata,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is high quality, for each input row.

        Null text is scored as empty text. Null ``doc_id`` values and duplicate rows pass through, and extra columns
        not listed in ``metadata`` are ignored. Empty input gives an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)
        return map_blocks(
            _select_inputs(docs, self.metadata),
            lambda batch: [
                batch["doc_id"],
                sigmoid(broadcast_model.value.margins(describe(batch))),
            ],
            "doc_id bigint, score double",
        )


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, config: QualityTrainingConfig
) -> FactorizationMachine:
    """Minimize log loss using seeded mini-batches and a learning rate that decays linearly to zero."""
    shapes = 1, N_FEATURES, (config.rank, N_FEATURES)
    model = FactorizationMachine(*(np.zeros(shape, np.float32) for shape in shapes))
    if not len(labels):
        return model
    rng = np.random.default_rng(SEED)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    # A large epsilon stops the weights of words seen once or twice from updating as fast as informative features.
    optimizers = [
        Adam(params, epsilon=1e-3)
        for params in (model.bias, model.weights, model.factors)
    ]
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.n_steps, endpoint=False
    ).tolist():
        batch = rng.integers(len(labels), size=config.batch_rows)
        for optimizer, gradient in zip(
            optimizers, model.gradients(rows.take(batch), labels[batch])
        ):
            optimizer.step(
                np.float32(gradient) + config.weight_decay * optimizer.parameters,
                learning_rate,
            )
    return model


def describe(batch: pa.RecordBatch) -> SparseRows:
    """Extract sparse features from ``text`` and hashed ``metadata``. Each text's word features are L2-normalized."""
    n_rows = len(batch)
    words = TokenizedTexts.split(batch["text"])
    word_rows, buckets, counts = count_pairs(
        words.rows, (words.vocabulary_hashes % WORD_BUCKETS)[words.ids]
    )
    statistics = _compute_text_statistics(batch["text"], words, word_rows, counts)
    metadata_buckets = batch["metadata"].flatten().to_numpy()
    metadata_rows = np.repeat(
        np.arange(n_rows), batch["metadata"].value_lengths().to_numpy()
    )
    coo_entries = [
        (*np.indices(statistics.shape).reshape(2, -1), statistics.ravel()),
        (word_rows, N_STATISTICS + buckets, np.sqrt(counts / words.lengths[word_rows])),
        (
            metadata_rows,
            N_STATISTICS + WORD_BUCKETS + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
    ]
    return SparseRows.from_cells(n_rows, *map(np.concatenate, zip(*coo_entries)))


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, word_rows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return ``N_STATISTICS`` features per text, each scaled to roughly unit magnitude."""
    n_rows = len(texts)
    n_words = np.maximum(words.lengths, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, word_values, n_rows) / n_words

    def map_to_words(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[words.ids]

    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    ratios = [
        *(
            mean_per_text(
                map_to_words(pc.match_substring_regex(words.vocabulary, pattern))
            )
            for pattern in WORD_CLASS_PATTERNS
        ),
        mean_per_text(repeats_previous),
        (words.lengths - np.bincount(word_rows, minlength=n_rows)) / n_words,
        np.sqrt(np.bincount(word_rows, counts * (counts - 1), n_rows)) / n_words,
    ]
    n_lines = pc.count_substring(texts.fill_null(""), "\n").to_numpy() + 1
    sizes = [
        words.lengths,
        words.lengths / n_lines,
        mean_per_text(map_to_words(pc.utf8_length(words.vocabulary))),
    ]
    return np.column_stack(
        [*(3 * ratio for ratio in ratios), *(np.log1p(size) / 5 for size in sizes)]
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    buckets = [
        pmod(xxhash64(lit(index), column), lit(METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    return docs.select(
        "doc_id", "text", array(*buckets).cast("array<bigint>").alias("metadata")
    )


def _square_values(rows: SparseRows) -> SparseRows:
    return replace(rows, values=rows.values**2)
