"""Train a toxicity classifier with positive-unlabelled (PU) learning, which needs no clean examples.

If a fraction ``prior`` of the unlabelled documents is toxic, the risk on clean documents can be estimated as the
negative-class loss on the unlabelled ones minus ``prior`` times the same loss on the positive (confirmed toxic) ones.
An overfitted model drives this estimate below zero, which is impossible for a true loss, so it is clamped at zero
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The classifier is linear in log-scaled text length and term counts. Terms are words and word prefixes, hashed into a
fixed number of buckets. Term weights are constrained to be non-negative, and the length weight to be non-positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, ln, when

from slipcast.llm.blocks import Columns, map_blocks
from slipcast.llm.learning import (
    SPARSE_ROW_SCHEMA,
    Adam,
    SparseRows,
    sample_ids,
    fetch_sample,
    get_valid_labels,
    sigmoid,
)
from slipcast.llm.words import TokenizedTexts, count_pairs, digests
from slipcast.sources.scratch import materialize

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Minimum ratio of a term's frequency in toxic versus unlabelled texts. Relaxed when a high prior limits that ratio.
MIN_LIFT = 3.0
# Bounds the model size, at 12 bytes per bucket, regardless of vocabulary size. Only buckets in use are stored.
N_BUCKETS = 1 << 23
# A prior above this value is accepted only if the caller passes it explicitly.
MAX_PLAUSIBLE_PRIOR = 0.5
# Minimum number of positive documents a term must occur in to be used for estimating the prior.
MIN_SUPPORT = 3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters.

    ``max_toxic`` and ``max_unlabelled`` cap the positive and unlabelled sample sizes. All informative terms are used.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    n_steps: int = 600
    learning_rate: float = 0.1
    sparsity: float = 2e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier. ``weights`` has one entry per sorted ``buckets`` value, then the length weight and bias."""

    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior: float | None = None,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> ToxicityModel:
        """Train with the ``docs`` labelled ``toxic`` = 1 as positives and all ``docs`` as unlabelled examples.

        ``prior`` is the fraction of ``docs`` that are toxic. It defaults to the positive rate in ``labels``, which is
        correct if the labelled documents were sampled at random; label 0 is used for nothing else. If most or all
        labels are 1, the sample is assumed to be biased and the prior is estimated from the texts. If that fails, a
        ``ValueError`` asks for an explicit prior. Null labels and labels with no matching document are ignored. With no
        positive examples, as for empty input, every text scores 0.
        """
        if prior is not None and not 0 < prior < 1:
            raise ValueError("The prior must lie strictly between 0 and 1.")
        valid_labels = get_valid_labels(docs, labels, "toxic")
        positive_rate = valid_labels.agg(avg("label")).first()[0]
        if not positive_rate:
            return cls(np.empty(0, np.int32), np.array([0, -np.inf]))
        all_ids = docs.select("doc_id").dropna().distinct()
        unlabelled_ids = sample_ids(
            all_ids, config.max_unlabelled, "unlabelled"
        ).withColumn("label", lit(0))
        sampled_ids = sample_ids(
            valid_labels.filter("label = 1"), config.max_toxic, "toxic"
        ).union(unlabelled_ids)
        sample = materialize(fetch_sample(docs.select("doc_id", "text"), sampled_ids))
        if prior is None:
            prior = (
                positive_rate
                if positive_rate <= MAX_PLAUSIBLE_PRIOR
                else _estimate_prior(sample)
            )
        selected_terms = _compute_lifts(sample).filter(
            col("lift") > min(MIN_LIFT, prior**-0.5)
        )
        buckets = np.sort(
            selected_terms.select("bucket").toArrow()["bucket"].to_numpy()
        )
        weights = fit_weights(*_featurize_sample(sample, buckets), prior, config)
        is_active = np.append(weights[:-2] > 0, [True, True])
        return cls(buckets[is_active[:-2]], weights[is_active])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_featurize(texts, self.buckets).dot(self.weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for each input row. Texts are never truncated.

        A null text is scored as an empty string. A null ``doc_id`` and duplicate rows pass through, other columns are
        ignored, and empty input produces an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_blocks(
            docs.select("doc_id", "text"),
            lambda block: [
                block["doc_id"],
                broadcast_model.value.probabilities(block["text"]),
            ],
            "doc_id bigint, score double",
        )

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_blocks(
            docs,
            lambda block: block.filter(
                broadcast_model.value.probabilities(block["text"]) < threshold
            ).columns,
            docs.schema,
        )


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each margin, using the sigmoid loss."""
    negative_loss = sigmoid(margins)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    negative_risk = (negative_weights * negative_loss).sum()
    return (
        (negative_weights * (negative_risk > 0) - positive_weights)
        * negative_loss
        * (1 - negative_loss)
    )


def fit_weights(
    rows: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Minimize the PU risk plus an L1 penalty on the term weights. The last two features are the length and bias."""
    weights = np.zeros(rows.features.max() + 1)
    optimizer = Adam(weights, epsilon=1e-3)
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.n_steps, endpoint=False
    ):
        gradient = (
            rows.dot_transposed(
                risk_gradients(rows.dot(weights), is_positive, prior), len(weights)
            )
            / prior
        )
        gradient[:-2] += config.sparsity
        optimizer.step(gradient, learning_rate)
        weights[:-2], weights[-2] = np.maximum(weights[:-2], 0), min(weights[-2], 0)
    return weights


def estimate_toxic_share(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Estimate the toxic fraction of the unlabelled documents at the threshold that best separates the two samples.

    Above a threshold that no clean document reaches, the fraction of unlabelled documents equals the prior times the
    fraction of positives (Blanchard, Lee and Scott, 2010). If some clean documents do reach it, the prior is
    overestimated, which harms training less than underestimating it.
    """
    sorted_scores = [np.sort(scores[is_positive]), np.sort(scores[~is_positive])]
    positive_tail, unlabelled_tail = (
        1 - group_scores.searchsorted(sorted_scores[0]) / len(group_scores)
        for group_scores in sorted_scores
    )
    best_index = np.argmax(positive_tail - unlabelled_tail)
    return float(
        max(unlabelled_tail[best_index], 1 / len(sorted_scores[1]))
        / positive_tail[best_index]
    )


def _estimate_prior(sample: DataFrame) -> float:
    """Estimate the prior by scoring the sample using only terms with statistically significant lift, to avoid overfitting."""
    lifts = materialize(_compute_lifts(sample).filter(col("confirmed") >= MIN_SUPPORT))
    lift = col("lift")
    log_likelihood_ratio = when(lift > 1, col("confirmed") * (ln(lift) - 1 + 1 / lift))
    significant_terms = (
        lifts.filter(log_likelihood_ratio > math.log(lifts.count() + 1))
        .toArrow()
        .sort_by("bucket")
    )
    rows, is_positive = _featurize_sample(
        sample, significant_terms["bucket"].to_numpy()
    )
    prior = estimate_toxic_share(
        rows.dot(np.append(np.log(significant_terms["lift"].to_numpy()), [0, 0])),
        is_positive,
    )
    if prior > MAX_PLAUSIBLE_PRIOR:
        raise ValueError(
            "The toxic examples do not show what share of the documents is toxic; pass it as the prior."
        )
    return prior


def _featurize_sample(
    sample: DataFrame, buckets: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the sample's sparse feature matrix and a mask of its positive rows."""
    broadcast_buckets = sample.sparkSession.sparkContext.broadcast(buckets)
    featurized = map_blocks(
        sample,
        lambda block: [
            block["doc_id"],
            block["label"],
            *_featurize(block["text"], broadcast_buckets.value).to_columns(),
        ],
        f"doc_id bigint, label int, {SPARSE_ROW_SCHEMA}",
    )
    table = featurized.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    return SparseRows.from_table(table), table["label"].to_numpy() == 1


def _term_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return the hash buckets of each word and its prefixes, with -1 where the word is shorter than the prefix length.

    Whole words get a trailing space to distinguish them from prefixes.
    """
    vocabulary = vocabulary.cast(pa.string())
    prefixes = (
        pc.utf8_slice_codeunits(vocabulary, 0, length) for length in PREFIX_LENGTHS
    )
    terms = pa.concat_arrays(
        [pc.binary_join_element_wise(vocabulary, "", " "), *prefixes]
    ).dictionary_encode()
    hashes = digests(terms.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False))
    buckets = (hashes % np.uint64(N_BUCKETS)).astype(np.int32)[terms.indices.to_numpy()]
    is_long_enough = (
        pc.utf8_length(vocabulary).to_numpy() >= np.array([0, *PREFIX_LENGTHS])[:, None]
    )
    return np.where(is_long_enough, buckets.reshape(is_long_enough.shape), -1)


def _featurize(texts: pa.Array, buckets: np.ndarray) -> SparseRows:
    words = TokenizedTexts.split(texts).folded()
    row_indices = np.arange(len(texts))
    vocab_buckets = _term_buckets(words.vocabulary)
    term_ids = (
        pc.index_in(vocab_buckets.ravel(), pa.array(buckets))
        .fill_null(-1)
        .to_numpy()
        .reshape(vocab_buckets.shape)
    )
    matched_words = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
    matched_ids = term_ids[:, words.ids[matched_words]]
    rows, features, counts = count_pairs(
        np.broadcast_to(words.rows[matched_words], matched_ids.shape)[matched_ids >= 0],
        matched_ids[matched_ids >= 0],
    )
    cells = [
        (rows, features, np.log2(1 + counts)),
        (row_indices, np.full(len(texts), len(buckets)), np.log1p(words.lengths / 500)),
        (row_indices, np.full(len(texts), len(buckets) + 1), np.ones(len(texts))),
    ]
    return SparseRows.from_cells(len(texts), *map(np.concatenate, zip(*cells)))


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Return each bucket's document frequency among the block's unlabelled and positive documents."""
    words = TokenizedTexts.split(block["text"]).folded()
    labels = block["label"].to_numpy()
    word_rows, word_ids, _ = count_pairs(words.rows, words.ids)
    word_buckets = _term_buckets(words.vocabulary)[:, word_ids]
    rows, buckets, _ = count_pairs(
        np.broadcast_to(word_rows, word_buckets.shape)[word_buckets >= 0],
        word_buckets[word_buckets >= 0],
    )
    buckets, is_positive, counts = count_pairs(buckets, labels[rows])
    return [buckets.astype(np.int32), counts * (1 - is_positive), counts * is_positive]


def _compute_lifts(sample: DataFrame) -> DataFrame:
    """Return each ``bucket``'s positive document count (``confirmed``) and its ``lift`` over the unlabelled rate."""
    label_counts = dict(sample.groupBy("label").count().collect())
    term_counts = map_blocks(
        sample, _count_terms, "bucket int, unlabelled bigint, confirmed bigint"
    )
    observed = F.sum("confirmed")
    expected = (F.sum("unlabelled") + 1) * label_counts[1] / (label_counts[0] + 1)
    return term_counts.groupBy("bucket").agg(
        observed.alias("confirmed"), (observed / expected).alias("lift")
    )
