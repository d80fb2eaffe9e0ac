import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from slipcast.llm import jobs
from slipcast.llm.language_model import NOVELTY_POWER, score_texts
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    text,
)
from tests.support import assert_same_rows

END_TOKEN = " "


class ReferenceModel:
    """Reference implementation of the n-gram language model, using dictionaries and recursion."""

    def __init__(self, texts, order, smoothing):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        self.histories = Counter()
        for doc_text in texts:
            for history, token in self.events(doc_text):
                self.histories.update(
                    history[start:] for start in range(len(history) + 1)
                )
                self.counts.update(
                    (history[start:], token) for start in range(len(history) + 1)
                )
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, doc_text):
        tokens = (END_TOKEN, *reference_tokenize(doc_text), END_TOKEN)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        history_count = self.histories[history]
        if not history:
            return (self.counts[history, token] + 1) / (
                history_count + len(self.vocabulary) + 1
            )
        backoff_prob = self.probability(history[1:], token)
        backoff_mass = self.smoothing * history_count**NOVELTY_POWER
        return (
            (self.counts[history, token] + backoff_mass * backoff_prob)
            / (history_count + backoff_mass)
            if history_count
            else backoff_prob
        )

    def describe(self, doc_text):
        events = self.events(doc_text)
        return (
            len(events),
            sum(self.counts[(), token] > 0 for _, token in events),
            self.histories[()],
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rows = [
        (i, f"{text(150, i)} The END {text(30, i % 3)}") for i in range(30)
    ] + edge_case_rows()
    is_held_out = {doc_id: doc_id is not None and doc_id % 4 == 1 for doc_id, _ in rows}
    model = ReferenceModel(
        [doc_text for doc_id, doc_text in rows if not is_held_out[doc_id]], order, 2.0
    )
    scored_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 4 == 1, order, smoothing=2.0
    ).drop("perplexity")
    assert_same_rows(
        scored_df.collect(),
        [
            (doc_id, is_held_out[doc_id], *model.describe(doc_text))
            for doc_id, doc_text in rows
        ],
    )


def test_reference_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel([text(200, seed) for seed in range(5)], 3, 6.0)
    for history, _ in model.events(text(10, 0)) + model.events("never seen"):
        assert sum(
            model.probability(history, token) for token in [*model.vocabulary, "?"]
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark, no_documents):
    scored_rows = score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(True), order=2
    ).collect()
    assert scored_rows == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_texts(no_documents, order=1).collect() == []


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, medium_folder):
    rows = jobs.language_model_scores(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.7 * len(gains)
