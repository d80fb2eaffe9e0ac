"""Tests for the Jaccard similarity join on templated forms, which have no rare shingles. All forms are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slipcast.llm import crowds
from slipcast.llm.jaccard import JaccardJoin, SimilarityConfig
from slipcast.llm.long_combinations import choose_scheme, compute_sketches
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    reference_tokenize,
    random_words,
)


def form(answers, name="form"):
    """Return the words of a filled-in form: four template words and the answer per field, then a fixed footer."""
    lines = [
        [*(f"{name}{field}{letter}" for letter in "abcd"), f"v{answer}"]
        for field, answer in enumerate(answers)
    ]
    return [word for line in lines for word in line] + [
        "thank",
        "you",
        "for",
        "your",
        "time",
    ]


def make_answer_sheets(n_sheets, n_fields=39, n_values=2, n_relatives=0):
    """Generate random answer sheets, plus ``n_relatives`` near-duplicates of earlier sheets with 1-6 fields changed."""
    rng = random.Random(n_fields)
    sheets = [rng.choices(range(n_values), k=n_fields) for _ in range(n_sheets)]
    for i in range(n_relatives):
        changed_fields = rng.sample(range(n_fields), 1 + i % 6)
        sheets.append(
            [
                (answer + (field in changed_fields)) % n_values
                for field, answer in enumerate(rng.choice(sheets))
            ]
        )
    return sheets


def to_document_rows(word_lists):
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]


def brute_force_similar_pairs(rows, config):
    width = config.shingle_words
    threshold = config.ratio
    first_ids = {}
    for doc_id, words in ((doc_id, reference_tokenize(text)) for doc_id, text in rows):
        if words:
            starts = range(max(len(words) - width + 1, 1))
            first_ids.setdefault(
                frozenset(" ".join(words[start : start + width]) for start in starts),
                doc_id,
            )
    overlaps = ((a, b, len(a & b)) for a, b in combinations(first_ids, 2))
    return {
        (first_ids[a], first_ids[b])
        for a, b, n in overlaps
        if n and Fraction(n, len(a) + len(b) - n) >= threshold
    }


def build_reference_scheme(token_sets, max_distance, n_partners):
    """Build a signature scheme for the sets, grouping tokens whose membership vectors are equal or complementary."""
    tokens = np.unique(np.concatenate(token_sets))
    membership = np.array([np.isin(tokens, token_set) for token_set in token_sets]).T
    token_groups = np.unique(
        membership ^ membership[:, :1], axis=0, return_inverse=True
    )[1]
    order = np.argsort(token_groups)
    return choose_scheme(
        tokens[order],
        token_groups[order],
        membership.mean(axis=1)[order],
        max_distance,
        n_partners,
    )


def make_token_sets(sheets, weights):
    """Convert each sheet to a token set in which the answer to field ``n`` contributes ``weights[n]`` tokens."""
    tokens = np.random.default_rng(0).integers(
        -(2**63), 2**63, (len(weights), 3, max(weights))
    )
    return [
        np.concatenate(
            [tokens[n, answer, : weights[n]] for n, answer in enumerate(sheet)]
        )
        for sheet in sheets
    ]


@pytest.mark.parametrize("n_partners", [1, 300, 1e4, 1e8])
@pytest.mark.parametrize(
    "n_values, weights", [(2, [5] * 39), (3, [5] * 39), (2, [1, 2, 5, 9, 30] * 8)]
)
@pytest.mark.parametrize("budget", [10, 40])
def test_sets_within_hamming_distance_budget_share_a_signature(
    n_partners, n_values, weights, budget
):
    token_sets = make_token_sets(
        make_answer_sheets(30, len(weights), n_values, n_relatives=90), weights
    )
    signatures = build_reference_scheme(token_sets, budget, n_partners).signatures(
        token_sets
    )
    sketches = compute_sketches(token_sets).view(np.uint64)
    python_sets = [set(token_set.tolist()) for token_set in token_sets]
    distances = {
        (a, b): len(python_sets[a] ^ python_sets[b])
        for a, b in combinations(range(len(token_sets)), 2)
    }
    assert min(distances.values()) <= budget
    for (a, b), distance in distances.items():
        assert distance > budget or (signatures[a] == signatures[b]).any()
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= distance


def test_signature_and_collision_counts_grow_subquadratically():
    def compute_cost(n_sets):
        token_sets = make_token_sets(make_answer_sheets(n_sets), [5] * 39)
        signatures = build_reference_scheme(
            token_sets[:500], 43, n_sets / 2
        ).signatures(token_sets)
        bucket_sizes = np.concatenate(
            [np.unique(column, return_counts=True)[1] for column in signatures.T]
        )
        return signatures.size + (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    assert compute_cost(48_000) < 2.5**5 * compute_cost(1500)


def test_bucket_without_discriminating_tokens_gets_single_signature():
    empty = np.empty(0, np.int64)
    assert choose_scheme(empty, empty, empty, 5, 1e6).signatures(
        [np.arange(3), empty]
    ).tolist() == [[0], [0]]


def test_candidate_pair_count_grows_subquadratically(spark):
    def count_pairs(n_forms):
        rows = to_document_rows(
            map(form, make_answer_sheets(n_forms, n_relatives=n_forms // 10))
        )
        join = JaccardJoin(make_documents_df(spark, rows))
        cells_df = crowds.build_candidate_cells(
            join.buckets.withColumn("group_id", col("node")), join.sets, join.threshold
        )
        return (
            crowds.count_candidate_pairs(cells_df, "cell")
            .agg(F.sum("n_pairs"))
            .first()[0]
        )

    n_pairs_small = count_pairs(1500)
    n_pairs_large = count_pairs(6000)
    assert 400 <= n_pairs_large < min(2.5**2 * n_pairs_small, 6000)


def test_connected_components_match_brute_force(spark):
    config = SimilarityConfig(4, 0.85)
    rows = to_document_rows(map(form, make_answer_sheets(600, n_relatives=300)))
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in brute_force_similar_pairs(rows, config):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    actual_df = (
        JaccardJoin(make_documents_df(spark, rows), config)
        .groups()
        .select("doc_id", "component_id")
    )
    assert max(map(len, components.values())) > 2
    assert dict(actual_df.collect()) == {
        doc_id: min(component) for doc_id, component in components.items()
    }


def test_recursive_splitting_of_mixed_buckets_preserves_all_pairs(
    spark, no_broadcasts, monkeypatch
):
    """Cover form lengths around a band boundary, forms with typos, and near-duplicates that no scheme can split."""
    monkeypatch.setattr(crowds, "MAX_PARTNERS", 4)
    monkeypatch.setattr(crowds, "LANE_WEIGHT", 20_000)
    texts = [form(sheet) for sheet in make_answer_sheets(300, n_relatives=150)]
    texts += [
        form(sheet, "slip")[: 126 + n % 14]
        for n, sheet in enumerate(make_answer_sheets(300, 27, 3, n_relatives=150))
    ]
    texts += [apply_random_edits(texts[500], 1, n) for n in range(12)] + [
        apply_random_edits(random_words(100, "near"), 2, n) for n in range(60)
    ]
    rows = to_document_rows(texts) + edge_case_rows()
    config = SimilarityConfig()
    actual_pairs = (
        JaccardJoin(make_documents_df(spark, rows), config)
        .pairs()
        .select("set_id", "other_id")
        .collect()
    )
    assert len(actual_pairs) > 100
    assert sorted(map(tuple, actual_pairs)) == sorted(
        brute_force_similar_pairs(rows, config)
    )
