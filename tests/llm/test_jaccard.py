import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slipcast.llm import jobs, jobs_sql, verification
from slipcast.llm.jaccard import JaccardJoin, SimilarityConfig
from slipcast.llm.signatures import prefix_signatures
from slipcast.session import session_settings
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sorted_ids,
    edge_case_rows,
    reference_tokenize,
    random_words,
)
from tests.support import assert_same_rows


def near_duplicate_rows():
    """Build near-duplicates above and below the threshold, a transitive chain, exact duplicates, tiny sets and pairs at exactly 0.8."""
    texts = [
        apply_random_edits(random_words(100, "crowd"), seed % 5, seed)
        for seed in range(120)
    ]
    texts += [
        random_words(400, "chain")[start : start + 100] for start in range(0, 300, 9)
    ]
    texts += [
        apply_random_edits(random_words(size, size), 1, seed)
        for size in (3, 9, 30, 33, 64, 66)
        for seed in range(6)
    ]
    texts += [random_words(11, "tie")[:size] for size in (6, 7, 9, 11)] + [
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    random.Random(0).shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + edge_case_rows()


def shingles(doc_text, width=3):
    words = reference_tokenize(doc_text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def expected():
    """Compute each row's shingle count, component ID and set ID, plus the similar set pairs, by brute force."""
    rows = [(doc_id, shingles(doc_text)) for doc_id, doc_text in near_duplicate_rows()]
    set_ids = {
        shingle_set: min_id(doc_id for doc_id, other in rows if other == shingle_set)
        for _, shingle_set in rows
        if shingle_set
    }
    edges = [
        (a, b)
        for a, b in combinations(set_ids, 2)
        if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    components = {shingle_set: {shingle_set} for shingle_set in set_ids}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    members = [
        (
            (
                doc_id,
                len(shingle_set),
                min_id(map(set_ids.get, components[shingle_set])),
                set_ids[shingle_set],
            )
            if shingle_set
            else (doc_id, 0, doc_id, doc_id)
        )
        for doc_id, shingle_set in rows
    ]
    return members, [
        (*sorted([set_ids[a], set_ids[b]]), len(a & b) / len(a | b)) for a, b in edges
    ]


@pytest.fixture(scope="module")
def joined(spark):
    """Build a join with low frequency class limits, so most shingles go into pair and triple signatures."""
    return JaccardJoin(
        make_documents_df(spark, near_duplicate_rows()),
        SimilarityConfig(3, 0.8, class_limits=(2, 30)),
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(verification, "TILE_WEIGHT", 6000)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    rng = random.Random(1)
    tokens = [rng.getrandbits(64) for _ in range(70)]
    sets = [
        frozenset(token for token in tokens[: size // 3] if rng.random() < 0.93)
        for size in range(3, 210)
    ]
    counts = Counter(token for token_set in sets for token in token_set)

    def get_signature_size_bounds(token_set):
        shared_tokens = sorted(
            (token for token in token_set if counts[token] > 1),
            key=lambda token: (counts[token], token),
        )
        class_sizes = np.bincount(
            np.searchsorted([10, 100], [counts[token] for token in shared_tokens]),
            minlength=3,
        ).tolist()
        return dict(
            zip(
                *prefix_signatures(
                    np.array(shared_tokens, np.uint64),
                    class_sizes,
                    len(token_set),
                    threshold,
                )
            )
        )

    index = {
        token_set: get_signature_size_bounds(token_set)
        for token_set in sets
        if token_set
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(filter(None, sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert similar_pairs
    for a, b in similar_pairs:
        assert any(
            index[a][key] >= len(b) and index[b][key] >= len(a)
            for key in index[a].keys() & index[b].keys()
        )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    rng = np.random.default_rng(0)
    sets = rng.integers(2**63, size=(2, 200)).astype(np.uint64)
    sets[1, 0] = sets[0, 0]
    left, right = (
        set(prefix_signatures(tokens, [0, 200, 0], 200, Fraction(4, 5))[0])
        for tokens in sets
    )
    assert not left & right and len(left) < 200


def test_groups_match_brute_force(spark, joined, expected, small_tiles):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(joined.groups().collect(), expected[0])


def test_pairs_include_all_similar_distinct_sets(joined, expected, small_tiles):
    assert any(jaccard == 0.8 for *_, jaccard in expected[1])
    assert_same_rows(joined.pairs().collect(), expected[1])


def test_verification_is_partitioned_by_cell_and_tile(joined, capsys):
    joined.pairs().explain()
    assert re.search(
        r"Exchange hashpartitioning\(cell#\w+, left_tile#\w+, right_tile#",
        capsys.readouterr().out,
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, joined, expected
):
    deduplicated_rows = joined.one_per_group().collect()
    assert set(deduplicated_rows) <= set(
        make_documents_df(spark, near_duplicate_rows()).collect()
    )
    representatives = [row for row in expected[0] if row[0] == row[2]]
    representatives.remove(next(row for row in representatives if row[0] == 9008))
    assert sorted_ids(deduplicated_rows) == sorted_ids(representatives)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(spark):
    rows = [
        (doc_id, " ".join(apply_random_edits(random_words(200, "hot"), 1, doc_id)))
        for doc_id in range(2000)
    ]
    join = JaccardJoin(make_documents_df(spark, rows))
    assert join.buckets.select("pivot", "node").distinct().count() < 10 * len(rows)
    assert join.groups().agg(F.max("component_id"), count("*")).first() == (
        0,
        len(rows),
    )


def test_empty_input_returns_no_groups(no_documents):
    assert JaccardJoin(no_documents).groups().collect() == []


def test_job_matches_reference_sql(spark, small_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_folder}/documents.parquet").create_view(
            "documents"
        )
        expected_rows = connection.execute(jobs_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(
        jobs.near_duplicate_groups(spark, small_folder).collect(), expected_rows
    )
