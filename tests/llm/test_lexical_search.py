import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipcast.llm import jobs, jobs_sql, lexical_search
from slipcast.llm.lexical_search import Bm25, rank_documents, split_terms
from tests.llm.corpora import make_documents_df, edge_case_rows, text
from tests.support import assert_matches_sql


def plain_terms(value):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(rows, queries, k, k1=12, b=25):
    docs = [
        (doc_id, Counter(plain_terms(doc_text)))
        for doc_id, doc_text in rows
        if plain_terms(doc_text)
    ]
    n_docs = len(docs)
    n_terms = sum(counts.total() for _, counts in docs)
    doc_frequencies = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_frequencies.items()
    }
    norms = [100 - b + b * counts.total() * n_docs // n_terms for _, counts in docs]
    query_terms, ranked = defaultdict(list), []
    for item_id, query_text in set(queries):
        query_terms[item_id] += plain_terms(query_text)
    for item_id, terms in query_terms.items():
        scores = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t in terms
                    if t in tf
                ),
            )
            for (doc_id, tf), norm in zip(docs, norms)
        ]
        hits = sorted(
            (hit for hit in scores if hit[1] > 0),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0]),
        )
        ranked += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return Counter(ranked)


def search(spark, rows, queries, *args):
    queries_df = make_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "item_id"
    )
    return Counter(
        map(
            tuple,
            rank_documents(make_documents_df(spark, rows), queries_df, *args).collect(),
        )
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ09_-/:@[`{\x00\x7f\x80 \nÉ漢"), min_size=2))
def test_terms_are_runs_of_alphanumeric_or_non_ascii_characters(texts):
    terms = split_terms(pa.array(texts, pa.string())[1:])
    terms_per_doc = np.split(
        terms.vocabulary.to_numpy(False)[terms.ids], terms.offsets[1:-1]
    )
    assert [doc_terms.tolist() for doc_terms in terms_per_doc] == list(
        map(plain_terms, texts[1:])
    )


def test_ranking_matches_brute_force_on_edge_cases_and_ties(spark):
    rows = [
        *edge_case_rows(),
        *[(doc_id, "Tied, words") for doc_id in range(50, 20, -1)],
        (None, "tied words"),
    ]
    queries = [
        *edge_case_rows(),
        (1, "TIED tied"),
        (2, "unknown"),
        (3, "one ÉCOLE İ école"),
    ]
    hits = search(spark, rows, queries)
    assert hits == brute_force_bm25(rows, queries, 20)
    assert sorted(hit[1:3] for hit in hits if hit[0] == 1) == list(
        enumerate(range(21, 41), 1)
    )


@pytest.mark.parametrize(
    ("k", "scoring"), [(3, Bm25()), (40, Bm25(k1_tenths=20, b_percent=100))]
)
def test_multiple_query_batches_across_all_term_partitions_match_brute_force(
    spark, no_broadcasts, monkeypatch, k, scoring
):
    monkeypatch.setattr(lexical_search, "LISTS_PER_LANE", 2)
    rows = [(i, f"the {text(i % 25, i)} only{i % 1000}") for i in range(1500)]
    queries = [(i, f"{text(i % 7, -i)} the only{i * 5}") for i in range(300)]
    assert len(queries) > lexical_search.QUERIES_PER_BATCH
    expected = brute_force_bm25(rows, queries, k, scoring.k1_tenths, scoring.b_percent)
    assert search(spark, rows, queries, k, scoring) == expected


def test_postings_are_materialized_once_per_batch_group_and_deleted_before_the_next(
    spark, monkeypatch
):
    original_serve = lexical_search._serve
    postings_paths = []

    def serve_spy(*args):
        assert not any(path.exists() for path in postings_paths)
        postings_df = original_serve(*args)
        assert (
            postings_df.count()
            == postings_df.select("shard", "owner", "term").distinct().count()
        )
        postings_paths.append(Path(postings_df.inputFiles()[0].removeprefix("file:")))
        assert postings_paths[-1].exists()
        return postings_df

    monkeypatch.setattr(lexical_search, "_serve", serve_spy)
    monkeypatch.setattr(lexical_search, "CONVOY_BUNDLES", 2)
    rows = [(i, f"the {text(i % 25, i)} only{i}") for i in range(200)]
    # The second group of query batches has no terms that appear in the corpus.
    queries = [
        (n, "unheard" if 512 <= n < 1024 else f"{text(n % 7, -n)} the only{n % 300}")
        for n in range(1300)
    ]
    assert search(spark, rows, queries, 3) == brute_force_bm25(rows, queries, 3)
    assert len(postings_paths) == 3


def test_norms_do_not_overflow_on_a_large_corpus():
    assert Bm25().norms(
        np.array([2 * 10**9], np.int32), 10**11, 10**14
    ).tolist() == [75 + 50_000_000]


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, rows, queries):
    assert not search(spark, rows, queries)


def test_rejects_invalid_parameters(no_documents):
    with pytest.raises(ValueError, match="positive"):
        rank_documents(no_documents, no_documents, k=0)
    with pytest.raises(ValueError, match="percent"):
        Bm25(b_percent=101)


def test_job_matches_reference_sql(spark, medium_folder):
    assert_matches_sql(
        jobs.ranked_documents(spark, medium_folder),
        jobs_sql.RANKED_DOCUMENTS,
        medium_folder,
    )
