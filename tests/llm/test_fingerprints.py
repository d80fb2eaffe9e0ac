import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from slipcast.llm.fingerprints import (
    Fingerprint,
    Syncmers,
    fingerprint_texts,
    match_fingerprints,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, text
from tests.support import assert_same_rows

SCHEME = Syncmers()


@given(
    st.text("abé🚀", min_size=20),
    st.sampled_from([Syncmers(7, 3), Syncmers(9, 2), Syncmers(5, 4)]),
)
def test_anchors_are_closed_syncmers(doc_text, scheme):
    def is_closed_syncmer(kmer):
        smer_hashes = scheme.inner_hashes(
            np.array([ord(char) for char in kmer], np.uint32)
        )
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    kmers = {
        start: doc_text[start : start + scheme.k]
        for start in range(len(doc_text) - scheme.k + 1)
    }
    fingerprint = Fingerprint.parse(str(scheme.fingerprint(doc_text)))
    assert fingerprint.positions.tolist() == [
        start for start, kmer in kmers.items() if is_closed_syncmer(kmer)
    ]
    assert fingerprint.hashes.tolist() == [
        scheme.fingerprint(kmers[start]).hashes[0] for start in fingerprint.positions
    ]
    assert np.diff(fingerprint.positions, prepend=0).max() <= scheme.k - scheme.s


@pytest.mark.parametrize("n_shared", [0, 250, 500, 1000])
def test_similarity_tracks_overlap_regardless_of_position(n_shared):
    left = SCHEME.fingerprint(f"{text(n_shared, 0)} {text(1000 - n_shared, 1)}")
    right = SCHEME.fingerprint(f"{text(1000 - n_shared, 2)} {text(n_shared, 0)}")
    assert (
        left.likeness(right)
        == right.likeness(left)
        == pytest.approx(n_shared / 1000, abs=0.06)
    )


@given(st.text("abc"), st.text("abc"), st.text("abc"))
def test_similarity_matches_naive_anchor_pairing(shared, prefix, suffix):
    def index_anchors(fingerprint):
        hashes = fingerprint.hashes.tolist()
        return {
            (anchor_hash, hashes[:i].count(anchor_hash)): i
            for i, anchor_hash in enumerate(hashes)
        }

    left, right = (
        Syncmers(5, 2).fingerprint(doc_text)
        for doc_text in (prefix + shared, shared + suffix)
    )
    pairs = {
        (i, index_anchors(right)[key])
        for key, i in index_anchors(left).items()
        if key in index_anchors(right)
    }
    n_supported = sum(
        left.positions[i] == right.positions[j]
        or any((i + offset, j + offset) in pairs for offset in (-1, 1))
        for i, j in pairs
    )
    n_anchors = len(left.hashes) + len(right.hashes)
    assert left.likeness(right) == (2 * n_supported / n_anchors if n_anchors else 1)


def test_isolated_anchor_at_different_position_does_not_match():
    positions = np.array([0, 9, 20])
    left, right = (
        Fingerprint(positions, np.array(hashes, np.uint32))
        for hashes in ([1, 2, 3], [3, 4, 1])
    )
    assert left.likeness(right) == 0


def test_stored_fingerprints_locate_moved_passage(spark):
    passage, prefix = text(200, 0), text(77, 1)
    docs_df = make_documents_df(spark, [(1, f"{passage} {text(90, 2)}")]).withColumn(
        "later", lit(f"{prefix} {passage}")
    )
    row = match_fingerprints(
        fingerprint_texts(docs_df, ["later"]), "fingerprint", "later_fingerprint"
    ).first()
    ((start, other_start, length),) = row.shared_spans
    assert other_start - start == len(prefix) + 1 and len(
        passage
    ) - 3 * SCHEME.k < length < len(passage)
    assert row.likeness == row.near_later


def test_edge_case_rows_have_self_similarity_of_one(spark, no_documents):
    docs_df = make_documents_df(spark, edge_case_rows()).withColumns(
        {"same": coalesce("text", lit("")), "fingerprint": lit(5)}
    )
    result_df = fingerprint_texts(docs_df, ["same"]).select(
        "doc_id", "fingerprint", "same_fingerprint", "near_same", "score"
    )
    expected = [
        (doc_id, *[str(SCHEME.fingerprint(doc_text))] * 2, 1.0, "extra score")
        for doc_id, doc_text in edge_case_rows()
    ]
    assert_same_rows(result_df.collect(), expected)
    assert fingerprint_texts(no_documents).collect() == []


def test_short_texts_are_compared_by_exact_match():
    one, two, empty = map(SCHEME.fingerprint, ("one", "two", None))
    assert (one.likeness(one), one.likeness(two), one.likeness(empty), str(empty)) == (
        1,
        0,
        0,
        "",
    )
