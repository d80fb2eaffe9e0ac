import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slipcast.llm import decontamination, edit_search
from slipcast.llm.decontamination import (
    MatchTolerance,
    find_contamination,
    remove_contaminated,
)
from slipcast.llm.edit_search import (
    EditDistanceIndex,
    RandomWalks,
    closest_substring,
    words_to_symbols,
)
from slipcast.llm.words import TokenizedTexts
from slipcast.sources.scratch import materialize, create_small_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    sorted_ids,
    edge_case_rows,
    random_words,
    text,
)

ITEMS = [
    (1, text(30, "one")),
    (1, text(30, "one")),
    (2, text(300, "long item")),
    (3, "two words"),
    (4, None),
    (5, ""),
    (None, text(12, "nameless")),
    (6, text(30, "one")),
]
DOCUMENTS = [
    (1, f"{text(20_000, 1)} {'!! '.join(random_words(30, 'one')).upper()}"),
    (2, f"{' '.join(random_words(300, 'long item')[100:250])} {text(9, 2)}"),
    (3, text(12, "nameless")),
    (4, " ".join(random_words(30, "one")[:15])),
    (5, " ".join(random_words(30, "one")[15:])),
    (6, "Two words!"),
    *edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").withColumn(
        "size", lit("extra")
    )


def reference_edit_distances(pattern, sequence):
    """Return the pattern's minimum edit distance to a substring ending at each position, using dynamic programming."""
    row = [0] * (len(sequence) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(sequence):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 3)))
def test_bit_parallel_edit_distance_matches_reference(pattern, sequence):
    distances = reference_edit_distances(pattern, sequence)
    assert closest_substring(pattern, sequence) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_embedding_is_robust_to_shifted_input():
    symbols = np.random.default_rng(0).integers(1, 2**32, 200, np.uint32)
    item, shifted, unrelated = RandomWalks.draw(40, 500).keys(
        np.array([symbols[:40], symbols[1:41], symbols[100:140]])
    )
    assert (item == shifted).mean() > 0.3 and (item == unrelated).mean() == 0


def test_finds_edited_quotes_at_target_recall_with_exact_distances(spark):
    items = [random_words(10 + i % 60, i) for i in range(300)]
    quotes = [
        apply_random_edits(item, len(item) // (5 if i % 3 else 2), i)
        for i, item in enumerate(items)
    ]
    texts = [
        random_words(i % 9, f"a{i}") + quote + random_words(20, f"b{i}")
        for i, quote in enumerate(quotes)
    ]
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    results = (
        find_contamination(
            docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        )
        .filter("contaminated")
        .collect()
    )

    distances = {
        i: min(reference_edit_distances(item, texts[i])) for i, item in enumerate(items)
    }
    expected = {
        (i, (i,), distance)
        for i, distance in distances.items()
        if 5 * distance <= len(items[i])
    }
    actual = {
        (row.doc_id, tuple(row.item_ids), min(match.edits for match in row.matches))
        for row in results
    }
    assert (
        actual <= expected
        and len(actual) >= MatchTolerance().recall * len(expected) >= 190
    )


@pytest.mark.parametrize(
    ("removes", "adds"), [(True, False), (False, True), (True, True)]
)
def test_finds_quotes_with_contiguous_edits(spark, removes, adds):
    # The benchmark items and their edited quotes are synthetic.
    items = [random_words(length, length) for length in (10, 17, 25, 40, 47, 57, 72)]
    texts = []
    for item_id, item in enumerate(items):
        n_edits = len(item) // 5
        for start in range(len(item) - n_edits * removes + 1):
            quote = (
                item[:start]
                + ["aside"] * n_edits * adds
                + item[start + n_edits * removes :]
            )
            texts.append(
                (
                    item_id,
                    random_words(start % 3 * 15, "before")
                    + quote
                    + random_words(start % 2 * 15, "after"),
                )
            )
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, (_, words) in enumerate(texts)]
    )
    results = collect_by_id(
        find_contamination(
            docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        )
    )
    for doc_id, (item_id, words) in enumerate(texts):
        distances = reference_edit_distances(items[item_id], words)
        assert results[doc_id].matches == [
            (item_id, min(distances), distances.index(min(distances)))
        ]


def test_short_long_and_cjk_items_match_reference_distances(spark):
    def random_ideographs(n_characters, seed):
        return list(
            map(chr, np.random.default_rng(seed).integers(0x4E00, 0x5000, n_characters))
        )

    items = [
        random_words(length, f"{length}/{variant}")
        for length in (1, 2, 3, 4, 5, 6, 73, 300)
        for variant in range(3)
    ]
    texts = [
        random_words(10, i)
        + apply_random_edits(item, len(item) // (5 if i % 3 else 2), i)
        + random_words(10, -i)
        for i, item in enumerate(items)
    ]
    raw_texts = [
        [" ".join(words) for words in token_lists] for token_lists in (items, texts)
    ]
    for i in range(12):
        items.append(random_ideographs(3 + 4 * i, i))
        quote = [
            character
            for position, character in enumerate(items[-1], 1)
            if position % (6 if i % 3 else 2)
        ]
        texts.append(
            random_ideographs(9, 100 + i) + quote + random_ideographs(9, 200 + i)
        )
        raw_texts[0].append("".join(items[-1]) + "？")
        raw_texts[1].append("".join(texts[-1]))
    result_df = find_contamination(
        make_documents_df(spark, list(enumerate(raw_texts[1]))),
        make_benchmark_df(spark, enumerate(raw_texts[0])),
    )

    distances_by_pair = {
        (doc_id, item_id): reference_edit_distances(item, tokens)
        for doc_id, tokens in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        (*pair, min(distances), distances.index(min(distances)))
        for pair, distances in distances_by_pair.items()
        if 5 * min(distances) <= distances[0]
    }
    assert {
        (row.doc_id, *match) for row in result_df.collect() for match in row.matches
    } == expected
    assert {len(items[item_id]) for _, item_id, _, _ in expected} > {
        1,
        2,
        3,
        4,
        5,
        7,
        47,
        73,
        300,
    }


def test_skips_verification_for_items_sharing_only_a_prefix(monkeypatch):
    suffixes = np.random.default_rng(0).integers(1, 2**32, (500, 7), np.uint32)
    words = TokenizedTexts.split(pa.array([text(60, "preamble")]))
    index = EditDistanceIndex(
        [np.append(words_to_symbols(words)[:18], suffix) for suffix in suffixes],
        0.2,
        0.98,
    )
    monkeypatch.delattr(edit_search, "closest_substring")
    assert index.search(words) == {}


@pytest.mark.parametrize("slice_bytes", [300, decontamination.SLICE_BYTES])
def test_handles_edge_cases_with_single_or_multiple_slices(
    spark, monkeypatch, slice_bytes
):
    materialized_columns = []
    monkeypatch.setattr(decontamination, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    rows = find_contamination(
        make_documents_df(spark, DOCUMENTS, n_partitions=1),
        make_benchmark_df(spark, ITEMS),
    ).collect()
    assert sorted_ids(rows) == sorted_ids(DOCUMENTS)
    assert {row.doc_id: row.item_ids for row in rows if row.contaminated} == {
        1: [1, 6],
        3: [None],
        6: [3],
    }
    assert next(row.matches for row in rows if row.doc_id == 1) == [
        (1, 0, 20_030),
        (6, 0, 20_030),
    ]
    partial_matches = {
        row.doc_id: row.partial_matches for row in rows if row.partial_matches
    }
    assert partial_matches == {2: [(2, (120, 180), 0, 80), (2, (180, 240), 0, 140)]}
    assert all(
        "text" not in columns or "item_id" in columns
        for columns in materialized_columns
    )


@pytest.mark.parametrize(
    ("keep_partial", "dropped"), [(False, (1, 2, 3, 6)), (True, (1, 3, 6))]
)
def test_remove_contaminated_preserves_clean_rows_and_columns(
    spark, monkeypatch, keep_partial, dropped
):
    monkeypatch.setattr(
        decontamination,
        "SLICE_BYTES",
        2000 if keep_partial else decontamination.SLICE_BYTES,
    )
    docs_df = make_documents_df(spark, DOCUMENTS)
    clean_df = remove_contaminated(
        docs_df, make_benchmark_df(spark, ITEMS), keep_partial=keep_partial
    )
    rows = clean_df.collect()
    assert sorted_ids(rows) == sorted_ids(
        row for row in DOCUMENTS if row[0] not in dropped
    )
    assert clean_df.columns == docs_df.columns and set(rows) <= set(docs_df.collect())


def test_handles_empty_inputs(spark, no_documents):
    assert (
        find_contamination(no_documents, make_benchmark_df(spark, ITEMS)).collect()
        == []
    )
    assert not collect_by_id(
        find_contamination(
            make_documents_df(spark, DOCUMENTS), make_benchmark_df(spark, [])
        )
    )[1].contaminated
