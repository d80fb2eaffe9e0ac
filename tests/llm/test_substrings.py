import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from slipcast.llm.substrings import (
    GEAR_TABLE,
    MAX_CHUNK_WORDS,
    Chunks,
    find_repeats,
    gear_hashes,
    remove_repeats,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    sorted_ids,
    edge_case_rows,
    random_words,
    text,
)

N_PASSAGES = 60
# Document n contains a 51-word passage that document 100 + n duplicates at a different offset.
ROWS = [
    *(
        (n, f"{text(n, f'a{n}')} {text(51, n)} {text(30, f'b{n}')}")
        for n in range(N_PASSAGES)
    ),
    *(
        (100 + n, f"{text(33, f'c{n}')}\n{text(51, n)} {text(n % 7, f'd{n}')}")
        for n in range(N_PASSAGES)
    ),
    *(
        (200 + n, f"{text(40, f'e{n}')} x{n} {text(27, 'short')} y{n}")
        for n in range(10)
    ),
    (300, f"{text(80, 'inner')} and again {text(80, 'inner')}"),
    (301, text(40, "no id")),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def report(spark):
    return find_repeats(make_documents_df(spark, ROWS)).collect()


def test_gear_hash_matches_recurrence():
    data = text(50, 0).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    chunks = Chunks.of(
        pa.array(
            [
                f"{text(500, 1)} {text(500, 2)}",
                f"{text(500, 1)} inserted here {text(500, 2)}",
            ]
        )
    )
    before, after = (set(chunks.digests[chunks.rows == row]) for row in (0, 1))
    assert len(before) > 150 and 0 < len(after - before) <= 6
    assert set(chunks.n_words) == set(range(1, MAX_CHUNK_WORDS + 1))


def test_keeps_only_first_occurrence_of_long_passages(report):
    changed_rows = {row.doc_id: row for row in report if row.removed_spans}
    assert set(changed_rows) == {*range(100, 100 + N_PASSAGES), 300, None}
    for doc_id, original in ROWS[N_PASSAGES : 2 * N_PASSAGES]:
        ((start, end),) = changed_rows[doc_id].removed_spans
        assert changed_rows[doc_id].text == original[:start] + original[end:]
        assert changed_rows[doc_id].n_removed_chars == end - start
        assert (
            original[start:end] in ROWS[doc_id - 100][1]
            and len(original[start:end].split()) >= 28
        )
    assert changed_rows[300].text.startswith(f"{text(80, 'inner')} and again")
    assert changed_rows[None].text == ""


def test_removed_spans_are_within_sliding_window_reference_bounds(spark):
    rng = random.Random(0)
    pool = random_words(1500, "pool")
    starts = [[rng.randrange(1400) for _ in range(3)] for _ in range(40)]
    texts = [
        [
            word
            for start in doc_starts
            for word in pool[start : start + rng.randint(5, 100)]
        ]
        for doc_starts in starts
    ]
    report = collect_by_id(
        find_repeats(make_documents_df(spark, list(enumerate(map(" ".join, texts)))))
    )

    seen, n_long_repeats = set(), 0
    for doc_id, words in enumerate(texts):
        offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        spans = report[doc_id].removed_spans
        removed_indices = {
            i
            for i, offset in enumerate(offsets)
            if any(start <= offset < end for start, end in spans)
        }
        repeats_by_width = {28: [], 51: []}
        for width, repeated_windows in repeats_by_width.items():
            for start in range(len(words) - width + 1):
                window = tuple(words[start : start + width])
                repeated_windows += [set(range(start, start + width))] * (
                    window in seen
                )
                seen.add(window)
        assert removed_indices <= set().union(*repeats_by_width[28])
        assert all(
            len(window & removed_indices) >= 28 for window in repeats_by_width[51]
        )
        n_long_repeats += len(repeats_by_width[51])
    assert n_long_repeats > 100


def test_rows_without_removed_spans_are_unchanged(report):
    assert sorted_ids(report) == sorted_ids(ROWS)
    assert {(row.doc_id, row.text) for row in report if not row.removed_spans} <= set(
        ROWS
    )


def test_remove_repeats_preserves_columns_and_is_independent_of_partitioning(
    spark, report
):
    docs_df = make_documents_df(spark, ROWS[::-1], n_partitions=1)
    deduplicated_rows = remove_repeats(docs_df).collect()
    assert {(row.doc_id, row.text) for row in deduplicated_rows} == {
        (row.doc_id, row.text) for row in report
    }
    assert {row[2:] for row in deduplicated_rows} == {docs_df.first()[2:]}


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert find_repeats(no_documents).collect() == []
    assert find_repeats(make_documents_df(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, 0, [])
    ]
