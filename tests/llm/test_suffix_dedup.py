import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from slipcast.llm import jobs, suffix_dedup
from slipcast.llm.suffix_dedup import remove_repeated_windows
from slipcast.llm.suffix_sort import iter_anchored_runs, sort_suffixes
from tests.llm.corpora import make_documents_df, edge_case_rows, text


def brute_force_dedup(rows, width):
    """Return a Counter of each row's ID, size, removed spans and kept bytes, computed by counting every window."""
    texts = [(value or "").encode() for _, value in rows]
    counts = Counter(
        data[start : start + width]
        for data in texts
        for start in range(len(data) - width + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, texts):
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                is_removed[start : start + width] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", is_removed.tobytes())
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
            )
        )
    return Counter(results)


def cut(spark, rows, width):
    results = remove_repeated_windows(make_documents_df(spark, rows), width).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 9])).map(b"".join),
    st.integers(1, 30),
)
def test_radix_sort_orders_suffixes_only_up_to_depth(data, depth):
    starts = range(len(data) - depth + 1)
    suffixes, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts, int), depth
    )
    assert suffixes.tolist() == sorted(
        starts, key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in suffixes]
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(1, 14))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, width):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    anchors = [
        (start + step, (anchor, phase - step))
        for runs in iter_anchored_runs(np.frombuffer(data, np.uint8), offsets, width)
        for start, size, phase, anchor in zip(*runs)
        for step in range(size)
    ]
    window_starts = [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - width + 1)
    ]
    assert [start for start, _ in anchors] == window_starts
    window_anchor_pairs = {
        (data[start : start + width], anchor) for start, anchor in anchors
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize("width", [1, 25, 400])
def test_dedup_matches_brute_force(spark, width):
    passage = text(150, "passage")
    halves = (text(60, "left")[:250], text(60, "right")[:250])
    just_long_enough = "".join(f"{n:04x}" for n in range(100))
    one_byte_short = "".join(f"{n:03}" for n in range(133))
    rows = [
        *edge_case_rows(),
        *[(i, f"{text(i * 9, i)} {passage} {text(90, -i)}") for i in range(6)],
        (10, f"{text(120, 'own')} | {text(100, 'between')} | {text(120, 'own')}"),
        (11, "abc" * 140),
        *[
            (20 + i, f"{sep}{just_long_enough}{sep}{one_byte_short}{sep}")
            for i, sep in enumerate("<>")
        ],
        *enumerate([*halves, "".join(halves)], 30),
        *[
            (40 + i, letter + "ü" * 20 + text(100, "accents"))
            for i, letter in enumerate("éĩ")
        ],
    ]
    assert cut(spark, rows, width) == brute_force_dedup(rows, width)


def test_dedup_matches_hand_computed_example(spark):
    rows = [(1, "abcdefgh"), (2, "xxcdefyy"), (3, "aaaaa"), (4, "ghxx")]
    expected = [
        (1, 8, ((2, 6),), b"abgh"),
        (2, 8, ((2, 6),), b"xxyy"),
        (3, 5, ((0, 5),), b""),
        (4, 4, (), b"ghxx"),
    ]
    assert cut(spark, rows, 4) == Counter(expected)


def test_skew_from_shared_line_is_split_into_small_buckets(
    spark, no_broadcasts, monkeypatch
):
    line = text(9, "line")
    original_sort = suffix_dedup._sort
    max_bucket_sizes = []

    def sort_spy(segments_df, *args):
        bucket_sizes_df = segments_df.groupBy("bucket").agg(
            F.sum(length("stretch")).alias("load")
        )
        max_bucket_sizes.append(bucket_sizes_df.agg(F.max("load")).first()[0] or 0)
        return original_sort(segments_df, *args)

    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_BYTES", 300)
    monkeypatch.setattr(suffix_dedup, "_sort", sort_spy)
    rows = [(i, f"{text(12, i % 250)} {line} {text(12, -i)}") for i in range(300)]
    width = len(line.encode()) + 4
    assert cut(spark, rows, width) == brute_force_dedup(rows, width)
    assert len(max_bucket_sizes) > 2 and max(max_bucket_sizes) <= 300


def test_empty_input_returns_no_rows_and_zero_width_raises(no_documents):
    assert remove_repeated_windows(no_documents).collect() == []
    with pytest.raises(ValueError, match="at least one byte"):
        remove_repeated_windows(no_documents, 0)


def test_job_hashes_deduplicated_sample_corpus(spark, small_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_folder}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(rows, 400)
    ]
    assert sorted(
        map(tuple, jobs.repeated_windows(spark, small_folder).collect())
    ) == sorted(expected)
    assert 0 < sum(n_removed > 0 for _, _, n_removed, _, _ in expected) < len(rows) / 2
