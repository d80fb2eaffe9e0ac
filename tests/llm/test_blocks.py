from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipcast.llm import blocks
from slipcast.llm.blocks import StoredBlocks
from slipcast.llm.words import TokenizedTexts, distinct_hashes, rolling_min
from slipcast.session import session_settings
from tests.llm.corpora import make_documents_df, text


def decode_words(tokenized):
    return [
        words.tolist()
        for words in np.split(
            tokenized.vocabulary.to_numpy(False)[tokenized.ids], tokenized.offsets[1:-1]
        )
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1c\u00a0é"), min_size=2))
def test_splits_on_ascii_whitespace_only(texts):
    expected = [
        [word.decode() for word in (value or "").encode().split()]
        for value in texts[1:]
    ]
    assert (
        decode_words(TokenizedTexts.split(pa.array(texts, pa.string())[1:])) == expected
    )


def test_folding_normalizes_case_and_removes_punctuation_and_symbol_only_tokens():
    folded = TokenizedTexts.split(
        pa.array(["Straße, STRASSE! | \ufb01n", "--", "\xc9t\xe9 e\u0301te\u0301"])
    ).folded()
    assert decode_words(folded) == [
        ["strasse", "strasse", "fin"],
        [],
        ["e\u0301te\u0301"] * 2,
    ]


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_hashes_distinguishes_values_differing_only_in_low_bits(values):
    keys, inverse = distinct_hashes(np.array(values, np.uint64))
    assert keys.tolist() == sorted(set(values)) and keys[inverse].tolist() == values


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_rolling_min_matches_reference(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(np.array(values), width).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_varint_encoding_round_trips_per_blob(int_lists):
    flattened = np.array([value for values in int_lists for value in values], np.int64)
    blobs = pa.chunked_array(
        [
            blocks._encode_varints(
                flattened, np.array(list(map(len, int_lists)), np.int64)
            )
        ]
    )
    assert [
        blocks._decode_varints(blobs[i : i + 1]).tolist() for i in range(len(int_lists))
    ] == int_lists
    assert blocks._decode_varints(blobs).tolist() == flattened.tolist()


def test_map_blocks_limits_block_size_and_preserves_row_count(spark):
    df = spark.range(40, numPartitions=1).selectExpr("repeat('x', 300000) AS text")
    sizes = blocks.map_blocks(df, lambda block: [[len(block)]], "n_rows int").collect()
    assert sum(size for size, in sizes) == 40
    assert max(size for size, in sizes) <= blocks.BLOCK_BYTES / 300_000 + 1


@pytest.mark.parametrize("max_fan_out", [blocks.MAX_FAN_OUT, 3])
def test_totals_aggregate_across_all_blocks_and_shards(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 1000)
    rows = [(doc_id, "hot " * 30 + text(60, doc_id)) for doc_id in range(40)]
    stored = StoredBlocks(make_documents_df(spark, rows, n_partitions=5).select("text"))

    def count_words(block):
        return np.unique(TokenizedTexts.split(block["text"]).hashes, return_counts=True)

    def get_word_totals(block, _, to_totals):
        tokenized, (keys, counts) = TokenizedTexts.split(block["text"]), count_words(
            block
        )
        return [
            tokenized.vocabulary,
            to_totals(counts)[keys.searchsorted(tokenized.vocabulary_hashes)],
        ]

    totals_df = stored.totals(count_words, np.add)
    expected = Counter(word for _, value in rows for word in value.split())
    assert stored.n_shards > 10
    assert set(
        map(
            tuple,
            stored.map(get_word_totals, "word string, n bigint", [totals_df]).collect(),
        )
    ) == set(expected.items())
    assert totals_df.groupBy().sum("n_keys", "total").first() == (
        len(expected),
        expected.total(),
    )


def test_message_count_is_linear_in_blocks_and_shard_fan_in_is_bounded(
    spark, monkeypatch
):
    original_answers = StoredBlocks._answers
    shard_loads = []

    def spy_answers(self, requests_df, *args):
        shard_loads.append(
            [
                n_messages
                for _, n_messages in requests_df.groupBy("shard").count().collect()
            ]
        )
        return original_answers(self, requests_df, *args)

    monkeypatch.setattr(StoredBlocks, "_answers", spy_answers)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 1000)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 8)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        stored = StoredBlocks(
            make_documents_df(
                spark, [(n, f"hot {text(100, n)}") for n in range(400)]
            ).select("text")
        )
    stored.totals(
        lambda block: np.unique(
            TokenizedTexts.split(block["text"]).hashes, return_counts=True
        ),
        np.add,
    )
    assert stored.table.count() == 400 and len(shard_loads) == 3
    assert all(sum(level) <= 8 * 400 and max(level) <= 3 * 8 for level in shard_loads)
