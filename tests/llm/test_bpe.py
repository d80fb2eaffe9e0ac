import hashlib
import json
import os
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from slipcast.llm import bpe, jobs
from slipcast.sources.scratch import create_small_df
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import assert_same_rows

WORDS, BYTES = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
FRAGMENTS = [
    *"aeinst AZ'19.!<|>\t\n\r\x00\x0b\x1c\x85\xa0\xad\u2003\u200b\u3000\ufeff\ue000",
    *"ßẞİıΣσéÉ½٣漢한🚀\u0301\u0338\u1100\u1161",
    *"\u1c89\u1df9\ua7cb\U00010d50\U000113c2\U000323b0",
    *(
        "'ll",
        "'S",
        "the",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def both(path):
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def reference_round_trip(path, text):
    hf_tokenizer = both(path)[1]
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, hf_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("path", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_huggingface(path, texts):
    tokenizer = both(path)[0]
    ids = tokenizer.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids))) == [
        reference_round_trip(path, text) for text in texts
    ]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_unicode_classes_lowercasing_and_normalization_match_huggingface(path):
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    # These scripts occupy large, uniform code point ranges, so sampling every 50th character is enough.
    sampled_scripts = r"\p{Han}\p{Hangul}\p{Tangut}"
    characters = (
        regex.findall(rf"[^\p{{Cn}}\p{{Co}}\p{{Cs}}{sampled_scripts}]", all_characters)
        + regex.findall(f"[{sampled_scripts}]", all_characters)[::50]
    )
    texts = [f"a{character}1 q\u0301{character}\u0323" for character in characters]
    tokenizer, hf_tokenizer = both(path)
    expected = hf_tokenizer.encode_batch(texts, add_special_tokens=False)
    encoded = zip(texts, tokenizer.encode(pa.array(texts)).to_pylist(), expected)
    assert [ascii(text) for text, ids, encoding in encoded if ids != encoding.ids] == []


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 3)
    text = "one, two. three one! four five two? six one"
    assert both(WORDS)[0].encode(pa.array([text])).to_pylist() == [
        reference_round_trip(WORDS, text)[0]
    ]


def test_encodes_edge_case_rows_without_truncation(spark, no_documents):
    encoded_df = bpe.encode(
        make_documents_df(spark, edge_case_rows()), both(WORDS)[0], with_decoded=True
    ).drop("n_tokens")
    assert_same_rows(
        encoded_df.collect(),
        [
            (doc_id, *reference_round_trip(WORDS, text))
            for doc_id, text in edge_case_rows()
        ],
    )
    assert bpe.encode(no_documents, both(WORDS)[0]).collect() == []


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = both(BYTES)[0]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, edge_case_rows()), tokenizer), tokenizer
    )
    assert_same_rows(
        decoded_df.collect(),
        [(doc_id, text or "") for doc_id, text in edge_case_rows()],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = create_small_df(
        spark,
        [(1, None), (2, [0, None, -5, 10**6, 1])],
        "doc_id bigint, token_ids array<int>",
    )
    assert_same_rows(
        bpe.decode(encoded_df, both(WORDS)[0]).collect(), [(1, ""), (2, '! "')]
    )


def test_rejects_unsupported_options(tmp_path):
    config = json.loads(WORDS.read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unsupported"):
        bpe.Tokenizer(tmp_path / "random.json")


@pytest.mark.parametrize(
    "change", ["replacement across words", "special token of plain letters"]
)
def test_fast_paths_are_skipped_for_incompatible_tokenizers(tmp_path, change):
    config = json.loads(WORDS.read_text(encoding="utf-8"))
    if change == "replacement across words":
        normalizer = {"type": "Replace", "pattern": {"String": "w y"}, "content": ""}
        config["normalizer"]["normalizers"].append(normalizer)
    else:
        last_token = config["added_tokens"][-1]
        config["added_tokens"].append(
            last_token | {"id": last_token["id"] + 1, "content": "ewyor"}
        )
    path = tmp_path / "changed.json"
    text = "New \n York or newyork"
    path.write_text(json.dumps(config))
    assert both(path)[0].encode(pa.array([text])).to_pylist() == [
        reference_round_trip(path, text)[0]
    ]


def test_token_digests_job_hashes_ids_and_decoded_text(spark, small_folder):
    expected = []
    for row in pq.read_table(f"{small_folder}/documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(WORDS, row["text"])
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, small_folder).collect(), expected)
