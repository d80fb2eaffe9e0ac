"""Tests for preference pair formatting. All chat turns are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from slipcast.llm.preferences import ChatTemplate, format_preferences
from slipcast.sources.scratch import create_small_df


def make_conversation(conv_id, texts, step=1):
    return [
        (conv_id, step * i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


CHOSEN = [
    *make_conversation(1, ["Hi", "Hello 🚀", "2+2?", "4", "Thanks", "Welcome"]),
    *make_conversation(2, ["same", "all through"]),
    *make_conversation(3, ["only", "chosen"]),
    *make_conversation(5, ["a", "b"]) * 2,
    *[
        (6, None, "assistant", "last"),
        (6, 0, None, None),
        (6, 1, "user", "tie b"),
        (6, 1, "user", "tie a"),
    ],
    *make_conversation(7, [f"turn {i}" for i in range(40)]),
    *make_conversation(8, ["long " * 100_000, ""]),
    (None, 0, "user", "nobody's"),
]
REJECTED = [
    *make_conversation(1, ["Hi", "Hello 🚀", "2+2?", "five 🚀", "Thanks", "Welcome"]),
    *make_conversation(2, ["same", "all through"]),
    *make_conversation(4, ["only", "rejected"]),
    *make_conversation(5, ["a", "b", "c", "d"], step=10),
    *[(6, 0, None, ""), (6, 1, "user", "tie a"), (6, 2, "assistant", "tie b")],
    *make_conversation(
        7, [f"turn {i}" if i != 13 else "other" for i in range(35)], step=3
    ),
    *make_conversation(8, ["short", ""]),
]


def table(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        {name: lit("extra") for name in ("side", "page", "chosen", "count")}
    )


def get_sorted_turns(rows, conv_id):
    distinct_turns = {
        (turn is None, turn, role or "unknown", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    }
    return [(role, text) for _, _, role, text in sorted(distinct_turns)]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("page_turns", [3, 512])
def test_pairs_match_reference_with_single_or_multiple_pages(spark, page_turns):
    rows = sorted(
        format_preferences(
            table(spark, CHOSEN), table(spark, REJECTED), page_turns=page_turns
        ).collect()
    )
    assert {row.conv_id for row in rows} == set(range(1, 9))
    for conv_id in range(1, 9):
        pages = [row for row in rows if row.conv_id == conv_id]
        turns_by_side = {
            "chosen": get_sorted_turns(CHOSEN, conv_id),
            "rejected": get_sorted_turns(REJECTED, conv_id),
        }
        n_shared = [
            *(chosen == rejected for chosen, rejected in zip(*turns_by_side.values())),
            False,
        ].index(False)
        assert [page.page * page_turns for page in pages] == list(
            range(0, max(map(len, turns_by_side.values())), page_turns)
        )
        assert sum(page.n_prompt_turns for page in pages) == n_shared
        assert "".join(page.prompt for page in pages) == render_chatml(
            turns_by_side["chosen"][:n_shared]
        )
        for side, turns in turns_by_side.items():
            assert "".join(page[side] for page in pages) == render_chatml(
                turns[n_shared:]
            )
            loss_segments = [
                page[side][start:end]
                for page in pages
                for start, end in page[f"{side}_mask"]
            ]
            assert loss_segments == [
                f"{text}<|im_end|>\n"
                for role, text in turns[n_shared:]
                if role == "assistant"
            ]


def test_custom_template_uses_one_shuffle_and_no_python_udf(spark, capsys):
    input_dfs = table(spark, make_conversation(1, ["q", "yes"])), table(
        spark, make_conversation(1, ["q", "no"])
    )
    pairs_df = format_preferences(*input_dfs, ChatTemplate("[", "] ", ";"))
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow", plan)
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert pairs_df.collect() == [
        (
            1,
            0,
            1,
            "[user] q;",
            "[assistant] yes;",
            "[assistant] no;",
            [(12, 16)],
            [(12, 15)],
        )
    ]


def test_empty_inputs_return_no_pairs(spark):
    assert format_preferences(table(spark, []), table(spark, [])).collect() == []
