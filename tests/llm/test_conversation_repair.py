"""Tests for conversation repair. All conversations are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, left, lit, transform

from slipcast.llm import conversation_repair, jobs, role_edits
from slipcast.llm.conversation_repair import ConversationRepair
from slipcast.llm.role_edits import EditCosts, plan_edits
from slipcast.sources.scratch import create_small_df
from tests.llm.conversations import (
    brute_force_min_cost_edits,
    reference_reports,
    make_random_turns,
)

SYMBOLS = ["+s", "+u", "+a", "+", "~s", "~u", "~a", "-"]
FAULTS = {
    role_edits.SOUND: None,
    role_edits.TRUNCATED: "truncated",
    role_edits.UNUSABLE: "blank",
}
CONFLICTING_COLUMNS = (
    "conv",
    "page",
    "place",
    "weight",
    "cost",
    "audit",
    "turns",
    "fault",
    "start",
    "a.b",
)


def make_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def assert_min_cost_plan(symbols, costs):
    turns = [
        (symbol[1:] or "tool", str(index), FAULTS[symbol[0]])
        for index, symbol in enumerate(symbols)
    ]
    plan = plan_edits(symbols, costs)
    repaired = [
        (role or turns[index][0], "" if index is None else str(index))
        for index, role in plan.turns
    ]
    assert (plan.cost, plan.audit, repaired) == brute_force_min_cost_edits(turns, costs)


def test_short_conversations_get_min_cost_plan_with_lexicographic_tie_break():
    for length in range(5):
        for symbols in product(SYMBOLS, repeat=length):
            assert_min_cost_plan(symbols, EditCosts())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 20)), max_size=6),
    st.just(EditCosts())
    | st.builds(EditCosts, *[st.integers(1, 6)] * 3, st.integers(0, 3)),
)
def test_matrix_exponentiation_over_runs_matches_brute_force(runs, costs):
    assert_min_cost_plan(
        [symbol for symbol, length in runs for _ in range(length)], costs
    )


def test_long_run_uses_logarithmic_number_of_transition_matrices():
    role_edits._transition_power.cache_clear()
    plan = plan_edits(["+u"] * 100_000, EditCosts())
    assert (plan.cost, plan.audit) == (150_000, "KR" * 50_000)
    assert (
        role_edits._transition_power.cache_info().currsize == (100_000).bit_length() + 1
    )


def test_repairs_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("assistant", " "),
    ]
    rows = [
        *[(1, turn, *message) for turn, message in enumerate(messages)],
        (1, 7, "user", "Bye."),
        (1, 8, "tool", "cut of"),
    ]
    (page,) = (
        ConversationRepair(make_turns_df(spark, rows), EditCosts(truncated=5))
        .pages()
        .collect()
    )
    # KKDRDKDI also costs 18, but loses the lexicographic tie-break.
    assert page[:-1] == (1, 0, 2, 1, 1, 1, 3, 18, "KKDIKDRD")
    expected_turns = [
        (0, *messages[0]),
        (1, *messages[1]),
        (None, "assistant", ""),
        (3, "user", "Hello."),
        (7, "assistant", "Bye."),
    ]
    assert list(map(tuple, page.turns)) == expected_turns


def test_edge_case_conversations_match_brute_force(spark):
    rows = [
        row
        for conv_id in [None, *range(300)]
        for row in make_random_turns(conv_id, 1 + (conv_id or 5) % 14, conv_id)
    ]
    rows += [
        (-1, 0, "user", "long " * 100_000),
        *[(-2, 0, "user", "Twice.")] * 2,
        (-3, None, None, None),
    ]
    reports = ConversationRepair(make_turns_df(spark, rows)).reports().collect()
    assert {row[0]: row[1:] for row in reports} == reference_reports(rows) and len(
        reports
    ) == 304


def test_long_conversations_are_paginated_and_repaired_across_pages(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "PAGE_BYTES", 1000)
    monkeypatch.setattr(conversation_repair, "FAN_IN", 6)
    turn_counts = {None: 40, 0: 900, **{conv_id: conv_id for conv_id in range(1, 40)}}
    rows = [
        row
        for conv_id, n_turns in turn_counts.items()
        for row in make_random_turns(conv_id, n_turns, n_turns)
    ]
    rows += [
        *[(-1, 0, "user", "Same.")] * 50,
        (-2, 0, "user", "x" * 5000),
        (-2, 1, "user", "y" * 5000 + "."),
    ]
    repair = ConversationRepair(make_turns_df(spark, rows))
    assert {row[0]: row[1:] for row in repair.reports().collect()} == reference_reports(
        rows
    )
    pages = repair.pages().collect()
    assert (
        sum(page.conv_id == 0 for page in pages) > 100
        and max(len(page.audit) for page in pages) < 20
    )


def test_empty_input_returns_empty_results(spark):
    repair = ConversationRepair(make_turns_df(spark, []))
    assert repair.pages().collect() == repair.reports().collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="cannot be free"):
        EditCosts(insert=0)


def test_repair_job_shuffles_once_and_outputs_alternating_roles(spark, medium_folder):
    pages_df = jobs.repaired_conversations(spark, medium_folder)
    assert (
        pages_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    initials = array_join(transform("turns.role", lambda role: left(role, lit(1))), "")
    assert pages_df.count() == pages_df.filter(initials.rlike("^s?(ua)+$")).count() > 0
