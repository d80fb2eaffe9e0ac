"""Format chosen/rejected conversation pairs for preference training, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_running_sums
from slipcast.sources.scratch import materialize

SIDES = ("chosen", "rejected")
TURN_ORDER_COLS = ("turn", "role", "text")
TURNS_PER_PAGE = 512
MAX_TURN_INDEX = 2**63 - 1
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role + role + after_role + text + after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns,
            lambda turn: concat(self.header(turn), turn.text, lit(self.after_text)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of ``render(turns)``: each ``trained_role`` text plus its end-of-turn marker."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.end + length(self.header(turn))
            end = start + length(turn.text) + len(self.after_text)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct(end.alias("end"), spans.alias("spans"))

        initial = struct(lit(0).alias("end"), array().cast(SPANS_SCHEMA).alias("spans"))
        return aggregate(turns, initial, add_turn).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions.

    Both inputs have the columns ``conv_id``, ``turn``, ``role`` and ``text``. The longest common prefix of turns, by
    role and text, is rendered once as ``prompt``. The remaining turns are rendered as ``chosen`` and ``rejected``, each
    with a loss mask of spans in zero-based code point offsets. A side that is missing or has no remaining turns gets
    an empty completion.

    Each pair produces one row with ``page`` 0, unless a side has more than ``page_turns`` turns. Longer pairs produce
    one row per ``page_turns`` turns, so no task holds a whole conversation. Concatenating the pages gives the full
    prompt and completions.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are removed. A null role becomes
    "unknown", a null text becomes empty, and rows with a null ``conv_id`` are dropped. Other columns are ignored,
    texts are never truncated, and two empty inputs give an empty result.
    """
    turns = union_all(
        _normalize_turns(df, side) for df, side in zip((chosen, rejected), SIDES)
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > page_turns).select("conv_id").distinct()
    )
    pages = _build_pages(
        lookup(turns, long_ids, "conv_id", "anti", spread_by=TURN_ORDER_COLS), lit(0)
    )
    if not long_ids.isEmpty():
        pages = pages.union(
            _paginate_long_conversations(
                lookup(turns, long_ids, "conv_id", "semi", spread_by=TURN_ORDER_COLS),
                page_turns,
            )
        )
    n_shared = col("n_shared")
    completions = {side: F.slice(side, n_shared + 1, size(side)) for side in SIDES}
    return pages.select(
        "conv_id",
        "page",
        n_shared.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *[
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ],
        *[
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )


def _normalize_turns(df: DataFrame, side: str) -> DataFrame:
    return df.dropna(subset="conv_id").select(
        "conv_id",
        lit(side).alias("side"),
        coalesce("turn", lit(MAX_TURN_INDEX)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _build_pages(turns: DataFrame, page: Column) -> DataFrame:
    """Collect each page's sorted turns for both sides, with the length of their common prefix as ``n_shared``."""
    turn = struct(*TURN_ORDER_COLS)
    turns_by_side = [
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in SIDES
    ]
    pages = turns.groupBy("conv_id", page.cast("bigint").alias("page")).agg(
        *turns_by_side
    )
    is_same = zip_with(
        *SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & (left.text == right.text),
    )
    return pages.withColumn(
        "n_shared",
        (array_position(array_append(is_same, False), False) - 1).cast("int"),
    )


def _paginate_long_conversations(turns: DataFrame, page_turns: int) -> DataFrame:
    """Paginate conversations too long for one task. Pages after the first divergent page have no shared turns."""
    numbered = with_running_sums(
        turns.distinct().withColumn("turns", lit(1)),
        ["conv_id", "side"],
        TURN_ORDER_COLS,
        ["turns"],
    )
    pages = materialize(
        _build_pages(numbered, floor((col("running_turns") - 1) / page_turns))
    )
    is_divergent = col("n_shared") < greatest(*map(size, SIDES))
    first_divergence = (
        pages.filter(is_divergent).groupBy("conv_id").agg(F.min("page").alias("fork"))
    )
    n_shared = when(col("page") > col("fork"), 0).otherwise(col("n_shared"))
    return (
        lookup(pages, first_divergence, "conv_id", "left", spread_by="page")
        .withColumn("n_shared", n_shared)
        .drop("fork")
    )
