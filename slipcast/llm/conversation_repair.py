"""Detect defects in conversations and repair their structure with the minimum-cost edits from ``role_edits``.

A conversation of up to ``PAGE_BYTES`` is a single page, and its texts are shuffled once. Longer ones are split into
pages that are processed by different tasks. The pages' state transitions are composed in a tree to find each page's
start and end states, so the edits are identical to those for the whole conversation. Only symbols are sent to Python
for planning; the texts are edited in the JVM.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from slipcast.llm import role_edits
from slipcast.llm.blocks import make_batch_builder, materialize_blobs
from slipcast.llm.role_edits import DONE, START, EditCosts, Transition
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_running_sums
from slipcast.session import ship_package
from slipcast.sources.scratch import materialize

PAGE_BYTES = 1 << 20
# Fixed per-turn overhead on top of the role and text sizes. It bounds the number of turns per page.
TURN_BYTES = 128
# Maximum number of pages, or page groups, planned together in one tree node.
FAN_IN = 1024
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_PAIRS = ("su", "ua", "au")
DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
TURN_ORDER_COLS = ("turn", "role", "text")
PLAN_SCHEMA = "struct<cost: bigint, audit: string, turns: array<struct<place: int, role: string>>>"


class ConversationRepair:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) so that roles match ``(system? (user assistant)+)?``.

    Roles are identified by their first letter. Only a turn's first matching defect counts: *blank* if it is only
    whitespace, *duplicate* if its role and text appeared earlier, *truncated* if it does not end in ``.``, ``!`` or
    ``?``. A turn is kept (K), relabeled with the expected role (R) or deleted (D), and empty turns are inserted (I).
    Blank and duplicate turns are always deleted.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text, so a repeated row is a duplicate. A
    null role or text is treated as a single space, and rows with a null ``conv_id`` form one conversation. Texts and
    conversations may have any length. Other columns are ignored, and empty input gives empty results.
    """

    def __init__(self, turns: DataFrame, costs: EditCosts = EditCosts()):
        ship_package(turns.sparkSession)
        role, text = (coalesce(name, lit(" ")) for name in ("role", "text"))
        rows = turns.select(
            struct("conv_id").alias("conv"),
            col("turn").cast("bigint"),
            role.alias("role"),
            text.alias("text"),
            (octet_length(text).cast("bigint") + octet_length(role) + TURN_BYTES).alias(
                "weight"
            ),
        )
        conv_sizes = rows.groupBy("conv").agg(F.sum("weight").alias("n_bytes"))
        long_convs = materialize(conv_sizes.where(col("n_bytes") > PAGE_BYTES))
        self._paged: list[DataFrame] = []
        if max_bytes := long_convs.agg(F.max("n_bytes")).first()[0]:
            rows, long_conv_rows = (
                lookup(rows, long_convs, "conv", how, spread_by=TURN_ORDER_COLS)
                for how in ("anti", "semi")
            )
            pages = materialize_blobs(
                _build_pages(_index_turns_distributed(long_conv_rows))
            )
            self._paged.append(
                _repair_pages(
                    _with_boundary_states(
                        pages, costs, math.ceil(max_bytes / PAGE_BYTES)
                    ),
                    costs,
                )
            )
        single_pages = _build_pages(_index_turns_single_task(rows)).withColumns(
            {"start": lit(START), "end": lit(DONE)}
        )
        self._whole = _repair_pages(single_pages, costs)

    def pages(self) -> DataFrame:
        """Return one row per ``conv_id`` and ``page`` with its ``COUNT_COLS``, ``audit`` and repaired ``turns``.

        Page numbers increase within a conversation. ``gaps`` counts missing turn numbers, and ``illegal`` counts turns
        whose role cannot follow the previous one. ``audit`` lists the edit codes in order. Each repaired turn has its
        ``turn`` number (null if inserted), role and text.
        """
        return union_all([self._whole, *self._paged])

    def reports(self) -> DataFrame:
        """Return one row per conversation with its ``COUNT_COLS``, ``audit`` and ``repaired_sha256``.

        The digest covers the repaired ``role:text`` lines and must be computed sequentially, so the pages of a long
        conversation stream through a single task, which buffers only the audit. ``pages`` has no such step.
        """
        lines = transform(
            "turns", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        rendered = array_join(lines, "\n")
        single_page_reports = self._whole.select(
            "conv_id",
            *COUNT_COLS,
            "audit",
            sha2(rendered, 256).alias("repaired_sha256"),
        )
        build_batch = make_batch_builder(single_page_reports.schema)

        def build_reports(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages = (page for batch in batches for page in batch.to_pylist())
            for conv_id, conv_pages in groupby(pages, itemgetter("conv_id")):
                yield build_batch(
                    [[value] for value in (conv_id, *_aggregate_pages(conv_pages))]
                )

        multi_page_reports = (
            pages.select(
                "conv_id",
                "page",
                *COUNT_COLS,
                "audit",
                rendered.cast("binary").alias("rendered"),
            )
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "page")
            .mapInArrow(
                build_reports,
                ", ".join(
                    f"{name} {data_type}"
                    for name, data_type in single_page_reports.dtypes
                ),
            )
            for pages in self._paged
        )
        return union_all([single_page_reports, *multi_page_reports])


def _aggregate_pages(pages: Iterable[dict]) -> list:
    counts, audits, digest, separator = [0] * len(COUNT_COLS), [], hashlib.sha256(), b""
    for page in pages:
        counts = [total + page[name] for total, name in zip(counts, COUNT_COLS)]
        audits.append(page["audit"])
        if page["rendered"]:
            digest.update(separator + page["rendered"])
            separator = b"\n"
    return [*counts, "".join(audits), digest.hexdigest()]


def _turn_summary() -> Column:
    """Return a struct of the turn number and role initial, which are needed to validate the next turn."""
    return struct("turn", left("role", lit(1)).alias("initial"))


def _index_turns_single_task(rows: DataFrame) -> DataFrame:
    """Add each turn's ``page``, position (``place``), ``previous`` turn summary and ``is_repeat`` duplicate flag."""
    conv_window = Window.partitionBy("conv").orderBy(*TURN_ORDER_COLS)
    indexed = rows.withColumns(
        {
            "place": row_number().over(conv_window),
            "previous": lag(_turn_summary()).over(conv_window),
        }
    )
    occurrence = row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("place")
    )
    return indexed.withColumns(
        {"page": lit(0).cast("bigint"), "is_repeat": occurrence > 1}
    )


def _index_turns_distributed(rows: DataFrame) -> DataFrame:
    """Index turns in conversations of any size. A unique tiebreaker lets even identical rows span partitions."""
    rows = materialize(
        rows.withColumns({"count": lit(1), "serial": monotonically_increasing_id()})
    )
    indexed = materialize(
        with_running_sums(
            rows, ["conv"], [*TURN_ORDER_COLS, "serial"], ["count", "weight"]
        ).selectExpr(
            "conv",
            *TURN_ORDER_COLS,
            "running_count AS place",
            f"(running_weight - weight) div {PAGE_BYTES} AS page",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    first_occurrences = indexed.groupBy("conv", "role", "digest").agg(
        F.min("place").alias("place")
    )
    previous_turns = indexed.select(
        "conv", (col("place") + 1).alias("place"), _turn_summary().alias("previous")
    )
    join_keys = ["conv", "place"]
    return (
        indexed.join(
            first_occurrences.select(*join_keys, lit(False).alias("is_repeat")),
            join_keys,
            "left",
        )
        .join(previous_turns, join_keys, "left")
        .fillna(True, "is_repeat")
    )


def _build_pages(indexed_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per page with its defect counts, ``turns`` and their ``symbols``."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    initial = left("role", lit(1))
    first_defect = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    defect = col("fault")
    known_initial = when(initial.isin("s", "u", "a"), initial).otherwise("")
    symbol = (
        when(defect.isNull(), concat(lit(role_edits.SOUND), known_initial))
        .when(defect == "truncated", concat(lit(role_edits.TRUNCATED), known_initial))
        .otherwise(role_edits.UNUSABLE)
    )
    pages = (
        indexed_turns.withColumn("fault", first_defect)
        .groupBy("conv", "page")
        .agg(
            F.sum(greatest(col("turn") - col("previous.turn") - 1, lit(0))).alias(
                "gaps"
            ),
            *[count_if(defect == name).alias(name) for name in DEFECT_TYPES],
            count_if(
                ~concat("previous.initial", initial).isin(*VALID_ROLE_PAIRS)
            ).alias("illegal"),
            sort_array(
                collect_list(struct("place", symbol.alias("symbol"), *TURN_ORDER_COLS))
            ).alias("turns"),
        )
    )
    return pages.withColumn("symbols", array_join("turns.symbol", " "))


def _with_boundary_states(
    pages: DataFrame, costs: EditCosts, max_pages: int
) -> DataFrame:
    """Add each page's ``start`` and ``end`` states on its conversation's minimum-cost path."""
    transition_udf = _memoized_arrow_udf(
        lambda symbols: _serialize_transition(
            role_edits.compute_transition(symbols.split(), costs)
        ),
        "string",
    )
    states = _compute_boundary_states(
        pages.select("conv", "page", transition_udf("symbols").alias("transition")),
        costs,
        max_pages,
    )
    return pages.join(states.hint("merge"), ["conv", "page"])


def _compute_boundary_states(
    pages: DataFrame, costs: EditCosts, max_pages: int
) -> DataFrame:
    """Compute boundary states per group of pages. With several groups, recurse first, treating each group as a page."""

    def find_state_pairs(
        transitions: str, start: int, end: int
    ) -> list[tuple[int, int]]:
        return list(
            pairwise(
                role_edits.find_boundary_states(
                    _deserialize_transitions(transitions), costs, start, end
                )
            )
        )

    members = sort_array(collect_list(struct("page", "transition"))).alias("members")
    groups = materialize(
        pages.groupBy("conv", expr(f"page div {FAN_IN}").alias("page")).agg(members)
    )
    transitions = array_join("members.transition", "\n")
    if max_pages <= FAN_IN:
        groups = groups.withColumns({"start": lit(START), "end": lit(DONE)})
    else:
        compose_udf = _memoized_arrow_udf(
            lambda lines: _serialize_transition(
                role_edits.compose_transitions(_deserialize_transitions(lines))
            ),
            "string",
        )
        parent_pages = groups.select(
            "conv", "page", compose_udf(transitions).alias("transition")
        )
        groups = groups.join(
            _compute_boundary_states(
                parent_pages, costs, math.ceil(max_pages / FAN_IN)
            ).hint("merge"),
            ["conv", "page"],
        )
    states = _memoized_arrow_udf(
        find_state_pairs, "array<struct<start: int, end: int>>"
    )(transitions, "start", "end")
    exploded = groups.withColumn("states", states).select(
        "conv", inline(arrays_zip("members", "states"))
    )
    return exploded.select("conv", "members.page", "states.*")


def _serialize_transition(transition: Transition) -> str:
    return json.dumps(
        [[(end, cost) for end, (cost, _) in row.items()] for row in transition]
    )


def _deserialize_transitions(lines: str) -> list[Transition]:
    return [
        [{end: (cost, None) for end, cost in row} for row in json.loads(line)]
        for line in lines.splitlines()
    ]


def _repair_pages(pages: DataFrame, costs: EditCosts) -> DataFrame:
    plan_udf = _memoized_arrow_udf(
        lambda symbols, *states: tuple(
            role_edits.plan_edits(symbols.split(), costs, *states)
        ),
        PLAN_SCHEMA,
    )

    def apply_edit(step: Column) -> Column:
        source = get("turns", step["place"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    planned = pages.withColumn("plan", plan_udf("symbols", "start", "end"))
    repaired_turns = transform("plan.turns", apply_edit)
    return planned.select(
        "conv.conv_id",
        "page",
        *COUNT_COLS[:-1],
        "plan.cost",
        "plan.audit",
        repaired_turns.alias("turns"),
    )


def _memoized_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` once per distinct row in a batch, as most conversations share a shape."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        record_to_index: dict[tuple, int] = {}
        indices = [
            record_to_index.setdefault(record, len(record_to_index))
            for record in zip(*(column.to_pylist() for column in columns))
        ]
        return pa.array([func(*record) for record in record_to_index], arrow_type).take(
            pa.array(indices, pa.int32())
        )

    return arrow_udf(apply, data_type)
