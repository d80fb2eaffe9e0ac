"""Tests for paginated child lists: edge-case rows and the amount of data collected per task."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from slipcast.operators import relations
from slipcast.session import session_settings
from slipcast.sources.scratch import create_small_df
from tests.support import assert_same_rows


def make_parents_with_two_children(spark, n_parents):
    return {
        "twins": (
            spark.range(n_parents),
            spark.range(2 * n_parents).selectExpr("id div 2", "id"),
        )
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_nulls_duplicates_orphans_and_empty_relations(spark, broadcast_limit):
    def make_relation(parents, children):
        pairs = [(parent, child) for parent, ids in children.items() for child in ids]
        return create_small_df(spark, zip(parents), "id bigint"), create_small_df(
            spark, pairs, "parent bigint, child bigint"
        )

    children = {
        1: [5, 4, 4, 4, 3, None],
        2: [9, 8, 7],
        3: [6, 6],
        4: [None],
        8: [1],
        9: range(7),
        None: range(7),
    }
    relations_by_name = {
        "odd": make_relation([1, 1, 2, 2, 3, 4, 5, None, None], children),
        "other": make_relation([1, 9], {1: [2], 9: range(4)}),
        "empty": make_relation([], {}),
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        pages = relations.paginate_children(relations_by_name, page_size=3).collect()
    expected = [
        ("odd", 1, 0, 5, [3, 4, 4]),
        ("odd", 1, 1, 5, [4, 5]),
        ("odd", 2, 0, 3, [7, 8, 9]),
        ("odd", 3, 0, 2, [6, 6]),
        ("odd", 4, 0, 0, []),
        ("odd", 5, 0, 0, []),
        ("odd", None, 0, 0, []),
        ("other", 1, 0, 1, [2]),
        ("other", 9, 0, 4, [0, 1, 2]),
        ("other", 9, 1, 4, [3]),
    ]
    assert_same_rows(pages, expected)


def test_no_partial_collect_list_before_shuffle(spark, capsys):
    relations.paginate_children(make_parents_with_two_children(spark, 10)).explain()
    plan_nodes = re.findall(
        r"\bExchange|\bcollect_list|partial_collect_list", capsys.readouterr().out
    )
    assert [
        parent
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if node == "partial_collect_list"
    ] == ["collect_list"] * 2


def test_partition_count_scales_with_input_and_size_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(relations, "MEMBERS_PER_TASK", 600)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    pages_df = relations.paginate_children(
        make_parents_with_two_children(spark, 200 * n_tasks)
    )
    partition_sizes = [
        size for _, size in pages_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == n_tasks and max(partition_sizes) < 1.5 * 200


def test_joined_relation_is_computed_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    pairs_df = spark.range(50).selectExpr("id % 2 AS parent", "id")
    joined_df = (
        pairs_df.join(spark.range(50), "id")
        .select(*pairs_df.columns)
        .mapInArrow(count_rows, pairs_df.schema)
    )
    assert (
        len(
            relations.paginate_children(
                {"halves": (spark.range(2), joined_df)}, page_size=10
            ).collect()
        )
        == 6
    )
    assert n_computed.value == 50
