"""Tests that the feature build limits shuffling and sorting on large tables without changing the results."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from slipcast.operators import linking
from slipcast.operators.features import aggregate_by_category
from slipcast.session import session_settings
from slipcast.sources.scratch import materialize, create_small_df
from tests.support import assert_same_rows

N_RELEASES = 6000


@pytest.mark.parametrize(
    ("step", "is_shuffled"),
    [(3, False), (10**9 + 7, True)],
    ids=["close ids", "scattered ids"],
)
def test_links_are_shuffled_by_release_only_if_ids_cannot_be_packed(
    spark, capsys, step, is_shuffled
):
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-step * N_RELEASES // 2, step * N_RELEASES // 2, step),
    ]
    version_rows = [
        (version, (1, 2, None)[i % 3]) for i, version in enumerate([*ids, *ids[1:50]])
    ]
    link_rows = [
        (i, version, -i) for i, version in enumerate([*ids, *range(-200, 200)])
    ]
    versions_df = materialize(
        create_small_df(spark, version_rows, "cod_version bigint, cod_project bigint")
    )
    links_df = materialize(
        create_small_df(
            spark,
            link_rows,
            "cod_version_issue bigint, cod_version bigint, cod_issue bigint",
        )
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        valid_links_df = linking.filter_valid_links(
            links_df, versions_df, create_small_df(spark, [(1,)], "cod_project bigint")
        )
        valid_links_df.explain()
        actual = (
            valid_links_df.groupBy("cod_issue")
            .agg(*linking.first_link_aggregates())
            .collect()
        )

    valid_ids = set(ids) - {None}
    owned_ids = {version for version, project in version_rows if project == 1}
    expected = [
        (issue, link, version, version in owned_ids)
        for link, version, issue in link_rows
        if version in valid_ids
    ]
    assert valid_links_df.columns == [
        "cod_version",
        "cod_version_issue",
        "cod_issue",
        "owned",
    ]
    assert_same_rows(actual, expected)
    assert (
        bool(re.search(r"hashpartitioning\(cod_version#", capsys.readouterr().out))
        == is_shuffled
    )


def test_category_aggregates_are_written_in_sorted_runs_by_release(spark, tmp_path):
    facts_df = spark.range(3000).selectExpr(
        "id * 7919 % 500 AS cod_version",
        "id % 2 AS cod_project",
        "string(id % 3) AS priority",
        "string(id % 7) AS issuetype",
        "id % 11 AS cod_epic",
        "1L AS time_original_estimate",
        "2L AS timespent",
    )
    aggregate_by_category(facts_df).write.parquet(str(tmp_path / "tallies"))
    versions_per_file = [
        pq.read_table(path)["cod_version"].to_pylist()
        for path in tmp_path.glob("tallies/*.parquet")
    ]
    assert set().union(*versions_per_file) == set(range(500))
    # Hash aggregation uses two hash maps, each of which emits one sorted run.
    assert (
        max(np.count_nonzero(np.diff(versions) < 0) for versions in versions_per_file)
        <= 1
    )
