"""Physical plan tests for the main job's scans and shuffles, which cannot be verified from its output alone."""

import re

from slipcast.operators.joins import lookup
from slipcast.plans.features import version_features
from slipcast.sources.scratch import materialize


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_each_table_is_scanned_once_with_column_pruning(
    spark, small_folder, no_broadcasts, capsys
):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(version_features(spark, small_folder), capsys),
    )
    assert sorted(re.sub(r":\w+", "", schema) for schema in schemas) == [
        "cod_issue,time_original_estimate,timespent,priority,issuetype,cod_epic,cod_sprint",
        "cod_project",
        "cod_sprint,name",
        "cod_version,cod_project",
        "cod_version_issue,cod_version,cod_issue",
    ]


def test_unaggregated_rows_are_shuffled_only_by_issue_id(spark, small_folder, capsys):
    plan = physical_plan(version_features(spark, small_folder), capsys)
    assert [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ] == [
        "cod_issue",
        "cod_issue",
        "cod_version, cod_project, priority, issuetype, cod_epic, spark_grouping_id",
        "cod_version, cod_project, cod_epic",
    ]
    assert "Python" not in plan and "SinglePartition" not in plan


def test_small_file_with_large_arrays_is_not_broadcast(spark, capsys):
    lookup_df = materialize(
        spark.range(10).selectExpr("id AS key", "array_repeat(0, 100000) AS payload")
    )
    df = spark.range(10).selectExpr("id", "id AS key")
    assert "Broadcast" not in physical_plan(
        lookup(df, lookup_df, "key", spread_by="id"), capsys
    )
