import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from slipcast.operators import linking
from slipcast.operators.joins import hot_key_shares, lookup
from slipcast.operators.ranking import with_row_number, with_running_sums
from slipcast.session import session_settings
from slipcast.sources.scratch import create_small_df
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def all_partitions_kept(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7, a third a null key, and the rest unique keys."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcasts, skewed, how):
    lookup_df = spark.range(5000).selectExpr("int(id div 2) AS key", "id AS payload")
    salted_df = lookup(skewed, lookup_df, "key", how, spread_by="id")
    assert_same_rows(salted_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, no_broadcasts, skewed
):
    joined_df = lookup(
        skewed, spark.range(5000).toDF("key"), "key", "left", spread_by="id"
    )
    sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * 9000 / 8


def test_hot_key_shares_are_measured_and_unique_keys_are_not_salted(
    spark, no_broadcasts, skewed
):
    assert hot_key_shares(skewed.select("key")) == {
        7: pytest.approx(1 / 3),
        None: pytest.approx(1 / 3),
    }
    unique_keys_df = spark.range(300_000).selectExpr("id", "id AS key")
    joined_df = lookup(
        unique_keys_df, spark.range(5000).toDF("key"), "key", spread_by="id"
    )
    assert "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_hot_key_detection_does_not_recompute_upstream_join(
    spark, no_broadcasts, skewed
):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    joined_df = skewed.join(spark.range(9000), "id").mapInArrow(
        count_rows, skewed.schema
    )
    assert (
        lookup(
            joined_df, spark.range(5000).toDF("key"), "key", "left", spread_by="id"
        ).count()
        == 9000
    )
    assert n_computed.value == 9000


def test_row_numbers_are_consecutive_across_partitions(skewed):
    order_by = [desc("key"), col("id")]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.orderBy(*order_by)) + 4
    )
    assert_same_rows(
        with_row_number(skewed, order_by, "place", start=5).collect(),
        expected_df.collect(),
    )


def test_running_sums_accumulate_across_partitions(skewed):
    df = skewed.fillna(-1).withColumn("amount", col("id") % 11 - 5)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id", F.sum("amount").over(window.orderBy("id")), F.sum("amount").over(window)
    )
    actual_df = with_running_sums(df, ["key"], ["id"], ["amount"]).select(
        "id", "running_amount", "total_amount"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("inline_limit", [0, 500])
@pytest.mark.parametrize("extra_keys", [[], [""]])
def test_project_keys_match_as_literal_substrings_with_or_without_inlining(
    spark, monkeypatch, inline_limit, extra_keys
):
    monkeypatch.setattr(linking, "MAX_INLINE_PROJECTS", inline_limit)
    keys = dict(
        enumerate(
            [
                "APPX",
                "APP",
                "APP",
                "A_P",
                "A.P",
                "%",
                "\\",
                '"',
                "🚀",
                "é",
                " ",
                None,
                *extra_keys,
            ]
        )
    )
    names = dict(
        enumerate(
            [None, "", "APP", "APPX APP", "app", "AxP", 'a\\b "c"', "go🚀", "é", "é%"]
        )
    )
    projects_df = create_small_df(spark, keys.items(), "cod_project bigint, key string")
    sprints_df = create_small_df(spark, names.items(), "cod_sprint bigint, name string")

    matches = [
        (sprint, name, project, key)
        for sprint, name in names.items()
        for project, key in keys.items()
        if None not in (name, key) and key in name
    ]
    min_project_ids = [
        (sprint, min((row[2] for row in matches if row[0] == sprint), default=None))
        for sprint in names
    ]
    assert_same_rows(
        linking.match_sprints_to_projects(sprints_df, projects_df).collect(), matches
    )
    assert_same_rows(
        linking.resolve_sprint_projects(sprints_df, projects_df).collect(),
        min_project_ids,
    )
