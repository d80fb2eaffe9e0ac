import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slipcast.operators import sampling
from slipcast.plans import sampling as jobs


def make_labelled_df(spark, n_on_time, n_late):
    return spark.range(n_on_time + n_late).selectExpr(
        "id", f"int(id >= {n_on_time}) AS label"
    )


@given(st.integers(2, 10**12), st.integers(2, 10**12))
def test_quotas_sum_to_test_size_and_are_proportional(n_on_time, n_late):
    quotas = sampling.allocate_test_quotas({0: n_on_time, 1: n_late})
    n_rows = n_on_time + n_late
    n_test = -(-3 * n_rows // 10)
    assert sum(quotas.values()) == n_test
    assert 2 * abs(quotas[1] * n_rows - n_test * n_late) <= n_rows


def test_quota_ties_favor_on_time_class():
    assert sampling.allocate_test_quotas({0: 5, 1: 5}) == {0: 2, 1: 1}


@pytest.mark.parametrize(
    ("counts", "quotas"), [((99, 47), (30, 14)), ((10, 0), (3, 0)), ((2, 50), (1, 15))]
)
def test_split_meets_quotas(spark, counts, quotas):
    split = sampling.stratified_split(
        make_labelled_df(spark, *counts), ["id"]
    ).collect()
    assert len(split) == sum(counts)
    assert Counter(row.label for row in split if row.subset == "test") == Counter(
        dict(enumerate(quotas))
    )
    assert all(row.test_quota == quotas[row.label] for row in split)


def test_large_split_is_exact_uniform_and_independent_of_partitioning(spark):
    input_df = make_labelled_df(spark, 70_000, 30_001)

    def get_test_ids(df, seed=42):
        split_df = sampling.stratified_split(df, ["id"], seed=seed)
        return {row.id for row in split_df.filter("subset = 'test'").collect()}

    test_ids = get_test_ids(input_df)
    assert len(test_ids) == 30_001
    assert np.bincount([n // 10_000 for n in test_ids])[:10] == pytest.approx(
        3000, rel=0.06
    )
    assert get_test_ids(input_df.repartition(5)) == test_ids
    assert get_test_ids(input_df, seed=1) != test_ids


def test_split_rejects_class_with_single_row(spark):
    with pytest.raises(ValueError, match="one row"):
        sampling.stratified_split(make_labelled_df(spark, 9, 1), ["id"])


def test_fold_sizes_per_class_differ_by_at_most_one(spark):
    folds = sampling.stratified_folds(make_labelled_df(spark, 69, 3), ["id"]).collect()
    sizes = Counter((row.label, row.class_rows, row.fold) for row in folds)
    assert [sizes[0, 69, fold] for fold in range(5)] == [14, 14, 14, 14, 13]
    assert [sizes[1, 3, fold] for fold in range(5)] == [1, 1, 1, 0, 0]


def test_split_and_folds_cover_same_feature_rows(spark, small_folder):
    split = jobs.stratified_split(spark, small_folder).collect()
    folds_df = jobs.stratified_folds(spark, small_folder)
    assert sorted(row[:3] for row in split) == sorted(
        row[:3] for row in folds_df.collect()
    )
    assert sum(row.subset == "test" for row in split) == math.ceil(0.3 * len(split))


@pytest.mark.parametrize(
    "job",
    [jobs.stratified_split, jobs.stratified_folds, jobs.minority_neighbors, jobs.smote],
)
def test_empty_tables_produce_empty_result(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []
