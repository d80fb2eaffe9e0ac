"""Tests that drafting trees on the common features reduces shuffles without changing the fitted trees."""

from dataclasses import replace

import numpy as np
import pytest

from slipcast.models import boosting, drafts, passes, training_set
from slipcast.models.boosting import BoostingParams
from slipcast.models.fitting import fit_one
from slipcast.models.passes import SharedPassRunner
from slipcast.models.training_set import TrainingSet
from slipcast.operators.sampling import positive_weights
from tests.support import make_features_df

PARAMS = BoostingParams(n_estimators=3, learning_rate=0.5, max_depth=4)
N_COMMON = 3


def make_rare_features_df(spark, pull):
    """Build a DataFrame with 3 common and 60 rare features. ``pull`` is the rare features' effect size on the label."""
    rng, n_rows = np.random.default_rng(0), 1500
    matrix = rng.choice([-1, 1, 2], (n_rows, 63)) * (rng.random((n_rows, 63)) < 0.012)
    matrix[:, :N_COMMON] = rng.integers(-5, 6, (n_rows, N_COMMON))
    coefficients = np.append(np.ones(N_COMMON), pull * rng.choice([-1, 1], 60))
    return make_features_df(
        spark,
        matrix.astype(float),
        matrix @ coefficients + rng.normal(0, 0.3 * pull, n_rows) > 0,
    )


@pytest.fixture(scope="module")
def data(spark):
    with TrainingSet(make_rare_features_df(spark, pull=50), ["id"]) as cached_data:
        yield cached_data


def force_large_data_path(monkeypatch):
    monkeypatch.setattr(training_set, "MAX_DIRECT_CELLS", 0)
    monkeypatch.setattr(drafts, "MIN_ENTRIES", 0)


def count_shuffles(data, monkeypatch):
    original_add_up, shuffles = data.add_up, []
    monkeypatch.setattr(
        data, "add_up", lambda *args: shuffles.append(1) or original_add_up(*args)
    )
    return shuffles


def test_tree_with_only_common_features_needs_one_shuffle(spark, monkeypatch):
    params = replace(PARAMS, max_depth=3)
    with TrainingSet(make_rare_features_df(spark, pull=0), ["id"]) as data:
        expected = fit_one(data, params)
        shuffles = count_shuffles(data, monkeypatch)
        force_large_data_path(monkeypatch)
        assert np.array_equal(fit_one(data, params).nodes, expected.nodes)
    assert len(shuffles) == params.n_estimators


@pytest.mark.parametrize(
    "params",
    [
        replace(PARAMS, n_estimators=8, max_depth=2, learning_rate=1.0),
        replace(PARAMS, max_depth=6, reg_alpha=0.1, gamma=1.0),
        replace(PARAMS, subsample=0.7, colsample_bytree=0.5),
        replace(PARAMS, gamma=8.0),
    ],
    ids=["shallow", "deep", "sampled", "demanding"],
)
def test_rare_features_with_higher_gain_override_draft_splits(
    data, monkeypatch, params
):
    expected, (bins,) = fit_one(data, params, positive_weights).nodes, data.bins([(0,)])
    drafted_nodes = expected[
        (expected["feature"] >= 0) & (expected["node"] < 2 ** (params.max_depth - 1))
    ]
    assert set(drafted_nodes["feature"]) - set(bins.fitted)
    force_large_data_path(monkeypatch)
    assert np.array_equal(fit_one(data, params, positive_weights).nodes, expected)


def test_drafting_recovers_from_cache_eviction(spark, data, monkeypatch):
    expected = fit_one(data, PARAMS)
    original_find_splits = SharedPassRunner.find_splits

    def unpersist_and_find_splits(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_find_splits(*args)

    force_large_data_path(monkeypatch)
    monkeypatch.setattr(SharedPassRunner, "find_splits", unpersist_and_find_splits)
    monkeypatch.setattr(boosting, "REPLAYS_PER_REFRESH", 1)
    monkeypatch.setattr(passes, "VERSIONS_PER_CHECKPOINT", 2)
    assert np.array_equal(fit_one(data, PARAMS).nodes, expected.nodes)


def test_skips_drafting_when_tree_is_too_deep_to_collect_histograms(data, monkeypatch):
    force_large_data_path(monkeypatch)
    assert set(drafts.select_draft_features(data, data.weights(), 6)) >= set(
        range(N_COMMON)
    )
    assert drafts.select_draft_features(data, data.weights(), 25) is None
