"""Tests that training passes limit data transfer and memory use without changing the fitted trees."""

import pickle
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from slipcast.functions import sparse
from slipcast.models import boosting, histograms, passes, training_set
from slipcast.models.bins import BIN_BITS, DEFAULT_BIN_EDGES, Bins
from slipcast.models.boosting import BoostingParams
from slipcast.models.fitting import fit_one, fit_dataframe
from slipcast.models.forest import ForestParams
from slipcast.models.histograms import Histogram, Sample, histogram
from slipcast.models.passes import TreeGroup, SharedPassRunner
from slipcast.models.training_set import TrainingSet
from slipcast.models.trees import SplitRule, find_all_leaves, create_roots
from tests.support import make_features_df, make_classification_data

PARAMS = BoostingParams(n_estimators=3, learning_rate=0.3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(spark, *make_classification_data(400, seed=1))


@pytest.fixture(scope="module")
def booster(rows):
    return fit_dataframe(rows, ["id"], PARAMS)


def test_each_partition_emits_one_histogram_regardless_of_block_count(
    rows, booster, monkeypatch
):
    original_choose = TreeGroup.choose
    histogram_counts = set()
    monkeypatch.setattr(
        TreeGroup,
        "choose",
        lambda *args: histogram_counts.add(len(args[1])) or original_choose(*args),
    )
    monkeypatch.setattr(training_set, "BLOCK_ROWS", 15)
    with TrainingSet(rows, ["id"]) as data:
        assert np.array_equal(fit_one(data, PARAMS).nodes, booster.nodes)
        assert data.blocks.count() > 20 and histogram_counts == {data.n_partitions}


@pytest.mark.parametrize("n_dense", [0, 3, 1000])
def test_binned_rows_reach_correct_leaves_regardless_of_dense_table_limit(
    rows, monkeypatch, n_dense
):
    nodes, (matrix, _) = fit_dataframe(
        rows, ["id"], ForestParams(4, max_depth=6)
    ).nodes, make_classification_data(300, seed=2)
    positions = {
        node_key: i for i, node_key in enumerate(nodes[["tree", "node"]].tolist())
    }

    def find_leaf(tree, values, node=1):
        feature, threshold = nodes[["feature", "threshold"]][
            positions[tree, node]
        ].tolist()
        return (
            positions[tree, node]
            if feature < 0
            else find_leaf(tree, values, 2 * node + (values[feature] > threshold))
        )

    monkeypatch.setattr(sparse, "MAX_DENSE_CELLS", n_dense * len(matrix))
    binned = Bins({}).apply(
        sparse.SparseColumns(len(matrix), *matrix.T.nonzero(), matrix.T[matrix.T != 0])
    )
    expected = [
        [
            find_leaf(tree, values)
            for values in DEFAULT_BIN_EDGES[DEFAULT_BIN_EDGES.searchsorted(matrix)]
        ]
        for tree in range(4)
    ]
    assert find_all_leaves(nodes, binned).tolist() == expected


def test_sharded_pass_for_small_booster_runs_one_job_with_two_stages(
    spark, rows, booster, monkeypatch
):
    monkeypatch.setattr(training_set, "FEATURES_PER_SHARD", 9)
    sc = spark.sparkContext
    status_tracker = spark.sparkContext.statusTracker()
    with TrainingSet(rows, ["id"]) as data:
        data.bins([(0,)])
        sc.setLocalProperty("spark.jobGroup.id", "sharded passes")
        try:
            assert np.array_equal(fit_one(data, PARAMS).nodes, booster.nodes)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    n_stages = [
        len(status_tracker.getJobInfo(job).stageIds)
        for job in status_tracker.getJobIdsForGroup("sharded passes")
    ]
    assert n_stages == [2] * PARAMS.n_estimators * PARAMS.max_depth


def test_sharded_histogram_subtraction_yields_same_trees_after_cache_eviction(
    spark, rows, booster, monkeypatch
):
    original_find_splits = SharedPassRunner.find_splits

    def unpersist_and_find_splits(self, tree_groups):
        assert all(group.subtracts for group in tree_groups)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_find_splits(self, tree_groups)

    monkeypatch.setattr(SharedPassRunner, "find_splits", unpersist_and_find_splits)
    monkeypatch.setattr(boosting, "REPLAYS_PER_REFRESH", 1)
    monkeypatch.setattr(passes, "VERSIONS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(passes, "MAX_COLLECTED_SPLITS", 5)
    monkeypatch.setattr(training_set, "FEATURES_PER_SHARD", 9)
    monkeypatch.setattr(training_set, "MIN_TASK_ENTRIES", 1)
    assert np.array_equal(fit_dataframe(rows, ["id"], PARAMS).nodes, booster.nodes)


def test_partitioning_colocates_project_epics_and_splits_large_projects(
    spark, monkeypatch
):
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 1000)
    keys_df = spark.range(8000).selectExpr(
        "id AS cod_version", "if(id < 4000, 0, 1 + id % 40) AS cod_project"
    )
    df = keys_df.selectExpr(
        "*", "int(cod_version % 3 = 0) AS label", "map(cod_project, 1D) AS features"
    )
    with TrainingSet(df, ["cod_version", "cod_project"]) as data:
        blocks = data.blocks.collect()
    assert sum(len(set(block.columns.features)) for block in blocks) < 41 + len(blocks)
    assert sum(block.columns.n_rows for block in blocks) == 8000
    assert max(block.columns.n_rows for block in blocks) < 2000


def test_histogram_serializes_losslessly_at_about_half_size():
    sums = (
        np.random.default_rng(0).integers(-(2**26), 2**26, (5000, 2))
        @ [1, 1j]
        * boosting.GRADIENT_RESOLUTION
    )
    sums[:3] = 1e12 + 0.1j, -128 + 128j, 1e-30
    original = Histogram(
        sums[:1], np.append(np.arange(4999) * 4099, 2**62 + 1), sums, 20
    )
    deserialized = pickle.loads(pickle.dumps(original))
    assert all(np.array_equal(*fields) for fields in zip(original, deserialized))
    assert len(pickle.dumps(original)) < 0.55 * (
        original.keys.nbytes + original.sums.nbytes
    )


def test_multi_tree_histogram_has_bounded_peak_memory():
    matrix = np.random.default_rng(0).integers(1, 9, (20, 10_000)).astype(float)
    n_trees = 10
    binned = Bins({}).apply(
        sparse.SparseColumns(10_000, *matrix.nonzero(), matrix.ravel())
    )
    trees, rows = np.indices((n_trees, 10_000)).reshape(2, -1)
    sample = Sample(rows, trees, np.full(len(rows), 1j))
    rule = SplitRule(5, 1, 0.2, seed=0, per_node=True)
    tracemalloc.start()
    hist = histogram(
        binned, sample, create_roots(range(n_trees)), np.ones(n_trees, bool), rule, 5
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(sparse.sum_by_key(hist.keys >> BIN_BITS, hist.sums)[1]) == {10_000j}
    assert peak_bytes < 32 * n_trees * matrix.size


@pytest.mark.parametrize("n_table_cells", [0, 2**21], ids=["sorted", "dense"])
@pytest.mark.parametrize(
    "n_slice_entries", [1, 2**16], ids=["tree by tree", "trees together"]
)
def test_rare_features_are_aggregated_exactly_without_widening_dense_table(
    monkeypatch, n_table_cells, n_slice_entries
):
    rng, n_rows = np.random.default_rng(0), 2000
    matrix = rng.choice([-1, 1, 2], (n_rows, 300)) * (rng.random((n_rows, 300)) < 0.004)
    matrix[:, [0, 150]] = rng.choice([0, 1, 2], (n_rows, 2))
    binned = Bins({}).apply(
        sparse.SparseColumns(
            n_rows, *matrix.T.nonzero(), matrix.T[matrix.T != 0].astype(float)
        )
    )
    assert len(binned.codes) == 4

    nodes = create_roots([0, 0, 0, 1, 2, 2, 2])
    nodes["node"], nodes["feature"][[0, 4]] = [1, 2, 3, 1, 1, 2, 3], 0
    trees, rows = (rng.random((3, n_rows)) < 0.7).nonzero()
    leaves = np.array([[1, 2], [3, 3], [5, 6]])[trees, rows % 2]
    sample = Sample(rows, leaves, rng.integers(-9, 9, len(rows)) + 1j)
    expected = {}
    for row, leaf, grad_hess in zip(*sample):
        for feature in matrix[row].nonzero()[0]:
            key = (leaf << 9 | feature) << BIN_BITS | DEFAULT_BIN_EDGES.searchsorted(
                matrix[row, feature]
            )
            expected[key] = expected.get(key, 0) + grad_hess

    monkeypatch.setattr(histograms, "MAX_TABLE_CELLS", n_table_cells)
    monkeypatch.setattr(histograms, "RARE_ENTRIES_PER_SLICE", n_slice_entries)
    hist = histogram(binned, sample, nodes, nodes["feature"] < 0, PARAMS.rule, 9)
    assert list(zip(hist.keys, hist.sums)) == sorted(expected.items())


def test_parent_histogram_is_retained_only_if_children_are_split_candidates():
    values = np.repeat([1.0, 2.0], 10)
    bins = Bins({})
    nodes = create_roots(range(3))
    binned = bins.apply(
        sparse.SparseColumns(20, np.zeros(20, int), np.arange(20), values)
    )
    trees, rows = np.indices((3, 20)).reshape(2, -1)
    rule = SplitRule(np.array([1, 2, 2]), 1, 1.0, seed=0, gamma=np.array([0, 0, 1000]))
    hist = histogram(
        binned, Sample(rows, trees, values[rows] + 1j), nodes, np.ones(3, bool), rule, 1
    )
    (_, splits), retained = TreeGroup(0, nodes, rule, None, subtracts=True).choose(
        [hist], None, bins
    )
    assert splits["position"].tolist() == [0, 1] and retained.summed.node_sizes(
        3
    ).tolist() == [0, 2, 0]


def test_pass_reads_blocks_cached_deserialized_in_memory_and_on_disk(rows, monkeypatch):
    original_pieces = TrainingSet.pieces
    storage_levels = []

    def record_storage_level(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_pieces(blocks, *args)

    with TrainingSet(rows, ["id"]) as data:
        data.bins([(0,)])
        monkeypatch.setattr(data, "pieces", record_storage_level)
        fit_one(data, BoostingParams(n_estimators=1))
    assert storage_levels and all(
        level.deserialized and level.useMemory and level.useDisk
        for level in storage_levels
    )


def test_initialized_worker_reuses_memory_pages_across_tasks():
    script = """
import resource
from slipcast.models.training_set import settle_worker
settle_worker()
for _ in range(3):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    arrays = [bytearray(2**20) for _ in range(24)]
    del arrays
print((resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before) * resource.getpagesize())
"""
    n_faulted_bytes = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=120
    )
    assert int(n_faulted_bytes) < 2 * 2**20
