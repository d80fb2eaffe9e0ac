from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipcast.functions.kd_tree import NO_CHILD, KdTree
from slipcast.operators import joins, neighbor_hashing, neighbor_index
from slipcast.operators.neighbor_hashing import run_lsh_search, select_top_k_neighbors
from slipcast.operators.neighbor_index import run_exact_search
from slipcast.operators.neighbor_tiles import N_AXES
from slipcast.operators.neighbors import (
    to_points,
    find_nearest_neighbors,
    compute_standardization_weights,
)
from slipcast.operators.oversampling import smote
from slipcast.plans import features_sql
from slipcast.plans import sampling as jobs
from slipcast.session import map_concurrently, session_settings
from slipcast.sources.scratch import create_small_df
from tests.support import dense, make_features_df, run_sql

N_FEATURES = 60


def make_release_features(n_rows, seed=3):
    """Generate a feature matrix with two large totals, a few shares and sparse counts.

    The matrix includes duplicate rows, a dense cluster with equal totals, and extreme outliers.
    """
    rng = np.random.default_rng(seed)
    matrix = np.zeros((n_rows, N_FEATURES))
    matrix[:, :2] = rng.integers(-3, 40, (n_rows, 2)) * 1800
    matrix[:, 2:6] = rng.integers(0, 4, (n_rows, 4)) / 3
    matrix[:, 30:] = rng.poisson(0.05, (n_rows, N_FEATURES - 30))
    matrix[: n_rows // 3, :5] = [0, 3600, 1, 0, 0]
    matrix[-n_rows // 5 :] = matrix[-1]
    matrix[n_rows // 2 : n_rows // 2 + 2, :2] = 2**40
    matrix[n_rows // 2 + 2] = 0
    return matrix


def make_dense_cluster(n_rows, n_epics):
    """Generate two random epic feature indices per row, with one epic shared by a third of the rows."""
    rng = np.random.default_rng(0)
    epics = np.array([rng.choice(n_epics, 2, replace=False) + 1 for _ in range(n_rows)])
    epics[::3, 0] = 0
    return epics + N_AXES


def make_cluster_df(spark, epics):
    records = [
        (i, [(0, 3600.0), (1, 7200.0), *((epic, 1.0) for epic in row_epics)])
        for i, row_epics in enumerate(epics)
    ]
    return create_small_df(spark, records, "id bigint, features map<bigint, double>")


def make_cluster_with_shares(n_rows, n_epics=0, n_crowds=1):
    """Generate a feature matrix of ``n_crowds`` clusters whose totals are one second apart.

    Each row has the category shares of five random issues and, if ``n_epics`` is nonzero, two epics.
    """
    rng = np.random.default_rng(0)
    matrix = np.zeros((n_rows, N_AXES + n_epics))
    matrix[:, :2] = 3597 + rng.integers(n_crowds, size=(n_rows, 1))
    matrix[:, 2:22] = (
        rng.multinomial(5, [0.1] * 10, (n_rows, 2)).reshape(n_rows, 20) / 5
    )
    matrix[:, N_AXES:] = rng.random((n_rows, n_epics)).argsort(axis=1) < 2
    return matrix


def pairwise_distances(matrix):
    distances = np.array(
        [np.sqrt(np.square(row - matrix).sum(axis=1)) for row in matrix]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def validate_and_compute_recall(results, distances):
    """Validate (row, rank, neighbor, distance) records and return recall against the true four nearest neighbors."""
    k = min(4, len(distances) - 1)
    results = sorted(results)
    assert [record[:2] for record in results] == [
        (row, rank + 1) for row in range(len(distances)) for rank in range(k)
    ]
    assert len({(row, neighbor) for row, _, neighbor, _ in results}) == len(results)
    assert results == sorted(results, key=lambda record: (record[0], record[3]))
    assert [record[3] for record in results] == pytest.approx(
        [distances[r[0], r[2]] for r in results], rel=1e-12, abs=0
    )
    sorted_distances = np.sort(distances)
    return np.mean(
        [
            distance <= sorted_distances[row, k - 1] * (1 + 1e-12)
            for row, _, _, distance in results
        ]
        or [1]
    )


def search(spark, matrix, **options):
    return search_neighbors(make_features_df(spark, matrix), **options)


def search_neighbors(df, **options):
    neighbors_df = find_nearest_neighbors(df, ["id"], 4, **options)
    return [
        (row.id, row.neighbor_rank, row.neighbor.id, row.distance)
        for row in neighbors_df.collect()
    ]


def collect_neighbors(searches_df):
    return [
        (r.id.id, r.neighbor_rank, r.neighbor.id, r.distance)
        for r in select_top_k_neighbors(searches_df, 4).collect()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 0.2, 0.2 + 2e-17, 1, 2.0**40])] * 3), min_size=1
    ),
    st.integers(1, 4),
)
def test_kd_tree_has_tight_bounding_boxes_and_routes_points_to_their_leaves(
    points, leaf_size
):
    points = np.array(points, float)
    tree = KdTree.build(points, lambda variances: variances.argmax(axis=1), leaf_size)
    for node, (low, high) in enumerate(zip(tree.lows, tree.highs)):
        members = points[tree.members(np.array([node]))]
        assert (members.min(axis=0) == low).all() and (
            members.max(axis=0) == high
        ).all()
        if tree.splits.lefts[node] == NO_CHILD:
            assert (tree.splits.leaves_of(members) == node).all() and (
                len(members) <= leaf_size or (low == high).all()
            )


@pytest.mark.parametrize("tile_rows", [5, 40, 1000])
def test_exact_search_matches_brute_force(spark, no_broadcasts, tile_rows):
    matrix = make_release_features(400)
    results = search(spark, matrix, tile_rows=tile_rows)
    distances = pairwise_distances(matrix)
    assert validate_and_compute_recall(results, distances) == 1
    assert [record[3] for record in sorted(results)] == pytest.approx(
        np.sort(distances)[:, :4].ravel(), rel=1e-12
    )


def test_exact_search_matches_brute_force_with_low_sample_batch_and_cluster_limits(
    spark, no_broadcasts, monkeypatch
):
    for name, value in {
        "SAMPLE_ROWS": 60,
        "PARTY_ROWS": 40,
        "CROWD_ROWS": 30,
        "MAX_CROWD_FEATURES": 5,
    }.items():
        monkeypatch.setattr(neighbor_index, name, value)
    matrix = make_release_features(200)
    assert (
        validate_and_compute_recall(
            search(spark, matrix, tile_rows=6), pairwise_distances(matrix)
        )
        == 1
    )


@pytest.mark.parametrize("n_epics", [30, 2000])
def test_search_in_dense_cluster_finds_neighbors_by_shared_epics(spark, n_epics):
    epics = make_dense_cluster(2000, n_epics)
    distances = np.sqrt(
        4.0 - 2 * (epics[:, None, :, None] == epics[None, :, None, :]).sum(axis=(2, 3))
    )
    np.fill_diagonal(distances, np.inf)
    df = make_cluster_df(spark, epics)
    exact, approximate = map_concurrently(
        spark, lambda recall: search_neighbors(df, recall=recall), [1, 0.9]
    )
    assert (
        validate_and_compute_recall(exact, distances) == 1
        and validate_and_compute_recall(approximate, distances) >= 0.9
    )
    assert [record[3] for record in sorted(exact)] == pytest.approx(
        np.sort(distances)[:, :4].ravel()
    )


@pytest.mark.parametrize(
    "shape", [{}, {"n_epics": 30, "n_crowds": 3}], ids=["shares", "epics too"]
)
def test_search_in_dense_cluster_with_varied_shares_matches_brute_force(spark, shape):
    matrix = make_cluster_with_shares(2560, **shape)
    results = search(spark, matrix)
    distances = pairwise_distances(matrix)
    assert validate_and_compute_recall(results, distances) == 1
    assert [record[3] for record in sorted(results)] == pytest.approx(
        np.sort(distances)[:, :4].ravel()
    )


CLUSTER_FACTORIES = {
    "few epics": lambda spark, n_rows: make_cluster_df(
        spark, make_dense_cluster(n_rows, 30)
    ),
    "many epics": lambda spark, n_rows: make_cluster_df(
        spark, make_dense_cluster(n_rows, 2000)
    ),
    "shares": lambda spark, n_rows: make_features_df(
        spark, make_cluster_with_shares(n_rows)
    ),
    "shares and epics, seconds apart": lambda spark, n_rows: make_features_df(
        spark, make_cluster_with_shares(n_rows, 300, 3)
    ),
}


@pytest.mark.parametrize("kind", CLUSTER_FACTORIES)
def test_search_cost_in_dense_cluster_is_subquadratic(spark, kind):
    def measure_cost(n_rows):
        searches_df = run_exact_search(
            to_points(CLUSTER_FACTORIES[kind](spark, n_rows), ["id"]), 4
        )
        return np.cumsum(searches_df.groupBy().sum("n_compared", "n_boxes").first())

    cost_1x, cost_4x = map_concurrently(spark, measure_cost, [2560, 10_240])
    assert (cost_4x < 2.5**2 * cost_1x).all() and cost_4x[0] < 10_240**2 / 20


def test_lsh_adds_hash_tables_until_target_recall_is_reached(spark):
    def count_tables_needed(matrix):
        lsh_result = run_lsh_search(
            to_points(make_features_df(spark, matrix), ["id"]), 4, recall=0.9
        )
        recall = validate_and_compute_recall(
            collect_neighbors(lsh_result.searches), pairwise_distances(matrix)
        )
        assert recall >= 0.9 and lsh_result.recall == pytest.approx(recall, abs=0.03)
        return lsh_result.n_tables

    dispersed = np.random.default_rng(0).lognormal(10, 1, (2560, 2))
    n_tables_dispersed, n_tables_clustered = map_concurrently(
        spark, count_tables_needed, [dispersed, make_cluster_with_shares(2560)]
    )
    assert n_tables_dispersed < n_tables_clustered < neighbor_hashing.MAX_TABLES


def test_falls_back_to_exact_search_when_lsh_misses_target_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbor_hashing, "BUCKET_ROWS", 5)
    monkeypatch.setattr(neighbor_hashing, "MAX_TABLES", 2)
    matrix = make_cluster_with_shares(200)
    assert (
        validate_and_compute_recall(
            search(spark, matrix, recall=0.9), pairwise_distances(matrix)
        )
        == 1
    )


def test_standardized_search_matches_brute_force_on_scaled_features(spark):
    matrix = make_release_features(900)
    matrix[:, :2], matrix[:, 7] = matrix[:, :2].clip(max=90_000), 0.5
    df = make_features_df(spark, matrix)
    distances = pairwise_distances(
        matrix / np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1)
    )
    results = search_neighbors(
        df, weights=compute_standardization_weights(df), tile_rows=200
    )
    assert validate_and_compute_recall(results, distances) == 1
    assert [record[3] for record in sorted(results)] == pytest.approx(
        np.sort(distances)[:, :4].ravel()
    )


def test_zero_weight_excludes_feature_and_missing_weights_default_to_one(spark):
    matrix = make_release_features(60)
    weights_df = create_small_df(
        spark, [(0, 0.0), (1, 1e-4)], "feature_index bigint, weight double"
    )
    distances = pairwise_distances(matrix * [0, 1e-4, *[1] * (N_FEATURES - 2)])
    assert (
        validate_and_compute_recall(
            search(spark, matrix, weights=weights_df), distances
        )
        == 1
    )


@pytest.mark.parametrize("totals_differ", [True, False])
def test_approximate_search_reaches_target_recall(spark, totals_differ):
    matrix = make_release_features(900)
    matrix[:, :2] *= totals_differ
    assert (
        validate_and_compute_recall(
            search(spark, matrix, recall=0.9), pairwise_distances(matrix)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("n_rows", "recall"), [(1, 1), (2, 1), (4, 1), (1, 0.9), (4, 0.9)]
)
def test_search_returns_all_other_rows_when_input_has_at_most_k_rows(
    spark, n_rows, recall
):
    matrix = np.arange(n_rows)[:, None] ** 2.0
    assert (
        validate_and_compute_recall(
            search(spark, matrix, recall=recall), pairwise_distances(matrix)
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [jobs.minority_neighbors, jobs.minority_neighbors_approx]
)
def test_empty_tables_have_no_neighbors(spark, empty_folder, job):
    assert job(spark, empty_folder, standardise=True).collect() == []


@pytest.mark.parametrize(
    ("job", "standardise", "recall"),
    [
        (jobs.minority_neighbors, False, 1),
        (jobs.minority_neighbors, True, 1),
        (jobs.minority_neighbors_approx, False, 0.9),
    ],
)
def test_minority_neighbor_jobs_reach_target_recall(
    spark, medium_folder, job, standardise, recall
):
    columns, cells = run_sql(features_sql.FEATURE_MATRIX, medium_folder)
    cells = pd.DataFrame(cells, columns=columns)
    matrix = cells.pivot(
        index=["label", *columns[:2]], columns=columns[2], values=columns[3]
    ).fillna(0)
    matrix = (matrix / matrix.std(ddof=0) if standardise else matrix).loc[1]
    index_by_key = {key: i for i, key in enumerate(matrix.index)}
    rows = job(spark, medium_folder, standardise).collect()
    results = [
        (index_by_key[row[:2]], row[2], index_by_key[row[3:5]], row[5]) for row in rows
    ]
    assert (
        validate_and_compute_recall(results, pairwise_distances(matrix.to_numpy()))
        >= recall
    )


@pytest.mark.parametrize(
    ("n_rare", "n_common", "rare_label"), [(60, 250, 1), (90, 100, 0), (6, 7000, 1)]
)
def test_smote_balances_classes_by_interpolating_between_neighbors(
    spark, n_rare, n_common, rare_label
):
    matrix = np.vstack(
        [make_release_features(n_rare), np.zeros((n_common, N_FEATURES))]
    )
    labels = [rare_label] * n_rare + [1 - rare_label] * n_common
    rows = smote(make_features_df(spark, matrix, labels), ["id"]).collect()
    assert Counter(row.label for row in rows) == {0: n_common, 1: n_common}
    assert len({(row.id, row.copy_no) for row in rows}) == len(rows)

    distances = pairwise_distances(matrix[:n_rare])
    synthetic = [row for row in rows if row.copy_no]
    for row in synthetic:
        base = matrix[row.id]
        neighbor = matrix[row.neighbor.id]
        assert distances[row.id, row.neighbor.id] <= np.sort(distances[row.id])[3] * (
            1 + 1e-12
        )
        assert 0 <= row.gap < 1 and np.allclose(
            dense(row.features, N_FEATURES), base + row.gap * (neighbor - base)
        )
    assert np.ptp(np.bincount([row.id for row in synthetic], minlength=n_rare)) <= 1
    assert all(
        (dense(row.features, N_FEATURES) == matrix[row.id]).all()
        for row in rows
        if not row.copy_no
    )


def test_standardized_smote_uses_scaled_distances_and_preserves_original_units(spark):
    matrix = np.random.default_rng(0).random((90, 3)) * [1e6, 1, 1]
    synthetic_df = smote(
        make_features_df(spark, matrix, np.arange(90) < 30), ["id"], standardise=True
    ).where("copy_no > 0")
    distances = pairwise_distances(matrix[:30] / matrix.std(axis=0))
    for row in synthetic_df.collect():
        base = matrix[row.id]
        neighbor = matrix[row.neighbor.id]
        assert row.neighbor.id in np.argsort(distances[row.id])[:4]
        assert np.allclose(dense(row.features, 3), base + row.gap * (neighbor - base))


def test_smote_is_independent_of_partitioning(spark):
    input_df = make_features_df(
        spark, make_release_features(150), np.arange(150) % 3 == 0
    )
    first, second = [
        smote(df, ["id"]).sort("id", "copy_no").collect()
        for df in (input_df, input_df.repartition(3))
    ]
    assert first == second


def test_smote_requires_five_minority_rows_unless_classes_are_balanced(spark):
    assert smote(make_features_df(spark, np.eye(4), [0, 0, 1, 1]), ["id"]).count() == 4
    with pytest.raises(ValueError, match="more than 4 rows"):
        smote(make_features_df(spark, np.eye(10), [0] * 6 + [1] * 4), ["id"])


def test_smote_job_numbers_original_rows_before_synthetic_rows(spark, awkward_folder):
    rows_by_label = defaultdict(list)
    for row in jobs.smote(spark, awkward_folder).sort("sample_no").collect():
        rows_by_label[row.label].append(row)
    _, summaries = run_sql(features_sql.EXPORT_FEATURES, awkward_folder)
    features_by_key = {row[1:3]: np.array([*row[3:7], row[8]]) for row in summaries}

    for rows in rows_by_label.values():
        assert [row.sample_no for row in rows] == list(
            range(1, len(rows_by_label[0]) + 1)
        )
        assert rows == sorted(rows, key=lambda row: row[2:5])
        for row in rows:
            base = features_by_key[row[3:5]]
            expected = (
                base + row.gap * (features_by_key[row[5:7]] - base)
                if row.is_synthetic
                else base
            )
            assert row[8:] == pytest.approx(expected)


def test_cell_size_lookup_skips_skew_sampling_when_there_are_few_cells(
    spark, monkeypatch
):
    matrix = np.random.default_rng(0).random((2000, 2)) * 1e6
    original_hot_key_shares = joins.hot_key_shares
    calls = []
    monkeypatch.setattr(
        joins,
        "hot_key_shares",
        lambda keys: calls.append(1) or original_hot_key_shares(keys),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        results = (
            find_nearest_neighbors(
                make_features_df(spark, matrix), ["id"], 1, tile_rows=300
            )
            .sort("id")
            .collect()
        )
    expected = np.sort(np.linalg.norm(matrix[:, None] - matrix, axis=2))[:, 1]
    assert [row.distance for row in results] == pytest.approx(expected)
    assert not calls
