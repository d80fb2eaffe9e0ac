"""Tests for the training and scoring jobs with production settings, evaluated on held-out releases."""

import math
import shutil
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from slipcast.models import recipes
from slipcast.models.delay_model import DelayModel
from slipcast.models.risk import compute_version_risks
from slipcast.operators.feature_table import FeatureTable
from slipcast.plans import features_sql, linking_sql, sampling, scoring, training
from slipcast.sources.tracker import Tracker
from tests.support import assert_same_rows, roc_auc, run_jobs, run_sql

MIN_AUC_BY_JOB = {
    training.random_forest: 0.7,
    training.gradient_boosting: 0.85,
    training.weighted_boosting: 0.85,
    training.regularized_boosting: 0.85,
    training.forecast_without_timespent: 0.55,
}


@pytest.fixture(scope="module")
def split(spark, medium_folder):
    rows = sampling.stratified_split(spark, medium_folder).collect()
    return {(row.cod_version, row.cod_project): (row.subset, row.label) for row in rows}


@pytest.fixture(scope="module")
def model_folder(spark, medium_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return recipes.ensure_risk_model(
        spark, Tracker.from_folder(spark, medium_folder), folder
    )


@pytest.fixture(scope="module")
def rows_of(spark, medium_folder):
    jobs = [
        *MIN_AUC_BY_JOB,
        training.boosting_loss_curve,
        training.out_of_fold_predictions,
    ]
    futures = run_jobs(spark, jobs, medium_folder)
    return lambda job: futures[job].result()[1]


@pytest.fixture(scope="module")
def risk_predictions(rows_of):
    return rows_of(training.regularized_boosting)


def auc_from_rows(rows, column="probability"):
    assert all(0 <= row[column] <= 1 for row in rows)
    return roc_auc([row.label for row in rows], [row[column] for row in rows])


def held_out(rows, split):
    assert (
        len(rows) == len(split)
        and {row[:2]: (row.subset, row.label) for row in rows} == split
    )
    return [row for row in rows if row.subset == "test"]


@pytest.mark.parametrize(("job", "least_area"), MIN_AUC_BY_JOB.items())
def test_models_reach_min_auc_on_test_set(rows_of, split, job, least_area):
    rows = rows_of(job)
    assert auc_from_rows(held_out(rows, split)) >= least_area
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


def test_positive_class_weight_uses_only_training_rows(rows_of, split):
    labels = [label for subset, label in split.values() if subset == "train"]
    assert {row.positive_weight for row in rows_of(training.weighted_boosting)} == {
        labels.count(0) / labels.count(1)
    }


def test_status_features_are_saved_with_model_and_used_for_scoring(
    spark, medium_folder, split, tmp_path
):
    rows = training.train_with_status(spark, medium_folder, str(tmp_path)).collect()
    assert auc_from_rows(held_out(rows, split)) >= 0.85 and all(
        0 < row.status_importance < 1 for row in rows
    )
    shares_sql = f"SELECT cod_version, cod_project, count(*), sum(issue_share) FROM ({features_sql.STATUS_SHARE})"
    with_status = [
        (*row[:2], row.n_statuses, row.status_sum) for row in rows if row.n_statuses
    ]
    assert_same_rows(
        with_status, run_sql(f"{shares_sql} GROUP BY ALL", medium_folder)[1]
    )
    n_features_sql = f"""SELECT count(DISTINCT status) + (SELECT count(*) FROM ({features_sql.PREDICTORS}))
                     FROM ({linking_sql.ISSUE_FACTS}) JOIN tb_issue USING (cod_issue)"""
    assert {(row.n_features,) for row in rows} == set(
        run_sql(n_features_sql, medium_folder)[1]
    )
    rescored = scoring.predict_probability(
        spark, medium_folder, str(tmp_path)
    ).collect()
    assert_same_rows(
        *[
            [(*row[:2], row.probability) for row in result]
            for result in (rows, rescored)
        ]
    )


def test_feature_table_omits_excluded_features(spark, example_folder):
    rows = FeatureTable.build(
        Tracker.from_folder(spark, example_folder), exclude=["timespent"]
    ).rows.collect()
    assert all(0 in row.features and 1 not in row.features for row in rows)
    assert sum(row.label for row in rows) == 2


def test_loss_curve_starts_at_baseline_and_ends_at_risk_model_loss(
    rows_of, split, risk_predictions
):
    test_rows = held_out(risk_predictions, split)
    curve = sorted(rows_of(training.boosting_loss_curve))
    assert [row[:3] for row in curve] == [
        (n, len(split) - len(test_rows), len(test_rows)) for n in range(51)
    ]
    assert curve[0][3:] == pytest.approx(
        (
            math.log(2),
            math.log(2),
            sum(1 - row.label for row in test_rows) / len(test_rows),
        )
    )

    loss = sum(
        -math.log(row.probability if row.label else 1 - row.probability)
        for row in test_rows
    ) / len(test_rows)
    accuracy = sum(row.prediction == row.label for row in test_rows) / len(test_rows)
    assert (
        curve[-1][4:] == pytest.approx((loss, accuracy))
        and curve[-1].train_loss < loss < 0.6
    )


def test_out_of_fold_predictions_cover_every_fold(spark, medium_folder, rows_of):
    rows = rows_of(training.out_of_fold_predictions)
    folds_df = sampling.stratified_folds(spark, medium_folder).select(
        "cod_version", "cod_project", "fold", "label"
    )
    assert_same_rows([row[:4] for row in rows], folds_df.collect())
    assert auc_from_rows(rows) >= 0.85


def test_save_and_reload_replaces_old_model_and_preserves_scores(
    spark, medium_folder, split, model_folder, tmp_path
):
    output = str(shutil.copytree(model_folder, tmp_path / "model"))
    rows = training.save_and_reload_model(spark, medium_folder, output).collect()
    assert [row.probability_after for row in rows] == pytest.approx(
        [row.probability_before for row in rows], abs=1e-12
    )
    assert auc_from_rows(held_out(rows, split), "probability_after") >= 0.85
    assert {row.n_features for row in rows} == {
        len(run_sql(features_sql.PREDICTORS, medium_folder)[1])
    }
    assert DelayModel.load(spark, output).params == recipes.GRADIENT_BOOSTING.params


@pytest.mark.parametrize("last_written", ["trees", "vocabulary"])
def test_interrupted_save_keeps_previous_model(
    spark, model_folder, tmp_path, monkeypatch, last_written
):
    folder = str(shutil.copytree(model_folder, tmp_path / "model"))
    write_parquet = DataFrameWriter.parquet
    old_model = DelayModel.load(spark, folder)
    new_model = replace(old_model, ensemble=old_model.ensemble.cut(1))

    def write_then_interrupt(writer, path):
        write_parquet(writer, path)
        if path.endswith(last_written):
            raise InterruptedError

    for target in (folder, str(tmp_path / "first")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DataFrameWriter, "parquet", write_then_interrupt)
            new_model.save(target)
    assert not DelayModel.is_stored(spark, str(tmp_path / "first"))
    assert len(DelayModel.load(spark, folder).ensemble.nodes) == len(
        old_model.ensemble.nodes
    )
    new_model.save(folder)
    assert len(DelayModel.load(spark, folder).ensemble.nodes) == len(
        new_model.ensemble.nodes
    )


def test_load_rejects_artifacts_from_different_saves(spark, model_folder, tmp_path):
    DelayModel.load(spark, model_folder).save(str(tmp_path / "newer"))
    shutil.copytree(
        model_folder, tmp_path / "mixed", ignore=shutil.ignore_patterns("trees")
    )
    (stage,), (newer_trees,) = tmp_path.glob("mixed/*/stages/1_*"), tmp_path.glob(
        "newer/*/stages/*/trees"
    )
    shutil.copytree(newer_trees, stage / "trees")
    with pytest.raises(ValueError, match="different models"):
        DelayModel.load(spark, str(tmp_path / "mixed"))


def test_delay_risk_is_unweighted_mean_probability_per_release(
    spark, medium_folder, model_folder, risk_predictions
):
    probs_by_version = defaultdict(list)
    for row in risk_predictions:
        probs_by_version[row.cod_version].append(row.probability)
    sql = f"SELECT cod_version, sum(n_issues) FROM ({features_sql.OVERRUN_LABEL}) GROUP BY cod_version"
    n_issues = dict(run_sql(sql, medium_folder)[1])
    expected = [
        (
            version,
            len(probs),
            n_issues[version],
            min(probs),
            max(probs),
            100 * sum(probs) / len(probs),
            sum(p > 0.5 for p in probs),
        )
        for version, probs in probs_by_version.items()
    ]
    assert_same_rows(
        scoring.delay_risk(spark, medium_folder, model_folder).collect(), expected
    )


def test_scoring_selected_releases_matches_full_run(spark, medium_folder, model_folder):
    def run_for_selected(job):
        return sorted(
            job(spark, medium_folder, model_folder, versions=selected_ids).collect()
        )

    risks = sorted(scoring.delay_risk(spark, medium_folder, model_folder).collect())[
        ::7
    ]
    selected_ids = [row.cod_version for row in risks] * 2 + [-1]
    all_epics = sorted(
        scoring.top_impacting_epics(spark, medium_folder, model_folder).collect()
    )
    epics = [row for row in all_epics if row.cod_version in selected_ids]
    assert_same_rows(run_for_selected(scoring.delay_risk), risks)
    assert_same_rows(run_for_selected(scoring.top_impacting_epics), epics)

    expected = [(-1, 0, 0, None, None, [], [])]
    for risk in risks:
        version_epics = [row for row in epics if row.cod_version == risk.cod_version]
        epic_arrays = [row.cod_epic for row in version_epics], [
            row.impact for row in version_epics
        ]
        expected.append(
            (*risk[:3], risk.delay_risk, int(risk.delay_risk > 30), *epic_arrays)
        )
    assert_same_rows(
        scoring.score_releases(
            spark, medium_folder, model_folder, 0.3, selected_ids
        ).collect(),
        expected,
    )
    unreleased = (
        scoring.score_releases(spark, medium_folder, model_folder)
        .select("cod_version")
        .collect()
    )
    sql = "SELECT cod_version FROM tb_version WHERE released IS NOT TRUE"
    assert_same_rows(unreleased, run_sql(sql, medium_folder)[1])


def test_saved_model_handles_unseen_categories(spark, awkward_folder, model_folder):
    risks = scoring.delay_risk(spark, awkward_folder, model_folder).collect()
    assert sum(row.n_rows for row in risks) == len(
        run_sql(features_sql.OVERRUN_LABEL, awkward_folder)[1]
    )
    assert all(0 <= row.delay_risk <= 100 for row in risks)


def test_unreleased_versions_are_flagged_by_model_trained_on_released_versions(
    spark, medium_folder
):
    rows = scoring.flag_delayed_releases(spark, medium_folder, threshold=0.7).collect()
    sql = f"""SELECT cod_version, l.cod_project, label FROM ({features_sql.OVERRUN_LABEL}) l
              JOIN tb_version USING (cod_version) WHERE released IS NOT TRUE"""
    assert_same_rows([row[:3] for row in rows], run_sql(sql, medium_folder)[1])
    assert auc_from_rows(rows) >= 0.85 and all(
        row.delayed == (row.probability > 0.7) for row in rows
    )


def test_feature_importances_rank_all_predictors_and_weight_top_epics(
    spark, medium_folder, model_folder
):
    rows = (
        scoring.rank_feature_importances(spark, medium_folder, model_folder)
        .sort("importance_rank")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in rows], run_sql(features_sql.PREDICTORS, medium_folder)[1]
    )
    assert [row.importance_rank for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature_index))
    assert all((row.importance == 0) == (row.n_splits == 0) for row in rows)
    importance = {row.feature: row.importance for row in rows}
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["timespent"] + importance["time_original_estimate"] > 0.5

    epics_by_version = defaultdict(list)
    sql = f"SELECT cod_version, cod_epic, sum(n_issues) FROM ({features_sql.EPIC_COUNTS}) GROUP BY ALL"
    for version, epic, n_issues in run_sql(sql, medium_folder)[1]:
        weight = importance[f"cod_epic_{epic}"]
        epics_by_version[version].append((epic, n_issues, weight, weight * n_issues))
    expected = [
        (version, rank, *epic)
        for version, version_epics in epics_by_version.items()
        for rank, epic in enumerate(
            sorted(version_epics, key=lambda epic: (-epic[3], epic[0]))[:5], 1
        )
    ]
    assert_same_rows(
        scoring.top_impacting_epics(spark, medium_folder, model_folder).collect(),
        expected,
    )


def test_epic_contribution_equals_risk_change_when_epic_is_removed(
    spark, medium_folder, model_folder
):
    rows = scoring.compute_epic_contributions(
        spark, medium_folder, model_folder
    ).collect()
    sql = f"SELECT cod_version, cod_epic, sum(n_issues) FROM ({features_sql.EPIC_COUNTS}) GROUP BY ALL"
    assert_same_rows([row[:3] for row in rows], run_sql(sql, medium_folder)[1])

    top_epic = max(rows, key=lambda row: abs(row.contribution))
    assert abs(top_epic.contribution) > 1
    counts_df = FeatureTable.build(Tracker.from_folder(spark, medium_folder)).tallies
    ablated_df = counts_df.filter(
        (col("attribute") != "cod_epic") | (col("category") != str(top_epic.cod_epic))
    )
    risks_df = compute_version_risks(
        DelayModel.load(spark, model_folder).score(ablated_df)
    )
    rescored = dict(risks_df.select("cod_version", "delay_risk").collect())
    for row in (row for row in rows if row.cod_epic == top_epic.cod_epic):
        assert row.risk_without_epic == pytest.approx(rescored[row.cod_version])
        assert row.contribution == pytest.approx(row.delay_risk - row.risk_without_epic)
