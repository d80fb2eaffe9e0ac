"""Tests for retraining on changed issues and for model promotion."""

from dataclasses import replace

from slipcast.models.boosting import BoostingParams
from slipcast.models.delay_model import DelayModel
from slipcast.models.promotion import promote_if_better
from slipcast.models.recipes import ModelRecipe
from slipcast.operators.feature_table import FeatureTable
from slipcast.plans import changes_sql, sampling, training
from slipcast.sources.tracker import Tracker
from tests.support import roc_auc, run_sql


def test_model_is_promoted_with_its_vocabulary_only_if_test_accuracy_improves(
    spark, medium_folder, tmp_path
):
    table = FeatureTable.build(Tracker.from_folder(spark, medium_folder))
    folder = str(tmp_path)
    candidate = ModelRecipe(
        BoostingParams(n_estimators=8, learning_rate=0.5, max_depth=4)
    ).fit(table.train, table.vocabulary)
    negated_nodes = candidate.ensemble.nodes.copy()
    negated_nodes["value"] *= -1
    baseline = replace(
        candidate,
        ensemble=candidate.ensemble._replace(nodes=negated_nodes),
        vocabulary=table.vocabulary.limit(3),
    )
    baseline.save(folder)

    def try_promote(model, **options):
        return promote_if_better(
            model, folder, table.split_rows.drop("features"), table.tallies, **options
        )

    rejected = try_promote(candidate, min_lead=1000)
    assert (
        rejected.new_hits > rejected.old_hits
        and not rejected.promoted
        and len(list(tmp_path.iterdir())) == 1
    )
    assert (
        try_promote(candidate).promoted
        and DelayModel.load(spark, folder).vocabulary.count()
        == table.vocabulary.count()
    )
    assert (
        try_promote(candidate)[1:] == (rejected.new_hits, rejected.new_hits, False)
        and len(list(tmp_path.iterdir())) == 2
    )


def test_retraining_evaluates_both_models_on_snapshot_test_set(
    spark, medium_folder, tmp_path
):
    rows = training.retrain_and_promote(spark, medium_folder, str(tmp_path)).collect()
    merged_sql = f"SELECT cod_version, cod_project, label FROM ({changes_sql.MERGED_OVERRUN_LABEL})"
    subsets = {
        row[:2]: row.subset
        for row in sampling.stratified_split(spark, medium_folder).collect()
    }
    expected = [
        (
            version,
            project,
            (version, project) not in subsets,
            subsets.get((version, project), "train"),
            label,
        )
        for version, project, label in run_sql(merged_sql, medium_folder)[1]
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected) and any(
        row.is_new for row in rows
    )

    test_rows = [row for row in rows if row.subset == "test"]
    n_correct = {}
    for column in ("old_probability", "new_probability"):
        n_correct[column] = sum((row[column] > 0.5) == row.label for row in test_rows)
        assert (
            roc_auc(
                [row.label for row in test_rows], [row[column] for row in test_rows]
            )
            >= 0.8
        )
    best_column = max(n_correct, key=n_correct.get)
    assert all(
        row.promoted == (best_column == "new_probability")
        and row.stored_probability == row[best_column]
        for row in rows
    )
    assert len(list(tmp_path.iterdir())) == 1 + rows[0].promoted
