"""Tests for the feature encoder and tree ensembles as stages in MLlib pipelines and cross-validation."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from slipcast.models.boosting import BoostingParams
from slipcast.models.delay_model import DelayModel
from slipcast.models.fitting import fit_dataframe
from slipcast.models.passes import SharedPassRunner
from slipcast.models.stages import (
    BoostedTrees,
    ExactBoostedTrees,
    FeatureEncoder,
    RandomForest,
    TreesModel,
)
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import ATTRIBUTES_WITH_STATUS
from slipcast.operators.linking import issue_facts
from slipcast.operators.sampling import positive_weights
from slipcast.plans import training
from slipcast.sources.scratch import create_small_df
from slipcast.sources.tracker import Tracker
from tests.support import make_features_df, make_classification_data

MATRIX, LABELS = make_classification_data(300, seed=1)
NEW_SESSION_SCORING_SCRIPT = """
import json, sys
from pyspark.ml import PipelineModel
from slipcast.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
scored = PipelineModel.load(f"{sys.argv[1]}/model").transform(spark.read.parquet(f"{sys.argv[1]}/facts"))
print(json.dumps([[*row[:2], row.probability[1], row.prediction] for row in scored.collect()]))
"""


def test_saved_pipeline_gives_same_predictions_in_new_session(
    spark, small_folder, tmp_path
):
    tracker = Tracker.from_folder(spark, small_folder)
    issue_facts(tracker, *ATTRIBUTES_WITH_STATUS).write.parquet(f"{tmp_path}/facts")
    facts_df = spark.read.parquet(f"{tmp_path}/facts")
    estimator = BoostedTrees(n_estimators=5, class_weight="positive", threshold=0.45)
    Pipeline(
        stages=[
            FeatureEncoder(
                families=list(ATTRIBUTES_WITH_STATUS), exclude=["timespent"]
            ),
            estimator,
        ]
    ).save(f"{tmp_path}/plan")
    pipeline_model = Pipeline.load(f"{tmp_path}/plan").fit(facts_df)
    pipeline_model.save(f"{tmp_path}/model")

    table = FeatureTable.build(tracker, ["timespent"], families=ATTRIBUTES_WITH_STATUS)
    model = DelayModel.from_pipeline(pipeline_model)
    reference_model = fit_dataframe(
        table.rows,
        table.rows.columns[:2],
        BoostingParams(n_estimators=5),
        positive_weights,
    )
    assert np.array_equal(model.ensemble.nodes, reference_model.nodes)
    command = [sys.executable, "-c", NEW_SESSION_SCORING_SCRIPT, str(tmp_path)]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )
    expected = [
        [*row[:2], row.probability, row.prediction]
        for row in model.score(table.tallies, 0.45).collect()
    ]
    assert sorted(json.loads(stdout.splitlines()[-1])) == sorted(expected)

    model.save(f"{tmp_path}/stored")
    roots = (
        training.boosted_tree_rules(spark, small_folder, f"{tmp_path}/stored")
        .filter("node_no = 1")
        .collect()
    )
    assert [row.n_rows for row in roots] == [len(expected)] * 5


@pytest.mark.parametrize("kind", [BoostedTrees, ExactBoostedTrees, RandomForest])
def test_ensemble_accepts_assembled_vectors_and_round_trips_through_save_and_load(
    spark, tmp_path, kind
):
    feature_cols = [f"x{index}" for index in range(MATRIX.shape[1])]
    records = [
        (row_id, float(label), *row)
        for row_id, (label, row) in enumerate(zip(LABELS, MATRIX.tolist()))
    ]
    records.append((-1, 0.0, *[1.0] * len(feature_cols)))
    df = create_small_df(
        spark, records, f"id int, late double, {' double, '.join(feature_cols)} double"
    )
    df = VectorAssembler(inputCols=feature_cols, outputCol="x").transform(df)
    model = kind(
        n_estimators=6, max_depth=4, featuresCol="x", labelCol="late", id_cols=["id"]
    ).fit(df)
    scored_df = model.transform(df)
    assert scored_df.columns == [
        *df.columns,
        "rawPrediction",
        "probability",
        "prediction",
    ]
    assert BinaryClassificationEvaluator(labelCol="late").evaluate(scored_df) > 0.9

    model.save(f"{tmp_path}/trees")
    loaded_model = TreesModel.load(f"{tmp_path}/trees")
    assert (
        loaded_model.settings == model.settings
        and loaded_model.transform(df).collect() == scored_df.collect()
    )


def test_cross_validator_fits_all_candidates_of_a_fold_in_shared_passes(
    spark, monkeypatch
):
    find_splits = SharedPassRunner.find_splits
    calls = []
    monkeypatch.setattr(
        SharedPassRunner,
        "find_splits",
        lambda *args: calls.append(1) or find_splits(*args),
    )
    estimator = BoostedTrees(n_estimators=4, id_cols=["id"])
    param_grid = (
        ParamGridBuilder()
        .addGrid(estimator.max_depth, [1, 4])
        .addGrid(estimator.learning_rate, [0.01, 0.5])
        .build()
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_grid,
        evaluator=evaluator,
        numFolds=2,
        seed=1,
    )
    best_model = (
        validator.setParallelism(3)
        .fit(make_features_df(spark, MATRIX, LABELS))
        .bestModel
    )
    assert best_model.settings == BoostingParams(
        n_estimators=4, max_depth=4, learning_rate=0.5
    )
    assert len(calls) <= 3 * 4 * 4


def test_fit_multiple_applies_oversample_per_param_map(spark):
    estimator = BoostedTrees(n_estimators=1, id_cols=["id"])
    models = dict(
        estimator.fitMultiple(
            make_features_df(spark, MATRIX, LABELS), [{estimator.oversample: True}, {}]
        )
    )
    n_rows = [4 * models[index].ensemble.nodes["sums"][0].imag for index in (0, 1)]
    assert n_rows == [2 * np.bincount(LABELS).max(), len(LABELS)]
