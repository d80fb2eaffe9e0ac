"""Train a model with fixed hyperparameters and evaluate it on training and held-out rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, isnull, lit, map_values, size, when

from slipcast.functions.effort import TIME_SPENT_COL, EFFORT_COLS, total
from slipcast.models import recipes
from slipcast.models.delay_model import DelayModel
from slipcast.models.fitting import fit_many
from slipcast.models.promotion import promote_if_better, with_model_probability
from slipcast.models.recipes import ModelRecipe
from slipcast.models.rules import extract_tree_rules
from slipcast.models.scoring import predict, compute_staged_losses
from slipcast.models.training_set import TrainingSet
from slipcast.operators import oversampling
from slipcast.operators.changes import merge_issue_changes
from slipcast.operators.encoding import assemble_features, count_predictors
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import (
    ROW_KEYS,
    STATUS,
    ATTRIBUTES_WITH_STATUS,
    labels_from_aggregates,
    aggregate_by_category,
)
from slipcast.operators.joins import union_all
from slipcast.operators.linking import FACT_INPUTS, get_project_facts
from slipcast.operators.sampling import (
    N_FOLDS,
    class_counts,
    positive_weights,
    stratified_folds,
)
from slipcast.session import map_concurrently
from slipcast.sources.database import Database
from slipcast.sources.export import write_export
from slipcast.sources.schemas import ISSUE
from slipcast.sources.scratch import materialize, scratch_folder
from slipcast.sources.tracker import Tracker


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with a class-weighted random forest fitted on the training set."""
    return _fit_and_predict(
        FeatureTable.build(Tracker.from_folder(spark, folder)), recipes.RANDOM_FOREST
    )


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with shallow boosted trees fitted on the oversampled training set."""
    return _fit_and_predict(
        FeatureTable.build(Tracker.from_folder(spark, folder)),
        recipes.GRADIENT_BOOSTING,
    )


def weighted_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with boosted trees that upweight the late class and subsample rows and features."""
    table = FeatureTable.build(Tracker.from_folder(spark, folder))
    predictions = _fit_and_predict(table, recipes.WEIGHTED_BOOSTING)
    return predictions.withColumn(
        "positive_weight", lit(positive_weights(class_counts(table.train))[1])
    )


def regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with the risk model: class-weighted boosted trees with L1 and L2 regularization."""
    return _fit_and_predict(
        FeatureTable.build(Tracker.from_folder(spark, folder)), recipes.RISK_MODEL
    )


def forecast_without_timespent(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row without the time spent feature, which leaks the label when combined with the estimate."""
    table = FeatureTable.build(
        Tracker.from_folder(spark, folder), exclude=[TIME_SPENT_COL]
    )
    return _fit_and_predict(table, recipes.PLAIN_BOOSTING)


def boosting_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk model's training and test loss per boosting round, to show where it starts to overfit."""
    table = FeatureTable.build(Tracker.from_folder(spark, folder))
    model = recipes.RISK_MODEL.fit(table.train, table.vocabulary)

    def subset_metric(subset: str, metric: str) -> Column:
        return F.max(when(col("subset") == subset, col(metric)))

    return (
        compute_staged_losses(table.split_rows, model.ensemble, ["train", "test"])
        .groupBy(col("n_trees").alias("round_no"))
        .agg(
            subset_metric("train", "n_rows").alias("n_train"),
            subset_metric("test", "n_rows").alias("n_test"),
            subset_metric("train", "loss").alias("train_loss"),
            subset_metric("test", "loss").alias("test_loss"),
            subset_metric("test", "accuracy").alias("test_accuracy"),
        )
    )


def boosted_tree_rules(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return every tree node of a model as a decision rule, with the number of feature rows that reach it.

    Without ``model_folder``, a boosted model with exact split finding is first fitted on all feature rows.
    """
    tracker = Tracker.from_folder(spark, folder)
    if model_folder:
        model = DelayModel.load(spark, model_folder)
        aggregates = aggregate_by_category(
            get_project_facts(tracker, *model.attributes), model.attributes
        )
        return extract_tree_rules(
            model, assemble_features(aggregates, model.used_vocabulary)
        )
    table = FeatureTable.build(tracker)
    return extract_tree_rules(
        recipes.EXACT_BOOSTING.fit(table.rows, table.vocabulary), table.rows
    )


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with a model trained on neither that row nor any synthetic sample derived from it."""
    folds_df = stratified_folds(
        FeatureTable.build(Tracker.from_folder(spark, folder)).rows
    )
    folds = range(N_FOLDS)

    def oversample_fold(fold: int) -> DataFrame:
        balanced = oversampling.smote(folds_df.filter(col("fold") != fold))
        return balanced.filter("copy_no > 0").withColumn("fold", lit(N_FOLDS + fold))

    # The five models share the original rows; each model's synthetic samples form an extra fold that only it uses.
    samples = union_all(
        [
            folds_df.withColumn("copy_no", lit(0)),
            *map_concurrently(spark, oversample_fold, folds),
        ]
    )
    with TrainingSet(
        materialize(samples), oversampling.SAMPLE_KEYS, col("fold")
    ) as data:
        weights = [data.weights({*folds, N_FOLDS + fold} - {fold}) for fold in folds]
        models = dict(
            fit_many(
                data, [(recipes.GRADIENT_BOOSTING.params, weight) for weight in weights]
            )
        )
    predictions = union_all(
        predict(folds_df.filter(col("fold") == fold), models[fold]) for fold in folds
    )
    return predictions.select(*ROW_KEYS, "fold", "label", "probability", "prediction")


def save_and_reload_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a fitted model to ``output``, reload it as an MLlib pipeline, and return probabilities from both."""
    output = output or scratch_folder(spark, "model")
    tracker = Tracker.from_folder(spark, folder)
    table = FeatureTable.build(tracker)
    fitted = recipes.GRADIENT_BOOSTING.fit(table.train, table.vocabulary)
    fitted.save(output)
    pipeline = PipelineModel.load(DelayModel.pipeline_path(spark, output))
    loaded = DelayModel.from_pipeline(pipeline)

    before_df = predict(table.split_rows, fitted.ensemble).select(
        *ROW_KEYS,
        "subset",
        "label",
        _n_features_column(loaded),
        col("probability").alias("probability_before"),
    )
    prob_after = vector_to_array(col("probability"))[1].alias("probability_after")
    return before_df.join(
        pipeline.transform(get_project_facts(tracker)).select(*ROW_KEYS, prob_after),
        list(ROW_KEYS),
    )


def retrain_and_promote(
    spark: SparkSession, folder: str, model_folder: str | None = None, min_lead: int = 1
) -> DataFrame:
    """Retrain the saved risk model on the updated issues, and promote the new model only if it performs better.

    The model in ``model_folder`` is assumed to be fitted on the snapshot's training set; if none exists, one is fitted
    first. Both models are evaluated on the snapshot's test set with the changes applied. The result contains every
    feature row's probability under the old model, the new model, and whichever one ends up saved.
    """
    tracker = Tracker.from_folder(spark, folder)
    model_folder = model_folder or scratch_folder(spark, "model")
    issues = materialize(
        merge_issue_changes(tracker.issues, tracker.updates).select(*FACT_INPUTS[ISSUE])
    )
    snapshot, current = map_concurrently(
        spark, FeatureTable.build, [tracker, tracker.with_issues(issues)]
    )
    if not DelayModel.is_stored(spark, model_folder):
        recipes.RISK_MODEL.fit(snapshot.train, snapshot.vocabulary).save(model_folder)

    joined = current.rows.join(
        snapshot.split_rows.select(*ROW_KEYS, "subset").hint("merge"),
        list(ROW_KEYS),
        "left",
    )
    split_df = joined.select(
        *ROW_KEYS, isnull("subset").alias("is_new"), "subset", "label", "features"
    )
    split_df = materialize(split_df.fillna("train", "subset"))
    recipe = replace(
        recipes.RISK_MODEL, params=DelayModel.load(spark, model_folder).params
    )
    challenger = recipe.fit(split_df.filter("subset = 'train'"), current.vocabulary)
    promotion = promote_if_better(
        challenger, model_folder, split_df.drop("features"), current.tallies, min_lead
    )
    scored_df = promotion.scored.withColumn("promoted", lit(promotion.promoted))
    return with_model_probability(
        scored_df, DelayModel.load(spark, model_folder), current.tallies, "stored"
    )


def train_from_database(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Train the risk model on the database at ``url`` or ``DATABASE_URL``; export features and model to ``folder``.

    Return every feature row's totals and label, with the prediction of the model saved in ``folder``/model.
    """
    database = Database.from_url(url)
    # Materialize each table once to avoid further database load and string comparisons under the database's collation.
    tracker = Tracker(
        spark,
        lambda _, table: materialize(
            database.read(spark, table).select(*FACT_INPUTS[table])
        ),
    )
    table = FeatureTable.build(tracker)
    write_export(table, folder)
    recipes.RISK_MODEL.fit(table.train, table.vocabulary).save(f"{folder}/model")
    model = DelayModel.load(spark, f"{folder}/model")
    predictions = predict(table.split_rows, model.ensemble).select(
        *ROW_KEYS, "subset", _n_features_column(model), "probability", "prediction"
    )
    return (
        labels_from_aggregates(table.tallies)
        .drop("overrun")
        .join(predictions, list(ROW_KEYS))
    )


def train_with_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the risk model with status share features added, save it to ``output``, and report their importance."""
    output = output or scratch_folder(spark, "model")
    tracker = Tracker.from_folder(spark, folder)
    table = FeatureTable.build(tracker, families=ATTRIBUTES_WITH_STATUS)
    recipes.RISK_MODEL.fit(table.train, table.vocabulary).save(output)

    model = DelayModel.load(spark, output)
    status_vocab = model.vocabulary.filter(col("attribute") == STATUS)
    importance = (
        model.used_features.join(status_vocab, "feature_index", "semi")
        .agg(total("importance"))
        .first()[0]
    )
    shares = assemble_features(table.tallies, status_vocab, exclude=EFFORT_COLS).select(
        *ROW_KEYS,
        _n_features_column(model),
        size("features").cast("bigint").alias("n_statuses"),
        aggregate(
            map_values("features"), lit(0.0), lambda acc, share: acc + share
        ).alias("status_sum"),
        lit(importance).alias("status_importance"),
    )
    predictions = model.score(table.tallies).select(
        *ROW_KEYS, "probability", "prediction"
    )
    join_keys = list(ROW_KEYS)
    return (
        table.split_rows.select(*join_keys, "subset", "label")
        .join(shares, join_keys)
        .join(predictions, join_keys)
    )


def _n_features_column(model: DelayModel) -> Column:
    return lit(count_predictors(model.vocabulary)).cast("bigint").alias("n_features")


def _fit_and_predict(table: FeatureTable, recipe: ModelRecipe) -> DataFrame:
    model = recipe.fit(table.train, table.vocabulary)
    return predict(table.split_rows, model.ensemble).select(
        *ROW_KEYS, "subset", "label", "probability", "prediction"
    )
