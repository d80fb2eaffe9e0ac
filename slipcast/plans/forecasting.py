"""Point-in-time forecasts that use only the data available at a release's midpoint or at the start of its year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, year

from slipcast.functions.effort import ESTIMATE_COL, TIME_SPENT_COL
from slipcast.models.fitting import fit_many
from slipcast.models.recipes import PLAIN_BOOSTING
from slipcast.models.scoring import predict
from slipcast.models.training_set import TrainingSet
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import (
    ROW_KEYS,
    TOTAL_ATTRIBUTE,
    merge_aggregates,
    compute_overrun_labels,
    labels_from_aggregates,
    aggregate_by_category,
)
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.linking import get_project_facts
from slipcast.operators.sampling import LABELS, stratified_split
from slipcast.operators.worklogs import compute_timespent_at_cutoff
from slipcast.sources.scratch import materialize, create_small_df
from slipcast.sources.tracker import Tracker

FORECAST_COLUMNS = ("probability", "prediction")


def midpoint_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each release will overrun, using the issues and worklog entries created up to its midpoint."""
    snapshot, aggregates = _build_midpoint_snapshot(Tracker.from_folder(spark, folder))
    table = FeatureTable(aggregates)
    rows = stratified_split(
        materialize(
            snapshot.join(table.rows.drop("label").hint("merge"), list(ROW_KEYS))
        )
    )
    model = PLAIN_BOOSTING.fit(rows.filter("subset = 'train'"), table.vocabulary)
    return predict(rows, model.ensemble).select(
        *snapshot.drop("label").columns, "subset", "label", *FORECAST_COLUMNS
    )


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run an expanding-window backtest, predicting each year's releases with a model trained on all earlier years.

    Time spent is excluded from the features. A year gets null predictions unless its training data has both late
    and on-time rows. The models for all years are fitted together.
    """
    tracker = Tracker.from_folder(spark, folder)
    release_years = tracker.versions.select(
        "cod_version", year("release_date").alias("release_year")
    ).dropna()
    features = FeatureTable.build(tracker, exclude=[TIME_SPENT_COL]).rows
    features_with_year = materialize(
        lookup(features, release_years, "cod_version", spread_by="cod_project")
    )
    yearly_counts = sorted(
        features_with_year.groupBy("release_year")
        .agg(*[count_if(col("label") == label) for label in LABELS])
        .collect()
    )
    history_counts = np.cumsum(
        [(0, 0), *(counts for _, *counts in yearly_counts)], axis=0
    )[:-1].tolist()
    history_stats = create_small_df(
        spark,
        [
            (yearly_counts[fold].release_year, fold, sum(counts), counts[1])
            for fold, counts in enumerate(history_counts)
        ],
        "release_year int, part int, n_history bigint, n_history_late bigint",
    )
    rows = features_with_year.join(broadcast(history_stats), "release_year")
    fold_col = col("part")

    eligible_folds = [fold for fold, counts in enumerate(history_counts) if all(counts)]
    null_predictions = {
        "probability": lit(None).cast("double"),
        "prediction": lit(None).cast("int"),
    }
    forecasts = [
        rows.filter(~fold_col.isin(eligible_folds)).withColumns(null_predictions)
    ]
    if eligible_folds:
        with TrainingSet(
            rows.filter(fold_col < eligible_folds[-1]), ROW_KEYS, fold_col
        ) as training_set:
            models = fit_many(
                training_set,
                [
                    (PLAIN_BOOSTING.params, training_set.weights(range(fold)))
                    for fold in eligible_folds
                ],
            )
            forecasts += [
                predict(rows.filter(fold_col == eligible_folds[index]), ensemble)
                for index, ensemble in models
            ]
    return union_all(forecasts).select(
        *ROW_KEYS,
        "release_year",
        "label",
        "n_history",
        "n_history_late",
        *FORECAST_COLUMNS,
    )


def _build_midpoint_snapshot(tracker: Tracker) -> tuple[DataFrame, DataFrame]:
    """Return a snapshot (``cutoff``, totals and final ``label`` per feature row) and the aggregates as of the cutoff."""
    start = col("start_date")
    end = col("release_date")
    # Interval division rounds up, so subtract from the end to round the midpoint down.
    cutoffs = tracker.versions.filter(start <= end).select(
        "cod_version", (end - (end - start) / 2).alias("cutoff")
    )
    facts = get_project_facts(tracker, "created", "cod_worklog")
    facts = materialize(
        lookup(facts, cutoffs, "cod_version", spread_by="cod_issue", like=tracker.links)
    )
    labels = materialize(
        compute_overrun_labels(facts, F.max("cutoff").alias("cutoff")).select(
            *ROW_KEYS, "cutoff", "label"
        )
    )

    facts_at_cutoff = facts.filter("created <= cutoff")
    zero = lit(0).cast("bigint")
    # An extra aggregate per feature row adds its logged time and preserves rows with no issues at the cutoff.
    logged_time = union_all(
        [
            compute_timespent_at_cutoff(facts_at_cutoff, tracker.entries),
            labels.withColumn(TIME_SPENT_COL, zero),
        ]
    ).withColumns(
        {
            "attribute": lit(TOTAL_ATTRIBUTE),
            "category": lit(""),
            "n_issues": zero,
            ESTIMATE_COL: zero,
        }
    )
    aggregates = materialize(
        merge_aggregates(
            aggregate_by_category(facts_at_cutoff.withColumn(TIME_SPENT_COL, zero)),
            logged_time,
        )
    )
    cutoff_totals = labels_from_aggregates(aggregates).selectExpr(
        *ROW_KEYS,
        "n_issues AS n_known",
        f"{ESTIMATE_COL} AS known_estimate",
        f"{TIME_SPENT_COL} AS known_spent",
    )
    return labels.join(cutoff_totals, list(ROW_KEYS)), aggregates
