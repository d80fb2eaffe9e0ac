"""Baseline evaluations that measure how well existing tracker signals predict an overrun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from slipcast.functions.effort import is_late
from slipcast.operators import metrics
from slipcast.operators.features import compute_overrun_labels
from slipcast.operators.linking import issue_facts
from slipcast.sources.tracker import Tracker


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for the tracker's overdue flag as a predictor of the label."""
    return metrics.classification_report(
        _predict_from_overdue_flag(Tracker.from_folder(spark, folder))
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the overdue flag over all feature rows."""
    return metrics.confusion(
        _predict_from_overdue_flag(Tracker.from_folder(spark, folder))
    )


def accuracy_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accuracy of the overdue flag and of the majority-class baseline for each project."""
    confusion_counts = metrics.confusion(
        _predict_from_overdue_flag(Tracker.from_folder(spark, folder)), ["cod_project"]
    )
    return confusion_counts.withColumn(
        "majority_share", expr("greatest(tp + fn, tn + fp) / n_rows")
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall per threshold, predicting late when the share of overrun issues exceeds it."""
    labeled_rows = compute_overrun_labels(
        issue_facts(Tracker.from_folder(spark, folder)),
        count_if(is_late()).alias("n_over"),
    )
    return metrics.threshold_sweep(labeled_rows, "n_over", "n_issues")


def _predict_from_overdue_flag(tracker: Tracker) -> DataFrame:
    predictions = tracker.versions.select(
        "cod_version", col("overdue").eqNullSafe(True).cast("int").alias("prediction")
    )
    return compute_overrun_labels(issue_facts(tracker)).join(predictions, "cod_version")
