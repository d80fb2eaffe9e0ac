"""Jobs that score releases for delay risk and explain the predictions.

The jobs load the model saved in ``model_folder``. If it is omitted, they first fit the risk model on the training set.
Jobs that accept ``versions`` (IDs or a DataFrame with ``cod_version``) score only those releases. Each issue is still
assigned to the release of its first link, so a release's results do not depend on which other releases are requested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    zeroifnull,
)

from slipcast.models import risk
from slipcast.models.delay_model import DelayModel
from slipcast.models.recipes import RISK_MODEL, ensure_risk_model
from slipcast.models.scoring import THRESHOLD
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import ROW_KEYS, aggregate_by_category
from slipcast.operators.joins import lookup
from slipcast.operators.linking import get_project_facts
from slipcast.operators.ranking import with_row_number
from slipcast.sources.scratch import materialize, scratch_folder, create_small_df
from slipcast.sources.tracker import Tracker

TOP_EPICS = 5

Versions = DataFrame | Iterable[int]


def predict_probability(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    threshold: float = THRESHOLD,
    versions: Versions | None = None,
) -> DataFrame:
    """Predict each feature row's delay probability and label using only a saved model."""
    model, category_counts = _load_model_and_counts(
        Tracker.from_folder(spark, folder), model_folder, versions
    )
    return model.score(category_counts, threshold).drop("features")


def delay_risk(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    threshold: float = THRESHOLD,
    versions: Versions | None = None,
) -> DataFrame:
    """Batch-score each release's delay risk as a percentage, using only a saved model and its vocabulary."""
    return risk.compute_version_risks(
        predict_probability(spark, folder, model_folder, threshold, versions)
    )


def score_releases(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    threshold: float = THRESHOLD,
    versions: Versions | None = None,
) -> DataFrame:
    """Return the risk, delay flag and highest-impact epics of the requested releases (default: all unreleased).

    Each requested release gets one row. Releases without feature rows get a null risk and flag and empty epic arrays.
    """
    tracker = Tracker.from_folder(spark, folder)
    version_ids = _distinct_version_ids(
        spark,
        (
            tracker.versions.filter("released IS NOT TRUE")
            if versions is None
            else versions
        ),
    )
    model, category_counts = _load_model_and_counts(tracker, model_folder, version_ids)
    category_counts = materialize(category_counts)
    ranked = sort_array(collect_list(struct("impact_rank", "cod_epic", "impact")))
    epics = (
        risk.get_top_epics(model, category_counts, TOP_EPICS)
        .groupBy("cod_version")
        .agg(ranked.alias("ranked"))
    )
    scores = risk.compute_version_risks(model.score(category_counts)).join(
        epics.hint("merge"), "cod_version", "left"
    )
    return version_ids.join(scores.hint("merge"), "cod_version", "left").select(
        "cod_version",
        *[zeroifnull(name).alias(name) for name in ("n_rows", "n_issues")],
        "delay_risk",
        (col("delay_risk") / 100 > threshold).cast("int").alias("delayed"),
        coalesce("ranked.cod_epic", array()).alias("top_epics"),
        coalesce("ranked.impact", array()).alias("top_impacts"),
    )


def flag_delayed_releases(
    spark: SparkSession, folder: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on released versions and flag the unreleased ones whose delay probability exceeds ``threshold``."""
    released, unreleased = FeatureTable.by_release_state(
        Tracker.from_folder(spark, folder)
    )
    scored = RISK_MODEL.fit(released.rows, released.vocabulary).score(
        unreleased.tallies, threshold
    )
    return scored.select(
        *ROW_KEYS, "label", "probability", col("prediction").alias("delayed")
    )


def rank_feature_importances(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Rank all features, including epics, by their share of the model's total split gain."""
    model = _load_or_train_model(Tracker.from_folder(spark, folder), model_folder)
    return with_row_number(
        risk.compute_feature_importances(model),
        [desc("importance"), "feature_index"],
        "importance_rank",
    )


def top_impacting_epics(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    k: int = TOP_EPICS,
    versions: Versions | None = None,
) -> DataFrame:
    """Return the ``k`` epics with the largest impact, positive or negative, on each release's prediction."""
    return risk.get_top_epics(
        *_load_model_and_counts(
            Tracker.from_folder(spark, folder), model_folder, versions
        ),
        k,
    )


def compute_epic_contributions(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    versions: Versions | None = None,
) -> DataFrame:
    """Compute each epic's signed contribution to each release's delay risk, in percentage points."""
    model, category_counts = _load_model_and_counts(
        Tracker.from_folder(spark, folder), model_folder, versions
    )
    return risk.compute_epic_effects(model, materialize(category_counts))


def _load_or_train_model(tracker: Tracker, model_folder: str | None) -> DelayModel:
    spark = tracker.spark
    return DelayModel.load(
        spark,
        model_folder
        or ensure_risk_model(spark, tracker, scratch_folder(spark, "model")),
    )


def _load_model_and_counts(
    tracker: Tracker, model_folder: str | None, versions: Versions | None
) -> tuple[DelayModel, DataFrame]:
    model = _load_or_train_model(tracker, model_folder)
    facts = get_project_facts(tracker, *model.attributes)
    if versions is not None:
        version_ids = _distinct_version_ids(tracker.spark, versions)
        facts = lookup(
            facts,
            version_ids,
            "cod_version",
            "semi",
            spread_by="cod_issue",
            like=tracker.links,
        )
    return model, aggregate_by_category(facts, model.attributes)


def _distinct_version_ids(spark: SparkSession, versions: Versions) -> DataFrame:
    if isinstance(versions, DataFrame):
        return versions.select("cod_version").distinct()
    return create_small_df(spark, zip(set(versions)), "cod_version bigint")
