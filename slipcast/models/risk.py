"""Aggregate scored feature rows into a delay risk per release, and attribute it to features and epics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    map_filter,
    map_keys,
    zeroifnull,
)

from slipcast.models.delay_model import DelayModel
from slipcast.models.scoring import with_probability
from slipcast.operators.encoding import get_predictors
from slipcast.operators.features import ROW_KEYS, is_epic
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import top_k_per_group
from slipcast.sources.scratch import materialize


def compute_version_risks(scored: DataFrame) -> DataFrame:
    """Return one row per release, with ``delay_risk`` as the unweighted mean of its rows' probabilities, in percent."""
    min_prob = F.min("probability")
    max_prob = F.max("probability")
    # Clamp the mean: floating-point error can push the average of equal values just outside [min, max].
    mean = least(greatest(avg("probability"), min_prob), max_prob)
    return scored.groupBy("cod_version").agg(
        count("*").alias("n_rows"),
        F.sum("n_issues").alias("n_issues"),
        min_prob.alias("min_probability"),
        max_prob.alias("max_probability"),
        (100 * mean).alias("delay_risk"),
        F.sum("prediction").alias("n_delayed"),
    )


def compute_feature_importances(model: DelayModel) -> DataFrame:
    """Return each predictor's name, index, ``n_splits`` and ``importance`` (its share of the total split gain)."""
    importances = (
        get_predictors(model.vocabulary)
        .join(model.used_features, "feature_index", "left")
        .fillna(0)
    )
    return importances.select("feature", "feature_index", "n_splits", "importance")


def get_top_epics(model: DelayModel, category_counts: DataFrame, k: int) -> DataFrame:
    """Return each release's top ``k`` epics by ``impact``: the epic's importance times its issue count in the release."""
    counts = (
        _get_epic_counts(category_counts)
        .groupBy("cod_version", "cod_epic")
        .agg(F.sum("n_issues").alias("n_issues"))
    )
    importances = _get_used_epics(model).join(model.used_features, "feature_index")
    joined = lookup(
        counts, importances, "cod_epic", "left", spread_by="cod_version"
    ).fillna(0, "importance")
    impacts = joined.withColumn("impact", col("importance") * col("n_issues"))
    ranked = top_k_per_group(
        impacts, ["cod_version"], [desc("impact"), "cod_epic"], k, "impact_rank"
    )
    return ranked.select(
        "cod_version", "impact_rank", "cod_epic", "n_issues", "importance", "impact"
    )


def compute_epic_effects(model: DelayModel, category_counts: DataFrame) -> DataFrame:
    """Return each epic's contribution to each release's ``delay_risk`` in points, negative if it lowers the risk.

    Uses feature ablation: the release is rescored as if the epic's issues had no epic, with totals and shares unchanged.
    Only epics that the model splits on can affect the score, so only those are rescored.
    """
    scored = materialize(model.score(category_counts))
    variants = scored.withColumn("feature_index", explode(map_keys("features")))
    without_epic = map_filter(
        "features", lambda index, _: index != col("feature_index")
    )
    variants = lookup(
        variants, _get_used_epics(model), "feature_index", spread_by=ROW_KEYS
    ).select(
        "cod_version",
        "cod_epic",
        col("probability").alias("with_epic"),
        without_epic.alias("features"),
    )
    delta = col("with_epic") - col("probability")
    deltas = with_probability(variants, model.ensemble).select(
        "cod_version", "cod_epic", delta.alias("shift")
    )
    epics = (
        union_all([_get_epic_counts(category_counts), deltas])
        .groupBy("cod_version", "cod_epic")
        .agg(
            F.sum("n_issues").alias("n_issues"),
            zeroifnull(F.sum("shift")).alias("shift"),
        )
    )
    risks = compute_version_risks(scored).select("cod_version", "n_rows", "delay_risk")
    contribution = 100 * col("shift") / col("n_rows")
    return lookup(epics, risks, "cod_version", spread_by="cod_epic").select(
        "cod_version",
        "cod_epic",
        "n_issues",
        "delay_risk",
        (col("delay_risk") - contribution).alias("risk_without_epic"),
        contribution.alias("contribution"),
    )


def _get_epic_counts(category_counts: DataFrame) -> DataFrame:
    epic_counts = category_counts.filter(is_epic()).dropna(subset="cod_project")
    return epic_counts.select("cod_version", "cod_epic", "n_issues")


def _get_used_epics(model: DelayModel) -> DataFrame:
    epics = model.used_vocabulary.filter(is_epic())
    return epics.selectExpr("try_cast(category AS bigint) AS cod_epic", "feature_index")
