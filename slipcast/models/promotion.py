"""Champion/challenger promotion: replace a stored model only if the new one performs better on held-out rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from slipcast.models.delay_model import DelayModel
from slipcast.models.scoring import THRESHOLD
from slipcast.operators.features import ROW_KEYS
from slipcast.sources.scratch import materialize


class PromotionResult(NamedTuple):
    """The rows scored by both models, each model's number of correct test predictions, and the promotion decision."""

    scored: DataFrame
    old_hits: int
    new_hits: int
    promoted: bool


def promote_if_better(
    new_model: DelayModel,
    folder: str,
    df: DataFrame,
    category_counts: DataFrame,
    min_lead: int = 1,
) -> PromotionResult:
    """Save ``new_model`` to ``folder`` if it beats the stored model by at least ``min_lead`` correct test predictions.

    ``df`` must have the row keys, ``label`` and ``subset``. Each model encodes ``category_counts`` with its own
    vocabulary. Trees and vocabulary are replaced together, and readers see the old model until the new one is complete.
    """
    if min_lead < 1:
        raise ValueError("A model that is no better must not be promoted.")
    old_model = DelayModel.load(df.sparkSession, folder)
    scored = materialize(
        with_model_probability(
            with_model_probability(df, old_model, category_counts, "old"),
            new_model,
            category_counts,
            "new",
        )
    )
    old_correct, new_correct = (
        scored.filter("subset = 'test'")
        .agg(_count_correct("old"), _count_correct("new"))
        .first()
    )
    if promoted := new_correct - old_correct >= min_lead:
        new_model.save(folder)
    return PromotionResult(scored, old_correct, new_correct, promoted)


def with_model_probability(
    df: DataFrame, model: DelayModel, category_counts: DataFrame, prefix: str
) -> DataFrame:
    """Add the model's predicted probability as ``<prefix>_probability``."""
    predictions = model.score(category_counts).select(
        *ROW_KEYS, col("probability").alias(f"{prefix}_probability")
    )
    return df.join(predictions, list(ROW_KEYS))


def _count_correct(prefix: str) -> Column:
    return count_if(
        (col(f"{prefix}_probability") > THRESHOLD).cast("int") == col("label")
    )
