"""Entry points for fitting any ensemble type, individually or in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from slipcast.models.boosting import BoostingParams, fit_boosters
from slipcast.models.exact_boosting import ExactBoostingParams, fit_exact_boosters
from slipcast.models.forest import ForestParams, fit_forests
from slipcast.models.training_set import TrainingSet
from slipcast.models.trees import Ensemble

Params = BoostingParams | ExactBoostingParams | ForestParams
ClassWeights = Callable[[Mapping[int, int]], Mapping[int, float]]


def fit_many(
    data: TrainingSet, fits: Sequence[tuple[Params, np.ndarray]]
) -> Iterator[tuple[int, Ensemble]]:
    """Fit a batch of models of the same type, yielding each one's index in ``fits`` and its ensemble on completion."""
    learners = {
        BoostingParams: fit_boosters,
        ExactBoostingParams: fit_exact_boosters,
        ForestParams: fit_forests,
    }
    return learners[type(fits[0][0])](data, fits) if fits else iter(())


def fit_one(
    data: TrainingSet, params: Params, class_weights: ClassWeights | None = None
) -> Ensemble:
    """Fit one model on the full training set."""
    ((_, ensemble),) = fit_many(
        data, [(params, data.weights(class_weights=class_weights))]
    )
    return ensemble


def fit_dataframe(
    df: DataFrame,
    ids: Sequence[str],
    params: Params,
    class_weights: ClassWeights | None = None,
) -> Ensemble:
    """Fit one model on a DataFrame with ``features`` and ``label`` columns."""
    with TrainingSet(df, ids) as data:
        return fit_one(data, params, class_weights)
