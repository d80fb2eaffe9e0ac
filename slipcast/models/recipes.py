"""Standard model configurations: hyperparameters and class imbalance handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slipcast.models.boosting import BoostingParams
from slipcast.models.delay_model import DelayModel
from slipcast.models.exact_boosting import ExactBoostingParams
from slipcast.models.fitting import ClassWeights, Params, fit_dataframe
from slipcast.models.forest import ForestParams
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import ROW_KEYS
from slipcast.operators.oversampling import SAMPLE_KEYS, smote
from slipcast.operators.sampling import positive_weights
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker


@dataclass(frozen=True)
class ModelRecipe:
    params: Params
    oversample: bool = False
    class_weights: ClassWeights | None = None

    def fit(self, df: DataFrame, vocabulary: DataFrame) -> DelayModel:
        """Fit a model on labelled feature rows that were encoded with ``vocabulary``."""
        df, id_cols = (
            (materialize(smote(df)), SAMPLE_KEYS) if self.oversample else (df, ROW_KEYS)
        )
        return DelayModel(
            self.params,
            fit_dataframe(df, id_cols, self.params, self.class_weights),
            vocabulary,
        )


RANDOM_FOREST = ModelRecipe(
    ForestParams(n_estimators=100, max_depth=20, class_weight="balanced")
)
PLAIN_BOOSTING = ModelRecipe(
    BoostingParams(n_estimators=100, learning_rate=0.1, max_depth=3)
)
GRADIENT_BOOSTING = ModelRecipe(PLAIN_BOOSTING.params, oversample=True)
EXACT_BOOSTING = ModelRecipe(
    ExactBoostingParams(n_estimators=50, learning_rate=0.1, max_depth=3)
)
WEIGHTED_BOOSTING = ModelRecipe(
    BoostingParams(
        n_estimators=50,
        learning_rate=0.3,
        max_depth=6,
        subsample=0.8,
        colsample_bytree=0.8,
    ),
    class_weights=positive_weights,
)
RISK_MODEL = ModelRecipe(
    BoostingParams(
        n_estimators=50,
        learning_rate=0.3,
        max_depth=6,
        reg_lambda=1.0,
        reg_alpha=0.1,
        gamma=1.0,
    ),
    class_weights=positive_weights,
)


def ensure_risk_model(spark: SparkSession, tracker: Tracker, model_dir: str) -> str:
    """Fit and save the risk model on the tracker's training rows if ``model_dir`` has none. Return ``model_dir``."""
    if not DelayModel.is_stored(spark, model_dir):
        table = FeatureTable.build(tracker)
        RISK_MODEL.fit(table.train, table.vocabulary).save(model_dir)
    return model_dir
