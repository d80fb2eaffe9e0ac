"""``pyspark.ml`` pipeline stages for feature encoding and tree ensembles.

The stages work with standard pipelines, evaluators and validators, and fitted pipelines can be saved and loaded as
usual. The vocabulary and trees are stored as Parquet tables alongside each stage's params.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from threading import Lock
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from slipcast.functions.vectors import to_sparse_map
from slipcast.models import fitting
from slipcast.models.boosting import BoostingParams
from slipcast.models.exact_boosting import ExactBoostingParams
from slipcast.models.forest import ForestParams
from slipcast.models.scoring import with_probability
from slipcast.models.training_set import TrainingSet
from slipcast.models.trees import NODE_DTYPE, Ensemble
from slipcast.operators.encoding import assemble_features, fit_vocabulary
from slipcast.operators.features import (
    ATTRIBUTES,
    ROW_KEYS,
    aggregate_by_category,
    drop_rare_epics,
)
from slipcast.operators.oversampling import smote
from slipcast.operators.sampling import balanced_weights, positive_weights
from slipcast.sources.scratch import materialize

CLASS_WEIGHTS = {None: None, "balanced": balanced_weights, "positive": positive_weights}
PARAMS_TYPES = {
    kind.__name__: kind for kind in (BoostingParams, ExactBoostingParams, ForestParams)
}
STORED_FIELDS = ("tree", "node", "feature", "threshold", "gain", "value")


def param(name: str, doc: str) -> Param:
    """Create a ``Param`` for declaration in a class body."""
    return Param(Params._dummy(), name, doc)


def fit_lazily(
    fit_all: Callable, rows: DataFrame, candidates: Sequence
) -> Iterator[tuple[int, Model]]:
    """Return a thread-safe iterator of ``(index, model)``. The first ``next`` calls ``fit_all(rows, candidates)``."""
    indices = iter(range(len(candidates)))
    models = {}
    lock = Lock()

    def next_model() -> tuple[int, Model]:
        with lock:
            index = next(indices)
            if not models:
                models.update(fit_all(rows, candidates))
            return index, models.pop(index)

    return iter(next_model, None)


class HasClassWeight(Params):
    class_weight = param(
        "class_weight",
        "None; 'balanced'; or 'positive', which weights only the late rows.",
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(class_weight=None)

    @property
    def class_weights(self) -> fitting.ClassWeights | None:
        if (scheme := self.getOrDefault(self.class_weight)) not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weight is one of {list(CLASS_WEIGHTS)}, not {scheme!r}."
            )
        return CLASS_WEIGHTS[scheme]


class StoredInTables(Model, MLReadable, MLWritable):
    """A model persisted as one table, named ``TABLE``, plus JSON-serializable ``details``."""

    TABLE: ClassVar[str]

    def state(self, spark: SparkSession) -> tuple[DataFrame, dict]:
        raise NotImplementedError

    @classmethod
    def from_state(cls, table: DataFrame, details: dict) -> StoredInTables:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(MLWriter):
    def __init__(self, model: StoredInTables):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        table, details = self._model.state(self.sparkSession)
        DefaultParamsWriter.saveMetadata(
            self._model, path, self.sparkSession, {"details": details}
        )
        table.withColumn("stage_id", lit(self._model.uid)).write.parquet(
            f"{path}/{self._model.TABLE}"
        )


class _TableModelReader(MLReader):
    def __init__(self, kind: type[StoredInTables]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> StoredInTables:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/{self._kind.TABLE}")
        if not table.filter(col("stage_id") != metadata["uid"]).isEmpty():
            raise ValueError(
                f"{path} holds parts of different models; save the model again."
            )
        model = self._kind.from_state(
            table.drop("stage_id"), metadata["details"]
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _EncoderParams(Params):
    families = param("families", "The issue columns whose values become features.")
    exclude = param(
        "exclude", "The names of features that are hidden from later stages."
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(families=list(ATTRIBUTES), exclude=[])


class FeatureEncoder(
    Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a vocabulary on issue facts, such as those produced by the ``linking`` module."""

    min_epic_rows = param("min_epic_rows", "Epics in fewer feature rows are left out.")

    def __init__(self, **values):
        super().__init__()
        self._setDefault(min_epic_rows=0)._set(**values)

    def _fit(self, facts: DataFrame) -> FeatureEncoderModel:
        category_counts = materialize(
            aggregate_by_category(facts, self.getOrDefault(self.families))
        )
        if min_rows := self.getOrDefault(self.min_epic_rows):
            category_counts = drop_rare_epics(category_counts, min_rows)
        return self._copyValues(FeatureEncoderModel(fit_vocabulary(category_counts)))


class FeatureEncoderModel(StoredInTables, _EncoderParams):
    """Aggregates issue facts into feature rows: keys, n_issues, label and a sparse map. Unseen categories are ignored."""

    TABLE = "vocabulary"

    def __init__(self, vocabulary: DataFrame, **values):
        super().__init__()
        self.vocabulary = vocabulary
        self._set(**values)

    def _transform(self, facts: DataFrame) -> DataFrame:
        category_counts = aggregate_by_category(facts, self.getOrDefault(self.families))
        return assemble_features(
            category_counts, self.vocabulary, self.getOrDefault(self.exclude)
        )

    def state(self, spark: SparkSession) -> tuple[DataFrame, dict]:
        return self.vocabulary, {}

    @classmethod
    def from_state(cls, table: DataFrame, details: dict) -> FeatureEncoderModel:
        return cls(table)


class ScoringParams(
    shared.HasFeaturesCol,
    shared.HasPredictionCol,
    shared.HasProbabilityCol,
    shared.HasRawPredictionCol,
    shared.HasThreshold,
):
    def _features(self, rows: DataFrame) -> Column:
        """Return the features column as a sparse map, converting it from an MLlib vector if needed."""
        name = self.getFeaturesCol()
        return (
            to_sparse_map(name)
            if rows.schema[name].dataType == VectorUDT()
            else col(name)
        ).alias("features")


class TreesModel(StoredInTables, ScoringParams):
    """Adds a class probability vector, also used as the raw prediction, and a prediction of 0.0 or 1.0."""

    TABLE = "trees"

    def __init__(self, settings: fitting.Params, ensemble: Ensemble, **values):
        super().__init__()
        self.settings, self.ensemble = settings, ensemble
        self._set(**values)

    def _transform(self, rows: DataFrame) -> DataFrame:
        scored = with_probability(
            rows.select(struct("*").alias("given"), self._features(rows)), self.ensemble
        )
        delay_prob = col("probability")
        class_probs = array_to_vector(array(1 - delay_prob, delay_prob))
        return scored.select(
            "given.*",
            class_probs.alias(self.getRawPredictionCol()),
            class_probs.alias(self.getProbabilityCol()),
            (delay_prob > self.getThreshold())
            .cast("double")
            .alias(self.getPredictionCol()),
        )

    def state(self, spark: SparkSession) -> tuple[DataFrame, dict]:
        details = {
            "kind": type(self.settings).__name__,
            "settings": asdict(self.settings),
        }
        return build_node_table(spark, self.ensemble), details

    @classmethod
    def from_state(cls, table: DataFrame, details: dict) -> TreesModel:
        arrow_table = table.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        nodes = np.zeros(len(arrow_table), NODE_DTYPE)
        for field in STORED_FIELDS:
            nodes[field] = arrow_table[field].to_numpy()
        settings = PARAMS_TYPES[details["kind"]](**details["settings"])
        return cls(
            settings, Ensemble(nodes, averaged=isinstance(settings, ForestParams))
        )


def build_node_table(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Return one row per tree node, with ``STORED_FIELDS`` as columns."""
    return spark.createDataFrame(
        pa.table(
            {name: np.ascontiguousarray(ensemble.nodes[name]) for name in STORED_FIELDS}
        )
    )


class _TreesEstimator(
    Estimator,
    ScoringParams,
    shared.HasLabelCol,
    HasClassWeight,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base tree estimator. Each ``SETTINGS`` field not already declared becomes a param with the same default."""

    SETTINGS: ClassVar[type]
    id_cols = param(
        "id_cols", "The columns that identify a row. Random draws follow them."
    )
    oversample = param(
        "oversample", "Whether the labels are balanced with synthetic rows first."
    )

    def __init__(self, **values):
        super().__init__()
        self._defaults = {
            name: value
            for name, value in asdict(self.SETTINGS()).items()
            if not self.hasParam(name)
        }
        for name in self._defaults:
            setattr(self, name, Param(self, name, f"As in {self.SETTINGS.__name__}."))
        self._setDefault(
            id_cols=list(ROW_KEYS), oversample=False, **self._defaults
        )._set(**values)

    def _fit(self, rows: DataFrame) -> TreesModel:
        return _fit_together(rows, [self])[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, TreesModel]]:
        """Return a thread-safe iterator that fits all candidates in shared passes when the first model is requested."""
        return fit_lazily(
            _fit_together,
            dataset,
            [self.copy(dict(param_map)) for param_map in paramMaps],
        )

    def _settings(self) -> fitting.Params:
        return self.SETTINGS(
            **{name: self.getOrDefault(name) for name in self._defaults}
        )

    def _preparation(self) -> str:
        """Return a key for the preprocessing params. Estimators with the same key can share a training set."""
        return repr(
            [
                self.getOrDefault(name)
                for name in ("featuresCol", "labelCol", "id_cols", "oversample")
            ]
        )

    def _training_set(self, rows: DataFrame) -> TrainingSet:
        id_cols = self.getOrDefault(self.id_cols)
        label = col(self.getLabelCol()).cast("int")
        rows = materialize(
            rows.select(*id_cols, self._features(rows), label.alias("label"))
        )
        if self.getOrDefault(self.oversample):
            return TrainingSet(materialize(smote(rows, id_cols)), [*id_cols, "copy_no"])
        return TrainingSet(rows, id_cols)


def _fit_together(
    rows: DataFrame, estimators: Sequence[_TreesEstimator]
) -> dict[int, TreesModel]:
    settings = [estimator._settings() for estimator in estimators]
    groups = defaultdict(list)
    models = {}
    for index, estimator in enumerate(estimators):
        groups[estimator._preparation()].append(index)
    for indices in groups.values():
        with estimators[indices[0]]._training_set(rows) as data:
            fit_specs = [
                (settings[i], data.weights(class_weights=estimators[i].class_weights))
                for i in indices
            ]
            for position, ensemble in fitting.fit_many(data, fit_specs):
                index = indices[position]
                models[index] = estimators[index]._copyValues(
                    TreesModel(settings[index], ensemble)
                )
    return models


class BoostedTrees(_TreesEstimator):
    """Second-order boosting with L1 and L2 regularization; see ``BoostingParams``."""

    SETTINGS = BoostingParams


class ExactBoostedTrees(_TreesEstimator):
    """Gradient boosting with exact split finding over all thresholds; see ``ExactBoostingParams``."""

    SETTINGS = ExactBoostingParams


class RandomForest(_TreesEstimator):
    """A random forest on sparse rows; see ``ForestParams``."""

    SETTINGS = ForestParams
