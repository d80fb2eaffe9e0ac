"""A fitted model bundled with its feature vocabulary, with support for saving and loading."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipcast.models.fitting import Params
from slipcast.models.scoring import THRESHOLD, predict
from slipcast.models.stages import FeatureEncoderModel, TreesModel
from slipcast.models.trees import Ensemble
from slipcast.operators.encoding import assemble_features
from slipcast.operators.features import ATTRIBUTES, STATUS, ATTRIBUTES_WITH_STATUS
from slipcast.sources.scratch import hadoop_path, create_small_df

SUCCESS_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class DelayModel:
    params: Params
    ensemble: Ensemble
    vocabulary: DataFrame

    @cached_property
    def used_features(self) -> DataFrame:
        """The features used in splits: ``feature_index``, ``n_splits`` and ``importance`` (fraction of total gain)."""
        splits = self.ensemble.nodes[self.ensemble.nodes["feature"] >= 0]
        features, inverse, n_splits = np.unique(
            splits["feature"], return_inverse=True, return_counts=True
        )
        gains = np.bincount(inverse, splits["gain"], len(features))
        records = zip(
            features.tolist(), n_splits.tolist(), (gains / gains.sum()).tolist()
        )
        schema = "feature_index bigint, n_splits bigint, importance double"
        return create_small_df(self.vocabulary.sparkSession, records, schema)

    @cached_property
    def used_vocabulary(self) -> DataFrame:
        """The categories used in splits. Unlike the full vocabulary, this subset is bounded by the model size."""
        used_df = self.vocabulary.join(self.used_features, "feature_index", "semi")
        return used_df.sparkSession.createDataFrame(used_df.toArrow(), used_df.schema)

    @cached_property
    def attributes(self) -> tuple[str, ...]:
        """The issue columns that must be aggregated for this model."""
        return (
            ATTRIBUTES
            if self.vocabulary.filter(col("attribute") == STATUS).isEmpty()
            else ATTRIBUTES_WITH_STATUS
        )

    def score(self, counts_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Encode feature rows with the model's vocabulary and score them. Unseen categories are treated as absent.

        Only categories used in splits are assembled, so rows stay small even for a release that contains every epic.
        """
        return predict(
            assemble_features(counts_df, self.used_vocabulary), self.ensemble, threshold
        )

    def to_pipeline(self) -> PipelineModel:
        """Convert to a two-stage MLlib pipeline that transforms issue facts into scored feature rows."""
        encoder = FeatureEncoderModel(self.vocabulary, families=list(self.attributes))
        return PipelineModel([encoder, TreesModel(self.params, self.ensemble)])

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> DelayModel:
        encoder, trees_model = pipeline.stages
        return cls(trees_model.settings, trees_model.ensemble, encoder.vocabulary)

    def save(self, model_dir: str) -> None:
        """Write the model as a ``PipelineModel`` to a new versioned subdirectory.

        A version supersedes earlier ones only once its success marker is written. Earlier versions are never modified,
        so an interrupted save leaves the previous model in use.
        """
        spark = self.vocabulary.sparkSession
        path = f"{model_dir}/save-{max(_list_complete_saves(spark, model_dir), default=0) + 1}-{uuid.uuid4().hex}"
        self.to_pipeline().write().session(spark).save(path)
        file_system, marker_path = hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
        file_system.createNewFile(marker_path)

    @staticmethod
    def is_stored(spark: SparkSession, model_dir: str) -> bool:
        return bool(_list_complete_saves(spark, model_dir))

    @staticmethod
    def pipeline_path(spark: SparkSession, model_dir: str) -> str:
        """Return the path of the latest complete save, for use with ``PipelineModel.load``."""
        if not (saves := _list_complete_saves(spark, model_dir)):
            raise FileNotFoundError(f"No model is stored in {model_dir}.")
        return saves[max(saves)]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DelayModel:
        """Load the latest complete save, using only the files in its directory."""
        return cls.from_pipeline(
            PipelineModel.read()
            .session(spark)
            .load(cls.pipeline_path(spark, model_dir))
        )


def _list_complete_saves(spark: SparkSession, model_dir: str) -> dict[int, str]:
    """Return the paths of saves that have a success marker, keyed by version number."""
    file_system, dir_path = hadoop_path(spark, model_dir)
    entries = file_system.listStatus(dir_path) if file_system.exists(dir_path) else []
    names = [
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith("save-")
    ]
    complete_names = [
        name
        for name in names
        if file_system.exists(
            hadoop_path(spark, f"{model_dir}/{name}/{SUCCESS_MARKER}")[1]
        )
    ]
    return {
        int(name.split("-")[1]): f"{model_dir}/{name}"
        for name in sorted(complete_names)
    }
