"""The feature table of a tracker snapshot, with cached intermediate results shared between pipeline steps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slipcast.operators.encoding import assemble_features, fit_vocabulary
from slipcast.operators.features import (
    ATTRIBUTES,
    aggregate_by_category,
    drop_rare_epics,
)
from slipcast.operators.joins import lookup
from slipcast.operators.linking import issue_facts
from slipcast.operators.sampling import stratified_split
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker


class FeatureTable:
    """Materialized category aggregates and the DataFrames derived from them. Model input omits features in ``exclude``."""

    def __init__(self, aggregates: DataFrame, exclude: Sequence[str] = ()):
        self.tallies = aggregates
        self.exclude = exclude

    @classmethod
    def build(
        cls,
        tracker: Tracker,
        exclude: Sequence[str] = (),
        min_epic_rows: int = 0,
        families: Sequence[str] = ATTRIBUTES,
    ) -> FeatureTable:
        """Build the table for all releases, dropping epics that occur in fewer than ``min_epic_rows`` feature rows.

        ``families`` lists the issue columns whose values become features.
        """
        aggregates = materialize(
            aggregate_by_category(issue_facts(tracker, *families), families)
        )
        return cls(
            (
                materialize(drop_rare_epics(aggregates, min_epic_rows))
                if min_epic_rows
                else aggregates
            ),
            exclude,
        )

    @classmethod
    def by_release_state(cls, tracker: Tracker) -> tuple[FeatureTable, FeatureTable]:
        """Build two tables: one for released (historical) versions and one for all other (open) versions."""
        release_flags = tracker.versions.select(
            "cod_version", col("released").eqNullSafe(True).alias("released")
        )
        flagged = lookup(
            cls.build(tracker).tallies,
            release_flags,
            "cod_version",
            spread_by="category",
        )
        released = col("released")
        return cls(flagged.filter(released).drop(released)), cls(
            flagged.filter(~released).drop(released)
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        return fit_vocabulary(self.tallies)

    @cached_property
    def rows(self) -> DataFrame:
        """The labelled feature rows with their sparse ``features``."""
        return materialize(
            assemble_features(self.tallies, self.vocabulary, self.exclude)
        )

    @cached_property
    def split_rows(self) -> DataFrame:
        """The feature rows with a ``subset`` column that assigns each to train or test."""
        return stratified_split(self.rows)

    @property
    def train(self) -> DataFrame:
        return self.split_rows.filter("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.split_rows.filter("subset = 'test'")
