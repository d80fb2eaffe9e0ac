"""Distributed training pass that grows trees by one level.

A pass trains any number of models at once, so a whole parameter search scans the data no more often than its longest
fit. A boosted tree's aggregated histograms are cached for one pass where they were aggregated. The next pass then
builds histograms only for the lighter child of each split and derives the sibling by subtraction, which avoids most of
the computation and shuffle. Sums are exact, so the resulting trees are identical.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from slipcast.models.bins import Bins
from slipcast.models.histograms import (
    Histogram,
    ParentHistograms,
    Sample,
    find_best_splits,
    merge_best_splits,
    iter_level_histograms,
    histogram,
    select_lighter_siblings,
    filter_splittable,
)
from slipcast.models.training_set import (
    CACHE_LEVEL,
    RowBlock,
    TrainingSet,
    get_training_folds,
)
from slipcast.models.trees import OPEN, Ensemble, SplitRule, get_tree_ids
from slipcast.sources.scratch import release_rdd

VERSIONS_PER_CHECKPOINT = 8
# Up to this many candidate splits across all shards are collected directly, which avoids a reduce stage.
MAX_COLLECTED_SPLITS = 10_000

# A tree group's root sums (if the roots are new) and the best splits of its open leaves.
PassResult = tuple[np.ndarray, np.ndarray]


class TreeGroup(NamedTuple):
    """Trees of one ``model`` that are grown together.

    ``subtracts`` enables histogram subtraction, which requires that the group is in every pass and samples per tree.
    ``sample(nodes, is_counted, block)`` returns which rows contribute to which of the selected leaves.

    ``only`` restricts the search to a subset of features, which must be small enough to collect their sums. If
    ``revisits`` is set, the group has a single tree and gets the best split of every node, not just the open leaves.
    """

    model: int
    nodes: np.ndarray
    rule: SplitRule
    sample: Callable[[np.ndarray, np.ndarray, RowBlock], Sample]
    subtracts: bool = False
    only: np.ndarray | None = None
    revisits: bool = False

    @property
    def n_searched(self) -> int:
        return (
            len(self.nodes)
            if self.revisits
            else np.count_nonzero(self.nodes["feature"] == OPEN)
        )

    def histogram(self, block: RowBlock, feature_bits: int) -> Histogram:
        if self.revisits:
            is_counted = self.nodes["feature"] < 0
        else:
            is_counted = (
                select_lighter_siblings(self.nodes)
                if self.subtracts
                else self.nodes["feature"] == OPEN
            )
        sample = self.sample(self.nodes, is_counted, block)
        columns = block.columns
        if self.only is None:
            return histogram(
                columns, sample, self.nodes, is_counted, self.rule, feature_bits
            )
        columns = columns._replace(rare=columns.rare.of(self.only))
        hist = histogram(
            columns, sample, self.nodes, is_counted, self.rule, feature_bits
        )
        return hist.part(np.flatnonzero(np.isin(hist.features, self.only)))

    def choose(
        self, partials: list[Histogram], parents: ParentHistograms | None, bins: Bins
    ) -> tuple[PassResult, ParentHistograms | None]:
        """Find the best splits from the per-block histograms and the previous pass's parent histograms.

        Return the result and the parent histograms to cache for the next pass.
        """
        merged = Histogram.merge(partials)
        rule = self.rule.of(self.nodes)
        if self.revisits:
            levels = iter_level_histograms(merged, self.nodes)
            splits = [
                find_best_splits(filter_splittable(level, rule), self.nodes, rule, bins)
                for level in levels
            ]
            return (merged.root_sums, np.concatenate(splits[::-1])), None
        splittable = filter_splittable(
            parents.complete(merged, self.nodes) if parents else merged, rule
        )
        result = splittable.root_sums, find_best_splits(
            splittable, self.nodes, rule, bins
        )
        return result, (
            ParentHistograms.of(splittable, self.nodes, result[1], rule)
            if self.subtracts
            else None
        )


class Versions:
    """A chain of cached RDDs, each derived from the previous one, checkpointed periodically to truncate the lineage."""

    def __init__(self) -> None:
        self._versions: list[RDD] = []
        self.is_cutting = False

    def add(self, version: RDD, cut: bool = False) -> RDD:
        """Mark this version to be cached by the next job, and checkpointed if a checkpoint is due or ``cut`` is set."""
        self._versions.append(version.persist(CACHE_LEVEL))
        self.is_cutting = len(self._versions) > (0 if cut else VERSIONS_PER_CHECKPOINT)
        if self.is_cutting:
            version.checkpoint()
        return version

    def release_superseded(self) -> None:
        """Unpersist older versions after a job. They are needed only as lineage until the latest is checkpointed."""
        if self.is_cutting:
            self.is_cutting = False
            # A job checkpoints only the last marked RDD of its lineage.
            if not self._versions[-1].isCheckpointed():
                self._versions[-1].count()
            # Clean up explicitly; waiting for garbage collection would accumulate shuffle files over hundreds of passes.
            for version in self._versions[-2:-1]:
                version.cleanShuffleDependencies()
            while len(self._versions) > 1:
                release_rdd(self._versions.pop(0))
        for version in self._versions[:-1]:
            if version.is_cached:
                version.unpersist()

    def close(self) -> None:
        while self._versions:
            release_rdd(self._versions.pop())


def with_trees(trees: Mapping[int, Ensemble], block: RowBlock) -> RowBlock:
    """Add the given trees' outputs to their models' margins in the block, dropping the margins of all other models."""
    margins = block.margins
    models = block.models & trees.keys()
    return block._replace(
        margins={
            n: trees[n].add_outputs(margins.get(n, 0.0), block.columns) for n in models
        }
    )


class SharedPassRunner:
    """Runs shared passes over a training set binned for models with the given ``weights``. Close it to free its caches.

    Each partition is cached once per lane (a replica of the data), and models are assigned to lanes round-robin.
    """

    def __init__(self, data: TrainingSet, weights: Sequence[np.ndarray], n_lanes: int):
        fold_sets = [get_training_folds(model_weights) for model_weights in weights]
        self._data = data
        self._n_models = len(weights)
        self._context = data.blocks.context
        self._n_shards = data.n_shards(len(weights))
        self._bins = bins = self._context.broadcast(data.bins(fold_sets))
        self._n_lanes = min(len(weights), n_lanes)
        lanes = [defaultdict(list) for _ in range(self._n_lanes)]
        n_partitions = data.n_partitions
        for model, folds in enumerate(fold_sets):
            lanes[model % self._n_lanes][folds].append(model)

        def bin_rows(index: int, blocks: Iterable[RowBlock]) -> Iterator[RowBlock]:
            for block in blocks:
                for folds, models in lanes[index // n_partitions].items():
                    subset = block.of_parts(folds)
                    yield subset._replace(
                        columns=bins.value[models[0]].apply(subset.columns),
                        models=frozenset(models),
                    )

        self._block_versions = Versions()
        self._kept_versions = Versions()
        replicated = self._context.union([data.blocks] * self._n_lanes)
        self._blocks = self._block_versions.add(
            replicated.mapPartitionsWithIndex(bin_rows)
        )
        self._kept_here: dict[int, ParentHistograms | None] = {}
        self._threads = ThreadPoolExecutor(self._n_lanes)
        self._kept_in_shards: RDD | None = None

    def close(self) -> None:
        self._block_versions.close()
        self._kept_versions.close()
        self._threads.shutdown()

    def add_trees(self, trees: Mapping[int, Ensemble]) -> None:
        """Lazily add these trees' outputs to their models' margins. The next pass caches the updated blocks."""
        self._blocks = self._block_versions.add(
            self._blocks.map(partial(with_trees, trees))
        )

    def find_splits(self, groups: Sequence[TreeGroup]) -> list[PassResult]:
        """Run one pass and return the result for each tree group."""
        feature_bits = self._data.feature_bits
        by_model = {group.model: group for group in groups}

        def build_histograms(model: int, blocks: list[RowBlock]) -> Iterator[Histogram]:
            return (
                by_model[model].histogram(block, feature_bits)
                for block in blocks
                if model in block.models
            )

        n_trees = sum(len(get_tree_ids(group.nodes)) for group in groups)
        is_small = all(
            group.only is not None for group in groups
        ) or self._data.can_add_directly(n_trees)
        select_splits, n_shards = (
            (self._choose_directly, 1)
            if is_small
            else (self._choose_in_shards, self._n_shards)
        )
        results = select_splits(
            self._data.pieces(self._blocks, list(by_model), build_histograms, n_shards),
            by_model,
        )
        self._block_versions.release_superseded()
        return [results[group.model] for group in groups]

    def _choose_directly(
        self, partials: RDD, groups: Mapping[int, TreeGroup]
    ) -> dict[int, PassResult]:
        if self._kept_in_shards is not None:
            n_shards = self._n_shards
            parents = self._kept_in_shards.map(
                lambda kv: (kv[0] // n_shards, pickle.loads(kv[1][1]))
            )
            self._kept_here = parents.filter(
                lambda kv: kv[0] in groups
            ).reduceByKeyLocally(_merge_parent_histograms)
            self._kept_in_shards = None
            self._kept_versions.close()
        n_partitions = self._data.n_partitions
        lanes = {model % self._n_lanes for model in groups}
        active_partitions = [
            lane * n_partitions + partition
            for lane in lanes
            for partition in range(n_partitions)
        ]
        collected, parents, bins = defaultdict(list), self._kept_here, self._bins.value
        for model, histograms in self._context.runJob(
            partials, iter, active_partitions
        ):
            collected[model] += histograms
        results, parents = zip(
            *self._threads.map(
                lambda n: groups[n].choose(collected[n], parents.get(n), bins[n]),
                groups,
            )
        )
        self._kept_here = dict(zip(groups, parents))
        return dict(zip(groups, results))

    def _choose_in_shards(
        self, partials: RDD, groups: Mapping[int, TreeGroup]
    ) -> dict[int, PassResult]:
        n_shards, bins = self._n_shards, self._bins

        def select_splits(records: Iterable[tuple]) -> Iterator[tuple]:
            """Select the best splits for each model and shard in a partition.

            The previous pass's results and parent histograms come first, followed by the new partial histograms.
            Parent histograms stay pickled until their model is processed, so fetching results does not deserialize them.
            """
            pickled_parents = {}
            for key, value in records:
                if isinstance(value, list):
                    model = key // n_shards
                    parents = (
                        pickle.loads(pickled_parents.pop(key))
                        if key in pickled_parents
                        else None
                    )
                    result, parents = groups[model].choose(
                        value, parents, bins.value[model]
                    )
                    yield key, (result, pickle.dumps(parents))
                else:
                    pickled_parents[key] = value[1]

        aggregated = self._data.add_up(partials, self._n_models * n_shards)
        if self._kept_in_shards is not None:
            # Both RDDs have the same partitioner, so the union needs no shuffle.
            aggregated = self._kept_in_shards.union(aggregated)
        shard_outputs = aggregated.mapPartitions(
            select_splits, preservesPartitioning=True
        )
        if uses_subtraction := any(group.subtracts for group in groups.values()):
            # Parent histograms derive from earlier blocks, so truncate their lineage whenever the blocks are checkpointed.
            self._kept_versions.add(shard_outputs, cut=self._block_versions.is_cutting)
            self._kept_in_shards = shard_outputs
        results_rdd = shard_outputs.map(lambda kv: (kv[0] // n_shards, kv[1][0]))
        if (
            n_shards > 1
            and n_shards * sum(group.n_searched for group in groups.values())
            > MAX_COLLECTED_SPLITS
        ):
            results_rdd = results_rdd.reduceByKey(
                _merge_pass_results, min(len(groups), self._data.n_cores)
            )
        results = defaultdict(list)
        for model, result in results_rdd.collect():
            results[model].append(result)
        if uses_subtraction:
            self._kept_versions.release_superseded()
        else:
            results_rdd.cleanShuffleDependencies()
        return {
            model: reduce(_merge_pass_results, model_results)
            for model, model_results in results.items()
        }


def _merge_pass_results(first: PassResult, second: PassResult) -> PassResult:
    return first[0], merge_best_splits(first[1], second[1])


def _merge_parent_histograms(
    first: ParentHistograms, second: ParentHistograms
) -> ParentHistograms:
    return first._replace(summed=Histogram.merge([first.summed, second.summed]))
