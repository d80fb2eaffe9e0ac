"""Distributed training data cached as row blocks, and aggregations over those blocks.

Rows stay in their partitions regardless of data size; only aggregates are shuffled or collected. Model training is the
only code that uses RDDs: a fit runs hundreds of passes over NumPy blocks, and query planning would cost more than each pass.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import cache, partial, reduce
from threading import Lock
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit, map_keys

from slipcast.functions.draws import random_bits
from slipcast.functions.sparse import SparseColumns, SparseRows
from slipcast.models.bins import MAX_BINS, N_BINS, BinnedRows, Bins, HistogramSketch
from slipcast.models.scoring import THRESHOLD
from slipcast.models.trees import Ensemble
from slipcast.session import ship_package
from slipcast.sources.scratch import checkpoint_root, release_rdd

# Below this size a histogram has about as many cells as the rows have values, so merging costs as much as rebuilding it.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 250_000
BLOCK_ROWS = 40_000
# Launching a task costs about as much as aggregating this many sparse entries.
MIN_TASK_ENTRIES = 500_000
# Caching shuffled histograms and reading them back costs about this many extra task launches per core.
MIN_TASKS_TO_CACHE_HISTOGRAMS = 2
# Aggregations are sharded when there are many features, and run in two stages when there are many partitions.
FEATURES_PER_SHARD = 2**16
MAX_SHARDS = 1024
MAX_FAN_IN = 100
PARTIALS_PER_MERGE = 8
# When a pass produces at most this many cells, collecting and merging them is cheaper than a shuffle.
MAX_DIRECT_CELLS = 4_000_000
# An epic's issues mostly belong to one project, so colocating rows by project limits each epic to a few partitions.
COLOCATION_KEY = "cod_project"
# Records are already pickled. A serialized storage level would decompress them into new arrays on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Just below the upper limit of glibc's dynamic mmap threshold.
REUSED_BYTES = 31 << 20

FoldIds = tuple[int, ...]


class RowBlock(NamedTuple):
    """Up to ``BLOCK_ROWS`` training rows for the given ``models``. ``margins`` holds each booster's current log-odds."""

    columns: SparseColumns | BinnedRows
    draws: np.ndarray
    parts: np.ndarray
    labels: np.ndarray
    margins: dict[int, np.ndarray]
    models: frozenset[int] = frozenset([0])

    def of_parts(self, folds: FoldIds) -> RowBlock:
        mask = np.isin(self.parts, folds)
        return RowBlock(
            self.columns.of_rows(mask),
            self.draws[mask],
            self.parts[mask],
            self.labels[mask],
            {},
        )


class PartialAggregate(Protocol):
    """One block's contribution to an aggregate. Each cell belongs to one of its ``features``."""

    features: np.ndarray

    @classmethod
    def merge(cls, pieces: Sequence[PartialAggregate]) -> PartialAggregate: ...

    def part(self, indices: np.ndarray) -> PartialAggregate: ...


class TrainingSet:
    """Labelled rows cached in blocks. Use as a context manager to release the cache on exit.

    ``part`` is each row's zero-based fold id, which lets models with different training rows share passes. Features are
    split into up to ``n_bins`` quantile bins of a model's rows. Pass a materialized DataFrame: it is read more than once.
    """

    def __init__(
        self,
        df: DataFrame,
        ids: Sequence[str],
        part: Column | None = None,
        n_bins: int = N_BINS,
    ):
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"n_bins must be from 2 to {MAX_BINS}.")
        spark = df.sparkSession
        checkpoint_root(spark)
        ship_package(spark)
        part = lit(0) if part is None else part
        colocation_cols = [name for name in ids if name == COLOCATION_KEY]
        df = df.select(
            "features",
            random_bits(ids, "rows").alias("draw"),
            part.alias("part"),
            "label",
            *colocation_cols,
        )
        group_stats = (
            df.groupBy("part", "label")
            .agg(
                F.count("*"),
                F.sum(F.size("features")),
                F.max(array_max(map_keys("features"))),
            )
            .collect()
        )
        if {group.label for group in group_stats} != {0, 1}:
            raise ValueError(
                "Training needs both late and on-time rows, labelled 1 and 0."
            )
        folds, labels, n_rows, n_entries, max_feature_indexes = zip(*group_stats)
        self.parts = range(max(folds) + 1)
        self.counts = np.zeros((len(self.parts), 2), np.int64)
        self.counts[folds, labels] = n_rows
        n_features = max(feature or 0 for feature in max_feature_indexes) + 1
        self.feature_bits = n_features.bit_length()
        self._least_shards = min(math.ceil(n_features / FEATURES_PER_SHARD), MAX_SHARDS)
        self.n_cores = spark.sparkContext.defaultParallelism
        self.n_entries = sum(n_entries)
        self._n_bins = n_bins
        self._bins: dict[FoldIds, Bins] = {}
        self._fitting_bins = Lock()

        total_rows = sum(n_rows)
        partitioned_df = df.repartitionByRange(
            _choose_partition_count(total_rows, self.n_cores), *colocation_cols, "draw"
        )
        pack = partial(_pack_blocks, BLOCK_ROWS)
        packed_df = partitioned_df.sortWithinPartitions(
            *colocation_cols, "draw"
        ).mapInArrow(pack, "block binary")
        self.blocks = packed_df.rdd.map(lambda record: pickle.loads(record.block))
        self.n_partitions = self.blocks.getNumPartitions()
        self.block_rows = min(BLOCK_ROWS, math.ceil(total_rows / self.n_partitions))
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self.blocks.count()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        release_rdd(self.blocks)

    def weights(
        self,
        folds: Iterable[int] | None = None,
        class_weights: Callable[[Mapping[int, int]], Mapping[int, float]] | None = None,
    ) -> np.ndarray:
        """Return sample weights by fold and label: 0 outside ``folds``, otherwise the class weight (1 by default)."""
        is_selected = np.isin(self.parts, list(self.parts if folds is None else folds))
        label_counts = {
            label: int(count)
            for label, count in enumerate(self.counts[is_selected].sum(axis=0))
            if count
        }
        weight_by_label = class_weights(label_counts) if class_weights else {}
        return np.outer(
            is_selected, [weight_by_label.get(label, 1.0) for label in (0, 1)]
        )

    def n_lanes(self, n_trees: int) -> int:
        """Return the number of tasks per partition for ``n_trees`` trees, limited by core count and minimum task size."""
        return max(
            1,
            min(self.n_cores, n_trees * self.n_entries // MIN_TASK_ENTRIES)
            // self.n_partitions,
        )

    def n_shards(self, n_sums: int) -> int:
        """Return the shard count for each of ``n_sums`` aggregates, so that reduce parallelism matches the map side."""
        return max(
            self._least_shards,
            min(self.n_cores, self.n_partitions, MAX_SHARDS) // n_sums,
        )

    def is_worth_subtracting(self, n_trees: int) -> bool:
        """Return whether caching ``n_trees`` trees' histograms for subtraction in the next pass saves more than it costs."""
        n_saved = n_trees * self.n_entries // 2
        return (
            self.can_add_directly(n_trees)
            or n_saved
            >= MIN_TASKS_TO_CACHE_HISTOGRAMS * MIN_TASK_ENTRIES * self.n_cores
        )

    def bins(self, fold_sets: Sequence[FoldIds]) -> list[Bins]:
        """Return the bins for each set of folds. Rows in other folds do not affect the bin edges."""
        with self._fitting_bins:
            if missing := sorted(set(fold_sets) - set(self._bins)):
                self._bins.update(zip(missing, self._fit_bins(missing)))
        return [self._bins[folds] for folds in fold_sets]

    def _fit_bins(self, fold_sets: Sequence[FoldIds]) -> list[Bins]:
        row_counts = [self.counts[list(folds)].sum() for folds in fold_sets]
        n_bins = self._n_bins
        n_shards = self.n_shards(len(fold_sets))

        def build_sketches(
            index: int, blocks: list[RowBlock]
        ) -> Iterator[HistogramSketch]:
            return (
                HistogramSketch.of(block.of_parts(fold_sets[index]).columns)
                for block in blocks
            )

        def compute_edges(pair: tuple[int, list[HistogramSketch]]) -> tuple[int, dict]:
            index = pair[0] // n_shards
            return index, HistogramSketch.merge(pair[1]).edges(
                row_counts[index], n_bins
            )

        bins = [Bins({}) for _ in row_counts]
        partials = self.pieces(
            self.blocks, range(len(row_counts)), build_sketches, n_shards
        )
        for index, edges in (
            self.add_up(partials, len(row_counts) * n_shards)
            .map(compute_edges)
            .collect()
        ):
            bins[index].fitted.update(edges)
        return bins

    @staticmethod
    def pieces(
        blocks: RDD,
        agg_ids: Sequence[int],
        count: Callable[[int, list[RowBlock]], Iterable[PartialAggregate]],
        n_shards: int = 1,
    ) -> RDD:
        """Compute per-partition partial aggregates, sharded by feature and keyed by ``agg_id * n_shards + shard``."""

        def aggregate_partition(
            partition: Iterable[RowBlock],
        ) -> Iterator[tuple[int, list[PartialAggregate]]]:
            settle_worker()
            local_blocks = list(partition)
            for agg_id in agg_ids:
                if partials := reduce(
                    _combine_partials,
                    ([block_agg] for block_agg in count(agg_id, local_blocks)),
                    [],
                ):
                    merged = (
                        partials[0].merge(partials)
                        if len(partials) > 1
                        else partials[0]
                    )
                    for shard, shard_agg in enumerate(
                        _split_into_shards(merged, n_shards)
                    ):
                        yield agg_id * n_shards + shard, [shard_agg]

        return blocks.mapPartitions(aggregate_partition)

    def can_add_directly(self, n_sums: int) -> bool:
        """Return whether the partials of ``n_sums`` aggregates over all entries are guaranteed small enough to collect."""
        return self._least_shards == 1 and n_sums * self.n_entries <= MAX_DIRECT_CELLS

    def add_up(self, pieces: RDD, n_keys: int) -> RDD:
        """Reduce partial aggregates by key, pre-aggregating groups of partitions if the fan-in would be too high."""
        if pieces.getNumPartitions() > MAX_FAN_IN:
            n_groups = math.isqrt(pieces.getNumPartitions())

            def salt_keys(index: int, pairs: Iterable[tuple]) -> Iterator[tuple]:
                return (
                    (key * n_groups + index % n_groups, partials)
                    for key, partials in pairs
                )

            salted = pieces.mapPartitionsWithIndex(salt_keys).reduceByKey(
                _combine_partials, min(n_keys * n_groups, self.n_cores)
            )
            pieces = salted.map(lambda pair: (pair[0] // n_groups, pair[1]))
        return pieces.reduceByKey(_combine_partials, min(n_keys, self.n_cores))

    def accuracies(
        self, ensemble: Ensemble, sizes: Sequence[tuple[int, int]], folds: Sequence[int]
    ) -> list[Fraction]:
        """Return the accuracy on ``folds`` of the ensemble truncated to each (trees, depth) pair in ``sizes``."""
        links = [ensemble.cut(*size).link for size in sizes]

        def init_scores(block: RowBlock) -> tuple:
            return block.of_parts(folds), [0.0] * len(sizes)

        def add_scores(group: Ensemble, scored_block: tuple) -> tuple:
            block, scores = scored_block
            return block, [
                group.cut(*size).add_outputs(score, block.columns)
                for size, score in zip(sizes, scores)
            ]

        def count_correct(scored_block: tuple) -> np.ndarray:
            block, scores = scored_block
            return np.sum(
                [
                    (link(score) > THRESHOLD) == block.labels
                    for link, score in zip(links, scores)
                ],
                axis=1,
            )

        *earlier_groups, last_group = ensemble.in_groups()
        scored_rdds = [self.blocks.map(init_scores)]
        for group in earlier_groups:
            scored_rdds.append(
                scored_rdds[-1]
                .map(partial(add_scores, group))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            scored_rdds[-1].count()
            scored_rdds[-2].unpersist()
        correct_counts = (
            scored_rdds[-1]
            .map(partial(add_scores, last_group))
            .map(count_correct)
            .reduce(np.add)
        )
        scored_rdds[-1].unpersist()
        return [
            Fraction(n_correct, int(self.counts[list(folds)].sum()))
            for n_correct in correct_counts.tolist()
        ]


def get_training_folds(weights: np.ndarray) -> FoldIds:
    """Return the folds that have a non-zero weight in the given ``TrainingSet.weights`` result."""
    return tuple(np.flatnonzero(weights.any(axis=1)).tolist())


@cache
def settle_worker() -> None:
    """Tune a Python worker, once per process, for running thousands of short tasks.

    Spark runs garbage collection after every Python task. Excluding the loaded modules cuts pass time by a third.
    """
    gc.freeze()
    # Freeing an array this large makes the allocator reuse memory for smaller arrays instead of mapping new pages.
    np.empty(REUSED_BYTES, np.uint8)


def _choose_partition_count(n_rows: int, n_cores: int) -> int:
    """Choose a partition count, preferring a multiple or divisor of the core count so that no core sits idle."""
    min_partitions = max(2, math.ceil(n_rows / MAX_PARTITION_ROWS))
    if min_partitions > n_cores:
        return math.ceil(min_partitions / n_cores) * n_cores
    max_partitions = min(n_cores, n_rows // MIN_PARTITION_ROWS)
    return max(
        (n for n in range(min_partitions, max_partitions + 1) if n_cores % n == 0),
        default=max(min_partitions, max_partitions),
    )


def _pack_blocks(
    most_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    partition = pa.Table.from_batches(batches)
    block_size = math.ceil(len(partition) / math.ceil(len(partition) / most_rows))
    for batch in partition.combine_chunks().to_batches(block_size):
        columns = SparseRows.from_arrow(batch["features"]).by_feature()
        block = RowBlock(
            columns,
            *[batch[name].to_numpy() for name in ("draw", "part", "label")],
            margins={},
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _split_into_shards(
    aggregate: PartialAggregate, n_shards: int
) -> list[PartialAggregate]:
    if n_shards == 1:
        return [aggregate]
    shard_ids = (aggregate.features % n_shards).astype(np.uint16)
    order = np.argsort(shard_ids, stable=True)
    return list(
        map(
            aggregate.part,
            np.split(order, np.searchsorted(shard_ids[order], np.arange(1, n_shards))),
        )
    )


def _combine_partials(
    pieces: list[PartialAggregate], more: list[PartialAggregate]
) -> list[PartialAggregate]:
    """Buffer a key's partial aggregates and merge them in batches, because every merge requires a sort."""
    pieces = pieces + more
    return [pieces[0].merge(pieces)] if len(pieces) > PARTIALS_PER_MERGE else pieces
