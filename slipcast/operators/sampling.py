"""Class weights, and stratified splits and folds with exact quotas."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from slipcast.functions.draws import SEED, random_bits
from slipcast.operators.features import ROW_KEYS

LABELS = (0, 1)
TEST_SHARE = Fraction(3, 10)
N_FOLDS = 5
BUCKET_BITS = 14


def class_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present."""
    return dict(df.groupBy("label").count().collect())


def get_minority_label(counts: Mapping[int, int]) -> int:
    """Return the less frequent label, which may have no rows. Ties return 1."""
    return 0 if counts.get(0, 0) < counts.get(1, 0) else 1


def positive_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that keep on-time rows at 1 and give late rows the same total weight."""
    return {label: counts.get(0, 0) / count for label, count in counts.items()}


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give every label equal total weight and preserve the overall total."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def value_by_label(values: Mapping[int, object], data_type: str) -> Column:
    """Return a column that maps each row's label to its value or expression in ``values``."""
    cases = [when(col("label") == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None)).cast(data_type)


class StratifiedSampler:
    """Assign labelled rows to splits of exact sizes per label, using a seeded random order.

    The full dataset is never sorted or shuffled. Rows are counted in buckets by the leading bits of their random key,
    only the few buckets containing a split boundary are ranked, and each row's key is then compared with the
    boundary keys.
    """

    def __init__(self, df: DataFrame, ids: Sequence[str], salt: str, seed: int = SEED):
        random_key = random_bits(ids, salt, seed)
        self._position = struct(random_key.alias("draw"), *ids)
        self._cards = df.select(
            "label",
            shiftright(random_key, 64 - BUCKET_BITS).alias("bucket"),
            self._position.alias("position"),
        )
        self._buckets = defaultdict(dict)
        for label, bucket, count in sorted(
            self._cards.groupBy("label", "bucket").count().collect()
        ):
            self._buckets[label][bucket] = count
        self.counts = {
            label: sum(buckets.values()) for label, buckets in self._buckets.items()
        }

    def deal(self, split_sizes: Callable[[int], Sequence[int]]) -> Column:
        """Return each row's zero-based split index.

        ``split_sizes(label)`` lists the size of every split except the last, which takes the remaining rows.
        """
        boundaries = [
            (label, *self._locate(label, offset))
            for label, count in self.counts.items()
            for offset in accumulate(split_sizes(label))
            if offset < count
        ]
        positions = self._positions(boundaries)
        conditions = [
            (col("label") == boundary[0]) & (self._position >= positions[boundary])
            for boundary in boundaries
        ]
        return sum((condition.cast("int") for condition in conditions), lit(0))

    def _locate(self, label: int, offset: int) -> tuple[int, int]:
        """Return the bucket of the label's row at zero-based ``offset``, and its one-based rank in that bucket."""
        bucket_offsets = list(accumulate(self._buckets[label].values(), initial=0))
        index = bisect_right(bucket_offsets, offset) - 1
        return list(self._buckets[label])[index], offset - bucket_offsets[index] + 1

    def _positions(
        self, boundaries: Sequence[tuple[int, int, int]]
    ) -> dict[tuple[int, int, int], Column]:
        """Return the sort position of each (label, bucket, rank) boundary as a literal column."""
        rank = row_number().over(
            Window.partitionBy("label", "bucket").orderBy("position")
        )
        boundary_rows = (
            self._cards.filter(
                col("bucket").isin([bucket for _, bucket, _ in boundaries])
            )
            .withColumn("rank", rank)
            .filter(
                col("rank").isin([boundary_rank for _, _, boundary_rank in boundaries])
            )
        )
        data_type = boundary_rows.schema["position"].dataType
        return {
            (row.label, row.bucket, row.rank): struct(*map(lit, row.position)).cast(
                data_type
            )
            for row in boundary_rows.collect()
        }


def allocate_test_quotas(
    counts: Mapping[int, int], test_fraction: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Allocate ceil(test_fraction * n) test rows across labels by largest remainder; ties go to the lower label."""
    n_rows = sum(counts.values())
    n_test = math.ceil(test_fraction * n_rows)
    quotas = {label: n_test * count // n_rows for label, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_test * counts[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    ids: Sequence[str] = ROW_KEYS,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset`` (train or test) and the ``test_quota`` of the row's label.

    ``df`` should be materialized, as it is read more than once.
    """
    sampler = StratifiedSampler(df, ids, "split", seed)
    if 1 in sampler.counts.values():
        raise ValueError(
            f"A label with one row cannot be in both subsets; rows per label: {sampler.counts}."
        )
    quotas = allocate_test_quotas(sampler.counts, test_fraction)
    is_test = sampler.deal(lambda label: [quotas[label]]) == 0
    return df.withColumns(
        {
            "subset": when(is_test, "test").otherwise("train"),
            "test_quota": value_by_label(quotas, "bigint"),
        }
    )


def stratified_folds(
    df: DataFrame,
    ids: Sequence[str] = ROW_KEYS,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold`` and ``class_rows``. Within a label, fold sizes differ by at most one row.

    ``df`` should be materialized, as it is read more than once.
    """
    sampler = StratifiedSampler(df, ids, "folds", seed)

    def fold_sizes(label: int) -> list[int]:
        size, remainder = divmod(sampler.counts[label], n_folds)
        return [size + (fold < remainder) for fold in range(n_folds - 1)]

    return df.withColumns(
        {
            "fold": sampler.deal(fold_sizes),
            "class_rows": value_by_label(sampler.counts, "bigint"),
        }
    )
