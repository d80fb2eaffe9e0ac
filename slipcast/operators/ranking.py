"""Row numbers and running sums that scale to groups of any size.

A window function sends each group to a single task. Here the rows are range partitioned into slices that are
processed independently; each slice then adds its group's offset from the preceding slices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from slipcast.sources.scratch import materialize, create_small_df


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number. ``order_by`` must not produce ties."""
    local_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    sliced = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", local_index)
    )
    # There is one slice per shuffle partition, so the offsets fit in a literal and need no join.
    sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))),
        initial=start,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_slice")]
    return sliced.withColumn(output_col, offset + col("_place")).drop(
        "_slice", "_place"
    )


def with_row_number_from_slices(
    df: DataFrame, slice_col: str, index_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number from each row's slice, such as a file, and its zero-based index within that slice."""
    sizes = sorted(df.groupBy(slice_col).count().collect())
    offsets = accumulate((size for _, size in sizes), initial=start)
    offsets_df = create_small_df(
        df.sparkSession,
        [(slice_id, offset) for (slice_id, _), offset in zip(sizes, offsets)],
        f"{slice_col} {df.schema[slice_col].dataType.simpleString()}, _first bigint",
    )
    numbered = df.join(offsets_df, slice_col).withColumn(
        output_col, col("_first") + col(index_col)
    )
    return numbered.drop(slice_col, index_col, "_first")


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>``.

    The ``group_by`` columns must not be null, and ``order_by`` must not produce ties within a group.
    """
    sliced = materialize(_range_partition(df, [*group_by, *order_by]))
    slice_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(column).alias(column) for column in columns])
        .select(
            *slice_keys,
            *[
                zeroifnull(F.sum(column).over(preceding_slices)).alias(
                    f"running_{column}"
                )
                for column in columns
            ],
            *[
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in columns
            ],
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{column}": col(f"running_{column}") + F.sum(column).over(slice_window)
        for column in columns
    }
    return sliced.join(offsets, slice_keys).withColumns(running).drop("_slice")


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition and add ``_slice``. Bounds are sampled, so callers must materialize the result before reuse."""
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
