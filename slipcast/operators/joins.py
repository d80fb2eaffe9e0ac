"""Skew-resistant joins that broadcast small tables and salt hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from slipcast.sources.scratch import materialize

HOT_KEY_SHARE = 0.005
# Sample size for estimating key frequencies. A key at HOT_KEY_SHARE occurs about 500 times in the sample.
SAMPLED_KEYS = 100_000
# Salts are hash-partitioned, so each partition needs many of them for an even distribution.
SALTS_PER_PARTITION = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row, or a few, per join key.

    A table within the session's broadcast threshold is broadcast. Otherwise, hot keys (including null) that account
    for over ``HOT_KEY_SHARE`` of the rows are salted in proportion to their frequency. The salt is a hash of the
    ``spread_by`` columns, which must vary within a key. Only the table rows of hot keys are replicated.

    Key frequencies are estimated from ``like``, a static DataFrame with the same key distribution as ``rows``. It is
    required when ``rows`` is a stream. If omitted, ``rows`` is sampled, and is materialized first if sampling would
    recompute a join or an aggregation.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    keys = _as_column_list(on)
    if _is_small(table) and not _has_collections(table):
        return rows.join(broadcast(table), keys, how)
    if not _is_small(rows if like is None else like):
        if like is None:
            like = rows = rows if _is_scan(rows) else materialize(rows)
        n_salts = _salts_per_key(like, keys)
        if n_salts is not None:
            rows = rows.withColumn(
                "_salt", pmod(F.hash(*_as_column_list(spread_by)), n_salts)
            )
            table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
            keys = [*keys, "_salt"]
    if _has_collections(table) or _has_collections(rows):
        # Spark estimates array, map and binary values at a few bytes, so it might broadcast an oversized side.
        table = table.hint("merge")
    return rows.join(table, keys, how).drop("_salt")


def lookup_flag(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    flag_col: str,
    *,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Run an inner ``lookup`` against a ``table`` of only an integer key and a non-null boolean ``flag_col``.

    A table over the broadcast threshold is packed into bitmaps of 64 consecutive keys per row and broadcast if it then
    fits, which avoids shuffling ``rows``. In that case a duplicate key matches once, with its flags combined by OR.
    """
    if _is_small(table) or _is_small(rows):
        return lookup(rows, table, on, spread_by=spread_by)
    word_index = shiftright(on, 6).alias("_word")
    bit = expr(f"shiftleft(1L, int({on} & 63))")
    masks = bit_or(bit).alias("_present"), bit_or(
        when(col(flag_col), bit).otherwise(0)
    ).alias("_flagged")
    bitmaps = materialize(table.groupBy(word_index).agg(*masks))
    if not _is_small(bitmaps):
        return lookup(rows, table, on, spread_by=spread_by)
    is_present, is_flagged = (
        bit.bitwiseAND(col(mask)) != 0 for mask in ("_present", "_flagged")
    )
    matched = (
        rows.select("*", word_index)
        .join(broadcast(bitmaps), "_word")
        .filter(is_present)
    )
    return matched.select(on, *rows.drop(on).columns, is_flagged.alias(flag_col))


def materialize_with_stats(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate of large inputs, so that ``lookup`` uses its actual size rather than the input size."""
    return summary if _is_small(summary) else materialize(summary)


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for reuse, materializing them if each read would recompute a join or an aggregation."""
    return rows if _is_scan(rows) else materialize(rows)


def hot_key_shares(keys: DataFrame) -> dict[int, float]:
    """Estimate the frequency of each value over ``HOT_KEY_SHARE`` in a single-column DataFrame (about 200 at most)."""
    n_rows = keys.count()
    if not n_rows:
        return {}
    n_sampled = min(n_rows, SAMPLED_KEYS)
    counts = keys.sample(n_sampled / n_rows, seed=0).groupBy(*keys.columns).count()
    hot_keys = counts.filter(col("count") > max(HOT_KEY_SHARE * n_sampled, 1))
    return {key: count / n_sampled for key, count in hot_keys.collect()}


def _salts_per_key(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the number of salts of each row's key, or None if there are no hot keys."""
    key_hash = xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])
    shares = hot_key_shares(rows.select(key_hash.alias("key")))
    if not shares:
        return None
    total_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    map_entries = ", ".join(
        f"{key}L, {math.ceil(share * total_salts)}" for key, share in shares.items()
    )
    return when(
        key_hash.isin(list(shares)), expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _has_collections(df: DataFrame) -> bool:
    return any(
        type_name in data_type
        for _, data_type in df.dtypes
        for type_name in ("array<", "map<", "binary")
    )


def _is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters, projects and unions its inputs, so that rescanning its keys is cheap."""
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        children = node.children()
        if children.size() and node.nodeName() not in (
            "Project",
            "Filter",
            "Union",
            "Generate",
            "SubqueryAlias",
        ):
            return False
        stack += [children.apply(i) for i in range(children.size())]
    return True


def _is_small(df: DataFrame) -> bool:
    """Whether everything that ``frame`` reads fits in ``spark.sql.autoBroadcastJoinThreshold``.

    The inputs are measured because Spark's estimate for the output of a join is the product of its sides.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        <= threshold
    )
