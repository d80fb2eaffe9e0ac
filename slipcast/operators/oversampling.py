"""SMOTE (Chawla et al., 2002): balance the classes by interpolating between neighboring minority rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    map_zip_with,
    pmod,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from slipcast.functions.draws import SEED, random_bits, random_fraction
from slipcast.operators.features import ROW_KEYS
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.neighbors import (
    find_nearest_neighbors,
    compute_standardization_weights,
)
from slipcast.operators.sampling import (
    StratifiedSampler,
    class_counts,
    get_minority_label,
)
from slipcast.session import run_concurrently
from slipcast.sources.scratch import materialize

N_NEIGHBORS = 4
COPIES_PER_CHUNK = 1000
SAMPLE_KEYS = (*ROW_KEYS, "copy_no")


def get_minority_rows(df: DataFrame) -> DataFrame:
    """Return the minority class rows. The result is empty if only one label is present."""
    return df.filter(col("label") == get_minority_label(class_counts(df)))


def smote(
    df: DataFrame,
    ids: Sequence[str] = ROW_KEYS,
    k: int = N_NEIGHBORS,
    seed: int = SEED,
    standardise: bool = False,
) -> DataFrame:
    """Return the input rows plus enough synthetic rows to balance the classes.

    The result has ``ids``, label, features, copy_no, neighbor and gap. Original rows have copy_no 0. A synthetic row
    has its base row's ids and a copy_no starting at 1, and is interpolated a fraction ``gap`` toward ``neighbor``, one
    of the base row's ``k`` nearest neighbors. Synthetic rows are distributed evenly over the base rows.

    With ``standardise``, distances use features scaled by their standard deviation over all of ``df``; the output
    features stay unscaled. ``df`` should be materialized, as it is read more than once.
    """
    original = df.select(
        *ids, "label", "features", lit(0).cast("bigint").alias("copy_no")
    )
    counts = class_counts(df)
    minority_label = get_minority_label(counts)
    n_minority = counts.get(minority_label, 0)
    n_synthetic = counts.get(1 - minority_label, 0) - n_minority
    if not n_synthetic:
        null = lit(None)
        return original.withColumns(
            {"neighbor": null.cast(df.select(*ids).schema), "gap": null.cast("double")}
        )
    if n_minority <= k:
        raise ValueError(
            f"Oversampling needs more than {k} rows of each label; rows per label: {counts}."
        )

    minority = original.filter(col("label") == minority_label)
    n_per_row, n_extra = divmod(n_synthetic, n_minority)
    neighbor_list = sort_array(collect_list("neighbor")).alias("near")
    weights = compute_standardization_weights(df) if standardise else None
    has_extra, neighbors = run_concurrently(
        df.sparkSession,
        lambda: StratifiedSampler(minority, ids, "bases", seed).deal(
            lambda _: [n_extra]
        )
        == 0,
        lambda: materialize(
            find_nearest_neighbors(minority, ids, k, weights=weights)
            .groupBy(*ids)
            .agg(neighbor_list)
        ),
    )
    sample_keys = [*ids, "copy_no"]
    samples = _replicate_rows(
        minority, n_per_row + has_extra.cast("bigint"), n_per_row + 1, ids
    ).withColumns(
        {
            "pick": pmod(random_bits(sample_keys, "neighbor", seed), k),
            "gap": random_fraction(sample_keys, "gap", seed),
        }
    )

    paired = lookup(samples, neighbors, ids, spread_by="copy_no").withColumn(
        "neighbor", col("near")[col("pick")]
    )
    targets = minority.select(
        struct(*ids).alias("neighbor"), col("features").alias("target")
    )
    interpolated = map_zip_with(
        "features",
        "target",
        lambda _, base, target: _interpolate(zeroifnull(base), zeroifnull(target)),
    )
    synthetic = lookup(paired, targets, "neighbor", spread_by=sample_keys).withColumn(
        "features", interpolated
    )
    return union_all([original, synthetic.select(*original.columns, "neighbor", "gap")])


def _interpolate(base: Column, target: Column) -> Column:
    return base + col("gap") * (target - base)


def _replicate_rows(
    df: DataFrame, n_copies: Column, max_copies: int, ids: Sequence[str]
) -> DataFrame:
    """Replicate each row with copy_no from 1 to ``n_copies``.

    A very rare label needs many copies per row, so these are repartitioned in chunks to avoid skew.
    """
    df = df.withColumn("n_copies", n_copies).filter("n_copies > 0")
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), "n_copies", lit(COPIES_PER_CHUNK)))
    )
    if max_copies > COPIES_PER_CHUNK:
        chunks = chunks.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *ids, "first"
        )
    chunk_end = least(col("first") + COPIES_PER_CHUNK - 1, "n_copies")
    return chunks.withColumn("copy_no", explode(sequence("first", chunk_end)))
