"""Per-feature statistics, computed from the stored non-zero values with implicit zeros accounted for arithmetically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from slipcast.functions.effort import total
from slipcast.operators.features import (
    ROW_KEYS,
    feature_name,
    with_feature_values,
    is_epic,
    is_total_row,
    labels_from_aggregates,
)
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_running_sums
from slipcast.sources.scratch import materialize

SKETCH_POINTS = 1024
GAIN_TOLERANCE = 1e-9


def compute_feature_scales(aggregates: DataFrame) -> DataFrame:
    """Compute each feature's n_nonzero, min_value, max_value, mean_value and scale over all feature rows.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    n_rows = labels_from_aggregates(aggregates).count()
    # A category that occurs only on issues without a project is still a feature, but has no stored value.
    unused = aggregates.filter(col("cod_project").isNull() & ~is_total_row()).select(
        feature_name().alias("feature")
    )
    value = col("feature_value")
    stored_stats = (
        union_all([with_feature_values(aggregates).select("feature", value), unused])
        .groupBy("feature")
        .agg(
            count_if(value != 0).alias("n_nonzero"),
            try_divide(count(value), lit(n_rows)).alias("share"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            zeroifnull(avg(value)).alias("mean"),
            zeroifnull(var_pop(value)).alias("variance"),
        )
    )
    density, mean = col("share"), col("mean")
    implicit_zero = when(density < 1, 0.0)
    min_value = least("low", implicit_zero)
    max_value = greatest("high", implicit_zero)
    variance = density * (col("variance") + (1 - density) * mean * mean)
    return stored_stats.filter(lit(n_rows > 0)).select(
        "feature",
        "n_nonzero",
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        (density * mean).alias("mean_value"),
        when(min_value == max_value, 1.0).otherwise(sqrt(variance)).alias("scale"),
    )


def compute_quantile_cuts(aggregates: DataFrame, n_bins: int = 32) -> DataFrame:
    """Compute quantile cut points of the totals and shares from a mergeable sketch. Rank error is at most about 0.1%."""
    n_rows = labels_from_aggregates(aggregates).count()
    probabilities = expr(
        f"array({', '.join(f'{step / SKETCH_POINTS}D' for step in range(1, SKETCH_POINTS + 1))})"
    )
    sketches = (
        with_feature_values(aggregates.filter(~is_epic()))
        .groupBy("feature")
        .agg(
            count("*").alias("n_stored"),
            percentile_approx("feature_value", probabilities, 10000).alias("quantiles"),
        )
    )
    # Shares are positive and totals are always stored, so the implicit zeros rank below every stored value.
    stored_rank = col("cut_no") / n_bins * n_rows - (n_rows - col("n_stored"))
    quantile_index = ceil(stored_rank / col("n_stored") * SKETCH_POINTS).cast("int")
    return sketches.withColumn(
        "cut_no", explode(sequence(lit(1), lit(n_bins - 1)))
    ).select(
        "feature",
        "cut_no",
        when(stored_rank > 0, element_at("quantiles", quantile_index))
        .otherwise(0.0)
        .alias("cut_value"),
        lit(n_rows).cast("bigint").alias("n_rows"),
    )


def compute_root_split_gains(
    aggregates: DataFrame,
    reg_lambda: float = 1.0,
    reg_alpha: float = 0.1,
    min_child_weight: float = 1.0,
) -> DataFrame:
    """Find each feature's best root split by regularized gain, starting from a base probability of 0.5.

    Every distinct value is evaluated. Gains within ``GAIN_TOLERANCE`` of the best are tied, and ties go to the lowest
    split value.
    """

    def hessian(n: Column) -> Column:
        return n * 0.25

    def score(n: Column, late: Column) -> Column:
        gradient = greatest(F.abs(n * 0.5 - late) - reg_alpha, lit(0.0))
        return gradient * gradient / (hessian(n) + reg_lambda)

    n, late, n_left, late_left = map(
        col, ("total_n", "total_late", "running_n", "running_late")
    )
    splits = materialize(
        with_running_sums(
            _label_counts_by_value(aggregates),
            ["feature"],
            ["feature_value"],
            ["n", "late"],
        )
        .filter(
            (n_left < n)
            & (least(hessian(n_left), hessian(n - n_left)) >= min_child_weight)
        )
        .select(
            "feature",
            col("feature_value").alias("split_value"),
            (
                score(n_left, late_left)
                + score(n - n_left, late - late_left)
                - score(n, late)
            ).alias("gain"),
            n_left.alias("n_left"),
            (n - n_left).alias("n_right"),
            late_left.alias("late_left"),
            (late - late_left).alias("late_right"),
        )
    )
    best_gains = splits.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    return (
        lookup(splits, best_gains, "feature", spread_by="split_value")
        .filter(col("gain") >= col("best_gain") - GAIN_TOLERANCE)
        .groupBy("feature")
        .agg(F.min(struct(*splits.columns[1:])).alias("split"))
        .select("feature", "split.*")
    )


def compute_feature_drift(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Compare the aggregates of two sets of feature rows, returning non-zero counts, means and ``drift`` per feature.

    The drift is the Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs.
    If either dataset is empty, its mean and the drift are null.
    """
    datasets = {"history": history, "open": upcoming}
    n_rows = {
        name: labels_from_aggregates(aggregates).count()
        for name, aggregates in datasets.items()
    }
    combined = union_all(
        with_feature_values(aggregates).withColumn(name, lit(1))
        for name, aggregates in datasets.items()
    )
    value = col("feature_value")
    stored_counts = materialize(
        combined.groupBy("feature", value).agg(
            *[count(name).alias(name) for name in datasets]
        )
    )
    summaries = materialize(
        stored_counts.groupBy("feature").agg(
            *[
                total(when(value != 0, col(name))).alias(f"{name}_nonzero")
                for name in datasets
            ],
            *[
                try_divide(F.sum(value * col(name)), lit(n_rows[name])).alias(
                    f"{name}_mean"
                )
                for name in datasets
            ],
        )
    )
    n_zeros = [(n_rows[name] - col(f"{name}_nonzero")).alias(name) for name in datasets]
    counts = stored_counts.filter(value != 0).union(
        summaries.select("feature", lit(0.0), *n_zeros)
    )
    cdfs = [try_divide(f"running_{name}", lit(n_rows[name])) for name in datasets]
    cumulative = with_running_sums(
        counts, ["feature"], ["feature_value"], list(datasets)
    )
    return summaries.join(
        cumulative.groupBy("feature").agg(
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("drift")
        ),
        "feature",
    )


def _label_counts_by_value(aggregates: DataFrame) -> DataFrame:
    """Count all feature rows (``n``) and late rows (``late``) per feature and value, including zero."""
    labels = labels_from_aggregates(aggregates).select(*ROW_KEYS, "label")
    n_rows, n_late = labels.agg(count("*"), total("label")).first()
    nonzero = materialize(
        lookup(
            with_feature_values(aggregates).filter("feature_value != 0"),
            labels,
            ROW_KEYS,
            spread_by="feature",
        )
        .groupBy("feature", "feature_value")
        .agg(count("*").alias("n"), F.sum("label").alias("late"))
    )
    zeros = nonzero.groupBy("feature").agg(
        lit(0.0).alias("feature_value"),
        (n_rows - F.sum("n")).alias("n"),
        (n_late - F.sum("late")).alias("late"),
    )
    return nonzero.unionByName(zeros.filter("n > 0"))
