"""Data profiling: summary statistics, value counts, histograms, correlations and density estimates.

Non-finite values are treated as missing throughout.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fitloom.functions.arrays import array_literal
from fitloom.functions.numeric import ColumnLike, bin_index, finite_or_null, is_finite
from fitloom.operators.joins import lookup_join
from fitloom.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from fitloom.runtime import (
    checkpoint,
    create_small_dataframe,
    repartition_if_small,
    run_concurrently,
)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with counts, mean, sample standard deviation, min, max and exact quartiles."""
    agg_exprs = [
        struct(
            count(x), count_if(x.isNull()), avg(x), stddev_samp(x), F.min(x), F.max(x)
        )
        for x in (finite_or_null(col(name).cast("double")) for name in columns)
    ]
    stats, quartiles = run_concurrently(
        df.sparkSession,
        df.agg(*agg_exprs).first,
        lambda: compute_column_quantiles(df, columns, [0.25, 0.5, 0.75]),
    )
    return create_small_dataframe(
        df.sparkSession,
        [
            (name, *leading_stats, *quartiles[name], max_value)
            for name, (*leading_stats, max_value) in zip(columns, stats)
        ],
        "column_name string, value_count bigint, missing_count bigint, mean_value double, std_value double, "
        "min_value double, q1 double, median_value double, q3 double, max_value double",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, category, row_count, share) rows for the distinct non-null values of each column."""
    counts_df = (
        df.select(*[col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "category")
        .dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    joined_df = counts_df.join(broadcast(totals_df), "column_name")
    return joined_df.withColumn("share", col("row_count") / col("total")).drop("total")


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the (min, max) of each column, omitting columns with no finite values."""
    ranges = df.agg(
        *[
            struct(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        ]
    ).first()
    return {
        name: (float(low), float(high))
        for name, (low, high) in zip(columns, ranges)
        if low is not None
    }


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. A constant column's range is padded by 0.5 per side."""
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in compute_value_ranges(df, columns).items()
    }
    edges_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                i,
                low + i * (high - low) / num_bins,
                low + (i + 1) * (high - low) / num_bins,
            )
            for name, (low, high) in ranges.items()
            for i in range(num_bins)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    binned_df = df.select(
        *[
            bin_index(name, *ranges.get(name, (0, 0)), num_bins).alias(name)
            for name in columns
        ]
    )
    counts_df = (
        binned_df.unpivot([], list(columns), "column_name", "bin")
        .groupBy("column_name", "bin")
        .count()
    )
    joined_df = edges_df.join(counts_df, ["column_name", "bin"], "left")
    return joined_df.select(
        *edges_df.columns, coalesce("count", lit(0)).alias("row_count")
    )


def _explode_column_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one (pair, a, b) row per column pair, dropping those where either value is missing."""
    struct_exprs = [
        f"named_struct('pair', {pair_id}, 'a', `{a}`, 'b', `{b}`)"
        for pair_id, (a, b) in enumerate(pairs)
    ]
    return df.select(
        *passthrough_cols, inline(F.expr(f"array({', '.join(struct_exprs)})"))
    ).dropna(subset=["a", "b"])


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are present.

    The correlation is null if either column is constant.
    """
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    values_df = df.select(
        *[
            finite_or_null(col(name).cast("double")).alias(name)
            for name in sorted(set().union(*pairs))
        ]
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clipped_coefficient = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(
        coefficient
    )
    correlations_df = (
        _explode_column_pairs(values_df, unique_pairs)
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, clipped_coefficient).alias("correlation"),
        )
    )
    requested_pairs = [
        (unique_pairs.index(tuple(sorted(pair))), *pair) for pair in pairs
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession, requested_pairs, "pair int, measure_a string, measure_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return compute_correlations(df, list(itertools.product(columns, repeat=2)))


def compute_pairwise_histograms(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    by: Sequence[str] = (),
    mean_of: str | None = None,
) -> DataFrame:
    """Compute a 2D histogram for every column pair, optionally with the mean of `mean_of` in each cell."""
    ranges = compute_value_ranges(df, columns)
    pairs = list(itertools.combinations(sorted(columns), 2))
    mean_input_cols = [finite_or_null(mean_of).alias("_shade")] if mean_of else []
    binned_df = df.select(
        *by,
        *mean_input_cols,
        *[bin_index(n, *ranges.get(n, (0, 0)), num_bins).alias(n) for n in columns],
    )
    agg_exprs = {"sample_count": count("*")} | (
        {"mean_value": avg("_shade")} if mean_of else {}
    )
    pair_names = array_literal(pairs, "array<array<string>>")[col("pair")]
    return (
        _explode_column_pairs(
            binned_df,
            pairs,
            [name for name in binned_df.columns if name not in columns],
        )
        .groupBy("pair", *by, col("a").alias("bin_a"), col("b").alias("bin_b"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            pair_names[0].alias("measure_a"),
            pair_names[1].alias("measure_b"),
            *by,
            "bin_a",
            "bin_b",
            *agg_exprs,
        )
    )


def flag_iqr_outliers(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Add group quartiles, whiskers and `is_outlier`, true for values over `iqr_multiplier` IQRs outside [q1, q3]."""
    quartiles_df = checkpoint(
        compute_group_quantiles(
            df, value_col, {"q1": 0.25, "median_value": 0.5, "q3": 0.75}, by
        )
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_outlier = (col(value_col) < col("q1") - margin) | (
        col(value_col) > col("q3") + margin
    )
    inlier_value = when(~is_outlier, col(value_col))
    box_stats_df = (
        lookup_join(df, quartiles_df, by)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
        )
    )
    return lookup_join(df, checkpoint(box_stats_df), by).withColumn(
        "is_outlier", is_outlier
    )


def estimate_kernel_densities(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    points: int = 100,
    pad: float = 2.0,
) -> DataFrame:
    """Compute a Gaussian KDE per group using Scott's rule, extending `pad` bandwidths beyond the data range.

    Duplicate values are pre-aggregated and evaluated once. Groups with only one distinct value are omitted.
    """
    finite_df = df.filter(is_finite(value_col)).select(
        struct(*by).alias("group"), col(value_col).alias("value")
    )
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    start = F.min("value") - pad * bandwidth
    end = F.max("value") + pad * bandwidth
    group_stats_df = finite_df.groupBy("group").agg(
        count("*").alias("size"),
        bandwidth.alias("bandwidth"),
        start.alias("start"),
        (end - start).alias("span"),
        ((F.min("value") < F.max("value")) & (bandwidth > 0)).alias("varies"),
    )
    curves_df, counts_df = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(
            group_stats_df.filter("varies").withColumn(
                "curve", monotonically_increasing_id()
            )
        ),
        lambda: checkpoint(finite_df.groupBy("group", "value").count()),
    )
    x = col("start") + col("span") * col("point") / (points - 1)
    offset = (x - col("value")) / col("bandwidth")
    kernel_sums_df = (
        lookup_join(
            repartition_if_small(counts_df, "group", "value"),
            curves_df,
            ["group"],
            "inner",
        )
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .groupBy("curve", "point")
        .agg(F.sum(col("count") * exp(-offset * offset / 2)).alias("weight"))
    )
    density = col("weight") / (col("size") * col("bandwidth") * math.sqrt(2 * math.pi))
    return kernel_sums_df.join(curves_df, "curve").select(
        "group.*", "point", x.alias("x"), density.alias("density"), "bandwidth"
    )


def compute_vector_stats(
    df: DataFrame, column: ColumnLike, divisor: float = 1.0
) -> DataFrame:
    """Compute count, mean, population standard deviation, min and max per array index, after dividing by `divisor`."""
    value = finite_or_null("element").cast("double") / divisor
    low, high = F.min(value), F.max(value)
    return (
        df.select(posexplode(column).alias("pos", "element"))
        .groupBy("pos")
        .agg(
            count(value).alias("value_count"),
            avg(value).alias("mean_value"),
            when(low < high, stddev_pop(value)).otherwise(0.0).alias("std_value"),
            low.alias("min_value"),
            high.alias("max_value"),
        )
    )
