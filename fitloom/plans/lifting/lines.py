"""Linear regression models of the deadlift and their training diagnostics. Each job aggregates the table once or twice."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from fitloom.functions.hashing import SEED, draw
from fitloom.functions.numeric import is_finite, is_positive, integer_divide
from fitloom.ml.descent import (
    decaying_learning_rates,
    gradient_descent,
    descend_with_early_stopping,
    full_batch_descent,
)
from fitloom.ml.features import Standardiser, polynomial_terms
from fitloom.ml.linear import (
    has_unique_fit,
    fit_least_squares,
    mean_squared_error,
    fit_elastic_net,
)
from fitloom.ml.moments import compute_column_moments, compute_group_moments
from fitloom.operators.ordering import with_position
from fitloom.operators.profile import compute_value_ranges
from fitloom.operators.splits import TEST, TRAIN, split_by_hash
from fitloom.plans.lifting.results import (
    BENCH,
    BODY_COLUMNS,
    DEADLIFT,
    KEY,
    SQUAT,
    read_complete_results,
)
from fitloom.runtime import create_small_dataframe, run_concurrently
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

INPUTS = [*BODY_COLUMNS, SQUAT, BENCH]
_WEIGHT_AND_DEADLIFT = ["bodyweight_kg", DEADLIFT]


def _read_deadlifts_with_bodyweight(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lift_results").filter(
        is_finite("bodyweight_kg") & is_positive(DEADLIFT)
    )


def polynomial_regression(
    spark: SparkSession, data_dir: str, max_degree: int = 3
) -> DataFrame:
    """Fit polynomial regressions of the deadlift on standardised age and body weight, one row per degree and term.

    A degree without a unique solution has null coefficients.
    """
    results_df = read_complete_results(spark, data_dir, *BODY_COLUMNS)
    scaled_df = Standardiser(columns=BODY_COLUMNS).fit(results_df).transform(results_df)
    terms = polynomial_terms(
        [col("features")[index] for index in range(len(BODY_COLUMNS))], max_degree
    )
    moments = compute_column_moments(scaled_df, [*terms.values(), DEADLIFT])
    records = []
    for degree in range(1, max_degree + 1):
        powers = [term for term in terms if sum(term) <= degree]
        degree_moments = moments and moments.select([*range(len(powers)), len(terms)])
        coefficients, rmse = itertools.repeat(None), None
        if degree_moments and has_unique_fit(degree_moments):
            model = fit_least_squares(degree_moments)
            coefficients, rmse = [model.intercept, *model.weights], math.sqrt(
                mean_squared_error(degree_moments, model)
            )
        records += [
            (degree, *term, weight, rmse)
            for term, weight in zip([(0, 0), *powers], coefficients)
        ]
    return create_small_dataframe(
        spark,
        records,
        "degree int, age_power int, weight_power int, coefficient double, rmse double",
    )


def regularized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge, lasso and elastic-net models of the deadlift and return their coefficients to compare shrinkage."""
    moments = compute_column_moments(
        read_complete_results(spark, data_dir, *BODY_COLUMNS), [*INPUTS, DEADLIFT]
    )
    records = []
    if moments:
        # Ridge penalties are defined relative to the sum of squared errors, the others relative to half the MSE.
        penalties = {
            "ridge_1": {"l2": 1 / moments.count},
            "ridge_1000": {"l2": 1000 / moments.count},
            "lasso_0.1": {"l1": 0.1},
            "lasso_10": {"l1": 10},
            "elastic": {"l1": 0.05, "l2": 0.05},
        }
        for model_name, penalty in penalties.items():
            model = fit_elastic_net(moments.inputs_standardised(), **penalty)
            records += [
                (model_name, *term)
                for term in zip(
                    ["intercept", *INPUTS], [model.intercept, *model.weights]
                )
            ]
    return create_small_dataframe(
        spark, records, "model string, term string, coefficient double"
    )


def gradient_descent_trace(
    spark: SparkSession, data_dir: str, iterations: int = 1000
) -> DataFrame:
    """Trace full-batch gradient descent for the deadlift on min-max scaled body weight at three learning rates."""
    results_df = _read_deadlifts_with_bodyweight(spark, data_dir)
    moments, ranges = run_concurrently(
        spark,
        lambda: compute_column_moments(results_df, _WEIGHT_AND_DEADLIFT),
        lambda: compute_value_ranges(results_df, ["bodyweight_kg"]),
    )
    records = []
    if moments:
        low, high = ranges["bodyweight_kg"]
        scaled_moments = moments.rescaled(
            [low], [1 / (high - low) if high > low else 0.0]
        )
        records = [
            (
                rate_pct,
                iteration,
                model.intercept,
                model.weights[0],
                mean_squared_error(scaled_moments, model),
            )
            for rate_pct in (2, 10, 50)
            for iteration, model in enumerate(
                full_batch_descent(scaled_moments, rate_pct / 100, iterations), start=1
            )
        ]
    return create_small_dataframe(
        spark,
        records,
        "rate_pct int, iteration int, intercept double, slope double, mse double",
    )


def minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 50,
    num_batches: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Regress the deadlift on standardised body weight using mini-batch SGD with a decaying learning rate."""
    epochs_df = _read_deadlifts_with_bodyweight(spark, data_dir).withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    step_id = col("epoch") * num_batches + pmod(
        draw([*KEY, "epoch"], seed, "mini-batch"), lit(num_batches)
    )
    moments_by_step = dict(
        sorted(compute_group_moments(epochs_df, _WEIGHT_AND_DEADLIFT, step_id).items())
    )
    records = []
    if moments_by_step:
        first, *rest = (
            batch for step, batch in moments_by_step.items() if step // num_batches == 1
        )
        total_moments = sum(rest, first)
        models = gradient_descent(
            (
                batch.inputs_standardised(total_moments)
                for batch in moments_by_step.values()
            ),
            decaying_learning_rates(5, 50),
        )
        model_by_epoch = {
            step // num_batches: model for step, model in zip(moments_by_step, models)
        }
        records = [
            (
                epoch,
                total_moments.count,
                model.intercept,
                model.weights[0],
                mean_squared_error(total_moments.inputs_standardised(), model),
            )
            for epoch, model in model_by_epoch.items()
        ]
    return create_small_dataframe(
        spark,
        records,
        "epoch int, row_count bigint, intercept double, slope double, mse double",
    )


def early_stopping_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear model of the deadlift with early stopping on validation error.

    Writes `best_weights`, which holds the best epoch's coefficients and the matching feature scaling parameters.
    """
    schema = "epoch int, train_mse double, validate_mse double, is_best boolean"
    moments_by_split = compute_group_moments(
        read_complete_results(spark, data_dir, *BODY_COLUMNS),
        [*INPUTS, DEADLIFT],
        split_by_hash("result_id"),
    )
    if TRAIN not in moments_by_split:
        return create_small_dataframe(spark, [], schema)
    train_moments = moments_by_split[TRAIN]
    validation_moments = (
        moments_by_split[TEST].inputs_standardised(train_moments)
        if TEST in moments_by_split
        else None
    )
    epochs, best_epoch = descend_with_early_stopping(
        train_moments.inputs_standardised(),
        validation_moments,
        rate=0.1,
        most_epochs=500,
        patience=10,
        least_gain=0.01,
    )
    terms = zip(
        INPUTS,
        best_epoch.line.weights,
        train_moments.mean,
        train_moments.inverse_deviation,
    )
    weights_df = create_small_dataframe(
        spark,
        [("intercept", best_epoch.line.intercept, None, None), *terms],
        "term string, coefficient double, centre double, factor double",
    )
    OutputFolder(spark, output_dir).write_table("best_weights", weights_df)
    return create_small_dataframe(
        spark,
        [(e.number, e.train_mse, e.validate_mse, e is best_epoch) for e in epochs],
        schema,
    )


def learning_curve(spark: SparkSession, data_dir: str, step_pct: int = 5) -> DataFrame:
    """Compute the linear model's training and validation RMSE for increasing training set sizes.

    High error on both sets indicates underfitting; a persistent gap between them indicates overfitting.
    """
    results_df = read_complete_results(spark, data_dir, *BODY_COLUMNS)
    columns = [*INPUTS, DEADLIFT]
    indexed_df = with_position(
        results_df.filter(split_by_hash("result_id") == TRAIN), KEY, size="size"
    )
    pct_bucket = (
        integer_divide(col("pos") * 100, col("size") * step_pct) + 1
    ) * step_pct
    moments_by_bucket, validation_moments = run_concurrently(
        spark,
        lambda: compute_group_moments(indexed_df, columns, pct_bucket),
        lambda: compute_column_moments(
            results_df.filter(split_by_hash("result_id") == TEST), columns
        ),
    )
    records, train_moments = [], None
    for pct in range(step_pct, 101, step_pct):
        if pct in moments_by_bucket:
            train_moments = (
                train_moments + moments_by_bucket[pct]
                if train_moments
                else moments_by_bucket[pct]
            )
        errors = [None, None]
        if train_moments and has_unique_fit(train_moments):
            model = fit_least_squares(train_moments)
            errors = [
                moments and math.sqrt(mean_squared_error(moments, model))
                for moments in (train_moments, validation_moments)
            ]
        records.append((pct, train_moments.count if train_moments else 0, *errors))
    return create_small_dataframe(
        spark,
        records,
        "pct int, train_rows bigint, train_rmse double, validate_rmse double",
    )
