"""Prediction evaluation metrics. Pass grouping columns as `by` to evaluate multiple models in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fitloom.functions.numeric import (
    ColumnLike,
    as_column,
    clip_at_zero,
    huber_loss,
    share,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import top_k
from fitloom.runtime import checkpoint


def mse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the mean squared error."""
    error = as_column(predicted) - as_column(actual)
    return avg(error * error)


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mse(actual, predicted))


def rmsle(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the RMSE of ln(1 + value).

    Negative predictions are clipped to 0. Rows with a negative actual value are ignored.
    """
    actual = as_column(actual)
    return rmse(when(actual >= 0, log1p(actual)), log1p(clip_at_zero(predicted)))


def accuracy(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for accuracy. A null prediction for a labeled row counts as incorrect."""
    return avg(as_column(actual).eqNullSafe(as_column(predicted)).cast("double"))


def with_group_aggregate(
    df: DataFrame, name: str, agg_expr: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add a group-level aggregate to every row without a window shuffle. `df` is scanned twice."""
    if not by:
        return df.withColumn(name, lit(df.agg(agg_expr).first()[0]).cast("double"))
    return lookup_join(df, checkpoint(df.groupBy(*by).agg(agg_expr.alias(name))), by)


def regression_errors(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    huber_threshold: float = 1.0,
) -> DataFrame:
    """Compute the row count, MSE, RMSE, mean Huber loss and RMSLE per group."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        mse(actual, predicted).alias("mse"),
        rmse(actual, predicted).alias("rmse"),
        avg(huber_loss(col(predicted) - col(actual), huber_threshold)).alias("huber"),
        rmsle(actual, predicted).alias("rmsle"),
    )


def unpivot_predictions(
    df: DataFrame,
    actual: ColumnLike,
    predictions: Mapping[str, ColumnLike],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot one prediction column per model into (model, actual, predicted) rows."""
    prediction_cols = [
        as_column(prediction).alias(model) for model, prediction in predictions.items()
    ]
    wide_df = df.select(
        *passthrough_cols, as_column(actual).alias("actual"), *prediction_cols
    )
    return wide_df.unpivot(
        [*passthrough_cols, "actual"], list(predictions), "model", "predicted"
    )


def accuracy_by_model(
    df: DataFrame,
    actual: ColumnLike,
    predictions: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return (model, row_count, accuracy) rows per group. Labels and predictions are class indices or booleans."""
    predicted_classes = {
        model: as_column(prediction).cast("int")
        for model, prediction in predictions.items()
    }
    return (
        unpivot_predictions(df, as_column(actual).cast("int"), predicted_classes, by)
        .groupBy(*by, "model")
        .agg(
            count("*").alias("row_count"),
            accuracy("actual", "predicted").alias("accuracy"),
        )
    )


def _count_confusion_cells(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str]
) -> DataFrame:
    class_exprs = {"actual_class": actual, "predicted_class": predicted}
    class_cols = [
        as_column(expr).cast("int").alias(name) for name, expr in class_exprs.items()
    ]
    return df.groupBy(*by, *class_cols).agg(count("*").alias("row_count"))


def confusion_matrix(
    df: DataFrame,
    actual: ColumnLike,
    predicted: ColumnLike,
    num_classes: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return every confusion matrix cell, with `row_count`, `row_rate` and the off-diagonal `error_rate`."""
    cell_key = struct("actual_class", "predicted_class")
    all_classes = explode(sequence(lit(0), lit(num_classes - 1)))
    dense_df = (
        _count_confusion_cells(df, actual, predicted, by)
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct(cell_key, "row_count"))).alias(
                "counts"
            )
        )
        .withColumn("actual_class", all_classes)
        .withColumn("predicted_class", all_classes)
        .withColumn("row_count", coalesce(try_element_at("counts", cell_key), lit(0)))
        .drop("counts")
    )
    row_rate = try_divide(
        "row_count", F.sum("row_count").over(Window.partitionBy(*by, "actual_class"))
    )
    error_rate = when(col("actual_class") == col("predicted_class"), 0.0).otherwise(
        col("row_rate")
    )
    return dense_df.withColumn("row_rate", row_rate).withColumn(
        "error_rate", error_rate
    )


def classification_scores(
    df: DataFrame,
    actual: ColumnLike,
    predicted: ColumnLike,
    by: Sequence[str] = (),
    positive_class: int | None = None,
    baseline_class: int = 0,
) -> DataFrame:
    """Compute accuracy, baseline accuracy, precision, recall and F1 per group.

    The baseline always predicts `baseline_class`. Precision, recall and F1 are reported for `positive_class`
    if given, and otherwise macro-averaged over the observed classes.
    """
    cells_df = _count_confusion_cells(df, actual, predicted, by)
    is_actual = col("class") == col("actual_class")
    is_predicted = col("class") == col("predicted_class")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    per_class_df = (
        cells_df.withColumn(
            "class", explode(array_distinct(array("actual_class", "predicted_class")))
        )
        .filter(col("class").isNotNull())
        .groupBy(*by, "class")
        .agg(
            count_where(is_actual & is_predicted).alias("hits"),
            count_where(is_actual).alias("members"),
            count_where(is_predicted).alias("claims"),
        )
    )
    true_positives = col("hits")
    support = col("members")
    predicted_positives = col("claims")
    is_scored_class = (
        lit(True) if positive_class is None else col("class") == positive_class
    )

    def macro_average(score: Column) -> Column:
        return coalesce(avg(when(is_scored_class, score)), lit(0.0))

    return per_class_df.groupBy(*by).agg(
        F.sum(support).alias("row_count"),
        share(F.sum(true_positives), F.sum(support)).alias("accuracy"),
        share(
            F.sum(when(col("class") == baseline_class, support)), F.sum(support)
        ).alias("baseline_accuracy"),
        macro_average(share(true_positives, predicted_positives)).alias(
            "precision_value"
        ),
        macro_average(share(true_positives, support)).alias("recall_value"),
        macro_average(share(2 * true_positives, support + predicted_positives)).alias(
            "f1"
        ),
    )


def error_examples(
    df: DataFrame,
    classes: Sequence[int],
    order: Sequence[str],
    limit: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `limit` rows per (`actual_class`, `predicted_class`) pair where both are in `classes`."""
    filtered_df = df.filter(
        col("actual_class").isin(*classes) & col("predicted_class").isin(*classes)
    )
    return top_k(filtered_df, order, limit, [*by, "actual_class", "predicted_class"])
