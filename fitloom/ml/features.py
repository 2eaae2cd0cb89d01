"""Feature preprocessing stages that are fitted on training data and applied unchanged to other data.

These stages differ from MLlib's in ways that affect results: medians are exact, scaling uses the population
standard deviation, categories are sorted and no category is dropped.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)

from fitloom.functions.arrays import array_literal
from fitloom.functions.numeric import finite_or_null, quoted, safe_divide
from fitloom.ml.stages import NamedParam, Stage
from fitloom.operators.joins import LookupJoinStrategy, can_broadcast, union_by_name
from fitloom.operators.profile import compute_value_ranges, compute_vector_stats
from fitloom.operators.quantiles import compute_column_medians
from fitloom.runtime import checkpoint, collect_at_most

Kind = TypeVar("Kind")
MatrixTransform = Callable[[np.ndarray], np.ndarray]

MAX_ONE_HOT_CATEGORIES = 10_000

_MAX_CODEGEN_ELEMENTS = 64
_MAX_ARRAY_LENGTH = 2**31 - 1


class MedianImputer(Stage, Estimator):
    """Imputes missing and non-finite values with the column's exact median."""

    columns = NamedParam("numeric columns to fill")

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(
            medians=compute_column_medians(df, self.settings.columns)
        )


class MedianImputerModel(Stage, Model):
    medians = NamedParam("median by column; None for a column without values")

    def _transform(self, df: DataFrame) -> DataFrame:
        medians = self.settings.medians
        return df.withColumns(
            {
                name: coalesce(finite_or_null(name), lit(medians[name]))
                for name in medians
            }
        )


class RatioFeatures(Stage, Transformer):
    """Adds ratio columns. Individual ratios can be excluded so that a hyperparameter search can evaluate them."""

    ratios = NamedParam("(numerator, denominator) by new column name")
    without = NamedParam("names of ratios to leave out", ())

    @property
    def names(self) -> list[str]:
        return [
            name for name in self.settings.ratios if name not in self.settings.without
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: safe_divide(*self.settings.ratios[name]) for name in self.names}
        )


class Standardiser(Stage, Estimator):
    """Assembles columns into an array of z-scores. Constant columns and missing values map to 0."""

    columns = NamedParam("numeric columns")
    output = NamedParam("array column to add", "features")

    def _fit(self, df: DataFrame) -> ScalerModel:
        params = self.settings
        stats = sorted(
            compute_vector_stats(
                df.select(F.array(*params.columns).alias("values")), "values"
            ).collect()
        )
        means = [row.mean_value for row in stats] or [None] * len(params.columns)
        stddevs = [row.std_value for row in stats] or means
        return ScalerModel(
            columns=list(params.columns),
            centres=means,
            spreads=stddevs,
            output=params.output,
        )


class MinMaxScaler(Stage, Estimator):
    """Scales columns to [0, 1] and assembles them into an array. Constant columns are dropped."""

    columns = NamedParam("numeric columns")
    output = NamedParam("array column to add", "features")

    def _fit(self, df: DataFrame) -> ScalerModel:
        ranges = {
            name: bounds
            for name, bounds in compute_value_ranges(df, self.settings.columns).items()
            if bounds[0] < bounds[1]
        }
        return ScalerModel(
            columns=list(ranges),
            centres=[low for low, _ in ranges.values()],
            spreads=[high - low for low, high in ranges.values()],
            output=self.settings.output,
        )


class ScalerModel(Stage, Model):
    columns = NamedParam("numeric columns")
    centres = NamedParam("what is subtracted from each")
    spreads = NamedParam("what each is then divided by; 0 for a constant column")
    output = NamedParam("array column to add")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        scaled_exprs = [
            (
                f"if(abs({column}) < double('inf'), ({column} - {centre}D) / {scale}D, 0D)"
                if scale
                else "0D"
            )
            for column, centre, scale in zip(
                map(quoted, params.columns), params.centres, params.spreads
            )
        ]
        return df.withColumn(
            params.output,
            expr(f"array({', '.join(scaled_exprs)})").cast("array<double>"),
        )


class VectorStandardiser(Stage, Estimator):
    """Standardises each dimension of an array column in place. Constant dimensions map to 0."""

    features = NamedParam("array column", "features")

    def _fit(self, df: DataFrame) -> VectorStandardiserModel:
        # The no-op slice stops Spark from adding an empty-array filter, which would evaluate the column a second time.
        vectors = F.slice(self.settings.features, 1, _MAX_ARRAY_LENGTH)
        stats = sorted(compute_vector_stats(df, vectors).collect())
        return VectorStandardiserModel(
            features=self.settings.features,
            means=np.array([row.mean_value for row in stats]),
            factors=np.array(
                [1 / row.std_value if row.std_value else 0.0 for row in stats]
            ),
        )


class VectorStandardiserModel(Stage, Model):
    features = NamedParam("array column")
    means = NamedParam("mean by position")
    factors = NamedParam("inverse deviation by position")

    def matrix_form(self) -> MatrixTransform:
        return partial(_standardise, self.settings.means, self.settings.factors)

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        means = array_literal(params.means)
        factors = array_literal(params.factors)
        element_type = df.schema[params.features].dataType.elementType
        scaled = transform(
            params.features,
            lambda value, i: ((value - means[i]) * factors[i]).cast(element_type),
        )
        if 0 < len(params.means) <= _MAX_CODEGEN_ELEMENTS:
            # Unroll short arrays to use codegen, since Spark interprets a lambda element by element.
            values = col(params.features)
            terms = [
                ((values[i] - lit(mean).cast("double")) * factor).cast(element_type)
                for i, (mean, factor) in enumerate(
                    zip(params.means.tolist(), params.factors.tolist())
                )
            ]
            scaled = when(size(values) == len(terms), F.array(*terms)).otherwise(scaled)
        return df.withColumn(params.features, scaled)


def _standardise(
    means: np.ndarray, factors: np.ndarray, points: np.ndarray
) -> np.ndarray:
    centred = points - means
    return np.multiply(centred, factors, out=centred)


class OneHotEncoder(Stage, Estimator):
    """One-hot encodes each column, with categories in code point order. Unseen values encode as all zeros."""

    columns = NamedParam("categorical columns")
    null_is_value = NamedParam("whether null gets an indicator of its own", False)
    output = NamedParam("array column to add", "indicators")

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        params = self.settings
        distinct_df = _unpivot_categories(df, params.columns).distinct()
        rows = collect_at_most(
            distinct_df if params.null_is_value else distinct_df.dropna(),
            MAX_ONE_HOT_CATEGORIES,
            "categories",
        )
        sorted_rows = sorted(
            rows, key=lambda row: (row.category is not None, row.category or "")
        )
        categories = {
            name: [row.category for row in sorted_rows if row.column_name == name]
            for name in params.columns
        }
        return OneHotEncoderModel(categories=categories, output=params.output)


class OneHotEncoderModel(Stage, Model):
    categories = NamedParam("the values, as text, by column")
    output = NamedParam("array column to add")

    @property
    def names(self) -> list[str]:
        return [
            f"{name}={value}"
            for name, values in self.settings.categories.items()
            for value in values
        ]

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return (column_name, category, row_count) for each non-null category not seen during fitting."""
        unseen_dfs = [
            _unpivot_categories(
                df.filter(~array_contains(self._indicators(name), 1)), [name]
            ).dropna()
            for name in self.settings.categories
        ]
        return (
            union_by_name(unseen_dfs)
            .groupBy("column_name", "category")
            .agg(count("*").alias("row_count"))
        )

    def _indicators(self, column: str) -> Column:
        categories = self.settings.categories[column]
        index = category_index(column, categories)
        # Every possible encoding is a slice of this one array literal, and slicing supports codegen.
        zeros = [0] * len(categories)
        return F.slice(
            array_literal([*zeros, 1, *zeros], "array<int>"),
            len(categories) + 2 - index,
            len(categories),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.settings.output,
            concat(*map(self._indicators, self.settings.categories)),
        )


def category_index(column: str, categories: Sequence[str | None]) -> Column:
    """Return the 1-based index of a column's value in categories fitted by `OneHotEncoder`, or 0 if unseen."""
    index = array_position(
        array_literal(categories, "array<string>"), col(column).cast("string")
    )
    return coalesce(index, lit(int(None in categories))).cast("int")


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    string_df = df.select(*id_columns, *[col(name).cast("string") for name in columns])
    return string_df.unpivot(list(id_columns), list(columns), "column_name", "category")


class FeatureAssembler(Stage, Transformer):
    """Concatenates numeric and array columns into a single feature array."""

    columns = NamedParam("numeric and array columns")
    output = NamedParam("array column to add", "features")

    def _transform(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        arrays = [
            col(name) if dtypes[name].startswith("array") else F.array(name)
            for name in self.settings.columns
        ]
        return df.withColumn(
            self.settings.output,
            concat(*[array.cast("array<double>") for array in arrays]),
        )


def build_tabular_pipeline(
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    ratios: RatioFeatures | None = None,
) -> Pipeline:
    """Build the standard `features` pipeline: impute, add ratios, standardise, then append one-hot encodings.

    The numeric and one-hot features are also kept in the `numbers` and `indicators` columns.
    """
    stages = [MedianImputer(columns=list(numeric_cols)), *([ratios] if ratios else [])]
    stages.append(
        Standardiser(
            columns=[*numeric_cols, *(ratios.names if ratios else [])], output="numbers"
        )
    )
    if categorical_cols:
        stages.append(OneHotEncoder(columns=list(categorical_cols)))
    return Pipeline(
        stages=[
            *stages,
            FeatureAssembler(
                columns=["numbers", "indicators"] if categorical_cols else ["numbers"]
            ),
        ]
    )


def find_stage(pipeline_model: PipelineModel, stage_type: type[Kind]) -> Kind | None:
    """Return the first fitted stage of the given type, or None. Useful for inspecting its statistics."""
    return next(
        (stage for stage in pipeline_model.stages if isinstance(stage, stage_type)),
        None,
    )


def feature_names(pipeline_model: PipelineModel) -> list[str]:
    """Return the name of each element of `features` for a fitted pipeline from `build_tabular_pipeline`."""
    encoder = find_stage(pipeline_model, OneHotEncoderModel)
    return [
        *find_stage(pipeline_model, ScalerModel).settings.columns,
        *(encoder.names if encoder else []),
    ]


def polynomial_terms(
    inputs: Sequence[Column], degree: int
) -> dict[tuple[int, ...], Column]:
    """Return all monomials of degree 1 to `degree`, lowest degree first, keyed by the exponent of each input."""
    combinations = (
        indices
        for term_degree in range(1, degree + 1)
        for indices in itertools.combinations_with_replacement(
            range(len(inputs)), term_degree
        )
    )
    return {
        tuple(map(indices.count, range(len(inputs)))): math.prod(
            inputs[i] for i in indices
        )
        for indices in combinations
    }


class PolynomialFeatures(Stage, Transformer):
    """Expands an array into all polynomial and interaction terms up to a tunable degree."""

    features = NamedParam("array column", "features")
    width = NamedParam("length of that array")
    degree = NamedParam("most factors in a product", 2)
    output = NamedParam("array column to add", "features")

    def matrix_form(self) -> MatrixTransform:
        return partial(_expand_polynomial, self.settings.width, self.settings.degree)

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        inputs = [col(params.features)[i].cast("double") for i in range(params.width)]
        return df.withColumn(
            params.output, F.array(*polynomial_terms(inputs, params.degree).values())
        )


def _expand_polynomial(width: int, degree: int, points: np.ndarray) -> np.ndarray:
    """Compute `polynomial_terms` in NumPy, multiplying factors in the same order so that rounding matches."""
    terms = np.empty((math.comb(width + degree, degree) - 1, len(points)))
    last_factors = list(range(width))
    terms[:width] = points.T[:width]
    for i in range(math.comb(width + degree - 1, width) - 1):
        last, offset = last_factors[i], len(last_factors)
        np.multiply(
            terms[i], terms[last:width], out=terms[offset : offset + width - last]
        )
        last_factors += range(last, width)
    return terms.T


def supports_matrix_transform(estimator: Estimator, features_col: str) -> bool:
    """Return whether `estimator` assembles `features_col` and then applies only matrix-compatible stages to it."""
    first, *rest = (
        (estimator.getStages() or [None]) if isinstance(estimator, Pipeline) else [None]
    )
    if not isinstance(first, FeatureAssembler) or not all(
        isinstance(stage, (PolynomialFeatures, VectorStandardiser)) for stage in rest
    ):
        return False
    used_cols = {
        getattr(stage.settings, name, features_col)
        for stage in (first, *rest)
        for name in ("features", "output")
    }
    return used_cols == {features_col}


def matrix_form(pipeline_model: PipelineModel) -> MatrixTransform:
    """Compose the stages after the assembler into a function that tasks can apply to blocks.

    The pipeline must satisfy `supports_matrix_transform`.
    """
    return partial(
        _apply_steps, [stage.matrix_form() for stage in pipeline_model.stages[1:]]
    )


def _apply_steps(steps: Sequence[MatrixTransform], points: np.ndarray) -> np.ndarray:
    for step in steps:
        points = step(points)
    return points


class MeanTargetEncoder(Stage, Estimator):
    """Adds `<column>_code`, the category's mean target, so that trees can split on high-cardinality columns.

    A regression tree finds its best categorical split by ordering categories by mean target. The encodings
    stay in a DataFrame because columns such as building or customer IDs can have very many categories.
    """

    columns = NamedParam("categorical columns")
    label = NamedParam("column to predict", "label")
    smoothing = NamedParam(
        "rows' worth of pull towards the overall mean, which steadies rare categories",
        10.0,
    )

    def _fit(self, df: DataFrame) -> MeanTargetEncoderModel:
        params = self.settings
        global_mean = df.agg(avg(params.label)).first()[0]
        smoothed_mean = (F.sum(params.label) + params.smoothing * lit(global_mean)) / (
            count(params.label) + params.smoothing
        )
        unpivoted_df = _unpivot_categories(df, params.columns, [params.label])
        codes_df = unpivoted_df.groupBy("column_name", "category").agg(
            smoothed_mean.alias("code")
        )
        return MeanTargetEncoderModel(
            columns=list(params.columns),
            codes=checkpoint(codes_df),
            overall=global_mean,
        )


class MeanTargetEncoderModel(Stage, Model):
    columns = NamedParam("categorical columns")
    codes = NamedParam("table of column_name, category and code; null is a category")
    overall = NamedParam("the code of unseen categories")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        broadcast_all = can_broadcast(params.codes)
        for name in params.columns:
            # Wrap the join key in a struct to make the join null-safe.
            keyed_df = df.withColumn(
                "_key", struct(col(name).cast("string").alias("category"))
            )
            codes_df = params.codes.filter(col("column_name") == name)
            lookup_df = codes_df.select(
                struct("category").alias("_key"), col("code").alias(f"{name}_code")
            )
            strategy = (
                LookupJoinStrategy(("_key",), broadcast=True)
                if broadcast_all
                else LookupJoinStrategy.choose(keyed_df, lookup_df, ["_key"])
            )
            df = strategy.join(keyed_df, lookup_df).drop("_key")
        return df.withColumns(
            {
                f"{name}_code": coalesce(f"{name}_code", lit(params.overall))
                for name in params.columns
            }
        )
