"""Regression models for a district's median house value."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import capped_bucket, is_finite
from fitloom.ml.blocks import training_rows
from fitloom.ml.ensembles import ParallelLearners
from fitloom.ml.features import (
    FeatureAssembler,
    PolynomialFeatures,
    Standardiser,
    feature_names,
)
from fitloom.ml.kernels import LANDMARKS, KernelRegressor
from fitloom.ml.line_ups import (
    FOREST_LEAF_ROWS,
    REGRESSORS,
    cross_validated_rmse,
    three_regressors,
)
from fitloom.ml.linear import LeastSquares, StableLeastSquares
from fitloom.ml.mllib import rank_feature_importances
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.selection import (
    by_negative_mse,
    by_r_squared,
    compare_preparations,
    grid,
    learning_curves,
    log_uniform_between,
    random_candidates,
    search,
    uniform_between,
)
from fitloom.ml.trees import BINS, ForestRegressor
from fitloom.operators.metrics import rmse, with_group_aggregate
from fitloom.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    random_split,
    split_by_hash,
    stratified_split,
    with_folds,
    with_random_folds,
)
from fitloom.plans.housing.preparation import (
    RATIOS,
    TARGET,
    build_preprocessing_pipeline,
)
from fitloom.runtime import checkpoint, create_small_dataframe, repartition_if_small
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import DISTRICT_INPUTS, read_table

KEY = ["district_id"]


def _read_labelled_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "districts")
        .filter(is_finite(TARGET))
        .withColumnRenamed(TARGET, "actual")
    )


def _with_split_rmse(scored: DataFrame) -> DataFrame:
    predictions = checkpoint(scored.select(*KEY, "split", "actual", "predicted"))
    return with_group_aggregate(
        predictions, "rmse", rmse("actual", "predicted"), ["split"]
    )


@return_empty_if_no_rows(
    "model string, fold int, row_count bigint, rmse double, mean_rmse double, std_rmse double"
)
def housing_model_comparison(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Compare linear, decision tree and random forest regressors by cross-validated RMSE."""
    pipeline = Pipeline(
        stages=[
            build_preprocessing_pipeline(),
            three_regressors("actual", seed, bins, min_leaf_rows),
        ]
    )
    with training_rows(
        with_folds(_read_labelled_districts(spark, data_dir), KEY, folds),
        KEY,
        fits=folds,
    ) as train:
        return cross_validated_rmse(pipeline, train, "actual", REGRESSORS)


@return_empty_if_no_rows("left_out string, rmse double, is_best boolean")
def housing_ratio_search(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Run a feature ablation: compute a linear model's cross-validated RMSE with each ratio feature left out."""
    pipelines = {"nothing": build_preprocessing_pipeline()} | {
        name: build_preprocessing_pipeline([name]) for name in RATIOS
    }
    districts = with_random_folds(
        _read_labelled_districts(spark, data_dir), KEY, folds, seed
    )
    with training_rows(districts, KEY, fits=folds * len(pipelines)) as train:
        scores = compare_preparations(
            LeastSquares(label="actual"), pipelines, train, by_negative_mse
        )
    best_name = max(scores, key=scores.get)
    records = [
        (name, math.sqrt(-score), name == best_name) for name, score in scores.items()
    ]
    return create_small_dataframe(
        spark, records, "left_out string, rmse double, is_best boolean"
    )


@return_empty_if_no_rows(
    "district_id bigint, split string, actual double, predicted double, rmse double, trees int, max_features int"
)
def housing_value_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Tune a random forest for house values by grid search, and evaluate it on a split stratified by income bucket.

    Writes `candidates`, `importances` and `test_predictions`.
    """
    income_bucket = capped_bucket(col("median_income") / 1.5)
    districts = checkpoint(
        stratified_split(
            _read_labelled_districts(spark, data_dir), KEY, income_bucket, seed=seed
        )
    )
    forest = ForestRegressor(
        label="actual",
        output="predicted",
        bins=bins,
        min_leaf_rows=min_leaf_rows,
        seed=seed,
    )
    candidates = grid(trees=[10, 30], max_features=[4, 8])
    with training_rows(
        with_random_folds(districts.filter(in_split(TRAIN)), KEY, 5, seed=seed),
        KEY,
        fits=2,
    ) as train:
        search_result = search(
            forest, candidates, train, by_negative_mse, build_preprocessing_pipeline()
        )
        preprocessor = build_preprocessing_pipeline().fit(train)
        model = search_result.best_learner.fit(preprocessor.transform(train))
    predictions = _with_split_rmse(
        model.transform(preprocessor.transform(repartition_if_small(districts, *KEY)))
    )
    OutputFolder(spark, output_dir).write_tables(
        candidates=search_result.table(spark, "mean_mse").withColumn(
            "mean_mse", -col("mean_mse")
        ),
        importances=rank_feature_importances(
            spark, feature_names(preprocessor), model.importances()
        ),
        test_predictions=predictions.filter(in_split(TEST)).select(
            *KEY, "actual", "predicted"
        ),
    )
    return predictions.withColumns(
        {name: lit(value) for name, value in search_result.best.items()}
    )


@return_empty_if_no_rows(
    "district_id bigint, split string, actual double, predicted double, rmse double, gamma double, c double, "
    "epsilon double"
)
def housing_kernel_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Tune RBF support vector regression for house values (in units of 100,000) and evaluate the best candidate.

    Writes `candidates`.
    """
    complete_rows = _read_labelled_districts(spark, data_dir).filter(
        is_finite(*DISTRICT_INPUTS)
    )
    districts = random_split(
        complete_rows.withColumn("actual", col("actual") / 100_000), KEY, seed=seed
    )
    regressor = KernelRegressor(
        label="actual", output="predicted", landmarks=landmarks, seed=seed
    )
    scaled = (
        Standardiser(columns=DISTRICT_INPUTS)
        .fit(districts.filter(in_split(TRAIN)))
        .transform(districts)
    )
    candidates = random_candidates(
        30,
        seed,
        gamma=log_uniform_between(0.08, 0.15),
        c=uniform_between(1, 13),
        epsilon=uniform_between(0.1, 0.7),
    )
    with training_rows(
        with_random_folds(scaled.filter(in_split(TRAIN)), KEY, 3, seed), KEY
    ) as train:
        search_result = search(regressor, candidates, train, by_r_squared)
        model = search_result.best_learner.fit(train)
    OutputFolder(spark, output_dir).write_table(
        "candidates", search_result.table(spark, "mean_r_squared")
    )
    predictions = _with_split_rmse(model.transform(scaled))
    return predictions.withColumns(
        {name: lit(value) for name, value in search_result.best.items()}
    )


def housing_overfitting_curves(
    spark: SparkSession,
    data_dir: str,
    degree: int = 10,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Compute learning curves for linear and polynomial regression on income, and a random forest on all features.

    High training and validation errors indicate underfitting; a wide gap between them indicates overfitting.
    Errors are null for a least-squares model without a unique solution.
    """
    complete_rows = _read_labelled_districts(spark, data_dir).filter(
        is_finite(*DISTRICT_INPUTS)
    )
    train, validation = (
        complete_rows.filter(split_by_hash(*KEY) == split) for split in (TRAIN, TEST)
    )
    learners = {
        "line": StableLeastSquares(features="income"),
        "polynomial": StableLeastSquares(features="powers"),
        "forest": ForestRegressor(bins=bins, min_leaf_rows=min_leaf_rows, seed=seed),
    }
    stages = [
        Standardiser(columns=["median_income"], output="income"),
        PolynomialFeatures(features="income", width=1, degree=degree, output="powers"),
        FeatureAssembler(columns=DISTRICT_INPUTS),
        ParallelLearners(
            members=[
                learner.with_settings(label="actual", output=name)
                for name, learner in learners.items()
            ]
        ),
    ]
    metrics = {name: rmse("actual", name) for name in learners}
    curves = learning_curves(Pipeline(stages=stages), train, validation, KEY, metrics)
    return curves.withColumnsRenamed(
        {"train_error": "train_rmse", "validate_error": "validate_rmse"}
    )
