"""Deadlift regression models and classifiers of equipment and sex, trained on lifting results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from fitloom.functions.arrays import argmax
from fitloom.functions.hashing import SEED
from fitloom.functions.labels import class_index
from fitloom.functions.numeric import capped_bucket
from fitloom.ml.blocks import training_rows
from fitloom.ml.ensembles import ParallelLearners, average_votes
from fitloom.ml.features import (
    FeatureAssembler,
    PolynomialFeatures,
    RatioFeatures,
    Standardiser,
    VectorStandardiser,
    feature_names,
    build_tabular_pipeline,
)
from fitloom.ml.kernels import LANDMARKS, KernelClassifier
from fitloom.ml.line_ups import (
    FOREST_LEAF_ROWS,
    REGRESSORS,
    VOTERS,
    cross_validated_rmse,
    three_regressors,
    three_way_vote,
)
from fitloom.ml.mllib import LogisticClassifier, rank_feature_importances
from fitloom.ml.multiclass import HingeClassifier
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.selection import compare_preparations
from fitloom.ml.trees import BINS, ForestClassifier, TreeRegressor
from fitloom.operators.metrics import (
    accuracy_by_model,
    unpivot_predictions,
    regression_errors,
    rmse,
)
from fitloom.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    random_split,
    stratified_split,
    with_random_folds,
)
from fitloom.plans.lifting.results import (
    BENCH,
    BODY_COLUMNS,
    DEADLIFT,
    KEY,
    SQUAT,
    read_complete_results,
)
from fitloom.runtime import (
    checkpoint,
    create_small_dataframe,
    run_concurrently,
    with_compiled_stages,
)
from fitloom.sources.generated import make_uniform_grid
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import LIFTS

EQUIPMENT = ("Multi-ply", "Raw", "Single-ply", "Wraps")
_BINARY_EQUIPMENT_CLASSES = ("Multi-ply", "Raw")
_CATEGORICAL_COLUMNS = ["sex", "tested"]


@return_empty_if_no_rows(
    "result_id bigint, split string, actual double, pred_linear double, pred_tree double, pred_forest double"
)
def deadlift_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Predict raw lifters' deadlifts from body data and the other lifts with linear, tree and random forest regressors.

    Saves `models` and writes `cross_validation`, `importances` and `test_errors`.
    """
    ratios = RatioFeatures(ratios={"bench_per_squat": (BENCH, SQUAT)})
    preprocessor = build_tabular_pipeline(
        [*BODY_COLUMNS, SQUAT, BENCH], _CATEGORICAL_COLUMNS, ratios
    )
    regressors = three_regressors("actual", seed, bins, min_leaf_rows)
    return _fit_and_predict_deadlifts(
        data_dir, [preprocessor, regressors], OutputFolder(spark, output_dir), seed
    )


@return_empty_if_no_rows(
    "result_id bigint, split string, actual double, pred_linear double, pred_tree double, pred_forest double"
)
def deadlift_from_body(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Predict the deadlift from only age, body weight, sex and tested status, for when the other lifts are unknown.

    Produces the same outputs as `deadlift_prediction`.
    """
    stages = [
        build_tabular_pipeline(BODY_COLUMNS, _CATEGORICAL_COLUMNS),
        three_regressors("actual", seed, bins, min_leaf_rows),
    ]
    return _fit_and_predict_deadlifts(
        data_dir, stages, OutputFolder(spark, output_dir), seed
    )


def _fit_and_predict_deadlifts(
    data_dir: str, stages: list[Estimator], out: OutputFolder, seed: int
) -> DataFrame:
    spark = out.spark
    raw_lifters_df = read_complete_results(
        spark, data_dir, "age", *_CATEGORICAL_COLUMNS
    ).filter(col("equipment") == "Raw")
    deadlift_bucket = capped_bucket((3 * col("actual") - 100) / 200)
    results_df = checkpoint(
        stratified_split(
            raw_lifters_df.withColumnRenamed(DEADLIFT, "actual"),
            KEY,
            deadlift_bucket,
            seed=seed,
        )
    )
    pipeline = Pipeline(stages=stages)
    with training_rows(
        with_random_folds(results_df.filter(in_split(TRAIN)), KEY, 3, seed=seed),
        KEY,
        fits=4,
    ) as train_df:
        model, cv_scores_df = run_concurrently(
            spark,
            lambda: pipeline.fit(train_df),
            lambda: cross_validated_rmse(pipeline, train_df, "actual", REGRESSORS),
        )
    prediction_columns = {name: f"pred_{name}" for name in REGRESSORS}
    scored_df = (
        model.transform(results_df)
        .select(*KEY, "split", "actual", *REGRESSORS)
        .withColumnsRenamed(prediction_columns)
    )
    predictions_df, _ = run_concurrently(
        spark, lambda: checkpoint(scored_df), lambda: out.save_model("models", model)
    )
    test_predictions_df = unpivot_predictions(
        predictions_df.filter(in_split(TEST)), "actual", prediction_columns
    )
    preprocessor, regressors = model.stages
    out.write_tables(
        cross_validation=cv_scores_df,
        importances=rank_feature_importances(
            spark, feature_names(preprocessor), regressors.stages[-1].importances()
        ),
        test_errors=regression_errors(
            test_predictions_df, "actual", "predicted", ["model"]
        ),
    )
    return predictions_df


@return_empty_if_no_rows("min_leaf_rows int, train_rmse double, test_rmse double")
def deadlift_tree_regularisation(
    spark: SparkSession,
    data_dir: str,
    leaf_sizes: Sequence[int] = (1, 10, 100),
    seed: int = SEED,
) -> DataFrame:
    """Compare a deep deadlift regression tree's train and test RMSE by minimum leaf size, which limits overfitting."""
    features = array(*BODY_COLUMNS, SQUAT, BENCH).alias("features")
    results_df = random_split(
        read_complete_results(spark, data_dir, *BODY_COLUMNS).select(
            *KEY, DEADLIFT, features
        ),
        KEY,
        seed=seed,
    )
    trees = [
        TreeRegressor(label=DEADLIFT, output=str(size), min_leaf_rows=size, seed=seed)
        for size in leaf_sizes
    ]
    with training_rows(
        results_df.filter(in_split(TRAIN)), KEY, fits=len(trees)
    ) as train_df:
        scored_df = ParallelLearners(members=trees).fit(train_df).transform(results_df)
    rmse_exprs = [
        rmse(when(in_split(split), col("actual")), "predicted").alias(f"{split}_rmse")
        for split in (TRAIN, TEST)
    ]
    predictions_df = unpivot_predictions(
        scored_df, DEADLIFT, {str(size): str(size) for size in leaf_sizes}, ["split"]
    )
    return predictions_df.groupBy(col("model").cast("int").alias("min_leaf_rows")).agg(
        *rmse_exprs
    )


@return_empty_if_no_rows(
    "result_id bigint, label int, probs array<double>, predicted int"
)
def softmax_regression(
    spark: SparkSession, data_dir: str, c: float = 10.0
) -> DataFrame:
    """Predict a lifter's equipment class from the three lifts, with a probability for each class."""
    label = class_index("equipment", EQUIPMENT).alias("label")
    results_df = (
        read_complete_results(spark, data_dir)
        .select(*KEY, *LIFTS, label)
        .dropna(subset=["label"])
    )
    classifier = LogisticClassifier(
        classes=len(EQUIPMENT), c=c, output="predicted", tolerance=1e-8
    )
    with training_rows(results_df, KEY) as train_df:
        model = Pipeline(stages=[Standardiser(columns=LIFTS), classifier]).fit(train_df)
    return model.transform(results_df).select(
        *KEY, "label", col("predicted_probs").alias("probs"), "predicted"
    )


def _read_raw_or_multi_ply(spark: SparkSession, data_dir: str) -> DataFrame:
    lifters_df = read_complete_results(spark, data_dir, "sex", "age").filter(
        col("equipment").isin(*_BINARY_EQUIPMENT_CLASSES)
    )
    return lifters_df.select(
        *KEY,
        DEADLIFT,
        BENCH,
        class_index("equipment", _BINARY_EQUIPMENT_CLASSES).alias("label"),
    )


@return_empty_if_no_rows("model string, row_count bigint, accuracy double")
def equipment_vote_comparison(
    spark: SparkSession,
    data_dir: str,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Compare the test accuracy of three raw vs. multi-ply classifiers and their hard and soft voting ensembles."""
    lifters_df = random_split(_read_raw_or_multi_ply(spark, data_dir), KEY, seed=seed)
    ensemble = three_way_vote(
        "label",
        seed,
        ForestClassifier(bins=bins, min_leaf_rows=min_leaf_rows),
        landmarks,
    )
    with training_rows(
        lifters_df.filter(in_split(TRAIN)), KEY, fits=len(VOTERS)
    ) as train_df:
        model = Pipeline(
            stages=[Standardiser(columns=[DEADLIFT, BENCH]), ensemble]
        ).fit(train_df)
    hard_vote = argmax(average_votes(VOTERS, classes=2, soft=False))
    prediction_columns = {name: name for name in VOTERS} | {
        "hard_vote": hard_vote,
        "soft_vote": "vote",
    }
    return accuracy_by_model(
        model.transform(lifters_df.filter(in_split(TEST))), "label", prediction_columns
    )


@return_empty_if_no_rows(
    "kernel string, i int, j int, deadlift_kg double, bench_kg double, margin double, predicted string"
)
def equipment_decision_surface(
    spark: SparkSession, data_dir: str, points: int = 100, seed: int = SEED
) -> DataFrame:
    """Fit two raw vs. multi-ply kernel classifiers and evaluate their decision surfaces over a grid of lifts."""
    classifiers = [
        KernelClassifier(
            output="polynomial",
            kernel="polynomial",
            degree=2,
            constant=1.0,
            c=5.0,
            seed=seed,
        ),
        KernelClassifier(
            output="gaussian", gamma=5.0, c=10.0, landmarks=200, seed=seed
        ),
    ]
    with training_rows(
        _read_raw_or_multi_ply(spark, data_dir), KEY, fits=len(classifiers)
    ) as train_df:
        model = Pipeline(
            stages=[
                Standardiser(columns=[DEADLIFT, BENCH]),
                ParallelLearners(members=classifiers),
            ]
        ).fit(train_df)
    grid_df = make_uniform_grid(spark, {DEADLIFT: (0, 600), BENCH: (0, 600)}, points)
    grid_columns = ["i", "j", "deadlift_kg", "bench_kg"]
    kernels = ["polynomial", "gaussian"]
    margins_df = (
        model.transform(grid_df)
        .select(
            f"{DEADLIFT}_step",
            f"{BENCH}_step",
            DEADLIFT,
            BENCH,
            *[f"{kernel}_margin" for kernel in kernels],
        )
        .toDF(*grid_columns, *kernels)
        .unpivot(grid_columns, kernels, "kernel", "margin")
    )
    predicted = when(col("margin") > 0, _BINARY_EQUIPMENT_CLASSES[1]).otherwise(
        _BINARY_EQUIPMENT_CLASSES[0]
    )
    return margins_df.select(
        "kernel", *grid_columns, "margin", predicted.alias("predicted")
    )


@return_empty_if_no_rows(
    "result_id bigint, label int, split string, degree int, margin double, predicted int"
)
@with_compiled_stages
def polynomial_classifier_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    degrees: Sequence[int] = (1, 2, 3),
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Predict a lifter's sex with a linear classifier on polynomial features, tuning the degree by cross-validation.

    Saves `classifier`, a pipeline that takes the raw columns, and reloads it to produce the returned predictions.
    Writes `candidates` and `test_accuracy`.
    """
    out = OutputFolder(spark, output_dir)
    feature_columns = [*BODY_COLUMNS, *LIFTS]
    label = class_index("sex", ["M", "F"]).alias("label")
    complete_df = read_complete_results(spark, data_dir, *BODY_COLUMNS).select(
        *KEY, *feature_columns, label
    )
    results_df = random_split(complete_df.dropna(subset=["label"]), KEY, seed=seed)
    classifier = HingeClassifier(output="predicted", c=10.0)
    preprocessors = {
        degree: Pipeline(
            stages=[
                FeatureAssembler(columns=feature_columns),
                PolynomialFeatures(width=len(feature_columns), degree=degree),
                VectorStandardiser(),
            ]
        )
        for degree in sorted(degrees)
    }
    with training_rows(
        with_random_folds(results_df.filter(in_split(TRAIN)), KEY, folds, seed),
        KEY,
        fits=folds,
    ) as train_df:
        scores = compare_preparations(classifier, preprocessors, train_df)
        best_degree = max(scores, key=lambda degree: round(scores[degree], 9))
        # Fit the final model with less hinge loss smoothing; a coarser fit is enough to rank the degrees.
        model = Pipeline(
            stages=[
                preprocessors[best_degree],
                classifier.with_settings(corner=0.04, tolerance=1e-5),
            ]
        ).fit(train_df)
    out.save_model("classifier", model)
    scored_df = out.load_model("classifier", PipelineModel).transform(results_df)
    margin = col("predicted_margin").alias("margin")
    predictions_df = checkpoint(
        scored_df.select(
            *KEY,
            "label",
            "split",
            lit(best_degree).alias("degree"),
            margin,
            "predicted",
        )
    )
    out.write_tables(
        candidates=create_small_dataframe(
            spark, scores.items(), "degree int, mean_accuracy double"
        ),
        test_accuracy=accuracy_by_model(
            predictions_df.filter(in_split(TEST)), "label", {"classifier": "predicted"}
        ),
    )
    return predictions_df
