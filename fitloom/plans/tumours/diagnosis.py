"""Classification of tumours as malignant or benign."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import is_finite
from fitloom.ml.bagging import BaggedTrees
from fitloom.ml.blocks import training_rows
from fitloom.ml.ensembles import ParallelLearners, VotingClassifier
from fitloom.ml.features import Standardiser, build_tabular_pipeline
from fitloom.ml.kernels import LANDMARKS, KernelClassifier
from fitloom.ml.line_ups import (
    VOTERS,
    cut_at_half,
    positive_probabilities,
    three_way_vote,
)
from fitloom.ml.mllib import LogisticClassifier
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.pca import PrincipalComponents
from fitloom.ml.selection import (
    SearchResult,
    log_uniform_between,
    one_of,
    random_candidates,
    search,
    uniform_between,
)
from fitloom.ml.trees import (
    BINS,
    ForestClassifier,
    TreeClassifier,
    fit_binary_tree_rules,
)
from fitloom.operators.joins import union_by_name
from fitloom.operators.metrics import accuracy_by_model
from fitloom.operators.profile import compute_value_ranges
from fitloom.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    random_split,
    stratified_split,
    with_stratified_folds,
)
from fitloom.plans.tumours.samples import (
    KEY,
    MEAN_COLUMNS,
    WORST_COLUMNS,
    read_diagnosed,
)
from fitloom.runtime import (
    cached,
    checkpoint,
    parallel_map,
    create_small_dataframe,
    repartition_if_small,
)
from fitloom.sources.generated import make_uniform_grid
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import TUMOUR_MEASURES

LABEL = "malignant"
KERNEL_SPACE = {"gamma": log_uniform_between(0.001, 0.2), "c": uniform_between(0, 45)}
FOREST_SPACE = {
    "max_depth": one_of(range(4, 20)),
    "trees": one_of(range(10, 40)),
    "criterion": one_of(["gini", "entropy"]),
}


def _split_by_diagnosis(
    spark: SparkSession, data_dir: str, feature_cols: list[str], seed: int
) -> DataFrame:
    samples = read_diagnosed(spark, data_dir).select(*KEY, LABEL, *feature_cols)
    return checkpoint(
        stratified_split(samples, KEY, LABEL, seed=seed).select(
            *samples.columns, "split"
        )
    )


@return_empty_if_no_rows(
    "node int, feature string, threshold double, row_count bigint, p_malignant double, gini double"
)
def decision_tree_rules(
    spark: SparkSession, data_dir: str, max_depth: int = 2
) -> DataFrame:
    """Fit a shallow decision tree on the mean features and return each node's split and malignancy rate."""
    samples = (
        read_diagnosed(spark, data_dir)
        .filter(is_finite(*MEAN_COLUMNS))
        .select(*KEY, LABEL, *MEAN_COLUMNS)
    )
    with training_rows(samples, KEY) as train:
        return fit_binary_tree_rules(
            train, MEAN_COLUMNS, LABEL, max_depth
        ).withColumnRenamed("p_positive", "p_malignant")


@return_empty_if_no_rows("point int, x double, p_malignant double, is_boundary boolean")
def tumour_decision_boundary(
    spark: SparkSession, data_dir: str, measure: str = "radius_mean", points: int = 1000
) -> DataFrame:
    """Predict malignancy probability over a grid of one feature and flag the first point past the decision boundary."""
    samples = (
        read_diagnosed(spark, data_dir)
        .filter(is_finite(measure))
        .select(*KEY, LABEL, measure)
    )
    stages = [
        Standardiser(columns=[measure]),
        LogisticClassifier(label=LABEL, output=LABEL, tolerance=1e-9),
    ]
    with training_rows(samples, KEY) as train:
        grid = make_uniform_grid(spark, compute_value_ranges(train, [measure]), points)
        scored = Pipeline(stages=stages).fit(train).transform(grid)
    point = col("point")
    curve = scored.select(f"{measure}_step", measure, col(f"{LABEL}_probs")[1]).toDF(
        "point", "x", "p_malignant"
    )
    class_starts = [
        row[1]
        for row in curve.groupBy(col("p_malignant") >= 0.5).agg(F.min(point)).collect()
    ]
    return curve.withColumn("is_boundary", (point > 0) & point.isin(class_starts))


@return_empty_if_no_rows(
    "sample_id bigint, split string, malignant int, single_tree int, p_bagging double, p_pasting double"
)
def bagged_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = BINS,
    seed: int = SEED,
) -> DataFrame:
    """Compare one deep tree with 500-tree bagging and pasting ensembles trained on small subsamples.

    Writes `test_accuracy`.
    """
    examples = read_diagnosed(spark, data_dir).select(
        *KEY, LABEL, array(*TUMOUR_MEASURES).alias("features")
    )
    samples = random_split(
        examples.filter(is_finite_vector("features", len(TUMOUR_MEASURES))),
        KEY,
        0.25,
        seed,
    )
    estimators = [
        TreeClassifier(label=LABEL, output="single_tree", bins=bins, seed=seed),
        BaggedTrees(key=KEY, label=LABEL, output="bagging", seed=seed),
        BaggedTrees(
            key=KEY, label=LABEL, output="pasting", with_replacement=False, seed=seed
        ),
    ]
    with training_rows(
        samples.filter(in_split(TRAIN)), KEY, len(TUMOUR_MEASURES), fits=len(estimators)
    ) as train:
        scored = (
            ParallelLearners(members=estimators)
            .fit(train)
            .transform(repartition_if_small(samples, *KEY))
        )
    ensembles = ["bagging", "pasting"]
    predictions = checkpoint(
        scored.select(
            *KEY, "split", LABEL, "single_tree", *positive_probabilities(ensembles)
        )
    )
    prediction_cols = {"single_tree": "single_tree", **cut_at_half(ensembles)}
    accuracies = accuracy_by_model(
        predictions.filter(in_split(TEST)), LABEL, prediction_cols
    )
    OutputFolder(spark, output_dir).write_table("test_accuracy", accuracies)
    return predictions


@return_empty_if_no_rows(
    "sample_id bigint, feature_set string, split string, malignant int, p_logistic double, p_forest double, "
    "p_kernel double, vote int"
)
def tumour_diagnosis_vote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Compare four feature sets on the same train/test split, using three classifiers and a soft-voting ensemble.

    Writes `test_accuracy` and `component_count`.
    """
    samples = _split_by_diagnosis(spark, data_dir, list(TUMOUR_MEASURES), seed)
    feature_sets = {
        "mean": F.slice(
            "features", TUMOUR_MEASURES.index(MEAN_COLUMNS[0]) + 1, len(MEAN_COLUMNS)
        ),
        "worst": F.slice(
            "features", TUMOUR_MEASURES.index(WORST_COLUMNS[0]) + 1, len(WORST_COLUMNS)
        ),
        "all": col("features"),
        "components": col("components"),
    }
    ensemble = three_way_vote(
        LABEL,
        seed,
        ForestClassifier(trees=20, max_depth=10, criterion="entropy"),
        landmarks,
    )
    stages = [
        build_tabular_pipeline(TUMOUR_MEASURES),
        PrincipalComponents(variance_share=0.95),
    ]
    with cached(samples.filter(in_split(TRAIN))) as train:
        preprocessor = Pipeline(stages=stages).fit(train)
    prepared = checkpoint(
        preprocessor.transform(samples).select(
            *KEY, "split", LABEL, "features", "components"
        )
    )

    with training_rows(
        prepared.filter(in_split(TRAIN)), KEY, 2 * len(TUMOUR_MEASURES), fits=4
    ) as train:

        def fit_and_predict(name: str) -> DataFrame:
            model = ensemble.fit(train.withColumn("features", feature_sets[name]))
            scored = model.transform(
                prepared.withColumns(
                    {"features": feature_sets[name], "feature_set": lit(name)}
                )
            )
            output_cols = [*positive_probabilities(VOTERS), "vote"]
            return checkpoint(
                scored.select(*KEY, "feature_set", "split", LABEL, *output_cols)
            )

        predictions = union_by_name(parallel_map(spark, fit_and_predict, feature_sets))
    prediction_cols = {**cut_at_half(VOTERS), "vote": "vote"}
    OutputFolder(spark, output_dir).write_tables(
        test_accuracy=accuracy_by_model(
            predictions.filter(in_split(TEST)), LABEL, prediction_cols, ["feature_set"]
        ),
        component_count=create_small_dataframe(
            spark, [[preprocessor.stages[-1].dimensions]], "components int"
        ),
    )
    return predictions


@return_empty_if_no_rows(
    "family string, candidate int, gamma double, c double, max_depth int, trees int, criterion string, "
    "mean_accuracy double, is_best boolean, test_accuracy double"
)
def tumour_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: int = 100,
    qualifying_folds: int | None = 2,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Tune a kernel classifier and a random forest on the mean features by random search, and test the best of each.

    Clearly underperforming candidates are pruned after `qualifying_folds` folds. Writes `candidates` and
    `test_accuracy`, which includes a soft-voting ensemble of both tuned models and logistic regression.
    """
    samples = _split_by_diagnosis(spark, data_dir, MEAN_COLUMNS, seed)
    train = samples.filter(in_split(TRAIN))
    test = samples.filter(in_split(TEST))
    preprocessor = build_tabular_pipeline(MEAN_COLUMNS)
    families = {
        "kernel": (KernelClassifier(landmarks=landmarks), 10, KERNEL_SPACE),
        "forest": (ForestClassifier(), 5, FOREST_SPACE),
    }

    def tune(family: str) -> SearchResult:
        base_estimator, num_folds, search_space = families[family]
        estimator = base_estimator.with_settings(label=LABEL, output=family, seed=seed)
        param_sets = random_candidates(candidates, seed, **search_space)
        with training_rows(
            with_stratified_folds(train, KEY, num_folds, [LABEL], seed), KEY, fits=4
        ) as cv_df:
            return search(
                estimator,
                param_sets,
                cv_df,
                preparation=preprocessor,
                qualifying_folds=qualifying_folds,
            )

    kernel_result, forest_result = parallel_map(spark, tune, families)
    voters = [
        kernel_result.best_learner.with_settings(probabilities=True),
        forest_result.best_learner,
    ]
    ensemble = VotingClassifier(
        members=[*voters, LogisticClassifier(output="logistic")],
        label=LABEL,
        output="vote",
    )
    with training_rows(train, KEY, fits=3) as refit_df:
        test_predictions = (
            Pipeline(stages=[preprocessor, ensemble]).fit(refit_df).transform(test)
        )

    out = OutputFolder(spark, output_dir)
    prediction_cols = {name: name for name in (*VOTERS, "vote")}
    accuracies = out.write_table(
        "test_accuracy", accuracy_by_model(test_predictions, LABEL, prediction_cols)
    )
    test_accuracy = {row.model: row.accuracy for row in accuracies.collect()}
    candidates_df = union_by_name(
        result.table(spark, "mean_accuracy").withColumns(
            {
                "family": lit(family),
                "test_accuracy": when(col("is_best"), test_accuracy[family]),
            }
        )
        for family, result in zip(families, (kernel_result, forest_result))
    )
    columns = [
        "family",
        "candidate",
        *KERNEL_SPACE,
        *FOREST_SPACE,
        "mean_accuracy",
        "is_best",
        "test_accuracy",
    ]
    return out.write_table("candidates", candidates_df.select(*columns))
