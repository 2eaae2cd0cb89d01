"""Ship passenger survival: ingest passenger lists with two schemas and predict survival for unlabelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fitloom.functions.hashing import SEED
from fitloom.functions.labels import strip_prefix
from fitloom.ml.blocks import training_rows
from fitloom.ml.ensembles import VotingClassifier
from fitloom.ml.features import feature_names, build_tabular_pipeline
from fitloom.ml.kernels import LANDMARKS, KernelClassifier
from fitloom.ml.line_ups import cut_at_half, positive_probabilities
from fitloom.ml.mllib import rank_feature_importances
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.selection import SearchResult, grid, search
from fitloom.ml.stages import Candidate, Classifier
from fitloom.ml.trees import ForestClassifier
from fitloom.operators.joins import union_by_name
from fitloom.operators.metrics import accuracy_by_model
from fitloom.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    stratified_split,
    with_random_folds,
)
from fitloom.runtime import checkpoint, run_concurrently
from fitloom.sources.deliveries import (
    LINE_KEY,
    data_lines,
    is_ok,
    parse_by_header,
    publish_parsed,
    read_deliveries,
)
from fitloom.sources.outputs import OutputFolder

__all__ = ["passenger_ingest", "passenger_survival_vote"]

PASSENGER_FIELDS = (
    "passenger_id bigint, survived int, pclass int, name string, sex string, age double, sib_sp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
UNKNOWN_PORT = "N"
NUMERIC_COLUMNS = ["pclass", "age", "sib_sp", "parch", "fare"]
CATEGORICAL_COLUMNS = ["sex", "embarked"]
SCORING_SPLIT = "score"

_C_VALUES = [float(c) for c in range(1, 44, 3)]
# The linear kernel has no gamma, so its candidates differ only in C.
KERNEL_GRID = [
    *grid(kernel=["linear"], c=_C_VALUES),
    *grid(
        kernel=["gaussian"],
        c=_C_VALUES,
        gamma=[(1 + 10 * step) / 1000 for step in range(20)],
    ),
]
FOREST_GRID = grid(
    max_depth=range(4, 19, 2), trees=range(10, 39, 4), criterion=["gini", "entropy"]
)


def passenger_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse labelled and unlabelled passenger lists with quoted fields into one typed table.

    Writes `passengers` and `passengers_quarantine`.
    """
    parsed_df = parse_by_header(
        data_lines(read_deliveries(spark, data_dir, "passengers")), PASSENGER_FIELDS
    )
    passengers_df = parsed_df.withColumns(
        {
            "embarked": when(is_ok(), coalesce("embarked", lit(UNKNOWN_PORT))),
            "cabin_rest": strip_prefix("cabin"),
        }
    )
    return publish_parsed(
        passengers_df, OutputFolder(spark, output_dir), "passengers", LINE_KEY
    )


@return_empty_if_no_rows(
    "file_id bigint, line_no int, passenger_id bigint, survived int, split string, p_kernel double, p_forest double, "
    "vote int"
)
def passenger_survival_vote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    qualifying_folds: int | None = 2,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Tune a support vector classifier and a random forest by grid search, and predict survival by soft voting.

    Candidates that clearly underperform after `qualifying_folds` folds are pruned. Writes the tables of
    `passenger_ingest`, plus `kernel_candidates`, `forest_candidates`, `test_accuracy` and `importances`.
    Predictions for unlabelled passengers are written to the `submission` CSV.
    """
    out = OutputFolder(spark, output_dir)
    passengers_df = _split_passengers(
        passenger_ingest(spark, data_dir, out.root).filter(is_ok()), seed
    )
    preprocessor = build_tabular_pipeline(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS).fit(
        passengers_df.filter(in_split(TRAIN))
    )
    passthrough_columns = [*LINE_KEY, "passenger_id", "survived", "split"]
    features_df = checkpoint(
        preprocessor.transform(passengers_df).select(*passthrough_columns, "features")
    )
    train_df = features_df.filter(in_split(TRAIN))
    input_names = feature_names(preprocessor)

    def tune(
        estimator: Classifier, candidates: list[Candidate], folds: int, fits: int
    ) -> SearchResult:
        with training_rows(
            with_random_folds(train_df, LINE_KEY, folds, seed),
            LINE_KEY,
            len(input_names),
            fits,
        ) as df:
            seeded_estimator = estimator.with_settings(label="survived", seed=seed)
            return search(
                seeded_estimator, candidates, df, qualifying_folds=qualifying_folds
            )

    kernel_classifier = KernelClassifier(
        output="kernel", probabilities=True, landmarks=landmarks
    )
    kernel_search, forest_search = run_concurrently(
        spark,
        lambda: tune(kernel_classifier, KERNEL_GRID, folds=4, fits=1),
        lambda: tune(ForestClassifier(output="forest"), FOREST_GRID, folds=5, fits=4),
    )
    with training_rows(train_df, LINE_KEY, len(input_names), fits=2) as df:
        ensemble = VotingClassifier(
            members=[kernel_search.best_learner, forest_search.best_learner],
            label="survived",
            output="vote",
        ).fit(df)

    model_names = ["kernel", "forest"]
    predictions_df = checkpoint(
        ensemble.transform(features_df).select(
            *passthrough_columns, *positive_probabilities(model_names), "vote"
        )
    )
    prediction_columns = {**cut_at_half(model_names), "vote": "vote"}
    out.write_tables(
        kernel_candidates=kernel_search.table(spark, "mean_accuracy"),
        forest_candidates=forest_search.table(spark, "mean_accuracy"),
        test_accuracy=accuracy_by_model(
            predictions_df.filter(in_split(TEST)), "survived", prediction_columns
        ),
        importances=rank_feature_importances(
            spark, input_names, ensemble.settings.members[-1].importances()
        ),
    )
    submission_df = (
        predictions_df.filter(in_split(SCORING_SPLIT))
        .select("passenger_id", "vote")
        .toDF("PassengerId", "Survived")
    )
    out.write_csv("submission", submission_df, ["PassengerId"])
    return predictions_df


def _split_passengers(passengers_df: DataFrame, seed: int) -> DataFrame:
    """Split labelled passengers into train and test sets stratified by travel class, and mark the rest for scoring."""
    selected_df = passengers_df.select(
        *LINE_KEY, "passenger_id", "survived", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    is_labelled = col("survived").isin(0, 1).eqNullSafe(True)
    labelled_df = stratified_split(
        selected_df.filter(is_labelled), LINE_KEY, "pclass", seed=seed
    )
    return checkpoint(
        union_by_name(
            [
                labelled_df,
                selected_df.filter(~is_labelled).withColumn(
                    "split", lit(SCORING_SPLIT)
                ),
            ]
        )
    )
