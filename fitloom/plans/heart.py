"""Heart disease: ingest the clinics' CSV files, then train and evaluate classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.hashing import SEED
from fitloom.ml.blocks import training_rows
from fitloom.ml.features import build_tabular_pipeline
from fitloom.ml.kernels import LANDMARKS, KernelClassifier, KernelModel
from fitloom.ml.line_ups import (
    FOREST_LEAF_ROWS,
    VOTERS,
    cut_at_half,
    positive_probabilities,
    three_way_vote,
)
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.selection import (
    SearchResult,
    log_uniform_between,
    random_candidates,
    search,
    uniform_between,
)
from fitloom.ml.trees import BINS, ForestClassifier
from fitloom.operators.cleaning import replace_sentinels_with_null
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
    parse_by_position,
    publish_parsed,
    read_deliveries,
)
from fitloom.sources.outputs import OutputFolder

__all__ = ["heart_disease_vote", "heart_ingest"]

# Feature columns in CSV order. The label column `target` follows them.
CLINICAL_FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
PATIENT_FIELDS = ", ".join(
    f"{name} {'double' if name == 'oldpeak' else 'int'}"
    for name in (*CLINICAL_FEATURES, "target")
)
# Sentinel values that clinics use when a test was not performed.
MISSING_CODES = {"ca": 4, "thal": 0}


def heart_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the clinics' files into a typed table, replacing missing-value sentinels with nulls.

    Writes `patients` and `patients_quarantine`.
    """
    parsed = parse_by_position(
        data_lines(read_deliveries(spark, data_dir, "heart")), PATIENT_FIELDS
    )
    return publish_parsed(
        replace_sentinels_with_null(parsed, MISSING_CODES),
        OutputFolder(spark, output_dir),
        "patients",
        LINE_KEY,
    )


@return_empty_if_no_rows(
    "file_id bigint, line_no int, target int, split string, p_logistic double, p_forest double, p_kernel double, "
    "vote int, tuned int"
)
def heart_disease_vote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = BINS,
    min_leaf_rows: int = FOREST_LEAF_ROWS,
    landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Predict heart disease with three classifiers, their soft vote and a kernel classifier tuned by random search.

    Writes the `heart_ingest` tables, `candidates` and `test_accuracy`.
    """
    out = OutputFolder(spark, output_dir)
    labelled = heart_ingest(spark, data_dir, out.root).filter(
        is_ok() & col("target").isin(0, 1)
    )
    patients = checkpoint(stratified_split(labelled, LINE_KEY, "sex", seed=seed))
    preprocessor = build_tabular_pipeline(CLINICAL_FEATURES).fit(
        patients.filter(in_split(TRAIN))
    )
    preprocessed = checkpoint(
        preprocessor.transform(patients).select(
            *LINE_KEY, "target", "split", "features"
        )
    )

    ensemble = three_way_vote(
        "target",
        seed,
        ForestClassifier(bins=bins, min_leaf_rows=min_leaf_rows),
        landmarks,
    )
    kernel_classifier = KernelClassifier(
        label="target", output="tuned", landmarks=landmarks, seed=seed
    )
    candidates = random_candidates(
        30, seed, gamma=log_uniform_between(0.005, 0.05), c=uniform_between(0, 40)
    )
    train_with_folds = with_random_folds(
        preprocessed.filter(in_split(TRAIN)), LINE_KEY, 10, seed
    )
    with training_rows(train_with_folds, LINE_KEY, len(CLINICAL_FEATURES)) as train:

        def tune() -> tuple[SearchResult, KernelModel]:
            result = search(kernel_classifier, candidates, train)
            return result, result.best_learner.fit(train)

        ensemble_model, (search_result, tuned_model) = run_concurrently(
            spark, lambda: ensemble.fit(train), tune
        )

    scored = tuned_model.transform(ensemble_model.transform(preprocessed))
    predictions = checkpoint(
        scored.select(
            *LINE_KEY,
            "target",
            "split",
            *positive_probabilities(VOTERS),
            "vote",
            "tuned",
        )
    )
    prediction_cols = {**cut_at_half(VOTERS), "vote": "vote", "tuned": "tuned"}
    out.write_tables(
        candidates=search_result.table(spark, "mean_accuracy"),
        test_accuracy=accuracy_by_model(
            predictions.filter(in_split(TEST)), "target", prediction_cols
        ),
    )
    return predictions
