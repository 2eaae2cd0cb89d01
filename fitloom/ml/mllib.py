"""Adapters between array columns and MLlib vectors, and a wrapper for MLlib's logistic regression."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from fitloom.functions.labels import class_index
from fitloom.ml.outcomes import ConvergenceWarning
from fitloom.ml.stages import Classifier, Learner, Predictor, NamedParam
from fitloom.runtime import collect_at_most, create_small_dataframe


def fit_with_mllib(
    stage: Learner,
    estimator: Estimator,
    df: DataFrame,
    metadata: dict | None = None,
    extra_cols: Sequence[str] = (),
) -> MLlibModel:
    """Fit an MLlib estimator on the feature and label columns of `stage`, passing `extra_cols` through.

    `metadata` may declare categorical features.
    """
    s = stage.settings
    estimator.setFeaturesCol("_vector").setLabelCol("_label").setPredictionCol(
        "_prediction"
    )
    label_metadata = None
    if isinstance(stage, Classifier):
        estimator.setProbabilityCol("_probability").setRawPredictionCol("_raw")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": s.classes}}
    train_df = df.select(
        array_to_vector(col(s.features)).alias("_vector", metadata=metadata),
        col(s.label).cast("double").alias("_label", metadata=label_metadata),
        *extra_cols,
    )
    return MLlibModel(
        features=s.features, output=s.output, model=estimator.fit(train_df)
    )


class MLlibModel(Predictor):
    model = NamedParam("the fitted MLlib model")
    class_places = NamedParam(
        "for each class, its place in the model's output, or None if it was absent",
        None,
    )

    def importances(self) -> list[float]:
        """Return the normalised, impurity-based feature importances of a tree model."""
        return self.settings.model.featureImportances.toArray().tolist()

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.settings
        scored_df = s.model.transform(
            df.withColumn("_vector", array_to_vector(col(s.features)))
        )
        if "_probability" in scored_df.columns:
            probabilities = vector_to_array(col("_probability"))
            if s.class_places:
                probabilities = array(
                    *[
                        lit(0.0) if i is None else probabilities[i]
                        for i in s.class_places
                    ]
                )
            scored_df = self._with_probabilities(scored_df, probabilities)
        else:
            scored_df = scored_df.withColumn(s.output, col("_prediction"))
        return scored_df.drop("_vector", "_prediction", "_probability", "_raw")


def rank_feature_importances(
    spark: SparkSession, names: Sequence[str], importances: Sequence[float]
) -> DataFrame:
    """Return (feature, importance, place) rows ranked by descending importance, breaking ties by name."""
    ranked = sorted(
        zip(names, importances, strict=True), key=lambda entry: (-entry[1], entry[0])
    )
    records = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, records, "feature string, importance double, place int"
    )


class LogisticClassifier(Classifier):
    """Logistic regression, or softmax regression for more than two classes."""

    c = NamedParam(
        "weight of the summed cross-entropy, beside half the sum of squared weights",
        1.0,
    )
    iterations = NamedParam(
        "guard on the steps of the optimiser; reaching it is reported", 1000
    )
    tolerance = NamedParam("relative gain at which the optimiser stops", 1e-6)

    def _fit(self, df: DataFrame) -> MLlibModel:
        s = self.settings
        counts = dict(
            collect_at_most(
                self._examples(df).groupBy("label").count(), s.classes, "classes"
            )
        )
        # Exclude classes with no rows, since their intercepts would diverge to negative infinity.
        labels = sorted(counts)
        regression = LogisticRegression(
            family="multinomial" if s.classes > 2 else "binomial",
            regParam=1 / (s.c * sum(counts.values())),
            standardization=False,
            maxIter=s.iterations,
            tol=s.tolerance,
        )
        reindexed_df = df.withColumn(
            s.label, class_index(col(s.label).cast("int"), labels)
        )
        fitted = fit_with_mllib(
            self.with_settings(classes=max(len(labels), 2)), regression, reindexed_df
        )
        if fitted.settings.model.summary.totalIterations >= s.iterations:
            warnings.warn(
                f"logistic regression had not settled after {s.iterations} steps",
                ConvergenceWarning,
            )
        return fitted.with_settings(
            class_places=[
                labels.index(c) if c in counts else None for c in range(s.classes)
            ]
        )
