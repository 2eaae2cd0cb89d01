"""Meta-estimators: parallel fitting, voting ensembles and per-category models."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from fitloom.functions.arrays import one_hot
from fitloom.functions.numeric import sum_columns
from fitloom.ml.stages import Classifier, Predictor, NamedParam, Stage
from fitloom.runtime import cached, collect_at_most, parallel_map, get_num_partitions

MAX_SUBMODELS = 256

_MAX_SHUFFLE_ROWS = 250_000


class ParallelLearners(Stage, Estimator):
    """Fits independent estimators concurrently. The fitted model adds the output columns of every estimator."""

    members = NamedParam("learners with different outputs")

    def _fit(self, df: DataFrame) -> PipelineModel:
        estimators = self.settings.members
        input_cols = dict.fromkeys(
            name for estimator in estimators for name in estimator.input_columns()
        )
        with cached(df.select(*input_cols)) as input_df:
            return PipelineModel(
                parallel_map(
                    df.sparkSession,
                    lambda estimator: estimator.fit(input_df),
                    estimators,
                )
            )


def average_votes(prediction_cols: Sequence[str], classes: int, soft: bool) -> Column:
    """Return each class's mean probability (soft voting) or fraction of votes (hard voting) across classifiers."""
    votes = [
        col(f"{name}_probs") if soft else one_hot(name, classes)
        for name in prediction_cols
    ]
    return array(
        *[
            sum_columns(vote[label] for vote in votes) / len(votes)
            for label in range(classes)
        ]
    )


class VotingClassifier(Classifier):
    """Combines classifiers by soft (mean probability) or hard (majority) voting. Ties go to the lowest class."""

    members = NamedParam(
        "classifiers with different outputs; they take this stage's features, label and classes"
    )
    soft = NamedParam("whether to average probabilities rather than count votes", True)

    def _fit(self, df: DataFrame) -> VotingClassifierModel:
        settings = self.settings
        estimators = [
            estimator.with_settings(
                features=settings.features,
                label=settings.label,
                classes=settings.classes,
            )
            for estimator in settings.members
        ]
        models = ParallelLearners(members=estimators).fit(df).stages
        return VotingClassifierModel(
            **self._columns(),
            members=models,
            soft=settings.soft,
            classes=settings.classes,
        )


class VotingClassifierModel(Predictor):
    members = NamedParam("fitted classifiers, whose own columns are added too")
    soft = NamedParam("whether to average probabilities rather than count votes")
    classes = NamedParam("number of classes")

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        prediction_cols = [model.settings.output for model in settings.members]
        return self._with_probabilities(
            PipelineModel(settings.members).transform(df),
            average_votes(prediction_cols, settings.classes, settings.soft),
        )


class PerCategoryRegressor(Stage, Estimator):
    """Fits one regressor per value of a low-cardinality column, distributing each fit across the cluster.

    The input is scanned several times, and large categories are not materialized. Cache an expensive input first.
    """

    learner = NamedParam("the regressor to fit for every value")
    column = NamedParam("column whose value picks the model")

    def _fit(self, df: DataFrame) -> PerCategoryRegressorModel:
        settings = self.settings
        learner_settings = settings.learner.settings
        input_df = df.select(
            settings.column, learner_settings.features, learner_settings.label
        )
        category_counts = dict(
            collect_at_most(
                input_df.groupBy(settings.column).count().dropna(),
                MAX_SUBMODELS,
                "categories",
            )
        )
        partitions_per_row = get_num_partitions(input_df) / max(
            sum(category_counts.values()), 1
        )

        def fit_category(category: object) -> Model:
            category_df = input_df.filter(col(settings.column) == category)
            if category_counts[category] > _MAX_SHUFFLE_ROWS:
                return settings.learner.fit(category_df)
            # Scan at full parallelism, then shuffle only this category's rows into as many partitions as they need.
            repartitioned_df = category_df.repartition(
                math.ceil(category_counts[category] * partitions_per_row)
            )
            with cached(
                repartitioned_df.sortWithinPartitions(
                    learner_settings.label, learner_settings.features
                )
            ) as sorted_df:
                return settings.learner.fit(sorted_df)

        models = dict(
            zip(
                sorted(category_counts),
                parallel_map(df.sparkSession, fit_category, sorted(category_counts)),
            )
        )
        return PerCategoryRegressorModel(
            column=settings.column, output=learner_settings.output, models=models
        )


class PerCategoryRegressorModel(Stage, Model):
    """Routes each row to the model for its category. A category without a model gets a null prediction."""

    column = NamedParam("column whose value picks the model")
    output = NamedParam("column for the prediction")
    models = NamedParam("fitted model by value")

    def importances(self) -> list[float]:
        """Return the unweighted mean of the tree models' feature importances, excluding models with no splits."""
        model_importances = np.array(
            [model.importances() for model in self.settings.models.values()]
        )
        return (
            model_importances.sum(axis=0)
            / max(np.count_nonzero(model_importances.any(axis=1)), 1)
        ).tolist()

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        # Apply all models in one scan. Catalyst inlines each model's expression into the branch that uses it.
        predictions_df = df.withColumn("_routed", lit(None).cast("double"))
        for category, model in settings.models.items():
            prediction = when(
                col(settings.column) == category, col(settings.output)
            ).otherwise(col("_routed"))
            predictions_df = (
                model.transform(predictions_df)
                .withColumn("_routed", prediction)
                .drop(settings.output)
            )
        return predictions_df.withColumnRenamed("_routed", settings.output)
