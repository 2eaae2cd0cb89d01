"""Base classes for custom `Pipeline` stages that support hyperparameter tuning and persistence."""

from __future__ import annotations

import base64
import io
import itertools
import json
from collections.abc import Mapping, Sequence
from types import SimpleNamespace
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitloom.functions.arrays import argmax
from fitloom.functions.hashing import SEED
from fitloom.operators.metrics import accuracy, mse
from fitloom.runtime import parallel_map, get_job_concurrency, create_small_dataframe

Candidate = Mapping[str, Any]

_REQUIRED = object()


class NamedParam(Param):
    """A `Param` that takes its name from the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = _REQUIRED):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLWritable, MLReadable):
    """Mixin for a Transformer, Estimator or Model that declares its params as `NamedParam` attributes.

    Params may hold JSON values, NumPy arrays, DataFrames and other stages. All are saved with the stage.
    """

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if param.default is not _REQUIRED
            }
        )
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        return SimpleNamespace(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )

    def with_settings(self, **overrides: Any) -> Self:
        return type(self)(**(vars(self.settings) | overrides))

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Learner(Stage, Estimator):
    """An estimator that learns to predict `label` from the array column `features`."""

    features = NamedParam("array column of finite inputs", "features")
    label = NamedParam("column to predict", "label")
    output = NamedParam(
        "column for the prediction, and prefix of further output columns", "prediction"
    )
    seed = NamedParam("seed of all random choices", SEED)

    _label_type = "double"

    def input_columns(self) -> list[str]:
        """Return the columns required for fitting."""
        return [self.settings.features, self.settings.label]

    def loss(self) -> Column:
        """Return the aggregate expression used to evaluate predictions. Lower is better."""
        raise NotImplementedError

    def losses(
        self,
        train_df: DataFrame,
        validation_df: DataFrame,
        candidates: Sequence[Candidate],
    ) -> list[float]:
        """Return the validation loss for each set of param overrides. Subclasses may share work across candidates."""

        def evaluate_candidate(candidate: Candidate) -> float:
            return (
                self.with_settings(**candidate)
                .fit(train_df)
                .transform(validation_df)
                .agg(self.loss())
                .first()[0]
            )

        return parallel_map(train_df.sparkSession, evaluate_candidate, candidates)

    def losses_by_fold(
        self, df: DataFrame, folds: Sequence[int], candidates: Sequence[Candidate]
    ) -> list[list[float]]:
        """Cross-validate the candidates, returning their `losses` for each held-out value of the `fold` column."""

        def evaluate_fold(fold: int) -> list[float]:
            return self.losses(
                df.filter(col("fold") != fold),
                df.filter(col("fold") == fold),
                candidates,
            )

        return parallel_map(
            df.sparkSession, evaluate_fold, folds, get_job_concurrency(df)
        )

    def _examples(self, df: DataFrame) -> DataFrame:
        params = self.settings
        return df.select(
            col(params.features).alias("features"),
            col(params.label).cast(self._label_type).alias("label"),
        )

    def _columns(self) -> dict[str, str]:
        return {"features": self.settings.features, "output": self.settings.output}


class Regressor(Learner):
    """Base class for regressors, evaluated by mean squared error."""

    def loss(self) -> Column:
        return mse(self.settings.label, self.settings.output)


class Classifier(Learner):
    """Base class for classifiers with integer labels, evaluated by misclassification rate."""

    classes = NamedParam("number of classes; labels count from 0", 2)

    _label_type = "int"

    def loss(self) -> Column:
        return 1 - accuracy(col(self.settings.label).cast("int"), self.settings.output)


class Predictor(Stage, Model):
    """A fitted `Learner`. Adds `output` and, where supported, `<output>_probs` and `<output>_margin`."""

    features = NamedParam("array column of finite inputs", "features")
    output = NamedParam(
        "column for the prediction, and prefix of further output columns", "prediction"
    )

    def _with_probabilities(self, df: DataFrame, probabilities: Column) -> DataFrame:
        output = self.settings.output
        return df.withColumn(f"{output}_probs", probabilities).withColumn(
            output, argmax(f"{output}_probs")
        )


class _StageWriter(MLWriter):
    """Writes MLlib's metadata file, with DataFrames and nested stages in numbered directories beside it."""

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage
        self.folders = (f"part_{index}" for index in itertools.count())

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        settings = {
            name: self._encode(value, path)
            for name, value in vars(self.stage.settings).items()
        }
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self.stage.uid,
            "paramMap": settings,
        }
        create_small_dataframe(
            self.sparkSession, [[json.dumps(metadata)]], "value string"
        ).write.text(f"{path}/metadata")

    def _encode(self, value: Any, path: str) -> Any:
        if isinstance(value, (list, tuple)):
            return [self._encode(item, path) for item in value]
        if isinstance(value, Mapping):
            return {"pairs": self._encode(list(value.items()), path)}
        if isinstance(value, np.ndarray):
            buffer = io.BytesIO()
            np.save(buffer, value, allow_pickle=False)
            return {"array": base64.b64encode(buffer.getvalue()).decode()}
        if isinstance(value, DataFrame):
            folder = next(self.folders)
            value.write.parquet(f"{path}/{folder}")
            return {"table": folder}
        if isinstance(value, MLWritable):
            folder = next(self.folders)
            value.write().session(self.sparkSession).save(f"{path}/{folder}")
            return {"model": folder}
        return value.item() if isinstance(value, np.generic) else value


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        expected_class = f"{self.kind.__module__}.{self.kind.__name__}"
        metadata = DefaultParamsReader.loadMetadata(
            path, self.sparkSession, expected_class
        )
        settings = {
            name: self._decode(value, path)
            for name, value in metadata["paramMap"].items()
        }
        return self.kind(**settings)._resetUid(metadata["uid"])

    def _decode(self, value: Any, path: str) -> Any:
        match value:
            case list():
                return [self._decode(item, path) for item in value]
            case {"pairs": pairs}:
                return dict(self._decode(pairs, path))
            case {"array": encoded}:
                return np.load(io.BytesIO(base64.b64decode(encoded)))
            case {"table": folder}:
                return self.sparkSession.read.parquet(f"{path}/{folder}")
            case {"model": folder}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{folder}", self.sparkSession
                )
        return value
