"""Handling of empty training sets and fits that fail to converge."""

from __future__ import annotations

import functools
import warnings
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import create_small_dataframe

Job = Callable[..., DataFrame]


class EmptyTrainingSetError(ValueError):
    def __init__(self) -> None:
        super().__init__("there are no rows to learn from")


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging. The result is usable but may not be optimal."""


def bounded_iterations(max_iter: int, description: str) -> Iterator[int]:
    """Yield up to `max_iter` iteration indices, and emit a `ConvergenceWarning` if the caller never breaks out."""
    yield from range(max_iter)
    warnings.warn(
        f"{description} had not settled after {max_iter} steps",
        ConvergenceWarning,
        stacklevel=2,
    )


def return_empty_if_no_rows(schema: str) -> Callable[[Job], Job]:
    """Decorate a job to return an empty DataFrame with `schema` on `EmptyTrainingSetError`.

    The schema is exposed as the job's `result_schema` attribute.
    """

    def decorator(job: Job) -> Job:
        @functools.wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except EmptyTrainingSetError:
                return create_small_dataframe(spark, [], schema)

        wrapper.result_schema = schema
        return wrapper

    return decorator
