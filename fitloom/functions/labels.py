"""Labels and text fields derived from other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, lit, substr, when

from fitloom.functions.numeric import ColumnLike, as_column


def class_index(label: ColumnLike, classes: Sequence) -> Column:
    """Return the zero-based index of a label in `classes`, or null if it is not listed.

    Pass a subset of the classes to define a smaller classification task with reindexed labels.
    """
    position = array_position(array(*map(lit, classes)), as_column(label))
    return when(position > 0, position - 1).cast("int")


def one_vs_rest(label: ColumnLike, positive_class) -> Column:
    """Return 1 for the positive class and 0 for all other classes."""
    return (as_column(label) == positive_class).cast("int")


def strip_prefix(text: ColumnLike, length: int = 1) -> Column:
    """Remove the first `length` characters from the text."""
    return substr(as_column(text), lit(length + 1))
