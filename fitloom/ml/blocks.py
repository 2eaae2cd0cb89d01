"""Matrix arithmetic inside Spark tasks.

Each task reads its partition as blocks of NumPy arrays and returns model-sized partial sums,
which Spark aggregates with `treeReduce`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fitloom.functions.numeric import ColumnLike
from fitloom.ml.outcomes import EmptyTrainingSetError
from fitloom.runtime import cached

Block = dict[str, np.ndarray]
# Returns a row mask for a block. The (partition index, block index) pair can seed random sampling.
RowSelector = Callable[[Block, tuple[int, int]], np.ndarray]

BLOCK_ROWS = 2048
_FAN_IN = 32
_LARGE_RESULT_THRESHOLD = 2**19
_VALUES_PER_TASK = 8_000_000
_MIN_ROWS_PER_TASK = 1_000
_TASKS_FOR_SMALL_TABLES = 8
_ROWS_WORTH_A_TASK = 100_000
_TASKS_FOR_NARROW_TABLES = 96


@contextmanager
def training_rows(
    rows: DataFrame, key: Sequence[str], width: int | None = None, fits: int = 1
) -> Iterator[DataFrame]:
    """Cache rows for repeated fitting, deterministically partitioned and sorted by `key`.

    Bootstrap samples and mini-batches depend on the partition layout, so this makes a fit independent of the input's
    storage layout and the cluster size. `width` is the number of values per row, and `fits` is the number of
    concurrent fits.
    """
    row_count = rows.count()
    if not row_count:
        raise EmptyTrainingSetError
    partitions_for_memory = math.ceil(
        row_count * (width or len(rows.columns)) / _VALUES_PER_TASK
    )
    small_table_partitions = min(
        math.ceil(_TASKS_FOR_SMALL_TABLES / fits), row_count // _MIN_ROWS_PER_TASK
    )
    # A million narrow rows fit in one task's memory, but a single partition would leave the other cores idle.
    narrow_table_partitions = min(
        row_count // _ROWS_WORTH_A_TASK, _TASKS_FOR_NARROW_TABLES
    )
    num_partitions = max(
        partitions_for_memory, small_table_partitions, narrow_table_partitions, 2
    )
    with cached(
        rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
    ) as partitioned_df:
        partitioned_df.count()
        yield partitioned_df


@contextmanager
def kept_blocks(
    rows: DataFrame,
    pack: Callable[[Iterator[Block]], Iterable[Block]] = iter,
    tasks: int | None = None,
) -> Iterator[RDD[Block]]:
    """Cache the output of `pack` on each partition's blocks. Set `tasks` to coalesce a much smaller output."""
    blocks = _map_partition_blocks(rows, pack)
    if tasks and tasks < blocks.getNumPartitions():
        blocks = blocks.coalesce(tasks)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


class RowBlocks:
    """A block view of a DataFrame's numeric and array columns. Each `sum` or `sum_by_task` call scans the data once."""

    def __init__(self, rows: DataFrame, kept: RDD[Block] | None = None):
        self._rows = rows
        self._kept = kept

    @classmethod
    @contextmanager
    def kept(
        cls, rows: DataFrame, preprocess: Callable[[Block], Block] = dict
    ) -> Iterator[RowBlocks]:
        """Apply `preprocess` and cache the blocks, so that an iterative fit does not repeat the conversion."""
        with kept_blocks(rows, partial(map, preprocess)) as blocks:
            yield cls(rows, blocks)

    @contextmanager
    def subset(self, choose: RowSelector, fraction: float) -> Iterator[RowBlocks]:
        """Cache the rows selected by `choose`, scaling the partition count by the expected `fraction` of rows."""
        blocks = (
            _map_partition_blocks(self._rows, iter)
            if self._kept is None
            else self._kept
        )
        source_partitions = blocks.getNumPartitions()
        target_partitions = max(
            math.ceil(source_partitions * fraction),
            min(source_partitions, _TASKS_FOR_SMALL_TABLES),
        )
        filtered_rdd = blocks.mapPartitionsWithIndex(
            partial(_select_rows, choose)
        ).partitionBy(target_partitions, itemgetter(0))
        subset_rdd = filtered_rdd.mapPartitions(_coalesce_blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            yield RowBlocks(self._rows, subset_rdd)
        finally:
            subset_rdd.unpersist()
            if self._kept is not None:
                # Cleanup stops at the cached source RDD, so only the shuffle above is removed.
                subset_rdd.cleanShuffleDependencies()

    def sum(self, func: Callable[..., Any], *args: Any) -> Any:
        """Sum `func(*args, block)` over all blocks, adding tuples element-wise. Return None if there are no blocks."""
        return self.sum_by_task(
            lambda blocks: _total(func(*args, block) for block in blocks)
        )

    def sum_by_task(self, func: Callable[[Iterator[Block]], Any]) -> Any:
        """Like `sum`, but call `func` once per partition with an iterator over its blocks."""
        # PySpark would broadcast a large model automatically, but retain each pass's file until the session ends.
        pickled_func = cloudpickle.dumps(func)
        broadcast_func = (
            self._rows.sparkSession.sparkContext.broadcast(pickled_func)
            if len(pickled_func) > _LARGE_RESULT_THRESHOLD
            else None
        )
        inline_func = None if broadcast_func else pickled_func

        def aggregate_partition(blocks: Iterator[Block]) -> list:
            return [cloudpickle.loads(inline_func or broadcast_func.value)(blocks)]

        try:
            partial_sums = (
                _map_partition_blocks(self._rows, aggregate_partition)
                if self._kept is None
                else self._kept.mapPartitions(aggregate_partition)
            )
            if not (num_partitions := partial_sums.getNumPartitions()):
                return None
            return partial_sums.treeReduce(
                _add, depth=max(math.ceil(math.log(num_partitions, _FAN_IN)), 1)
            )
        finally:
            if broadcast_func:
                broadcast_func.destroy()


def apply_numpy_udf(
    func: Callable[..., np.ndarray | Block | pa.Array],
    return_type: str,
    *columns: ColumnLike,
) -> Column:
    """Apply a NumPy function to each block of rows. Array columns become matrices; a dict result becomes a struct."""

    def apply(*arrays):
        return pa.concat_arrays(
            [
                _to_arrow(
                    func(
                        *[to_numpy(array.slice(start, BLOCK_ROWS)) for array in arrays]
                    )
                )
                for start in range(0, len(arrays[0]), BLOCK_ROWS)
            ]
        )

    return arrow_udf(apply, return_type)(*columns)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it contains equal-length arrays."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def squared_distances(
    points: np.ndarray,
    other_points: np.ndarray,
    squared_norms: np.ndarray | None = None,
) -> np.ndarray:
    """Return pairwise squared Euclidean distances, reusing the precomputed `squared_norms` of `points` if given."""
    distances = points @ (-2 * other_points.T)
    distances += (
        np.einsum("ij,ij->i", points, points)
        if squared_norms is None
        else squared_norms
    )[:, None]
    distances += np.einsum("ij,ij->i", other_points, other_points)
    return np.maximum(distances, 0, out=distances)


def _to_arrow(values: np.ndarray | Block | pa.Array) -> pa.Array:
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [_to_arrow(column) for column in values.values()], list(values)
        )
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield {
                name: to_numpy(batch[name].slice(start, BLOCK_ROWS))
                for name in batch.schema.names
            }


def _map_partition_blocks(
    rows: DataFrame, func: Callable[[Iterator[Block]], Iterable[Any]]
) -> RDD:
    """Apply `func` to each partition's blocks. Data is transferred through Arrow to avoid per-row Python objects."""

    def apply_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for value in func(_iter_blocks(batches)):
            yield pa.record_batch(
                {"part": pa.array([cloudpickle.dumps(value)], pa.binary())}
            )

    return rows.mapInArrow(apply_and_serialize, "part binary").rdd.map(
        lambda row: cloudpickle.loads(row.part)
    )


def _select_rows(
    choose: RowSelector, task: int, blocks: Iterator[Block]
) -> Iterator[tuple[tuple[int, int], Block]]:
    for block_index, block in enumerate(blocks):
        mask = choose(block, (task, block_index))
        yield (task, block_index), {
            name: values[mask] for name, values in block.items()
        }


def _coalesce_blocks(
    pieces: Iterator[tuple[tuple[int, int], Block]],
) -> Iterator[Block]:
    """Merge partial blocks in (source partition, block index) order, regardless of shuffle arrival order."""
    if parts := [piece for _, piece in sorted(pieces, key=itemgetter(0))]:
        merged = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        for start in range(0, len(next(iter(merged.values()))), BLOCK_ROWS):
            yield {
                name: values[start : start + BLOCK_ROWS]
                for name, values in merged.items()
            }


def _total(partial_sums: Iterable[Any]) -> Any:
    return reduce(_add, partial_sums, None)


def _add(left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    return tuple(map(_add, left, right)) if isinstance(left, tuple) else left + right
