"""Samples, hold-out splits and cross-validation folds.

All randomness comes from a hash of the row key, so a seed gives the same result however the input is
ordered or partitioned. `key` always names columns that uniquely identify a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from fitloom.functions.arrays import array_literal
from fitloom.functions.hashing import SEED, draw, md5_last_byte, hash_uniform
from fitloom.functions.numeric import ColumnLike, as_column, integer_divide
from fitloom.operators.joins import LookupJoinStrategy
from fitloom.operators.ordering import block_number, with_position, with_running_totals
from fitloom.runtime import checkpoint

TRAIN = "train"
VALIDATE = "validate"
TEST = "test"


def in_split(name: str) -> Column:
    return col("split") == name


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to a rational to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a fraction of the rows must lie between 0 and 1, not {fraction}"
        )
    return Fraction(fraction).limit_denominator(10**9)


def floor_fraction_of(size: ColumnLike, fraction: float) -> Column:
    ratio = _to_exact_fraction(fraction)
    return integer_divide(
        as_column(size).cast("decimal(19)") * ratio.numerator, ratio.denominator
    )


def ceil_fraction_of(size: ColumnLike, fraction: float) -> Column:
    return as_column(size) - floor_fraction_of(size, 1 - _to_exact_fraction(fraction))


def shuffle(
    rows: DataFrame, key: Sequence[str], seed: int = SEED, size: str | None = None
) -> DataFrame:
    """Add `pos`, the zero-based position in a uniformly random order, and optionally the row count as `size`."""
    return with_position(rows, [draw(key, seed, "shuffle"), *key], size=size)


def sample_fraction(
    rows: DataFrame, key: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample exactly floor(n * `fraction`) rows without replacement. `draw_no` numbers them from 0."""
    row_count = rows.count()
    return sample_rows(
        rows, key, math.floor(row_count * _to_exact_fraction(fraction)), seed, row_count
    )


def sample_rows(
    rows: DataFrame,
    key: Sequence[str],
    sample_size: int,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample exactly `sample_size` rows (all if fewer) without replacement. `draw_no` numbers them from 0.

    The sample is the rows with the lowest random values, so rows above a threshold are dropped before ranking.
    """
    random_value = hash_uniform(key, seed, "sample")
    candidates = rows.filter(
        random_value
        < _oversampling_rate(
            sample_size, rows.count() if row_count is None else row_count
        )
    )
    ranked = with_position(
        candidates,
        [random_value, *key],
        position="draw_no",
        count=math.ceil(sample_size + _chernoff_margin(sample_size)),
    )
    return ranked.filter(col("draw_no") < sample_size)


def sample_distinct(rows: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample `sample_size` distinct rows (all if fewer), for small samples such as landmarks and initial centroids."""
    random_value = hash_uniform(rows.columns, seed, "distinct sample")
    # The estimate is accurate to a few percent, so half of it is a safe lower bound on the distinct count.
    min_distinct = rows.agg(approx_count_distinct(random_value)).first()[0] // 2
    return (
        rows.filter(random_value < _oversampling_rate(sample_size, min_distinct))
        .distinct()
        .orderBy(random_value)
        .limit(sample_size)
    )


def _oversampling_rate(sample_size: int, row_count: int) -> float:
    """Return a sampling rate that yields at least `sample_size` of `row_count` rows with very high probability."""
    return (sample_size + _chernoff_margin(sample_size)) / max(row_count, 1)


def _chernoff_margin(expected: Column | int) -> Column | float:
    """Return a deviation from `expected` that a random count reaches with probability below e**-50 (Chernoff bound)."""
    return 10 * expected**0.5 + 100


def random_split(
    rows: DataFrame, key: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for a random `test_fraction` of the rows, rounded up, and 'train' for the rest."""
    row_count = rows.count()
    sort_key = _random_sort_key(key, seed)
    quota_columns = {
        "stratum_rows": lit(row_count),
        "stratum_test_rows": lit(
            math.ceil(row_count * _to_exact_fraction(test_fraction))
        ),
    }
    # All rows form one stratum. A literal would trigger Spark's large-window warning, although this window is small.
    cutoff_row = _find_test_cutoffs(
        rows.withColumns({"_stratum": sort_key["chance"] >= 0, **quota_columns}),
        sort_key,
    ).first()
    if cutoff_row is None:
        return rows.withColumn("split", lit(TRAIN))
    cutoff = struct(
        *[
            lit(value).alias(name)
            for name, value in cutoff_row["_last_ticket"].asDict().items()
        ]
    )
    return rows.withColumn("split", when(sort_key <= cutoff, TEST).otherwise(TRAIN))


def _random_sort_key(key: Sequence[str], seed: int) -> Column:
    """Build a random sort key that is wide enough to avoid collisions."""
    return struct(
        hash_uniform(key, seed, "hold-out").alias("chance"),
        draw(key, seed, "hold-out ties").alias("tie"),
    )


def _find_test_cutoffs(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Find the cutoff sort key for each `_stratum` with a nonzero quota. Rows at or below it are the test rows.

    Sort keys are uniform, so the cutoff lies near a known value (Meng, 2013). Rows well below it are only counted,
    rows well above are ignored, and only about 20 * sqrt(quota) rows are sorted.
    """
    quota = col("stratum_test_rows")
    expected_rank = sort_key["chance"] * col("stratum_rows")
    counts = (
        rows.filter((quota > 0) & (expected_rank < quota + _chernoff_margin(quota)))
        .groupBy(
            "_stratum",
            quota,
            when(expected_rank >= quota - _chernoff_margin(quota), sort_key).alias(
                "_last_ticket"
            ),
        )
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_last_ticket")
    )
    return (
        counts.withColumn("_filled", running_count)
        .filter(col("_filled") == quota)
        .select("_stratum", "_last_ticket")
    )


def three_way_split(
    rows: DataFrame, key: Sequence[str], holdout_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Shuffle, and add `pos` and `split`. The trailing hold-out is halved into 'validate' and 'test', rounding up."""
    holdout_size = ceil_fraction_of("_size", holdout_fraction)
    rank_from_end = col("_size") - col("pos")
    split = (
        when(rank_from_end <= ceil_fraction_of(holdout_size, 0.5), TEST)
        .when(rank_from_end <= holdout_size, VALIDATE)
        .otherwise(TRAIN)
    )
    return (
        shuffle(rows, key, seed, size="_size").withColumn("split", split).drop("_size")
    )


def ordered_split(
    rows: DataFrame, order: Sequence[ColumnLike], train_fraction: float
) -> DataFrame:
    """Add `split`: 'train' for the first `train_fraction` of the rows, rounded down, and 'test' for the rest."""
    is_train = col("_pos") < floor_fraction_of("_size", train_fraction)
    ranked = with_position(rows, order, position="_pos", size="_size")
    return ranked.withColumn("split", when(is_train, TRAIN).otherwise(TEST)).drop(
        "_pos", "_size"
    )


def split_by_hash(identifier: ColumnLike, test_fraction: float = 0.2) -> Column:
    """Assign 'test' or 'train' by the MD5 digest of an integer id. Stable when other rows are added or removed."""
    is_test = md5_last_byte(identifier) < 256 * test_fraction
    return when(is_test, TEST).when(as_column(identifier).isNotNull(), TRAIN)


def stratified_split(
    rows: DataFrame,
    key: Sequence[str],
    stratum: ColumnLike,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Hold out `test_fraction` of the rows, rounded up, with every stratum within one row of its proportional share.

    Adds `stratum_rows`, `stratum_test_rows` and `split`. Null is a separate stratum. Each row's random sort key
    is compared with its stratum's cutoff, which avoids sorting the full input.
    """
    # Wrap the stratum in a struct to make the join key null-safe.
    stratified = rows.withColumn("_stratum", struct(as_column(stratum).alias("value")))
    sort_key = _random_sort_key(key, seed)
    quotas = _allocate_test_quotas(stratified, _to_exact_fraction(test_fraction))
    # Include a placeholder cutoff so that the lookup table is sized only once for both joins.
    join_strategy = LookupJoinStrategy.choose(
        stratified,
        quotas.withColumn("_last_ticket", _random_sort_key(["_stratum"], seed)),
        ["_stratum"],
    )
    cutoffs = _find_test_cutoffs(join_strategy.join(stratified, quotas), sort_key)
    joined = join_strategy.join(
        stratified, checkpoint(quotas.join(cutoffs, "_stratum", "left"))
    )
    split = when(sort_key <= col("_last_ticket"), TEST).otherwise(TRAIN)
    return joined.withColumn("split", split).drop("_stratum", "_last_ticket")


def _allocate_test_quotas(stratified: DataFrame, fraction: Fraction) -> DataFrame:
    """Allocate test rows to strata by the largest remainder method. Ties go to the lower stratum."""
    sizes = checkpoint(
        stratified.groupBy("_stratum").agg(count("*").alias("stratum_rows"))
    )
    num_strata, row_count = sizes.agg(
        count("*"), coalesce(F.sum("stratum_rows"), lit(1))
    ).first()
    test_size = math.ceil(row_count * fraction)
    numerator = col("stratum_rows").cast("decimal(18)") * lit(test_size).cast(
        "decimal(18)"
    )
    base_quota = integer_divide(numerator, row_count)
    remainder = (numerator % row_count).cast("bigint")
    ranked = with_running_totals(
        sizes,
        [-remainder, "_stratum"],
        {"place": lit(1), "whole": base_quota},
        count=num_strata,
    )
    gets_extra_row = col("place") <= test_size - col("whole_total")
    quota = (base_quota + gets_extra_row.cast("int")).alias("stratum_test_rows")
    return checkpoint(ranked.select("_stratum", "stratum_rows", quota))


def with_folds(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    num_folds: int,
    by: Sequence[str] = (),
    output: str = "fold",
) -> DataFrame:
    """Split the ordered rows into contiguous folds, larger ones first. With `by`, each class is split separately."""
    ranked = with_position(rows, order, by, position="_pos", size="_size")
    return ranked.withColumn(output, block_number("_pos", "_size", num_folds)).drop(
        "_pos", "_size"
    )


def with_stratified_folds(
    rows: DataFrame,
    key: Sequence[str],
    num_folds: int,
    by: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign rows to folds so that fold sizes within each class differ by at most one."""
    return with_folds(rows, [draw(key, seed, "folds"), *key], num_folds, by)


def with_random_folds(
    rows: DataFrame, key: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a `fold` independently. Needs no extra pass over the data, but sizes are only roughly equal."""
    return rows.withColumn(
        "fold", pmod(draw(key, seed, "folds"), lit(num_folds)).cast("int")
    )


@dataclass(frozen=True)
class TimeFolds:
    """Blocked time-series cross-validation, with gaps on both sides of each validation period to prevent leakage.

    The blocks wrap around, so a fold may train on rows later than those it validates on.
    """

    folds: int = 6
    blocks_per_fold: int = 2
    gap_blocks: int = 1

    @property
    def blocks(self) -> int:
        return self.folds * self.blocks_per_fold

    def trains_on(self, fold: int, block: int) -> bool:
        offset = (block - fold * self.blocks_per_fold) % self.blocks
        return (
            self.blocks_per_fold + self.gap_blocks
            <= offset
            < self.blocks - self.gap_blocks
        )

    def train_blocks(self, fold: int) -> list[int]:
        return [block for block in range(self.blocks) if self.trains_on(fold, block)]

    def assign(self, rows: DataFrame, order: Sequence[ColumnLike]) -> DataFrame:
        """Add the row's `block`, the `validate_fold` that validates on it and the `train_folds` that train on it."""
        train_folds_by_block = [
            [fold for fold in range(self.folds) if self.trains_on(fold, block)]
            for block in range(self.blocks)
        ]
        return self._with_blocks(rows, order).withColumns(
            {
                "validate_fold": integer_divide("block", self.blocks_per_fold).cast(
                    "int"
                ),
                "train_folds": array_literal(train_folds_by_block, "array<array<int>>")[
                    col("block")
                ],
            }
        )

    def _with_blocks(self, rows: DataFrame, order: Sequence[ColumnLike]) -> DataFrame:
        """Add `block` by comparing rows with each block's first key. Ranking only the keys avoids a full-row shuffle."""
        sort_columns = {
            f"key_{index}": as_column(column) for index, column in enumerate(order)
        }
        aliased_columns = [column.alias(name) for name, column in sort_columns.items()]
        ranked = with_position(
            rows.select(*aliased_columns),
            list(sort_columns),
            position="_pos",
            size="_size",
        )
        prev_block, current_block, next_block = (
            block_number(col("_pos") + offset, "_size", self.blocks)
            for offset in (-1, 0, 1)
        )
        is_start = (col("_pos") == 0) | (prev_block != current_block)
        is_end = current_block != next_block
        key = struct(*sort_columns)
        boundary_keys = ranked.filter(is_start | is_end).select(
            when(is_start, key).alias("first"), when(is_end, key).alias("last")
        )
        boundary_arrays = [
            sort_array(collect_list(end)).alias(f"{end}s") for end in ("first", "last")
        ]
        boundaries = checkpoint(boundary_keys.agg(*boundary_arrays))
        later_blocks = range(1, self.blocks)
        ties = array(
            lit(False),
            *[
                get("lasts", block - 1) == get("firsts", block)
                for block in later_blocks
            ],
        )
        if any(boundaries.select(ties).first()[0]):
            # Duplicate keys span a boundary, so the key alone does not determine the block.
            return with_folds(rows, order, self.blocks, output="block")
        boundaries_crossed = [
            when(struct(*aliased_columns) >= get("_firsts", block), 1).otherwise(0)
            for block in later_blocks
        ]
        with_boundaries = rows.withColumn(
            "_firsts", boundaries.select("firsts").scalar()
        )
        return with_boundaries.withColumn(
            "block", sum(boundaries_crossed, lit(0))
        ).drop("_firsts")
