"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fitloom.functions.arrays import map_literal
from fitloom.functions.numeric import sum_columns
from fitloom.runtime import checkpoint, get_shuffle_partitions

SALT_COLUMN = "_salt"
BROADCAST_LIMIT_CONF_KEY = "spark.fitloom.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32
_SAMPLES_PER_PART = 20


def can_broadcast(df: DataFrame, num_broadcasts: int = 1) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast `num_broadcasts` times."""
    limit_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )
    row_bytes = sum_columns(
        [
            lit(_ROW_OVERHEAD_BYTES).cast("bigint"),
            *map(_estimate_column_bytes, df.schema),
        ]
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) * num_broadcasts <= limit_bytes


def _estimate_column_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(column.name), lit(0)) + 8
    if isinstance(column.dataType, (ArrayType, MapType, StructType)):
        # A nested value takes at least two characters as JSON and at most eight bytes in memory.
        return coalesce(octet_length(to_json(column.name)), lit(0)) * 4 + 16
    return lit(8)


@dataclass(frozen=True)
class LookupJoinStrategy:
    """Strategy for joining facts to a lookup table with one row per key. Reusable for tables of similar size.

    A lookup table with a small estimated size is broadcast. Otherwise both sides are shuffled and hot keys are
    salted: their fact rows are spread across tasks and their lookup row is replicated for each salt value.
    """

    keys: tuple[str, ...]
    broadcast: bool
    parts_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def choose(
        cls,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        num_joins: int = 1,
    ) -> LookupJoinStrategy:
        """Choose a strategy. Iterative callers should set `num_joins`, as every broadcast goes through the driver."""
        if can_broadcast(lookup_df, num_joins):
            return cls(tuple(keys), broadcast=True)
        return cls(
            tuple(keys), broadcast=False, parts_by_hash=_find_skewed_keys(fact_df, keys)
        )

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Perform a 'left', 'inner', 'left_semi' or 'left_anti' join. The columns of `fact_df` come first."""
        if self.broadcast:
            joined_df = fact_df.join(F.broadcast(lookup_df), list(self.keys), how)
        elif not self.parts_by_hash and SALT_COLUMN not in fact_df.columns:
            joined_df = fact_df.join(lookup_df, list(self.keys), how)
        else:
            replicated_df = lookup_df.withColumn(
                SALT_COLUMN, explode(sequence(lit(0), self._copies(fact_df) - 1))
            )
            joined_df = self.salted(fact_df).join(
                replicated_df, [*self.keys, SALT_COLUMN], how
            )
        return joined_df.select(
            *[
                name
                for name in dict.fromkeys([*fact_df.columns, *joined_df.columns])
                if name != SALT_COLUMN
            ]
        )

    def salted(self, fact_df: DataFrame) -> DataFrame:
        """Add the salt column. For repeated joins, the result can be pre-partitioned by join keys and salt."""
        if SALT_COLUMN in fact_df.columns:
            return fact_df
        # Spread a key's rows by the first scalar non-key column, usually an ID, and exact duplicates by partition ID.
        hash_columns = [
            name
            for name, dtype in fact_df.dtypes
            if name not in self.keys and "<" not in dtype
        ][:1]
        return fact_df.withColumn(
            SALT_COLUMN,
            pmod(F.hash(spark_partition_id(), *hash_columns), self._copies(fact_df)),
        )

    def _copies(self, fact_df: DataFrame) -> Column:
        key_hash = xxhash64(
            *[col(key).try_cast(fact_df.schema[key].dataType) for key in self.keys]
        )
        num_salts = try_element_at(
            map_literal(self.parts_by_hash, "bigint", "int"), key_hash
        )
        return when(key_hash.isin(*self.parts_by_hash), num_salts).otherwise(1)


def _find_skewed_keys(fact_df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash for keys that exceed one bucket (a quarter of a shuffle partition)."""
    sample_size = 4 * _SAMPLES_PER_PART * get_shuffle_partitions(fact_df.sparkSession)
    sample_df = fact_df.select(xxhash64(*keys).alias("hash")).sample(
        min(1.0, sample_size / max(fact_df.count(), 1)), seed=0
    )
    salt_counts_df = sample_df.groupBy("hash").agg(
        ceil(count("*") / _SAMPLES_PER_PART).alias("parts")
    )
    return dict(
        sorted(
            salt_counts_df.filter(col("parts") > 1).collect(),
            key=lambda row: -row.parts,
        )
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `fact_df` to a lookup table with one row per key. `lookup_df` is read twice, first to estimate its size."""
    return LookupJoinStrategy.choose(fact_df, lookup_df, keys).join(
        fact_df, lookup_df, how
    )


def semi_join(df: DataFrame, include_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears in `include_df`."""
    return lookup_join(
        df, checkpoint(include_df.select(*keys).distinct()), keys, "left_semi"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not appear in `exclude_df`."""
    return lookup_join(
        df, checkpoint(exclude_df.select(*keys).distinct()), keys, "left_anti"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
