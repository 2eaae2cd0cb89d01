"""Jobs that clean, profile, split and batch the lifting results table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import is_positive
from fitloom.operators.batching import build_sequence, pack_batches
from fitloom.operators.cleaning import drop_missing
from fitloom.operators.encoding import build_dictionary, encode
from fitloom.operators.ordering import block_number, with_table_and_group_positions
from fitloom.operators.profile import compute_histograms
from fitloom.operators.splits import three_way_split
from fitloom.runtime import parallel_map
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import LIFTS, read_table

KEY = ["result_id"]
BODY_COLUMNS = ("age", "bodyweight_kg")
SQUAT, BENCH, DEADLIFT = LIFTS


def read_complete_results(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read results with three successful lifts and no missing values in `required_columns`. Failed lifts are 0 or less."""
    return drop_missing(
        read_table(spark, data_dir, "lift_results").filter(is_positive(*LIFTS)),
        required_columns,
    )


def lift_clean_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter to complete, successful results and dictionary-encode sex and equipment as integers.

    Writes `<code column>_dictionary` for each of the three encoded columns.
    """
    out = OutputFolder(spark, output_dir)
    results_df = read_complete_results(spark, data_dir, "sex", "equipment", "age")
    encodings = {
        "sex_code": ("sex", None),
        "equipment_code": ("equipment", None),
        "equipment_seen_code": ("equipment", "result_id"),
    }

    def write_dictionary(code_column: str) -> DataFrame:
        return out.write_table(
            f"{code_column}_dictionary",
            build_dictionary(results_df, *encodings[code_column]),
        )

    encoded_df = results_df
    for (code_column, (column, _)), dictionary_df in zip(
        encodings.items(), parallel_map(spark, write_dictionary, encodings)
    ):
        encoded_df = encode(
            encoded_df, column, dictionary_df, output=code_column
        ).withColumn(code_column, col(code_column).cast("int"))
    return encoded_df.select(
        *KEY,
        *encodings,
        *BODY_COLUMNS,
        *[col(lift).alias(lift.removeprefix("best3_")) for lift in LIFTS],
    )


def lift_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of age, body weight and the three lifts."""
    return compute_histograms(
        read_complete_results(spark, data_dir), [*BODY_COLUMNS, *LIFTS], bins
    )


def shuffle_three_way_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Shuffle the results deterministically and split them into sets of exactly 80, 10 and 10 percent."""
    results_df = read_table(spark, data_dir, "lift_results").select(*KEY)
    return three_way_split(results_df, KEY, seed=seed).select("pos", *KEY, "split")


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Assign results to cross-validation folds, both contiguous and stratified by equipment."""
    results_df = read_table(spark, data_dir, "lift_results").select(*KEY, "equipment")
    return with_table_and_group_positions(results_df, KEY, ["equipment"]).select(
        *KEY,
        block_number("pos", "size", folds).alias("plain_fold"),
        block_number("group_pos", "group_size", folds).alias("stratified_fold"),
    )


def repeat_and_batch(
    spark: SparkSession,
    data_dir: str,
    value: Column | None = None,
    condition: Column | None = None,
    epochs: int = 3,
    batch_size: int = 7,
) -> DataFrame:
    """Build ordered training batches by filtering the results, computing a value and repeating them for each epoch.

    By default `value` is the squared deadlift and `condition` selects results with a successful deadlift.
    """
    sequence = build_sequence(
        read_table(spark, data_dir, "lift_results"),
        order=KEY,
        values={
            "result_ids": col("result_id"),
            "batch_values": col(DEADLIFT) * col(DEADLIFT) if value is None else value,
        },
        keep=is_positive(DEADLIFT) if condition is None else condition,
        epochs=epochs,
    )
    return pack_batches(sequence, batch_size)
