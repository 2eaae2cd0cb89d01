"""Validation, train/test splitting and vectorisation of the digit images.

Splits and folds are computed on a narrow index of ids and labels. Pixels are joined to it afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, size, when

from fitloom.functions.arrays import (
    argmax,
    divide_elements,
    is_finite_vector,
    prepend_bias,
)
from fitloom.functions.labels import class_index
from fitloom.operators.joins import lookup_join, union_by_name
from fitloom.operators.ordering import with_position
from fitloom.operators.profile import compute_vector_stats
from fitloom.operators.splits import TEST, TRAIN, in_split, ordered_split, with_folds
from fitloom.runtime import checkpoint, repartition_if_small
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

KEY = ["image_id"]
IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
MAX_PIXEL_VALUE = 255
NUM_DIGITS = 10
TRAIN_FRACTION = 6 / 7


def scaled_pixels() -> Column:
    """Return the pixels scaled to [0, 1] as a `features` column."""
    return divide_elements("pixels", MAX_PIXEL_VALUE, "float").alias("features")


def read_complete_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (image_id, pixels) for images with a complete, finite pixel vector, regardless of label."""
    return (
        read_table(spark, data_dir, "digit_images")
        .filter(is_finite_vector("pixels", NUM_PIXELS))
        .drop("label")
    )


class DigitsDataset:
    """Images with valid pixels and a valid digit label. `index` holds their image_id, label and split."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._images = read_table(spark, data_dir, "digit_images")
        digit = class_index("label", [str(number) for number in range(NUM_DIGITS)])
        rejection_reason = (
            when(~size("pixels").eqNullSafe(NUM_PIXELS), "wrong_length")
            .when(~is_finite_vector("pixels", NUM_PIXELS), "bad_pixels")
            .when(digit.isNull(), "bad_label")
        )
        validated = checkpoint(
            self._images.select(
                *KEY, digit.alias("label"), rejection_reason.alias("reason")
            )
        )
        self.rejected = validated.filter(isnotnull("reason")).drop("label")
        self.index = checkpoint(
            ordered_split(
                validated.filter(isnull("reason")).drop("reason"), KEY, TRAIN_FRACTION
            )
        )

    def index_with_folds(self, folds: int, stratify_by: Column) -> DataFrame:
        """Return the index with training folds stratified by `stratify_by`. `fold` is null for test images."""
        train = with_folds(
            self.index.filter(in_split(TRAIN)).withColumn("_class", stratify_by),
            KEY,
            folds,
            ["_class"],
        )
        return checkpoint(
            union_by_name([train.drop("_class"), self.index.filter(in_split(TEST))])
        )

    def with_pixels(self, index: DataFrame) -> DataFrame:
        """Join `pixels` to a subset of the index. Splits are id ranges, so only the subset's id range is read."""
        min_id, max_id = index.agg(F.min("image_id"), F.max("image_id")).first()
        images = self._images.filter(
            col("image_id").between(lit(min_id), lit(max_id))
        ).drop("label")
        return lookup_join(repartition_if_small(images, *KEY), index, KEY, "inner")

    def vectors(self, index: DataFrame) -> DataFrame:
        """Add a `features` column of pixels scaled to [0, 1] to a subset of the index."""
        return self.with_pixels(index).select(*index.columns, scaled_pixels())


def pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each pixel position, for standardising images."""
    statistics = compute_vector_stats(
        read_complete_images(spark, data_dir), "pixels", divisor=MAX_PIXEL_VALUE
    )
    return statistics.withColumnRenamed("value_count", "image_count")


def image_vector_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert images to scaled vectors with a bias term, split in id order and ranked by label within each split.

    Writes `train`, `test` and `quarantine`, which records the rejection reason for each invalid image.
    """
    digits = DigitsDataset(spark, data_dir)
    index = checkpoint(with_position(digits.index, ["label", *KEY], ["split"]))
    vectors = (
        digits.with_pixels(index)
        .withColumn("brightest", argmax("pixels"))
        .select(
            *KEY,
            "split",
            "label",
            "pos",
            prepend_bias(scaled_pixels(), "float").alias("features"),
            (col("brightest") / IMAGE_SIZE).cast("int").alias("brightest_row"),
            (col("brightest") % IMAGE_SIZE).alias("brightest_col"),
        )
    )
    train, test, _ = OutputFolder(spark, output_dir).write_tables(
        train=vectors.filter(in_split(TRAIN)),
        test=vectors.filter(in_split(TEST)),
        quarantine=digits.rejected,
    )
    return train.unionByName(test)
