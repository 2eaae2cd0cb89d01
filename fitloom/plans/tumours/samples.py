"""Key, feature groups and label for the tumours table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.labels import one_vs_rest
from fitloom.sources.tables import TUMOUR_STEMS, read_table

KEY = ["sample_id"]
MEAN_COLUMNS = [f"{stem}_mean" for stem in TUMOUR_STEMS]
WORST_COLUMNS = [f"{stem}_worst" for stem in TUMOUR_STEMS]


def read_diagnosed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples diagnosed as benign or malignant and add a 0/1 `malignant` label."""
    samples = read_table(spark, data_dir, "tumours").filter(
        col("diagnosis").isin("B", "M")
    )
    return samples.withColumn("malignant", one_vs_rest("diagnosis", "M"))
