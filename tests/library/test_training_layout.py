"""Test that training partition sizes stay bounded as a long, narrow table grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fitloom.ml.blocks import training_rows


@pytest.mark.parametrize("count", [400_000, 1_200_000])
def test_partition_size_is_bounded_for_narrow_tables(spark, count):
    with training_rows(spark.range(count), ["id"], fits=4) as train_df:
        partition_sizes = [
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 110_000
