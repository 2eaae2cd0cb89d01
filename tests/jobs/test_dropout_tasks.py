"""Check that dropout scoring scales to more test images by adding tasks rather than increasing task size."""

from fitloom.ml.network import NetworkModel
from fitloom.plans.images import networks
from fitloom.plans.images.digits import NUM_PIXELS
from fitloom.runtime import get_num_partitions
from fitloom.sources.tables import SCHEMAS


def test_each_task_scores_about_one_block(spark, table, tmp_path, monkeypatch):
    num_test_images = 4 * spark.sparkContext.defaultParallelism
    # Synthetic images: all black for label 0 and all white for label 1.
    images = [
        (i, [255.0 * (i % 2)] * NUM_PIXELS, str(i % 2))
        for i in range(7 * num_test_images)
    ]
    table(SCHEMAS["digit_images"], images).coalesce(1).write.parquet(
        str(tmp_path / "digit_images.parquet")
    )
    partition_counts = {}
    original_method = NetworkModel.with_dropout_spread

    def record_partitions_and_score(model, df, key, rate, passes, seed):
        partition_counts[passes] = get_num_partitions(df)
        return original_method(model, df, key, rate, passes, seed)

    monkeypatch.setattr(networks, "BLOCK_ROWS", 2, raising=False)
    monkeypatch.setattr(
        NetworkModel, "with_dropout_spread", record_partitions_and_score
    )
    scored_df = networks.image_dropout_uncertainty(
        spark, str(tmp_path), str(tmp_path / "out"), passes=7
    )
    assert scored_df.filter("predicted = label").count() == num_test_images
    assert partition_counts[7] == num_test_images / 2
