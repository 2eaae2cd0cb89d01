"""Test that each pass of an iterative fit cleans up its temporary files."""

from pathlib import Path

import numpy as np

from fitloom.ml.blocks import RowBlocks


def test_model_temp_file_is_removed_after_pass(spark):
    model = np.ones(1_234_567)
    with RowBlocks.kept(spark.range(0, 10, 1, 2)) as cached_blocks:
        for blocks in (cached_blocks, RowBlocks(spark.range(0, 10, 1, 2))):
            assert (
                blocks.sum(lambda weights, block: weights[block["id"]].sum(), model)
                == 10
            )
    file_sizes = [
        file.stat().st_size
        for file in Path(spark.sparkContext._temp_dir).iterdir()
        if file.exists()
    ]
    assert not [size for size in file_sizes if 0 <= size - model.nbytes < 50_000]
