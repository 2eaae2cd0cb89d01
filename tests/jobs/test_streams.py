"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans import get_all_jobs, load_sql_definitions
from tests.comparison import assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_running_precision": "prediction_log",
    "stream_running_huber": "prediction_log",
    "stream_episode_returns": "episode_steps",
    "stream_reading_merge": "meter_readings",
    "stream_request_scoring": "meter_requests",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_out_of_order_data_and_crash_recovery(
    spark, data_dirs, tmp_path, name
):
    source = data_dirs["odd"] / f"{STREAMED_TABLES[name]}.parquet"
    data_dir = shutil.copytree(
        data_dirs["odd"], tmp_path / "data", ignore=shutil.ignore_patterns(source.name)
    )
    (data_dir / source.name).mkdir()
    rows = pq.read_table(source)
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(rows.num_rows), 3
    )

    def write_batches_and_run(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(batch_indices[batch_id]),
                data_dir / source.name / f"part-{batch_id}.parquet",
            )
        return get_all_jobs()[name](
            spark, str(data_dir), str(tmp_path / "out"), files_per_batch=1
        )

    write_batches_and_run(0)
    # Delete the checkpoint commit to simulate a crash just after the first batch was written, forcing a replay.
    commits = list(tmp_path.glob("out/*_progress/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert_same_rows(
        write_batches_and_run(1, 2).toArrow(),
        run_sql(data_dirs["odd"], load_sql_definitions()[name]),
    )
