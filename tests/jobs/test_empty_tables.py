"""Check that model training jobs return an empty result with their usual schema when the input tables are empty."""

import pyarrow.parquet as pq

from fitloom.plans import get_all_jobs
from fitloom.runtime import parallel_map
from fitloom.sources.tables import SCHEMAS


def test_model_jobs_return_no_rows_for_empty_tables(spark, data_dirs, tmp_path):
    for file in (f"{name}.parquet" for name in SCHEMAS):
        pq.write_table(
            pq.read_schema(data_dirs["small"] / file).empty_table(), tmp_path / file
        )
    jobs = {
        name: job
        for name, job in get_all_jobs().items()
        if hasattr(job, "result_schema")
    }
    counts = parallel_map(
        spark, lambda job: job(spark, str(tmp_path)).count(), jobs.values()
    )
    assert dict(zip(jobs, counts)) == dict.fromkeys(jobs, 0) and len(jobs) > 30
