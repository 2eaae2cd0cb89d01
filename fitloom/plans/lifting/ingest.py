"""Ingest powerlifting meet results from compressed files and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from fitloom.sources.archives import extract_archive_lines
from fitloom.sources.deliveries import (
    parse_by_position,
    publish_parsed,
    read_deliveries,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import LIFTS, double_fields_ddl

RESULT_FIELDS = f"sex string, equipment string, tested string, {double_fields_ddl(['age', 'bodyweight_kg', *LIFTS])}"


def lift_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest results from bz2, gzip, zip and tar.gz files, quarantining corrupt files and malformed lines.

    Writes `results` and `results_quarantine`.
    """
    lines = extract_archive_lines(read_deliveries(spark, data_dir, "lifts"))
    # Null out defective lines so that they parse to nulls, then restore the raw text for the quarantine table.
    masked_lines = lines.withColumns(
        {"text": col("line"), "line": when(isnull("defect"), col("line"))}
    )
    parsed = parse_by_position(masked_lines, RESULT_FIELDS).withColumns(
        {"line": col("text"), "status": coalesce("defect", "status")}
    )
    key_cols = ["file_id", "member", "line_no"]
    return publish_parsed(
        parsed.drop("text", "defect"),
        OutputFolder(spark, output_dir),
        "results",
        key_cols,
    )
