"""Read and write well-formed CSV with Spark's built-in, splittable CSV data source.

Use `fitloom.sources.deliveries` for inputs that may contain malformed lines, preambles or archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options
) -> DataFrame:
    """Read plain, gzip or bz2 CSV files with a header. Empty fields become null, and a malformed line fails the job.

    If `schema` is omitted it is inferred, which requires an extra pass over the files.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, **options
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV for `read_csv`, preserving whitespace and microsecond timestamps. Empty strings read back as null."""
    df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
