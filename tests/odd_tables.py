"""Copy the source tables and inject synthetic, schema-valid edge cases for testing."""

from __future__ import annotations

from pathlib import Path

import duckdb

from fitloom.sources.tables import SCHEMAS

# Key columns per table. Rows with the same key get the same corruption, so duplicates stay identical.
_KEY_COLUMNS = {
    "episode_steps": "episode_id, step",
    "weather": "site_id, ts",
    "transitions": "state_id, next_state_id",
}
_TABLES_ALLOWING_DUPLICATES = ("weather", "episode_steps", "prediction_log")
_NON_NULLABLE_COLUMNS = ("task", "model", "env", "folder", "file_name")


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            relation = connection.read_parquet(
                str(source_dir / f"{table_name}.parquet")
            )
            key_columns = _KEY_COLUMNS.get(table_name, relation.columns[0])
            corruption_exprs = [
                _build_corruption_expr(table_name, column, str(dtype), key_columns)
                for column, dtype in zip(relation.columns, relation.types)
            ]
            relation = relation.project(", ".join(corruption_exprs))
            if table_name in _TABLES_ALLOWING_DUPLICATES:
                relation = relation.union(
                    relation.filter(f"hash({key_columns}) % 10 = 0")
                )
            relation.order(f"hash({key_columns})").write_parquet(
                str(target_dir / f"{table_name}.parquet")
            )
    return target_dir


def _build_corruption_expr(
    table_name: str, column: str, dtype: str, key_columns: str
) -> str:
    null_and_outlier_exprs = (
        [] if table_name == "transitions" else ["NULL", f"{column} * 1000"]
    )
    replacements = {
        "DOUBLE": ["'nan'", "'inf'", "'-inf'", "'-0.0'", *null_and_outlier_exprs],
        "VARCHAR": (
            []
            if column in _NON_NULLABLE_COLUMNS
            else ["NULL", "''", f"{column} || ' '", "'𝒳, \"quoted\"'"]
        ),
        "DOUBLE[]": [
            "NULL",
            "[]",
            f"{column}[2:] || [NULL]",
            f"{column}[2:] || ['inf'::DOUBLE]",
        ],
        "FLOAT[]": ["NULL", f"{column} || [0]", f"{column}[2:] || [NULL]"],
    }.get(dtype, [])
    when_clauses = " ".join(
        f"WHEN {bucket} THEN ({value})::{dtype}"
        for bucket, value in enumerate(replacements)
    )
    return (
        f"CASE hash({key_columns}, '{column}') % 97 {when_clauses} ELSE {column} END AS {column}"
        if when_clauses
        else column
    )
