"""Cross-table utility jobs: data profiling, type downcasting and synthetic data for testing models."""

from fitloom.plans.tables.jobs import (
    category_counts,
    describe_columns,
    generated_training_sets,
    missing_value_report,
    narrow_tables_by_content,
)

__all__ = [
    "category_counts",
    "describe_columns",
    "generated_training_sets",
    "missing_value_report",
    "narrow_tables_by_content",
]
