"""Complete jobs, grouped by the data that they work on.

A job is a function of a session and the folder that holds the input tables, and it returns its main result.
Jobs with further results take `output_dir`; see `fitloom.sources.outputs`.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name."""
    groups = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {name: getattr(group, name) for group in groups for name in group.__all__}


def load_sql_definitions() -> dict[str, str]:
    """The `.sql` files beside the jobs, by name. They state in DuckDB's SQL what a job must return.

    `$name` in a file stands for the query of the file with that name.
    """
    folders = (entry for entry in resources.files(__name__).iterdir() if entry.is_dir())
    files = {
        file.name[:-4]: file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }

    def expand(name: str) -> str:
        text = Template(files[name].read_text(encoding="utf-8"))
        return text.substitute(
            {inner: f"({expand(inner)})" for inner in text.get_identifiers()}
        )

    return {name: expand(name) for name in files}
