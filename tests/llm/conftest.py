from __future__ import annotations

import pandas as pd
import pytest

from fitloom.runtime import create_small_dataframe

LONG_TEXT = " ".join(f"word{i % 977} über" for i in range(40_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "Twice the same words, in the same order.",
    "Twice the same words, in the same order.",
    "日本語のテキスト 😀 é \x00 İß x ▁mark <s>",
    "z" * 30_000,
    " " * 3_000 + "end",
    LONG_TEXT,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "doc",
    "hash",
    "slot",
    "_salt",
    "label",
    "fingerprint",
    "matches",
    "n_tokens",
    "shard",
    "score",
]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) tuples, including a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "another text of the same id"),
        (None, "a text without id"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *[f"{name} string" for name in CONFLICTING_COLUMN_NAMES],
            "`a.b` int",
        ]
    )
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES, 1) for row in odd_rows], schema
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_small_dataframe(
        spark,
        [],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


@pytest.fixture(scope="session")
def corpus_dir(data_dirs) -> str:
    return str(data_dirs["medium"])


@pytest.fixture(scope="session")
def documents(corpus_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture
def numbered(table):
    """Return a factory that builds a documents DataFrame, using each text's index as its doc_id."""
    return lambda texts: table("doc_id bigint, text string", list(enumerate(texts)))
