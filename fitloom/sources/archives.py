"""Streaming extraction of bz2, gzip, zip and tar.gz input files, with no limit on uncompressed size."""

from __future__ import annotations

import bz2
import gzip
import io
import itertools
import lzma
import tarfile
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from fitloom.runtime import get_num_partitions, repartition_if_small

UNREADABLE, SHADOWED = "unreadable", "shadowed"

_COLUMNS = ["file_id", "file_name", "member", "line_no", "line", "defect"]
_SCHEMA = "file_id bigint, file_name string, member string, line_no int, line binary, defect string"
_LINES_PER_BATCH = 20_000
_READ_CHUNK_BYTES = 2**20
# Exceptions the standard library codecs raise for truncated, corrupt, encrypted or unsupported input.
_CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


def extract_archive_lines(files: DataFrame) -> DataFrame:
    """Expand (file_id, file_name, content) into one row per non-empty line of each archived CSV, skipping headers.

    `member` is the CSV's path in the archive, or '' for a single compressed file. `defect` is null for valid lines.
    A file that cannot be fully decompressed yields a single 'unreadable' row. For duplicate paths, the last member
    takes precedence, as in normal extraction. Lines of earlier members are marked 'shadowed' and numbered from -1 down.
    """
    num_partitions = max(
        get_num_partitions(files), files.sparkSession.sparkContext.defaultParallelism
    )
    lines = repartition_if_small(
        files.select("file_id", "file_name", "content"), "file_id"
    ).mapInPandas(_iter_line_batches, _SCHEMA)
    decoded_line = make_valid_utf8(col("line").cast("string"))
    return lines.withColumn("line", decoded_line).repartition(
        num_partitions, "file_id", "line_no"
    )


def _iter_line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        (file_id, file_name, *line_fields)
        for batch in batches
        for file_id, file_name, content in batch.itertuples(index=False)
        for line_fields in _iter_lines(file_name, content)
    )
    while chunk := list(itertools.islice(rows, _LINES_PER_BATCH)):
        yield pd.DataFrame(chunk, columns=_COLUMNS)


def _iter_lines(
    file_name: str, content: bytes
) -> Iterator[tuple[str, int, bytes | None, str | None]]:
    # Corruption may only be detected at the last byte, so validate the whole file before yielding any lines.
    remaining = Counter()
    try:
        for path, stream in _iter_members(file_name, content):
            remaining[path] += 1
            _drain(stream)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield "", 0, None, UNREADABLE
        return
    shadowed_line_nos = itertools.count(-1, -1)
    for path, stream in _iter_members(file_name, content):
        remaining[path] -= 1
        if path.endswith(".csv") or not path:
            for line_no, raw_line in enumerate(stream, start=1):
                if line_no > 1 and (
                    line := raw_line.removesuffix(b"\n").removesuffix(b"\r")
                ):
                    yield (
                        (path, next(shadowed_line_nos), line, SHADOWED)
                        if remaining[path]
                        else (path, line_no, line, None)
                    )


def _iter_members(file_name: str, content: bytes) -> Iterator[tuple[str, BinaryIO]]:
    if not content:
        raise EOFError("no compressed format has zero bytes")
    compressed = io.BytesIO(content)
    if file_name.endswith(".csv.bz2"):
        yield "", bz2.open(compressed)
    elif file_name.endswith(".csv.gz"):
        yield "", gzip.open(compressed)
    elif file_name.endswith(".zip"):
        with zipfile.ZipFile(compressed) as archive:
            yield from (
                (entry.filename, archive.open(entry)) for entry in archive.infolist()
            )
    elif file_name.endswith(".tar.gz"):
        with gzip.open(compressed) as stream, tarfile.open(
            fileobj=stream, mode="r:", errors="replace"
        ) as archive:
            yield from (
                (entry.name, archive.extractfile(entry))
                for entry in archive
                if entry.isfile()
            )
            # Read to EOF to verify the gzip checksum, which reading the members alone never reaches.
            _drain(stream)
    else:
        raise ValueError(f"unknown file ending: {file_name}")


def _drain(stream: BinaryIO) -> None:
    while stream.read(_READ_CHUNK_BYTES):
        pass
