"""Write and read deduplicated WARC 1.1 archives, and resolve their revisit records.

Deduplication groups only the headers by payload digest. Revisit records never store a payload; on read, each one
is joined on its digest to the response that contains the payload.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    md5,
    min_by,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
)

from fitloom.llm.batches import SLICE_BYTES, slice_by_bytes, to_list
from fitloom.operators.joins import anti_join, semi_join, lookup_join
from fitloom.runtime import checkpoint, parallel_map
from fitloom.sources.folders import children, get_fs_and_path

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_PAGE_HEADER = "Page-ID"
_PAGE_CONTENT_TYPE = "text/html; charset=utf-8"
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 2**20
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1
_RECORD_DDL = "archive string, headers map<string, string>, payload binary"
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    page_id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to new `.warc.gz` files, each up to roughly `archive_bytes` uncompressed.

    Among duplicate payloads of at least `min_revisit_bytes`, the row with the smallest id becomes a response and the
    rest become revisits of it. All headers are generated, dated `captured_at` or now. A null payload is written as
    empty, a missing URL becomes `urn:page:<id>`, and whitespace and control characters in a URL become `%20`. A row
    with a null id is always a response, and duplicate rows produce duplicate records. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    target_uri = coalesce(
        nullif(col(url_col), lit("")), concat_ws("", lit("urn:page:"), page_id_col)
    )
    captures_df = pages_df.select(
        col(page_id_col).cast("bigint").alias("page_id"),
        regexp_replace(target_uri, r"[\x00-\x20\x7f]", "%20").alias("url"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    revisits_df = _find_revisits(
        captures_df.drop("payload").filter(col("size") >= min_revisit_bytes)
    )
    responses_df = anti_join(captures_df, revisits_df, ["page_id", "digest"])
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original_id", warc_date),
        "WARC-Refers-To-Target-URI": col("original_url"),
        "WARC-Refers-To-Date": lit(warc_date),
    }
    records_df = responses_df.select(
        _build_record("response", warc_date, col("payload"), {})
    ).union(
        revisits_df.select(
            _build_record("revisit", warc_date, lit(b""), revisit_fields)
        )
    )
    _write_gzip_members(records_df, path, archive_bytes)


def _find_revisits(headers_df: DataFrame) -> DataFrame:
    """Return the headers of pages that duplicate an earlier payload, with the id and URL of the original page."""
    headers_df = checkpoint(headers_df.filter(col("page_id").isNotNull()))
    by_digest_df = headers_df.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"),
        F.max("page_id").alias("last_id"),
    )
    originals_df = by_digest_df.filter(col("last_id") > col("first.page_id")).select(
        "digest",
        col("first.page_id").alias("original_id"),
        col("first.url").alias("original_url"),
    )
    joined_df = lookup_join(headers_df, checkpoint(originals_df), ["digest"], "inner")
    return checkpoint(joined_df.filter(col("page_id") > col("original_id")))


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its original and task retries write the same bytes."""
    md5_hex = md5(concat_ws("/", lit(warc_date), page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header section to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _build_record(
    record_type: str, warc_date: str, body: Column, extra_fields: dict[str, Column]
) -> Column:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit(_PAGE_CONTENT_TYPE), "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id("page_id", warc_date),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit(_DIGEST_LABEL), "digest"),
        **extra_fields,
        _PAGE_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    return concat(
        _format_headers("WARC/1.1", fields), http_headers, body, lit(b"\r\n\r\n")
    ).alias("record")


def _write_gzip_members(records_df: DataFrame, path: str, archive_bytes: int) -> None:
    """Write each record as a separate gzip member, as WARC tools expect.

    Uses Spark's text writer because it supports every file system and commits only successful tasks. It requires
    a separator after each row. A member under 16 MiB ends with a zero byte, so that byte serves as the separator.
    """
    spark = records_df.sparkSession
    compressed_df = records_df.mapInArrow(_compress_batches, "members binary").select(
        col("members").cast("string")
    )
    compressed_df.write.option(
        "maxRecordsPerFile", max(archive_bytes // _BATCH_BYTES, 1)
    ).text(path, lineSep="\0")

    def rename_part_file(name: str) -> None:
        fs, source_path = get_fs_and_path(spark, f"{path}/{name}")
        if not fs.rename(
            source_path,
            get_fs_and_path(spark, f"{path}/{name.removesuffix('.txt')}.warc.gz")[1],
        ):
            raise OSError(f"could not rename {path}/{name}")

    parallel_map(
        spark,
        rename_part_file,
        [name for name in children(spark, path) if name.endswith(".txt")],
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in slice_by_bytes(batch["record"], _BATCH_BYTES):
            members = b"".join(
                gzip.compress(
                    record[start : start + _MAX_GZIP_MEMBER_BYTES],
                    _COMPRESSION_LEVEL,
                    mtime=0,
                )
                for record in to_list(records)
                for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
            )
            yield pa.record_batch({"members": pa.array([members[:-1]], pa.binary())})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of `.warc` and `.warc.gz` files into one row per record: `archive`, `headers` and `payload`.

    Header names are lowercased, and HTTP headers are stripped from payloads. A task loads a whole file (at most
    2 GB on disk) into memory and decompresses it record by record. A corrupt archive raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files_df.select("path", "content").mapInArrow(_parse_archives, _RECORD_DDL)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(to_list(batch["path"]), batch["content"]):
            for headers, payload in _iter_archive_records(path, content.as_py()):
                rows.append({"archive": path, "headers": headers, "payload": payload})
                buffered_bytes += len(payload) + 64 * len(headers)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archive_records(
    path: str, content: bytes
) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with a version")
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error!r}") from error


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    headers, name = {}, ""
    while (line := stream.readline()).strip():
        if line[:1].isspace():
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            field, _, value = line.partition(b":")
            name = field.decode().lower()
            headers[name] = value.strip().decode(errors="replace")
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("a record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(b"\r\n\r\n")[2] if is_http else block


def resolve_revisits(records_df: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Resolve each response and revisit record from `read_archives` to its full payload.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the original's page id), `payload_bytes`, `payload_digest`
    (SHA-256 of the stored bytes), and `payload` if `with_payloads` is set. Otherwise only headers are shuffled.

    A revisit is matched to its original by payload digest, or by record id if it has no digest. If several responses
    match, the one with the smallest page id is the original. Unmatched revisits have nulls in the resolved columns.
    """
    headers = col("headers")
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payloads]
    parsed_df = checkpoint(
        records_df.select(
            headers[_PAGE_HEADER.lower()].try_cast("bigint").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-payload-digest"].alias("stated_digest"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder_id"
            ),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            *payload_cols[2:],
        )
    )
    responses_df = parsed_df.filter(col("record_type") == "response")
    revisits_df = parsed_df.filter(col("record_type") == "revisit").drop(*payload_cols)
    revisits_df = revisits_df.withColumn("name", coalesce("stated_digest", "holder_id"))
    resolved_df = lookup_join(
        revisits_df,
        _find_original_responses(responses_df, revisits_df, payload_cols),
        ["name"],
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "name", "stated_digest", "holder_id"
    )


def _find_original_responses(
    responses_df: DataFrame, revisits_df: DataFrame, payload_cols: list[str]
) -> DataFrame:
    """Return the page id and payload columns of the first response matching each revisit join key (`name`)."""
    join_keys = array(
        "stated_digest", concat(lit(_DIGEST_LABEL), "payload_digest"), "holder_id"
    )
    referenced_df = semi_join(
        responses_df.withColumn("name", explode(array_distinct(join_keys))),
        revisits_df,
        ["name"],
    )
    first_response = min_by(
        struct(col("page_id").alias("refers_to"), *payload_cols),
        struct(isnull("page_id"), "page_id"),
    )
    return checkpoint(
        referenced_df.groupBy("name")
        .agg(first_response.alias("first"))
        .select("name", "first.*")
    )
