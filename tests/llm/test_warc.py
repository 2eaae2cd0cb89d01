import gzip
import hashlib
import re
import zlib

import pandas as pd
import pytest
from pyspark.errors import PythonException

from fitloom.llm.jobs import archived_pages
from fitloom.llm.warc import read_archives, resolve_revisits, write_archives
from fitloom.runtime import create_small_dataframe

SCHEMA = "page_id bigint, url string, html string, digest string"
# Synthetic payload that mimics WARC record delimiters and headers.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" + "é" * 40
PAGES = [
    (7, "http://b.example/", WARC_LIKE_PAYLOAD),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (9, None, WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (10, "", None),
    (11, "u", ""),
    (12, "u", "x" * 99),
    (13, "u", "x" * 99),
    (14, "u", "é" * 50),
    (15, "u", "é" * 50),
    (16, "u", "long " * 3_500_000),
]


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, original_id)
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_edge_case_pages_round_trip(spark_without_broadcasts, tmp_path):
    spark = spark_without_broadcasts
    path = str(tmp_path / "archives")
    write_archives(
        create_small_dataframe(spark, [(*page, "clash") for page in PAGES], SCHEMA),
        path,
    )
    rows = resolve_revisits(read_archives(spark, path), with_payloads=True).collect()
    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected_report(PAGES), key=str)
    assert {row.page_id: row.payload.decode() for row in rows} == {
        page_id: html or "" for page_id, _, html in PAGES
    }
    assert {row.url for row in rows if row.page_id in (9, 10)} == {
        "urn:page:9",
        "urn:page:10",
    }


def test_writes_valid_warc_files_and_deduplicates_payloads(table, tmp_path):
    pages_df = table(
        SCHEMA,
        [
            (page_id, f"http://{page_id}.example/", "same " * 50, "")
            for page_id in range(300)
        ],
    )
    write_archives(pages_df, str(tmp_path / "out"))
    records = [
        record
        for file in (tmp_path / "out").glob("*.warc.gz")
        for record in members(file.read_bytes())
    ]
    for record in records:
        header, _, rest = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert (
            rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
    (original,) = [record for record in records if b"same same" in record]
    record_ids = [re.search(rb"WARC-Record-ID: (\S+)", record)[1] for record in records]
    assert len(set(record_ids)) == 300
    assert (
        sum(
            b"WARC-Refers-To: " + record_ids[records.index(original)] in record
            for record in records
        )
        == 299
    )


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    orphan_revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Refers-To: <gone>\r\nNote: a\r\n b\r\n"
    )
    orphan_revisit += b"Content-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(orphan_revisit)
    records_df = read_archives(spark, str(tmp_path))
    assert records_df.first().headers["note"] == "a b"
    assert resolve_revisits(records_df).select(
        "record_type", "payload_bytes"
    ).collect() == [("revisit", None)]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(orphan_revisit)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_third_party_revisits_resolve_by_digest_or_record_id(spark, tmp_path):
    def build_record(page_id, record_type, *extra_headers, body=""):
        header_lines = [
            "WARC/1.0",
            f"WARC-Type: {record_type}",
            f"Page-ID: {page_id}",
            *extra_headers,
            f"Content-Length: {len(body)}",
        ]
        return "\r\n".join([*header_lines, "", body, "", ""])

    digest_header = "WARC-Payload-Digest: sha1:MADEUP"
    computed_digest = hashlib.sha256(b"other").hexdigest()
    responses = [
        build_record(page_id, "response", digest_header, body="body")
        for page_id in (2, "none", 1)
    ]
    responses.append(
        build_record(3, "response", "WARC-Record-ID: <third>", body="other")
    )
    revisits = [
        build_record(4, "revisit", digest_header),
        build_record(5, "revisit", digest_header, "WARC-Refers-To: <gone>"),
        build_record(6, "revisit", "WARC-Refers-To: <third>"),
        build_record(7, "revisit", f"WARC-Payload-Digest: sha256:{computed_digest}"),
        build_record(8, "revisit"),
    ]
    (tmp_path / "first.warc").write_bytes("".join(responses).encode())
    (tmp_path / "second.warc").write_bytes("".join(revisits).encode())
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path)), with_payloads=True
    )
    actual = (
        resolved_df.where("record_type = 'revisit'")
        .orderBy("page_id")
        .select("refers_to", "payload")
        .collect()
    )
    assert actual == [
        (1, b"body"),
        (1, b"body"),
        (3, b"other"),
        (3, b"other"),
        (None, None),
    ]


def test_empty_input_produces_no_records(spark, table, tmp_path):
    write_archives(table(SCHEMA, []), str(tmp_path / "none"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_archived_corpus_pages_match_expected_report(spark, corpus_dir):
    pages = list(pd.read_parquet(f"{corpus_dir}/pages.parquet").itertuples(index=False))
    assert sorted(archived_pages(spark, corpus_dir).collect()) == sorted(
        expected_report(pages)
    )
