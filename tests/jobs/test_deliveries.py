"""Test the ingest jobs against Python's CSV reader, and test the models trained on the ingested data."""

import bz2
import csv
import gzip
import io
import math
import tarfile
import zipfile
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.heart import heart_ingest
from fitloom.plans.lifting import lift_archive_ingest
from fitloom.plans.passengers import FOREST_GRID, KERNEL_GRID, passenger_ingest
from fitloom.sources.outputs import OutputFolder
from tests.comparison import accuracy_score


def read_delivered_lines(run, folder, header_line=1):
    """Yield (file_id, line_no, header, fields) for every data line."""
    for file in run.sql(f"FROM raw_files WHERE folder = '{folder}'").itertuples():
        lines = list(
            csv.reader(io.StringIO(file.content.decode("utf-8-sig", "replace")))
        )
        for line_no, fields in enumerate(lines[header_line:], start=header_line + 1):
            if fields:
                yield file.file_id, line_no, lines[header_line - 1], fields


def parse_fields(fields, dtypes):
    try:
        return [
            "ok",
            *[
                dtype(field) if field else None
                for field, dtype in zip(fields, dtypes, strict=True)
            ],
        ]
    except ValueError:
        return ["malformed", *[None] * len(dtypes)]


def index_results_by_line(run):
    return {
        (file_id, line_no): rest
        for file_id, line_no, *rest in zip(*run.result.to_pydict().values())
    }


@pytest.mark.job("heart_ingest", "medium")
def test_heart_ingest_casts_fields_and_nulls_sentinel_values(run):
    expected = {}
    for file_id, line_no, _, fields in read_delivered_lines(run, "heart"):
        *leading, ca, thal, target = parse_fields(
            fields, [int] * 9 + [float] + [int] * 4
        )
        expected[file_id, line_no] = [
            *leading,
            None if ca == 4 else ca,
            thal or None,
            target,
        ]
    assert index_results_by_line(run) == expected
    assert len(run.written("patients")) + len(
        run.written("patients_quarantine").dropna()
    ) == len(expected)


@pytest.mark.job("passenger_ingest", "medium")
def test_passenger_ingest_unions_schemas_by_name(run):
    expected = {}
    for file_id, line_no, header, fields in read_delivered_lines(run, "passengers"):
        padded = fields if "Survived" in header else [fields[0], "", *fields[1:]]
        status, *leading, cabin, port = parse_fields(
            padded, [int, int, int, str, str, float, int, int, str, float, str, str]
        )
        port = port or ("N" if status == "ok" else None)
        expected[file_id, line_no] = [
            status,
            *leading,
            cabin,
            port,
            cabin and cabin[1:],
        ]
    assert index_results_by_line(run) == expected


def write_delivery(root: Path, folder: str, files: dict[str, bytes]) -> str:
    (root / folder).mkdir()
    for name, content in files.items():
        (root / folder / name).write_bytes(content)
    return str(root)


def test_passenger_ingest_handles_csv_edge_cases(spark, tmp_path):
    # Synthetic passengers, with deliberately malformed lines and invalid bytes.
    long_name = 'x"y,' * 50_000
    lines = [
        b"\xef\xbb\xbfNAME,passenger_id,Cabin",
        b'"A, ""B""",1,C',
        b" caf\xff ,2,",
        b"",
        b'"open,3,',
        b'"",4.0,',
        b"too,5,many,",
        b'"%s",6,' % long_name.replace('"', '""').encode(),
    ]
    data_dir = write_delivery(
        tmp_path, "passengers", {"a.csv": b"\r\n".join(lines), "empty.csv": b""}
    )
    columns = ["line_no", "status", "passenger_id", "name", "cabin_rest", "embarked"]
    result_df = passenger_ingest(spark, data_dir).select(*columns)
    assert sorted(map(tuple, result_df.collect())) == [
        (2, "ok", 1, 'A, "B"', "", "N"),
        (3, "ok", 2, " caf\N{REPLACEMENT CHARACTER} ", None, "N"),
        *[(line_no, "malformed", None, None, None, None) for line_no in (5, 6, 7)],
        (8, "ok", 6, long_name, None, "N"),
    ]


def test_ingest_is_idempotent(spark, tmp_path):
    # Synthetic patients; the second patient's age overflows an int column.
    other_fields = b",1,2,120,200,0,1,150,0,1.5,1,4,0,1\n"
    data_dir = write_delivery(
        tmp_path,
        "heart",
        {"a.csv": b"header\n50" + other_fields + b"99999999999" + other_fields},
    )
    out = OutputFolder(spark, tmp_path / "out")
    for _ in range(2):
        heart_ingest(spark, data_dir, out.root)
    assert [
        (row.age, row.ca, row.thal) for row in out.read_table("patients").collect()
    ] == [(50, None, None)]
    (bad_row,) = out.read_table("patients_quarantine").collect()
    assert (bad_row.file_name, bad_row.line_no) == (
        "a.csv",
        3,
    ) and bad_row.line.startswith("99999999999,")


def test_extracts_archives_and_flags_corrupt_files(spark, tmp_path):
    # Synthetic results, with deliberately truncated archives.
    text = b"header\nF,Raw ,,30,60.5,100,50,-120\nM,Raw,No,?,1,1,1,1"
    members = {"a/one.csv": text, "note.txt": b"one\ntwo"}
    zip_buffer = io.BytesIO()
    tar_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file, tarfile.open(
        fileobj=tar_buffer, mode="w:gz"
    ) as tar_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            tar_file.addfile(entry, io.BytesIO(content))
    archives = {".csv.bz2": bz2.compress(text), ".csv.gz": gzip.compress(text)}
    archives |= {".zip": zip_buffer.getvalue(), ".tar.gz": tar_buffer.getvalue()}
    files = {f"whole{suffix}": content for suffix, content in archives.items()}
    files |= {f"cut{suffix}": content[:-4] for suffix, content in archives.items()} | {
        "plain.csv": text
    }

    rows = (
        lift_archive_ingest(spark, write_delivery(tmp_path, "lifts", files))
        .drop("file_id")
        .collect()
    )
    valid_fields = ("F", "Raw ", None, 30.0, 60.5, 100.0, 50.0, -120.0)
    null_fields = (None,) * 8
    lines = [(2, "ok", *valid_fields), (3, "malformed", *null_fields)]
    expected = [(member, *line) for member in ("", "a/one.csv") for line in lines] * 2
    assert sorted(map(tuple, rows)) == sorted(
        expected + [("", 0, "unreadable", *null_fields)] * 5
    )


def test_quarantines_archive_member_shadowed_by_duplicate_path(spark, tmp_path):
    # Synthetic results.
    tar_buffer = io.BytesIO()
    out = OutputFolder(spark, tmp_path / "out")
    with tarfile.open(fileobj=tar_buffer, mode="w:gz") as archive:
        for content in (b"header\nF,,,1,,,,\nF,,,2,,,,\n", b"header\r\nM,,,3,,,,\r\n"):
            entry = tarfile.TarInfo("same.csv")
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    result_df = lift_archive_ingest(
        spark,
        write_delivery(tmp_path, "lifts", {"a.tar.gz": tar_buffer.getvalue()}),
        out.root,
    )
    expected = [(-2, "shadowed", None), (-1, "shadowed", None), (2, "ok", 3)]
    assert sorted(result_df.select("line_no", "status", "age").collect()) == expected
    assert sorted(
        row.line for row in out.read_table("results_quarantine").collect()
    ) == ["F,,,1,,,,", "F,,,2,,,,"]


def extract_in_memory(name, content):
    if name.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            path: archive.read(path)
            for path in archive.namelist()
            if path.endswith(".csv")
        }
    if name.endswith(".tar.gz"):
        archive = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)))
        return {
            entry.name: archive.extractfile(entry).read()
            for entry in archive
            if entry.name.endswith(".csv")
        }
    return {
        "": (bz2 if name.endswith(".bz2") else gzip).decompress(content or b"empty")
    }


@pytest.mark.job("lift_archive_ingest", "medium")
def test_archive_ingest_matches_stdlib_extraction(run):
    expected = {}
    for file in run.sql("FROM raw_files WHERE folder = 'lifts'").itertuples():
        try:
            members = extract_in_memory(file.file_name, bytes(file.content))
        except (EOFError, OSError, ValueError, tarfile.TarError, zipfile.BadZipFile):
            members, expected[file.file_id, "", 0] = {}, None
        for member, text in members.items():
            lines = enumerate(text.decode().splitlines()[1:], start=2)
            expected |= {
                (file.file_id, member, line_no): line.split(",")
                for line_no, line in lines
                if line
            }
    actual = {row[:3]: row[3:] for row in zip(*run.result.to_pydict().values())}
    assert actual.keys() == expected.keys()
    for key, (status, *fields) in actual.items():
        raw_fields = expected[key]
        assert (status == "unreadable") == (raw_fields is None)
        assert (status == "ok") == bool(
            raw_fields and len(raw_fields) == 8 and "?" not in raw_fields
        )
        if status == "ok":
            assert fields[:3] == [text or None for text in raw_fields[:3]]
            assert fields[3:] == [
                float(text) if text else None for text in raw_fields[3:]
            ]


@pytest.mark.job("heart_disease_vote", "medium")
def test_heart_models_meet_test_accuracy_threshold(run):
    result = run.rows
    test_set = result[result.split == "test"]
    assert len(test_set) == math.ceil(len(result) / 5)
    assert (
        result.vote
        == (result[["p_logistic", "p_forest", "p_kernel"]].mean(axis=1) > 0.5)
    ).all()
    reported = run.written("test_accuracy").set_index("model").accuracy
    for model in ("vote", "tuned"):
        assert (
            reported[model]
            == pytest.approx(accuracy_score(test_set[model], test_set.target))
            and reported[model] >= 0.72
        )
    assert run.written("candidates").mean_accuracy.count() == 30


@pytest.mark.job("passenger_survival_vote", "medium")
def test_passenger_ensemble_meets_accuracy_threshold_and_writes_submission(run):
    result = run.rows
    test_set = result[result.split == "test"]
    unlabelled = result[~result.survived.isin([0, 1])]
    assert accuracy_score(test_set.vote, test_set.survived) >= 0.66
    assert (result.vote == (result.p_kernel + result.p_forest > 1)).all() and (
        unlabelled.split == "score"
    ).all()
    submission = pd.concat(
        map(pd.read_csv, Path(run.out.latest("submission")).glob("*.csv"))
    )
    assert list(submission) == ["PassengerId", "Survived"] and len(submission) == len(
        unlabelled
    )
    assert len(run.written("kernel_candidates")) == len(KERNEL_GRID)
    assert len(run.written("forest_candidates")) == len(FOREST_GRID)
