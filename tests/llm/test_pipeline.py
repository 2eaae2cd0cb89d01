import base64
from collections import Counter

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from fitloom.llm.vocabularies import default_model_path
from fitloom.runtime import checkpoint, create_small_dataframe
from fitloom.sources.outputs import OutputFolder


@pytest.fixture(scope="module")
def benchmark(corpus_dir):
    return pd.read_parquet(f"{corpus_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage(spark, documents, benchmark, tmp_path):
    english_texts = documents.text[
        (documents.lang == "en") & (documents.n_chars > 9000)
    ]
    new_texts = [
        " ".join(text.split()[::-2])
        for text in english_texts
        if len(set(text.split())) > 700
    ]
    # This credential is fake test data.
    encoded_secret = base64.b64encode(b"password=made-up-value").decode()
    injected_texts = {
        5000: "12345 67890",
        5001: new_texts[0],
        5002: new_texts[0].upper() + " the",
        5003: benchmark.text.iloc[2],
        5004: f"{new_texts[1]} {encoded_secret}",
        5005: None,
    }
    injected_docs = pd.DataFrame(
        {"text": injected_texts, "lang": None, "source": "planted", "n_chars": 0}
    ).rename_axis("doc_id")
    pd.concat([documents, injected_docs]).reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    benchmark.to_parquet(tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert sorted(result.index[result.index >= 5000]) == [5001, 5004]
    assert result.round_trips.all() and len(result) > 0.85 * len(documents)
    assert documents.text[result.index[result.index < 5000]].is_unique
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(default_model_path())
    )
    assert reference_tokenizer.decode(result.ids[5001]) == new_texts[0]
    assert reference_tokenizer.decode(result.ids[5004]).endswith(
        " cGFzc3dvcmQ9[SECRET]"
    )


def test_publish_resumes_unless_input_changed(
    spark, documents, benchmark, tmp_path, monkeypatch
):
    dropped_ids = []

    def drop_first(spark, docs, sf_dir):
        dropped_ids.append(min_id := docs.agg(F.min("doc_id")).first()[0])
        return docs.where(col("doc_id") > min_id)

    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("stopped on purpose").cast("string"))

    def publish(second_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("one", drop_first), ("two", second_stage)]
        )
        return corpus_pipeline.publish(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()

    def write_documents(ids):
        documents.head(len(ids)).reset_index().assign(doc_id=ids).to_parquet(
            tmp_path / "documents.parquet"
        )

    benchmark.to_parquet(tmp_path / "benchmark.parquet")
    write_documents(range(5))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(fail_while_writing)
    assert publish(drop_first) == [
        (1, "one", 5, 4),
        (2, "two", 4, 3),
    ] and dropped_ids == [0, 1]
    write_documents(range(10, 13))
    assert publish(drop_first) == [
        (1, "one", 3, 2),
        (2, "two", 2, 1),
    ] and dropped_ids == [0, 1, 10, 11]
    assert (
        OutputFolder(spark, str(tmp_path / "out")).read_table("two").first().doc_id
        == 12
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_extra_columns(spark, odd_docs, corpus_dir, is_empty):
    docs = odd_docs.withColumns(
        {"lang": lit("en"), "n_chars": lit(None).cast("bigint")}
    ).where(lit(not is_empty))
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = checkpoint(stage(spark, docs, corpus_dir))
    assert sorted((row.doc_id for row in docs.collect()), key=str) == (
        [] if is_empty else [3, 3, 4, 6, 7, 8, 9, None]
    )


@pytest.fixture(scope="module")
def unfiltered_docs(odd_docs):
    """Return the edge-case rows plus an all-null row, with no upstream filtering applied."""
    unlabeled_df = odd_docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("bigint")}
    )
    null_row_df = create_small_dataframe(
        odd_docs.sparkSession, [(None,)], "doc_id bigint"
    )
    return checkpoint(unlabeled_df.unionByName(null_row_df, allowMissingColumns=True))


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("language_id", [0, 1, 2, None]),
        ("simhash_near_dedup", [1, 2, 4, 5, None]),
        ("benchmark_decontamination", []),
        ("secret_scan", []),
    ],
)
def test_standalone_stage_drops_only_expected_rows(
    spark, unfiltered_docs, corpus_dir, name, dropped_ids
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, unfiltered_docs, corpus_dir)
    before = Counter(unfiltered_docs.collect())
    after = Counter(result_df.collect())
    assert result_df.dtypes == unfiltered_docs.dtypes and after <= before
    assert (
        sorted((row.doc_id for row in (before - after).elements()), key=str)
        == dropped_ids
    )


def test_encode_tokens_returns_one_row_per_input_row(
    spark, unfiltered_docs, corpus_dir
):
    rows = corpus_pipeline.encode_tokens(spark, unfiltered_docs, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in unfiltered_docs.collect()
    )
    assert sorted(
        (row.doc_id for row in rows if not row.ids and row.round_trips), key=str
    ) == [0, 1, None]
