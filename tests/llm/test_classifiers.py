import random
import string
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from fitloom.llm.jobs import language_report, toxicity_report
from fitloom.llm.languages import (
    LanguageModel,
    build_codewords,
    decoding_distances,
    fit_language_model,
)
from fitloom.llm.sampling import sample_by_label
from fitloom.llm.toxicity import ToxicityModel, fit_toxicity_model


def make_synthetic_text(language, seed, words=60):
    """Generate text in a synthetic language, using a syllable set seeded by the language name."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(language_rng.choices("aeioubdgklmnprstä", k=2)) for _ in range(14)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 4)))
        for _ in range(words)
    )


def make_toxic_text(grade, seed):
    """Generate text with three synthetic insults per toxicity grade."""
    rng = random.Random(seed)
    insults = [
        rng.choice(["zorch", "vexwick", "fyxx"]) + rng.choice(["", "es", "y"])
        for _ in range(3 * grade)
    ]
    return " ".join([make_synthetic_text("plain", seed, words=100), *insults])


def make_synthetic_words(seed, count):
    """Generate random nine-letter words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def test_sample_by_label_caps_size_and_deduplicates(table):
    rows = [(f"text {i}", "many") for i in range(2000)] + [("copy", "few")] * 1000
    rows += [(None, "x"), ("y", None)]
    sample = sample_by_label(table("text string, label string", rows), per_label=200)
    assert (
        dict(sample.rows.groupBy("label").count().collect())
        == sample.sizes
        == {"few": 1, "many": 200}
    )
    assert sample.weights == {"few": 1, "many": pytest.approx(10, rel=0.2)}


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (7, 4), (40, 32)]
)
def test_codewords_have_expected_min_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ].min() == distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bit():
    codewords = build_codewords(4)
    uniform_weights = np.ones((4, 7))
    single_bit_errors = 3 * codewords[2] * (1 - 2 * np.eye(7))
    assert (
        decoding_distances(single_bit_errors, codewords, uniform_weights).argmin(axis=1)
        == 2
    ).all()
    large_error = codewords[2:3] * [-50, 3, 3, 3, 3, 3, 3]
    assert decoding_distances(large_error, codewords, uniform_weights).argmin() != 2
    assert (
        decoding_distances(
            large_error, codewords, uniform_weights * [0.01, 1, 1, 1, 1, 1, 1]
        ).argmin()
        == 2
    )


def test_language_model_handles_multiple_languages_and_edge_cases(
    table, numbered, odd_docs, odd_rows, tmp_path
):
    languages = [f"l{i}" for i in range(9)]
    examples = [
        (make_synthetic_text(language, seed), language)
        for language in languages
        for seed in range(20)
    ]
    fit_language_model(
        table("text string, lang string", [*examples, ("42", "none")])
    ).save(str(tmp_path / "model"))
    model = LanguageModel.load(str(tmp_path / "model"))
    texts = [make_synthetic_text(language, 99, words=12) for language in languages] + [
        "ยินดีต้อนรับทุกคน",
        "12 + 3 …",
        None,
    ]
    rows = model.transform(numbered(texts)).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows[:9]] == [
        (language, False) for language in languages
    ]
    assert rows[9].ambiguous and rows[9].lang_pred in languages
    assert [row[2:] for row in rows[10:]] == [("und", 0.0, True)] * 2
    edge_case_predictions = model.transform(odd_docs).collect()
    assert len(edge_case_predictions) == len(odd_rows) and all(
        0 <= row.score <= 1 for row in edge_case_predictions
    )
    assert {row.doc_id for row in edge_case_predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
    }


def test_language_model_handles_single_language_or_empty_training_set(table, no_docs):
    docs = table("text string, lang string", [("some words", "en"), ("123", None)])
    predictions = fit_language_model(docs).transform(docs).select("lang_pred", "score")
    assert sorted(predictions.collect()) == [("en", 1), ("und", 0)]
    empty_model = fit_language_model(no_docs)
    assert [row.lang_pred for row in empty_model.transform(docs).collect()] == [
        "und",
        "und",
    ]
    assert [row.text for row in empty_model.accepted(docs).collect()] == ["some words"]
    assert empty_model.transform(no_docs).collect() == []


def test_language_report_held_out_accuracy(spark, corpus_dir, documents):
    report = (
        language_report(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[documents.index]
    )
    assert report.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.index
    ]
    assert (report.lang_pred == documents.lang)[report.held_out].mean() > 0.97
    assert report.ambiguous.mean() < 0.02


def test_toxicity_model_predicts_four_grades(table, odd_docs, odd_rows, tmp_path):
    def make_labeled_docs(seeds):
        return table(
            "text string, grade int",
            [(make_toxic_text(seed % 4, seed), seed % 4) for seed in seeds],
        )

    fit_toxicity_model(make_labeled_docs(range(600))).save(str(tmp_path / "model"))
    model = ToxicityModel.load(str(tmp_path / "model"))
    assert (np.diff(model.settings.thresholds) > 0).all()
    predictions = model.transform(
        make_labeled_docs(range(1000, 1200)).withColumnRenamed("grade", "truth")
    ).toPandas()
    assert (predictions.grade == predictions.truth).mean() > 0.9 and (
        predictions.toxic == (predictions.truth > 0)
    ).all()
    probabilities = np.stack(predictions.grade_probs)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_allclose(probabilities @ np.arange(4), predictions.severity)
    assert [row.toxic for row in model.transform(odd_docs).collect()] == [False] * len(
        odd_rows
    )


@pytest.mark.filterwarnings("error::fitloom.ml.outcomes.ConvergenceWarning")
@pytest.mark.parametrize(("insult_count", "near_copies"), [(320, 0), (20, 400)])
def test_toxicity_model_detects_every_significant_insult(
    table, numbered, insult_count, near_copies
):
    insults = make_synthetic_words("insults", insult_count)
    duplicated_text = " ".join(make_synthetic_words("ordinary", 400))
    toxic_texts = [
        f"{make_synthetic_text('plain', seed, 30)} {insult}"
        for seed, insult in enumerate(insults * 12)
    ]
    toxic_texts += [f"{duplicated_text} {insults[0]} {i}" for i in range(near_copies)]
    non_toxic_texts = [
        make_synthetic_text("plain", -seed - 1, 31) for seed in range(len(toxic_texts))
    ]
    examples = [(text, 1) for text in toxic_texts] + [
        (text, 0) for text in non_toxic_texts
    ]
    model = fit_toxicity_model(table("text string, grade int", examples))
    suffixes = insults + [""] * 50
    test_texts = [
        f"{make_synthetic_text('plain', f'unseen {seed}', 30)} {suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    predictions = [
        row.toxic
        for row in model.transform(numbered(test_texts)).orderBy("doc_id").collect()
    ]
    assert (sum(predictions[:insult_count]), sum(predictions[insult_count:])) == (
        insult_count,
        0,
    )
    assert len(model.settings.features) > 1000


def test_toxicity_model_predicts_class_priors_without_informative_features(
    table, no_docs
):
    examples = table(
        "text string, grade int", zip("0123456789", [0] * 6 + [1, 3, 3, 3])
    )
    row = fit_toxicity_model(examples, split_top_grade=True).transform(examples).first()
    assert row.grade_probs == pytest.approx(
        [0.6, 0.1, 0.3], abs=1e-3
    ) and row.severity == pytest.approx(1, abs=1e-2)
    empty_model = fit_toxicity_model(no_docs.withColumn("grade", lit(1)))
    assert empty_model.transform(examples).select(
        "severity", "toxic"
    ).distinct().collect() == [(0, False)]
    assert empty_model.transform(no_docs).collect() == []


def test_toxicity_report_flags_held_out_toxic_documents(spark, data_dirs, tmp_path):
    source_dir = data_dirs["medium"].parent / "sf0.1"
    labels = pd.read_parquet(source_dir / "labels.parquet")
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    report = toxicity_report(spark, str(tmp_path)).toPandas()
    held_out = labels[labels.doc_id % 4 == 0].merge(
        report, on="doc_id", suffixes=("", "_found")
    )
    positive_rates = held_out.groupby("toxic").toxic_found.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.88
    assert set(report.grade) == {0, 1, 2} and report.doc_id.is_unique
