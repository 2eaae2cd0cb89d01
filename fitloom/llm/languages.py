"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier on byte n-grams separates the
languages with a one from those with a zero. The prediction is the language whose codeword is nearest to the
predicted bits under loss-weighted decoding (Escalera et al., 2010): each bit contributes its logistic loss,
weighted by its reliability for that language. Codewords differ in many bits, so a few bit errors are tolerated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import ColumnLike
from fitloom.llm.batches import (
    LETTERS,
    apply_text_udf,
    segment_ids,
    segment_sums,
    slice_by_bytes,
    split_words,
    to_bytes,
    to_struct,
)
from fitloom.llm.corpus import with_struct_fields
from fitloom.llm.sampling import sample_by_label
from fitloom.ml.stages import NamedParam, Stage
from fitloom.runtime import repartition_if_small

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 5_000

_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BACKGROUND_WEIGHT = 0.01
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, using an exhaustive code for few languages or a Hadamard code for many."""
    n_splits = 2 ** max(n_languages - 1, 0)
    row_indices = 2 ** np.arange(min(n_languages, _MAX_EXHAUSTIVE_CODE_LANGUAGES)) // 2
    if n_languages > _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        n_splits = 2 ** (n_languages - 1).bit_length()
        row_indices = np.arange(n_languages)
    return 1.0 - 2 * (
        np.bitwise_count(row_indices[:, None] & np.arange(1, n_splits)) % 2
    )


class NGrams:
    """Hashed byte n-gram features for a batch of texts. Words are lowercased and padded with a space on each side."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(pc.utf8_lower(texts), LETTERS)
        data, self._offsets = to_bytes(
            pc.binary_join_element_wise(" ", self._words.distinct, " ", "")
        )
        self._word_at = segment_ids(self._offsets)
        remaining_bytes = self._offsets[1:][self._word_at] - np.arange(len(data))
        ngrams = np.zeros(len(data), np.uint32)
        self._buckets = []
        for order in range(1, max(_ORDERS) + 1):
            ngrams = ngrams << 8 | np.roll(data, 1 - order)
            if order in _ORDERS:
                # Positions where the n-gram would cross a word boundary go to an extra sentinel bucket.
                bucket_ids = (ngrams * _HASH_FACTOR >> 32 - _BUCKET_BITS).astype(
                    np.intp
                )
                self._buckets.append(
                    np.where(remaining_bytes >= order, bucket_ids, _BUCKETS)
                )

    def counts(self) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""
        word_counts = np.bincount(self._words.codes)[self._word_at]
        return sum(
            np.bincount(buckets, word_counts, _BUCKETS + 1) for buckets in self._buckets
        )[:-1].astype(np.int64)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum `bucket_values` over the n-grams of each text."""
        lookup = np.append(bucket_values, 0.0)
        return self._words.totals(
            segment_sums(
                sum(lookup.take(buckets) for buckets in self._buckets), self._offsets
            )
        )

    def margins(self, weights: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Return one margin column per classifier, divided by sqrt(n-gram count) to correct for n-gram overlap."""
        sums = np.reshape(
            [self.totals(row) for row in weights], (len(weights), len(ngram_counts))
        )
        return (sums / np.sqrt(ngram_counts)).T

    def sizes(self) -> np.ndarray:
        return np.maximum(self.totals(np.ones(_BUCKETS)), 1)


def decoding_distances(
    margins: np.ndarray, codes: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Compute the weighted mean logistic loss of each row of margins against each codeword."""
    weights = reliability / reliability.sum(axis=1, keepdims=True)
    return (
        np.logaddexp(0, -margins) @ (weights * (codes > 0)).T
        + np.logaddexp(0, margins) @ (weights * (codes < 0)).T
    )


class LanguageModel(Stage, Model):
    """Language classifier that adds `lang_pred`, `score` and `ambiguous` using only the full text, without a shuffle.

    `score` is the predicted language's softmax probability over the negated distances. Ties are broken alphabetically.
    A text is ambiguous if the two nearest codewords are almost tied, or if too few of its n-grams were seen in
    training. Null texts and texts without letters are labeled 'und' with score 0 and marked ambiguous, as is every
    text if the model has no languages.
    """

    text = NamedParam("column of the text", "text")
    languages = NamedParam("the learned languages, sorted")
    weights = NamedParam("log-odds of each n-gram bucket, one row per bit")
    reliability = NamedParam("how often each bit is right, one row per language")
    known = NamedParam("whether each bucket occurred in training")
    least_gap = NamedParam(
        "least lead of the nearest codeword over the next for a clear verdict", 0.1
    )
    least_known_share = NamedParam(
        "least share of known n-grams for a clear verdict", 0.25
    )

    def verdict(self, text_col: ColumnLike) -> Column:
        return apply_text_udf(
            partial(_predict_batch, self.settings), _PREDICTION_SCHEMA, text_col
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Filter to documents with an unambiguous prediction, or with any letter if the model has no languages."""
        settings = self.settings
        return df.filter(
            ~self.verdict(settings.text).ambiguous
            if settings.languages
            else _has_letter(settings.text)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_struct_fields(df, self.verdict(self.settings.text))


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _predict_batch(model: SimpleNamespace, texts: pa.Array) -> pa.StructArray:
    n_texts, languages = len(texts), model.languages
    nearest_idx = np.zeros(n_texts, int)
    score = np.zeros(n_texts)
    is_confident = np.zeros(n_texts, bool)
    if languages:
        ngrams = NGrams(texts)
        ngram_counts = ngrams.sizes()
        margins = ngrams.margins(model.weights, ngram_counts)
        distances = decoding_distances(
            margins, build_codewords(len(languages)), model.reliability
        )
        nearest_idx = distances.argmin(axis=1)
        gaps = distances - distances.min(axis=1, keepdims=True)
        score = 1 / np.exp(-gaps).sum(axis=1)
        has_ngram_coverage = (
            ngrams.totals(model.known) >= model.least_known_share * ngram_counts
        )
        is_confident = has_ngram_coverage & ((gaps <= model.least_gap).sum(axis=1) == 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, nearest_idx, len(languages))
    )
    return to_struct(
        lang_pred=predictions,
        score=score * has_letter,
        ambiguous=~(is_confident & has_letter),
    )


def fit_language_model(
    train_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    seed: int = SEED,
) -> LanguageModel:
    """Fit a language classifier on at most `texts_per_language` distinct, untruncated texts per language.

    Rows with a null label or no letters are ignored. Raises an error if there are more than 256 languages.
    """
    df = train_df.select(
        make_valid_utf8(text_col).alias("text"),
        col(label_col).cast("string").alias("label"),
    )
    sample = sample_by_label(df.filter(_has_letter("text")), texts_per_language, seed)
    sample_df = repartition_if_small(sample.rows)
    languages = list(sample.sizes)
    counts = _count_ngrams(sample_df, languages)
    weights = _fit_bit_classifiers(counts)
    reliability = _estimate_bit_reliability(sample_df, languages, weights)
    return LanguageModel(
        text=text_col,
        languages=languages,
        weights=weights,
        reliability=reliability,
        known=counts.any(axis=0),
    )


def _iter_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, NGrams]]:
    for batch in batches:
        for language in batch["label"].unique():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["label"], language))
            ):
                yield language.as_py(), NGrams(texts)


def _sum_by_language(
    df: DataFrame, languages: list[str], width: int, count_fn: Callable
) -> np.ndarray:
    """Sum the count vectors returned by `count_fn(language, ngrams)` into a matrix with one row per language."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for language, ngrams in _iter_ngrams_by_language(batches):
            sums[language] += count_fn(language, ngrams)
        for language, values in sums.items():
            indices = np.flatnonzero(values)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * width + indices,
                    "value": values[indices],
                }
            )

    cells = (
        df.mapInArrow(sum_partition, "cell bigint, value bigint")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    matrix = np.zeros((len(languages), width))
    matrix.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return matrix


def _count_ngrams(df: DataFrame, languages: list[str]) -> np.ndarray:
    return _sum_by_language(df, languages, _BUCKETS, lambda _, ngrams: ngrams.counts())


def _fit_bit_classifiers(counts: np.ndarray) -> np.ndarray:
    """Compute log-odds between the mean n-gram distributions of each bit's two classes. Unseen n-grams get 0."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (
        _BACKGROUND_WEIGHT * (freqs.sum(axis=0) + 1 / _BUCKETS) / max(len(counts), 1)
    )
    weights = [
        np.log(
            (freqs[bit > 0].mean(axis=0) + background)
            / (freqs[bit < 0].mean(axis=0) + background)
        )
        for bit in build_codewords(len(counts)).T
    ]
    return np.array(weights, np.float32).reshape(-1, _BUCKETS)


def _estimate_bit_reliability(
    df: DataFrame, languages: list[str], weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, with Laplace smoothing to avoid zeros."""
    codes = dict(zip(languages, build_codewords(len(languages))))

    def count_correct_and_total(language: str, ngrams: NGrams) -> np.ndarray:
        is_correct = ngrams.margins(weights, ngrams.sizes()) * codes[language] > 0
        return np.append(is_correct.sum(axis=0), len(is_correct))

    counts = _sum_by_language(df, languages, len(weights) + 1, count_correct_and_total)
    return (counts[:, :-1] + 1) / (counts[:, -1:] + 2)
