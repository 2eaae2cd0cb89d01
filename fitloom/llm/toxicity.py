"""Toxicity grading using cumulative-link ordinal regression on sparse text features.

A single weight vector gives each text a score s, and ordered thresholds map that score to grades:
P(grade <= k) = sigmoid(threshold k - s). The features are hashed words and word prefixes, so that inflected forms
of a toxic word share features.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, log, median, when

from fitloom.functions.hashing import SEED
from fitloom.llm.batches import (
    LETTERS,
    from_bytes,
    apply_text_udf,
    segment_ids,
    segment_sums,
    split_words,
    to_bytes,
    to_struct,
)
from fitloom.llm.corpus import with_struct_fields
from fitloom.llm.sampling import Sample, sample_by_label
from fitloom.ml.blocks import BLOCK_ROWS, Block, RowBlocks
from fitloom.ml.outcomes import bounded_iterations
from fitloom.ml.stages import NamedParam, Stage
from fitloom.runtime import checkpoint, repartition_if_small

TEXTS_PER_GRADE = 10_000

_FEATURE_BITS = 31
_STEM_BYTES = (4, 6, 8)
# A feature's value is sqrt(count per 200 words + 0.5 * raw count), so length normalisation dampens a toxic word in
# a long text without erasing it. Word counts are padded so that a single word cannot dominate a short text.
_USUAL_WORDS = 200
_PADDING_WORDS = 50
_UNDILUTED_SHARE = 0.5
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 40
_SPARSE_ENTRY_DTYPE = np.dtype([("index", "<i4"), ("value", "<f4")])
_SLICE_BYTES = 2 * 2**20
_PREDICTION_SCHEMA = "grade int, grade_probs array<double>, severity double, p_toxic double, toxic boolean"


class SparseRows(NamedTuple):
    """Text features in CSR format. The entries for text i lie between `offsets[i]` and `offsets[i + 1]`."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def extract_text_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> SparseRows:
    """Extract hashed features. If `selected_features` is given, keep only those, indexed by their position in it."""
    words = split_words(pc.utf8_lower(texts), LETTERS)
    word_features = _hash_word_features(words.distinct)
    if selected_features is not None:
        indices = pc.index_in(
            word_features.ravel(), pa.array(selected_features, pa.int64())
        )
        word_features = indices.fill_null(-1).to_numpy().reshape(word_features.shape)
    text_ids = segment_ids(words.offsets).astype(np.int64)
    keys = []
    for row in word_features:
        features = row.take(words.codes)
        present = features >= 0
        keys.append(text_ids[present] << _FEATURE_BITS | features[present])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_ids = keys >> _FEATURE_BITS
    length_scale = (
        _USUAL_WORDS / (np.diff(words.offsets) + _PADDING_WORDS) + _UNDILUTED_SHARE
    )
    values = np.sqrt(counts * length_scale[row_ids])
    return SparseRows(
        keys & 2**_FEATURE_BITS - 1,
        values,
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Return one row of hashes for whole words and one per prefix length, with -1 where a word is too short."""
    data, offsets = to_bytes(words)
    starts, ends = offsets[:-1], offsets[1:]
    indexed_bytes = (
        np.arange(len(data)) - starts[segment_ids(offsets)] << 8 | data
    ).astype(np.uint64)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(_splitmix64_finalise(indexed_bytes))
    )
    stems = [
        prefix_sums[np.minimum(starts + length, ends)] - prefix_sums[starts]
        for length in _STEM_BYTES
    ]
    hashes = (
        np.array(
            [_splitmix64_finalise(prefix_sums[ends] - prefix_sums[starts]), *stems]
        )
        >> 64 - _FEATURE_BITS
    )
    return np.where(
        ends - starts >= np.array([0, *_STEM_BYTES])[:, None],
        hashes.astype(np.int64),
        -1,
    )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


class ToxicityModel(Stage, Model):
    """Adds `grade_probs`, the median `grade`, the expected grade as `severity`, `p_toxic` and `toxic`.

    Toxic means a grade above 0. The full text is scored, without a shuffle. Null or empty text has no features,
    so it gets the same prediction as a text that contains none of the model's features.
    """

    text = NamedParam("column of the text", "text")
    grades = NamedParam("the learned grades, ascending")
    features = NamedParam("hashes of the features that have a weight")
    weights = NamedParam("weight of each feature, shared by all thresholds")
    thresholds = NamedParam("ascending scores at which one grade gives way to the next")

    def _transform(self, docs: DataFrame) -> DataFrame:
        params = self.settings
        return with_struct_fields(
            docs,
            apply_text_udf(
                partial(_predict_batch, params), _PREDICTION_SCHEMA, params.text
            ),
        )


def _predict_batch(model: SimpleNamespace, texts: pa.Array) -> pa.StructArray:
    rows = extract_text_features(texts, model.features)
    scores = segment_sums(rows.values * model.weights[rows.indices], rows.offsets)
    cumulative_probs = _sigmoid(model.thresholds - scores[:, None])
    probabilities = np.diff(cumulative_probs, prepend=0, append=1)
    p_toxic = probabilities[:, model.grades > 0].sum(axis=1)
    return to_struct(
        grade=model.grades[(cumulative_probs < 0.5).sum(axis=1)].astype(np.int32),
        grade_probs=_to_list_array(probabilities),
        severity=(probabilities * model.grades).sum(axis=1),
        p_toxic=p_toxic,
        toxic=p_toxic > 0.5,
    )


def fit_toxicity_model(
    examples: DataFrame,
    text: str = "text",
    grade: str = "grade",
    texts_per_grade: int = TEXTS_PER_GRADE,
    split_top_grade: bool = False,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a model of integer grades (0 is non-toxic) on at most `texts_per_grade` distinct texts per grade.

    Sampled texts are reweighted to the original size of their grade. The model uses every feature significantly
    associated with higher grades. Words typical of non-toxic texts are excluded, so they cannot offset toxic ones.
    Rows with a null text or grade are ignored. With no training rows, the model predicts every text as non-toxic.

    For binary labels, `split_top_grade` adds a severity level: texts in the top grade whose density of toxic
    words is above that grade's median move up one grade.
    """
    labelled = examples.select(
        col(text).alias("text"), col(grade).cast("int").alias("label")
    )
    sample = sample_by_label(labelled, texts_per_grade, seed)
    if len(sample.sizes) < 2:
        empty_params = {
            "features": np.zeros(0, int),
            "weights": np.zeros(0),
            "thresholds": np.zeros(0),
        }
        return ToxicityModel(
            text=text, grades=np.array([*sample.sizes] or [0]), **empty_params
        )
    features, log_ratios = _select_features(sample)
    encoded = apply_text_udf(
        partial(_encode_sparse_features, features, log_ratios),
        "entries binary, density double",
        "text",
    )
    sample = sample._replace(
        rows=checkpoint(
            with_struct_fields(repartition_if_small(sample.rows), encoded).drop("text")
        )
    )
    if split_top_grade:
        sample = _with_top_grade_split(sample)
    # Features with larger log-odds ratios are expected to have larger weights, so regularise them less.
    weights, thresholds = _fit_ordinal_regression(
        sample, penalties=4 / (log_ratios**2 + 1e-3)
    )
    grades = np.array([*sample.sizes])
    return ToxicityModel(
        text=text,
        grades=grades,
        features=features,
        weights=weights,
        thresholds=thresholds,
    )


def _extract_feature_indices(texts: pa.Array) -> pa.ListArray:
    rows = extract_text_features(texts)
    return pa.ListArray.from_arrays(
        rows.offsets.astype(np.int32), rows.indices.astype(np.int32)
    )


def _select_features(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly associated with higher grades (G-test), and their smoothed log-odds ratios."""
    min_grade = min(sample.sizes)
    pos_rate = 1 - sample.sizes[min_grade] / sum(sample.sizes.values())
    feature_col = explode(
        apply_text_udf(_extract_feature_indices, "array<int>", "text", _SLICE_BYTES)
    ).alias("feature")
    occurrences = repartition_if_small(sample.rows).select(feature_col, "label")
    counts = occurrences.groupBy("feature").agg(
        count_if(col("label") > min_grade).alias("raised"),
        count_if(col("label") == min_grade).alias("plain"),
    )
    n_pos, n_neg = col("raised"), col("plain")

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / ((n_pos + n_neg) * expected_rate))
        ).otherwise(0.0)

    g_statistic = g_test_term(n_pos, pos_rate) + g_test_term(n_neg, 1 - pos_rate)
    log_ratio = log((n_pos / pos_rate + 1) / (n_neg / (1 - pos_rate) + 1))
    significant = counts.filter((g_statistic > _G_TEST_THRESHOLD) & (log_ratio > 0))
    selected = sorted(significant.select("feature", log_ratio).collect())
    return np.array([row[0] for row in selected], np.int64), np.array(
        [row[1] for row in selected]
    )


def _encode_sparse_features(
    features: np.ndarray, log_ratios: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    rows = extract_text_features(texts, features)
    entries = np.empty(len(rows.indices), _SPARSE_ENTRY_DTYPE)
    entries["index"], entries["value"] = rows.indices, rows.values
    packed = from_bytes(
        entries.view(np.uint8), rows.offsets * _SPARSE_ENTRY_DTYPE.itemsize, pa.binary()
    )
    density = segment_sums(rows.values**2 * log_ratios[rows.indices] ** 2, rows.offsets)
    return to_struct(entries=packed, density=density)


def _with_top_grade_split(sample: Sample) -> Sample:
    top_grade = max(sample.sizes)
    is_top = col("label") == top_grade
    is_severe = is_top & (
        col("density") > sample.rows.filter(is_top).agg(median("density")).first()[0]
    )
    if not (n_severe := sample.rows.filter(is_severe).count()):
        return sample
    return Sample(
        rows=sample.rows.withColumn("label", col("label") + is_severe.cast("int")),
        sizes=sample.sizes
        | {top_grade: sample.sizes[top_grade] - n_severe, top_grade + 1: n_severe},
        weights=sample.weights | {top_grade + 1: sample.weights[top_grade]},
    )


def _fit_ordinal_regression(
    sample: Sample, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the concave penalised log-likelihood. Each pass aggregates a gradient and curvature per feature."""
    n_features = len(penalties)
    grades = np.array([*sample.sizes])
    row_weights = np.array([sample.weights[grade] for grade in grades])
    grade_totals = row_weights * [*sample.sizes.values()]
    l2_penalties = np.append(penalties, np.full(len(grades) - 1, 1e-6))
    rows = sample.rows.select("entries", "label").repartition(
        math.ceil(sum(sample.sizes.values()) / BLOCK_ROWS / 2)
    )
    with RowBlocks.kept(rows) as blocks:

        def objective(point: np.ndarray) -> tuple:
            if np.any(np.diff(point[n_features:]) <= 0):
                return math.inf, None, None
            row_terms = blocks.sum(_row_loss_terms, grades, row_weights, point)
            penalty_terms = (
                l2_penalties @ point**2 / 2,
                l2_penalties * point,
                l2_penalties,
            )
            return tuple(
                map(
                    sum,
                    zip(
                        row_terms,
                        _threshold_gap_terms(point, n_features, grade_totals),
                        penalty_terms,
                    ),
                )
            )

        cum_totals = np.cumsum(grade_totals)[:-1]
        point = _minimise(
            objective,
            np.append(
                np.zeros(n_features),
                np.log(cum_totals / (grade_totals.sum() - cum_totals)),
            ),
        )
    return point[:n_features], point[n_features:]


def _minimise(objective: Callable, point: np.ndarray) -> np.ndarray:
    """Run L-BFGS, preconditioned by the Hessian diagonal so that rare and common features converge at similar rates."""
    loss, gradient, curvature = objective(point)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    direction, step_size = -gradient / curvature, 1.0
    for _ in bounded_iterations(5000, "the toxicity model"):
        expected_decrease = -gradient @ direction
        if expected_decrease <= _TOLERANCE * loss:
            break
        new_loss, new_gradient, curvature = objective(point + step_size * direction)
        if not new_loss <= loss - 1e-4 * step_size * expected_decrease:
            step_size /= 2
            continue
        if direction @ (delta_grad := new_gradient - gradient) > 0:
            history.append((step_size * direction, delta_grad))
        point = point + step_size * direction
        loss = new_loss
        gradient = new_gradient
        direction = _lbfgs_step(gradient, curvature, history)
        step_size = 1.0
    return point


def _lbfgs_step(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Approximate the Newton step from past parameter and gradient updates using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    direction /= curvature
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ (delta_grad / curvature))
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _row_loss_terms(
    grades: np.ndarray, row_weights: np.ndarray, point: np.ndarray, block: Block
) -> tuple:
    """Compute the loss, gradient and Hessian diagonal for a block of rows.

    With u and l the upper and lower thresholds minus the score, a row's likelihood sigmoid(u) - sigmoid(l) equals
    sigmoid(u) * sigmoid(-l) * (1 - exp(l - u)). This function handles the first two factors, and
    `_threshold_gap_terms` handles the third.
    """
    n_features = len(point) - len(grades) + 1
    levels = np.searchsorted(grades, block["label"])
    entries = np.frombuffer(b"".join(block["entries"]), _SPARSE_ENTRY_DTYPE)
    indices = entries["index"].astype(np.intp)
    values = entries["value"].astype(np.float64)
    row_sizes = (
        np.fromiter(map(len, block["entries"]), np.intp) // _SPARSE_ENTRY_DTYPE.itemsize
    )
    scores = segment_sums(values * point[indices], np.append(0, np.cumsum(row_sizes)))
    bounds = np.concatenate([[-np.inf], point[n_features:], [np.inf]])
    weights = row_weights[levels]
    margins = np.array([bounds[levels + 1] - scores, scores - bounds[levels]])
    residuals = _sigmoid(-margins)
    slopes = weights * residuals
    curvatures = weights * residuals * (1 - residuals)

    def sum_by_parameter(
        inputs: np.ndarray, upper: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        by_threshold = (
            np.bincount(levels, upper, len(grades))[:-1]
            + np.bincount(levels, lower, len(grades))[1:]
        )
        return np.append(
            np.bincount(
                indices, inputs * np.repeat(upper + lower, row_sizes), n_features
            ),
            by_threshold,
        )

    loss = weights @ np.logaddexp(0, -margins).sum(axis=0)
    return (
        loss,
        sum_by_parameter(-values, -slopes[0], slopes[1]),
        sum_by_parameter(values**2, *curvatures),
    )


def _threshold_gap_terms(
    point: np.ndarray, n_features: int, grade_totals: np.ndarray
) -> tuple:
    """Compute the loss, gradient and Hessian diagonal for the threshold gaps. These terms keep thresholds ordered."""
    diff_matrix = np.diff(
        np.eye(len(point) - n_features, len(point), n_features), axis=0
    )
    gaps = diff_matrix @ point
    inner_totals = grade_totals[1:-1]
    slopes = np.exp(-gaps) / -np.expm1(-gaps)
    curvature = (inner_totals * slopes * (1 + slopes)) @ diff_matrix**2
    return (
        -inner_totals @ np.log(-np.expm1(-gaps)),
        -(inner_totals * slopes) @ diff_matrix,
        curvature,
    )
