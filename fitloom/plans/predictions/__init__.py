"""Model evaluation jobs based on the prediction log."""

from fitloom.plans.predictions.classes import (
    classification_scores,
    confusion_matrix,
    ensemble_votes,
    error_examples,
    score_probabilities,
)
from fitloom.plans.predictions.running import (
    regression_errors,
    stream_running_huber,
    stream_running_precision,
)
from fitloom.plans.predictions.thresholds import (
    calibrate_scores,
    precision_recall_curve,
    roc_auc,
    roc_curve,
)

__all__ = [
    "calibrate_scores",
    "classification_scores",
    "confusion_matrix",
    "ensemble_votes",
    "error_examples",
    "precision_recall_curve",
    "regression_errors",
    "roc_auc",
    "roc_curve",
    "score_probabilities",
    "stream_running_huber",
    "stream_running_precision",
]
