"""Powerlifting results: ingestion, cleaning, splitting, deadlift regression and equipment classification."""

from fitloom.plans.lifting.ingest import lift_archive_ingest
from fitloom.plans.lifting.lines import (
    early_stopping_descent,
    gradient_descent_trace,
    learning_curve,
    minibatch_descent,
    polynomial_regression,
    regularized_regression,
)
from fitloom.plans.lifting.models import (
    deadlift_from_body,
    deadlift_prediction,
    deadlift_tree_regularisation,
    equipment_decision_surface,
    equipment_vote_comparison,
    polynomial_classifier_search,
    softmax_regression,
)
from fitloom.plans.lifting.results import (
    kfold_assign,
    lift_clean_encode,
    lift_histograms,
    repeat_and_batch,
    shuffle_three_way_split,
)

__all__ = [
    "deadlift_from_body",
    "deadlift_prediction",
    "deadlift_tree_regularisation",
    "early_stopping_descent",
    "equipment_decision_surface",
    "equipment_vote_comparison",
    "gradient_descent_trace",
    "kfold_assign",
    "learning_curve",
    "lift_archive_ingest",
    "lift_clean_encode",
    "lift_histograms",
    "minibatch_descent",
    "polynomial_classifier_search",
    "polynomial_regression",
    "regularized_regression",
    "repeat_and_batch",
    "shuffle_three_way_split",
    "softmax_regression",
]
