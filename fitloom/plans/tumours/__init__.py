"""Exploratory analysis, clustering and diagnostic classification of tumour cell measurements."""

from fitloom.plans.tumours.diagnosis import (
    bagged_trees,
    decision_tree_rules,
    tumour_decision_boundary,
    tumour_diagnosis_vote,
    tumour_random_search,
)
from fitloom.plans.tumours.exploration import (
    rbf_features,
    tumour_cluster_sweep,
    tumour_pair_density,
)

__all__ = [
    "bagged_trees",
    "decision_tree_rules",
    "rbf_features",
    "tumour_cluster_sweep",
    "tumour_decision_boundary",
    "tumour_diagnosis_vote",
    "tumour_pair_density",
    "tumour_random_search",
]
