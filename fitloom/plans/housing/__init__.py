"""Census district house values: exploratory analysis, preprocessing, model selection and evaluation."""

from fitloom.plans.housing.models import (
    housing_kernel_regression,
    housing_model_comparison,
    housing_overfitting_curves,
    housing_ratio_search,
    housing_value_model,
)
from fitloom.plans.housing.preparation import (
    hash_split,
    housing_prepared_features,
    housing_target_correlations,
    housing_value_map,
)

__all__ = [
    "hash_split",
    "housing_kernel_regression",
    "housing_model_comparison",
    "housing_overfitting_curves",
    "housing_prepared_features",
    "housing_ratio_search",
    "housing_target_correlations",
    "housing_value_map",
    "housing_value_model",
]
