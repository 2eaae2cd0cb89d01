"""Handwritten digit images: classification, clustering, search and density estimation."""

from fitloom.plans.images.digits import image_vector_source, pixel_stats
from fitloom.plans.images.networks import (
    digit_network,
    image_dropout_uncertainty,
    image_transfer_learning,
)

__all__ = [
    "digit_network",
    "image_dropout_uncertainty",
    "image_transfer_learning",
    "image_vector_source",
    "pixel_stats",
]
