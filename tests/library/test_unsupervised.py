import numpy as np
import pytest
from fitloom.ml.silhouette import compute_silhouette_scores
from tests.comparison import pairwise_distances, exact_silhouette, values

POINTS_SCHEMA = "id bigint, features array<double>"
LABELLED_SCHEMA = "id bigint, features array<float>, label int, fold int"
CENTRES = np.array([[0.0, 0.0], [6.0, 0.0], [12.0, 9.0]])


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(11)
    return np.repeat(CENTRES, [1500, 1000, 500], axis=0) + rng.normal(
        size=(3000, 2)
    ) @ [[1.0, 0.5], [0.0, 0.5]]


def test_sampled_silhouette_approximates_exact_score_with_outliers(table, blobs):
    points = np.vstack([blobs, [[-500.0, 0.0], [0.0, -900.0]]])
    (estimate,) = compute_silhouette_scores(
        table(POINTS_SCHEMA, enumerate(points)),
        "features",
        ["id"],
        [CENTRES],
        sample_size=300,
    )
    assert estimate == pytest.approx(
        exact_silhouette(points, pairwise_distances(points, CENTRES).argmin(axis=1)),
        abs=0.02,
    )
