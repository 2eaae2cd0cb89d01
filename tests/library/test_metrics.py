import numpy as np
import pytest

from fitloom.operators import metrics
from fitloom.operators.voting import aggregate_votes


def test_rmsle_clips_negative_predictions(table):
    df = table(
        "actual double, predicted double",
        [(0.0, -2.0), (1.0, 3.0), (3.0, 3.0), (-0.5, 1.0)],
    )
    assert metrics.regression_errors(
        df, "actual", "predicted"
    ).first().rmsle == pytest.approx(0.400189, abs=1e-6)


def test_scores_include_classes_missing_from_predictions_or_labels(table):
    df = table("actual int, predicted int", [(0, 0), (0, 0), (0, 2), (1, 0)])
    macro_scores = metrics.classification_scores(df, "actual", "predicted").first()
    assert tuple(macro_scores) == pytest.approx((4, 0.5, 0.75, 2 / 9, 2 / 9, 2 / 9))
    assert metrics.classification_scores(
        df, "actual", "predicted", positive_class=7
    ).first()[3:] == (0, 0, 0)


def test_confusion_matrix_includes_zero_count_cells(table):
    df = table("actual int, predicted int", [(0, 0), (0, 1)])
    assert sorted(
        map(tuple, metrics.confusion_matrix(df, "actual", "predicted", 2).collect())
    ) == [
        (0, 0, 1, 0.5, 0.0),
        (0, 1, 1, 0.5, 0.5),
        (1, 0, 0, None, None),
        (1, 1, 0, None, 0.0),
    ]


def test_high_confidence_minority_wins_soft_vote_but_not_hard_vote(table):
    scores = [("split", [0.0, 0.1]), ("split", [0.0, 0.1]), ("split", [2000.0, 0.0])]
    scores += [("tie", [0.0, 1.0]), ("tie", [1.0, 0.0])]
    votes = aggregate_votes(
        table("case string, scores array<double>", scores), "scores", 2, ["case"]
    ).collect()
    assert {row.case: (row.hard_vote, row.soft_vote) for row in votes} == {
        "split": (1, 0),
        "tie": (0, 0),
    }
