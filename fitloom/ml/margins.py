"""Fit many regularised linear models in shared passes over the data.

With MLlib, a search over hundreds of candidates, or 45 pairwise classifiers, would need one full fit per model. Here
each pass computes the loss and gradient of every model, and L-BFGS updates them together.

Early iterations need few rows to find a descent direction, so large tables are fitted on random samples of increasing
size (Byrd et al., 2012). Only the final iterations, which determine convergence, scan the full table.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np

from fitloom.functions.hashing import SEED
from fitloom.ml.blocks import Block, RowBlocks
from fitloom.ml.outcomes import bounded_iterations

Loss = Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray]]

TOLERANCE = 2e-4
MAX_PASSES = 1000
HINGE_SMOOTHING = 0.2

_TYPICAL_CURVATURE = 0.25
_LBFGS_HISTORY_SIZE = 20
_MIN_STEP_SIZE = 1e-6
_SUBSET_GROWTH_FACTOR = 4
_MARGIN_BUFFER = 1.0
_FEWEST_ROWS = 10_000
_FEWEST_ROWS_PER_INPUT = 50
_FEWEST_ROWS_PER_WEIGHT = 5


class ModelFamily(NamedTuple):
    """A group of models that share a design matrix.

    Each minimises cost * (sum of losses) + w' penalty w / 2. Intercepts are not penalised.
    `view` maps a block to the family's training examples, which may be a subset of its rows.
    """

    design: Callable[[np.ndarray], np.ndarray]
    loss: Loss
    penalty: np.ndarray
    costs: Sequence[float]
    view: Callable[[Block], Block] = dict


def hinge_loss(
    signs: np.ndarray, scores: np.ndarray, smoothing: float = HINGE_SMOOTHING
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed hinge loss and its derivative. Rows with sign 0 are ignored."""
    slack = signs * scores
    losses, grads = _smooth_relu(np.subtract(1, slack, out=slack), smoothing)
    losses *= np.abs(signs, out=slack)
    grads *= np.negative(signs, out=slack)
    return losses, grads


def logistic(signs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative. Rows with sign 0 are ignored."""
    # NumPy has SIMD implementations of these operations, but not of `logaddexp`.
    neg_margins = -signs * scores
    losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
    return losses * np.abs(signs), signs * np.expm1(-losses)


def epsilon_insensitive_loss(
    errors: np.ndarray, epsilon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed absolute error in excess of `epsilon`, and its derivative."""
    (over, over_grad), (under, under_grad) = _smooth_relu(
        errors - epsilon, 0.05
    ), _smooth_relu(-errors - epsilon, 0.05)
    return over + under, over_grad - under_grad


def _smooth_relu(x: np.ndarray, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Return max(0, x) and its derivative, smoothed within `smoothing` of zero to give it curvature (Chapelle, 2007).

    Overwrites `x`. It works in place because a search runs it for every row and model in every pass.
    """
    grads = x / (2 * smoothing)
    grads += 0.5
    losses = smoothing * np.clip(grads, 0, 1, out=grads)
    losses *= grads
    x -= smoothing
    losses += np.clip(x, 0, np.inf, out=x)
    return losses, grads


def fit_model_families(
    blocks: RowBlocks,
    families: Sequence[ModelFamily],
    max_passes: int = MAX_PASSES,
    tol: float = TOLERANCE,
) -> list[np.ndarray]:
    """Fit all models and return one matrix per family, with one row per model: its weights, then its intercept.

    A family is skipped in later passes once none of its models expects a relative improvement above `tol` in its
    full-data objective. `max_passes` is only a safety limit, and reaching it emits a `ConvergenceWarning`.
    """
    functions = [(family.view, family.design, family.loss) for family in families]
    count, grams = blocks.sum(_compute_gram_matrices, functions)
    # The intercept column is all ones, so its sum of squares is the row count of the family's view.
    view_counts = np.array([gram[-1, -1] for gram in grams])
    preconditioners = [
        _Preconditioner.of(family, gram / n, n)
        for family, gram, n in zip(families, grams, view_counts)
    ]
    max_dim = max(len(gram) for gram in grams)
    model_counts = [len(family.costs) for family in families]
    offsets = np.cumsum(model_counts)[:-1]
    family_ids = np.repeat(np.arange(len(families)), model_counts)

    def pad_and_stack(parts: Sequence[np.ndarray]) -> np.ndarray:
        return np.vstack(
            [np.pad(part, ((0, 0), (0, max_dim - part.shape[1]))) for part in parts]
        )

    def to_weights(points: np.ndarray) -> list[np.ndarray]:
        return [
            precond.weights(part)
            for precond, part in zip(preconditioners, np.split(points, offsets))
        ]

    penalty_diag = pad_and_stack([precond.stiffness for precond in preconditioners])

    def objective(
        subset: RowBlocks, size: float, points: np.ndarray, active: np.ndarray
    ) -> tuple:
        ids = np.unique(family_ids[active])
        weights = to_weights(points)
        sums = subset.sum(
            _compute_losses_and_gradients,
            [functions[i] for i in ids],
            [weights[i] for i in ids],
        )
        losses = np.zeros(len(points))
        grads = np.zeros_like(points)
        losses[active] = np.concatenate([loss for loss, _ in sums])
        grads[active] = pad_and_stack(
            [preconditioners[i].gradient(grad) for i, (_, grad) in zip(ids, sums)]
        )
        penalty_grads = penalty_diag * points
        counts = size * (view_counts / count)[family_ids]
        return (
            losses / counts + _rowwise_dot(penalty_grads, points) / 2,
            grads / counts[:, None] + penalty_grads,
        )

    state = _LbfgsState(np.zeros_like(penalty_diag), (), np.ones(len(penalty_diag)))
    # A subset small enough to overfit gives no useful warm start.
    min_rows = max(
        _FEWEST_ROWS,
        _FEWEST_ROWS_PER_INPUT * max_dim,
        _FEWEST_ROWS_PER_WEIGHT * max_dim * max(model_counts),
    )
    with _iter_nested_subsets(blocks, count, min_rows) as subsets:
        smallest, smallest_size = subsets[0]
        for subset, size in subsets:
            if subset is not smallest:
                # Rows far beyond the margin have zero loss. If most rows are, converge on the remaining ones first.
                is_near = partial(
                    _near_margin_mask, functions, to_weights(state.points)
                )
                if (
                    0
                    < (
                        fraction := smallest.sum(_count_selected_rows, is_near)
                        / smallest_size
                    )
                    <= 1 / _SUBSET_GROWTH_FACTOR
                ):
                    with subset.subset(is_near, fraction) as near_rows:
                        state = _minimise_lbfgs(
                            partial(objective, near_rows, size),
                            state,
                            family_ids,
                            max_passes,
                            tol,
                        )
            # Tighten the tolerance on the first subset: it is the cheapest, and later steps reuse its curvature.
            tol_divisor = 10 if size == subsets[0][1] < count else 1
            state = _minimise_lbfgs(
                partial(objective, subset, size),
                state,
                family_ids,
                max_passes,
                tol / tol_divisor,
            )
    return to_weights(state.points)


@contextmanager
def _iter_nested_subsets(
    blocks: RowBlocks, count: int, fewest: int
) -> Iterator[list[tuple[RowBlocks, float]]]:
    """Yield a list of nested random subsets and their expected sizes, ending with the full dataset.

    Each sampled subset has an expected size of at least `fewest` rows.
    """
    with ExitStack() as stack:
        subsets = [(blocks, count)]
        while (size := subsets[-1][1] / _SUBSET_GROWTH_FACTOR) >= fewest:
            sample = subsets[-1][0].subset(
                partial(_random_sample_mask, len(subsets)), 1 / _SUBSET_GROWTH_FACTOR
            )
            subsets.append((stack.enter_context(sample), size))
        yield subsets[::-1]


def _random_sample_mask(draw: int, block: Block, origin: tuple[int, int]) -> np.ndarray:
    return (
        np.random.default_rng([SEED, draw, *origin]).random(len(block["features"]))
        < 1 / _SUBSET_GROWTH_FACTOR
    )


def _near_margin_mask(
    functions: Sequence[tuple], weights: Sequence[np.ndarray], block: Block, *_: tuple
) -> np.ndarray:
    """Flag rows whose loss is nonzero under any model, or would be if their score shifted by `_MARGIN_BUFFER`."""
    mask = np.zeros(len(block["features"]), bool)
    for (view, design, loss), family_weights in zip(functions, weights):
        batch = view(block | {"row": np.arange(len(mask))})
        scores = linear_scores(design(batch["features"]), family_weights)
        mask[batch["row"]] |= (
            loss(batch, scores - _MARGIN_BUFFER)[0]
            + loss(batch, scores + _MARGIN_BUFFER)[0]
        ).any(axis=1)
    return mask


def _count_selected_rows(mark: Callable[[Block], np.ndarray], block: Block) -> int:
    return np.count_nonzero(mark(block))


class _LbfgsState(NamedTuple):
    """The current L-BFGS iterates and their curvature history."""

    points: np.ndarray
    history: Sequence[tuple]
    scale: np.ndarray


class _Preconditioner(NamedTuple):
    """A change of basis that roughly equalises the curvature of a family's objective to speed up convergence."""

    axes: np.ndarray
    scales: np.ndarray
    stiffness: np.ndarray

    @classmethod
    def of(cls, family: ModelFamily, gram: np.ndarray, count: int) -> _Preconditioner:
        # In this basis, the inputs' second moments and the penalty are both diagonal and sum to the identity.
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram + np.pad(family.penalty, (0, 1))
        )
        whitening = (
            eigenvectors
            * np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
            ** -0.5
        )
        data_term, rotation = np.linalg.eigh(whitening.T @ gram @ whitening)
        data_term = np.clip(data_term, 0, 1)
        penalty_term = (1 - data_term) / (count * np.asarray(family.costs)[:, None])
        curvature = _TYPICAL_CURVATURE * data_term + penalty_term
        return cls(whitening @ rotation, curvature**-0.5, penalty_term / curvature)

    def weights(self, points: np.ndarray) -> np.ndarray:
        return (points[:, : len(self.axes)] * self.scales) @ self.axes.T

    def gradient(self, weight_grads: np.ndarray) -> np.ndarray:
        return weight_grads @ self.axes * self.scales


def linear_scores(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one column of scores per model, given a weight matrix from `fit_model_families`."""
    return inputs @ weights[:, :-1].T.astype(inputs.dtype) + weights[:, -1]


def _compute_gram_matrices(
    functions: Sequence[tuple], block: Block
) -> tuple[int, tuple[np.ndarray, ...]]:
    design_matrices = (design(view(block)["features"]) for view, design, _ in functions)
    inputs = (
        np.hstack([matrix, np.ones((len(matrix), 1))]) for matrix in design_matrices
    )
    return len(block["features"]), tuple(matrix.T @ matrix for matrix in inputs)


def _compute_losses_and_gradients(
    functions: Sequence[tuple], weights: Sequence[np.ndarray], block: Block
) -> tuple:
    sums = []
    for (view, design, loss), family_weights in zip(functions, weights):
        batch = view(block)
        inputs = design(batch["features"])
        losses, grads = loss(batch, linear_scores(inputs, family_weights))
        sums.append(
            (
                losses.sum(axis=0),
                np.column_stack(
                    [grads.T.astype(inputs.dtype) @ inputs, grads.sum(axis=0)]
                ),
            )
        )
    return tuple(sums)


def _minimise_lbfgs(
    objective: Callable,
    state: _LbfgsState,
    groups: np.ndarray,
    max_passes: int,
    tol: float,
) -> _LbfgsState:
    """Run L-BFGS on independent convex problems, one per row, calling `objective` exactly once per step.

    There is no line search. A step with insufficient decrease is rejected, but its curvature information is kept,
    and later steps are capped at half its length until one of that length is accepted.
    """
    points = state.points
    history = deque(state.history, _LBFGS_HISTORY_SIZE)
    scale = state.scale
    values, grads = objective(points, np.ones(len(points), bool))
    max_norms = np.full(len(points), np.inf)
    # A warm start from a smaller subset uses a much tighter tolerance until a step is accepted on the current rows.
    tols = np.full(len(points), tol / 100 if history else tol)
    for _ in bounded_iterations(max_passes, "a linear or kernel model"):
        directions = -_apply_inverse_hessian(grads, history, scale)
        norms = np.linalg.norm(directions, axis=1)
        step_sizes = np.divide(
            max_norms, norms, out=np.ones_like(norms), where=norms > max_norms
        )
        steps = step_sizes[:, None] * directions
        expected_gain = -_rowwise_dot(grads, steps)
        active = np.isin(
            groups,
            groups[
                (expected_gain > tols * step_sizes * values)
                & (step_sizes > _MIN_STEP_SIZE)
            ],
        )
        if not active.any():
            break
        steps[~active] = 0
        new_values, new_grads = objective(points + steps, active)
        grad_diffs = new_grads - grads
        curvature = _rowwise_dot(steps, grad_diffs)
        valid = curvature > 1e-18
        _update_history(
            history,
            (
                steps,
                grad_diffs,
                np.divide(1, curvature, out=np.zeros_like(curvature), where=valid),
            ),
            active,
        )
        scale = np.minimum(
            np.divide(
                curvature,
                _rowwise_dot(grad_diffs, grad_diffs),
                out=scale.copy(),
                where=valid,
            ),
            4 * scale,
        )
        accepted = active & (new_values <= values - 1e-4 * expected_gain)
        points, tols[accepted] = points + accepted[:, None] * steps, tol
        values = np.where(accepted, new_values, values)
        grads = np.where(accepted[:, None], new_grads, grads)
        step_norms = step_sizes * norms
        max_norms = np.select(
            [accepted, active],
            [np.maximum(max_norms, 2 * step_norms), step_norms / 2],
            0,
        )
    return _LbfgsState(points, history, scale)


def _update_history(history: deque, entry: tuple, active: np.ndarray) -> None:
    """Append `entry` for the active problems. Inactive ones keep their full history for reuse on larger subsets."""
    if active.all():
        history.append(entry)
        return
    old_entries = [tuple(map(np.zeros_like, entry)), *history][-_LBFGS_HISTORY_SIZE:]
    history.append(entry)
    for i, old_entry in enumerate(old_entries):
        history[i] = tuple(
            map(
                np.where,
                (active[:, None], active[:, None], active),
                history[i],
                old_entry,
            )
        )


def _apply_inverse_hessian(
    grads: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    result, alphas = grads.copy(), []
    for step, grad_diff, rho in reversed(history):
        alphas.append(rho * _rowwise_dot(step, result))
        result -= alphas[-1][:, None] * grad_diff
    result *= scale[:, None]
    for (step, grad_diff, rho), alpha in zip(history, reversed(alphas)):
        result += (alpha - rho * _rowwise_dot(grad_diff, result))[:, None] * step
    return result


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
