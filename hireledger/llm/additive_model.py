"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookups: one table per feature, indexed by bin, and one for each of a few feature pairs
(Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013). The tables are learnt by cyclic
boosting: each round updates every table in turn with a shallow tree fitted to the residuals and scaled by the
learning rate. Each bag holds out a different validation fold for early stopping, and the bags' tables are averaged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 128
# Pair tables use bins that are this many times wider.
_PAIR_COARSENING = 8
_NUM_BAGS = 5
_LEARNING_RATE = 0.04
_MAX_ROUNDS = 300
_EARLY_STOPPING_ROUNDS = 8
_MIN_IMPROVEMENT = 1e-4
_L2_REGULARIZATION = 1.0
# Minimum gain for a split, as a chi-square statistic, to avoid overfitting to label noise.
_MIN_SPLIT_GAIN = 2.0
_MIN_PAIR_SPLIT_GAIN = 18.0
# Negative and positive pseudo-counts for the intercept. With no training data, the model favours class 1 (keep).
_PRIOR_COUNTS = (0.5, 1.5)

Term = tuple[int, ...]


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // _PAIR_COARSENING,) * 2


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into a term's flattened lookup table."""
    return (
        bins[term[0]]
        if len(term) == 1
        else np.ravel_multi_index(
            bins[list(term)] // _PAIR_COARSENING, _term_shape(term)
        )
    )


def _bin_features(edges: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges per feature and a flattened lookup table per term, keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        bins = _bin_features(self.edges, features)
        return _chance(
            self.intercept
            + sum(
                table[_cell_indices(bins, term)] for term, table in self.tables.items()
            )
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of the widest nearby gap to keep clusters separate."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    chunks = np.array_split(np.arange(len(gaps)), BINS - 1)
    widest = np.array(
        [chunk[gaps[chunk].argmax()] for chunk in chunks if len(chunk)], int
    )
    return sorted_values[widest] + gaps[widest] / 2


def _find_best_split(sums: np.ndarray) -> tuple[float, int]:
    """Return the best split's gain and index from per-bin gradient and Hessian sums, or zeros if none qualifies."""
    left = np.cumsum(sums, axis=1)
    right = left[:, -1:] - left
    scores = left[0] ** 2 / (left[1] + _L2_REGULARIZATION) + right[0] ** 2 / (
        right[1] + _L2_REGULARIZATION
    )
    split = int(scores.argmax())
    gain = scores[split] - scores[-1]
    return (gain, split + 1) if gain >= _MIN_SPLIT_GAIN else (0.0, 0)


def _compute_leaf_values(sums: np.ndarray, *splits: int) -> np.ndarray:
    """Return the Newton step of each bin's leaf."""
    starts = sorted({0, *splits})
    gradients, hessians = np.add.reduceat(sums, starts, axis=1)
    return np.repeat(
        gradients / (hessians + _L2_REGULARIZATION), np.diff([*starts, sums.shape[1]])
    )


def _fit_feature_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with up to three leaves and return its value for each bin."""
    _, split = _find_best_split(sums)
    if not split:
        return _compute_leaf_values(sums)
    (left_gain, left_split), (right_gain, right_split) = _find_best_split(
        sums[:, :split]
    ), _find_best_split(sums[:, split:])
    return _compute_leaf_values(
        sums, split, left_split if left_gain >= right_gain else split + right_split
    )


def _find_best_pair_split(sums: np.ndarray) -> tuple[float, int, int]:
    """Return the gain, row and column of the best four-quadrant split of a feature pair's histogram."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    scores = sum(
        gradient**2 / (hessian + _L2_REGULARIZATION) for gradient, hessian in quadrants
    )
    row, column = np.unravel_index(scores.argmax(), scores.shape)
    return scores[row, column] - scores[-1, -1], row + 1, column + 1


def _fit_pair_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a four-leaf tree and return its value for each cell, or zeros if the gain is below the minimum."""
    gain, row, column = _find_best_pair_split(sums)
    step = np.zeros(sums.shape[1:])
    if gain >= _MIN_PAIR_SPLIT_GAIN:
        for rows in (slice(row), slice(row, None)):
            step[rows] = _compute_leaf_values(
                sums[:, rows].sum(axis=1), column % sums.shape[2]
            )
    return step.ravel()


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the gradient and negative Hessian of the log-likelihood per cell."""
    shape = _term_shape(term)
    derivatives = (labels - probs, probs * (1 - probs))
    return np.array(
        [
            np.bincount(cells, weights, shape[0] ** len(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _boost(
    cells: dict[Term, np.ndarray],
    labels: np.ndarray,
    log_odds: np.ndarray,
    val_mask: np.ndarray,
) -> dict[Term, np.ndarray]:
    """Boost the terms cyclically until validation loss stops improving, and return the tables from the best round."""
    best_tables = tables = {term: np.zeros(_term_shape(term)).ravel() for term in cells}
    train_val_cells = {
        term: (indices[~val_mask], indices[val_mask]) for term, indices in cells.items()
    }
    train_labels = labels[~val_mask]
    train_log_odds = log_odds[~val_mask]
    val_log_odds = log_odds[val_mask]
    signs = 1 - 2 * labels[val_mask]
    best_loss = np.logaddexp(0, signs * val_log_odds).mean()
    best_round = 0
    for round_number in range(1, _MAX_ROUNDS + 1):
        tables = dict(tables)
        for term, (train_cells, val_cells) in train_val_cells.items():
            fit_tree = _fit_feature_tree if len(term) == 1 else _fit_pair_tree
            step = _LEARNING_RATE * fit_tree(
                _build_gradient_histogram(
                    term, train_cells, train_labels, _chance(train_log_odds)
                )
            )
            tables[term] = tables[term] + step
            train_log_odds += step[train_cells]
            val_log_odds += step[val_cells]
        if (
            loss := np.logaddexp(0, signs * val_log_odds).mean()
        ) < best_loss - _MIN_IMPROVEMENT:
            best_tables = tables
            best_loss = loss
            best_round = round_number
        elif round_number - best_round >= _EARLY_STOPPING_ROUNDS:
            break
    return best_tables


def _fit_terms(
    terms: Sequence[Term], bins: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> dict[Term, np.ndarray]:
    cells = {term: _cell_indices(bins, term) for term in terms}
    # Stratify the folds by label so that every bag holds out its share of the minority class.
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_BAGS
    bags = [
        _boost(cells, labels, log_odds, folds == fold)
        for fold in range(min(_NUM_BAGS, len(labels)))
    ]
    return {
        term: sum(
            (bag[term] / len(bags) for bag in bags), np.zeros(_term_shape(term)).ravel()
        )
        for term in terms
    }


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, max_pairs: int = 8
) -> AdditiveModel:
    """Fit the main effects, then the ``max_pairs`` pairwise interactions that best explain the residuals."""
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(edges, features)
    negatives = _PRIOR_COUNTS[0] + (labels == 0).sum()
    positives = _PRIOR_COUNTS[1] + (labels == 1).sum()
    intercept = float(np.log(positives / negatives))
    log_odds = np.full(len(labels), intercept)
    tables = _fit_terms(
        [(feature,) for feature in range(len(edges))], bins, labels, log_odds
    )

    log_odds += sum(table[_cell_indices(bins, term)] for term, table in tables.items())
    probs = _chance(log_odds)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_find_best_pair_split(
            _build_gradient_histogram(pair, _cell_indices(bins, pair), labels, probs)
        )[0],
    )
    return AdditiveModel(
        intercept,
        edges,
        tables | _fit_terms(ranked_pairs[:max_pairs], bins, labels, log_odds),
    )
