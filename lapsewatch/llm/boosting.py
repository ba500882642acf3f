"""Gradient-boosted trees for a yes-or-no label, fitted on a bounded sample and applied inside tasks.

The trees are oblivious: every node of a level asks the same question. A row's answers are then the bits
of its leaf's number, which makes a model a few small arrays and scoring a few array operations.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``thresholds`` have a row per tree and a column per level; ``leaves`` one per leaf."""

    prior_logit: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """What each tree adds to each row's logit."""
        leaf = (rows[:, self.features] > self.thresholds) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self.prior_logit + self.votes(rows).sum(axis=1)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.25,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Newton boosting of the logistic loss. Without rows of both classes, the model is just their prior."""
    prior_logit = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    trees = trees if 0 < labels.sum() < len(labels) else 0
    questions = np.zeros((trees, depth), int), np.zeros((trees, depth))
    model = BoostedTrees(prior_logit, *questions, leaves=np.zeros((trees, 2**depth)))
    cuts = [_candidate_thresholds(column) for column in rows.T] if trees else []
    bins = [
        np.searchsorted(column_cuts, column)
        for column_cuts, column in zip(cuts, rows.T)
    ]

    logits = np.full(len(labels), prior_logit)
    for tree in range(trees):
        chances = sigmoid(logits)
        slopes, curvatures, leaf = (
            labels - chances,
            chances * (1 - chances),
            np.zeros(len(labels), int),
        )
        for level in range(depth):
            gains = np.array(
                [
                    _split_gains(
                        leaf * _BINS + column, 2**level, slopes, curvatures, ridge
                    )
                    for column in bins
                ]
            )
            feature, cut = np.unravel_index(gains.argmax(), gains.shape)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                cuts[feature][cut],
            )
            leaf += (bins[feature] > cut) << level
        steps = np.bincount(leaf, slopes, 2**depth) / (
            np.bincount(leaf, curvatures, 2**depth) + ridge
        )
        model.leaves[tree] = rate * steps
        logits += model.leaves[tree][leaf]
    return model


def select_tree_count(
    rows: np.ndarray, labels: np.ndarray, most: int = 60, folds: int = 4
) -> int:
    """How many trees give the least loss in cross-validation. More would learn the unexplained labels by heart."""
    losses = np.zeros(most)
    for fold in range(folds):
        held_out = np.arange(len(labels)) % folds == fold
        model = fit_boosted_trees(rows[~held_out], labels[~held_out], most)
        logits = model.prior_logit + model.votes(rows[held_out]).cumsum(axis=1)
        losses[: len(model.leaves)] += np.logaddexp(
            0, np.where(labels[held_out, None], -logits, logits)
        ).sum(axis=0)
    return most - int(losses[::-1].argmin())


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Thresholds halfway between neighbouring values: half of them evenly spread, half in the widest gaps."""
    values = np.unique(column)
    if len(values) == 1:
        return np.repeat(values, _BINS - 1)
    spread = np.linspace(0, len(values) - 2, _BINS // 2).round().astype(int)
    widest = np.resize(np.argsort(-np.diff(values), kind="stable"), _BINS // 2 - 1)
    gaps = np.sort(np.concatenate([spread, widest]))
    return (values[gaps] + values[gaps + 1]) / 2


def _split_gains(
    cells: np.ndarray,
    nodes: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """For each threshold of one feature, how much splitting every node there lowers the loss."""
    slope, curvature = (
        np.bincount(cells, values, nodes * _BINS).reshape(nodes, _BINS).cumsum(axis=1)
        for values in (slopes, curvatures)
    )
    left = slope**2 / (curvature + ridge)
    right = (slope[:, -1:] - slope) ** 2 / (curvature[:, -1:] - curvature + ridge)
    return (left + right).sum(axis=0)[:-1]


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and shift that turn a model's logits on held-out rows into honest odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    line = np.zeros(2)
    for _ in range(30):
        chances = sigmoid(design @ line)
        curvature = (design.T * chances * (1 - chances)) @ design + 1e-6 * np.eye(2)
        line += np.linalg.solve(curvature, design.T @ (targets - chances))
    return float(line[0]), float(line[1])
