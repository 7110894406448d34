"""Brute-force reference implementations of the statistics and models, written directly from their definitions."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd

from ballotlens.domain import FEATURES


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked (elected, defeated) pairs, ignoring other labels."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_logistic(features: np.ndarray, targets: np.ndarray, penalty: float = 1.0):
    """Fit L2-regularized logistic regression with Newton's method and return its probability function."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p1 = sigmoid(design @ weights)
        weights -= np.linalg.solve(
            design.T * (p1 * (1 - p1)) @ design + ridge,
            design.T @ (p1 - targets) + ridge @ weights,
        )
    return lambda rows: sigmoid(rows @ weights[:-1] + weights[-1])


def read_candidates(data_dir: str) -> pd.DataFrame:
    """Read the candidates sorted by id, with NaN for missing or non-finite feature values."""
    candidates = (
        pd.read_parquet(f"{data_dir}/candidates.parquet")
        .set_index("candidate_id")
        .sort_index()
    )
    features = candidates[list(FEATURES)].astype(float)
    return candidates.assign(**features.where(np.isfinite(features)))


def filter_training_rows(candidates: pd.DataFrame) -> pd.DataFrame:
    return candidates[
        (candidates.election_year == 2020) & candidates.eleito.isin([0, 1])
    ]


def filled(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return df[list(FEATURES)].fillna(train[list(FEATURES)].median())


def standardized(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    imputed_train = filled(train, train)
    return (filled(df, train) - imputed_train.mean()) / imputed_train.std(ddof=0).where(
        imputed_train.nunique() > 1, 1
    )


def forest_expected_value(
    nodes: list[dict], row, observed_features: frozenset[int]
) -> float:
    """Return the forest's expected probability given only the row's ``observed_features``."""
    nodes_by_id = {(node["tree_id"], node["node_no"]): node for node in nodes}

    def count_samples(tree_id: int, node_no: int) -> int:
        return (
            nodes_by_id[tree_id, node_no]["n_lost"]
            + nodes_by_id[tree_id, node_no]["n_won"]
        )

    def expected_value(tree_id: int, node_no: int) -> float:
        node = nodes_by_id[tree_id, node_no]
        if node["feature_idx"] < 0:
            return node["n_won"] / count_samples(tree_id, node_no)
        if node["feature_idx"] in observed_features:
            return expected_value(
                tree_id, 2 * node_no + int(row[node["feature_idx"]] > node["threshold"])
            )
        return sum(
            count_samples(tree_id, child) * expected_value(tree_id, child)
            for child in (2 * node_no, 2 * node_no + 1)
        ) / count_samples(tree_id, node_no)

    return float(
        np.mean(
            [
                expected_value(tree_id, node_no)
                for tree_id, node_no in nodes_by_id
                if node_no == 1
            ]
        )
    )


def shapley_values(nodes: list[dict], row) -> np.ndarray:
    """Compute exact Shapley values by enumerating every coalition of the features used in splits."""
    split_features = sorted({node["feature_idx"] for node in nodes} - {-1})
    coalitions = [
        frozenset(members)
        for size in range(len(split_features) + 1)
        for members in combinations(split_features, size)
    ]
    payoffs = {
        coalition: forest_expected_value(nodes, row, coalition)
        for coalition in coalitions
    }
    values = np.zeros(len(row))
    for feature in split_features:
        for coalition in coalitions:
            if feature not in coalition:
                values[feature] += (
                    (payoffs[coalition | {feature}] - payoffs[coalition])
                    / len(split_features)
                    / math.comb(len(split_features) - 1, len(coalition))
                )
    return values


def boosted_margins(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> np.ndarray:
    """Return the training margins of Newton-boosted trees fitted with exact greedy split finding."""
    margins = np.full(
        len(labels), math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )

    def sum_gradient_stats(mask: np.ndarray) -> tuple[float, float]:
        p1 = sigmoid(margins[mask])
        return (labels[mask] - p1).sum(), (p1 * (1 - p1)).sum() + 1

    def score_leaf(mask: np.ndarray) -> float:
        residual, hessian = sum_gradient_stats(mask)
        return residual**2 / hessian

    def fit_tree(mask: np.ndarray, remaining_depth: int) -> np.ndarray:
        if remaining_depth == 0:
            residual, hessian = sum_gradient_stats(mask)
            return mask * 0.1 * residual / hessian
        splits = [mask] + [
            mask & (column <= threshold)
            for column in features.T
            for threshold in np.unique(column)
        ]
        left = max(
            splits, key=lambda split: score_leaf(split) + score_leaf(mask & ~split)
        )
        return fit_tree(left, remaining_depth - 1) + fit_tree(
            mask & ~left, remaining_depth - 1
        )

    for _ in range(n_trees):
        margins += fit_tree(np.ones(len(labels), bool), depth)
    return margins


def forest_probabilities(nodes: list[dict], features: np.ndarray) -> np.ndarray:
    """Return the forest's predicted probability for each row of ``features``."""
    nodes_by_id = {(node["tree_id"], node["node_no"]): node for node in nodes}

    def predict_subtree(tree_id: int, node_no: int) -> np.ndarray:
        node = nodes_by_id[tree_id, node_no]
        if node["feature_idx"] < 0:
            return np.full(
                len(features), node["n_won"] / (node["n_lost"] + node["n_won"])
            )
        goes_left = features[:, node["feature_idx"]] <= node["threshold"]
        return np.where(
            goes_left,
            predict_subtree(tree_id, 2 * node_no),
            predict_subtree(tree_id, 2 * node_no + 1),
        )

    return np.mean(
        [
            predict_subtree(tree_id, node_no)
            for tree_id, node_no in nodes_by_id
            if node_no == 1
        ],
        axis=0,
    )


def kernel_svm_margins(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Return the training margins of an exact class-balanced RBF-kernel SVM, solving the dual with SMO."""
    kernel = np.exp(
        -((features[:, None] - features) ** 2).sum(axis=2)
        / (features.shape[1] * features.var())
    )
    signs = 2.0 * labels - 1
    costs = c * len(labels) / (2 * np.bincount(labels)[labels])
    lower = np.minimum(0, signs * costs)
    upper = np.maximum(0, signs * costs)
    dual = np.zeros(len(labels))
    while True:
        gradient = signs - kernel @ dual
        i = np.where(dual < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return kernel @ dual + (gradient[i] + gradient[j]) / 2
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            (gradient[i] - gradient[j]) / (2 - 2 * kernel[i, j]),
        )
        dual[i], dual[j] = dual[i] + step, dual[j] - step
