"""Brute-force reference implementations for computations that have no reference SQL query."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from cartilha.domain import LITERACY_SPEC
from tests.support import stated


def feature_table(source):
    return stated("build_feature_table", source).to_pandas()


def design(features, scaled, extra_numeric=()):
    """Build a design matrix with named columns for all rows, fitting preprocessing on 2023."""
    train_mask = features.ano == 2023
    columns = {}
    for name in (*LITERACY_SPEC.numeric, *extra_numeric):
        values = features[name].astype(float)
        if values[train_mask].notna().any():
            values = values.fillna(values[train_mask].median())
            std = (
                values[train_mask].std(ddof=0)
                if values[train_mask].nunique() > 1
                else 1
            )
            columns[name] = (
                (values - values[train_mask].mean()) / std if scaled else values
            )
    for name in LITERACY_SPEC.categorical:
        train_values = features[name][train_mask]
        for value in sorted(train_values.dropna().unique()):
            columns[f"{name}_{value}"] = features[name] == value
        if train_values.isna().any():
            columns[f"{name}_None"] = features[name].isna()
    return pd.DataFrame(columns).astype(float)


def fit_predict_logistic(matrix, labels, train_mask):
    """Fit L2-regularised logistic regression and return probabilities for all rows.

    Uses Newton's method to minimise the summed log-loss plus half the sum of squared coefficients.
    """
    matrix = np.column_stack([matrix, np.ones(len(matrix))])
    x = matrix[train_mask]
    y = np.asarray(labels, dtype=float)[train_mask]
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta
        )
    # Deduplicate first: a matrix product may round identical rows differently and break ties.
    unique_rows, inverse_indices = np.unique(matrix, axis=0, return_inverse=True)
    return 1 / (1 + np.exp(-unique_rows @ beta))[inverse_indices.ravel()]


def compute_logistic_scores(source, year=2024):
    """Return a year's feature rows with ``prob_alfabetizado`` from the optimal logistic model."""
    features = feature_table(source)
    scores = fit_predict_logistic(
        design(features, scaled=True),
        features.alfabetizado,
        (features.ano == 2023).to_numpy(),
    )
    return features.assign(prob_alfabetizado=scores)[features.ano == year]


def roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def shapley_values(value_fn, num_players):
    """Compute exact Shapley values for ``value_fn`` by enumerating all coalitions."""
    values = []
    for player in range(num_players):
        others = [other for other in range(num_players) if other != player]
        values.append(
            sum(
                (value_fn({player, *coalition}) - value_fn(set(coalition)))
                / (num_players * math.comb(num_players - 1, size))
                for size in range(num_players)
                for coalition in combinations(others, size)
            )
        )
    return values


def standardised_profiles(source):
    """Return the municipal profiles indexed by ID and their standardised feature vectors."""
    profiles = stated("municipal_profile", source).to_pandas().set_index("id_municipio")
    features = profiles.drop(columns="regiao")
    imputed = features.fillna(features.median()).loc[:, features.nunique() > 1]
    return profiles, (imputed - imputed.mean()) / imputed.std(ddof=0)


def silhouette_scores(points, labels, among=slice(None)):
    points, labels = np.asarray(points), np.asarray(labels)
    scores = []
    for point, label in zip(points[among], labels[among], strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        num_other_members = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_other_members, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if num_other_members and max(a, b) else 0.0)
    return np.array(scores)


def min_kmeans_inertia(points, k, n_init=200):
    """Return the lowest inertia across ``n_init`` random starts of Lloyd's algorithm."""
    points, rng, best_inertia = np.asarray(points), np.random.default_rng(0), math.inf
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia
