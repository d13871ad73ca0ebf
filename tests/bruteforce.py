"""Plain Python and NumPy reference implementations of the models and metrics.

These are independent of Spark and the library. The solvers run to convergence with no
iteration limit.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np


def draw(salt, key, seed=100):
    text = f"{salt}:{seed}:{'' if key is None else key}"
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def terms_of(url):
    return re.findall("[a-z0-9_]+", (url or "").lower())


def split_line(line):
    """Return a CSV line's fields and quoting status: ``sound``, ``unclosed`` or ``trailing``."""
    fields, state, pos = [""], "start", 0
    while pos < len(line):
        char = line[pos]
        if state == "quoted" and line.startswith('\\"', pos):
            fields[-1] += '"'
            pos += 1
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif state == "closed":
            return fields, "trailing"
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
        pos += 1
    return fields, "unclosed" if state == "quoted" else "sound"


def filter_valid_labels(rows):
    return [row for row in rows if row["label"] in (0, 1)]


def label_array(rows):
    return np.array([row["label"] for row in rows], dtype=float)


def undersample(rows, key):
    rate = sum(row["label"] == 1 for row in rows) / len(rows)
    return [
        row
        for row in filter_valid_labels(rows)
        if row["label"] or draw("sample", row[key]) < rate
    ]


def split(rows, key, seed=100):
    train = [row for row in rows if draw("split", row[key], seed) < 0.8]
    return train, [row for row in rows if draw("split", row[key], seed) >= 0.8]


@dataclass
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector):
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector, power=1):
        return np.bincount(
            self.columns, self.values**power * vector[self.rows], self.shape[1]
        )

    def means_and_deviations(self):
        n = self.shape[0]
        means = self.transposed_times(np.ones(n)) / n
        variances = (self.transposed_times(np.ones(n), power=2) - n * means**2) / (
            n - 1
        )
        return means, np.sqrt(np.where(variances > 1e-14, variances, 0))


class TfIdf:
    def __init__(self, rows, size=10_000, min_doc_freq=5):
        documents = [terms_of(row["url"]) for row in rows]
        counts = Counter(term for document in documents for term in document)
        self.doc_freq = Counter(
            term for document in documents for term in set(document)
        )
        eligible = [term for term in counts if self.doc_freq[term] >= min_doc_freq]
        self.terms = sorted(eligible, key=lambda term: (-counts[term], term))[:size]
        self.index = {term: i for i, term in enumerate(self.terms)}
        self.idf = np.log(
            [(len(rows) + 1) / (self.doc_freq[term] + 1) for term in self.terms]
        )

    def matrix(self, rows):
        entries = [
            (row_index, self.index[term], count)
            for row_index, row in enumerate(rows)
            for term, count in sorted(Counter(terms_of(row["url"])).items())
            if term in self.index
        ]
        row_indices, col_indices, counts = np.array(entries, dtype=int).reshape(-1, 3).T
        return SparseMatrix(
            row_indices,
            col_indices,
            counts * self.idf[col_indices],
            (len(rows), len(self.terms)),
        )


@dataclass
class Model:
    features: TfIdf
    coefficients: np.ndarray
    intercept: float

    def margins(self, rows):
        return self.features.matrix(rows).times(self.coefficients) + self.intercept

    def probabilities(self, rows):
        return sigmoid(self.margins(rows))


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins, labels):
    return np.logaddexp(0, margins) - labels * margins


def hinge_loss(margins, labels):
    return np.maximum(0, 1 - (2 * labels - 1) * margins)


def objective(model, rows, loss, reg_param=0.3, elastic_net=0.0):
    scaled = model.coefficients * model.features.matrix(rows).means_and_deviations()[1]
    penalty = (1 - elastic_net) / 2 * np.sum(scaled**2) + elastic_net * np.sum(
        np.abs(scaled)
    )
    return loss(model.margins(rows), label_array(rows)).mean() + reg_param * penalty


def _minimize(
    features, rows, loss_gradient, curvature, reg_param, elastic_net, tolerance
):
    """Run accelerated proximal gradient descent on centered, standardized features."""
    matrix = features.matrix(rows)
    means, stddevs = matrix.means_and_deviations()
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    def unscale(weights):
        coefficients = weights[:-1] * scale
        return coefficients, weights[-1] - means @ coefficients

    def compute_margins(weights):
        coefficients, intercept = unscale(weights)
        return matrix.times(coefficients) + intercept

    def backpropagate(margin_grads):
        centered = matrix.transposed_times(margin_grads) - means * margin_grads.sum()
        return np.append(centered * scale, margin_grads.sum()) / len(rows)

    eigenvector = np.random.default_rng(0).normal(size=len(scale) + 1)
    for _ in range(50):
        eigenvector = backpropagate(
            compute_margins(eigenvector / np.linalg.norm(eigenvector))
        )
    step = 1 / (1.1 * curvature * np.linalg.norm(eigenvector))

    weights = lookahead = np.zeros(len(scale) + 1)
    momentum_steps = 0
    while True:
        updated = lookahead - step * backpropagate(
            loss_gradient(compute_margins(lookahead))
        )
        thresholded = np.maximum(
            np.abs(updated[:-1]) - step * reg_param * elastic_net, 0
        )
        updated[:-1] = (
            np.sign(updated[:-1])
            * thresholded
            / (1 + step * reg_param * (1 - elastic_net))
        )
        if np.linalg.norm(updated - lookahead) < tolerance * step:
            return Model(features, *unscale(updated))
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def logistic_regression(features, rows, reg_param=0.3, elastic_net=0.0):
    labels = label_array(rows)

    def loss_gradient(margins):
        return sigmoid(margins) - labels

    return _minimize(features, rows, loss_gradient, 0.25, reg_param, elastic_net, 1e-9)


def linear_svm(features, rows, reg_param=0.3, smoothing=1e-3):
    """Fit a linear SVM by minimizing the hinge loss, smoothed over a width of ``smoothing``."""
    signs = 2 * label_array(rows) - 1

    def loss_gradient(margins):
        return -signs * np.clip((1 - signs * margins) / smoothing, 0, 1)

    return _minimize(features, rows, loss_gradient, 1 / smoothing, reg_param, 0.0, 1e-5)


def naive_bayes(features, rows):
    matrix = features.matrix(rows)
    labels = label_array(rows)
    log_thetas = []
    for label in (0, 1):
        smoothed = matrix.transposed_times(labels == label) + 1
        log_thetas.append(np.log(smoothed / smoothed.sum()))
    log_odds = math.log((labels.sum() + 1) / (len(rows) - labels.sum() + 1))
    return Model(features, log_thetas[1] - log_thetas[0], log_odds)


PENALTIES = [(reg, l1_ratio) for reg in (0.1, 0.3, 0.5) for l1_ratio in (0.0, 0.1, 0.2)]


def mean_fold_aucs(features, rows, key):
    folds = [int(5 * draw("fold", row[key])) for row in rows]
    aucs = []
    for held_out in range(5):
        train = [row for row, fold in zip(rows, folds, strict=True) if fold != held_out]
        test = [row for row, fold in zip(rows, folds, strict=True) if fold == held_out]
        models = [
            logistic_regression(features, train, *penalty) for penalty in PENALTIES
        ]
        aucs.append([auc(model.margins(test), label_array(test)) for model in models])
    return np.mean([row for row in aucs if None not in row], axis=0)


def auc(scores, labels):
    """Return the ROC AUC: the fraction of (positive, negative) pairs ranked correctly."""
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(score_diffs) + 1) / 2) if score_diffs.size else None


def report(model, rows):
    margins = model.margins(rows)
    labels = label_array(rows)
    confusion = Counter(zip(labels, margins > 0, strict=True))
    tp = confusion[1, True]
    tn = confusion[0, False]
    fp = confusion[0, True]
    fn = confusion[1, False]

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    return {
        "tp": tp,
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "accuracy": safe_divide(tp + tn, len(rows)),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "auc": auc(margins, labels),
    }
