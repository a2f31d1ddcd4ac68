"""Shared classifier utilities: fold assignment, bounded sampling of labelled texts, and lasso logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.text import sanitize_text
from funnelmart.operators.ranking import first_per_key

MAX_LABELLED_ROWS = 20_000

_NEW_FEATURES_PER_STEP = 32
_NEWTON_STEPS = 100
_SWEEPS = 30
_COLUMNS_PER_BLOCK = 256


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold from the CRC-32 of its id cast to string. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled uniformly by id hash.

    ``labels`` has ``doc_id`` and ``label``. Label rows with a null or no matching document are
    dropped. Rows are deduplicated by id, keeping the minimum label and the minimum text.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    unique_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    # Downsample first so that the final sort sees on the order of max_rows rows, regardless of the task count.
    candidates = unique_labels.filter(
        deterministic_uniform("doc_id") * unique_labels.count() < 2 * max_rows + 100
    )
    sampled = candidates.orderBy(deterministic_uniform("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_text())
    )
    return first_per_key(texts, ["doc_id"], ["text"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_coefs: np.ndarray,
    l1_penalty: float,
    lower_bound: float,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by coordinate descent. The intercept (index 0) has no penalty or bound."""
    weights = initial_coefs.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for index, row in enumerate(hessian):
            new_weight = weights[index] - current_gradient[index] / row[index]
            if index:
                new_weight = max(
                    np.sign(new_weight)
                    * max(abs(new_weight) - l1_penalty / row[index], 0.0),
                    lower_bound,
                )
            if new_weight != weights[index]:
                current_gradient += row * (new_weight - weights[index])
                weights[index] = new_weight
    return weights


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l1_penalty: float,
    l2_penalty: float = 0.0,
    nonnegative: bool = False,
) -> tuple[float, np.ndarray]:
    """Return the intercept and sparse weights that minimize total log loss plus an L1 penalty on the weights.

    ``l2_penalty`` adds a ridge term so that correlated features share weight instead of displacing each other.
    Proximal Newton steps use an active set: features with nonzero weights plus the few largest KKT violators.
    Unless both classes are present, only the intercept is set, to the smoothed log odds.
    """
    positives = float(labels.sum())
    intercept = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    weights = np.zeros(features.shape[1])
    if positives in (0, len(labels)):
        return intercept, weights

    def objective(design: np.ndarray, coefs: np.ndarray) -> float:
        logits = design @ coefs
        regularization = (
            l1_penalty * np.abs(coefs[1:]) + l2_penalty / 2 * coefs[1:] ** 2
        )
        return float(
            (np.logaddexp(0, logits) - labels * logits).sum() + regularization.sum()
        )

    predicted = np.full(len(labels), sigmoid(intercept))
    for _ in range(_NEWTON_STEPS):
        neg_gradient = (labels - predicted).astype(features.dtype) @ features
        scores = np.where(
            weights == 0, neg_gradient if nonnegative else np.abs(neg_gradient), 0
        )
        candidates = np.argsort(-scores, kind="stable")[:_NEW_FEATURES_PER_STEP]
        active = np.concatenate(
            [np.flatnonzero(weights), candidates[scores[candidates] > l1_penalty]]
        )

        design = np.column_stack([np.ones(len(labels)), features[:, active]])
        initial_coefs = np.concatenate([[intercept], weights[active]])
        l2_diagonal = np.append(0, np.full(len(active), l2_penalty))
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.diag(
            l2_diagonal + 1e-6
        )
        gradient = (predicted - labels) @ design + l2_diagonal * initial_coefs
        coefs = _coordinate_descent(
            hessian,
            gradient,
            initial_coefs,
            l1_penalty,
            0.0 if nonnegative else -np.inf,
        )
        prev_loss = objective(design, initial_coefs)
        while (improvement := prev_loss - objective(design, coefs)) < -1e-9:
            coefs = (coefs + initial_coefs) / 2

        intercept, weights[active], predicted = (
            float(coefs[0]),
            coefs[1:],
            sigmoid(design @ coefs),
        )
        if improvement < 1e-6 * prev_loss:
            break
    return intercept, weights


@dataclass(frozen=True)
class CscMatrix:
    """Sparse matrix with column ``j`` at ``offsets[j]:offsets[j + 1]`` of ``rows`` and ``values``, never empty."""

    rows: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of one column."""
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.rows[span], self.values[span]

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Compute each column's dot product with ``vector``, in blocks to avoid copying the whole matrix."""
        products = np.zeros(len(self.offsets) - 1)
        for start in range(0, len(products), _COLUMNS_PER_BLOCK):
            bounds = self.offsets[start : start + _COLUMNS_PER_BLOCK + 1]
            terms = (
                vector[self.rows[bounds[0] : bounds[-1]]]
                * self.values[bounds[0] : bounds[-1]]
            )
            products[start : start + _COLUMNS_PER_BLOCK] = np.add.reduceat(
                terms, bounds[:-1] - bounds[0]
            )
        return products


def _sparse_coordinate_descent(
    columns: list[tuple[np.ndarray, np.ndarray]],
    curvature: np.ndarray,
    residuals: np.ndarray,
    initial_coefs: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
) -> np.ndarray:
    """Run a nonnegative variant of ``_coordinate_descent`` that updates row residuals instead of using a Hessian."""
    weights = initial_coefs.tolist()
    residuals = residuals.copy()
    scaled_columns = [curvature[rows] * values for rows, values in columns]
    diagonal = [
        float(scaled @ values) + 1e-6
        for scaled, (_, values) in zip(scaled_columns, columns, strict=True)
    ]
    for _ in range(_SWEEPS):
        for index, (rows, values) in enumerate(columns):
            weight = weights[index]
            neg_gradient = float(residuals[rows] @ values)
            if index:
                step = max(
                    (neg_gradient - l1_penalty - l2_penalty * weight)
                    / (diagonal[index] + l2_penalty),
                    -weight,
                )
            else:
                step = neg_gradient / diagonal[index]
            if step:
                residuals[rows] -= step * scaled_columns[index]
                weights[index] += step
    return np.array(weights)


def fit_sparse_lasso_logistic(
    features: CscMatrix, labels: np.ndarray, l1_penalty: float, l2_penalty: float = 0.0
) -> tuple[float, np.ndarray]:
    """Fit nonnegative weights like ``fit_lasso_logistic``, in memory linear in the stored entries of ``features``.

    The active set can double at each step and iteration continues while the loss improves, so its size is not capped.
    """
    positives = float(labels.sum())
    intercept = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    weights = np.zeros(len(features.offsets) - 1)
    if positives in (0, len(labels)):
        return intercept, weights

    def objective(logits: np.ndarray, coefs: np.ndarray) -> float:
        regularization = l1_penalty * coefs[1:] + l2_penalty / 2 * coefs[1:] ** 2
        return float(
            (np.logaddexp(0, logits) - labels * logits).sum() + regularization.sum()
        )

    logits = np.full(len(labels), intercept)
    while True:
        predicted = sigmoid(logits)
        nonzero = np.flatnonzero(weights)
        scores = np.where(weights == 0, features.products(labels - predicted), 0)
        candidates = np.argsort(-scores, kind="stable")[
            : max(_NEW_FEATURES_PER_STEP, len(nonzero))
        ]
        active = np.concatenate([nonzero, candidates[scores[candidates] > l1_penalty]])

        columns = [(np.arange(len(labels)), np.ones(len(labels)))]
        columns += [
            (rows.astype(np.intp), values.astype(float))
            for rows, values in map(features.column, active)
        ]
        initial_coefs = np.concatenate([[intercept], weights[active]])
        coefs = _sparse_coordinate_descent(
            columns,
            predicted * (1 - predicted),
            labels - predicted,
            initial_coefs,
            l1_penalty,
            l2_penalty,
        )
        new_logits = np.zeros(len(labels))
        prev_loss = objective(logits, initial_coefs)
        for (rows, values), weight in zip(columns, coefs, strict=True):
            new_logits[rows] += weight * values
        while (improvement := prev_loss - objective(new_logits, coefs)) < -1e-9:
            coefs, new_logits = (coefs + initial_coefs) / 2, (new_logits + logits) / 2

        intercept, weights[active], logits = float(coefs[0]), coefs[1:], new_logits
        if not improvement > 1e-6 * prev_loss:
            return intercept, weights
