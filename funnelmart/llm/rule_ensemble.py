"""Interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text features. Each root-to-node path becomes a conjunctive rule,
and the rules selected by lasso are compiled into a single Spark expression. Scoring therefore
requires no shuffle, broadcast or Python UDF.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.learning import (
    MAX_LABELLED_ROWS,
    sample_labelled_docs,
    fit_lasso_logistic,
)
from funnelmart.llm.text import MEASURES, let, measure_text, share, sanitize_text

_COUNTS = [name for name in MEASURES if name != "n_repeat_words"]

STATISTICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"].cast("double"),
    "word_length": lambda counts: share(counts["word_chars"], counts["n_words"]),
    "line_length": lambda counts: share(counts["n_words"], counts["n_lines"]),
    "reused_words": lambda counts: share(
        counts["n_words"] - counts["n_distinct_words"], counts["n_words"]
    ),
    # Unlike the plain type-token ratio, this barely decreases with text length.
    "vocabulary_growth": lambda counts: F.log(counts["n_distinct_words"] + 2)
    / F.log(counts["n_words"] + 2),
    "echoed_words": lambda counts: share(counts["n_echoed_words"], counts["n_words"]),
    "repeated_lines": lambda counts: share(counts["n_dup_lines"], counts["n_lines"]),
    "symbols": lambda counts: share(
        counts["n_symbols"] + counts["n_unreadable"], counts["word_chars"]
    ),
    "capitals": lambda counts: share(counts["n_capitals"], counts["word_chars"]),
    "digits": lambda counts: share(counts["n_digits"], counts["word_chars"]),
    "exclamations": lambda counts: share(
        counts["n_exclamations"], counts["word_chars"]
    ),
}

_LEARNING_RATE = 0.1
_ROWS_PER_TREE = 4000
_MIN_LEAF_ROWS = 2

Sample = dict[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Sample | Column) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy feature arrays or a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features: Sample | Column) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for non-null text. All values are finite, even for empty text."""
    return let(
        measure_text(text, _COUNTS),
        lambda counts: F.struct(
            *(fn(counts).alias(name) for name, fn in STATISTICS.items())
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, text: Column) -> Column:
        """Return a native column expression for the probability that non-null text is of good quality."""

        def log_odds(features: Column) -> Column:
            terms = (
                F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
                for rule, weight in self.rules
            )
            return F.aggregate(
                F.array(F.lit(0.0), *terms),
                F.lit(self.intercept),
                lambda acc, term: acc + term,
            )

        return 1 / (1 + F.exp(-let(text_statistics(text), log_odds)))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _find_best_split(
    sample: Sample, residuals: np.ndarray, rows: np.ndarray, feature_names: list[str]
) -> tuple[str, float] | None:
    """Find the feature and threshold that minimize squared error. Thresholds are midpoints of adjacent values."""
    best_split, best_gain = None, 1e-9
    n_left = np.arange(1, len(rows))
    is_valid = np.minimum(n_left, len(rows) - n_left) >= _MIN_LEAF_ROWS
    for name in feature_names if is_valid.any() else []:
        sorted_rows = rows[np.argsort(sample[name][rows], kind="stable")]
        values = sample[name][sorted_rows]
        left_sums = np.cumsum(residuals[sorted_rows] - residuals[rows].mean())[:-1]
        gains = (
            left_sums**2
            / (n_left * (len(rows) - n_left))
            * len(rows)
            * (is_valid & (values[1:] > values[:-1]))
        )
        split_idx = gains.argmax()
        if gains[split_idx] > best_gain:
            best_split = (name, float(values[split_idx] + values[split_idx + 1]) / 2)
            best_gain = gains[split_idx]
    return best_split


def _grow_tree_paths(
    sample: Sample,
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    rng: np.random.Generator,
    path: Rule = (),
) -> Iterator[tuple[Rule, float]]:
    """Grow a regression tree, yielding each node's path and its mean residual minus its parent's."""
    feature_names = rng.permutation(list(sample))[: 2 * len(sample) // 3].tolist()
    split = _find_best_split(sample, residuals, rows, feature_names) if depth else None
    for above in (False, True) if split else ():
        condition = Condition(split[0], above, split[1])
        child_rows = rows[condition.holds(sample)[rows]]
        rule = tuple(
            sorted(
                [
                    *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                    condition,
                ]
            )
        )
        yield rule, residuals[child_rows].mean() - residuals[rows].mean()
        yield from _grow_tree_paths(sample, residuals, child_rows, depth - 1, rng, rule)


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, n_trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract rules from boosted trees. Deduplicate rules that match the same examples, keeping the shortest."""
    rng = np.random.default_rng(seed)
    residuals = labels.copy()
    rules_by_coverage: dict[bytes, Rule] = {}
    for _ in range(n_trees):
        rows = rng.permutation(len(labels))[
            : min(len(labels) * 3 // 4 + 1, _ROWS_PER_TREE)
        ]
        for rule, delta in list(_grow_tree_paths(sample, residuals, rows, depth, rng)):
            match_mask = _evaluate_rule(rule, sample)
            residuals -= _LEARNING_RATE * delta * match_mask
            coverage_key = np.packbits(match_mask).tobytes()
            rules_by_coverage[coverage_key] = min(
                rules_by_coverage.get(coverage_key, rule), rule, key=len
            )
    return sorted(rules_by_coverage.values(), key=len)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    Features are computed in Spark for at most ``max_rows`` labelled documents; the text is not collected.
    Single-class labels produce a constant score, and an empty label set produces 0.5.
    """
    features_df = sample_labelled_docs(docs, labels, max_rows).select(
        "doc_id", "label", F.inline(F.array(text_statistics(F.col("text"))))
    )
    table = features_df.toArrow().sort_by("doc_id")
    sample = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy().astype(float)

    rules = _generate_candidate_rules(sample, targets, n_trees, depth, seed)
    rule_matrix = np.zeros((len(targets), len(rules)), np.float32, order="F")
    for idx, rule in enumerate(rules):
        rule_matrix[:, idx] = _evaluate_rule(rule, sample)
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    selected_indices = sorted(
        np.flatnonzero(weights), key=lambda idx: -abs(weights[idx])
    )
    return RuleEnsemble(
        intercept, tuple((rules[idx], float(weights[idx])) for idx in selected_indices)
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, including duplicates and null ids.

    Null text is scored as an empty string, text is never truncated, and identical texts get the same
    score. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", model.score(sanitize_text()).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(sanitize_text()) >= threshold)
