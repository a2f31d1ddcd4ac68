"""Rule-based quality filtering backed by a ledger of per-document results.

The ledger stores each document's metrics and a bitmask of the rules it fails. A policy is a pair of
masks over those bits, so applying a new policy or running a rule ablation never rescans the text.
Only built-in Spark expressions are used.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.text import MEASURES, let, measure_text, sanitize_text
from funnelmart.runtime import store

MEASUREMENTS = [
    name for name in MEASURES if name not in ("n_distinct_words", "n_echoed_words")
]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda counts: 100 * counts[numerator] > percent * counts[denominator]


# Failure predicate for each rule. Order determines bit position, so only append rules to keep stored ledgers valid.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda counts: counts["n_words"] < 50,
    "repeated_phrases": _exceeds_percent("n_repeat_words", 50, "n_words"),
    "symbols": _exceeds_percent("n_symbols", 10, "n_words"),
    "repeated_lines": _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "capitals": _exceeds_percent("n_capitals", 50, "word_chars"),
    "exclamations": _exceeds_percent("n_exclamations", 30, "n_words"),
    "digits": _exceeds_percent("n_digits", 30, "word_chars"),
    "unreadable": _exceeds_percent("n_unreadable", 1, "word_chars"),
    "long_words": lambda counts: counts["word_chars"] > 12 * counts["n_words"],
    "short_words": lambda counts: counts["word_chars"] < 3 * counts["n_words"],
    "short_lines": lambda counts: counts["n_words"] < 3 * counts["n_lines"],
}
RULE_BITS = {name: 1 << idx for idx, name in enumerate(RULES)}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the combined bitmask for the named rules."""
    return reduce(operator.or_, (RULE_BITS[name] for name in rules), 0)


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` of the ``warnings`` rules."""

    version: str
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def accepts(self, failures: Column) -> Column:
        """Return a boolean column indicating whether the failure bitmask passes this policy."""
        n_warnings = F.bit_count(failures.bitwiseAND(self.warnings))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


MINIMAL_POLICY = Policy("minimal-1", fatal=rule_mask(["too_short", "repeated_phrases"]))
STANDARD_POLICY = Policy(
    "standard-1",
    fatal=MINIMAL_POLICY.fatal | rule_mask(["symbols", "capitals", "unreadable"]),
    warnings=rule_mask(
        [
            "repeated_lines",
            "exclamations",
            "digits",
            "long_words",
            "short_words",
            "short_lines",
        ]
    ),
    tolerated=1,
)
STRICT_POLICY = Policy(
    "strict-1", fatal=STANDARD_POLICY.fatal | STANDARD_POLICY.warnings
)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _failure_mask(counts: Column) -> Column:
    bits = (
        F.when(fails(counts), RULE_BITS[name]).otherwise(0).cast("long")
        for name, fails in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _ledger_entry() -> Column:
    """Build a struct of a row's metrics and failure bitmask."""
    return let(
        measure_text(sanitize_text(), MEASUREMENTS),
        lambda counts: counts.withField("failures", _failure_mask(counts)),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and the ``failures`` bitmask for every row.

    Null or empty text has all-zero metrics and fails only ``too_short``. Text is never truncated and
    is processed in O(n log n) time. Values exactly at a rule's threshold pass. Duplicate rows and null
    ids get their own entries. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", F.inline(F.array(_ledger_entry())))


def write_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """Write the ledger to a new folder and return a DataFrame that reads it back."""
    return store(build_ledger(docs), folder)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the ``failed_rules`` names to the ledger."""
    failures = F.col("failures")
    names = F.array_compact(
        F.array(
            *(
                F.when(failures.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            )
        )
    )
    return ledger.withColumns(
        {
            "kept": policy.accepts(failures),
            "policy": F.lit(policy.version),
            "failed_rules": names,
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return rows accepted by the policy, preserving all columns. Requires no shuffle."""
    return docs.filter(let(_ledger_entry()["failures"], policy.accepts))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute leave-one-out ablation metrics for each policy and rule.

    ``n_failed`` counts documents that fail the rule, and ``n_failed_alone`` those that fail no other.
    ``always_with`` is the bitmask of other rules that every failing document also fails, which
    identifies redundant rules. ``n_kept`` counts documents the policy accepts. ``n_regained`` and
    ``words_regained`` count the additional documents and words it would accept without the rule.
    The ledger is pre-aggregated to one row per distinct failure bitmask.
    """
    failures, bit = F.col("failures"), F.col("bit")
    counts_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule_bit).cast("long").alias("bit"),
            policy.accepts(failures).alias("kept"),
            policy.accepts(failures.bitwiseAND(~rule_bit)).alias("kept_without"),
        )
        for policy in policies
        for rule, rule_bit in RULE_BITS.items()
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    fails_rule = failures.bitwiseAND(bit) != 0
    is_regained = F.col("kept_without") & ~F.col("kept")
    return (
        counts_by_mask.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", failures == bit).alias("n_failed_alone"),
            F.bit_and(F.when(fails_rule, failures.bitwiseXOR(bit))).alias(
                "always_with"
            ),
            sum_if("n_docs", F.col("kept")).alias("n_kept"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
        )
    )
