import random
import re
from collections import Counter

from funnelmart.llm import rule_ledger
from funnelmart.llm.rule_ledger import (
    RULE_BITS,
    MINIMAL_POLICY,
    POLICIES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
)
from funnelmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split,
    uses_python,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def accepts(policy: Policy, failure_mask: int) -> bool:
    return (
        not failure_mask & policy.fatal
        and (failure_mask & policy.warnings).bit_count() <= policy.tolerated
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "ab ",
        "a",
        "\n",
        "\r\n",
        "# ",
        "é ",
        "\t",
        "<",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    ledger_df = rule_ledger.build_ledger(documents(spark, rows))
    assert_rows_equal(
        ledger_df.select("doc_id", *BASE_METRICS),
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows],
    )
    assert not uses_python(get_physical_plan(ledger_df))


def test_applies_policies_to_persisted_ledger(spark, tmp_path):
    clean_text = generate_text(1)
    phrase = " ".join(f"word{chr(97 + n)}" for n in range(15))
    rows = [
        (1, clean_text),
        (2, None),
        (3, clean_text.upper()),
        (4, clean_text.replace(" ", "## ")),
        (5, clean_text.replace(" ", "! ")),
        (6, clean_text.replace(" ", "!\n")),
        (7, f"{phrase} {phrase} {generate_text(2, 30)}"),
        (8, f"{phrase} {phrase} {generate_text(2, 29)}"),
    ]
    docs = documents(spark, rows)
    ledger_df = rule_ledger.write_ledger(docs, str(tmp_path / "ledger"))

    def get_accepted_ids(policy):
        return {
            doc_id
            for (doc_id,) in collect_tuples(
                rule_ledger.apply_policy(ledger_df, policy)
                .filter("kept")
                .select("doc_id")
            )
        }

    assert [
        get_accepted_ids(MINIMAL_POLICY),
        get_accepted_ids(STANDARD_POLICY),
        get_accepted_ids(STRICT_POLICY),
    ] == [{1, 3, 4, 5, 6, 7}, {1, 5, 7}, {1, 7}]
    failed_rules = dict(
        collect_tuples(
            rule_ledger.apply_policy(ledger_df).select("doc_id", "failed_rules")
        )
    )
    assert [failed_rules[n] for n in (1, 2, 3, 8)] == [
        [],
        ["too_short"],
        ["capitals"],
        ["repeated_phrases"],
    ]
    assert_rows_equal(
        rule_ledger.filter_by_policy(docs), docs.filter("doc_id in (1, 5, 7)")
    )


def test_ablations_match_reapplying_policies_without_each_rule(spark):
    rng = random.Random(2)
    entries = [
        (
            sum(bit for bit in RULE_BITS.values() if rng.random() < 0.15),
            rng.randint(0, 99),
        )
        for _ in range(400)
    ]
    expected = []
    for policy in POLICIES:
        for rule, bit in RULE_BITS.items():
            failure_masks = [mask for mask, _ in entries if mask & bit]
            implied_rules_mask = sum(
                other_bit
                for other_bit in RULE_BITS.values()
                if other_bit != bit and all(mask & other_bit for mask in failure_masks)
            )
            recovered_word_counts = [
                n_words
                for mask, n_words in entries
                if accepts(policy, mask & ~bit) and not accepts(policy, mask)
            ]
            n_accepted = sum(accepts(policy, mask) for mask, _ in entries)
            metrics = (
                len(failure_masks),
                failure_masks.count(bit),
                implied_rules_mask,
                n_accepted,
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
            expected.append((policy.version, rule, *metrics))
    assert_rows_equal(
        rule_ledger.compute_ablations(
            create_small_df(spark, entries, "failures long, n_words long")
        ),
        expected,
    )


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = rule_ledger.build_ledger(documents(spark, []))
    assert (
        rule_ledger.apply_policy(ledger_df).isEmpty()
        and rule_ledger.compute_ablations(ledger_df).isEmpty()
    )
