from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelmart.llm.domains import train_domain_classifier
from funnelmart.llm.mixing import MixConfig, fit_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split,
    uses_python,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

SCHEMA = "doc_id long, text string, source string, topic string"
SYLLABLES = {"north": "ka to mi", "south": "zu fe gol"}


def row(n):
    """Build row ``n`` of a corpus skewed toward one source. Every fifth text is an unlabelled, even mix of both domains."""
    topic = "south" if n % 4 == 0 else "north"
    source = "small" if n % 3 == 0 else "hot"
    if n % 5 == 0:
        return (
            n,
            " ".join(
                generate_text(n, 30, syllables) for syllables in SYLLABLES.values()
            ),
            source,
            None,
        )
    return n, generate_text(n, 40 + n % 40, SYLLABLES[topic]), source, topic


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(row, range(900)), SCHEMA)


@pytest.fixture(scope="module")
def classifier(docs):
    return train_domain_classifier(
        docs,
        docs.filter("doc_id < 300").select("doc_id", F.col("topic").alias("label")),
    )


def test_posteriors_are_confident_on_unseen_single_domain_texts_and_uncertain_on_mixed(
    docs, classifier
):
    rows = collect_tuples(
        classifier.posteriors(docs.filter("doc_id >= 300"), F.col("topic")).select(
            "topic", "posteriors"
        )
    )
    assert all(sum(posteriors) == pytest.approx(1) for _, posteriors in rows)
    assert all(
        posteriors[classifier.domains.index(topic)] > 0.99
        for topic, posteriors in rows
        if topic
    )
    assert sum(max(posteriors) < 0.99 for topic, posteriors in rows if not topic) > 30


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    config = MixConfig(
        {"north": 2, "south": 2, "absent": 1}, {"hot": 0.4, "small": 0.6}, size=0.8
    )
    mixture = fit_mixture(docs, classifier, config)
    token_shares = Counter()
    token_budget = 0.8 * sum(len(split(row(n)[1])) for n in range(900))
    for source, n_tokens, posteriors, rate in collect_tuples(
        mixture.rated.select("source", "n_tokens", "posteriors", "rate")
    ):
        assert 0 <= rate <= config.max_rate
        for name, share in [
            (source, 1),
            *zip(classifier.domains, posteriors, strict=True),
        ]:
            token_shares[name] += rate * n_tokens * share / token_budget
    assert token_shares == pytest.approx(
        {"north": 0.5, "south": 0.5, "hot": 0.4, "small": 0.6}, rel=0.005
    )

    sampled_df = mixture.draw(docs)
    assert sampled_df.columns == docs.columns and not uses_python(
        get_physical_plan(sampled_df)
    )
    assert_rows_equal(
        sampled_df.groupBy("doc_id").count(),
        mixture.rates().filter("copies > 0").select("doc_id", "copies"),
    )
    hot_source_tokens = sum(
        len(split(text))
        for (text,) in collect_tuples(
            sampled_df.filter("source = 'hot'").select("text")
        )
    )
    assert hot_source_tokens / token_budget == pytest.approx(0.4, abs=0.04)


def test_rates_are_clamped_for_infeasible_targets(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        MixConfig(source_weights={"small": 1}, flattening=1, size=0.4, max_rate=1),
    )
    rates = dict(collect_tuples(mixture.rated.groupBy("source").agg(F.avg("rate"))))
    small_group = next(group for group in mixture.groups if group.name == "small")
    assert (
        rates["small"] == pytest.approx(1, abs=0.01)
        and 0 <= rates["hot"] < 0.1
        and small_group.expected < small_group.target
    )


@pytest.mark.parametrize(
    "sizes", [[20] * 1000, [400] * 10 + [*range(10, 300)]], ids=["equal", "unequal"]
)
def test_high_cardinality_sources_are_weighted_by_square_root_of_size(
    spark, classifier, sizes
):
    many_sources_df = documents(
        spark,
        [(n, "kato " * size, f"site{n}", None) for n, size in enumerate(sizes)],
        SCHEMA,
    )
    mixture = fit_mixture(many_sources_df, classifier, MixConfig(flattening=0.5))
    scale = sum(sizes) / sum(size**0.5 for size in sizes)
    rates = [
        rate
        for (rate,) in collect_tuples(mixture.rates().orderBy("doc_id").select("rate"))
    ]
    assert rates == pytest.approx(
        [min(scale / size**0.5, MixConfig.max_rate) for size in sizes], rel=0.005
    )
    target_tokens = {f"site{n}": scale * size**0.5 for n, size in enumerate(sizes)}
    assert dict(
        collect_tuples(mixture.sources.select("source", "target"))
    ) == pytest.approx(target_tokens)
    expected_tokens = {f"site{n}": rates[n] * size for n, size in enumerate(sizes)}
    assert dict(
        collect_tuples(mixture.sources.select("source", "expected"))
    ) == pytest.approx(expected_tokens)


def test_assigns_sampling_rates_to_edge_case_rows_and_sources(spark, classifier):
    edge_cases_df = documents(
        spark,
        [
            (*record, [None, "a", "b"][len(record[1] or "") % 3], None)
            for record in EDGE_CASE_ROWS
        ],
        SCHEMA,
    )
    mixture = fit_mixture(edge_cases_df, classifier, MixConfig(flattening=1))
    expected = [
        (doc_id, len(split(text)), float(bool(split(text))))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(mixture.rates().select("doc_id", "n_tokens", "rate"), expected)
    assert_rows_equal(
        mixture.draw(edge_cases_df), edge_cases_df.filter(F.col("text").rlike(r"\S"))
    )


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [], SCHEMA)
    untrained = train_domain_classifier(empty_df, empty_df)
    assert fit_mixture(empty_df, untrained).rates().isEmpty()
    single_doc_df = documents(spark, [(1, "two words", "web", None)], SCHEMA)
    assert_rows_equal(
        fit_mixture(single_doc_df, untrained).rates(), [(1, 2, None, None, 1.0, 1)]
    )
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(single_doc_df, untrained, MixConfig(source_weights={"books": 1}))
