"""Tests for exact top-k scoring: results do not depend on how work is split, and intermediate tables stay small."""

import random
from collections import Counter, defaultdict

import pytest

from funnelmart.models import recommender
from funnelmart.operators import scoring
from funnelmart.runtime import Scratch, create_small_df
from tests.support import assert_rows_equal

TERMS = "query INT, feature INT, weight DOUBLE"
LISTS = "feature INT, target INT, value DOUBLE"


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each scratch table written during a test."""
    row_counts, original_save = [], Scratch.save

    def save_and_count(scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_and_count)
    return row_counts


def test_best_targets_prunes_candidates_before_materializing(spark, stored_sizes):
    postings_df = create_small_df(
        spark,
        [(f, 20 * f + n, 1.0 + f + n) for f in range(3) for n in range(20)],
        LISTS,
    )
    terms_df = create_small_df(
        spark, [(q, f, 1.0) for q in range(100) for f in range(3)], TERMS
    )
    assert_rows_equal(
        scoring.best_targets(terms_df, postings_df, 1),
        [(q, 1, 59, 22.0) for q in range(100)],
    )
    assert max(stored_sizes) <= 300


def test_truncated_postings_small_blocks_and_oversized_queries_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(scoring, "SHARED_DEPTH", 5)
    monkeypatch.setattr(scoring, "ENTRIES_PER_BLOCK", 150)
    rng = random.Random(5)
    postings = {
        f: {
            t: rng.choice([0.0, 1.0, 1.0, 2.0, 30.0 + t])
            for t in rng.sample(range(40), f)
        }
        for f in range(30)
    }
    terms = [
        (q, f, float(rng.randint(1, 2)))
        for q in range(30)
        for f in rng.sample(range(31), 1 + q % 3)
    ]
    terms += [(30, f, 1.0) for f in range(60)]
    excluded = {(rng.randrange(31), rng.randrange(40)) for _ in range(100)}
    scores = defaultdict(Counter)
    for query, feature, weight in terms:
        scores[query].update(
            {
                t: weight * v
                for t, v in postings.get(feature, {}).items()
                if (query, t) not in excluded
            }
        )
    expected = [
        (query, rank, *scored_target)
        for query, target_scores in scores.items()
        for rank, scored_target in enumerate(
            sorted(target_scores.items(), key=lambda item: (-item[1], item[0]))[:2], 1
        )
    ]
    postings_df = create_small_df(
        spark,
        [(f, t, v) for f, entries in postings.items() for t, v in entries.items()],
        LISTS,
    )
    excluded_df = create_small_df(spark, excluded, "query INT, target INT")
    assert_rows_equal(
        scoring.best_targets(
            create_small_df(spark, terms, TERMS), postings_df, 2, excluded_df, 3
        ),
        expected,
    )


def test_recommender_materializes_no_more_candidates_than_it_returns(
    spark, stored_sizes
):
    item_pairs = [(0, item, 0.5 / item) for item in range(1, 21)]
    popularity = [(item, item, 0.001 / item) for item in range(21, 41)]
    model = recommender.Recommender(
        create_small_df(
            spark, item_pairs, "item_id BIGINT, other_item_id BIGINT, chance DOUBLE"
        ),
        create_small_df(spark, popularity, "item_id BIGINT, rank BIGINT, share DOUBLE"),
    )
    interactions_df = create_small_df(
        spark, [(f"v{n}", 0) for n in range(50)], "visitor_id STRING, item_id BIGINT"
    )
    assert_rows_equal(
        model.recommend(interactions_df, 3).drop("score"),
        [(f"v{n}", i, i) for n in range(50) for i in (1, 2, 3)],
    )
    assert max(stored_sizes) <= 150
