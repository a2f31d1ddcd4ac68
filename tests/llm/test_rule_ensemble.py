import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelmart.llm import learning, queries, rule_ensemble
from funnelmart.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, uses_python
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    sample_extract_path,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: text[:20] * 50,
]


def generate_examples(doc_ids):
    return [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](generate_text(n))
                if n % 4 == 0
                else generate_text(n)
            ),
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_small_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(240)] + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    return rule_ensemble.fit_rule_ensemble(
        documents(spark, generate_examples(range(240))), labels_df
    )


def test_sparse_ensemble_classifies_unseen_documents(spark, model):
    docs = documents(spark, generate_examples(range(1000, 1100)))
    assert_rows_equal(
        rule_ensemble.filter_by_quality(docs, model, 0.3), docs.filter("doc_id % 4 > 0")
    )
    assert 0 < len(model.rules) <= 12 and " if " in str(model)


def test_compiled_rule_scores_match_fitted_model_on_edge_cases(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    features_df = docs.select(
        "doc_id", rule_ensemble.text_statistics(F.coalesce("text", F.lit("")))
    )
    expected = []
    for doc_id, features in collect_tuples(features_df):
        matched_weights = [
            weight
            for rule, weight in model.rules
            if all(condition.holds(features) for condition in rule)
        ]
        expected.append(
            (doc_id, float(learning.sigmoid(model.intercept + sum(matched_weights))))
        )
    scores_df = rule_ensemble.score_quality(docs, model)
    assert_rows_equal(scores_df, expected)
    assert not uses_python(get_physical_plan(scores_df))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(4, 1)], 0.75), ([(4, 0), (4, 1), (999, 1)], 0.25)],
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, EDGE_CASE_ROWS[:5])
    model = rule_ensemble.fit_rule_ensemble(
        docs, create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(
        rule_ensemble.score_quality(docs, model).select("score").distinct(), [(score,)]
    )
    assert rule_ensemble.score_quality(documents(spark, []), model).isEmpty()


def test_labelled_sample_is_bounded_and_has_unique_ids(spark):
    labels_df = create_small_df(
        spark, [(n % 500, 1) for n in range(1000)], LABELS_SCHEMA
    )
    sample_df = learning.sample_labelled_docs(
        documents(spark, [(n % 400, str(n)) for n in range(800)]), labels_df, 30
    )
    assert sample_df.count() == sample_df.select("doc_id").distinct().count() == 30


@pytest.mark.parametrize("nonnegative", [False, True])
def test_lasso_satisfies_optimality_conditions(nonnegative):
    rng = np.random.default_rng(0)
    features = rng.random((600, 40))
    labels = (
        rng.random(600) < learning.sigmoid(6 * features[:, 0] - 6 * features[:, 1])
    ).astype(float)
    intercept, weights = learning.fit_lasso_logistic(
        features, labels, 6.0, nonnegative=nonnegative
    )
    gradient = (labels - learning.sigmoid(intercept + features @ weights)) @ features
    assert np.allclose(
        gradient[weights != 0], 6 * np.sign(weights[weights != 0]), atol=0.05
    )
    assert (gradient if nonnegative else abs(gradient)).max() < 6.05
    assert (
        weights[0] > 0
        and (weights[1] < 0) != nonnegative
        and np.count_nonzero(weights) < 10
    )


def test_held_out_accuracy_on_the_sample_corpus(spark):
    folder = sample_extract_path("sf0.01")
    evaluation_df = queries.quality_scores(spark, folder).join(
        queries.table(spark, folder, "labels"), "doc_id"
    )
    assert (
        evaluation_df.filter("held_out")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .first()[0]
        > 0.97
    )
