import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from funnelmart.llm.lm_scoring import score_documents
from funnelmart.llm.ppm import train_ppm
from funnelmart.llm.unigram import train_unigram
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

ORDER = 4
TRAINING_ROWS = [
    *EDGE_CASE_ROWS[:10],
    *((n, generate_text(n).title()) for n in range(100, 130)),
    (12, "y" * 100),
]


def words(text):
    return (text or "").encode().lower().split()


def byte_contexts(text):
    """Yield each byte of the normalized text with its contexts, longest first."""
    data = b"\xff" * ORDER + b" ".join(words(text)) + b"\xff"
    for index in range(ORDER, len(data)):
        yield data[index], [
            data[index - order : index] for order in range(ORDER, -1, -1)
        ]


def build_reference_trie(texts):
    trie = defaultdict(Counter)
    for text in texts:
        for byte, contexts in byte_contexts(text):
            for context in contexts:
                trie[context][byte] += 1
                if trie[context][byte] > 1:
                    break
    return trie


def reference_log10_prob(trie, text):
    total = 0.0
    for byte, contexts in byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(trie.get, contexts)):
            denominator = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            total += math.log10((counts[byte] or len(counts)) / denominator)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.fixture(scope="module")
def models(spark):
    training_df = documents(spark, TRAINING_ROWS)
    return {"words": train_unigram(training_df), "bytes": train_ppm(training_df, ORDER)}


@pytest.mark.parametrize("common_events", [0, 300, 1_000_000])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, models, common_events
):
    trie = build_reference_trie(text for _, text in TRAINING_ROWS)
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*words(text), None]
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = [*words(text), None]
        unigram_log10_prob = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_in_vocab,
                unigram_log10_prob,
                reference_log10_prob(trie, text),
            )
        )
    scores_df = score_documents(documents(spark, EDGE_CASE_ROWS), models, common_events)
    assert_rows_equal(
        scores_df.select("doc_id", "words.*", F.col("bytes.log10_p").alias("ppm")),
        expected,
    )


def test_probabilities_sum_to_one_for_each_context(spark, models):
    contexts = [
        int.from_bytes(context)
        for context in (b"kato", b"qqto", b"qqqq", b"\xff" * 4, b"yyyy")
    ]
    ngrams_df = spark.range(256).select(
        F.explode(F.lit(contexts)).alias("before"), "id"
    )
    scores_df = models["bytes"].price(
        ngrams_df.withColumn("event", F.col("before") * 256 + F.col("id"))
    )
    assert_rows_equal(
        scores_df.groupBy("before").agg(F.sum(F.pow(10, "log10_p"))),
        [(context, 1.0) for context in contexts],
    )


def test_untrained_models_use_uniform_distribution(spark):
    empty_df = documents(spark, [])
    models = {"words": train_unigram(empty_df), "bytes": train_ppm(empty_df)}
    scores_df = score_documents(documents(spark, [(1, "ab")]), models)
    assert_rows_equal(
        scores_df.select("words.*", F.col("bytes.log10_p").alias("ppm")),
        [(2, 0, 0.0, -3 * math.log10(256))],
    )
    assert score_documents(empty_df, models).isEmpty()
