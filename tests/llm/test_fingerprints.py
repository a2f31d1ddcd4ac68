import pytest
from pyspark.sql import functions as F

from funnelmart.llm import fingerprints
from funnelmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    jaccard,
    generate_text,
    shingles,
    split,
)
from tests.support import assert_rows_equal, collect_tuples


def compute_sketch_estimates(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "left string, right string")
    sketches_df = pairs_df.select(
        *(fingerprints.sketch(F.col(side)).alias(side) for side in pairs_df.columns)
    )
    left, right = F.col("left"), F.col("right")
    similarity_cols = fingerprints.estimate_jaccard(
        left, right
    ), fingerprints.estimate_containment(left, right)
    return collect_tuples(
        sketches_df.select(
            *similarity_cols, fingerprints.estimate_distinct_shingles(left)
        )
    )


def exact(left, right):
    left, right = shingles(left), shingles(right)
    return (
        jaccard(left, right),
        len(left & right) / len(left) if left else None,
        float(len(left)),
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (generate_text(n, 50), make_near_duplicate(generate_text(n, 50), n, n))
        for n in range(8)
    ]
    pairs += [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("A  b", "a\nB"),
        ("a b", "a b c"),
    ]
    assert compute_sketch_estimates(spark, pairs) == [exact(*pair) for pair in pairs]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (
            generate_text(n, 3000),
            f"{make_near_duplicate(generate_text(n, 3000), n, 40 * n)} {generate_text(99, 100 * n)}",
        )
        for n in range(20)
    ]
    for (similarity, containment, cardinality), pair in zip(
        compute_sketch_estimates(spark, pairs), pairs, strict=True
    ):
        assert (similarity, containment) == pytest.approx(exact(*pair)[:2], abs=0.15)
        assert cardinality == pytest.approx(exact(*pair)[2], rel=0.3)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = split(generate_text(1, 2004))
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ] + [(1, None), (None, "")]
    merged_df = fingerprints.merge_sketches(
        fingerprints.fingerprint_documents(documents(spark, chunks)), ["doc_id"]
    )
    expected_df = fingerprints.fingerprint_documents(
        documents(spark, [(1, " ".join(words)), (None, "")])
    )
    assert_rows_equal(merged_df, expected_df.drop("n_shingles"))


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = fingerprints.fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    round_trip_matches = fingerprints.sketch_from_hex(
        fingerprints.sketch_to_hex(F.col("sketch"))
    ) == F.col("sketch")
    expected = [
        (doc_id, min(len(shingles(text)), fingerprints.SKETCH_SIZE), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        sketches_df.select("doc_id", F.size("sketch"), round_trip_matches), expected
    )
    assert sketches_df.select("sketch").distinct().count() == len(
        {frozenset(shingles(text)) for _, text in EDGE_CASE_ROWS}
    )
    assert fingerprints.fingerprint_documents(documents(spark, [])).isEmpty()
