import re
from itertools import combinations
from unittest import mock

import pytest

from funnelmart.llm import chosen_path
from funnelmart.llm.chosen_path import (
    JoinSettings,
    deduplicate_documents,
    find_near_duplicate_classes,
)
from funnelmart.runtime import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    jaccard,
    generate_text,
    shingles,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples


def brute_force_classes(rows, threshold=0.8):
    shingle_sets = [shingles(text) for _, text in rows]
    classes = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            sizes[0] >= sizes[1] / 2 * threshold
            and jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = classes[i] | classes[j]
            for index in merged:
                classes[index] = merged
    member_ids = [
        [rows[index][0] for index in members if rows[index][0] is not None]
        for members in classes
    ]
    return [
        (row[0], min(doc_ids, default=None), degree)
        for row, doc_ids, degree in zip(rows, member_ids, degrees, strict=True)
    ]


def test_classes_match_brute_force_for_edge_cases_chains_and_threshold_pairs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (12, make_near_duplicate(generate_text(8, 30_000), 1, 100)),
        (13, "ONE"),
    ]
    text = generate_text(1, 200)
    for step in range(25):
        rows.append((100 - step, text := make_near_duplicate(text, step, 3)))
    for pair in range(60):
        words = [f"w{pair}x{n}" for n in range(104)]
        rows += [
            (1000 + pair, " ".join(words)),
            (2000 + pair, " ".join(words[: 84 - pair % 2])),
        ]
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, rows)), brute_force_classes(rows)
    )


def test_splits_skewed_buckets_without_double_counting_pairs(spark):
    rows = [(n, generate_text(1)) for n in range(150)]
    rows += [
        (1000 + n, make_near_duplicate(generate_text(1), n, 1 + n % 3))
        for n in range(120)
    ]
    rows += [
        (2000 + n, f"{generate_text(2, 70)} {generate_text(n + 3, 30)}")
        for n in range(120)
    ]
    settings = JoinSettings(bucket_size=24, recall=0.9999)
    assert_rows_equal(
        find_near_duplicate_classes(documents(spark, rows), settings),
        brute_force_classes(rows),
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (12, make_near_duplicate(generate_text(6), 1, 1)),
            (0, make_near_duplicate(generate_text(7), 1, 1)),
        ],
    )
    deduped_df = deduplicate_documents(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    assert sorted(
        doc_id for (doc_id,) in collect_tuples(deduped_df.select("doc_id"))
    ) == [-(2**63), 0, 1, 4, 5, 5, 9, 10, 2**63 - 1]


def deduplicate_with_replication_counts(docs, settings):
    """Return the retained document IDs and the number of text-to-tile assignments in each comparison pass."""
    original_links = chosen_path._links
    replication_counts = []

    def links_spy(docs, sets_df, assignments_df, *args):
        replication_counts.append(assignments_df.count())
        return original_links(docs, sets_df, assignments_df, *args)

    with mock.patch.object(chosen_path, "_links", links_spy):
        deduped_df = deduplicate_documents(docs, settings)
    return (
        sorted(doc_id for (doc_id,) in collect_tuples(deduped_df.select("doc_id"))),
        replication_counts,
    )


def force_single_leaf(blocks):
    """Return a patch that assigns all sets to a single leaf, so no other leaf can mask a skipped pair."""
    leaves_expr = (
        f"array(named_struct('n', 0L, 'leaf', 0L, 'blocks', {blocks}L)) AS leaves"
    )
    return mock.patch.object(
        chosen_path,
        "_leaves",
        lambda sets_df, *_: sets_df.selectExpr("set", leaves_expr),
    )


def test_deduplication_bounds_replication_for_large_class(spark):
    rows = [(n, f"{generate_text(1)} ending{n}") for n in range(4000)]
    with force_single_leaf(blocks=200):
        retained_ids, replication_counts = deduplicate_with_replication_counts(
            documents(spark, rows), JoinSettings(bucket_size=20)
        )
    assert retained_ids == [0]
    assert sum(replication_counts) < 4 * len(rows)


def test_second_pass_finds_edges_missed_by_tile_tree(spark):
    rows, text = [
        (n, make_near_duplicate(generate_text(1), n, 1 + n % 4)) for n in range(160)
    ], generate_text(1)
    for step in range(20):
        rows.append((1000 + step, text := make_near_duplicate(text, 1000 + step, 2)))
    rows += [
        (2000 + n, make_near_duplicate(generate_text(10 + n // 2), n, 1))
        for n in range(20)
    ]
    with force_single_leaf(blocks=40):
        retained_ids, replication_counts = deduplicate_with_replication_counts(
            documents(spark, rows), JoinSettings(bucket_size=5)
        )
    assert retained_ids == sorted(
        {class_id for _, class_id, _ in brute_force_classes(rows)}
    )
    assert len(replication_counts) == 2


def test_deduplication_matches_brute_force_with_many_oversized_leaves(spark):
    rows = [
        (n, make_near_duplicate(generate_text(1), n, 1 + n % 4)) for n in range(200)
    ]
    retained_ids, _ = deduplicate_with_replication_counts(
        documents(spark, rows), JoinSettings(bucket_size=4, recall=0.9999)
    )
    assert retained_ids == sorted(
        {class_id for _, class_id, _ in brute_force_classes(rows)}
    )


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(documents(spark, [])).isEmpty()


def test_runs_needed_increases_with_depth_and_recall():
    default_settings = JoinSettings()
    assert (
        JoinSettings(recall=0.9).runs_needed(8)
        < default_settings.runs_needed(8)
        < default_settings.runs_needed(16)
    )
    assert JoinSettings(threshold=1).runs_needed(8) == 1
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_document_level_tables_are_not_broadcast(spark):
    plans, original_save = [], Scratch.save

    def save_spy(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    text = generate_text(1, 200)
    with mock.patch.object(Scratch, "save", save_spy):
        deduped_df = deduplicate_documents(
            documents(
                spark,
                [
                    (1, text),
                    (2, make_near_duplicate(text, 1, 1)),
                    (3, generate_text(2, 200)),
                ],
            )
        )
    assert_rows_equal(deduped_df.select("doc_id"), [(1,), (3,)])
    plans.append(get_physical_plan(deduped_df))
    assert not re.findall(
        r"BroadcastHashJoin \[(?:_route#\w+, )?(?:path|set|digest|id_key)#",
        "".join(plans),
    )
