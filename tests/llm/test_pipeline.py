import pytest

import corpus_pipeline
from funnelmart.runtime import materialize, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows_equal, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string"


def write_folder(spark, folder, rows, labels):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The corrupted texts are synthetic test data.
    clean = {n: generate_text(n, 60 + n % 200) for n in range(100, 300)}
    corrupted = {n: generate_text(n).replace(" ", "$$ ") for n in range(300, 340)}
    short = {n: generate_text(n, 40) for n in range(340, 350)}
    duplicates = {
        n + 1000: make_near_duplicate(clean[n], n, n % 2) for n in range(100, 120)
    }
    texts = clean | corrupted | short | duplicates
    rows = [(n, text, "en", "hot" if n % 5 else "rare") for n, text in texts.items()]
    labels = [(n, int(n in clean)) for n in clean | corrupted]
    folder = write_folder(
        spark, tmp_path, rows + [(*row, None, None) for row in EDGE_CASE_ROWS], labels
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    _, quality_filtered_ids, rule_filtered_ids, deduped_ids, sampled_ids, _ = (
        {n for (n,) in collect_tuples(docs.select("doc_id"))} for docs in results
    )

    assert all(docs.schema == results[0].schema for docs in results[:-1])
    assert quality_filtered_ids & texts.keys() == texts.keys() - corrupted.keys()
    assert rule_filtered_ids == {*clean, *duplicates, 5, 11, None, 2**63 - 1}
    assert deduped_ids == {*clean, 5, None, 2**63 - 1} and sampled_ids <= deduped_ids
    assert (
        results[4].filter("source = 'rare'").count()
        > 1.3 * results[3].filter("source = 'rare'").count()
    )
    assert_rows_equal(
        results[5].filter("piece = 0").select("doc_id"), results[4].select("doc_id")
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["empty", "nulls"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows, [])).isEmpty()
