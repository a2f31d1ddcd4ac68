"""Exact top-k retrieval for many queries under a sparse model, without scoring every query-target pair.

A target's score is a weighted sum of its values in the posting lists of a query's features. As in
Fagin's threshold algorithm, lists are scanned in descending order, and the first unread value is an
upper bound on the rest. A query is resolved once no unseen target can reach its k-th score. Only
unresolved queries are retried at a greater depth.

Queries are partitioned into blocks of bounded size, and the head of a list is shuffled once to each
block that needs it. Intermediate pairs exist only inside a task; only top-k candidates are emitted,
and a join completes their scores. A query that is too large for a block is scored by joins alone.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.operators.heads import FIXED_POINT_SCALE, ScoringBlock
from funnelmart.operators.joins import join_skewed, union_all
from funnelmart.operators.ranking import top_per_key
from funnelmart.runtime import Scratch, materialize, distribute_package
from funnelmart.schemas import BIGINT, columns

ENTRIES_PER_BLOCK = 1 << 21
# Maximum length of a list head shared by a block's queries. Spark applies limits of up to 1,000 rows before the shuffle.
SHARED_DEPTH = 999

_DEPTH_GROWTH_FACTOR = 16
# Query term rows have a null target; excluded target rows have a null feature.
_REQUEST_COLUMNS = ["query", "feature", "weight", "target"]


def _fixed_point_score() -> Column:
    return F.floor(F.col("weight") * F.col("value") * FIXED_POINT_SCALE).alias("points")


def _select_query_terms(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("feature").isNotNull()).drop("target")


def _sum_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("query", "target").agg(
        F.sum("points").alias("points")
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_per_key(scored, ["query"], [F.desc("points"), "target"], k)


def _truncate_lists(requests: DataFrame, postings: DataFrame, depth: int) -> DataFrame:
    """Return the truncated posting lists for each ``block``, with an upper ``bound`` on the omitted values.

    A list keeps ``depth`` entries per query that uses it, capped at ``max(depth, SHARED_DEPTH)``.
    """
    max_depth = max(depth, SHARED_DEPTH)
    ranked = top_per_key(
        postings, ["feature"], [F.desc("value"), "target"], max_depth + 1
    )
    entry = F.struct("position", "target", F.col("value").cast("double").alias("value"))
    sorted_lists = ranked.groupBy("feature").agg(
        F.sort_array(F.collect_list(entry)).alias("head")
    )
    heads = sorted_lists.select(
        "feature",
        F.col("head.target").alias("targets"),
        F.col("head.value").alias("values"),
    )
    length = F.least(F.count("*") * depth, F.lit(max_depth)).cast("int").alias("length")
    return join_skewed(
        _select_query_terms(requests).groupBy("block", "feature").agg(length),
        heads.hint("merge"),
        ["feature"],
    ).select(
        "block",
        "feature",
        *(
            F.slice(name, 1, F.col("length")).alias(name)
            for name in ("targets", "values")
        ),
        F.get("values", F.col("length")).alias("bound"),
    )


def _find_candidates_at_depth(
    depth: int,
    initial_depth: int,
    requests: DataFrame,
    postings: DataFrame,
    k: int,
    n_blocks: int,
) -> DataFrame:
    """Scan each posting list to ``depth``.

    Return the candidates of resolved queries, plus the request rows of unresolved queries with null ``points``.
    """

    def score_block(table: pa.Table) -> pa.Table:
        return ScoringBlock(table, k).score(initial_depth, depth)

    block_requests = requests.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    )
    # Pad with empty arrays: Spark converts long runs of null arrays to Arrow far more slowly.
    padded = block_requests.withColumns({"targets": F.array(), "values": F.array()})
    blocks = (
        union_all([padded, _truncate_lists(block_requests, postings, depth)])
        .repartition(n_blocks, "block")
        .groupBy("block")
    )
    schema = columns(
        **{name: requests.schema[name].dataType for name in _REQUEST_COLUMNS},
        points=BIGINT,
    )
    return blocks.applyInArrow(score_block, schema)


def _complete_scores(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute each candidate's total ``points``. Rows with a feature are looked up in the tail of its posting list."""
    tail_matches = join_skewed(
        candidates.drop("points"), postings.hint("merge"), ["feature", "target"]
    )
    partial_scores = candidates.filter(F.col("feature").isNull()).select(
        "query", "target", "points"
    )
    return _sum_scores(
        partial_scores.union(
            tail_matches.select("query", "target", _fixed_point_score())
        ).repartition("query")
    )


def _score_with_joins(requests: DataFrame, postings: DataFrame) -> DataFrame:
    partial_scores = join_skewed(
        postings, _select_query_terms(requests), ["feature"]
    ).select("query", "target", _fixed_point_score())
    return _sum_scores(partial_scores).join(
        requests.filter(F.col("feature").isNull()), ["query", "target"], "left_anti"
    )


def best_targets(
    terms: DataFrame,
    postings: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    depth: int = 24,
) -> DataFrame:
    """Return the ``position``, ``target`` and ``score`` of the top ``k`` per ``query``; ties go to the smaller target.

    ``terms`` has distinct ``(query, feature)`` pairs with a ``weight``, and ``postings`` has distinct
    ``(feature, target)`` pairs with a ``value``. Weights and values must be non-negative. Any
    ``(query, target)`` pairs in ``excluded`` are skipped. The initial scan ``depth`` affects only performance.
    """
    distribute_package(terms.sparkSession)
    null_target = F.lit(None).cast(postings.schema["target"].dataType).alias("target")
    requests = _select_query_terms(terms).select(
        "query", "feature", F.col("weight").cast("double"), null_target
    )
    if excluded is not None:
        requests = union_all([requests, excluded.select("query", "target")])
    postings = postings.withColumn(
        "target", F.col("target").cast(requests.schema["target"].dataType)
    )
    with Scratch(terms.sparkSession, "best-targets") as scratch:
        requests, active_postings, current_depth = (
            scratch.save(requests.filter(F.col("query").isNotNull())),
            postings,
            depth,
        )
        candidates, oversized_requests = [], []
        while not (candidates and requests.isEmpty()):
            query_sizes = requests.groupBy("query").agg(
                (F.count("feature") * current_depth + F.count("target")).alias("size")
            )
            fits_in_block = F.col("size") <= ENTRIES_PER_BLOCK
            n_entries, n_oversized = query_sizes.agg(
                F.sum(F.when(fits_in_block, F.col("size"))), F.count_if(~fits_in_block)
            ).first()
            if n_oversized:
                oversized_queries = scratch.save(
                    query_sizes.filter(~fits_in_block).select("query")
                )
                oversized_requests.append(
                    join_skewed(requests, oversized_queries, ["query"], "left_semi")
                )
                requests = join_skewed(
                    requests, oversized_queries, ["query"], "left_anti"
                )
            scan_result = scratch.save(
                _find_candidates_at_depth(
                    current_depth,
                    depth,
                    requests,
                    active_postings,
                    k,
                    math.ceil((n_entries or 1) / ENTRIES_PER_BLOCK),
                )
            )
            candidates.append(scan_result.filter(F.col("points").isNotNull()))
            requests, current_depth = (
                scan_result.filter(F.col("points").isNull()).select(*_REQUEST_COLUMNS),
                current_depth * _DEPTH_GROWTH_FACTOR,
            )
            active_postings = join_skewed(
                postings,
                requests.select("feature").distinct(),
                ["feature"],
                "left_semi",
            )
        results = [
            _top_k_per_query(_complete_scores(union_all(candidates), postings), k)
        ]
        if oversized_requests:
            results.append(
                _top_k_per_query(
                    _score_with_joins(union_all(oversized_requests), postings), k
                )
            )
        score = (F.col("points") / FIXED_POINT_SCALE).alias("score")
        return materialize(
            union_all(results).select("query", "position", "target", score),
            "best-targets",
        )
