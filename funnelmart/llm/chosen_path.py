"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingles are grouped into one set with a 128-token MinHash signature.
2. All sets start in one bucket. Each bucket samples 1 / threshold signature positions on average,
   and for each position, sets with the same token form a child bucket. A similar pair therefore
   collides on about one path, while a dissimilar pair is quickly separated on all of them.
3. Buckets are split recursively until they are small or their sets are too similar to separate.
   These leaves are compared by brute force, with large ones tiled and distributed across tasks.
4. Independent runs repeat until a pair exactly at the threshold is found with the target recall.

A pair that occurs in several leaves is assigned to the first, so each link is counted once. Pairs
are only materialized in a tile's matrix, which is reduced to a count and a neighbour per set. Links
are verified on the full shingle sets, so there are no false positives.

Counting the links among n near-duplicates is O(n ** 2). Deduplication only needs the classes, so
it skips tiles whose sets are already connected and handles such a group in roughly O(n).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    unpack_list_array,
    map_blocks,
    map_partitions,
    offsets_to_segment_ids,
    unpack_binary_array,
    iter_sorted_groups,
    split_text_blocks,
)
from funnelmart.llm.learning import deterministic_uniform
from funnelmart.llm.shingles import SHINGLE_WORDS, shingle_sets
from funnelmart.llm.text import ROW_KEY, row_key, sanitize_text
from funnelmart.operators.graph import connected_components
from funnelmart.operators.joins import join_skewed, union_all
from funnelmart.operators.ranking import first_per_key
from funnelmart.runtime import Scratch, materialize

NUM_MINHASHES = 128

_SPLITS_PER_SHUFFLE = 4
_EXPECTED_DEPTH = 2 * _SPLITS_PER_SHUFFLE
# Stop splitting when a bucket's mean similarity, estimated from _PROBED_TOKENS tokens, reaches _DENSE * threshold.
_DENSE, _PROBED_TOKENS = 0.7, 48
_SHINGLES_PER_BLOCK = 1 << 20
# In a large leaf (more than _FEW_BLOCKS blocks), blocks are first connected along a tree with fan-out _BRANCHES.
_FEW_BLOCKS, _BRANCHES = 4, 8
_COLUMNS_PER_PRODUCT = 4096
_TILES_PER_BATCH = 256
# Each word of the broadcast bitmap takes about 50 bytes of driver memory.
_BITMAP_WORDS = 1 << 18
_PERMUTATIONS = (
    np.random.default_rng(0).integers(0, 1 << 32, NUM_MINHASHES, np.uint32) | 1
)
_LEFT, _RIGHT = 1, 2


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``recall`` applies to the worst case: a pair exactly at the threshold in the deepest buckets. Other
    pairs have higher recall. Buckets of up to ``bucket_size`` sets are compared without further splitting.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    recall: float = 0.999
    bucket_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size > 1
        ):
            raise ValueError(
                "the threshold must be 0.2 to 1, the recall below 1 and the bucket size 2 or more"
            )

    def agreement_odds(self) -> np.ndarray:
        """Return the binomial probabilities of 0, 1, ... matching tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, n) * p**n * q ** (NUM_MINHASHES - n)
                for n in range(NUM_MINHASHES + 1)
            ],
            float,
        )

    def least_agreement(self) -> int:
        """Return the minimum matching tokens required for exact verification. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(self.agreement_odds().cumsum(), (1 - self.recall) / 100)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall when a pair must survive ``depth`` splits."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        p_extra_branch, branches = math.modf(1 / self.threshold)
        p_collision = (np.arange(NUM_MINHASHES + 1) >= self.least_agreement()).astype(
            float
        )
        for _ in range(depth):
            p_miss = 1 - match_rate * p_collision
            p_collision = 1 - p_miss**branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
        match_pmf = self.agreement_odds()
        return next(
            runs
            for runs in count(1)
            if match_pmf @ (1 - p_collision) ** runs <= 1 - self.recall
        )


def _force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` to prevent a broadcast join.

    Spark would collect either side on the driver if its source files are small. Its size estimate ignores
    the fan-out of each set into dozens of buckets and the in-memory size of repeated leaves and tiles.
    """
    return rows.hint("merge")


def _compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature of 16-bit tokens per set."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    signatures = np.zeros((len(sets), NUM_MINHASHES), "<u2")
    for position, multiplier in enumerate(_PERMUTATIONS):
        signatures[sizes > 0, position] = np.minimum.reduceat(
            values * multiplier, starts
        )
    return signatures


def _build_minhash_rows(docs: DataFrame, width: int) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, width)
        return {
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "tokens": [signature.tobytes() for signature in _compute_minhashes(sets)],
        }

    rows = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    schema = "doc_id long, id_key long, text_key long, digest binary, size long, tokens binary"
    return map_blocks(rows, compute_signatures, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Explode each set (``set``, ``size``, ``tokens``) from its bucket, ``path``, into its descendant buckets."""
    for _ in range(_SPLITS_PER_SHUFFLE):
        branches = F.floor(deterministic_uniform("path") + 1 / threshold).cast("int")
        members = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), branches))
        )
        position = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_MINHASHES)).cast(
            "int"
        )
        members = members.withColumn(
            "path",
            F.xxhash64("path", "branch", F.substring("tokens", 2 * position + 1, 2)),
        )
    return members.drop("branch", "tokens")


def _num_blocks(n: Column, num_shingles: Column, settings: JoinSettings) -> Column:
    """Return the block count for ``n`` sets with ``num_shingles`` in total, such that two blocks fit in one task."""
    return F.least(
        F.ceil(
            F.greatest(n / settings.bucket_size, num_shingles / _SHINGLES_PER_BLOCK)
        ),
        n,
    )


def _build_buckets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the members of non-singleton buckets. Buckets with identical members share a ``leaf`` ID."""
    bucket_stats = members.groupBy("path").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("shingles"),
        F.bit_xor(F.xxhash64("set")).alias("leaf"),
    )
    bucketed = join_skewed(
        members.select("set", "path"),
        _force_shuffle_join(bucket_stats.filter(F.col("n") > 1)),
        ["path"],
    )
    return bucketed.select(
        "set",
        "path",
        "leaf",
        "n",
        _num_blocks(F.col("n"), F.col("shingles"), settings).alias("blocks"),
    )


def _find_low_similarity_paths(members: DataFrame, threshold: float) -> DataFrame:
    """Return the paths of buckets with low mean similarity, where splitting saves comparisons.

    With each token hashed to a random sign, the mean product of two sets' signs estimates their similarity.
    The mean over all pairs is derived from the squared sum, without enumerating the pairs.
    """
    signs = (
        F.signum(F.xxhash64(F.substring("tokens", 2 * position + 1, 2)))
        for position in range(_PROBED_TOKENS)
    )
    sign_sums = members.groupBy("path").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, signs)).alias("sums")
    )
    mean_square = (
        F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x * x) / _PROBED_TOKENS
    )
    return sign_sums.filter(
        (mean_square / F.col("n") - 1) / (F.col("n") - 1) < _DENSE * threshold
    ).select("path")


def _levels(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split buckets recursively, yielding the leaf members produced by each shuffle."""
    level = scratch.save(
        _build_buckets(_split_buckets(members, settings.threshold), settings)
    )
    is_large = F.col("n") > settings.bucket_size
    oversized = level.filter(is_large)
    with_signatures = oversized.join(_force_shuffle_join(sets), "set")
    if (
        oversized.isEmpty()
        or (
            paths_to_split := scratch.save(
                _find_low_similarity_paths(with_signatures, settings.threshold)
            )
        ).isEmpty()
    ):
        yield level
    else:
        yield level.filter(~is_large).unionByName(
            join_skewed(oversized, paths_to_split, ["path"], "left_anti")
        )
        members_to_split = join_skewed(
            oversized, paths_to_split, ["path"], "left_semi"
        ).join(_force_shuffle_join(sets), "set")
        yield from _levels(members_to_split, sets, settings, scratch)


def _leaves(sets: DataFrame, settings: JoinSettings, scratch: Scratch) -> DataFrame:
    """Return each set's leaves, largest first, using enough runs to reach the target recall at the maximum depth."""
    sets = sets.filter(F.col("size") > 0).select("set", "size", "tokens")
    all_levels, runs, max_depth = [], 0, _EXPECTED_DEPTH
    while runs < (required_runs := settings.runs_needed(max_depth)):
        roots = F.array(
            *(
                F.xxhash64(F.lit(settings.seed), F.lit(run))
                for run in range(runs, required_runs)
            )
        )
        levels = list(
            _levels(sets.withColumn("path", F.explode(roots)), sets, settings, scratch)
        )
        all_levels += levels
        runs, max_depth = required_runs, max(
            max_depth, len(levels) * _SPLITS_PER_SHUFFLE
        )
    leaves = F.sort_array(F.collect_set(F.struct("n", "leaf", "blocks")), asc=False)
    return union_all(all_levels).groupBy("set").agg(leaves.alias("leaves"))


def _explode_leaf_memberships(sets: DataFrame) -> DataFrame:
    """Explode ``leaves`` into one row per set and leaf, with the set's ``block`` and its ``earlier`` leaves."""
    memberships = sets.select("*", F.posexplode("leaves").alias("place", "entry"))
    block = F.pmod(F.xxhash64("set", "entry.leaf"), "entry.blocks").alias("block")
    earlier_leaves = F.slice("leaves.leaf", 1, F.col("place")).alias("earlier")
    return memberships.select(
        *sets.drop("leaves").columns,
        "entry.leaf",
        "entry.blocks",
        block,
        earlier_leaves,
    )


def _assign_tiles(members: DataFrame, partners: Column) -> DataFrame:
    """Assign each member a ``tile`` and ``side`` for every pairing of its block with a block in ``partners``."""
    block, partner = F.col("block"), F.col("partner")
    return members.withColumn("partner", F.explode(partners)).withColumns(
        {
            "tile": F.xxhash64(
                "leaf", F.least(block, partner), F.greatest(block, partner)
            ),
            "side": F.when(block < partner, _LEFT)
            .when(block > partner, _RIGHT)
            .otherwise(_LEFT | _RIGHT),
        }
    )


def _block_indices(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _assign_tree_tiles(members: DataFrame) -> DataFrame:
    """Assign all tiles of small leaves. In large leaves, pair each block only with itself, its parent and its children."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    children = F.sequence(block * _BRANCHES + 1, (block + 1) * _BRANCHES)
    neighbours = F.concat(F.array(block, F.floor((block - 1) / _BRANCHES)), children)
    valid_neighbours = F.filter(
        neighbours, lambda index: (index >= 0) & (index < num_blocks)
    )
    return _assign_tiles(
        members,
        F.when(num_blocks > _FEW_BLOCKS, valid_neighbours).otherwise(
            _block_indices(num_blocks)
        ),
    )


def _find_disconnected_leaves(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return multi-component leaves with their largest component (``main``) and block count for the rest (``stray_blocks``)."""
    component_stats = members.groupBy("leaf", "component").agg(
        F.count("*").alias("n"), F.sum("size").alias("shingles")
    )
    largest = F.max(F.struct("n", "shingles", "component"))
    num_blocks = _num_blocks(
        F.sum("n") - largest["n"], F.sum("shingles") - largest["shingles"], settings
    )
    leaves = component_stats.groupBy("leaf").agg(
        largest["component"].alias("main"), num_blocks.alias("stray_blocks")
    )
    return leaves.filter(F.col("stray_blocks") > 0)


def _assign_remaining_tiles(members: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign tiles for all pairs in ``leaves`` except within the main component. Sets outside it get the first blocks."""
    is_disconnected = F.col("component") != F.col("main")
    disconnected_blocks = F.col("stray_blocks")
    block = F.when(
        is_disconnected, F.pmod(F.xxhash64("set", "leaf"), disconnected_blocks)
    ).otherwise(disconnected_blocks + F.col("block"))
    num_partners = F.when(
        is_disconnected, disconnected_blocks + F.col("blocks")
    ).otherwise(disconnected_blocks)
    return _assign_tiles(
        join_skewed(members, _force_shuffle_join(leaves), ["leaf"]).withColumn(
            "block", block
        ),
        _block_indices(num_partners),
    )


def _intersection_sizes(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values each ``left`` list shares with each other ``right`` list by multiplying incidence matrices."""
    values, offsets = unpack_list_array(lists)
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    rows = offsets_to_segment_ids(offsets)[is_shared]
    columns = np.cumsum(frequencies > 1)[value_ids[is_shared]] - 1
    counts = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(frequencies > 1)
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(lists), min(num_columns - start, _COLUMNS_PER_PRODUCT)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _find_unseen_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of the pairs that share no earlier leaf."""
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides & _LEFT)
    right = np.flatnonzero(sides & _RIGHT)
    is_unseen = _intersection_sizes(tile["earlier"], left, right) == 0
    return (
        left,
        right,
        np.triu(is_unseen, 1) if sides[0] == _LEFT | _RIGHT else is_unseen,
    )


def _filter_candidates(
    tile: pa.RecordBatch, threshold: float, min_matches: int
) -> pa.RecordBatch:
    """Keep the rows of a tile that are in a candidate pair, based on set sizes and MinHash signatures."""
    left, right, is_unseen = _find_unseen_pairs(tile)
    sizes = tile["size"].to_numpy()
    signatures = (
        unpack_binary_array(tile["tokens"])[0].view("<u2").reshape(-1, NUM_MINHASHES)
    )
    ratios = sizes[left, None] / sizes[right]
    left_idx, right_idx = np.nonzero(
        is_unseen & (np.minimum(ratios, 1 / ratios) >= threshold - 1e-12)
    )
    is_candidate = np.zeros(len(tile), bool)
    for start in range(0, len(left_idx), _COLUMNS_PER_PRODUCT):
        left_rows = left[left_idx[start:][:_COLUMNS_PER_PRODUCT]]
        right_rows = right[right_idx[start:][:_COLUMNS_PER_PRODUCT]]
        is_similar = (signatures[left_rows] == signatures[right_rows]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        is_candidate[left_rows[is_similar]] = is_candidate[right_rows[is_similar]] = (
            True
        )
    return tile.take(np.flatnonzero(is_candidate))


def _min_connected_ids(
    ids: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the minimum ID in each row's connected component, given edges between ``left_rows`` and ``right_rows``."""
    min_ids = ids.copy()
    while (min_ids[left_rows] != min_ids[right_rows]).any():
        np.minimum.at(min_ids, left_rows, min_ids[right_rows])
        np.minimum.at(min_ids, right_rows, min_ids[left_rows])
    return min_ids


def _verify_candidates(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    Return each linked ``set`` with its matching document count (``partners``) and tile-local component ID (``anchor``).
    """
    left, right, is_unseen = _find_unseen_pairs(tile)
    sizes = tile["shingles"].value_lengths().to_numpy()
    overlaps = _intersection_sizes(tile["shingles"], left, right)
    left_idx, right_idx = np.nonzero(
        is_unseen
        & (overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold)
    )
    left_rows = left[left_idx]
    right_rows = right[right_idx]
    ids = tile["set"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left_rows, copies[right_rows], len(ids)) + np.bincount(
        right_rows, copies[left_rows], len(ids)
    )
    columns = {
        "set": ids,
        "partners": link_counts.astype(np.int64),
        "anchor": _min_connected_ids(ids, left_rows, right_rows),
    }
    return pa.record_batch(
        {name: values[link_counts > 0] for name, values in columns.items()}
    )


def _map_tiles(
    seats: DataFrame,
    process_tile: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = map(process_tile, iter_sorted_groups(preprocess(batches), "tile"))
        return map(pa.concat_batches, batched(results, _TILES_PER_BATCH))

    # Tiles are cheap to shuffle but expensive to compare, so Spark must not coalesce their partitions. Unlike
    # hash partitioning, range partitioning balances by row count, so two large tiles do not share a task.
    num_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_partitions(
        seats.repartitionByRange(num_partitions, "tile").sortWithinPartitions("tile"),
        process_partition,
        schema,
    )


def _prefilter_by_bitmap(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Drop most non-matching rows before the shuffle using a broadcast bitmap of bounded size."""
    word = F.pmod(F.shiftright("text_key", 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, int(text_key & 63))")
    bitmap = F.broadcast(lookup_keys.groupBy(word).agg(F.bit_or(bit).alias("bits")))
    return (
        rows.select("*", word)
        .join(bitmap, "word")
        .filter(bit.bitwiseAND(F.col("bits")) != 0)
        .drop("word", "bits")
    )


def _lookup_rows(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Join ``lookup_keys`` to ``rows`` on the row key, keeping one match per key."""
    return first_per_key(
        _force_shuffle_join(lookup_keys).join(rows, list(ROW_KEY)),
        ROW_KEY,
        ["text_key"],
    )


def _links(
    docs: DataFrame,
    sets: DataFrame,
    seats: DataFrame,
    settings: JoinSettings,
    scratch: Scratch,
) -> DataFrame:
    """Find verified links for the tile assignments in ``seats``.

    Filter by MinHash signature before the exact comparison, so a text is only shuffled to tiles where it may have a link.
    """
    threshold = settings.threshold
    width = settings.width
    min_matches = settings.least_agreement()

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_blocks(batches):
            shingles = pa.array(
                shingle_sets(block["text"], width), pa.list_(pa.uint64())
            )
            yield block.drop_columns(["text"]).append_column("shingles", shingles)

    assignment_cols = ("tile", "side", "earlier")
    candidates = _map_tiles(
        seats.select("set", "size", "tokens", *assignment_cols),
        lambda tile: _filter_candidates(tile, threshold, min_matches),
        "set long, tile long, side int, earlier array<long>",
    )
    assignments_by_set = candidates.groupBy("set").agg(
        F.collect_list(F.struct(*assignment_cols)).alias("seats")
    )
    keys = sets.select("set", "copies", "first.id_key", "first.text_key")
    lookup_keys = scratch.save(
        assignments_by_set.join(_force_shuffle_join(keys), "set")
    )
    prefiltered_docs = _prefilter_by_bitmap(
        docs.select(*row_key(), sanitize_text().alias("text")), lookup_keys
    )
    texts = _lookup_rows(prefiltered_docs, lookup_keys).select(
        "set", "copies", "text", F.inline("seats")
    )
    schema = "set long, partners long, anchor long"
    return scratch.save(
        _map_tiles(
            texts,
            lambda tile: _verify_candidates(tile, threshold),
            schema,
            with_shingles,
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Return each linked ``set`` with its connected ``component`` and total ``partners`` count."""
    nodes = links.groupBy(F.col("set").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    edges = links.select(F.col("set").alias("source"), F.col("anchor").alias("target"))
    return connected_components(nodes, edges).withColumnRenamed("node", "set")


def _connect_all_tiles(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Compute connected components from every tile of every leaf, so that all links are counted."""
    members = _explode_leaf_memberships(
        _leaves(sets, settings, scratch).join(_force_shuffle_join(sets), "set")
    )
    return _find_components(
        _links(
            docs,
            sets,
            _assign_tiles(members, _block_indices(F.col("blocks"))),
            settings,
            scratch,
        )
    )


def _connect_pruned_tiles(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Compute the same components as ``_connect_all_tiles`` from fewer tiles, with only partial link counts.

    A tree of tiles connects most sets in a large leaf. Further links among them cannot change the
    components, so only the remaining disconnected sets are then compared with the whole leaf.
    """
    leaves = scratch.save(_leaves(sets, settings, scratch))
    assignments = _assign_tree_tiles(
        _explode_leaf_memberships(leaves.join(_force_shuffle_join(sets), "set"))
    )
    components = _find_components(_links(docs, sets, assignments, settings, scratch))
    large_leaf_sets = leaves.filter(F.array_max("leaves.blocks") > _FEW_BLOCKS)
    if large_leaf_sets.isEmpty():
        return components

    components = scratch.save(components)
    component = F.coalesce("component", "set").alias("component")
    with_components = large_leaf_sets.join(
        _force_shuffle_join(components), "set", "left"
    ).select("set", "leaves", component)
    members = _explode_leaf_memberships(
        with_components.join(_force_shuffle_join(sets), "set")
    ).filter(F.col("blocks") > _FEW_BLOCKS)
    disconnected_leaves = scratch.save(_find_disconnected_leaves(members, settings))
    if disconnected_leaves.isEmpty():
        return components
    new_links = _links(
        docs,
        sets,
        _assign_remaining_tiles(members, disconnected_leaves),
        settings,
        scratch,
    )
    return (
        components
        if new_links.isEmpty()
        else _find_components(
            new_links.unionByName(components.withColumnRenamed("component", "anchor"))
        )
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, connect: Callable[..., DataFrame]
) -> DataFrame:
    """Materialize each row's ``doc_id``, class representative (``leader``) and ``n_links`` as counted by ``connect``."""
    with Scratch(docs.sparkSession, "chosen-path") as scratch:
        rows = scratch.save(_build_minhash_rows(docs, settings.width))
        sets = scratch.save(
            rows.groupBy("digest", "size", "tokens").agg(
                F.min("row").alias("set"),
                F.count("*").alias("copies"),
                F.min(
                    F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
                ).alias("first"),
            )
        )
        components = connect(docs, sets, settings, scratch)
        members = scratch.save(
            components.join(
                _force_shuffle_join(sets.select("set", "digest", "first")), "set"
            )
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        with_representatives = join_skewed(
            members, _force_shuffle_join(representatives), ["component"]
        ).select("digest", "partners", "leader")
        classes = sets.join(
            _force_shuffle_join(with_representatives), "digest", "left"
        ).select(
            "digest",
            F.coalesce("leader", "first").alias("leader"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
        classified = join_skewed(
            rows.select("doc_id", *ROW_KEY, "digest"),
            _force_shuffle_join(classes),
            ["digest"],
        )
        return materialize(classified.drop("digest"), "classes")


def find_near_duplicate_classes(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every input row.

    ``n_links`` counts the other rows that meet the similarity threshold (inclusive). A class is a
    connected component of these links, identified by its smallest ``doc_id``, or null if it has none.
    Case and spacing are ignored, and long texts are not truncated. A text shorter than one shingle
    only matches texts with the same words. Null, empty and blank texts are duplicates of each other,
    and repeated rows count as ordinary duplicates. Other columns are ignored. Empty input returns
    an empty result.
    """
    class_id = F.when(~F.col("leader.unnamed"), F.col("leader.id_key")).alias(
        "class_id"
    )
    return _cluster_documents(
        docs, settings or JoinSettings(), _connect_all_tiles
    ).select("doc_id", class_id, "n_links")


def deduplicate_documents(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Keep exactly one row per class, choosing the smallest ``doc_id`` and preserving all columns.

    Uses the same classes as ``find_near_duplicate_classes``, but avoids comparing all pairs in large classes.
    """
    is_representative = (F.col("id_key") == F.col("leader.id_key")) & (
        F.col("text_key") == F.col("leader.text_key")
    )
    representatives = (
        _cluster_documents(docs, settings or JoinSettings(), _connect_pruned_tiles)
        .filter(is_representative)
        .select(*ROW_KEY)
        .distinct()
    )
    return _lookup_rows(
        docs.select(*row_key(), F.struct("*").alias("row")), representatives
    ).select("row.*")
