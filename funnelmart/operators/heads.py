"""Per-task step of ``scoring``: score a block of queries against the heads (top entries) of their posting lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are summed as fixed-point integers so that results do not depend on summation order.
FIXED_POINT_SCALE = 10**12

_DEPTH_GROWTH_FACTOR = 4
_PAIRS_PER_CHUNK = 1 << 18


def _fixed_point_scores(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.floor(weights * np.nan_to_num(values) * FIXED_POINT_SCALE).astype(
        np.int64
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges and return the range index and value of each element."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - lengths.cumsum())[range_idx],
    )


def _encode_values(values: pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy().astype(np.int64)


class ScoringBlock:
    """Query terms, excluded targets and posting list heads. Each (query, target) pair is encoded as one integer."""

    def __init__(self, rows: pa.Table, k: int):
        heads = rows.filter(pc.is_null(rows["query"]))
        self.asks = rows.select(["query", "feature", "weight", "target"]).filter(
            pc.is_valid(rows["query"])
        )
        self.k, self.queries = k, pc.unique(self.asks["query"])
        entries = pc.list_flatten(heads["targets"])
        self.targets = pc.unique(entries).sort()
        self.width = max(len(self.targets), 1)

        self.lengths = (
            pc.list_value_length(heads["targets"]).to_numpy().astype(np.int64)
        )
        self.starts = self.lengths.cumsum() - self.lengths
        self.bounds = heads["bound"].to_numpy()
        self.entries = _encode_values(entries, self.targets)
        self.values = pc.list_flatten(heads["values"]).to_numpy()
        entry_keys = (
            _expand_ranges(self.starts, self.lengths)[0] * self.width + self.entries
        )
        order = entry_keys.argsort()
        self.places, self.values_by_place = entry_keys[order], self.values[order]

        self.query, self.weight = (
            _encode_values(self.asks["query"], self.queries),
            self.asks["weight"].to_numpy(),
        )
        self.head = _encode_values(
            self.asks["feature"], heads["feature"].combine_chunks()
        )
        excluded = _encode_values(self.asks["target"], self.targets)
        self.barred = (self.query * self.width + excluded)[
            (excluded >= 0) & pc.is_valid(self.asks["target"]).to_numpy()
        ]

    def score(self, depth: int, min_depth: int) -> pa.Table:
        """Return candidates with their scores (``points``), their pending lookups, and the rows of unresolved queries.

        Scanning starts at ``depth``. Beyond ``min_depth``, it continues only while unread head entries account
        for at least half of the slack, the upper bound on the score that unread entries can add.
        """
        terms = np.flatnonzero(self.head >= 0)
        terms = terms[self.query[terms].argsort(kind="stable")]
        results = []
        is_resolved = np.ones(len(self.queries), bool)
        while len(terms):
            scan_deeper = np.zeros(len(self.queries), bool)
            for chunk in self._portions(terms, depth):
                query_idx = np.unique(self.query[chunk])
                candidates, chunk_resolved, chunk_scan_deeper = self._read(
                    chunk, depth, depth < min_depth
                )
                results += candidates
                is_resolved[query_idx], scan_deeper[query_idx] = (
                    chunk_resolved[query_idx],
                    chunk_scan_deeper[query_idx],
                )
            terms = terms[scan_deeper[self.query[terms]]]
            depth = depth * _DEPTH_GROWTH_FACTOR
        unresolved = self.asks.filter(pa.array(~is_resolved[self.query]))
        unresolved = unresolved.append_column(
            "points", pa.nulls(len(unresolved), pa.int64())
        )
        return pa.concat_tables(
            [unresolved, *results], promote_options="default"
        ).combine_chunks()

    def _portions(self, terms: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        n_read = np.minimum(self.lengths[self.head[terms]], depth)
        query = self.query[terms]
        chunk_ids = (n_read.cumsum() - n_read)[
            query.searchsorted(query)
        ] // _PAIRS_PER_CHUNK
        return iter(np.split(terms, np.flatnonzero(np.diff(chunk_ids)) + 1))

    def _rank(
        self, pair_query: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given pairs in ascending order, return a per-query top-k mask and each query's k-th score (0 if none)."""
        ranks = np.empty(len(pair_query), np.int64)
        kth_score = np.zeros(len(self.queries), np.int64)
        sizes = np.bincount(pair_query)
        ranks[np.lexsort((-scores, pair_query))] = _expand_ranges(
            np.ones_like(sizes), sizes
        )[1]
        kth_score[pair_query[ranks == self.k]] = scores[ranks == self.k]
        return ranks <= self.k, kth_score

    def _read(
        self, terms: np.ndarray, depth: int, force_deeper: bool
    ) -> tuple[list[pa.Table], np.ndarray, np.ndarray]:
        """Scan to ``depth``. Return the candidates and masks of resolved queries and those to scan deeper locally."""
        query = self.query[terms]
        head = self.head[terms]
        weight = self.weight[terms]
        n = len(self.queries)
        n_read = np.minimum(self.lengths[head], depth)
        has_more = self.lengths[head] > depth
        bound = np.where(
            has_more,
            self.values[self.starts[head] + depth * has_more],
            self.bounds[head],
        )
        is_truncated = ~np.isnan(bound)
        max_unread = _fixed_point_scores(weight, bound)

        term_idx, entry_idx = _expand_ranges(self.starts[head], n_read)
        scanned_pairs = query[term_idx] * self.width + self.entries[entry_idx]
        is_allowed = ~pc.is_in(scanned_pairs, pa.array(self.barred)).to_numpy(
            zero_copy_only=False
        )
        term_idx, contribs = (
            term_idx[is_allowed],
            _fixed_point_scores(weight[term_idx], self.values[entry_idx])[is_allowed],
        )
        pairs, pair_idx = np.unique(scanned_pairs[is_allowed], return_inverse=True)
        pair_query = pairs // self.width
        scores = _sum_by_group(pair_idx, contribs, len(pairs))

        kth_score = self._rank(pair_query, scores)[1]
        slack = _sum_by_group(query, max_unread, n)
        n_truncated = _sum_by_group(query, is_truncated, n)
        is_candidate = (
            scores
            + slack[pair_query]
            - _sum_by_group(pair_idx, max_unread[term_idx], len(pairs))
            >= kth_score[pair_query]
        )
        # An exact score costs one lookup per truncated list, so scan deeper if a query would need too many lookups.
        is_cheap = (
            _sum_by_group(pair_query, is_candidate, n) * n_truncated
            <= _sum_by_group(query, n_read, n) * _DEPTH_GROWTH_FACTOR
        )
        is_resolved = (n_truncated == 0) | ((kth_score > slack) & is_cheap)
        should_deepen = force_deeper | (
            2 * _sum_by_group(query, _fixed_point_scores(weight, self.bounds[head]), n)
            <= slack
        )
        is_selected = is_candidate & is_resolved[pair_query]
        full_list_scores = _sum_by_group(
            pair_idx, contribs * ~is_truncated[term_idx], len(pairs)
        )
        candidates = self._complete(
            pairs[is_selected], full_list_scores[is_selected], terms[is_truncated]
        )
        return (
            candidates,
            is_resolved,
            ~is_resolved & should_deepen & (_sum_by_group(query, has_more, n) > 0),
        )

    def _complete(
        self, pairs: np.ndarray, scores: np.ndarray, truncated_terms: np.ndarray
    ) -> list[pa.Table]:
        """Add scores from the heads of ``truncated_terms``, and emit lookups for lists whose tails may contribute."""
        pair_query, target = np.divmod(pairs, self.width)
        starts = self.query[truncated_terms].searchsorted(pair_query)
        pair_idx, term_idx = _expand_ranges(
            starts,
            self.query[truncated_terms].searchsorted(pair_query, "right") - starts,
        )
        head = self.head[truncated_terms[term_idx]]
        weight = self.weight[truncated_terms[term_idx]]
        lookup_keys = head * self.width + target[pair_idx]
        entry_idx = self.places.searchsorted(lookup_keys).clip(max=len(self.places) - 1)
        is_found = self.places[entry_idx] == lookup_keys
        may_be_in_tail = ~is_found & ~np.isnan(self.bounds[head])

        scores = scores + _sum_by_group(
            pair_idx,
            _fixed_point_scores(weight, self.values_by_place[entry_idx]) * is_found,
            len(pairs),
        )
        upper_bounds = scores + _sum_by_group(
            pair_idx,
            _fixed_point_scores(weight, self.bounds[head]) * may_be_in_tail,
            len(pairs),
        )
        is_top_k, kth_score = self._rank(pair_query, scores)
        is_candidate = is_top_k | (
            (upper_bounds > scores) & (upper_bounds >= kth_score[pair_query])
        )
        needs_lookup = may_be_in_tail & is_candidate[pair_idx]
        lookups = self.asks.take(truncated_terms[term_idx[needs_lookup]]).set_column(
            3, "target", self.targets.take(target[pair_idx[needs_lookup]])
        )
        key_columns = {
            "query": self.queries.take(pair_query[is_candidate]),
            "target": self.targets.take(target[is_candidate]),
        }
        return [
            pa.table(key_columns | {"points": scores[is_candidate]}),
            lookups.append_column("points", pa.array(np.zeros(len(lookups), np.int64))),
        ]
