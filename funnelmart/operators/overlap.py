"""Exact set overlap and similarity joins that avoid comparing every pair of sets with a common element.

Input rows are distinct, non-null ``(set, element)`` pairs. Both joins use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): with elements ordered by ascending frequency, two sets that share
enough elements must share one of their rarer ones. The most frequent elements, such as a crawler
or a bulk order, therefore generate no candidate pairs but still count toward every overlap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.operators.joins import join_skewed
from funnelmart.runtime import materialize

_SETS_PER_TILE = 256
_PREFIX_OVERLAP_DIVISOR = 8


def _filter_shared_elements(members: DataFrame) -> DataFrame:
    """Keep rows whose element occurs in multiple sets, adding the number of those sets as ``spread``."""
    frequencies = (
        members.groupBy("element")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    return materialize(
        join_skewed(members, frequencies, ["element"]), "shared-elements"
    )


def _self_join_prefixes(prefixes: DataFrame, left_filter: Column) -> DataFrame:
    """Self-join prefix rows on element, aliased ``a`` and ``b``, splitting frequent elements into tiles."""
    tile_counts = prefixes.groupBy("element").agg(
        F.ceil(F.count("*") / _SETS_PER_TILE).alias("tiles")
    )
    tiled = materialize(join_skewed(prefixes, tile_counts, ["element"]), "prefixes")
    left = tiled.filter(left_filter).withColumn(
        "tile", F.pmod(F.xxhash64("set"), "tiles")
    )
    right = tiled.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return left.alias("a").join(right.hint("merge").alias("b"), ["element", "tile"])


def find_overlapping_sets(rows: DataFrame, set_col: str, element_col: str) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with at least two common elements, with the overlap size as ``shared``.

    Each set's prefix excludes its most frequent element. Only a pair's most frequent common element can be
    excluded, and it is then the rarer of the two excluded elements, so one lookup completes the count.
    """
    members = _filter_shared_elements(
        rows.select(F.col(set_col).alias("set"), F.col(element_col).alias("element"))
    )
    most_frequent = members.groupBy("set").agg(
        F.max(F.struct("spread", "element")).alias("held")
    )
    prefixes = (
        join_skewed(members, most_frequent, ["set"])
        .filter(F.col("element") != F.col("held.element"))
        .drop("spread")
    )
    prefix_overlaps = (
        _self_join_prefixes(prefixes, F.lit(True))
        .filter(F.col("a.set") < F.col("b.set"))
        .groupBy(
            F.col("a.set").alias("set_a"),
            F.col("b.set").alias("set_b"),
            F.least("a.held", "b.held")["element"].alias("open_element"),
            F.when(F.col("a.held") < F.col("b.held"), F.col("b.set"))
            .otherwise(F.col("a.set"))
            .alias("open_set"),
        )
        .agg(F.count("*").alias("shared"))
    )
    member_lookup = members.select(
        F.col("element").alias("open_element"), F.col("set").alias("open_set"), "spread"
    )
    return (
        join_skewed(
            prefix_overlaps, member_lookup, ["open_set", "open_element"], "left"
        )
        .select(
            "set_a",
            "set_b",
            (F.col("shared") + F.col("spread").isNotNull().cast("int")).alias("shared"),
        )
        .filter(F.col("shared") >= 2)
    )


def link_overlapping_sets(rows: DataFrame, set_col: str, element_col: str) -> DataFrame:
    """Return ``(source, target)`` edges connecting the same sets as ``find_overlapping_sets``, without listing all pairs.

    Duplicate sets are linked to the one with the smallest ID, which represents them. Two sets with two
    common elements form a 4-cycle, and each cycle is found from its highest-degree vertex (Chiba and
    Nishizeki, 1985). If that vertex is an element, all sets it shares with the opposite element
    are linked as a star, so the cost of two bulk orders is linear in their size.
    """
    members = _filter_shared_elements(
        rows.select(F.col(set_col).alias("set"), F.col(element_col).alias("element"))
    )
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (0, 1))
    ).alias("contents")
    sets = (
        members.groupBy("set")
        .agg(F.count("*").alias("size"), fingerprint)
        .filter(F.col("size") > 1)
    )
    canonical_ids = sets.groupBy("contents").agg(F.min("set").alias("twin"))
    set_to_canonical = materialize(
        join_skewed(sets, canonical_ids, ["contents"]).drop("contents"), "twin-sets"
    )
    deduped = _filter_shared_elements(
        join_skewed(
            members.drop("spread"),
            set_to_canonical.filter("set = twin").drop("twin"),
            ["set"],
        )
    )
    other = deduped.toDF(*(f"other_{name}" for name in deduped.columns))

    set_paths = join_skewed(
        deduped.filter("size >= spread"),
        other.withColumnRenamed("other_element", "element"),
        ["element"],
    )
    set_pairs = set_paths.filter(
        F.struct("size", "set") > F.struct("other_size", "other_set")
    ).groupBy("set", "other_set")

    pair_keys = ["element", "other_element"]
    element_paths = join_skewed(
        deduped.filter("spread > size"),
        other.withColumnRenamed("other_set", "set"),
        ["set"],
    )
    element_pairs = element_paths.filter(
        F.struct("spread", "element") > F.struct("other_spread", "other_element")
    )
    star_centres = (
        element_pairs.groupBy(*pair_keys)
        .agg(F.min("set").alias("centre"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        set_to_canonical.select("set", "twin")
        .union(set_pairs.count().filter("count > 1").drop("count"))
        .union(
            join_skewed(element_pairs, star_centres, pair_keys).select("set", "centre")
        )
        .toDF("source", "target")
    )


def find_similar_sets(
    rows: DataFrame,
    set_col: str,
    element_col: str,
    threshold: Fraction,
    min_size: int = 1,
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with ``jaccard >= threshold``, with the overlap size as ``shared``.

    Sets with fewer than ``min_size`` elements are ignored.

    Prefixes are extended so that they must contain an eighth of a pair's required overlap (Wang, Li and
    Feng, 2012), which prunes chance matches between large sets. Candidates must also pass a positional
    filter (Xiao et al., 2008) and a bitmap filter on 64-bit set signatures (Sandes, Teodoro and Melo, 2020)
    before their overlap is counted. None of these filters produces false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= size_sum * threshold.numerator
        )

    def min_overlap(size_sum: Column) -> Column:
        return F.ceil(
            size_sum
            * threshold.numerator
            / (threshold.numerator + threshold.denominator)
        )

    def prefix_cutoff(overlap: Column) -> Column:
        return overlap - F.floor(overlap / _PREFIX_OVERLAP_DIVISOR)

    all_members = rows.select(
        F.col(set_col).alias("set"), F.col(element_col).alias("element")
    )
    sets = all_members.groupBy("set").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.expr("shiftleft(1L, pmod(hash(element), 64))")).alias("signature"),
    )
    members = _filter_shared_elements(
        join_skewed(all_members, sets.filter(F.col("size") >= min_size), ["set"])
    )

    # ``rest`` counts a set's elements that are at least as frequent as this one. The window runs over
    # a set's distinct frequencies, so each window partition has at most sqrt(2 * input rows) rows.
    frequency_window = Window.partitionBy("set").orderBy(F.desc("spread"))
    cumulative_counts = (
        members.groupBy("set", "spread")
        .count()
        .withColumn("rest", F.sum("count").over(frequency_window))
    )
    in_prefix = F.col("rest") >= prefix_cutoff(
        F.ceil(F.col("size") * threshold.numerator / threshold.denominator)
    )
    prefixes = (
        join_skewed(members, cumulative_counts, ["set", "spread"])
        .filter(in_prefix)
        .drop("spread", "count")
    )

    size_sum = F.col("a.size") + F.col("b.size")
    a_is_smaller = F.struct("a.size", "a.set") < F.struct("b.size", "b.set")
    hamming_distance = F.bit_count(
        F.col("a.signature").bitwiseXOR(F.col("b.signature"))
    )
    required_overlap = min_overlap(F.col("both_sizes"))
    candidates = (
        _self_join_prefixes(
            prefixes, F.col("rest") >= prefix_cutoff(min_overlap(F.col("size") * 2))
        )
        .filter(F.least("a.rest", "b.rest") >= prefix_cutoff(min_overlap(size_sum)))
        .filter(
            meets_threshold(size_sum - hamming_distance, size_sum * 2) & a_is_smaller
        )
        .groupBy(
            F.col("a.set").alias("smaller"),
            F.col("b.set").alias("set"),
            size_sum.alias("both_sizes"),
        )
        .count()
        .filter(F.col("count") > required_overlap - prefix_cutoff(required_overlap))
    )
    candidate_elements = join_skewed(
        candidates,
        members.select(F.col("set").alias("smaller"), "element"),
        ["smaller"],
    )
    return (
        candidate_elements.join(members, ["set", "element"], "left_semi")
        .groupBy("smaller", "set", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .filter(meets_threshold(F.col("shared"), F.col("both_sizes")))
        .select(
            F.least("smaller", "set").alias("set_a"),
            F.greatest("smaller", "set").alias("set_b"),
            "shared",
            (F.col("shared") / (F.col("both_sizes") - F.col("shared"))).alias(
                "jaccard"
            ),
        )
    )
