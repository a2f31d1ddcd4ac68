"""Joins and unions that the DataFrame API has no single call for."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.runtime import Scratch, broadcast_if_small

_COPIES_PER_BLOCK = 10_000
# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
_LANES_PER_PARTITION, _LEAST_LANE_ROWS = 16, 250
# Bloom filter size in 64-bit words, and the hash offsets used to derive bit positions within a word.
_FILTER_WORDS = 1_000_000
_BIT_NUMBERS_AT = (40, 46, 52)
_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def missing_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``target``, using a null-safe anti join."""
    target_keys_df = target.select(*(F.col(key).alias(f"_known_{key}") for key in keys))
    return rows.join(
        target_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_known_{key}")) for key in keys],
        "left_anti",
    )


def _digest(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(*keys).alias("_digest")


@dataclass(frozen=True)
class KeyHashes:
    """Distinct hashes (``digests``) of the join ``keys``, used to filter rows for candidate matches."""

    digests: DataFrame
    keys: Sequence[Column | str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[Column | str]) -> "KeyHashes":
        """Build the set of distinct key hashes in ``rows``."""
        return cls(rows.select(_digest(keys)).distinct(), keys)

    def shared_with(self, rows: DataFrame, scratch: Scratch) -> "KeyHashes":
        """Return the key hashes that also occur in ``rows``.

        Only hashes are shuffled to compute the intersection. When two large tables share few keys, the
        result is broadcast, so both can be split into matched and unmatched rows without a shuffle.
        """
        shared_df = (
            rows.select(_digest(self.keys))
            .join(self.digests, "_digest", "left_semi")
            .distinct()
        )
        return KeyHashes(broadcast_if_small(scratch.save(shared_df)), self.keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key hash is in this set."""
        return self._filter(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key hash is not in this set."""
        return self._filter(rows, "left_anti")

    def sift(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` with a Bloom filter, keeping all ``matching`` rows and some false positives.

        The filter is bounded in size and always broadcast, so ``rows`` is never shuffled. The false positive
        rate is negligible at a million hashes, about 1/16 at ten million, and over 50% beyond forty million.
        """
        word_index = F.pmod("_digest", _FILTER_WORDS)
        mask = reduce(
            Column.bitwiseOR,
            (
                F.expr(f"1L << int((_digest >> {shift}) & 63)")
                for shift in _BIT_NUMBERS_AT
            ),
        )
        masks_df = self.digests.select(word_index.alias("_word"), mask.alias("_bits"))
        bloom_df = F.broadcast(
            masks_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return (
            rows.select("*", _digest(self.keys))
            .join(bloom_df, might_contain, "left_semi")
            .drop("_digest")
        )

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        return (
            rows.select("*", _digest(self.keys))
            .join(self.digests, "_digest", how)
            .drop("_digest")
        )


def semi_join_by_hash(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of ``existing_df`` whose key hash occurs in ``incoming_df``.

    The result includes all true matches and, rarely, hash collisions. The hashes of a small
    incoming batch are broadcast, which avoids shuffling a large existing table.
    """
    return KeyHashes.of(incoming_df, keys).matching(existing_df)


def anti_join_by_hash(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of ``existing_df`` that ``semi_join_by_hash`` excludes."""
    return KeyHashes.of(incoming_df, keys).others(existing_df)


def upsert(target: DataFrame, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` merged with ``updates_df``, replacing rows with matching keys and inserting the rest."""
    return missing_rows(updates_df, target, keys).unionByName(updates_df)


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key hash (``_route``) by content, and replicate its lookup rows for every salt.

    The number of hot keys broadcast is capped at the shuffle partition count. Any other key has
    fewer rows than an average partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        rows.groupBy("_route")
        .count()
        .orderBy(F.desc("count"), "_route")
        .limit(num_partitions)
    )
    required_salts = F.least(
        F.ceil(F.col("count") / _LEAST_LANE_ROWS),
        F.lit(_LANES_PER_PARTITION * num_partitions),
    )
    salt_counts_df = F.broadcast(
        hot_keys_df.select("_route", required_salts.alias("_width"))
    )
    num_salts = F.coalesce("_width", F.lit(1))
    row_hash = F.xxhash64(
        *(f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts_df, "_route", "left")
            .withColumn("_salt", salt)
            .drop("_width")
        )

    return add_salt(rows, F.pmod(row_hash, num_salts)), add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A lookup that was just aggregated
    by ``keys`` breaks the first condition, and grouping by ``keys`` afterwards breaks the second.
    Adding one bit of the key hash to the join keys gives the join its own partitioning, which meets
    both with minimal shuffle overhead. A lookup that turns out to be small is still broadcast.

    If AQE skew joins are disabled, hot keys are salted instead, which takes an extra pass to
    count them. ``how`` must be an inner join or any type of left join.
    """
    aqe_skew_enabled = all(
        rows.sparkSession.conf.get(setting).lower() == "true"
        for setting in _SKEW_JOIN_SETTINGS
    )
    partition_key = (
        F.xxhash64(*keys) < 0 if aqe_skew_enabled else F.xxhash64(*keys)
    ).alias("_route")
    rows, lookup_df, extra_keys = (
        rows.select("*", partition_key),
        lookup_df.select("*", partition_key),
        ["_route"],
    )
    if not aqe_skew_enabled:
        (rows, lookup_df), extra_keys = _salt_hot_keys(rows, lookup_df), [
            "_route",
            "_salt",
        ]
    return rows.join(lookup_df, [*keys, *extra_keys], how).drop(*extra_keys)


def explode_range(rows: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row with ``index_col`` from 1 to ``num_copies``, dropping rows where ``num_copies`` is below 1.

    Large ranges are split into blocks and repartitioned across the cluster before they are exploded.
    """
    block_starts = F.sequence(
        F.lit(1).cast("long"), num_copies, F.lit(_COPIES_PER_BLOCK).cast("long")
    )
    blocks_df = rows.filter(num_copies > 0).withColumn(
        "_block", F.explode(block_starts)
    )
    repartitioned_df = blocks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *blocks_df.columns
    )
    indices = F.sequence(
        "_block", F.least(F.col("_block") + (_COPIES_PER_BLOCK - 1), num_copies)
    )
    return repartitioned_df.withColumn(index_col, F.explode(indices)).drop("_block")
