"""Recommend items that a visitor has not interacted with yet.

The item-to-item model stores every co-browsed item pair. A candidate's score is the mean transition
probability from the items in the visitor's history, plus its share of all traffic. The top-k results
are exact, but a popular item's neighbour list is scanned only as far as it can affect them, so the
cost does not scale with visitors times items. ``events`` may contain duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.operators.joins import join_skewed, union_with_label
from funnelmart.operators.ranking import global_running_sums
from funnelmart.operators.scoring import best_targets
from funnelmart.plans.affinity import browsed_together, touches
from funnelmart.plans.conversion import VISITOR_ITEM_KEY
from funnelmart.runtime import materialized, run_concurrently, store

# Pseudocount added to each item's total weight, so that a single chance co-occurrence has little effect.
_SHRINKAGE = 10


def get_visitor_item_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct visitor-item pairs with at least one interaction."""
    return touches(events).select(*VISITOR_ITEM_KEY).distinct()


@dataclass(frozen=True)
class Recommender:
    """Item-to-item recommender with a popularity term.

    ``links`` holds the transition probability (``chance``) from ``item_id`` to ``other_item_id``.
    ``popularity`` holds each item's ``rank`` and traffic ``share``.
    """

    links: DataFrame
    popularity: DataFrame

    @classmethod
    def train(cls, events: DataFrame, folder: str) -> "Recommender":
        """Train a model and save it to a new ``folder``."""

        def build_links() -> DataFrame:
            with materialized(browsed_together(events), "browsed-together") as pairs:
                totals = pairs.groupBy("item_id").agg(F.sum("weight").alias("total"))
                probability = (F.col("weight") / (F.col("total") + _SHRINKAGE)).alias(
                    "chance"
                )
                transitions = join_skewed(pairs, totals, ["item_id"]).select(
                    "item_id", "other_item_id", probability
                )
                return store(transitions, f"{folder}/links")

        def build_popularity() -> DataFrame:
            visitor_counts = get_visitor_item_pairs(events).groupBy("item_id").count()
            order = [F.desc("count"), F.col("item_id")]
            ranked, totals = global_running_sums(
                visitor_counts, order, {"rank": F.lit(1), "pairs": F.col("count")}
            )
            share = (F.col("count") / totals["pairs"]).alias("share")
            return store(
                ranked.select("item_id", "rank", share), f"{folder}/popularity"
            )

        return cls(
            *run_concurrently(events.sparkSession, build_links, build_popularity)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load the model that ``train`` saved to ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/links"),
            spark.read.parquet(f"{folder}/popularity"),
        )

    def recommend(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unseen items per visitor, given a ``history`` from ``get_visitor_item_pairs``."""
        item_counts = history.groupBy("visitor_id").count()
        terms = join_skewed(history, item_counts, ["visitor_id"]).select(
            "visitor_id", "item_id", 1 / F.col("count")
        )
        links = self.links.select("item_id", "other_item_id", "chance")
        return _top_k_unseen_items(
            _popularity_terms(history).union(terms),
            self._everyones_list().union(links),
            history,
            k,
        )

    def most_popular(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return the popularity baseline: for each visitor, the ``k`` unseen items with the most visitors."""
        return _top_k_unseen_items(
            _popularity_terms(history), self._everyones_list(), history, k
        )

    def _everyones_list(self) -> DataFrame:
        return self.popularity.select(_popularity_list_id(), "item_id", "share")


def _popularity_list_id() -> Column:
    """Return the popularity list's sentinel key. Other lists use raw item ids, which compress better than hashes."""
    return F.xxhash64(F.lit("everyone"))


def _popularity_terms(history: DataFrame) -> DataFrame:
    return history.select("visitor_id", _popularity_list_id(), F.lit(1.0)).distinct()


def _top_k_unseen_items(
    terms: DataFrame, postings: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    terms = terms.toDF("query", "feature", "weight")
    postings = postings.toDF("feature", "target", "value")
    top_k = best_targets(
        terms, postings, k, history.select(*VISITOR_ITEM_KEY).toDF("query", "target")
    )
    return top_k.toDF("visitor_id", "position", "item_id", "score")


def count_hits(
    recommendations: Mapping[str, DataFrame], holdout_events: DataFrame
) -> DataFrame:
    """Count, for each method, the recommended items that visitors later interacted with."""
    interactions = get_visitor_item_pairs(holdout_events)
    hits = {
        method: df.join(interactions, VISITOR_ITEM_KEY, "left_semi").agg(
            F.count("*").alias("hits")
        )
        for method, df in recommendations.items()
    }
    return union_with_label(hits, "method")
