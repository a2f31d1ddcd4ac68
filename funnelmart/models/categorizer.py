"""Predict an item's category from its title with multinomial naive Bayes.

The model is stored as two sparse tables, because the dense category-by-vocabulary matrix that Spark ML
builds must fit in one process. A category is pruned only when a score bound proves it cannot rank first.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.operators.joins import join_skewed
from funnelmart.operators.scoring import best_targets
from funnelmart.runtime import materialized, run_concurrently, store

HOLDOUT_EVERY = 5


def split_titled_items(catalog: DataFrame) -> DataFrame:
    """Assign each titled item a ``role``: ``unlabelled`` if uncategorized, ``test`` every fifth id, else ``train``."""
    role = (
        F.when(F.col("category_id").isNull(), "unlabelled")
        .when(F.col("item_id") % HOLDOUT_EVERY == 0, "test")
        .otherwise("train")
    )
    return catalog.filter(F.col("title") != "").select(
        "item_id", "title", "category_id", role.alias("role")
    )


def _normalized_title() -> Column:
    """Join the title's sorted distinct words. Lowercasing then uppercasing also folds the German sharp s to SS."""
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_join(
        F.sort_array(F.array_distinct(F.transform(words, F.upper))), " "
    ).alias("query")


def _words(text: Column | str) -> Column:
    return F.explode(F.array_remove(F.split(text, " "), "")).alias("word")


@dataclass(frozen=True)
class Categorizer:
    """Naive Bayes model with an ``evidence`` weight per observed word-category pair and a ``prior`` per category."""

    words: DataFrame
    categories: DataFrame

    @classmethod
    def train(
        cls, items: DataFrame, folder: str, own_share: float = 0.3
    ) -> "Categorizer":
        """Train on items with ``title`` and ``category_id``, and save the model to a new ``folder``.

        Uses Jelinek-Mercer smoothing: ``own_share`` weights a category's word distribution against the global one.
        """
        tokens = items.select("category_id", _words(_normalized_title()))
        with materialized(
            tokens.groupBy("category_id", "word").count(), "words"
        ) as counts:
            total_tokens = counts.agg(F.sum("count")).scalar()
            word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
            category_totals = counts.groupBy("category_id").agg(
                F.sum("count").alias("of_category")
            )
            lift = (
                F.col("count") / F.col("of_category") * total_tokens / F.col("of_word")
            )
            weights = join_skewed(
                counts.join(word_totals, "word"), category_totals, ["category_id"]
            ).select(
                "word",
                "category_id",
                F.log1p(lift * own_share / (1 - own_share)).alias("evidence"),
            )
            priors = items.groupBy("category_id").agg(
                F.log(F.count("*")).alias("prior")
            )
            writes = [
                partial(store, weights, f"{folder}/words"),
                partial(store, priors, f"{folder}/categories"),
            ]
            return cls(*run_concurrently(items.sparkSession, *writes))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Categorizer":
        """Load the model that ``train`` saved to ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/words"),
            spark.read.parquet(f"{folder}/categories"),
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_category_id``. Titles with the same words are scored once.

        Titles with no words in the vocabulary fall back to the most frequent category.
        """
        normalized = items.select("*", _normalized_title())
        tokens = normalized.select("query").distinct().select("query", _words("query"))
        known_tokens = join_skewed(
            tokens, self.words.select("word").distinct(), ["word"]
        ).select("query", "word")
        # Add an empty token to each title as a bias feature whose values are the priors.
        terms = known_tokens.union(
            known_tokens.select("query", F.lit("")).distinct()
        ).toDF("query", "feature")
        postings = self.words.union(self.categories.select(F.lit(""), "*")).toDF(
            "feature", "target", "value"
        )
        predictions = best_targets(
            terms.withColumn("weight", F.lit(1)), postings, k=1, depth=8
        )
        majority_class = (
            self.categories.orderBy(F.desc("prior"), "category_id")
            .limit(1)
            .select("category_id")
            .scalar()
        )
        return join_skewed(normalized, predictions, ["query"], "left").select(
            *items.columns,
            F.coalesce("target", majority_class).alias("predicted_category_id"),
        )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the item count and accuracy for each labelled split (``role``)."""
    is_correct = (
        F.col("category_id").eqNullSafe(F.col("predicted_category_id")).cast("int")
    )
    labelled = predictions.filter(F.col("category_id").isNotNull())
    return labelled.groupBy("role").agg(
        F.count("*").alias("n_items"), F.avg(is_correct).alias("accuracy")
    )
