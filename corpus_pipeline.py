"""Build packed training sequences from raw documents: classify, filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.llm import chosen_path, packing, queries, rule_ensemble, rule_ledger
from funnelmart.runtime import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a rule ensemble trained on the labels in ``sf_dir``.

    Null text is treated as empty, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    return rule_ensemble.filter_by_quality(
        docs,
        queries.train_quality_model(spark, docs, sf_dir),
        queries.JACCARD_THRESHOLD,
    )


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the default quality rule policy.

    Null and empty texts are dropped, thresholds are inclusive, and duplicate rows get the same result.
    """
    return rule_ledger.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact duplicates, near duplicates and repeated rows.

    The document with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    """
    return chosen_path.deduplicate_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones.

    Null sources form one group, a null language is predicted like any other, texts without words
    are dropped, and duplicate rows are sampled identically.
    """
    return queries.fit_flattened_mixture(docs).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, a position in a training sequence.

    Duplicate rows are packed separately, and null or empty text yields only the end token id.
    """
    return packing.pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_failures),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the documents in ``sf_dir``.

    Every stage except the last preserves its input columns, regardless of their names, and processes
    long texts without truncation. Empty input produces empty output.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
