"""Corpus operators with their production settings, as queries over a Spark session and a folder of tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source) and ``labels.parquet`` (doc_id,
quality, toxic). Each model excludes one fold of the documents from training and flags those rows
as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm import (
    chosen_path,
    mixing,
    packing,
    ppm,
    rule_ensemble,
    rule_ledger,
    toxicity,
)
from funnelmart.llm.domains import train_domain_classifier
from funnelmart.llm.learning import assign_fold
from funnelmart.llm.lm_scoring import score_documents
from funnelmart.llm.token_store import write_token_store
from funnelmart.llm.tokenizing import resolve_tokenizer_path
from funnelmart.llm.unigram import train_unigram
from funnelmart.runtime import new_scratch_path

JACCARD_THRESHOLD = (
    0.3  # Decision threshold for the quality and toxicity classifier scores.
)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

# Each split is (number of folds, held-out fold index).
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (7, 2)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(held_out_fold).alias("held_out")


def _load_training_labels(
    spark: SparkSession, folder: str, column: str, split: tuple[int, int]
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .filter(~_is_held_out(*split))
        .select("doc_id", F.col(column).alias("label"))
    )


def _select_predictions(scores: DataFrame, split: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= JACCARD_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(*split), "score", predicted)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> rule_ensemble.RuleEnsemble:
    """Train the quality rule ensemble on the labelled documents in ``docs``."""
    return rule_ensemble.fit_rule_ensemble(
        docs, _load_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )


def fit_flattened_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit sampling rates that weight each source and predicted language by the square root of its token count."""
    classifier = train_domain_classifier(
        docs, docs.select("doc_id", F.col("lang").alias("label"))
    )
    return mixing.fit_mixture(docs, classifier)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with an ``ids_crc32`` checksum."""
    pieces = packing.chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = table(spark, folder, "documents")
    return _select_predictions(
        rule_ensemble.score_quality(docs, train_quality_model(spark, docs, folder)),
        QUALITY_FOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, after normalizing obfuscated words."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_toxicity(
        docs, _load_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), TOXICITY_FOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the PPM (``score``) and unigram (``base_score``) models."""
    docs = table(spark, folder, "documents")
    train_docs = docs.filter(~_is_held_out(*LANGUAGE_MODEL_FOLD))
    unigram = train_unigram(train_docs)
    return score_documents(
        docs, {"words": unigram, "bytes": ppm.train_ppm(train_docs)}
    ).select(
        "doc_id",
        _is_held_out(*LANGUAGE_MODEL_FOLD),
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        ppm.bits_per_byte(F.col("bytes")).alias("bits_per_byte"),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and number of sampled copies in the flattened mixture."""
    return fit_flattened_mixture(table(spark, folder, "documents")).rates()


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    docs = table(spark, folder, "documents")
    store = write_token_store(
        docs,
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ledger entry, with flags for failing the minimal policy and passing the standard one."""
    ledger = rule_ledger.write_ledger(
        table(spark, folder, "documents"), new_scratch_path(spark, "ledger")
    )
    return rule_ledger.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.MINIMAL_POLICY.accepts(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return chosen_path.find_near_duplicate_classes(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.pack(
        build_training_pieces(table(spark, folder, "documents")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )
