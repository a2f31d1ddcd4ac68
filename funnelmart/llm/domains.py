"""Naive Bayes classifier that computes each text's posterior over domains using built-in Spark operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.learning import MAX_LABELLED_ROWS, sample_labelled_docs
from funnelmart.llm.text import let, row_key, sanitize_text, words
from funnelmart.runtime import materialize

MAX_DOMAINS = 64

_NUM_BUCKETS = 1 << 16
_SMOOTHING = 0.5


def _hash_bucket(word_col: str) -> Column:
    return F.when(
        F.col(word_col).isNotNull(), F.pmod(F.xxhash64(word_col), F.lit(_NUM_BUCKETS))
    ).alias("bucket")


def _normalize(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return let(
        total,
        lambda denominator: F.transform(values, lambda value: value / denominator),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with word counts (``n_0``, ``n_1``, ...) per hash ``bucket`` for each of the ``domains``.

    ``totals`` are the sums of these columns. With 65,536 buckets and at most ``MAX_DOMAINS``
    domains, ``counts`` stays under 35 MB and can be broadcast.
    """

    domains: tuple[str, ...]
    totals: tuple[int, ...]
    counts: DataFrame

    def posteriors(
        self, docs: DataFrame, *extra_cols: Column, evidence_words: int = 8
    ) -> DataFrame:
        """Return the word count (``n_tokens``) and ``posteriors``, in domain order, for each distinct document.

        Each row also has the row key, ``doc_id`` and ``extra_cols``, and represents ``n_rows`` input rows.
        Words are not independent, so log-likelihoods are scaled to at most ``evidence_words`` average words,
        which gives mixed-domain texts a mixed posterior. A text without words gets a uniform posterior.
        """
        domain_ids = range(len(self.domains))
        log_likelihoods = (
            F.log(
                (F.col(f"n_{n}") + _SMOOTHING)
                / (self.totals[n] + _SMOOTHING * _NUM_BUCKETS)
            )
            for n in domain_ids
        )
        likelihood_table = self.counts.select(
            "bucket",
            *(
                score.alias(f"fit_{n}")
                for n, score in zip(domain_ids, log_likelihoods, strict=True)
            ),
        )

        rows = docs.select(*row_key(), "doc_id", *extra_cols, "text")
        group_cols = rows.columns[:-1]
        tokens = rows.select(
            *group_cols,
            F.posexplode_outer(words(sanitize_text())).alias("place", "word"),
        )
        doc_scores = (
            tokens.select(*group_cols, "place", _hash_bucket("word"))
            .join(F.broadcast(likelihood_table), "bucket", "left")
            .groupBy(*group_cols)
            .agg(
                F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
                F.coalesce(F.max("place") + 1, F.lit(0)).cast("long").alias("n_tokens"),
                F.array(
                    *(F.coalesce(F.sum(f"fit_{n}"), F.lit(0.0)) for n in domain_ids)
                ).alias("fits"),
            )
        )
        weight = (
            evidence_words
            / F.greatest("n_tokens", F.lit(evidence_words))
            / F.col("n_rows")
        )
        log_likelihoods = F.col("fits").cast("array<double>")
        relative_likelihoods = F.transform(
            log_likelihoods,
            lambda score: F.exp((score - F.array_max(log_likelihoods)) * weight),
        )
        return doc_scores.withColumn(
            "posteriors", let(relative_likelihoods, _normalize)
        ).drop("fits")


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> DomainClassifier:
    """Train on at most ``max_rows`` documents, using ``labels`` (``doc_id`` and a domain name in ``label``).

    Raises ``ValueError`` for more than ``MAX_DOMAINS`` domains. Empty ``labels`` produce a classifier with no domains.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("string")).dropna()
    domains = tuple(
        sorted(
            name
            for (name,) in valid_labels.select("label").distinct().take(MAX_DOMAINS + 1)
        )
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

    tokens = sample_labelled_docs(docs, valid_labels, max_rows).select(
        "label", F.explode(words(F.col("text"))).alias("word")
    )
    count_exprs = [
        F.count_if(F.col("label") == name).alias(f"n_{n}")
        for n, name in enumerate(domains)
    ]
    counts = materialize(
        tokens.groupBy(_hash_bucket("word")).agg(F.count("*").alias("n"), *count_exprs),
        "domain-counts",
    )
    _, *totals = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in counts.columns[1:])
    ).first()
    return DomainClassifier(domains, tuple(totals), counts)
