"""Resample a corpus to target mixture weights when documents have soft domain membership.

A document counts towards each domain in proportion to its posterior, and towards its source in full.
Per-group sampling rates cannot hit the targets, since sampling one group affects the others. Instead,
each document gets its own rate r, and projected gradient descent solves

    minimize    sum over groups g of (sum over documents of r * tokens * membership_g - target_g)^2 / tokens_g
    subject to  0 <= r <= max_rate

starting from uniform rates and changing them as little as possible. Only built-in Spark operations are used.
There are few domains, so each step collects their totals to the driver. There can be as many sources as
documents, so their tokens, targets and errors stay in a DataFrame that is joined at each step.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from funnelmart.llm.domains import DomainClassifier
from funnelmart.llm.learning import deterministic_uniform
from funnelmart.llm.text import ROW_KEY, row_key
from funnelmart.operators.joins import join_skewed
from funnelmart.runtime import IterationCheckpointer, create_lookup_df, materialize

_MEMBERSHIP_DIGITS = 3


@dataclass(frozen=True)
class MixConfig:
    """Target composition of the mixed corpus, and solver settings.

    ``domain_weights`` and ``source_weights`` are shares of the output tokens; omitted groups get a
    share of zero. If they are unset, shares are proportional to each group's token count raised to
    ``flattening``, for any number of groups. The output has ``size`` times as many tokens as the
    input, and no document appears more than ``max_rate`` times.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    size: float = 1.0
    max_rate: int = 4
    tolerance: float = 0.002
    max_steps: int = 100
    seed: int = 0


class GroupStats(NamedTuple):
    """Input, target and expected token counts for a domain or source."""

    kind: str
    name: str
    tokens: float
    target: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``rate`` of each distinct document, with expected and target token counts per group.

    ``groups`` holds the domains, plus any sources named in the config. ``sources`` has one row per
    input ``source``, with its ``tokens``, ``target`` and ``expected``.
    """

    rated: DataFrame
    groups: tuple[GroupStats, ...]
    sources: DataFrame
    seed: int

    def rates(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, top ``domain``, its ``posterior``, ``rate`` and ``copies``."""
        names = F.array(
            *(F.lit(group.name) for group in self.groups if group.kind == "domain")
        ).cast("array<string>")
        max_posterior = F.array_max("posteriors")
        return self.rated.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
        ).select(
            "doc_id",
            "n_tokens",
            F.get(
                names, F.array_position("posteriors", max_posterior).cast("int") - 1
            ).alias("domain"),
            max_posterior.alias("posterior"),
            "rate",
            self._copies(),
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample the mixed corpus by emitting each row of the fitted ``docs`` ``copies`` times, with all columns."""
        sampled = self.rated.select(*ROW_KEY, "source", self._copies()).filter(
            F.col("copies") > 0
        )
        joined = docs.select(
            *row_key(), _source_column(), F.struct("*").alias("row")
        ).join(sampled, [*ROW_KEY, "source"])
        return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )

    def _copies(self) -> Column:
        """Round the rate stochastically, so that the expected number of copies equals the rate."""
        return (
            F.floor(F.col("rate") + deterministic_uniform(F.lit(self.seed), *ROW_KEY))
            .cast("int")
            .alias("copies")
        )


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def _tokens_per_share(
    total_tokens: float, total_shares: float, min_share: float, config: MixConfig
) -> float:
    """Return the target tokens per unit of share, given the totals over all domains or all sources."""
    if min_share < 0 or (total_tokens and not total_shares):
        raise ValueError(
            "weights must not be negative, and one must be on a group that has tokens"
        )
    return config.size * total_tokens / total_shares if total_shares else 0.0


def _domain_targets(
    names: Sequence[str], token_counts: Sequence[float], config: MixConfig
) -> list[float]:
    """Compute each domain's target token count. The weight of an empty domain is redistributed to the others."""
    weights = config.domain_weights
    shares = [
        (
            (count ** config.flattening if weights is None else weights.get(name, 0.0))
            if count > 0
            else 0.0
        )
        for name, count in zip(names, token_counts, strict=True)
    ]
    tokens_per_share = _tokens_per_share(
        sum(token_counts), sum(shares), min(shares, default=0), config
    )
    return [share * tokens_per_share for share in shares]


def _source_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``tokens`` and ``target`` per ``source``, redistributing the weight of sources without tokens."""
    sources, share = (
        cells.groupBy("source").agg(F.sum("tokens").alias("tokens")),
        F.col("tokens") ** config.flattening,
    )
    if config.source_weights is not None:
        weight_rows = [
            (name, float(weight)) for name, weight in config.source_weights.items()
        ]
        weights = create_lookup_df(
            cells.sparkSession, weight_rows, "source string, weight double"
        )
        sources, share = sources.join(weights, "source", "left"), F.coalesce(
            "weight", F.lit(0.0)
        )
    share = F.when(F.col("tokens") > 0, share).otherwise(0.0)
    total_tokens, total_shares, min_share = (
        value or 0
        for value in sources.agg(F.sum("tokens"), F.sum(share), F.min(share)).first()
    )
    target = share * _tokens_per_share(total_tokens, total_shares, min_share, config)
    return sources.select(
        "source", F.col("tokens").cast("double"), target.alias("target")
    )


def _checkpoint_with_metrics(
    checkpointer: IterationCheckpointer, df: DataFrame, metrics: Iterable[Column]
) -> tuple[DataFrame, list[float]]:
    """Checkpoint ``df`` and compute aggregate ``metrics`` in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    saved = checkpointer.save(
        df.observe(
            observation, F.array(*metrics).cast("array<double>").alias("measures")
        )
    )
    return saved, [metric or 0.0 for metric in observation.get["measures"]]


def _domain_totals(n_domains: int) -> list[Column]:
    """Build aggregates for each domain's expected token count at the cells' current rates."""
    return [
        F.sum(F.col("rate") * F.col("tokens") * F.col("membership")[domain])
        for domain in range(n_domains)
    ]


def _source_convergence_metrics() -> list[Column]:
    """Build aggregates over sources: max relative target error, max relative change since the last step, and loss."""
    token_count = F.col("tokens")
    target = F.col("target")
    total = F.col("expected")
    scale = (
        F.when(target != 0, target).when(token_count != 0, token_count).otherwise(1.0)
    )
    distances = (
        F.max(F.abs(total - reference) / scale)
        for reference in (target, F.col("earlier"))
    )
    return [
        *distances,
        F.sum(F.when(token_count > 0, (total - target) ** 2 / token_count)),
    ]


def _projected_gradient_descent(
    checkpointer: IterationCheckpointer,
    cells: DataFrame,
    sources: DataFrame,
    token_counts: list[float],
    targets: list[float],
    config: MixConfig,
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Run accelerated projected gradient descent from rates of 1 until the targets are met or the totals converge.

    ``token_counts`` and ``targets`` are per domain. Returns the cells, the sources and the expected domain totals.
    A document's memberships sum to at most 2, which bounds the curvature, so a step size of 0.5 is safe.
    """

    def max_relative_diff(
        values: Sequence[float], references: Sequence[float]
    ) -> float:
        per_domain = zip(values, references, token_counts, targets, strict=True)
        return max(
            (
                abs(value - ref) / (target or count or 1)
                for value, ref, count, target in per_domain
            ),
            default=0.0,
        )

    def domain_loss(totals: Sequence[float]) -> float:
        per_domain = zip(totals, targets, token_counts, strict=True)
        return sum(
            (total - target) ** 2 / count
            for total, target, count in per_domain
            if count
        )

    source_checkpointer = IterationCheckpointer("mixing-sources")
    initial_sources = sources.withColumns(
        dict.fromkeys(("expected", "earlier"), F.col("tokens"))
    )
    sources, (source_residual, _, source_loss) = _checkpoint_with_metrics(
        source_checkpointer, initial_sources, _source_convergence_metrics()
    )
    totals, prev_totals, steps_since_restart, loss = (
        token_counts,
        token_counts,
        0,
        domain_loss(token_counts) + source_loss,
    )
    for _ in range(config.max_steps):
        if max(max_relative_diff(totals, targets), source_residual) <= config.tolerance:
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        lookahead = (
            total + momentum * (total - prev)
            for total, prev in zip(totals, prev_totals, strict=True)
        )
        errors = [
            count and (total - target) / count
            for total, target, count in zip(
                lookahead, targets, token_counts, strict=True
            )
        ]
        excess = (
            F.col("expected")
            + momentum * (F.col("expected") - F.col("earlier"))
            - F.col("target")
        )
        source_error = (
            F.when(F.col("tokens") > 0, excess / F.col("tokens"))
            .otherwise(0.0)
            .alias("source_error")
        )
        domain_errors = F.array(*map(F.lit, errors)).cast("array<double>")
        weighted_errors = F.zip_with(
            "membership", domain_errors, lambda share, error: share * error
        )
        gradient = F.aggregate(
            weighted_errors, F.col("source_error"), lambda acc, error: acc + error
        )
        new_rate = (
            F.col("rate")
            + momentum * (F.col("rate") - F.col("earlier_rate"))
            - gradient / 2
        )
        projected = F.least(
            F.greatest(new_rate, F.lit(0.0)), F.lit(float(config.max_rate))
        )

        joined = join_skewed(cells, sources.select("source", source_error), ["source"])
        updated_cells = joined.withColumns(
            {"rate": projected, "earlier_rate": F.col("rate")}
        ).drop("source_error")
        prev_totals, (cells, totals) = totals, _checkpoint_with_metrics(
            checkpointer, updated_cells, _domain_totals(len(token_counts))
        )
        source_totals = cells.groupBy("source").agg(
            F.sum(F.col("rate") * F.col("tokens")).alias("expected")
        )
        updated_sources = source_totals.join(
            sources.drop("earlier").withColumnRenamed("expected", "earlier"), "source"
        )
        sources, (source_residual, source_delta, source_loss) = (
            _checkpoint_with_metrics(
                source_checkpointer, updated_sources, _source_convergence_metrics()
            )
        )
        if (
            not momentum
            and max(max_relative_diff(totals, prev_totals), source_delta)
            <= config.tolerance / 100
        ):
            break
        prev_loss = loss
        loss = domain_loss(totals) + source_loss
        steps_since_restart = (
            steps_since_restart + 1 if loss < (1 - 1e-6) * prev_loss else 0
        )
    return cells, sources.select("source", "tokens", "target", "expected"), totals


def _collect_source_stats(sources: DataFrame, names: Sequence[str]) -> list[GroupStats]:
    """Collect ``GroupStats`` for the named sources. Sources missing from the input get zero counts."""
    if not names:
        return []
    requested = create_lookup_df(
        sources.sparkSession, [(name,) for name in names], "source string"
    )
    totals_by_source = {
        name: totals
        for name, *totals in sources.join(requested, "source", "left_semi").collect()
    }
    return [
        GroupStats("source", name, *totals_by_source.get(name, (0.0, 0.0, 0.0)))
        for name in names
    ]


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig | None = None
) -> Mixture:
    """Fit a sampling rate for every row of ``doc_id``, ``text`` and ``source``, counting words as tokens.

    Documents with the same source and the same posteriors to three decimals are fitted as one cell and
    share a rate. If the targets are infeasible within ``max_rate``, the closest fit is returned, and its
    ``groups`` and ``sources`` show the difference. Null or empty text has no tokens and a rate of 0, and long
    text is not truncated. A null source is treated as "". Duplicate rows each count and are sampled
    identically, as are rows with a null id. Extra columns are ignored, and empty input gives empty output.
    """
    config = config or MixConfig()
    posteriors = materialize(
        classifier.posteriors(docs, _source_column()), "posteriors"
    )
    cell_tokens = F.sum(F.col("n_tokens") * F.col("n_rows")).alias("tokens")
    membership = F.transform(
        "posteriors", lambda posterior: F.round(posterior, _MEMBERSHIP_DIGITS)
    )
    doc_cells = posteriors.withColumn("membership", membership).withColumn(
        "cell", F.xxhash64("membership")
    )
    initial_rates = dict.fromkeys(("rate", "earlier_rate"), F.lit(1.0))
    initial_cells = (
        doc_cells.groupBy("source", "cell", "membership")
        .agg(cell_tokens)
        .withColumns(initial_rates)
    )

    checkpointer = IterationCheckpointer("mixing")
    domains = classifier.domains
    cells, token_counts = _checkpoint_with_metrics(
        checkpointer, initial_cells, _domain_totals(len(domains))
    )
    targets = _domain_targets(domains, token_counts, config)
    cells, sources, expected = _projected_gradient_descent(
        checkpointer,
        cells,
        _source_targets(cells, config),
        token_counts,
        targets,
        config,
    )

    groups = [
        GroupStats("domain", *domain)
        for domain in zip(domains, token_counts, targets, expected, strict=True)
    ]
    groups += _collect_source_stats(sources, sorted(config.source_weights or ()))
    doc_rates = join_skewed(
        doc_cells.drop("membership"),
        cells.select("source", "cell", "rate"),
        ["source", "cell"],
    )
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    return Mixture(
        doc_rates.withColumn("rate", rate), tuple(groups), sources, config.seed
    )
