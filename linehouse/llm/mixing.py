"""Resample a corpus to target domain weights, given probabilistic domain membership.

Each document gets a sampling rate, its expected number of copies in the mixture. A domain's expected token count
is the sum of rate * tokens * posterior, which is linear in the rates. Projected gradient descent finds the rates
between 0 and a cap that minimise the squared error against the targets. Sources are additional groups with hard
membership. Each step is one aggregation over a narrow table. Per-source targets and residuals stay in a DataFrame
regardless of cardinality, and only per-domain sums are collected. Executors run built-in functions only.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linehouse.llm.domains import DomainModel, tokenize
from linehouse.llm.frames import (
    typed_literal,
    row_key,
    unique_column_name,
    join_results,
)
from linehouse.operators.joins import measured
from linehouse.session import checkpoint, checkpoint_with_metrics, new_scratch_path

logger = logging.getLogger(__name__)

_STEPS_SCHEMA = "array<struct<momentum double, domains array<double>>>"
_STEPS_PER_CHECKPOINT = 8
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a mixture.

    The token budget is ``size`` times the corpus token count, split across ``domains`` in proportion to their weights.
    ``sources`` is a mapping, or a DataFrame of ``source`` and ``share``, whose budget shares sum to at most 1.
    Unlisted and null sources get the remainder. ``max_rate`` caps each document's sampling rate.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    size: float = 1.0
    max_rate: float = math.inf

    def __post_init__(self):
        if isinstance(self.sources, DataFrame):
            min_share, total_share = self.sources.agg(
                zeroifnull(F.min("share")), zeroifnull(F.sum("share"))
            ).first()
        else:
            min_share = min(self.sources.values(), default=0)
            total_share = sum(self.sources.values())
        values = [*self.domains.values(), min_share, self.size, self.max_rate]
        if min(values) < 0 or not any(self.domains.values()) or total_share > 1 + 1e-9:
            raise ValueError(
                "A mixture needs a domain with weight, no negative number, and source shares up to 1"
            )


def compute_tempered_shares(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Return a ``share`` for each ``source`` with text, proportional to its size in bytes raised to ``power``.

    A power below 1 downweights dominant sources. The null source counts towards the total but is not returned,
    so its share is left unallocated.
    """
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(octet_length("text")).alias("size"))
        .filter(col("size") > 0)
    )
    weights = sizes.select("source", F.pow("size", float(power)).alias("weight"))
    weights, (total,) = checkpoint_with_metrics(
        weights, ifnull(F.sum("weight"), lit(1.0))
    )
    return weights.filter(isnotnull("source")).select(
        "source", (col("weight") / total).alias("share")
    )


def fit_sampling_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` for each row.

    ``n_copies`` is the rate stochastically rounded using a hash of the row and ``seed``, so it is unbiased and
    deterministic. Duplicate rows are all counted and get the same value. Texts without tokens have rate 0.
    Infeasible targets are approximated as closely as possible.
    """
    return (
        _compute_sampling_rates(docs, model, mixture, seed)
        .select("key.doc_id", "*")
        .drop("key")
    )


def sample_mixture(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig, seed: int = 0
) -> DataFrame:
    """Return each row unchanged, repeated ``n_copies`` times as computed by ``fit_sampling_rates``."""
    copies_col = unique_column_name(docs, "n_copies")
    copies = _compute_sampling_rates(docs, model, mixture, seed).select(
        "key", col("n_copies").alias(copies_col)
    )
    joined = join_results(
        docs, _sampling_key(), copies.filter(col(copies_col) > 0).distinct()
    )
    return joined.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    ).drop(copies_col)


def _sampling_key() -> Column:
    return row_key("source", "text")


def _compute_sampling_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig, seed: int
) -> DataFrame:
    unknown = set(mixture.domains) - set(model.domains)
    if unknown:
        raise ValueError(
            f"The model does not know the domains {', '.join(sorted(unknown))}"
        )
    source_name = col("source").cast("string").alias("name")
    tokenized = docs.select(
        _sampling_key().alias("key"),
        "source",
        source_name,
        tokenize(col("text")).alias("words"),
    )
    memberships = tokenized.withColumns(
        {
            "n_tokens": F.size("words").cast("long"),
            "shares": model.posteriors(col("words")),
        }
    )
    fitted = _run_gradient_descent(memberships.drop("words"), model.domains, mixture)

    rate = when(col("n_tokens") > 0, col("rates.now")).otherwise(0.0).alias("rate")
    uniform_draw = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    posteriors = map_from_arrays(
        typed_literal(model.domains, "array<string>"), "shares"
    ).alias("posteriors")
    return fitted.select(
        "key",
        "source",
        "n_tokens",
        posteriors,
        rate,
        floor(rate + uniform_draw).alias("n_copies"),
    )


def _run_gradient_descent(
    memberships: DataFrame,
    domains: Sequence[str],
    mixture: MixtureConfig,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a ``rates`` struct with the least-squares solution (``now``) and the previous iterate (``before``).

    Residuals are whitened by the group overlap matrix, so a step size of 1 is safe and the unconstrained problem
    would converge in one step. Uses Nesterov momentum, restarted whenever the loss increases. Stops when the
    residuals, or their change over one step, are within ``tolerance`` relative to the mixture size.
    """
    initial_rate = lit(float(min(mixture.size, mixture.max_rate)))
    state, (n_rows,) = checkpoint_with_metrics(
        memberships.withColumn("rates", _iterate_pair(initial_rate, initial_rate)),
        count("*"),
    )
    checkpointed = state = state.coalesce(
        max(
            n_rows // _ROWS_PER_TASK, state.sparkSession.sparkContext.defaultParallelism
        )
    )

    targets = _Targets(state, domains, mixture)
    current = previous = targets.misses(state, targets.sources)
    steps = []
    steps_since_restart = 0
    updated_rates = _apply_gradient_steps(len(domains), mixture.max_rate)
    for iteration in range(max_steps):
        change = targets.norm(current.domains - previous.domains, current.source_change)
        if (
            current.norm <= tolerance * mixture.size
            or iteration
            and change <= tolerance * mixture.size
        ):
            logger.info(
                "The rates settled after %d step(s), %.2g away from the targets",
                iteration,
                current.norm,
            )
            return state
        sources = current.sources
        if len(steps) == _STEPS_PER_CHECKPOINT:
            checkpointed = checkpoint(state)
            steps = []
            sources = sources.withColumn("pulls", _empty_gradients())
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Round away floating-point noise from the task summation order, so that every run takes the same steps.
        gradient = (
            (
                targets.whitening
                @ (current.domains + momentum * (current.domains - previous.domains))
            )
            .round(7)
            .tolist()
        )
        lookahead = col("now") + momentum * (col("now") - col("before"))
        sources = measured(
            sources.withColumn(
                "pulls",
                array_append(
                    "pulls", F.round(lookahead - _posterior_weighted_sum(gradient), 7)
                ),
            )
        )
        steps.append({"momentum": momentum, "domains": gradient})
        state = checkpointed.join(
            sources.select("name", "pulls"), "name", "left"
        ).withColumn("steps", typed_literal(steps, _STEPS_SCHEMA))
        state = state.withColumn("rates", updated_rates).drop("steps", "pulls")
        previous = current
        current = targets.misses(state, sources)
        steps_since_restart = (
            steps_since_restart + 1 if current.norm <= previous.norm else 0
        )
    raise RuntimeError(f"The rates have not settled after {max_steps} steps")


def _iterate_pair(current: Column, previous: Column) -> Column:
    return struct(current.alias("now"), previous.alias("before"))


def _empty_gradients() -> Column:
    return array().cast("array<double>")


def _posterior_weighted_sum(values: list[float]) -> Column:
    """Sum the per-domain values, weighted by a source's ``mean`` posteriors."""
    return sum(col("mean")[i] * value for i, value in enumerate(values))


def _apply_gradient_steps(n_domains: int, max_rate: float) -> Column:
    """Apply the gradient ``steps`` to a row's ``rates``, projecting onto the bounds after each step."""

    def apply_step(rates: Column, update: Column) -> Column:
        step = update["steps"]
        source_gradient = zeroifnull(update["pulls"])
        domain_gradient = sum(
            col("shares")[i] * step["domains"][i] for i in range(n_domains)
        )
        lookahead = rates["now"] + step["momentum"] * (rates["now"] - rates["before"])
        unclipped = lookahead - domain_gradient - source_gradient
        return _iterate_pair(
            least(greatest(unclipped, lit(0.0)), lit(float(max_rate))), rates["now"]
        )

    return aggregate(
        arrays_zip("steps", coalesce("pulls", _empty_gradients()).alias("pulls")),
        "rates",
        apply_step,
    )


class _Residuals(NamedTuple):
    """Residuals against the targets for one set of rates.

    ``sources`` holds the current (``now``) and previous (``before``) residual of each source's mean rate.
    ``source_change`` is the token-weighted sum of their squared differences. ``domains`` holds the domain residuals
    that would remain if all source targets were met.
    """

    sources: DataFrame
    source_change: float
    domains: np.ndarray
    norm: float


class _Targets:
    """Target token counts for each group, and the overlap between groups.

    Sources are disjoint, so their block of the overlap matrix is diagonal and is eliminated row by row in Spark.
    Only its Schur complement, with one row and column per domain, needs to be inverted.
    """

    def __init__(
        self, state: DataFrame, domains: Sequence[str], mixture: MixtureConfig
    ):
        n_domains = len(domains)
        sources, n_sources, implied_weights, (overlaps, explained, gram) = (
            _compute_source_stats(state, mixture, n_domains)
        )
        self.n_tokens = max(overlaps.sum(), 1)
        self._n_tasks = n_sources // _ROWS_PER_TASK + 1
        eigenvalues, eigenvectors = np.linalg.eigh(overlaps - explained)
        is_nonzero = eigenvalues > 1e-9 * self.n_tokens
        self.whitening = (
            eigenvectors[:, is_nonzero]
            / eigenvalues[is_nonzero]
            @ eigenvectors[:, is_nonzero].T
        )

        budget = float(mixture.size * self.n_tokens)
        weights = np.array(
            [mixture.domains.get(domain, 0) for domain in domains]
        ) / sum(mixture.domains.values())
        # Where source totals determine domain totals, reconcile both sets of targets by least squares.
        null_space = eigenvectors[:, ~is_nonzero]
        excess = (
            budget
            * null_space
            @ np.linalg.solve(
                null_space.T @ (np.eye(n_domains) + gram) @ null_space,
                null_space.T @ (weights - implied_weights),
            )
        )
        self.domains = budget * weights - excess
        target_rate = (
            budget * col("share") + _posterior_weighted_sum(excess.tolist())
        ) / col("supply")
        source_targets = sources.filter(isnotnull("share")).select(
            "name", "supply", "mean", target_rate.alias("wanted")
        )
        self.sources = measured(
            source_targets.withColumns({"now": lit(0.0), "pulls": _empty_gradients()})
        )

    def norm(self, domains: np.ndarray, source_sum_squares: float) -> float:
        return math.sqrt(
            max(domains @ self.whitening @ domains + source_sum_squares, 0)
            / self.n_tokens
        )

    def misses(self, state: DataFrame, sources: DataFrame) -> _Residuals:
        domain_indices = range(len(self.domains))
        totals = state.groupBy("name").agg(
            _token_weighted_sums(
                [f"rates.now * shares[{i}]" for i in domain_indices]
            ).alias("totals")
        )
        residual = sum(col("totals")[i] for i in domain_indices) / col("supply") - col(
            "wanted"
        )
        source_residuals = (
            totals.join(sources, "name", "left")
            .withColumn("before", col("now"))
            .withColumn("now", residual)
        )
        terms = [
            f"totals[{i}] - zeroifnull(supply * now * mean[{i}])"
            for i in domain_indices
        ]
        terms += ["supply * now * now", "supply * pow(now - before, 2)"]
        source_residuals, (*domain_totals, sum_squares, change) = (
            _materialise_with_sums(source_residuals.coalesce(self._n_tasks), terms)
        )
        domain_residuals = np.array(domain_totals) - self.domains
        return _Residuals(
            source_residuals.filter(isnotnull("wanted")).drop("totals"),
            change,
            domain_residuals,
            self.norm(domain_residuals, sum_squares),
        )


def _compute_source_stats(
    state: DataFrame, mixture: MixtureConfig, n_domains: int
) -> tuple[DataFrame, int, np.ndarray, np.ndarray]:
    """Return per-source statistics, the source count, and a vector and three matrices of per-domain sums.

    The statistics are the token count (``supply``), ``mean`` posteriors and ``share``. The vector holds the domain
    weights implied by the configured source shares. The matrices sum products over pairs of domains: token-weighted
    posteriors, token-weighted means of the configured sources, and the same means unweighted.
    """
    shares = mixture.sources
    pairs = list(np.ndindex(n_domains, n_domains))
    if not isinstance(shares, DataFrame):
        entries = explode(typed_literal(dict(shares), "map<string, double>")).alias(
            "source", "share"
        )
        shares = state.sparkSession.range(1).select(entries)
    shares = shares.groupBy(col("source").cast("string").alias("name")).agg(
        F.sum("share").alias("share")
    )
    by_source = state.filter(col("n_tokens") > 0).groupBy("name")
    sources = by_source.agg(
        F.sum("n_tokens").alias("supply"),
        array(
            *(
                expr(f"sum(shares[{i}] * n_tokens) / sum(n_tokens)")
                for i in range(n_domains)
            )
        ).alias("mean"),
        _token_weighted_sums([f"shares[{i}] * shares[{j}]" for i, j in pairs]).alias(
            "products"
        ),
    )
    mean_products = [f"if(share is null, 0, mean[{i}] * mean[{j}])" for i, j in pairs]
    terms = [f"share * mean[{i}]" for i in range(n_domains)] + [
        f"products[{i}]" for i in range(n_domains * n_domains)
    ]
    terms += [f"supply * {product}" for product in mean_products] + mean_products
    sources, (n_sources, *sums) = checkpoint_with_metrics(
        sources.join(shares, "name", "left"), count("*"), *map(_sum_or_zero, terms)
    )
    return (
        sources,
        n_sources,
        np.array(sums[:n_domains]),
        np.reshape(sums[n_domains:], (3, n_domains, n_domains)),
    )


def _token_weighted_sums(expressions: list[str]) -> Column:
    """Return an array with the token-weighted sum of each SQL expression."""
    return array(
        *(_sum_or_zero(f"{expression} * n_tokens") for expression in expressions)
    )


def _sum_or_zero(term: str) -> Column:
    return expr(f"zeroifnull(sum({term}))")


def _materialise_with_sums(
    df: DataFrame, terms: list[str]
) -> tuple[DataFrame, list[float]]:
    """Round-trip the DataFrame through Parquet and return it with the sum of each SQL term.

    A checkpoint would retain Spark's size estimate, whose digit count doubles with each step's joins.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "sources")
    df.observe(
        observation,
        *(_sum_or_zero(term).alias(f"_{i}") for i, term in enumerate(terms)),
    ).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), [
        observation.get[f"_{i}"] for i in range(len(terms))
    ]
