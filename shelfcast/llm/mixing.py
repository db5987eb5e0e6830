"""Resample a corpus to match a target token distribution across domains.

Documents do not need domain labels. A classifier trained on a labelled table predicts each
document's domain probabilities, and its tokens are attributed to the domains in those proportions.
All row-level processing uses built-in Spark functions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sqrt,
    transform,
    when,
)

from shelfcast.errors import InputError
from shelfcast.llm import columns
from shelfcast.scratch import keeps_only_result, materialize

log = logging.getLogger(__name__)

TOKEN_PATTERN = r"\S+"
# The classifier is broadcast: at most N_BUCKETS rows of MAX_DOMAINS weights, which is 32 MiB.
N_BUCKETS = 1 << 16
MAX_DOMAINS = 64
MAX_DOCS_PER_DOMAIN = 5_000
# Interpolation weight for smoothing each domain's token distribution towards the overall mean.
SMOOTHING = 0.05

MAX_STEPS = 100
TOLERANCE = 1e-4


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model over hashed tokens. ``weights`` holds log-likelihoods per ``bucket``."""

    domains: tuple[str, ...]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target and expected token counts per domain.

    ``rates`` has columns ``doc_id``, ``n_tokens``, ``posteriors`` (keyed by domain), ``rate`` and
    ``copies``.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def train_domain_model(
    labelled: DataFrame, max_docs_per_domain: int = MAX_DOCS_PER_DOMAIN
) -> DomainModel:
    """Train the model on the full text of about ``max_docs_per_domain`` documents per ``domain``.

    Rows with a null domain or no tokens are ignored, and duplicate texts count once. The prior is
    uniform because the labelled table may not reflect the domain distribution of the corpus.
    """
    docs = labelled.select("doc_id", col("domain").cast("string"), columns.text())
    sample = (
        columns.sample_per_class(docs, "domain", max_docs_per_domain)
        .drop("doc_id")
        .distinct()
    )
    tokens = sample.select("domain", explode(_tokenize()).alias("token"))
    counts = materialize(tokens.groupBy("domain", _token_bucket_id()).count())
    totals = dict(
        counts.groupBy("domain").sum("count").limit(MAX_DOMAINS + 1).collect()
    )
    if len(totals) > MAX_DOMAINS:
        raise InputError(f"The labelled table has more than {MAX_DOMAINS} domains")
    domains = tuple(sorted(totals))

    def compute_frequency(domain: str) -> Column:
        domain_count = when(col("domain") == domain, col("count")).otherwise(0)
        return F.sum(domain_count) / totals[domain]

    mean_freq = aggregate("frequencies", lit(0.0), lambda acc, x: acc + x) / max(
        len(domains), 1
    )
    weights = transform(
        "frequencies", lambda freq: F.log(freq + SMOOTHING * (mean_freq - freq))
    )
    frequencies = array(*map(compute_frequency, domains)).cast("array<double>")
    by_bucket = counts.groupBy("bucket").agg(frequencies.alias("frequencies"))
    return DomainModel(domains, by_bucket.select("bucket", weights.alias("weights")))


@keeps_only_result
def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_tokens`` and a ``posteriors`` array, in ``model.domains`` order, per ``doc_id``.

    Tokens are not independent, so log-likelihoods are divided by the square root of the token
    count to keep posteriors from saturating at 0 or 1. Text with no known tokens gets a uniform
    distribution.
    """
    log_likelihoods = [F.sum(col("weights")[i]) for i in range(len(model.domains))]
    doc_scores = (
        docs.select(columns.doc_id(), explode_outer(_tokenize()).alias("token"))
        .select("doc_id", _token_bucket_id())
        .join(broadcast(model.weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(count("bucket"), array(*log_likelihoods).cast("array<double>"))
        .toDF("doc_id", "n_tokens", "evidence")
    )
    temperature = sqrt(greatest("n_tokens", lit(1)))
    logits = transform(
        "evidence", lambda total: coalesce(total, lit(0.0)) / temperature
    )
    return doc_scores.select(
        "doc_id", "n_tokens", columns.let(logits, _softmax).alias("posteriors")
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` for each document and sample its copy count.

    The token budget is ``size`` times the corpus token count, split across domains in proportion
    to ``weights``. The rates minimise the squared errors between expected and target token counts,
    each normalised by the domain's available tokens. Infeasible targets are matched as closely as
    possible, and the returned ``Mixture`` reports both counts.

    Model domains missing from ``weights`` get a target of zero, and weights for unknown domains
    are ignored. If no positive weight remains, every rate defaults to ``size``, as it does for
    documents with no tokens. Rows with the same id, including null, are treated as one document.
    Empty input yields empty rates.
    """
    if not all(0 <= value < math.inf for value in (*weights.values(), size, max_rate)):
        raise ValueError("Weights, size and max_rate must be finite and not negative")
    posteriors = domain_posteriors(docs, model)
    shares = [weights.get(domain, 0.0) for domain in model.domains]
    available = _compute_expected_tokens(posteriors, lit(1.0), len(shares))
    shares = shares if any(shares) else available
    targets = [size * sum(available) * share / (sum(shares) or 1) for share in shares]
    rate, expected = _run_gradient_descent(
        posteriors, available, targets, min(size, max_rate), max_rate
    )

    by_domain = map_from_arrays(
        columns.constant_array(model.domains, "string"), "posteriors"
    )
    copies = floor(col("rate") + columns.uniform(col("doc_id"), lit(seed))).cast("int")
    with_rate = posteriors.withColumn("rate", rate)
    rates = with_rate.withColumns({"posteriors": by_domain, "copies": copies})
    mixture = Mixture(
        rates, dict(zip(model.domains, targets)), dict(zip(model.domains, expected))
    )
    log.info(
        "Tokens wanted: %s; expected: %s",
        mixture.target_tokens,
        mixture.expected_tokens,
    )
    return mixture


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row of ``docs`` unchanged, repeated according to its ``copies`` in the mixture."""
    key_col, copies_col = (
        columns.unique_column_name(docs, name) for name in ("key", "copies")
    )
    copy_counts = mixture.rates.select("doc_id", "copies").toDF(key_col, copies_col)
    return (
        docs.join(copy_counts, col("doc_id").eqNullSafe(col(key_col)))
        .withColumn(copies_col, explode(array_repeat(lit(0), col(copies_col))))
        .drop(key_col, copies_col)
    )


def _run_gradient_descent(
    posteriors: DataFrame,
    available: list[float],
    targets: list[float],
    initial_rate: float,
    max_rate: float,
) -> tuple[Column, list[float]]:
    """Run projected gradient descent and return the rate column and expected tokens per domain.

    A document's per-token gradient is the dot product of its posteriors and the normalised domain
    residuals. Each step therefore needs one aggregation and stores one value per domain, from
    which every row can recompute its rate. With this scaling the gradient's Lipschitz constant is
    1, so a step size of 1 is safe.
    """
    steps: list[list[float]] = []
    expected = [initial_rate * tokens for tokens in available]
    while any(available) and len(steps) < MAX_STEPS:
        steps.append(
            [(e - t) / max(a, 1.0) for e, t, a in zip(expected, targets, available)]
        )
        prev_expected = expected
        expected = _compute_expected_tokens(
            posteriors, _sampling_rate(steps, initial_rate, max_rate), len(available)
        )
        if math.dist(prev_expected, expected) <= TOLERANCE * sum(targets):
            break
    return _sampling_rate(steps, initial_rate, max_rate), expected


def _sampling_rate(
    steps: list[list[float]], initial_rate: float, max_rate: float
) -> Column:
    def apply_step(rate: Column, residuals: Column) -> Column:
        terms = (col("posteriors")[i] * residuals[i] for i in range(len(steps[0])))
        return least(
            greatest(rate - reduce(add, terms), lit(0.0)), lit(float(max_rate))
        )

    initial = lit(float(initial_rate))
    if not steps:
        return initial
    fitted = aggregate(
        columns.constant_array(steps, "array<double>"), initial, apply_step
    )
    return when(col("n_tokens") > 0, fitted).otherwise(initial)


def _compute_expected_tokens(
    posteriors: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    sums = [F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains)]
    weighted = posteriors.withColumn("tokens", rate * col("n_tokens"))
    return [total or 0.0 for total in weighted.agg(*sums).first()] if sums else []


def _tokenize() -> Column:
    return regexp_extract_all(columns.text(), lit(TOKEN_PATTERN), 0)


def _token_bucket_id() -> Column:
    token = col("token")
    return when(token.isNotNull(), pmod(F.hash(token), lit(N_BUCKETS))).alias("bucket")


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return columns.let(
            total, lambda sum_: transform(exp_logits, lambda value: value / sum_)
        )

    max_logit = array_max(logits)
    return columns.let(
        transform(logits, lambda logit: exp(logit - max_logit)), normalize
    )
