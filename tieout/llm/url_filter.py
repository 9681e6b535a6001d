"""Allow or block URLs by explicit rules, falling back to host reputation.

Reputation is an empirical Bayes estimate of a host's bad page rate. Each level of the hierarchy
(public suffix, registered domain, host) has a beta prior centred on its parent's estimate, with a
weight fitted to the between-group variance at that level. A host with few labels is therefore
shrunk towards its domain, and a new domain towards its suffix.

Long URLs are never truncated. Duplicate rows and null ids are preserved, empty input returns no rows,
and extra columns are ignored regardless of their names. Without labels, only rules can block a URL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from tieout.llm.logistic import sigmoid
from tieout.llm.tasks import materialize, prepare_workers
from tieout.operators.skew import join_lookup

# Common two-label public suffixes. Pass the full Public Suffix List for complete coverage.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Prior weight as a pseudo-count of labelled pages: minimum, maximum, and the default when it cannot be estimated.
_LEAST_WEIGHT = 2.0
_MOST_WEIGHT = 1000.0
_UNFITTED_WEIGHT = 20.0

# In the absence of labels, assume that hosts are mostly good.
_PRIOR_BAD_RATE = 0.05


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each ``url`` in ``pages``, given labelled ``outcomes`` (``url``, boolean ``bad``).

    The longest matching rule applies, with ties going to the first listed. If none matches, a page is blocked
    when its host's bad rate exceeds ``max_bad_rate`` with the given posterior confidence. A null URL, or one
    without ``://``, has an empty host and path, and that host is scored like any other. Outcomes with a
    null ``bad`` are ignored, and duplicate outcomes are each counted.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_floor``.
    """
    urls = pages.select("page_id", *split_url(col("url")))
    all_urls = pages.select("url").unionByName(
        outcomes.select("url", "bad"), allowMissingColumns=True
    )
    reputation = compute_host_reputation(all_urls, confidence, public_suffixes).select(
        "host", "bad_rate", "bad_rate_floor"
    )
    fallback_verdict = when(col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    return join_lookup(urls, reputation, ["host"]).select(
        *urls.columns,
        coalesce(
            *(when(_matches_rule(rule), str(rule)) for rule in sorted_rules),
            lit(None).cast("string"),
        ).alias("rule"),
        coalesce(
            *(when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
            fallback_verdict,
        ).alias("verdict"),
        "bad_rate",
        "bad_rate_floor",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ``host`` (ASCII-lowercased, including any userinfo and port) and the ``path``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``domain``, ``labelled`` and ``bad`` counts, posterior mean ``bad_rate`` and ``bad_rate_floor`` per host."""
    counts = outcomes.groupBy(split_url(col("url"))[0]).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    hosts = materialize(
        counts.select("*", *_extract_suffix_and_domain(col("host"), public_suffixes)),
        "hosts",
    )
    totals = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    n_labelled, n_bad = hosts.agg(*totals).fillna(0).first()
    overall_rate = (n_bad + _PRIOR_BAD_RATE) / (n_labelled + 1)

    suffixes = _with_posterior(
        hosts.groupBy("suffix").agg(*totals).withColumn("prior", lit(overall_rate))
    )
    domains = _with_posterior(
        _with_prior(hosts.groupBy("suffix", "domain").agg(*totals), suffixes, "suffix"),
        "suffix",
    )
    posteriors = _with_posterior(_with_prior(hosts, domains, "domain"), "domain")

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    prepare_workers(hosts.sparkSession)
    bad_rate_floor = lower_bound(
        expr("bad_rate * weight"), expr("greatest(1 - bad_rate, 1e-15) * weight")
    )
    return posteriors.select(
        "host",
        "domain",
        "labelled",
        "bad",
        "bad_rate",
        bad_rate_floor.alias("bad_rate_floor"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles by integrating the log-odds density on a grid around its mode."""
    alpha = alpha[:, None]
    beta = beta[:, None]
    grid = np.linspace(-12, 12, 241)
    mode = np.log(alpha / beta)
    scale = np.minimum(np.sqrt(1 / alpha + 1 / beta), 1)
    log_odds = mode + scale * np.sinh((grid[:-1] + grid[1:]) / 2)
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
        np.sinh(grid)
    )
    remaining_mass = probability * mass.sum(axis=1, keepdims=True) - (
        mass.cumsum(axis=1) - mass
    )
    grid_position = (np.clip(remaining_mass, 0, mass + 1e-300) / (mass + 1e-300)).sum(
        axis=1, keepdims=True
    )
    return sigmoid(
        mode + scale * np.sinh(np.interp(grid_position, np.arange(len(grid)), grid))
    )[:, 0]


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _extract_suffix_and_domain(
    host: Column, public_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Extract the public ``suffix`` and registered ``domain``. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    max_labels = max((suffix.count(".") + 1 for suffix in public_suffixes), default=1)
    suffix, domain = (substring_index(hostname, ".", -n_labels) for n_labels in (1, 2))
    for n_labels in range(2, max_labels + 1):
        is_public_suffix = substring_index(hostname, ".", -n_labels).isin(
            list(public_suffixes)
        )
        suffix = when(
            is_public_suffix, substring_index(hostname, ".", -n_labels)
        ).otherwise(suffix)
        domain = when(
            is_public_suffix, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    suffix, domain = when(is_ip_address, "").otherwise(suffix), when(
        is_ip_address, hostname
    ).otherwise(domain)
    return suffix.alias("suffix"), domain.alias("domain")


def _with_prior(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(
        df, parent_df.select(join_key, col("bad_rate").alias("prior")), [join_key]
    )


def _with_posterior(df: DataFrame, *parent_cols: str) -> DataFrame:
    """Add the mean (``bad_rate``) and concentration (``weight``) of each row's beta posterior."""
    prior_weight = _fit_prior_weight(df, parent_cols)
    weight = col("labelled") + prior_weight
    return df.withColumns(
        {
            "bad_rate": (col("bad") + col("prior") * prior_weight) / weight,
            "weight": weight,
        }
    )


def _fit_prior_weight(df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the beta-binomial prior weight by the method of moments, from overdispersion within each parent."""
    parent_stats = (
        df.filter("labelled > 0")
        .selectExpr(*parent_cols, "double(labelled) AS n", "double(bad) AS bad")
        .groupBy(*parent_cols)
        .agg(
            expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n) AS scatter"),
            expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n)) AS variance"),
            expr("count(*) - 1 AS freedom"),
            expr("sum(n) - sum(n * n) / sum(n) AS exposure"),
        )
    )
    excess, max_excess = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (exposure - freedom))"
    ).first()
    if not max_excess or max_excess < 1e-9:
        return _UNFITTED_WEIGHT
    return (
        min(max(max_excess / excess - 1, _LEAST_WEIGHT), _MOST_WEIGHT)
        if excess > 0
        else _MOST_WEIGHT
    )
