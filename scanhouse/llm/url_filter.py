"""Classify URLs with explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior centered on its registered domain's rate, the domain's on its suffix's,
and the suffix's on the global rate. Prior strengths are estimated from the data (empirical Bayes). A host with
few labelled pages stays near its prior, one with many follows its own data, and an unseen host inherits its
domain's reputation.
"""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.addresses import (
    COMPOUND_SUFFIXES,
    domain_levels,
    extract_host,
    extract_path,
)
from scanhouse.llm.relational import LookupTable
from scanhouse.llm.tasks import ship_library
from scanhouse.runtime import eager_checkpoint

_DOMAIN_LEVELS = ("suffix", "domain", "host")
_COUNT_COLUMNS = ("labelled", "bad")
_STRENGTH_RANGE = (2.0, 1000.0)
_DEFAULT_STRENGTH = 10.0
_INTEGRATION_GRID = np.sinh(np.linspace(-3.7, 3.7, 513))
_ROW_BATCH_SIZE = 1024


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``), given ``labels`` (``url``, ``bad``).

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when
    its host's bad-page rate exceeds ``max_bad_rate`` with posterior probability ``confidence``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, the host's ``bad_rate`` and its lower bound
    ``bad_rate_bound``. There is one output row per input row, including duplicates and rows with a null id. URLs
    that are null or lack ``://`` map to the empty host. Null labels are ignored, and without labels only rules
    can block. Other columns are ignored.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    all_urls = labels.select("url", F.col("bad").cast("boolean")).unionByName(
        unlabelled
    )
    reputation = host_reputation(
        all_urls, confidence=confidence, compound_suffixes=compound_suffixes
    )
    scored = LookupTable(
        reputation.select("host", "bad_rate", "bad_rate_bound"), "host"
    ).join(parsed_urls, "page_id")
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return scored.withColumn("fitting", _match_rule(rules)).select(
        *("page_id", "host", "path", "fitting.rule"),
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        *("bad_rate", "bad_rate_bound"),
    )


def host_reputation(
    labels: DataFrame,
    *,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one reputation row per host in ``labels`` (``url``, ``bad``); ``bad`` is null for unlabelled pages.

    Each row has ``host``, ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the posterior's ``alpha``
    and ``beta``, its mean ``bad_rate``, and ``bad_rate_bound``, the lower credible bound at ``confidence``.
    Counts are aggregated up the hierarchy and priors are propagated down. A host contributes only its effective
    sample size to its domain, so one very large site cannot dominate its siblings. Each prior excludes the
    pages of the host or domain it applies to.
    """
    groups = (
        labels.groupBy(extract_host("url").alias("host"))
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumns(domain_levels("host", compound_suffixes))
    )
    levels = []
    for depth in reversed(range(len(_DOMAIN_LEVELS))):
        groups = eager_checkpoint(groups)
        levels.insert(
            0,
            (
                groups,
                strength := _estimate_prior_strength(groups, _DOMAIN_LEVELS[:depth]),
            ),
        )
        groups = groups.groupBy(*_DOMAIN_LEVELS[:depth]).agg(
            *(
                F.sum(_effective_count(name, strength)).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
    labelled, bad = (total or 0.0 for total in groups.first())
    suffixes, strength = levels[0]
    posteriors = _shrink(
        suffixes.withColumns(
            {"alpha": F.lit(bad + 1), "beta": F.lit(labelled - bad + 1)}
        ),
        strength,
    )
    for depth, (groups, strength) in enumerate(levels[1:], start=1):
        parents = LookupTable(
            posteriors.select(*_DOMAIN_LEVELS[:depth], "alpha", "beta"),
            *_DOMAIN_LEVELS[:depth],
        )
        posteriors = _shrink(parents.join(groups, _DOMAIN_LEVELS[depth]), strength)

    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    ship_library(labels.sparkSession)
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    return posteriors.withColumns(
        {
            "bad_rate": mean,
            "bad_rate_bound": F.arrow_udf(compute_lower_bound, "double")(
                "alpha", "beta"
            ),
        }
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles to about four decimal places by numerically integrating the log-odds density."""
    quantiles = np.empty(len(alpha))
    for start in range(0, len(alpha), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        a, b = alpha[batch, None], beta[batch, None]
        log_odds = np.log(a / b) + _INTEGRATION_GRID * np.sqrt(
            1 / a + 1 / b + 1 / a**2 + 1 / b**2
        )
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        areas = (density[:, 1:] + density[:, :-1]) * np.diff(log_odds)
        excess = np.cumsum(areas, axis=1) - probability * areas.sum(
            axis=1, keepdims=True
        )
        idx = np.arange(len(a)), (excess >= 0).argmax(axis=1)
        quantile_log_odds = (
            log_odds[:, 1:][idx] - np.diff(log_odds)[idx] * excess[idx] / areas[idx]
        )
        quantiles[batch] = (1 + np.tanh(quantile_log_odds / 2)) / 2
    return quantiles


def _effective_count(count: str, strength: float) -> Column:
    """Return the effective count a group contributes to its parent, discounted for within-group correlation."""
    return F.col(count) * (strength + 1) / (strength + F.col("labelled"))


def _shrink(groups: DataFrame, strength: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` with each group's posterior parameters.

    The prior variance is the between-sibling variance plus the uncertainty in the parent's rate, so a parent
    with few other labelled pages gives only a weak prior.
    """
    parent_size = (
        F.col("alpha") + F.col("beta") - _effective_count("labelled", strength)
    )
    mean = (F.col("alpha") - _effective_count("bad", strength)) / parent_size
    mean = F.greatest(F.lit(1e-6), F.least(mean, F.lit(1 - 1e-6)))
    prior_size = strength * parent_size / (strength + parent_size + 1)
    good_count = F.col("labelled") - F.col("bad")
    return groups.withColumns(
        {
            "alpha": prior_size * mean + F.col("bad"),
            "beta": prior_size * (1 - mean) + good_count,
        }
    )


def _estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of the prior a parent gives its groups, as a pseudo-count of pages.

    This is the beta-binomial method-of-moments estimate, from an ANOVA between and within sibling groups.
    """
    size = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    parent_stats = (
        groups.filter("labelled > 0")
        .groupBy(*parent_keys)
        .agg(
            F.sum(bad * bad / size) - F.sum(bad) * F.sum(bad) / F.sum(size),
            F.greatest(F.count("*") - 1, F.lit(0)),
            F.sum(bad - bad * bad / size),
            F.sum(size - 1),
            F.sum(size) - F.sum(size * size) / F.sum(size),
        )
        .toDF(
            *parent_keys,
            *(stat_cols := ("between", "siblings", "within", "repeats", "spread")),
        )
    )
    ss_between, dof_between, ss_within, dof_within, adjusted_size = parent_stats.agg(
        *map(F.sum, stat_cols)
    ).first()
    if not dof_between or not dof_within:
        return _DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between / dof_between - var_within) * dof_between / adjusted_size
    return float(
        np.clip(
            var_within / var_between if var_between > 0 else np.inf, *_STRENGTH_RANGE
        )
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the ``rule`` and ``verdict`` that apply to a row's host and path, or null."""
    rule_exprs = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
