"""Classify URLs by allow/block rules and host reputation, using only built-in Spark functions.

Reputation is estimated with hierarchical shrinkage: a host's good-page rate is shrunk towards its
registered domain's rate, the domain's towards its public suffix's, and the suffix's towards the
global rate. Each step is a beta-binomial update. The prior mean is a leave-one-out estimate from
the parent group, so no page is counted twice, and the prior strength is estimated from the
between-group variance at that level.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tableferry.functions.paths import column
from tableferry.llm.support.rows import join_skewed_groups
from tableferry.llm.support.storage import ScratchSpace, materialize_result

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "org.au",
    "org.uk",
)

# Bounds on the prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 500.0

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*)\z"


@dataclass(frozen=True)
class ReputationPolicy:
    """Policy that blocks hosts whose good-page rate is below ``min_rate`` at the given ``confidence``.

    A host is therefore allowed until it or its domain has enough labelled pages to justify a block.
    ``suffixes`` lists the multi-label public suffixes.
    """

    min_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMMON_SUFFIXES


def url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``, or empty strings if absent."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, n), lit(""))
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def host_reputation(
    pages: DataFrame,
    label: Column | str,
    policy: ReputationPolicy = ReputationPolicy(),
    url_column: str = "url",
) -> DataFrame:
    """Return each host's ``domain``, ``suffix``, page counts, ``reputation`` and ``upper_bound``.

    ``label`` is true or non-zero for a good page, and null for an unlabelled page. A host with no
    labels inherits its domain's reputation; if no page is labelled, every reputation is 0.5.
    Duplicate rows are counted. URLs without a host are grouped under the empty string. The upper
    bound uses a normal approximation with the posterior's mean and variance.
    """
    host, _ = url_parts(column(url_column))
    page_labels = pages.select(host, label).toDF("host", "outcome")
    hosts = page_labels.groupBy("host").agg(
        count("*").alias("n_pages"),
        count("outcome").alias("n_labelled"),
        count_if(col("outcome").cast("boolean")).alias("n_good"),
    )
    with ScratchSpace(pages.sparkSession, "host_reputation") as scratch:
        hosts = scratch.table(_with_domain_and_suffix(hosts, policy.suffixes))
        domains = scratch.table(
            hosts.groupBy("suffix", "domain").agg(*_count_aggregates())
        )
        suffixes = domains.groupBy("suffix").agg(*_count_aggregates())
        _, total_labelled, total_good = (
            total or 0 for total in suffixes.agg(*_count_aggregates()).first()
        )
        mean = (total_good - col("n_good") + 1) / (
            total_labelled - col("n_labelled") + 2
        )
        posteriors = _with_posterior(suffixes.withColumn("prior", mean), scratch)
        for children, parent_column in ((domains, "suffix"), (hosts, "domain")):
            posteriors = _with_posterior(
                _with_prior(children, posteriors, parent_column), scratch
            )

        concentration = col("alpha") + col("beta")
        mean = col("alpha") / concentration
        margin = NormalDist().inv_cdf(policy.confidence) * sqrt(
            mean * (1 - mean) / (concentration + 1)
        )
        upper_bound = least(mean + margin, lit(1.0))
        result = posteriors.select(
            *hosts.columns, mean.alias("reputation"), upper_bound.alias("upper_bound")
        )
        return materialize_result(result, "hosts")


def classify_urls(
    pages: DataFrame,
    label: Column | str,
    rules: Mapping[str, str] | None = None,
    policy: ReputationPolicy = ReputationPolicy(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``upper_bound``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest matching rule sets the verdict, with ``block`` winning
    ties; if no rule matches, ``policy`` applies. A null URL, or one without ``://``, has an empty
    host and path. Null and duplicate ids pass through, other columns are ignored, and empty input
    produces an empty result.
    """
    hosts = host_reputation(pages, label, policy, url_column)
    hosts = hosts.select(
        "host", col("n_pages").alias("n_rows"), "reputation", "upper_bound"
    )
    urls = pages.select(column(id_column), *url_parts(column(url_column)))
    urls = join_skewed_groups(
        urls.toDF("id", "host", "path"), hosts, ["host"], struct("id", "path")
    )
    urls = urls.withColumn(
        "fit", _match_longest_rule(col("host"), col("path"), rules or {})
    )
    policy_verdict = when(col("upper_bound") < policy.min_rate, BLOCK).otherwise(ALLOW)
    return urls.select(
        col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", policy_verdict).alias("verdict"),
        "reputation",
        "upper_bound",
    )


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a ``(rule, verdict)`` struct for the longest matching rule, or null if none match."""
    branches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the rule {rule!r} must either {ALLOW} or {BLOCK}")
        rule_host, slash, rule_path = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{rule_host}") & path.startswith(
            slash + rule_path
        )
        branches.append(when(is_match, struct(lit(rule), lit(rules[rule]))))
    return coalesce(*branches, lit(None)).cast("struct<rule: string, verdict: string>")


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain and has an empty suffix."""
    hostname = regexp_replace("host", _USERINFO_AND_PORT_PATTERN, "")
    domain = substring_index(hostname, ".", -2)
    suffix = substring_index(hostname, ".", -1)
    for n_labels in sorted({known.count(".") + 1 for known in suffixes}):
        candidate_suffix = substring_index(hostname, ".", -n_labels)
        is_known = candidate_suffix.isin(
            [known for known in suffixes if known.count(".") + 1 == n_labels]
        )
        domain = when(
            is_known, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
        suffix = when(is_known, candidate_suffix).otherwise(suffix)
    is_ip = hostname.rlike(_IP_ADDRESS_PATTERN)
    domain = when(is_ip, hostname).otherwise(domain)
    suffix = when(is_ip, "").otherwise(suffix)
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _count_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_labelled", "n_good")]
    return [count("*").alias("n_rows"), *sums]


def _with_prior(
    children: DataFrame, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Add ``prior``: the parent's posterior mean, excluding the child's own pages."""
    join_keys = sorted({"suffix", parent_column})
    parents = parents.select(*join_keys, "n_rows", "alpha", "beta")
    children = join_skewed_groups(
        children, parents, join_keys, struct(*children.columns)
    )
    leave_one_out_total = col("alpha") + col("beta") - col("n_labelled")
    return children.withColumn(
        "prior", (col("alpha") - col("n_good")) / leave_one_out_total
    )


def _with_posterior(groups: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add the posterior's ``alpha`` and ``beta``, using one prior strength per hierarchy level.

    The strength is estimated by the method of moments: under a prior of strength m, the squared
    standardized residual for n pages has mean 1 + (n - 1) / (m + 1). Each group is weighted by
    1 / n so that large groups don't dominate the estimate.
    """
    groups = scratch.table(groups)
    n_labelled = col("n_labelled")
    n_good = col("n_good")
    prior = col("prior")
    variance = prior * (1 - prior)
    excess_variance = (n_good / n_labelled - prior) ** 2 - variance / n_labelled
    moments = F.sum(excess_variance), F.sum(variance * (n_labelled - 1) / n_labelled)
    excess_variance, max_excess_variance = (
        groups.where(n_labelled > 1).agg(*moments).first()
    )
    strength = MIN_STRENGTH
    if max_excess_variance:
        estimate = (
            max_excess_variance / excess_variance - 1
            if excess_variance > 0
            else MAX_STRENGTH
        )
        strength = min(max(estimate, MIN_STRENGTH), MAX_STRENGTH)
    posterior = {
        "alpha": n_good + strength * prior,
        "beta": n_labelled - n_good + strength * (1 - prior),
    }
    return groups.withColumns(posterior)
