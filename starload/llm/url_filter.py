"""Classify URLs by explicit rules and host reputation, using DataFrame functions.

Reputation is an empirical Bayes estimate of the fraction of a host's labelled pages that are bad.
Each rate is shrunk towards its parent's: host to registered domain, domain to public suffix, and
suffix to the global rate. Each level has a beta-binomial prior whose strength is fitted by the
method of moments, so shrinkage is strong when siblings have similar rates and weak when they
differ. A host without labels inherits its domain's estimate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from starload.operators.skew import skew_join
from starload.runtime import Scratch

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. Every top-level domain is also a suffix.
COMMON_SUFFIXES = (
    *("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar"),
    *("com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk"),
)

_LEVELS = ("world", "suffix", "domain", "site")
_ADDRESS = r"\A(?:\[.*\]|[0-9.]+)\z"
_STRENGTH_RANGE = (1.0, 1000.0)
_UNFITTED_STRENGTH = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains under a path, given as in ``example.com/de/``."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the host and path match this rule."""
        rule_host, slash, rule_path = self.pattern.partition("/")
        host_matches = (host == rule_host.lower()) | host.endswith(
            f".{rule_host.lower()}"
        )
        return host_matches & path.startswith(slash + rule_path)


@dataclass(frozen=True)
class UrlFilterConfig:
    """Rules and reputation thresholds for URL filtering.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a host is blocked when its bad page rate exceeds ``max_bad_share`` at the given
    ``confidence``. ``suffixes`` lists the multi-label public suffixes.
    """

    rules: Sequence[Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMMON_SUFFIXES


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    config: UrlFilterConfig = UrlFilterConfig(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns one row per page: ``page_id``, ``host``, ``path``, the matching ``rule``, the
    ``verdict``, and the host's posterior ``bad_share`` with its ``lower_bound``.

    ``pages_df`` has ``page_id`` and ``url``. ``labels_df`` has ``url`` and the boolean ``bad``;
    null labels are ignored and duplicate rows each count. A URL that is null or lacks ``://`` has
    an empty host and path, and URLs are never truncated. Ids may be null or duplicated, and other
    columns are ignored. Without labels, only rules can block. Empty ``pages_df`` returns no rows.
    """
    host, path = col("host"), col("path")
    parsed_df = pages_df.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    parsed_df = parsed_df.withColumn("site", _normalize_host(host))
    labelled_df = labels_df.select(
        _normalize_host(_extract_host()).alias("site"), col("bad").cast("boolean")
    )
    observations_df = labelled_df.unionByName(
        parsed_df.select("site"), allowMissingColumns=True
    )
    scored_df = skew_join(
        parsed_df, _compute_site_reputations(observations_df, config), ["site"], "left"
    )

    rule_matches = [
        when(rule.fits(host, path), lit([rule.pattern, rule.verdict]))
        for rule in sorted(config.rules, key=lambda rule: -len(rule.pattern))
    ]
    reputation_verdict = when(
        col("lower_bound") > config.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), reputation_verdict))
    decision_cols = decision[0].alias("rule"), decision[1].alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", *decision_cols, "bad_share", "lower_bound"
    )


def _extract_url_part(group_index: int) -> Column:
    url = coalesce(col("url").cast("string"), lit(""))
    return regexp_extract(url, "://([^/?#]*)([^?#]*)", group_index)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot so they cannot be used to evade a reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")


def _extract_parent_domains(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the suffix and registered domain. An IP address is its own domain, with no suffix."""

    def last_labels(num_labels: int) -> Column:
        return substring_index(site, ".", -num_labels)

    parents = when(site.rlike(_ADDRESS), array(lit(""), site))
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True):
        parents = parents.when(
            last_labels(n).isin(*suffixes), array(last_labels(n), last_labels(n + 1))
        )
    parents = parents.otherwise(array(last_labels(1), last_labels(2)))
    return {"world": lit(""), "suffix": parents[0], "domain": parents[1]}


def _compute_site_reputations(
    observations_df: DataFrame, config: UrlFilterConfig
) -> DataFrame:
    counts_df = observations_df.groupBy("site").agg(
        count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    sums = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    with Scratch(observations_df.sparkSession) as scratch:
        sites_df = scratch.stage(
            counts_df.withColumns(_extract_parent_domains(col("site"), config.suffixes))
        )
        uniform_prior = {"prior": lit(0.5), "prior_variance": lit(0.0)}
        posterior_df = _compute_posterior(
            sites_df.groupBy("world").agg(*sums).withColumns(uniform_prior),
            "world",
            2.0,
        )
        for parent, child in zip(_LEVELS, _LEVELS[1:]):
            children_df = sites_df.groupBy(parent, child).agg(*sums)
            priors_df = posterior_df.toDF(parent, "prior", "prior_variance")
            joined_df = skew_join(children_df, priors_df, [parent], "inner")
            posterior_df = scratch.stage(
                _compute_posterior(
                    joined_df, child, _estimate_prior_strength(children_df, parent)
                )
            )
        scratch.keep(posterior_df)

    # The logit of a beta variable is approximately normal, and a bound on it maps back to [0, 1].
    rate = col("bad_share")
    z_score = NormalDist().inv_cdf(config.confidence)
    logit_stddev = try_divide(sqrt("variance"), rate * (1 - rate))
    lower_bound = coalesce(
        rate / (rate + (1 - rate) * exp(z_score * logit_stddev)), rate
    )
    return posterior_df.select("site", "bad_share", lower_bound.alias("lower_bound"))


def _estimate_prior_strength(children_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, from overdispersion among siblings.

    Uses Kleinman's (1973) moment estimator of the intraclass correlation, pooled over all parents.
    """
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    rate = F.sum(bad) / F.sum(pages)
    dof = count("*") - 1
    chi_squared = try_divide(
        F.sum(bad * bad / pages) - F.sum(bad) * rate, rate * (1 - rate)
    )
    denominator = F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof
    by_parent = children_df.filter(pages > 0).groupBy(parent_col)
    moments_df = by_parent.agg(
        (chi_squared - dof).alias("excess"), denominator.alias("room")
    ).dropna()
    correlation = moments_df.agg(try_divide(F.sum("excess"), F.sum("room"))).first()[0]
    if correlation is None:
        return _UNFITTED_STRENGTH
    min_strength, max_strength = _STRENGTH_RANGE
    return max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _compute_posterior(
    children_df: DataFrame, key_col: str, strength: float
) -> DataFrame:
    """Compute each child's beta posterior. The variance includes the parent's uncertainty."""
    total = col("pages") + strength
    rate = (col("bad") + strength * col("prior")) / total
    variance = rate * (1 - rate) / (total + 1) + (strength / total) ** 2 * col(
        "prior_variance"
    )
    return children_df.select(
        key_col, rate.alias("bad_share"), variance.alias("variance")
    )
