"""URL filtering with explicit allow/block rules and host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad page rate gets its prior from its
registered domain, the domain from its public suffix, and the suffix from the whole crawl. The
shrinkage at each level is estimated from the variance between its members. A new host therefore
inherits its domain's rate, and a few bad pages are not enough to block a host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.expressions import text_or_empty
from riskloom.operators.skew import salted_lookup_join
from riskloom.session import stage
from riskloom.sources.scratch import ScratchDirectory

# Common multi-label public suffixes. Pass a full list if you need complete coverage.
MULTI_LABEL_SUFFIXES = tuple(
    """ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.tr github.io gov.uk net.au org.au org.uk""".split()
)
_HIERARCHY_LEVELS = ("crawl", "suffix", "domain", "site")
# Bounds on the intraclass correlation, and the fallback when the data is insufficient to estimate it.
_MIN_CORRELATION = 1e-3
_MAX_CORRELATION = 0.9
_UNKNOWN_CORRELATION = 0.2
# Cap on a unit's weight, in pages, when estimating that correlation.
_MAX_WEIGHT = 30


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if there is no host.
    """
    host = F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``, or an empty string if there is none."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*+([^?#]*)", 1)


def extract_visible_text(html: Column) -> Column:
    """Extract the approximate visible text of an HTML page, with line breaks at block elements."""
    hidden_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|head|nav)\b.*?(?:</\1\s*>|\z)"
    )
    lines = F.regexp_replace(
        F.regexp_replace(html, hidden_pattern, " "),
        r"(?i)</?(?:br|div|h[1-6]|li|p|tr)\b[^<>]*+>",
        "\n",
    )
    text = F.regexp_replace(lines, "<[^<>]*+>|&nbsp;", " ")
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("#39", "'"),
        ("amp", "&"),
    ):
        text = F.replace(text, F.lit(f"&{entity};"), F.lit(character))
    return text


def compute_host_reputation(
    pages: DataFrame,
    is_bad: Column,
    url_column: str = "url",
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute page counts, the posterior ``bad_rate`` and its lower bound for each ``site``.

    A site is a host without user info, port or trailing dot. An IP address is its own domain. Pages
    with a null ``is_bad`` are not counted, but their site still gets a row based on its prior. URLs
    without a host are dropped. Input rows are not deduplicated.
    """
    site_counts = (
        pages.select(
            _normalize_host(extract_host(F.col(url_column))).alias("site"),
            is_bad.alias("is_bad"),
        )
        .filter("site != ''")
        .groupBy("site")
        .agg(F.count("is_bad").alias("n"), F.count_if("is_bad").alias("bad"))
        .withColumns(_parent_domains(F.col("site"), multi_label_suffixes))
    )
    with ScratchDirectory(pages.sparkSession) as scratch:
        sites_with_priors = _with_priors(
            scratch.stage(site_counts), _HIERARCHY_LEVELS, scratch
        )
        posterior_bad = F.col("prior_bad") + F.col("bad")
        posterior_n = F.col("prior_n") + F.col("n")
        return stage(
            sites_with_priors.select(
                *_HIERARCHY_LEVELS[:0:-1],
                F.col("n").alias("n_labelled"),
                F.col("bad").alias("n_bad"),
                (posterior_bad / posterior_n).alias("bad_rate"),
                _wilson_lower_bound(posterior_bad, posterior_n, confidence).alias(
                    "least_bad_rate"
                ),
            )
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule``, ``verdict`` and site bad rates.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is
    blocked when the lower bound of its site's bad rate exceeds ``max_bad_rate``. Unknown sites and
    URLs without a host are allowed.
    """
    host, path = F.col("host"), F.col("path")
    rule_match = F.coalesce(
        *(
            F.when(rule.fits(host, path), F.lit([str(rule), rule.verdict]))
            for rule in sorted(rules, key=lambda rule: -len(str(rule)))
        ),
        F.lit(None).cast("array<string>"),
    )
    reputation_verdict = F.when(
        F.col("least_bad_rate") > max_bad_rate, "block"
    ).otherwise("allow")
    urls = pages.select(
        F.col(id_column).alias("id"),
        extract_host(F.col(url_column)).alias("host"),
        extract_path(F.col(url_column)).alias("path"),
    )
    rates = reputation.select("site", "bad_rate", "least_bad_rate")
    return salted_lookup_join(
        urls.withColumn("site", _normalize_host(host)), rates, ["site"]
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        rule_match[0].alias("rule"),
        F.coalesce(rule_match[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "least_bad_rate",
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def _parent_domains(
    site: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    depths = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    matched_depths = (
        F.when(F.substring_index(site, ".", -n).isin(*multi_label_suffixes), n)
        for n in depths
    )
    suffix_depth = F.coalesce(*matched_depths, F.lit(1))

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    is_ip_address = site.rlike(r"\A(?:\[|[0-9.]++\z)")
    return {
        "domain": F.when(is_ip_address, site).otherwise(last_labels(suffix_depth + 1)),
        "suffix": F.when(is_ip_address, "").otherwise(last_labels(suffix_depth)),
        "crawl": F.lit(True),
    }


def _with_priors(
    units: DataFrame, levels: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Add each unit's beta prior as pseudo-counts: ``prior_bad`` bad pages out of ``prior_n``.

    Counts are divided by the design effect before rolling up to the parent, so that one huge host
    can't dominate its domain. Each prior excludes the unit's own counts to avoid double counting.
    """
    if len(levels) == 1:
        return units.withColumns({"prior_bad": F.lit(1.0), "prior_n": F.lit(2.0)})
    parent_keys = levels[:-1]
    correlation = _intraclass_correlation(units, levels[:-1])
    design_effect = 1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlation
    effective_n = F.col("n") / design_effect
    effective_bad = F.col("bad") / design_effect
    parents = units.groupBy(*parent_keys).agg(
        F.sum(effective_n).alias("n"), F.sum(effective_bad).alias("bad")
    )
    posteriors = _with_priors(scratch.stage(parents), parent_keys, scratch).selectExpr(
        *parent_keys, "prior_n + n AS family_n", "prior_bad + bad AS family_bad"
    )
    leave_one_out_n = F.col("family_n") - effective_n
    prior_mean = (F.col("family_bad") - effective_bad) / leave_one_out_n
    # Account for both the unit's variance around the parent rate and the uncertainty in that rate.
    prior_strength = 1 / (correlation + (1 - correlation) / (leave_one_out_n + 1)) - 1
    return salted_lookup_join(units, posteriors, parent_keys).select(
        *units.columns,
        (prior_mean * prior_strength).alias("prior_bad"),
        prior_strength.alias("prior_n"),
    )


def _intraclass_correlation(units: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the overdispersion of rates among sibling units by the method of moments.

    This is ``1 / (alpha + beta + 1)`` of the beta distribution the rates are drawn from, estimated
    with capped weights (Kleinman, "Proportions with Extraneous Variance").
    """
    excess_variance, scale = (
        units.filter("n > 0")
        .withColumns({"w": F.least("n", F.lit(_MAX_WEIGHT)), "rate": F.expr("bad / n")})
        .groupBy(*parent_keys)
        .agg(
            F.expr("count(*) AS n_units"),
            F.expr("sum(w * rate) / sum(w) AS mean"),
            F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
            F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS noise"),
            F.expr("sum(w) - sum(w * w) / sum(w) AS spread"),
        )
        .filter("n_units > 1")
        .withColumn("variance", F.expr("mean * (1 - mean)"))
        .selectExpr(
            "sum(scatter - variance * noise)", "sum(variance * (spread - noise))"
        )
        .first()
    )
    if scale is None or scale < 1e-9:
        return _UNKNOWN_CORRELATION
    return min(max(excess_variance / scale, _MIN_CORRELATION), _MAX_CORRELATION)


def _wilson_lower_bound(successes: Column, trials: Column, confidence: float) -> Column:
    """Approximate the lower quantile of a beta distribution with the Wilson score bound."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)
