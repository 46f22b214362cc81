"""Allow or block web pages by URL rules, falling back to link-based host reputation when no rule matches.

The rules also seed the link graph. A host's trust seed weight is the fraction of its pages that rules allow, and its
distrust seed weight is the fraction they block; an uncrawled link target is evaluated on its root path. Rules, hosts
and links are all DataFrames of any size, and only counts per host and path prefix are shuffled to compute the verdicts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds, present, record
from tallyhouse.functions.numbers import zero_if_null, sum_if
from tallyhouse.functions.text import lower_ascii
from tallyhouse.llm.corpus import (
    skew_aware_join,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.llm.link_graph import SCORES, extract_linked_hosts, propagate_trust
from tallyhouse.sources.scratch import materialize_and_clean_up, materialize

VERDICTS = ("allow", "block")

_SECTION_KEY = ["host", "stem"]


@dataclass(frozen=True)
class ReputationConfig:
    """Score propagation settings and thresholds for blocking hosts.

    A host is blocked if its distrust is at least ``min_distrust`` and at least ``distrust_share`` of its combined trust
    and distrust. With ``subdomain_links``, a host gets an implicit link to its parent domain if that also has pages.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.05
    distrust_share: float = 0.8
    subdomain_links: bool = True

    def verdict(self, trust: Column, distrust: Column) -> Column:
        """Return ``allow`` or ``block`` for a host with the given scores."""
        is_blocked = (distrust >= self.min_distrust) & (
            distrust >= self.distrust_share * (trust + distrust)
        )
        return F.when(is_blocked, "block").otherwise("allow")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path extends
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``; such a page is allowed
    and its links are ignored. Null or empty HTML has no links, and long pages are not truncated.

    Each rule needs a ``host``, a ``path`` and a ``verdict`` of allow or block; otherwise ``ValueError`` is raised. A
    rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties broken by the
    longer host and then by block over allow. Duplicate rules and links count once; duplicate pages count individually.
    With no rules every page is allowed, and empty input returns no rows. Other columns are preserved unless their
    names collide with an added column.
    """
    rules, max_path_length, max_labels = _validate_rules(rules)
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    ).withColumns(
        {"host": lower_ascii("host"), "stem": F.left("path", F.lit(max_path_length))}
    )
    verdicts = materialize_and_clean_up(
        pages.sparkSession,
        lambda: _compute_verdicts(parsed_pages, rules, max_labels, reputation),
    )
    temp_col = unique_column_name(pages, "_judgement")
    classification = F.struct("host", "path", "rule", "verdict", *SCORES).alias(
        temp_col
    )
    return with_struct_fields(
        skew_aware_join(parsed_pages, verdicts, _SECTION_KEY).select(
            "row.*", classification
        ),
        F.col(temp_col),
    ).drop(temp_col)


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the validated rules (``suffix``, ``prefix``, ``verdict``), max path length and max host label count."""
    normalized_rules = materialize(
        rules.select(
            lower_ascii("host").alias("suffix"),
            F.col("path").alias("prefix"),
            "verdict",
        )
    )
    is_valid = holds(
        (F.col("suffix") != "") & present("prefix") & F.col("verdict").isin(*VERDICTS)
    )
    n_invalid, max_path_length, max_labels = normalized_rules.agg(
        F.count_if(~is_valid),
        F.max(F.length("prefix")),
        F.max(F.size(_split_host_labels("suffix"))),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host, a path, or a verdict of {' or '.join(VERDICTS)}"
        )
    return normalized_rules, max_path_length or 0, max_labels or 1


def _split_host_labels(host_col: str) -> Column:
    return F.split(host_col, r"\.")


def _compute_verdicts(
    parsed_pages: DataFrame,
    rules: DataFrame,
    max_labels: int,
    reputation: ReputationConfig,
) -> DataFrame:
    """Compute the rule, verdict and scores per ``host`` and ``stem`` (the path truncated to the longest rule path)."""
    crawled = materialize(
        parsed_pages.groupBy(*_SECTION_KEY).agg(F.count("*").alias("pages"))
    )
    hosts = crawled.select("host").distinct()
    edges = materialize(
        _build_host_edges(parsed_pages, hosts, reputation.subdomain_links)
    )
    uncrawled = (
        edges.select(F.col("target").alias("host"))
        .distinct()
        .join(hosts, "host", "anti")
    )
    sections = materialize(
        _with_matching_rule(
            crawled.union(uncrawled.selectExpr("host", "'/'", "1L")), rules, max_labels
        )
    )
    seed_weights = [
        sum_if(F.col("verdict") == verdict, "pages") / F.sum("pages")
        for verdict in VERDICTS
    ]
    seeds = sections.groupBy("host").agg(*seed_weights).toDF("host", *SCORES)
    scored = skew_aware_join(
        sections,
        propagate_trust(edges, seeds, reputation.damping, reputation.tolerance),
        ["host"],
        "left",
    )
    scores = [zero_if_null(name).alias(name) for name in SCORES]
    verdict = F.coalesce("verdict", reputation.verdict(*scores)).alias("verdict")
    return scored.select(*_SECTION_KEY, "rule", verdict, *scores)


def _build_host_edges(
    parsed_pages: DataFrame, hosts: DataFrame, subdomain_links: bool
) -> DataFrame:
    links = parsed_pages.filter(F.col("host") != "").select(
        "host", F.explode(extract_linked_hosts("row.html")).alias("target")
    )
    if subdomain_links:
        parent_links = hosts.withColumn(
            "target", F.nullif(F.regexp_extract("host", r"(?s)\.(.*)", 1), F.lit(""))
        )
        links = links.union(
            skew_aware_join(parent_links, hosts.toDF("target"), ["target"], "semi")
        )
    return links.toDF("source", "target").distinct()


def _with_matching_rule(
    sections: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` by joining on host suffixes and path prefixes."""
    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffixes = F.transform(
        label_counts, lambda count: F.array_join(F.slice("labels", -count, count), ".")
    )
    domains = sections.withColumn("labels", _split_host_labels("host")).select(
        *_SECTION_KEY, F.explode(suffixes).alias("suffix")
    )
    prefix_lengths = rules.select(
        "suffix", F.length("prefix").alias("length")
    ).distinct()
    candidates = skew_aware_join(domains, prefix_lengths, ["suffix"]).withColumn(
        "prefix", F.left("stem", "length")
    )
    rule = F.concat("suffix", "prefix")
    precedence = record(
        length=F.length(rule),
        host_length=F.length("suffix"),
        verdict=F.col("verdict"),
        rule=rule,
    )
    best_matches = (
        skew_aware_join(candidates, rules, ["suffix", "prefix"])
        .groupBy(*_SECTION_KEY)
        .agg(F.max(precedence).alias("winner"))
    )
    return sections.join(best_matches, _SECTION_KEY, "left").select(
        *sections.columns, "winner.rule", "winner.verdict"
    )
