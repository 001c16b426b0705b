"""URL filtering with manual rules and a path-template tree, using only built-in Spark functions.

The paths of each host form a tree, which is built level by level from aggregated counts:

1. Variable segments are replaced with wildcards. Numbers and hexadecimal IDs are matched by regex;
   other segments are replaced when a node has many low-frequency children.
2. Sibling branches whose labels do not differ significantly are merged, subtrees included.
3. A template is blocked if its smoothed bad-label rate reaches the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from feedlens.frames import materialize, materialize_with_cleanup
from feedlens.functions.columns import ColumnOrName, as_column, evaluate_once
from feedlens.operators.skew import skew_aware_left_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Paths never contain "#", so these placeholders cannot collide with literal segments.
_NUMBER, _HEX_ID, _ANY, _DEEPER, _ALIKE = "#n", "#id", "#any", "#deeper", "#like:"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building the template tree and blocking templates.

    A segment is rare if it has fewer than `min_support` URLs; `min_variants` or more rare siblings
    collapse into a wildcard. Branches with at least `min_labels` labels each are merged if their
    bad-label rates are within `max_z` standard errors. Segments beyond `max_depth` collapse into
    one wildcard. A template's purity is its bad-label rate with additive smoothing, using a
    pseudocount of `smoothing` per class.
    """

    min_support: int = 3
    min_variants: int = 5
    min_labels: int = 3
    max_z: float = 1.96
    max_depth: int = 6
    smoothing: float = 1.0
    reject_from: float = 0.85


def with_host_and_path(df: DataFrame, url: ColumnOrName = "url") -> DataFrame:
    """Add or replace `host` (ASCII-lowercased) and `path`. Both are empty if "://" is missing."""
    url_str = coalesce(as_column(url).cast("string"), lit(""))
    host, path = (regexp_extract(url_str, _HOST_AND_PATH, group) for group in (1, 2))
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return df.withColumns({"host": host, "path": path})


def longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a (`name`, `verdict`) struct. Block rules win ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(rule.fits(), struct(lit(rule.name), lit(rule.verdict))) for rule in ranked
    )
    return coalesce(*matches, lit(None)).cast("struct<name: string, verdict: string>")


def _url_shape(max_depth: int) -> Column:
    """Return the host and path, with numbers and hex IDs masked and empty segments dropped."""
    path = regexp_replace("path", "(?<=/)[0-9A-Fa-f-]{16,}+(?![^/.])", _HEX_ID)
    segments = array_remove(split(regexp_replace(path, "[0-9]+", _NUMBER), "/"), "")

    def join_segments(parts: Column) -> Column:
        depth_wildcard = when(size(parts) > max_depth, _DEEPER)
        return concat_ws("/", "host", F.slice(parts, 1, max_depth), depth_wildcard)

    return evaluate_once(segments, join_segments)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _with_wildcards(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add `name`: the branch's segment, or a wildcard if it is one of many rare siblings."""
    is_rare = col("n_urls") < settings.min_support
    variant_counts = (
        branches.where(is_rare).groupBy("parent").agg(count("*").alias("n_variants"))
    )
    wildcard_parents = materialize(
        variant_counts.where(col("n_variants") >= settings.min_variants), "varied"
    )
    name = when(is_rare & col("n_variants").isNotNull(), _ANY).otherwise(col("segment"))
    return skew_aware_left_join(branches, wildcard_parents, "parent").withColumn(
        "name", name
    )


def _find_branch_merges(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return a (`node`, `merged`) mapping of branches to merge, using a two-proportion z-test.

    Each branch is compared only with the most-labelled sibling that has the same majority label,
    so the cost is linear rather than quadratic in the number of siblings.
    """
    labelled = col("n_labelled")
    bad = col("n_bad")
    nodes = (
        branches.groupBy("parent", "name")
        .agg(*_sum_counts())
        .where(labelled >= settings.min_labels)
    )
    group_key = struct("parent", (2 * bad > labelled).alias("is_bad"))
    nodes = materialize(nodes.withColumn("side", group_key), "nodes")
    leader = F.max(struct("n_labelled", "name", "n_bad")).alias("leader")
    leaders = (
        nodes.groupBy("side").agg(leader, count("*").alias("n")).where(col("n") > 1)
    )

    leader_labelled = col("leader.n_labelled")
    leader_bad = col("leader.n_bad")
    pooled_rate = (bad + leader_bad) / (labelled + leader_labelled)
    variance = pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / leader_labelled)
    rate_diff = F.abs(bad / labelled - leader_bad / leader_labelled)
    mergeable = skew_aware_left_join(nodes, leaders, "side").where(
        rate_diff <= settings.max_z * sqrt(variance)
    )
    merged = concat("parent", lit(f"/{_ALIKE}"), "leader.name").alias("merged")
    node = concat_ws("/", "parent", "name").alias("node")
    return materialize(mergeable.select(node, merged), "mergers")


def _descend(shapes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Extend each shape's `template` with its path segment at `level`, if it has one."""
    segment = get(split("shape", "/"), level)
    shapes = shapes.withColumn("branch", concat_ws("/", "template", segment))
    branches = (
        shapes.where(segment.isNotNull())
        .groupBy("branch", col("template").alias("parent"), segment.alias("segment"))
        .agg(*_sum_counts())
    )
    named_branches = _with_wildcards(materialize(branches, "branches"), settings)
    nodes = named_branches.select(
        "branch", concat_ws("/", "parent", "name").alias("node")
    )
    branch_to_node = skew_aware_left_join(
        nodes, _find_branch_merges(named_branches, settings), "node"
    ).select("branch", coalesce("merged", "node").alias("node"))
    renamed = materialize(branch_to_node.where(col("node") != col("branch")), "renamed")
    extended = skew_aware_left_join(shapes, renamed, "branch")
    extended = extended.withColumn("template", coalesce("node", "branch"))
    return materialize(extended.drop("branch", "node"), "shapes")


def _score_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute (`shape`, `template`, `purity`) rows from URLs with `shape` and `is_bad` columns."""
    counts = count("*"), count("is_bad"), count_if("is_bad")
    shapes = urls.groupBy("shape").agg(*counts).toDF("shape", *_COUNT_COLUMNS)
    host = substring_index("shape", "/", 1)
    shapes = materialize(shapes.withColumn("template", host), "shapes")
    depth = shapes.agg(F.max(regexp_count("shape", lit("/")))).first()[0] or 0
    for level in range(1, depth + 1):
        shapes = _descend(shapes, level, settings)
    purity = (F.sum("n_bad") + settings.smoothing) / (
        F.sum("n_labelled") + 2 * settings.smoothing
    )
    purities = shapes.groupBy("template").agg(purity.alias("purity"))
    return skew_aware_left_join(shapes, purities, "template").select(
        "shape", "template", "purity"
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    is_bad: ColumnOrName | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict` ("allow" or "block").

    The verdict comes from the longest matching rule, falling back to the URL's template. The tree
    is fitted on the boolean `is_bad` label (null if unlabelled); a matching rule overrides it.

    URLs that are null or lack "://" get an empty host and path. Unlabelled templates are allowed.
    There is no limit on URL length or depth. All rows, including duplicates, are kept and counted.
    Input columns are preserved unless an added column has the same name. Empty input returns an
    empty DataFrame. Building the tree shuffles only per-shape counts, so large hosts cause no skew.
    """
    label = lit(None) if is_bad is None else as_column(is_bad)
    inputs = pages.select(struct("*"), url, label.cast("boolean")).toDF(
        "row", "url", "label"
    )
    urls = (
        with_host_and_path(inputs)
        .withColumns(
            {
                "rule": longest_matching_rule(rules),
                "shape": _url_shape(settings.max_depth),
            }
        )
        .withColumn("is_bad", coalesce(col("rule.verdict") == BLOCK, "label"))
    )
    templates = materialize_with_cleanup(
        pages.sparkSession, "templates", lambda: _score_templates(urls, settings)
    )
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    new_columns = {
        name: col(name) for name in ("host", "path", "rule", "template", "purity")
    }
    new_columns |= {
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", template_verdict),
    }
    columns = {name: col("row")[name] for name in pages.columns} | new_columns
    scored_urls = skew_aware_left_join(urls, templates, "shape")
    return scored_urls.select(*(column.alias(name) for name, column in columns.items()))
