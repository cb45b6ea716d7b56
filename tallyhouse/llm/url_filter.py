"""Classify URLs using explicit rules and a tree of path templates learned per host.

The tree is built one path level at a time. Segments that look generated, or are rare under their
parent, become wildcards. Branches whose labels are statistically similar to their siblings' are
merged, so that their subtrees pool their labels. A template is blocked if its smoothed bad-label
rate is high, which also classifies the unlabeled URLs that match it.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.frames import pack_columns, unpack_columns
from tallyhouse.operators.joins import per_key, materialize_lookup, union_all
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Patterns for machine-generated path parts, mapped to their placeholders.
_DYNAMIC_PART_PLACEHOLDERS = {
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b": "{id}",
    r"[0-9]+": "{n}",
}


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix `path` on a lowercase `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def name(self) -> str:
        return self.host + self.path


class TemplateTreeConfig(NamedTuple):
    """Parameters for learning path templates.

    A segment needs `min_urls` under its parent to stay literal. A branch is merged unless its bad-label
    rate is more than `max_deviations` standard errors from that of its rare siblings, or from the median
    branch if there are none. Purity is smoothed with `prior_labels` pseudo-counts at the corpus-wide rate,
    and a purity of `reject_at` or more blocks the template. The tree is at most `levels` deep, and the
    last level treats the remainder of a path as one segment.
    """

    min_urls: int = 3
    max_deviations: float = 2.58
    prior_labels: float = 2.0
    reject_at: float = 0.7
    levels: int = 8


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    url: str = "url",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `carry` columns (default: all) plus `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `is_bad` is a page's label, or null if it is unlabeled. The longest matching rule sets the verdict, with
    ties going to the first listed. If no rule matches, the template decides; templates without labels are
    allowed. URLs that are null or lack `://` get an empty host and path and are classified together. Long
    URLs are not truncated, and duplicate rows are all counted. Output columns overwrite input columns of
    the same name, and empty input gives empty output.
    """
    host = translate(
        regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)
    parsed_cols = [
        host.alias("host"),
        path.alias("path"),
        _normalize_path(path).alias("shape"),
        is_bad.cast("boolean").alias("bad"),
    ]
    parsed = materialize(
        pages.select(pack_columns(carry or pages.columns), *parsed_cols)
    )
    matched_rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= config.reject_at, BLOCK).otherwise(ALLOW)
    scored = parsed.join(
        materialize_lookup(_learn_templates(parsed, config)), ["host", "shape"]
    )
    classified = scored.withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], template_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _normalize_path(path: Column) -> Column:
    """Replace generated path parts with placeholders, and strip empty segments and outer slashes."""
    for pattern, placeholder in _DYNAMIC_PART_PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return array_join(array_remove(split(path, "/"), ""), "/")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name()).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name()))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _learn_templates(parsed: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `template` and `purity` for each `host` and normalized path (`shape`)."""
    counts = [
        count("*").alias("urls"),
        count("bad").alias("labels"),
        count_if("bad").alias("bad"),
    ]
    segments = array_remove(split("shape", "/", config.levels), "")
    paths = (
        parsed.groupBy("host", "shape")
        .agg(*counts)
        .withColumns({"rest": segments, "template": lit("")})
    )
    levels = [materialize(paths)]
    depth, prior = (
        levels[0]
        .agg(F.max(size("rest")), try_divide(F.sum("bad"), F.sum("labels")))
        .first()
    )
    for _ in range(depth or 0):
        levels.append(
            materialize(_consume_segment(levels[-1].filter(size("rest") > 0), config))
        )
    leaves = union_all(levels).filter(size("rest") == 0)
    smoothed_rate = try_divide(
        F.sum("bad") + config.prior_labels * (prior or 0.0),
        F.sum("labels") + config.prior_labels,
    )
    purities = per_key(
        leaves,
        ["host", "template"],
        when(F.sum("labels") > 0, smoothed_rate).alias("purity"),
    )
    template = when(col("template") == "", "/").otherwise(col("template"))
    return leaves.join(purities, ["host", "template"]).select(
        "host", "shape", template.alias("template"), "purity"
    )


def _consume_segment(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Move the first segment of each path's `rest` to its `template`, as a literal or a wildcard."""
    parent_keys = ["host", "template"]
    paths = paths.withColumn("segment", get("rest", 0))
    branches = per_key(
        paths,
        [*parent_keys, "segment"],
        *(F.sum(name).alias(name) for name in ("urls", "labels", "bad")),
    )
    is_rare = col("urls") < config.min_urls
    rare_bad, rare_labels = (
        F.sum(when(is_rare, col(name))) for name in ("bad", "labels")
    )
    # Rounding bounds the median's aggregation buffer, regardless of how many branches a node has.
    median_rate = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY round(try_divide(bad, labels), 2))"
    )
    # Rare branches always become the wildcard, so other branches merge into it only if their rate is similar.
    baseline_rate = coalesce(try_divide(rare_bad, rare_labels), median_rate)
    nodes = per_key(
        branches,
        parent_keys,
        baseline_rate.alias("typical"),
        rare_labels.alias("basis"),
        count("*").alias("width"),
    )
    template_segment = when(
        is_rare | (_is_within_deviation(config) & (col("width") > 1)), WILDCARD
    ).otherwise(col("segment"))
    segment_mapping = branches.join(nodes, parent_keys).select(
        *parent_keys, "segment", template_segment.alias("step")
    )
    updated_cols = {
        "template": concat("template", lit("/"), "step"),
        "rest": F.slice("rest", 2, size("rest")),
    }
    return (
        paths.join(segment_mapping, [*parent_keys, "segment"])
        .withColumns(updated_cols)
        .drop("segment", "step")
    )


def _is_within_deviation(config: TemplateTreeConfig) -> Column:
    """Z-test a branch's bad-label rate against the `typical` rate (sample size `basis`); null without labels."""
    labels = col("labels")
    # Adding half a pseudo-count per class keeps the variance positive when all labels agree.
    pooled_rate = ((col("bad") + labels * col("typical")) / 2 + 0.5) / (labels + 1)
    variance_scale = try_divide(lit(1), labels) + coalesce(
        try_divide(lit(1), "basis"), lit(0)
    )
    rate_diff = F.abs(try_divide("bad", labels) - col("typical"))
    return rate_diff <= config.max_deviations * sqrt(
        pooled_rate * (1 - pooled_rate) * variance_scale
    )
