"""Filter URLs using explicit rules and path templates learned from labelled pages.

Each host's paths form a tree of segments, which is generalised from the root down:

- Numbers and hexadecimal ids become ``{n}`` and ``{id}``, and infrequent segments become ``*``.
- Sibling branches with statistically similar labels are merged with their subtrees, e.g. ``{de..fr}``.
- A template is rejected if its purity, the smoothed fraction of labelled pages that are unwanted, is high.

The tree is stored as a table of counts per distinct path shape, so no host or branch has to fit
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from starsift.functions.expressions import double_sql
from starsift.llm.exact_copies import fold_case
from starsift.llm.frames import attach, stored
from starsift.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})(?![a-z0-9])"
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


class Rule(NamedTuple):
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising the path tree and scoring its templates.

    A segment with fewer than ``min_pages`` pages becomes a wildcard. A branch whose label rate is
    at least ``min_z`` standard errors from its siblings' is split off, and merges only with branches
    in the same one of ``bands`` equal-width purity bins. Purity is smoothed with ``prior_labels``
    pseudo-counts at the overall rate. The last of ``max_depth`` levels holds the rest of the path.
    """

    min_pages: int = 5
    min_z: float = 3.0
    bands: int = 5
    prior_labels: float = 2.0
    min_purity: float = 0.8
    max_depth: int = 6


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return fold_case(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's ``name`` and ``verdict``. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _smoothed_rate_sql(prior: str, settings: TreeSettings) -> str:
    pseudo_count = double_sql(settings.prior_labels)
    return f"coalesce(try_divide(unwanted + {pseudo_count} * {prior}, labelled + {pseudo_count}), {prior})"


def _merge_branches(branches_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``(host, template, segment, branch)``, mapping each non-wildcard segment to its merged branch."""
    node_keys = ["host", "template"]
    rate = "coalesce(try_divide(node_unwanted, node_labelled), 0)"
    # Hypergeometric variance of a branch's count, as if its labels were sampled from the node's without replacement.
    variance = f"labelled * {rate} * (1 - {rate}) * (node_labelled - labelled) / greatest(node_labelled - 1, 1)"
    is_significant = f"{variance} > 0 AND pow(unwanted - labelled * {rate}, 2) >= {settings.min_z**2} * {variance}"
    band = f"if({is_significant}, least(floor({_smoothed_rate_sql(rate, settings)} * {settings.bands}), {settings.bands - 1}), -1)"
    frequent_df = branches_df.filter(f"pages >= {settings.min_pages}")
    totals_df = branches_df.groupBy(*node_keys).agg(*_sum_counts("node_"))
    binned_df = attach(frequent_df, totals_df, node_keys, "segment").withColumn(
        "band", expr(band)
    )
    branch_name = "if(count(*) = 1, min(segment), concat('{', min(segment), '..', max(segment), '}')) branch"
    branch_names_df = binned_df.groupBy(*node_keys, "band").agg(expr(branch_name))
    return attach(binned_df, branch_names_df, [*node_keys, "band"], "segment").select(
        *node_keys, "segment", "branch"
    )


def _infer_templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``(host, shape, template, purity, rejected)`` for every distinct path shape."""
    count_exprs = (
        expr("count(*) pages"),
        expr("count(unwanted) labelled"),
        expr("count_if(unwanted) unwanted"),
    )
    leaves_df = checkpoint(
        urls_df.groupBy("host", "shape")
        .agg(*count_exprs)
        .withColumn("template", lit(""))
    )
    segments = f"split(shape, '/', {settings.max_depth + 1})"
    depth, overall_rate = leaves_df.selectExpr(
        f"coalesce(max(size({segments})) - 1, 0)",
        "coalesce(try_divide(sum(unwanted), sum(labelled)), 0)",
    ).first()

    edge_keys = ["host", "template", "segment"]
    extended_template = "if(segment IS NULL, template, concat(template, '/', coalesce(branch, '*'))) template"
    for level in range(1, depth + 1):
        leaves_df = leaves_df.withColumn("segment", expr(f"get({segments}, {level})"))
        branches_df = checkpoint(
            leaves_df.filter("segment IS NOT NULL")
            .groupBy(*edge_keys)
            .agg(*_sum_counts())
        )
        joined_df = attach(
            leaves_df, _merge_branches(branches_df, settings), edge_keys, "shape"
        )
        leaves_df = checkpoint(
            joined_df.selectExpr("host", "shape", *_COUNT_COLUMNS, extended_template)
        )

    scored_df = (
        leaves_df.groupBy("host", "template")
        .agg(*_sum_counts())
        .withColumn(
            "purity", expr(_smoothed_rate_sql(double_sql(overall_rate), settings))
        )
        .selectExpr(
            "host",
            "template",
            "purity",
            f"labelled > 0 AND purity >= {settings.min_purity} rejected",
        )
    )
    return attach(
        leaves_df.drop(*_COUNT_COLUMNS), scored_df, ["host", "template"], "shape"
    )


def classify_urls(
    pages_df: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` for every ``(page_id, url)`` row.

    ``is_unwanted`` is the page's label, or null if it has none; unlabelled pages are classified from
    the labelled pages of their template. The longest matching rule overrides the tree. Pages with no
    matching rule and no labels in their template are allowed. A null URL or one without ``://`` has an
    empty host and path. Every row is counted and returned, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    url = col("url")
    parsed_df = pages_df.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_unwanted.alias("unwanted"),
    )
    shape = regexp_replace(regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}")
    urls_df = stored(parsed_df.withColumn("shape", shape), "urls")
    return (
        attach(
            urls_df, _infer_templates(urls_df, settings), ["host", "shape"], "page_id"
        )
        .withColumn("fit", _match_longest_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.name rule",
            f"coalesce(fit.verdict, if(rejected, '{BLOCK}', '{ALLOW}')) verdict",
            "template",
            "purity",
        )
    )
