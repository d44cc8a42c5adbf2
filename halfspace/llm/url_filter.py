"""Classify URLs by explicit rules, falling back to a tree of path templates. Uses only built-in DataFrame functions.

Per host, paths form a tree of segments. Numbers and opaque ids are normalized to ``{n}`` and ``{id}``. At each level,
sibling branches collapse to ``*`` if they are among many rare siblings, or if their label distribution is statistically
indistinguishable from their parent's; their subtrees are then merged. A template is rejected if its bad-label rate,
smoothed towards its host's rate, reaches a threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.operators.skew import prepare_skew_join
from halfspace.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_COUNTS = {name: f"sum({name})" for name in ("urls", "labelled", "bad")}


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning the path template tree.

    Segments beyond ``max_depth`` collapse to the wildcard ``**``. A segment is variable if it has fewer than
    ``min_support`` URLs and its parent has at least ``min_fanout`` such rare branches. Branches with at least
    ``min_support`` labels merge if their bad-label rate is within ``merge_sigmas`` standard errors of their parent's.
    ``smoothing`` is the pseudo-count that shrinks a rate towards the level above, and ``reject_purity`` is the smoothed
    rate at or above which a template is blocked.
    """

    max_depth: int = 8
    min_support: int = 5
    min_fanout: int = 8
    merge_sigmas: float = 2.0
    smoothing: float = 2.0
    reject_purity: float = 0.75


def _parse_urls(pages: DataFrame, url_column: str, *keep_columns: Column) -> DataFrame:
    """Select ``keep_columns``, ``host``, ``path`` and ``shape`` (the path with numbers and opaque ids as wildcards)."""
    url, pattern = coalesce(col(quoted(url_column)), lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.select(
        *keep_columns, host.alias("host"), regexp_extract(url, pattern, 2).alias("path")
    )
    masked_path = regexp_replace("path", "(?<=/)[0-9a-fA-F-]{16,}+(?=[/.]|$)", "{id}")
    return parsed.withColumn("shape", regexp_replace(masked_path, "[0-9]+", "{n}"))


def _with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching ``rule`` and its verdict, ``ruled``. Block rules take precedence on ties."""
    rule_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        rule_exprs.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("ruled")),
            )
        )
    longest_match = coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, ruled: string>")
    )
    return urls.withColumn("longest", longest_match).select(*urls.columns, "longest.*")


def _generalize_level(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at ``depth``, or a wildcard, to the ``template`` of each path shape."""
    node_key = ["host", "template"]
    branch_key = ["host", "template", "segment"]
    shapes = with_column_exprs(shapes, segment=f"get(segments, {depth})")
    active_shapes = shapes.filter("segment IS NOT NULL")
    branches = with_column_exprs(
        aggregate(active_shapes, branch_key, **_COUNTS),
        is_rare=f"urls < {settings.min_support}",
    )
    parents = aggregate(
        branches,
        node_key,
        rare_branches="count_if(is_rare)",
        labelled_branches=f"count_if(labelled >= {settings.min_support})",
        share="try_divide(sum(bad), sum(labelled))",
        all_labelled="sum(labelled)",
    )
    # The last factor is the finite population correction: a branch samples its parent's labels without replacement.
    variance = (
        "labelled * share * (1 - share) * (1 - try_divide(labelled, all_labelled))"
    )
    is_similar = (
        f"labelled >= {settings.min_support} AND labelled_branches > 1 "
        f"AND abs(bad - labelled * share) <= {settings.merge_sigmas} * sqrt({variance})"
    )
    is_variable = f"is_rare AND rare_branches >= {settings.min_fanout}"
    segment_expr = f"if(({is_variable}) OR ({is_similar}), '*', segment)"
    next_segments = project(
        branches.join(prepare_skew_join(parents, *node_key), node_key),
        *branch_key,
        step=segment_expr,
    )
    extended = with_column_exprs(
        active_shapes.join(next_segments, branch_key),
        template="concat(template, '/', step)",
    ).drop("step")
    return materialize(
        extended.unionByName(shapes.filter("segment IS NULL")).drop("segment")
    )


def learn_templates(
    pages: DataFrame,
    is_bad: Column | None = None,
    rules: Sequence[Rule] = (),
    settings: TreeSettings | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Learn a ``template`` for each ``host`` and path ``shape``, with the template's ``purity`` and ``is_rejected``.

    A URL is labelled by its matching rule, falling back to ``is_bad``, where null means unlabelled. Every row is
    counted, including duplicates. Without labels, nothing is rejected.
    """
    settings = settings or TreeSettings()
    input_label = (
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad")
    )
    urls = _with_rule(_parse_urls(pages, url_column, input_label), rules)
    urls = with_column_exprs(urls, label=f"coalesce(ruled = '{BLOCK}', is_bad)")
    shapes = aggregate(
        urls,
        ["host", "shape"],
        urls="count(*)",
        labelled="count(label)",
        bad="count_if(label)",
    )
    shapes = materialize(
        with_column_exprs(
            shapes,
            segments=f"split(shape, '/', {settings.max_depth + 2})",
            template="''",
        )
    )
    global_rate_expr = "coalesce(sum(bad) / (sum(labelled) + 1), 0D)"
    max_segments, global_rate = shapes.selectExpr(
        "coalesce(max(size(segments)), 0)", global_rate_expr
    ).first()
    for depth in range(1, min(max_segments, settings.max_depth + 1)):
        shapes = _generalize_level(shapes, depth, settings)
    shapes = with_column_exprs(
        shapes,
        template=f"concat(template, if(size(segments) > {settings.max_depth + 1}, '/**', ''))",
    )

    def smooth_rate(prior: str) -> str:
        return f"(bad + {settings.smoothing}D * {prior}) / (labelled + {settings.smoothing}D)"

    # Cap the prior: label lists often contain only bad URLs, and unlabelled hosts must not inherit that bias.
    host_rate_expr = smooth_rate(f"{min(global_rate, settings.reject_purity / 2)}D")
    hosts = project(
        aggregate(shapes, ["host"], **_COUNTS), "host", host_share=host_rate_expr
    )
    templates = aggregate(shapes, ["host", "template"], **_COUNTS).join(
        prepare_skew_join(hosts, "host"), "host"
    )
    scored = shapes.join(
        project(templates, "host", "template", purity=smooth_rate("host_share")),
        ["host", "template"],
    )
    return project(
        scored,
        "host",
        "shape",
        "template",
        "purity",
        is_rejected=f"purity >= {settings.reject_purity}D",
    )


def classify_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[Rule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs from
    there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A matching rule takes precedence over
    the template; a URL that matches neither is allowed. Duplicate rows and rows with a null id are classified like any
    other, other columns are ignored, and empty input produces empty output.
    """
    urls = _with_rule(
        _parse_urls(pages, url_column, col(quoted(id_column)).alias("page_id")), rules
    )
    scored = urls.join(templates, ["host", "shape"], "left")
    verdict_expr = f"coalesce(ruled, if(is_rejected, '{BLOCK}', '{ALLOW}')) AS verdict"
    return project(
        scored, "page_id", "host", "path", "rule", verdict_expr, "template", "purity"
    )
