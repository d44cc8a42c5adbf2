"""Mix sources to target weights using hierarchical budget allocation.

A token budget is allocated top-down through a hierarchy, such as domain, language and source. Siblings split their
parent's budget by weight. A node's shortfall is redistributed to its siblings, and only their combined shortfall goes
to the parent's siblings. Each leaf then reads its documents in seeded epochs until its token budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
)

from halfspace.frames import (
    aggregate,
    with_column_exprs,
    join_null_safe,
    project,
    quoted,
)
from halfspace.operators.skew import broadcast_or_prepare_skew_join
from halfspace.sources.scratch import materialize

# Approximate documents per bucket for an epoch's cumulative sum. Bucketing avoids sorting a whole leaf in one task.
_STRETCH_DOCUMENTS = 4096


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weight of each of its values relative to its siblings."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")

    def weight_of(self, value: Column) -> Column:
        map_args = [
            lit(item)
            for name, weight in self.weights.items()
            for item in (name, float(weight))
        ]
        configured_weight = (
            try_element_at(create_map(*map_args), value.cast("string"))
            if map_args
            else lit(None)
        )
        return coalesce(configured_weight, lit(float(self.default_weight)))


class Mixture(NamedTuple):
    """``budgets`` has one row per leaf; ``selection`` has one row per selected document and epoch."""

    budgets: DataFrame
    selection: DataFrame


def _allocate_budget(
    nodes: DataFrame, parent_keys: Sequence[str], name: str
) -> DataFrame:
    """Split the parent's ``budget`` among its children in proportion to weight, capping each at its ``supply``.

    Sorting by supply per weight puts the capped children first. The others split the remaining budget, rounded on
    cumulative weight so that the allocations sum exactly.
    """
    siblings = Window.partitionBy(*parent_keys or [lit(0)]).orderBy(
        col("supply") / col("weight"), name
    )
    preceding_frame = siblings.rowsBetween(Window.unboundedPreceding, -1)
    running_frame = siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_over(expr: str, frame: Window) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(frame), lit(0))

    remaining_weight = sum_over("weight", full_frame) - sum_over(
        "weight", preceding_frame
    )
    is_capped = col("supply") * remaining_weight <= (
        col("budget") - sum_over("supply", preceding_frame)
    ) * col("weight")
    uncapped_weight = "if(is_short, 0D, weight)"
    shares = nodes.withColumn("is_short", is_capped).withColumns(
        {
            "rest": col("budget") - sum_over("if(is_short, supply, 0)", full_frame),
            "lower": try_divide(
                sum_over(uncapped_weight, preceding_frame),
                sum_over(uncapped_weight, full_frame),
            ),
            "upper": try_divide(
                sum_over(uncapped_weight, running_frame),
                sum_over(uncapped_weight, full_frame),
            ),
        }
    )
    budget = (
        "if(is_short, supply, least(supply, floor(rest * upper) - floor(rest * lower)))"
    )
    return with_column_exprs(shares, budget=budget).select(*nodes.columns)


def _leaf_budgets(
    leaves: DataFrame, levels: Mapping[str, Level], budget: int, max_epochs: int
) -> DataFrame:
    """Aggregate the token supply bottom-up, then allocate the budget top-down. Zero-weight branches get no budget."""
    path, level_nodes = list(levels), []
    nodes = with_column_exprs(leaves, supply=f"tokens * {int(max_epochs)}")
    for depth, name in reversed(list(enumerate(path))):
        level_nodes.insert(
            0,
            nodes.withColumn("weight", levels[name].weight_of(col(name))).filter(
                "weight > 0"
            ),
        )
        nodes = aggregate(level_nodes[0], path[:depth], supply="sum(supply)")
    budgets = _allocate_budget(
        with_column_exprs(level_nodes[0], budget=f"{int(budget)}L"), [], path[0]
    )
    for depth in range(1, len(path)):
        children = join_null_safe(
            level_nodes[depth], budgets.select(*path[:depth], "budget"), path[:depth]
        )
        budgets = _allocate_budget(children, path[:depth], path[depth])
    return join_null_safe(leaves, budgets.select(*path, "budget"), path, "left").fillna(
        0, ["budget"]
    )


def _with_tokens_before(docs: DataFrame, path: Sequence[str], seed: int) -> DataFrame:
    """Add ``tokens_before``, each document's token offset in the seeded order of its leaf's final, partial epoch."""
    bucketed = with_column_exprs(
        docs, draw=f"xxhash64({int(seed)}L, full_epochs, doc_id)"
    )
    bucketed = with_column_exprs(
        bucketed,
        stretch=f"floor((draw / pow(2, 64) + 0.5D) * ceil(documents / {_STRETCH_DOCUMENTS}))",
    )
    bucket_keys = [*path, "stretch"]

    def sum_preceding_tokens(window: Window) -> Column:
        return coalesce(
            F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    bucket_totals = aggregate(bucketed, bucket_keys, n_tokens="sum(n_tokens)")
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        sum_preceding_tokens(Window.partitionBy(*path).orderBy("stretch")).alias(
            "stretch_start"
        ),
    )
    local_offsets = bucketed.withColumn(
        "tokens_before",
        sum_preceding_tokens(
            Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
        ),
    )
    return with_column_exprs(
        join_null_safe(local_offsets, bucket_offsets, bucket_keys),
        tokens_before="stretch_start + tokens_before",
    )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> Mixture:
    """Sample ``total_tokens`` (or ``corpus_share`` of all tokens), using each document at most ``max_epochs`` times.

    ``budgets`` has each leaf's ``documents``, ``tokens`` and ``budget``. ``selection`` has ``doc_id``, the level
    columns, ``epoch`` (zero-based), ``n_tokens`` and ``tokens_taken``, which is less than ``n_tokens`` only if a leaf's
    budget truncates the document. ``tokens_taken`` sums to exactly the budget, or to all available tokens if fewer.

    Null is a regular level value with the default weight. Rows with a null id or no tokens are never selected. Rows are
    deduplicated by id, keeping the one with the most tokens, then the maximum level values. Other columns are ignored;
    empty input gives empty tables. The result does not depend on the partitioning.
    """
    if not levels or max_epochs < 1 or corpus_share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    levels_by_alias = {f"level_{depth}": level for depth, level in enumerate(levels)}
    path = list(levels_by_alias)
    output_exprs = [
        f"{name} AS {quoted(level.column)}" for name, level in levels_by_alias.items()
    ]
    level_exprs = {
        name: quoted(level.column) for name, level in levels_by_alias.items()
    }
    df = project(
        docs,
        doc_id=quoted(id_column),
        n_tokens=f"CAST({quoted(tokens_column)} AS BIGINT)",
        **level_exprs,
    )
    dedup_expr = f"max(struct(n_tokens, {', '.join(path)}))"
    df = aggregate(
        df.filter("doc_id IS NOT NULL AND n_tokens > 0"), ["doc_id"], row=dedup_expr
    )
    df = materialize(df.select("doc_id", "row.*"))

    leaves = materialize(
        aggregate(df, path, documents="count(*)", tokens="sum(n_tokens)")
    )
    leaf_count, corpus_tokens = leaves.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()
    budget = (
        round(corpus_share * corpus_tokens) if total_tokens is None else total_tokens
    )
    budgets = materialize(_leaf_budgets(leaves, levels_by_alias, budget, max_epochs))

    epoch_plans = project(
        budgets,
        *path,
        "documents",
        full_epochs="budget DIV tokens",
        last_epoch_tokens="budget % tokens",
    )
    doc_offsets = _with_tokens_before(
        join_null_safe(
            df, broadcast_or_prepare_skew_join(epoch_plans, leaf_count, *path), path
        ),
        path,
        seed,
    )
    doc_offsets = with_column_exprs(
        doc_offsets, last_taken="least(n_tokens, last_epoch_tokens - tokens_before)"
    )
    epoch_count_expr = "CAST(full_epochs AS INT) + if(last_taken > 0, 1, 0)"
    doc_epochs = doc_offsets.selectExpr(
        "*", f"posexplode(array_repeat(0, {epoch_count_expr})) AS (epoch, unused)"
    )
    tokens_taken_expr = "if(epoch < full_epochs, n_tokens, last_taken)"
    selection = project(
        doc_epochs,
        "doc_id",
        *output_exprs,
        "epoch",
        "n_tokens",
        tokens_taken=tokens_taken_expr,
    )
    return Mixture(
        project(budgets, *output_exprs, "documents", "tokens", "budget"), selection
    )
