"""Partition vectors into blocks of bounded size and join query blocks to candidate shards."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.llm.repeats import deduplicate_by_id
from halfspace.operators.skew import repartition_evenly


@dataclass(frozen=True)
class VectorBlocks:
    """Vectors partitioned into ``count`` blocks.

    ``rows`` has the columns ``dimension``, ``block`` (less than ``count``) and ``members``, an array of
    (``id``, ``vector``) structs. Blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        block_rows: int,
        nonzero: bool = False,
    ) -> Self:
        """Build blocks, dropping null ids, null vectors and vectors with a null or non-finite component.

        Zero vectors are also dropped if ``nonzero`` is set. Duplicate ids keep the valid vector that sorts first.
        """
        n_blocks = max(1, math.ceil(df.count() / block_rows))
        vectors = project(
            df, id=f"CAST({quoted(id_column)} AS BIGINT)", vector=quoted(vector_column)
        )
        vectors = vectors.filter(
            "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
        )
        if nonzero:
            vectors = vectors.filter("exists(vector, x -> x != 0)")
        vectors = deduplicate_by_id(vectors, "id", asc("vector"))
        vectors = with_column_exprs(
            vectors,
            dimension="size(vector)",
            block=f"CAST(pmod(xxhash64(id), {n_blocks}) AS INT)",
        )
        members_expr = "sort_array(collect_list(struct(id, vector)))"
        return cls(
            aggregate(
                vectors.repartitionById(n_blocks, "block"),
                ["block", "dimension"],
                members=members_expr,
            ),
            n_blocks,
        )


def as_matrix(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order and their vectors as a float64 matrix."""
    ids = members.values.field("id").to_numpy()
    components = (
        members.values.field("vector")
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
    )
    return ids, components.reshape(len(ids), len(components) // len(ids))


def join_queries_to_shards(queries: VectorBlocks, shards: VectorBlocks) -> DataFrame:
    """Join each row of ``shards`` to every query block of the same dimension, added as the ``queries`` column.

    Both sides are replicated across a grid of block pairs, so neither has to fit on one machine and the work is
    balanced across tasks.
    """
    join_keys = ["dimension", "block", "query_block"]
    query_blocks = project(
        queries.rows, "dimension", query_block="block", queries="members"
    )
    replicated_queries = with_column_exprs(
        query_blocks, block=f"explode(sequence(0, {shards.count - 1}))"
    )
    replicated_shards = with_column_exprs(
        shards.rows, query_block=f"explode(sequence(0, {queries.count - 1}))"
    )
    return repartition_evenly(replicated_shards, *join_keys).join(
        repartition_evenly(replicated_queries, *join_keys), join_keys
    )
