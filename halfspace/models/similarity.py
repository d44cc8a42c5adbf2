"""Find each player's nearest neighbours by percentile profile, without an all-pairs comparison within the cohort.

Each cohort is split recursively along its highest-variance axis (a k-d tree): first with joins until every cell fits in
one task, then within the task into small leaves with bounding boxes. Each query point (probe) is first compared with
the candidates (members) in its nearest leaves. The k-th smallest distance so far is the search radius, and leaves and
cells outside it are pruned. Approximate search prunes with a reduced radius (Arya et al., 1998), so it visits few
leaves and cells regardless of cohort size.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, GroupedData

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.numeric import to_fixed_point
from halfspace.functions.shipping import runs_on_executors
from halfspace.operators.ordering import top_k_per_group
from halfspace.operators.percentiles import (
    GLOBAL_COHORT,
    SCOUTING_METRICS,
    SEASON_COHORT,
)
from halfspace.operators.seasons import PLAYER_POSITION
from halfspace.operators.skew import (
    broadcast_if_small,
    prepare_skew_join,
    repartition_evenly,
)
from halfspace.sources.scratch import materialize, materialize_iteration

PROFILE_METRICS = tuple(name for name in SCOUTING_METRICS if name != "pct_sav_quality")
CELL_ROWS = 8192

_NEAREST_FIRST = ["squared", "similar_player_id", "similar_season_id"]
_NEIGHBOURS_SCHEMA = """season_id bigint, player_id bigint, position string,
    similar_season_id bigint, similar_player_id bigint, squared bigint"""
_LEAF_ROWS = 32
_NEAREST_LEAVES = 4

# Approximate search only visits leaves and cells within this fraction of the search radius.
APPROXIMATE_REACH = 0.62


def _profile_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PROFILE_METRICS))
        .astype(np.float64)
    )


def _split_into_leaves(points: np.ndarray, row_idx: np.ndarray) -> list[np.ndarray]:
    if len(row_idx) <= _LEAF_ROWS:
        return [row_idx]
    node_points = points[row_idx]
    sorted_idx = row_idx[
        np.argsort(node_points[:, node_points.var(axis=0).argmax()], kind="stable")
    ]
    return [
        leaf
        for half in np.array_split(sorted_idx, 2)
        for leaf in _split_into_leaves(points, half)
    ]


def _box_distances(points: np.ndarray, point_groups: list[np.ndarray]) -> np.ndarray:
    """Return the squared distance from the bounding box of each of ``point_groups`` to each of ``points``."""
    lower, upper = (
        np.array([bound(group, axis=0) for group in point_groups])
        for bound in (np.min, np.max)
    )
    sq_distances = np.zeros((len(point_groups), len(points)), np.float32)
    for axis in range(points.shape[1]):
        values, inverse_idx = np.unique(points[:, axis], return_inverse=True)
        gaps = np.maximum(
            0, np.maximum(lower[:, axis, None] - values, values - upper[:, axis, None])
        )
        sq_distances += np.square(gaps, dtype=np.float32).take(inverse_idx, axis=1)
    return sq_distances


def _nearest_keys(
    probes: pa.Table, members: pa.Table, k: int, reach: float
) -> tuple[np.ndarray, int]:
    """Return ``k`` neighbour sort keys per probe, padded with infinity, and the number of pairs compared.

    Profiles are integers, so the key (squared distance * member count + row index) is exact and breaks ties by row.
    """
    probe_points = _profile_matrix(probes)
    member_points = _profile_matrix(members)
    num_members = members.num_rows
    probe_ids = probes["player_id"].to_numpy()
    member_ids = members["player_id"].to_numpy()
    probe_terms = (probe_points**2).sum(axis=1) * num_members
    member_terms = (member_points**2).sum(axis=1) * num_members + np.arange(num_members)
    leaves = _split_into_leaves(member_points, np.arange(num_members))
    box_sq_distances = _box_distances(
        probe_points, [member_points[leaf] for leaf in leaves]
    )
    nearest_keys = np.full((len(probe_points), k), np.inf)
    sq_radius = probes["limit"].to_numpy().copy()
    pair_count = 0

    first_pass_masks = (
        box_sq_distances <= np.sort(box_sq_distances, axis=0)[:_NEAREST_LEAVES][-1]
    ) & np.isinf(sq_radius)
    for is_first_pass in (True, False):
        for leaf, sq_distances, first_pass_mask in zip(
            leaves, box_sq_distances, first_pass_masks, strict=True
        ):
            probe_idx = np.flatnonzero(
                first_pass_mask
                if is_first_pass
                else ~first_pass_mask & (sq_distances <= reach**2 * sq_radius)
            )
            keys = (
                probe_terms[probe_idx, None]
                + member_terms[leaf]
                - (2 * num_members) * (probe_points[probe_idx] @ member_points[leaf].T)
            )
            keys[probe_ids[probe_idx, None] == member_ids[leaf]] = np.inf
            nearest_keys[probe_idx] = np.partition(
                np.hstack([nearest_keys[probe_idx], keys]), k - 1
            )[:, :k]
            sq_radius[probe_idx] = np.minimum(
                sq_radius[probe_idx],
                np.floor(nearest_keys[probe_idx, -1] / num_members),
            )
            pair_count += keys.size
    return nearest_keys, pair_count


@runs_on_executors
def _search_block(
    k: int, reach: float, tally: Accumulator | None, probes: pa.Table, members: pa.Table
) -> pa.Table:
    """Return each probe's ``k`` nearest members within its squared distance ``limit``, excluding the same player."""
    members = members.sort_by([("player_id", "ascending"), ("season_id", "ascending")])
    nearest_keys, pair_count = _nearest_keys(probes, members, k, reach)
    if tally is not None:
        tally.add(pair_count)
    sq_distances = np.floor(nearest_keys / members.num_rows)
    is_valid = np.isfinite(sq_distances) & (
        sq_distances <= probes["limit"].to_numpy()[:, None]
    )
    neighbours = members.take(
        nearest_keys[is_valid].astype(np.int64) % members.num_rows
    )
    return (
        probes.select(["season_id", "player_id", "position"])
        .take(np.nonzero(is_valid)[0])
        .append_column("similar_season_id", neighbours["season_id"])
        .append_column("similar_player_id", neighbours["player_id"])
        .append_column("squared", pa.array(sq_distances[is_valid].astype(np.int64)))
    )


def _prune_candidates(points: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` players per cell and profile, with at most ``k`` rows each.

    Ties are broken by lowest id, so the remaining rows can never be selected as neighbours.
    """
    ranked = with_column_exprs(
        points, rank="dense_rank() OVER (PARTITION BY cell, profile ORDER BY player_id)"
    )
    candidates = top_k_per_group(
        ranked.filter(f"rank <= {k + 1}"),
        ["cell", "profile", "player_id"],
        ["season_id"],
        k,
    )
    return project(candidates, "cell", "profile", "season_id", "player_id")


def _split_cells(
    members: DataFrame, cell_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split cells larger than ``cell_rows``. Return the members with their cells, and each level's splits."""
    axis_stats = ", ".join(
        f"struct(var_pop(profile[{i}]) AS variance, {i} AS axis, int(floor(avg(profile[{i}]))) AS cut)"
        for i in range(len(PROFILE_METRICS))
    )
    members, levels = materialize(members), []
    while True:
        cells = aggregate(
            members, ["cell"], size="count(*)", widest=f"array_max(array({axis_stats}))"
        )
        large_cells = cells.filter(f"size > {cell_rows} AND widest.variance > 0")
        splits = materialize(project(large_cells, "cell", "widest.axis", "widest.cut"))
        split_count = splits.count()
        if not split_count:
            return members, levels
        levels.append(broadcast_if_small(splits, split_count))
        reassigned = with_column_exprs(
            members.join(levels[-1], "cell", "left"),
            cell="concat_ws('', cell, int(profile[axis] > cut))",
        )
        members = materialize_iteration(reassigned.drop("axis", "cut"))


def _route_probes_to_cells(
    probes: DataFrame, levels: Sequence[DataFrame], reach: str
) -> DataFrame:
    """Route each probe to its own cell and to every cell within squared distance ``reach``.

    ``apart`` holds the squared distance from the probe to the target cell, and ``gaps`` its per-axis components.
    """
    probes = with_column_exprs(
        probes, apart="0", gaps=f"array_repeat(0, {len(PROFILE_METRICS)})"
    )
    for splits in levels:
        with_splits = with_column_exprs(
            probes.join(splits, "cell", "left"),
            side="int(profile[axis] > cut)",
            gap="int(pow(greatest(profile[axis] - cut, cut + 1 - profile[axis]), 2))",
        )
        near_child = "struct(concat_ws('', cell, side) AS cell, apart, gaps)"
        far_child = """struct(concat(cell, 1 - side) AS cell, apart - gaps[axis] + gap AS apart,
            transform(gaps, (old, n) -> if(n = axis, gap, old)) AS gaps)"""
        children = f"inline(if(apart - gaps[axis] + gap <= {reach}, array({near_child}, {far_child}), array({near_child})))"
        probes = project(with_splits, *PLAYER_POSITION, "profile", "limit", children)
    return probes.drop("gaps")


def _search(
    probes: DataFrame, members: DataFrame, search_fn: Callable, cell_rows: int
) -> DataFrame:
    """Compare probes with the members of their cell. Cells with many probes are salted across several tasks."""
    probes = materialize(probes)
    salt_counts = prepare_skew_join(
        aggregate(probes, ["cell"], shares=f"ceil(count(*) / {cell_rows})"), "cell"
    )

    def group_by_salted_cell(df: DataFrame, salt_expr: str) -> GroupedData:
        salted = project(
            df.join(salt_counts, "cell"),
            **{name: name for name in df.columns},
            share=salt_expr,
        )
        return repartition_evenly(salted, "cell", "share").groupBy("cell", "share")

    probe_groups = group_by_salted_cell(
        probes, "pmod(xxhash64(season_id, player_id), shares)"
    )
    member_groups = group_by_salted_cell(members, "explode(sequence(0L, shares - 1))")
    return probe_groups.cogroup(member_groups).applyInArrow(
        lambda left, right: search_fn(left, right), _NEIGHBOURS_SCHEMA
    )


def nearest_players(
    percentiles: DataFrame,
    cohort: Sequence[str],
    k: int = 5,
    reach: float = 1.0,
    cell_rows: int = CELL_ROWS,
    pairs_compared: Accumulator | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours among other players in its cohort, by Euclidean distance.

    Ties are broken by lowest id. With ``reach`` 1 the result is exact; lower values search only the leaves and cells
    within that fraction of the radius.
    """
    points = materialize(
        project(
            percentiles,
            *PLAYER_POSITION,
            cell=f"to_json(struct({', '.join(cohort)}))",
            profile=f"array({', '.join(f'int({to_fixed_point(name, 1)})' for name in PROFILE_METRICS)})",
            limit="double('Infinity')",
        )
    )
    search_fn = partial(_search_block, k, reach, pairs_compared)
    members, levels = _split_cells(_prune_candidates(points, k), cell_rows)
    neighbours = _search(
        _route_probes_to_cells(points, levels, reach="0"), members, search_fn, cell_rows
    )
    if levels:
        neighbours = materialize(neighbours)
        radii = aggregate(
            neighbours,
            PLAYER_POSITION,
            radius=f"if(count(*) = {k}, max(squared), NULL)",
        )
        probes = with_column_exprs(
            points.join(radii, PLAYER_POSITION, "left"), limit="coalesce(radius, limit)"
        )
        cross_cell_probes = _route_probes_to_cells(
            probes, levels, reach=f"limit * {reach**2}D"
        ).filter("apart > 0")
        neighbours = neighbours.union(
            _search(cross_cell_probes, members, search_fn, cell_rows)
        )
    nearest = top_k_per_group(neighbours, PLAYER_POSITION, _NEAREST_FIRST, k)
    neighbour_columns = ("similar_season_id", "similar_player_id")
    return project(
        nearest,
        *PLAYER_POSITION,
        "place",
        *neighbour_columns,
        distance="sqrt(squared) / 10",
    )


def similar_in_season(scouting: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` most similar players with the same position and season, using exact search."""
    return nearest_players(scouting, SEASON_COHORT, k).drop("similar_season_id")


def similar_anywhere(
    global_percentiles: DataFrame, k: int = 5, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Find similar players with the same position across all competitions and seasons.

    The search is approximate by default, but the reported distances are exact.
    """
    return nearest_players(global_percentiles, GLOBAL_COHORT, k, reach)
