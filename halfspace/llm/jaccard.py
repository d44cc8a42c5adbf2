"""Exact Jaccard similarity join on word shingles, using adaptive multi-match prefix filtering.

Identical shingle sets are deduplicated before the join. The sets are grouped into bounded-size cells by ``family``, a
blocking key that co-locates near-duplicates. A join on prefix shingles finds the cell pairs that may contain a link (a
pair of sets that meets the similarity threshold), and each cell pair is a tile. Each tile counts prefix matches,
verifies the candidate pairs, and emits a spanning forest instead of all pairs. Blocking only affects where a pair is
compared, so it does not reduce recall.

Families too large for one tile are merged into groups (the ``crowd`` column), whose members are first compared with a
representative pivot. The group's core, the members close enough to the pivot that their relationship is guaranteed,
can skip pairwise comparison with each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project, union_all
from halfspace.llm.arrays import look_up, parent_indices, ranges, sum_by_key
from halfspace.llm.components import connected_components
from halfspace.llm.shingles import Similarity, build_ranked_sets
from halfspace.llm.texts import select_id_and_text, filter_by_ids, deduplicate_documents
from halfspace.operators.skew import (
    broadcast_if_small,
    broadcast_or_prepare_skew_join,
    prepare_skew_join,
    repartition_evenly,
)
from halfspace.sources.scratch import materialize, materialize_iteration

# Approximate limits on the sets and shingles per tile side; whichever is reached first applies.
TILE_SETS = 256
_TILE_SHINGLES = 1 << 19
_COLUMN_BATCH_SIZE = 8192


class _TileSide:
    """The shingle sets on one side of a tile, as NumPy arrays."""

    def __init__(self, sets: pa.StructArray) -> None:
        numeric_fields = ("doc_id", "copies", "size", "prefix_length", "matches")
        self.ids, self.copies, self.sizes, self.prefixes, self.matches = (
            sets.field(n).to_numpy() for n in numeric_fields
        )
        self.lengths = sets.field("shared").value_lengths().to_numpy()
        self._shingles = sets.field("shared").flatten().to_numpy()

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``counts`` shingles of each set, along with each shingle's set index."""
        return self._shingles[
            ranges(np.cumsum(self.lengths) - self.lengths, counts)
        ], parent_indices(counts)


def _count_overlaps(
    left: _TileSide, left_counts: np.ndarray, right: _TileSide, right_counts: np.ndarray
) -> np.ndarray:
    """Count the leading shingles shared by each pair of sets by multiplying their incidence matrices."""
    (left_shingles, left_sets), (right_shingles, right_sets) = left.leading(
        left_counts
    ), right.leading(right_counts)
    common = np.intersect1d(
        sum_by_key(left_shingles)[0], sum_by_key(right_shingles)[0], assume_unique=True
    )
    column_indices = np.arange(len(common))
    left_columns, right_columns = (
        look_up(common, column_indices, shingles, -1)
        for shingles in (left_shingles, right_shingles)
    )

    def build_incidence_matrix(
        sets: np.ndarray, columns: np.ndarray, row_count: int, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (row_count, min(_COLUMN_BATCH_SIZE, len(common) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        matrix[sets[in_batch], columns[in_batch] - start] = 1
        return matrix

    overlaps = np.zeros((len(left.ids), len(right.ids)))
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        transposed = build_incidence_matrix(
            right_sets, right_columns, len(right.ids), start
        ).T
        overlaps += (
            build_incidence_matrix(left_sets, left_columns, len(left.ids), start)
            @ transposed
        )
    return overlaps


def _find_links(left: _TileSide, right: _TileSide, percent: int) -> np.ndarray:
    """Return a boolean matrix of the pairs that meet the similarity threshold.

    The prefixes of a linked pair are only guaranteed to overlap by the smaller of their two required match counts.
    """
    candidates = _count_overlaps(
        left, left.prefixes, right, right.prefixes
    ) >= np.minimum.outer(left.matches, right.matches)
    if left is right:
        candidates &= np.less.outer(left.ids, right.ids)
    if not candidates.any():
        return candidates
    overlaps = _count_overlaps(
        left,
        left.lengths * candidates.any(axis=1),
        right,
        right.lengths * candidates.any(axis=0),
    )
    return candidates & (
        100 * overlaps >= percent * (np.add.outer(left.sizes, right.sizes) - overlaps)
    )


def _min_connected_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id reachable within the tile from each left id, then from each right id."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            return np.concatenate([left, right])
        left = next_left


def _compare_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield its minimum connected id and its count of linked documents in that tile."""
    for tiles in filter(len, batches):
        results = []
        for left_sets, right_sets in zip(
            tiles["sets"], tiles["other_sets"], strict=True
        ):
            left = _TileSide(left_sets.values)
            right = _TileSide(right_sets.values) if right_sets.is_valid else left
            adjacency = _find_links(left, right, percent)
            link_counts = np.concatenate(
                [adjacency @ right.copies, left.copies @ adjacency]
            )
            rows = np.stack(
                [
                    np.append(left.ids, right.ids),
                    _min_connected_ids(adjacency, left.ids, right.ids),
                    link_counts,
                ]
            )
            results.append(rows[:, link_counts > 0])
        yield pa.record_batch(
            [column.copy() for column in np.hstack(results)],
            names=["doc_id", "partner", "links"],
        )


def _with_closeness(pairs: DataFrame, percent: float) -> DataFrame:
    """Add ``is_close``: whether each set's Jaccard similarity to the ``typical`` struct is at least ``percent``."""
    overlaps = with_column_exprs(
        pairs, common="size(array_intersect(shared, typical.shared))"
    )
    return with_column_exprs(
        overlaps,
        is_close=f"100D * common >= {percent}D * (size + typical.size - common)",
    ).drop("common")


def _group_large_families(pivots: DataFrame, percent: int) -> DataFrame:
    """Map each large ``family`` to its group (``crowd``) and that group's total number of ``chunks``.

    Near-duplicates that lack a group's minimum shingle end up in a separate family. Each family is therefore merged
    into the largest one whose pivot contains its shingle and links to its own pivot.
    """
    merge_targets = project(
        pivots, crowd="family", weight="chunks", typical="struct(size, shared)"
    )
    candidates = (
        project(pivots, crowd="family", family="explode(shared)")
        .join(pivots, "family")
        .join(merge_targets, "crowd")
    )
    linked = _with_closeness(candidates, percent).filter("is_close")
    assignments = aggregate(
        linked, ["family", "chunks"], crowd="max_by(crowd, struct(weight, crowd))"
    )
    return materialize(
        with_column_exprs(
            assignments, chunks="CAST(sum(chunks) OVER (PARTITION BY crowd) AS INT)"
        )
    )


def _with_cells(sets: DataFrame, percent: int, core_percent: float) -> DataFrame:
    """Split each family into tile-sized ``chunks`` and set ``pivot`` for the core members of each group."""
    chunk_count_expr = (
        f"ceil(greatest(count(*) / {TILE_SETS}, sum(size(shared)) / {_TILE_SHINGLES}))"
    )
    families = aggregate(
        sets,
        ["family"],
        chunks=chunk_count_expr,
        doc_id="max_by(doc_id, struct(commonness, doc_id))",
    )
    large_families = materialize(families.filter("chunks > 1").drop("family"))
    if not (large_count := large_families.count()):
        return with_column_exprs(
            sets, chunks="1", chunk="0", pivot="CAST(NULL AS BIGINT)"
        )
    pivots = materialize(
        sets.join(broadcast_if_small(large_families, large_count), "doc_id")
    )
    family_groups = _group_large_families(pivots, percent)

    sets = sets.join(
        broadcast_or_prepare_skew_join(family_groups, large_count, "family"),
        "family",
        "left",
    )
    sets = with_column_exprs(
        sets,
        family="coalesce(crowd, family)",
        chunk="int(pmod(xxhash64(doc_id), coalesce(chunks, 1)))",
    )
    chunk_pivots = project(
        family_groups.drop("family").distinct(),
        "crowd",
        chunk="explode(sequence(0, chunks - 1))",
    )
    chunk_pivots = chunk_pivots.join(
        project(pivots, crowd="family", typical="struct(doc_id, size, shared)"), "crowd"
    )
    members = _with_closeness(sets.join(chunk_pivots, ["crowd", "chunk"]), core_percent)
    members = materialize(
        with_column_exprs(members, pivot="if(is_close, typical.doc_id, NULL)").drop(
            "typical", "is_close"
        )
    )
    return union_all([sets.filter("crowd IS NULL"), members])


def _candidate_cell_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of distinct cells with enough prefix matches to contain a link.

    Each core is a single ``holder`` in the inverted index, so its chunks are not paired with each other here either.
    """
    chunk_range_expr = "if(pivot IS NULL, array(chunk, chunk), array(0, chunks - 1))"
    keyed_sets = with_column_exprs(
        sets,
        holder=f"struct(family, pivot IS NOT NULL AS is_core, {chunk_range_expr} AS chunks)",
    )
    postings = project(
        keyed_sets,
        "holder",
        "size",
        "matches",
        shingle="explode(slice(shared, 1, prefix_length))",
    )
    agg_exprs = {
        "smallest": "min(size)",
        "largest": "max(size)",
        "matches": "min(matches)",
    }
    index = aggregate(postings, ["shingle", "holder"], **agg_exprs)
    other_index = index.toDF(
        "shingle", *(f"other_{name}" for name in index.columns[1:])
    )
    size_filter = f"100 * largest >= {percent} * other_smallest AND 100 * other_largest >= {percent} * smallest"
    prefix_matches = index.join(other_index, "shingle").filter(
        f"holder < other_holder AND {size_filter}"
    )
    pairs = aggregate(
        prefix_matches,
        ["holder", "other_holder"],
        enough="count(*) >= min(least(matches, other_matches))",
    )

    def explode_cells(column: str) -> str:
        cell_expr = f"struct({column}.family AS family, {column}.is_core AS is_core, chunk AS chunk)"
        return f"explode(transform(sequence({column}.chunks[0], {column}.chunks[1]), chunk -> {cell_expr}))"

    pairs = repartition_evenly(
        project(pairs.filter("enough"), "other_holder", cell=explode_cells("holder")),
        "cell",
        "other_holder",
    )
    return project(pairs, "cell", other_cell=explode_cells("other_holder"))


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``sets`` and ``other_sets`` for each tile. ``other_sets`` is null when a cell is compared with itself."""
    members_expr = (
        "collect_list(struct(doc_id, copies, size, shared, prefix_length, matches))"
    )
    cells = aggregate(
        with_column_exprs(
            sets, cell="struct(family, pivot IS NOT NULL AS is_core, chunk)"
        ),
        ["cell"],
        sets=members_expr,
    )
    cross_tiles = (
        _candidate_cell_pairs(sets, percent)
        .join(cells, "cell")
        .join(cells.toDF("other_cell", "other_sets"), "other_cell")
    )
    self_tiles = cells.filter("NOT cell.is_core AND size(sets) > 1")
    return union_all(
        [repartition_evenly(cross_tiles, "cell", "other_cell"), self_tiles]
    ).select("sets", "other_sets")


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by Jaccard similarity, by default with 5-word shingles and an 80 percent threshold.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and,
    with ``count_links``, ``n_links`` (the number of directly linked documents). Disabling the count speeds up large
    near-duplicate clusters. Shingles are compared by 64-bit hash; nothing else is approximate.

    ASCII letters are lowercased. A text shorter than the shingle size forms one shingle, and a text that is null or has
    no words matches nothing. Rows with a null id are dropped, and rows are deduplicated by id, keeping the maximum
    text. Other columns are ignored; empty input gives an empty result.
    """
    similarity = similarity or Similarity()
    percent = similarity.percent
    documents = materialize_iteration(
        build_ranked_sets(select_id_and_text(docs, id_column, text_column), similarity)
    )
    linkable = documents.filter("matches IS NOT NULL")
    representatives = materialize(
        aggregate(linkable, ["digest"], doc_id="min(doc_id)", copies="count(*)")
    )
    sets = materialize_iteration(
        linkable.drop("digest").join(representatives.drop("digest"), "doc_id")
    )

    # By the triangle inequality, sets within half the maximum Jaccard distance of the pivot all link to each other.
    # Sets within the full distance are connected through the pivot, which is sufficient unless links are counted.
    sets = _with_cells(sets, percent, (100 + percent) / 2 if count_links else percent)
    cores = project(
        sets.filter("pivot IS NOT NULL"), "doc_id", "copies", partner="pivot"
    )
    cores = cores.join(
        prepare_skew_join(
            aggregate(cores, ["partner"], core_copies="sum(copies)"), "partner"
        ),
        "partner",
    )
    edges = _tiles(sets, percent).mapInArrow(
        partial(_compare_tiles, percent), "doc_id long, partner long, links long"
    )
    edges = materialize(
        edges.unionByName(
            project(cores, "doc_id", "partner", links="core_copies - copies")
        )
    )

    components = connected_components(edges.select("doc_id", "partner")).toDF(
        "doc_id", "component"
    )
    digest_results = representatives.join(components, "doc_id", "left")
    digest_results = digest_results.join(
        aggregate(edges, ["doc_id"], links="sum(links)"), "doc_id", "left"
    )
    digest_results = project(
        digest_results,
        "digest",
        least="coalesce(component, doc_id)",
        links="copies - 1 + coalesce(links, 0)",
    )
    joined = documents.join(
        prepare_skew_join(digest_results, "digest"), "digest", "left"
    )
    link_count_exprs = {"n_links": "coalesce(links, 0)"} if count_links else {}
    return project(
        joined,
        "doc_id",
        n_shingles="size",
        component_id="coalesce(least, doc_id)",
        **link_count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the minimum id in each near-duplicate cluster. See :func:`jaccard_join` for edge cases.

    Ties between rows with the same id and text are broken by a hash of all columns.
    """
    clusters = jaccard_join(
        docs,
        similarity,
        count_links=False,
        id_column=id_column,
        text_column=text_column,
    )
    representative_ids = clusters.filter("doc_id = component_id").select("doc_id")
    return filter_by_ids(
        deduplicate_documents(docs, id_column, text_column),
        representative_ids,
        id_column,
    )
