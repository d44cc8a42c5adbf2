"""Hierarchical navigable small world (HNSW) index over the unit vectors of one shard (Malkov and Yashunin, 2016).

Node ids are assigned in random order and each layer holds a prefix of the nodes in the layer below, so a layer is just
a fixed-width adjacency array and node 0 is the entry point. Searches and inserts are batched so that every step is a
vectorized NumPy operation.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from halfspace.llm.arrays import parent_indices, ranges, run_offsets

# Padding value for unused slots in a neighbour list.
NO_NODE = -1

# Number of nodes inserted per batch; their searches run together.
INSERT_BATCH_SIZE = 256


def _select_nearest(
    nodes: np.ndarray, similarities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` nodes of each row and their similarities, most similar first."""
    order = np.argsort(-similarities, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(
        similarities, order, 1
    )


@dataclass(frozen=True)
class Graph:
    """HNSW graph. ``layers[level][node]`` lists the neighbours of a node; level 0 holds all nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph with up to ``degree`` links per node, or twice that in the base layer.

        Each layer holds 1 / ``degree`` of the nodes in the layer below.
        """
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while layer_size := len(layers[-1]) // degree:
            layers.append(np.full((layer_size, degree), NO_NODE, np.int32))
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), INSERT_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + INSERT_BATCH_SIZE, len(vectors))),
                degree,
                beam,
            )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest, _ = self._search_layer(
                self.layers[level], queries, nearest[:, 0], 1 if level else beam
            )
        return nearest

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest pending nodes of each beam until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        similarities = self._nearness(queries, nodes)
        is_pending = nodes != NO_NODE
        # The extra last column lets NO_NODE (-1) be used as an index.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_pending.any(axis=1))):
            candidates = []
            for _ in range(1 + beam // 16):
                position = is_pending[active].argmax(axis=1)
                is_pending[active, position] = False
                neighbours = layer[nodes[active, position]]
                candidates.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(candidates)
            scores = np.hstack(
                [similarities[active], self._nearness(queries[active], candidates)]
            )
            order = np.argsort(-scores, axis=1)[:, :beam]
            similarities[active] = np.take_along_axis(scores, order, 1)
            is_pending[active] = np.take_along_axis(
                np.hstack([is_pending[active], candidates != NO_NODE]), order, 1
            )
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), order, 1
            )
        return nodes, similarities

    def _diverse(
        self, candidates: np.ndarray, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours from sorted candidates using the HNSW diversity heuristic.

        A candidate is preferred unless it is closer to an already selected neighbour than to the node being linked.
        """
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_preferred = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_preferred[:, i + 1 :] &= ~(
                is_preferred[:, i, None] & dominates[:, i, i + 1 :]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_preferred, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes into their layers, linking them to nearby existing nodes and to each other."""
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest, similarities = self._search_layer(
                layer, self.vectors[batch], entry_points, beam if len(new_nodes) else 1
            )
            entry_points = nearest[:, 0]
            if not len(new_nodes):
                continue
            pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
            np.fill_diagonal(pairwise_scores, -np.inf)
            scores = np.hstack(
                [
                    np.where(nearest < batch[0], similarities, -np.inf)[
                        : len(new_nodes)
                    ],
                    pairwise_scores,
                ]
            )
            candidates = np.hstack(
                [
                    nearest[: len(new_nodes)],
                    np.broadcast_to(new_nodes, pairwise_scores.shape),
                ]
            )
            selected = self._diverse(
                *_select_nearest(
                    np.where(scores > -np.inf, candidates, NO_NODE), scores, beam
                ),
                degree,
            )
            layer[new_nodes, : selected.shape[1]] = selected
            self._link_back(layer, new_nodes, selected)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours to the new nodes, pruning neighbour lists that overflow."""
        sources = np.repeat(new_nodes, selected.shape[1])
        targets = selected.ravel()
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        if not len(order):
            return
        offsets = run_offsets(targets[order])
        nodes = targets[order][offsets[:-1]]
        link_counts = np.diff(offsets)
        max_degree = layer.shape[1]
        reverse_links = np.full((len(nodes), link_counts.max()), NO_NODE, np.int32)
        reverse_links[
            parent_indices(link_counts), ranges(np.zeros_like(link_counts), link_counts)
        ] = sources[order]
        merged_links = np.sort(np.hstack([layer[nodes], reverse_links]), axis=1)[
            :, ::-1
        ]
        layer[nodes] = merged_links[:, :max_degree]
        degrees = np.count_nonzero(merged_links != NO_NODE, axis=1)
        overflow_rows = np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees > max_degree)
        ]
        for start in range(0, len(overflow_rows), INSERT_BATCH_SIZE):
            rows = overflow_rows[start : start + INSERT_BATCH_SIZE]
            candidates = merged_links[rows, : degrees[rows[0]]]
            similarities = self._nearness(self.vectors[nodes[rows]], candidates)
            layer[nodes[rows]] = self._diverse(
                *_select_nearest(candidates, similarities, 2 * max_degree), max_degree
            )
