"""Hierarchical navigable small-world (HNSW) graphs of unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched, so the inner loops are vectorized in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickstream.llm.arrays import expand_ranges

# Maximum neighbours per node and layer. Up to half are selected when the node is inserted.
DEGREE = 24
NO_NODE = -1

_LAYER_RATIO = 16
_BUILD_BEAM_WIDTH = 32
_MAX_BATCH_SIZE = 512


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    return (
        [*layer_sizes(num_nodes // _LAYER_RATIO), num_nodes]
        if num_nodes > DEGREE
        else [num_nodes]
    )


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. Each layer, top first, holds the adjacency lists of a prefix of ``vectors``.

    The vectors must be in random order, because their position determines their level.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        graph = cls(vectors, [])
        layer = np.full((1, DEGREE), NO_NODE, np.int32)
        for size in layer_sizes(len(vectors)):
            inserted = len(layer)
            layer = np.pad(
                layer, ((0, size - inserted), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.append(layer)
            while inserted < size:
                batch = np.arange(
                    inserted, min(size, inserted + min(inserted, _MAX_BATCH_SIZE))
                )
                graph._insert(batch)
                inserted += len(batch)
        return graph

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        entry_points: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found per query and their cosines, unordered.

        The search descends from the top layer unless bottom-layer ``entry_points`` are given.
        """
        queries = queries.astype(self.vectors.dtype, copy=False)
        if entry_points is None:
            entry_points = np.zeros(len(queries), np.int32)
            for layer in self.layers[:-1]:
                entry_points = self._search_layer(layer, queries, entry_points, 1)[0][
                    :, 0
                ]
        return self._search_layer(self.layers[-1], queries, entry_points, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(scores, axis=1)[:, -beam_width:],
            )
            cosines[active] = scores[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], neighbours != NO_NODE])[
                top_k
            ]
            active = active[unexpanded[active].any(axis=1)]
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = self.vectors.take(nodes, axis=0) @ queries[:, :, None]
        return np.where(nodes == NO_NODE, -np.inf, dot_products[:, :, 0])

    def _insert(self, batch: np.ndarray) -> None:
        """Connect new nodes bidirectionally to their nearest neighbours in the graph and batch."""
        layer = self.layers[-1]
        vectors = self.vectors[batch]
        batch_neighbours = batch[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, : DEGREE // 2 + 1]
        ]
        candidates = np.hstack(
            [self.search(vectors, _BUILD_BEAM_WIDTH)[0], batch_neighbours]
        )
        selected = layer[batch, : DEGREE // 2] = self._ranked(batch, candidates)[
            :, : DEGREE // 2
        ]

        sources = batch[np.nonzero(selected != NO_NODE)[0]]
        targets = selected[selected != NO_NODE]
        affected, counts = np.unique(targets, return_counts=True)
        incoming = np.full((len(affected), counts.max()), NO_NODE)
        incoming[expand_ranges(counts)] = sources[np.argsort(targets, kind="stable")]
        merged_candidates = np.hstack([layer[affected], incoming[:, : DEGREE // 2]])
        for start in range(0, len(affected), _MAX_BATCH_SIZE):
            chunk = slice(start, start + _MAX_BATCH_SIZE)
            layer[affected[chunk]] = self._ranked(
                affected[chunk], merged_candidates[chunk]
            )[:, :DEGREE]

    def _ranked(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank each node's candidates nearest first, with pruned candidates last.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        This diversity heuristic preserves edges that lead out of dense clusters.
        """
        candidates = np.sort(candidates, axis=1)
        is_duplicate = np.diff(candidates, axis=1, prepend=NO_NODE) == 0
        candidates[is_duplicate | (candidates == nodes[:, None])] = NO_NODE
        cosines = self._cosines(self.vectors[nodes], candidates)
        nearest_first = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
        candidates = candidates[nearest_first]
        cosines = cosines[nearest_first]
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :], 1
        )
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable"), axis=1
        )
