"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and node 0
is the entry point. A layer is a fixed-width adjacency array with unused slots padded by self-loops.
Queries are searched in batches, so each step is a single vectorized operation.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4

# Beam entries are packed into an int64 so they sort by distance: the upper 32 bits hold the
# distance, the next 31 the node id, and the lowest bit marks the node as expanded.
_NO_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = 0x7FFFFFFF


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph over unit vectors, with one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, max_links: int, beam_width: int) -> Self:
        """Build the graph by inserting vectors in small batches. They must be in random order."""
        layers = [
            np.repeat(np.arange(size, dtype=np.int32)[:, None], width, axis=1)
            for size, width in _layer_shapes(len(vectors), max_links)
        ]
        graph, inserted = cls(vectors, layers), 1
        for level in reversed(range(len(layers))):
            while inserted < len(layers[level]):
                end = min(
                    inserted + min(inserted // 8 + 1, _SEARCH_BATCH_SIZE),
                    len(layers[level]),
                )
                graph._insert(np.arange(inserted, end), level, max_links, beam_width)
                inserted = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, max_links: int
    ) -> Self:
        shapes = _layer_shapes(len(vectors), max_links)
        parts = np.split(neighbours, np.cumsum(np.prod(shapes, axis=1))[:-1])
        return cls(
            vectors,
            [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)],
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(
        self, queries: np.ndarray, k: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` nearest neighbours per unit vector as (query indices, node ids)."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            results.append(
                self._search_layer(
                    batch, self._descend(batch, 0), 0, max(beam_width, k)
                )
            )
        entries = np.concatenate(results)[:, :k]
        return np.nonzero(entries != _NO_ENTRY)[0], _decode_node_ids(
            entries[entries != _NO_ENTRY]
        )

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above ``level`` to find each query's entry point."""
        entry_points = np.zeros(len(queries), np.int64)
        for upper in range(len(self.layers) - 1, level, -1):
            entry_points = _decode_node_ids(
                self._search_layer(queries, entry_points, upper, 1)[:, 0]
            )
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run best-first search on one layer and return each query's sorted, fully expanded beam."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        beams[:, 0] = _entries(
            _dot_products(queries, self.vectors[entry_points]), entry_points
        )
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[active * len(layer) + entry_points] = True
        while len(active):
            current = beams[active]
            unexpanded = current & 1 == 0
            ranks = np.cumsum(unexpanded, axis=1, dtype=np.int16) * unexpanded
            candidates = np.full(
                (len(active), min(_EXPANDED_PER_STEP, beam_width), layer.shape[1]),
                _NO_ENTRY,
            )
            for rank in range(candidates.shape[1]):
                rows, positions = np.nonzero(ranks == rank + 1)
                current[rows, positions] |= 1
                neighbours = layer[_decode_node_ids(current[rows, positions])]
                flat_indices = active[rows, None] * len(layer) + neighbours
                unvisited, slots = np.nonzero(~visited[flat_indices])
                visited[flat_indices] = True
                rows = rows[unvisited]
                nodes = neighbours[unvisited, slots]
                cosines = _dot_products(
                    queries.take(active[rows], 0), self.vectors.take(nodes, 0)
                )
                candidates[rows, rank, slots] = _entries(cosines, nodes)
            merged = np.sort(np.hstack([current, candidates.reshape(len(active), -1)]))[
                :, :beam_width
            ]
            beams[active] = merged
            active = active[(merged & 1 == 0).any(axis=1)]
        return beams

    def _insert(
        self, nodes: np.ndarray, top_level: int, max_links: int, beam_width: int
    ) -> None:
        queries = self.vectors[nodes]
        # Nodes in this batch are not reachable yet, so add the earlier ones as extra candidates.
        peers = np.where(
            nodes[:, None] > nodes, _entries(queries @ queries.T, nodes), _NO_ENTRY
        )
        entry_points = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            beams = self._search_layer(queries, entry_points, level, beam_width)
            entry_points = _decode_node_ids(beams[:, 0])
            neighbours = self._choose(
                nodes, np.sort(np.hstack([beams, peers]))[:, :beam_width], max_links
            )
            self.layers[level][nodes, :max_links] = neighbours
            rows, slots = np.nonzero(neighbours != nodes[:, None])
            self._link_back(self.layers[level], neighbours[rows, slots], nodes[rows])

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges from ``nodes`` to ``new_nodes``, pruning neighbour lists on overflow."""
        order = np.argsort(nodes, kind="stable")
        nodes = nodes[order]
        new_nodes = new_nodes[order]
        max_degree = layer.shape[1]
        rounds, slots = np.divmod(
            np.arange(len(nodes)) - np.searchsorted(nodes, nodes), 4
        )
        for in_round in (rounds == i for i in range(rounds.max() + 1)):
            sources, rows = np.unique(nodes[in_round], return_inverse=True)
            candidates = np.hstack(
                [layer[sources], np.repeat(sources[:, None], 4, axis=1)]
            )
            candidates[rows, max_degree + slots[in_round]] = new_nodes[in_round]
            cosines = _dot_products(
                self.vectors[candidates], self.vectors[sources, None]
            )
            entries = np.where(
                candidates == sources[:, None], _NO_ENTRY, _entries(cosines, candidates)
            )
            entries.sort()
            layer[sources] = _decode_node_ids_or_default(
                entries[:, :max_degree], sources
            )
            overflow = entries[:, max_degree] != _NO_ENTRY
            layer[sources[overflow]] = self._choose(
                sources[overflow], entries[overflow], max_degree
            )

    def _choose(self, sources: np.ndarray, entries: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours with the HNSW diversity heuristic. A candidate closer to a
        selected neighbour than to the source node is pruned, and only backfills unused slots.
        """
        candidates = _decode_node_ids_or_default(entries, sources)
        vectors = self.vectors[candidates]
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        occludes = (
            pairwise_cosines
            >= _dot_products(vectors, self.vectors[sources, None])[:, None]
        )
        pruned = entries == _NO_ENTRY
        for i in range(entries.shape[1] - 1):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :k], axis=1
        )


def _layer_shapes(num_nodes: int, max_links: int) -> list[tuple[int, int]]:
    """Return the (node count, maximum degree) of each layer, bottom layer first.

    Each layer shrinks by a factor of ``max_links``. The bottom layer has twice the maximum degree.
    """
    shapes = [(num_nodes, 2 * max_links)]
    while (num_nodes := num_nodes // max_links) > 1:
        shapes.append((num_nodes, max_links))
    return shapes


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", left, right)


def _entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return ((1.5 - cosines) * (1 << 29)).astype(np.int64) << 32 | nodes.astype(
        np.int64
    ) << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries >> 1 & _NODE_MASK


def _decode_node_ids_or_default(
    entries: np.ndarray, default_ids: np.ndarray
) -> np.ndarray:
    return np.where(
        entries == _NO_ENTRY, default_ids[:, None], _decode_node_ids(entries)
    )
