"""Exact top-k dot product search using a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from dataclasses import dataclass

import numpy as np

from tillworks.llm import arrays

BLOCK_SIZE = 64
# Prevents floating-point error from pushing an upper bound below the actual score.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout, with positive weights and ascending term IDs."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = np.diff(self.offsets)[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return Vectors(
            self.terms[indices], self.weights[indices], arrays.lengths_to_offsets(sizes)
        )

    def distinct(self) -> tuple["Vectors", np.ndarray]:
        """Return the unique vectors, sorted by their terms, and the inverse indices."""
        pairs = np.stack([self.terms, self.weights], 1).astype(">f8").ravel()
        keys = arrays.to_binary(pairs, 2 * self.offsets).to_numpy(zero_copy_only=False)
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return self.take(first_indices), inverse


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive vectors, with each block's maximum weight."""

    def __init__(self, vectors: Vectors, n_terms: int):
        self._n_blocks = len(vectors) // BLOCK_SIZE + 1
        block, slot = np.divmod(arrays.parent_indices(vectors.offsets), BLOCK_SIZE)
        cell = vectors.terms * self._n_blocks + block
        n_cells = n_terms * self._n_blocks
        order = np.argsort(cell, kind="stable")
        self._slots = slot[order].astype(np.uint8)
        self._weights = vectors.weights[order]
        self._offsets = arrays.lengths_to_offsets(np.bincount(cell, minlength=n_cells))
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (vectors.terms, block), vectors.weights)

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of each query's top `k` vectors, highest first.

        Ties go to the lower index. If fewer than `k` vectors share a term with the query, results
        are padded with index -1 and score 0. Each query scans blocks in descending order of upper
        bound and stops once no remaining block can improve its top k.
        """
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        upper_bounds = arrays.segment_sums(term_bounds, queries.offsets)
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, next_blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_MARGIN >= top_scores[active, -1])
            ]
            if not len(active):
                break
            scores = self._products(queries.take(active), next_blocks[active])
            can_improve = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[can_improve]
            block_vector_ids = BLOCK_SIZE * next_blocks[rows, None] + np.arange(
                BLOCK_SIZE
            )
            candidate_ids = np.hstack([top_ids[rows], block_vector_ids])
            scores = np.hstack([top_scores[rows], scores[can_improve]])
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            top_ids[rows] = np.take_along_axis(candidate_ids, top_k, 1)
            top_scores[rows] = np.take_along_axis(scores, top_k, 1)
        return top_ids, top_scores

    def _products(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with the vectors in its assigned block."""
        query_idx = arrays.parent_indices(queries.offsets)
        cell = queries.terms * self._n_blocks + blocks[query_idx]
        counts = self._offsets[cell + 1] - self._offsets[cell]
        postings = arrays.concat_ranges(self._offsets[cell], counts)
        flat_idx = np.repeat(query_idx * BLOCK_SIZE, counts) + self._slots[postings]
        term_scores = np.repeat(queries.weights, counts) * self._weights[postings]
        return np.bincount(flat_idx, term_scores, len(queries) * BLOCK_SIZE).reshape(
            -1, BLOCK_SIZE
        )
