"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

from collections.abc import Sequence

import numpy as np

from spokeflow.llm.batches import concat_ranges

BLOCK_SIZE = 64
FIRST_STEP_BLOCKS = 4
DECIMALS = 12

Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index with a posting list and maximum weight for each term and block of vectors.

    Requires at least one vector, given as its terms and their positive weights. The block maxima give an upper bound
    on a query's dot product with any vector in a block, so blocks are scanned in descending order of that bound until
    no remaining block can change the top k.
    """

    def __init__(
        self, vectors: Sequence[Vector], n_terms: int, block_size: int = BLOCK_SIZE
    ):
        terms, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector_terms) for vector_terms, _ in vectors]
        )
        self._n_blocks = -(-len(vectors) // block_size)
        list_ids = terms * self._n_blocks + vector_ids // block_size
        order = np.argsort(list_ids, kind="stable")
        self._owners = vector_ids[order]
        self._weights = weights[order]
        self._starts = np.searchsorted(
            list_ids[order], np.arange(n_terms * self._n_blocks + 1)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (terms, vector_ids // block_size), weights)

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top `k` vectors that share a term with `query`.

        Ties are broken by lowest index.
        """
        terms, weights = query
        upper_bounds = weights @ self._maxima[terms] + 10.0**-DECIMALS
        pending_blocks = np.argsort(-upper_bounds, kind="stable")
        step = FIRST_STEP_BLOCKS
        indices = np.empty(0, np.int64)
        scores = np.empty(0)
        while len(pending_blocks):
            blocks = pending_blocks[:step]
            pending_blocks = pending_blocks[step:]
            step = 4 * step
            list_ids = (terms[:, None] * self._n_blocks + blocks).ravel()
            counts = self._starts[list_ids + 1] - self._starts[list_ids]
            postings = concat_ranges(self._starts[list_ids], counts)
            candidates, inverse = np.unique(self._owners[postings], return_inverse=True)
            new_scores = np.bincount(
                inverse,
                self._weights[postings] * weights.repeat(len(blocks)).repeat(counts),
            )
            indices = np.concatenate([indices, candidates])
            scores = np.concatenate([scores, new_scores.round(DECIMALS)])
            top_k = np.lexsort([indices, -scores])[:k]
            indices, scores = indices[top_k], scores[top_k]
            if len(indices) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return indices, scores
