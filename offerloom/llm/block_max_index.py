"""An inverted index for exact top-k cosine similarity search over sparse, non-negative vectors.

Vectors are split into blocks, and the index stores each term's maximum weight per block. These
maxima give an upper bound on a query's similarity to any vector in the block, so blocks are scored
in descending bound order until none can beat the k-th best score (Ding and Suel, "Faster top-k
document retrieval using block-max indexes"). Queries are processed in batches.
"""

from dataclasses import dataclass

import numpy as np

from offerloom.llm import segments

BLOCK_SIZE = 16

# Queries per tile, and the factor by which the number of blocks to score grows each iteration.
_QUERY_TILE, _GROWTH = 64, 16
_MIN_POSITIVE_FLOAT = np.finfo(float).tiny


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout: ``offsets`` delimits each vector's ``terms`` and ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_ids: np.ndarray) -> "SparseVectors":
        lengths = np.diff(self.offsets)[row_ids]
        entry_indices = segments.concat_ranges(self.offsets[row_ids], lengths)
        offsets = segments.lengths_to_offsets(lengths)
        return SparseVectors(
            self.terms[entry_indices], self.weights[entry_indices], offsets
        )

    def normalized(self) -> "SparseVectors":
        norms = np.sqrt(
            segments.reduce_segments(self.weights**2, self.offsets, np.float64)
        )
        weights = self.weights / np.repeat(norms, np.diff(self.offsets))
        return SparseVectors(self.terms, weights, self.offsets)


class BlockMaxIndex:
    """An inverted index over unit vectors. Bounds are tightest when adjacent vectors are similar.

    A *run* is the postings of one term within one block. Runs are sorted by term, then block.
    """

    def __init__(self, vectors: SparseVectors, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._n_blocks = len(vectors) // block_size + 1
        term_order = np.argsort(vectors.terms, kind="stable")
        blocks, positions = np.divmod(
            segments.offsets_to_segment_ids(vectors.offsets)[term_order], block_size
        )
        run_keys = vectors.terms[term_order] * self._n_blocks + blocks
        run_keys, lengths = np.unique(run_keys, return_counts=True)
        self._run_terms, self._run_blocks = np.divmod(run_keys, self._n_blocks)
        self._runs = SparseVectors(
            positions, vectors.weights[term_order], segments.lengths_to_offsets(lengths)
        )
        self._run_maxima = segments.reduce_segments(
            self._runs.weights, self._runs.offsets, np.float64, np.maximum
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and cosine similarities of each query's ``k`` nearest neighbours.

        Ties are broken by lowest row id. Vectors that share no term with the query are excluded,
        and missing results are padded with row id -1 and similarity 0.
        """
        tiles = np.array_split(np.arange(len(queries)), len(queries) // _QUERY_TILE + 1)
        row_ids, scores = zip(
            *(self._search_tile(queries.take(tile), k) for tile in tiles)
        )
        return np.vstack(row_ids), np.vstack(scores)

    def score_runs(
        self,
        run_ids: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        n_targets: int,
    ) -> np.ndarray:
        """Sum each run's weighted postings into its target row of an (n_targets, block_size) matrix."""
        postings = self._runs.take(run_ids)
        posting_to_run = segments.offsets_to_segment_ids(postings.offsets)
        flat_indices = targets[posting_to_run] * self._block_size + postings.terms
        products = weights[posting_to_run] * postings.weights
        scores = np.bincount(flat_indices, products, n_targets * self._block_size)
        return scores.reshape(n_targets, self._block_size)

    def _search_tile(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        first_runs = np.searchsorted(self._run_terms, queries.terms)
        n_runs = np.searchsorted(self._run_terms, queries.terms, "right") - first_runs
        run_ids = segments.concat_ranges(first_runs, n_runs)
        weights = queries.weights.repeat(n_runs)
        # Flat index of the (query, block) pair that each run contributes to.
        pair_ids = (
            segments.offsets_to_segment_ids(queries.offsets) * self._n_blocks
        ).repeat(n_runs)
        pair_ids += self._run_blocks[run_ids]
        bounds = np.bincount(
            pair_ids, weights * self._run_maxima[run_ids], len(queries) * self._n_blocks
        )
        bounds = bounds.reshape(len(queries), self._n_blocks)

        top_row_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        sorted_bounds = np.sort(bounds, axis=1)
        block_limit = 0
        while (
            bounds >= (kth_best := np.maximum(top_scores[:, -1:], _MIN_POSITIVE_FLOAT))
        ).any():
            block_limit = min(max(1, _GROWTH * block_limit), self._n_blocks)
            is_selected = bounds >= np.maximum(
                sorted_bounds[:, [-block_limit]], kth_best
            )
            selected_pairs = np.flatnonzero(is_selected)
            selected_runs = np.flatnonzero(is_selected.take(pair_ids))
            bounds.put(selected_pairs, 0)
            targets = np.searchsorted(selected_pairs, pair_ids[selected_runs])
            scores = self.score_runs(
                run_ids[selected_runs],
                weights[selected_runs],
                targets,
                len(selected_pairs),
            )
            query_ids, block_ids = np.divmod(selected_pairs, self._n_blocks)
            hits, positions = np.nonzero(scores >= kth_best[query_ids])
            candidates = (
                query_ids[hits],
                block_ids[hits] * self._block_size + positions,
                scores[hits, positions],
            )
            top_row_ids, top_scores = _merge(top_row_ids, top_scores, *candidates)
        return top_row_ids, top_scores


def _merge(
    row_ids: np.ndarray,
    scores: np.ndarray,
    new_query_ids: np.ndarray,
    new_row_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's current top-k row ids and scores."""
    n_queries, k = row_ids.shape
    query_ids = np.append(np.arange(n_queries).repeat(k), new_query_ids)
    row_ids = np.append(row_ids, new_row_ids)
    scores = np.append(scores, new_scores)
    order = np.lexsort([row_ids, -scores, query_ids])
    top_indices = order[segments.concat_ranges(0, np.bincount(query_ids)) < k].reshape(
        n_queries, k
    )
    return row_ids[top_indices], scores[top_indices]
