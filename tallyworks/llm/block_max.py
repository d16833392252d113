"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from tallyworks.llm.batches import ranges

BLOCK_SIZE = 64

# Term ids in ascending order, and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

_INITIAL_BATCH_SIZE = 8


class BlockMaxIndex:
    """Posting lists partitioned into blocks of consecutive vectors, with the maximum weight of each block.

    The dot product of the query weights and those maxima is an upper bound on every score in a block.
    Blocks are scored in descending order of upper bound until none can improve the current top-k.
    The bounds are tightest when similar vectors are adjacent in the input.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        term_count: int,
        block_size: int = BLOCK_SIZE,
    ):
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )[term_order]
        entry_keys, entry_starts = np.unique(
            terms[term_order] << 32 | vector_ids // block_size, return_index=True
        )

        self._block_size = block_size
        self._places = (vector_ids % block_size).astype(np.min_scalar_type(block_size))
        self._weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in vectors)]
        )[term_order]
        self._entry_blocks = entry_keys & 0xFFFFFFFF
        self._entry_maxima = np.maximum.reduceat(self._weights, entry_starts)
        self._entry_offsets = np.append(entry_starts, len(terms))
        self._term_offsets = np.searchsorted(
            entry_keys >> 32, np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by positive dot product.

        Ties are broken by lowest index.
        """
        terms, weights = query
        entries, query_weights = _expand_lists(self._term_offsets, terms, weights)
        blocks = self._entry_blocks[entries]
        upper_bounds = np.bincount(blocks, query_weights * self._entry_maxima[entries])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            rows = np.full(len(upper_bounds), -1)
            rows[batch] = np.arange(len(batch))
            in_batch = rows[blocks] >= 0
            postings, scale, row = _expand_lists(
                self._entry_offsets,
                entries[in_batch],
                query_weights[in_batch],
                rows[blocks[in_batch]],
            )
            dot_products = np.bincount(
                row * self._block_size + self._places[postings],
                scale * self._weights[postings],
            )

            candidates = np.flatnonzero(
                dot_products >= scores[-1] if len(top_ids) == k else dot_products
            )
            top_ids = np.append(
                top_ids,
                batch[candidates // self._block_size] * self._block_size
                + candidates % self._block_size,
            )
            scores = np.append(scores, dot_products[candidates])
            top_k_order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k_order]
            scores = scores[top_k_order]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores


def _expand_lists(
    offsets: np.ndarray, list_ids: np.ndarray, *list_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the item positions of the selected lists, and each `list_values` array repeated to align with them."""
    lengths = offsets[list_ids + 1] - offsets[list_ids]
    return ranges(offsets[list_ids], lengths), *(
        np.repeat(values, lengths) for values in list_values
    )
