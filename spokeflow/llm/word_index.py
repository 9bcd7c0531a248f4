"""Exact nearest-neighbour text search using cosine similarity between full-vocabulary TF-IDF vectors."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from spokeflow.llm.batches import concat_ranges, slice_by_size
from spokeflow.llm.block_max import Vector
from spokeflow.llm.words import VocabularyIndex, Words, extract_letter_words

TEXTS_PER_BLOCK = 2048
# Approximate cost of processing one posting, measured in scalar products within a matrix multiplication.
PRODUCTS_PER_POSTING = 110
# Below this fraction of a matrix's rows, copying the required rows is cheaper than multiplying by the full matrix.
COPIED_SHARE = 0.8
PRODUCTS_PER_STEP = 4 << 20
POSTINGS_PER_STEP = 1 << 18
ADDITIONS_PER_STEP = 1 << 15
LANES = 1024
DECIMALS = 6
_EPSILON = float(np.finfo(np.float32).eps)


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _bounds(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts, dtype=float)


def _joined(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the slices of `values` given by `starts` and `ends`."""
    parts = map(values.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.frombuffer(b"".join(parts), values.dtype)


def _add_at(sums: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Apply `np.add.at` in chunks that fit in the CPU cache."""
    for start in range(0, len(places), ADDITIONS_PER_STEP):
        np.add.at(
            sums,
            places[start : start + ADDITIONS_PER_STEP],
            values[start : start + ADDITIONS_PER_STEP],
        )


def _top_k_candidates(approx_scores: np.ndarray, k: int, n_terms: int) -> np.ndarray:
    """Return the indices that could be in the top `k`, given float32 scores summed over `n_terms` products."""

    def get_threshold(scores: np.ndarray) -> float:
        kth_score = float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
        # Only prune scores that fall short by more than float32 rounding error could explain.
        return max(kth_score * (1 - 2 * (n_terms + 8) * _EPSILON) - 10.0**-DECIMALS, 0)

    # Lane maxima belong to distinct texts, so they give a lower bound on the k-th score. Rescan only lanes above it.
    lane_maxima = approx_scores.reshape(-1, LANES).max(axis=0)
    threshold = get_threshold(lane_maxima)
    indices = (
        np.arange(0, len(approx_scores), LANES)[:, None]
        + (lane_maxima > threshold).nonzero()[0]
    )
    indices = indices[approx_scores.take(indices) > threshold]
    return (
        indices[approx_scores[indices] > get_threshold(approx_scores[indices])]
        if len(indices) > k
        else indices
    )


def _frequency_sort_key(doc_freqs: np.ndarray) -> tuple[int, int]:
    """Return the max and sum of a text's document frequencies, as proxies for its language and length."""
    return int(doc_freqs.max(initial=0)), int(doc_freqs.sum())


class WordIndex:
    """Inverted index that expands the dense parts of its posting lists into matrices for searching.

    Common words occur in nearly all texts, so block-max pruning would skip nothing, and matrix multiplication scores
    them faster than scanning posting lists. Which words are common depends on a text's language and length, so similar
    texts are grouped into blocks, each with its own matrix. This only affects how a product is computed; none is
    skipped. A word's weight is 1 + log(count), times its inverse document frequency in the indexed texts.

    Posting lists store no weights. Each is grouped by term frequency, so weights within a group differ only by the
    texts' norms. Groups covered by a matrix come last.
    Only the posting lists are serialised; derived structures are built lazily on first use.
    """

    def __init__(self, vocabulary: pa.Array, bags: Sequence[Vector]):
        """Index one bag of words per text, given as the `vocabulary` indices of its distinct words and their counts."""
        doc_freqs = np.zeros(
            len(vocabulary) + 1, np.int32
        )  # The last term represents out-of-vocabulary words.
        for terms, _ in bags:
            doc_freqs[terms] += 1
        self._places = np.array(
            sorted(
                range(len(bags)),
                key=lambda idx: _frequency_sort_key(doc_freqs[bags[idx][0]]),
            )
        )
        bags = [bags[idx] for idx in self._places]
        self._vocabulary = vocabulary
        self._frequencies = doc_freqs
        self._norms = np.empty(len(bags))
        self._blocks = [
            slice(batch[0], batch[-1] + 1)
            for batch in batched(range(len(bags)), TEXTS_PER_BLOCK)
        ]
        self._common = [self._common_in(bags[block]) for block in self._blocks]
        self._owners = np.empty(doc_freqs.sum(), np.min_scalar_type(len(bags)))
        max_tf = int(max(counts.max(initial=0) for _, counts in bags))
        tf_keys = np.empty(len(self._owners), np.min_scalar_type(2 * max_tf))
        ends = np.cumsum(doc_freqs) - doc_freqs
        for block, common_terms in zip(self._blocks, self._common):
            # Offset the counts covered by a matrix above all others so that their groups sort last.
            tf_offsets = np.zeros(len(doc_freqs), tf_keys.dtype)
            tf_offsets[common_terms] = max_tf
            for text_idx, (terms, counts) in enumerate(bags[block], block.start):
                terms = terms.astype(np.intp)
                weights = _sublinear_tf(counts) * self._idf(terms)
                slots = ends[terms]
                self._norms[text_idx] = np.sqrt(weights @ weights) or 1
                self._owners[slots], tf_keys[slots], ends[terms] = (
                    text_idx,
                    counts + tf_offsets[terms],
                    slots + 1,
                )

        groups = []
        for chunk in slice_by_size(doc_freqs, POSTINGS_PER_STEP):
            sizes, end = doc_freqs[chunk], ends[chunk.stop - 1]
            posting_slice = slice(end - sizes.sum(), end)
            keys = np.arange(len(sizes)).repeat(sizes) << 32 | tf_keys[posting_slice]
            self._owners[posting_slice] = self._owners[posting_slice][
                np.argsort(keys, kind="stable")
            ]
            keys, group_sizes = np.unique(keys, return_counts=True)
            terms, counts = keys >> 32, keys & 0xFFFFFFFF
            groups_per_term = (
                np.bincount(subset, minlength=len(sizes))
                for subset in (terms, terms[counts <= max_tf])
            )
            groups.append(
                [
                    *map(
                        narrowed,
                        (
                            *groups_per_term,
                            counts - max_tf * (counts > max_tf),
                            group_sizes,
                        ),
                    )
                ]
            )
        n_groups, self._n_listed, counts, group_sizes = map(
            np.concatenate, zip(*groups)
        )
        # Dictionary-encode the counts: a level is an index into the few distinct values.
        unique_counts = np.unique(counts)
        self._levels = narrowed(unique_counts.searchsorted(counts))
        self._level_weights = _sublinear_tf(unique_counts)
        self._level_bits = len(unique_counts).bit_length()
        self._first_groups = narrowed(_bounds(n_groups))
        self._starts = narrowed(_bounds(group_sizes))
        self._text_starts = _bounds([len(terms) for terms, _ in bags])

    def _common_in(self, bags: Sequence[Vector]) -> np.ndarray:
        """Return the terms in `bags` cheaper to score by matrix than by posting list, if queries resemble the corpus."""
        posting_costs = np.zeros(len(self._frequencies), np.int64)
        for terms, _ in bags:
            np.add.at(posting_costs, terms, 1)
        posting_costs *= self._frequencies
        return np.flatnonzero(
            posting_costs > max(len(bags) * len(self._norms) / PRODUCTS_PER_POSTING, 1)
        )

    def _idf(self, terms: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + len(self._norms)) / (1 + self._frequencies[terms]))

    def _damped_counts(self, entries: np.ndarray) -> np.ndarray:
        return self._level_weights.take(entries & (1 << self._level_bits) - 1)

    @cached_property
    def _lexicon(self) -> VocabularyIndex:
        return VocabularyIndex(self._vocabulary)

    @cached_property
    def _lists(self) -> pa.Array:
        """Two views of each posting list for Arrow to concatenate: the scanned part and the part held in matrices."""
        group_offsets = np.repeat(self._first_groups, 2)[:-1]
        group_offsets[1::2] += self._n_listed
        byte_offsets = np.multiply(
            self._starts[group_offsets], self._owners.itemsize, dtype=np.int64
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self._owners)]
        return pa.Array.from_buffers(pa.large_binary(), len(group_offsets) - 1, buffers)

    @cached_property
    def _entries(self) -> np.ndarray:
        """Forward index, ordered by text. Each entry packs a term id with its count level in the low bits."""
        sizes = np.diff(self._starts).astype(np.int32)
        ends = self._text_starts[:-1].copy()
        entries = np.empty(
            len(self._owners),
            np.min_scalar_type(len(self._frequencies) << self._level_bits),
        )
        terms = np.arange(len(self._frequencies), dtype=entries.dtype).repeat(
            np.diff(self._first_groups)
        )
        packed = terms << self._level_bits | self._levels
        for chunk in slice_by_size(sizes, POSTINGS_PER_STEP):
            postings = self._owners[
                self._starts[chunk.start] : self._starts[chunk.stop]
            ]
            n_added = np.bincount(postings, None, len(ends))
            entries[concat_ranges(ends, n_added)] = packed[chunk].repeat(sizes[chunk])[
                np.argsort(postings, kind="stable")
            ]
            ends += n_added
        return entries

    @cached_property
    def _matrices(self) -> list[np.ndarray]:
        """One term-document matrix per block, holding the unnormalised TF-IDF weights of its common terms."""
        matrices = []
        for block, common_terms in zip(self._blocks, self._common):
            offsets = self._text_starts[block.start : block.stop + 1]
            idf = self._idf(common_terms)
            sizes = np.diff(offsets)
            term_to_row = np.full_like(self._frequencies, -1)
            term_to_row[common_terms] = np.arange(len(common_terms))
            matrices.append(np.zeros((len(common_terms), len(sizes)), np.float32))
            for chunk in slice_by_size(sizes, POSTINGS_PER_STEP):
                entries = self._entries[offsets[chunk.start] : offsets[chunk.stop]]
                rows = term_to_row.take(entries >> self._level_bits)
                in_matrix = (rows >= 0).nonzero()[0]
                rows = rows[in_matrix]
                columns = np.arange(chunk.start, chunk.stop).repeat(sizes[chunk])[
                    in_matrix
                ]
                matrices[-1][rows, columns] = self._damped_counts(
                    entries[in_matrix]
                ) * idf.take(rows)
        return matrices

    def _multiply(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> None:
        """Fill `sums` with the matrices' contribution to the dot products between the queries and all indexed texts."""
        common_terms = np.unique(np.concatenate(self._common))
        mask = np.isin(terms, common_terms, kind="table")
        queries = np.zeros((len(common_terms), len(sums)), np.float32)
        queries[common_terms.searchsorted(terms[mask]), rows[mask]] = weights[mask]
        for block, block_terms, matrix in zip(
            self._blocks, self._common, self._matrices
        ):
            block_queries = queries[common_terms.searchsorted(block_terms)]
            is_queried = block_queries.any(axis=1)
            if is_queried.sum() < COPIED_SHARE * len(block_terms):
                block_queries = block_queries[is_queried]
                matrix = matrix[is_queried]
            if len(matrix):
                np.matmul(block_queries.T, matrix, out=sums[:, block])
            else:
                sums[:, block] = 0

    def _shortlists(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        sums: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Score the queries against all indexed texts in float32 and yield each query's top-`k` candidates."""
        self._multiply(rows, terms, weights, sums)
        n_groups = self._n_listed[terms].astype(np.int64)
        inverse_norms = (1 / self._norms).astype(np.float32)
        groups = concat_ranges(self._first_groups[terms].astype(np.int64), n_groups)
        sizes = (self._starts[groups + 1] - self._starts[groups]).astype(np.int64)
        products = (weights * self._idf(terms)).repeat(
            n_groups
        ) * self._level_weights.take(self._levels[groups])
        products = products.astype(np.float32)
        term_offsets = rows.searchsorted(range(len(sums) + 1))
        group_offsets = _bounds(n_groups)[term_offsets]
        for chunk in slice_by_size(
            np.diff(_bounds(sizes)[group_offsets]), 2 * POSTINGS_PER_STEP
        ):
            posting_lists = self._lists.take(
                2 * terms[term_offsets[chunk.start] : term_offsets[chunk.stop]]
            )
            postings = np.frombuffer(
                posting_lists.buffers()[2] or b"", self._owners.dtype
            )
            for row, approx_scores in enumerate(sums[chunk], chunk.start):
                group_slice = slice(group_offsets[row], group_offsets[row + 1])
                contributions = products[group_slice].repeat(sizes[group_slice])
                _add_at(approx_scores, postings[: len(contributions)], contributions)
                postings = postings[len(contributions) :]
                approx_scores[: len(inverse_norms)] *= inverse_norms
                yield _top_k_candidates(
                    approx_scores, k, int(term_offsets[row + 1] - term_offsets[row])
                )

    def _search(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        k: int,
        sums: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rerank each query's candidates by exact cosine. `sums` is a scratch buffer with one row per query."""
        idf = self._idf(terms)
        slots = np.empty_like(self._frequencies)
        in_query = np.zeros(len(self._frequencies), bool)
        weights = _sublinear_tf(counts) * idf
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        candidate_lists = list(self._shortlists(rows, terms, weights, k, sums))
        for candidates, (lo, hi) in zip(
            candidate_lists, pairwise(rows.searchsorted(range(len(sums) + 1)).tolist())
        ):
            slots[terms[lo:hi]], in_query[terms[lo:hi]] = np.arange(lo, hi), True
            starts = self._text_starts[candidates]
            ends = self._text_starts[candidates + 1]
            entries = _joined(self._entries, starts, ends)
            hits = in_query.take(entries >> self._level_bits).nonzero()[0]
            in_query[terms[lo:hi]] = False
            entries = entries[hits]
            hit_offsets = hits.searchsorted(_bounds(ends - starts))
            hit_slots = slots.take(entries >> self._level_bits)
            n_hits = hit_offsets[1:] - hit_offsets[:-1]
            unit_weights = (
                self._damped_counts(entries)
                * idf.take(hit_slots)
                / self._norms[candidates].repeat(n_hits)
            )
            products = weights.take(hit_slots) * unit_weights.astype(np.float32)
            indices = self._places[candidates]
            cosines = np.bincount(
                np.arange(len(candidates)).repeat(n_hits), products
            ).round(DECIMALS)
            top_k = np.lexsort([indices, -cosines])[:k]
            yield indices[top_k], cosines[top_k]

    def nearest(
        self, texts: pa.Array | Words, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top-`k` indices and cosines among texts sharing a word with it. Ties break by index."""
        words = texts if isinstance(texts, Words) else extract_letter_words(texts)
        rows, codes, counts = words.tally()
        terms = self._lexicon.places(words.vocabulary)[codes]
        offsets = rows.searchsorted(range(words.n_texts + 1))
        # Batch similar queries together, since they can skip the same matrix rows.
        doc_freqs = self._frequencies[terms]
        sizes = np.diff(offsets)
        results = {}
        order = sorted(
            range(words.n_texts),
            key=lambda idx: _frequency_sort_key(
                doc_freqs[offsets[idx] : offsets[idx + 1]]
            ),
        )
        padded_width = -(-len(self._norms) // LANES) * LANES
        batch_size = max(
            PRODUCTS_PER_STEP // max(padded_width, sum(map(len, self._common))), 1
        )
        sums = np.zeros((min(batch_size, len(order)), padded_width), np.float32)
        for batch in map(list, batched(order, batch_size)):
            rows = np.arange(len(batch)).repeat(sizes[batch])
            positions = concat_ranges(offsets[batch], sizes[batch])
            results.update(
                zip(
                    batch,
                    self._search(
                        rows, terms[positions], counts[positions], k, sums[: len(batch)]
                    ),
                )
            )
        return map(results.get, range(words.n_texts))
