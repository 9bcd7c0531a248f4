"""Dictionary-encoded tokenization, so that string operations run once per distinct word."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import (
    map_batches,
    pack_binary_array,
    concat_ranges,
    slice_texts,
    unpack_binary_array,
)
from spokeflow.llm.columns import text_or_empty

PARTIAL_COUNT_ROWS = 500_000
WORD_CACHE_BYTES = 32 << 20
_MULTIPLIERS = np.random.default_rng(0).integers(1 << 32, size=256, dtype=np.uint32)


@dataclass
class Words:
    """A tokenized batch of texts: the text index (`rows`) and `vocabulary` index (`codes`) of each word, in order."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    @classmethod
    def from_lists(
        cls, word_lists: pa.Array, predicate: Callable[[pa.Array], pa.Array]
    ) -> "Words":
        """Encode one list of words per text, keeping only the words that satisfy `predicate`."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        codes = encoded.indices.to_numpy()
        mask = predicate(encoded.dictionary).to_numpy(zero_copy_only=False)[codes]
        return cls(
            pc.list_parent_indices(word_lists).to_numpy()[mask],
            codes[mask],
            encoded.dictionary,
            len(word_lists),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets: text i spans `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive)."""
        return np.searchsorted(self.rows, np.arange(self.n_texts + 1))

    def total(self, weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(
            self.rows, np.asarray(weights).astype(float)[self.codes], self.n_texts
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and count of each distinct (text, word) pair, in sorted order."""
        pairs, counts = np.unique(self.rows << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def filter(self, text_mask: np.ndarray) -> "Words":
        """Keep the texts where `text_mask` is true. The vocabulary is unchanged."""
        word_mask = text_mask[self.rows]
        new_rows = np.cumsum(text_mask) - 1
        return Words(
            new_rows[self.rows[word_mask]],
            self.codes[word_mask],
            self.vocabulary,
            int(text_mask.sum()),
        )

    def spell(self, word_bytes: pa.Array) -> pa.Array:
        """Map each word to its entry in `word_bytes` and concatenate the results per text."""
        data, offsets = unpack_binary_array(word_bytes.take(self.codes))
        return pack_binary_array(data, offsets[self.bounds])


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    return Words.from_lists(
        pc.ascii_split_whitespace(texts), lambda words: pc.not_equal(words, "")
    )


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract lowercased sequences of letters and combining marks that contain at least one letter."""
    tokens = split_on_whitespace(texts)
    subtokens = Words.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+"),
        lambda words: pc.match_substring_regex(words, r"\pL"),
    )
    counts = np.diff(subtokens.bounds)[tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.bounds[tokens.codes], counts)]
    return Words(
        np.repeat(tokens.rows, counts), codes, subtokens.vocabulary, len(texts)
    )


def find_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in a large `vocabulary`, or `len(vocabulary)` for unknown words and repeats."""
    # Probe the small array with the large vocabulary to avoid building a large hash table for every batch.
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), len(vocabulary))
    indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    return indices


class VocabularyIndex:
    """Hash index over a large vocabulary that avoids the per-batch full scan of `find_vocabulary_indices`."""

    def __init__(self, vocabulary: pa.Array):
        hashes = np.concatenate(
            [word_hashes(vocabulary[chunk]) for chunk in slice_texts(vocabulary)]
        )
        self._vocabulary = vocabulary
        self._places = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._places]
        # A hash lookup only finds the first word with that hash. The few colliding words are looked up by value.
        self._hidden = self._places[1:][self._hashes[1:] == self._hashes[:-1]]

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the index of each of the distinct `words`, or the vocabulary size for unknown words."""
        collision_indices = pc.index_in(
            words, self._vocabulary.take(self._hidden)
        ).fill_null(len(self._hidden))
        indices = np.append(self._hidden, len(self._places))[
            collision_indices.to_numpy()
        ]
        if len(self._places):
            hashes = word_hashes(words)
            order = np.argsort(hashes)
            slots = np.minimum(
                self._hashes.searchsorted(hashes[order]), len(self._places) - 1
            )
            hash_matches = self._hashes[slots] == hashes[order]
            order = order[hash_matches]
            candidates = self._places[slots[hash_matches]]
            word_matches = np.asarray(
                pc.equal(self._vocabulary.take(candidates), words.take(order))
            )
            indices[order[word_matches]] = candidates[word_matches]
        return indices


def count_words(docs: DataFrame, group_col: str) -> DataFrame:
    """Count the occurrences (`n`) of each alphabetic `word` per `group_col`, a non-null string column."""

    def merge_counts(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffered)
            .group_by([group_col, "word"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select([group_col, "word", "n_sum"])
            .rename_columns([group_col, "word", "n"])
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            words = extract_letter_words(rows["text"])
            groups = pc.dictionary_encode(rows[group_col])
            group_codes = groups.indices.to_numpy().astype(np.int64)[words.rows]
            pairs, counts = np.unique(
                group_codes << 32 | words.codes, return_counts=True
            )
            columns = [
                groups.dictionary.take(pairs >> 32),
                words.vocabulary.take(pairs & 0xFFFFFFFF),
                counts,
            ]
            buffered.append(pa.record_batch(columns, [group_col, "word", "n"]))
            if sum(map(len, buffered)) >= PARTIAL_COUNT_ROWS:
                yield from merge_counts(buffered)
                buffered = []
        if buffered:
            yield from merge_counts(buffered)

    partial_counts = map_batches(
        docs.select(group_col, text_or_empty().alias("text")),
        count_partition,
        f"{group_col} string, word string, n long",
    )
    return partial_counts.groupBy(group_col, "word").agg(F.sum("n").alias("n"))


class _ByteStringBuffer:
    """A list of byte strings that grows in place, avoiding the memory fragmentation of repeated concatenation."""

    def __init__(self):
        self.data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, values: pa.Array) -> None:
        data, offsets = unpack_binary_array(values)
        self._bounds.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data += data.data

    def truncate(self, length: int) -> None:
        del self.data[self._bounds[length] :], self._bounds[length + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .take(indices)
            .cast(pa.binary())
        )


class WordCache:
    """Caches the bytes that `compute` returns for each word, in flat arrays that scale to millions of entries.

    Words are looked up by hash and then compared, so a collision only costs a recomputation. When `max_bytes` is
    exceeded, the most recently added half of the entries is evicted, because frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[list], Iterable[bytes]],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = _ByteStringBuffer()
        self._results = _ByteStringBuffer()
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int32)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.cast(pa.binary())
        hashes = word_hashes(vocabulary)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        indices = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        if len(self._words):
            indices[order] = self._places[np.minimum(slots, len(self._places) - 1)]
            is_cached = np.asarray(pc.equal(self._words.take(indices), words))

        misses = order[~is_cached[order]]
        slots = slots[~is_cached[order]]
        if len(misses):
            computed = pa.array(
                self._compute(vocabulary.take(misses).to_numpy(False).tolist()),
                pa.binary(),
            )
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, slots, hashes[misses])
            self._places = np.insert(self._places, slots, indices[misses])
            self._words.extend(words.take(misses))
            self._results.extend(computed)
        results = self._results.take(indices)
        if len(self._words.data) + len(self._results.data) > self._max_bytes:
            half = len(self._words) // 2
            self._words.truncate(half)
            self._results.truncate(half)
            self._hashes, self._places = (
                self._hashes[self._places < half],
                self._places[self._places < half],
            )
        return results


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word that is deterministic across processes."""
    data, offsets = unpack_binary_array(words)
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), np.diff(offsets)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(data * _MULTIPLIERS[positions.astype(np.uint8)], out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
