"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee 1985).

A piece with more than capacity / (k + 1) and at most capacity / k tokens belongs to size class k, and a sequence of
that class is emitted as soon as it has k pieces. The only state is one open sequence per class, so each task packs its
own partition in a streaming pass without shuffling tokens.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokeflow.llm.batches import map_batches, slice_by_size, slice_texts
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.vocabularies import ID_TYPE
from spokeflow.llm.words import WordCache, split_on_whitespace

NUMBER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
SEQUENCES_PER_TASK = 1 << 32
PIECES_PER_BATCH = 1024
CHARACTERS_PER_CALL = 20_000


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split this piece into its first `length` tokens and the remainder."""
        doc_id, doc_tokens, start, ids = self
        return Piece(doc_id, doc_tokens, start, ids[:length]), Piece(
            doc_id, doc_tokens, start + length, ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """An online harmonic bin packer.

    A piece that would leave more than `max_gap` tokens of its slot unused is split so that its head exactly fills a
    smaller slot; set `max_gap` to `capacity` to disable this split. Pieces too short for the first `classes` size
    classes, and pieces still in open sequences at the end of input, are concatenated and split at sequence boundaries.
    """

    capacity: int = 4096
    classes: int = 32
    max_gap: int = 64

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_gap must not be negative"
            )

    def sequences(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack all tokens in `documents`, yielding each sequence as soon as it is closed."""
        open_bins, mixed_bin = defaultdict(list), []
        for piece in chain.from_iterable(map(self._fitted, documents)):
            size_class = self.capacity // len(piece.ids)
            if size_class > self.classes:
                yield from self._pour(piece, mixed_bin)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
        for piece in chain.from_iterable(open_bins.values()):
            yield from self._pour(piece, mixed_bin)
        if mixed_bin:
            yield [piece for piece, _ in mixed_bin]

    def _fitted(self, piece: Piece) -> Iterator[Piece]:
        while length := len(piece.ids):
            size_class = self.capacity // length
            if size_class == 0:
                length = self.capacity
            elif (
                size_class <= self.classes
                and self.capacity // size_class - length > self.max_gap
            ):
                # Use the largest slot that leaves a remainder of at least max_gap tokens.
                length = self.capacity // -(-self.capacity // (length - self.max_gap))
            head, piece = piece.cut(length)
            yield head

    def _pour(
        self, piece: Piece, mixed_bin: list[tuple[Piece, int]]
    ) -> Iterator[list[Piece]]:
        """Append to `mixed_bin`, a buffer of (piece, remaining capacity) pairs, and yield each full sequence."""
        while len(piece.ids):
            remaining_capacity = mixed_bin[-1][1] if mixed_bin else self.capacity
            head, piece = piece.cut(remaining_capacity)
            mixed_bin.append((head, remaining_capacity - len(head.ids)))
            if len(head.ids) == remaining_capacity:
                yield [buffered_piece for buffered_piece, _ in mixed_bin]
                mixed_bin.clear()


class _Encoder:
    """A text encoder that lazily loads a serialized `tokenizers` tokenizer once per Python worker."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for chunk in slice_by_size(
            np.fromiter(map(len, words), np.int64), CHARACTERS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                words[chunk], is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(
                    encoding.word_ids, np.arange(chunk.stop - chunk.start + 1)
                )
                * ID_TYPE.itemsize
            )
            yield from (
                id_bytes[start:end] for start, end in pairwise(offsets.tolist())
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._by_word:
            words = split_on_whitespace(texts)
            return words.spell(self._memo(words.vocabulary)).to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in zip(count(first_sequence_id), sequences):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    eos_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and pack the tokens. Return one row per piece, dropping other input columns.

    Each piece contains `length` token ids (`ids`) from position `start` of a document with `doc_tokens` tokens, and is
    placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not consecutive. Null or empty text
    produces only `eos_id`, and long texts are split into multiple pieces. Duplicate rows and rows with a null id are
    packed normally. The layout depends on partitioning but not on row order within a partition, so task retries
    produce the same sequences.

    `by_word` encodes each distinct word once, which is many times faster. It is only correct for tokenizers that
    discard whitespace and never use context across whitespace boundaries.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text("utf-8"), by_word)
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    schema = pa.schema(
        [*((name, pa.int64()) for name in NUMBER_COLUMNS), ("ids", pa.binary())]
    )

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            encoded = encoder.value.encode(rows["text"])
            for partition_id, doc_id, id_bytes in zip(
                rows["task"].to_pylist(), rows["doc_id"].to_pylist(), encoded
            ):
                ids = np.frombuffer(id_bytes + eos_bytes, ID_TYPE)
                yield partition_id, Piece(doc_id, len(ids), 0, ids)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, documents in groupby(
            tokenize_batches(batches), itemgetter(0)
        ):
            pieces = _iter_piece_rows(
                packer.sequences(map(itemgetter(1), documents)),
                partition_id * SEQUENCES_PER_TASK,
            )
            while rows := list(islice(pieces, PIECES_PER_BATCH)):
                yield pa.record_batch([list(column) for column in zip(*rows)], schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "task", F.spark_partition_id()
    )
    columns_ddl = ", ".join(f"`{name}` long" for name in NUMBER_COLUMNS)
    return map_batches(sorted_texts, pack_batches, f"{columns_ddl}, ids binary")


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with `n_tokens` and `ids`, padded to `capacity` unless `n_tokens` is a power of 2."""
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], ID_TYPE).tobytes().hex()), n_pad_tokens)
    )
    return sequences.withColumn("ids", F.concat("ids", padding))
