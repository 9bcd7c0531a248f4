"""Byte-level BPE encoding and decoding of DataFrame columns, run in the scan stage without a shuffle."""

import base64
import struct
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import (
    map_batches,
    apply_text_udf,
    pack_binary_array,
    slice_texts,
    unpack_binary_array,
)
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.transducer import Merges, Transducer, Utf8Decoder
from spokeflow.llm.vocabularies import ID_TYPE
from spokeflow.llm.words import WordCache, Words

# The pre-tokenization pattern of GPT-2 and related models. Tokens never span two matches.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added in Unicode 15.1 and 16, which may be missing from Python's `unicodedata`.
RECENT_CHARACTERS = regex.compile(
    r"[\u1C89\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D65\U00010D6F-\U00010D85"
    r"\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E\U00011390-\U000113B5\U000113B7\U000113D1"
    r"\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BE0\U00011BF0-\U00011BF9\U00013460-\U000143FA"
    r"\U00016100-\U0001611D\U00016130-\U00016139\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF"
    r"\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED\U0001E5F0-\U0001E5FA\U0002EBF0-\U0002EE5D]"
)
IDS_PER_STEP = 4096


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, where each line holds a Base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split(text: str) -> list[str]:
    """Pre-tokenize `text` using Unicode 16 to match `tiktoken`, even if `regex` supports a later version.

    Code points unassigned in Unicode 16 are neither letters nor numbers, so they split like punctuation.
    """
    if text.isascii() or text.isprintable():
        return SPLIT_PATTERN.findall(text)
    unassigned = (char for char in set(text) if unicodedata.category(char) == "Cn")
    masked = text.translate(
        {ord(char): "?" for char in unassigned if not RECENT_CHARACTERS.match(char)}
    )
    return [
        text[match.start() : match.end()] for match in SPLIT_PATTERN.finditer(masked)
    ]


def _split_segments(texts: pa.Array) -> Words:
    """Split texts at guaranteed `SPLIT_PATTERN` boundaries that can be detected from ASCII bytes alone.

    These occur before a space adjacent to a visible character, and between a letter and a visible non-letter.
    """
    data, offsets = unpack_binary_array(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_letter = np.pad((data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z")), 1)
    is_space_boundary = (data == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary = np.append(
        is_space_boundary | (is_letter[:-2] & is_visible[1:-1] & ~is_letter[1:-1]), True
    )
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    dict_encoded = pc.dictionary_encode(pack_binary_array(data, segment_offsets))
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(segment_offsets, offsets))
    )
    return Words(
        row_indices,
        dict_encoded.indices.to_numpy(),
        dict_encoded.dictionary,
        len(texts),
    )


class Encoder:
    """Encodes each distinct segment with a transducer that is built lazily in the Python worker."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merges = Merges(ranks)

    @cached_property
    def _memo(self) -> WordCache:
        transducer = Transducer(self._merges)

        def encode_segment(segment: bytes) -> bytes:
            ids = []
            for pretoken in split(segment.decode()):
                ids += transducer.encode(pretoken.encode())
            return struct.pack(f"<{len(ids)}I", *ids)

        return WordCache(lambda segments: map(encode_segment, segments))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        segments = _split_segments(texts)
        return segments.spell(self._memo(segments.vocabulary))


class StreamDecoder:
    """Incrementally decodes token IDs. Out-of-vocabulary IDs decode to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)],
            pa.binary(),
        )

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of token IDs, then flush any incomplete UTF-8 sequence."""
        utf8_decoder = Utf8Decoder()
        for ids in chunks:
            data, _ = unpack_binary_array(
                self._tokens.take(
                    np.minimum(np.asarray(ids, np.int64), len(self._tokens) - 1)
                )
            )
            yield utf8_decoder.feed(data.tobytes())
        yield utf8_decoder.finish()


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize `docs` without special tokens, returning only `doc_id` and `ids` for each input row.

    Null or empty text produces no tokens. Runtime is linear in text length, even for a single very long word.
    Duplicate rows and null document IDs are preserved, and empty input gives empty output.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.value.encode(chunk["text"])}
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, encode_batches, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace `text` by decoding `ids`. Null `ids` decode to an empty string, and invalid UTF-8 to U+FFFD."""
    decoder = encoded.sparkSession.sparkContext.broadcast(StreamDecoder(ranks))

    def decode_document(packed: bytes) -> str:
        ids = np.frombuffer(packed, ID_TYPE)
        return "".join(
            decoder.value.decode(
                ids[i : i + IDS_PER_STEP] for i in range(0, len(ids), IDS_PER_STEP)
            )
        )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(
            [decode_document(packed) for packed in ids.to_pylist()], pa.string()
        )

    return encoded.withColumn(
        "text",
        apply_text_udf(encoded, decode_batch, "string", F.coalesce("ids", F.lit(b""))),
    )
