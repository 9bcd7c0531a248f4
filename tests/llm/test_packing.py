import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeflow.llm import packing, queries
from spokeflow.llm.vocabularies import ID_TYPE, vocabulary_path
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir


def encode_texts(file_name, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(file_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def pack_sequences(lengths, packer):
    return list(
        packer.sequences(
            packing.Piece(i, length, 0, np.arange(length))
            for i, length in enumerate(lengths)
        )
    )


@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 100),
    st.integers(1, 12),
    st.integers(0, 100),
)
@settings(database=None, deadline=None)
def test_every_token_is_packed_exactly_once(lengths, capacity, n_classes, max_gap):
    sequences = pack_sequences(
        lengths, packing.HarmonicPacker(capacity, n_classes, max_gap)
    )
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in sequences
    )
    assert all(piece.ids[0] == piece.start for pieces in sequences for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token)
        for pieces in sequences
        for piece in pieces
        for token in piece.ids
    )
    assert packed_tokens == [
        (i, token) for i, length in enumerate(lengths) for token in range(length)
    ]


def test_sequence_of_size_class_k_closes_after_k_documents():
    sequences = pack_sequences(
        [40, 30, 70, 26, 50, 33, 5],
        packing.HarmonicPacker(capacity=100, classes=4, max_gap=100),
    )
    assert [[len(piece.ids) for piece in pieces] for pieces in sequences] == [
        [70],
        [40, 50],
        [30, 26, 33],
        [5],
    ]


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packing_preserves_token_ids_on_edge_cases(spark, file_name, by_word):
    rows = make_edge_case_rows()
    path = vocabulary_path(file_name)
    pieces = (
        packing.pack_documents(make_documents_df(spark, rows), path, 2, by_word=by_word)
        .coalesce(1)
        .collect()
    )
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, ID_TYPE).tolist(), p.start)
    ]
    expected = zip(rows, encode_texts(file_name, [text for _, text in rows]))
    assert canonicalize_rows(actual) == canonicalize_rows(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) <= 4096
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), path, 2, by_word=by_word
        ).collect()
        == []
    )


def test_sample_is_packed_efficiently_without_shuffle(spark):
    result_df = queries.harmonic_packing(spark, sample_dir("sf0.001"))
    sample = load_sample_rows("documents", "sf0.001")
    assert "Exchange" not in get_physical_plan(result_df)
    token_ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in sample),
            encode_texts("word_bpe_49k.json", [row["text"] for row in sample]),
        )
    )
    pieces = result_df.collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], ID_TYPE)
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        >= 0.95 * 4096 * len(lengths)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, ID_TYPE).tobytes()

    rows = [
        (1, 2, 1, serialize_ids(300)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, `offset` long, length long, ids binary"
    )
    actual = {
        row.sequence_id: bytes(row.ids)
        for row in packing.assemble_sequences(pieces_df, 8, pad_id=9).collect()
    }
    assert actual == {
        1: serialize_ids(5, 6, 300, 9, 9, 9, 9, 9),
        2: serialize_ids(1, 2, 3, 4),
    }
