import hashlib
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import bpe, queries
from spokeflow.llm.transducer import Merges, Transducer, Utf8Decoder
from spokeflow.llm.vocabularies import ID_TYPE, vocabulary_path
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
TEXTS = st.text() | st.text("ab 'sl1.\n\t  \x1cé=-")


@cache
def ranks(file_name=RANK_FILES[0]):
    return bpe.read_ranks(vocabulary_path(file_name))


@cache
def library(file_name=RANK_FILES[0]):
    return tiktoken.Encoding(
        "",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks(file_name),
        special_tokens={},
    )


@cache
def encoder(file_name):
    return bpe.Encoder(ranks(file_name))


def packed(text):
    return np.array(library().encode_ordinary(text or ""), ID_TYPE).tobytes()


@given(st.lists(TEXTS, max_size=4), st.sampled_from(RANK_FILES))
@settings(database=None, deadline=None, max_examples=300)
def test_encoder_matches_tiktoken(texts, file_name):
    actual = encoder(file_name).encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        *map(library(file_name).encode_ordinary, texts)
    ]


def test_encoder_matches_tiktoken_on_unassigned_code_points():
    unassigned_chars = [
        char
        for char in map(chr, range(0, 0x40000, 29))
        if unicodedata.category(char) == "Cn"
    ]
    texts = [f"{char}'s a{char}1 {char}!\n" for char in unassigned_chars]
    assert encoder(RANK_FILES[0]).encode(pa.array(texts)).to_pylist() == [
        *map(packed, texts)
    ]


def test_lookahead_is_bounded_for_long_words_despite_state_eviction():
    transducer = Transducer(Merges(ranks()), max_arcs=50)
    max_token_length = max(map(len, ranks()))
    for unit in ("a", "ab", "=", "-", "0", "theinternational", "漢"):
        word, state = unit * (1_000 // len(unit)), b""
        for byte in word.encode():
            _, state = transducer.feed(state, bytes([byte]))
            assert len(state) <= 2 * max_token_length
        assert transducer.encode(word.encode()) == library().encode_ordinary(word)


def test_rejects_invalid_merge_ranks():
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for invalid_ranks in ({b"a": 0}, single_byte_ranks | {b"abc": 256}):
        with pytest.raises(ValueError):
            Merges(invalid_ranks)


@given(
    st.lists(st.binary(max_size=4) | st.characters(codec="utf-8").map(str.encode)),
    st.integers(1, 5),
)
@settings(database=None, deadline=None, max_examples=300)
def test_utf8_decoding_is_independent_of_chunk_boundaries(parts, chunk_size):
    data, decoder = b"".join(parts), Utf8Decoder()
    text = "".join(
        decoder.feed(data[offset : offset + chunk_size])
        for offset in range(0, len(data), chunk_size)
    )
    assert text + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_token():
    ids = library().encode_ordinary("🙂")
    assert list(
        bpe.StreamDecoder(ranks()).decode([[ids[0]], ids[1:], [10**9], [ids[0]]])
    ) == ["", "🙂", "�", "", "�"]


def test_round_trip_handles_edge_cases(spark):
    rows = make_edge_case_rows()
    actual = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), ranks()), ranks()
    ).collect()
    expected = [(doc_id, packed(text), text or "") for doc_id, text in rows]
    assert canonicalize_rows(
        (doc_id, bytes(ids), text) for doc_id, ids, text in actual
    ) == canonicalize_rows(expected)
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), ranks()), ranks()).collect()
        == []
    )


def test_sample_digests_match_tiktoken(spark):
    def compute_token_count_and_digests(text):
        return len(packed(text)) // 4, *(
            hashlib.sha256(data).hexdigest() for data in (packed(text), text.encode())
        )

    expected = [
        (row["doc_id"], *compute_token_count_and_digests(row["text"] or ""))
        for row in load_sample_rows("documents", "sf0.001")
    ]
    assert canonicalize_rows(
        queries.bpe_round_trip(spark, sample_dir("sf0.001")).collect()
    ) == canonicalize_rows(expected)
