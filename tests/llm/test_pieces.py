"""Test BPE encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from liftframe.llm import jobs, pieces
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import digest, documents, edge_case_documents, read_documents

FRAGMENTS = [
    " ",
    "  ",
    " " * 13,
    "▁",
    "\n",
    "=",
    "-",
    ".",
    "a",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "梦",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.get_default_model_file())


@pytest.fixture(scope="module")
def model():
    return pieces.BpeModel(jobs.get_default_model_file())


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    actual = model.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [library.encode(text, add_eos=True) for text in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(259, 31_999), max_size=30))
def test_encode_matches_sentencepiece_on_concatenated_pieces(model, library, ids):
    text = "".join(map(library.id_to_piece, ids)).replace("▁", "")
    assert model.encode([text.encode()], add_end=False).to_pylist() == [
        library.encode(text)
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 28_705]) | st.integers(0, 300),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_control_token_splits_multibyte_character(model, library):
    ids = [[198, 172], [198, 2, 172], [2, 198, 172, 2]]
    assert model.decode(pa.array(ids)).to_pylist() == library.decode(ids)


def test_last_tokens_returns_final_token_of_every_prefix(model, library):
    word = "internationalisation"
    expected = [library.encode(word[:end])[-1] for end in range(1, len(word) + 1)]
    assert model.last_tokens(f" {word}")[2:] == expected


def test_edge_case_rows_round_trip(spark, library):
    rows = edge_case_documents()
    model_file = jobs.get_default_model_file()
    decoded_df = pieces.decode(
        pieces.encode(documents(spark, rows), model_file), model_file
    )
    encodings = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(decoded_df.select("doc_id", "ids", "decoded")),
        [(doc_id, ids, library.decode(ids)) for doc_id, ids in encodings],
    )


def test_handles_null_ids_and_empty_input(spark):
    ids_df = make_df(spark, "ids array<int>", [(None,), ([],), ([None, 272],)])
    assert [
        row.decoded
        for row in pieces.decode(ids_df, jobs.get_default_model_file()).collect()
    ] == [*("", "", "the")]
    assert (
        pieces.round_trip(documents(spark, []), jobs.get_default_model_file()).collect()
        == []
    )


def test_job_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_documents(sample_dir):
        ids = library.encode(text, add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), digest(serialized_ids), digest(library.decode(ids)))
        )
    assert_same_rows(collect_rows(jobs.piece_round_trip(spark, sample_dir)), expected)
