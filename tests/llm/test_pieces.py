import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm.piece_model import (
    SPACE_MARK,
    load_piece_model,
    resolve_tokenizer_path,
)
from tillworks.llm.pieces import decode, decode_documents, encode, encode_documents
from tillworks.llm.queries import PIECE_MODEL


@pytest.fixture(scope="module")
def model():
    return load_piece_model(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


def test_concatenated_pieces_and_repeated_runs_match_sentencepiece(model, library):
    rng = random.Random(9)
    pieces = [
        library.id_to_piece(n).replace(SPACE_MARK, " ") for n in range(len(library))
    ]
    texts = [*pieces, *("".join(rng.choices(pieces, k=4)) for _ in range(10_000))]
    texts += [
        f"x{pattern * n}y"
        for pattern in (" ", "=", "-", "a", "ab", " \n")
        for n in range(70)
    ]
    assert encode(pa.array(texts), model).to_pylist() == library.encode(texts)


@settings(deadline=None, derandomize=True, max_examples=40)
@given(
    texts=st.lists(st.text(st.characters(codec="utf-8", exclude_characters=SPACE_MARK)))
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library, texts):
    tokens = encode(pa.array(texts, pa.string()), model)
    assert tokens.to_pylist() == [library.encode(text) for text in texts]
    assert decode(tokens, model).to_pylist() == texts


def test_edge_case_rows_round_trip(model, library):
    encoded = encode_documents(documents(EDGE_CASE_ROWS), model)
    expected_tokens = [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(encoded) == sort_rows(
        (n, tokens, len(tokens), True) for n, tokens in expected_tokens
    )
    expected = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert collect_sorted(decode_documents(encoded, model)) == expected


def test_only_space_mark_fails_round_trip(model):
    # The second text is deliberately corrupted with an invalid UTF-8 byte.
    docs = make_df(
        [(1, f"a{SPACE_MARK}b".encode()), (2, b"a\xffb")], "doc_id bigint, text binary"
    )
    encoded = encode_documents(
        docs.withColumn("text", col("text").cast("string")), model
    )
    assert collect_sorted(encoded, "doc_id", "round_trip") == [(1, False), (2, True)]


def test_decode_handles_null_special_and_invalid_ids(model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = enumerate(
        [None, [], [1, *word_ids, 2], [invalid_byte_id], [None, -1, 10**6]]
    )
    decoded = decode_documents(
        make_df(rows, "doc_id bigint, token_ids array<int>"), model
    )
    texts = ["", "", "word", "\N{REPLACEMENT CHARACTER}", library.decode([0]) * 3]
    assert collect_sorted(decoded) == list(enumerate(texts))


def test_empty_input_returns_no_tokens(model):
    assert listed(decode_documents(encode_documents(documents([]), model), model)) == []
