"""Test encoding and decoding against the SentencePiece library."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from mandilake.llm.pieces import PieceCodec, decoded_text, encode_documents, load_model
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents

MODEL = load_model()
CODEC = PieceCodec(MODEL)
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(st.text() | st.text(" \n\t\r▁ae=-.*0", max_size=120))
def test_encode_matches_sentencepiece(text):
    assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


@property_test_settings
@given(
    st.lists(
        st.integers(0, 300)
        | st.sampled_from([0, 1, 2, 35, 28705])
        | st.integers(0, 31_999),
        max_size=12,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert CODEC.decode(ids) == LIBRARY.decode(ids)


def test_encode_matches_sentencepiece_on_merge_ties_and_random_token_sequences():
    rng = Random(8)
    texts = [
        char * length + suffix
        for char in " =-a"
        for length in range(70)
        for suffix in ("", "x")
    ]
    texts += [
        LIBRARY.decode(rng.choices(range(259, 32_000), k=40)) for _ in range(1500)
    ]
    assert [CODEC.encode(text).tolist() for text in texts] == LIBRARY.encode(texts)


def test_edge_case_rows(spark):
    encoded = encode_documents(
        documents(spark, EDGE_CASE_ROWS + [(1, "x" * 50_000)]), MODEL
    )
    decoded_null = decoded_text(lit(None).cast("array<int>"), MODEL)
    result = encoded.withColumns(
        {"back": decoded_text("token_ids", MODEL), "null": decoded_null}
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    for row in result:
        ids = LIBRARY.encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.back, row.null) == (
            ids,
            len(ids),
            LIBRARY.decode(ids),
            None,
        )
    assert_extra_columns_preserved(result)
