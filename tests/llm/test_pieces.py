"""Tests that the prefix-table encoder produces the same token IDs as the SentencePiece library."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelmill.llm import pieces
from reelmill.llm.corpus import read_documents, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows

MODEL = resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL, add_eos=True)


@pytest.fixture(scope="module")
def encoded():
    codec = pieces.SentencePieceCodec(Path(MODEL).read_bytes())
    return lambda texts: [
        ids.tolist() for ids in codec.encode(pa.array(texts, pa.string()))
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.text("    ▁\n=-.aet0é🙂\U000e0001", max_size=80) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(encoded, library, texts):
    assert encoded(texts) == library.encode(texts)


def test_encoding_matches_sentencepiece_for_full_vocabulary_and_tied_merges(
    encoded, library
):
    vocabulary = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = ["".join(random.Random(0).sample(vocabulary, len(vocabulary)))]
    texts += [f"a{char * length}b" for char in " =-a." for length in range(70)]
    assert encoded(texts) == library.encode(texts)


def test_edge_case_round_trip_matches_sentencepiece(documents, library):
    long_word = TextGenerator(0).text(30_000).replace(" ", "")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_word]),
        (5, "Two words"),
        (None, "No id"),
    ]
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    result = pieces.encode(documents(rows), MODEL)
    assert_rows(result, expected)
    assert_rows(
        pieces.decode(result, MODEL),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def test_null_ids_and_null_or_empty_arrays_decode_to_empty_text(spark, library):
    rows = [(1, None), (2, []), (3, [None, *library.encode("a b")])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert_rows(pieces.decode(encoded_df, MODEL), [(1, ""), (2, ""), (3, "a b")])


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(doc):
        ids = library.encode(doc.text)
        contents = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    expected = map(compute_digests, read_documents(spark, sample_dir).collect())
    assert_rows(pieces.run_sentencepiece_round_trip(spark, sample_dir), expected)
