import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, create_edge_case_documents, generate_text
from tests.support import read_rows
from wakeline.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from wakeline.llm.queries import packed_pieces
from wakeline.llm.tables import DOCUMENTS
from wakeline.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *"ab st  \n\n\t.,'1é中😀\r\x00\x1c\x85\xa0\u2003\u3000",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(read_tokenizer_definition(name))
    reference_encode = load_reference_encoder(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        assert list(
            map(unpacked, encoder.encode(pa.array(texts, pa.string())).to_pylist())
        ) == list(map(reference_encode, texts))

    assert_token_ids_match()


def test_packed_pieces_cover_every_token_once_without_gaps(spark, small_dir):
    reference_encode = load_reference_encoder(DEFAULT_TOKENIZER)
    tokens_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 1], "<u4")
        for row in read_rows(small_dir, DOCUMENTS)
    }
    pieces = sorted(
        packed_pieces(spark, small_dir).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    position = 0
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        position, doc_offsets[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_long_texts_round_trip_through_sequences_and_boundaries(spark):
    texts = [generate_text(1, 50_000), "x" * 30_000, "short"]
    sequences = sorted(
        assemble_sequences(
            pack_documents(documents(spark, texts).repartition(5))
        ).collect()
    )
    decode = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER)).decode
    tokens_by_doc = defaultdict(list)
    for row in sequences:
        for piece in row.boundaries:
            tokens_by_doc[piece.doc_id] += row.input_ids[
                piece.offset : piece.offset + piece.length
            ]
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    } == dict(enumerate(texts))
    assert {len(row.input_ids) for row in sequences} == {2048}


@pytest.mark.parametrize(
    ("empty_texts", "last"), [(11, [1, 1, 1, 0, 0, 0, 0, 0]), (12, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, empty_texts, last):
    pieces_df = pack_documents(documents(spark, [""] * empty_texts), sequence_length=8)
    assert [
        row.input_ids for row in sorted(assemble_sequences(pieces_df, 8).collect())
    ] == [[1] * 8, last]


def test_handles_edge_case_rows(spark, either_path):
    docs_df = create_edge_case_documents(spark, "Hello")
    hello_ids = [15496, 1]
    pieces = [
        (piece.doc_id or 0, unpacked(piece.ids))
        for piece in pack_documents(docs_df).collect()
    ]
    assert sorted(pieces) == [
        (0, hello_ids),
        (1, [1]),
        (2, [1]),
        (3, [220, 198, 197, 1]),
        (4, hello_ids),
        (4, hello_ids),
    ]
    assert pack_documents(docs_df.limit(0)).isEmpty()
