"""Test streaming Viterbi tokenization against the SentencePiece library and brute force."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from peerlake.llm.pieces import (
    DEFAULT_MODEL,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from peerlake.llm.queries import sentencepiece_ids
from peerlake.llm.viterbi import Lattice
from tests.llm.corpus import make_documents_df, make_df, make_document_rows
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def generate_random_texts(count):
    rng = random.Random(1)
    parts = [
        *"aeinrst  =-\n\t09éßж梦🦉\x00",
        "the",
        "ing",
        "    ",
        "<s>",
        "<0x41>",
        "tion",
        "====",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(count)]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rows = make_document_rows([*generate_random_texts(600), " " * 77])
    reference = SentencePieceProcessor(model_proto=model)
    encoded_df = encode_documents(make_documents_df(spark, rows))
    expected = [
        (doc_id, len(ids), True, ids)
        for doc_id, t in rows
        for ids in [reference.encode(t or "")]
    ]
    assert to_tuples(encoded_df) == expected
    assert_same_rows(
        decode_documents(encoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_sample_document_encoding_matches_sentencepiece(spark, data_root, model):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = SentencePieceProcessor(model_proto=model).encode(table["text"])
    encoded_df = sentencepiece_ids(spark, str(data_root / "sf0.001")).select(
        "doc_id", "ids"
    )
    assert dict(to_tuples(encoded_df)) == dict(zip(table["doc_id"], expected))


def as_unigram(model):
    proto = ModelProto.FromString(model)
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        # Use synthetic scores whose sums are exact in single precision.
        piece.score = -rng.randrange(256, 2048) / 128
    return proto.SerializeToString()


def test_unigram_encoding_matches_sentencepiece(model):
    unigram_model = as_unigram(model)
    texts = generate_random_texts(600)
    expected = SentencePieceProcessor(model_proto=unigram_model).encode(texts)
    assert Tokenizer(unigram_model).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("unigram", [False, True])
def test_user_defined_piece_encoding_matches_sentencepiece(model, unigram):
    proto = ModelProto.FromString(as_unigram(model) if unigram else model)
    for symbol in (
        "\n",
        "\n\n",
        "<0x4",
        "<0x41><s>",
        "🦉",
        "g▁",
        "▁=-",
        "heing",
        "ion=",
    ):
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    extended_model = proto.SerializeToString()
    texts = generate_random_texts(600)
    tokenizer = Tokenizer(extended_model)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=extended_model).encode(
        texts
    )
    assert tokenizer.decode(ids).to_pylist() == texts


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(3)
    pieces = ["a", "b", "ab", "ba", "aa", "bab", "abab", "aaaab"]

    def compute_best_score(text):
        prefixes = [piece for piece in pieces if text.startswith(piece)]
        return max(
            (
                scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for _ in range(200):
        scores = {piece: -rng.randrange(1, 9) for piece in pieces}
        text = "".join(rng.choices("aab", k=12))
        path = list(Lattice(scores, merges=False).segment(text))
        assert "".join(path) == text and sum(
            map(scores.get, path)
        ) == compute_best_score(text)


@pytest.mark.parametrize("merges", [False, True])
def test_streaming_emits_pieces_with_bounded_lookahead(merges):
    rng = random.Random(4)
    consumed_chars = []
    emitted_length = 0
    scores = {
        "a": -9,
        "b": -9,
        "c": -9,
        "ab": -1,
        "bc": -2,
        "ca": -3,
        "abc": -4,
        "abca": -5,
    }

    def stream_characters():
        for _ in range(20_000):
            consumed_chars.append(rng.choice("abc"))
            yield consumed_chars[-1]

    for piece in Lattice(scores, merges).segment(stream_characters()):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length < 20
    assert emitted_length == len(consumed_chars)


def test_handles_lossy_texts_invalid_ids_and_empty_tables(spark):
    assert (
        not encode_documents(make_documents_df(spark, [(1, "a▁b")])).first().round_trip
    )
    invalid_df = make_df(
        spark,
        [(1, None), (2, [None, -1, 10**6]), (3, [258])],
        "doc_id long, ids array<int>",
    )
    assert to_tuples(decode_documents(invalid_df)) == [
        (1, ""),
        (2, " ⁇ " * 3),
        (3, "\ufffd"),
    ]
    assert decode_documents(encode_documents(make_documents_df(spark, []))).count() == 0
