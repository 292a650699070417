"""Encode documents as SentencePiece token ids and decode them back to text."""

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from peerlake.llm.arrays import sizes_to_offsets
from peerlake.llm.documents import select_id_and_text, map_text_batches
from peerlake.llm.shipping import ship_package
from peerlake.llm.viterbi import Lattice, BoundedCache

DEFAULT_MODEL = "piece_bpe_32k.model"
# Size limit for broadcasting a model. A 256,000-piece model takes under 5 MB.
MAX_MODEL_BYTES = 64 << 20
# Each worker caches the token ids of this many words, using about 100 MB.
WORD_CACHE_SIZE = 600_000

# Score that a unigram model gives a user-defined piece for each byte after the first.
_USER_DEFINED_BONUS = 0.1
_SPACE_MARK = "▁"
_Piece = ModelProto.SentencePiece


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each `text` with streaming Viterbi, returning `doc_id`, `n_tokens` and `ids`.

    The ids match SentencePiece's output for BPE and unigram models. `round_trip` indicates whether
    they decode back to the text, and is false when the model's normalisation is lossy, as for a
    literal U+2581. The model is read from a local file, by default in the directory set by the
    TOKENIZER_DIR environment variable. No shuffle is required.

    Null text is treated as empty and has no ids. Invalid UTF-8 is replaced. Every input row
    produces one output row, including duplicates and rows with a null id.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer, texts = _load_tokenizer(model.value), batch["text"].fill_null("")
        ids = tokenizer.encode(texts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "round_trip": pc.equal(tokenizer.decode(ids), texts),
                "ids": ids,
            }
        )

    text_df = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_text_batches(text_df, encode_batch, "doc_id long, n_tokens long, round_trip boolean, ids array<int>")


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 bytes to U+FFFD.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _load_tokenizer(model.value).decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.selectExpr("bigint(doc_id)", "CAST(coalesce(ids, array()) AS array<int>) AS ids")
    ship_package(ids_df.sparkSession)
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return spark.sparkContext.broadcast(path.read_bytes())


class Tokenizer:
    """Encoder and decoder for one model. Uses the SentencePiece library only for normalisation."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        trainer = proto.trainer_spec
        if trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        if any(piece.type == _Piece.UNUSED for piece in proto.pieces):
            raise ValueError("models with a restricted vocabulary are not supported")
        is_bpe = trainer.model_type == TrainerSpec.BPE
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._unknown = trainer.unk_id
        self._ids, self._byte_ids, scores, surfaces = {}, {}, {}, []
        # BPE splits out user-defined pieces first and never merges them.
        self._symbols: set[str] = set()
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type in (_Piece.NORMAL, _Piece.USER_DEFINED):
                text = sys.intern(piece.piece.replace(_SPACE_MARK, " "))
                self._ids[text] = piece_id
                surfaces.append(text.encode())
                if piece.type == _Piece.NORMAL:
                    scores[text] = piece.score
                elif is_bpe:
                    self._symbols.add(text)
                else:
                    scores[text] = _USER_DEFINED_BONUS * (len(piece.piece.encode()) - 1)
            elif piece.type == _Piece.BYTE:
                surfaces.append(bytes.fromhex(piece.piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(trainer.unk_surface.encode() if piece_id == self._unknown else b"")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._has_added_space = np.array(
            [piece.piece.startswith(_SPACE_MARK) for piece in proto.pieces]
        ) & bool(proto.normalizer_spec.add_dummy_prefix)
        self._lattice = Lattice(scores, is_bpe)
        # All lattice paths converge at word and line boundaries, unless a piece spans one.
        line_end = "\n" if self._byte_ids and not any("\n" in text for text in scores) else ""
        spans_words = any(" " in text.lstrip(" ") for text in scores)
        self._words = re.compile("(?s).+" if spans_words else f" *[^ {line_end}]+| +|\n+").findall
        longest_first = sorted(self._symbols, key=len, reverse=True)
        self._split_at_symbols = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split
        self._remembered = BoundedCache(self._encode_stretch, WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = []
        for text in texts.to_pylist():
            chunks = self._stretches(self._normalize(text).replace(_SPACE_MARK, " "))
            packed.append(b"".join(map(self._remembered.__getitem__, chunks)))
        offsets = sizes_to_offsets(np.array([len(ids) // 4 for ids in packed], np.int64))
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _stretches(self, text: str) -> list[str]:
        """Pre-tokenize text into chunks whose boundaries no piece can cross."""
        first, *rest = self._split_at_symbols(text) if self._symbols else [text]
        chunks = self._words(first)
        for symbol, following_text in zip(rest[::2], rest[1::2]):
            chunks += symbol, *self._words(following_text)
        return chunks

    def _encode_stretch(self, text: str) -> bytes:
        ids, vocab = array("i"), self._ids
        for piece in [text] if text in self._symbols else self._lattice.segment(text):
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids.extend(map(self._byte_ids.get, piece.encode()))
            elif not ids or ids[-1] != self._unknown:
                ids.append(self._unknown)
        return ids.tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where((flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown)
        sizes = pc.list_value_length(ids).to_numpy()
        offsets = sizes_to_offsets(sizes)
        surfaces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self._surfaces.take(flat_ids))
        prefix_lengths = np.zeros(len(ids), int)
        prefix_lengths[sizes > 0] = self._has_added_space[flat_ids[offsets[:-1][sizes > 0]]]
        joined = pc.binary_join(surfaces, b"").to_pylist()
        texts = [text[skip:].decode(errors="replace") for text, skip in zip(joined, prefix_lengths)]
        return pa.array(texts, pa.string())


@lru_cache(1)
def _load_tokenizer(model: bytes) -> Tokenizer:
    return Tokenizer(model)
