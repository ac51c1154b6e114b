"""Byte-level BPE through sentencepiece, with a model written from a rank file.

A sentencepiece BPE model merges the adjacent pair whose joined piece scores
highest; a ranked byte-level vocabulary merges the pair whose joined token has
the lowest rank.  A model that holds every token under its printable byte names,
scored by its negative rank and with no normalisation, therefore gives the
same ids.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, strings
from basketmart.llm.word_cache import CachedEncoder, byte_names

BATCH_CHARS = 4_000_000
# Workers keep their words while later jobs run beside them, so they are kept to some 50 MB.
CACHED_WORDS = 250_000

_BPE_MODEL, _NORMAL, _UNKNOWN = 2, 1, 2


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _message(field: int, payload: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(payload)) + payload


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the positions in ``tokens``.

    The required unknown piece comes last, under a name no byte string maps to.
    """
    names = byte_names()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece("".join(names[b] for b in token), -rank, _NORMAL) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, _UNKNOWN))
    trainer = _number(3, _BPE_MODEL) + _number(4, len(pieces)) + _number(40, len(tokens))
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class BytePairCodec:
    """Text to token ids and back for one vocabulary; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes]):
        names = byte_names()
        self.tokens = tokens
        self.encode = CachedEncoder(self._encode_parts, CACHED_WORDS)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self._named = str.maketrans({chr(b): name for b, name in enumerate(names)})
        # Tokens that no chain of merges reaches still stand for a pre-token equal to them.
        alone = self._model.encode(["".join(names[b] for b in t) for t in tokens], num_threads=1)
        self._whole = {tokens[i]: [i] for i, ids in enumerate(alone) if ids != [i]}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        raw = [part.encode() for part in parts]
        found = self._model.encode([r.decode("latin-1").translate(self._named) for r in raw], num_threads=1)
        return [array("I", self._whole.get(r, ids)).tobytes() for r, ids in zip(raw, found)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file (base64 token, space, rank) in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> BytePairCodec:
    return BytePairCodec(list(tokens))


def encode_documents(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """``doc_id, token_ids`` for every row, and with ``decode`` the text that the ids give back.

    ``token_ids`` are little-endian unsigned 32-bit integers and ``decoded`` is
    UTF-8; both are binary.  A null or empty text has no ids.  Every row of
    ``docs`` gives one row, repeated or not, and other columns are left out.
    """
    tokens = tuple(read_ranks(ranks_path))
    fields = [("doc_id", pa.int64()), ("token_ids", pa.binary())] + [("decoded", pa.binary())] * decode
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens)
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in slices_by_size(map(len, texts), BATCH_CHARS):
                ids = [codec.encode(text) for text in texts[part]]
                columns = [batch.column("doc_id")[part], ids] + [[codec.decode(i) for i in ids]] * decode
                yield arrow_batch(schema, columns)

    spark_type = "doc_id long, token_ids binary" + ", decoded binary" * decode
    return id_and_text(docs).mapInArrow(encode, spark_type)
