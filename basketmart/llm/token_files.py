"""Token ids of a corpus in a packed binary format (patched frame of reference).

A segment holds the ids of consecutive documents.  Its ids are cut into blocks
of 1,024.  Each block stores its minimum and every id's distance from it, packed
at the bit width that covers a given share of the distances; the few larger ones
follow as exceptions (position and full distance).  An index of block starts
lets a reader unpack any range of ids alone.

Segments are rows of a Parquet table, so every store that Spark can write to
holds them and a lost task is written again without leaving half a file.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmart.llm.common import arrow_batch, id_and_text, strings
from basketmart.llm.word_cache import CACHED_WORDS, CachedEncoder, byte_names

BLOCK = 1024
LANES = 32
SEGMENT_TOKENS = 1 << 20
_HEADER = struct.Struct("<4sIQ")
_MAGIC = b"PFR1"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of BLOCK values below 2**width into rows of 32-bit words."""
    lanes = values.reshape(len(values), LANES, -1)
    out = np.zeros((len(values), width, lanes.shape[2]), dtype=np.uint32)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 32)
        if width:
            out[:, word] |= lanes[:, lane] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= lanes[:, lane] >> np.uint32(32 - shift)
    return out.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = words.reshape(len(words), width, BLOCK // LANES)
    out = np.zeros((len(words), LANES, BLOCK // LANES), dtype=np.uint32)
    mask = np.uint32((1 << width) - 1)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 32)
        out[:, lane] = lanes[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, lane] |= lanes[:, word + 1] << np.uint32(32 - shift)
        out[:, lane] &= mask
    return out.reshape(len(words), BLOCK)


def encode_ids(ids: np.ndarray, covered: float = 0.98) -> bytes:
    """Pack unsigned 32-bit ids; ``covered`` is the share of a block its bit width must hold."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    blocks.reshape(-1)[: len(ids)] = ids
    if len(ids) % BLOCK:
        blocks[-1, len(ids) % BLOCK :] = ids[-1]
    lowest = blocks.min(axis=1)
    blocks -= lowest[:, None]
    at = min(BLOCK - 1, int(covered * BLOCK))
    widths = np.frexp(np.partition(blocks, at, axis=1)[:, at].astype(float))[1] if n_blocks else np.zeros(0, int)

    bodies: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        values = blocks[rows]
        outliers = values >> np.uint32(width) > 0 if width < 32 else np.zeros(values.shape, bool)
        packed = _pack(np.where(outliers, np.uint32(0), values), width)
        for row, block, words, odd in zip(rows.tolist(), values, packed, outliers):
            places = np.flatnonzero(odd)
            bodies[row] = (
                struct.pack("<IHH", lowest[row], width, len(places))
                + words.tobytes()
                + places.astype("<u2").tobytes()
                + block[places].tobytes()
            )
    starts = np.cumsum([0, *map(len, bodies)]).astype("<u8")
    return _HEADER.pack(_MAGIC, n_blocks, len(ids)) + starts.tobytes() + b"".join(bodies)


def decode_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the blocks that hold them are unpacked."""
    magic, n_blocks, n_ids = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a packed id segment")
    stop = n_ids if stop is None else min(stop, n_ids)
    first, last = start // BLOCK, -(-max(start, stop) // BLOCK)
    offsets = np.frombuffer(data, "<u8", n_blocks + 1, _HEADER.size) + np.uint64(_HEADER.size + 8 * (n_blocks + 1))
    heads = [struct.unpack_from("<IHH", data, int(offsets[b])) for b in range(first, last)]
    out = np.zeros((last - first, BLOCK), dtype=np.uint32)
    widths = np.array([width for _, width, _ in heads], dtype=int)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        words = [np.frombuffer(data, "<u4", BLOCK // 32 * width, int(offsets[first + r]) + 8) for r in rows.tolist()]
        out[rows] = _unpack(np.stack(words), width)
    for row, (lowest, width, odd) in enumerate(heads):
        if odd:
            at = int(offsets[first + row]) + 8 + BLOCK // 8 * width
            out[row, np.frombuffer(data, "<u2", odd, at)] = np.frombuffer(data, "<u4", odd, at + 2 * odd)
        out[row] += np.uint32(lowest)
    return out.reshape(-1)[start - first * BLOCK : max(start, stop) - first * BLOCK]


@lru_cache(maxsize=1)
def plain_encoder(definition: str, cached_words: int = CACHED_WORDS) -> CachedEncoder:
    """Encode with the merges of a byte-level BPE in the ``tokenizers`` JSON format; every text is plain text."""
    model = Tokenizer.from_str(definition).model
    named = str.maketrans({chr(b): name for b, name in enumerate(byte_names())})

    def encode_parts(parts: list[str]) -> list[bytes]:
        tokens = [model.tokenize(part.encode().decode("latin-1").translate(named)) for part in parts]
        return [array("I", [token.id for token in found]).tobytes() for found in tokens]

    return CachedEncoder(encode_parts, cached_words)


SEGMENTS = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("ids", pa.binary()),
    ]
)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Tokenise every text and write the ids, in ascending ``doc_id`` order, below ``folder``.

    Each document ends with ``end_id``, so a null or empty text has that id
    alone.  Special tokens in a text are plain text.  Rows without a ``doc_id`` have no place in the order and are left
    out; rows that repeat a ``doc_id`` are kept next to each other.  The
    tokenizer must be a byte-level BPE in the ``tokenizers`` JSON format.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = plain_encoder(definition)
        part, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        held: list[bytes] = []

        def segment() -> pa.RecordBatch:
            packed = encode_ids(np.frombuffer(b"".join(held), dtype="<u4"))
            return arrow_batch(SEGMENTS, [[part], [start], [doc_ids], [[len(h) // 4 for h in held]], [packed]])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), strings(batch.column("text"))):
                doc_ids.append(doc_id)
                held.append(encode(text) + end)
                size += len(held[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    start, size, doc_ids, held = start + size, 0, [], []
        if held:
            yield segment()

    (
        id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, "part int, part_start long, doc_ids array<long>, lengths array<long>, ids binary")
        .write.parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every stored document.

    ``start`` counts the ids of all documents before it.  ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    # One row per written partition, so the ordered sum below and its broadcast stay small.
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in ("first", "doc_ids", "lengths", "ids")}
                ids = decode_ids(one["ids"])
                ends = np.cumsum(one["lengths"])
                starts = ends - one["lengths"]
                token_ids = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield arrow_batch(schema, [one["doc_ids"], one["first"] + starts, token_ids])

    return (
        stored.join(F.broadcast(parts), "part")
        .select((F.col("before") + F.col("part_start")).alias("first"), "doc_ids", "lengths", "ids")
        .mapInArrow(unpack, "doc_id long, start long, token_ids binary")
    )
