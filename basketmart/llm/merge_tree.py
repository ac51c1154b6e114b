"""Byte-level BPE with a segment tree over the ranks of adjacent pairs.

Each leaf of the tree holds the merge rank of one pair of neighbours, and each
inner node the smallest rank below it.  The root therefore names the leftmost
pair of the lowest rank.  Merging it changes three leaves and the nodes above
them, so a word of n bytes takes on the order of n log n steps, however long it is.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, strings
from basketmart.llm.word_cache import CachedEncoder, byte_names, special_tokens, with_special_tokens

BATCH_CHARS = 4_000_000
_NEVER = 1 << 62


class PairMerger:
    """Applies a ranked list of merges to a list of token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """``merges`` are (left id, right id, joined id) in the order of their ranks."""
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (left, right, _) in enumerate(merges):
            self._rank.setdefault((left, right), rank)
        self._joined = [joined for _, _, joined in merges]

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the leftmost pair of the lowest rank until no pair can be merged."""
        if len(ids) < 2:
            return ids
        ids, end, rank_of = list(ids), len(ids), self._rank.get
        # Leaf i, at tree[end + i], is the pair of symbol i and its right neighbour.
        # A key is rank * end + i, so the smallest is also the leftmost of its rank.
        tree = [_NEVER] * (2 * end)
        for leaf, pair in enumerate(zip(ids, ids[1:])):
            rank = rank_of(pair)
            if rank is not None:
                tree[end + leaf] = rank * end + leaf
        for node in range(end - 1, 0, -1):
            one, other = tree[2 * node], tree[2 * node + 1]
            tree[node] = one if one < other else other
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))

        while tree[1] < _NEVER:
            rank, left = divmod(tree[1], end)
            gone = after[left]
            right = after[left] = after[gone]
            ids[left], ids[gone] = self._joined[rank], -1
            changed = [(gone, _NEVER), (left, _NEVER)]
            if right < end:
                before[right] = left
                rank = rank_of((ids[left], ids[right]))
                if rank is not None:
                    changed[1] = left, rank * end + left
            previous = before[left]
            if previous >= 0:
                rank = rank_of((ids[previous], ids[left]))
                changed.append((previous, _NEVER if rank is None else rank * end + previous))
            for leaf, key in changed:
                node = end + leaf
                while node and tree[node] != key:
                    tree[node] = key
                    sibling = tree[node ^ 1]
                    if sibling < key:
                        key = sibling
                    node >>= 1
        return [token for token in ids if token >= 0]


class ByteLevelCodec:
    """Text to token ids and back, by a byte-level BPE definition in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        vocabulary, special = described["model"]["vocab"], special_tokens(described)
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in described["model"]["merges"]]
        self._merger = PairMerger([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        names = byte_names()
        self._byte_ids = [vocabulary[name] for name in names]
        byte_of = {name: byte for byte, name in enumerate(names)}
        self._tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, number in [*vocabulary.items(), *special.items()]:
            known = all(name in byte_of for name in token)
            self._tokens[number] = bytes(byte_of[name] for name in token) if known else token.encode()
        self.encode = with_special_tokens(CachedEncoder(self._encode_parts), special)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        first = self._byte_ids
        return [array("I", self._merger.merge([first[byte] for byte in part.encode()])).tobytes() for part in parts]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids, special tokens included."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self._tokens.__getitem__, tokens)).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> ByteLevelCodec:
    return ByteLevelCodec(definition)


def encode_by_merges(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row: the text's ids, and the text that they give back.

    ``token_ids`` are little-endian unsigned 32-bit integers.  A null or empty
    text has no ids and decodes to an empty text.  A special token's string in
    a text becomes its id.  Every row of ``docs`` gives one row, repeated or
    not, and other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in slices_by_size(map(len, texts), BATCH_CHARS):
                ids = [codec.encode(text) for text in texts[part]]
                yield arrow_batch(schema, [batch.column("doc_id")[part], ids, [codec.decode(i) for i in ids]])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, token_ids binary, decoded string")
