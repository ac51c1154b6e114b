"""Align the tokens of two tokenizers over the same bytes.

Both tokenizers cut a text at ascending byte offsets.  Merging the two lists of
offsets shows which tokens overlap, and where both end the text falls into
groups.  The merge is cut into pieces of equal work: a binary search along a
diagonal of the merge grid finds where each piece starts in both lists, so all
pieces run side by side, however the tokens are spread over documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, strings
from basketmart.llm.token_files import plain_encoder
from basketmart.llm.word_cache import byte_names
from basketmart.session import fresh_folder

BATCH_CHARS = 500_000
# Words kept by each of the two encoders of a worker.
CACHED_WORDS = 250_000
PIECE = 64
# A group of more links than this is reduced to its distinct ids before they are paired.
LARGE_GROUP = 4096
BROADCAST_PAIRS = 200_000

_SPACE = "▁"
_WORDS = re.compile(r" *[^ ]+(?: +\Z)?| +")
_INNER_SPACE = re.compile(f"[^{_SPACE}]{_SPACE}")
_UNFIT = np.uint32(0xFFFFFFFF)


def piece_starts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every piece of ``PIECE`` merge steps starts in both ascending lists; equal ends take A first."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), PIECE)
    low, high = np.maximum(0, diagonals - len(b_ends)), np.minimum(diagonals, len(a_ends))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        taken = a_ends[middle] <= b_ends[diagonals[open_] - middle - 1]
        low[open_] = np.where(taken, middle + 1, low[open_])
        high[open_] = np.where(taken, high[open_], middle)
    return low, diagonals - low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every overlapping pair of tokens in order, and whether both tokens end together.

    Both lists hold the ascending end offsets of tokens that cover the same bytes.
    """
    last = np.iinfo(np.int64).max
    a, b = np.append(a_ends, last), np.append(b_ends, last)
    at_a, at_b = piece_starts(a_ends, b_ends)
    shape = (len(at_a), PIECE)
    pair_a, pair_b = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    together, real = np.zeros(shape, bool), np.zeros(shape, bool)
    for step in range(PIECE):
        end_a, end_b = a[at_a], b[at_b]
        take_a = end_a <= end_b
        pair_a[:, step], pair_b[:, step] = at_a, at_b
        together[:, step] = end_a == end_b
        # A's token may have ended here one step before, perhaps in the piece before: then nothing is left to overlap.
        real[:, step] = take_a | (at_a == 0) | (a[at_a - 1] != end_b)
        real[:, step] &= np.minimum(end_a, end_b) < last
        at_a, at_b = np.minimum(at_a + take_a, len(a_ends)), np.minimum(at_b + ~take_a, len(b_ends))
    return pair_a[real], pair_b[real], together[real]


class PieceEncoder:
    """Ids of a sentencepiece BPE model, with each distinct word encoded once per worker.

    No piece goes on after a space that follows another character, so a text can be cut there.
    A word whose pieces do not give back its bytes gets the id ``_UNFIT``.
    """

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(len(self._model))]
        if any(map(_INNER_SPACE.search, pieces)):
            raise ValueError("the model has pieces that go on over a space, so words cannot be encoded alone")
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        text = " " + text
        words = _WORDS.findall(text) if "  " in text or text[-1] == " " else [" " + word for word in text[1:].split(" ")]
        new = list(set(words).difference(self._known))
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list(set(words))
        for word, ids in zip(new, self._model.encode([word[1:] for word in new], num_threads=1)):
            fits = b"".join(map(self.tokens.__getitem__, ids)) == word.encode()
            self._known[word] = array("I", ids if fits else [int(_UNFIT)]).tobytes()
        return b"".join(map(self._known.__getitem__, words))


class Aligner:
    """Groups and links between the tokens of two tokenizers, for a batch of texts."""

    def __init__(self, definition: str, model: bytes):
        self._encode_a, self._encode_b = plain_encoder(definition, CACHED_WORDS), PieceEncoder(model)
        byte_of = {name: byte for byte, name in enumerate(byte_names())}
        vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
        self._bytes_a = np.zeros(1 + max(vocabulary.values()), np.int64)
        for token, number in vocabulary.items():
            self._bytes_a[number] = len(token) if all(c in byte_of for c in token) else len(token.encode())
        self._bytes_b = np.array([len(token) for token in self._encode_b.tokens])
        sizes = len(self._bytes_a), len(self._bytes_b)
        # Every id as text, first with the comma inside a group, then with what follows a group's last id.
        self._names = np.array([f"{i}{mark}" for size, last in zip(sizes, "|;") for mark in ("," + last) for i in range(size)], dtype=object)

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers over all texts and the text of each; none where the bytes differ."""
        found = []
        for encode in (lambda text: self._encode_a(" " + text), self._encode_b):
            ids = [encode(text) if text else b"" for text in texts]
            found += [np.frombuffer(b"".join(ids), "<u4").astype(np.int64), np.repeat(np.arange(len(ids)), [len(i) // 4 for i in ids])]
        a, text_a, b, text_b = found
        unfit = np.zeros(len(texts), bool)
        unfit[text_b[b == _UNFIT]] = True
        a, text_a, b, text_b = a[~unfit[text_a]], text_a[~unfit[text_a]], b[~unfit[text_b]], text_b[~unfit[text_b]]
        bytes_a = np.bincount(text_a, self._bytes_a[a], len(texts))
        unfit = bytes_a != np.bincount(text_b, self._bytes_b[b], len(texts))
        return a[~unfit[text_a]], text_a[~unfit[text_a]], b[~unfit[text_b]], text_b[~unfit[text_b]]

    def __call__(self, texts: list[str]) -> list[pa.Array | np.ndarray | list]:
        """Per text: tokens of A and of B, groups, links, the groups as text, linked id pairs and the links of each."""
        a, text_a, b, text_b = self._tokens(texts)
        pair_a, pair_b, together = overlaps(np.cumsum(self._bytes_a[a]), np.cumsum(self._bytes_b[b]))
        last_a, last_b = pair_a[together], pair_b[together]
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text, links = text_a[last_a], size_a * size_b
        n_a, n_b, n_groups = (np.bincount(t, minlength=len(texts)) for t in (text_a, text_b, text))
        n_links = np.bincount(text, links, len(texts)).astype(np.int64)
        groups = self._written(a, b, last_a, last_b, size_a, size_b, n_a + n_b)
        keys, times = self._linked(a, b, last_a + 1 - size_a, last_b + 1 - size_b, size_a, size_b, text)
        owner, pair = np.divmod(keys, len(self._bytes_a) * len(self._bytes_b))
        starts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        one, other = np.divmod(pair, len(self._bytes_b))
        lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(values)) for values in (one << 32 | other, times)]
        return [n_a, n_b, n_groups, n_links, groups, *lists]

    def _written(self, a, b, last_a, last_b, size_a, size_b, tokens) -> list[str]:
        """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        ends_a[last_a], ends_b[last_b] = True, True
        written = np.empty(len(a) + len(b), np.int64)
        # A group's B tokens follow its A tokens.
        written[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = a + ends_a * len(self._bytes_a)
        written[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = 2 * len(self._bytes_a) + b + ends_b * len(self._bytes_b)
        names = self._names[written].tolist()
        stops = np.cumsum(tokens)
        return ["".join(names[start:stop])[:-1] for start, stop in zip((stops - tokens).tolist(), stops.tolist())]

    def _linked(self, a, b, first_a, first_b, size_a, size_b, text) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked id pairs of every text, as one ascending number each, and how many links each has."""
        width_a, width_b = len(self._bytes_a), len(self._bytes_b)
        links = size_a * size_b
        small = np.flatnonzero(links <= LARGE_GROUP)
        group = np.repeat(small, links[small])
        place = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        place_a, place_b = np.divmod(place, size_b[group])
        ids = a[first_a[group] + place_a] * width_b + b[first_b[group] + place_b]
        keys, times = np.unique(text[group] * (width_a * width_b) + ids, return_counts=True)
        large = np.flatnonzero(links > LARGE_GROUP)
        if large.size:
            parts = [(keys, times)]
            for g in large.tolist():
                ids_a, times_a = np.unique(a[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
                ids_b, times_b = np.unique(b[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
                ids = np.add.outer(ids_a * width_b, ids_b).reshape(-1)
                parts.append((text[g] * (width_a * width_b) + ids, np.multiply.outer(times_a, times_b).reshape(-1)))
            keys, times = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(keys, kind="stable")
            keys, starts = np.unique(keys[order], return_index=True)
            times = np.add.reduceat(times[order], starts)
        return keys, times


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tokens of both tokenizers for every text, put into groups that cover the same bytes.

    ``definition`` is a byte-level BPE in the ``tokenizers`` JSON format (A) and
    ``model`` a sentencepiece BPE model that puts a space before each text (B);
    A reads the text with that space too.  One row per row of ``docs``: ``doc_id``,

    - ``n_a, n_b, n_groups``: tokens and groups,
    - ``n_links``: pairs of an A and a B token of one group,
    - ``groups``: the ids as text, ``a1,a2|b1;a3|b2,b3``,
    - ``link_pairs``: each linked pair of ids once, as A's id * 2**32 + B's id,
    - ``link_counts``: how many links each of them has.

    Null and empty texts, and texts whose bytes either tokenizer changes, have
    no tokens.  Special tokens in a text are plain text.
    """
    columns = [("doc_id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string())]
    schema = pa.schema([*columns, *[(name, pa.list_(pa.int64())) for name in ("link_pairs", "link_counts")]])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            texts = strings(batch.column("text"))
            for part in slices_by_size(map(len, texts), BATCH_CHARS):
                yield arrow_batch(schema, [batch.column("doc_id")[part], *aligner(texts[part])])

    spark_type = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, link_pairs array<long>, link_counts array<long>"
    return id_and_text(docs).mapInArrow(align, spark_type)


def pair_support(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: in how many rows each id pair is linked, and whether no pair of its A id is in more."""
    counts = aligned.select(F.explode("link_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # A window holds at most one row per id of B.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("documents") == highest)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum``, the links' summed support over the corpus, and ``n_best``, the links that have their A id's highest.

    ``aligned`` comes from ``align_tokens`` and is stored first, as it is read several times.  A pair's support is the
    number of rows in which it is linked.  The most frequent pairs, at most ``BROADCAST_PAIRS``, are
    broadcast; only the links of the others are shuffled, so no frequent pair fills one task.
    """
    spark = aligned.sparkSession
    folder = fresh_folder(spark, "aligned-tokens")
    aligned.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    pair_support(rows).write.parquet(f"{folder}/pairs")
    support = spark.read.parquet(f"{folder}/pairs")

    size = F.floor(F.log2("documents")).alias("size")
    room, least = BROADCAST_PAIRS, 1
    for row in support.groupBy(size).count().orderBy(F.desc("size")).collect():
        room -= row["count"]
        if room < 0:
            least = 2 ** (row["size"] + 1)
            break
    frequent, rare = F.broadcast(support.where(F.col("documents") >= least)), support.where(F.col("documents") < least)

    links = rows.select("row_key", F.inline(F.arrays_zip("link_pairs", "link_counts")).alias("pair", "links"))

    def summed(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("links")).otherwise(0))
        return found.groupBy("row_key").agg(best.alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))

    near = summed(links.join(frequent, "pair"))
    far = summed(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    totals = near.unionAll(far).groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = rows.drop("link_pairs", "link_counts").join(totals, "row_key", "left").drop("row_key")
    return found.fillna(0, ["n_best", "count_sum"])
