"""Find benchmark passages in training text with an FM-index per shard of documents.

Every task joins the words of its documents into shards of bounded size, sorts
each shard's suffixes and keeps the Burrows-Wheeler transform in a wavelet
matrix.  All benchmark windows of a block are then searched backwards at once,
and their places are read off sampled suffix positions.  Stretches of text in
which no benchmark window can lie (a word that no benchmark item uses breaks
them) are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, utf8
from basketmart.llm.suffixes import FmIndex
from basketmart.session import ensure_checkpoint_dir, fresh_folder

WINDOW = 13
SHARD_BYTES = 16 << 20
BLOCK_BYTES = 16 << 20

# Lower-cases A-Z and turns every other ASCII character that is not part of a word into a space.
_WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


class BenchmarkWindows:
    """The windows of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        self.names = [name for name, _ in items]
        for item, (_, text) in enumerate(items):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words_of(text)]
            length = min(WINDOW, len(numbers))
            if length:
                windows = [(item, numbers[i : i + length]) for i in range(len(numbers) - length + 1)]
                by_length.setdefault(length, []).extend(windows)
        self.groups = [
            (length, np.array([item for item, _ in found]), np.array([window for _, window in found]))
            for length, found in sorted(by_length.items())
        ]
        self.shortest = min(by_length, default=0)


def _hits(texts: list[bytes], wanted: BenchmarkWindows) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Per text: its number of words, the merged hit spans and the items found."""
    counts, numbers = [], [np.zeros(0, dtype=np.int64)]
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        numbers.append(np.fromiter(map(wanted.vocabulary.get, words, repeat(1)), np.int64, len(words)))
        numbers.append(np.ones(1, dtype=np.int64))
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    shard = np.concatenate(numbers)
    starts = np.cumsum([0, *(c + 1 for c in counts)])

    # Keep the stretches of benchmark words that are long enough for a window, each with the break after it.
    breaks = np.flatnonzero(shard == 1)
    lengths = np.diff(breaks, prepend=-1) - 1
    long = lengths >= max(1, wanted.shortest)
    kept = np.zeros(len(shard) + 1, dtype=np.int64)
    np.add.at(kept, breaks[long] - lengths[long], 1)
    np.add.at(kept, breaks[long] + 1, -1)
    places = np.flatnonzero(np.cumsum(kept[:-1]))
    if not len(places) or not wanted.shortest:
        return counts, spans, items

    index = FmIndex(shard[places])
    covered = np.zeros(len(shard) + 1, dtype=np.int64)
    found = []
    for length, owner, windows in wanted.groups:
        low, high = index.search(windows)
        times = high - low
        rows = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = places[index.locate(rows)]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)
        found.append(np.stack([np.searchsorted(starts, at, side="right") - 1, np.repeat(owner, times)], axis=1))
    for doc, item in np.unique(np.concatenate(found), axis=0).tolist():
        items[doc].append(wanted.names[item])
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    for first, end in edges.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(starts, first, side="right")) - 1
        spans[doc].append({"first": first - int(starts[doc]), "end": end - int(starts[doc])})
    return counts, spans, items


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
HITS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.string()))])
HITS_TYPE = "row long, doc_id long, n_words long, spans array<struct<first: long, end: long>>, items array<string>"


def _search_block(docs: DataFrame, items: list[tuple[str, bytes]]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = BenchmarkWindows(items)
        for batch in batches:
            texts = utf8(batch.column("text"))
            for shard in slices_by_size(map(len, texts), SHARD_BYTES):
                yield arrow_batch(HITS, [batch.column("row")[shard], batch.column("doc_id")[shard], *_hits(texts[shard], wanted)])

    return docs.mapInArrow(search, HITS_TYPE)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every row of ``docs``.

    A window is 13 consecutive words of a benchmark item, or the whole of a
    shorter item.  ``spans`` are the merged stretches of document words (first,
    end) that windows cover, ``n_hit`` their total length and ``items`` the
    sorted ids of the items with a window in the document.

    Null and wordless texts have no words and no hits; benchmark rows without an
    id are ignored, and rows that share an id count as one item.  The benchmark
    reaches the tasks in blocks of bounded size.  With more than one block the
    documents are stored with a key for each row and searched once per block, and
    each block's result is stored before the next block is loaded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.where("item IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    docs = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    if blocks > 1:
        ensure_checkpoint_dir(docs.sparkSession)
        docs = docs.checkpoint()
    folder = fresh_folder(docs.sparkSession, "benchmark-hits")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [(row.item, row.text.encode()) for row in rows])
        if blocks > 1:
            found.write.parquet(f"{folder}/{block}")
    if blocks > 1:
        found = docs.sparkSession.read.parquet(*[f"{folder}/{block}" for block in range(blocks)])
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
        found = found.withColumn("spans", _merged("spans"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", length.alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items")
    )


def _merged(spans: str):
    """Join overlapping or touching spans of an array."""
    none = F.array().cast("array<struct<first: long, end: long>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def is_contaminated(one_in: int = 20):
    """Whether at least one in ``one_in`` of a document's words lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
