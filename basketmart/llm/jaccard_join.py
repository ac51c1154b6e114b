"""Near-duplicate texts: a MinHash-banded similarity join on word n-grams.

Texts with equal n-gram sets collapse first.  Each distinct set gets a MinHash
signature, cut into bands; sets that agree in a band are candidates.  Instead of
listing the pairs of a band's bucket, every member is linked to the bucket's
smallest id, and the connected groups that result are compared on their full
n-gram sets.  Inside a group all pairs are counted as products of 0/1 matrices
and never become rows; a large group is cut into chunks, and each pair of chunks
is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, utf8
from basketmart.llm.components import connected_components
from basketmart.llm.shingles import mix, shingle_set
from basketmart.session import ensure_checkpoint_dir

# Limits of a chunk; memory grows with its n-grams and with the square of its texts.
CHUNK_SHINGLES = 400_000
CHUNK_TEXTS = 2_048
SIGNED_TOGETHER = 100_000
BATCH_BYTES = 8 << 20
COLUMNS = 2_048


def choose_bands(similarity: float, recall: float, hashes: int = 192) -> tuple[int, int]:
    """Bands and rows per band: the longest bands with which a pair at ``similarity`` is found at ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    raise ValueError("no banding reaches this recall")


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per non-empty set and band, from the sets' MinHash signatures."""
    seeds = mix(np.arange(2 * bands * rows, dtype=np.uint64)).astype(np.uint32).reshape(bands, rows, 2)
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    for part in slices_by_size(map(len, sets), SIGNED_TOGETHER):
        values = (np.concatenate(sets[part]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[part][:-1])])
        for band in range(bands):
            key = np.full(len(starts), band, dtype=np.uint64)
            for flip, factor in seeds[band]:
                least = np.minimum.reduceat((values ^ flip) * (factor | np.uint32(1)), starts)
                key = mix(key ^ least) + least
            keys[part, band] = key
    return keys.view(np.int64)


SKETCHES = pa.schema([("doc_id", pa.int64()), ("set_key", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sketch(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for part in slices_by_size(map(len, texts), BATCH_BYTES):
                sets = [shingle_set(text, n) for text in texts[part]]
                full = [s for s in sets if len(s)]
                found = iter(band_keys(full, bands, rows))
                whole = iter(mix(np.array([mix(s).sum(dtype=np.uint64) for s in full], np.uint64)).view(np.int64).tolist())
                keys = [next(whole) if len(s) else None for s in sets]
                buckets = [next(found) if len(s) else None for s in sets]
                yield arrow_batch(SKETCHES, [batch.column("doc_id")[part], keys, [len(s) for s in sets], buckets])

    return docs.mapInArrow(sketch, "doc_id long, set_key long, n_shingles long, bands array<long>")


def count_links(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` reach the similarity, as a matrix of booleans."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(left) + len(right), COLUMNS), dtype=np.float32)
        has[row[part], column[part] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    sizes = np.add.outer([len(s) for s in left], [len(s) for s in right])
    return common >= similarity * (sizes - common) - 1e-6


def _roots(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each member of either side reaches over links."""
    none = np.iinfo(np.int64).max
    while True:
        lower_left = np.minimum(left, np.where(linked, right, none).min(axis=1, initial=none))
        lower_right = np.minimum(right, np.where(linked.T, lower_left, none).min(axis=1, initial=none))
        if (lower_left == left).all() and (lower_right == right).all():
            return left, right
        left, right = lower_left, lower_right


def _comparer(similarity: float, n: int):
    """Compare two chunks of a group, or one with itself: links per set and the root it is connected to."""

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        sides = [members[members["chunk"] == chunk] for chunk in key[1:]]
        ids = [side["rep"].to_numpy() for side in sides]
        copies = [side["copies"].to_numpy() for side in sides]
        sets = [[shingle_set(text.encode(), n) for text in side["text"]] for side in sides]
        linked = count_links(*sets, similarity)
        if key[1] == key[2]:
            np.fill_diagonal(linked, False)
        roots = _roots(*ids, linked)
        out = [pd.DataFrame({"rep": ids[0], "links": linked @ copies[1], "root": roots[0]})]
        if key[1] != key[2]:
            out.append(pd.DataFrame({"rep": ids[1], "links": linked.T @ copies[0], "root": roots[1]}))
        return pd.concat(out)

    return compare


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is at least ``similarity``.  ``n_links`` counts a document's
    links, copies included.  ``class_id`` is the smallest ``doc_id`` that links
    lead to.  ``recall`` is the least chance that a pair right at the threshold
    shares a band; pairs in a group that other links connect are found as well.

    A text shorter than ``n`` words is compared as one n-gram.  Null and wordless
    texts have no links and are a class of their own.  Rows without a
    ``doc_id`` cannot be named in a class and are left out; ``doc_id`` must be unique.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    sketches = _sketch(docs, n, *choose_bands(similarity, recall)).checkpoint()
    sets = (
        sketches.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("rep"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        )
        .checkpoint()
    )

    buckets = sets.select("rep", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("rep").alias("least"), F.count("*").alias("size")).where("size > 1")
    # Stored, so that the join shuffles both sides anew and can split a frequent key.
    shared = shared.checkpoint()
    candidates = buckets.join(shared, "key").select(F.col("rep").alias("u"), F.col("least").alias("v"))
    groups = connected_components(candidates).select(F.col("u").alias("rep"), F.col("v").alias("group"))
    groups = groups.unionAll(groups.select(F.col("group").alias("rep"), "group").distinct())

    members = groups.join(sets.select("rep", "copies", "n_shingles"), "rep")
    chunks = F.ceil(F.greatest(F.sum("n_shingles") / CHUNK_SHINGLES, F.count("*") / CHUNK_TEXTS)).cast("int")
    members = members.join(members.groupBy("group").agg(chunks.alias("chunks")), "group")
    members = members.withColumn("chunk", F.pmod(F.xxhash64("rep"), "chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    texts = docs.withColumnRenamed("doc_id", "rep")
    compared = (
        members.join(texts, "rep")
        .select("group", "rep", "copies", "text", "chunk", other)
        .groupBy("group", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"))
        .applyInPandas(_comparer(similarity, n), "rep long, links long, root long")
        .checkpoint()
    )

    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("rep").alias("u"), F.col("root").alias("v")))
    classes = classes.select(F.col("u").alias("rep"), F.col("v").alias("class"))
    named = sets.select("set_key", "rep", "copies").join(links, "rep", "left").join(classes, "rep", "left")
    return sketches.join(named, "set_key", "left").select(
        "doc_id",
        F.coalesce("class", "rep", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )
