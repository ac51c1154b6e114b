"""Cut passages that an earlier document already holds, by relative Lempel-Ziv parsing.

A window of 50 words is a duplicate if it also starts in a document with a smaller
``doc_id``.  Comparing every document with every other one would never end, so
texts meet by content.  Each window has an anchor, the 10-word sequence in it
with the smallest hash, and equal windows have equal anchors.  The windows
around one anchor form a passage.

* Anchors found in one document only are done.
* If all passages around an anchor are equal, the first document keeps its copy.
* Different passages around an anchor are gathered in reference blocks.  Each
  block is indexed, and its passages are factored against it greedily; factors
  of 50 words or more are duplicates.  A window that crosses the boundary of two
  factors is looked up by itself.
* Around an anchor that very many different passages share, each window is
  grouped by its own hash instead, which no frequent anchor can overload.
* Only the first of a document's equal passages is compared; what is found in it
  is then cut from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.llm.common import arrow_batch, id_and_text, slices_by_size, utf8
from basketmart.llm.shingles import ngram_hashes, range_hashes, word_hashes
from basketmart.llm.suffixes import FmIndex
from basketmart.session import ensure_checkpoint_dir

WINDOW = 50
ANCHOR = 10
BLOCK_WORDS = 250_000
FREQUENT = 2_000
BATCH_BYTES = 8 << 20


def passages_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of every passage, in order."""
    hashes = ngram_hashes(words, ANCHOR)
    span = WINDOW - ANCHOR + 1
    if len(hashes) < span:
        return hashes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Place of the leftmost smallest hash in each window, over widths that double.
    best, width = np.arange(len(hashes)), 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        width += step
    first = np.flatnonzero(np.diff(best, prepend=-1))
    return hashes[best[first]], first, np.diff(first, append=len(best))


def earlier_windows(passages: list[np.ndarray], owners: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per passage the stretches that windows found in passages of smaller owners cover.

    ``passages`` are word numbers from 2 on, sorted by owner.
    """
    text = np.concatenate([part for p in passages for part in (p, [1])]).astype(np.int64)
    index = FmIndex(text, sample=1)
    starts = np.cumsum([0, *(len(p) + 1 for p in passages)])
    # A match counts if its first occurrence lies before the owner's first passage.
    own = starts[np.searchsorted(owners, owners)]
    lowest = [index.locate(np.arange(index.size))]
    while 2 << (len(lowest) - 1) <= index.size:
        half = 1 << (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))

    def earlier(low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        found = low < high
        level = np.frexp(np.maximum(1, high - low).astype(float))[1] - 1
        for k in np.unique(level[found]).tolist():
            at = np.flatnonzero(found & (level == k))
            found[at] = np.minimum(lowest[k][low[at]], lowest[k][high[at] - (1 << k)]) < limit[at]
        return found

    # Factor all passages side by side, from their last word to their first.
    at, end = starts[1:] - 1, starts[1:] - 1
    low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size)
    factors: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active = np.flatnonzero(at > starts[:-1])
    at, end = at.copy(), end.copy()
    while len(active):
        new_low, new_high = index.extend(text[at[active] - 1], low[active], high[active])
        longer = earlier(new_low, new_high, own[active])
        grown, closed = active[longer], active[~longer]
        low[grown], high[grown] = new_low[longer], new_high[longer]
        at[grown] -= 1
        at[closed] -= at[closed] == end[closed]  # a word no earlier document has is a factor of its own
        done = np.concatenate([closed, grown[at[grown] == starts[grown]]])
        factors.append((done, at[done], end[done]))
        end[done], low[done], high[done] = at[done], 0, index.size
        active = active[at[active] > starts[active]]

    number, first, last = (np.concatenate(part) for part in zip(*factors)) if factors else (np.zeros(0, np.int64),) * 3
    order = np.argsort(first)
    number, first, last = number[order], first[order], last[order]
    long = last - first >= WINDOW
    spans = [(number[long], first[long], last[long])]
    pairs = np.flatnonzero((number[1:] == number[:-1]) & (last[1:] - first[:-1] >= WINDOW))
    begin = np.maximum(first[pairs], last[pairs] - WINDOW + 1)
    count = np.minimum(last[pairs] - 1, last[pairs + 1] - WINDOW) - begin + 1
    crossing = np.repeat(begin, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = np.repeat(number[pairs], count)
    if len(crossing):
        hit = earlier(*index.search(text[crossing[:, None] + np.arange(WINDOW)]), own[owner])
        spans.append((owner[hit], crossing[hit], crossing[hit] + WINDOW))
    found: list[list[tuple[int, int]]] = [[] for _ in passages]
    for which, a, b in spans:
        for p, x, y in zip(which.tolist(), (a - starts[which]).tolist(), (b - starts[which]).tolist()):
            found[p].append((x, y))
    return found


PASSAGES = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "content", "doc_id", "first", "windows", "shift")]
)


def _shifts(anchors: np.ndarray, content: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How far each passage lies behind the first equal one of its document; 0 for that one."""
    order = np.lexsort((content, anchors))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(anchors[order]) != 0) | (np.diff(content[order]) != 0)
    shifts = np.zeros(len(order), dtype=np.int64)
    shifts[order] = first[order] - first[order[np.flatnonzero(new)[np.cumsum(new) - 1]]]
    return shifts


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column("text"))
        for part in slices_by_size(map(len, texts), BATCH_BYTES):
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in PASSAGES]
            for doc_id, text in zip(batch.column("doc_id")[part].to_pylist(), texts[part]):
                words = word_hashes(text)
                anchors, first, windows = passages_of(words)
                content = range_hashes(words, first, first + windows + WINDOW - 1) if len(first) else anchors
                shifts = _shifts(anchors, content, first)
                row = (anchors.view(np.int64), content.view(np.int64), np.full(len(first), doc_id), first, windows, shifts)
                for column, values in zip(columns, row):
                    column.append(values)
            yield arrow_batch(PASSAGES, map(np.concatenate, columns))


WORDS = pa.schema([(name, pa.int64()) for name in ("anchor", "doc_id", "passage", "first", "window")] + [("words", pa.binary())])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted passage; for frequent anchors one row per window, with its hash alone."""
    for batch in batches:
        rows = zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("wanted").to_pylist())
        for doc_id, text, wanted in rows:
            words = word_hashes(text)
            out = []
            for passage in wanted:
                first, windows = passage["first"], passage["windows"]
                if passage["frequent"]:
                    starts = first + np.arange(windows)
                    hashes = range_hashes(words, starts, starts + WINDOW).view(np.int64)
                    out += [(None, doc_id, first, s, h, None) for s, h in zip(starts.tolist(), hashes.tolist())]
                else:
                    found = words[first : first + windows + WINDOW - 1].tobytes()
                    out.append((passage["anchor"], doc_id, first, first, None, found))
            yield arrow_batch(WORDS, zip(*out))


def _factor_block(passages: pd.DataFrame) -> pd.DataFrame:
    passages = passages.sort_values(["doc_id", "first"])
    words = [np.frombuffer(w, dtype=np.uint64) for w in passages["words"]]
    numbers = np.unique(np.concatenate(words), return_inverse=True)[1] + 2
    cuts = np.cumsum([len(w) for w in words])[:-1]
    found = earlier_windows(np.split(numbers, cuts), passages["doc_id"].to_numpy())
    rows = [
        (doc_id, first, first + a, first + b)
        for doc_id, first, spans in zip(passages["doc_id"], passages["first"], found)
        for a, b in spans
    ]
    return pd.DataFrame(rows, columns=["doc_id", "passage", "first", "end"]).astype("int64")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, first, end``: word stretches of 50 or more that only repeat earlier documents."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = id_and_text(docs).where("doc_id IS NOT NULL")
    passages = docs.mapInArrow(_find_passages, "anchor long, content long, doc_id long, first long, windows long, shift long")
    shared = (
        passages.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.min("content").alias("one"),
            F.max("content").alias("other"),
        )
        .where("first_doc < last_doc")
        .select("anchor", "first_doc", (F.col("one") != F.col("other")).alias("differ"))
        # Stored, so that the join below shuffles both sides anew and can split a frequent anchor.
        .checkpoint()
    )
    passages = passages.join(shared, "anchor").checkpoint()

    # Equal passages: every document but the first repeats them whole.
    owners = passages.where("differ AND shift = 0").groupBy("anchor", "content").agg(
        F.min("doc_id").alias("owner"), F.min_by("first", "doc_id").alias("first"), F.first("windows").alias("windows")
    ).checkpoint()
    first_doc = F.when(F.col("differ"), F.col("owner")).otherwise(F.col("first_doc"))
    copies = (
        passages.join(owners.select("anchor", "content", "owner"), ["anchor", "content"], "left")
        .where(F.col("doc_id") > first_doc)
        .select("doc_id", "first", (F.col("first") + F.col("windows") + WINDOW - 1).alias("end"))
    )

    # Different passages around one anchor: read the words of each one's first occurrence.
    # The few frequent anchors are stored, so that the join shuffles both sides anew and can split them.
    frequent = owners.groupBy("anchor").agg((F.count("*") > FREQUENT).alias("frequent")).where("frequent").checkpoint()
    wanted = (
        owners.join(frequent, "anchor", "left")
        .groupBy(F.col("owner").alias("doc_id"))
        .agg(F.collect_list(F.struct("anchor", "first", "windows", F.coalesce("frequent", F.lit(False)).alias("frequent"))).alias("wanted"))
    )
    words = (
        docs.join(wanted, "doc_id")
        .mapInArrow(_read_words, "anchor long, doc_id long, passage long, first long, window long, words binary")
        .checkpoint()
    )
    gathered = words.where("words IS NOT NULL")
    blocks = (gathered.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // (8 * BLOCK_WORDS) + 1
    factored = gathered.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")).applyInPandas(
        _factor_block, "doc_id long, passage long, first long, end long"
    )
    single = words.where("words IS NULL").select("window", "doc_id", "passage", "first")
    first_with = single.groupBy("window").agg(F.min("doc_id").alias("owner"))
    windows = single.join(first_with, "window").where("doc_id > owner")
    windows = windows.select("doc_id", "passage", "first", (F.col("first") + WINDOW).alias("end"))

    # What is found in a passage also holds wherever its document repeats the passage.
    again = (
        passages.where("differ AND shift > 0")
        .groupBy("doc_id", (F.col("first") - F.col("shift")).alias("passage"))
        .agg(F.collect_list("shift").alias("shifts"))
    )
    shifts = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("shifts", F.array().cast("array<long>")))
    own = (
        factored.unionAll(windows)
        .join(again, ["doc_id", "passage"], "left")
        .select("doc_id", "first", "end", F.explode(shifts).alias("shift"))
        .select("doc_id", (F.col("first") + F.col("shift")).alias("first"), (F.col("end") + F.col("shift")).alias("end"))
    )
    return copies.unionAll(own)


KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = utf8(batch.column("text")), batch.column("spans").to_pylist()
        for part in slices_by_size(map(len, texts), BATCH_BYTES):
            counts, removed, kept = [], [], []
            for text, repeated in zip(texts[part], spans[part]):
                words = text.split()
                left, done = [], 0
                for span in sorted(repeated or [], key=lambda s: s["first"]):
                    left += words[done : span["first"]]
                    done = max(done, span["end"])
                left += words[done:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield arrow_batch(KEPT, [batch.column("doc_id")[part], counts, removed, kept])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document without the passages it repeats.

    A word goes if a window of 50 consecutive words covers it that also starts in
    a document with a smaller ``doc_id``; all windows are judged on the input.
    ``text`` holds the words left, joined by single spaces, as UTF-8.  Words are
    separated by ASCII white space.  Null texts have no words.  Rows without
    a ``doc_id`` have no place in the order and are left out; ``doc_id`` must be unique.
    """
    # A document's spans overlap; keep the longest for each start before they are gathered.
    spans = repeated_spans(docs).groupBy("doc_id", "first").agg(F.max("end").alias("end"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    found = id_and_text(docs).where("doc_id IS NOT NULL").join(spans, "doc_id", "left")
    return found.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text binary")
