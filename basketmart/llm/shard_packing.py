"""Deal documents into shards that are balanced in bytes, words (or tokens) and rows at once.

Documents with equal texts form a group and stay together.  Groups are hashed
into a bounded number of cells, and the driver packs only the cells' totals:
largest first, each into the shard whose remaining capacity has the highest dot
product with the cell's sizes.  A heavy group has a cell of its own.  Only one that
is larger than a shard is split, by ``doc_id``, so a text that fills a third of the
corpus cannot unbalance the shards or end in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.session import ensure_checkpoint_dir

ROW_OVERHEAD = 16


def pack_cells(cells: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every cell; ``cells`` holds one row of sizes per cell."""
    totals = np.maximum(cells.sum(axis=0), 1)
    loads = cells / totals * shards
    left = np.ones((shards, cells.shape[1]))
    placed = np.zeros(len(cells), dtype=np.int64)
    for cell in np.argsort(-loads.max(axis=1), kind="stable"):
        placed[cell] = best = int(np.argmax(left @ loads[cell]))
        left[best] -= loads[cell]
    return placed


def pack_documents(docs: DataFrame, shards: int = 40, cells_per_shard: int = 256, tokens: str | None = None) -> DataFrame:
    """``doc_id, size, words, text_crc32, shard, slot`` for every row of ``docs``.

    ``tokens`` names a column of token counts, which then take the place of the
    words in the result and the balance; scripts without spaces need them.
    ``size`` is the text's UTF-8 length plus 16.  ``slot`` numbers a shard's
    rows from 0 without gaps.  A null text counts as empty; repeated rows get a
    slot each; an empty table gives an empty result.  At most ``shards *
    cells_per_shard`` cells, plus the pieces of heavy groups, reach the driver.
    """
    spark = docs.sparkSession
    length = "tokens" if tokens else "words"
    measures = ["size", length, "rows"]
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        (F.coalesce(F.col(tokens), F.lit(0)) if tokens else F.regexp_count(text, F.lit(r"\S+"))).cast("long").alias(length),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_group"),
    ).checkpoint()

    cells = shards * cells_per_shard
    sums = [F.sum("size").alias("size"), F.sum(length).alias(length), F.count("*").alias("rows")]
    totals = rows.agg(*sums).first()
    # A cell's fair share of each measure.  A group larger than a shard is cut into pieces of about that share.
    shares = {name: max(1.0, (totals[name] or 0) / cells) for name in measures}
    weight = F.greatest(*(F.col(name) / F.lit(shares[name]) for name in measures))
    heavy = (
        rows.groupBy("text_group")
        .agg(*sums)
        .where((F.col("rows") > 1) & (weight > cells_per_shard / 4))
        .select("text_group", F.when(weight > cells_per_shard, F.ceil(weight)).otherwise(1).cast("long").alias("pieces"))
    )
    # Heavy groups hold over a quarter of a shard in some measure, so there are at most 12 per shard.
    rows = rows.join(F.broadcast(heavy), "text_group", "left").withColumn(
        "piece", F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64("doc_id", "text_group"), "pieces"))
    )
    rows = rows.withColumn(
        "cell", F.when(F.col("piece").isNull(), F.pmod("text_group", F.lit(cells))).otherwise(F.col("text_group"))
    )

    packed = rows.groupBy("cell", "piece").agg(*sums).toPandas().sort_values(["cell", "piece"])
    packed["shard"] = pack_cells(packed[measures].to_numpy(dtype=float), shards)
    packed["first_slot"] = packed.groupby("shard")["rows"].cumsum() - packed["rows"]
    placement = [
        (int(c), -1 if p != p else int(p), int(s), int(f))
        for c, p, s, f in packed[["cell", "piece", "shard", "first_slot"]].itertuples(index=False)
    ]
    placed = spark.createDataFrame(placement, "cell long, piece long, shard int, first_slot long")
    in_cell = Window.partitionBy("cell", "piece").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("piece", F.coalesce("piece", F.lit(-1)))
        .withColumn("at", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(placed), ["cell", "piece"])
        .select("doc_id", "size", length, "text_crc32", "shard", (F.col("first_slot") + F.col("at")).alias("slot"))
    )
