"""Passages that occur more than once, found by content-defined chunks.

A gear rolling hash over the last bytes decides where chunks begin, so equal
passages are cut alike wherever they stand and whatever was inserted before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from riskframe.session import cut_lineage

# The hash covers 32 bytes; one position in 2**BOUNDARY_BITS is a boundary on average.
DOUBLINGS = 5
BOUNDARY_BITS = 5
GEAR = np.random.RandomState(7).randint(0, 1 << 32, 256, np.uint64).astype(np.uint32)
BLOCK_ROWS = 200_000


def boundaries(raw: bytes) -> np.ndarray:
    """Offsets at which chunks begin or end, without the ends of the text.

    The gear hash adds a random number per byte and shifts once per step. It is computed for all positions
    at once by doubling the stretch that it covers.
    """
    rolling = GEAR[np.frombuffer(raw, np.uint8)]
    for i in range(DOUBLINGS):
        width = 1 << i
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    full = (1 << DOUBLINGS) - 1
    return np.flatnonzero(rolling[full:] >> np.uint32(32 - BOUNDARY_BITS) == 0) + full + 1


def chunks(raw: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Start, end and digest of the chunks: from every boundary to the first one at least ``min_bytes`` further on."""
    cuts = boundaries(raw)
    after = np.searchsorted(cuts, cuts + min_bytes)
    starts, ends = cuts[after < len(cuts)], cuts[after[after < len(cuts)]]
    return starts, ends, [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]


def all_chunks(docs: DataFrame, min_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``end`` (byte offsets) and ``digest`` of every chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                starts, ends, digests = chunks((text or "").encode("utf-8", "surrogatepass"), min_bytes)
                if len(starts):
                    found.append((np.full(len(starts), doc_id), starts, ends, np.array(digests, np.uint64).view(np.int64)))
                    rows += len(starts)
                if rows >= BLOCK_ROWS:
                    yield table(found)
                    found, rows = [], 0
            if found:
                yield table(found)

    def table(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("doc_id", "start", "end", "digest"), map(np.concatenate, zip(*found)))))

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, start int, end int, digest long")


def repeated_passages(docs: DataFrame, min_bytes: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage that also stands elsewhere: ``doc_id``, ``start``, ``end``, ``first_id`` and ``kept``.

    Offsets are in bytes of the UTF-8 text. Chunks of at least ``min_bytes`` are
    equal when their digests are; those that overlap or touch form one passage. The
    passage starts and ends up to a few dozen bytes inside the repeated text, at the next
    boundary. ``first_id`` is the smallest id that has a chunk of it; its passages are
    ``kept``, as is the first of several in one document.

    Documents without repeated passages have no row. Null texts count as empty,
    rows without an id are ignored, and a row that repeats another one, id
    included, adds nothing. Ids are whole numbers. An empty table gives an empty result.
    """
    found = cut_lineage(all_chunks(docs, min_bytes, id_col, text_col))
    place = F.struct("doc_id", "start")
    groups = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = cut_lineage(groups.where("first != last").select("digest", "first"))

    # Passages lie in one document each, so that the order within a document is all that is sorted.
    in_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    again = found.join(repeated, "digest").select("doc_id", "start", "end", "first")
    parted = again.withColumn("opens", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
    numbered = parted.withColumn("passage", F.sum("opens").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"))
        .select(
            "doc_id",
            "start",
            "end",
            F.col("first.doc_id").alias("first_id"),
            (F.struct("doc_id", "start") == F.struct("first.doc_id", "first.start")).alias("kept"),
        )
    )
