"""Near-duplicate documents by SimHash fingerprints and shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from riskframe.llm.components import connected_components
from riskframe.session import cut_lineage

SEED = 42
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
CHUNK = 1 << 16
# Groups of more fingerprints than this are linked through midpoints, not in pairs.
DENSE_GROUP = 1000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 majority votes of the shingles' XXH64 values; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1)[shingle_words - 1 :].tolist() or [len(joined)]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(stops), CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + CHUNK], stops[i : i + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every document."""

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t, shingle_words) for t in batch], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.col(text_col)).alias("bits"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(distinct: DataFrame, max_distance: int, dense_group: int = DENSE_GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``bits``, distinct) within ``max_distance`` bits.

    Of 8 blocks of 8 bits, fingerprints that differ in at most 4 bits share at
    least 4; those that share a set of blocks are compared with each other. Where
    more than ``dense_group`` share one, every one of them is posted under all values within
    half the distance. Two fingerprints are close exactly when they meet under
    such a value, so linking each to the smallest there loses no connection, and
    the work grows with the number of fingerprints, not of pairs.
    """
    if max_distance % 2 or not 0 <= max_distance < BLOCKS:
        raise ValueError("max_distance must be even and below the number of blocks")
    block = (1 << BLOCK_BITS) - 1
    masks = [
        _signed(sum(block << (BLOCK_BITS * i) for i in chosen)) for chosen in combinations(range(BLOCKS), BLOCKS - max_distance)
    ]
    keys = F.array(*[F.struct(F.lit(i).cast("short").alias("blocks"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)])
    posted = distinct.select("bits", F.explode(keys).alias("key")).select("bits", "key.*")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("blocks", "part"))
    shared = cut_lineage(posted.withColumn("sharing", sharing).where("sharing > 1"))

    few = shared.where(F.col("sharing") <= dense_group).drop("sharing")
    left, right = few.withColumnRenamed("bits", "a"), few.withColumnRenamed("bits", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same = (left["blocks"] == right["blocks"]) & (left["part"] == right["part"])
    pairs = left.join(right, same & (F.col("a") < F.col("b")) & (apart <= max_distance)).select("a", "b")

    near = shared.where(F.col("sharing") > dense_group).select("bits", F.col("bits").alias("middle"), F.lit(0).alias("next")).distinct()
    for _ in range(max_distance // 2):
        # Flip one of the bits that follow the last one flipped, or (at 64) none.
        near = near.select("bits", "middle", F.explode(F.sequence(F.col("next"), F.lit(64))).alias("flip")).select(
            "bits",
            F.when(F.col("flip") < 64, F.expr("middle ^ shiftleft(1L, flip)")).otherwise(F.col("middle")).alias("middle"),
            F.least(F.col("flip") + 1, F.lit(64)).alias("next"),
        )
    smallest = F.min("bits").over(Window.partitionBy("middle"))
    stars = near.select(smallest.alias("a"), F.col("bits").alias("b")).where("a != b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    dense_group: int = DENSE_GROUP,
) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` (its fingerprint) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over such links. Null and
    empty texts have the fingerprint zero and are linked like any other. Null ids
    are kept and never name a component that has a known id. Rows that repeat stay, an empty
    table gives an empty result, and other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(close_fingerprints(distinct.select("bits"), max_distance, dense_group))
    components = cut_lineage(components.withColumnRenamed("node", "bits"))
    rooted = distinct.join(components, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    rooted = cut_lineage(rooted)
    lowest = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = cut_lineage(rooted.join(lowest, "root").select("bits", "component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id in their component."""
    rest = near_duplicates(docs, id_col=id_col, **options).where("component_id != doc_id")
    rest = cut_lineage(rest.select(F.col("doc_id").alias(id_col)))
    return docs.join(rest.hint("merge"), id_col, "left_anti")
