"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by the order of its distances to a few fixed vectors, the
pivots, and posted in the inverted files of the nearest. A query reads the files of its
own nearest pivots, ranks what it finds by how far the two orders differ
(Spearman's footrule), and compares the best with the original vectors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskframe.session import cut_lineage

PIVOTS = 128
POSTED_IN = 12
# Of each file, the share with the smallest footrule distance is compared with the query.
RERANKED, LEAST_RERANKED = 0.25, 100
# Files are split into blocks of about so many vectors and queries.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and without null, infinite or NaN components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Unit vectors in a fixed random order: different ones among the ``10 * pivots`` vectors with the lowest hashes of their ids.

    Tables with fewer vectors than that have one pivot for every ten.
    """
    sample = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(10 * pivots).collect()
    if not sample:
        return np.zeros((0, 0))
    lengths = [len(row.vector) for row in sample]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n))
    different = np.array(list({tuple(row.vector): None for row in sample if len(row.vector) == size}), float)
    chosen = different[: max(1, min(pivots, len(sample) // 10))]
    return chosen / np.linalg.norm(chosen, axis=1, keepdims=True)


def _search(limit: int, number: str, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of one block for each query that reads it."""
    vectors = vectors.sort_values("vec_id", kind="stable")
    unpack = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(vectors):
        ids, places = vectors["vec_id"].to_numpy(), unpack(vectors["places"], np.int16)
        points, asked = unpack(vectors["raw"], number).astype(float), unpack(queries["raw"], number).astype(float)
        lengths = np.sqrt((points * points).sum(axis=1))
        keep = min(len(ids), max(LEAST_RERANKED, int(RERANKED * len(ids))) + 1)
        for query_id, place, point in zip(queries["vec_id"], unpack(queries["places"], np.int16), asked):
            footrule = np.abs(places - place).sum(axis=1, dtype=np.int64) * len(ids) + np.arange(len(ids))
            near = np.argpartition(footrule, keep - 1)[:keep]
            near = near[ids[near] != query_id]
            cosine = (points[near] * point).sum(axis=1) / (lengths[near] * np.sqrt((point * point).sum()))
            best = np.lexsort((ids[near], -cosine))[:limit]
            found.append((np.full(len(best), query_id), ids[near][best], cosine[best]))
    columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(
    vectors: DataFrame, is_query: Column, limit: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision, of the nearest found.

    The rows where ``is_query`` holds are searched for among all other rows; equal
    scores go to the smaller id. Rows with a null id, with a vector that isn't ``usable`` or
    of another length than most take no part. Rows that repeat an id and its vector count once.
    An empty table gives an empty result; other columns are ignored.

    A file that holds a large share of all vectors is split into blocks, as are the
    queries that read it, and every block of one meets every block of the other.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    pivots = choose_pivots(rows)
    number = "f4" if dict(rows.dtypes)["vector"] == "array<float>" else "f8"
    posted_in = min(POSTED_IN, len(pivots))

    @F.pandas_udf("near array<int>, places binary, raw binary")
    def represent(batch: pd.Series) -> pd.DataFrame:
        points = np.stack(batch.to_list()).astype(number)
        order = np.argsort(-(points.astype(float) @ pivots.T), axis=1, kind="stable")
        places = np.argsort(order, axis=1).astype(np.int16)
        return pd.DataFrame({"near": list(order[:, :posted_in].astype(np.int32)), "places": [p.tobytes() for p in places], "raw": [p.tobytes() for p in points]})

    rows = rows.where(F.size("vector") == pivots.shape[1]).select("vec_id", "asks", represent("vector").alias("as"))
    rows = cut_lineage(rows.select("vec_id", "asks", "as.*"))
    posted = rows.select("vec_id", "asks", "places", "raw", F.explode("near").alias("pivot"))

    sizes = {r.pivot: r for r in posted.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).collect()}
    blocks = lambda of, size: F.array(*[F.lit(-(-of(sizes[p]) // size) if p in sizes else 1) for p in range(max(len(pivots), 1))])[F.col("pivot")]
    v_blocks = blocks(lambda r: max(r.n, 1), BLOCK_VECTORS)
    q_blocks = blocks(lambda r: max(r.asking, 1), BLOCK_QUERIES)
    place_in = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))
    files = posted.drop("asks").withColumn("v_block", place_in(v_blocks)).withColumn("q_block", every(q_blocks))
    queries = posted.where("asks").drop("asks").withColumn("q_block", place_in(q_blocks)).withColumn("v_block", every(v_blocks))

    block = ["pivot", "v_block", "q_block"]
    found = queries.groupBy(*block).cogroup(files.groupBy(*block)).applyInPandas(partial(_search, limit, number), "query_id long, vec_id long, score double")
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= limit).select("query_id", "rank", "vec_id", "score")
