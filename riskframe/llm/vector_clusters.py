"""Exact k-means over integer vectors.

Every vector remembers its nearest and its second-nearest centroid, an upper bound of the
distance to the first and a lower bound of the distance to all others. Bounds move with the
centroids, and a vector is looked at only where they overlap. The search then starts from the closer of
the two remembered centroids and goes through that one's neighbours by distance. It ends where no
further neighbour can lie within the ball around the vector that holds the two nearest centroids so far,
a ball that shrinks with every one found. Bounds only rule out; what they leave is compared in whole numbers.

Vectors and their bounds are stored after every pass, beside the sums of what has moved between
clusters, so that a pass reads and writes the table once and ships only one row per cluster and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from riskframe.session import cut_lineage

# Components are below this in size, so that a squared distance over 64 of them fits a long.
MOST = 1 << 27
# Bounds are square roots in floating point; this much more than their rounding never rules out too much.
SLACK = 1e-9


@dataclass
class Centroids:
    """Centroids with, for each, the others by distance and how far each has moved in the last round."""

    places: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.places)
        apart = np.stack([np.sqrt(squared(self.places, np.broadcast_to(c, self.places.shape)).astype(float)) for c in self.places])
        np.fill_diagonal(apart, -1.0)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)
        others = np.tile(self.moved, (k, 1))
        np.fill_diagonal(others, 0.0)
        self.others_moved = others.max(axis=1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest_two(x: np.ndarray, near: np.ndarray, second: np.ndarray, to: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each row and their squared distances; the smaller number wins a tie.

    ``near`` and ``second`` are two different centroids per row to start from.
    """
    best, next_best = squared(x, to.places[near]), squared(x, to.places[second])
    turn = (next_best < best) | ((next_best == best) & (second < near))
    near, second = np.where(turn, second, near), np.where(turn, near, second)
    best, next_best = np.where(turn, next_best, best), np.where(turn, best, next_best)
    start, known, own = near.copy(), second.copy(), np.sqrt(best.astype(float))
    rows = np.arange(len(x))
    for rank in range(len(to.places) - 1):
        # Neighbours come by distance, so a row whose ball ends before this one is done.
        reach = (own[rows] + np.sqrt(next_best[rows].astype(float))) * (1 + SLACK)
        rows = rows[to.apart[start[rows], rank] <= reach]
        if not len(rows):
            break
        other = to.neighbours[start[rows], rank]
        new = other != known[rows]
        at, other = rows[new], other[new]
        far = squared(x[at], to.places[other])
        first = (far < best[at]) | ((far == best[at]) & (other < near[at]))
        then = ~first & ((far < next_best[at]) | ((far == next_best[at]) & (other < second[at])))
        a = at[first]
        second[a], next_best[a] = near[a], best[a]
        near[a], best[a] = other[first], far[first]
        second[at[then]], next_best[at[then]] = other[then], far[then]
    return near, second, best, next_best


def reassign(x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, to: Centroids) -> tuple[np.ndarray, ...]:
    """The four remembered values of each vector after the centroids have moved."""
    if len(to.places) == 1:
        return np.zeros_like(near), np.zeros_like(second), upper, lower
    near, second = near.copy(), second.copy()
    upper, lower = upper + to.moved[near], lower - to.others_moved[near]
    unsure = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
    upper[unsure] = np.sqrt(squared(x[unsure], to.places[near[unsure]]).astype(float))
    unsure = unsure[upper[unsure] * (1 + SLACK) >= lower[unsure] * (1 - SLACK)]
    found = nearest_two(x[unsure], near[unsure], second[unsure], to)
    near[unsure], second[unsure] = found[0], found[1]
    upper[unsure], lower[unsure] = np.sqrt(found[2].astype(float)), np.sqrt(found[3].astype(float))
    return near, second, upper, lower


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _pass(state: DataFrame, to: Centroids) -> DataFrame:
    """One round over the stored vectors: their new state, and rows with the sums that each cluster has gained.

    Rows with ``gained`` have no vector, and the others no ``gained``.
    """
    types = StructType([*[StructField(f.name, f.dataType) for f in state.schema], StructField("gained", ArrayType(LongType()))])
    schema = to_arrow_schema(types)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gained = np.zeros((len(to.places), to.places.shape[1] + 1), np.int64)
        for batch in batches:
            x = _matrix(batch["x"])
            was, second, upper, lower = (batch[name].to_numpy(zero_copy_only=False) for name in ("near", "second", "upper", "lower"))
            near, second, upper, lower = reassign(x, np.maximum(was, 0), second, upper, lower, to)
            moved = np.flatnonzero(near != was)
            counted = np.column_stack([x[moved], np.ones(len(moved), np.int64)])
            np.add.at(gained, near[moved], counted)
            np.subtract.at(gained, was[moved][was[moved] >= 0], counted[was[moved] >= 0])
            columns = [batch["id"], batch["x"], pa.array(near), pa.array(second), pa.array(upper), pa.array(lower), pa.nulls(len(x))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
        k = len(gained)
        empty = [pa.nulls(k, field.type) for field in schema]
        empty[2], empty[-1] = pa.array(range(k), schema.field("near").type), pa.array(gained.tolist(), schema.field("gained").type)
        yield pa.RecordBatch.from_arrays(empty, schema=schema)

    return cut_lineage(state.mapInArrow(assign, types))


def _gains(passed: DataFrame, k: int, width: int) -> np.ndarray:
    """What each cluster's component sums and size have gained, as Python's whole numbers."""
    parts = passed.where("gained is not null").select(F.col("near"), F.posexplode("gained").alias("at", "gain"))
    totals = parts.groupBy("near", "at").agg(F.sum(F.col("gain").cast("decimal(38,0)")).alias("gain"))
    gains = np.zeros((k, width), object)
    for row in totals.collect():  # one row per cluster and component
        gains[row["near"], row["at"]] = int(row["gain"])
    return gains


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, each component times ``scale`` rounded down, of the vectors that can be clustered."""
    fits = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < MOST)
    usable = F.when(F.size(vector_col) == dimensions, F.forall(vector_col, fits))
    whole = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    return vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("x"))


def first_centroids(rows: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first in the given order."""
    return np.array([row["x"] for row in rows.orderBy(order.asc_nulls_last(), "x").select("x").limit(k).collect()], np.int64)


def cluster(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3", dimensions: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of every usable vector.

    Components count as whole numbers, ``scale`` times as large and rounded down. The first centroids are the ``k`` vectors
    whose ids, after ``seed`` and a colon, have the smallest SHA-256 sums. Each round assigns every vector and moves
    every centroid to the mean of its vectors, rounded down; a centroid without any stays. Reruns agree to the last digit.

    Vectors that are null, of another length, or hold a null, a non-finite component or one of ``MOST / scale`` and more are left out.
    Repeated rows count as often as they stand there. With fewer than ``k`` vectors there are as many centroids as vectors,
    and an empty table gives an empty result.
    """
    rows = cut_lineage(whole_vectors(vectors, dimensions, scale, id_col, vector_col))
    places = first_centroids(rows, k, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    k = len(places)
    if not k:
        places = np.zeros((1, dimensions), np.int64)
    infinite = F.lit(float("inf"))
    # Before the first round nothing is known: no vector has a cluster, and the bounds overlap.
    state = rows.select("id", "x", F.lit(-1).alias("near"), F.lit(min(1, max(k - 1, 0))).alias("second"), infinite.alias("upper"), F.lit(0.0).alias("lower"))
    state = state.select("id", "x", F.col("near").cast("int"), F.col("second").cast("int"), "upper", "lower")
    moved = np.zeros(len(places))
    sums = np.zeros((len(places), dimensions + 1), object)
    for last in [False] * rounds + [True]:
        passed = _pass(state, Centroids(places, moved))
        state = passed.where("x is not null").drop("gained")
        if last:
            break
        sums = sums + _gains(passed, len(places), dimensions + 1)
        means = [[int(s) // int(row[-1]) for s in row[:-1]] if row[-1] else place.tolist() for row, place in zip(sums, places)]
        after = np.array(means, np.int64)
        moved, places = np.sqrt(squared(after, places).astype(float)) * (1 + SLACK), after
    return _with_distances(state, places, id_col)


def _with_distances(state: DataFrame, places: np.ndarray, id_col: str) -> DataFrame:
    """Each vector's squared distance from its centroid, and their sums by cluster and over all."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"].to_numpy()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["near"], pa.array(squared(_matrix(batch["x"]), places[near]))], names=["id", "cluster", "distance"])

    types = StructType([state.schema["id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    measured = cut_lineage(state.select("id", "x", "near").mapInArrow(measure, types))
    sums = {row[0]: int(row[1]) for row in measured.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    total = sum(sums.values())
    clusters = [(j, str(sums.get(j, 0)), str(total), place.tolist()) for j, place in enumerate(places)]
    clusters = state.sparkSession.createDataFrame(clusters, "cluster int, cluster_inertia string, inertia string, centroid array<long>")
    clusters = clusters.select("cluster", *[F.col(c).try_cast("long").alias(c) for c in ("cluster_inertia", "inertia")], "centroid")
    return measured.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
