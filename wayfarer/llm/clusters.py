"""Clustering of vectors around centroids, with bounds that spare most distance computations.

Each vector stores how near it can be to any centroid but its own. When centroids move, that
bound must be loosened. The plain way takes the farthest move. But a cluster lies in a sphere,
and in the plane through its centre, a centroid and the place that one moves to, only the part
of the move that points towards the sphere brings it nearer. So bounds loosen by less, and
tighten where all centroids move away. Only vectors whose own centroid is not clearly nearer
than the bound are compared with all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.vectors import integer_vectors, matrix, summed, usual_length, with_columns

SCALE, CLUSTERS, ROUNDS, SEED = 64, 16, 3, "1"
_STATE = "cluster int, distance bigint, _bound double"


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector in its sphere.

    Sphere i has centre ``old[i]`` and ``radius[i]``. A centroid that moves by d gains at most
    d * cos(a) on a vector, where a is the angle at its old place between the move and the
    vector, as distance is convex. Seen from there, the sphere spans arcsin(radius / distance)
    to each side of its centre. As its vectors lie on the near side of the middle between the
    two centroids, they also span no more than arccos(distance / 2 / (distance + radius)).
    """
    old, new = old.astype(float), new.astype(float)
    move, between = new - old, old[:, None] - old[None]
    step, far = np.sqrt((move * move).sum(1)), np.sqrt((between * between).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.arccos(np.clip(np.einsum("ijk,jk->ij", between, move) / (far * step), -1, 1))
        sphere = np.where(far > radius[:, None], np.arcsin(np.clip(radius[:, None] / far, 0, 1)), np.pi)
        spread = np.minimum(sphere, np.arccos(far / 2 / (far + radius[:, None])))
        gain = step * np.cos(np.maximum(towards - spread, 0))
    gain = np.where((far == 0) | (step == 0), step, gain)
    np.fill_diagonal(gain, -np.inf)
    return gain.max(1, initial=-np.inf) if len(old) > 1 else np.zeros(len(old))


def _scan(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of several), its squared distance, and the distance of the second nearest."""
    apart = (v * v).sum(1)[:, None] - 2 * v @ centroids.T + (centroids * centroids).sum(1)
    at, cluster = np.arange(len(v)), apart.argmin(1)
    own = apart[at, cluster]
    apart[at, cluster] = np.iinfo(np.int64).max
    return cluster, own, np.sqrt(apart.min(1).astype(float)) if len(centroids) > 1 else np.full(len(v), np.inf)


def reassign(v: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_scan`` for vectors with a ``cluster`` and a lower ``bound`` for their distance from all other centroids."""
    gap = v - centroids[cluster]
    own = (gap * gap).sum(1)
    unclear = np.flatnonzero(np.sqrt(own.astype(float)) * (1 + 1e-9) + 1e-6 >= bound * (1 - 1e-9))
    cluster, bound = cluster.copy(), bound.copy()
    cluster[unclear], own[unclear], bound[unclear] = _scan(v[unclear], centroids)
    return cluster, own, bound


def _assign(vectors: DataFrame, column: str, centroids: np.ndarray, looser: np.ndarray | None) -> DataFrame:
    def change(batch: pa.RecordBatch) -> list[pa.Array]:
        v = matrix(batch.column(column))
        if looser is None:
            found = _scan(v, centroids)
        else:
            cluster, bound = (batch.column(c).to_numpy() for c in ("cluster", "_bound"))
            found = reassign(v, centroids, cluster, bound - looser[cluster])
        return [pa.array(x, t) for x, t in zip(found, (pa.int32(), pa.int64(), pa.float64()), strict=True)]

    return stage(with_columns(vectors, _STATE, change), "clusters")


def _moved(assigned: DataFrame, column: str, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The new centroids, and the change of the bounds of each cluster's vectors."""
    k, size = centroids.shape

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        v = matrix(batch.column(column))
        np.add.at(total.reshape(k, size + 1), batch.column("cluster").to_numpy(), np.concatenate([v, np.ones((len(v), 1), np.int64)], axis=1))

    total = summed(assigned, k * (size + 1), add).reshape(k, size + 1)
    new = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)
    radius = np.zeros(k)
    for cluster, most in assigned.groupBy("cluster").agg(F.max("distance")).collect():  # one row a cluster
        radius[cluster] = np.sqrt(float(most)) * (1 + 1e-9)
    return new, approach(centroids, new, radius)


def cluster(vectors: DataFrame, key: str = "vec_id", column: str = "v", scale: int = SCALE, clusters: int = CLUSTERS,
            rounds: int = ROUNDS, seed: str = SEED, size: int | None = None) -> tuple[DataFrame, np.ndarray]:
    """Add cluster, the number of the nearest centroid, and distance, squared; also returns the centroids.

    Components become floor(scale * x), held to ±2**27. Centroids start as the vectors whose
    ``<seed>:<key>`` has the smallest SHA-256, equal ones by their vectors. In each round every
    centroid moves to the mean of its vectors, rounded down; one without vectors stays. All
    distances are exact, and ties go to the smaller number. Rows go if their vector is null,
    holds a null or non-finite component, or has not ``size`` components (by default, the most
    common number). With fewer vectors than ``clusters`` each starts a centroid. Repeated rows
    all stay and all count. Columns named cluster, distance or _bound are replaced.
    """
    vectors = integer_vectors(vectors.drop("cluster", "distance", "_bound"), column, scale)
    size = usual_length(vectors, column) if size is None else size
    vectors = stage(vectors.where(F.size(column) == size), "integer-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), column).limit(clusters).select(column).collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(len(first), size)
    assigned = _assign(vectors, column, centroids, None)
    for _ in range(rounds if len(first) else 0):
        centroids, looser = _moved(assigned, column, centroids)
        assigned = _assign(assigned, column, centroids, looser)
    return assigned.drop("_bound"), centroids


def centroid_sha256(centroid: np.ndarray) -> str:
    """Checksum of a centroid's components in decimal, with commas between."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
