"""Centroid clustering of vectors with 64 components, by bit planes.

Every component is an integer. Bit i of all 64 components of a vector, side by side, is one 64-bit number, its i-th bit plane. The dot
product of two vectors then comes from their planes alone: the components in which both planes have a bit are counted (a logical and, then a
population count), and each count is weighted with the two planes' places. The highest plane stands for the sign and counts
negatively. All results are exact, so runs agree whatever the partitioning.

A round reads the planes once and returns a row for each cluster and batch; only the centroids come to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table

WIDTH = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
#: Components must be smaller, or squared distances might not fit 64 bits.
LARGEST = 1 << 27
#: Vectors that are worked off at a time.
ROWS_AT_ONCE = 8192


def planes_of(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """The bit planes of integer vectors (in two's complement), one row for each vector."""
    bits = vectors[:, :, None] >> np.arange(n_planes) & 1
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").transpose(0, 2, 1).copy().view("<u8")[:, :, 0]


def plane_weights(n_planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(n_planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products of all vectors with all others."""
    weights, out = plane_weights(planes.shape[1]), np.zeros((len(planes), len(others)), np.int64)
    for i, mine in enumerate(weights):
        for j, theirs in enumerate(weights):
            out += mine * theirs * np.bitwise_count(planes[:, i, None] & others[None, :, j]).astype(np.int64)
    return out


def squares(planes: np.ndarray) -> np.ndarray:
    weights, out = plane_weights(planes.shape[1]), np.zeros(len(planes), np.int64)
    for i, mine in enumerate(weights):
        for j, theirs in enumerate(weights):
            out += mine * theirs * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid (ties: the smaller one), and the squared distance."""
    distances = squares(planes)[:, None] + squares(centroids)[None] - 2 * dot_products(planes, centroids)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(planes)), best]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            planes = np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(len(part), -1)
            yield part.column("vec_id"), planes


def _sums(centroids: np.ndarray):
    """The sum of the vectors of each cluster, batch by batch, from the planes' bits."""
    weights = plane_weights(centroids.shape[1])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, planes in _batches(batches):
            cluster, _ = nearest(planes, centroids)
            bits = np.unpackbits(planes.view(np.uint8).reshape(len(planes), -1, 8), axis=2, bitorder="little")
            found = np.unique(cluster)
            total = [np.tensordot(weights, bits[cluster == c].sum(axis=0, dtype=np.int64), 1) for c in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(np.bincount(cluster)[found]), pa.array([t.tolist() for t in total], pa.list_(pa.int64()))],
                names=["cluster", "n", "total"],
            )

    return sums


def _assigned(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, planes in _batches(batches):
            cluster, distance = nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return assigned


def _packed(n_planes: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                planes = planes_of(part.column("vector").flatten().to_numpy().reshape(len(part), WIDTH), n_planes)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array([p.tobytes() for p in planes], pa.binary())], names=["vec_id", "planes"])

    return packed


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """The cluster of every vector with exactly 64 components, all of them finite; others take no part and give no row.

    ``vectors`` needs ``vec_id`` (BIGINT, not null) and ``embedding``; components become floor(64 * x). The first centroids are the vectors whose
    ids have the least seeded hashes (all, if there are fewer). In each round every vector goes to the nearest centroid, and a centroid
    becomes the floor of its vectors' mean; one without vectors stays. Rows that repeat an id each count. Components of 2^27 or more fail the job.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.
    """
    spark = vectors.sparkSession
    component = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") == WIDTH) & ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    too_large = F.raise_error(F.lit(f"a component reaches {LARGEST}")).cast("bigint")
    scaled = F.transform(component, lambda x: F.when(F.abs(x * SCALE) < LARGEST, F.floor(x * SCALE)).otherwise(too_large))
    whole = whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("vector"))
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    n_planes = int(largest or 0).bit_length() + 1
    packed = stored(whole.mapInArrow(_packed(n_planes), "vec_id long, planes binary"), "bit_planes")

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.select("planes", key.alias("key")).orderBy("key", "planes").limit(centroids).collect()
    columns = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
    planes = np.stack([np.frombuffer(r.planes, "<u8") for r in first])
    bits = np.unpackbits(planes.view(np.uint8).reshape(len(planes), -1, 8), axis=2, bitorder="little").astype(np.int64)
    now = np.tensordot(bits, plane_weights(n_planes), (1, 0))
    for _ in range(rounds):
        sums = packed.mapInArrow(_sums(planes_of(now, n_planes)), "cluster int, n long, total array<long>").groupBy("cluster")
        for r in sums.agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(WIDTH))).collect():
            now[r.cluster] = [int(r[f"c{i}"]) // r.n for i in range(WIDTH)]

    found = stored(packed.mapInArrow(_assigned(planes_of(now, n_planes)), columns), "bit_planes")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, now[c].tolist())).encode()).hexdigest()) for c in inertia]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")  # a row for each cluster
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(table(spark, folder, "embeddings"))
