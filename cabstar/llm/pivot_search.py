"""Exact top-k search by inner product, with a pivot-distance index.

Vectors are first lifted by one component so that all have the same length; then the vector with the largest inner product is
also the nearest one, and distances obey the triangle inequality. The index keys each vector by its nearest pivot and its
distance to it, sorts by that key, and cuts the order into blocks: each block is a ring (annulus) around a pivot.

A query starts in the ring that holds it, which gives it k good candidates and so a radius beyond which nothing can be
better. It then goes on outwards, to the nearest rings first and to ever more of them in each step. What it finds tightens its radius
for the next step; rings out of reach are never visited, and a ring gives back only what beats the k best known so far.

Queries travel in packs, one for each ring. Neighbouring rings lie together in one part of the index, which one task searches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table

#: The pivots are picked among this many vectors at most, each as far as can be from those before it.
PIVOT_SAMPLE = 2000
PIVOTS = 16
#: Vectors in a ring at most, and queries that are compared with them at a time.
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
SCALE = 64
#: How many parts of the index a query may visit in the first step; each further step takes this many times as many.
WIDENING = 8
#: Results that a task holds at most before it gives them back.
HELD_RESULTS = 1 << 20
#: Score of a candidate that is not there.
NOTHING = np.iinfo(np.int64).min
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0.0))
    return np.column_stack((vectors, rest))


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", pivots, pivots)[None] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0))


def choose_pivots(sample: np.ndarray, wanted: int) -> np.ndarray:
    """Vectors of the sample, each the farthest from all chosen before it."""
    chosen = [0]
    away = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < wanted and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, short ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _keys(pivots: np.ndarray, longest: float, width: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            away = _distances(_lifted(vectors, longest), pivots)
            nearest = away.argmin(axis=1)
            packed = [_pack(v) for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest]), batch.column("vec_id"), pa.array(packed, pa.binary())],
                names=["pivot", "distance", "vec_id", "packed"],
            )

    return keys


def _unpack(packed: list[bytes], width: int) -> np.ndarray:
    return np.stack([_vectors(p, 1, width)[0] for p in packed])


def _pack(vectors: np.ndarray) -> bytes:
    return vectors.astype(np.int32 if np.abs(vectors).max(initial=0) < 2**31 else np.int64).tobytes()


def _vectors(packed: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(packed, np.int32 if len(packed) == 4 * rows * width else np.int64).astype(np.int64).reshape(rows, width)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k best other vectors of a block, ties to smaller ids: query row, vector row, score."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < EXACT:
        scores = (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ vectors.T
    order = np.argsort(vec_ids, kind="stable")
    scores, ids = scores[:, order], vec_ids[order]
    own = query_ids[:, None] == ids[None]
    kept = min(k, len(ids))
    # The k-th best score of each query; everything above it counts, and of its equals those with the smallest ids.
    ranked = np.where(own, NOTHING, scores)
    least = np.partition(ranked, len(ids) - kept, axis=1)[:, len(ids) - kept][:, None]
    above, equal = ranked > least, (ranked == least) & ~own
    equal &= np.cumsum(equal, axis=1) <= kept - above.sum(axis=1, keepdims=True)
    query, vector = np.nonzero((above | equal) & ~own)
    return query, order[vector], scores[query, vector]


def _blocks(width: int, k: int, every: int):
    """Cut sorted vectors into rings; each comes with its queries and the best that these find in it."""

    def block(pivot: int, distances: list[float], ids: list[int], packed: list[bytes]) -> pa.RecordBatch:
        vectors, vec_ids = _unpack(packed, width), np.array(ids, np.int64)
        mine = np.flatnonzero(vec_ids % every == 0)
        found = []
        for at in range(0, len(mine), QUERIES_AT_ONCE):
            some = mine[at : at + QUERIES_AT_ONCE]
            query, vector, scores = best_of_block(vectors[some], vec_ids[some], vectors, vec_ids, k)
            found += zip(vec_ids[some][query].tolist(), vec_ids[vector].tolist(), scores.tolist(), strict=True)
        row = {
            "ring": uuid.uuid4().int >> 65,
            "part": TaskContext.get().partitionId(),
            "pivot": pivot,
            "nearest": distances[0],
            "farthest": distances[-1],
            "distances": np.array(distances).tobytes(),
            "ids": vec_ids.tobytes(),
            "vectors": _pack(vectors),
            "query_ids": vec_ids[mine].tobytes(),
            "queries": _pack(vectors[mine]),
            "found": [dict(zip(("query_id", "vec_id", "score"), f, strict=True)) for f in found],
        }
        return pa.RecordBatch.from_pylist([row], schema=RING)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, ([], [], [])
        for batch in batches:
            for pivot, *row in zip(*(batch.column(c).to_pylist() for c in ("pivot", "distance", "vec_id", "packed")), strict=True):
                if held[0] and (pivot != now or len(held[0]) >= BLOCK_ROWS):
                    yield block(now, *held)
                    held = ([], [], [])
                now = pivot
                for values, value in zip(held, row, strict=True):
                    values.append(value)
        if held[0]:
            yield block(now, *held)

    return blocks


RING = pa.schema(
    [
        *((name, pa.int64()) for name in ("ring", "part", "pivot")),
        *((name, pa.float64()) for name in ("nearest", "farthest")),
        *((name, pa.binary()) for name in ("distances", "ids", "vectors", "query_ids", "queries")),
        ("found", pa.list_(pa.struct([(name, pa.int64()) for name in ("query_id", "vec_id", "score")]))),
    ]
)
RING_COLUMNS = (
    "ring long, part long, pivot long, nearest double, farthest double, distances binary, ids binary, vectors binary, "
    "query_ids binary, queries binary, found array<struct<query_id: long, vec_id: long, score: long>>"
)
PACK_COLUMNS = "part long, pack long, query_ids binary, queries binary, least binary, least_ids binary"


class Pack:
    """Queries on their way through rings, each with the k best results of this way and the least that a further one must beat."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, least_ids: np.ndarray, longest: float):
        self.query_ids, self.queries, self.least, self.least_ids, self.longest = query_ids, queries, least.copy(), least_ids.copy(), longest
        self.found = (np.empty(0, np.int64),) * 3

    def distances(self, pivots: np.ndarray) -> np.ndarray:
        return _distances(np.column_stack((self.queries.astype(float), np.zeros(len(self.queries)))), pivots)

    def radius(self) -> np.ndarray:
        """How far from each query a vector can be that beats its least result, with room for rounding."""
        squares = (self.queries.astype(float) ** 2).sum(axis=1) + self.longest - 2.0 * self.least
        return np.where(self.least == NOTHING, np.inf, np.sqrt(np.maximum(squares, 0.0)) * (1 + 1e-9) + 1e-6 * (1 + np.sqrt(self.longest)))

    def visit(self, pivot: np.ndarray, distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        """Search a ring within the distances that the queries reach."""
        away, radius = self.distances(pivot[None])[:, 0], self.radius()
        reaching = np.flatnonzero((away - radius <= distances[-1]) & (away + radius >= distances[0]))
        for at in range(0, len(reaching), QUERIES_AT_ONCE):
            some = reaching[at : at + QUERIES_AT_ONCE]
            a = np.searchsorted(distances, (away - radius)[some].min(), side="left")
            b = np.searchsorted(distances, (away + radius)[some].max(), side="right")
            if a == b:
                continue
            query, vector, scores = best_of_block(self.queries[some], self.query_ids[some], vectors[a:b], ids[a:b], k)
            query, vec_ids = some[query], ids[a:b][vector]
            better = (scores > self.least[query]) | ((scores == self.least[query]) & (vec_ids < self.least_ids[query]))
            self._add(query[better], vec_ids[better], scores[better], k)

    def _add(self, *new_and_k) -> None:
        *new, k = new_and_k
        query, vec_ids, scores = (np.concatenate(pair) for pair in zip(self.found, new, strict=True))
        order = np.lexsort((vec_ids, -scores, query))
        query, vec_ids, scores = query[order], vec_ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        self.least[query[last]], self.least_ids[query[last]] = scores[last], vec_ids[last]
        self.found = tuple(column[rank < k] for column in (query, vec_ids, scores))


class Parts:
    """Where the parts of the index lie, as seen from queries.

    ``spans`` has a row for each part and pivot, ordered by part: both numbers, and the smallest and largest distance.
    """

    def __init__(self, pivots: np.ndarray, spans: np.ndarray):
        self.pivots, self.pivot, self.nearest, self.farthest = pivots, spans[:, 1].astype(int), spans[:, 2], spans[:, 3]
        self.starts = np.flatnonzero(np.diff(spans[:, 0], prepend=-1))
        self.numbers = spans[self.starts, 0].astype(int).tolist()

    def gaps(self, pack: Pack) -> np.ndarray:
        """For each query and part, the distance within which no vector of the part can be."""
        away = pack.distances(self.pivots)[:, self.pivot]
        return np.minimum.reduceat(np.maximum(np.maximum(self.nearest - away, away - self.farthest), 0.0), self.starts, axis=1)


def _routes(parts: Parts, width: int, longest: float):
    """The order in which a pack visits the parts, nearest first. It is stored, so that rounding can't change it between steps."""

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = []
            for query_ids, queries in zip(batch.column("query_ids").to_pylist(), batch.column("queries").to_pylist(), strict=True):
                rows = len(query_ids) // 8
                pack = Pack(np.frombuffer(query_ids, np.int64), _vectors(queries, rows, width), np.full(rows, NOTHING), np.zeros(rows, np.int64), longest)
                order.append(parts.gaps(pack).mean(axis=0).argsort(kind="stable"))
            yield batch.append_column("route", pa.array(order, pa.list_(pa.int32())))

    return routes


def _travel(parts: Parts, width: int, longest: float):
    """Send the queries of each pack to those parts of the next piece of its route that they reach."""

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                known = {b["query_id"]: (b["score"], b["vec_id"]) for b in row["bounds"] or ()}
                least, least_ids = np.array([known.get(q, (NOTHING, 0)) for q in query_ids.tolist()], np.int64).T
                pack = Pack(query_ids, _vectors(row["queries"], len(query_ids), width), least, least_ids, longest)
                gaps, radius = parts.gaps(pack), pack.radius()
                for i in row["next"]:
                    some = gaps[:, i] <= radius
                    if some.any():
                        sent = [query_ids[some].tobytes(), _pack(pack.queries[some]), least[some].tobytes(), least_ids[some].tobytes()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([parts.numbers[i]]), pa.array([row["ring"]]), *(pa.array([s], pa.binary()) for s in sent)],
                            names=["part", "pack", "query_ids", "queries", "least", "least_ids"],
                        )

    return travel


def _search(pivots: np.ndarray, width: int, longest: float, k: int):
    """Lead packs through the rings of the parts that they were sent to."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], Pack] = {}  # by pack and part, as other queries of a pack may reach another part

        def results() -> Iterator[pa.RecordBatch]:
            for (number, _), pack in held.items():
                query, vec_ids, scores = pack.found
                columns = [np.full(len(query), number), pack.query_ids[query], vec_ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["pack", "query_id", "vec_id", "score"])
            held.clear()

        most = 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["ring"] == row["pack"]:  # searched when the ring was made
                    continue
                key = row["pack"], row["part"]
                if key not in held:
                    query_ids, least, least_ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "least", "least_ids"))
                    most += k * len(query_ids)
                    if most > HELD_RESULTS:
                        yield from results()
                        most = k * len(query_ids)
                    held[key] = Pack(query_ids, _vectors(row["queries"], len(query_ids), width), least, least_ids, longest)
                ids = np.frombuffer(row["ids"], np.int64)
                held[key].visit(pivots[row["pivot"]], np.frombuffer(row["distances"]), ids, _vectors(row["vectors"], len(ids), width), k)
        yield from results()

    return search


def top_inner_products(embeddings: DataFrame, k: int = 20, every: int = 20, pivots: int = PIVOTS, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``embeddings`` needs ``vec_id`` (BIGINT, unique, not null) and ``embedding`` (an array of numbers); other columns are ignored. A
    component x counts as floor(scale * x). Queries are the vectors whose id is divisible by ``every``. Vectors that are null or hold a null,
    NaN or infinite component take no part; shorter vectors count as filled up with zeros. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller ``vec_id``. Scores are exact as long as they fit a BIGINT.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = usable.agg(F.max(F.size("vector")).alias("width"), F.max(squares).alias("longest")).first()
    if not size["width"]:
        size = {"width": 1, "longest": 0.0}
    width, longest = size["width"], size["longest"]
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()["vector"].combine_chunks()
    sample = _matrix(sample if isinstance(sample, pa.Array) else sample.chunk(0), width) if len(sample) else np.zeros((1, width))
    centres = choose_pivots(_lifted(sample, longest), pivots)

    keyed = stored(usable.mapInArrow(_keys(centres, longest, width), "pivot int, distance double, vec_id long, packed binary"), "pivot_search")
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id is part of the order, so a crowd of equal vectors is spread over several tasks.
    ordered = keyed.repartitionByRange(tasks, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    rings = stored(ordered.mapInArrow(_blocks(width, k, every), RING_COLUMNS), "pivot_search")
    # A row for each task that made rings, and one more for each change of pivot.
    extent = rings.groupBy("part", "pivot").agg(F.min("nearest"), F.max("farthest")).orderBy("part", "pivot")
    spans = np.array([tuple(r) for r in extent.collect()], float).reshape(-1, 4)

    def ranked(found: DataFrame) -> DataFrame:
        place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.select("pack", "query_id", "vec_id", "score", place.alias("rank")).where(F.col("rank") <= k)

    parts = Parts(centres, spans)
    asking = rings.where(F.octet_length("query_ids") > 0).select("ring", "query_ids", "queries")
    packs = stored(asking.mapInArrow(_routes(parts, width, longest), "ring long, query_ids binary, queries binary, route array<int>"), "pivot_search")
    targets = rings.select("part", "ring", "pivot", "distances", "ids", "vectors").repartition(tasks, "part")
    best = ranked(rings.select(F.col("ring").alias("pack"), F.inline("found")))
    first, last = 0, WIDENING
    while first < len(parts.numbers):
        bounds = best.where(F.col("rank") == k).groupBy("pack").agg(F.collect_list(F.struct("query_id", "score", "vec_id")).alias("bounds"))
        informed = packs.join(bounds, packs["ring"] == bounds["pack"], "left").select(
            "ring", "query_ids", "queries", "bounds", F.slice("route", first + 1, last - first).alias("next")
        )
        sent = informed.mapInArrow(_travel(parts, width, longest), PACK_COLUMNS).repartition(tasks, "part")
        found = sent.join(targets, "part").mapInArrow(_search(centres, width, longest, k), "pack long, query_id long, vec_id long, score long")
        best = stored(ranked(best.drop("rank").unionByName(found)), "pivot_search")
        first, last = last, last * WIDENING
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return top_inner_products(table(spark, folder, "embeddings"))
