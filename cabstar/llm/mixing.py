"""Mixing of sources to target weights.

A document may belong to several sources. Documents with the same set of sources are interchangeable to the
mix, so only their summed sizes matter: words flow from each such pattern, through its sources, to the
sources' targets. Taking a pattern's words once is free, taking them again costs more each time, and the
cheapest flow says how many words every pattern gives. Within a pattern a seeded order of the documents
decides which ones are taken once more than the others.

The flow has one node for each pattern and source and is solved on the driver; the documents themselves are only
summed up, in a few passes that narrow down where the seeded order has to be cut.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table
from cabstar.llm.wordhash import SEPARATORS, runs, text_bytes

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_COPIES = 2
#: The seeded order is cut into so many buckets at a time, until the one to divide holds at most so many documents.
BUCKETS = 1024
LAST_DOCUMENTS = 2000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        first = runs(~SEPARATORS[data], offsets)[2]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("sources"), pa.array(np.diff(first))], names=["doc_id", "sources", "size"])


def shared_targets(sizes: Mapping[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words for each source: ``share`` times all words, dealt by weight, none above ``most`` times its own size.

    Sources take the weights in turn, in code point order with null last. What is above a source's limit is
    dealt again to those below theirs, by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), list(order), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * rate >= most * sizes[s]]
        if not full:
            targets |= {s: weight[s] * rate for s in open_}
            break
        targets |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(most * sizes[s] for s in full))
        open_ = [s for s in open_ if s not in targets]
    return targets


def cheapest_flow(supply: Sequence[float], members: Sequence[Sequence[int]], demand: Sequence[float], costs: Sequence[float]) -> list[float]:
    """Words that each pattern gives so that the demands are met as far as they can be, at the least cost.

    ``members`` lists the sources of each pattern; ``costs`` has the rising cost of each repetition. Words are
    sent along the cheapest path that is left, again and again; a path may take back what an earlier one sent.
    """
    n, m = len(supply), len(demand)
    start, end = n + m, n + m + 1
    ends, room, cost, out = [], [], [], [[] for _ in range(n + m + 2)]

    def edge(a: int, b: int, capacity: float, price: float) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0.0, -price)):
            out[x].append(len(ends))
            ends.append(y)
            room.append(c)
            cost.append(p)

    for i, words in enumerate(supply):
        for price in costs:
            edge(start, i, words, price)
        for s in members[i]:
            edge(i, n + s, float("inf"), 0.0)
    for s, words in enumerate(demand):
        edge(n + s, end, words, 0.0)
    least = 1e-9 * max(1.0, sum(demand))
    while True:
        reached, via, queue = {start: 0.0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > least and reached[a] + cost[e] < reached.get(ends[e], float("inf")) - 1e-12:
                    reached[ends[e]], via[ends[e]] = reached[a] + cost[e], e
                    queue.append(ends[e])
        if end not in reached:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = ends[via[at] ^ 1]
        words = min(room[e] for e in path)
        for e in path:
            room[e] -= words
            room[e ^ 1] += words
    # What came from the start to a pattern is the room of the pattern's edges back to there.
    return [sum(room[e] for e in out[i] if ends[e] == start) for i in range(n)]


def closest_choice(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which documents to take so that their sizes come near ``wanted``.

    In order, each one that still fits is taken. Then, as long as it brings the sum nearer to the goal, one
    that was passed over goes in, in exchange for one that was taken or for none.
    """
    taken, left = np.zeros(len(sizes), bool), float(wanted)
    for i, size in enumerate(sizes.tolist()):
        if size <= left:
            taken[i] = True
            left -= size
    for _ in range(len(sizes)):
        outside, inside = np.flatnonzero(~taken), np.append(np.flatnonzero(taken), -1)
        if not len(outside):
            break
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        back = np.where(inside < 0, 0, sizes[inside])
        place = np.searchsorted(sizes[outside], left + back)
        near = np.stack((np.maximum(place - 1, 0), np.minimum(place, len(outside) - 1)))
        rest = left + back - sizes[outside[near]]
        side, i = np.unravel_index(np.abs(rest).argmin(), rest.shape)
        if abs(rest[side, i]) >= abs(left) - 0.5:
            break
        taken[outside[near[side, i]]] = True
        if inside[i] >= 0:
            taken[inside[i]] = False
        left = rest[side, i]
    return taken


def _last_choice(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["place", "doc_id"])
    return group.loc[closest_choice(group["size"].to_numpy(), group["wanted"].iloc[0]), ["doc_id"]]


def sized(documents: DataFrame, sources: Column) -> DataFrame:
    """``doc_id``, the sorted array of its ``sources``, and its ``size`` in words; a null text has none."""
    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.array_sort(F.array_distinct(sources)).alias("sources"), "text")
    return stored(columns.mapInArrow(_count_words, "doc_id long, sources array<string>, size long"), "mixing")


def choose_copies(
    sizes: DataFrame,
    seed: int = 0,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: int = MOST_COPIES,
    onto: DataFrame | None = None,
) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """How often the mix takes each document: ``onto`` (by default ``sizes``, see ``sized``) with ``copies``.

    ``onto`` needs ``doc_id`` and ``sources`` as ``sizes`` has them; they are not exchanged. Also returns the size and the target of each source. The same rows and seed always give the same copies. A
    document without a source takes no part. Null ids are allowed, but share one place in the seeded order.
    """
    spark = sizes.sparkSession
    patterns = [(tuple(r["sources"]), r["words"] or 0) for r in sizes.groupBy("sources").agg(F.sum("size").alias("words")).collect()]
    patterns.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    own: dict[str | None, int] = {}
    for members, words in patterns:
        for s in members:
            own[s] = own.get(s, 0) + words
    targets = shared_targets(own, weights, share, most_copies)
    order = list(own)
    given = cheapest_flow(
        [float(w) for _, w in patterns], [[order.index(s) for s in p] for p, _ in patterns], [targets[s] for s in order], [float(i) for i in range(most_copies)]
    )

    # Each pattern's documents are taken `base` times; those before `low` in the seeded order once more, and of
    # those up to `high` as many as come to `wanted` words.
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 60))
    schema = "sources array<string>, base int, low long, high long, wanted double"
    cuts = {}
    for (members, words), amount in zip(patterns, given, strict=True):
        base = min(most_copies, int(amount / words + 1e-9)) if words else 0
        cuts[members] = (list(members), base, 0, 1 << 60, max(0.0, amount - base * words))
    narrow = [p for p, c in cuts.items() if c[4] >= 1]
    for _ in range(6):
        if not narrow:
            break
        state = spark.createDataFrame([cuts[p] for p in narrow], schema)
        width = F.greatest(F.lit(1), F.expr(f"(high - low) div {BUCKETS}"))
        inside = sizes.join(F.broadcast(state), "sources").withColumn("place", place).where("place >= low AND place < high")
        buckets = inside.groupBy("sources", F.expr(f"(place - low) div greatest(1, (high - low) div {BUCKETS})").alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"), F.first(width).alias("width")
        )
        by_pattern: dict[tuple, list] = {}
        for r in buckets.orderBy("bucket").collect():  # at most BUCKETS rows (and one) for each pattern
            by_pattern.setdefault(tuple(r["sources"]), []).append(r)
        again = []
        for members, rows in by_pattern.items():
            if sum(r["n"] for r in rows) <= LAST_DOCUMENTS:
                continue
            _, base, low, high, wanted = cuts[members]
            for r in rows:
                if r["words"] >= wanted:
                    cuts[members] = (list(members), base, low + r["bucket"] * r["width"], low + (r["bucket"] + 1) * r["width"], wanted)
                    if r["n"] > LAST_DOCUMENTS and r["width"] > 1:
                        again.append(members)
                    break
                wanted -= r["words"]
            else:
                cuts[members] = (list(members), base, high, high, 0.0)
        narrow = again
    state = F.broadcast(spark.createDataFrame(list(cuts.values()), schema))  # a row for each pattern
    last = (
        sizes.join(state, "sources")
        .withColumn("place", place)
        .where("place >= low AND place < high AND wanted >= 1")
        .select("sources", "doc_id", "size", "place", "wanted")
        .groupBy("sources")
        .applyInPandas(_last_choice, "doc_id long")
    )
    last = stored(last.distinct().withColumn("last", F.lit(1)), "mixing")  # at most LAST_DOCUMENTS for each pattern
    copies = F.col("base") + F.when((F.col("place") < F.col("low")) & (F.col("wanted") > 0), 1).otherwise(0) + F.coalesce("last", F.lit(0))
    onto = sizes if onto is None else onto
    taken = onto.join(state, "sources").join(F.broadcast(last), "doc_id", "left").withColumn("place", place)
    return taken.select(*onto.columns, copies.cast("int").alias("copies")), own, targets


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` as the mix takes them: left out, once, or as several equal rows. Needs ``doc_id``, ``text`` and ``source``."""
    sources = F.array("source")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), sources.alias("sources"), F.struct("*").alias("row"))
    taken = choose_copies(sized(documents, sources), seed, onto=rows)[0]
    return taken.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources, 5 to 2 to 1 in turn and half as large again as the corpus, takes of each document."""
    sizes = sized(table(spark, folder, "documents"), F.array("source"))
    chosen, own, targets = choose_copies(sizes)
    about = spark.createDataFrame([([s], own[s], float(targets[s])) for s in own], "sources array<string>, source_size long, target double")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return chosen.join(F.broadcast(about), "sources").select("doc_id", "size", "source_size", "target", taken, "copies")  # a row a source
