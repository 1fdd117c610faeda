"""Near-duplicate documents by MinHash.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at least a
threshold; linked texts form groups, and one document of each group is kept.

1. One pass over the texts computes, for each, its shingle set's size and key and the minima of many
   universal hash functions, taken together in bands. Texts with equal sets form a class at once.
2. Classes that share a band are candidates. Each is tied to the smallest class of that band, and
   alternating star steps turn these ties into loose groups, which hold every link but also strangers.
3. Each loose group is searched for its links: signatures sort out most strangers, full shingle sets
   confirm the rest. A group too large for one task is cut into parts, and every two parts are
   searched together, so no task ever holds more than two parts and no pair is left out.
4. Star steps over the confirmed links give the groups. Each task returns a spanning forest of the
   links it found, at most one row for each document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.components import connected_components
from cabstar.llm.stored import sieved, stored, table
from cabstar.llm.wordhash import LOWER, mixed, shingle_sets, slices, word_hashes

SHINGLE_WORDS = 5
#: Hash functions whose minima make up a signature.
HASHES = 120
#: Two texts at the threshold share a band with at least this chance.
RECALL = 0.999
#: A signature that agrees this much less than the threshold is taken to prove a pair unlike: five
#: standard deviations of the estimate from HASHES minima at a similarity of 0.85.
SIGNATURE_SLACK = 0.16
#: Shingles that one part of a loose group may hold (eight bytes each).
PART_SHINGLES = 1_000_000
#: Bytes of text that are sketched at a time.
SLICE = 2 << 20

_random = np.random.default_rng(20240131)
_FACTORS = (_random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a set that is not empty."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        hashed = _FACTORS * short[at : at + 2048]
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_rows(percent: int) -> int:
    """Minima in a band: as many as can be, so that few strangers share one, while texts at the threshold still do."""
    for rows in range(5, 1, -1):
        if 1 - (1 - (percent / 100) ** rows) ** (HASHES // rows) >= RECALL:
            return rows
    return 1


def _sketches(rows: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bands = HASHES // rows
        salt = np.arange(n_bands, dtype=np.uint64) << np.uint64(56)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words, first = word_hashes(part.column("text"), LOWER)
                sizes, keys, bands = [], [], []
                for found in shingle_sets(words, first, SHINGLE_WORDS):
                    sizes.append(len(found))
                    keys.append(mixed(np.array([found.sum() + np.uint64(len(found))], np.uint64))[0].astype(np.int64) if len(found) else None)
                    if len(found):
                        key = salt.copy()
                        for column in signature(found)[: n_bands * rows].reshape(n_bands, rows).astype(np.uint64).T:
                            key = mixed(key + column)
                        bands.append(key.astype(np.int64))
                    else:
                        bands.append(None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return sketches


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between shingle sets: (id, id of the text it was reached from).

    A set of which too large a share occurs nowhere else cannot reach the threshold with any other and
    is left aside first. The rest is searched breadth first: each text reached is compared with all
    that are still unreached, by signature, then by full set.
    """
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    shared = np.zeros(len(every), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    size = np.array([len(s) for s in sets])
    common = np.bincount(owner[shared], minlength=len(sets))
    waiting = np.flatnonzero(100 * common >= percent * size)
    # Texts with the fewest shingles of their own are nearest to the middle of a group of copies.
    waiting = waiting[np.argsort(size[waiting] - common[waiting], kind="stable")]
    signatures = np.stack([signature(s) for s in sets]) if len(waiting) > 1 else None
    links, reached = [], []
    while len(waiting) and (len(waiting) > 1 or reached):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        alike = (signatures[waiting] == signatures[at]).mean(axis=1) >= percent / 100 - SIGNATURE_SLACK
        alike &= 100 * np.minimum(size[waiting], size[at]) >= percent * np.maximum(size[waiting], size[at])
        hit = np.zeros(len(waiting), bool)
        for i in np.flatnonzero(alike):
            other = sets[waiting[i]]
            place = np.searchsorted(sets[at], other)
            place[place == size[at]] = 0
            both = int((sets[at][place] == other).sum())
            hit[i] = 100 * both >= percent * (size[at] + len(other) - both)
        new = waiting[hit]
        links += [(int(ids[i]), int(ids[at])) for i in new]
        reached += new.tolist()
        waiting = waiting[~hit]
    return links


def _search(percent: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group["text"], pa.large_string())
        words, first = word_hashes(texts, LOWER)
        sets = list(shingle_sets(words, first, SHINGLE_WORDS))
        links = spanning_links(group["doc_id"].to_numpy(), sets, percent)
        return pd.DataFrame(links, columns=["doc_id", "other"], dtype="int64")

    return search


def near_duplicate_groups(documents: DataFrame, percent: int = 80, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """The near-duplicate group of every document.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored. ``percent`` is the
    least similarity of a link. Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links, itself included) and ``kept`` (whether that is its own).
    Words are compared with A to Z in lower case; a text of fewer than five words is one shingle. A null,
    empty or blank text has no shingle and no links. Rows with a null id take part in nothing and come back
    with a null component, kept. Rows that repeat an id are all kept or all left out.
    """
    sketches = stored(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            _sketches(band_rows(percent)), "doc_id long, n_shingles long, set_key long, bands array<long>"
        ),
        "near_duplicates",
    )
    usable = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("head"), F.max("n_shingles").alias("size"), F.min_by("bands", "doc_id").alias("bands")
    )
    classes = stored(classes, "near_duplicates")
    members = classes.select("head", F.explode("bands").alias("band"))
    firsts = members.groupBy("band").agg(F.min("head").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    loose = connected_components(members.join(firsts, "band").where("head != first").select("head", "first").distinct(), "head", "first")

    # A part number for each candidate, then one copy of it for each pair of parts that it belongs to.
    sized = loose.join(classes.select(F.col("head").alias("node"), "size"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("size") / part_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = sized.join(parts, "component").select("node", "component", "parts", part.alias("part"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    found = (
        sieved(texts, "node", loose)
        .join(placed, "node")
        .select("component", "low", "high", F.col("node").alias("doc_id"), "text")
        .groupBy("component", "low", "high")
        .applyInPandas(_search(percent), "doc_id long, other long")
    )
    groups = connected_components(found, "doc_id", "other")
    heads = classes.select("set_key", "head").join(groups.withColumnRenamed("node", "head"), "head", "left")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(heads, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "head", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one row group left of each near-duplicate group, that of the smallest id; all columns stay."""
    dropped = near_duplicate_groups(documents, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, F.col("doc_id").cast("bigint") == F.col("_dropped"), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), percent=85)
