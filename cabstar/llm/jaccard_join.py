"""Exact similarity join of documents by their word n-grams, with set-relation skipping.

1. Every text becomes the set of its shingles. Equal sets form a class and take part once.
2. Sets that could reach the threshold are brought together: those that agree in one of many bands of MinHash values are tied, and ties make loose
   groups. There are so many bands that two sets at the threshold agree in none with a chance under one in a million.
3. Each loose group is joined by inverted lists. A set first looks into the lists of its rarest shingles, where blocks of entries
   that stand too far back in their sets are skipped. Only if something is left there, its overlaps with the group are counted.
   Sets that turn out to be similar get their overlaps from these counts: only the lists of the few shingles in which the two differ are read.
4. A set returns one row with its number of links and a set that it is connected with, never its pairs. Star steps over these rows give the components.

A group too large for one task is cut into parts, and every two parts are joined in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.components import connected_components
from cabstar.llm.near_duplicates import HASHES, signature
from cabstar.llm.stored import sieved, stored, table
from cabstar.llm.wordhash import LOWER, mixed, shingle_sets, slices, word_hashes

SHINGLE_WORDS = 5
#: Shingles that one part of a loose group may hold.
PART_SHINGLES = 1_000_000
#: The chance that two sets at the threshold are not brought together stays below this.
MISSED = 1e-6
#: Bytes of text that are worked off at a time.
SLICE = 2 << 20


# -- bands that similar sets agree in ----------------------------------------------------


def band_rows(percent: int) -> int:
    """MinHash values in a band: as many as can be while two sets at the threshold agree in some band."""
    return next(rows for rows in range(5, 0, -1) if rows == 1 or (1 - (percent / 100) ** rows) ** (HASHES // rows) < MISSED)


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of a set that is not empty."""
    bands = HASHES // rows
    keys = np.arange(bands, dtype=np.uint64) << np.uint64(48)
    for column in signature(shingles)[: bands * rows].reshape(bands, rows).astype(np.uint64).T:
        keys = mixed(keys + column)
    return keys


def set_name(shingles: np.ndarray) -> int | None:
    """A number that stands for a set; None for an empty one."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else None


def _sets(rows: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words, first = word_hashes(part.column("text"), LOWER)
                found = list(shingle_sets(words, first, SHINGLE_WORDS))
                keys = [band_keys(s, rows).view(np.int64) if len(s) else None for s in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array(map(set_name, found), pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "keys"],
                )

    return sets


# -- the join of one group ---------------------------------------------------------------


class Group:
    """Sets that are joined with each other, and their inverted lists."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets], np.int64)
        _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles are numbered from the rarest to the most common one.
        number = np.empty(len(counts), np.int64)
        number[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.tokens = [np.sort(part) for part in np.split(number[tokens], np.cumsum(self.sizes)[:-1])]
        flat, owner = np.concatenate(self.tokens), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self._owners, self._first = owner[order], np.searchsorted(flat[order], np.arange(len(counts) + 1))
        # The lists of the first shingles of each set, in blocks by the place of the shingle in its set.
        place = np.arange(len(flat)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        early = np.flatnonzero(place < self.early(self.sizes)[owner])
        self._longest = int(self.sizes.max()) + 1
        block = flat[early] * self._longest + place[early]
        order = np.argsort(block, kind="stable")
        self._blocks, self._block_owners = block[order], owner[early][order]

    def early(self, sizes: np.ndarray) -> np.ndarray:
        """How many of its first shingles a set must look up: a similar set has one of them among its own first ones."""
        return sizes - (sizes * self.percent + 99) // 100 + 1

    def has_candidates(self, i: int) -> bool:
        """Whether another set may be similar. Blocks so far back that too few shingles follow for any size are skipped."""
        size = int(self.sizes[i])
        tokens = self.tokens[i][: int(self.early(self.sizes[i : i + 1])[0])]
        furthest = size * (100 - self.percent) // self.percent
        a = np.searchsorted(self._blocks, tokens * self._longest)
        b = np.searchsorted(self._blocks, tokens * self._longest + min(furthest, self._longest - 1), side="right")
        return any((self._block_owners[x:y] != i).any() for x, y in zip(a.tolist(), b.tolist(), strict=True) if y > x)

    def listed(self, tokens: np.ndarray) -> np.ndarray:
        """How many of these shingles each set holds."""
        lists = [self._owners[self._first[t] : self._first[t + 1]] for t in tokens.tolist()]
        return np.bincount(np.concatenate(lists), minlength=len(self.sizes)) if lists else np.zeros(len(self.sizes), np.int64)

    def answers(self, i: int, overlaps: np.ndarray) -> np.ndarray:
        """Which other sets are similar, by their overlaps with this one."""
        found = 100 * overlaps >= self.percent * (self.sizes + self.sizes[i] - overlaps)
        found[i] = False
        return found

    def join(self) -> Iterator[tuple[int, np.ndarray]]:
        """The sets that have links, each with a mask of the similar ones."""
        done = np.zeros(len(self.sizes), bool)
        for i in range(len(self.sizes)):
            if done[i]:
                continue
            done[i] = True
            if not self.has_candidates(i):
                continue
            overlaps = self.listed(self.tokens[i])
            found = self.answers(i, overlaps)
            if found.any():
                yield i, found
            for j in np.flatnonzero(found & ~done).tolist():
                mine, other = self.tokens[i], self.tokens[j]
                gone, new = np.setdiff1d(mine, other, assume_unique=True), np.setdiff1d(other, mine, assume_unique=True)
                done[j] = True
                yield j, self.answers(j, overlaps - self.listed(gone) + self.listed(new))


def linked(sets: list[np.ndarray], part: np.ndarray, copies: np.ndarray, percent: int, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first one that it is connected with, and the number of rows with a similar set.

    With ``across`` only links between different parts count; others are found where a part is joined with itself.
    """
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i, found in Group(sets, percent).join():
        if across:
            found = found & (part != part[i])
        links[i] = copies[found].sum()
        near = np.unique(label[found])
        near = near[near != label[i]]
        if len(near):
            every = np.append(near, label[i])
            label[np.isin(label, every)] = every.min()
    return label, links


def _join(percent: int):
    def join(group: pd.DataFrame) -> pd.DataFrame:
        words, first = word_hashes(pa.array(group["text"], pa.large_string()), LOWER)
        sets = list(shingle_sets(words, first, SHINGLE_WORDS))
        # Of rows that repeat an id some may hold another text, or the same once more.
        right = group["set_key"] == [set_name(s) for s in sets]
        kept = np.flatnonzero(right & ~group["set_key"].where(right).duplicated())
        keys, part, copies = (group[c].to_numpy()[kept] for c in ("set_key", "part", "copies"))
        label, links = linked([sets[i] for i in kept], part, copies, percent, across=group["low"].iloc[0] != group["high"].iloc[0])
        found = links > 0
        return pd.DataFrame({"set_key": keys[found], "other": keys[label[found]], "links": links[found]})

    return join


# -- the whole join ----------------------------------------------------------------------


def jaccard_join(documents: DataFrame, percent: int = 80, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``percent``, as compared in full.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored. Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that can be reached over links, itself included) and ``n_links`` (rows that it is linked with). Words are compared with A to Z in lower case; a text of
    fewer than five words is one shingle. A null, empty or blank text has no shingle and no links. Rows with a null id take part in nothing and
    come back with a null component. Rows that repeat an id are rows of their own.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(rows.mapInArrow(_sets(band_rows(percent)), "doc_id long, n_shingles long, set_key long, keys array<long>"), "jaccard_join")
    usable = sets.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("size"))
    classes = stored(classes, "jaccard_join")

    keyed = usable.select("set_key", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).where("first != last").select("key", "first")
    ties = keyed.join(shared, "key").where("set_key != first").select("set_key", "first").distinct()
    loose = connected_components(ties, "set_key", "first").withColumnRenamed("node", "set_key")

    # A part number for each set, then one copy of it for each pair of parts that it belongs to.
    sized = loose.join(classes, "set_key")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("size") / part_shingles).cast("int").alias("parts"))
    placed = sized.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("head", "set_key", "copies", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    texts = sieved(rows.withColumnRenamed("doc_id", "head"), "head", sized)
    found = stored(
        texts.join(placed, "head")
        .select("set_key", "copies", "component", "part", "low", "high", "text")
        .groupBy("component", "low", "high")
        .applyInPandas(_join(percent), "set_key long, other long, links long"),
        "jaccard_join",
    )
    groups = connected_components(found, "set_key", "other").withColumnRenamed("node", "set_key")
    smallest = groups.join(classes, "set_key").groupBy("component").agg(F.min("head").alias("component_id"))
    about = (
        classes.join(groups.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
        .join(found.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left")
        .select("set_key", F.coalesce("component_id", "head").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    has_id = F.col("doc_id").isNotNull()
    return (
        sets.select("doc_id", "n_shingles", "set_key")
        .join(about, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(has_id, F.coalesce("component_id", "doc_id")).alias("component_id"),
            F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        )
    )


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, linked where they share at least 80 % of their five-word shingles."""
    return jaccard_join(table(spark, folder, "documents"))
