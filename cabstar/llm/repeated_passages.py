"""Removal of long passages that an earlier document already holds.

A passage is repeated where a window of ``WINDOW`` consecutive words also stands in a document with a
smaller id. Every word under such a window goes.

Comparing every document with an automaton of every other would take time that grows with the square of
the corpus, so the work is dealt out first:

1. Of each window, the run of ``ANCHOR`` words with the least hash is an anchor. Equal windows choose
   equal anchors, so a window whose anchor stands in one document only is not repeated.
2. For each anchor that several documents share, the one with the smallest id is the reference. A suffix
   automaton is built of the reference's shared passages, and the other documents stream past it; where the
   matching statistics reach the window length, the window stands in the reference. A reference that very
   many documents share is sent to several tasks, each with some of them.
3. A window may stand in two documents yet not in the reference of its anchor. Windows that matched nothing
   there are compared among each other, by hash, with the smallest id for each.

Documents with the same words as an earlier one are recognised at the start and go as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.automaton import SuffixAutomaton
from cabstar.llm.stored import sieved, stored, table
from cabstar.llm.wordhash import SEPARATORS, hash_spans, mixed, runs, slices, text_bytes, window_hashes, word_hashes

WINDOW = 50
ANCHOR = 33
#: Anchors of other documents that one task compares with a reference.
ANCHORS_PER_TASK = 200_000


def anchors(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors that the windows of one text choose."""
    hashes = window_hashes(words, anchor)
    wide = window - anchor + 1
    if len(hashes) < wide:
        return hashes[:0], np.empty(0, np.int64)
    # The position in the low bits decides ties and comes out together with the minimum.
    place = np.uint64((1 << 28) - 1)
    least = (hashes & ~place) | (np.arange(len(hashes), dtype=np.uint64) & place)
    done = 1
    while done < wide:
        step = min(done, wide - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    chosen = least[np.concatenate(([True], least[1:] != least[:-1]))]
    position = np.unique((chosen & place).astype(np.int64))
    return hashes[position], position


def _text_hash(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _outline(window: int, anchor: int):
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = runs(~SEPARATORS[data], offsets)
                words = hash_spans(data, starts, ends)
                whole = data.tobytes()
                rows = []
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    own = words[first[i] : first[i + 1]]
                    hashes, places = anchors(own, window, anchor)
                    order = mixed(own + np.arange(len(own), dtype=np.uint64))
                    rows.append(
                        (
                            doc_id,
                            len(own),
                            int(order.sum().astype(np.int64)),
                            _text_hash(whole[offsets[i] : offsets[i + 1]].split()),
                            hashes.astype(np.int64),
                            places.astype(np.int32),
                        )
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), OUTLINE.types, strict=True)], schema=OUTLINE
                )

    return outline


OUTLINE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("words_key", pa.int64()),
        ("kept_sha256", pa.string()),
        ("anchors", pa.list_(pa.int64())),
        ("places", pa.list_(pa.int32())),
    ]
)


def _passages(window: int, anchor: int):
    """For each document and reference: the passages around the anchors that they share, as word hashes."""
    reach = window - anchor

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = word_hashes(part.column("text"))
                rows = []
                for i, (doc_id, shared) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("shared").to_pylist(), strict=True)):
                    own = words[first[i] : first[i + 1]]
                    by_reference: dict[tuple[int, int], list[tuple[int, bool]]] = {}
                    for x in shared:
                        by_reference.setdefault((x["reference"], x["tasks"]), []).append((x["place"], x["crowded"]))
                    for (reference, tasks), found in by_reference.items():
                        found.sort()
                        cuts: list[list] = []
                        for place, many in found:
                            if not cuts or place - reach > cuts[-1][1]:
                                cuts.append([max(0, place - reach), 0, False])
                            cuts[-1][1] = min(len(own), place + window)
                            cuts[-1][2] |= many
                        for task in range(tasks) if reference == doc_id else [doc_id % tasks]:
                            rows += [(reference, task, doc_id, a, crowded, own[a:b].tobytes()) for a, b, crowded in cuts]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(PASSAGE.names, row, strict=True)) for row in rows], schema=PASSAGE)

    return passages


PASSAGE = pa.schema(
    [("reference", pa.int64()), ("task", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("crowded", pa.bool_()), ("words", pa.binary())]
)


def _match(window: int):
    """Stream the passages past the automaton of their reference, whose own passages come first."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, automaton = None, SuffixAutomaton()
        for batch in batches:
            doc_ids, first, last, keys = [], [], [], []
            for row in batch.to_pylist():
                if (row["reference"], row["task"]) != now:
                    now, automaton = (row["reference"], row["task"]), SuffixAutomaton()
                words = np.frombuffer(row["words"], np.uint64)
                if row["doc_id"] == row["reference"]:
                    automaton.add(words.tolist())
                    continue
                reached = np.fromiter(automaton.matching_statistics(words.tolist()), np.int64, len(words))[window - 1 :] >= window
                edges = np.flatnonzero(np.diff(np.concatenate(([False], reached, [False])).astype(np.int8)))
                found = [(row["start"] + a, row["start"] + b - 1, None) for a, b in edges.reshape(-1, 2).tolist()]
                if row["crowded"] and not reached.all():
                    hashes = window_hashes(words, window).astype(np.int64)
                    found += [(row["start"] + i, row["start"] + i, int(hashes[i])) for i in np.flatnonzero(~reached).tolist()]
                for a, b, key in found:
                    doc_ids.append(row["doc_id"])
                    first.append(a)
                    last.append(b)
                    keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (doc_ids, first, last, keys)], names=["doc_id", "first", "last", "key"]
            )

    return match


def _without(window: int):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, windows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "windows")), strict=True):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for x in windows:
                    gone[x["first"]] += 1
                    gone[x["last"] + window] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                kept = [w for w, out in zip(words, gone.tolist(), strict=True) if not out]
                rows.append((doc_id, int(gone.sum()), _text_hash(kept), b" ".join(kept).decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_removed", "kept_sha256", "kept_text"]
            )

    return without


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """What is left of every document once passages of earlier documents are taken out.

    ``documents`` needs ``doc_id`` (BIGINT, without null or repeated values) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    space) and ``kept_text`` (those words, or null where nothing was removed and the text stands as it is).
    A null text has no words. Rows without an id are left out; of rows that repeat one, the first by text counts.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    outline = ", ".join(f"{f.name} {k}" for f, k in zip(OUTLINE, ("long", "long", "long", "string", "array<long>", "array<int>"), strict=True))
    docs = stored(texts.where("doc_id IS NOT NULL").mapInArrow(_outline(window, anchor), outline), "repeated_passages")

    long = docs.where(F.col("n_words") >= window)
    copies = long.groupBy("words_key", "n_words").agg(F.min("doc_id").alias("first_copy"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = (
        long.select("doc_id", "words_key", "n_words").join(copies, ["words_key", "n_words"]).where("doc_id > first_copy").select("doc_id")
    )
    copied = stored(copied, "repeated_passages")

    chosen = (
        long.join(copied, "doc_id", "left_anti")
        .select("doc_id", F.explode(F.arrays_zip("anchors", "places")).alias("a"))
        .select("doc_id", F.col("a.anchors").alias("anchor"), F.col("a.places").alias("place"))
    )
    shared = chosen.groupBy("anchor").agg(
        F.min("doc_id").alias("reference"), F.max("doc_id").alias("latest"), F.count(F.lit(1)).alias("n")
    )
    shared = stored(shared.where("reference < latest").drop("latest"), "repeated_passages")
    loads = shared.groupBy("reference").agg(F.ceil(F.sum("n") / ANCHORS_PER_TASK).cast("int").alias("tasks"))
    links = (
        chosen.join(shared.join(loads, "reference"), "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("reference", "tasks", "place", (F.col("n") > 2).alias("crowded"))).alias("shared"))
    )
    links = stored(links, "repeated_passages")

    candidates = stored(sieved(texts, "doc_id", links).join(links, "doc_id").select("doc_id", "text", "shared"), "repeated_passages")
    matched = (
        candidates.mapInArrow(_passages(window, anchor), "reference long, task int, doc_id long, start long, crowded boolean, words binary")
        .repartition("reference", "task")
        .sortWithinPartitions("reference", "task", "doc_id", "start")
        .mapInArrow(_match(window), "doc_id long, first long, last long, key long")
    )
    matched = stored(matched, "repeated_passages")
    others = matched.where("key IS NOT NULL")
    earliest = others.groupBy("key").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    windows = (
        matched.where("key IS NULL")
        .select("doc_id", "first", "last")
        .union(others.join(earliest, "key").where("doc_id > earliest").select("doc_id", "first", "last"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "last")).alias("windows"))
    )
    cut = (
        candidates.select("doc_id", "text")
        .join(windows, "doc_id")
        .mapInArrow(_without(window), "doc_id long, n_removed long, kept_sha256 string, kept_text string")
    )
    gone = copied.select(
        "doc_id", F.lit(None).cast("long").alias("n_removed"), F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("").alias("kept_text")
    )
    changed = cut.union(gone).select("doc_id", "n_removed", F.col("kept_sha256").alias("new_sha256"), "kept_text")
    return (
        docs.select("doc_id", "n_words", "kept_sha256")
        .join(changed, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("new_sha256").isNull(), F.lit(0)).otherwise(F.coalesce("n_removed", "n_words")).cast("long").alias("n_removed"),
            F.coalesce("new_sha256", "kept_sha256").alias("kept_sha256"),
            "kept_text",
        )
    )


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and the hash of the rest, for every document."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")
