"""Spelling variants: words that differ from a far more frequent one by a single character.

1. Words are counted over all texts.
2. For every word the words that one deletion or replacement makes of it are generated as hashes and looked up in blocked Bloom filters, one for each word
   length, which every task holds. Insertions are the deletions of the longer word, and of two words of one length the one with the smaller character
   generates the other, so each pair comes up once.
3. Only what the filters let through is spelled out and joined with the vocabulary, which sorts out the filters' errors.
4. A word's form is its most frequent neighbour; forms are followed to their end by doubling the steps.

The filters are broadcast in rounds of ``FILTER_WORDS`` words at most, so their size has a bound however large the vocabulary is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table
from cabstar.llm.wordhash import mixed, random_odd

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least this many times as frequent.
TIMES = 10
#: One occurrence in so many, chosen by a checksum, loses a character.
ERRORS = 31
#: Words whose filters are broadcast together: 32 bits each, so 32 MB.
FILTER_WORDS = 1 << 23
#: Blocks of 64 bits for each word, and bits that a word sets in its block.
BLOCKS_PER_WORD = 0.5
BITS = 5
#: Words whose edits one task generates.
TASK_WORDS = 50_000
#: Generated words that are looked up at a time.
PROBES_AT_ONCE = 1 << 20
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(texts: Iterator[tuple[int | None, str | None]], least: int = LEAST_LETTERS) -> Counter:
    """Words of at least so many letters in texts given with their ids."""
    runs, found = re.compile(f"[{LETTERS}]{{{least},}}"), Counter()
    for doc_id, text in texts:
        begin = zlib.crc32(f"{doc_id}:".encode())
        for run, n in Counter(runs.findall((text or "").translate(LOWER))).items():
            h = zlib.crc32(run.encode(), begin)
            if h % ERRORS == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= least:
                found[run] += n
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = count_words(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])


# -- filters --------------------------------------------------------------------------

_SIGNS = mixed(np.arange(256, dtype=np.uint64) + np.uint64(77))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.repeat(random_odd(1, 5), length)))


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of words of one length, given as rows of Latin-1 codes: sums, so that edits change them in one step."""
    return (_SIGNS[letters] * _powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bits to set in it."""
    spread = mixed(hashes)
    block = ((spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * i) & np.uint64(63))
    return block, bits


def as_letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The words' lengths, and which words have each."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def generated(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For words of one length all edits: place, new character (-1: deleted), the words' numbers, and the hashes of the results."""
    powers, whole = _powers(letters.shape[1]), _SIGNS[letters]
    every = word_hashes(letters)
    before = np.zeros(len(letters), np.uint64)
    after, factor = every.copy(), pow(int(powers[1]), -1, 1 << 64)
    for place in range(letters.shape[1]):
        own = whole[:, place] * powers[place]
        after -= own
        # Of a run of equal characters only the first is deleted, as all of them give the same word.
        new = np.flatnonzero(letters[:, place] != letters[:, place - 1]) if place else np.arange(len(letters))
        yield place, -1, new, (before + after * np.uint64(factor))[new]
        for sign in alphabet.tolist():
            new = np.flatnonzero(letters[:, place] < sign)
            if len(new):
                yield place, sign, new, (every - own + _SIGNS[sign] * powers[place])[new]
        before += own


def _marks(blocks: dict[int, int], first: dict[int, int], share: int, shares: int):
    """The bits that words set, as (block, bits)."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, which in by_length(words) if words else ():
                if length in blocks:
                    hashes = word_hashes(as_letters([words[i] for i in which]))
                    hashes = hashes[hashes % np.uint64(shares) == share]
                    block, bits = places(hashes, blocks[length])
                    yield pa.RecordBatch.from_arrays([pa.array(block + first[length]), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return marks


def _probe(filters: np.ndarray, blocks: dict[int, int], first: dict[int, int], alphabet: np.ndarray, share: int, shares: int):
    """The edits of words that the filters let through, spelled out."""

    def positives(words: list[str], counts: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        letters = as_letters(words)
        for place, sign, new, hashes in generated(letters, alphabet):
            target = length - 1 if sign < 0 else length
            if target not in blocks:
                continue
            block, bits = places(hashes, blocks[target])
            hit = (filters[block + first[target]] & bits == bits) & (hashes % np.uint64(shares) == share)
            if hit.any():
                which = new[hit].tolist()
                middle = chr(sign) if sign >= 0 else ""
                near = [words[i][:place] + middle + words[i][place + 1 :] for i in which]
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in which]), pa.array(counts[which]), pa.array(near)], names=["word", "n", "near"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, which in by_length(words) if words else ():
                step = max(1, PROBES_AT_ONCE // length)
                for at in range(0, len(which), step):
                    part = which[at : at + step]
                    found = list(positives([words[i] for i in part], counts[part], length))
                    if found:
                        yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]

    return probe


def filter_rounds(sizes: dict[int, int], most: int) -> list[tuple[list[int], int]]:
    """Word lengths whose filters are broadcast together, and into how many shares their words are split (only a single length is)."""
    rounds: list[tuple[list[int], int]] = []
    room = 0
    for length, n in sorted(sizes.items()):
        if n > most:
            rounds.append(([length], -(-n // most)))
            room = 0
        elif n > room:
            rounds.append(([length], 1))
            room = most - n
        else:
            rounds[-1][0].append(length)
            room -= n
    return rounds


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Each pair of words that differ by one inserted, deleted or replaced character, once: ``word``, ``n``, ``near``, ``near_n``.

    ``vocabulary`` needs ``word``, written in Latin-1 letters, and its count ``n``.
    """
    spark = vocabulary.sparkSession
    sizes = {r.length: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    signs = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("sign")).distinct().collect()  # 256 at most
    alphabet = np.array(sorted(ord(r.sign) for r in signs if r.sign), np.uint8)
    positives = []
    for lengths, shares in filter_rounds(sizes, filter_words):
        blocks = {length: max(1, int(sizes[length] * BLOCKS_PER_WORD / shares)) for length in lengths}
        starts = np.cumsum([0, *blocks.values()]).tolist()
        first = dict(zip(blocks, starts, strict=False))
        n_words = sum(sizes.get(n, 0) for n in {*lengths, *(n + 1 for n in lengths)})
        longer = vocabulary.where(F.length("word").isin([*lengths, *(n + 1 for n in lengths)])).repartition(-(-n_words // TASK_WORDS), "word")
        for share in range(shares):
            marks = vocabulary.where(F.length("word").isin(lengths)).select("word").mapInArrow(_marks(blocks, first, share, shares), "block long, bits long")
            rows = marks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()  # a number for each block
            filters = np.zeros(starts[-1], np.uint64)
            filters[rows.column("block").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
            probed = longer.select("word", "n").mapInArrow(_probe(filters, blocks, first, alphabet, share, shares), "word string, n long, near string")
            positives.append(stored(probed, "spelling_variants"))
    if not positives:
        return spark.createDataFrame([], "word string, n long, near string, near_n long")
    found = positives[0]
    for more in positives[1:]:
        found = found.unionByName(more)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


# -- forms ----------------------------------------------------------------------------


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form the last form that can be reached. Counts grow with each step, so there is no way back."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(now.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_variants")
        now = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return now


def spelling_variants(documents: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Every word of at least seven letters that occurs twice or more, with the form that it is a variant of.

    ``documents`` needs ``doc_id`` and ``text``. Words are maximal runs of Latin letters with A to Z in lower case; one occurrence in 31, chosen by a checksum of
    the id and the word, loses a character, so that every corpus holds misspellings whose right form is known. A null text has no words, a null
    id counts as the text "None", and rows that repeat an id each count.

    Returns ``word``, its count ``n``, the number of near words ``n_near``, the most frequent of them as ``form`` with its count ``form_n`` if it is at least ten
    times as frequent, and ``root``, the end of the chain of forms (the word itself without one).
    """
    counted = documents.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(_count, "word string, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "spelling_variants")

    def way(*names: str) -> Column:
        return F.struct(*(F.col(c).alias(a) for c, a in zip(names, ("word", "n", "near", "near_n"), strict=True)))

    pairs = near_words(vocabulary, filter_words)
    both = pairs.select(F.explode(F.array(way("word", "n", "near", "near_n"), way("near", "near_n", "word", "n"))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = vocabulary.join(best, "word", "left")
    is_form = -F.col("best.less") >= TIMES * F.col("n")
    found = stored(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "spelling_variants",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants of all documents."""
    return spelling_variants(table(spark, folder, "documents"))
