"""SentencePiece segmentation with seeded merge dropout.

Byte-pair encoding joins neighbouring pieces, best pair first. With dropout each candidate merge is skipped with a given
probability, so the same word is cut in different ways, which makes models robust; the text can always be put together
again. Whether a merge is skipped is decided by a hash of the seed, the document, the word and its place, and the merge's place in
the word, so runs agree, no random state is carried along, and every occurrence of a word is cut anew.

Words do not influence each other, because no piece of the vocabulary goes on after a word's end. How a word is cut depends only on
which of its merges are skipped, so occurrences that skip the same merges share a stored result. Which ones an occurrence skips is
found step by step: the merges that come up without dropout are drawn, the cut without the skipped ones brings up further merges,
and so on until no further one is skipped. New combinations of a batch are worked off together: each word has its agenda of candidate
merges, and every step carries out the best of each. Very long words, such as texts without spaces, have an agenda of their own.

Unlike the SentencePiece library, the mark that stands for a space is written in bytes where the text itself holds it, so
decoding gives back every text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.span_cache import SpanCache, gathered
from cabstar.llm.stored import table
from cabstar.llm.wordhash import MULTIPLIER, hash_spans, mixed, slices, text_bytes

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
DROPOUT = 0.1
_NONE = np.int64(1) << 62
#: Merges are marked by hashes that fit an INT.
_MARK = np.uint64(0x7FFFFFFF)
_PLACE = (1 << 32) - 1
_ALL_BITS = (1 << 64) - 1
#: Stands where a piece was that has been merged with the one before it.
_GONE = -(1 << 40)
#: Size of the table of pairs.
PLACE_BITS = 19
PLACES = 1 << PLACE_BITS
#: Words of more bytes are cut one by one.
LONG_WORD = 256
#: Words that are cut together.
WORDS_AT_ONCE = 25_000
#: Bytes of text that are worked off at a time.
SLICE = 512 << 10


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback, as lookup tables."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in range(size)]
        pieces = {sp.id_to_piece(i): i for i in range(size) if not special[i]}
        # Scores fall with the order in which merges were learnt; equal scores keep equal ranks.
        scores = np.array([sp.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        merges = [
            (pieces[p[:cut]] * size + pieces[p[cut:]], i) for p, i in pieces.items() for cut in range(1, len(p)) if p[:cut] in pieces and p[cut:] in pieces
        ]
        merges.sort()
        self.size, self.joins = size, dict(merges)
        # A table by hash finds nearly all pairs; those whose place was taken are looked up in a sorted list.
        pairs, joined = np.array(merges or [(0, -1)], np.int32).T
        place = self._place(pairs)
        self._pairs, self._joined, self._crowded = np.full(PLACES, -2, np.int32), np.full(PLACES, -1, np.int32), np.zeros(PLACES, bool)
        self._pairs[place], self._joined[place] = pairs, joined
        rest = self._pairs[place] != pairs
        self._crowded[place[rest]] = True
        self._rest, self._rest_joined = np.append(pairs[rest], np.int32(0x7FFFFFFF)), np.append(joined[rest], np.int32(-1))
        if size * size >= 1 << 31:
            raise ValueError(f"a vocabulary of {size} pieces is too large: pairs are numbered in 31 bits")
        self.ranks = ranks.astype(np.int64)
        characters = sorted((ord(p), i) for p, i in pieces.items() if len(p) == 1 and p != SPACE)
        characters = sorted([*characters, (ord(" "), pieces[SPACE])])
        self.characters = np.array([c for c, _ in characters], np.int32)
        self.character_ids = np.array([i for _, i in characters], np.int32)
        content = [b""] * size
        for p, i in pieces.items():
            content[i] = p.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            content[i] = bytes([byte])
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_lengths = np.array([len(c) for c in content])
        self.content_starts = np.cumsum(self.content_lengths) - self.content_lengths

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACE_BITS)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make together, or -1."""
        pair = left * np.int32(self.size) + right
        pair[(left | right) < 0] = -1
        place = self._place(pair)
        found = self._pairs[place] == pair
        out = np.where(found, self._joined[place], -1)
        others = np.flatnonzero(self._crowded[place] & ~found)
        if len(others):
            at = np.searchsorted(self._rest, pair[others])
            out[others] = np.where(self._rest[at] == pair[others], self._rest_joined[at], -1)
        return out


def _limit(dropout: float) -> np.uint64:
    return np.uint64(min(int(dropout * 2**64), 2**64 - 1))


def _marks(starts: np.ndarray, middles: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """What stands for a merge within its word: a hash of the places where its two pieces start and where the next one does, or -1."""
    return mixed((starts << 42 | middles << 21 | (stops & 0x1FFFFF)).astype(np.uint64)) & _MARK


def _characters(model: PieceModel, text: bytes) -> np.ndarray:
    """The ids of single characters; one that the vocabulary lacks is -1 less its code point."""
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.int32)
    place = np.minimum(np.searchsorted(model.characters, points), len(model.characters) - 1)
    return np.where(model.characters[place] == points, model.character_ids[place], -1 - points)


@dataclass
class Cuts:
    """Words cut into pieces: all ids on end and the number of each word, and likewise the marks of all merges that came up."""

    ids: np.ndarray
    counts: np.ndarray
    marks: np.ndarray
    merges: np.ndarray


def segment(model: PieceModel, text: np.ndarray, lengths: np.ndarray, skipped: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Cuts:
    """Cut words, given as their UTF-8 bytes on end and the number of bytes of each.

    ``skipped`` tells for merges (numbers of the words, marks) which of them are left out.
    """
    n_words = len(lengths)
    word = np.repeat(np.arange(n_words), lengths)[text & 0xC0 != 0x80]  # bytes that begin a character
    counts = np.bincount(word, minlength=n_words)
    # Pieces by word and place in it. Two pieces of no word end the arrays, so that every piece has others after it.
    where = word << 32 | np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    where = np.append(where, [n_words << 32, (n_words + 1) << 32])
    ids = np.append(_characters(model, text.tobytes()), np.array([-1, -1], np.int32))
    met: list[np.ndarray] = []

    def agenda(at: np.ndarray) -> np.ndarray:
        """For pieces at these places: rank and place of the merge with the next piece, or ``_NONE``."""
        new = model.merge(ids[at], ids[at + 1])
        can = np.flatnonzero(new >= 0)
        first = at[can]
        here, after, stop = where[first], where[first + 1], where[first + 2]
        inside = after >> 32 == here >> 32
        if not inside.all():
            can, here, after, stop = can[inside], here[inside], after[inside], stop[inside]
        word, here = here >> 32, here & _PLACE
        marks = _marks(here, after & _PLACE, np.where(stop >> 32 == word, stop & _PLACE, -1))
        met.append(word.astype(np.uint64) << np.uint64(31) | marks)
        if skipped is not None:
            stay = ~skipped(word, marks)
            can, here = can[stay], here[stay]
        out = np.full(len(at), _NONE)
        out[can] = model.ranks[new[can]] << 32 | here
        return out

    done: list[tuple[np.ndarray, np.ndarray]] = []
    order = np.append(agenda(np.arange(len(word))), [_NONE, _NONE])
    counts = counts[counts > 0]
    while len(counts):
        first = np.cumsum(counts) - counts
        best = np.minimum.reduceat(order[:-2], first)
        active = best < _NONE
        if not active.all():
            over = np.append(np.repeat(~active, counts), [False, False])
            done.append((where[over], ids[over]))
            where, ids, order, counts, best = where[~over], ids[~over], order[~over], counts[active], best[active]
        hits = np.flatnonzero(order[:-2] == np.repeat(best, counts))  # one in each word
        ids[hits] = model.merge(ids[hits], ids[hits + 1])
        keep = np.ones(len(ids), bool)
        keep[hits + 1] = False
        where, ids, order = where[keep], ids[keep], order[keep]
        counts -= 1
        hits -= np.arange(len(hits))
        order[hits] = agenda(hits)
        left = hits[where[hits] & _PLACE > 0] - 1
        order[left] = agenda(left)
    marks = np.sort(np.concatenate(met))  # no merge comes up twice, as it joins a new piece
    merges = np.bincount((marks >> np.uint64(31)).astype(np.int64), minlength=n_words)
    if not done:
        return Cuts(np.empty(0, np.int64), np.zeros(n_words, np.int64), marks, merges)
    where, ids = (np.concatenate(x) for x in zip(*done, strict=True))
    ids, counts = _spelled(model, ids[np.argsort(where)], np.bincount(where >> 32, minlength=n_words))
    return Cuts(ids, counts, marks & _MARK, merges)


def _spelled(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words on end, and how many each has, with bytes for the characters that the vocabulary lacks."""
    lacking = np.flatnonzero(ids < 0)
    if not len(lacking):
        return ids, counts
    points = -1 - ids[lacking]
    sizes = np.ones(len(ids), np.int64)
    sizes[lacking] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    out = np.repeat(ids, sizes)
    out[out < 0] = model.byte_ids[np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
    return out, np.bincount(np.repeat(np.arange(len(counts)), counts), sizes, len(counts)).astype(np.int64)


def _mixed_one(x: int) -> int:
    """``mixed`` for a single value."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _ALL_BITS
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _ALL_BITS
    return x ^ x >> 31


def segment_long(model: PieceModel, word: bytes, key: int, dropout: float) -> np.ndarray:
    """The piece ids of one word of any length, in time that grows little faster than its length; ``key`` seeds the dropout.

    Pieces are linked to their neighbours, and the agenda is a heap of merges by rank and place.
    """
    ids, size, limit = _characters(model, word).tolist(), len(word.decode()), int(_limit(dropout))
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def propose(at: int) -> None:
        """Put the merge of the piece at this place with the next one on the agenda, if there is one that is not skipped."""
        middle = after[at]
        if middle >= size or ids[at] < 0 or ids[middle] < 0:
            return
        joined = model.joins.get(ids[at] * model.size + ids[middle], -1)
        if joined >= 0:
            stop = after[middle] if after[middle] < size else -1
            mark = _mixed_one((at << 42 | middle << 21 | (stop & 0x1FFFFF)) & _ALL_BITS) & int(_MARK)
            if _mixed_one(key ^ mark) >= limit:
                heapq.heappush(heap, (int(model.ranks[joined]), at, ids[at], ids[middle], joined))

    for at in range(size):
        propose(at)
    while heap:
        _, at, left, right, joined = heapq.heappop(heap)
        gone = after[at]
        if ids[at] != left or gone >= size or ids[gone] != right:
            continue  # one of the two has been merged with another piece since
        ids[at], ids[gone], after[at] = joined, _GONE, after[gone]
        if after[at] < size:
            before[after[at]] = at
        propose(at)
        if before[at] >= 0:
            propose(before[at])
    kept = np.array([i for i in ids if i != _GONE], np.int64)
    return _spelled(model, kept, np.array([len(kept)]))[0]


class Occurrences:
    """Words of a batch, each with the marks of the merges that it skips."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._data, self._starts, self._lengths = data, starts, ends - starts
        self.numbers = np.arange(len(starts))
        self.skipped, self.skips = np.empty(0, np.uint64), np.zeros(len(starts), np.int64)

    def go_on_with(self, some: np.ndarray, skipped: np.ndarray, skips: np.ndarray) -> None:
        """Keep the occurrences that ``some`` marks, and let each skip the given merges."""
        self.numbers = self.numbers[some]
        self.skipped, self.skips = skipped[np.repeat(some, skips)], skips[some]

    def words(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the chosen words on end, and the number of bytes of each."""
        at = self.numbers[chosen]
        return gathered(self._data, self._starts[at], self._lengths[at]), self._lengths[at]

    def skip_of(self, chosen: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """For ``segment``: whether a merge is among those that a word skips."""
        skips = self.skips[chosen]
        marks = gathered(self.skipped, (np.cumsum(self.skips) - self.skips)[chosen], skips)
        known = np.sort(np.repeat(np.arange(len(chosen), dtype=np.uint64) << np.uint64(31), skips) | marks)

        def skipped(word: np.ndarray, marks: np.ndarray) -> np.ndarray:
            wanted = word.astype(np.uint64) << np.uint64(31) | marks
            return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted if len(known) else np.zeros(len(word), bool)

        return skipped


class DropoutCodec:
    """Encodes and decodes whole texts; a text is preceded by a space, as the model expects."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> None:
        self.model, self.dropout = PieceModel(model), dropout
        self._seed = mixed(np.array([seed], np.uint64))[0]
        self._known = SpanCache(self._cut_new)

    def _cut_new(self, words: Occurrences, chosen: np.ndarray, _: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the cache: of each word the number of its ids, the ids, and the marks of the merges that came up."""
        values, lengths = [], []
        for at in range(0, len(chosen), WORDS_AT_ONCE):
            part = chosen[at : at + WORDS_AT_ONCE]
            cuts = segment(self.model, *words.words(part), words.skip_of(part))
            word = np.concatenate((np.arange(len(part)), np.repeat(np.arange(len(part)), cuts.counts), np.repeat(np.arange(len(part)), cuts.merges)))
            values.append(np.concatenate((cuts.counts, cuts.ids, cuts.marks.astype(np.int64)))[np.argsort(word, kind="stable")])
            lengths.append(1 + cuts.counts + cuts.merges)
        return np.concatenate(values), np.concatenate(lengths)

    def _cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words on end, and the number of each. ``keys`` stand for the words, ``own`` for the single occurrences."""
        counts, begins, n_ids, parts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), 0, []

        def settle(numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
            nonlocal n_ids
            counts[numbers], begins[numbers] = sizes, n_ids + np.cumsum(sizes) - sizes
            n_ids += len(ids)
            parts.append(ids)

        long = ends - starts > LONG_WORD
        for i in np.flatnonzero(long).tolist():
            ids = segment_long(self.model, data[starts[i] : ends[i]].tobytes(), int(own[i]), self.dropout)
            settle(np.array([i]), ids.astype(np.int32), np.array([len(ids)]))
        words = Occurrences(data, starts, ends)
        words.go_on_with(~long, words.skipped, words.skips)
        state = keys[words.numbers]
        while len(words.numbers):
            numbers = words.numbers
            every = np.arange(len(numbers))
            values, lengths = self._known(words, every, every, state)
            at = np.cumsum(lengths) - lengths
            sizes = values[at].astype(np.int64)
            if self.dropout > 0:
                merges = lengths - 1 - sizes
                marks = gathered(values, at + 1 + sizes, merges).astype(np.uint64)
                word = np.repeat(every, merges)
                hit = mixed(own[numbers][word] ^ marks) < _limit(self.dropout)
                skipped, skips = marks[hit], np.bincount(word[hit], minlength=len(numbers))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(skipped + np.uint64(1)), dtype=np.uint64)))
                last = np.cumsum(skips)
                now = keys[numbers] + sums[last] - sums[last - skips]
                final = now == state
            else:
                skipped, skips, now, final = words.skipped, words.skips, state, np.ones(len(numbers), bool)
            sizes = sizes[final]
            settle(numbers[final], gathered(values, at[final] + 1, sizes), sizes)
            words.go_on_with(~final, skipped, skips)
            state = now[~final]
        return gathered(np.concatenate(parts), begins, counts), counts

    def encode(self, texts: pa.Array, doc_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and the n + 1 offsets of the texts in them. An empty text has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
        # A word takes the spaces before it along.
        cut = (data == 0x20) & (np.concatenate(([0], data[:-1])) != 0x20)
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys = hash_spans(data, starts, ends) + self._seed
        first = np.searchsorted(starts, offsets)
        place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
        own = mixed(keys + mixed(np.repeat(doc_keys, np.diff(first)) + place.astype(np.uint64)))
        ids, counts = self._cut(data, starts, ends, keys, own)
        return ids, np.concatenate(([0], np.cumsum(counts)))[first]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that was encoded, as UTF-8."""
        return self.decode_each(ids, np.array([0, len(ids)]))[0]

    def decode_each(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The texts whose ids lie between the offsets, without the space that was put before each."""
        lengths = self.model.content_lengths[ids]
        whole = gathered(self.model.content, self.model.content_starts[ids], lengths).tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets].tolist()
        return [whole[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def copy_numbers(ids: np.ndarray, first: int = 0) -> np.ndarray:
    """How many rows with the same id come right before each row; ``first`` such rows come before the first one."""
    starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    lengths = np.diff(np.append(starts, len(ids)))
    out = np.arange(len(ids)) - np.repeat(starts, lengths)
    out[: lengths[0]] += first
    return out


@lru_cache(maxsize=1)
def worker_codec(model: bytes, dropout: float, seed: int) -> DropoutCodec:
    """The codec of a Python worker, which keeps what it has cut from one task to the next."""
    return DropoutCodec(model, dropout, seed)


def encode_documents(documents: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``token_ids``, ``n_tokens``, and whether they decode to the text.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``. A null text counts as empty and has no ids. The same seed, id and text
    give the same ids; another seed cuts differently. So do further copies of a document, which are rows with the same id right after one another.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(model, dropout, seed)
        last, copies = None, 0
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                doc_ids = part.column("doc_id")
                numbers = doc_ids.fill_null(-1).to_numpy()
                copy = copy_numbers(numbers, copies if numbers[0] == last else 0)
                last, copies = numbers[-1], copy[-1] + 1
                ids, offsets = codec.encode(part.column("text"), mixed(numbers.astype(np.uint64)) + copy.astype(np.uint64) * MULTIPLIER)
                data, places = text_bytes(part.column("text"))
                decoded = codec.decode_each(ids, offsets)
                whole = data.tobytes()
                same = [text == whole[a:b] for text, a, b in zip(decoded, places[:-1].tolist(), places[1:].tolist(), strict=True)]
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([doc_ids, tokens, pa.array(np.diff(offsets)), pa.array(same)], names=["doc_id", "token_ids", "n_tokens", "lossless"])

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, lossless boolean")


def decode_documents(encoded: DataFrame, model: bytes, token_ids: str | Column = "token_ids") -> DataFrame:
    """The texts of encoded documents: ``doc_id`` and ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = DropoutCodec(model)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int64)).decode() for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    columns = encoded.select("doc_id", (F.col(token_ids) if isinstance(token_ids, str) else token_ids).alias("token_ids"))
    return columns.mapInArrow(decode, "doc_id long, text string")


def model_file(name: str = MODEL) -> bytes:
    """A model from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces with one merge in ten skipped."""
    return encode_documents(table(spark, folder, "documents"), model_file())
