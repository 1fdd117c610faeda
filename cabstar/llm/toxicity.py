"""Toxic passages, found as maximum-scoring segments of word log-odds.

Fitting counts, over labelled texts, in how many toxic and how many clean ones each word beginning stands.
The log-odds of a beginning, with a Dirichlet prior that expects it equally often in both classes, is its
score; a beginning seen once is held near zero, one seen often counts in full. All other words count a little
below zero, so a run of ordinary words ends a passage.

Scoring finds, in linear time, every maximal segment: a run of words whose sum cannot be raised by making it
longer or shorter. How high the best segment of a clean text of n words reaches follows an extreme-value law,
whose two parameters are fitted on the labelled texts, each scored as if it had not taken part in the counts. The chance of a clean text reaching a segment's sum, set against the share of toxic
texts, gives the text's score between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table
from cabstar.llm.wordhash import LOWER, hash_spans, runs, slices, text_bytes

#: Labelled texts that are used to fit at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: A passage is reported if a clean text of that length reaches its sum with at most this chance.
SIGNIFICANCE = 0.01
#: A text with at least this score is called toxic.
TOXIC_FROM = 0.7
#: A word is a run of letters: a to z and every byte of a letter outside ASCII, up to U+07FF. Scripts beyond, many of which are
#: written without spaces, have a word beginning at each character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("a") : ord("z") + 1] = True
LETTERS[128:] = True
#: Bytes of the word beginnings that are counted, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Bytes that a word takes in which begins at a character of a script without spaces.
UNSPACED_BYTES = 24
#: Bytes of text that are scored at a time.
SLICE = 1 << 20
#: Weight of the prior, in texts.
PRIOR = 4.0
#: What an ordinary word takes from a passage, and every scored word from its log-odds.
DRIFT = 1.0
#: Beginnings with lower log-odds are ordinary.
LEAST_LOG_ODDS = 1.75


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, in order, and the word offsets of the texts. Together the words cover every letter."""
    wide = data >= 0xE0  # the first byte of a character beyond U+07FF
    if not wide.any():
        return runs(LETTERS[data], offsets)
    begins = np.flatnonzero(wide)
    sizes = np.where(data[begins] >= 0xF0, 4, 3)
    for i in range(1, 4):
        wide[begins[sizes > i] + i] = True
    starts, ends, _ = runs(LETTERS[data] & ~wide, offsets)
    _, wide_ends, _ = runs(wide, offsets)
    stops = np.minimum(wide_ends[np.searchsorted(wide_ends, begins, side="right")], begins + UNSPACED_BYTES)
    starts, ends = np.concatenate((starts, begins)), np.concatenate((ends, stops))
    order = np.argsort(starts)
    return starts[order], ends[order], np.searchsorted(starts[order], offsets)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the counted beginnings and of the whole word, one row for each word, and the word offsets of the texts."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    found = np.empty((len(starts), len(BEGINNINGS) + 1), np.uint64)
    for i, length in enumerate(BEGINNINGS):
        found[:, i] = hash_spans(data, starts, np.minimum(ends, starts + length))
    found[:, -1] = hash_spans(data, starts, ends)
    return found, first


def log_odds(toxic: Column, clean: Column, n_toxic: float, n_clean: float) -> Column:
    """Log-odds of standing in a toxic text, shrunk by a prior that is proportional to the class sizes."""
    share = n_toxic / max(1.0, n_toxic + n_clean)
    prior_toxic, prior_clean = PRIOR * share, PRIOR * (1 - share)
    return F.log((toxic + prior_toxic) / (n_toxic + prior_toxic) * (n_clean + prior_clean) / (clean + prior_clean))


def segments(positions: np.ndarray, scores: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, as (first word, last word, sum).

    Only words above zero are given, with their positions; all others score ``-drift``. The scan keeps the
    segments found so far with the running sums before and after them, and for each the latest earlier one that starts
    below it. A new segment is joined to the latest that starts below it if it ends higher. The links skip all in between, which no later
    search looks at again, so the time is in proportion to the words given.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, -1
    for place, score in zip(positions.tolist(), scores.tolist(), strict=True):
        total -= drift * (place - at - 1)
        start, before, total, at = place, total, total + score, place
        below = len(found) - 1
        while below >= 0 and found[below][2] >= before:
            below = found[below][4]
        while below >= 0 and found[below][3] < total:
            start, _, before, _, further = found[below]
            del found[below:]
            below = further
        found.append((start, place, before, total, below))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Scores of word beginnings, sorted by hash, and the law that turns passage sums into a score."""

    beginnings: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    height: float = 1.0
    intercept: float = -2.0
    slope: float = 1.0

    def word_scores(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the scored words of a text. Every occurrence counts in full, wherever it stands."""
        if not len(self.beginnings) or not len(features):
            return np.empty(0, np.int64), np.empty(0)
        place = np.minimum(np.searchsorted(self.beginnings, features), len(self.beginnings) - 1)
        each = np.where(self.beginnings[place] == features, self.scores[place], 0.0)
        positions = np.flatnonzero(each.any(axis=1))
        return positions, each[positions].max(axis=1) - DRIFT

    def surprise(self, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the log of the chance that a clean text of so many words holds a passage of that sum."""
        expected = self.height * np.maximum(n_words, 1) * np.exp(-self.decay * np.minimum(total, 600 / self.decay))
        return np.where(total > 0, -np.log(np.maximum(-np.expm1(-expected), 1e-30)), 0.0)  # no passage is no surprise

    def score(self, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.surprise(total, n_words), -30, 30)))


def calibrate(model: ToxicityModel, totals: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law on clean texts, then the odds of being toxic against the surprise."""
    clean = totals[toxic == 0]
    if len(clean) and clean.max() > 0:
        level = np.quantile(clean, 0.9)
        above = clean > level if (clean > level).any() else clean >= level
        model.decay = float(np.clip(np.log(2) / max(np.median(clean[above] - level), 1e-3), 0.5, 5.0))
        model.height = float(max(above.mean(), 1e-6) * np.exp(model.decay * level) / max(n_words[toxic == 0].mean(), 1))
    else:
        model.height = 1.0 / max(float(n_words.mean()) if len(n_words) else 1.0, 1.0)
    if not 0 < toxic.sum() < len(toxic):
        return model
    x = np.column_stack((np.ones(len(totals)), model.surprise(totals, n_words)))
    weights = np.array([np.log(toxic.mean()), 0.5])
    for _ in range(50):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (toxic - p) - np.array([0.0, 0.1]) * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 0.1])
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    model.intercept, model.slope = float(weights[0]), float(max(weights[1], 1e-3))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many clean texts a beginning stands, summed up batch by batch."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            found, first = word_features(part.column("text"))
            sets = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            keys, place = np.unique(np.concatenate(sets), return_inverse=True)
            toxic = np.repeat(part.column("toxic").to_numpy(), [len(s) for s in sets])
            counts = [np.bincount(place[toxic == kind], minlength=len(keys)) for kind in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *map(pa.array, counts)], names=["beginning", "clean", "toxic"])


def _best(models: list[ToxicityModel]):
    """The best passage sum of each sample text, by the scores without that text (by its label)."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, first = word_features(part.column("text"))
                totals = []
                for i, toxic in enumerate(part.column("toxic").to_pylist()):
                    scored = models[toxic].word_scores(found[first[i] : first[i + 1]])
                    totals.append(max((s for _, _, s in segments(*scored)), default=0.0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(totals, pa.float64()), pa.array(np.diff(first)), part.column("toxic")], names=["total", "n_words", "toxic"]
                )

    return best


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from labelled texts: ``documents`` with ``doc_id`` and ``text``, ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    At most ``sample_rows`` labels are used. Rows without an id, a text or a label are passed over. Without
    any label of one class every text gets the same low score.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = stored(
        documents.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")  # at most sample_rows rows
        .select("text", "toxic"),
        "toxicity",
    )
    sizes = {r["toxic"]: float(r["count"]) for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0.0), sizes.get(1, 0.0)
    counts = sample.mapInArrow(_count, "beginning long, clean long, toxic long").groupBy("beginning")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = F.col("clean"), F.col("toxic")
    scored = counts.where("toxic > 0").select(
        "beginning",
        log_odds(toxic, F.greatest(clean - 1, F.lit(0)), n_toxic, n_clean).alias("without_clean"),
        log_odds(toxic - 1, clean, n_toxic, n_clean).alias("without_toxic"),
        log_odds(toxic, clean, n_toxic, n_clean).alias("all"),
    )
    rows = scored.where(F.greatest("without_clean", "all") >= LEAST_LOG_ODDS).toPandas()
    keys = rows["beginning"].to_numpy().astype(np.int64).astype(np.uint64)
    order = np.argsort(keys)
    models = []
    for name in ("without_clean", "without_toxic", "all"):
        scores = rows[name].to_numpy(dtype=float)[order]
        models.append(ToxicityModel(keys[order][scores >= LEAST_LOG_ODDS], scores[scores >= LEAST_LOG_ODDS]))
    seen = sample.mapInArrow(_best(models[:2]), "total double, n_words long, toxic long").toPandas()
    return calibrate(models[2], *(seen[c].to_numpy(dtype=float) for c in ("total", "n_words", "toxic")))


def _score(model: ToxicityModel):
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, first = word_features(part.column("text"))
                data, offsets = text_bytes(part.column("text"))
                starts, ends, _ = word_spans(LOWER[data], offsets)
                totals, passages = np.zeros(len(part)), []
                for i in range(len(part)):
                    hits = segments(*model.word_scores(found[first[i] : first[i + 1]]))
                    totals[i] = max((s for _, _, s in hits), default=0.0)
                    sure = [x for x in hits if model.surprise(np.array(x[2]), np.array(first[i + 1] - first[i])) >= -np.log(SIGNIFICANCE)]
                    letters = np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80) if sure else None
                    passages.append(
                        [
                            {
                                "start": int(letters[starts[first[i] + a] - offsets[i]]) - 1,
                                "end": int(letters[ends[first[i] + b] - offsets[i] - 1]),
                                "total": total,
                            }
                            for a, b, total in sure
                        ]
                    )
                scores = model.score(totals, np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array(passages, passage)], names=["doc_id", "score", "passages"]
                )

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``score`` from 0 to 1, and the toxic ``passages``.

    A passage is given by the code points where it starts and ends (end exclusive) and its sum of log-odds.
    A null text counts as empty, and an empty text gets the lowest score.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _score(model), "doc_id long, score double, passages array<struct<start: long, end: long, total: double>>"
    )


def without_toxic(documents: DataFrame, model: ToxicityModel, below: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is under ``below``. A null text is kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, first = word_features(part.column("text"))
                totals = [
                    max((s for _, _, s in segments(*model.word_scores(found[a:b]))), default=0.0) for a, b in zip(first[:-1], first[1:], strict=True)
                ]
                yield part.filter(pa.array(model.score(np.array(totals), np.diff(first)) < below))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never used to fit, so that they can judge the result."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model fitted on the labels that are not held out."""
    documents = table(spark, folder, "documents")
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages",
    )
