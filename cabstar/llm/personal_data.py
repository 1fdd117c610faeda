"""Personal data in texts, by weak supervision.

Exact patterns find mail addresses, IP addresses, payment cards and phone numbers; these always count. Other
candidates, such as access keys and unprefixed numbers, are harder to tell from harmless text. Several simple labelers
(format, word list, context, shape) each vote on every candidate or abstain. No text is labelled by hand: expectation
maximisation finds how reliable each labeler is from how they agree, which gives every combination of votes a chance of
being personal. With these chances as soft labels a small classifier over span features is trained, and it decides on the
candidates that the exact patterns did not settle.

All work on texts is built-in column functions. The driver only sees counts of vote and feature combinations, whose number
is fixed by the labelers and features, not by the data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.stored import stored, table

#: Patterns whose matches always count, in the order in which spans of equal start are listed. Each is written so that an
#: attempt ends after one pass over a long run of letters or digits.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Further candidates: runs of letters and digits with both in them, and numbers that no pattern above explains.
KEY = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+"
#: A number may have separators, a leading 1 and an area code in brackets; a full stop may follow, but no single decimal.
GROUP = r"[0-9]{2,}+(?![A-Za-z]|[.,][0-9](?![0-9]))"
NUMBER = rf"(?<![A-Za-z0-9.+-])(?:1[ .-])?(?:\([0-9]{{2,5}}\) ?)?{GROUP}(?:[ .-]{GROUP})*+"
KINDS = ("email", "ip", "card", "phone", "key", "number")
BASE_KINDS = KINDS[:4]

#: Words before a span that announce personal data, and words that announce other numbers.
ANNOUNCES = r"(?i)(?:passw\w*|token|secret|key|login|user|account|mail|phone|tel|call|card|iban|host|addr\w*)\W{1,4}$"
DISMISSES = r"(?i)(?:version|page|figure|table|isbn|issue|chapter|section|build|commit|revision)\W{1,4}$"
#: Beginnings of issued keys, and ends of common mail domains.
KNOWN_KEYS = r"^(?:AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[abp]-|AIza|eyJ)"
KNOWN_DOMAINS = r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
#: Numbers grouped as telephone numbers are, and as dates, thousands and amounts are. Numbers as long as a card's that no exact
#: pattern accepts have a wrong check digit, so they count something, too.
CALLED = r"^(?:1[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}$"
COUNTED = r"^(?:[0-9]{4}[ .-][0-9]{2}[ .-][0-9]{2}.*|[0-9]{2}[ .-][0-9]{2}[ .-][0-9]{4}|[0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+\.[0-9]{2}|[0-9]{2}(?:[ .-][0-9]{2})+)$"
#: One digit throughout, a round number, or one with cents.
ROUND = r"^(.)\1+$|000$|\.[0-9]{2}$"

SPAN = "array<struct<kind:int,start:bigint,end:bigint,votes:string,shape:string>>"
LABELERS = 4


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in a right check digit."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda c, i: c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "number":
        return F.length(_digits(value)) >= 7
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One sign for each labeler: format, word list, context, shape."""
    digits, length = F.length(_digits(value)), F.length(value)
    none = F.lit(False)
    form = {"key": _vote(value.rlike("^(?:[0-9a-f]{16,}|[0-9A-Z]{16,})$"), value.rlike("[-_].*[-_]")), "number": _vote(value.rlike(CALLED), value.rlike(COUNTED) | (digits >= 12))}
    known = {
        "key": _vote(value.rlike(KNOWN_KEYS), none),
        "email": _vote(value.rlike(KNOWN_DOMAINS), none),
        "card": _vote(value.rlike("^[3-6]"), F.lit(True)),
        "number": _vote(value.rlike(r"^(?:1[ .-])?\(|^0[1-9]") & (digits < 12), value.rlike("^(?:19|20)[0-9]{2}(?:[ .-]|[01][0-9][0-3][0-9]$)")),
    }
    shape = {
        "key": _vote((digits * 10 > length) & (digits * 10 < length * 9), F.lit(True)),
        "number": _vote(digits.between(9, 11) & ~value.rlike(ROUND), value.rlike(ROUND) | ~digits.between(9, 11)),
    }
    plain = F.lit("0")
    return F.concat(
        form.get(kind, F.lit("+")), known.get(kind, plain), _vote(before.rlike(ANNOUNCES), before.rlike(DISMISSES)), shape.get(kind, plain)
    )


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All valid matches of one pattern with their places in code points.

    The pieces between the matches and the matches take turns, so their lengths add up to the places.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    number = KINDS.index(kind)

    def step(state: Column, pair: Column) -> Column:
        gap, value = pair["gap"], pair["value"]
        start = state["at"] + F.length(gap)
        end = start + F.length(value)
        shape = F.concat(F.ceil(F.log2(F.length(value))).cast("string"), F.lit("/"), (10 * F.length(_digits(value)) / F.length(value)).cast("int").cast("string"))
        span = F.struct(
            F.lit(number).alias("kind"), start.cast("long").alias("start"), end.cast("long").alias("end"),
            _votes(kind, value, F.substring(gap, -24, 24)).alias("votes"), shape.alias("shape"),
        )
        found = F.when(value.isNotNull() & _valid(kind, value), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(F.coalesce(end, start).cast("long").alias("at"), found.cast(SPAN).alias("found"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, begin, step, lambda state: state["found"])).otherwise(F.array().cast(SPAN))


def candidate_spans(text: Column) -> Column:
    """The candidates of a text, with votes and shape."""
    text = F.coalesce(text, F.lit(""))
    digits = text.rlike("[0-9]")
    nothing = F.array().cast(SPAN)
    found = F.concat(
        F.when(text.contains("@"), _spans(text, "email", EMAIL)).otherwise(nothing),
        F.when(text.contains("+"), _spans(text, "phone", PHONE)).otherwise(nothing),
        *(F.when(digits, _spans(text, kind, pattern)).otherwise(nothing) for kind, pattern in (("ip", IP), ("card", CARD), ("key", KEY), ("number", NUMBER))),
    )
    base = F.lit(len(BASE_KINDS))

    def free(every: Column) -> Column:  # a candidate that overlaps an exact match is part of it
        return F.filter(
            every, lambda s: (s["kind"] < base) | ~F.exists(every, lambda b: (b["kind"] < base) & (b["start"] < s["end"]) & (s["start"] < b["end"]))
        )

    return F.get(F.transform(F.array(found), free), F.lit(0))


def reliabilities(counts: Mapping[str, int], rounds: int = 100) -> tuple[float, list[dict[str, tuple[float, float]]]]:
    """Expectation maximisation over vote combinations.

    Returns the share of personal spans and, for each labeler and vote, its chance among personal and among other
    spans. It starts from majority votes; half a span of each kind keeps chances away from zero.
    """
    chance = {v: min(0.95, max(0.05, 0.5 + 0.2 * (v.count("+") - v.count("-")))) for v in counts}
    total = sum(counts.values())
    share, tables = 0.5, [dict.fromkeys("+0-", (1 / 3, 1 / 3)) for _ in range(LABELERS)]
    for _ in range(rounds):
        yes = sum(n * chance[v] for v, n in counts.items())
        share = (yes + 1) / (total + 2)
        for i in range(LABELERS):
            sums = {s: [0.5, 0.5] for s in "+0-"}
            for v, n in counts.items():
                sums[v[i]][0] += n * chance[v]
                sums[v[i]][1] += n * (1 - chance[v])
            tables[i] = {s: (a / (yes + 1.5), b / (total - yes + 1.5)) for s, (a, b) in sums.items()}
        chance = {v: posterior(v, share, tables) for v in counts}
    return share, tables


def posterior(votes: str, share: float, tables: list[dict[str, tuple[float, float]]]) -> float:
    odds = math.log(share / (1 - share)) + sum(math.log(t[s][0] / t[s][1]) for t, s in zip(tables, votes, strict=True) if s != "0")
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def train_classifier(rows: Iterable[tuple[int, str, str, int]]) -> dict[tuple[int, str, str], float]:
    """From counts of (kind, votes, shape): for each such combination, the chance that a span is personal.

    The classifier is naive Bayes over kind, format, shape and context, trained on the chances that the votes give.
    """

    def features(kind: int, v: str, shape: str) -> tuple[tuple[str, object], ...]:
        return ("kind", kind), ("format", (kind, v[0])), ("shape", shape), ("context", v[2])

    rows = list(rows)
    votes: dict[str, int] = defaultdict(int)
    for _, v, _, n in rows:
        votes[v] += n
    share, tables = reliabilities(votes)
    sums: dict[tuple[str, object], list[float]] = defaultdict(lambda: [0.5, 0.5])
    yes = no = 1.0
    for kind, v, shape, n in rows:
        p = posterior(v, share, tables)
        yes, no = yes + n * p, no + n * (1 - p)
        for feature in features(kind, v, shape):
            sums[feature][0] += n * p
            sums[feature][1] += n * (1 - p)

    def personal(kind: int, v: str, shape: str) -> float:
        odds = math.log(yes / no) + sum(math.log(a / yes * no / b) for a, b in (sums[f] for f in features(kind, v, shape)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))

    return {(kind, v, shape): personal(kind, v, shape) for kind, v, shape, _ in rows}


def accepted_combinations(spans: DataFrame) -> list[str]:
    """Train on all candidates (a column ``spans``): the combinations of kind, votes and shape that count as personal."""
    counts = spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.shape").count()
    chances = train_classifier((r["kind"], r["votes"], r["shape"], r["count"]) for r in counts.collect())
    return sorted(f"{k}{v}{shape}" for (k, v, shape), p in chances.items() if k >= len(BASE_KINDS) and p >= 0.5)


def personal_spans(spans: Column, accepted: list[str]) -> Column:
    """The candidates that count, ordered by start, then kind, each with ``start``, ``kind`` (an index of ``KINDS``) and ``end``."""

    def counts(s: Column) -> Column:
        extra = F.concat(s["kind"].cast("string"), s["votes"], s["shape"]).isin(accepted) if accepted else F.lit(False)
        return (s["kind"] < len(BASE_KINDS)) | extra

    kept = F.transform(F.filter(spans, counts), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.array_sort(kept)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data of every row of ``documents``; places are code points, ends exclusive.

    Needs ``doc_id`` and ``text``; a null text has no spans. Every row is judged by itself, so ids may be null or repeat.
    """
    found = stored(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), candidate_spans(F.col("text")).alias("spans")), "personal_data")
    return found.select("doc_id", personal_spans(F.col("spans"), accepted_combinations(found)).alias("spans"))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind in brackets.

    All other columns stay. The texts are read twice, once to train and once to replace, and never exchanged.
    """
    accepted = accepted_combinations(documents.select(candidate_spans(F.col("text")).alias("spans")))
    text = F.get(F.transform(F.array(personal_spans(candidate_spans(F.col("text")), accepted)), lambda spans: redacted(F.col("text"), spans)), F.lit(0))
    return documents.withColumn("text", text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def step(state: Column, s: Column) -> Column:
        new = F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"])))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, begin, step, lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, the exact matches' hash, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))

    def n(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *map(n, BASE_KINDS), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
