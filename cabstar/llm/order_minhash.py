"""Fingerprints that feel the order of a text, by Order MinHash.

MinHash sees a text as a set, so it cannot tell a text from a shuffled one. Here a fingerprint component is made from a few
pieces of the text at once: the runs of ``RUN_WORDS`` words with the least hashes under one hash function, each numbered by
its occurrence so that repeats count, put back into the order in which they stand in the text, and hashed together. Two texts agree in a
component only if they share these pieces in the same order, which makes agreement follow edit distance.

Everything is column functions. A component's own hash function is an exclusive-or of a piece's hash with the component's key, and
its least pieces are the least of the whole text. The keys differ in their first bits. Pieces that begin like a key are always less
than all others under it, so in the sorted pieces of a long text they are found without comparing every piece with every key.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
#: The first ``KEY_BITS`` bits of the components' keys take every value once.
KEY_BITS = 5
COMPONENTS = 1 << KEY_BITS
PIECES = 2
#: A hash and a position share a BIGINT: the position has the lower bits.
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1
_random = random.Random(20240131)
#: The least value that begins with each setting of the first bits, in order.
_BORDERS = [i << (64 - KEY_BITS) for i in range(-COMPONENTS // 2, COMPONENTS // 2)]
#: The keys in the same order. The first bit is turned, so that values that begin like the key become the least signed ones.
_KEYS = [(b | _random.getrandbits(64 - KEY_BITS - PLACE_BITS) << PLACE_BITS) ^ -(1 << 63) for b in _BORDERS]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place)


def _hash_of(placed: Column) -> Column:
    return F.shiftrightunsigned(placed, PLACE_BITS)


def _place_of(placed: Column) -> Column:
    return placed.bitwiseAND(F.lit(_PLACE).cast("long"))


def _occurrences(pieces: Column) -> Column:
    """For each element of a sorted array of placed hashes, how many equal hashes stand before it."""
    last = F.size(pieces) - 1
    starts = F.filter(
        F.sequence(F.lit(0), last), lambda i: (i == 0) | (_hash_of(F.get(pieces, i)) != _hash_of(F.get(pieces, F.greatest(i - 1, F.lit(0)))))
    )
    return _let(starts, lambda s: F.flatten(F.transform(s, lambda a, j: F.sequence(F.lit(0), F.coalesce(F.get(s, j + 1) - 1, last) - a))))


def _numbered(repeats: Column) -> Column:
    """Pieces that repeat an earlier one, each hashed together with its occurrence number."""
    return _let(
        _occurrences(repeats), lambda times: F.transform(repeats, lambda p, i: _placed(F.xxhash64(_hash_of(p), F.get(times, i)), _place_of(p)))
    )


def _distinct(pieces: Column) -> Column:
    """Sorted placed hashes, after repeats have got hashes of their own."""
    # Neighbours with equal hashes differ in the place only, that is, in the lower bits.
    repeats = F.filter(pieces, lambda p, i: p.bitwiseXOR(F.get(pieces, i - 1)).between(0, _PLACE))
    return _let(repeats, lambda r: F.when(F.size(r) > 0, F.concat(F.array_except(pieces, r), _numbered(r))).otherwise(pieces))


def _pieces(words: Column) -> Column:
    """The placed hashes of all occurrence-numbered runs of words."""

    def placed(w: Column, i: Column) -> Column:
        return _placed(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN_WORDS))), i.bitwiseAND(F.lit(_PLACE)))

    return _let(F.sort_array(F.transform(words, placed)), _distinct)


def _component(pieces: Column, key: Column) -> Column:
    """The least pieces under one hash function, in text order, hashed together."""
    least = F.slice(F.sort_array(F.transform(pieces, lambda p: p.bitwiseXOR(key))), 1, PIECES)
    turned = F.transform(least, lambda p: F.shiftleft(p, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(p, PLACE_BITS)))
    return F.hash(F.transform(F.sort_array(turned), lambda p: p.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1))))


def _components(pieces: Column) -> Column:
    """All components of a text. One looks through the pieces that begin like its key, or through all if these are too few."""
    borders = F.array(*(F.lit(b).cast("long") for b in _BORDERS))
    keys = F.array(*(F.lit(k).cast("long") for k in _KEYS))

    def among(bordered: Column) -> Column:
        places = F.concat(F.transform(borders, lambda b: F.array_position(bordered, b).cast("int")), F.array(F.size(bordered) + 1))

        def component(at: Column, key: Column, i: Column) -> Column:
            alike = F.slice(bordered, F.get(at, i) + 1, F.get(at, i + 1) - F.get(at, i) - 1)
            return _let(alike, lambda a: _component(F.when(F.size(a) >= PIECES, a).otherwise(pieces), key))

        return _let(places, lambda at: F.transform(keys, lambda key, i: component(at, key, i)))

    return _let(F.sort_array(F.concat(pieces, borders)), among)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of ``COMPONENTS`` integers.

    Equal texts have equal fingerprints. A null text counts as empty, and all texts without words share one fingerprint.
    A text of fewer words than a run has one shorter piece.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
    return _let(words, lambda w: _let(_pieces(w), _components))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each component."""
    return F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.lower(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are, from 0 to 1, by their fingerprints.

    All ``PIECES`` pieces of a component must agree, so the share of equal components is about that power of the share of
    pieces in common order; the root brings it back to that scale.
    """
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal))
    return F.pow(same / COMPONENTS, F.lit(1.0 / PIECES))
