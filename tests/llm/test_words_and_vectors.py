"""Spelling variants and vector clusters on small made-up rows, held against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cabstar.llm import bit_planes, spelling_variants


def plain_variants(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def is_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    out = {}
    for w, n in counts.items():
        near = [v for v in counts if is_near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if best and counts[best] >= 10 * n else None, n, len(near))
    result = {}
    for w, (form, n, n_near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        result[w] = (form, root, n, n_near, counts[form] if form else None)
    return result


@pytest.mark.parametrize("filter_words", [spelling_variants.FILTER_WORDS, 20])
def test_spelling_variants(spark, filter_words):
    rng = random.Random(3)
    stems = ["wanderer", "waanderer", "éléphant", "Strässle", "mississippi", "abcdefg", "zzzzzzz", "y" * 300]
    words = stems * 40 + [s[:i] + c + s[i + d :] for s in stems for i in (0, 3, 6) for c in ("", "q", "ÿ") for d in (0, 1)] * 2
    rows = [(i, " ".join(rng.choices(words, k=60)) + rng.choice([".", "-x", "一wanderer1"])) for i in range(60)] + [(100, None), (101, ""), (102, "\n 12 ")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string").repartition(4)
    found = spelling_variants.spelling_variants(documents, filter_words).collect()
    expected = plain_variants(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected and len(found) == len(expected)
    assert any(form for form, *_ in expected.values())


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filters_are_broadcast_in_rounds():
    assert spelling_variants.filter_rounds({7: 5, 8: 4, 9: 25, 10: 2, 11: 9}, 10) == [([7, 8], 1), ([9], 3), ([10], 1), ([11], 1)]


def test_dot_products_of_planes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-300, 300, (50, 64)), rng.integers(-300, 300, (7, 64))
    planes, others = bit_planes.planes_of(a, 10), bit_planes.planes_of(b, 10)
    assert (bit_planes.dot_products(planes, others) == a @ b.T).all() and (bit_planes.squares(planes) == (a * a).sum(axis=1)).all()


def test_clusters(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.5) for _ in range(64)]) for i in range(300)] + [(i, [0.25] * 64) for i in range(300, 330)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [1.0] * 63 + [None]), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(5)
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in frame.where("vec_id < 1000").collect()}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:16]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(3):
        groups = {}
        for i, (_, k) in assign().items():
            groups.setdefault(k, []).append(vectors[i])
        for k, members in groups.items():
            centroids[k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    expected = assign()
    inertia = Counter()
    for distance, k in expected.values():
        inertia[k] += distance
    found = {r.vec_id: tuple(r[1:]) for r in bit_planes.cluster_vectors(frame).collect()}
    assert found == {
        i: (k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in expected.items()
    }
    assert bit_planes.cluster_vectors(frame.limit(0)).count() == 0
