"""The similarity join on small made-up texts, held against a comparison of all pairs."""

import random
import re

import pytest

from cabstar.llm import jaccard_join as J

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()


def made_up_texts():
    rng = random.Random(12)
    out = []
    for size in (4, 5, 6, 8, 9, 10, 14, 40, 130, 400, 900):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(min(edits, size // 4)):
                copy[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            cut = rng.randrange(0, size // 5 + 1)
            out.append(" ".join(copy[cut:] if edits % 2 else copy))
    return out + [None, "", " \n", "one", "ONE", "one two three four five", "x" * 3000]


@pytest.mark.parametrize(("percent", "part_shingles"), [(80, J.PART_SHINGLES), (80, 150), (60, J.PART_SHINGLES)])
def test_join(spark, percent, part_shingles):
    texts = made_up_texts()
    sets = {7 * i: shingles(t) for i, t in enumerate(texts)}
    links = {a: [b for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0] for a in sets}
    group = {}
    for start in sorted(sets):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in group:
                group[at] = start
                stack += links[at]
    documents = spark.createDataFrame([(7 * i, t, i, 1) for i, t in enumerate(texts)], "doc_id long, text string, set_key int, part int").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in J.jaccard_join(documents, percent, part_shingles).collect()}
    assert found == {a: (len(sets[a]), group[a], len(links[a])) for a in sets}
    assert sum(map(len, links.values())) > 100


def test_join_of_nothing_and_of_repeated_or_missing_ids(spark):
    assert J.jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, text + " more"), (1, "something else"), (2, text + " again"), (None, text)]
    found = sorted(tuple(r) for r in J.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id IS NOT NULL").collect())
    assert found == [(1, 1, 1, 0), (1, 56, 1, 3), (1, 56, 1, 3), (1, 57, 1, 3), (2, 57, 1, 3)]


def test_bands_miss_no_similar_sets():
    for percent in (50, 60, 80, 90):
        rows = J.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (J.HASHES // rows) < 1e-6
    assert J.band_rows(80) == 4
