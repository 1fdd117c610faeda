"""The training-data operators on small made-up rows, held against plain Python."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cabstar.llm import merge_dropout, near_duplicates, personal_data, pivot_search, repeated_passages, token_files, toxicity, warc
from cabstar.llm.automaton import SuffixAutomaton
from cabstar.llm.components import connected_components
from cabstar.llm.mixing import choose_copies, mixed_documents, shared_targets, sized
from cabstar.llm.wordhash import hash_spans, mixed
from cabstar.llm.order_minhash import likeness, order_minhash
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, bucket int, place string, low int"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    base, passage = words(rng, 120), words(rng, 70)
    out = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(30)]
    out += [" ".join(base)] * 4
    for edits in (1, 1, 2, 3, 5, 8):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
        out.append(" ".join(copy))
    out += [" ".join(words(rng, 20) + passage + words(rng, 30)) for _ in range(4)]
    out += [None, "", "  \n\t ", "one", "One", "two words", "x" * 5000, "é ß 漢字 🙂\u2003 ▁", " ".join(passage * 3)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)] + [(5, None), (7, 7)]
    near = {}
    for a, b in edges:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in expected:
                expected[at] = start
                stack += near[at]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


@pytest.mark.parametrize("part_shingles", [4_000_000, 300])
def test_near_duplicates(documents, texts, part_shingles):
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[3 * i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(documents, 85, part_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_bands_follow_the_threshold():
    assert near_duplicates.band_rows(85) == near_duplicates.band_rows(80) == 5
    for percent in (30, 50, 60, 70):
        rows = near_duplicates.band_rows(percent)
        assert 1 - (1 - (percent / 100) ** rows) ** (near_duplicates.HASHES // rows) >= 0.999


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_suffix_automaton():
    rng = random.Random(1)
    known = [[rng.randrange(4) for _ in range(40)] for _ in range(3)]
    automaton = SuffixAutomaton()
    for text in known:
        automaton.add(text)
    runs = {tuple(t[a:b]) for t in known for a in range(40) for b in range(a + 1, 41)}
    query = [rng.randrange(4) for _ in range(60)]
    longest = [max((n for n in range(i + 2) if tuple(query[i + 1 - n : i + 1]) in runs), default=0) for i in range(60)]
    assert list(automaton.matching_statistics(query)) == longest


def test_repeated_passages(documents, texts, empty):
    first, expected = {}, {}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = set()
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a : a + 50]), i) < i:
                gone |= set(range(a, a + 50))
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[3 * i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_order_minhash(spark):
    rng = random.Random(2)
    base = words(rng, 200)
    shuffled = rng.sample(base, len(base))
    rows = [(" ".join(base), " ".join(base)), (" ".join(base), " ".join([*base[:190], *words(rng, 10)])), (" ".join(base), " ".join(shuffled)), (None, ""), ("a a a a", "a a a a")]
    frame = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    near = [r[0] for r in frame.select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b")))).collect()]
    assert near[0] == near[3] == near[4] == 1 and near[2] < 0.3 < 0.6 < near[1] < 1


def test_order_minhash_looks_at_all_pieces(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(40):
        base = [str(rng.random()) for _ in range(1000)]
        rows.append((" ".join(base), " ".join([*base[:750], *(str(rng.random()) for _ in range(250))])))
    frame = spark.createDataFrame(rows, "a string, b string").select(order_minhash(F.col("a")).alias("a"), order_minhash(F.col("b")).alias("b"))
    found = frame.select("a", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert np.mean([len(set(r.a)) for r in found]) > 31
    near = np.array([r.near for r in found])
    assert abs(near.mean() - 0.6) < 0.05 and near.std() < 0.1 and near.min() > 0.3


def test_personal_data(spark, empty):
    # Addresses, numbers and keys are made up for the test.
    text = "é mail a@b.c_x@y.z ip 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111 1111 1111, 4111111111111112 tel +49 (30) 1234-567 +1 2 password=a1b2c3d4e5f6a7b8"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 20000), (None, "+" * 50)], "doc_id long, text string")
    rows = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(frame).collect()}
    base = [x for x in rows[1] if x[0] in personal_data.BASE_KINDS]
    assert base == [
        ("email", "a@b.c"), ("email", "_x@y.z"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"),
    ]
    assert rows[2] == rows[3] == rows[None] == []
    redacted = {r.doc_id: r.text for r in personal_data.without_personal_data(frame).collect()}
    assert "[EMAIL][EMAIL]" in redacted[1] and "4111 1111" not in redacted[1] and redacted[2] is None
    assert personal_data.find_personal_data(empty).count() == 0


def test_numbers_without_a_prefix_are_judged_by_votes(spark):
    # Telephone numbers and harmless numbers, all made up for the test.
    rng = random.Random(1)

    def n(k):
        return "".join(rng.choice("123456789") for _ in range(k))

    personal = [
        lambda: ("call ", f"({n(3)}) {n(3)}-{n(4)}", " now"), lambda: ("reach them at ", f"{n(3)}-{n(3)}-{n(4)}", ""), lambda: ("my phone: ", n(10), "."),
        lambda: ("the number is ", f"{n(3)}.{n(3)}.{n(4)}", "."), lambda: ("tel ", f"0{n(3)} {n(3)} {n(4)}", ", please"),
    ]
    harmless = [
        lambda: ("on ", f"2024-0{n(1)}-1{n(1)}", ""), lambda: ("about ", f"{n(1)}.{n(3)}.{n(3)}", " people"), lambda: ("version ", n(8), "."),
        lambda: ("section ", f"{n(2)} {n(2)} {n(2)} {n(2)}", ""), lambda: ("for ", f"{n(7)}.{n(2)}", " in all"), lambda: ("order ", f"7{n(14)}", ""),
    ]
    pieces = [rng.choice(personal if i % 2 else harmless)() for i in range(600)]
    frame = spark.createDataFrame(list(enumerate("".join(p) for p in pieces)), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(frame).collect()}
    right = sum((len(before), len(before + number)) in spans[i] for i, (before, number, _) in enumerate(pieces) if i % 2)
    wrong = sum(len(spans[i]) for i in range(0, 600, 2))
    assert right >= 0.9 * 300 and right >= 0.9 * (right + wrong)


def test_token_files(documents, texts, empty):
    from tokenizers import Tokenizer

    vocabulary = token_files.vocabulary_file(token_files.VOCABULARY)
    plain, start, expected = Tokenizer.from_str(vocabulary), 0, {}
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected[3 * i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.read_token_files(token_files.write_token_files(documents, vocabulary, row_ids=64)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    assert token_files.read_token_files(token_files.write_token_files(empty, vocabulary)).count() == 0


def test_end_marks_in_texts_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    vocabulary = token_files.vocabulary_file(token_files.VOCABULARY)
    plain, encoder = Tokenizer.from_str(vocabulary), token_files.BpeEncoder(vocabulary)
    texts = ["a <|endoftext|> b", "x<|endoftext|>y", "<|endo", "ftext|>", "  <|endoftext|><|endoftext|>  \n z", "end|> <|endoftext |>", "<|endoftext|>"]
    ids, first = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_any_row_of_a_token_file_is_read_without_copying(spark):
    vocabulary = token_files.vocabulary_file(token_files.VOCABULARY)
    text = " ".join(str(i) for i in range(30_000))
    frame = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    path = token_files.write_token_files(frame.coalesce(1), vocabulary, row_ids=16).orderBy("start").first().path
    ids, _ = token_files.BpeEncoder(vocabulary).encode(pa.array([text]))
    rows = token_files.TokenRows(path)
    assert len(rows) > 2 * token_files.BATCH_ROWS
    for n in (0, 700, 1030, len(ids) // 16 - 1):
        before = pa.total_allocated_bytes()
        found, mask = rows[n]
        assert pa.total_allocated_bytes() == before and not found.flags.owndata and not found.flags.writeable
        assert found.tolist() == ids[16 * n : 16 * n + 16].tolist() and mask.true_count == 16
    with pytest.raises(IndexError):
        rows[len(rows)]


def test_merge_dropout(documents, texts):
    from sentencepiece import SentencePieceProcessor

    model = merge_dropout.model_file()
    plain = SentencePieceProcessor(model_proto=model)
    column, keys = pa.array([t for t in texts if "▁" not in (t or "")], pa.string()), np.arange(len(texts), dtype=np.uint64)
    ids, first = merge_dropout.DropoutCodec(model, dropout=0.0).encode(column, keys[: len(column)])
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [plain.encode(t or "") for t in column.to_pylist()]
    encoded = merge_dropout.encode_documents(documents, model, dropout=0.3, seed=1)
    rows = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert rows == {r.doc_id: r.token_ids for r in encoded.collect()}
    assert rows != {r.doc_id: r.token_ids for r in merge_dropout.encode_documents(documents, model, dropout=0.3, seed=2).collect()}
    assert {r.doc_id: r.text for r in merge_dropout.decode_documents(encoded, model).collect()} == {3 * i: t or "" for i, t in enumerate(texts)}


def test_every_occurrence_is_cut_anew():
    model = merge_dropout.model_file()
    codec = merge_dropout.DropoutCodec(model, dropout=0.1)
    word, n = " wonderful", 3000
    ids, _ = codec.encode(pa.array([(word * n)[1:]]), np.array([7], np.uint64))
    ends = np.cumsum(codec.model.content_lengths[ids])
    cuts = [tuple(x) for x in np.split(ids, np.searchsorted(ends, len(word) * np.arange(1, n), side="right"))]
    assert len(cuts) == n and len(set(cuts)) > 10
    # The occurrences, cut without any stored result, give the same ids.
    own = np.array([7], np.uint64)
    data = (word * n).encode()
    keys = hash_spans(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)])) + codec._seed
    own = mixed(keys + mixed(own + np.arange(n, dtype=np.uint64)))
    assert np.concatenate([merge_dropout.segment_long(codec.model, word.encode(), int(key), 0.1) for key in own]).tolist() == ids.tolist()
    assert codec.decode(ids) == data[1:]


def test_cuts_do_not_depend_on_how_words_are_worked_off():
    rng = random.Random(8)
    model = merge_dropout.PieceModel(merge_dropout.model_file())
    text = [(" " + "".join(rng.choice("abcdefghinou\u6f22\u00e9\U0001f642") for _ in range(rng.randrange(0, 40)))).encode() for _ in range(300)]
    keys = np.array([rng.randrange(1 << 63) for _ in text], np.uint64)
    limit = np.uint64(int(0.2 * 2**64))
    cuts = merge_dropout.segment(model, np.frombuffer(b"".join(text), np.uint8), np.array([len(w) for w in text]), lambda w, m: mixed(keys[w] ^ m) < limit)
    parts = np.split(cuts.ids, np.cumsum(cuts.counts)[:-1])
    assert [p.tolist() for p in parts] == [merge_dropout.segment_long(model, w, int(k), 0.2).tolist() for w, k in zip(text, keys, strict=True)]


def test_copies_of_a_document_are_cut_differently(spark):
    assert merge_dropout.copy_numbers(np.array([5, 5, 6, 5, 7, 7, 7]), 2).tolist() == [2, 3, 0, 0, 0, 1, 2]
    text = "wonderful things happen to patient travellers " * 20
    rows = spark.createDataFrame([(1, text)] * 3 + [(2, text)], "doc_id long, text string").coalesce(1)
    found = merge_dropout.encode_documents(rows, merge_dropout.model_file()).collect()
    assert len({tuple(r.token_ids) for r in found}) == 4 and all(r.lossless for r in found)


def test_a_text_without_spaces_takes_seconds():
    codec = merge_dropout.DropoutCodec(merge_dropout.model_file(), dropout=0.1)
    text = "abcdefgh\u6f22" * 22_000
    started = time.process_time()
    ids, _ = codec.encode(pa.array([text]), np.array([1], np.uint64))
    assert codec.decode(ids).decode() == text and time.process_time() - started < 20


def test_mixing(documents, empty):
    assert shared_targets({"a": 100, "b": 10, None: 100}, (5, 2, 1), 1.0, 2.0) == pytest.approx({"b": 20, "a": 190 * 5 / 6, None: 190 / 6})
    chosen, own, targets = choose_copies(sized(documents, F.array("source")))
    taken = {}
    for r in chosen.collect():
        assert 0 <= r.copies <= 2
        taken[r.sources[0]] = taken.get(r.sources[0], 0) + r["size"] * r.copies
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 1 for s in own)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in chosen.collect())
    assert mixed_documents(empty).count() == 0


def test_mixing_of_overlapping_sources(spark):
    rows = [(i, "w " * 10, ["a"] if i < 50 else ["a", "b"]) for i in range(100)]
    sizes = sized(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), F.col("sources"))
    chosen, _, targets = choose_copies(sizes, weights=(1.0,), share=0.5)
    # "b" can only draw on the shared documents, so "a" gets its words from its own.
    assert targets == {"a": 375.0, "b": 375.0}
    shared = sum(r["size"] * r.copies for r in chosen.collect() if len(r.sources) == 2)
    assert shared >= 370 and abs(sum(r["size"] * r.copies for r in chosen.collect()) - 750) <= 10


def test_toxicity(spark, empty):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        text = words(rng, 40) if not toxic else [*words(rng, 20), rng.choice(["grumblefoo", "snarlbar"]), *words(rng, 20)]
        rows.append((i, " ".join("".join(chr(97 + ord(c) % 26) for c in w) if w[0] in "abcdefgh" else w for w in text)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, model).collect()}
    wrong = sum((found[i].score >= 0.7) != (i % 6 == 0) for i in range(600))
    assert wrong <= 6 and found[-1].score == found[-2].score < 0.3
    assert toxicity.without_toxic(documents, model).count() == sum(r.score < 0.7 for r in found.values())
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_repeated_toxic_passages_are_all_found(spark):
    # Made-up words stand for toxic ones.
    beginnings = np.sort(toxicity.word_features(pa.array(["grumblefoo snarlbar"]))[0][:, -1])
    model = toxicity.ToxicityModel(beginnings, np.array([5.0, 5.0]))
    passage, filler = "grumblefoo snarlbar grumblefoo snarlbar", " plain words" * 200 + " "
    text = filler.join([passage] * 4)
    found = toxicity.score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first().passages
    assert [text[p.start : p.end] for p in found] == [passage] * 4 and {p.total for p in found} == {16.0}


def test_segments_are_the_maximal_ones():
    found = toxicity.segments(np.array([0, 1, 5, 30]), np.array([3.0, 2.0, 4.0, 1.0]), drift=1.0)
    assert found == [(0, 5, 6.0), (30, 30, 1.0)]


def test_segments_agree_with_a_search_of_all_runs():
    def all_maximal(scores):
        """Take the run of the largest sum, then go on to its left and right (the definition of maximal segments)."""
        runs = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, size, start = max(runs, default=(0, 0, 0))
        if total <= 0:
            return []
        a, b = -start, -start - size
        # Of equal sums the shortest run counts; it begins and ends with a word above zero.
        return all_maximal(scores[:a]) + [(a, b - 1, total)] + [(b + x, b + y, t) for x, y, t in all_maximal(scores[b:])]

    rng = random.Random(11)
    for _ in range(300):
        scores = [rng.choice([-1, -1, -1, rng.randrange(1, 1 << 20) / (1 << 18)]) for _ in range(rng.randrange(0, 25))]
        above = np.array([i for i, x in enumerate(scores) if x > 0], np.int64)
        found = toxicity.segments(above, np.array([scores[i] for i in above]))
        assert sorted(t for _, _, t in found) == sorted(t for _, _, t in all_maximal(scores))


def test_many_scored_words_take_time_in_proportion():
    started = time.process_time()
    n = 100_000
    falling = toxicity.segments(np.arange(n) * 4, np.full(n, 2.0))
    rising = toxicity.segments(np.arange(n), np.full(n, 2.0))
    assert len(falling) == n and rising == [(0, n - 1, 2.0 * n)] and time.process_time() - started < 5


def test_toxic_words_are_found_late_in_a_sentence_without_spaces(spark):
    rng = random.Random(6)
    # Made-up strings of characters; one pair of them stands for a toxic word.
    def sentence(toxic):
        signs = [chr(0x4E00 + rng.randrange(400)) for _ in range(60)]
        return "".join([*signs[:45], "\u9f98\u9f99" if toxic else "", *signs[45:]])

    rows = [(i, sentence(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic").where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, model).collect()}
    assert sum((found[i].score >= 0.7) != bool(toxic) for i, _, toxic in rows) <= 5
    passage = found[5].passages[0]
    assert passage.start <= 46 < passage.end


def test_archives(spark):
    big = "<p>" + "page " * 400
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "http://f", big + "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert r.payload is None if page_id == 1 else bytes(r.payload) == payload
    with pytest.raises(ValueError, match="Content-Length"):
        warc.parse_record(warc.record(1, None, b"abc", "00" * 20, 3, None, "2024-01-01T00:00:00Z")[:-1])
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_top_inner_products(spark):
    rng = random.Random(9)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 360)]
    rows += [(400, None), (420, [1.0, None]), (440, [float("nan")] * 6), (460, [2.0]), (480, [])]
    usable = {i: [int(np.floor(64 * x)) for x in v] + [0] * (6 - len(v)) for i, v in rows if v is not None and all(x is not None and x == x for x in v)}
    found = {}
    for r in pivot_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
        assert found.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert not found
    assert pivot_search.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_search_widens_in_steps(spark, monkeypatch):
    """Several steps give what a full comparison gives, also for a crowd of equal vectors and with columns of clashing names."""
    monkeypatch.setattr(pivot_search, "WIDENING", 2)
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = np.vstack((rng.integers(-64, 64, (500, 8)), np.full((250, 8), 31)))
    ids = rng.permutation(len(vectors))
    rows = [(int(i), [x / 64 for x in v.tolist()], "made up", 1.0) for i, v in zip(ids, vectors, strict=True)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, pivot string, score double")
    found = {}
    for r in pivot_search.top_inner_products(frame, k=7, every=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(found) == 150
    for q, results in found.items():
        scores = vectors @ vectors[ids == q][0]
        wanted = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        assert sorted(results) == [(n + 1, ids[i], scores[i]) for n, i in enumerate(wanted)]
