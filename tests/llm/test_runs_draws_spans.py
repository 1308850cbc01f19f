"""Periodic runs, weighted draws and personal data against plain versions on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import importance, periodic, personal_data
from tabulon.llm.queries import run_digests


def with_clashing_columns(docs):
    """Columns that carry names which the operators use themselves."""
    return docs.withColumns({"runs": F.lit(1), "n_words": F.lit("x"), "score": F.lit(None), "spans": F.lit(2), "place": F.lit(0)})


def plain_runs(words, repeats, least):
    """Every maximal stretch with a smallest period, found by comparing words one by one."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, part = end - start + period, words[start : end + period]
            smallest = not any(part[q:] == part[:-q] for q in range(1, period))
            if end > start and length >= max(least, repeats * period) and smallest:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_comparing_words(repeats, least):
    rng = random.Random(repeats)
    for _ in range(500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if words:
            a, p = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i, w in enumerate(words)]
        got = periodic.periodic_runs(np.array(words, dtype=np.int64), repeats, least)
        assert [tuple(r) for r in got.tolist()] == plain_runs(words, repeats, least)


def test_repeats_of_runs_go_from_texts(spark):
    texts = [None, "", " \n", "a b " * 4 + "c", "x y z", "né " * 7 + "end", "word " * 50_000, "a b " * 4 + "c"]
    docs = with_clashing_columns(spark.createDataFrame([*enumerate(texts), (None, "k " * 6)], "doc_id long, text string"))
    got = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert [got[i].collapsed for i in range(8)] == ["", "", "", "a b c", "x y z", "né end", "word", "a b c"]
    assert [tuple(r) for r in got[3].runs] == [(0, 8, 2)] and got[None].collapsed == "k"
    longest = {r.doc_id: r for r in run_digests(docs).collect()}[3]
    assert (longest.n_runs, longest.start, longest.length, longest.period, longest.exponent_milli) == (1, 0, 8, 2, 4000)
    assert longest.runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def plain_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_features_equal_joined_words():
    for text in (None, "", "One", "one, TWO", "Où  est-il? 3x", "a b c d e\nf", "é\x00ß [x] ", "w " * 30_000):
        count, buckets = importance.ngram_buckets(text)
        assert (count, sorted(buckets.tolist())) == (plain_buckets(text)[0], sorted(plain_buckets(text)[1]))


def test_draw_equals_weighing_and_sorting_all_rows(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["sun", "moon", "star", "sea", "ice"], k=rng.randint(15, 40))) for _ in range(300)]
    texts += [None, "", "short text", texts[0], "sea " * 20_000]
    target = ["the sun and the moon", None, "sun moon star"]
    docs = with_clashing_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    features = [plain_buckets(t) for t in texts]
    corpus, like = Counter(b for _, f in features for b in f), Counter(b for t in target for b in plain_buckets(t)[1])
    gain = lambda b: math.floor(1000 * math.log((like[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (like.total() + 10_000))))
    weights = [sum(map(gain, f)) for _, f in features]
    scores = [w + importance.gumbel_noise(i, 42) for i, w in enumerate(weights)]
    able = sorted((i for i, (n, _) in enumerate(features) if n >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: k for k, i in enumerate(able[: len(able) // 10], 1)}
    got = {r.doc_id: tuple(r)[1:] for r in importance.draw_like(docs, wanted, percent=10).collect()}
    assert got == {i: (len(features[i][1]), weights[i], scores[i], ranks.get(i)) for i in range(len(texts))}


def test_draw_with_null_and_repeated_ids(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    got = importance.draw_like(docs, docs.select("text").limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got)[0] == (0, 0) and {r["rank"] for r in got} == {None, 1, 2, 3}
    assert importance.draw_like(docs.limit(0), docs.select("text")).count() == 0


# Addresses and numbers below are made up for the tests; the card numbers only pass the check digit.
CARDS = ["4111111111111111", "5500005555555559", "4012888888881881"]


def test_patterns_equal_plain_expressions():
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and personal_data.passes_luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    rng = random.Random(7)
    pieces = ["a", "b.c", "@", "@x", ".de", ".", "-", " ", "+", "1", "25", "300", "007", "(", ")", "_", *CARDS, "+1 (555) 010-9999", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = [(k, *m.span()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]
        assert personal_data.pattern_spans(text) == want, text


@pytest.fixture(scope="module")
def people(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))

    def card():
        start = "4" + digits(14)
        return next(start + d for d in "0123456789" if personal_data.passes_luhn(start + d))

    kinds = [
        lambda: f"some.name{digits(2)}@mail{digits(1)}.example.org",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        card,
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        lambda: digits(16),
        lambda: digits(rng.randint(1, 6)),
    ]
    rows = [(i, f"See {kinds[i % 6]()} for more.") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_model_finds_spans_that_patterns_lose(spark, people):
    model = personal_data.train(people)
    texts = [None, "", f"in {CARDS[0]} {CARDS[1]} or", f"call +1 (555) 555-0199 {CARDS[2]}", "in 2024 and 2025", "9 " * 20_000]
    docs = with_clashing_columns(spark.createDataFrame([*enumerate(texts), (3, "a@b.org"), (None, "a@b.org")], "doc_id long, text string"))
    rows = personal_data.find_personal_data(docs, model).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.by_pattern) for s in r.spans] for r in rows[:6]}
    assert found[0] == found[1] == found[4] == found[5] == []
    assert found[2] == [("card", CARDS[0], False), ("card", CARDS[1], False)]
    assert ("phone", "+1 (555) 555-0199", False) in found[3]
    assert [[tuple(s) for s in r.spans] for r in rows[6:]] == [[("email", 0, 7, True)]] * 2


def test_model_learns_held_out_spans(people):
    texts = [r.text for r in people.orderBy("doc_id").collect()]
    model = personal_data.train(people.where("doc_id < 300"))
    for text in texts[300:]:
        got = [s for m in personal_data.ISLAND.finditer(text) for k, a, b in model.spans(m[0]) for s in [(k, m.start() + a, m.start() + b)]]
        assert got == personal_data.pattern_spans(text), text


def test_best_segmentation_beats_all_others():
    """Dynamic programming against trying every set of spans that do not overlap."""
    rng = np.random.default_rng(1)
    text = "+1 20.4.3.9 7@b.de"
    count, candidates = personal_data.candidate_spans(text)
    for _ in range(20):
        model = personal_data.SpanModel(rng.normal(size=(personal_data.FEATURES, 4)))
        held = {c: personal_data.span_features(text, *c[2:]) for c in candidates}
        able = {c: [k for k, form in enumerate(personal_data.FORMS) if form in held[c]] for c in candidates}
        scores = {c: max([model.weights[held[c], k].sum() for k in able[c]], default=-99) for c in candidates}

        def best(at):
            options = [0.0] if at == count else [best(at + 1)]
            return max(options + [scores[c] + best(c[1]) for c in candidates if c[0] == at])

        got = sum(model.weights[personal_data.span_features(text, a, b)].sum(axis=0)[personal_data.KINDS.index(k)] for k, a, b in model.spans(text))
        assert got == pytest.approx(best(0))


def test_nothing_is_learned_from_no_text(people):
    assert personal_data.train(people.limit(0)).spans(CARDS[0]) == []
