"""Document operators against plain versions on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import fingerprints, language, licenses, lines, mixing, near_duplicates, quality
from tabulon.llm.components import connected_components
from tabulon.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, words, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, **columns):
    """Documents with the odd rows that every operator must bear: nulls, blanks, repeats, long texts."""
    rows = [(i, t, columns.get("lang"), columns.get("source"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [made_up_text(rng, n) for n in (1, 3, 5, 40, 80, 120, 300)]
    copies = []
    for text in base[3:]:
        for _ in range(6):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            copies.append(" ".join(words).upper() if rng.random() < 0.3 else "\t".join(words))
    return [None, "", " \n\t", *base, *copies, *base, "lang " * 60_000]


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_comparing_all_pairs(spark, texts):
    sets = [plain_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.keep_one_of_each_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))


def test_similar_texts_of_a_large_template_family_are_grouped(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    template = [word() for _ in range(84)]
    texts = []
    for _ in range(300):
        own = [word() for _ in range(6)]
        texts += [" ".join(template + own + [word() for _ in range(14)]) for _ in range(2)]
    sets = [shingle_set(t) for t in texts]
    meet = [set(near_duplicates.band_keys(near_duplicates.signature(s))[: near_duplicates.BANDS].tolist()) for s in sets]
    want = [i - 1 if i % 2 and meet[i] & meet[i - 1] else i for i in range(len(texts))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_all_members_of_small_buckets_are_compared(spark):
    """Buckets of three where one member is the hub twice: the other two must still meet."""
    classes = []
    for bucket in range(300):
        for k in range(3):
            classes.append((3 * bucket + k, 10, [bucket, -1 - 3 * bucket - k]))
    table = spark.createDataFrame(classes, "node long, size long, keys array<long>")
    crowded, hubs = near_duplicates._crowded(table)
    pairs = {frozenset((r.a, r.b)) for r in near_duplicates._star_candidates(crowded, hubs, 75).collect()}
    none = spark.createDataFrame([], "node long, component long")
    blocks = {}
    for r in near_duplicates._blocks(crowded, hubs, none, 75).collect():
        blocks.setdefault(r.block, set()).add(r.node)
    pairs |= {frozenset((a, b)) for nodes in blocks.values() for a in nodes for b in nodes if a < b}
    assert pairs == {frozenset((3 * i + a, 3 * i + b)) for i in range(300) for a, b in ((0, 1), (0, 2), (1, 2))}


def test_near_duplicates_ignore_other_columns(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text, "x", 9), (2, text, None, 8)], "doc_id long, text string, node string, size int")
    got = near_duplicates.keep_one_of_each_group(docs.withColumns({"digest": F.lit(0), "keys": F.lit(1), "component_id": F.lit("c")}))
    assert [tuple(r)[:4] for r in got.collect()] == [(1, text, "x", 9)]


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (3, "else"), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_words_across_slices_make_the_same_shingles():
    text = "w" * 30 + " " + "abcde " * 400_000
    assert len(shingle_set(text)) == 2


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_lines_stay_in_the_largest_document_only(spark):
    long = "This line stands in many documents"
    texts = [None, "", f"{long}\nshort\nown line of the third document", f"  {long.upper()}\t\nshort", f"short\n{long}\n{long}", "short"]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(6)] == ["", "", "short\nown line of the third document", "short", texts[4], "short"]
    assert [(got[i].n_lines, got[i].n_dropped) for i in range(6)] == [(1, 0), (1, 0), (3, 1), (2, 1), (3, 0), (1, 0)]
    assert lines.drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_perfect_hash_gives_each_key_its_own_index():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(lines.PerfectHash.over(keys).index(keys)) == list(range(len(keys)))


def test_language_of_held_out_texts(spark):
    rng, alphabets = random.Random(2), {"xa": "abcdeo", "xb": "mnopqu", "xc": "éèrstu"}
    rows = [(i, made_up_text(rng, 30, alphabets[x]), x) for i, x in enumerate(list(alphabets) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60"))
    asked = docs.where("doc_id >= 60").union(spark.createDataFrame([(900, None, None), (901, "12 !", "xa"), (None, "aba oed", None)], docs.schema))
    got = {r.doc_id: r for r in language.predict(asked, model).collect()}
    assert all(got[i].lang_pred == x for i, _, x in rows[60:])
    assert (got[900].lang_pred, got[901].lang_pred, got[None].lang_pred) == ("und", "und", "xa")
    untrained = language.predict(asked, language.train(docs.limit(0))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}


def test_codewords_are_far_apart():
    for count in (2, 4, 7, 12):
        words = language.codewords(count)
        apart = [(a != b).sum() for i, a in enumerate(words) for b in words[:i]]
        assert min(apart) >= max(1, words.shape[1] // 4)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: made_up_text(rng, 60).capitalize() + "."
    junk = lambda: " ".join(["$$$", "BUY!!"] * 20 + [str(rng.random())])
    rows = [(i, good() if i % 3 else junk()) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert min(got[i] for i in range(150, 300) if i % 3) > max(got[i] for i in range(150, 300) if not i % 3)
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    assert quality.train(docs, labels.limit(0)) is None


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rng = random.Random(4)
    parts = [made_up_text(rng, 8) + "." for _ in range(40)]
    a, b = "\n".join(parts[:30]), "\n".join(parts[30:])
    rows = [(a, b, "\n".join(reversed(parts)), "\n".join(parts[:24] + parts[34:])), (None, "", "", None)]
    names, hashed = ["a", "b", "whole", "edited"], spark.createDataFrame([(1,), (2,)], "row int")
    table = spark.createDataFrame([(i + 1, *row) for i, row in enumerate(rows)], ["row", *names])
    for name in names:
        pieces = table.select("row", F.explode_outer(fingerprints.pieces(F.col(name))).alias("piece"))
        hashed = hashed.join(pieces.groupBy("row").agg(fingerprints.fingerprint(F.col("piece")).alias(name)), "row")
    one, none = (
        hashed.orderBy("row")
        .select(
            (fingerprints.insert(F.col("a"), F.col("b")) == F.col("whole")).alias("inserted"),
            (fingerprints.delete(F.col("whole"), F.col("b")) == F.col("a")).alias("deleted"),
            fingerprints.likeness(F.col("a"), F.col("edited")).alias("near"),
            fingerprints.likeness(F.col("a"), F.col("b")).alias("far"),
        )
        .collect()
    )
    assert one.inserted and one.deleted and 0.6 < one.near < 0.95 and one.far < 0.4
    assert none.inserted and none.deleted and none.near == 1.0


def test_license_names_and_notices(spark):
    template = next(t for t, label in licenses.TEMPLATES.items() if label == "bsd")
    texts = [
        None,
        "the use of words and forms is permitted",
        "Some work. Licensed under CC BY-NC 4.0.\nSee the MIT License",
        "Text before. " + template.upper().replace("WITHOUT", "no") + " text after",
        " filler ".join(template.split()[:4]),
    ]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [got[i].labels for i in range(5)] == ["", "", "cc-by,mit", "bsd", ""]
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].n_words) == (2, 4, 11, 13)
    assert got[3].base_labels == "" and 0.8 <= got[3].score < 1


def test_every_license_notice_has_its_place(spark):
    bsd, mit = (next(t for t, label in licenses.TEMPLATES.items() if label == x) for x in ("bsd", "mit"))
    n, edited = len(bsd.split()), bsd.replace("source", "text")
    texts = [f"{bsd} {edited} {bsd}", f"one two {mit} " + "filler " * 50 + f"{bsd} {mit}", None, "no notice"]
    got = [(r.doc_id, r.label, r.first_word, r.last_word) for r in licenses.license_notices(documents(spark, texts)).collect()]
    m = len(mit.split())
    after = 2 + m + 50
    assert [g for g in got if g[0] == 0] == [(0, "bsd", 0, n - 1), (0, "bsd", n, 2 * n - 1), (0, "bsd", 2 * n, 3 * n - 1)]
    assert [g for g in got if g[0]] == [(1, "mit", 2, m + 1), (1, "bsd", after, after + n - 1), (1, "mit", after + n, after + n + m - 1)]


def test_mixture_reaches_its_weights_and_keeps_every_row(spark):
    rows = [(i, "word " * (5 + i % 7), None, "big" if i % 5 else ["small", None][i // 5 % 2], 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("weight", F.lit("clash"))
    got = mixing.mix_sources(docs, max_repeats=1.5).toPandas()
    assert got.doc_id.nunique() == 4000
    by_source = got.groupby("source", dropna=False)
    shares = by_source.mix_tokens.sum() / got.mix_tokens.sum()
    assert (shares / by_source.mix_weight.first()).between(0.98, 1.02).all()
    assert got[got.source == "big"].mix_copy.max() == 0 and got[got.source != "big"].mix_copy.max() == 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_weights_of_a_mixture_equal_plain_bisection_and_take_few_jobs(spark):
    tokens = {"a": 9_000_000, "b": 70_000, None: 800, "d": 3}
    sources = spark.createDataFrame(list(tokens.items()), "source string, tokens long").localCheckpoint()
    shares = {s: n / sum(tokens.values()) for s, n in tokens.items()}
    flat, exponent = 0.0, 1.0
    for _ in range(30):
        middle = (flat + exponent) / 2
        gains = [share ** (middle - 1) for share in shares.values()]
        flat, exponent = (middle, exponent) if max(gains) / min(gains) > 4 else (flat, middle)
    spark.sparkContext.setJobGroup("weights", "")
    got = {r.source: r.weight for r in mixing.temperature_weights(sources).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("weights")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    norm = sum(share**exponent for share in shares.values())
    assert got == pytest.approx({s: share**exponent / norm for s, share in shares.items()})
    assert 0 < len(jobs) <= 20


def test_repeated_lines_equal_a_plain_count_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 7)
    monkeypatch.setattr(lines, "GROUP_PROBES", 20)
    choice = random.Random(3)
    pool = [f"line number {i} of a pool of lines" for i in range(40)] + ["", "short", "x" * 50_000]
    texts = ["\n".join(choice.choices(pool, k=choice.randrange(8))) for _ in range(60)] + [None, pool[0], pool[0]]
    holders = {}
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(line, set()).add(doc_id)
    gone = {line for line, docs in holders.items() if len(line) >= 20 and len(docs) >= 3}
    want = {i: "\n".join(x for x in (t or "").split("\n") if x not in gone or i == max(holders[x])) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, texts)).collect()} == want
