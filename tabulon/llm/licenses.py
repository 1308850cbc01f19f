"""License notices found by an exact containment join of text blocks with templates."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is a run of letters and digits; every character beyond ASCII counts as a letter.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names that mark a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of well-known license notices.
TEMPLATES = {
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it under the terms of the gnu lesser general public license": "lgpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text, A-Z lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def _places(words: list[bytes], known: set[bytes], phrase: list[bytes]) -> list[int]:
    """Each place where the phrase's words stand in a row."""
    if not known.issuperset(phrase):
        return []
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]


class Template(NamedTuple):
    """A notice to look for: its distinct words, how many a block needs, and a block's most words."""

    text: str
    label: str
    words: frozenset[bytes]
    needed: int
    length: int
    span: int


def _stretches(anchors: list[int], span: int, end: int):
    """The ranges of places that a block around one of the anchors can reach."""
    start, stop = None, None
    for place in anchors:
        if stop is not None and place - span + 1 <= stop:
            stop = min(end, place + span)
            continue
        if stop is not None:
            yield start, stop
        start, stop = max(0, place - span + 1), min(end, place + span)
    if stop is not None:
        yield start, stop


def _full_stretches(hits: list[tuple[int, bytes]], template: Template):
    """Runs of hits covered by overlapping blocks that hold enough distinct words."""
    inside, start, found = Counter(), 0, None
    for i, (place, word) in enumerate(hits):
        inside[word] += 1
        while hits[start][0] <= place - template.span:
            left = hits[start][1]
            inside[left] -= 1
            if not inside[left]:
                del inside[left]
            start += 1
        if len(inside) >= template.needed:
            if found and start >= found[1]:
                yield hits[found[0] : found[1]]
                found = None
            found = (found[0] if found else start, i + 1)
    if found:
        yield hits[found[0] : found[1]]


def _notices(hits: list[tuple[int, bytes]], template: Template) -> list[tuple[int, int, float]]:
    """The blocks (first word, last word, containment) that part the hits into notices.

    Of all ways to choose blocks apart from each other it takes the one that holds most:
    a block counts its distinct words less the missing ones, and a little less for each
    word beyond the template's length. So notices that follow each other stay whole.
    """
    best: list[tuple[float, int, tuple | None]] = [(0.0, 0, None)]
    for end, (last, _) in enumerate(hits):
        chosen, seen = (best[end][0], end, None), set()
        for start in range(end, -1, -1):
            first, word = hits[start]
            if last - first >= template.span:
                break
            seen.add(word)
            if len(seen) >= template.needed:
                beyond = max(0, last - first + 1 - template.length) / template.length
                value = best[start][0] + max(0.5, 2 * len(seen) - len(template.words)) - beyond / 2
                if value > chosen[0]:
                    chosen = value, start, (first, last, len(seen) / len(template.words))
        best.append(chosen)
    found, at = [], len(hits)
    while at:
        _, before, block = best[at]
        if block:
            found.append(block)
            at = before
        else:
            at -= 1
    return found[::-1]


def matching_blocks(words: list[bytes], index: dict[bytes, list[Template]]) -> list[tuple[Template, int, int, float]]:
    """Every notice in a text as (template, first word, last word, containment).

    ``index`` leads from each prefix word to its templates. Only stretches around a prefix
    word that are long enough for a block are searched.
    """
    anchors, found = defaultdict(list), []
    for place, word in enumerate(words):
        for template in index.get(word, ()):
            anchors[template].append(place)
    for template, places in anchors.items():
        for start, stop in _stretches(places, template.span, len(words)):
            if stop - start >= template.needed:
                hits = [(i, words[i]) for i in range(start, stop) if words[i] in template.words]
                for part in _full_stretches(hits, template):
                    found += [(template, *block) for block in _notices(part, template)]
    return sorted(found, key=lambda f: (f[1], f[2], f[0].text))


def _document_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many of all documents each template word occurs."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(vocabulary.intersection(words_of(text.as_py())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "documents"]
            )

    counted = docs.select("text").mapInArrow(count, "word binary, documents long").groupBy("word").sum("documents")
    return {bytes(word): n for word, n in counted.collect()}


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, containment: float = 0.8
) -> DataFrame:
    """License names and notices in every whole text.

    Returns for each row doc_id, n_words, n_base (places where a phrase stands),
    first_word and last_word (the first and last of these places, in words from 0, or
    null), base_labels (those of the phrases), labels (those of phrases and templates;
    both sorted and joined by commas), score (the largest containment of a notice, 0
    without one) and notices. These are all blocks, in order, that hold at least
    ``containment`` of a template's distinct words: template, label, first_word,
    last_word and containment. A block is a run of words at most half as long again as
    the template, and blocks of one template do not overlap.

    A null or empty text has no words, no labels, no notices and score 0. Each row is
    judged by its own text, whatever its doc_id.

    Texts and templates are joined on prefix words. Template words are ordered by how many
    documents hold them, rarest first; a block can only reach the threshold if it holds
    one of a template's first words in this order.
    """
    named = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
    frequency = _document_counts(docs, {w for t in templates for w in t.encode().split()})
    index = defaultdict(list)
    for text, label in templates.items():
        words = text.encode().split()
        rarest_first = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(containment * len(rarest_first))
        template = Template(text, label, frozenset(words), needed, len(words), len(words) * 3 // 2)
        for word in rarest_first[: len(rarest_first) - needed + 1]:
            index[word].append(template)
    index = dict(index)

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        known = set(words)
        found = [(place, label) for phrase, label in named for place in _places(words, known, phrase)]
        places = [place for place, _ in found]
        notices = [
            {"template": t.text, "label": t.label, "first_word": first, "last_word": last, "containment": share}
            for t, first, last, share in matching_blocks(words, index)
        ]
        return len(words), len(found), min(places, default=None), max(places, default=None), sorted({x for _, x in found}), notices

    notice = {"template": pa.string(), "label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "containment": pa.float64()}
    names = ["n_words", "n_base", "first_word", "last_word", "base", "notices"]
    types = [pa.int64()] * 4 + [pa.list_(pa.string()), pa.list_(pa.struct(list(notice.items())))]

    def scan_all(batches):
        for batch in batches:
            rows = [scan(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(
        scan_all,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base array<string>, "
        "notices array<struct<template: string, label: string, first_word: long, last_word: long, containment: double>>",
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
        "notices",
    )


def license_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row for each notice: doc_id, template, label, first_word, last_word and containment."""
    return find_licenses(docs, {}, templates, containment).select("doc_id", F.inline("notices"))
