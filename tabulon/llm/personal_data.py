"""Personal data in texts: plain patterns, and a semi-Markov conditional random field.

The patterns are greedy and never retry, so a card number that follows a year, or an address
glued to another number, is lost. The model scores whole candidate spans and chooses the
boundaries and kinds of all spans near each other together; it learns from the places where
the patterns do work.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches of blank-separated pieces that hold a digit or an @: no other place can hold a span.
ISLAND = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s[^\s0-9@]*+[0-9@]\S*+)*+")
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
# Candidate spans have at most so many atoms and code points.
MOST_ATOMS, MOST_CHARS = 24, 120
FEATURES = 24
# The feature without which a span can't be of the kind: a whole address, four numbers up to
# 255, a card's check digit, a + before 9 to 15 digits. The model learns all else.
FORMS = (1, 5, 7, 13)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, @ and dotted domain, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_address(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_digits(found)) <= 15


CHECKED = {"ip": (IP, _is_address), "card": (CARD, _is_card), "phone": (PHONE, _is_phone)}


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches that pass their check, by kind, then start."""
    found = list(_emails(text))
    for kind, (pattern, passes) in CHECKED.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if passes(m[0])]
    return found


def span_features(text: str, start: int, end: int) -> list[int]:
    """Which of the features hold for the span as a whole and for the characters beside it."""
    span = text[start:end]
    before, after = text[start - 1 : start] or " ", text[end : end + 1] or " "
    digits = _digits(span)
    groups = re.split("[ .-]+", span)
    numeric = len(digits) > 0 and not re.search("[^0-9 ().+-]", span)
    plain = len(digits) > 0 and not re.search("[^0-9 -]", span)
    name, _, domain = span.partition("@")
    holds = [
        True,
        # An address with a name, and one that a longer address continues.
        bool(name) and not name.strip(LOCAL_PART) and DOMAIN.fullmatch(domain) is not None,
        "@" in span,
        "@" in span and (before in LOCAL_PART or (after.isascii() and after.isalnum())),
        # Four numbers with dots.
        IP.fullmatch(span) is not None,
        IP.fullmatch(span) is not None and _is_address(span),
        # Digits of a card.
        plain and 13 <= len(digits) <= 19,
        plain and 13 <= len(digits) <= 19 and passes_luhn(digits),
        plain and len(digits) == 16,
        plain and len(digits) == 16 and passes_luhn(digits),
        plain and len(digits) > 4 and len({len(g) for g in groups}) > 1,
        plain and len(groups) > 1,
        # A number with its country code.
        span[0] == "+" and numeric,
        span[0] == "+" and numeric and 9 <= len(digits) <= 15,
        span[0] == "+" and numeric and 10 <= len(digits) <= 12,
        numeric and len(groups) > 5,
        # Parts of a longer number or word.
        before.isalnum() or after.isalnum(),
        before in ".-+" or after == "@",
        after in ".-" and text[end + 1 : end + 2].isalnum(),
        after == " " and text[end + 1 : end + 2].isdigit(),
        before == " " and text[max(start - 2, 0) : start - 1].isdigit(),
        not numeric and "@" not in span,
        numeric and not plain and span[0] != "+" and IP.fullmatch(span) is None,
        len(digits) < 7 and "@" not in span,
    ]
    return [i for i, held in enumerate(holds) if held]


def candidate_spans(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of atoms of a text and the spans (first atom, atom after, start, end) to score.

    A span starts and ends with letters or digits, or starts with a + or an opening bracket.
    It holds an @, seven digits or three dots, and has a bounded size.
    """
    atoms = [m.span() for m in ATOM.finditer(text)]
    weight = [0]
    for a, b in atoms:
        piece = text[a:b]
        weight.append(weight[-1] + (60 if piece == "@" else 20 if piece == "." else 9 * (b - a) if piece[0] in "0123456789" else 0))
    edge = [text[a].isascii() and text[a].isalnum() for a, _ in atoms]
    found = []
    for i, (start, _) in enumerate(atoms):
        if not edge[i] and text[start] not in "+(._%-":
            continue
        for j in range(i, min(i + MOST_ATOMS, len(atoms))):
            end = atoms[j][1]
            if end - start > MOST_CHARS:
                break
            if edge[j] and weight[j + 1] - weight[i] >= 60:
                found.append((i, j + 1, start, end))
    return len(atoms), found


class SpanModel:
    """A semi-Markov conditional random field over the atoms of a text.

    A segmentation parts the atoms into spans with a kind and single atoms without one. Its
    score is the sum of its spans' scores; atoms outside count 0. ``weights`` has a row for
    each feature and a column for each kind.
    """

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, len(KINDS))) if weights is None else weights

    def spans(self, text: str) -> list[Span]:
        """The spans of the best segmentation, found by dynamic programming over the atoms."""
        count, candidates = candidate_spans(text)
        ending: list[list] = [[] for _ in range(count + 1)]
        for first, after, start, end in candidates:
            held = span_features(text, start, end)
            kinds = [k for k, form in enumerate(FORMS) if form in held]
            if kinds:
                score, kind = max((float(self.weights[held, k].sum()), k) for k in kinds)
                ending[after].append((score, first, (KINDS[kind], start, end)))
        best: list[tuple] = [(0.0, 0, None)]
        for after in range(1, count + 1):
            options = [(best[first][0] + score, first, span) for score, first, span in ending[after]]
            best.append(max([(best[after - 1][0], after - 1, None), *options], key=lambda o: o[0]))
        found, at = [], count
        while at:
            _, at, span = best[at]
            found += [span] if span else []
        return found[::-1]

    @classmethod
    def fit(cls, examples: list[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.2, shrink: float = 1e-4) -> SpanModel:
        """The weights of greatest penalised likelihood of the examples' spans, by Adam steps."""
        rows, owners, places, gold = [], [], [], []
        for text, spans in examples:
            count, candidates = candidate_spans(text)
            wanted = {(start, end): KINDS.index(kind) for kind, start, end in spans}
            starting, ending = ([[] for _ in range(count + 1)] for _ in range(2))
            places.append((starting, ending))
            for first, after, start, end in candidates:
                starting[first].append((after, len(rows)))
                ending[after].append((first, len(rows)))
                held = np.zeros(FEATURES)
                held[span_features(text, start, end)] = 1
                rows.append(held)
                gold.append(wanted.get((start, end), -1))
        model = cls()
        if not rows:
            return model
        features, gold = np.array(rows), np.array(gold)
        observed = np.zeros((len(rows), len(KINDS)))
        observed[gold >= 0, gold[gold >= 0]] = 1
        speed, power = np.zeros_like(model.weights), np.zeros_like(model.weights)
        for step in range(1, rounds + 1):
            odds = np.exp(np.clip(features @ model.weights, -30, 12)) * features[:, FORMS]
            expected = odds * _span_chances(places, odds.sum(axis=1))[:, None]
            slope = features.T @ (observed - expected) / len(examples) - shrink * model.weights
            speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
            model.weights += rate * speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        return model


def _span_chances(places: list, odds: np.ndarray) -> np.ndarray:
    """How likely each candidate is part of the segmentation, divided by its own odds.

    ``places`` holds for each text the candidates that start before, and end after, each atom.
    """
    chances, odds = np.zeros(len(odds)), odds.tolist()
    for starting, ending in places:
        ahead, behind = [1.0], [1.0]
        for spans in ending[1:]:
            ahead.append(ahead[-1] + sum([ahead[first] * odds[k] for first, k in spans]))
        last = len(starting) - 1
        for spans in starting[-2::-1]:
            behind.append(behind[-1] + sum([behind[last - after] * odds[k] for after, k in spans]))
        for after, spans in enumerate(ending):
            for first, k in spans:
                chances[k] = ahead[first] * behind[last - after] / ahead[-1]
    return chances


def _example(text: str) -> tuple[str, list[Span]] | None:
    """A group and the spans of a text to learn from; None where the patterns can't be trusted.

    A match that fails its check may hold a shorter span if it has several parts.
    """
    spans = pattern_spans(text)
    taken = {(start, end) for _, start, end in spans}
    for pattern, _ in CHECKED.values():
        for m in pattern.finditer(text):
            if m.span() not in taken and len(re.split("[^0-9]+", m[0].strip("+"))) > 1 and len(_digits(m[0])) > 6:
                if not any(start <= m.start() and m.end() <= end for start, end in taken):
                    return None
    if any(a < d and c < b for i, (_, a, b) in enumerate(spans) for _, c, d in spans[:i]):
        return None
    return "+".join(sorted({kind for kind, _, _ in spans}))[:5], spans


def train(docs: DataFrame, examples: int = 200) -> SpanModel:
    """A model fitted to at most ``examples`` stretches of text of each group of kinds.

    The stretches are short, distinct and chosen by a hash over all documents; the patterns'
    own spans in them are the labels. Without examples the model finds nothing.
    """

    def choose(batches):
        kept: dict[str, dict[str, int]] = {}
        for batch in batches:
            for text in batch.column("text"):
                for m in ISLAND.finditer(text.as_py() or ""):
                    found = _example(m[0]) if len(m[0]) <= MOST_CHARS else None
                    if found:
                        group = kept.setdefault(found[0], {})
                        group[m[0]] = zlib.crc32(m[0].encode())
                        if len(group) > 8 * examples:
                            kept[found[0]] = dict(heapq.nsmallest(examples, group.items(), key=lambda g: g[1]))
        rows = [(g, o, t) for g, group in kept.items() for t, o in heapq.nsmallest(examples, group.items(), key=lambda x: x[1])]
        groups, orders, texts = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.string()), pa.array(orders, pa.int64()), pa.array(texts, pa.string())], ["kinds", "place", "text"]
        )

    chosen = checkpointed(docs.select("text").mapInArrow(choose, "kinds string, place long, text string"))
    texts: list[str] = []
    for (group,) in chosen.select("kinds").distinct().orderBy("kinds").collect():
        rows = chosen.where(F.col("kinds") == group).select("place", "text").distinct().orderBy("place", "text").limit(examples)
        texts += [r.text for r in rows.collect()]
    return SpanModel.fit([(t, pattern_spans(t)) for t in texts])


def all_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Spans of the patterns, marked True, and those that the model adds beside them."""
    text = text or ""
    known = pattern_spans(text)
    found = [(*span, True) for span in known]
    taken = bytearray(len(text))
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    for island in ISLAND.finditer(text):
        at = island.start()
        for kind, start, end in model.spans(island[0]):
            if 1 not in taken[at + start : at + end]:
                found.append((kind, at + start, at + end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Email addresses, IP addresses, card numbers and phone numbers in each text.

    Returns doc_id and spans (kind, start, end after the last code point, and by_pattern,
    which is false for spans that only the model finds), by kind, then start. Each row stands
    alone: null and empty texts have no span, repeated and null ids keep their rows, and
    other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]
    names = [name for name, _ in fields]

    def find(batches):
        for batch in batches:
            found = [[dict(zip(names, s)) for s in all_spans(t.as_py(), model)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], ["doc_id", "spans"])

    schema = f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)
