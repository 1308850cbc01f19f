"""Order-independent document fingerprints that can be updated piece by piece."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fingerprint is WIDTH longs, each with two counts modulo 2**30: one in its low and one in its high half.
WIDTH = 32
ONES = 0x0000000100000001
MASK = 0x3FFFFFFF3FFFFFFF
MODULUS = 0x4000000040000000
# Pieces end at a line break or after the mark that ends a sentence.
PIECE_END = r"\n|(?<=[.!?]) +"


def pieces(text: Column) -> Column:
    """The paragraphs of a text, cut at sentence ends; a null or empty text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END), lambda piece: piece != "")


def fingerprint(piece: Column) -> Column:
    """A multiset hash of a group's pieces: WIDTH longs and the number of pieces.

    An aggregate over rows of one piece each, such as ``explode_outer(pieces(text))``
    gives; a null piece adds nothing. Each piece hashes to 64 bits, and each bit adds to
    its own count modulo 2**30. So texts with the same pieces have the same fingerprint in
    whatever order they stand, and ``insert`` and ``delete`` update it without the rest
    of the text. Tasks sum up before the shuffle, and no text is shuffled.
    """
    bits = F.when(piece.isNotNull(), F.xxhash64(piece)).otherwise(F.lit(0))
    # Bits i and i + 32 of a hash count in the two halves of long i.
    counts = [F.sum(F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(MASK)) for i in range(WIDTH)]
    return F.array(*counts, F.count(piece))


def insert(to: Column, more: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.zip_with(to, more, lambda a, b: (a + b).bitwiseAND(F.lit(MASK)))


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint of what is left of ``whole`` without the pieces of ``part``."""
    return F.zip_with(whole, part, lambda a, b: (a + (F.lit(MODULUS) - b)).bitwiseAND(F.lit(MASK)))


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal numbers between dots."""
    return F.array_join(F.transform(value, lambda x: F.hex(x)), ".")


def _balances(value: Column) -> Column:
    """For each of the 64 bits, how many more pieces have it than have it not."""
    total = F.element_at(value, -1)
    longs = F.slice(value, 1, WIDTH)
    low = F.transform(longs, lambda x: F.lit(2) * x.bitwiseAND(F.lit(0x3FFFFFFF)) - total)
    return F.concat(low, F.transform(longs, lambda x: F.lit(2) * F.shiftright(x, 32) - total))


def likeness(a: Column, b: Column) -> Column:
    """About the share of pieces that two texts have in common, from 0 to 1.

    Pieces set bits at random, so the balances of texts without a common piece are
    uncorrelated, and common pieces add to the correlation. The estimate errs by about
    0.1. Equal fingerprints give exactly 1; without a piece on one side only it is 0.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)
    of_a, of_b = _balances(a), _balances(b)
    lengths = dot(of_a, of_a) + dot(of_b, of_b)
    correlation = F.coalesce(F.try_divide(2 * dot(of_a, of_b), lengths), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), correlation)))
