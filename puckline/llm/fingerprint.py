"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once. The upper bits of the hash
deal it to a bin, which keeps its smallest value. A bin that stays empty
borrows the value of a filled one, found by trying bins in an order that
depends on the empty bin only (optimal densification). The lowest bits of
every value are packed side by side. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from puckline.llm.columns import gram, let, words

SHINGLE = 5
BINS = 128
BITS = 8
LANES = 64 // BITS
_BELOW = 56
"""Bits of a 63-bit hash below those that name the bin."""
_VALUE = 2**_BELOW - 1
_TRIES = 6


def shingles(text: Column) -> Column:
    """Hashes of the text's five-word shingles. Shorter texts are one shingle; null texts and texts without words have none."""

    def hashes(w: Column) -> Column:
        grams = F.transform(w, lambda x, i: F.shiftrightunsigned(gram(w, x, i, SHINGLE), 1))
        return F.slice(grams, F.lit(1), F.when(F.size(w) > 0, F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1))).otherwise(F.lit(0)))

    return let(F.coalesce(words(text), F.array().cast("array<string>")), hashes)


def _densified(bins: Column) -> Column:
    """A value for every bin. ``bins`` has the smallest hash of each, or all ones below its number if it is empty."""

    def value(at: Column) -> Column:
        low = F.get(bins, at).bitwiseAND(F.lit(_VALUE))
        return F.when(low != _VALUE, low)

    def borrowed(b: Column) -> Column:
        tries = [value(F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
        # the rest of the order in one step: of all filled bins, the one whose hash with this bin is smallest
        others = F.transform(
            F.filter(bins, lambda x: x.bitwiseAND(F.lit(_VALUE)) != _VALUE),
            lambda x: F.struct(F.xxhash64(b, F.shiftright(x, _BELOW)).alias("rank"), x.bitwiseAND(F.lit(_VALUE)).alias("value")),
        )
        return F.coalesce(*tries, F.array_min(others).value)

    def own(x: Column, b: Column) -> Column:
        found = F.when(x.bitwiseAND(F.lit(_VALUE)) != _VALUE, x.bitwiseAND(F.lit(_VALUE))).otherwise(borrowed(b))
        # each bin packs other bits of its value, else a lone shingle would show the same few bits everywhere
        return F.call_function("shiftright", found, b % (_BELOW - BITS))

    return F.transform(bins, own)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text: ``BINS`` values of ``BITS`` bits in an
    array of longs. Equal texts have equal fingerprints. A text without words
    has an empty one."""
    empty = F.array(*[F.lit(((b + 1) << _BELOW) - 1) for b in range(BINS)])

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (F.shiftright(x, _BELOW) != F.shiftright(F.get(ordered, i - 1), _BELOW)))

    def packed(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(BINS // LANES - 1)),
            lambda j: F.aggregate(
                F.slice(values, j * LANES + 1, F.lit(LANES)),
                F.lit(0).cast("long"),
                lambda sum_, v: F.shiftleft(sum_, BITS).bitwiseOR(v.bitwiseAND(F.lit(2**BITS - 1))),
            ),
        )

    return let(
        shingles(text),
        lambda s: F.when(F.size(s) == 0, F.array().cast("array<long>")).otherwise(
            let(let(let(F.sort_array(F.concat(s, empty)), smallest), _densified), packed)
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two texts' shingles, estimated from their
    fingerprints. Values that agree by chance, one in ``2**BITS``, are taken
    off. Without words on one side it is 0, on both sides 1."""
    lowest = sum(1 << (BITS * i) for i in range(LANES))

    def agreeing(x: Column, y: Column) -> Column:
        """Folds the differing bits of each lane onto its lowest bit and counts the lanes without one."""

        def fold(bits: Column, step: int) -> Column:
            return let(bits, lambda d: d.bitwiseOR(F.shiftrightunsigned(d, step)))

        differ = fold(fold(fold(x.bitwiseXOR(y), BITS // 2), BITS // 4), BITS // 8)
        return F.lit(LANES) - F.bit_count(differ.bitwiseAND(F.lit(lowest)))

    same = F.aggregate(F.zip_with(a, b, agreeing), F.lit(0), lambda sum_, x: sum_ + x)
    chance = 1 / 2**BITS
    return (
        F.when(a == b, F.lit(1.0))
        .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
        .otherwise(F.greatest((same / F.lit(float(BINS)) - chance) / (1 - chance), F.lit(0.0)))
    )


def as_text(packed: Column) -> Column:
    """A fingerprint as lower-case hex digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
