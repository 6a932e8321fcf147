"""Document fingerprints by winnowing.

Every k bytes of a text in a row form a k-gram. Of each `window` k-grams in a row the one with
the smallest hash is chosen, the rightmost if several share it, and the chosen k-grams make
up the fingerprint. Two texts that share a passage of at least `window + k - 1` bytes
therefore share an entry, and an entry's position tells where the passage lies.

All functions are column expressions of Spark's own functions. An entry is one bigint: 32 bits
of the k-gram's hash, then 31 bits that fall as the position rises, so that the least
entry of a window is the one to choose. Null counts as an empty text, which has no entries;
a text shorter than k is one k-gram, and one with fewer k-grams than a window is one window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITION = (1 << 31) - 1
#: Windows that are worked on at once, so that a very long text needs little more memory than its entries.
_BLOCK = 1 << 15


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _least_of(marks: Column, window: int) -> Column:
    """The least of each `window` marks in a row; the last window - 1 results see fewer marks."""
    steps, width = [], 1
    while width < window:
        steps.append(min(width, window - width))
        width += steps[-1]

    def widen(a: Column, rest: list[int]) -> Column:
        if not rest:
            return a
        shifted = F.slice(a, 1 + rest[0], F.size(a))
        return _let(F.zip_with(a, shifted, lambda x, y: F.least(x, y)), lambda b: widen(b, rest[1:]))

    return widen(marks, steps)


def fingerprint(text: Column, k: int = 12, window: int = 8) -> Column:
    """The entries of a text in the order of their positions, an array of bigint."""
    if k < 1 or window < 2:
        raise ValueError("k must be at least 1 and window at least 2")

    def of(data: Column) -> Column:
        last = F.greatest(F.octet_length(data) - k, F.lit(0))
        windows = F.greatest(last - (window - 2), F.lit(1))

        def mark(start: Column) -> Column:
            gram = F.xxhash64(F.substring(data, start + 1, F.lit(k)))
            return F.shiftleft(F.shiftrightunsigned(gram, 32), 31).bitwiseOR(F.lit(_POSITION) - start)

        def block(start: Column) -> Column:
            stop = F.least(start + (_BLOCK + window - 2), last)
            chosen = _let(F.transform(F.sequence(start, stop), mark), lambda marks: _least_of(marks, window))
            return F.array_distinct(F.slice(chosen, F.lit(1), F.least(windows - start, F.lit(_BLOCK))))

        blocks = F.transform(F.sequence(F.lit(0), windows - 1, F.lit(_BLOCK)), block)
        return F.when(F.octet_length(data) > 0, F.array_distinct(F.flatten(blocks))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.coalesce(text, F.lit("")).cast("binary"), of)


def positions(entries: Column) -> Column:
    """The byte at which each entry's k-gram starts, from 0."""
    return F.transform(entries, lambda e: (F.lit(_POSITION) - e.bitwiseAND(F.lit(_POSITION))).cast("int"))


def hashes(entries: Column) -> Column:
    """The different hashes of a fingerprint."""
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 31)))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from two `hashes` columns: 1 if both are empty."""
    return _let(
        F.size(F.array_intersect(a, b)),
        lambda common: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(common / (F.size(a) + F.size(b) - common)),
    )


def checksum(entries: Column) -> Column:
    """32 hexadecimal digits that stand for a whole fingerprint, positions included."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), entries)), 16, "0") for seed in (1, 2)]))
