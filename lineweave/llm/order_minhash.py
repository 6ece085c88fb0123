"""Document fingerprints that see both which phrases a text holds and in what order.

A phrase is three neighbouring words. Its occurrences are numbered, and phrase and number are hashed together,
so each repetition counts as a phrase of its own. Every occurrence falls into one of 64 slots by its hash. A slot keeps its two smallest occurrences, puts them in the order in which the
text has them, and hashes that pair. Two fingerprints agree in a slot when their texts share its phrases in
the same order, which fails more often with every edit and every move; the share of such slots therefore
ranks texts by how much editing lies between them.

Only built-in functions are used, and no text leaves its row. An occurrence is one long: the slot in the
upper 6 bits, 32 more bits of its hash, and its place in the text in the lower 26. Sorting these longs gives
the smallest occurrences slot by slot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE_WORDS = 3
PER_SLOT = 2
PLACE_BITS = 26
SLOT_SHIFT = 58
ENTRY_DIGITS = 10  # hexadecimal digits of a slot's number and hash

_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _at(hashed: Column, place: Column) -> Column:
    """A hash whose lower bits give way to a place."""
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _phrases(words: Column) -> Column:
    """All phrases in a word array with their places, as longs in which equal phrases are neighbours, in text order."""
    def phrase(i: Column) -> Column:
        return _at(F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE_WORDS)]), F.least(i, F.lit(_PLACE)))

    last = F.greatest(F.size(words) - PHRASE_WORDS, F.lit(0))
    return F.sort_array(F.transform(F.sequence(F.lit(0), last), phrase))


def _occurrences(phrases: Column) -> Column:
    """The phrases hashed again, each with the number of equal ones before it, and sorted."""
    content = lambda x: F.shiftright(x, PLACE_BITS)
    starts = F.filter(F.transform(phrases, lambda x, i: F.when((i == 0) | (content(x) != content(F.get(phrases, i - 1))), i)), lambda i: i.isNotNull())

    def numbered(starts: Column) -> Column:
        def repeats(start: Column, run: Column) -> Column:
            equal = F.slice(phrases, start + 1, F.coalesce(F.get(starts, run + 1), F.size(phrases)) - start)
            return F.transform(equal, lambda x, number: _at(F.xxhash64(content(x), number), x.bitwiseAND(F.lit(_PLACE))))

        return F.sort_array(F.flatten(F.transform(starts, repeats)))

    return _let(starts, numbered)


def _same_slot(a: Column, b: Column) -> Column:
    return F.shiftright(a, SLOT_SHIFT) == F.shiftright(b, SLOT_SHIFT)


def _entries(phrases: Column) -> Column:
    """For each slot that holds a phrase its number and the hash of its smallest phrases in text order, in hexadecimal."""
    smallest = F.filter(phrases, lambda x, i: (i < PER_SLOT) | ~_same_slot(x, F.get(phrases, i - PER_SLOT)))

    def entry(kept: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            mate = F.get(kept, i + 1)
            first = (i == 0) | ~_same_slot(x, F.get(kept, i - 1))
            paired = mate.isNotNull() & _same_slot(x, mate)
            place, content = (lambda p: p.bitwiseAND(F.lit(_PLACE))), (lambda p: F.shiftright(p, PLACE_BITS))
            ordered = (F.when(~paired, F.xxhash64(content(x)))
                       .when(place(x) <= place(mate), F.xxhash64(content(x), content(mate)))
                       .otherwise(F.xxhash64(content(mate), content(x))))
            slot = F.shiftrightunsigned(x, SLOT_SHIFT)
            return F.when(first, F.lpad(F.hex(F.shiftleft(slot, 32).bitwiseOR(F.shiftrightunsigned(ordered, 32))),
                                        ENTRY_DIGITS, "0"))

        return F.filter(F.transform(kept, pair), lambda e: e.isNotNull())

    return _let(smallest, entry)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text: ten hexadecimal digits for each slot in use, separated by blanks.

    Words are what ASCII white space separates. A text with fewer than three words is one phrase, and null,
    empty and blank texts are the empty phrase. Equal texts have equal fingerprints.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")), " +")
    return F.array_join(_let(_let(_let(words, _phrases), _occurrences), _entries), " ")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1; null if one is null."""
    entries = [F.split(F.col(c) if isinstance(c, str) else c, " ") for c in (a, b)]
    return F.size(F.array_intersect(*entries)) / F.greatest(*map(F.size, entries))
