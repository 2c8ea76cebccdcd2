"""Fingerprints of texts that tell how much two versions differ.

A text is a set of hashed paragraphs, kept in an invertible Bloom lookup table: each digest
is added to three cells that hold a count, the keys' exclusive or and a check. Subtracting
the cells of two versions leaves only what differs, and cells with a single digest are peeled
until none is left. If that gets stuck, larger tables are used. All of it is column
expressions, so it runs inside the query that reads the texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph is a line, or so many words of a longer one.
PARAGRAPH_WORDS = 24
#: Two texts' digests are compared in groups of about this many.
GROUP = 6
GROUPS_AT_ONCE = 16
#: Cells in each of a sketch's three tables, one size after the other until peeling ends.
TABLE_CELLS = (4, 16, 64, 256)
PEELINGS = 12


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """The distinct hashes of a whole text's paragraphs; none for null."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?:\S++[^\S\n]*+){{1,{PARAGRAPH_WORDS}}}+"), F.lit(0))
    return F.coalesce(F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p)))), F.array().cast("array<long>"))


def _in_cell(digest: Column, cell: Column, cells: int) -> Column:
    """Whether a digest belongs to a cell; each table uses other bits of it."""
    return F.call_function("shiftrightunsigned", digest, cell["bits"]).bitwiseAND(F.lit(cells - 1)) == cell["at"]


def _changed(cell: Column, count: Column, key: Column, check: Column) -> Column:
    key, check = cell["key"].bitwiseXOR(key), cell["check"].bitwiseXOR(check)
    return F.struct(cell["bits"].alias("bits"), cell["at"].alias("at"), count.alias("count"), key.alias("key"), check.alias("check"))


def _minus(a: Column, b: Column) -> Column:
    return _changed(a, a["count"] - b["count"], b["key"], b["check"])


def sketch(digests: Column, cells: int) -> Column:
    """The lookup table of a set of digests: three tables of ``cells`` cells, a power of two."""
    zero = F.lit(0).cast("long")
    empty = lambda i: F.struct(
        (F.shiftright(i, cells.bit_length() - 1) * 16).alias("bits"),
        i.bitwiseAND(F.lit(cells - 1)).cast("long").alias("at"),
        F.lit(0).alias("count"),
        zero.alias("key"),
        zero.alias("check"),
    )
    add = lambda cell, d: _changed(cell, cell["count"] + 1, d, F.xxhash64(d))
    own = lambda cell: F.filter(digests, lambda d: _in_cell(d, cell, cells))
    return F.transform(F.transform(F.sequence(F.lit(0), F.lit(3 * cells - 1)), empty), lambda cell: F.aggregate(own(cell), cell, add))


def peel(difference: Column, cells: int) -> Column:
    """The cells with a single digest (key, and count 1 or -1 for the side) that come up while
    a difference of two sketches is peeled, one for each digest; null if it gets stuck."""
    single = lambda c: (F.abs(c["count"]) == 1) & (F.xxhash64(c["key"]) == c["check"])
    # Cells leave once they are empty, so passes over a settled difference cost nothing.
    filled = lambda cells: F.filter(cells, lambda c: (c["count"] != 0) | (c["key"] != 0))
    digest = lambda c: F.struct(c["count"].alias("count"), c["key"].alias("key"), c["check"].alias("check"))

    def once(state: Column, _: Column) -> Column:
        def without(pure: Column) -> Column:
            own = lambda cell: F.filter(pure, lambda p: _in_cell(p["key"], cell, cells))
            rest = F.transform(state["cells"], lambda c: F.aggregate(own(c), c, _minus))
            return F.struct(filled(rest).alias("cells"), F.concat(state["found"], pure).alias("found"))

        pure = F.array_distinct(F.transform(F.filter(state["cells"], single), digest))
        return _with(pure, lambda p: F.when(F.size(p) == 0, state).otherwise(without(p)))

    start = F.struct(filled(difference).alias("cells"), F.transform(F.slice(difference, 1, 0), digest).alias("found"))
    end = lambda s: F.when(F.size(s["cells"]) == 0, s["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, once, end)


def _by_group(a: Column, b: Column, size: int, bits: Callable[[Column], Column], use: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``use`` over groups of two sets' digests, dealt by some of their bits."""
    groups = F.floor((F.size(a) + F.size(b)) / size).cast("int")

    def in_group(total: Column, group: Column) -> Column:
        part = lambda digests: F.filter(digests, lambda d: F.pmod(bits(d), groups + 1) == group)
        return total + _with(F.struct(part(a).alias("a"), part(b).alias("b")), lambda g: use(g["a"], g["b"]))

    return F.aggregate(F.sequence(F.lit(0), groups), F.lit(0), in_group)


def differing(a: Column, b: Column) -> Column:
    """How many digests only one of two sets holds. Sets are dealt into groups, and those of
    long texts into groups of groups, so the work grows little faster than the texts."""

    def apart(x: Column, y: Column) -> Column:
        sizes = [F.array_size(peel(F.zip_with(sketch(x, n), sketch(y, n), _minus), n)) for n in TABLE_CELLS]
        return F.coalesce(*sizes, F.size(F.array_except(x, y)) + F.size(F.array_except(y, x)))

    inner = lambda d: F.shiftrightunsigned(d, 8).bitwiseAND(F.lit(255))
    outer = lambda d: F.shiftrightunsigned(d, 40)
    return _by_group(a, b, GROUP * GROUPS_AT_ONCE, outer, lambda x, y: _by_group(x, y, GROUP, inner, apart))


def likeness(a: Column, b: Column) -> Column:
    """Shared digests as a part of all digests of two sets, from 0 to 1; 1 if both are empty."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(_with(differing(a, b), lambda d: (both - d) / (both + d)))


def fingerprint(digests: Column) -> Column:
    """A small sketch of a set of digests as text; equal sets give equal texts."""
    cells = sketch(digests, TABLE_CELLS[0])
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["count"], F.hex(c["key"]))), ",")
