"""Fingerprints of documents as hash trees over their passages and sections.

A text is cut into passages: at line ends and sentence ends, and long sentences
at blanks.  Passages form sections.  A section ends after a passage whose hash
says so, so an edit changes the sections around it and no others.  A section's
hash covers its passages, and the root covers the sections.

Equal roots mean equal texts.  Where roots differ, differing sections, and in them
differing passages, locate the edits.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 20 characters and the rest of the word, or less where a sentence or a line ends.
# A word counts as no longer than 20 characters more, as some scripts have no blanks.
PASSAGE = r"[^.!?。！？\n]{0,20}[^.!?。！？\n\x20]{0,20}[.!?。！？\n\x20]?"
SECTION_PASSAGES = 16   # on average
ROOT_DIGITS, HASH_DIGITS, PASSAGE_DIGITS = 64, 16, 6


def passages(text: Column) -> Column:
    """The text in pieces, which joined give the whole text; none for NULL and empty texts."""
    return F.array_remove(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)), "")


def passage_hashes(text: Column) -> Column:
    return F.transform(passages(text), lambda p: F.xxhash64(p))


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(hashes: Column) -> Column:
    """The tree over a text's passage hashes, written as root:section,section,...

    A section is its hash, =, and the first 6 digits of the hash of each of its passages.
    """
    ends = lambda p: F.when(F.pmod(p, F.lit(SECTION_PASSAGES)) == 0, ",").otherwise("")
    sections = F.split(F.array_join(F.transform(hashes, lambda p: F.concat(_hex(p), ends(p))), ""), ",")
    tree = lambda sections: F.transform(sections, lambda s: F.concat(
        _hex(F.xxhash64(s)), F.lit("="), F.regexp_replace(s, "(.{6}).{10}", "$1")))
    root = lambda sections: F.sha2(F.array_join(F.transform(sections, lambda s: _hex(F.xxhash64(s))), ""), 256)
    return _once(sections, lambda s: F.concat(root(s), F.lit(":"), F.array_join(tree(s), ",")))


def _sections(print_: Column) -> Column:
    return F.split(F.substring(print_, ROOT_DIGITS + 2, 2**31 - 1), ",")


def _count(sections: Column) -> Column:
    """How many passages the sections have together."""
    digits = F.aggregate(sections, F.lit(0), lambda n, s: n + F.length(s) - (HASH_DIGITS + 1))
    return digits / PASSAGE_DIGITS


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common, from their fingerprints alone: 0 to 1, and 1 for equal ones.

    Equal sections count with all their passages.  Only those of differing sections are compared one
    by one.  What a text repeats counts once.
    """
    def passages_of(sections: Column) -> Column:
        digits = F.array_join(F.transform(sections, lambda s: F.substring(s, HASH_DIGITS + 2, 2**31 - 1)), "")
        return F.array_distinct(F.regexp_extract_all(digits, F.lit(f".{{{PASSAGE_DIGITS}}}"), F.lit(0)))

    def compare(both: Column) -> Column:
        same = _count(F.array_intersect(both.a, both.b))
        left, right = F.array_except(both.a, both.b), F.array_except(both.b, both.a)
        return _once(F.struct(same.alias("same"), passages_of(left).alias("a"), passages_of(right).alias("b")), share)

    def share(x: Column) -> Column:
        total = 2 * x.same + F.size(x.a) + F.size(x.b)
        return F.when(total == 0, 1.0).otherwise(2 * (x.same + F.size(F.array_intersect(x.a, x.b))) / total)

    return _once(F.struct(_sections(a).alias("a"), _sections(b).alias("b")), compare)


def changed_passages(old: Column, new: Column) -> Column:
    """The passages of `new` that stand in no section of `old`: where a text was edited, in order."""
    known = passage_hashes(old)
    return F.filter(passages(new), lambda p: ~F.array_contains(known, F.xxhash64(p)))
