"""A trigram index over names, for searches by regular expression.

Every text that matches a pattern contains the pattern's fixed pieces, and so all runs of
three characters in them. The index lists the texts of each run, in order of runs, so a
search reads a few row groups and tries the pattern on the texts found there only.
Patterns without such a run are tried on all texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that a case-insensitive pattern takes for i, s and k, besides the plain ones.
LETTERS_ALIKE = ("İıſK", "iisk")
# Patterns with sets, groups, quotes or an escaped bar are not taken apart.
TOO_RICH = ("(", "[", "\\Q", "\\|")


def folded(text: Column) -> Column:
    return F.lower(F.translate(text, *LETTERS_ALIKE))


def is_fixed(char: str) -> bool:
    """Whether all characters that match this one are folded alike: ASCII, full-width Latin and caseless ones."""
    return char.isascii() or "Ａ" <= char.upper() <= "Ｚ" or char.lower() == char.upper() == char and char not in LETTERS_ALIKE[0]


def fixed_pieces(branch: str) -> list[str]:
    """Texts that every match of a pattern without alternatives contains; perhaps not all of them."""
    pieces, piece, at = [], "", 0
    while at < len(branch):
        char, size = branch[at], 1
        if char == "\\":
            size, char = 2, branch[at + 1 : at + 2]
            if not char or char.isalnum() or not is_fixed(char):
                char = None  # a class, an edge or a reference
        elif char in ".^$" or not is_fixed(char):
            char = None
        following = branch[at + size : at + size + 1]
        if following and following in "*?{+":  # the character may be missing or repeated
            if following == "+" and char:
                piece += char
            char = None
            at = branch.index("}", at) if following == "{" and "}" in branch[at:] else at + size
            size = 1
            while branch[at + 1 : at + 2] in ("+", "?"):  # possessive or lazy
                at += 1
        if char is None:
            pieces, piece = [*pieces, piece], ""
        else:
            piece += char
        at += size
    return [*pieces, piece]


def required_trigrams(pattern: str) -> list[set[str]] | None:
    """Per alternative of the pattern, runs of three characters that its matches contain; none if some has none."""
    if any(mark in pattern for mark in TOO_RICH):
        return None
    found = []
    for branch in pattern.split("|"):
        pieces = [piece.lower() for piece in fixed_pieces(branch)]
        found.append({piece[i : i + 3] for piece in pieces for i in range(len(piece) - 2)})
    return found if all(found) else None


def trigram_table(texts: DataFrame) -> DataFrame:
    """(trigram, text) of distinct texts in column ``text``."""
    plain = folded(F.col("text"))
    starts = F.when(F.length(plain) >= 3, F.sequence(F.lit(1), F.length(plain) - 2)).otherwise(F.array().cast("array<int>"))
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(3))))
    return texts.select(F.explode(runs).alias("trigram"), "text")


def candidates(trigrams: DataFrame, pattern: str) -> DataFrame | None:
    """(text): the indexed texts that may match, or none if the pattern has no trigrams."""
    needed = required_trigrams(pattern)
    if needed is None:
        return None
    found = [
        trigrams.where(F.col("trigram").isin(sorted(runs))).groupBy("text").count().where(F.col("count") == len(runs)).select("text")
        for runs in needed
    ]
    return reduce(DataFrame.unionByName, found).distinct()
