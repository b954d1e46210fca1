"""Joining texts that are at most two edits apart, without comparing all pairs.

Every text on one side is cut into four segments. Two edits touch at most two
of them, so two segments of any near text reappear unchanged, moved by no more
than the edits before them. Texts therefore meet in an equality join on two
segments, and only those pairs are measured. The number of join keys per text
is fixed, however long it is.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 2


def _cut(length: Column, i: Column) -> Column:
    """Characters before segment ``i`` of a text of ``length`` characters."""
    return F.floor(length * i / _SEGMENTS).cast("int")


def _segment(text: str, length: Column, i: Column, moved: Column) -> Column:
    """Segment ``i`` of a text of ``length`` characters, as found in ``text`` ``moved`` places later; null before its start."""
    start = _cut(length, i)
    return F.when(start + moved >= 0, F.substring(text, start + moved + 1, _cut(length, i + 1) - start))


def _moves() -> list[tuple[int, int, int]]:
    """How far the first segment, the second and the end can move with ``MAX_EDITS`` edits."""
    steps = range(-MAX_EDITS, MAX_EDITS + 1)
    return [
        (first, first + then, first + then + last)
        for first, then, last in product(steps, repeat=3)
        if abs(first) + abs(then) + abs(last) <= MAX_EDITS
    ]


def _keyed(df: DataFrame, group: str, text: str, moves: list[tuple[int, int, int]]) -> DataFrame:
    """One row per text, pair of segments and move: the two segments and the length of the text they would come from."""
    names = ("i", "j", "first", "second", "end")
    choices = [(*pair, *move) for pair in combinations(range(_SEGMENTS), 2) for move in moves]
    literals = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, choice)]) for choice in choices])
    length = F.char_length(text) - F.col("_m.end")
    return (
        df.select(group, text, F.explode(literals).alias("_m"))
        .select(
            group,
            text,
            length.alias("_length"),
            F.col("_m.i").alias("_i"),
            F.col("_m.j").alias("_j"),
            _segment(text, length, F.col("_m.i"), F.col("_m.first")).alias("_a"),
            _segment(text, length, F.col("_m.j"), F.col("_m.second")).alias("_b"),
        )
        .where("_length > 0 and _a is not null and _b is not null")
    )


def near_pairs(left: DataFrame, right: DataFrame, group: str, left_text: str, right_text: str) -> DataFrame:
    """Pairs of different texts of one ``group`` that are one or two edits apart.

    An edit inserts, deletes or replaces one character. Both sides hold distinct
    texts per group, none of them empty. Returns ``group``, both texts and ``edits``.
    """
    as_they_are = _keyed(left, group, left_text, [(0, 0, 0)])
    as_edited = _keyed(right, group, right_text, _moves())
    return (
        as_they_are.join(as_edited, [group, "_length", "_i", "_j", "_a", "_b"])
        .select(group, left_text, right_text, F.levenshtein(left_text, right_text, MAX_EDITS).alias("edits"))
        .where(F.col("edits").between(1, MAX_EDITS))
        .distinct()
    )
