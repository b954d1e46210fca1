"""Texts within two edits are all found, whatever their length or alphabet."""

from __future__ import annotations

import random

from pressledger.operators.near_text import near_pairs


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    # Made-up names over few letters, so that short and long ones have many near neighbours.
    names = {"".join(draw.choices("aéß𝄞 ", k=draw.randint(1, 9))) for _ in range(150)}
    long = "north shore motor company of the upper valley"
    names |= {long, long[2:], long[:-2], "x" + long + "y", long.replace("motor", "mtoor"), long[:20] + long[23:]}
    left = [(g, n) for g in "pq" for n in sorted(names) if draw.random() < 0.7]
    right = [(g, n) for g in "pq" for n in sorted(names) if draw.random() < 0.7]
    found = near_pairs(
        spark.createDataFrame(left, "g string, a string"), spark.createDataFrame(right, "g string, b string"), "g", "a", "b"
    ).collect()
    wanted = {(g, a, b, _edits(a, b)) for g, a in left for h, b in right if g == h and 1 <= _edits(a, b) <= 2}
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
