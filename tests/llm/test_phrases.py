"""Phrases against a count of everything in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from pressledger.llm import phrases
from pressledger.llm.tables import stored


def plain_collocations(rows, least, most_words, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {
            q[i : i + k] for q, a in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= covered * f[q[i : i + k]]
        }
        best = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)



ODD = [(None, "en"), ("", "en"), (" \t\n", None), ("A b. a B! a b a b", None), ("a a a a a a a a", "en"), ("x" * 5000 + " a b", "en"), ("é É ß a b c", "de")]


@pytest.mark.parametrize("least, covered, top", [(3, 80, 2000), (2, 50, 15)])
def test_phrases_equal_a_full_count(documents, prose, least, covered, top):
    rows = [(prose(300, seed, "ka lo mi"), ("en", "de", None)[seed % 3]) for seed in range(24)] + ODD * 3
    rows += [(f"the quick brown fox, {prose(5, seed)} Of the Quick brown fox", "en") for seed in range(9)]
    docs = documents([(i, text, lang) for i, (text, lang) in enumerate(rows)]).repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, least, 4, covered, top, chunk_bytes=3000).collect()))
    assert found == plain_collocations(rows, least, 4, covered, top)


def test_pairs_are_numbered_alike_in_full_and_thin_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.1, 5000), 99) for _ in range(2))
    numbers, places, counts = phrases.count_pairs(left, right, 100)
    pairs = Counter(zip(left.tolist(), right.tolist()))
    assert len(counts) == len(pairs)
    assert all(pairs[left[at], right[at]] == n for at, n in zip(places, counts))
    assert (left[places[numbers]] == left).all() and (right[places[numbers]] == right).all()


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "a b", 2, 3 * 10**15 - 1), ("en", "a", 1, 3 * 10**15), ("en", "b", 1, 3 * 10**15)]
    found = spark.createDataFrame(rows, "lang string, phrase string, n_words int, total bigint")
    assert phrases.scored(found).first().score == 999_999


def test_empty_table(documents):
    assert phrases.collocations(documents([])).count() == 0


def test_files_of_chunks_are_read_in_small_parts(spark):
    rows = spark.range(40, numPartitions=1).selectExpr("transform(sequence(1, 250000), i -> hash(i, id)) as sequence")
    file = stored(rows, "large-rows", phrases.CHUNK_FILES).inputFiles()[0]
    parts = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(parts.row_group(i).num_rows for i in range(parts.num_row_groups)) <= 20
