"""Removed passages against a set of all windows in plain Python."""

import hashlib
import re

import numpy as np
import pytest

from pressledger.llm import repeats

ODD = [None, "", " \n", "one", "a " * 60, "a " * 20, "a " * 21, "a b " * 40, "é ß " * 30, ("x" * 3000 + " ") * 25]


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


@pytest.fixture(scope="module")
def corpus(prose):
    """Passages of all lengths around 20 words, shared in varied surroundings, whole copies, and odd texts."""
    shared = [prose(n, n) for n in (19, 20, 21, 25, 40, 150, 600)]
    texts = []
    for i in range(60):
        texts.append("  ".join([prose(i % 31, 100 + i), shared[i % 7], prose(i % 13, 300 + i), shared[i * i % 7], prose(5, 500 + i)]))
    return texts + ODD + texts[:5] + ODD


@pytest.mark.parametrize("block_stretches", [20_000, 3])
def test_removal_equals_a_search_of_all_windows(documents, corpus, block_stretches):
    docs = documents([(i, text) for i, text in enumerate(corpus)]).repartition(4)
    found = repeats.without_repeats(docs, block_stretches).orderBy("doc_id").collect()
    assert [(row.text, row.n_words, row.n_removed) for row in found] == plain_removal(corpus)


def test_missing_and_repeated_ids(documents, prose):
    text, other = prose(50, 1), prose(50, 2)
    docs = documents([(1, text), (1, text), (1, other), (None, text), (None, other), (None, prose(30, 3))])
    found = sorted((row.doc_id or 0, row.n_words - row.n_removed) for row in repeats.without_repeats(docs).collect())
    assert found == [(0, 0), (0, 0), (0, 30), (1, 50), (1, 50), (1, 50)]


def test_nodes_stand_for_equal_runs_of_words():
    codes = np.random.default_rng(2).integers(0, 2, 3000)
    for depth in (1, 2, 5, 8, 11):
        runs = [tuple(codes[i : i + depth]) for i in range(len(codes) - depth + 1)]
        nodes = repeats.tree_nodes(codes, depth)[: len(runs)]
        assert len(set(zip(runs, nodes.tolist()))) == len(set(runs)) == len(set(nodes.tolist()))


def test_digest_and_empty_table(spark, documents, prose, tmp_path):
    documents([(3, f" {prose(30, 1)}\n")]).write.parquet(str(tmp_path / "documents.parquet"))
    row = repeats.documents_without_repeats(spark, str(tmp_path)).first()
    assert tuple(row) == (3, 30, 0, hashlib.sha256(prose(30, 1).encode()).hexdigest())
    assert repeats.without_repeats(documents([])).count() == 0
