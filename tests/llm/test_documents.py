"""Quality, language, near-duplicates, leaks and mixing on small made-up corpora."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pressledger.llm import decontamination, language, mixing, quality, quality_rules, simhash


def test_quality_model_tells_debris_from_prose(spark, documents, prose):
    good = [(i, ". ".join(prose(12, 50 * i + k) for k in range(8))) for i in range(80)]
    debris = [(100 + i, " ### ".join(prose(60, 9000 + i).upper().split())) for i in range(80)]
    docs = documents([*good, *debris, (900, None), (901, ""), (902, "word " * 30000)])
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in [*good, *debris]], "doc_id bigint, quality int")
    rows = quality.score_documents(docs, labels).select("doc_id", "quality_score", quality.held_out(F.col("doc_id")).alias("held")).collect()
    held = [r for r in rows if r.held and r.doc_id < 900]
    assert held and all((r.quality_score > 0.5) == (r.doc_id < 100) for r in held)
    assert all(0 <= r.quality_score <= 1 for r in rows) and len(rows) == 163


def test_quality_without_labels_is_undecided(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_documents(documents([(1, "a b")]), labels).first().quality_score == 0.5


def test_language_by_family_then_language(documents, prose):
    sounds = {"en": "the and ing ly ou", "de": "sch ein ung lich der", "fr": "eau ment que tion oux", "es": "cion ar ez lla dos"}
    rows = [(100 * k + i, prose(60, 100 * k + i, start), code) for k, (code, start) in enumerate(sounds.items()) for i in range(60)]
    docs = documents([*rows, (900, None, "en"), (901, "12 34 !", "en"), (902, rows[0][1], None)])
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == code for i, _, code in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "en"


def test_language_with_nothing_to_learn_from(documents):
    assert [r.lang_pred for r in language.identify_languages(documents([(1, "abc", None)])).collect()] == ["und"]
    assert language.identify_languages(documents([])).count() == 0


def reference_components(prints: dict[int, int]) -> dict[int, int]:
    """Components over all pairs within the bit distance."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_near_duplicates_match_all_pairs(documents, prose, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that this small group is compared in several blocks
    base = prose(400, 1).split()
    near = [(i, " ".join([*base[: 5 * i], "changed", *base[5 * i + 1 :]])) for i in range(60)]
    docs = documents([*near, (100, near[0][1]), (101, None), (102, ""), (103, "Two words"), (104, "two WORDS"), *((200 + i, prose(50, 70 + i)) for i in range(60))])
    found = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.print & (2**64 - 1) for r in found}
    assert prints[101] == prints[102] == 0 and prints[103] == prints[104]
    assert {r.doc_id: r.component_id for r in found} == reference_components(prints)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_links_where_few_fingerprints_hold_a_key(spark, monkeypatch):
    """Parts with thresholds above 0, and keys with one held fingerprint whose near ones fill several blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 4)
    monkeypatch.setattr(simhash, "plan_parts", lambda *_: [(list(range(21)), 1), (list(range(21, 42)), 1), (list(range(42, 64)), 0)])
    rng = np.random.default_rng(3)
    near = [1 << bit for bit in range(43, 63)]
    far = [int(x) for x in rng.integers(0, 1 << 63, 20)]
    prints = dict(enumerate(sorted({0, *near, *far, *(x ^ 0b1011 for x in far[:10])})))
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in prints.values()], "print bigint"), simhash.MAX_BITS).collect()
    place = {x: i for i, x in prints.items()}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            component[place[a]] = component[place[b]] = min(component[place[a]], component[place[b]])
    assert component == reference_components(prints)


def test_stages_judge_every_row_by_itself(spark, documents, prose):
    """Repeated and missing ids, repeated rows and columns that are named like results."""
    a, b, c, item = (prose(120, seed) for seed in (1, 2, 3, 4))
    rows = [(5, a), (5, b), (5, b), (3, a), (None, c), (None, c), (7, None), (8, ""), (9, f"{a} {item}"), (9, b)]
    docs = documents(rows).withColumn("quality_score", F.lit("own")).withColumn("component", F.lit("own"))
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, a), (5, b), (None, c), (7, None), (9, f"{a} {item}")], key=str)
    clean = decontamination.without_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == sorted(str(text) for _, text in rows if item not in (text or ""))
    good = quality.good_documents(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert good.count() == len(rows) and {r.quality_score for r in good.collect()} == {"own"}
    assert [r.doc_id for r in mixing.mixed_documents(documents([(None, c)])).collect()] == [None]


def test_thresholds_are_allocated_at_least_cost():
    costs = [[0, 5, 50], [0, 1, 2], [0, 4, 100]]
    cost, thresholds = simhash.allocate(costs, 0)
    assert (cost, thresholds) == (min((a[i + 1] + b[j + 1] + c[k + 1], [i, j, k]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if i + j + k == 0 for a, b, c in [costs]))


def test_edited_benchmark_items_are_found(spark, documents, prose):
    rng = np.random.default_rng(1)
    items = [(i, prose(40, 500 + i)) for i in range(30)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "mi re")], "item_id bigint, text string")
    rows = [(100 + i, prose(90, 700 + i)) for i in range(30)]
    for i, text in items:
        words = text.split()
        for place in rng.choice(40, 4, replace=False):
            words[place] = "edited"
        rows.append((i, f"{prose(50, 800 + i)} {' '.join(words)}!!! {prose(50, 900 + i)}"))
    found = decontamination.contained_items(documents([*rows, (999, None)]), benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found if r.item_id < 90}
    assert len(pairs) >= 0.9 * len(items) and all(a == b for a, b in pairs)
    assert all(r.edits <= 4 and r.first_word == 50 for r in found if r.item_id < 90)
    assert {r.doc_id for r in found if r.item_id == 91} == {i for i, text in rows if " mi re " in f" {text} "}


def test_short_items_are_found_as_they_are(prose):
    texts = [prose(300, 60 + i) for i in range(20)] + ["", "ka", "lo ka. Mi".lower()]
    items = ["ka", "ka", "lo ka", "mi re tu", *(" ".join(text.split()[i : i + 4]) for i, text in enumerate(texts[:20])), "", "?"]
    found = decontamination.item_finder(list(range(len(items))), items)(pa.array([*texts, None])).to_pylist()
    for text, hits in zip(texts, found):
        words = text.replace(".", "").split()
        places = {i: next((k for k in range(len(words)) if words[k : k + len(item.split())] == item.split()), None) for i, item in enumerate(items[:-2])}
        assert {hit["item_id"]: hit["first_word"] for hit in hits} == {i: k for i, k in places.items() if k is not None}
    assert not found[-1]
    assert not any(decontamination.item_finder([1], ["ka"], decontamination.LEAST_ITEM_WORDS)(pa.array(texts)).to_pylist())


def share_found(prose, n: int, edit) -> float:
    """Share of 20 made-up items of ``n`` words that are found in a text after ``edit(words, i)``."""
    items = [prose(n, 3000 + i) for i in range(20)]
    texts = [f"{prose(40, 4000 + i)} {' '.join(edit(text.split(), i))} {prose(40, 5000 + i)}" for i, text in enumerate(items)]
    found = decontamination.item_finder(list(range(20)), items)(pa.array(texts)).to_pylist()
    return sum(i in {hit["item_id"] for hit in hits} for i, hits in enumerate(found)) / 20


def test_items_with_edits_gathered_in_one_place_are_found(prose):
    for n, edited in ((12, 2), (60, 3), (60, 12)):
        for at in (0, (n - edited) // 2, n - edited):
            assert share_found(prose, n, lambda words, i: [*words[:at], *["edited"] * edited, *words[at + edited :]]) == 1
        assert share_found(prose, n, lambda words, i: words[edited:]) == 1


def test_long_items_with_words_left_out_or_put_in_are_found(prose):
    def left_out(words, i):
        gone = set(np.random.default_rng(i).choice(len(words), len(words) * 15 // 100, replace=False).tolist())
        return [word for at, word in enumerate(words) if at not in gone]

    assert share_found(prose, 200, left_out) == share_found(prose, 1000, left_out) == 1
    assert share_found(prose, 1000, lambda words, i: [word for at, own in enumerate(words) for word in ([own, "added"] if at % 7 == i % 7 else [own])]) == 1


def test_edits_from_every_start_against_a_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, text = rng.integers(4, size=rng.integers(1, 9)), rng.integers(4, size=rng.integers(0, 9))
        found = decontamination.edits_by_start(item, text)
        assert len(found) == len(text) + 1
        for start in range(len(text) + 1):
            window = text[start:]
            table = {(0, j): j for j in range(len(window) + 1)} | {(i, 0): i for i in range(len(item) + 1)}
            for i, a in enumerate(item, 1):
                for j, b in enumerate(window, 1):
                    table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + int(a != b))
            assert found[start] == min(table[len(item), j] for j in range(len(window) + 1))


def test_mix_meets_targets_and_repeats_whole_documents(documents, prose):
    sources = {"a": 300, "b": 300, "c": 300, None: 60}
    rows = [(1000 * k + i, prose(20, i), "en", name) for k, (name, n) in enumerate(sources.items()) for i in range(n)]
    docs = documents([*rows, (9999, None, "en", "a")])
    uses = mixing.curriculum(docs).collect()
    total = sum(r.size for r in uses)
    target, taken = {r.source: r.target for r in uses}, Counter()
    for r in uses:
        taken[r.source] += r.size * r.uses
        assert 0 <= r.uses <= 2 and r.due == sorted(r.due) and all(0 <= at <= 1 for at in r.due)
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[name] - target[name]) <= 20 for name in sources)
    assert target["a"] == 2 * 6000 and target["b"] / target["c"] == 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.uses for r in uses)
    in_order = [doc_id for _, doc_id in sorted((at, r.doc_id) for r in uses for at in r.due)]
    places = {r.doc_id: r.first_place for r in mixing.training_places(mixing.curriculum(docs)).collect()}
    assert places == {r.doc_id: in_order.index(r.doc_id) if r.uses else None for r in uses}
    assert [r.doc_id for r in mixed.collect()] == in_order


def test_mix_of_repeated_rows_and_of_nothing(documents):
    assert mixing.mixed_documents(documents([(1, "a b"), (1, "a b"), (1, "c d e")])).count() >= 3
    assert mixing.mixed_documents(documents([])).count() == 0


def plain_measures(text: str | None) -> tuple[int, ...]:
    """Word, character, symbol, repeated line and repeated word counts, one text at a time."""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_and_verdicts(documents, prose):
    texts = [None, "", " \n", "a", "a a a a", "x y z x y z", "é|é\n\né|é\n", "a b c\n" * 40, prose(5000, 3)]
    clean = [". ".join(prose(12, 40 * i + k) for k in range(9)) for i in range(100)]
    debris = [" ".join(f"{w}%%%" for w in prose(90, 5000 + i).split()) for i in range(12)]
    rows = dict(enumerate([*texts, *clean, *debris]))
    judged = {r.doc_id: r for r in quality_rules.judge_documents(documents(list(rows.items()))).collect()}
    for i, text in rows.items():
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
    assert all(judged[len(texts) + i].kept for i in range(100))
    assert not any(judged[len(texts) + 100 + i].kept for i in range(12))
    assert quality_rules.judge_documents(documents([])).count() == 0


def test_one_weak_vote_is_outvoted_and_several_are_not(documents, prose):
    """A list breaks the rule on sentences alone; debris breaks several."""
    clean = [". ".join(prose(12, 40 * i + k) for k in range(9)) for i in range(200)]
    lists = [prose(90, 7000 + i) for i in range(8)]
    debris = [" | ".join(prose(90, 5000 + i).split()) for i in range(20)]
    judged = {r.doc_id: r for r in quality_rules.judge_documents(documents(list(enumerate([*clean, *lists, *debris])))).collect()}
    assert all(judged[200 + i].sentences == -1 and judged[200 + i].kept for i in range(8))
    assert not any(judged[208 + i].kept for i in range(20))
    without_debris = quality_rules.judge_documents(documents(list(enumerate([*clean, *lists]))))
    assert without_debris.where("not kept").count() == 0
