"""Finding benchmark items inside documents, also when some words were changed.

Word edits shift all that follows, so texts are first put through the CGK random
walk (Chakraborty, Goldenberg and Koucký, 2016): it repeats or advances each
word by a shared coin toss and thereby turns few edits into few differing
positions. Locality-sensitive hashing then samples a few positions of the walk
from every word of a document and from anchors all over every item. Repeating
this with fresh walks and anchors reaches the target recall, wherever in the
item the edits are. The exact edit distance decides on all that collides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.llm.spans import Words, byte_set, find_words, text_slices
from pressledger.llm.tables import read_table

# An item counts as contained from this share of unedited words on.
SIMILARITY = 0.8
# Shorter items leave no room for an edit and are looked up as they are. They are
# everyday phrases, so they are reported, but no document is dropped for them.
LEAST_ITEM_WORDS = 5
# Items searched in one pass over the documents; their index is sent to every task.
ITEMS_AT_ONCE = 20_000

TARGET_RECALL = 0.99
SAMPLED = 3
# Share of walk positions on which an item and its edited copy agree, as planned for.
AGREEMENT = 0.7
# Places in every item from which each walk starts.
ANCHORS = 8
# Predicted first words this close together are compared at once.
STARTS_AT_ONCE = 16

LETTERS_AND_DIGITS = byte_set(b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(0x80, 0x100)))
_FILTER_BITS = 18

HIT = ("item_id", "first_word", "edits", "item_words")


def repeats_for(recall: float, agreement: float, sampled: int) -> int:
    """Walks needed so that at least one samples only agreeing positions with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**sampled))


@dataclass
class Walk:
    """One random walk: its coin tosses and sampled steps, with the codes of the items' anchors at them."""

    tosses: np.ndarray
    sampled: list[int]
    seen: list[np.ndarray]
    codes: np.ndarray
    items: np.ndarray
    anchors: np.ndarray


def _advance(words: np.ndarray, toss: np.uint64) -> np.ndarray:
    """1 where the walk moves on to the next word, 0 where it repeats this one."""
    return ((words * toss) >> np.uint64(63)).view(np.int64)


def _join_codes(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (codes ^ words) * np.uint64(0x9FB21C651E98DF25)
    return mixed ^ (mixed >> np.uint64(29))


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def build_walk(items: list[np.ndarray], members: np.ndarray, seed: int) -> Walk:
    """A walk from several anchors in each of the given items (``members`` index ``items``).

    Anchors are drawn from equal stretches of the whole item, so that edits
    gathered in one place leave most of them intact. Those whose samples would
    fall on fewer different words than others of the item are passed over.
    """
    rng = np.random.default_rng(seed)
    span = min(16, min(len(items[m]) for m in members))
    tosses = rng.integers(0, 1 << 63, span, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    # an early first sample ends most windows' walks at once
    early = int(rng.integers(min(3, span)))
    later = np.arange(early + 1, span)
    sampled = [early, *sorted(rng.choice(later, min(SAMPLED - 1, len(later)), replace=False).tolist())]
    traces, owners, anchors = [], [], []
    for member in members:
        words = items[member]
        at, places = np.arange(len(words)), []
        for step in range(sampled[-1] + 1):
            if step in sampled:
                places.append(at)
            at = np.minimum(at + _advance(words[np.minimum(at, len(words) - 1)], tosses[step]), len(words))
        places = np.stack(places)
        different = np.where(places[-1] < len(words), 1 + (np.diff(places, axis=0) > 0).sum(0), 0)
        order = rng.permutation(len(words))
        stretch = order * min(ANCHORS, len(words)) // len(words)
        best = np.lexsort((-different[order], stretch))
        chosen = order[best[np.unique(stretch[best], return_index=True)[1]]]
        chosen = chosen[different[chosen] > 0]
        traces.append(words[places[:, chosen]])
        owners.append(np.full(len(chosen), member))
        anchors.append(chosen)
    codes, seen = np.zeros(sum(map(len, anchors)), np.uint64), []
    for words in np.concatenate(traces, axis=1):
        codes = _join_codes(codes, words)
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[_slot(codes)] = True
        seen.append(table)
    order = np.argsort(codes, kind="stable")
    return Walk(tosses, sampled, seen, codes[order], np.concatenate(owners)[order], np.concatenate(anchors)[order])


def candidates(words: np.ndarray, first_codes: np.ndarray, walk: Walk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, item, anchor) wherever the walk samples the same words from a place as from an item's anchor.

    ``first_codes`` are the words' codes as a first sample, which all walks share.
    """
    last = len(words) - 1
    at = np.arange(len(words))
    for step in range(walk.sampled[0]):
        at = np.minimum(at + _advance(words[at] if step else words, walk.tosses[step]), last)
    codes = first_codes[at] if walk.sampled[0] else first_codes
    start = np.flatnonzero(walk.seen[0][_slot(codes)])
    at, codes = at[start], codes[start]
    for step in range(walk.sampled[0], walk.sampled[-1]):
        at = np.minimum(at + _advance(words[at], walk.tosses[step]), last)
        if step + 1 in walk.sampled:
            codes = _join_codes(codes, words[at])
            keep = np.flatnonzero(walk.seen[walk.sampled.index(step + 1)][_slot(codes)])
            start, at, codes = start[keep], at[keep], codes[keep]
    low, high = np.searchsorted(walk.codes, codes, "left"), np.searchsorted(walk.codes, codes, "right")
    count = high - low
    row = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(start, count), walk.items[row], walk.anchors[row]


def edits_by_start(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """For every place in the window, the fewest edits that turn the item into the words from there up to anywhere."""
    places = np.arange(len(window) + 1)
    row, backwards = np.zeros_like(places), window[::-1]
    for i, word in enumerate(item[::-1], 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (backwards != word), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
    return row[::-1]


def run_codes(words: np.ndarray, n: int) -> np.ndarray:
    """One code for the ``n`` words from each place on."""
    codes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        codes = _join_codes(codes, words[k : k + len(codes)])
    return codes


def phrase_places(words: Words, items: list[np.ndarray], members: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, item, place) of the first place where each text has all words of an item; ``members`` are of one length."""
    n = len(items[members[0]])
    item_codes = np.concatenate([run_codes(items[member], n) for member in members])
    codes = run_codes(words.hash, n)
    in_one_text = words.text[: len(codes)] == words.text[n - 1 :]
    known = np.flatnonzero(in_one_text & np.isin(codes, item_codes))
    # the first place of every phrase in every text
    _, first = np.unique(np.stack((words.text[known].astype(np.uint64), codes[known])), axis=1, return_index=True)
    for place in known[first].tolist():
        for member in members[item_codes == codes[place]].tolist():
            yield int(words.text[place]), member, place


def item_finder(ids: list[int], texts: list[str], least_words: int = 1):
    """A function from a column of lower-cased texts to the items of ``least_words`` or more that each contains."""
    column = pa.array(texts, pa.string())
    items = []
    for data, bounds in text_slices(column):
        words = find_words(data, bounds, LETTERS_AND_DIGITS)
        items += [words.hash[words.text == i] for i in range(len(bounds) - 1)]
    different = [frozenset(item.tolist()) for item in items]
    lengths = np.array([len(item) for item in items])
    classes = [np.flatnonzero((lengths >= low) & (lengths < high)) for low, high in ((LEAST_ITEM_WORDS, 8), (8, 16), (16, 1 << 40))]
    phrases = [members for n in range(least_words, LEAST_ITEM_WORDS) if len(members := np.flatnonzero(lengths == n))]
    repeats = repeats_for(TARGET_RECALL, AGREEMENT, SAMPLED)
    walks = [build_walk(items, members, 100 * k + r) for k, members in enumerate(classes) if len(members) for r in range(repeats)]

    def find(words: Words) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item) to (edits, first word) for one slice."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if not len(words.text):
            return found
        text_end = np.searchsorted(words.text, np.arange(words.text[-1] + 1), "right")
        text_start = np.searchsorted(words.text, np.arange(words.text[-1] + 1), "left")
        for members in phrases:
            found |= {(text, item): (0, place - int(text_start[text])) for text, item, place in phrase_places(words, items, members)}
        if not walks:
            return found
        first_codes = _join_codes(np.zeros(len(words.hash), np.uint64), words.hash)
        places, hit, anchors = (np.concatenate(part) for part in zip(*(candidates(words.hash, first_codes, walk) for walk in walks)))
        near = np.stack((words.text[places], hit, (places - anchors) // STARTS_AT_ONCE))
        for text, item, group in np.unique(near, axis=1).T.tolist():
            allowed = int((1 - SIMILARITY) * len(items[item]) + 1e-9)
            # edits shift the first word, and two walks may also meet after starting some words apart
            low, high = group * STARTS_AT_ONCE - allowed - STARTS_AT_ONCE, (group + 2) * STARTS_AT_ONCE + len(items[item]) + allowed
            low = max(low, int(text_start[text]))
            window = words.hash[low : min(high, text_end[text])]
            # an item word that the window lacks takes one edit at least
            if len(different[item].difference(window.tolist())) > allowed:
                continue
            edits = edits_by_start(items[item], window)
            if edits.min() <= allowed:
                best = int(edits.min()), low + int(edits.argmin()) - int(text_start[text])
                found[text, item] = min(best, found.get((text, item), best))
        return found

    def contained(texts: pa.Array) -> pa.Array:
        out = []
        for data, bounds in text_slices(texts):
            rows = [[] for _ in range(len(bounds) - 1)]
            for (text, item), (edits, first) in sorted(find(find_words(data, bounds, LETTERS_AND_DIGITS)).items()):
                rows[text].append({"item_id": ids[item], "first_word": first, "edits": edits, "item_words": len(items[item])})
            out += rows
        return pa.array(out, pa.list_(pa.struct([(name, pa.int64()) for name in HIT])))

    return contained


def block_finders(benchmark: DataFrame, least_words: int = 1) -> Iterator[Callable]:
    """Column functions from lower-cased text to the items it contains, one for each block of the benchmark.

    Blocks have a bounded size. Items without a text or an id are left out.
    """
    known = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("bigint"), F.lower("text").alias("text")).distinct()
    blocks = max(1, math.ceil(known.count() / ITEMS_AT_ONCE))
    for block in range(blocks):
        items = sorted(map(tuple, known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()))
        finder = item_finder([item_id for item_id, _ in items], [text for _, text in items], least_words)
        yield F.arrow_udf(finder, f"array<struct<{','.join(f'{name}:bigint' for name in HIT)}>>")


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items found in each document: ``doc_id``, ``item_id``, ``first_word``, ``edits``, ``item_words``.

    One row per document and item, for its closest place. Case and punctuation
    are ignored. Items of under five words must occur as they are. Null texts
    on either side and items without a word match nothing; an empty benchmark
    gives no rows. The benchmark is searched in blocks of bounded size, each in
    one pass over the documents.
    """
    texts = docs.where("text is not null")
    found = [texts.select("doc_id", F.explode(contained(F.lower("text"))).alias("hit")).select("doc_id", "hit.*") for contained in block_finders(benchmark)]
    return reduce(DataFrame.unionByName, found)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item of five words or more, with their columns.

    Every row is judged by its own text; one without a text stays.
    """
    for contained in block_finders(benchmark, LEAST_ITEM_WORDS):
        docs = docs.where(F.size(contained(F.lower("text"))) == 0)
    return docs


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in the stored documents."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
