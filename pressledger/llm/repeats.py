"""Removing passages that repeat an earlier passage word by word.

A word goes if some run of 20 words around it also starts earlier in the corpus.
All suffixes of the texts (one starts at every word) are dealt into groups that
fit in memory, and each group's suffix tree is built down to depth 20: suffixes
under one node of that depth share 20 words, so all but the first are repeats.

Suffixes are dealt by the one run of 8 words among their first 20 whose hash is
smallest. Neighbours mostly agree in it and travel together, as one stretch of
text instead of 20 words each. Runs of 8 words that occur once can't repeat and
don't travel at all. Where too many suffixes share one run, they are split into
blocks, and what is left of each block is dealt once more, by all 20 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from pressledger.llm.spans import GAPS, Words, byte_set, find_words, text_slices, word_edges, word_values
from pressledger.llm.tables import read_table, stored

WINDOW_WORDS = 20
SEED_WORDS = 8
# Stretches that share a seed are compared in blocks of about this many.
BLOCK_STRETCHES = 20_000
# Words of the trees that are built at once.
WORDS_AT_ONCE = 2_000_000

WORD_BYTE = ~byte_set(GAPS)
NOT_SPACE = ~byte_set(b" ")
_ODD = np.uint64(0x9E3779B97F4A7C15)

STRETCH = "seed bigint, block int, split boolean, doc_id bigint, text_hash bigint, start int, words binary"
REPEAT = "doc_id bigint, text_hash bigint, start int, windows int, words binary"
KEPT = StructType().add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())


def sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of 8 words, the smallest for each window of 20, and which windows lie in one text."""
    n = len(words.hash)
    if n < WINDOW_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    runs = np.zeros(n - SEED_WORDS + 1, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * _ODD + words.hash[i : i + len(runs)]
    runs ^= runs >> np.uint64(32)
    runs = (runs * _ODD) | np.uint64(1)
    inside = words.text[: 1 - WINDOW_WORDS] == words.text[WINDOW_WORDS - 1 :]
    return runs, sliding(np.minimum, runs, WINDOW_WORDS - SEED_WORDS + 1), inside


@F.arrow_udf(ArrayType(LongType()))
def seeds(texts: pa.Array) -> pa.Array:
    """For each text, the hashes of the runs of 8 words that are the smallest of some window; repeated if they repeat."""
    found, sizes = [np.zeros(0, np.int64)], [0]
    for data, bounds in text_slices(texts):
        words = find_words(data, bounds, WORD_BYTE)
        runs, least, inside = window_seeds(words)
        around = np.zeros(WINDOW_WORDS - SEED_WORDS, np.uint64)
        reach = sliding(np.maximum, np.concatenate((around, np.where(inside, least, 0), around)), len(around) + 1) if len(runs) else runs
        chosen = np.flatnonzero(reach == runs)
        found.append(runs[chosen].view(np.int64))
        sizes.append(np.bincount(words.text[chosen], minlength=len(bounds) - 1))
    ends = np.cumsum(np.concatenate([np.atleast_1d(size) for size in sizes]), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))


def spaced(data: np.ndarray, words: Words) -> tuple[bytes, np.ndarray]:
    """All words, each followed by one space, and where each starts."""
    lengths = words.end - words.start
    letters = np.frombuffer(word_values(data, words.start, words.end, pa.binary()).buffers()[2], np.uint8)
    out = np.full(len(letters) + len(lengths), ord(" "), np.uint8)
    out[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
    return out.tobytes(), np.concatenate(([0], np.cumsum(lengths + 1)))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text whose windows may repeat.

    Input: ``doc_id``, ``text_hash``, ``spread`` (deals documents over blocks),
    ``text`` and ``shared``, the text's seeds that occur more than once, each with
    the number of blocks it is split into.
    """
    for batch in batches:
        doc_id, text_hash, spread, texts, shared = batch.columns
        seed, blocks = (shared.flatten().field(i).to_numpy() for i in range(2))
        seed, first = np.unique(seed, return_index=True)
        blocks, before = blocks[first], 0
        for data, bounds in text_slices(texts):
            words = find_words(data, bounds, WORD_BYTE)
            _, least, inside = window_seeds(words)
            least, windows = least.view(np.int64)[inside], np.flatnonzero(inside)
            # neighbouring windows of one text with the same seed are one stretch
            opens = np.ones(len(windows), bool)
            opens[1:] = (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
            opens = np.flatnonzero(opens)
            closes = np.append(opens[1:], len(windows))[: len(opens)] - 1
            at = np.minimum(np.searchsorted(seed, least[opens]), len(seed) - 1)
            known = seed[at] == least[opens]
            starts, ends, at = windows[opens[known]], windows[closes[known]] + WINDOW_WORDS, at[known]
            letters, place = spaced(data, words)
            row = pa.array(words.text[starts] + before)
            columns = [
                pa.array(seed[at]),
                pa.array((spread.take(row).to_numpy() % blocks[at]).astype(np.int32)),
                pa.array(blocks[at] > 1),
                doc_id.take(row),
                text_hash.take(row),
                pa.array((starts - np.searchsorted(words.text, words.text[starts])).astype(np.int32)),
                pa.array([letters[a:b] for a, b in zip(place[starts], place[ends] - 1)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "block", "split", "doc_id", "text_hash", "start", "words"])
            before += len(bounds) - 1


def numbered_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal pairs get equal numbers, in the order of the pairs."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def tree_nodes(codes: np.ndarray, depth: int) -> np.ndarray:
    """For the suffix at each word, its node at a depth of the suffix tree of ``codes``.

    Nodes at depths 1, 2, 4, ... follow from each other, as a node twice as deep is
    a pair of nodes; other depths are put together from these.
    """

    def later(nodes: np.ndarray, by: int) -> np.ndarray:
        return np.append(nodes[by:], np.zeros(min(by, len(nodes)), np.int64))

    nodes, reach, found, done = codes, 1, np.zeros(len(codes), np.int64), 0
    while True:
        if depth & reach:
            found = numbered_pairs(found, later(nodes, done)) if done else nodes
            done += reach
        if 2 * reach > depth:
            return found
        nodes = numbered_pairs(nodes, later(nodes, reach))
        reach *= 2


def repeats_in(table: pa.Table) -> pa.RecordBatch:
    """Windows that repeat an earlier one of their seed and block; rows are sorted by these, then by place in the corpus.

    ``words`` is null for those. Where a seed has several blocks (``split``), the
    first of equal windows is also given, with its ``words``, to be compared with other blocks.
    """
    table = table.combine_chunks()
    keys = [table[name].to_numpy() for name in ("seed", "block", "text_hash", "start")]
    change = [np.append(True, key[1:] != key[:-1]) for key in keys]
    doc_id = table["doc_id"].fill_null(-1).to_numpy()
    # a row that is stored twice is one document
    new = change[0] | change[1] | change[2] | change[3] | np.append(True, doc_id[1:] != doc_id[:-1])
    table, group = table.filter(pa.array(new)), np.cumsum(change[0] | change[1])[new]
    texts = table["words"].combine_chunks()
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data, bounds = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    start, end = word_edges(data, bounds, NOT_SPACE)
    codes = word_values(data, start, end, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    row = np.searchsorted(bounds, start, "right") - 1
    size = np.bincount(row, minlength=len(texts))
    within = np.arange(len(row)) - (np.cumsum(size) - size)[row]
    window = np.flatnonzero(within <= size[row] - WINDOW_WORDS)
    node = numbered_pairs(group[row[window]], tree_nodes(codes, WINDOW_WORDS)[window])
    _, first, inverse = np.unique(node, return_index=True, return_inverse=True)
    again = first[inverse] != np.arange(len(window))
    opens = again.copy()
    opens[1:] &= ~again[:-1] | (row[window[1:]] != row[window[:-1]])
    opens = np.flatnonzero(opens)
    lengths = np.add.reduceat(again.astype(int), opens) if len(opens) else opens
    open_ones = np.flatnonzero(~again & table["split"].to_numpy()[row[window]])
    letters = data.tobytes()
    texts = [letters[start[at] : end[at + WINDOW_WORDS - 1]] for at in window[open_ones]]
    chosen = window[np.concatenate((opens, open_ones))]
    rows = table.take(pa.array(row[chosen]))
    columns = [
        rows["doc_id"].combine_chunks(),
        rows["text_hash"].combine_chunks(),
        pa.array((rows["start"].to_numpy() + within[chosen]).astype(np.int32)),
        pa.array(np.concatenate((lengths, np.ones(len(open_ones)))).astype(np.int32)),
        pa.array([None] * len(opens) + texts, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "start", "windows", "words"])


def grouped_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``repeats_in`` for sorted stretches, taking as many whole groups at once as fit."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.column("words").nbytes
        if size < 6 * WORDS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        seed, block = table["seed"].to_numpy(), table["block"].to_numpy()
        whole = np.flatnonzero((seed != seed[-1]) | (block != block[-1]))
        if len(whole):
            rest = table[whole[-1] + 1 :].combine_chunks()
            yield repeats_in(table[: whole[-1] + 1])
            held, size = rest.to_batches(), rest["words"].nbytes
    if held:
        yield repeats_in(pa.Table.from_batches(held))


@F.arrow_udf(KEPT)
def without_windows(texts: pa.Array, hashes: pa.Array, repeats: pa.Array) -> pa.Array:
    """The words of each text that no repeated window covers, joined by one space."""
    kept, n_words, n_removed, before = [], [], [], 0
    for data, bounds in text_slices(texts):
        words = find_words(data, bounds, WORD_BYTE)
        size = np.bincount(words.text, minlength=len(bounds) - 1)
        first = np.cumsum(size) - size
        edges = np.zeros(len(words.text) + 1, np.int64)
        for i in range(len(size)):
            if repeats[before + i].is_valid:
                text_hash, start, windows = (repeats[before + i].values.field(k).to_numpy() for k in range(3))
                own = text_hash == hashes[before + i].as_py()
                np.add.at(edges, first[i] + start[own], 1)
                np.add.at(edges, first[i] + start[own] + windows[own] + WINDOW_WORDS - 1, -1)
        stays = np.cumsum(edges[:-1]) == 0
        rest = Words(words.start[stays], words.end[stays], words.text[stays], words.hash[stays])
        letters, place = spaced(data, rest)
        cuts = place[np.searchsorted(rest.text, np.arange(len(size) + 1))]
        kept += [letters[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
        n_words.append(size)
        n_removed.append(size - np.bincount(rest.text, minlength=len(size)))
        before += len(size)
    counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *n]).astype(np.int64)) for n in (n_words, n_removed)]
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), *counts], ["text", "n_words", "n_removed"])


def shared_seeds(texts: DataFrame, block_stretches: int) -> DataFrame:
    """For each text, its seeds that occur more than once in the corpus: ``place``, ``shared``."""
    found = seeds("text")
    blocks = F.ceil(F.col("n") / block_stretches).cast("int").alias("blocks")
    counts = texts.select(F.explode(found).alias("seed")).groupBy("seed").agg(F.count("*").alias("n"))
    # stored, so that the join below can be split at a seed that very many texts share
    often = stored(counts.where("n > 1").select("seed", blocks), "shared-seeds")
    marks = texts.select("place", F.explode(F.array_distinct(found)).alias("seed"))
    return marks.join(often, "seed").groupBy("place").agg(F.collect_set(F.struct("seed", "blocks")).alias("shared"))


def repeated_windows(texts: DataFrame, block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """All windows of 20 words that start earlier too, as runs of windows: ``doc_id``, ``text_hash``, ``start``, ``windows``."""
    shared = shared_seeds(texts, block_stretches).hint("shuffle_hash")
    found = texts.join(shared, "place").select("doc_id", "text_hash", F.xxhash64("doc_id", "text_hash").alias("spread"), "text", "shared").mapInArrow(stretches, STRETCH)
    blocks = found.repartition("seed", "block")
    order = [F.col("seed"), F.col("block"), F.asc_nulls_last("doc_id"), F.col("text_hash"), F.col("start")]
    trees = blocks.sortWithinPartitions(*order).mapInArrow(grouped_repeats, REPEAT)
    # windows left over from several blocks meet by all their words, all others by document
    meeting = F.when(F.col("words").isNull(), F.struct("doc_id", "text_hash"))
    same = Window.partitionBy(F.xxhash64("words", meeting), "words", meeting).orderBy(F.asc_nulls_last("doc_id"), "text_hash", "start")
    return trees.withColumn("at", F.row_number().over(same)).where("words is null or at > 1").select("doc_id", "text_hash", "start", "windows")


def place_of(doc_id: Column, text_hash: Column) -> Column:
    """What texts are joined by; texts that share it are told apart by their hash."""
    return F.coalesce(doc_id, text_hash)


def without_repeats(docs: DataFrame, block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """Every document without its repeated words: ``doc_id``, ``text``, ``n_words``, ``n_removed``.

    "Earlier" means a smaller ``doc_id``, or an earlier word of the same document.
    Rows without an id come last; texts under one id are ordered by their hash.
    Rows equal in id and text are one document: each keeps what that document
    keeps. Words stay as they are, joined by one space. A null text is empty; texts
    under 20 words keep all; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    texts = texts.withColumn("place", place_of(F.col("doc_id"), F.col("text_hash")))
    repeats = repeated_windows(texts, block_stretches).groupBy(place_of(F.col("doc_id"), F.col("text_hash")).alias("place"))
    repeats = repeats.agg(F.collect_list(F.struct("text_hash", "start", "windows")).alias("repeats")).hint("shuffle_hash")
    kept = texts.join(repeats, "place", "left").select("doc_id", without_windows("text", "text_hash", "repeats").alias("kept"))
    return kept.select("doc_id", "kept.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every stored document: ``doc_id``, ``n_words``, ``n_removed`` and the hash of the kept text."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
