"""Phrases whose words go together more often than apart, per language.

Texts are packed into chunks of a few million words of one language. A chunk
holds its words as codes by falling frequency, so that frequent pairs meet in
few tiles of the table of all pairs: a full tile is counted by direct address,
the thin ones by sorting. Frequent pairs are ranked anew and become the words
of the next step, in which two overlapping phrases make one longer by a word.

What leaves a chunk is one row per distinct phrase, and only phrases whose two
shorter parts are frequent in the whole corpus are counted at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressledger.llm.spans import byte_set, word_edges, word_values
from pressledger.llm.tables import read_table, stored

LEAST_COUNT = 30
MOST_WORDS = 4
# A phrase goes if one longer phrase holds it in at least this many percent of its occurrences.
COVERED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
# The score of a phrase whose parts occur nowhere else.
SCORE_SCALE = 1_000_000

CHUNK_BYTES = 12 << 20
# Chunks are few and large, so their files are cut by size after every one. By default
# Parquet first looks after a hundred rows, and readers load all of these together.
CHUNK_FILES = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}
# Pairs of words are counted in square tiles of this many codes a side ...
TILE = 1024
# ... by direct address where at least one in this many cells is filled.
CELLS_PER_PAIR = 8

BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
WORD_BYTE = ~(BREAKS | byte_set(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# What is counted in each chunk.
COUNTED = pa.schema({"chunk": pa.int64(), "lang": pa.string(), "code": pa.int32(), "phrase": pa.string(), "count": pa.int64()})

# Languages are dealt over this many groups before each one's best phrases are chosen.
SPREAD = 64


def chunk_row(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of some texts, how often each occurs, and the texts as word codes with -1 between pieces."""
    data = LOWER[np.frombuffer("\n".join(texts).encode(), np.uint8)]
    start, end = word_edges(data, np.array([0, len(data)]), WORD_BYTE)
    words = word_values(data, start, end, pa.string()).dictionary_encode()
    codes = words.indices.to_numpy()
    pieces = np.cumsum(BREAKS[data], dtype=np.int64)[start]
    sequence = np.full(len(codes) + len(np.unique(pieces)), -1, np.int32)
    sequence[np.arange(len(codes)) + np.cumsum(np.diff(pieces, prepend=pieces[:1]) > 0)] = codes
    return words.dictionary, np.bincount(codes, minlength=len(words.dictionary)), sequence


def chunk_packer(chunk_bytes: int):
    """A function from rows of (lang, text) to one row per chunk: ``lang``, ``words``, ``counts``, ``sequence``.

    When the texts held reach ``chunk_bytes``, those of the language with most text become a chunk.
    """

    def chunk(lang: str, texts: list[str]) -> pa.RecordBatch:
        words, counts, sequence = chunk_row(texts)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in (words, counts, sequence)]
        return pa.RecordBatch.from_arrays([pa.array([lang]), *lists], ["lang", "words", "counts", "sequence"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                held[lang].append(text)
                sizes[lang] += len(text)
                if sizes.total() >= chunk_bytes:
                    largest = max(sizes, key=sizes.get)
                    yield chunk(largest, held.pop(largest))
                    del sizes[largest]
        for lang, texts in held.items():
            yield chunk(lang, texts)

    return pack


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal pairs of codes below ``size``: each pair's number, and per number one place and the count."""
    across = -(-size // TILE)
    tile = (left // TILE) * across + right // TILE
    filled = np.bincount(tile, minlength=across * across)
    dense = np.flatnonzero(filled >= TILE * TILE // CELLS_PER_PAIR)
    numbers, places, counts, known = np.empty(len(left), np.int64), [], [], 0
    for full in dense:
        at = np.flatnonzero(tile == full)
        cell = (left[at] % TILE) * TILE + right[at] % TILE
        count = np.bincount(cell, minlength=TILE * TILE)
        used = count > 0
        place = np.empty(TILE * TILE, np.int64)
        place[cell] = at
        numbers[at] = known + (np.cumsum(used) - 1)[cell]
        places.append(place[used])
        counts.append(count[used])
        known += len(counts[-1])
    at = np.flatnonzero(~np.isin(tile, dense))
    _, place, number, count = np.unique(left[at] * size + right[at], return_index=True, return_inverse=True, return_counts=True)
    numbers[at] = known + number
    return numbers, np.concatenate([*places, at[place]]), np.concatenate([*counts, count])


def ranked(codes: np.ndarray, kept: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Codes by falling corpus frequency of those ``kept``; -1 for all others."""
    rank = np.full(max(codes.max(initial=-1), kept.max(initial=-1)) + 2, -1, np.int64)
    rank[kept[np.lexsort((kept, -frequency))]] = np.arange(len(kept))
    return rank[codes]


def phrase_counter(n_words: int):
    """A function from a chunk and its frequent phrases of 1 to ``n_words`` - 1 words to all its phrases of ``n_words``.

    The chunk comes as one row, the phrases as rows of ``level`` (their words), ``code`` and ``total``.
    """

    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        levels, kept, frequency = (known[name].to_numpy() for name in ("level", "code", "total"))
        if not len(texts) or len(np.unique(levels)) < n_words - 1:
            return COUNTED.empty_table()
        words, sequence = (texts[name].chunk(0).flatten() for name in ("words", "sequence"))
        sequence = sequence.to_numpy()
        at, codes = np.arange(len(sequence)), sequence
        for level in range(1, n_words):
            here = levels == level
            codes = ranked(codes, kept[here], frequency[here])
            # phrases that start one word apart make a longer one
            both = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0) & (at[1:] == at[:-1] + 1))
            numbers, places, counts = count_pairs(codes[both], codes[both + 1], np.count_nonzero(here))
            starts = at[both][places]
            at, codes = at[both], numbers
        parts = [words.take(pa.array(sequence[starts + i])) for i in range(n_words)]
        n = len(starts)
        columns = [pa.repeat(texts[name][0], n) for name in ("chunk", "lang")]
        return pa.table([*columns, np.arange(n, dtype=np.int32), pc.binary_join_element_wise(*parts, " "), counts], schema=COUNTED)

    return count


def frequent(counted: DataFrame, least: int) -> DataFrame:
    """The phrases of each chunk that occur ``least`` times in all chunks, with their ``total``.

    A phrase has one row per chunk, however often it occurs.
    """
    # the phrase first, as a sort is fastest where the first column differs most
    same = Window.partitionBy("phrase", "lang")
    return stored(counted.withColumn("total", F.sum("count").over(same)).where(F.col("total") >= least).drop("count"), "phrases")


def frequent_phrases(chunks: DataFrame, least: int, most_words: int) -> DataFrame:
    """All phrases of up to ``most_words`` words that occur ``least`` times: ``lang``, ``phrase``, ``n_words``, ``total``."""
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "word"))
    found = [frequent(words.select("chunk", "lang", "code", F.col("word.words").alias("phrase"), F.col("word.counts").alias("count")), least)]
    texts = chunks.select("chunk", "lang", "words", "sequence").groupBy("chunk")
    for n_words in range(2, most_words + 1):
        levels = [rows.select("chunk", F.lit(level).alias("level"), "code", "total") for level, rows in enumerate(found, 1)]
        # a task holds one chunk at a time, however many there are
        counted = texts.cogroup(reduce(DataFrame.unionByName, levels).groupBy("chunk")).applyInArrow(
            phrase_counter(n_words), "chunk bigint, lang string, code int, phrase string, count bigint"
        )
        found.append(frequent(counted, least))
    tables = [rows.groupBy("lang", "phrase").agg(F.first("total").alias("total")).withColumn("n_words", F.lit(n)) for n, rows in enumerate(found, 1)]
    everything = tables[0]
    for table in tables[1:]:
        everything = everything.unionByName(table)
    return stored(everything, "phrase-counts")


def scored(found: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: ``l``, ``r`` (how often its parts occur) and ``score``."""
    longer = found.where("n_words > 1")
    first, rest = F.expr("substring_index(phrase, ' ', cut)"), F.expr("substring_index(phrase, ' ', cut - n_words)")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).withColumns({"first": first, "rest": rest})
    part = found.select("lang", F.col("phrase").alias("part"), F.col("total").alias("times"))
    cuts = cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    # decimals, as the product can pass 64 bits
    score = F.expr(f"({2 * SCORE_SCALE} * cast(total as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "total", "n_words").agg(lowest).select("lang", "phrase", "total", "n_words", "lowest.l", "lowest.r", "lowest.score")


def held_by_longer(found: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, how often the most frequent of these occurs: ``lang``, ``phrase``, ``longest_total``.

    Phrases longer by one word suffice: one that holds the phrase within a still
    longer one occurs at least as often as that.
    """
    ends = F.expr("array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))")
    inside = found.where("n_words > 2").select("lang", F.explode(ends).alias("phrase"), "total")
    return inside.groupBy("lang", "phrase").agg(F.max("total").alias("longest_total"))


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
    covered_percent: int = COVERED_PERCENT,
    top: int = PHRASES_PER_LANGUAGE, chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Letters A to Z are lower-cased; phrases don't cross punctuation, line ends or
    documents. A phrase that occurs ``a`` times, in two parts that occur ``l`` and
    ``r`` times, scores a million times 2a / (l + r), at its worst cut. ``n`` counts
    the words of the language. Null texts are empty, a null language is ``und``,
    repeated rows count each time, ties go to the more frequent phrase, then to the
    first by bytes. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    packed = texts.mapInArrow(chunk_packer(chunk_bytes), "lang string, words array<string>, counts array<bigint>, sequence array<int>")
    chunks = stored(packed.withColumn("chunk", F.monotonically_increasing_id()), "phrase-chunks", CHUNK_FILES)
    n = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    found = frequent_phrases(chunks, least, most_words)
    open_ones = (
        scored(found)
        .join(held_by_longer(found), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest_total") < covered_percent * F.col("total"), F.lit(True)))
    )
    order = [F.desc("score"), F.desc("total"), "phrase"]
    spread = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    few = open_ones.withColumn("place", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order))).where(F.col("place") <= top)
    best = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return best.join(n, "lang").select("lang", "rank", "phrase", F.col("total").alias("a"), "l", "r", "n", F.col("score").cast("bigint").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all stored documents."""
    return collocations(read_table(spark, data_dir, "documents"))
