"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most ``max_bits`` bits are linked. The pairs are
found by the general pigeonhole principle: the 64 bits are split into parts,
and each part gets its own threshold so that every linked pair must agree
within the threshold in at least one part. Bits that vary together share a
part, and the split and thresholds are those with the least estimated work,
judged from how all fingerprints fall into the parts.

Exact copies collapse into one fingerprint first. Fingerprints that agree in a
part are compared in blocks of bounded size, and a block yields one link per
fingerprint instead of all its pairs, so a large family of near copies stays
linear in rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pressledger.llm.tables import read_table, stored
from pressledger.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints compared with each other at once.
BLOCK = 2048
# Cost of sending one more key through a shuffle, in fingerprint comparisons.
KEY_COST = 400

# Fingerprints whose common bits are counted in one array product.
COUNTED_AT_ONCE = 50_000

_HASHES_AT_ONCE = 1 << 18


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased text's word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[at:], ends[at : at + _HASHES_AT_ONCE])]
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes())


def fingerprint(shingle_words: int):
    """A column function from text to its fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(text.as_py() or "", shingle_words) for text in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of


@F.arrow_udf(ArrayType(LongType()))
def _common_bits(prints: pa.Array) -> pa.Array:
    """For each list of fingerprints, how many have both of two bits set, for all 64 x 64 pairs."""
    out = []
    for found in prints:
        bits = np.unpackbits(found.values.to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
        out.append((bits.T @ bits).astype(np.int64).ravel())
    return pa.array(out, pa.list_(pa.int64()))


def bit_counts(prints: DataFrame, n: int) -> np.ndarray:
    """Over all ``n`` fingerprints, how many have bits i and j (most significant first) both set."""
    group = F.pmod(F.xxhash64("print"), F.lit(1 + n // COUNTED_AT_ONCE))
    groups = prints.groupBy(group).agg(F.collect_list("print").alias("prints"))
    both = groups.select(F.posexplode(_common_bits("prints"))).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    counts = np.zeros(64 * 64)
    for row in both:
        counts[row.pos] = row.n
    return counts.reshape(64, 64)


def group_bits(common: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of near-equal size, putting the most correlated bits together."""
    share = np.diag(common) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(common / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (64 * (k + 1)) // parts - (64 * k) // parts:
            best = max(free, key=lambda bit: (related[bit, group].sum(), -bit))
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one per part, that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t for part i, from -1 (the part isn't probed) on.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, more in enumerate(cost, -1):
                if used + t not in step or so_far + more < step[used + t][0]:
                    step[used + t] = so_far + more, [*chosen, t]
        best = step
    return best[total]


def _mask(bits: list[int]) -> int:
    """A signed 64-bit mask of bits counted from the most significant."""
    return int(np.uint64(sum(1 << (63 - bit) for bit in bits)).astype(np.int64))


def plan_parts(prints: DataFrame, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and their thresholds, with the least estimated work.

    How many pairs agree in a part is counted over all fingerprints; how many
    more are within a larger threshold follows from how often each of its bits
    differs between two fingerprints.
    """
    common = bit_counts(prints, n)
    share = np.diag(common) / max(n, 1)
    differs = np.clip(2 * share * (1 - share), 1e-6, 1 - 1e-6)
    choices = [group_bits(common, n, parts) for parts in range(2, max_bits + 2)]
    keys = [F.struct(F.lit(100 * i + k).alias("part"), F.col("print").bitwiseAND(_mask(bits)).alias("key")) for i, groups in enumerate(choices) for k, bits in enumerate(groups)]
    sizes = prints.select(F.explode(F.array(*keys)).alias("at")).groupBy("at").count()
    agree = dict(map(tuple, sizes.groupBy("at.part").agg(F.sum(F.col("count") * F.col("count").cast("double"))).collect()))
    plans = []
    for i, groups in enumerate(choices):
        costs = []
        for k, bits in enumerate(groups):
            odds = differs[bits] / (1 - differs[bits])
            near = [1.0, odds.sum(), (odds.sum() ** 2 - (odds**2).sum()) / 2]
            variants = [1, len(bits), len(bits) * (len(bits) - 1) // 2]
            pairs = agree.get(100 * i + k, 0.0)
            costs.append([0.0, *(pairs * sum(near[: t + 1]) + KEY_COST * n * sum(variants[: t + 1]) for t in range(3))])
        total = max_bits - len(groups) + 1
        cost, thresholds = allocate(costs, total)
        plans.append((cost, [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _linked(held: np.ndarray, near: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, smallest fingerprint it is linked to through these two lists), without loops."""
    close = np.bitwise_count(held.view(np.uint64)[:, None] ^ near.view(np.uint64)[None, :]) <= max_bits
    top = np.iinfo(np.int64).max
    left = held
    while True:
        right = np.where(close, left[:, None], top).min(0)
        right = np.minimum(right, near)
        new = np.minimum(left, np.where(close, right[None, :], top).min(1))
        if (new == left).all():
            break
        left = new
    nodes, labels = np.concatenate((held, near)), np.concatenate((left, right))
    moved = nodes != labels
    return nodes[moved], labels[moved]


def link_blocks(max_bits: int):
    """A column function that compares two lists of fingerprints and returns the links between them."""

    @F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
    def links(held: pa.Array, near: pa.Array) -> pa.Array:
        a, b, bounds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for x, y in zip(held, near):
            nodes, labels = _linked(x.values.to_numpy(), y.values.to_numpy(), max_bits)
            a.append(nodes)
            b.append(labels)
            bounds.append(bounds[-1] + len(nodes))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)

    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``max_bits`` bits."""
    n = prints.count()
    keys = []
    for part, (bits, threshold) in enumerate(plan_parts(prints, n, max_bits)):
        flips = [_mask(list(flip)) for r in range(threshold + 1) for flip in combinations(bits, r)]
        key = F.col("print").bitwiseAND(_mask(bits))
        keys += [F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key"), F.lit(flip == 0).alias("held")) for flip in flips]
    probes = stored(prints.select("print", F.explode(F.array(*keys)).alias("at")).select("print", "at.*"), "simhash-keys")
    sizes = probes.groupBy("part", "key").agg(F.count("*").alias("n"), F.max("held").alias("any"))
    shared = stored(sizes.where("n > 1 and any").select("part", "key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "simhash-sizes")
    spot = F.pmod(F.xxhash64("print"), F.col("blocks"))
    blocks = (
        probes.join(shared, ["part", "key"])
        .groupBy("part", "key", "blocks", spot.alias("block"))
        .agg(F.collect_list(F.when(F.col("held"), F.col("print"))).alias("held_prints"), F.collect_list("print").alias("prints"))
    )
    links = link_blocks(max_bits)
    single = blocks.where("blocks = 1").select(F.explode(links("held_prints", "prints")).alias("link"))
    large = stored(blocks.where("blocks > 1"), "simhash-blocks")
    other = large.select("part", "key", F.col("block").alias("other_block"), F.col("prints").alias("other_prints"))
    # of a key that few fingerprints hold, most blocks have only near ones
    pairs = large.where(F.size("held_prints") > 0).join(other, ["part", "key"])
    # dealt out again, as all block pairs of a key meet in one task
    crossed = pairs.repartition("part", "key", "block", "other_block").select(F.explode(links("held_prints", "other_prints")).alias("link"))
    return single.unionByName(crossed).select("link.*").distinct()


def row_key():
    """Tells documents apart by id and text, also where an id is repeated or missing; those without one come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``print`` (signed), ``component_id``, ``component``, ``key``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, null if no document of the component has an id.
    ``component`` tells components apart even then, and where an id is repeated.
    Null texts and texts without words have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated; an empty table gives no rows.
    """
    marked = stored(docs.select("doc_id", row_key().alias("key"), fingerprint(shingle_words)("text").alias("print")), "simhash-prints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    parts = connected_components(distinct.select(F.col("print").alias("node")), fingerprint_links(distinct, max_bits))
    joined = distinct.join(parts.withColumnRenamed("node", "print"), "print")
    # stored, so that the join below can be split at a large component
    least = stored(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-least")
    named = stored(joined.join(least, "component").select("print", "component", "component_id"), "simhash-components")
    return marked.join(named, "print").select("doc_id", "print", "component_id", "component", "key")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with the input's columns.

    Of different texts under one id, each group keeps its own; of repeated rows,
    one stays. A document without an id stays only if its group has none with one.
    """
    first = near_duplicates(docs).groupBy("component").agg(F.min("key").alias("key"))
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents: ``doc_id``, ``fingerprint`` (hex), ``component_id``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
