"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over the course of training. Its
integral, scaled to the words the source is to give, is the source's cumulative
demand. Laying the source's documents end to end in a random but repeatable
order and inverting that demand gives each document the moment at which it is
due. Sorting by that moment yields the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressledger.llm.tables import numbered, read_table, stored

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# Words in the mix, as a share of the words there are.
MIX_SHARE = 1.5
# A document is used at most this often.
MOST_USES = 2
# Weight of a source at the end of training against its start, in the order of WEIGHTS.
RISE = (0.5, 1.0, 2.0)
# Slices of each source over which its running size is added up.
SLICES = 4096

WORD_GAP = r"[\x20\x09-\x0D]+"


def word_count(text: str):
    """Number of words in a text column; 0 for null."""
    words = F.size(F.split(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), " +"))
    return F.when(F.coalesce(F.translate(text, " \t\n\x0b\x0c\r", ""), F.lit("")) == "", 0).otherwise(words).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source is to give: by weight, but never over ``MOST_USES`` times its size.

    What a source can't give is shared among the others by weight. The common
    rate per unit of weight rises until the targets add up; every step reads one
    row of sums.
    """
    ranked = numbered(sizes, ["_last", "source"], "mix-sources", "_rank")
    kind = F.pmod(F.col("_rank"), F.lit(len(WEIGHTS))) + 1
    weighted = ranked.withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, WEIGHTS)), kind.cast("int")).cast("double"),
            "rise": F.element_at(F.array(*map(F.lit, RISE)), kind.cast("int")),
            "cap": F.col("source_size") * float(MOST_USES),
        }
    )
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * MIX_SHARE
    rate = 0.0
    while True:
        full = F.col("cap") <= rate * F.col("weight")
        given, weights = weighted.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (given or 0.0)) / weights if weights else rate
        if new <= rate:
            break
        rate = new
    return weighted.withColumn("target", F.least("cap", rate * F.col("weight"))).drop("_rank", "_last", "cap")


def curriculum(docs: DataFrame) -> DataFrame:
    """Uses of every document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``uses``, ``due``.

    ``uses`` (0 to ``MOST_USES``) is how often the mix takes the whole document;
    ``due`` lists when, from 0 (start of training) to 1 (end). Documents without
    words take no room and are used once. A null source is a source of its own,
    last in order. Repeated rows are documents of their own.
    """
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("_text"))
    sized = rows.withColumn("_copy", copy_number("_text")).withColumn("_place", F.xxhash64("doc_id", "size", "_copy"))
    sized = stored(sized.withColumns({"_last": F.col("source").isNull(), "_slice": F.pmod(F.shiftright("_place", 40), F.lit(SLICES))}), "mix-sizes")
    slices = stored(sized.groupBy("_last", "source", "_slice").agg(F.sum("size").alias("words")), "mix-slices")
    targets = source_targets(slices.groupBy("_last", "source").agg(F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    offsets = slices.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("s").join(targets.alias("t"), same_source)
    offsets = stored(offsets.select("s.source", "_slice", "_before", "source_size", "target", "rise"), "mix-offsets")
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "_copy").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    laid = laid.join(offsets.alias("o"), same_source_slice()).select("d.doc_id", "_copy", "d.source", "size", "source_size", "target", "rise", (F.col("_before") + F.col("_within")).alias("_at"))
    middles = F.array(*[F.col("_at") + F.col("size") / 2.0 + F.col("source_size") * use for use in range(MOST_USES)])
    taken = F.filter(middles, lambda at: (at < F.col("target")) | ((F.col("size") == 0) & (at <= F.col("source_size"))))
    return laid.withColumn("due", F.transform(taken, lambda at: due(F.least(F.lit(1.0), at / F.greatest("target", F.lit(1.0))), F.col("rise")))).select(
        "doc_id", "source", "size", "source_size", "target", F.size("due").alias("uses"), "due", "_copy"
    )


def copy_number(text_hash: str):
    """Numbers the rows that share a ``doc_id``: 1 for all rows of a proper key."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("source", text_hash))


def same_source_slice():
    """Join condition between documents (d) and the slices of their source (o)."""
    return F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d._slice") == F.col("o._slice"))


def due(share, rise):
    """When a source has given ``share`` of its words, if its weight moves evenly from 1 to ``rise``.

    The demand up to t is (t + (rise - 1) t² / 2) / ((1 + rise) / 2); this is its inverse.
    """
    given = share * (1 + rise) / 2
    return 2 * given / (1 + F.sqrt(F.greatest(F.lit(0.0), 1 + 2 * (rise - 1) * given)))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in training order, each as often as it is used, with the input's columns."""
    uses = curriculum(docs).where("uses > 0").groupBy(F.struct("doc_id").alias("_id")).agg(F.map_from_entries(F.collect_list(F.struct("_copy", "due"))).alias("_uses"))
    # ids are compared as structs, so that a missing one equals another
    rows = docs.select(F.struct("doc_id").alias("_id"), "doc_id", "source", F.xxhash64("text").alias("_text"), F.struct("*").alias("_row")).withColumn("_copy", copy_number("_text"))
    used = rows.join(uses, "_id").select("doc_id", "_row", F.explode(F.col("_uses")[F.col("_copy")]).alias("_due"))
    return used.repartitionByRange("_due", "doc_id").sortWithinPartitions("_due", "doc_id").select("_row.*")


def training_places(found: DataFrame) -> DataFrame:
    """Each row of ``curriculum`` with ``first_due`` and ``first_place``: when and where its document first stands in the mix.

    Places count all uses of all documents from 0, in training order. Documents
    that the mix leaves out have neither.
    """
    # those left out come last, so that they take no place from the others
    uses = found.select("*", F.posexplode_outer("due").alias("_use", "first_due")).withColumn("_out", F.col("first_due").isNull())
    placed = numbered(uses.drop("due"), ["_out", "first_due", "doc_id", "_copy"], "mix-order", "first_place")
    first = placed.where(F.coalesce("_use", F.lit(0)) == 0)
    return first.withColumn("first_place", F.when(~F.col("_out"), F.col("first_place"))).drop("_use", "_out")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every stored document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``first_due``, ``first_place``."""
    found = training_places(curriculum(read_table(spark, data_dir, "documents")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), "first_due", "first_place")
