"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Looser ones propose spans that strict patterns miss, such as a phone
number without its country code. Gradient-boosted trees judge these by how they
are written and by the words before them. They learn from matches that simple
arithmetic proves or refutes, such as the check digit of a card, which the trees
never see. A candidate is added where its score reaches the threshold that keeps
its kind precise on matches held out of training.
Everything is a DataFrame expression or a Spark ML model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressledger.llm.tables import HOLD_OUT_ONE_IN, read_table, stored

KINDS = ("email", "ip", "card", "phone")

# The strict patterns. A run of characters is entered at its start or where the
# last match ended, and never given back, so that long runs take linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms of the same kinds.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,4}+(?: ?\. ?[0-9]{1,4}+){3}+(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[ ./-]?[0-9]{4,6}+){2,3}+(?:[ ./-]?[0-9]{1,4}+)?+(?![0-9])",
    # with an international prefix or an area code in brackets; bare groups of digits may be dates
    "phone": r"(?<![0-9+])(?:00[1-9][0-9]{0,2}+[ ./-]?)?\([0-9]{2,5}+\)(?:[ ./-]?[0-9]{2,6}+){1,4}+(?![0-9])|(?<![0-9+])00[1-9][0-9]?(?:[ ./-][0-9]{2,6}+){2,5}+(?![0-9])",
}
# What a text must contain for any pattern of the kind to match.
NEEDED = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9] ?\.", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]|[0-9]{2}"}

CONTEXT_CHARS = 24
CONTEXT_WORDS = {"email": "mail|contact|write|@", "ip": r"\bip\b|host|server|address|login", "card": "card|visa|master|credit|konto|carte|tarjeta|pay", "phone": r"tel|phone|call|fax|mobil|\bt[ée]l"}
# What numbers and names of other kinds are announced by.
OTHER_WORDS = r"order|invoice|article|item|part|serial|version|build|install|import|section|\bisbn|\bref|\bid\b|\bno\b|\bnr\b|\bv\b"

TREES, DEPTH = 10, 3
# Share of proven matches among the held-out ones of a kind from the threshold on,
# if one more than those seen were refuted.
PRECISION = 0.95


def _luhn(digits: Column) -> Column:
    """True where the Luhn sum of a string of digits is a multiple of ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    total = F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))
    )
    return total % 10 == 0


def confirmed(kind: Column, found: Column) -> Column:
    """Whether a match of a strict pattern is what it looks like."""
    digits = F.regexp_replace(found, "[^0-9]+", "")
    n = F.length(digits)
    parts = F.split(found, r"\.")
    in_range = F.forall(parts, lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.when(kind == "email", True).when(kind == "ip", in_range).when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False)).otherwise(n.between(8, 15))


def proven(kind: Column, found: Column) -> Column:
    """What arithmetic says about a match: true, false, or null where it can't tell.

    E-mail domains end in letters, unlike versions of software packages.
    """
    n = F.length(F.regexp_replace(found, "[^0-9]+", ""))
    return F.when(kind == "email", found.rlike("[A-Za-z]{2}$")).when((kind != "card") | n.between(16, 19), confirmed(kind, found))


def _matches(kind: str, strict: bool, pattern: str) -> Column:
    """The matches of one pattern in ``text`` with the text lengths before them and what stands around them."""
    gaps = F.split("text", pattern, -1)
    spans = F.zip_with(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        F.transform(gaps, lambda gap, i: F.struct(F.length(gap).alias("skipped"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))),
        lambda found, gap: F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), found.alias("found"), gap["skipped"].alias("skipped"), gap["before"].alias("before")),
    )
    return F.when(F.col("text").rlike(NEEDED[kind]), F.filter(spans, lambda span: span["found"].isNotNull()))


def propose(docs: DataFrame) -> DataFrame:
    """All matches of all patterns: ``row``, ``kind``, ``strict``, ``start``, ``end``, ``found``, ``before``, ``valid``.

    ``docs`` has ``row`` and ``text``. Starts are running sums of what lies
    before each match, in code points.
    """
    patterns = [(kind, strict, table[kind]) for strict, table in ((True, STRICT), (False, LOOSE)) for kind in KINDS]
    spans = F.flatten(F.array_compact(F.array(*(_matches(*pattern) for pattern in patterns))))
    one = docs.select("row", F.posexplode(spans).alias("place", "span")).select("row", "place", "span.*").dropDuplicates(["row", "place"])
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("place")
    end = F.sum(F.col("skipped") + F.length("found")).over(so_far)
    return one.withColumn("end", end).select(
        "row", "kind", "strict", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before", confirmed(F.col("kind"), F.col("found")).alias("valid")
    )


def _overlaps(strict: Column) -> Column:
    """Whether a row's span overlaps one for which ``strict`` holds, in the same text."""
    order = Window.partitionBy("row").orderBy("start", "end", "kind")
    earlier = F.max(F.when(strict, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    later = F.min(F.when(strict, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing)) < F.col("end")
    return F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False))


def features() -> dict[str, Column]:
    """How a candidate is written and what stands before it, but nothing that ``proven`` looks at."""
    found, before = F.col("found"), F.lower("before")
    context = [F.when(F.col("kind") == kind, before.rlike(words)) for kind, words in CONTEXT_WORDS.items()]
    flags = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "spaced": found.contains(" "),
        "dashed": found.contains("-"),
        "named": F.coalesce(*context),
        "named_otherwise": before.rlike(OTHER_WORDS),
        "labelled": before.rlike("[:=#] ?$"),
        "inside_word": before.rlike(r"[\p{L}0-9_]$"),
        "after_number": before.rlike(r"[0-9]\W{1,3}$"),
    }
    return {name: flag.cast("double") for name, flag in flags.items()}


def thresholds(ranked: list[tuple[str, int, float, float]]) -> dict[str, float]:
    """The lowest precise score of each kind, from (kind, score in percent, proven, all) of held-out matches.

    Kinds with too few of them to tell have none.
    """
    found, right, total = {}, dict.fromkeys(KINDS, 0), dict.fromkeys(KINDS, 0)
    for kind, score, proven_ones, n in sorted(ranked, key=lambda step: -step[1]):
        right[kind] += proven_ones
        total[kind] += n
        if right[kind] >= PRECISION * (total[kind] + 1):
            found[kind] = score / 100
    return found


def accept(candidates: DataFrame) -> DataFrame:
    """The candidates to add.

    ``candidates`` are the spans of ``propose`` with ``base`` (a confirmed strict
    span) and ``touches`` (overlaps one). Trees learn from all strict matches that
    are proven or refuted. Where only one outcome exists, nothing is added.
    """
    judged = candidates.where("strict").withColumn("label", proven(F.col("kind"), F.col("found")).cast("double")).where("label is not null")
    open_ones = candidates.where("not strict and not touches")
    counts = judged.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not all(counts) or open_ones.isEmpty():
        return open_ones.limit(0)
    assemble = VectorAssembler(inputCols=list(features()), outputCol="features")
    # features are flags, so many matches look alike: each look is one row that weighs as many as have it
    held_out = F.pmod(F.xxhash64("row", "end"), F.lit(HOLD_OUT_ONE_IN)) == 0
    looks = judged.withColumns(features()).groupBy("kind", "label", held_out.alias("held_out"), *features()).agg(F.count("*").cast("double").alias("n"))
    looks = stored(assemble.transform(looks).select("kind", "features", "label", "held_out", "n"), "pii-looks")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5, weightCol="n").fit(looks.where("not held_out"))
    percent = F.floor(vector_to_array("probability")[1] * 100)
    ranked = model.transform(looks.where("held_out")).groupBy("kind", percent.alias("score")).agg(F.sum(F.col("label") * F.col("n")), F.sum("n"))
    least = thresholds(list(map(tuple, ranked.collect())))
    precise = reduce(lambda so_far, kind: so_far | ((F.col("kind") == kind) & (percent >= round(100 * least[kind]))), least, F.lit(False))
    return model.transform(assemble.transform(open_ones.withColumns(features()))).where(precise).select(*candidates.columns)


def without_overlaps(spans: DataFrame) -> DataFrame:
    """In every text, the first span and then each that starts where the last one kept has ended.

    ``spans`` has ``row``, ``kind``, ``start`` and ``end``. Only spans that are
    chained by overlaps are looked at together.
    """
    order = Window.partitionBy("row").orderBy("start", "end", "kind")
    apart = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    chained = spans.withColumn("_apart", apart.cast("int")).withColumn("_chain", F.sum("_apart").over(order))
    chains = chained.groupBy("row", "_chain").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_spans"))
    kept = F.aggregate(
        F.slice("_spans", 2, F.size("_spans")),
        F.slice("_spans", 1, 1),
        lambda kept, span: F.when(F.get(kept, F.size(kept) - 1)["end"] <= span["start"], F.concat(kept, F.array(span))).otherwise(kept),
    )
    return chains.select("row", F.explode(kept).alias("_span")).select("row", "_span.kind", "_span.start", "_span.end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``base`` and ``spans``: arrays of (kind, start, end) by kind and start; ends are exclusive.

    ``base`` are the confirmed matches of the strict patterns, ``spans`` those
    and the accepted candidates. Null, empty and clean texts have none. Every
    row is searched by itself, so repeated rows repeat their spans.
    """
    # the id and a hash tell rows apart, also where ids repeat; a hash alone would collide among billions
    rows = docs.select("doc_id", "text").withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    texts = rows.where(F.col("text").rlike(r"[0-9@]|\(at\)|\[at\]"))
    found = propose(texts.select("row", "text")).withColumn("base", F.col("strict") & F.col("valid"))
    found = stored(found.withColumn("touches", _overlaps(F.col("base"))), "pii-candidates")
    added = without_overlaps(accept(found)).withColumn("base", F.lit(False))
    spans = found.where("base").select("row", "kind", "start", "end", "base").unionByName(added)
    order = reduce(lambda so_far, i: so_far.when(F.col("kind") == KINDS[i], i), range(1, len(KINDS)), F.when(F.col("kind") == KINDS[0], 0))
    one = F.struct(order.alias("order"), "start", "end", "kind", "base")
    by_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(one)).alias("all"))
    joined = rows.select("doc_id", "row").join(by_row, "row", "left")
    every = F.coalesce("all", F.array().cast("array<struct<order:int,start:bigint,end:bigint,kind:string,base:boolean>>"))
    return joined.select("doc_id", F.filter(every, lambda s: s["base"]).alias("base"), every.alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every stored document: counts and digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
