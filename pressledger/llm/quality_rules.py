"""Quality rules as weak supervision.

Simple rules on a text's shape each call it good or bad, or abstain. None is
right alone, and dropping every text that fails one would lose good ones. So
expectation maximisation estimates from all votes how often each rule speaks up
on good and on bad texts, and a text is kept by its posterior probability of
being good. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.llm.tables import read_table, stored

GAP = r"[\x20\x09-\x0D]"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

MOST_STEPS = 200
SETTLED = 1e-6
# Votes assumed per rule, kind of text and outcome before any is counted.
PRIOR_VOTES = 1.0
# What the estimation starts from: most texts are good, and rules seldom call a good text bad.
FIRST_SHARE = {"good": 0.8, "bad": 0.2}
FIRST_VOTES = {"good": {-1: 0.02, 0: 0.38, 1: 0.6}, "bad": {-1: 0.4, 0: 0.3, 1: 0.3}}


def repeated_words(words: str) -> Column:
    """Words of an array column that lie in a run of three words found at least twice.

    Runs are sorted by hash with their places, so equal ones lie side by side;
    the places of repeated runs are then merged in order.
    """
    runs = f"transform(sequence(0, size({words}) - {WINDOW}), i -> struct(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]) as h, i as i))"
    again = "filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h)"
    places = f"transform(array(sort_array({runs})), s -> sort_array(transform({again}, x -> x.i)))[0]"
    covered = f"transform(array({places}), p -> aggregate(transform(p, (x, k) -> coalesce(least({WINDOW}, x - get(p, k - 1)), {WINDOW})), 0, (a, x) -> a + x))[0]"
    return F.when(F.size(words) >= WINDOW, F.expr(covered)).otherwise(0).cast("bigint")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts on every whole text, by ``doc_id``; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, GAP + "+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")),
        "n_symbol_runs": F.regexp_count("text", F.lit("[#*$%&|<>]+")),
        "n_stops": F.length(F.regexp_replace("text", "[^.!?]+", "")),
        "n_capitals": F.length(F.regexp_replace("text", "[^A-Z]+", "")),
        "n_distinct": F.size(F.array_distinct("words")),
    }
    counted = split.select("doc_id", "words", lines.alias("lines"), *(column.cast("bigint").alias(name) for name, column in counts.items()))
    duplicates = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")
    return counted.select("doc_id", *counts, F.size("lines").alias("n_lines"), duplicates.alias("n_dup_lines"), repeated_words("words").alias("n_repeat_words"))


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def between(value: Column, bad_from: float, good_to: float) -> Column:
    """-1 (bad) from ``bad_from`` on, 1 (good) up to ``good_to``, else 0 (abstain)."""
    return F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules: each calls a text bad (-1), good (1) or abstains (0)."""
    stops = share("n_stops", "n_words")
    return {
        "symbols": between(share("n_symbols", "n_words"), 0.2, 0.01),
        # a ruled line has many symbols, but few runs of them
        "symbol_runs": F.when(share("n_symbol_runs", "n_words") >= 0.1, -1).otherwise(0),
        "capitals": F.when(share("n_capitals", "word_chars") >= 0.4, -1).otherwise(0),
        # a sentence of prose has 5 to 20 words; lists and tables of good texts offend this too
        "sentences": F.when(stops.between(0.05, 0.2), 1).otherwise(-1),
        "repeated_runs": between(share("n_repeat_words", "n_words"), 0.35, 0.1),
        "repeated_lines": F.when(share("n_dup_lines", "n_lines") >= 0.5, -1).otherwise(0),
        "vocabulary": F.when(F.col("n_words") < LEAST_WORDS, 0).otherwise(between(-share("n_distinct", "n_words"), -0.1, -0.4)),
        "word_length": F.when(F.abs(share("word_chars", "n_words") - 6.5) > 5.5, -1).otherwise(0),
    }


class VoteModel:
    """How often each rule casts each vote on good and on bad texts, and how common both are.

    All of it is learned from the votes alone: a rule that often disagrees with
    the others comes to count for little, one that agrees with them for much.
    """

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.share = dict(FIRST_SHARE)
        self.likelihood = {(rule, kind): dict(FIRST_VOTES[kind]) for rule in rules for kind in FIRST_SHARE}

    def p_good(self) -> Column:
        """Probability that a text with these votes is good, as a column."""
        odds = F.lit(math.log(self.share["bad"] / self.share["good"]))
        for rule in self.rules:
            weight = {vote: math.log(self.likelihood[rule, "bad"][vote] / self.likelihood[rule, "good"][vote]) for vote in (-1, 0, 1)}
            odds = odds + F.when(F.col(rule) < 0, weight[-1]).when(F.col(rule) > 0, weight[1]).otherwise(weight[0])
        return 1 / (1 + F.exp(odds))

    def fit(self, ballots: list[tuple[dict[str, int], int]]) -> VoteModel:
        """Expectation maximisation over the different ballots and how many texts cast each.

        There are at most 3 to the power of the number of rules of them, however many texts there are.
        """
        for _ in range(MOST_STEPS if ballots else 0):
            shares = dict.fromkeys(self.share, PRIOR_VOTES)
            cast = {key: dict.fromkeys((-1, 0, 1), PRIOR_VOTES) for key in self.likelihood}
            for ballot, n in ballots:
                joint = {kind: self.share[kind] * math.prod(self.likelihood[rule, kind][ballot[rule]] for rule in self.rules) for kind in self.share}
                for kind, p in joint.items():
                    belong = n * p / sum(joint.values())
                    shares[kind] += belong
                    for rule in self.rules:
                        cast[rule, kind][ballot[rule]] += belong
            self.likelihood = {key: {vote: n / sum(by_vote.values()) for vote, n in by_vote.items()} for key, by_vote in cast.items()}
            before, self.share = self.share, {kind: n / sum(shares.values()) for kind, n in shares.items()}
            if abs(self.share["good"] - before["good"]) < SETTLED:
                break
        return self


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of every text with ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half their words
    in repeated runs; those are dropped whatever the votes say. Null and empty
    texts fail. Repeated rows are judged alike; an empty table gives no rows.
    """
    rules = votes()
    measured = stored(text_measures(docs).withColumns(rules), "quality-measures")
    ballots = measured.groupBy(*rules).agg(F.count("*").alias("n")).orderBy(*rules).collect()
    model = VoteModel(list(rules)).fit([(row.asDict(), row.n) for row in ballots])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "p_good": model.p_good()})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
