"""Quality filtering by weak supervision.

Simple rules look at a text and vote good, vote bad or abstain.  No rule decides
alone: expectation-maximisation estimates from all texts how each rule votes on good
and on bad ones, without any labels, and a text is kept by its posterior probability of
being good.  Two hard limits come first: too few words, and mostly repeated
phrases.

All work on texts is built-in column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, the counts in ``COUNTS`` and a few more for the rules.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text.  Windows are sorted by hash; equal neighbours
    give the places, which are merged from left to right.  A null text counts
    as empty.
    """
    d = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    d = d.select(
        "doc_id",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[.!?](?=\s|$)")).alias("n_stops"),
    )
    d = d.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
        F.col("n_stops").cast("long").alias("n_stops"),
        F.slice(
            F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at"))),
            1,
            F.greatest(F.size("words") - 2, F.lit(0)),
        ).alias("windows"),
    )
    d = d.withColumn("windows", F.sort_array("windows"))
    repeated = F.filter(
        "windows",
        lambda x, i: F.coalesce(F.get("windows", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("windows", i + 1)["h"] == x["h"], F.lit(False)),
    )
    d = d.withColumn("windows", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.aggregate(
        "windows",
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda done, at: F.struct(at.alias("last"), (done["total"] + F.least(F.lit(3), at - done["last"])).alias("total")),
        lambda done: done["total"],
    )
    return d.withColumn("n_repeat_words", covered).drop("windows")


@dataclass(frozen=True)
class Rule:
    """A vote: bad where ``bad`` holds, else good where ``good`` holds, else none."""

    name: str
    bad: Column
    good: Column

    def vote(self) -> Column:
        return F.when(self.bad, 0).when(self.good, 1).otherwise(-1).cast("byte").alias(self.name)


def rules() -> list[Rule]:
    """The voting rules, over the columns of ``text_counts``."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    symbols, repeats = share("n_symbols", "word_chars"), share("n_repeat_words", "n_words")
    lines, capitals = share("n_dup_lines", "n_lines"), share("n_capitals", "word_chars")
    length, stops = share("word_chars", "n_words"), share("n_stops", "n_words")
    never = F.lit(False)
    return [
        Rule("symbols", symbols > 0.05, never),
        Rule("repeats", repeats > 0.3, never),
        Rule("lines", (lines > 0.3) & (F.col("n_lines") > 3), never),
        Rule("capitals", capitals > 0.3, never),
        Rule("word_length", (length < 2.5) | (length > 12), never),
        Rule("sentences", stops < 0.002, stops.between(0.02, 0.3)),
    ]


Votes = tuple[int, ...]
# Per rule and vote (good 1, bad 0, none -1) its probability on good and on bad texts.
Habits = list[dict[int, tuple[float, float]]]
# Rules rarely fire on good texts, and each misses most bad ones: the start of the estimation.
FIRST_HABIT = {1: (0.5, 0.3), 0: (0.002, 0.3), -1: (0.498, 0.4)}


def posterior_odds(votes: Votes, good: float, habits: Habits) -> float:
    """Logarithm of the odds that a text with these votes is good."""
    return math.log(good / (1 - good)) + sum(math.log(h[v][0] / h[v][1]) for v, h in zip(votes, habits, strict=True))


def estimate(patterns: list[tuple[Votes, int]], steps: int = 50) -> tuple[float, Habits]:
    """Share of good texts, and how each rule votes on good and on bad ones.

    ``patterns`` are the distinct vote patterns with their counts.  Rules count
    as independent given the class.  A few pseudo-observations in the starting
    proportions keep every estimate above 0.
    """
    good, habits = 0.9, [FIRST_HABIT] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(steps):
        sums = [{v: [10 * x for x in p] for v, p in FIRST_HABIT.items()} for _ in habits]
        classes = [9.0, 1.0]
        for votes, count in patterns:
            p = 1 / (1 + math.exp(-max(-700.0, min(700.0, posterior_odds(votes, good, habits)))))
            for k, share in enumerate((p, 1 - p)):
                classes[k] += count * share
                for s, v in zip(sums, votes, strict=True):
                    s[v][k] += count * share
        good = classes[0] / sum(classes)
        totals = [[sum(x[k] for x in s.values()) for k in (0, 1)] for s in sums]
        habits = [{v: (x[0] / t[0], x[1] / t[1]) for v, x in s.items()} for s, t in zip(sums, totals, strict=True)]
    return good, habits


def judged(documents: DataFrame, fewest_words: int = 50, most_repeats: int = 50, least_probability: float = 0.5) -> DataFrame:
    """Counts, hard limits, posterior ``p_good`` and the verdict ``kept`` of every document.

    ``base_failed`` marks fewer than ``fewest_words`` words or more than
    ``most_repeats`` percent repeated ones; such a document is never kept.
    """
    voting = rules()
    names = [r.name for r in voting]
    counted = staged(text_counts(documents), "quality-counts").select("*", *[r.vote() for r in voting])
    # At most 3 to the power of the number of rules rows.
    found = counted.groupBy(*names).count().orderBy(*names).collect()
    # An empty table says as little as texts on which every rule abstains.
    good, habits = estimate([(tuple(r[n] for n in names), r["count"]) for r in found] or [((-1,) * len(names), 0)])
    odds = F.lit(math.log(good / (1 - good)))
    for name, habit in zip(names, habits, strict=True):
        for vote, (on_good, on_bad) in habit.items():
            odds += F.when(F.col(name) == vote, math.log(on_good / on_bad)).otherwise(0.0)
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    probability = 1 / (1 + F.exp(-odds))
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (probability >= least_probability)).alias("kept"), probability.alias("p_good"))
