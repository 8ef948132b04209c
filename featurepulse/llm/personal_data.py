"""Personal data in texts: strict formats, and boosted trees over looser candidates.

Four strict formats (email, ip, card, phone) are always reported.  Looser
generators propose further spans: long numbers, long tokens of letters and
digits, and disguised addresses.  Most of those are harmless, so a candidate is judged by
its format and by what stands around it.  Some candidates show what they are: a
number in a strict format, or a token that is assigned to a name such as "password".
Gradient-boosted trees learn from them which formats and surroundings go with
personal data.  On held-out documents the lowest score is found at which enough
reported candidates are right; only candidates from that score on are reported.

All work on texts is built-in column expressions.  The trees see counts per
combination of features, of which there is a fixed number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from featurepulse.llm.staging import staged

_LOCAL = r"A-Za-z0-9._%+-"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A match can only start where a run does, or where the last match ended.  Saying so, and never giving back what a
# repetition took, keeps the scan linear without changing what is found.
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "number": r"(?<![0-9])\+?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+",
    "token": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+",
    "address": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[\[(](?:at|AT|@)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT|\.)[\])]) ?[A-Za-z0-9-]++)++",
}
CREDENTIAL = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|credential)[\"']?!* *[:=]\W*$"
CONTACT = r"(?i)(?:phone|tel|fax|call|mobile|card|account|konto|iban|mail|contact)\W*$"
FEATURES = ["kind", "length", "shape", "before", "after"]


def _running(lengths: Column) -> Column:
    """Running totals of an array of numbers, in chunks, so that very many don't copy each other over and over."""

    def totals(numbers: Column, start: Column) -> Column:
        empty = F.array().cast("array<int>")
        return F.aggregate(
            numbers,
            F.struct(start.alias("sum"), empty.alias("all")),
            lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["all"], F.array(done["sum"] + x)).alias("all")),
            lambda done: done["all"],
        )

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / 512).cast("int")), lambda i: F.slice(lengths, i * 512 + 1, 512))
    sums = totals(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + x)), F.lit(0))
    return F.when(F.size(lengths) > 0, F.flatten(F.zip_with(chunks, F.concat(F.array(F.lit(0)), F.slice(sums, 1, F.size(sums) - 1)), totals))).otherwise(F.array().cast("array<int>"))


def _with_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Adds per pattern an array of (start, end, match, before, after); places count code points.

    Matches don't overlap, as in any search from the left.  What lies between them gives their places
    and surroundings without searching the text again.
    """
    out = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    out = out.select("*", *[F.when(F.size(k) > 0, F.split("text", p, -1)).otherwise(F.array(F.lit(""))).alias(f"{k}_gaps") for k, p in patterns.items()])

    def sizes(k: str) -> Column:
        return F.zip_with(F.slice(f"{k}_gaps", 1, F.size(k)), k, lambda gap, match: F.length(gap) + F.length(match)).alias(f"{k}_sizes")

    out = out.select("*", *map(sizes, patterns))
    out = out.select("*", *[_running(F.col(f"{k}_sizes")).alias(f"{k}_ends") for k in patterns])

    def spans(k: str) -> Column:
        def span(match: Column, i: Column) -> Column:
            end = F.get(f"{k}_ends", i)
            around = F.right(F.get(f"{k}_gaps", i), F.lit(24)), F.left(F.get(f"{k}_gaps", i + 1), F.lit(2))
            return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"), around[0].alias("before"), around[1].alias("after"))

        return F.transform(k, span).alias(k)

    return out.select(*texts.columns, *map(spans, patterns))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a strict pattern passes the checks of its kind."""
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _features(kind: str, span: Column) -> Column:
    """What the trees see of a candidate, as small numbers, and ``label``: 1 personal, 0 not."""
    match, before = span["match"], span["before"]
    if kind == "number":
        length, shape = F.length(_digits(match)), F.when(match.rlike(r"^[0-9]+$"), 0).when(match.startswith("+"), 1).when(match.rlike(r"^[0-9.]+$"), 2).otherwise(3)
        strict = [match.rlike(rf"^(?:{STRICT[k]})$") & _is_valid(k, match) for k in ("ip", "card", "phone")]
        label = strict[0] | strict[1] | strict[2]
    elif kind == "token":
        length, shape = F.floor(F.length(match) / 4), F.when(match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 0).when(match.rlike("[/_-]"), 1).otherwise(2)
        label = before.rlike(CREDENTIAL)
    else:
        length, shape, label = F.lit(0), F.lit(0), F.lit(True)
    context = F.when(before.rlike(CONTACT), 1).when(before.rlike(r"[:=]\W*$"), 2).when(before.rlike(r"[\w]$"), 3).otherwise(0)
    values = [F.lit(list(LOOSE).index(kind)), F.least(length, F.lit(24)), shape, context, F.when(span["after"].rlike(r"^[\"']"), 1).when(span["after"].rlike(r"^\w"), 2).otherwise(0)]
    return F.struct(
        F.lit(kind).alias("name"), span["start"].alias("start"), span["end"].alias("end"), *[v.cast("int").alias(f) for f, v in zip(FEATURES, values, strict=True)], label.cast("int").alias("label")
    )


Tree = list[tuple[list[tuple[int, int, bool]], float]]
"""Leaves as (conditions, value); a condition (feature, limit, below) holds if the feature is at most the limit, or is not."""


def _holds(conditions: Sequence[tuple[int, int, bool]], row: Sequence[int]) -> bool:
    return all((row[f] <= limit) == below for f, limit, below in conditions)


def _grow_tree(rows: list[tuple], depth: int) -> Tree:
    """A regression tree over (features, gradient, curvature) rows, splitting where the fit gains most."""

    def gain(g: float, h: float) -> float:
        return g * g / (h + 1)

    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (1e-6, None)
    for f in range(len(FEATURES)) if depth else ():
        by_value: dict[int, list[float]] = {}
        for x, a, b in rows:
            sums = by_value.setdefault(x[f], [0.0, 0.0])
            sums[0] += a
            sums[1] += b
        left = [0.0, 0.0]
        for value in sorted(by_value)[:-1]:
            left = [left[0] + by_value[value][0], left[1] + by_value[value][1]]
            best = max(best, (gain(*left) + gain(g - left[0], h - left[1]) - gain(g, h), (f, value)), key=lambda b: b[0])
    if best[1] is None:
        return [([], g / (h + 1))]
    f, limit = best[1]
    sides = [(below, [r for r in rows if (r[0][f] <= limit) == below]) for below in (True, False)]
    return [([(f, limit, below), *conditions], value) for below, side in sides for conditions, value in _grow_tree(side, depth - 1)]


def fit_trees(patterns: list[tuple[tuple[int, ...], int, int]], rounds: int = 30, depth: int = 3, rate: float = 0.5) -> list[Tree]:
    """Boosted trees for the log odds of label 1, from (features, label, count) patterns."""
    scores: dict[tuple[int, ...], float] = dict.fromkeys((x for x, _, _ in patterns), 0.0)
    trees = []
    for _ in range(rounds if patterns else 0):
        rows = []
        for x, label, count in patterns:
            p = 1 / (1 + math.exp(-scores[x]))
            rows.append((x, count * (label - p), count * p * (1 - p)))
        tree = [(conditions, rate * max(-4.0, min(4.0, value))) for conditions, value in _grow_tree(rows, depth)]
        trees.append(tree)
        for x in scores:
            scores[x] = max(-30.0, min(30.0, scores[x] + sum(v for c, v in tree if _holds(c, x))))
    return trees


def calibrated_threshold(patterns: list[tuple[tuple[int, ...], int, int]], trees: list[Tree], precision: float) -> float | None:
    """The lowest score from which at least ``precision`` of the candidates have label 1; None if there is none."""
    by_score: dict[float, list[int]] = {}
    for x, label, count in patterns:
        score = round(sum(v for tree in trees for c, v in tree if _holds(c, x)), 6)
        by_score.setdefault(score, [0, 0])[label] += count
    wrong, right, found = 0, 0, None
    for score in sorted(by_score, reverse=True):
        wrong, right = wrong + by_score[score][0], right + by_score[score][1]
        if right >= precision * (right + wrong):
            found = score
    return found


def _patterns(rows: list[Row], fold: int) -> list[tuple[tuple[int, ...], int, int]]:
    return [(tuple(r[f] for f in FEATURES), r["label"], r["count"]) for r in rows if r["fold"] == fold]


def personal_spans(documents: DataFrame, precision: float = 0.9) -> DataFrame:
    """``doc_id`` and arrays of (start, end) per strict kind, and ``others`` as (name, start, end).

    One row per row of ``documents``.  Places count code points, the end is exclusive.  ``others`` are the
    loose candidates that the trees select, but for numbers in a strict format, which are listed already; they
    may overlap strict spans.  A null or empty text has none.  Where no candidate of the corpus shows what
    it is, none is selected.  Repeated rows weigh as often as they occur.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = _with_matches(texts, STRICT | LOOSE)

    def strict(kind: str) -> Column:
        valid = F.filter(kind, lambda s: _is_valid(kind, s["match"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)

    def loose(kind: str) -> Column:
        return F.transform(kind, lambda s: _features(kind, s))

    candidates = F.concat(*map(loose, LOOSE))
    fold = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    found = staged(found.select("doc_id", fold.alias("fold"), *map(strict, STRICT), candidates.alias("candidates")), "personal-data")

    # The features have a few thousand combinations at most.
    counts = found.select("fold", F.inline("candidates")).groupBy("fold", *FEATURES, "label").count().orderBy("fold", *FEATURES, "label").collect()
    trees = fit_trees(_patterns(counts, 0))
    limit = calibrated_threshold(_patterns(counts, 1), trees, precision)

    def score(c: Column) -> Column:
        total = F.lit(0.0)
        for tree in trees:
            for conditions, value in tree:
                held = F.lit(True)
                for f, most, below in conditions:
                    held &= (c[FEATURES[f]] <= most) if below else (c[FEATURES[f]] > most)
                total += F.when(held, value).otherwise(0.0)
        return total

    def selected(c: Column) -> Column:
        listed = (c["name"] == "number") & (c["label"] == 1)
        return F.lit(False) if limit is None else ~listed & (F.round(score(c), 6) >= limit)

    others = F.transform(F.filter("candidates", selected), lambda c: F.struct(c["name"].alias("name"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", *STRICT, others.alias("others"))
