"""Quality rules for documents: a decision list learned from labelled ones.

The list is built by sequential covering.  Each rule is a conjunction of
thresholds on text statistics, grown on two thirds of the labelled documents
and pruned on the rest; the documents it covers then leave the training set.
Statistics, learning and verdicts are DataFrame expressions throughout: the
driver only sees counts per statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD_GAP, stored

#: Thresholds tried per statistic: its quantiles over the labelled documents.
QUANTILES = 24
MOST_RULES, MOST_CONDITIONS = 12, 4
#: Share of poor documents among those a rule covers, on the pruning part, that the rule needs.
LEAST_PRECISION = 0.7

#: What rules compare with thresholds, in terms of the counts of a text.
MEASURES = {
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "words": "CAST(n_words AS double)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per whole text: words, symbols, repeated lines and repeated three-word windows.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts the
    words inside windows that occur more than once in the text, the first
    occurrence included.  A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("doc_id", "text", F.array_remove(F.split("text", WORD_GAP), "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # Windows sorted by hash bring equal ones together, which finds repeats without comparing all pairs.
    hashed = split.withColumn("windows", F.when(F.size("words") > 2, F.expr(
        "sort_array(transform(sequence(0, size(words) - 3), i -> struct("
        "xxhash64(words[i], words[i + 1], words[i + 2]) AS window, i AS at)))")))
    repeated = hashed.withColumn("repeats", F.expr(
        "sort_array(transform(filter(windows, (x, i) -> "
        "x.window <=> get(windows, i - 1).window OR x.window <=> get(windows, i + 1).window), x -> x.at))"))
    covered = F.expr("aggregate(repeats, struct(0L AS total, -3 AS last), "
                     "(a, at) -> struct(a.total + least(3, at - a.last) AS total, at AS last), a -> a.total)")

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    return repeated.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), count(r"[!?]").alias("n_marks"),
        count(r"\p{Lu}").alias("n_capitals"), count(r"[0-9]").alias("n_digits"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words")).withColumns(
            {name: F.expr(measure) for name, measure in MEASURES.items()})


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the highest information gain, and the poor and good rows that it keeps."""
    counts: dict[tuple[int, int], tuple[int, int]] = {
        (r.measure, r.bin): (r.poor, r.good) for r in rows.select("poor", F.posexplode("bins").alias("measure", "bin"))
        .groupBy("measure", "bin").agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")).collect()}
    best, best_gain = None, 1e-9
    for m, (name, cuts) in enumerate(thresholds.items()):
        bins = [counts.get((m, b), (0, 0)) for b in range(len(cuts) + 1)]
        all_poor, all_good = sum(p for p, _ in bins), sum(g for _, g in bins)
        poor = good = 0
        for cut, (p, g) in zip(cuts, bins):
            poor, good = poor + p, good + g
            for above, kept, wrong in ((False, poor, good), (True, all_poor - poor, all_good - good)):
                if kept:
                    gain = kept * (math.log(kept / (kept + wrong)) - math.log(all_poor / (all_poor + all_good)))
                    if gain > best_gain:
                        best, best_gain = (Condition(name, above, cut), kept, wrong), gain
    return best


def _all(conditions: list[Condition]) -> Column:
    joined = F.lit(True)
    for condition in conditions:
        joined = joined & condition.column()
    return joined


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules that tell poor documents, from rows of :data:`MEASURES`, ``doc_id`` and ``quality``.

    ``quality`` is 1 for good and 0 for poor documents; other rows teach nothing.
    """
    known = labelled.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).alias("poor"), *MEASURES)
    points = [i / QUANTILES for i in range(1, QUANTILES)]
    found = known.agg(*(F.percentile_approx(m, points, 10_000).alias(m) for m in MEASURES)).first()
    if found[0] is None:
        return []
    thresholds = {m: sorted(set(found[m])) for m in MEASURES}
    bins = [sum(((F.col(m) > cut).cast("int") for cut in cuts), F.lit(0)) for m, cuts in thresholds.items()]
    rest = stored(known.withColumn("bins", F.array(*bins))
                  .withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), "labelled")
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        rule: list[Condition] = []
        while len(rule) < MOST_CONDITIONS:
            step = _best_condition(rest.where("grows").where(_all(rule)), thresholds)
            if step is None:
                break
            rule.append(step[0])
            if not step[2]:
                break
        if not rule:
            break
        ends = range(1, len(rule) + 1)
        kept = rest.where("NOT grows").agg(
            *(F.coalesce(F.sum(F.when(_all(rule[:n]), F.col("poor"))), F.lit(0)) for n in ends),
            *(F.coalesce(F.sum(F.when(_all(rule[:n]), 1 - F.col("poor"))), F.lit(0)) for n in ends)).first()
        worth = {n: (kept[n - 1] - kept[len(rule) + n - 1]) / max(kept[n - 1] + kept[len(rule) + n - 1], 1) for n in ends}
        best = max(ends, key=lambda n: (worth[n], -n))
        if worth[best] < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule[:best])
        rest = rest.where(~_all(rule[:best]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that applies, from 1; null if none does."""
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chain = F.when(_all(rule), F.lit(number)).otherwise(chain)
    return chain


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document: ``base_failed``, ``rule`` and ``kept``.

    A document is kept if it passes the base limits and no learned rule
    applies; ``rule`` tells which one did.
    """
    measured = stored(text_statistics(docs), "text-statistics")
    rules = learn_rules(measured.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id"))
    texts = F.array(*(F.lit(" and ".join(map(str, rule))) for rule in rules)) if rules else F.array(F.lit(""))
    return (measured.withColumn("base_failed", base_failed()).withColumn("number", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("number").isNull())
            .withColumn("rule", F.get(texts, F.col("number") - 1)).drop("number"))
