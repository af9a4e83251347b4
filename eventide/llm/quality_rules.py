"""Quality rules learned as a decision list and applied as one Spark expression.

Every text gets a few statistics, computed with built-in functions only. A
sequential covering learner reads the statistics of labelled texts: it grows a
conjunction of thresholds that picks out poor texts, prunes it on rows it has
not seen, keeps it if it still holds there, takes the covered rows away and
starts again. The rules, in the order found, become one ``when`` chain.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.tables import read_table

#: Labelled texts that the learner reads at most, those with the lowest hash of their id.
MAX_LABELLED = 10_000
#: A rule is kept if at least this share of the held-out rows it covers is poor.
MIN_PRECISION = 0.9
MAX_CONDITIONS, MAX_RULES, CUT_POINTS = 4, 12, 32

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
#: The statistics that rules may test, all but the first relative to the text's words or characters.
STATISTICS = ("n_words", "mean_word", "symbols_per_word", "upper_share", "marks_per_word", "duplicate_lines", "repeated_words",
              "distinct_words")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    bound: float

    def holds(self, row: dict) -> bool:
        return (row[self.statistic] > self.bound) == self.above

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.bound if self.above else value <= self.bound


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs twice or more in the array.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    are sorted to find which, so the work stays near the text's length.
    """
    hashed = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(tagged, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["h"] == F.get(s, i - 1)["h"],
            x["h"] == F.get(s, i + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(same, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    found = let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, the counts of each text, and the ``STATISTICS`` derived from them. Null counts as an empty text."""
    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace("_text", pattern, "")).cast("long")

    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")).select(
        "doc_id",
        F.array_remove(F.split("_text", f"[{SPACE}]+"), "").alias("_words"),
        without(f"[{SPACE}]+").alias("word_chars"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        without(r"[^\p{Lu}]+").alias("_upper"),
        without(r"[^!?]+").alias("_marks"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("copies"))).alias("_lines"))
    measured = counted.select(
        "doc_id", "word_chars", "n_symbols", "_upper", "_marks", "_lines",
        let(F.col("_words"), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"),
                                                F.size(F.array_distinct(w)).alias("distinct"))).alias("_w"))
    words = F.greatest(F.col("_w.n"), F.lit(1))
    return measured.select(
        "doc_id", F.col("_w.n").alias("n_words"), "word_chars", "n_symbols", F.col("_lines.copies").cast("long").alias("n_dup_lines"),
        F.col("_w.repeated").alias("n_repeat_words"),
        (F.col("word_chars") / words).alias("mean_word"), (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_upper") / F.greatest("word_chars", F.lit(1))).alias("upper_share"), (F.col("_marks") / words).alias("marks_per_word"),
        (F.col("_lines.copies") / F.greatest(F.col("_lines.n"), F.lit(1))).alias("duplicate_lines"),
        (F.col("_w.repeated") / words).alias("repeated_words"), (F.col("_w.distinct") / words).alias("distinct_words"))


def _gain(poor: int, good: int, poor_before: int, good_before: int) -> float:
    """Information gained on the poor rows that a narrower rule still covers."""
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(poor_before / (poor_before + good_before)))


def _grow(rows: list[dict]) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and any(r["good"] for r in rows):
        poor = sum(not r["good"] for r in rows)
        best, best_gain = None, 0.0
        for name in STATISTICS:
            ranked = sorted((r[name], r["good"]) for r in rows)
            below = [0, 0]
            step = max(1, len(ranked) // CUT_POINTS)
            for k, (value, good) in enumerate(ranked[:-1], 1):
                below[good] += 1
                if ranked[k][0] == value or (k % step and good == ranked[k][1]):
                    continue
                bound = (value + ranked[k][0]) / 2
                sides = (False, below[0], below[1]), (True, poor - below[0], len(rows) - poor - below[1])
                for above, p, g in sides:
                    if (gain := _gain(p, g, poor, len(rows) - poor)) > best_gain:
                        best, best_gain = Condition(name, above, bound), gain
        if best is None:
            break
        rule.append(best)
        rows = [r for r in rows if best.holds(r)]
    return rule


def _worth(rule: list[Condition], rows: list[dict]) -> tuple[float, float]:
    """(poor less good rows per covered row, precision) of a rule on held-out rows."""
    covered = [r["good"] for r in rows if all(c.holds(r) for c in rule)]
    good = sum(covered)
    return ((len(covered) - 2 * good) / len(covered), 1 - good / len(covered)) if covered else (-1.0, 0.0)


def learn_rules(rows: list[dict]) -> list[list[Condition]]:
    """An ordered list of conjunctions, each naming poor texts, from rows of statistics with a ``good`` flag.

    Two of three rows grow a rule and the third prunes it; without labelled poor
    rows the list is empty and every text passes.
    """
    growing, pruning = [r for i, r in enumerate(rows) if i % 3], [r for i, r in enumerate(rows) if not i % 3]
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES and any(not r["good"] for r in growing):
        rule = _grow(growing)
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda x: _worth(x, pruning), default=[])
        if not rule or _worth(rule, pruning)[1] < MIN_PRECISION:
            break
        rules.append(rule)
        growing, pruning = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (growing, pruning))
    return rules


def passes(rules: list[list[Condition]]) -> Column:
    """The decision list as a Spark expression: false at the first rule that holds, true if none does."""
    verdict = None
    for rule in rules:
        condition = rule[0].column()
        for c in rule[1:]:
            condition = condition & c.column()
        verdict = (F if verdict is None else verdict).when(condition, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> list[dict]:
    """Statistics of at most ``most`` labelled texts; ``labels`` has doc_id and quality (0 poor, 1 good)."""
    chosen = (labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna()
              .orderBy(F.xxhash64("doc_id"), "good").limit(most))
    own = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stats = text_statistics(own.select(F.struct("doc_id", "good").alias("doc_id"), "text"))
    return [{**r.asDict(), "good": int(r["doc_id"]["good"])} for r in stats.select("doc_id", *STATISTICS).sort("doc_id").collect()]


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per text: its counts, whether it fails the base rule, and whether it is kept.

    The base rule fails texts of under 20 words and those with over 30 % of
    their words in repeated windows; the learned list judges the rest. Null
    texts count as empty and repeated rows are judged each.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    stats = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & passes(rules)).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with rules learned from the labels."""
    return judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
