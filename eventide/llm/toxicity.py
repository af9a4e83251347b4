"""Severity grades for toxic text by cumulative-link ordinal regression on sparse word features.

A text's features are its words and their first letters, so that inflected
forms count together. One weight per feature is shared by all grades, and
ordered thresholds cut the weighted sum into grades 0 (clean) to 3: the chance
of a grade above k is the logistic function of the sum less threshold k. The
expected severity adds up these chances.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.tables import read_table

#: Labelled texts that the model is fitted on at most, those with the lowest hash of their id.
MAX_LABELLED = 6_000
GRADES = 4
#: Lengths of the word beginnings that are features beside whole words.
PREFIXES = (4, 5, 6, 7)
#: A feature must occur in so many toxic texts, and be so many times as frequent there as in clean ones.
MIN_TEXTS, MIN_RATIO = 4, 4.0
STEPS, RATE, SHRINK = 400, 0.5, 1e-3
#: Words that a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> set[str]:
    """A word and its beginnings, told apart by a trailing star."""
    return {word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k)}


@dataclass
class SeverityModel:
    """Shared weights by feature, and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features_of(word))

    def severity(self, total: float, words: int) -> float:
        """The expected grade of a text whose words have this total weight."""
        score = scaled(total, words)
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))


def scaled(total, words):
    """Longer texts hold more chance hits, so a total counts relative to the root of the text's length."""
    return total * 10 / np.sqrt(np.maximum(words, 1) + 20)


def word_counts(text: str | None) -> Counter:
    """How often each word occurs in a text, in lower case."""
    return Counter(_WORD.findall((text or "").lower()))


def all_features(counts: Counter) -> list[str]:
    """The distinct features of a text's words."""
    return sorted({f for word in counts for f in features_of(word)})


def is_typical(toxic_texts, clean_texts, texts: int, toxic: int):
    """Whether a feature is typical of toxic texts, from the toxic and clean ones that hold it; ``toxic`` of all ``texts`` are."""
    ratio = max(texts - toxic, 1) / max(toxic, 1)
    return (toxic_texts >= MIN_TEXTS) & (toxic_texts * ratio >= MIN_RATIO * (clean_texts + 1))


def found_in(counts: Counter, at: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """A text's number of words, and for each word with a feature in ``at`` that feature's place and the word's count."""
    found = sorted((at[f], n) for word, n in counts.items() for f in features_of(word) if f in at)
    return counts.total(), [k for k, _ in found], [n for _, n in found]


def fit(texts: list[tuple[str | None, bool]]) -> SeverityModel:
    """Fit the model to a few texts in memory, labelled toxic or not; ``severity_model`` does so for tables."""
    counted, flags = [word_counts(text) for text, _ in texts], [bool(flag) for _, flag in texts]
    seen = {flag: Counter(f for counts, own in zip(counted, flags) if own == flag for f in all_features(counts)) for flag in (True, False)}
    names = sorted(f for f, n in seen[True].items() if is_typical(n, seen[False][f], len(texts), sum(flags)))
    at = {f: k for k, f in enumerate(names)}
    return weighted(names, [(flag, *found_in(counts, at)) for counts, flag in zip(counted, flags)])


def weighted(names: list[str], texts: list[tuple[bool, int, list[int], list[int]]]) -> SeverityModel:
    """The model of the typical features ``names``, from each text's label and what ``found_in`` gives for it.

    Labels say only whether a text is toxic. Its grade comes from how densely
    it holds features typical of toxic texts: the thirds of toxic texts, by that
    density, are grades 1 to 3. Without toxic texts every severity is near 0.
    """
    if not names:
        return SeverityModel({}, [8.0] * (GRADES - 1))

    toxic, lengths = np.array([t[0] for t in texts], bool), np.array([t[1] for t in texts], np.int64)
    row = np.repeat(np.arange(len(texts)), [len(t[2]) for t in texts])
    column = np.concatenate([np.array(t[2], np.int64) for t in texts])
    value = scaled(np.concatenate([np.array(t[3], np.int64) for t in texts]), lengths[row])
    density = np.bincount(row, value, len(texts))
    grade = np.where(toxic, 1 + np.searchsorted(np.quantile(density[toxic], np.arange(1, GRADES - 1) / (GRADES - 1)), density), 0)
    above = grade[:, None] > np.arange(GRADES - 1)

    weights, thresholds = np.zeros(len(names)), np.arange(GRADES - 1, dtype=float) + 1
    speed_w, speed_t = np.full(len(names), 1e-8), np.full(GRADES - 1, 1e-8)
    for _ in range(STEPS):  # steps scaled by past gradients, so that rare features learn as well
        score = np.bincount(row, value * weights[column], len(texts))
        error = above - 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        up = np.bincount(column, value * error.sum(axis=1)[row], len(names)) / len(texts) - SHRINK * weights
        down = -error.mean(axis=0)
        speed_w += up**2
        speed_t += down**2
        weights += RATE * up / np.sqrt(speed_w)
        thresholds = np.sort(thresholds + RATE * down / np.sqrt(speed_t))
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds.tolist())


def severity_model(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> SeverityModel:
    """Fit on at most ``most`` labelled texts; ``labels`` has doc_id and toxic (0 or 1).

    Texts stay with the tasks: only typical features, and where they occur, are brought together.
    """
    chosen = (labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most))
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")

    def features(batches):
        for batch in batches:
            own = [all_features(word_counts(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.string()))], ["toxic", "features"])

    n, toxic = texts.agg(F.count("*"), F.count_if("toxic")).first()
    seen = (texts.mapInArrow(features, "toxic boolean, features array<string>").select("toxic", F.explode("features").alias("feature"))
            .groupBy("feature").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")))
    names = sorted(r.feature for r in seen.where(is_typical(F.col("toxic"), F.col("clean"), n, toxic)).select("feature").collect())

    def places(batches):
        at = {f: k for k, f in enumerate(names)}
        for batch in batches:
            words, columns, counts = zip(*(found_in(word_counts(t.as_py()), at) for t in batch.column("text"))) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("toxic"), pa.array(words, pa.int64()), pa.array(columns, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "toxic", "words", "places", "counts"])

    found = texts.mapInArrow(places, "doc_id long, toxic boolean, words long, places array<int>, counts array<long>").collect() if names else []
    return weighted(names, [tuple(r)[1:] for r in sorted(found)])


def grade(docs: DataFrame, model: SeverityModel, reject_from: float = 0.3) -> DataFrame:
    """One row per text: doc_id, the expected severity from 0 to 3, and whether it is below ``reject_from``.

    Every word of the whole text counts. Null and empty texts hold nothing
    toxic; repeated rows are graded each, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    def run(batches):
        own = shared.value

        class Weights(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > CACHED_WORDS:
                    self.clear()
                self[word] = weight = own.word_weight(word)
                return weight

        weights = Weights()
        for batch in batches:
            grades = []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                grades.append(own.severity(sum(map(weights.__getitem__, words)), len(words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(grades, pa.float64())], ["doc_id", "severity"])

    graded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, severity double")
    return graded.withColumn("kept", F.col("severity") < reject_from)


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The severity grade of every document, with a model fitted on the labels."""
    docs = read_table(spark, base_dir, "documents")
    return grade(docs, severity_model(docs, read_table(spark, base_dir, "labels")))
