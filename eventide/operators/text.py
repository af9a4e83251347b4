"""Tokens and word counts over lines of text.

Tokens are pieces between single spaces (U+0020) after trailing spaces are
removed; leading and inner empty tokens stay, a line of only spaces has none,
an empty line has one empty token. No case folding or normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import split_keep_inner
from eventide.operators import scan


def tokenize(df: DataFrame, text: str = "value", ids: tuple[str, ...] = ("line_id",), token: str = "token",
             delim: str = " ") -> DataFrame:
    """One row per token with its 1-based ``position`` in the line."""
    return df.select(*ids, F.posexplode(split_keep_inner(F.col(text), delim)).alias("_pos", token)).select(
        *ids, (F.col("_pos") + 1).cast("int").alias("position"), token
    )


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Number of tokens per distinct word (partial counts are combined before the shuffle)."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20, word: str = "word") -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word (code point order), ranked from 1.

    The limit is the feature: a top-k report. Each task keeps its own top ``k``
    before the final merge, so nothing large reaches one task.
    """
    top = counts.orderBy(F.col("n").desc(), F.col(word).asc()).limit(k)
    # Ranking the k surviving rows needs one small ordered window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(word).asc())))
    return ranked.select(F.col("rank").cast("int"), word, "n")


def running_word_count(tokens: DataFrame, word: str = "word", order: tuple[str, ...] = ("line_id", "position"),
                       blocks: int | None = None) -> DataFrame:
    """For every token, how many tokens equal to it occurred at or before it in token order.

    A two-level scan keyed by word: the most frequent word is cut into blocks
    of lines rather than counted in one task.
    """
    res = scan.prefix_scan(tokens, [word], list(order), [scan.running_count("n")], blocks=blocks)
    return res.select(*order, word, "n")


def keywords(tokens: DataFrame, n_all: int, k: int = 10, file: str = "file", word: str = "word") -> DataFrame:
    """Per file, the ``k`` words that are frequent in it and rare in the other files.

    A word scores its count in the file times ln(``n_all`` / files that hold it),
    where ``n_all`` counts all files, to six decimals; ties rank by the word. Empty tokens and words of every file
    are left out. Each task keeps its best ``k`` per file before the final merge.
    """
    in_file = tokens.where(F.col(word) != "").groupBy(file, word).agg(F.count("*").alias("n"))
    holding = in_file.groupBy(word).agg(F.count("*").alias("n_files"))
    scored = in_file.join(holding.where(F.col("n_files") < n_all), word).withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(n_all) / F.col("n_files")), 6))
    best = Window.partitionBy(file).orderBy(F.desc("score"), word)
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(file, "rank", word, "n", "n_files", "score")
