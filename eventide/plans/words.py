"""Jobs over lines of text: tokens, word counts, running counts and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import text
from eventide.sources import files
from eventide.tables import read_table


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per single-space token of every line, with its position."""
    return text.tokenize(text_lines(spark, base_dir))


TOKENS_SQL = r"""
WITH t AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines)
SELECT line_id, u.i::INTEGER AS position, toks[u.i] AS token FROM t, unnest(range(1, len(toks) + 1)) u(i)
"""

TOKENIZE_LINES_SQL = TOKENS_SQL


def word_counts_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over every line of every text file in ``folder``."""
    lines = files.scan_text_folder(spark, folder)
    return text.word_count(text.tokenize(lines, "value", ("file", "line_no"), "word"))


WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token"


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over the text lines table."""
    return text.word_count(text.tokenize(text_lines(spark, base_dir), token="word"))


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words, ties broken by the word."""
    return text.top_words(word_counts(spark, base_dir), k)


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM ({WORD_COUNT_SQL})
ORDER BY n DESC, word LIMIT 20
"""


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every token in (line, position) order, the count of its word so far."""
    return text.running_word_count(text.tokenize(text_lines(spark, base_dir), token="word"))


STREAMING_WORD_COUNT_SQL = f"""
SELECT line_id, position, token AS word,
  count(*) OVER (PARTITION BY token ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS n FROM ({TOKENS_SQL})
"""


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that characterise each landing file best."""
    lines = text_lines(spark, base_dir)
    return text.keywords(text.tokenize(lines, ids=("file",), token="word"), lines.agg(F.count_distinct("file")).first()[0])


FILE_KEYWORDS_SQL = f"""
WITH t AS (SELECT l.file, t.token AS word, count(*) AS n FROM ({TOKENS_SQL}) t JOIN text_lines l USING (line_id) WHERE token <> '' GROUP BY ALL),
w AS (SELECT word, count(*) AS n_files FROM t GROUP BY word),
s AS (SELECT file, word, n, n_files, round(n * ln((SELECT count(DISTINCT file) FROM text_lines) / n_files), 6) AS score
  FROM t JOIN w USING (word) WHERE n_files < (SELECT count(DISTINCT file) FROM text_lines)),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank FROM s)
SELECT file, rank::INTEGER AS rank, word, n, n_files, score FROM r WHERE rank <= 10
"""
