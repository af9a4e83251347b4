"""Token counts of whole texts with a two-tier lookup.

The first tier is a compact table of the corpus's most frequent words and how
many tokens each has; it is broadcast. Finding these words takes one more read
of the texts and a shuffle of each batch's most frequent words. The second is each worker's own cache of
rarer words, encoded when first met. Both only save work: a count is that of
the tokenizer library for the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tokenizing import by_bytes, encoder, tokenizer_path
from eventide.tables import read_table

#: Entries of the broadcast table, some 2 MB.
FREQUENT_WORDS = 50_000
#: Rarer words that a worker remembers before it starts afresh, some 150 MB.
CACHED_WORDS = 1_000_000

_rare: dict[str, dict[str, int]] = {}


def frequent_words(docs: DataFrame, text: str = "text", most: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent white-space separated words of all texts, counted where the texts lie.

    Every task counts its own texts and hands on its top words only, so no word
    is shuffled for each time it occurs.
    """

    def run(batches):
        for batch in batches:
            for part in by_bytes(batch, "text"):
                words = pc.ascii_split_whitespace(part.column("text")).flatten()
                counts = pa.RecordBatch.from_struct_array(pc.value_counts(words)).rename_columns(["word", "n"])
                yield counts.take(pc.select_k_unstable(counts, most, sort_keys=[("n", "descending")]))

    found = docs.select(F.col(text).alias("text")).dropna().mapInArrow(run, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.select("word").collect() if r.word]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens of the whole text and whether that is over ``limit``.

    Null and empty texts have no bytes and no tokens. Repeated rows each keep
    their own result; other columns are left out. The tokenizer must drop white
    space, so that words are encoded on their own.
    """
    own = encoder(tokenizer)
    if not own.by_word:
        raise ValueError("this tokenizer does not encode words on their own")
    words = frequent_words(docs, text)
    lengths = own.encode(pa.array(words, pa.string()))[1].tolist()
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(words, lengths)))

    def word_lengths(words: pa.Array) -> np.ndarray:
        """Tokens of each distinct word: from the frequent table, the worker's cache, or the tokenizer."""
        rare = _rare.setdefault(tokenizer, {})
        if len(rare) > CACHED_WORDS:
            rare.clear()
        texts, common = words.to_pylist(), frequent.value
        known = [common.get(w) or rare.get(w) for w in texts]
        missing = [i for i, n in enumerate(known) if n is None]
        found = encoder(tokenizer).encode(pa.array([texts[i] for i in missing], pa.string()))[1].tolist()
        for i, n in zip(missing, found):
            known[i] = rare[texts[i]] = n
        return np.array(known, np.int64)

    def run(batches):
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                split = pc.ascii_split_whitespace(texts)
                coded = split.flatten().dictionary_encode()
                sums = np.concatenate([[0], np.cumsum(word_lengths(coded.dictionary)[coded.indices.to_numpy()])])
                offsets = split.offsets.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(sums[offsets - offsets[0]]))],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 2,048."""
    return count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir), limit=2048)
