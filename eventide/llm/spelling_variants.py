"""Spelling variants: words one edit apart, found in dense tiles of words that agree but for one piece.

If one inserted, deleted or replaced letter tells two words apart, their common
prefix and common suffix together reach the longer length minus one. Cut into
pieces, such words differ in one piece only, so they meet in a tile: the words
that agree on every other piece. A tile's words are rows of a matrix of code
points, padded to one width, and all its pairs are tested at once. Pieces have
two letters in words of up to 16, which bounds a tile by the alphabet, not by
the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import saved

#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
#: Pieces of a word at most, and pairs of words tested at once.
PIECES, PAIRS_AT_ONCE = 8, 200_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 0x20 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters from A to ÿ in a text, A-Z in lower case, as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, text: str = "text") -> DataFrame:
    """``word`` and ``n``: the runs of at least ``shortest`` letters that occur ``least`` times or more in all texts."""
    def run(batches):
        seen = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                seen.update([w for w in letter_runs(value.as_py()) if len(w) >= shortest])
                if len(seen) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def tiles(words: DataFrame) -> DataFrame:
    """Each word once for every tile that it is in: ``tile``, the ``shorter`` length of the pairs sought there, the open ``piece``."""
    lengths = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")).where("shorter > 0")
    pieces = F.least(F.ceil(F.col("shorter") / 2), F.lit(PIECES)).cast("int")
    cut = lengths.select("*", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    before = F.floor(F.col("piece") * F.col("shorter") / F.col("pieces")).cast("int")
    after = F.col("shorter") - F.floor((F.col("piece") + 1) * F.col("shorter") / F.col("pieces")).cast("int")
    tile = F.xxhash64("shorter", "piece", F.substring("word", F.lit(1), before), F.substring("word", F.length("word") - after + 1, after))
    return cut.select(tile.alias("tile"), "shorter", "piece", "word", "n")


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For two matrices of padded code points, how many leading columns of each row agree."""
    same = a == b
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def single_edits(words: np.ndarray, tile: np.ndarray, shorter: np.ndarray, piece: np.ndarray):
    """Yields index arrays (i, j) of the words in the same tile that one edit tells apart.

    Rows are sorted by tile. A pair that meets in several tiles is given only in
    that of the piece where the common prefix ends.
    """
    width = max(1, words.dtype.itemsize // 4)
    forward = words.view(np.uint32).reshape(-1, width)
    size = np.char.str_len(words)
    backward = np.take_along_axis(forward, np.maximum(size[:, None] - 1 - np.arange(width), 0), axis=1)
    backward[np.arange(width) >= size[:, None]] = 0
    ends = np.searchsorted(tile, tile, "right")
    partners = ends - np.arange(len(tile)) - 1
    upto = np.cumsum(partners)
    first = 0
    while first < len(tile):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - partners[first] + PAIRS_AT_ONCE, "right")))
        i = np.repeat(np.arange(first, last), partners[first:last])
        j = i + 1 + np.arange(len(i)) - np.repeat(upto[first:last] - partners[first:last] - (upto[first] - partners[first]), partners[first:last])
        low = np.minimum(size[i], size[j])
        asked = (low == shorter[i]) & (shorter[i] == shorter[j]) & (piece[i] == piece[j])
        i, j, low = i[asked], j[asked], low[asked]
        prefix = common_lengths(forward[i], forward[j])
        pieces = np.minimum(-(-low // 2), PIECES)
        here = np.minimum(((prefix + 1) * pieces - 1) // low, pieces - 1) == piece[i]
        i, j, prefix = i[here], j[here], prefix[here]
        near = prefix + common_lengths(backward[i], backward[j]) >= np.maximum(size[i], size[j]) - 1
        yield i[near], j[near]
        first = last


def _nearest(rows: pa.Table):
    """Per word of some whole tiles that has near words there: their number, and the most frequent one."""
    columns = [rows.column(c).to_numpy() for c in ("tile", "shorter", "piece", "n")]
    texts = rows.column("word").to_numpy()
    scale = np.frexp(columns[1])[1]
    for s in np.unique(scale):  # words of like length together, so that padding at most doubles them
        tile, shorter, piece, n = (c[scale == s] for c in columns)
        words = texts[scale == s].astype("U")
        order = np.lexsort((words, -n))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        count, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
        for i, j in single_edits(words, tile, shorter, piece):
            for a, b in ((i, j), (j, i)):
                count += np.bincount(a, minlength=len(count))
                np.minimum.at(best, a, rank[b])
        found = np.flatnonzero(count)
        form = order[best[found]]
        yield pa.RecordBatch.from_arrays([pa.array(words[found].tolist(), pa.string()), pa.array(count[found]),
                                          pa.array(words[form].tolist(), pa.string()), pa.array(n[form])],
                                         ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: ``n_near``, and the most frequent of them (ties: the least) as ``form`` with ``form_n``."""
    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            tile = rows.column("tile").to_numpy()
            whole = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            held = rows.slice(whole)
            if whole:
                yield from _nearest(rows.slice(0, whole))
        if held is not None and held.num_rows:
            yield from _nearest(held)

    dealt = tiles(words).repartition("tile").sortWithinPartitions("tile")
    found = dealt.mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Each step doubles the distance covered."""
    links = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root")
        if moved.isEmpty():
            return links
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of (word, n): its near words counted, the usual form it is a variant of, and the root of its group.

    Near words differ by exactly one inserted, deleted or replaced letter. The
    form is the near word that occurs most, if that is ``ratio`` times as often
    or more; null otherwise. Words are distinct; null and empty ones have no
    near words. An empty table gives no rows, and other columns are left out.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")), "words")
    usual = F.col("form_n") >= ratio * F.col("n")
    near = words.join(near_words(words.where(F.length("word") > 0)), "word", "left")
    judged = saved(near.select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(usual, F.col("form_n")).alias("form_n")), "judged")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
