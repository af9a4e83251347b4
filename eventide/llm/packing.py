"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a partition form one run of tokens, in their order. The run is
cut into windows of at most ``size`` tokens. A window may end where a document
or a sentence ends, or, at a higher price, every 64 tokens inside a sentence.
The cuts chosen have the least sum of padding and truncation penalties: with
f(j) the least cost up to cut j, f(j) = min f(i) + size - (p(j) - p(i)) +
penalty(j) over the cuts i within reach. A monotone queue keeps the minimum of
f(i) + p(i), so a run takes time in proportion to its cuts.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tokenizing import by_bytes, encoder, id_bytes, tokenizer_path, with_end
from eventide.tables import read_table

#: What a cut costs, in tokens of padding: between sentences of a document, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 2, 8
#: Inside a sentence, a cut may stand at every so many tokens of the run.
WORD_CUT_EVERY = 64
#: Tokens solved at once; the last, unfinished window goes on into the next run.
RUN_TOKENS = 2_000_000

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def best_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """Indexes into ``places`` where windows end, for the least padding plus penalties.

    ``places`` rises from 0 in steps of at most ``size``; ``penalties`` has the
    price of a cut at each place.
    """
    cost, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, 0)])  # (f(i) + p(i), p(i), i), least first
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - size:
            queue.popleft()
        least, _, back[j] = queue[0]
        key = least + size + penalties[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
        cost[j] = key - place
    ends, j = [], len(places) - 1
    while j:
        ends.append(j)
        j = back[j]
    return ends[::-1]


def windows(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, size: int) -> np.ndarray:
    """Where the windows of a run of ids begin and end: rising places from 0 to its length."""
    penalty = np.full(len(ids) + 1, -1, np.int8)
    penalty[:: min(size, WORD_CUT_EVERY)] = WORD_CUT
    penalty[1:][sentence_end[ids]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    ends = best_cuts(places.tolist(), penalty[places].tolist(), size)
    return np.concatenate([[0], places[ends]])


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` tokens.

    A document is its text's ids and ``end_id``; null and empty texts have the
    end id alone. ``start`` is the piece's place in its document, ``offset`` in
    its sequence; ``tokens`` has its ids as little-endian unsigned 32-bit
    integers. Sequences keep the order in which the partitions hold the
    documents. Repeated rows are packed each, and rows without a doc_id keep null;
    other columns are left out.
    """

    def run(batches):
        own = encoder(tokenizer)
        ends_in = [i for t, i in own.vocabulary.items() if t[-1] in ".!?Ċ"]
        sentence_end = np.zeros(max(*own.tokenizer.get_vocab().values(), end_id) + 1, bool)
        sentence_end[ends_in] = True
        next_id = TaskContext.get().partitionId() << 33
        # What waits: ids, and of each document its name, whole size and how much has gone out before.
        ids, sizes, gone = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        names = pa.array([], pa.int64())  # stays in Arrow, where null is a name like others

        def flush(last: bool):
            nonlocal ids, names, sizes, gone, next_id
            doc_ends = np.cumsum(sizes - gone)
            cuts = windows(ids, doc_ends, sentence_end, size)
            if not last:
                cuts = cuts[:-1]
            edges = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            a, lengths = edges[:-1], np.diff(edges)
            doc, window = np.searchsorted(doc_ends, a, "right"), np.searchsorted(cuts, a, "right") - 1
            start = a - (doc_ends - sizes)[doc]
            out = pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc)), pa.array(start), pa.array(lengths), pa.array(sizes[doc]), pa.array(next_id + window),
                 pa.array(a - cuts[window]), id_bytes(ids[:cuts[-1]], lengths)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            next_id += len(cuts) - 1
            rest = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            gone = np.maximum(gone, cuts[-1] - (doc_ends - sizes))[rest:]
            ids, names, sizes = ids[cuts[-1]:], names.slice(rest), sizes[rest:]
            return out

        for batch in batches:
            for part in by_bytes(batch, "text"):
                more, counts = with_end(*own.encode(part.column("text")), end_id)
                ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, counts])
                names = pa.concat_arrays([names, part.column("doc_id")])
                gone = np.concatenate([gone, np.zeros(len(counts), np.int64)])
                if len(ids) >= RUN_TOKENS:
                    yield flush(last=False)
        if len(ids):
            yield flush(last=True)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: every piece with its place and checksum."""
    pieces = pack(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
