"""Ranked lexical search with geometric blocks in every term's posting list.

A document scores the sum, over a query's terms, of the term's weight times the
impact it has in that document. Each posting list is cut into blocks of similar
documents, and a block's summary has the greatest impact of every coordinate
among them. Weights times summary bound what any document of the block can
score, so a block is skipped exactly if that bound stays below the query's
tenth-best score so far. Lists of common terms are left out altogether while
those terms together cannot reach that score.

Documents are searched where they lie: each task indexes its own, a segment at a
time, keeps the best per query, and only those are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.tables import read_table

#: Characters of query text searched at once; more queries take several passes over the documents.
CHARS_PER_PASS = 2_000_000
#: Numbers in a segment's table of impacts, and documents at most in a segment.
CELLS, SEGMENT = 16_000_000, 4_096
#: Documents of a segment that are scored first and around which the others are clustered.
PIVOTS = 64

_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_TERMS).split()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, n_terms in all, and of the ``known`` terms in it their numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        numbers = shared.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                own, times = np.unique(np.array([k for w in words if (k := numbers.get(w)) is not None], np.int32), return_counts=True)
                lengths.append(len(words))
                found.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(np.array(lengths, np.int64) > 0))

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class Segment:
    """Some documents with their impacts, and the blocks of those posting lists that queries ask for."""

    def __init__(self, impacts: np.ndarray, companions: dict[int, np.ndarray]):
        self.impacts, self.companions = impacts, companions
        self.pivots = np.unique(np.linspace(0, len(impacts) - 1, PIVOTS).astype(int))
        centres = impacts[self.pivots] / np.maximum(1, np.linalg.norm(impacts[self.pivots], axis=1, keepdims=True))
        self.cluster = (impacts @ centres.T).argmax(axis=1)
        self.frequency, self.ceiling = np.count_nonzero(impacts, axis=0), impacts.max(axis=0)
        self.blocks: dict[int, tuple] = {}

    def block_list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by cluster, where each block starts, and the blocks' summaries over the term's companions."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.impacts[:, term])
            docs = docs[np.argsort(self.cluster[docs], kind="stable")]
            starts = np.flatnonzero(np.diff(self.cluster[docs], prepend=-1))
            summaries = np.maximum.reduceat(self.impacts[np.ix_(docs, self.companions[term])], starts, axis=0)
            self.blocks[term] = docs, starts, summaries
        return self.blocks[term]

    def candidates(self, query: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """The documents in blocks whose bound reaches ``least``; no other can score as much."""
        common_first = np.argsort(-self.frequency[query], kind="stable")
        reach = np.cumsum((self.ceiling[query].astype(np.int64) * weights)[common_first])
        found = [np.empty(0, np.int64)]
        for term in query[common_first[reach >= least]]:
            if self.frequency[term]:
                docs, starts, summaries = self.block_list(int(term))
                bounds = summaries[:, np.searchsorted(self.companions[int(term)], query)].astype(np.int64) @ weights
                found.append(docs[np.repeat(bounds >= least, np.diff(starts, append=len(docs)))])
        return np.unique(np.concatenate(found))

    def scores(self, docs: np.ndarray, query: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self.impacts[np.ix_(docs, query)].astype(np.int64) @ weights


def search(batches, queries: list[tuple[np.ndarray, np.ndarray]], n_known: int, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a task's batches for each query, as (query, doc_id, score)."""
    companions: dict[int, np.ndarray] = {}
    for query, _ in queries:
        for term in query.tolist():
            companions[term] = np.union1d(companions.get(term, query), query)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * len(queries)
    for batch in batches:
        for at in range(0, batch.num_rows, size := max(PIVOTS, min(SEGMENT, CELLS // max(1, n_known)))):
            part = batch.slice(at, size)
            found, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
            rows = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
            length = 100 - 90 + 90 * part.column("n_terms").to_numpy() * n_docs // n_terms
            impacts = np.zeros((part.num_rows, n_known), np.float32)  # whole numbers below 2**24 are exact
            impacts[rows, found.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
            segment = Segment(impacts, companions)
            unnamed = part.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            ids = part.column("doc_id").fill_null(0).to_numpy()
            for q, (query, weights) in enumerate(queries):
                def add(docs):
                    scores = segment.scores(docs, query, weights)
                    old, docs = best[q], docs[scores > 0]
                    joint = [np.concatenate(x) for x in zip(old, (scores[scores > 0], ids[docs], unnamed[docs]))]
                    first = np.lexsort((joint[1], joint[2], -joint[0]))[:k]
                    best[q] = tuple(x[first] for x in joint)

                add(segment.pivots)
                least = int(best[q][0][-1]) if len(best[q][0]) == k else 1
                add(np.setdiff1d(segment.candidates(query, weights, least), segment.pivots))
    sizes = [len(b[0]) for b in best]
    if sum(sizes):
        scores, ids, unnamed = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=unnamed), pa.array(scores)],
                                         ["query", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    Scores follow BM25 in whole numbers: a rare term weighs more, repeats count
    less and less, and long documents are held back. Equal scores rank by
    ascending doc_id, null ids last. Null texts and those without terms find
    nothing and are never found. Repeated documents rank each; repeated items
    count once, and items that share an id but not the text are ranked each.
    Empty tables give no rows, and other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    passes = 1 + int(items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // CHARS_PER_PASS
    out = None
    for p in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).collect()
        queries = [sorted(set(terms(r.text))) for r in own]
        known = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
        counted = saved(term_counts(docs, known), "terms")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
        frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in frequency.items()}
        asked = [np.array([known[t] for t in q if known[t] in weight], np.int64) for q in queries]
        shared = spark.sparkContext.broadcast([(q, np.array([weight[t] for t in q.tolist()], np.int64)) for q in asked])

        def run(batches, shared=shared, n_known=len(known), n_docs=n_docs, n_terms=n_terms):
            return search(batches, shared.value, n_known, n_docs, n_terms, k)

        found = counted.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts").mapInArrow(run, "query long, doc_id long, score long")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], "query long, item_id long")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        # Tasks of a share are merged first, so that no task ever gets the results of all others.
        for share in ([F.pmod(F.spark_partition_id(), F.lit(64))], []):
            found = found.select("query", "doc_id", "score", *[s.alias("share") for s in share])
            ranked = Window.partitionBy("query", *["share"] * len(share)).orderBy(*order)
            found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        ranks = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # as few as the queries of a pass
        out = ranks if out is None else out.unionByName(ranks)
    return out


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
