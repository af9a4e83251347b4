"""Near-duplicate groups by MinHash with tensored banding, confirmed on full shingle sets.

A table key needs six agreeing minhashes to be selective, and dozens of keys to
miss nothing. Instead of fresh minhashes for every key, two small collections
of half-keys are made, and each key combines one half from either: 9 + 9 halves
of three minhashes give 81 keys from 54 minhashes instead of 486.

Texts with the same shingle set are one node from the start. Within a table
bucket, nodes are compared with one centre per round, not with each other; what
is linked to the centre needs no more comparing. For nodes of a bucket that the
rounds leave in different groups, a prefix filter on their rarest shingles names
exactly those pairs that can still reach the similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from eventide.llm.components import components, saved
from eventide.llm.shingles import mixed, shingle_hashes, word_hashes
from eventide.tables import read_table

#: Half-keys in each of the two collections, and minhashes in a half-key. At a similarity of 0.8, 0.3 % of pairs share no key.
HALVES, ROWS = 9, 3
#: Rounds in which a bucket's nodes are compared with one centre, before the prefix filter takes what is left.
CENTRE_ROUNDS = 2
_FUNCTIONS = np.random.default_rng(11).integers(0, 2**63, 2 * HALVES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct hashed shingles of a text, A-Z in lower case, words cut at ASCII white space; sorted."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower().split()), size))


def half_keys(shingles: np.ndarray) -> list[int]:
    """Both collections of half-keys: for each, three minhashes combined into one 64-bit value."""
    least = np.full(len(_FUNCTIONS), 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_FUNCTIONS, shingles[k:k + 4096]).min(axis=1))
    rows = mixed(least).reshape(-1, ROWS)
    return mixed((rows * _FUNCTIONS[:ROWS]).sum(axis=1, dtype=np.uint64)).view(np.int64).tolist()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row of (doc_id, text): n_shingles, node (a 128-bit name of the shingle set, null without words) and half-keys."""
    def run(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([half_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "halves"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node binary, halves array<long>")


def table_keys(nodes: DataFrame) -> DataFrame:
    """``key`` and ``node`` for every table key made of two half-keys that other nodes have as well."""
    halves = nodes.select("node", F.posexplode("halves").alias("slot", "half"))
    shared = (halves.groupBy("slot", "half").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
              .where(F.col("lo") < F.col("hi")).select("slot", "half"))
    own = halves.join(shared, ["slot", "half"]).groupBy("node").agg(F.collect_list(F.struct("slot", "half")).alias("own"))

    def of(side: Column) -> Column:
        return F.filter("own", lambda x: (x["slot"] < HALVES) == side)

    first = own.select("node", of(F.lit(False)).alias("second"), F.explode(of(F.lit(True))).alias("x"))
    return first.select("node", "x", F.explode("second").alias("y")).select(F.xxhash64("x", "y").alias("key"), "node")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``percent`` % of their union."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def possible_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes with different ``root`` whose shingle sets can share ``percent`` % of their union.

    With each set sorted from its rarest shingle on, two similar sets share one
    within a short prefix, and after the first they share, enough must be left
    in both. That depends on set size and position alone, so nodes are matched
    by these classes, and only classes that can match are spelled out. No
    similar pair is lost, and a large group of loose copies makes few pairs.
    """
    own = nodes.join(sets, "node").select("node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = own.groupBy("shingle").agg(F.count("*").alias("texts"))
    ranked = own.join(common, "shingle").groupBy("node", "root", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("all"))
    prefix = F.slice("all", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    first = saved(ranked.select("node", "root", "n", F.posexplode(prefix).alias("at", "x")).where(F.col("x.texts") > 1)
                  .select("node", "root", "n", "at", F.col("x.shingle").alias("shingle")), "prefixes")
    classes = first.select("shingle", "root", "n", "at").distinct()
    other = classes.toDF("shingle", "other_root", "other_n", "other_at")
    enough = (100 + percent) * F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at")) >= percent * (F.col("n") + F.col("other_n"))
    matching = classes.join(other, "shingle").where((F.col("root") < F.col("other_root")) & enough)
    left = first.join(matching, ["shingle", "root", "n", "at"]).withColumnRenamed("node", "a")
    right = first.toDF("b", "other_root", "other_n", "other_at", "shingle")
    return left.join(right, ["shingle", "other_root", "other_n", "other_at"]).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: doc_id, n_shingles, component_id and kept.

    Texts are linked if their sets of ``size``-word shingles share ``percent`` %
    of their union. ``component_id`` is the least doc_id that links reach;
    ``kept`` marks the text that has it. Null texts and those without words are
    linked with nothing. Rows that repeat a doc_id are texts of their own.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = saved(signatures(docs, size), "signatures")
    named = signed.where(F.col("node").isNotNull())
    first = named.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = named.join(first.select("node", F.col("first_id").alias("doc_id")), ["node", "doc_id"]).select(
        "node", F.col("doc_id").alias("first_id"), "halves").dropDuplicates(["node"])
    keys = saved(table_keys(nodes), "keys")
    members = saved(keys.join(keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
                              .where(F.col("lo") < F.col("hi")).select("key"), "key"), "members")

    def run(batches):
        for batch in batches:
            found = [shingle_set(t.as_py(), size) for t in batch.column("text")]
            names = pa.array([xxh3_128_digest(s.tobytes()) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([names, pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                                             ["node", "shingles"])

    candidates = nodes.join(members.select("node").distinct(), "node").select(F.col("first_id").alias("doc_id")).distinct()
    sets = saved(docs.join(candidates, "doc_id").mapInArrow(run, "node binary, shingles array<long>").dropDuplicates(["node"]), "sets")

    links = tested = None
    roots = None
    for step in range(CENTRE_ROUNDS + 1):
        if roots is None:
            open_members = members.withColumn("root", F.col("node"))
        else:
            rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            split = rooted.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where(F.col("lo") < F.col("hi"))
            open_members = saved(rooted.join(split.select("key"), "key"), "open")
            if open_members.isEmpty():
                break
        if step < CENTRE_ROUNDS:
            order = F.struct(F.xxhash64("node", F.lit(step)).alias("h"), "node", "root")
            centres = open_members.groupBy("key").agg(F.min(order).alias("c"))
            pairs = open_members.join(centres, "key").where(F.col("root") != F.col("c.root")).select(
                F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b"))
        else:
            pairs = possible_pairs(open_members.select("node", "root").distinct(), sets, percent)
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = saved(pairs, "pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        new = saved(confirmed(pairs, sets, percent), "confirmed")
        links = new if links is None else links.unionByName(new)
        if step == 0 or not new.isEmpty():
            roots = saved(components(links), "roots")

    ids = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = ids.join(roots.select("root").distinct(), "root").groupBy("root").agg(F.min("first_id").alias("least_id"))
    of_node = ids.join(least, "root", "left").select("node", F.coalesce("least_id", "first_id").alias("component_id"))
    grouped = signed.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % in common."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), size=3, percent=85)
