"""Token-id files in patched frame-of-reference blocks, written and read by Spark.

A token file is a Parquet file whose rows are segments of about a million ids,
so Spark's writers commit them on any store and a lost task is simply run
again. A segment's image holds blocks of 256 ids. Of each block the minimum is
subtracted, the rest is packed at the width that 90 % of its ids need, and the
few larger ones stand in an exception list. An index has the byte at which each
block starts, so ``ids_between`` unpacks only the blocks it needs.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tokenizing import by_bytes, encoder, id_bytes, tokenizer_path, with_end
from eventide.session import new_scratch_path
from eventide.tables import read_table

BLOCK = 256
#: The share of a block's ids that its packed width must hold.
PERCENTILE = 90
SEGMENT_IDS = 1_000_000
_HEADER = struct.Struct("<4sIII")
_MAGIC = b"PFR1"
_FILE_SCHEMA = "shard int, base long, n_tokens long, doc_ids array<long>, sizes array<long>, image binary"
_DOC_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """A segment's image: header, minimum, width, exception count and start of each block, packed ids, exceptions."""
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    rows = np.pad(ids, (0, blocks * BLOCK - len(ids)), "edge" if len(ids) else "constant").reshape(blocks, BLOCK)
    low = rows.min(axis=1, initial=2**32 - 1)
    rest = rows - low[:, None]
    at = (BLOCK - 1) * PERCENTILE // 100
    width = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(float))[1].astype(np.uint8)
    over = rest >= np.left_shift(np.uint64(1), width.astype(np.uint64))[:, None]
    starts = (np.cumsum(width, dtype=np.uint32) - width) * np.uint32(BLOCK // 8)
    packed = np.empty(int(width.sum(dtype=np.int64)) * BLOCK // 8, np.uint8)
    for w in np.unique(width[width > 0]):
        own = width == w
        bits = np.unpackbits(rest[own].astype(">u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2)[:, :, 32 - w:]
        packed[starts[own][:, None] + np.arange(BLOCK // 8 * int(w))] = np.packbits(bits.reshape(len(bits), -1), axis=1)
    places = np.nonzero(over)[1].astype(np.uint8)
    parts = (low.astype("<u4"), width, over.sum(axis=1).astype("<u2"), starts.astype("<u4"), packed, places,
             rest[over].astype("<u4"))
    return _HEADER.pack(_MAGIC, len(ids), blocks, len(packed)) + b"".join(x.tobytes() for x in parts)


def ids_between(image: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids at places ``first`` to ``last`` (left out) of an image; only their blocks are unpacked."""
    magic, n, blocks, n_packed = _HEADER.unpack_from(image)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, np.uint32)
    at = _HEADER.size

    def column(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(image, kind, count, at)
        at += found.nbytes
        return found

    low, width, patched, starts = (column(k, blocks) for k in ("<u4", "u1", "<u2", "<u4"))
    packed = column("u1", n_packed)
    places, values = column("u1", int(patched.sum())), column("<u4", int(patched.sum()))
    a, b = first // BLOCK, -(-last // BLOCK)
    rest = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b][width[a:b] > 0]):
        own = width[a:b] == w
        raw = packed[starts[a:b][own][:, None] + np.arange(BLOCK // 8 * int(w))]
        bits = np.zeros((len(raw), BLOCK, 32), np.uint8)
        bits[:, :, 32 - w:] = np.unpackbits(raw, axis=1).reshape(len(raw), BLOCK, w)
        rest[own] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    before = np.concatenate([[0], np.cumsum(patched, dtype=np.int64)])
    mine = slice(before[a], before[b])
    rest[np.repeat(np.arange(b - a), patched[a:b]), places[mine]] = values[mine]
    return (rest + low[a:b, None]).reshape(-1)[first - a * BLOCK: last - a * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and write all ids in ascending ``doc_id`` order under ``path``.

    Null and empty texts give the end id alone. Rows that share a doc_id stay
    separate documents, in the order of their texts, and those without one come first. Other columns are left out.
    """

    def run(batches):
        shard, base = TaskContext.get().partitionId(), 0
        docs_in, sizes_in, ids_in = [], [], []

        def segment():
            nonlocal base
            sizes, ids = np.concatenate(sizes_in), np.concatenate(ids_in)
            row = [shard], [base], [len(ids)], [pa.concat_arrays(docs_in).to_pylist()], [sizes], [pack_ids(ids)]
            base += len(ids)
            docs_in.clear(), sizes_in.clear(), ids_in.clear()
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)],
                                              ["shard", "base", "n_tokens", "doc_ids", "sizes", "image"])

        for batch in batches:
            for part in by_bytes(batch, "text"):
                ids, sizes = with_end(*encoder(tokenizer).encode(part.column("text")), end_id)
                names, ends = part.column("doc_id"), np.cumsum(sizes)
                a = 0
                while a < len(sizes):  # whole documents; a long one makes a long segment
                    room = SEGMENT_IDS - sum(map(len, ids_in))
                    done = ends[a - 1] if a else 0
                    b = min(len(sizes), int(np.searchsorted(ends, done + room)) + 1)
                    docs_in.append(names[a:b]), sizes_in.append(sizes[a:b]), ids_in.append(ids[done:ends[b - 1]])
                    a = b
                    if sum(map(len, ids_in)) >= SEGMENT_IDS:
                        yield segment()
        if ids_in:
            yield segment()

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, _FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and its ids in ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit ids. The starts of the
    shards are summed over one row for each task that wrote, whatever the
    number of documents.
    """
    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                starts = row["start"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes),
                     id_bytes(ids_between(row["image"]), sizes)], ["doc_id", "start", "n_tokens", "tokens"])

    placed = files.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("base")).alias("start"), "doc_ids", "sizes", "image")
    return placed.mapInArrow(run, _DOC_SCHEMA)


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' ids to token files and read them back: where each starts, its length and checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
