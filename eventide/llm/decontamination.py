"""Finding benchmark passages in documents by SimHash windows the size of each item.

A window as long as a benchmark item gets a 64-bit SimHash of its words. Item
fingerprints are indexed by four blocks of 16 bits: two fingerprints that differ
in at most 11 bits differ in at most two bits of some block, so looking up every
block value that near returns every item within that radius. An item found so is
confirmed by the exact similarity of its five-word shingles and the window's,
either plain or weighted: with weights, a difference in wording that many items
share counts less.

One rewritten stretch can move the fingerprint of a long item beyond the radius.
So the item's parts of 32 words or more have fingerprints too: some part always
keeps at least as many of its words as the item does on average.

Only windows that share a shingle with some item can reach the similarity, so
only those, aligned on that shingle, get a fingerprint. Items under five words
have no such shingle; they are found where just their words stand in a row.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.shingles import shingle_hashes, word_hashes
from eventide.tables import read_table

SHINGLE, SIMILARITY, RADIUS = 5, 0.8, 11
#: Characters of benchmark text broadcast at once; a larger benchmark takes several passes over the documents.
CHARS_PER_PASS = 20_000_000
#: Words that a part of an item has at least.
PART = 32
#: Windows aligned at once while a text is searched.
_ALIGNED = 1_000_000
_GATE_BITS = 22
#: 16-bit values with at most two bits set: what a block may differ by if four blocks differ by ``RADIUS`` bits in all.
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)], np.int64)

_LETTERS = bytes.maketrans(bytes(range(128)), bytes(c if chr(c).isalnum() else 0x20 for c in range(128)))


#: The signs of Chinese and Japanese, or else one character of a script that puts no space between words: Han, kana, Bopomofo,
#: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese and Javanese.
_UNSPACED = re.compile(
    "[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
    "|([\u3005-\u3007\u3021-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f"
    "\U00020000-\U0003ffff\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf])")


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words: in lower case, signs taken as space; where a script has no spaces, each character is a word."""
    lower = (text or "").lower()
    if not lower.isascii():
        lower = _UNSPACED.sub(r" \1 ", lower)
    return word_hashes(lower.encode().translate(_LETTERS).split())


def fingerprint(words: np.ndarray) -> int:
    """The SimHash of some words: each bit is that of most of their hashes."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0) > len(words), bitorder="little").tobytes(), "little")


class ItemIndex:
    """The items of one pass, by shingle and by fingerprint block.

    ``shared`` has the shingles that several texts of the whole benchmark have,
    in ascending order, and ``sharers`` the number of those texts.
    """

    def __init__(self, items: list[tuple[int, str | None]], shared: np.ndarray = np.empty(0, np.uint64), sharers: np.ndarray = np.empty(0, np.int64)):
        self.shared, self.sharers = shared, sharers
        self.ids, self.sizes, self.shingles = [], [], []
        self.short: dict[int, dict[int, list[int]]] = {}
        prints, owners, starts, anchors = [], [], [], []
        for item_id, text in items:
            words = plain_words(text)
            own = shingle_hashes(words, SHINGLE)
            if len(words) < SHINGLE:
                for run in own.tolist():
                    self.short.setdefault(len(words), {}).setdefault(run, []).append(item_id)
                continue
            edges = np.linspace(0, len(words), max(1, len(words) // PART) + 1).astype(int).tolist()
            for lo, hi in {(0, len(words)), *zip(edges, edges[1:])}:
                inside = own[lo:hi]
                anchors.append(np.stack([inside, np.arange(len(inside), dtype=np.uint64), np.full(len(inside), hi - lo, np.uint64)]))
                prints.append(fingerprint(words[lo:hi]))
                owners.append(len(self.ids))
                starts.append(lo)
            self.ids.append(item_id)
            self.sizes.append(len(words))
            self.shingles.append(Counter(own.tolist()))
        # Items with the same wording in the same place ask for the same window, so each such place is kept once.
        places = np.concatenate(anchors, axis=1) if anchors else np.empty((3, 0), np.uint64)
        places = places[:, np.lexsort(places[::-1])]
        places = places[:, np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0))[:places.shape[1]]]
        self.anchors, self.backs, self.lengths = places[0], places[1].astype(np.int64), places[2].astype(np.int64)
        self.gate = np.zeros(1 << _GATE_BITS, bool)
        self.gate[self.anchors >> np.uint64(64 - _GATE_BITS)] = True
        self.prints, self.owners, self.starts = np.array(prints, np.uint64), owners, starts
        self.blocks = []
        for shift in range(0, 64, 16):
            values = (self.prints >> np.uint64(shift) & np.uint64(0xFFFF)).astype(np.int64)
            self.blocks.append((shift, np.argsort(values, kind="stable"), np.searchsorted(np.sort(values), np.arange((1 << 16) + 1))))

    def within_radius(self, value: int) -> np.ndarray:
        """Every fingerprint, by its place in ``prints``, that differs from ``value`` in at most ``RADIUS`` bits."""
        near = []
        for shift, order, first in self.blocks:
            keys = (value >> shift & 0xFFFF) ^ _FLIPS
            near += [order[first[k]:first[k + 1]] for k in keys[first[keys] < first[keys + 1]].tolist()]
        near = np.unique(np.concatenate(near)) if near else np.empty(0, np.int64)
        return near[np.bitwise_count(self.prints[near] ^ np.uint64(value)) <= RADIUS]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """One over the number of benchmark texts that have a shingle; 1 for unknown ones."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, 1 / self.sharers[at], 1.0)

    def similarity(self, item: int, window: Counter) -> float:
        """Common over joint shingles, by number or by weight, whichever is more."""
        own = self.shingles[item]
        joint = own | window
        common, all_of = (np.array([side[s] for s in joint]) for side in (own & window, joint))
        weights = self.weights(np.array(list(joint), np.uint64))
        return max(common.sum() / all_of.sum(), (weights * common).sum() / (weights * all_of).sum())

    def _windows(self, shingles: np.ndarray, n_words: int) -> set[tuple[int, int]]:
        """The spans of words that an item or a part of one would take up, laid over the text by a shingle both have."""
        hits = np.flatnonzero(self.gate[shingles >> np.uint64(64 - _GATE_BITS)])
        first, last = (np.searchsorted(self.anchors, shingles[hits], side) for side in ("left", "right"))
        found = set()
        for some in np.array_split(np.arange(len(hits)), 1 + int((last - first).sum()) // _ALIGNED):
            n = (last - first)[some]
            place = np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = np.maximum(0, np.repeat(hits[some], n) - self.backs[place])
            spans = np.unique(start * (n_words + 1) + np.minimum(n_words, start + self.lengths[place]))
            found.update(zip((spans // (n_words + 1)).tolist(), (spans % (n_words + 1)).tolist()))
        return found

    def items_in(self, text: str | None) -> list[int]:
        """The ids of the items that the text holds, in ascending order."""
        words = plain_words(text)
        found = set()
        for size, runs in self.short.items():
            if len(words) >= size:
                found.update(i for run in runs.keys() & set(shingle_hashes(words, size).tolist()) for i in runs[run])
        if len(words) < SHINGLE or not self.ids:
            return sorted(found)
        shingles = shingle_hashes(words, SHINGLE)
        compared = set()
        for start, end in self._windows(shingles, len(words)):
            for near in self.within_radius(fingerprint(words[start:end])).tolist():
                item = self.owners[near]
                at = max(0, start - self.starts[near])
                if self.ids[item] in found or (item, at) in compared:
                    continue
                compared.add((item, at))
                if self.similarity(item, Counter(shingles[at:at + self.sizes[item] - SHINGLE + 1].tolist())) >= SIMILARITY:
                    found.add(self.ids[item])
        return sorted(found)


_indexes: dict[str, ItemIndex] = {}


def _index_of(key: str, items: list[tuple[int, str | None]], shared: tuple[np.ndarray, np.ndarray]) -> ItemIndex:
    """The index of one pass, built once in each worker and kept for its next tasks."""
    if key not in _indexes:
        _indexes.clear()
        _indexes[key] = ItemIndex(items, *shared)
    return _indexes[key]


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several texts of ``items`` have, in ascending order, and how many texts; equal wording counts once."""
    def run(batches):
        for batch in batches:
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                if len(words) >= SHINGLE:
                    own = np.unique(shingle_hashes(words, SHINGLE)).view(np.int64)
                    whole = np.full(len(own), xxh3_64_intdigest(words.tobytes()), np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(whole)], ["shingle", "wording"])

    pairs = items.select("text").mapInArrow(run, "shingle long, wording long").distinct()
    counts = pairs.groupBy("shingle").count().where("count > 1").toArrow()
    shared = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shared)
    return shared[order], counts.column("count").to_numpy()[order]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per text: doc_id, the benchmark items it holds, and kept, which is true if it holds none.

    ``items`` has item_id and text. Items under five words are found word for
    word only; items without words never, and null and empty texts hold nothing.
    Repeated rows are searched each, and other columns are left out.
    """
    sized = items.select(F.col("item_id").cast("long"), "text").dropna()
    passes = 1 + int(sized.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // CHARS_PER_PASS
    shared = docs.sparkSession.sparkContext.broadcast(shared_shingles(sized))
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.array().cast("array<long>").alias("items"))
    for k in range(passes):
        own = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct()
        index = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def run(batches, index=index, key=uuid4().hex):
            known = _index_of(key, index.value, shared.value)
            for batch in batches:
                found = [known.items_in(t.as_py()) + old for t, old in zip(batch.column("text"), batch.column("items").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(found, pa.list_(pa.int64()))],
                                                 ["doc_id", "text", "items"])

        out = out.mapInArrow(run, "doc_id long, text string, items array<long>")
    return out.select("doc_id", F.array_distinct("items").alias("items"), (F.size("items") == 0).alias("kept"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
