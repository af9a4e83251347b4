"""Exact, fast encoding with a tokenizer file inside Spark's Python workers.

Text repeats its words, and a byte-pair tokenizer never merges across the
places where it first cuts a text. So the texts of a batch are cut at white
space, each distinct chunk is encoded once, and a document's ids are gathered
from those of its chunks with array operations. The result equals the
library's own encoding of the whole text. Plain chunks are merged by
``tiktoken``, which works on the same vocabulary several times faster. Wherever
equality is not certain (rare white space, added tokens, letters beyond
Latin-1), the chunk or the text goes to the ``tokenizers`` library as it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text encoded at once; bounds a worker's memory to some 250 MB beside its longest text.
BATCH_BYTES = 20_000_000

#: Characters whose letters, digits and case are the same in every Unicode version.
_NOT_PLAIN = re.compile(r"[^ -~\t\n\rÀ-ÖØ-öø-ÿ]")
_ODD_SPACE = re.compile(r"[^\S \t\n\r\f\v]")
_RUN_AFTER_SPACE = re.compile(r" (?:\s|$)")

#: The first cuts of the two supported kinds of tokenizer; the second line has the first kind's for plain characters.
_WORD_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD_CUTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+|\n")
_SPACED_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Stands for the end of a word inside the merge table; plain text has no such character.
_END = "\0"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _merger(spec: dict, by_word: bool):
    """A ``tiktoken`` encoding with the vocabulary of a tokenizer file, ids as merge order."""
    from tiktoken import Encoding
    from tokenizers.pre_tokenizers import ByteLevel

    as_shown = ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {as_shown.pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    for lead in range(0xC2, 0xF5):  # the bytes that only occur inside longer characters
        for c in (bytes([lead, 0x80 + k, *[0xA0 if lead in (0xE0, 0xF0) else 0x80] * 2][:2 + (lead > 0xDF) + (lead > 0xEF)])
                  for k in range(64)):
            try:
                shown = as_shown.pre_tokenize_str(c.decode())[0][0]
            except UnicodeDecodeError:
                continue
            byte_of.update(zip(shown, c))
    added = {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token in added:
            continue
        ended = by_word and token.endswith("</w>")
        known = [byte_of.get(c) for c in (token[:-4] if ended else token)]
        if None not in known:
            ranks[bytes(known) + _END.encode() * ended] = rank
    return Encoding("merges", pat_str=rf"[^{_END}]+{_END}" if by_word else _SPACED_CUTS, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of whole texts, without added start or end tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        normal = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        first = spec["pre_tokenizer"]
        self.by_word = normal == ["NFC", "Replace", "Lowercase"] and json.dumps(_WORD_CUTS) in json.dumps(first)
        self.by_space = (spec["normalizer"] is None and first["type"] == "ByteLevel" and first["use_regex"]
                         and not first["add_prefix_space"])
        self.added = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.vocabulary = spec["model"]["vocab"]
        if self.by_word or self.by_space:
            self.merger = _merger(spec, self.by_word)
            starts = np.zeros(max(self.vocabulary.values()) + 1, bool)
            starts[[i for t, i in self.vocabulary.items() if (t == "Ċ</w>" if self.by_word else t[0] == "Ġ")]] = True
            self.marks_chunk = starts

    def by_library(self, text: str) -> array:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode(pa.array([text], pa.string()))[0]

    def _plain_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of distinct chunks in a row, and how many each has; None if some chunk isn't plain.

        They are encoded as one text in which marked tokens tell them apart.
        """
        offsets = pa.array([0, len(chunks)], pa.int32())
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, chunks), "\n" if self.by_word else " ")[0].as_py()
        if _NOT_PLAIN.search(text) or self.added.search(text):
            return None
        if self.by_word:
            text = _END.join((*_PLAIN_WORD_CUTS.findall(text.lower()), "\n", ""))
        ids = self.merger.encode_ordinary(text if self.by_word else " " + text)
        ids = np.fromiter(ids, np.uint32, len(ids))
        marks = np.flatnonzero(self.marks_chunk[ids])
        if self.by_word:
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        return ids, np.diff(marks, append=len(ids))

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct chunks in a row, and how many each has."""
        if not len(chunks):
            return _joined([])
        if plain := self._plain_chunks(chunks):
            return plain
        lead = "" if self.by_word else " "
        texts = chunks.to_pylist()
        odd = np.array([bool(_NOT_PLAIN.search(c) or self.added.search(c)) for c in texts])
        extra = _joined([self.by_library(lead + texts[i]) for i in np.flatnonzero(odd)])
        usual = self._plain_chunks(chunks.filter(pa.array(~odd))) if not odd.all() else _joined([])
        order = np.argsort(np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)]))
        ids, sizes = (np.concatenate(x) for x in zip(usual, extra))
        return _gather(ids, sizes, order), sizes[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not (self.by_word or self.by_space):
            return _joined([self.by_library(t) for t in texts.to_pylist()])
        whole: dict[int, array] = {}
        if self.by_word:
            parts = pc.ascii_split_whitespace(texts)
        else:
            for i, t in enumerate(texts.to_pylist()):
                if _RUN_AFTER_SPACE.search(t) or _ODD_SPACE.search(t) or self.added.search(t):
                    plain = not (_NOT_PLAIN.search(t) or self.added.search(t))
                    whole[i] = array("I", self.merger.encode_ordinary(t)) if plain else self.by_library(t)
            if whole:
                texts = pc.if_else(pa.array(np.isin(np.arange(len(texts)), list(whole))), "", texts)
            parts = pc.split_pattern(texts, " ")  # an empty chunk can only be a text's first
        offsets = parts.offsets.to_numpy().astype(np.int64)
        flat = parts.flatten()
        coded = (flat if self.by_word else pc.if_else(pc.equal(flat, ""), ".", flat)).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        ids, sizes = self._chunks(coded.dictionary)
        if self.by_space and len(texts):  # a text's first chunk has no space before it
            heads = [whole[i] if i in whole else array("I", self._head(parts[i][0].as_py())) for i in range(len(texts))]
            codes[offsets[:-1]] = len(sizes) + np.arange(len(texts))
            more, lengths = _joined(heads)
            ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, lengths])
        counts = np.concatenate([[0], np.cumsum(sizes[codes])])
        return _gather(ids, sizes, codes), np.diff(counts[offsets])

    def _head(self, chunk: str) -> list[int] | array:
        return self.by_library(chunk) if _NOT_PLAIN.search(chunk) else self.merger.encode_ordinary(chunk)


def _joined(parts: list) -> tuple[np.ndarray, np.ndarray]:
    flat = np.concatenate([np.empty(0, np.uint32), *(np.asarray(x, np.uint32) for x in parts)]).astype(np.uint32)
    return flat, np.array([len(x) for x in parts], np.int64)


def _gather(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that ``codes`` name, in a row; ``sizes`` has the length of each stretch."""
    starts, lengths = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    before = np.cumsum(lengths) - lengths
    at = np.repeat((starts - before).astype(np.int32), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return flat[at]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; loaded once, kept between tasks."""
    return Encoder(path)


def by_bytes(batch: pa.RecordBatch, text: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with some ``most`` bytes of text each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each text: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
