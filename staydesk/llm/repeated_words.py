"""Repeated passages of words: every window of 20 words that occurs earlier is removed.

Hashing all windows would move a row per word. Instead, positions are anchors where their
number modulo ``PERIOD`` lies in a difference cover: for any two positions there is
a shift below PERIOD that takes both onto anchors. Two equal windows of 20 words
therefore share an aligned anchor, and the 8 words from it on lie inside both windows.

1. Anchors (4 of every 13 positions) are hashed, and each slice of the corpus asks which of
   them occur elsewhere. Most don't and are done with.
2. The rest extend to the windows around them. Only these are hashed whole, and each slice asks which
   of them occur in an earlier slice.
3. Every occurrence but the first is removed; words under several windows count once.

Windows are compared by a 64-bit hash and, independently, the bin that it falls into.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staydesk.llm.slices import ASK, PASS, answer, doc_rows, in_slices, pack, unpack
from staydesk.llm.words import Words, text_slices, windows, words_of

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every remainder modulo 13 is a difference of two of these
ANCHOR = WINDOW - PERIOD + 1
_SECOND_BASE = 0xC2B2AE3D27D4EB4F


def _texts(docs: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, Words]]:
    for part in doc_rows(docs):
        for row, data, offsets in text_slices(part.column("text")):
            yield part.slice(row, len(offsets) - 1), data, offsets, words_of(data, offsets)


@dataclass
class _Slice:
    """The words of a whole slice: their hashes, and each word's place in and distance to the end of its text."""

    hashes: np.ndarray
    place: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> _Slice:
        parts = [(w.hashes, w.counts) for _, _, _, w in _texts(docs)]
        hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([c for _, c in parts]) if parts else np.zeros(0, np.int64)
        first = np.repeat(np.cumsum(counts) - counts, counts)
        place = np.arange(len(hashes)) - first
        return cls(hashes, place, np.repeat(counts, counts) - place)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, windows(self.hashes, ANCHOR)[at] if len(at) else np.zeros(0, np.uint64)

    def window_keys(self, at: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return windows(self.hashes, WINDOW)[at], _bins(windows(self.hashes, WINDOW, _SECOND_BASE)[at], n_bins)


def _bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(n_bins)).astype(np.int64)


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.uint32)


def in_others(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For the keys of each array (distinct within it): do other arrays hold them?"""
    _, inverse, counts = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    return np.split(counts[inverse] > 1, np.cumsum([len(a) for a in arrays])[:-1])


def in_earlier(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For the keys of each array (distinct within it): do arrays before it hold them?"""
    keys = np.concatenate(arrays)
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return np.split(seen, np.cumsum([len(a) for a in arrays])[:-1])


def _covered(at: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Positions below n that lie in [a - before, a + after) for some a of at."""
    edge = np.bincount(np.maximum(at - before, 0), minlength=n + 1) - np.bincount(np.minimum(at + after, n), minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def remove_repeats(docs: DataFrame, slices: int, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_words, n_removed, text, rest): each text without the words of repeated windows.

    A window counts as repeated when the same 20 words in a row start earlier: in a document of smaller
    doc_id, or earlier in the same one. Windows are judged on the input. What is kept
    stays as it was, white space included; a removed word takes the white space after it along.
    A null text is empty. A null doc_id comes before all others, and rows with equal ids follow one another in an order that a hash of their texts gives.

    slices: number of parts into which the corpus is dealt; a part is held in memory by one task.
    carry: columns of docs to return in the struct rest; without any, it is left out.
    """
    dealt = in_slices(docs, slices, carry)
    schema = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
    if carry:
        schema.add(dealt.schema["rest"])

    def ask_anchors(key: tuple, group: pa.Table) -> pa.Table:
        _, keys = _Slice.of(group).anchors()
        keys = np.unique(keys)
        return pa.table(pack(key[0].as_py(), 0, _short(keys), _bins(keys, slices), slices), _ASK)

    def ask_windows(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Slice.of(group)
        at, keys = own.anchors()
        keys, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = (counts > 1) | unpack(replies, 0, _bins(keys, slices))
        near = _covered(at[repeated[inverse]], PERIOD - 1, 1, len(own.hashes)) & (own.left >= WINDOW)
        keys, bins = own.window_keys(np.flatnonzero(near), slices)
        keys, first = np.unique(keys, return_index=True)
        rows = pack(key[0].as_py(), 1, keys, bins[first], slices)
        for name, value in (("bin", key[0].as_py()), ("slice", key[0].as_py()), ("kind", PASS), ("keys", np.packbits(near).tobytes())):
            rows[name].append(value)
        return pa.table(rows, _ASK)

    def cut(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Slice.of(group)
        near = next((f for k, f in zip(replies.column("kind").to_pylist(), replies.column("found").to_pylist(), strict=True) if k == PASS), b"")
        at = np.flatnonzero(np.unpackbits(np.frombuffer(near, np.uint8), count=len(own.hashes))) if near else np.zeros(0, np.int64)
        keys, bins = own.window_keys(at, slices)
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        again = unpack(replies, 1, bins[first])[inverse]
        later = np.ones(len(at), bool)
        later[first] = False
        removed = _covered(at[again | later], 0, WINDOW, len(own.hashes))
        return pa.concat_tables(_without(group, removed))

    asked = dealt.groupBy("slice").applyInArrow(ask_anchors, ASK)
    anchors = answer(asked, in_others, np.uint32)
    asked = dealt.groupBy("slice").cogroup(anchors.groupBy("slice")).applyInArrow(ask_windows, ASK)
    found = answer(asked, in_earlier, np.uint64)
    return dealt.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(cut, schema)


_ASK = pa.schema([("bin", pa.int32()), ("slice", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary())])


def _without(docs: pa.Table, removed: np.ndarray) -> Iterator[pa.Table]:
    """The documents of a slice without the words that removed marks."""
    done = 0
    for rows, data, offsets, words in _texts(docs):
        gone = removed[done : done + len(words.start)]
        done += len(words.start)
        last = np.zeros(len(words.start), bool)
        last[words.first[1:][words.counts > 0] - 1] = True
        ends = np.append(words.start[1:], len(data))
        ends[last] = offsets[1:][words.counts > 0]
        edge = np.zeros(len(data) + 1, np.int8)
        edge[words.start[gone]] += 1
        np.subtract.at(edge, ends[gone], 1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        at = np.concatenate([[0], np.cumsum(keep)])[offsets]
        text = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep].tobytes())])
        counts = np.concatenate([[0], np.cumsum(gone)])
        out = {"doc_id": rows.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(np.diff(counts[words.first]), pa.int64()), "text": text.cast(pa.string())}
        yield pa.table(out | ({"rest": rows.column("rest")} if "rest" in rows.column_names else {}))


def single_spaced(text: str) -> F.Column:
    """The words of a text column joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
