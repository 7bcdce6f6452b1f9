"""Repeated byte strings: every string of 400 bytes that starts more than once is removed.

The search uses sparse suffix arrays in a logarithmic family.

1. Of every string of 400 bytes, the suffix with the smallest hash among its first 101 starts is
   sampled, so equal strings sample the same suffix. A slice's suffix array holds
   its samples, ordered by the hash of their first 300 bytes: all that
   order has to do is to bring equal beginnings together.
2. Slices join the family one by one. A new array is merge-scanned against each
   level; then levels of about equal size merge, so n slices leave at most log(n) levels. The
   family is cut into bins, each held by one task.
3. Around the few suffixes that found an equal one, all strings of 400 bytes are looked up in
   the same way, now by their whole length. That settles exactly which ones repeat.

Strings are compared by a 64-bit hash and, independently, the bin that it falls into.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from staydesk.llm.slices import ASK, PASS, answer, doc_rows, in_slices, pack, unpack
from staydesk.llm.words import SpanHash, text_slices

LENGTH = 400
SPREAD = 101
PREFIX = LENGTH - SPREAD + 1

_ASK = pa.schema([("bin", pa.int32()), ("slice", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary())])
_NO_KEYS = np.zeros(0, np.uint64)


class SuffixFamily:
    """Sorted key arrays in levels of geometrically growing size."""

    def __init__(self) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # keys, array number, place in that array
        self.found: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        """Scan a new array (sorted, distinct keys) against every level, then let it join."""
        own = len(self.found)
        self.found.append(np.zeros(len(keys), bool))
        if not len(keys):
            return
        for level, owner, place in self._levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            equal = level[at] == keys
            self.found[own] |= equal
            hit = at[equal]
            for o in np.unique(owner[hit]):
                self.found[o][place[hit[owner[hit] == o]]] = True
        self._levels.append((keys, np.full(len(keys), own), np.arange(len(keys))))
        while len(self._levels) > 1 and len(self._levels[-2][0]) <= 2 * len(self._levels[-1][0]):
            self._merge()

    def _merge(self) -> None:
        small, large = self._levels.pop(), self._levels.pop()
        keys = np.concatenate([large[0], small[0]])
        keys, first = np.unique(keys, return_index=True)
        self._levels.append((keys, np.concatenate([large[1], small[1]])[first], np.concatenate([large[2], small[2]])[first]))


def in_family(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For the keys of each array (sorted and distinct): do other arrays hold them?"""
    family = SuffixFamily()
    for keys in arrays:
        family.add(keys)
    return family.found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of width consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def _texts(docs: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    for part in doc_rows(docs):
        for row, data, offsets in text_slices(part.column("text")):
            yield part.slice(row, len(offsets) - 1), data, offsets


def _samples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the sampled suffixes; then runs of strings that sample the same key: the key, first start and number."""
    if len(data) < LENGTH:
        return _NO_KEYS, _NO_KEYS, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(data) - PREFIX + 1)
    hashes = SpanHash(data).of(starts, starts + PREFIX)
    least = _least(hashes, SPREAD)
    starts = starts[: len(least)]
    text = np.searchsorted(offsets, starts, "right")
    least[starts + LENGTH > offsets[np.minimum(text, len(offsets) - 1)]] = 0  # these would cross into the next text
    around = np.zeros(SPREAD - 1, np.uint64)
    chosen = hashes == ~_least(~np.concatenate([around, least, around]), SPREAD)
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    size = np.diff(np.append(first, len(least)))
    fits = least[first] > 0
    return hashes[chosen], least[first][fits], first[fits], size[fits]


def sampled_suffixes(docs: DataFrame) -> DataFrame:
    """(suffix, text_key) for the texts of docs: the keys of their sampled suffixes, each once a text.

    Texts that share a string of LENGTH bytes share a suffix. text_key is a hash of the whole text, as Spark's xxhash64 gives it.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_key").to_numpy()
            for row, data, offsets in text_slices(pa.chunked_array([batch.column("text")])):
                _, keys, first, _ = _samples(data, offsets)
                own = ids[row + np.searchsorted(offsets, first, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own)], names=["suffix", "text_key"])

    return texts.mapInArrow(run, "suffix long, text_key long").distinct()


def _bins(keys: np.ndarray, n_bins: int) -> np.ndarray:
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(n_bins)).astype(np.int32)


def _strings(data: np.ndarray, starts: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and bins of the strings of LENGTH bytes at starts."""
    if not len(starts):
        return _NO_KEYS, np.zeros(0, np.int32)
    return SpanHash(data).of(starts, starts + LENGTH), _bins(SpanHash(data, 1).of(starts, starts + LENGTH), n_bins)


def _joined(parts: list[np.ndarray], like: np.ndarray) -> np.ndarray:
    return np.concatenate(parts) if parts else like


def _grouped(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a slice's strings; the order that sorts all strings by key; and where in it each distinct key begins.

    Strings may be eight times as large as the text, so the parts are given up on the way.
    """
    keys = _joined(strings, _NO_KEYS)
    strings.clear()
    order = np.argsort(keys).astype(np.uint32 if len(keys) < 1 << 32 else np.int64)
    keys = keys[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], order, begins


def remove_repeats(docs: DataFrame, slices: int, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, rest): each text's UTF-8 bytes without repeated strings.

    A byte goes when a string of 400 bytes that covers it also starts anywhere else, in the same
    document or another; strings never cross documents and are judged on the input.
    n_spans counts the removed runs. kept is binary, as a cut may fall inside a character.
    A null text is empty.

    slices: number of parts into which the corpus is dealt; a part is held in memory by one task.
    carry: columns of docs to return in the struct rest; without any, it is left out.
    """
    dealt = in_slices(docs, slices, carry)
    schema = StructType([*(StructField(c, LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])
    if carry:
        schema.add(dealt.schema["rest"])

    def ask_samples(key: tuple, group: pa.Table) -> pa.Table:
        keys = np.unique(_joined([_samples(data, offsets)[0] for _, data, offsets in _texts(group)], _NO_KEYS))
        return pa.table(pack(key[0].as_py(), 0, keys, _bins(keys, slices), slices), _ASK)

    def ask_strings(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        parts = [_samples(data, offsets) for _, data, offsets in _texts(group)]
        keys, counts = np.unique(_joined([k for k, *_ in parts], _NO_KEYS), return_counts=True)
        repeated = keys[(counts > 1) | unpack(replies, 0, _bins(keys, slices))]
        strings, bins, near = [], [], []
        for (_, data, _), (_, own, first, size) in zip(_texts(group), parts, strict=True):
            hit = np.isin(own, repeated)
            mark = np.zeros(len(data) + 1, np.int8)
            mark[first[hit]] += 1
            mark[first[hit] + size[hit]] -= 1
            here = np.cumsum(mark[:-1], dtype=np.int8) > 0
            near.append(np.packbits(here))
            k, b = _strings(data, np.flatnonzero(here), slices)
            strings.append(k)
            bins.append(b)
        keys, order, begins = _grouped(strings)
        bins = _joined(bins, np.zeros(0, np.int32))[order[begins]]
        del order, begins
        rows = pack(key[0].as_py(), 1, keys, bins, slices)
        for name, value in (("bin", key[0].as_py()), ("slice", key[0].as_py()), ("kind", PASS), ("keys", _joined(near, np.zeros(0, np.uint8)).tobytes())):
            rows[name].append(value)
        return pa.table(rows, _ASK)

    def cut(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        near = next((f for k, f in zip(replies.column("kind").to_pylist(), replies.column("found").to_pylist(), strict=True) if k == PASS), b"")
        near = np.frombuffer(near, np.uint8)

        def marked() -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
            done = 0
            for rows, data, offsets in _texts(group):
                size = -(-len(data) // 8)
                yield rows, data, offsets, np.flatnonzero(np.unpackbits(near[done : done + size], count=len(data)))
                done += size

        strings, bins = [], []
        for _, data, _, starts in marked():
            k, b = _strings(data, starts, slices)
            strings.append(k)
            bins.append(b)
        _, order, begins = _grouped(strings)
        counts = np.diff(np.append(begins, len(order)))
        again = np.zeros(len(order), bool)
        again[order] = np.repeat((counts > 1) | unpack(replies, 1, _joined(bins, np.zeros(0, np.int32))[order[begins]]), counts)
        del order, begins, counts, bins
        out, done = [], 0
        for rows, data, offsets, starts in marked():
            out.append(_without(rows, data, offsets, starts[again[done : done + len(starts)]]))
            done += len(starts)
        return pa.concat_tables(out)

    asked = dealt.groupBy("slice").applyInArrow(ask_samples, ASK)
    samples = answer(asked, in_family, np.uint64)
    asked = dealt.groupBy("slice").cogroup(samples.groupBy("slice")).applyInArrow(ask_strings, ASK)
    found = answer(asked, in_family, np.uint64)
    return dealt.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(cut, schema)


def _without(rows: pa.Table, data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray) -> pa.Table:
    """Some documents without the strings that start at repeated."""
    edge = np.zeros(len(data) + 1, np.int32)
    edge[repeated] += 1
    edge[repeated + LENGTH] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = gone[heads]
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    removed = total(gone)
    sizes = np.diff(offsets)
    kept_at = np.concatenate([[0], np.cumsum(sizes - removed)])
    kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(kept_at.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
    counts = {"n_bytes": sizes, "n_removed": removed, "n_spans": total(begins)}
    out = {"doc_id": rows.column("doc_id"), **{c: pa.array(n, pa.int64()) for c, n in counts.items()}, "kept": kept.cast(pa.binary())}
    return pa.table(out | ({"rest": rows.column("rest")} if "rest" in rows.column_names else {}))
