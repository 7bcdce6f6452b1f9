"""Find benchmark passages in a corpus by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item. An item with fewer words is one window as a whole.
Instead of all windows, both sides compare fingerprints:

1. Of every ``WINDOW - GRAM + 1`` neighbouring runs of GRAM words, the one with the smallest hash is a fingerprint.
   Equal windows hold equal runs, so they choose the same ones: no shared window is missed.
2. The items' fingerprints set bits of a filter of fixed size, which every task gets. Most of a clean document's fingerprints meet no set bit.
3. Those that do are extended to the whole windows around them, and only these are joined with the items' windows.
   A larger benchmark fills the filter and sends more windows to the join, but changes no result.

Items shorter than a window are looked for at every position, one run length at a time.
Windows are compared by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.llm.words import Words, mix, text_slices, windows, words_of
from staydesk.session import cut_lineage

WINDOW = 10
GRAM = 5
FILTER_BITS = 1 << 25
SALTS = 16  # parts of a window that a large share of the documents holds

_BASES = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)
# Digits, letters and everything beyond ASCII form words; all else separates them.
_AS_WORD = np.full(256, 32, np.uint8)
_AS_WORD[48:58] = np.arange(48, 58)
_AS_WORD[65:91] = _AS_WORD[97:123] = np.arange(97, 123)
_AS_WORD[128:] = np.arange(128, 256)


def _words(column: pa.Array) -> Iterator[tuple[int, Words, np.ndarray]]:
    """Yield (first row, words, left): left counts each word and those after it in its text."""
    for row, data, offsets in text_slices(column):
        words = words_of(_AS_WORD[data], offsets)
        yield row, words, np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))


def fingerprints(hashes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of the runs that winnowing keeps, among all that lie in a window of their text; all of equally small ones stay."""
    grams, n = windows(hashes, GRAM), len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    near = range(WINDOW - GRAM + 1)
    least = np.minimum.reduce([grams[i : i + n] for i in near])
    least_there, chosen = left[:n] >= WINDOW, np.zeros(len(grams), bool)
    for i in near:
        chosen[i : i + n] |= least_there & (grams[i : i + n] == least)
    return np.flatnonzero(chosen)


def _run_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the runs of size words that begin at these positions."""
    out = []
    for base in _BASES:
        h = np.full(len(at), size, np.uint64)
        for i in range(size):
            h = h * np.uint64(base) + hashes[at + i]
        out.append(mix(h))
    return out[0], out[1]


def _window_starts(hashes: np.ndarray, left: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where windows begin that hold one of the fingerprints at these positions."""
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, np.maximum(at - (WINDOW - GRAM), 0), 1)
    np.subtract.at(edge, at + 1, 1)
    return np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (left >= WINDOW))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the items, and as ``prints`` the hashes that make documents look closer: of a short item its own, else the fingerprints."""
    for batch in batches:
        for row, words, left in _words(batch.column("text")):
            for i in range(len(words.counts)):
                first, end = words.first[i], words.first[i + 1]
                if first == end:
                    continue
                size = min(WINDOW, int(end - first))
                hashes = words.hashes[first:end]
                at = np.arange(len(hashes) - size + 1)
                key, check = _run_hashes(hashes, at, size)
                prints = key if size < WINDOW else windows(hashes, GRAM)[fingerprints(hashes, left[first:end])]
                one = pa.array([prints.view(np.int64).tolist()] + [[]] * (len(at) - 1), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("item")[row + i].as_py()] * len(at), pa.string()), pa.array(np.full(len(at), size, np.int32)), pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), one],
                    names=["item", "size", "key", "check", "prints"],
                )


class _Filter:
    """A set of 64-bit hashes that may claim to hold more than it does; its size is fixed."""

    def __init__(self, size: int, parts: dict[int, bytes]):
        self._last = np.uint64(size - 1)
        self._bits = np.zeros(size // 8, np.uint8)
        for bucket, bits in parts.items():
            self._bits[bucket * len(bits) : (bucket + 1) * len(bits)] = np.frombuffer(bits, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes & self._last).astype(np.int64)
        return (self._bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def _filter_parts(prints: DataFrame, size: int) -> dict[int, bytes]:
    """The filter's bits in parts of 4 KB, size / 8 bytes in all."""
    bit = F.col("print").bitwiseAND(F.lit(size - 1)) + 1  # these functions count from 1
    parts = prints.groupBy((F.bitmap_bucket_number(bit) - 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    return {r["bucket"]: bytes(r["bits"]) for r in parts.collect()}


_FOUND = "row long, doc_id long, n_words long, windows array<struct<key: long, check: long, start: int, size: int>>"
_WINDOW_TYPE = pa.struct([("key", pa.int64()), ("check", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])


def find_items(docs: DataFrame, items: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, n_words, n_hit, hits, items) for every row of docs.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z. n_hit is the number of words inside any occurrence
    of a window; hits lists the occurrences as word positions, end excluded; items lists the ids, as text and in order, of the items
    that they belong to. A null text has no words, and neither finds nor is found. Rows with equal or null doc_ids are judged one by one. Items
    with equal ids are one item, and those without an id are the item 'null'. Only doc_id, text and item_id are read; other columns may have any name.

    filter_bits: size of the filter that tasks hold, a power of two from 32768 on.
    """
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.col("text").cast("string").alias("text"))
    own = cut_lineage(texts.mapInArrow(_item_windows, "item string, size int, key long, check long, prints array<long>"))
    parts = docs.sparkSession.sparkContext.broadcast(_filter_parts(own.select(F.explode("prints").alias("print")), filter_bits))
    short = sorted(r["size"] for r in own.where(F.col("size") < WINDOW).select("size").distinct().collect())  # below WINDOW numbers

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = _Filter(filter_bits, parts.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, words, left in _words(batch.column("text")):
                hashes, n = words.hashes, len(words.counts)
                at = fingerprints(hashes, left)
                at = at[known.holds(windows(hashes, GRAM)[at])] if len(at) else at
                at = _window_starts(hashes, left, at) if len(at) else at
                found = [(at, *_run_hashes(hashes, at, WINDOW), np.full(len(at), WINDOW))]
                for size in short:
                    at = np.flatnonzero(left >= size)
                    key, check = _run_hashes(hashes, at, size)
                    there = known.holds(key)
                    found.append((at[there], key[there], check[there], np.full(there.sum(), size)))
                at, key, check, size = map(np.concatenate, zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                lists = np.searchsorted(at[order], words.first)
                text_start = np.repeat(words.first[:-1], np.diff(lists))
                fields = [key[order].view(np.int64), check[order].view(np.int64), (at[order] - text_start).astype(np.int32), size[order].astype(np.int32)]
                hits = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_WINDOW_TYPE))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(first, n), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), hits)],
                    names=["row", "doc_id", "n_words", "windows"],
                )
                row += n

    found = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, _FOUND))
    keys = ["salt", "key", "check", "size"]
    wanted = own.groupBy("key", "check", "size").agg(F.collect_set("item").alias("of_items"))
    wanted = wanted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    asked = found.select("row", (F.col("row") % SALTS).cast("int").alias("salt"), F.explode("windows").alias("w")).select("row", "salt", "w.*")
    met = asked.join(wanted, keys).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("of_items")))).alias("items"),
    )
    # Occurrences come in order, so each adds the words beyond the furthest end so far.
    n_hit = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(F.greatest(a["upto"], h["end"]).alias("upto"), (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["upto"], h["start"]))).alias("n")),
        lambda a: a["n"],
    )
    none = F.array()
    return found.drop("windows").join(met, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(n_hit, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("hits", none.cast("array<struct<start: int, end: int>>")).alias("hits"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
    )
