"""Pack tokenised documents into training sequences of at most 1024 tokens.

A document longer than a sequence fills whole ones first; what is left of it is its tail. Tails
are packed by length, so only their histogram (at most 1023 numbers) is gathered:

1. All pairs and triples of lengths that fill a sequence exactly are the patterns.
2. Non-negative least squares finds how often to use each so that the tails are used up.
3. The counts are rounded as far as tails are there, and patterns then take what still fits.
4. The few tails left over are laid end to end and cut where a sequence is full. The last of these
   sequences is cut into powers of two, which need no padding.

Tails of one length are interchangeable, so each finds its place from its number among them.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staydesk.session import cut_lineage

SIZE = 1024
END = 0  # the id after each document
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_bpe(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    Such files write each byte as a printable character: the printable ones of Latin-1 stand for
    themselves, all others for the characters from U+0100 on. ``encode`` with allowed_special="all" gives a special token
    in a text its own id, as that library does; ``encode_ordinary`` takes it for ordinary text.
    """
    content = json.loads(vocabulary)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@dataclass
class Plan:
    """Where the tails of each length go."""

    patterns: np.ndarray  # rows of three lengths, 0 for none
    uses: np.ndarray
    counts: np.ndarray  # tails of each length

    def __post_init__(self) -> None:
        self.first = np.cumsum(self.uses) - self.uses  # sequence number of each pattern's first use
        self.slots: dict[int, list[tuple[int, int, int, int, int]]] = {}
        taken = np.zeros(SIZE, np.int64)
        for row, uses, first in zip(self.patterns.tolist(), self.uses.tolist(), self.first.tolist(), strict=True):
            at = 0
            for length in row:
                if length:
                    begin = int(taken[length])
                    self.slots.setdefault(length, []).append((begin, begin + uses, first, at, length))
                    taken[length] += uses
                    at += length
        self.taken = taken
        rest = (self.counts - taken) * np.arange(SIZE)
        self.rest_at = np.cumsum(rest) - rest
        total, start = int(rest.sum()), int(self.uses.sum())
        whole = total // SIZE * SIZE
        bits = [1 << b for b in range(SIZE.bit_length() - 1, -1, -1) if (total - whole) >> b & 1]
        self.last_cuts = np.array([whole, *(whole + np.cumsum(bits)).tolist()], np.int64)
        self.rest_first = start

    def place(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """(start in the tail, length, sequence, offset there) of the pieces of the number-th tail of that length."""
        slots = self.slots.get(length, [])
        if number < self.taken[length]:
            begin, _, first, at, _ = slots[np.searchsorted([s[1] for s in slots], number, "right")]
            return [(0, length, first + number - begin, at)]
        t = int(self.rest_at[length]) + (number - int(self.taken[length])) * length
        out, done = [], 0
        while done < length:
            here = t + done
            if here < self.last_cuts[0]:
                sequence, offset, room = here // SIZE, here % SIZE, SIZE - here % SIZE
            else:
                k = int(np.searchsorted(self.last_cuts, here, "right")) - 1
                sequence, offset, room = int(self.last_cuts[0]) // SIZE + k, here - int(self.last_cuts[k]), int(self.last_cuts[k + 1]) - here
            size = min(room, length - done)
            out.append((done, size, self.rest_first + sequence, offset))
            done += size
        return out


def _patterns() -> np.ndarray:
    """All pairs and triples of lengths that sum to SIZE, each in ascending order."""
    a, b = np.meshgrid(np.arange(SIZE // 3 + 1), np.arange(1, SIZE // 2 + 1), indexing="ij")
    c = SIZE - a - b
    keep = (a <= b) & (b <= c) & (c < SIZE)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def solve(counts: np.ndarray, rounds: int = 300) -> Plan:
    """Choose patterns for counts[n] tails of length n (n below SIZE; counts[0] is ignored).

    Accelerated projected gradient descent on the squared number of tails left over or missing.
    """
    counts = counts.astype(np.int64)
    counts[0] = 0
    patterns = _patterns()
    there = np.all((patterns == 0) | (counts[patterns] > 0), axis=1)
    patterns = patterns[there]
    x = np.zeros(len(patterns))
    if len(patterns):
        flat = patterns.ravel()
        step = 1.0 / (3 * np.bincount(flat[flat > 0], minlength=SIZE).max())
        y, t = x, 1.0
        for _ in range(rounds):
            off = np.bincount(flat, weights=np.repeat(y, 3), minlength=SIZE) - counts
            off[0] = 0
            new = np.maximum(0, y - step * off[patterns].sum(axis=1))
            t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
            y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    left, uses = counts.copy(), np.zeros(len(patterns), np.int64)
    order = np.argsort(-x, kind="stable")
    for most in (np.floor(x + 0.5).astype(np.int64), np.full(len(patterns), counts.max(initial=0))):
        for k in order:
            if not most[k]:
                continue
            lengths = [n for n in patterns[k].tolist() if n]
            n = min(int(most[k]), *(int(left[m]) // lengths.count(m) for m in lengths))
            if n > 0:
                uses[k] += n
                for m in lengths:
                    left[m] -= n
    return Plan(patterns[uses > 0], uses[uses > 0], counts)


_TOKENS = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("whole", pa.list_(pa.int64())), ("part", pa.int32()), ("first", pa.int64()), ("length", pa.int32()), ("number", pa.int64()), ("tail", pa.binary())])


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack every document; returns a row for each piece of one.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset. A document is
    its text's ids and then END; a null or empty text is END alone. Rows with equal or null doc_ids are
    packed like any others. Sequence ids are unique but not dense.

    tokenizer: path of a byte-level BPE vocabulary, read here and sent to the tasks.
    """
    with open(tokenizer, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary.value)
        part, windows, seen = TaskContext.get().partitionId(), 0, np.zeros(SIZE, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                few = batch.slice(at, 256)
                for doc_id, text in zip(few.column("doc_id").to_pylist(), few.column("text").to_pylist(), strict=True):
                    ids = np.array([*encoder.encode(text or "", allowed_special="all"), END], "<u4")
                    cut = len(ids) // SIZE * SIZE
                    whole = [zlib.crc32(ids[i : i + SIZE].tobytes()) for i in range(0, cut, SIZE)]
                    length = len(ids) - cut
                    tail = ids[cut:]
                    rows.append((doc_id, len(ids), whole, part, windows, length, int(seen[length]), (tail.astype("<u2") if encoder.max_token_value < 1 << 16 else tail).tobytes()))
                    windows += len(whole)
                    seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TOKENS.types, strict=True)], schema=_TOKENS)

    schema = "doc_id long, doc_tokens long, whole array<long>, part int, first long, length int, number long, tail binary"
    tokens = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(encode, schema))
    by_part = tokens.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(SIZE, np.int64)
    for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most SIZE rows
        counts[r["length"]] = r["n"]
    plan = solve(counts)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                own = (r["part"] + 1) << 40
                out += [(r["doc_id"], i * SIZE, SIZE, crc, r["doc_tokens"], own + r["first"] + i, 0) for i, crc in enumerate(r["whole"])]
                if r["length"]:
                    tail = np.frombuffer(r["tail"], f"<u{len(r['tail']) // r['length']}").astype("<u4")
                    start = len(r["whole"]) * SIZE
                    out += [(r["doc_id"], start + a, n, zlib.crc32(tail[a : a + n].tobytes()), r["doc_tokens"], sequence, at) for a, n, sequence, at in plan.place(r["length"], r["before"] + r["number"])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(offsets, ["part", "length"])
    return placed.mapInArrow(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
