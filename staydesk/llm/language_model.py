"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the pieces of a byte-level BPE vocabulary, so an
n-gram spans several words and any text can be written in pieces. The n-grams of all trusted text are
counted in each task, then by bins, and stay a distributed table that grows with the text.

Documents are taken some million pieces at a time. Such a slice asks for each of its distinct n-grams once, however often its
documents hold it, so no common n-gram weighs on one task. N-grams meet in bins by the two pieces before the last, so that a bin
knows all about the orders 4 and 3; single pieces and pairs are few and have bins of their own. N-grams travel sorted, as
differences. The pieces of a slice stay where they are, and the answers come to them.

A document is kept when its perplexity is within a high quantile of the trusted documents of its language. A trusted
document is judged by the counts of all others; its own would make it look more usual than any new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staydesk.llm.packing import byte_bpe
from staydesk.llm.words import mix
from staydesk.session import cut_lineage

ORDER = 4
BITS = 16  # of a piece's number in an n-gram; 0 is the edge of a text
QUANTILE = 0.98
SLICE_PIECES = 5_000_000  # of documents whose n-grams are asked for together; a task holds some 40 bytes for each
CHUNK_PIECES = 1_000_000  # of documents that are scored together
BIN_BYTES = 1 << 24  # of text for each bin
SENT_IDS = 5_000_000  # of trusted documents that are sent to all tasks; with more, texts are shuffled to meet them

SLICE = "slice long, n_bytes long, rows binary, pieces binary"
COUNTED = "bin int, slice long, keys array<binary>, n binary"
ASKED = "bin int, slice long, keys array<binary>"
ANSWERED = "bin int, slice long, kind int, content array<binary>"

_SCATTER = 0x9E3779B1  # odd, so it has an inverse modulo 2^32
_GATHER = pow(_SCATTER, -1, 1 << 32)
_LOW = np.uint64((1 << BITS) - 1)


def ngrams(pieces: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """For each piece, the n-gram that ends there as one number; n-grams never cross into the text before."""
    out = pieces.astype(np.uint64)
    edge = np.zeros(0, np.int64)
    for back in range(1, order):
        own = np.zeros(len(pieces), np.uint64)
        own[back:] = pieces[: max(0, len(pieces) - back)]
        edge = np.append(edge, offsets[:-1] + back - 1)
        own[edge[edge < len(pieces)]] = 0
        own <<= np.uint64(BITS * back)
        out |= own
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(_starts(keys))
    return keys[first], np.diff(np.append(first, len(keys)))


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many n-grams have each count."""
    n1, n2, n3, n4 = (max(1, of_counts.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _starts(values: np.ndarray) -> np.ndarray:
    """Which of some sorted values differ from the one before."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its place among the sorted distinct ones, and for each of those where it stands in keys."""
    order = np.argsort(keys)
    first = _starts(keys[order])
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    return place, order[first]


class Level:
    """N-grams of one order with their counts; each context is here with all that follows it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discount: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order].astype(np.float32)
        contexts = self.keys >> np.uint64(BITS)
        first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.contexts = contexts[first]
        sums = lambda x: np.add.reduceat(x, first, dtype=np.float64).astype(np.float32) if len(keys) else np.zeros(0, np.float32)
        self.totals, self.off = sums(counts[order]), sums(_off(counts[order], discount))

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each n-gram the count, and of all that follows its context the sum of counts and of their discounts."""
        contexts = asked >> np.uint64(BITS)
        return _find(self.keys, self.counts, asked), _find(self.contexts, self.totals, contexts), _find(self.contexts, self.off, contexts)


def _off(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return discount[np.minimum(counts, 3).astype(np.int64)]


def _find(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(asked), np.float32)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], np.float32(0))


def interpolate(count: np.ndarray, total: np.ndarray, off: np.ndarray, discount: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
    """Chance of each n-gram's last piece after the others; after an unknown context that of the lower order."""
    return np.where(total > 0.5, (count - _off(count, discount) + np.maximum(off, 0) * lower) / np.maximum(total, 1), lower)


def without_own(found: dict[int, list[np.ndarray]], every: dict[int, np.ndarray], text: np.ndarray, discounts: dict[int, np.ndarray]) -> None:
    """Take from the counts found for each piece of some texts what the piece's own text has added to them.

    A lower order counts the different pieces seen before an n-gram, so it loses those that no other text has there.
    every: the n-grams that end at each piece; text: the number of the text that it is in.
    """
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    groups = {0: (text, first)}
    for order, keys in every.items():
        group, at = _places(mix(keys) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        groups[order] = group, at
    gone = np.ones(len(text))
    for order in sorted(every, reverse=True):
        (group, at), (count, total, off) = groups[order], found[order]
        had = count[at]
        own = np.bincount(group, gone, len(at))
        left = np.maximum(had - own, 0)
        after = groups[order - 1][0]
        if order > 1:
            after = np.r_[0, after[:-1] + 1]  # a context is the shorter n-gram that ends one piece earlier
            after[first] = -1 - np.arange(len(first))  # or the edge of the text
            after += len(first)
        less = np.bincount(after[at], own)
        less_off = np.bincount(after[at], _off(had, discounts[order]) - _off(left, discounts[order]))
        found[order] = [left[group], total - less[after], off - less_off[after]]
        gone = np.zeros(len(text))
        gone[at[left < 0.5]] = 1


def _scattered(grams: np.ndarray, order: int) -> np.ndarray:
    """N-grams of order 4 or 2 as keys: scattered head, first piece (of 4), last piece. The head is what stands right before the last piece, two pieces or one."""
    grams = grams.astype(np.uint64, copy=False)
    head = (grams >> np.uint64(BITS)) & np.uint64((1 << BITS * (order // 2)) - 1)
    head *= np.uint64(_SCATTER)
    head &= np.uint64(0xFFFFFFFF)
    if order == 2:
        return head << np.uint64(BITS) | grams & _LOW
    return head << np.uint64(2 * BITS) | (grams >> np.uint64(3 * BITS)) << np.uint64(BITS) | grams & _LOW


def _keys(pieces: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The key of the n-gram that ends at each piece, made for a chunk of texts at a time."""
    out = np.empty(len(pieces), np.uint64)
    for i, j in _chunks(offsets):
        out[offsets[i] : offsets[j]] = _scattered(ngrams(pieces[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], order), order)
    return out


def _chunks(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts with about CHUNK_PIECES each."""
    first = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_PIECES, prepend=-1)).tolist()
    return list(zip(first, [*first[1:], len(offsets) - 1], strict=True)) if first else []


def _pairs(triples: np.ndarray) -> np.ndarray:
    """The keys of order 2 that n-grams of order 3 end with."""
    before = ((triples >> np.uint64(BITS)) * np.uint64(_GATHER)) & _LOW
    return _scattered(before << np.uint64(BITS) | triples & _LOW, 2)


def _triples(keys: np.ndarray) -> np.ndarray:
    """Keys of order 4 without their first pieces."""
    return (keys >> np.uint64(2 * BITS)) << np.uint64(BITS) | keys & _LOW


def _cuts(keys: np.ndarray, order: int, n_bins: int) -> np.ndarray:
    """Where each bin begins in sorted keys, and where the last ends; a bin is a range of scattered heads."""
    edges = np.array([-(-(b << 32) // n_bins) for b in range(n_bins)], np.uint64) << np.uint64(BITS * order // 2)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers in little room: the first bytes of all, then the second ones and so on, compressed, after the length."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unsqueeze(content: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(content[8:], int.from_bytes(content[:8], "little"), "zstd"), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _pack(keys: np.ndarray) -> list[bytes]:
    """Sorted keys as differences of contexts, and of last pieces within a context."""
    contexts, last = keys >> np.uint64(BITS), keys.astype(np.uint16)
    step = np.diff(last, prepend=np.uint16(0))
    first = _starts(contexts)
    step[first] = last[first]
    sizes = np.diff(np.append(np.flatnonzero(first), len(keys))).astype(np.uint32)
    return [_squeeze(np.diff(contexts[first], prepend=np.uint64(0))), _squeeze(sizes), _squeeze(step)]


def _unpack(packed: list[bytes]) -> np.ndarray:
    contexts, sizes, step = (_unsqueeze(x, t) for x, t in zip(packed, (np.uint64, np.uint32, np.uint16), strict=True))
    last = np.cumsum(step, dtype=np.uint16)
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    return np.repeat(np.cumsum(contexts, dtype=np.uint64), sizes) << np.uint64(BITS) | last - np.repeat(last[first] - step[first], sizes)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of several tables, with the sums of their counts."""
    keys, counts = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(_starts(keys))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _counted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and their counts from COUNTED rows of one bin."""
    return _summed([_unpack(x) for x in rows.column("keys").to_pylist()], [_unsqueeze(x, np.int64) for x in rows.column("n").to_pylist()])


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    """A table of the columns that schema names, all of them int, long, binary or array<binary>."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    fields = [(name, types[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)], schema=pa.schema(fields))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """(rows without text but with n_bytes, pieces, offsets) for about SLICE_PIECES at a time."""
    encoder = byte_bpe(vocabulary)
    rows, found, sizes = [], [], []

    def whole() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        return pa.Table.from_batches(rows), np.concatenate([np.zeros(0, np.uint16), *found]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    total = 0
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for i in range(0, batch.num_rows, 256):
            few = batch.slice(i, 256)
            n_bytes = []
            for text in few.column(at).to_pylist():
                n_bytes.append(len((text or "").encode()))
                found.append(np.array(encoder.encode_ordinary(text or ""), np.uint16) + np.uint16(1))
                sizes.append(len(found[-1]))
                total += sizes[-1]
            rows.append(few.drop_columns(["text"]).append_column("n_bytes", pa.array(n_bytes, pa.int64())))
            if total >= SLICE_PIECES:
                yield whole()
                rows, found, sizes, total = [], [], [], 0
    if rows:
        yield whole()


def _slices(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """docs as persisted SLICE rows: their pieces, and all columns but text."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (rows, pieces, offsets) in enumerate(_encoded(batches, sent.value)):
            n_bytes = sum(rows.column("n_bytes").to_pylist())
            rows = _stream(rows.append_column("n_pieces", pa.array(np.diff(offsets))))
            yield from _rows(SLICE, [((TaskContext.get().partitionId() << 32) + i, n_bytes, rows, _squeeze(pieces))]).to_batches()

    return docs.mapInArrow(encode, SLICE).persist()


def _read(rows: bytes, pieces: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """(rows, pieces, offsets) of a slice."""
    rows = pa.ipc.open_stream(rows).read_all()
    return rows, _unsqueeze(pieces, np.uint16), np.concatenate([[0], np.cumsum(rows.column("n_pieces").to_numpy())]).astype(np.int64)


def _trusted_keys(rows: pa.Table, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of order 4 in a slice's trusted texts, with their counts."""
    sizes, trusted = np.diff(offsets), rows.column("trusted").fill_null(False).to_numpy()
    return _distinct(_keys(pieces[np.repeat(trusted, sizes)], np.append(0, np.cumsum(sizes[trusted])), ORDER))


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


@dataclass
class Model:
    """Counts of the n-grams of trusted text (COUNTED), by bins; those of order 4 are yet to be summed and tell those of order 3."""

    longest: DataFrame
    pairs: DataFrame
    n_bins: int
    discounts: dict[int, np.ndarray]
    single: list[np.ndarray]  # what Level.find gives for each piece by its number
    vocabulary: bytes
    kept: list[DataFrame]

    def release(self) -> None:
        """Give back the memory of the counts, and of the documents judged by them."""
        for rows in self.kept:
            rows.unpersist()


def _times(counts: np.ndarray) -> list[int]:
    """How many n-grams have a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def train(trusted: DataFrame, vocabulary: bytes) -> Model:
    """The model of all of trusted (column text); null texts are left out.

    The highest order uses the counts, each lower one the number of different pieces seen before.
    vocabulary: a byte-level BPE vocabulary in the JSON format of the tokenizers library, of fewer than 65,535 pieces.
    """
    return _train(_slices(trusted.select(F.col("text").cast("string").alias("text"), F.lit(True).alias("trusted")), vocabulary), vocabulary)


def _train(slices: DataFrame, vocabulary: bytes) -> Model:
    """The model of the trusted texts of some slices, which it keeps until it is released."""
    n_pieces = byte_bpe(vocabulary).n_vocab
    if n_pieces >= (1 << BITS) - 1:
        raise ValueError(f"the vocabulary has {n_pieces} pieces; an n-gram has room for {(1 << BITS) - 2}")
    spark = slices.sparkSession
    n_bytes = slices.agg(F.sum("n_bytes")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bins = max(partitions, n_bytes // BIN_BYTES)

    def dealt(name: int, keys: np.ndarray, n: np.ndarray, order: int) -> list[tuple]:
        cuts = _cuts(keys, order, n_bins)
        return [(b, name, _pack(keys[cuts[b] : cuts[b + 1]]), _squeeze(n[cuts[b] : cuts[b + 1]].astype(np.int64))) for b in np.flatnonzero(np.diff(cuts)).tolist()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield from _rows(COUNTED, dealt(r["slice"], *_trusted_keys(*_read(r["rows"], r["pieces"])), ORDER)).to_batches()

    def shorten(rows: pa.Table) -> pa.Table:
        keys, n = _counted(rows)
        triples, before = _distinct(_triples(keys))
        out = dealt(0, *_distinct(_pairs(triples)), 2)
        return _rows(f"{COUNTED}, times array<long>", [(*r, [*_times(n), *_times(before)] if i == 0 else [0] * 8) for i, r in enumerate(out)])

    def pair(rows: pa.Table) -> pa.Table:
        keys, n = _counted(rows)
        times = np.sum(rows.column("times").to_pylist(), axis=0).tolist()
        return _rows(f"{COUNTED}, times array<long>", [(rows.column("bin")[0].as_py(), 0, _pack(keys), _squeeze(n), [*times, *_times(n)])])

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("keys").to_pylist():
                pieces, n = _distinct(_unpack(packed) & _LOW)
                yield pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int64)), pa.array(n)], names=["piece", "n"])

    longest = slices.mapInArrow(count, COUNTED).repartition(partitions, "bin").persist()
    types = f"{COUNTED}, times array<long>"
    pairs = longest.groupBy("bin").applyInArrow(shorten, types).groupBy("bin").applyInArrow(pair, types).persist()
    times = [x or 0 for x in pairs.agg(*[F.sum(F.col("times")[i]) for i in range(12)]).first()]
    single = pairs.select("keys").mapInArrow(last, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    keys, n = single.column("piece").to_numpy().astype(np.uint64), single.column("n").to_numpy()
    of_counts = {4: times[:4], 3: times[4:8], 2: times[8:], 1: _times(n)}
    off = {order: discounts(dict(enumerate(own, 1))) for order, own in of_counts.items()}
    level = Level(keys, n, off[1])
    return Model(longest, pairs.drop("times"), n_bins, off, list(level.find(np.arange(n_pieces + 1, dtype=np.uint64))), vocabulary, [slices, longest, pairs])


def _reply(level: Level, keys: np.ndarray) -> list[bytes]:
    """What level.find gives for sorted keys, the sums once for each context."""
    first = _starts(keys >> np.uint64(BITS))
    _, total, off = level.find(keys[first])
    sums, which = np.unique(np.stack([total, off], 1).view(np.uint64).ravel(), return_inverse=True)
    return [_squeeze(_find(level.keys, level.counts, keys).astype(np.uint32)), _squeeze(sums), _squeeze(which.astype(np.uint32))]


def _from_reply(content: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Counts, and sums of counts and of discounts after the context, for each of the keys that were asked for."""
    counts, sums, which = (_unsqueeze(x, t) for x, t in zip(content, (np.uint32, np.uint64, np.uint32), strict=True))
    context = np.cumsum(_starts(keys >> np.uint64(BITS))) - 1
    return np.vstack([counts.astype(np.float32), sums[which].view(np.float32).reshape(-1, 2)[context].T])


def perplexity(docs: DataFrame, model: Model) -> DataFrame:
    """docs without text but with ``perplexity`` per byte of every whole text; null for a null or empty text.

    A text whose column ``trusted`` is true is one that the model has counted, and is judged without its own counts.
    A column perplexity in docs is replaced. The pieces of docs are held until the model is released.
    """
    docs = docs.drop("perplexity", "n_bytes")
    slices = _slices(docs, model.vocabulary)
    model.kept.append(slices)
    return _perplexity(slices, model, docs.drop("text").withColumn("perplexity", F.lit(None).cast("double")).schema, False)


def _perplexity(slices: DataFrame, model: Model, schema: StructType, counted: bool) -> DataFrame:
    """The documents of slices with their perplexity.

    counted: the model is of the trusted texts in these very slices, so bins know their n-grams and needn't be sent them again.
    """
    spark = slices.sparkSession
    held = slices.rdd
    if not held.getNumPartitions():
        return spark.createDataFrame([], schema)
    sent = spark.sparkContext.broadcast(model.single)
    off, n_bins, n_pieces = model.discounts, model.n_bins, len(model.single[0]) - 1

    def ask(order: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    rows, pieces, offsets = _read(r["rows"], r["pieces"])
                    keys, _ = _distinct(_keys(pieces, offsets, order))
                    bins = np.flatnonzero(np.diff(_cuts(keys, order, n_bins))).tolist() or [0]  # a slice without pieces asks too, so that each has answers
                    if counted and order == ORDER:
                        keys = keys[_find(known := _trusted_keys(rows, pieces, offsets)[0], np.ones(len(known), bool), keys) == 0]
                    cuts = _cuts(keys, order, n_bins)
                    for b in bins:
                        yield from _rows(ASKED, [(b, r["slice"], _pack(keys[cuts[b] : cuts[b + 1]]))]).to_batches()

        return slices.mapInArrow(run, ASKED)

    def answer_long(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, n = _counted(known)
        level, shorter = Level(keys, n, off[4]), Level(*_distinct(_triples(keys)), off[3])
        sent_before = dict(zip(known.column("slice").to_pylist(), known.column("keys").to_pylist(), strict=True)) if counted else {}
        out = []
        for b, name, packed in zip(*(asked.column(c).to_pylist() for c in ("bin", "slice", "keys")), strict=True):
            keys = _unpack(packed)
            if name in sent_before:
                keys = np.sort(np.append(keys, _unpack(sent_before[name])))
            out.append((b, name, ORDER, [*_reply(level, keys), *_reply(shorter, _distinct(_triples(keys))[0])]))
        return _rows(ANSWERED, out)

    def answer_pairs(asked: pa.Table, known: pa.Table) -> pa.Table:
        level = Level(*_counted(known), off[2])
        return _rows(ANSWERED, [(b, name, 2, _reply(level, _unpack(packed))) for b, name, packed in zip(*(asked.column(c).to_pylist() for c in ("bin", "slice", "keys")), strict=True)])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            for i, name in enumerate(batch.column("slice").to_pylist()):
                found.setdefault(name, []).append(batch.slice(i, 1))
        for name in sorted(found):
            yield from _rows("slice long, content binary", [(name, _stream(pa.Table.from_batches(found.pop(name))))]).to_batches()

    def score(pair: tuple[Row, Row]) -> tuple[bytearray]:
        own, replies = pair
        if own["slice"] != replies["slice"]:
            raise RuntimeError("the documents came in another order when they were read again")
        rows, pieces, offsets = _read(own["rows"], own["pieces"])
        found = {(r["kind"], r["bin"]): r["content"] for batch in pa.ipc.open_stream(replies["content"]) for r in batch.to_pylist()}
        every = _keys(pieces, offsets, ORDER)
        place, at = _places(every)
        keys = every[at]
        del every, at
        values = np.zeros((9, len(keys)), np.float32)  # three for each order from 2 on
        cuts = _cuts(keys, ORDER, n_bins)
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[b], cuts[b + 1])
            triples, content = _triples(keys[part]), found.pop((ORDER, b))
            which, at = _places(triples)
            values[3:6, part] = _from_reply(content[3:], triples[at])[:, which]
            values[6:, part] = _from_reply(content[:3], keys[part])
        pairs = _pairs(_triples(keys))
        which, at = _places(pairs)
        pairs = pairs[at]
        cuts = _cuts(pairs, 2, n_bins)
        known = [_from_reply(found.pop((2, b)), pairs[cuts[b] : cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts)).tolist()]
        if known:
            values[:3] = np.concatenate(known, axis=1)[:, which]

        def logs(counts: dict[int, list[np.ndarray]]) -> np.ndarray:
            chance = 1 / n_pieces
            for order in sorted(off):
                chance = interpolate(*counts[order], off[order], chance)
            return np.log(np.maximum(chance, 1e-30))

        def counts_at(some: np.ndarray | slice, last: np.ndarray) -> dict[int, list[np.ndarray]]:
            own = values[:, some]
            return {1: [x[last] for x in sent.value], **{order: list(own[3 * order - 6 : 3 * order - 3]) for order in (2, 3, 4)}}

        by_key = np.empty(len(keys))
        for i in range(0, len(keys), CHUNK_PIECES):
            part = slice(i, i + CHUNK_PIECES)
            by_key[part] = logs(counts_at(part, (keys[part] & _LOW).astype(np.int64)))
        sizes, n_bytes = np.diff(offsets), rows.column("n_bytes").to_numpy()
        trusted = rows.column("trusted").fill_null(False).to_numpy()
        out = np.full(len(rows), np.nan)
        for i, j in _chunks(offsets):
            part = slice(offsets[i], offsets[j])
            log = by_key[place[part]]
            text = np.repeat(np.arange(i, j), sizes[i:j])
            own = np.flatnonzero(trusted[text])
            if len(own):
                some = counts_at(place[part][own], pieces[part][own])
                longest = ngrams(pieces[part], offsets[i : j + 1] - offsets[i])[own]
                without_own(some, {order: longest & np.uint64((1 << BITS * order) - 1) for order in off}, text[own], off)
                log[own] = logs(some)
            full = i + np.flatnonzero(sizes[i:j])
            if len(full):
                out[full] = np.exp(-np.add.reduceat(log, offsets[full] - offsets[i]) / n_bytes[full])
        rows = rows.drop_columns(["n_bytes", "n_pieces"]).append_column("perplexity", pa.array(out, from_pandas=True))
        return (bytearray(_stream(rows)),)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                yield from pa.ipc.open_stream(content)

    longest = ask(ORDER).groupBy("bin").cogroup(model.longest.groupBy("bin")).applyInArrow(answer_long, ANSWERED)
    pairs = ask(2).groupBy("bin").cogroup(model.pairs.groupBy("bin")).applyInArrow(answer_pairs, ANSWERED)
    home = F.shiftright("slice", 32).cast("int")
    replies = longest.union(pairs).repartitionById(held.getNumPartitions(), home).mapInArrow(gather, "slice long, content binary")
    scored = held.map(lambda r: r).zip(replies.rdd.map(lambda r: r)).map(score)
    return spark.createDataFrame(scored, "content binary").mapInArrow(restore, schema)


def classify(docs: DataFrame, trusted_ids: DataFrame, tokenizer: str, quantile: float = QUANTILE) -> DataFrame:
    """doc_id, lang, perplexity, limit and kept for each of docs (columns doc_id, text, lang).

    The model is trained on the documents that trusted_ids names (column doc_id, repeats count once). limit is the quantile
    of their perplexities in the document's language, or over all languages where it has none. A text
    without perplexity is not kept; without trusted text there is no limit and everything else is.

    tokenizer: path of a byte-level BPE vocabulary, read here and sent to the tasks.
    """
    with open(tokenizer, "rb") as f:
        vocabulary = f.read()
    ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang").join(ids, "doc_id", "left")
    slices = _slices(rows, vocabulary)
    model = _train(slices, vocabulary)
    scored = cut_lineage(_perplexity(slices, model, rows.drop("text").withColumn("perplexity", F.lit(None).cast("double")).schema, True))
    model.release()
    trusted = scored.where("trusted AND perplexity IS NOT NULL")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    limits = {r["lang"]: r["limit"] for r in trusted.groupBy("lang").agg(limit).where("lang IS NOT NULL").collect()}
    overall = trusted.agg(limit).first()["limit"]
    by_lang = F.lit(overall).cast("double")
    if limits:
        known = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        by_lang = F.coalesce(F.try_element_at(known, F.coalesce("lang", F.lit(""))), by_lang)
    judged = scored.drop("trusted").withColumn("limit", by_lang)
    return judged.withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))
