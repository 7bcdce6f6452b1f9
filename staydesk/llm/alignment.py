"""Align the tokens that two tokenizers make of the same text, and count which ids stand for each other.

Both kinds of token cover the bytes of the text without gaps, so tokens are placed by their first byte. An as-of merge finds for each
token of one side the other side's token that covers its first byte; both directions together
give every overlapping pair. Where two tokens begin at the same byte, a group begins: the smallest stretches that both sides
cut out of the text.

Each task aligns a few megabytes of text at a time, a chunk. Documents get byte ranges of their own in it, so one
merge serves them all. A chunk names each pair of ids once, however often it occurs; these names, not the
tokens, meet those of other chunks to be counted.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.llm.packing import byte_bpe
from staydesk.llm.words import text_slices
from staydesk.session import cut_lineage

CHUNK_BYTES = 4 << 20


class Tokenizers:
    """The two vocabularies, with the bytes of each token."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        self.a: tiktoken.Encoding = byte_bpe(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        m = self.b
        names = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_size = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_size[self.a.encode_single_token(token)] = len(token)
        self.b_size = np.array([len(p) for p in self.b_bytes])


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_model)


@dataclass
class Side:
    """One tokenizer's tokens of several texts: ids, where each text's tokens begin, the group of each token and which begin one."""

    ids: np.ndarray
    first: np.ndarray
    start: np.ndarray
    group: np.ndarray | None = None
    opens: np.ndarray | None = None

    @classmethod
    def of(cls, ids: list[list[int]], sizes: np.ndarray) -> Side:
        counts = np.array([len(i) for i in ids], np.int64)
        flat = np.fromiter((i for text in ids for i in text), np.int64, counts.sum())
        size = sizes[flat]
        return cls(flat, np.append(0, np.cumsum(counts)), np.cumsum(size) - size)

    def covered_by(self, other: Side) -> np.ndarray:
        """For each token, the other side's token that covers its first byte."""
        others = pd.DataFrame({"start": other.start, "token": np.arange(len(other.ids))})
        return pd.merge_asof(pd.DataFrame({"start": self.start}), others, on="start")["token"].to_numpy()

    def set_groups(self, opens: np.ndarray) -> None:
        self.opens = opens
        self.group = np.cumsum(opens) - 1


@dataclass
class Aligned:
    """Tokens of several texts on both sides, and the overlapping pairs of them as two arrays of positions, in the order of a."""

    a: Side
    b: Side
    link_a: np.ndarray
    link_b: np.ndarray

    @property
    def links_first(self) -> np.ndarray:
        """Where each text's links begin."""
        return np.searchsorted(self.link_a, self.a.first)

    @property
    def groups_first(self) -> np.ndarray:
        """Where each text's groups begin."""
        return np.append(0, np.cumsum(self.a.opens))[self.a.first]


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> Aligned:
    """Encode and align texts. Null and empty ones have no tokens, nor have those that one of the tokenizers changes."""
    a, b = [], []
    whole = [t or "" for t in texts]
    for text, pieces in zip(whole, tokenizers.b.encode(whole, num_threads=1), strict=True):
        same = text and b"".join(map(tokenizers.b_bytes.__getitem__, pieces)) == b" " + text.encode()
        a.append(tokenizers.a.encode_ordinary(" " + text) if same else [])  # bytes are all in the vocabulary, so this side loses nothing
        b.append(pieces if same else [])
    a, b = Side.of(a, tokenizers.a_size), Side.of(b, tokenizers.b_size)
    over_a, over_b = a.covered_by(b), b.covered_by(a)
    if not len(a.ids):
        none = np.zeros(0, np.int64)
        over_a = over_b = none
    a.set_groups(b.start[over_a] == a.start)
    b.set_groups(a.start[over_b] == b.start)
    inside = np.flatnonzero(~b.opens)  # pairs that begin together are known from a's side
    link_a, link_b = np.concatenate([np.arange(len(a.ids)), over_b[inside]]), np.concatenate([over_a, inside])
    order = np.argsort(link_a, kind="stable")
    return Aligned(a, b, link_a[order], link_b[order])


def _number_text(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each number below n in decimal, one row of characters for each, and its length."""
    text = np.char.encode(np.arange(n).astype(str))
    return text.view(np.uint8).reshape(n, -1), np.char.str_len(text)


class GroupDigests:
    """SHA-256 of each text's groups, written as ids like ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, largest_id: int):
        digits, size = _number_text(largest_id + 1)
        self._rows = np.concatenate([digits, np.zeros((len(digits), 1), np.uint8)], axis=1)
        self._size = size + 1

    def _written(self, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
        rows = self._rows[ids]
        rows[np.arange(len(ids)), self._size[ids] - 1] = marks
        return rows

    def of(self, aligned: Aligned) -> list[str]:
        a, b = aligned.a, aligned.b
        if not len(a.ids):
            return [""] * (len(a.first) - 1)
        last_a, last_b = np.append(a.opens[1:], True), np.append(b.opens[1:], True)
        # A group's tokens follow the other side's tokens of all groups before it; b's also follow a's of their own.
        at_a = np.arange(len(a.ids)) + np.flatnonzero(b.opens)[a.group]
        at_b = np.arange(len(b.ids)) + np.append(np.flatnonzero(a.opens)[1:], len(a.ids))[b.group]
        rows = np.empty((len(a.ids) + len(b.ids), self._rows.shape[1]), np.uint8)
        rows[at_a] = self._written(a.ids, np.where(last_a, ord("|"), ord(",")))
        rows[at_b] = self._written(b.ids, np.where(last_b, ord(";"), ord(",")))
        size = np.empty(len(rows), np.int64)
        size[at_a], size[at_b] = self._size[a.ids], self._size[b.ids]
        text = rows[np.arange(rows.shape[1]) < size[:, None]]
        ends = np.append(0, np.cumsum(size))[a.first + b.first]
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _read(*paths: str) -> tuple[bytes, ...]:
    out = []
    for p in paths:
        with open(p, "rb") as f:
            out.append(f.read())
    return tuple(out)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, _, offsets in text_slices(batch.column("text"), CHUNK_BYTES):
        yield batch.slice(row, len(offsets) - 1)


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """(doc_id, groups) for every row of docs: the ids of both sides in each group of its text.

    A text that is null or empty, or that one of the tokenizers doesn't keep as it is, has no groups.
    byte_vocabulary and piece_model are paths, of a byte-level BPE vocabulary in JSON and of a sentencepiece model.
    """
    files = docs.sparkSession.sparkContext.broadcast(_read(byte_vocabulary, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        for batch in batches:
            for part in _slices(batch):
                found = align_texts(part.column("text").to_pylist(), tokenizers)
                sides = [pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(s.opens), len(s.ids)), pa.int32()), pa.array(s.ids, pa.int32())) for s in (found.a, found.b)]
                groups = pa.ListArray.from_arrays(pa.array(found.groups_first, pa.int32()), pa.StructArray.from_arrays(sides, names=["a", "b"]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), groups], names=["doc_id", "groups"])

    return _texts(docs).mapInArrow(run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


_DOC = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("n_pairs", pa.int64()), ("groups_sha256", pa.string())])
_CHUNK = (
    "chunk long, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, n_pairs: long, groups_sha256: string>>,"
    " pairs array<long>, counts array<long>, doc_pairs binary, times binary"
)


def _whole_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of docs.

    A link is a pair of overlapping tokens. Links with the same two ids are counted over all documents: count_sum adds up these counts over
    the document's links, and n_best is the number of links whose a id is linked to their b id as often as any other. groups_sha256
    digests the ids of all groups (``GroupDigests``).

    A text that is null or empty, or that one of the tokenizers doesn't keep as it is, has no tokens: its numbers are 0 and its
    digest is empty. Rows with equal or null doc_ids are aligned like any others. Other columns of docs are not read.

    byte_vocabulary and piece_model are paths, as for token_groups; ids must be below 2^31. Special tokens in a text are plain text.
    """
    files = docs.sparkSession.sparkContext.broadcast(_read(byte_vocabulary, piece_model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        digests = GroupDigests(max(len(tokenizers.a_size), len(tokenizers.b_size)))
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _slices(batch):
                found = align_texts(part.column("text").to_pylist(), tokenizers)
                pairs, of_link, counts = np.unique(found.a.ids[found.link_a] << 32 | found.b.ids[found.link_b], return_inverse=True, return_counts=True)
                links = found.links_first
                text = np.repeat(np.arange(len(links) - 1), np.diff(links))
                in_doc, times = np.unique(text << 32 | of_link, return_counts=True)
                n_pairs = np.diff(np.searchsorted(in_doc >> 32, np.arange(len(links))))
                numbers = [np.diff(found.a.first), np.diff(found.b.first), np.diff(found.groups_first), np.diff(links), n_pairs]
                rows = pa.StructArray.from_arrays([part.column("doc_id"), *map(pa.array, numbers), pa.array(digests.of(found))], fields=list(_DOC))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), _whole_list(rows), _whole_list(pa.array(pairs)), _whole_list(pa.array(counts)), *(pa.array([x.astype(np.uint32).tobytes()]) for x in (in_doc & 0xFFFFFFFF, times))],
                    names=["chunk", "docs", "pairs", "counts", "doc_pairs", "times"],
                )
                chunk += 1

    chunks = cut_lineage(_texts(docs).mapInArrow(encode, _CHUNK))
    named = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select("chunk", "at", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = named.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = named.join(known, "pair").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("at", "total", "best"))).alias("known"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("docs").slice(i, 1).flatten()
                known = batch.column("known").slice(i, 1).flatten()
                at, times = (np.frombuffer(batch.column(c)[i].as_py(), np.uint32).astype(np.int64) for c in ("doc_pairs", "times"))
                doc = np.repeat(np.arange(len(rows)), rows.field("n_pairs").to_numpy())
                best, total = np.zeros((2, len(rows)), np.int64)
                if len(at):
                    np.add.at(best, doc, times * known.field("best").to_numpy(zero_copy_only=False)[at])
                    np.add.at(total, doc, times * known.field("total").to_numpy()[at])
                found = {c: rows.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                yield pa.RecordBatch.from_pydict(found | {"n_best": best, "count_sum": total, "groups_sha256": rows.field("groups_sha256")})

    return chunks.drop("pairs", "counts").join(answers, "chunk", "left").mapInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
