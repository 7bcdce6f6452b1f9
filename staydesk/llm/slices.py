"""Ask, for many keys of every slice of a corpus, whether other slices hold them too.

Documents are dealt into slices by ranges of doc_id, so the order of slices is that of the
documents. An id that very many rows share, null among them, is spread over several slices by a hash of the text. A slice packs its distinct keys by bin (a part of the key's hash) into one
binary value per bin; a bin's task sees the keys of all slices, each once per slice
however often it repeats there, and answers with a bitmap in the same order. So
a passage that a third of all documents share costs one key per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASK = "bin int, slice int, kind int, keys binary"
REPLY = "slice int, bin int, kind int, found binary"
SLICE_TEXT = 1 << 23  # one task holds a slice in memory, with up to 20 bytes for each byte of text
PASS = -1  # kind of a row that a bin hands back as it is


def slice_count(docs: DataFrame) -> int:
    """How many slices docs make: as many as a shuffle has partitions, and more where a slice would hold over SLICE_TEXT bytes of text."""
    n_bytes = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // SLICE_TEXT))


def in_slices(docs: DataFrame, slices: int, carry: Sequence[str] = ()) -> DataFrame:
    """(slice, place, tie, doc_id, text, rest) with about equal numbers of documents per slice, in order of doc_id.

    A null doc_id comes first (place is then the smallest long); a null text is empty. Rows with equal ids are in order of tie, a hash of
    the text. rest is a struct of the columns to carry along; without any, it is left out. Columns may have any name.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rest = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("rest")] if carry else []
    rows = docs.select(place.alias("place"), F.xxhash64(text).alias("tie"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *rest)
    steps = [i / slices for i in range(1, slices)] or [0.5]
    found = rows.agg(F.percentile_approx("place", steps, 100 * slices)).first()[0]
    bounds = np.array(sorted(found or []), np.int64)  # an id with many rows is here several times

    @F.pandas_udf("int")
    def slice_of(place: pd.Series, tie: pd.Series) -> pd.Series:
        first, after = (np.searchsorted(bounds, place.to_numpy(), side) for side in ("left", "right"))
        share = ((tie.to_numpy() >> 32) + (1 << 31)) / (1 << 32)
        return pd.Series((first + (share * (after - first)).astype(np.int64)).astype(np.int32))

    return rows.select(slice_of("place", "tie").alias("slice"), *rows.columns)


def pack(slice_id: int, kind: int, keys: np.ndarray, bins: np.ndarray, n_bins: int) -> dict[str, list]:
    """ASK rows for distinct keys, dealt by bins; unpack puts the answers back in the order of keys."""
    order = np.argsort(bins, kind="stable")
    cuts = np.searchsorted(bins[order], np.arange(n_bins + 1, dtype=bins.dtype))
    used = np.flatnonzero(np.diff(cuts))
    return {
        "bin": used.tolist(),
        "slice": [slice_id] * len(used),
        "kind": [kind] * len(used),
        "keys": [keys[order[cuts[b] : cuts[b + 1]]].tobytes() for b in used],
    }


def unpack(replies: pa.Table, kind: int, bins: np.ndarray) -> np.ndarray:
    """The answers to one slice's keys, in the order in which pack got them."""
    order = np.argsort(bins, kind="stable")
    rows = sorted((b, f) for b, k, f in zip(*(replies.column(c).to_pylist() for c in ("bin", "kind", "found")), strict=True) if k == kind)
    out = np.zeros(len(bins), bool)
    if rows:
        out[order] = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=n) for (_, f), n in zip(rows, np.unique(bins, return_counts=True)[1], strict=True)]).astype(bool)
    return out


def answer(asked: DataFrame, find: Callable[[list[np.ndarray]], list[np.ndarray]], dtype: type) -> DataFrame:
    """Reply to ASK rows bin by bin.

    find gets the key arrays of a bin, in the order of their slices, and returns a boolean
    array for each. Rows of kind PASS come back unchanged.
    """

    def run(rows: pa.Table) -> pa.Table:
        kinds = rows.column("kind").to_numpy()
        slices = rows.column("slice").to_numpy()
        keys = rows.column("keys").to_pylist()
        asks = [i for i in np.argsort(slices, kind="stable") if kinds[i] != PASS]
        found = find([np.frombuffer(keys[i], dtype) for i in asks]) if asks else []
        for i, f in zip(asks, found, strict=True):
            keys[i] = np.packbits(f).tobytes()
        return pa.table({"slice": rows.column("slice"), "bin": rows.column("bin"), "kind": rows.column("kind"), "found": pa.array(keys, pa.binary())})

    return asked.groupBy("bin").applyInArrow(run, REPLY)


def doc_rows(docs: pa.Table, batch_rows: int = 4096) -> Iterator[pa.Table]:
    """The documents of a slice in order, some at a time."""
    rows = docs.select(["place", "tie", "text"]).append_column("row", pa.array(np.arange(len(docs))))
    ranked = rows.sort_by([("place", "ascending"), ("tie", "ascending"), ("text", "ascending")]).column("row")
    del rows
    docs = docs.take(ranked).combine_chunks()
    for i in range(0, len(docs), batch_rows):
        yield docs.slice(i, batch_rows)
