"""SimHash fingerprints and a search for all fingerprints within a Hamming radius.

Terms are single words and pairs of neighbouring words; a word weighs as much as it
has bytes (at most 12), a pair as much as both, because long words say more about a
text than short ones. Every term hash votes with its weight for or against each of
the 128 bits. Without any word, the fingerprint is all zeros.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.llm.words import text_slices, windows, words_of

BITS = 128
MAX_WEIGHT = 12
_VOTE_ROWS = 1 << 15


def simhash(column: pa.Array) -> np.ndarray:
    """Fingerprints of a column of texts as rows of BITS / 8 bytes; null counts as empty."""
    out = np.zeros((len(column), BITS // 8), np.uint8)
    for row, data, offsets in text_slices(column):
        words = words_of(data, offsets)
        if not len(words.hashes):
            continue
        weight = np.minimum(words.end - words.start, MAX_WEIGHT).astype(np.float32)
        owner = np.repeat(np.arange(len(offsets) - 1), words.counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        hashes = np.concatenate([words.hashes, windows(words.hashes, 2)[inner]])
        weights = np.concatenate([weight, weight[inner] + weight[inner + 1]])
        owners = np.concatenate([owner, owner[inner]])
        order = np.argsort(owners, kind="stable")
        votes = _votes(hashes[order], weights[order], owners[order], len(offsets) - 1)
        out[row : row + len(offsets) - 1] = np.packbits(votes > 0, axis=1)
    return out


def _votes(hashes: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the weighted sum of +1 and -1 for each bit of its term hashes."""
    total = np.zeros((texts, BITS), np.float32)
    for at in range(0, len(hashes), _VOTE_ROWS):
        own = owners[at : at + _VOTE_ROWS]
        h = hashes[at : at + _VOTE_ROWS]
        wide = np.stack([h, h * np.uint64(0x9FB21C651E98DF25) ^ (h >> np.uint64(28))], axis=1)
        signs = np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32)
        signs -= 0.5
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(own)], strict=True):
            total[own[a]] += weights[at + a : at + b] @ signs[a:b]
    return total


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the two term vectors, 0 to 1, from the share of differing bits."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return np.maximum(0.0, np.cos(math.pi * apart / BITS))


def _hex(prints: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in prints]


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the hexadecimal SimHash of its text as an added column ``fingerprint``.

    Null and empty texts get the all-zero fingerprint; equal texts get equal ones. A
    column of that name in docs is replaced.
    """
    docs = docs.drop("fingerprint")
    schema = docs.withColumn("fingerprint", F.lit("")).schema
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(_hex(simhash(b.column(at))), pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All (query fingerprint, fingerprint, distance) with at most ``radius`` differing bits.

    Both inputs need a column ``fingerprint`` of hexadecimal text; repeated and null ones count
    once and not at all. The bits are cut into radius + 1 blocks: two fingerprints
    within the radius agree on at least one whole block, so one table per block,
    keyed by that block first, finds every pair. A pair is reported by the
    first block on which it agrees.
    """
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 1)) for i in range(radius + 2)]
    if radius + 1 > digits:
        raise ValueError(f"radius must be below {digits}")

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = F.array(*[F.substring(F.col(name), a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)])
        own = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return own.select(name, F.posexplode(blocks).alias("block", "part"))

    halves = [(1, 16), (17, 16)]
    as_long = lambda name, a, n: F.conv(F.substring(F.col(name), a, n), 16, -10).cast("long")
    distance = sum((F.bit_count(as_long("query", a, n).bitwiseXOR(as_long("fingerprint", a, n))) for a, n in halves), F.lit(0))
    earlier = F.lit(False)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        same = F.substring("query", a + 1, b - a) == F.substring("fingerprint", a + 1, b - a)
        earlier = earlier | ((F.col("block") > i) & same)
    pairs = tables(queries, "query").join(tables(prints, "fingerprint"), ["block", "part"])
    return pairs.where(~earlier).select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius)


def with_next_edit(docs: DataFrame, buckets: int) -> DataFrame:
    """Fingerprint every text, and the same text with its last third overwritten.

    The last floor(n / 3) characters give way to the first as many (or all) of the next
    document, where documents follow one another by descending doc_id and the last
    is followed by the first. This measures how far the fingerprint of an edited text moves.
    Null texts count as empty, null ids as the smallest; rows with equal ids
    follow one another by text. A single document is its own next one.

    The ids are cut into ranges of about equal row counts. Each range also gets the
    one document that precedes it, so texts are shuffled once and read in order.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(rows.agg(F.percentile_approx("place", F.array(*map(F.lit, steps)) if steps else F.array(F.lit(0.5)), 10_000)).first()[0] or []))
    bucket = F.lit(0)
    if steps and bounds:
        bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("place")))
    tops = {r["bucket"]: r["top"] for r in rows.groupBy(bucket.alias("bucket")).agg(F.max("place").alias("top")).collect()}
    used = sorted(tops)
    before = {b: used[i - 1] for i, b in enumerate(used)}  # the first range follows the last
    lends = F.array(*[F.struct(F.lit(tops[before[b]]).alias("top"), F.lit(b).alias("to")) for b in used]) if used else None
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if lends is None:
        return docs.sparkSession.createDataFrame([], schema)
    copies = F.filter(lends, lambda x: x["top"] == F.col("place"))
    dealt = rows.select(
        "place", "doc_id", "text",
        F.explode(F.concat(F.array(F.struct(bucket.alias("to"), F.lit(True).alias("own"))), F.transform(copies, lambda x: F.struct(x["to"].alias("to"), F.lit(False).alias("own"))))).alias("at"),
    ).select("at.to", "at.own", "place", "doc_id", "text")
    return dealt.repartition(len(used), "to").sortWithinPartitions("to", "own", "place", "text").mapInArrow(_edit_batches, schema)


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range, the lent document first, then by ascending id: each row's next document is the row before it."""
    last_text, last_print = "", np.zeros((1, BITS // 8), np.uint8)
    for batch in batches:
        for part in _parts(batch):
            texts = part.column("text").to_pylist()
            own = np.flatnonzero(part.column("own").to_numpy(zero_copy_only=False))
            before = [last_text, *texts[:-1]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + before[i][: len(texts[i]) // 3] for i in own]
            prints = np.concatenate([last_print, simhash(part.column("text"))])
            edited_prints = simhash(pa.array(edited, pa.string()))
            last_text, last_print = texts[-1], prints[-1:]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(own)),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(_hex(prints[1:][own]), pa.string()),
                    pa.array(_hex(edited_prints), pa.string()),
                    pa.array(likeness(prints[1:][own], edited_prints)),
                    pa.array(likeness(prints[1:][own], prints[:-1][own])),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def _parts(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)
