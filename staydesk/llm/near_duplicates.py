"""Near-duplicate texts: MinHash bands find candidates, odd sketches judge them, full sets confirm.

A text's set holds its distinct runs of five words, A-Z in lower case; a text of fewer
words has its whole sequence as its one member. Two texts are linked when their
sets' Jaccard similarity is at least 3/4, and a component is everything that links reach.

1. Texts with equal sets are one node, so exact copies cost one row each.
2. ``SAMPLES`` MinHash values per node are cut into bands of three. Nodes at the threshold
   share no band with a probability of 2e-8.
3. The samples are folded into a parity bitmap (an odd sketch). The share of bits that
   differ between two bitmaps gives their similarity closely when it is high. Nodes of one
   band value whose estimate is at least 1/2 (more than five standard errors below the
   threshold) fall into one family.
4. Inside a family, links are confirmed on the full sets. A pair that other links already
   connect needs no test, so what leaves a task is a forest, never all pairs.

A band value or a family with more than ``BLOCK`` nodes is cut into blocks, and each pair of blocks
meets in a group of its own; no task ever holds more than two blocks of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.llm.words import mix, seeds, text_slices, windows, words_of
from staydesk.operators.components import edge_components
from staydesk.session import cut_lineage

SHINGLE = 5
SAMPLES = 96
BAND = 3
SKETCH_BITS = 512
BLOCK = 1024
NEAR_ESTIMATE = 0.5

_MULTIPLIERS = (seeds(SAMPLES, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeds(SAMPLES, 12) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, member hashes, offsets): each text's set as sorted 64-bit hashes."""
    for row, data, offsets in text_slices(column):
        words = words_of(data, offsets, lower=True)
        counts = words.counts
        texts = np.arange(len(counts))
        runs = windows(words.hashes, SHINGLE)
        owner = np.repeat(texts, counts)
        whole = np.flatnonzero(owner[SHINGLE - 1 :] == owner[: len(owner) - SHINGLE + 1]) if len(runs) else np.zeros(0, np.int64)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        alone = np.zeros(len(short), np.uint64)
        for k, t in enumerate(short):
            alone[k] = windows(words.hashes[words.first[t] : words.first[t + 1]], int(counts[t]))[0] + np.uint64(counts[t])
        owners = np.concatenate([owner[whole], short])
        members = np.concatenate([runs[whole], alone])
        order = np.lexsort((members, owners))
        owners, members = owners[order], members[order]
        keep = np.ones(len(members), bool)
        keep[1:] = (owners[1:] != owners[:-1]) | (members[1:] != members[:-1])
        yield row, members[keep], np.searchsorted(owners[keep], np.arange(len(counts) + 1))


def minhash(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values for each non-empty set that begins at starts (rows of a uint32 matrix)."""
    small = (members >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), SAMPLES), np.uint32)
    for i in range(SAMPLES):
        out[:, i] = np.minimum.reduceat((small ^ _SHIFTS[i]) * _MULTIPLIERS[i], starts)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a bitmap: every (position, value) flips one bit."""
    where = mix(samples.astype(np.uint64) + seeds(SAMPLES, 13)) % np.uint64(SKETCH_BITS)
    flat = (np.arange(len(samples))[:, None] * SKETCH_BITS + where.astype(np.int64)).ravel()
    odd = np.bincount(flat, minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS).astype(np.uint8), axis=1)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch to many, from the bits in which they differ."""
    apart = np.bitwise_count(one.view(np.uint64) ^ many.view(np.uint64)).sum(axis=1, dtype=np.int64)
    share = np.minimum(2.0 * apart / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / 2 * np.log1p(-share) / (2 * SAMPLES)


_SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, sketch binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size and a 128-bit hash of its set, its band keys and its odd sketch."""
    for batch in batches:
        for row, members, offsets in shingle_sets(batch.column("text")):
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((len(sizes), SAMPLES // BAND), np.uint64)
            sketch = np.zeros((len(sizes), SKETCH_BITS // 8), np.uint8)
            if len(full):
                starts = offsets[:-1][full]
                keys[0, full] = np.add.reduceat(members, starts)
                keys[1, full] = np.add.reduceat(mix(members), starts)
                samples = minhash(members, starts)
                own = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), (len(full), bands.shape[1]))
                for i in range(BAND):
                    own = mix(own + samples[:, i::BAND])
                bands[full] = own
                sketch[full] = odd_sketch(samples)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1]), pa.int32()), pa.array(bands.view(np.int64).ravel())),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands", "sketch"],
            )


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by keys into one table per key."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        change = np.zeros(max(len(table) - 1, 0), bool)
        for k in keys:
            v = table.column(k).to_numpy()
            change |= v[1:] != v[:-1]
        cuts = np.r_[0, np.flatnonzero(change) + 1]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def in_blocks(rows: DataFrame, key: str, node: str = "node", block: int = BLOCK) -> DataFrame:
    """Deal the rows of each key into groups (key, ``left``, ``right``) in which every two of them meet.

    Keys with one row are dropped. A key of up to ``block`` rows is one group; a larger
    one is cut into blocks, and each pair of blocks is a group.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / block).cast("int")
    own = F.pmod(F.xxhash64(node), parts).cast("int")
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(F.least(i, own).alias("left"), F.greatest(i, own).alias("right")))
    dealt = rows.join(sizes, key).withColumn("_groups", F.when(parts == 1, F.array(F.struct(F.lit(0).alias("left"), F.lit(0).alias("right")))).otherwise(others))
    return dealt.withColumn("_group", F.explode("_groups")).select(*rows.columns, "_group.left", "_group.right")


def _forest(nodes: np.ndarray, near) -> tuple[list[int], list[int]]:
    """Links that connect all nodes which near connects. near(i, others) tests node i against others."""
    label = np.arange(len(nodes))
    one, two = [], []
    for i in range(len(nodes)):
        rest = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if not len(rest):
            continue
        for j in rest[near(i, rest)]:
            if label[j] != label[i]:
                one.append(nodes[i])
                two.append(nodes[j])
                label[label == label[j]] = label[i]
    return one, two


def _near_sketches(group: pa.Table) -> tuple[list[int], list[int]]:
    nodes = group.column("node").to_numpy()
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
    return _forest(nodes, lambda i, rest: estimate(sketch[i], sketch[rest]) >= NEAR_ESTIMATE)


def _near_sets(group: pa.Table) -> tuple[list[int], list[int]]:
    nodes = group.column("node").to_numpy()
    sets = [members[a:b] for _, members, at in shingle_sets(group.column("text")) for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rest), bool)
        close = np.flatnonzero((sizes[rest] > 0) & (4 * np.minimum(sizes[rest], sizes[i]) >= 3 * np.maximum(sizes[rest], sizes[i])))
        if len(close) and sizes[i]:
            members = np.concatenate([sets[j] for j in rest[close]])
            at = np.minimum(np.searchsorted(sets[i], members), sizes[i] - 1)
            size = sizes[rest[close]]
            shared = np.add.reduceat((sets[i][at] == members).astype(np.int64), np.r_[0, np.cumsum(size)[:-1]])
            out[close] = 100 * shared >= 75 * (size + sizes[i] - shared)
        return out

    return _forest(nodes, near)


def _link(rows: DataFrame, key: str, near: Callable[[pa.Table], tuple[list[int], list[int]]]) -> DataFrame:
    """Links (src, dst) that near finds in each group of in_blocks, read group after group."""
    keys = [key, "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for group in _groups(batches, keys):
            one, two = near(group)
            src += one
            dst += two
            if len(src) > 50_000:
                yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
                src, dst = [], []
        yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set), component_id and kept.

    component_id is the smallest doc_id reachable over links, the document's own included;
    kept says that it is that document. Texts that are null or without a word have an
    empty set, link to nothing and are kept. Rows that repeat a doc_id give a row each and
    share their component. A null doc_id keeps its row, with a null component_id, and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(_signatures, _SIGNATURES))
    key = ["set_low", "set_high"]
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = named.groupBy(*key).agg(F.min_by(F.struct("bands", "sketch"), "doc_id").alias("own"), F.min("doc_id").alias("node"))
    nodes = cut_lineage(nodes.select(*key, "node", "own.bands", "own.sketch"))
    bands = in_blocks(nodes.select("node", F.explode("bands").alias("band")), "band")
    family = edge_components(_link(bands.join(nodes.select("node", "sketch"), "node"), "band", _near_sketches))
    members = texts.join(family.select(F.col("id").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    links = _link(in_blocks(members.withColumnRenamed("doc_id", "node"), "family"), "family", _near_sets)
    equal = named.join(nodes.select(*key, "node"), key).where("doc_id <> node").select(F.col("node").alias("src"), F.col("doc_id").alias("dst"))
    found = edge_components(links.unionByName(equal)).withColumnRenamed("id", "doc_id")
    out = signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one document of each component, that with the smallest doc_id.

    Rows without a doc_id stay. Where the kept doc_id is repeated, all its rows stay.
    """
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
