"""The prefix tree of conversations: what they begin with in common, and what sharing it would save.

A node stands for the first d turns (role and text) of at least one conversation; the root, with no turns, belongs to all. SQL's ROLLUP over
columns that hold one turn each aggregates all prefixes in one pass, and ``grouping_id`` tells their lengths. There are
``BLOCK`` such columns. A longer conversation goes on in further rows, each keyed by the node where the row before it ends,
so any length fits and still takes one pass.

Nodes are told apart by 128 bits: four sums over the turns so far, each of a hash of position, role and text. Sums grow
along a conversation without knowing the rest, so a row's key needs no other row's result.

Sums over a subtree need every node once, but a rollup sees conversations. Each node is therefore charged to its smallest
member, and ``told`` counts the words that a conversation shares with smaller ones. A first rollup
finds that number for each conversation, a second one adds it up:
words saved below a node = sum of told over its other members, less the words before the node's own turn for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staydesk.operators.prefix import keyed_prefix_sums, keyed_row_index
from staydesk.session import cut_lineage

BLOCK = 8
TURN_RANGE = 4096  # turns that one task orders at a time
ID_RANGE = 4096  # ids that are joined into one text at a time

_KEY = ["k0", "k1", "k2", "k3"]
_SEEN = ["p0", "p1", "p2", "p3"]
_TURNS = [f"t{i}" for i in range(BLOCK)]
_ROLLUP = """
SELECT block, {seen}, before, {turns}, CAST({size} - bit_count(grouping_id()) AS INT) AS level, {measures}
FROM {{rows}}
GROUP BY block, {seen}, before, ROLLUP ({turns})
"""


def _hashes() -> list[Column]:
    """A turn's four numbers below 2^32, which also depend on its position."""
    x, y = F.xxhash64("at", "role", "text"), F.xxhash64(F.lit("second"), "text", "role", "at")
    return [part for h in (x, y) for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF))]


def _block_rows(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row for every BLOCK turns of a conversation: what came before them, the turns, and the conversation's length and words."""
    t = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    placed = keyed_row_index(t, ["conv_id"], "turn", "at", ties=["role", "text"], block=TURN_RANGE)
    # Without texts the rows are narrow; they are written once, as the sums below read them twice.
    own = placed.select("conv_id", "at", *[h.alias(k) for h, k in zip(_hashes(), _KEY, strict=True)], F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    sums = keyed_prefix_sums(
        cut_lineage(own),
        ["conv_id"],
        "at",
        {**dict(zip(_SEEN, _KEY, strict=True)), "before": "words", "turns_before": F.lit(1)},
        inclusive=False,
        totals={"before": "total", "turns_before": "length"},
        block=TURN_RANGE,
    )
    # None of the sums falls from one turn to the next, so a block's least ones are those before it.
    rows = sums.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        *[F.min(c).alias(c) for c in (*_SEEN, "before")],
        *[F.max(F.when(F.col("at") % BLOCK == i, F.struct(*_KEY, "words"))).alias(c) for i, c in enumerate(_TURNS)],
        F.max("total").alias("total"),
        F.max("length").alias("length"),
    )
    if members is None:
        return rows
    silent = members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(t.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", *_SEEN, "before", "total", "length")]), allowMissingColumns=True)


def _rolled_up(rows: DataFrame, **measures: str) -> DataFrame:
    """Measures of every node, with its depth, key, parent's key and the words before its last turn (``shared``)."""
    query = _ROLLUP.format(seen=", ".join(_SEEN), turns=", ".join(_TURNS), size=BLOCK, measures=", ".join(f"{m} AS {c}" for c, m in measures.items()))
    found = rows.sparkSession.sql(query, rows=rows)
    # A conversation that ends inside the block has no turn in the columns after; a later block begins at a node known from the one before.
    last = F.coalesce(*[F.when(F.col("level") == i + 1, F.col(c)) for i, c in enumerate(_TURNS)])
    found = found.withColumn("last", last).where(F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("block") == 0)))

    def so_far(field: str) -> Column:
        return sum((F.coalesce(F.col(c)[field], F.lit(0)) for c in _TURNS), F.lit(0).cast("long"))

    keys = [(F.col(p) + so_far(k)) for p, k in zip(_SEEN, _KEY, strict=True)]
    return found.select(
        (F.col("block") * BLOCK + F.col("level")).alias("depth"),
        F.struct(*[key.alias(k) for key, k in zip(keys, _KEY, strict=True)]).alias("node"),
        F.when(F.col("last").isNotNull(), F.struct(*[(key - F.col("last")[k]).alias(k) for key, k in zip(keys, _KEY, strict=True)])).alias("parent"),
        (F.col("before") + so_far("words") - F.coalesce(F.col("last")["words"], F.lit(0))).alias("shared"),
        *measures,
    )


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each node, comma between them, from rows that are sorted by node and place."""
    node, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], _NODE), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if n == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield done()
                node, digest = n, hashlib.sha256()
            digest.update(ids.encode())
    if node is not None:
        yield done()


_NODE = pa.struct([(k, pa.int64()) for k in _KEY])


def _end_digests(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end: a digest of their ids in ascending order, comma between them.

    Ids are first joined by ranges; a node's digest then reads these texts one after another and never holds them together.
    """
    last = rows.where(F.col("length") <= (F.col("block") + 1) * BLOCK)
    key = [(F.col(p) + sum((F.coalesce(F.col(c)[k], F.lit(0)) for c in _TURNS), F.lit(0).cast("long"))).alias(k) for p, k in zip(_SEEN, _KEY, strict=True)]
    ends = last.select(F.struct(*key).alias("node"), "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("place"))
    texts = ends.groupBy("node", "place").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "place").select("node", "ids").mapInArrow(_digest_sorted, f"node struct<{', '.join(f'{k}: long' for k in _KEY)}>, ends_sha256 string")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    turns: conv_id, turn, role, text. A conversation's turns follow one another by turn, null first, and those of equal turn by role and text. A null
    role or text is empty; turns without a conv_id belong to no conversation and are left out. Other columns are not read.
    members: conversations (conv_id) to count even if they have no turns; they end at the root.

    conv_id is the node's smallest member, n_convs their number, parent_conv_id the parent's conv_id (null for the root). n_leaves counts the
    childless nodes of the subtree, the node itself included. saved_tokens is what a model would not read again if it read every node once instead of
    every conversation: over the subtree, the words of each node's last text times its other members. ends_sha256 digests the ids of the
    conversations that end at the node. Without any conversation there is no node.
    """
    rows = cut_lineage(_block_rows(turns, members))
    # Nodes are charged to their smallest member. Its share of the tree begins at the least depth, with the least words before it.
    first = _rolled_up(rows, conv_id="min(conv_id)", longest="max(length)")
    charged = first.groupBy("conv_id").agg(F.min("shared").alias("told"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    known = rows.join(charged.withColumnRenamed("conv_id", "by"), F.col("conv_id") == F.col("by"), "left")
    known = known.select(*rows.columns, F.coalesce("told", "total").alias("told"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = cut_lineage(_rolled_up(known, first="min(struct(conv_id, told))", n_convs="count(1)", told="sum(told)", n_leaves="sum(leaf)"))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    found = nodes.join(children, "node", "left").join(_end_digests(rows), "node", "left").join(parents, "parent", "left")
    return found.select(
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("told") - F.col("first.told") - (F.col("n_convs") - 1) * F.col("shared")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
