"""Batches checked against a stored index, compared with one run over all of them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from staydesk.llm import repeated_bytes, suffix_index
from tests.llm.documents import odd_texts, prose, table


def test_levels_merge_geometrically():
    assert [suffix_index.levels_of(n) for n in range(1, 9)] == [[1], [2], [3, 2], [4], [5, 4], [6, 4], [7, 6, 4], [8]]


def test_batches_find_what_one_run_finds(spark, scratch):
    rng = random.Random(3)
    shared = [prose(rng, 90) for _ in range(4)]
    texts = [*odd_texts(), *(f"{prose(rng, 30)} {rng.choice(shared)} {prose(rng, 30)}" for _ in range(20))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    batches = [rows[i::4] for i in range(4)]
    result = lambda df: Counter((*r[:4], bytes(r["kept"])) for r in df.collect())
    for n, own in enumerate(batches, 1):
        docs = table(spark, own)
        got = result(suffix_index.remove_known(docs, scratch, n, 3))
        suffix_index.add_batch(docs, scratch, n)
        suffix_index.add_batch(docs, scratch, n)
        ids = {i for i, _ in own}
        whole = repeated_bytes.remove_repeats(table(spark, [r for b in batches[:n] for r in b]), 3)
        assert got == result(whole.where(whole["doc_id"].isin(*ids)))
    assert result(suffix_index.remove_known(docs, scratch, n, 3)) == got
    assert any(r[2] for r in got)


def test_batches_follow_one_another(spark, scratch):
    docs = table(spark, ["text", None])
    with pytest.raises(ValueError):
        suffix_index.add_batch(docs, scratch, 2)
    suffix_index.add_batch(docs.limit(0), scratch, 1)
    assert suffix_index.remove_known(docs, scratch, 2, 2).count() == 2
