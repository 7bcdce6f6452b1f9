"""Benchmark passages in documents, against a search of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staydesk.llm import contamination
from tests.llm.documents import odd_texts, prose, table

LETTERS = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def words(text):
    return LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items):
    """(doc_id, words, hit words, items) from comparing all windows of all items with all of every document."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add("null" if item_id is None else str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    return Counter(out)


def found(spark, docs, items, filter_bits=contamination.FILTER_BITS):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.find_items(table(spark, docs), benchmark, filter_bits).collect()
    assert all(r["n_hit"] == len({i for h in r["hits"] for i in range(*h)}) for r in rows)
    return Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in rows)


def test_equals_a_search_of_all_windows(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([1, 2, 4, 5, 7, 9, 10, 11, 30, 60]))) for i in range(40)]
    items += [(7, "Again again, AGAIN!"), (None, "no id here at all"), (50, None), (51, ""), (52, " ?! "), (53, items[8][1]), (2, "same 2x same 2x " * 8)]
    docs = list(enumerate(odd_texts()))
    for i in range(60):
        part = words(rng.choice(items)[1])
        a = rng.randint(0, max(len(part) - 1, 0))
        leak = " ".join(part[a : a + rng.randint(1, 25)])
        docs.append((100 + i, f"{prose(rng, rng.randint(0, 30))} {leak.upper()}; {prose(rng, rng.randint(0, 30))}"))
    docs += [(None, items[9][1]), (None, None), (101, items[9][1]), (200, "same 2x " * 20)]
    want = by_search(docs, items)
    assert found(spark, docs, items) == want
    assert sum(n for (_, _, hit, _), n in want.items() if hit) > 30


def test_nothing_to_find(spark):
    docs = [(1, "one two"), (2, None)]
    assert found(spark, docs, []) == Counter({(1, 2, 0, ()): 1, (2, 0, 0, ()): 1})
    empty = contamination.find_items(table(spark, docs).where("doc_id > 9"), spark.createDataFrame([(1, "one two")], "item_id long, text string"))
    assert empty.count() == 0


@pytest.mark.parametrize("shared", [10, 11, 15])
def test_a_shared_span_shares_a_fingerprint_wherever_it_lies(shared):
    rng = np.random.default_rng(shared)
    span = rng.integers(0, 1 << 63, shared, dtype=np.uint64)

    def prints(before, after):
        h = np.concatenate([rng.integers(0, 1 << 63, before, dtype=np.uint64), span, rng.integers(0, 1 << 63, after, dtype=np.uint64)])
        return set(contamination.windows(h, contamination.GRAM)[contamination.fingerprints(h, np.arange(len(h), 0, -1))].tolist())

    for before in range(12):
        assert prints(before, 20) & prints(5, before)


def test_a_crowded_filter_changes_nothing(spark):
    rng = random.Random(1)
    items = [(i, prose(rng, 400)) for i in range(60)] + [(99, "two words")]
    docs = [(1, "Here: " + items[0][1]), (2, prose(rng, 3000)), (3, "some two words")]
    assert found(spark, docs, items, 1 << 15) == by_search(docs, items)
