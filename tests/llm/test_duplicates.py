"""Near duplicates and repeat removal against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staydesk.llm import near_duplicates, repeated_bytes, repeated_words
from staydesk.llm.slices import in_slices, slice_count
from tests.llm.documents import WORD, odd_texts, prose, table


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components_by_pairs(rows):
    """(doc_id, set size, component) from all pairs; rows hold distinct ids."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


def near_copies(seed, n):
    """Copies of one text, each with some words changed: the more changes, the fewer links."""
    rng = random.Random(seed)
    words = prose(rng, 150).split(" ")
    out = []
    for _ in range(n):
        own = list(words)
        for at in rng.sample(range(len(own)), rng.randint(0, 9)):
            own[at] = f"w{rng.randint(0, 99)}"
        out.append(" ".join(own))
    return out


def test_near_duplicates_equal_all_pairs(spark):
    texts = [*odd_texts(), *near_copies(5, 60), *(prose(random.Random(i), 90) for i in range(20))]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == components_by_pairs(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_families_meet_in_blocks(spark, monkeypatch):
    deal = near_duplicates.in_blocks
    monkeypatch.setattr(near_duplicates, "in_blocks", lambda rows, key: deal(rows, key, block=7))
    rows = list(enumerate(near_copies(8, 50)))
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == components_by_pairs(rows)


def test_odd_sketch_estimates_high_similarity():
    rng = np.random.default_rng(1)
    members = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    for shared in (2000, 1900, 1700):
        other = np.sort(np.concatenate([members[:shared], rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)]))
        sketch = near_duplicates.odd_sketch(near_duplicates.minhash(np.concatenate([np.sort(members), other]), np.array([0, 2000])))
        assert near_duplicates.estimate(sketch[0], sketch[1:])[0] == pytest.approx(shared / (4000 - shared), abs=0.15)


def test_rows_without_id_and_repeated_ids(spark):
    text = prose(random.Random(2), 60)
    docs = table(spark, [(None, text), (None, None), (4, text), (4, "else"), (9, text), (9, text)])
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == {(None, None, True): 2, (4, 4, True): 2, (9, 4, False): 2}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {None: 2, 4: 2}


def words_by_scan(rows):
    """Words and what is left of each text after windows of 20 seen earlier are removed."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return Counter(out)


@pytest.mark.parametrize("slices", [1, 4, 50])
def test_repeated_words_equal_a_scan(spark, slices):
    rows = list(enumerate([*odd_texts(), *near_copies(6, 15)]))
    cut = repeated_words.remove_repeats(table(spark, rows), slices)
    got = cut.select("doc_id", "n_words", "n_removed", repeated_words.single_spaced("text").alias("kept")).collect()
    assert Counter(map(tuple, got)) == words_by_scan(rows)


def test_equal_ids_are_spread_over_slices(spark):
    rng = random.Random(8)
    ids = [*[None] * 300, *[500] * 200, *range(1000, 1500)]
    rows = [(i, prose(rng, 25)) for i in ids]
    rows += [(2000 + i, text) for i, (_, text) in enumerate(rows[::10])]
    docs = table(spark, rows)
    sizes = [r["count"] for r in in_slices(docs, 10).groupBy("slice").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1.5 * len(rows) / 10
    got = Counter((r["doc_id"], r["n_removed"]) for r in repeated_words.remove_repeats(docs, 10).collect())
    assert got == Counter((i, 25 if i is not None and i >= 2000 else 0) for i, _ in rows)


def test_repeated_words_keep_white_space_and_other_columns(spark):
    text = prose(random.Random(4), 30)
    rows = [(0, text), (1, f"Begin.\n\n{text} End  here.\n"), (2, " odd\t spaces ")]
    cut = repeated_words.remove_repeats(table(spark, rows), 2, ["source", "lang"]).orderBy("doc_id").collect()
    assert [r["text"] for r in cut] == [text, "Begin.\n\nEnd  here.\n", " odd\t spaces "]
    assert [r["rest"]["source"] for r in cut] == ["a"] * 3


def test_columns_of_any_name_come_along(spark):
    docs = table(spark, [(1, "one two"), (2, None)]).withColumn("my-col", F.lit(3)).withColumn("a.b", F.lit("x")).withColumn("rest", F.lit(1.5))
    got = repeated_words.remove_repeats(docs, 2, ["my-col", "a.b", "rest"]).select("rest.*")
    assert got.columns == ["my-col", "a.b", "rest"] and {tuple(r) for r in got.collect()} == {(3, "x", 1.5)}


def test_every_planted_passage_of_400_bytes_is_cut(spark):
    rng = random.Random(12)
    planted = [p for p in (prose(rng, 150)[:n] for n in (399, 400, 401, 450, 900)) for _ in range(3)]
    # A sign of its own on both sides keeps a document's passage from going on as another's does.
    docs = [(i, f"{prose(rng, 60)}{chr(33 + i)}{p}{chr(33 + i)}{prose(rng, 60)}") for i, p in enumerate(planted)]
    got = {r["doc_id"]: r["n_removed"] for r in repeated_bytes.remove_repeats(table(spark, docs), 3).collect()}
    assert got == {i: len(p) if len(p) >= 400 else 0 for i, p in enumerate(planted)}


def bytes_by_count(rows):
    """What is left of each text's bytes after strings of 400 that start twice are removed."""
    count = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    out = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\x01" * 400
        spans = len(re.findall(b"\x01+", bytes(gone)))
        out.append((doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return Counter(out)


@pytest.mark.parametrize("slices", [1, 5])
def test_repeated_bytes_equal_a_count(spark, slices):
    sentence = prose(random.Random(7), 23)
    rows = list(enumerate([*odd_texts(), *near_copies(6, 15), f"{sentence} " * 6, f"{prose(random.Random(9), 20)} {sentence} {sentence} {sentence}"]))
    got = repeated_bytes.remove_repeats(table(spark, rows), slices).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in got) == bytes_by_count([(i, (t or "").encode()) for i, t in rows])


def test_suffix_family_finds_what_other_arrays_hold():
    rng = np.random.default_rng(2)
    arrays = [np.unique(rng.integers(0, 400, rng.integers(0, 60)).astype(np.uint64)) for _ in range(40)]
    count = Counter(k for a in arrays for k in a.tolist())
    for keys, found in zip(arrays, repeated_bytes.in_family(arrays), strict=True):
        assert found.tolist() == [count[k] > 1 for k in keys.tolist()]


def test_empty_tables(spark):
    none = table(spark, [(0, "x")]).where("doc_id > 0")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_words.remove_repeats(none, 3).count() == 0
    assert repeated_bytes.remove_repeats(none, 3).count() == 0


def test_slices_stay_small_as_the_text_grows(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")
    assert 400e6 / slice_count(docs) <= 10e6
