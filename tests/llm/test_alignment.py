"""Tokens of two tokenizers aligned byte by byte, against a plain loop over all pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from staydesk.llm import alignment
from tests.llm.documents import odd_texts, table


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def printable_bytes():
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def by_pairs(rows, files):
    """Every document's tokens on both sides, its groups and its links, from comparing byte ranges."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte_of, out = printable_bytes(), []
    for doc_id, text in rows:
        sides = []
        for ids, as_bytes in (
            (a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a.id_to_token(i))),
            (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            at, spans, joined = 0, [], b""
            for i in ids:
                joined += as_bytes(i)
                spans.append((i, at, len(joined)))
                at = len(joined)
            sides.append((spans, joined))
        (left, x), (right, y) = sides
        if not text or x != y or x != b" " + text.encode():
            left = right = []
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e] if len(left) < 3000 else None
        ends = sorted({e for _, _, e in left} & {f for _, _, f in right})
        groups = [([i for i, _, e in left if p < e <= q], [j for j, _, f in right if p < f <= q]) for p, q in zip([0, *ends], ends, strict=False)]
        out.append((doc_id, len(left), len(right), groups, links))
    return out


def written(groups):
    text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return hashlib.sha256(text.encode()).hexdigest() if groups else ""


TEXTS = [
    *[t for t in odd_texts() if t is None or len(t) < 4000],
    "Don't unbelievable tokenization, re-tokenized 1234567 x  y\n\n\tz",
    "naïve façade 漢字かな 🙂🙂 ▁ mark", "漢字かな交じり文 🙂🙂", "a<|endoftext|>b <s> </s> <0x41>", " leading and trailing  ", "ﬁ ligature", "\x00\x01",
]


def test_equals_a_loop_over_all_pairs(spark, files):
    rows = [*enumerate(TEXTS), (None, "no id"), (None, None), (3, "no id")]
    want = by_pairs(rows, files)
    count = Counter(link for *_, links in want for link in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    expected = Counter(
        (i, n_a, n_b, len(groups), len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links), written(groups)) for i, n_a, n_b, groups, links in want
    )
    assert Counter(map(tuple, alignment.align(table(spark, rows), *files).collect())) == expected
    assert sum(1 for _, n_a, *_ in want if n_a) > 15


def test_groups_hold_the_ids_of_both_sides(spark, files):
    rows = list(enumerate(TEXTS[-7:]))
    got = {r["doc_id"]: [(list(g["a"]), list(g["b"])) for g in r["groups"]] for r in alignment.token_groups(table(spark, rows), *files).collect()}
    assert got == {i: groups for i, _, _, groups, _ in by_pairs(rows, files)}


def test_empty_table_and_texts(spark, files):
    assert alignment.align(table(spark, [(1, "x")]).where("doc_id > 1"), *files).count() == 0
    assert [tuple(r) for r in alignment.align(table(spark, [(1, None)]), *files).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_chunks_are_counted_together(spark, files):
    rows = [(i, t) for i, t in enumerate(TEXTS) if t]
    one = Counter(map(tuple, alignment.align(table(spark, rows).coalesce(1), *files).collect()))
    assert Counter(map(tuple, alignment.align(table(spark, rows).repartition(9), *files).collect())) == one
