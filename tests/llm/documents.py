"""Made-up documents for the tests: prose from a fixed seed, copies, and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = {"en": "the of and ing er tion an re is to st ed".split(), "de": "der die und ung sch ein en ge ver ä ß ich".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    """Invented words of a language's syllables, with full stops and line ends."""
    out = []
    for i in range(words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        out.append(word + (rng.choice([".", ".\n", ","]) if i % 9 == 8 else ""))
    return " ".join(out)


def table(spark, texts, lang=None):
    """A documents table of these texts, numbered from 0; a text may also be a (doc_id, text) pair."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, "a", None if t is None else len(t)) for i, t in rows], SCHEMA).repartition(3)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty and white texts, one word, copies, a near copy, shared passages and a long text."""
    rng = random.Random(seed)
    base, passage = prose(rng, 120), prose(rng, 70)
    words = base.split(" ")
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [
        None, "", " \t\n\x0b ", "word", "Word", "two  words", base, base, near, base.upper(),
        prose(rng, 40) + " " + passage, passage + "\n" + prose(rng, 30), prose(rng, 25) + passage + prose(rng, 9),
        "again " * 300, "é" * 900, "a b " * 10, prose(rng, 5000), prose(rng, 80, "de"), "x y z", "same line\nsame line\n\nsame line",
    ]
