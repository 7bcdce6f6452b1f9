"""Quality rules: how far a document's characters and common words stray from its language.

Each document has two histograms: its characters by class, and its words over the most common words
of all languages plus one entry for every other word. Both are compared to
the same histograms of each language by the Jensen-Shannon distance (0 to 1). A document is
judged against the language that it is nearest to. Short documents are not judged, since their
histograms say little.

Everything here is built from SQL functions; one pass gathers the references, one applies them.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# White space, capitals, digits, sentence marks and other marks; the last hold all symbols.
CLASSES = (r"\x09-\x0D\x20", r"\p{Lu}", "0-9", r".,;:?'\"()\-", r"!#$%&*+/<=>@\\^_`{|}~\[\]")
COMMON_WORDS = 40  # per language
TRACKED_WORDS = 20_000  # size of the frequency sketch that finds them
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.55


def _only(text: str, characters: str) -> Column:
    """How many characters of a class (regular expression without brackets) the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def with_text(docs: DataFrame) -> DataFrame:
    """docs with ``_text`` (never null) and ``_marks``, what is left of it without letters other than capitals.

    All classes of characters but the letters are counted in the marks, which are a fraction of the text.
    """
    own = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    return own.withColumn("_marks", F.regexp_replace("_text", f"[^{''.join(CLASSES)}]+", ""))


def with_words(docs: DataFrame) -> DataFrame:
    """A result of with_text and ``_words``, the words in order."""
    return with_text(docs).withColumn("_words", F.array_remove(F.split("_text", SEPARATORS), ""))


def with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in runs of three which occur at least twice in the same text.

    The column ``_runs`` is an array with a hash for each run of three. Only where two are equal, the runs are
    sorted by hash with their position in the low bits; equal neighbours are the repeated ones,
    and each of them, in order, adds up to three words. Every step is a column, as the next one
    reads it more than once.
    """
    n = F.size("_runs")
    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    shifted = F.transform("_runs", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))
    places = F.transform(F.sort_array(shifted), lambda x: x.bitwiseAND(F.col("_low")).cast("int"))
    after = lambda array, i: F.get(F.col(array), i + 1)
    run = lambda p: F.get(F.col("_runs"), p)
    pairs = F.transform("_places", lambda p, i: F.when(run(p) == run(after("_places", i)), F.array(p, after("_places", i))))
    found = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))
    gaps = F.transform("_found", lambda p, i: F.least(F.coalesce(after("_found", i) - p, F.lit(3)), F.lit(3)))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x)
    ranked = counted.withColumns({"_bits": bits, "_low": low}).withColumn("_places", F.when(F.size(F.array_distinct("_runs")) < n, places))
    return ranked.withColumn("_found", found).withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_bits", "_low", "_places", "_found")


def with_counts(worded: DataFrame) -> DataFrame:
    """Add the counts of the base rules to a result of with_words."""
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words")
    runs = F.transform(F.slice("_words", F.lit(1), F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)))
    counted = worded.withColumns({"n_words": n.cast("long"), "_lines": lines, "_runs": runs})
    counted = counted.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _only("_marks", SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return with_repeated_words(counted.drop("_lines")).drop("_runs")


def _classes() -> list[Column]:
    """Characters by class, and last all others (letters)."""
    known = [_only("_marks", c) for c in CLASSES[:-1]]
    return [*known, F.length("_marks") - reduce(lambda a, b: a + b, known), (F.length("_text") - F.length("_marks")).cast("long")]


@dataclass(frozen=True)
class References:
    """Histograms of each language: shares of character classes, and of words (the last share is all other words)."""

    words: tuple[str, ...]
    characters: dict[str, tuple[float, ...]]
    word_shares: dict[str, tuple[float, ...]]


def references(docs: DataFrame) -> References:
    """Histograms of every language in docs (columns text, lang), from all its documents.

    Rows without a language or text are left out. The result has COMMON_WORDS words per language.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = with_text(known).groupBy("lang").agg(*[F.sum(c).alias(f"c{i}") for i, c in enumerate(_classes())]).collect()
    top = known.select("lang", F.explode(F.split("text", SEPARATORS)).alias("word")).where("word != ''").groupBy("lang")
    top = top.agg(F.count("*").alias("n"), F.call_function("approx_top_k", F.col("word"), F.lit(4 * COMMON_WORDS), F.lit(TRACKED_WORDS)).alias("top")).collect()
    counts = {r["lang"]: {x["item"]: x["count"] for x in r["top"]} for r in top}
    totals = {r["lang"]: r["n"] for r in top}
    words = tuple(sorted({w for c in counts.values() for w in sorted(c, key=lambda w: (-c[w], w))[:COMMON_WORDS]}))
    characters, shares = {}, {}
    for r in sums:
        if r["lang"] not in totals:
            continue
        sizes = r[1:]
        characters[r["lang"]] = tuple(s / sum(sizes) for s in sizes)
        own = [counts[r["lang"]].get(w, 0) / totals[r["lang"]] for w in words]
        shares[r["lang"]] = (*own, max(0.0, 1 - sum(own)))
    return References(words, characters, shares)


def _x_log_x(x: Column) -> Column:
    return x * F.log2(F.greatest(x, F.lit(1e-300)))


def _number_log(x: float) -> float:
    return x * math.log2(x) if x > 0 else 0.0


def self_information(own: Column) -> Column:
    """The sum of share log2 share over the entries of a histogram."""
    return F.aggregate(own, F.lit(0.0), lambda s, x: s + _x_log_x(x["share"]))


def with_common_words(counted: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """Add ``_shares``, the histogram of ``_words`` over the given words and, last, all others.

    The common words are sorted, so that each one's count is the distance from its first place to the next one's.
    """
    entry = lambda at, n: F.struct(at.cast("int").alias("at"), (n / F.greatest(F.col("n_words"), F.lit(1))).alias("share"))
    n = F.size("_common")
    found = counted.withColumn("_common", F.sort_array(F.filter("_words", lambda w: w.isin(*words))))
    found = found.withColumn("_distinct", F.array_distinct("_common"))
    found = found.withColumn("_first", F.transform("_distinct", lambda w: F.array_position("_common", w)))
    known = F.array(*map(F.lit, words))
    seen = F.transform("_distinct", lambda w, i: entry(F.array_position(known, w) - 1, F.coalesce(F.get(F.col("_first"), i + 1), n + 1) - F.get(F.col("_first"), i)))
    return found.withColumn("_shares", F.concat(seen, F.array(entry(F.lit(len(words)), F.col("n_words") - n))))


def _terms(reference: tuple[float, ...]) -> dict[str, object]:
    """What comparing with a fixed histogram needs: its shares, share log2 share of their halves, and a sum over both."""
    halves = [_number_log(q / 2) for q in reference]
    return {"shares": list(reference), "halves": halves, "fixed": sum(_number_log(q) for q in reference) / 2 - sum(halves)}


_TERMS = "struct<shares: array<double>, halves: array<double>, fixed: double>"


def jensen_shannon(own: Column, own_information: Column, reference: Column) -> Column:
    """The distance (0 to 1) between a histogram and a fixed one, given as ``_terms``.

    own holds (at, share) for the entries that are not empty, at counted from 0. The empty ones add half their share in the
    reference, so only the others need a logarithm. own_information is the sum of share log2 share over own,
    which comparing with many references needs only once.
    """
    both = F.aggregate(own, F.lit(0.0), lambda s, x: s + _x_log_x((x["share"] + F.get(reference["shares"], x["at"])) / 2) - F.get(reference["halves"], x["at"]))
    return F.sqrt(F.greatest(own_information / 2 + reference["fixed"] - both, F.lit(0.0)))


def judge(docs: DataFrame, known: References) -> DataFrame:
    """docs with the counts of the base rules, both distances, ``base_failed`` and ``kept``.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of them in repeated runs of three.
    kept: not base_failed, and near enough to some language in both histograms. Without any
    reference, the base rules decide alone. A null text has no words. Columns of docs that share a name with an added one are replaced; all
    others stay, whatever their names.

    The references are one constant array, over which each document loops, so the plan has as many expressions for many languages as for one.
    """
    own = [c for c in docs.columns if c not in _ADDED]
    counted = with_counts(with_words(docs.select("text", F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    if not known.characters:
        return _settled(own, counted.withColumns({"character_distance": F.lit(0.0), "word_distance": F.lit(0.0), "kept": ~F.col("base_failed")}))
    size = F.greatest(F.length("_text"), F.lit(1))
    classes = F.array(*[F.struct(F.lit(i).alias("at"), (c / size).alias("share")) for i, c in enumerate(_classes())])
    shares = with_common_words(counted, known.words).withColumn("_classes", classes)
    shares = shares.withColumns({"_classes_own": self_information(F.col("_classes")), "_shares_own": self_information(F.col("_shares"))})
    languages = [{"characters": _terms(known.characters[k]), "words": _terms(known.word_shares[k])} for k in sorted(known.characters)]
    shares = shares.withColumn("_languages", F.from_json(F.lit(json.dumps(languages)), f"array<struct<characters: {_TERMS}, words: {_TERMS}>>"))
    distance = lambda c, reference: jensen_shannon(F.col(c), F.col(f"{c}_own"), reference)
    distances = F.transform(
        "_languages",
        lambda k: F.struct(distance("_classes", k["characters"]).alias("characters"), distance("_shares", k["words"]).alias("words")),
    )
    ranked = F.transform(distances, lambda x: F.struct((x["characters"] + x["words"]).alias("both"), x["characters"].alias("characters"), x["words"].alias("words")))
    nearest = shares.withColumn("_nearest", F.when(~F.col("base_failed"), F.array_min(ranked)))
    near = (F.col("_nearest.characters") <= MAX_CHARACTER_DISTANCE) & (F.col("_nearest.words") <= MAX_WORD_DISTANCE)
    return _settled(
        own,
        nearest.withColumns(
            {"character_distance": F.col("_nearest.characters"), "word_distance": F.col("_nearest.words"), "kept": ~F.col("base_failed") & F.coalesce(near, F.lit(False))}
        ),
    )


_ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]


def _settled(own: list[str], judged: DataFrame) -> DataFrame:
    """The caller's columns and the added ones, as the output of a generator.

    A later filter on the verdict then stays above it. Moved below, it would repeat the whole
    calculation for every place in which it uses a column.
    """
    return judged.select(*[F.col(f"_row.`{c}`") for c in own], F.inline(F.array(F.struct(*_ADDED))))
