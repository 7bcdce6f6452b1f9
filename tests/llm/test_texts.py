"""Fingerprints, languages, quality rules, pieces, packing and perplexity on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staydesk.llm import fingerprints, language_model, languages, packing, pieces, quality_rules
from tests.llm.documents import WORD, odd_texts, prose, table

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_edited_texts_and_their_likeness(spark):
    rows = list(enumerate(odd_texts()))
    got = {r["doc_id"]: r for r in fingerprints.with_next_edit(table(spark, rows), 4).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        text, following = text or "", rows[i - 1][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1
        if edited == text:
            assert got[i]["fingerprint"] == got[i]["edited_fingerprint"]
    assert got[6]["fingerprint"] == got[7]["fingerprint"] != got[8]["fingerprint"]
    assert got[7]["near_next"] == 1 and got[16]["near_edited"] > 0.4 > got[16]["near_next"]


def test_search_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(128) for _ in range(150)]
    for p in prints[:60]:
        for _ in range(4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 7))))
    text = [f"{p:032x}" for p in prints]
    df = spark.createDataFrame([(t,) for t in [*text, None]], "fingerprint string")
    near = {(a, b): (int(a, 16) ^ int(b, 16)).bit_count() for a in set(text[:20]) for b in set(text)}
    for radius in (0, 3, 5):
        found = fingerprints.within_radius(df.limit(20).where("fingerprint IS NOT NULL"), df, radius).collect()
        queries = {r["query"] for r in found}
        assert len(found) == len({(r["query"], r["fingerprint"]) for r in found})
        want = {(a, b): d for a in queries for b in set(text) if (d := near.get((a, b), (int(a, 16) ^ int(b, 16)).bit_count())) <= radius}
        assert {(r["query"], r["fingerprint"]): r["distance"] for r in found} == want


def test_fingerprint_column_replaces_one_of_its_name(spark):
    docs = table(spark, ["one two", "one two", None]).withColumn("fingerprint", F.lit("old"))
    got = [r["fingerprint"] for r in fingerprints.fingerprint(docs).orderBy("doc_id").collect()]
    assert got[0] == got[1] != "old" and got[2] == "0" * 32


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    known = [(i, prose(rng, 60, lang), lang) for i in range(120) for lang in ("en", "de")]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id < 90"), languages.read_pieces(PIECES))
    got = languages.identify(docs.where("doc_id >= 90").withColumn("score", F.lit("old")), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got)
    odd = languages.identify(table(spark, [None, "", "12 34 !?", "x" * 5000, "的"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False, False]
    empty = languages.fit(docs.where("doc_id < 0"), languages.read_pieces(PIECES))
    assert {r["lang_pred"] for r in languages.identify(docs.limit(3), empty).collect()} == {"und"}


def test_rare_languages_are_learned_from_all_they_have(spark):
    rng = random.Random(4)
    known = [(i, prose(rng, 20), "en") for i in range(3000)] + [(i, prose(rng, 60, "de"), "de") for i in range(3000, 3006)]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = languages.fit(docs, languages.read_pieces(PIECES), sample_rows=60, language_rows=20)
    assert model.languages == ["de", "en"]
    assert 0.002 < model.shares[0] < 0.02  # as in all documents, not as in the sample
    new = table(spark, [prose(rng, 60, lang) for lang in ("en", "de") for _ in range(20)])
    got = [r["lang_pred"] for r in languages.identify(new, model).orderBy("doc_id").collect()]
    assert got == ["en"] * 20 + ["de"] * 20


def test_forward_pass_sums_all_segmentations():
    parts = ["▁", "a", "b", "ab", "▁a", "ba"]
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.2], [0.0]])
    value = dict(zip(parts, chances[:, 0], strict=False))

    def total(text):
        return 1.0 if not text else sum(value.get(text[:i], 0) * total(text[i:]) for i in range(1, len(text) + 1))

    words = ["▁abab", "▁b", "▁aabba"]
    lattice = languages.Lattice(words, languages._automaton(parts), len(parts))
    assert np.exp(lattice.scores(chances))[:, 0] == pytest.approx([total(w) for w in words])


def base_counts(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(5)
    clean = [prose(rng, 90) for _ in range(40)]
    texts = [*clean, *odd_texts(), "A & B | # <c> " * 3, clean[0].upper(), re.sub(" ", "### ", clean[1])]
    docs = table(spark, texts, "en").withColumn("kept", F.lit("old"))
    judged = quality_rules.judge(docs, quality_rules.references(docs)).orderBy("doc_id").collect()
    for r, text in zip(judged, texts, strict=True):
        counts = base_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, text
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["base_failed"] and r["kept"])
    assert all(r["kept"] for r in judged[:40])
    assert not judged[-1]["kept"] and not judged[-2]["kept"]
    none = quality_rules.judge(docs, quality_rules.references(docs.limit(0)))
    assert none.where("kept = base_failed").count() == 0


def test_quality_plan_keeps_its_size_with_more_languages(spark):
    docs = table(spark, odd_texts())
    sizes = []
    for n in (2, 60):
        shares = {f"l{i}": (0.5, 0.1, 0.1, 0.1, 0.1, 0.1) for i in range(n)}
        known = quality_rules.References(("a", "b"), shares, {k: (0.1, 0.1, 0.8) for k in shares})
        sizes.append(quality_rules.judge(docs, known)._jdf.queryExecution().analyzed().toString().count("lambda"))
    assert sizes[0] == sizes[1] > 0


def test_quality_rules_keep_columns_of_any_name(spark):
    docs = table(spark, ["one two three"], "en").withColumns({"_words": F.lit(7), "_text": F.lit(8), "a.b": F.lit(9)})
    row = quality_rules.judge(docs, quality_rules.references(docs)).first()
    assert (row["_words"], row["_text"], row["a.b"], row["text"], row["n_words"]) == (7, 8, 9, "one two three", 3)


def plain_distance(own, reference):
    """Jensen-Shannon distance straight from its definition."""
    p, q = np.array(own), np.array(reference)
    entropy = lambda x: -sum(v * np.log2(v) for v in x if v > 0)
    return np.sqrt(max(0.0, entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))


def plain_shares(text, words):
    """A text's shares of character classes, and of the given words and all others."""
    sets = [" \t\n\x0b\x0c\r", None, "0123456789", ".,;:?'\"()-", "!#$%&*+/<=>@\\^_`{|}~[]"]
    classes = [sum(unicodedata.category(c) == "Lu" if s is None else c in s for c in text) for s in sets]
    found = Counter(WORD.findall(text))
    common = [found[w] for w in words]
    return [c / len(text) for c in (*classes, len(text) - sum(classes))], [c / found.total() for c in (*common, found.total() - sum(common))]


def test_quality_distances_follow_their_definition(spark):
    rng = random.Random(6)
    texts = [prose(rng, 90, lang).title() + " 12 [x] É ß" for lang in ("en", "de") for _ in range(15)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 15, "en").otherwise("de"))
    known = quality_rules.references(docs)
    assert set(known.characters) == {"en", "de"}
    for r in quality_rules.judge(docs, known).collect():
        characters, words = plain_shares(r["text"], known.words)
        pairs = [(plain_distance(characters, known.characters[k]), plain_distance(words, known.word_shares[k])) for k in known.characters]
        assert (r["character_distance"], r["word_distance"]) == pytest.approx(min(pairs, key=sum), abs=1e-6)


def test_quality_rules_run_without_python(spark):
    docs = table(spark, odd_texts(), "en")
    plan = quality_rules.judge(docs, quality_rules.references(docs))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.replace("Exchange RoundRobin", "")


@pytest.fixture(scope="module")
def vocabulary():
    with open(PIECES, "rb") as f:
        return f.read()


def test_words_are_cut_at_signs_so_that_few_are_encoded(vocabulary):
    own = pieces.Vocabulary(vocabulary)
    solved = pieces.Solved(pieces.Transducer(own).encode)
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    for text in ("the house, the house. (the house)\nhouse%%% 12,5 house12", "x².y³ ²..a _a__b_ a_1", "▁a▁▁b  c", "house" * 300 + "!" * 300):
        assert [i for w in own.words(text) for i in solved[w]] == library.encode(text)
    assert sorted(w for w in solved if "house" in w and len(w) < 9) == ["house", "▁house"]


def test_scores_in_any_order_still_give_merged_pieces(vocabulary):
    own = pieces.Vocabulary(vocabulary)
    own.scores = {p: (len(p) * 7919 + sum(map(ord, p))) % 5 for p in own.scores}
    transducer = pieces.Transducer(own)
    for word in ("▁international", "▁thethethe", "▁aaaaaaa", "▁unbelievably"):
        assert transducer.decode(np.array(transducer.encode(word))) == word[1:]


def test_pieces_equal_the_library_and_decode(spark, vocabulary):
    texts = [*odd_texts(), "   three spaces", "tab\tand\nline", "emoji 😀 的 ok", "日本語 текст", "a▁b", "1234567 !!!"]
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    docs = table(spark, texts).withColumn("ids", F.lit("old"))
    for r, text in zip(pieces.encode(docs, PIECES).orderBy("doc_id").collect(), texts, strict=True):
        assert r["ids"] == (None if text is None else library.encode(text))
        assert r["restored"] == (None if text is None else "▁" not in text)


def test_piece_counts_equal_the_best_segmentation(spark, vocabulary):
    own = pieces.Vocabulary(vocabulary)
    counter = pieces.PieceCounter(own)

    def best(word):
        """(score, starts of the last pieces first, count) over all segmentations."""
        found = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            options = [(found[s][0] + own.scores[word[s:end]], -s, found[s][1] + 1) for s in range(end) if word[s:end] in own.scores]
            top = max(options)
            found[end] = (top[0], top[2])
        return found[len(word)][1]

    words = sorted({w for t in odd_texts()[6:13] for w in own.words(t) if "\n" not in w})
    assert [counter.count(w) for w in words] == [best(w) for w in words]
    got = pieces.count_pieces(table(spark, [None, "", "the of", "the of the of"]), PIECES).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got][:2] == [0, 0] and got[3]["n_tokens"] == 2 * got[2]["n_tokens"] > 0


def test_packing_round_trip(spark):
    rng = random.Random(6)
    texts = [*odd_texts(), *(prose(rng, rng.randint(1, 900)) for _ in range(150)), "<|endoftext|> at the start", "a<|endoftext|>b", "<|endoftext|>"]
    library = Tokenizer.from_file(BYTE_BPE)
    rows = packing.pack(table(spark, texts), BYTE_BPE).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in rows.groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in own.itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert rows["doc_id"].nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert size <= 1024 and size & (size - 1) == 0
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]


def test_patterns_are_used_until_none_fits():
    rng = np.random.default_rng(4)
    counts = np.bincount(rng.integers(1, packing.SIZE, 50_000), minlength=packing.SIZE)
    plan = packing.solve(counts)
    assert (plan.taken <= counts).all()
    left = counts - plan.taken
    assert not any(left[c] and left[1024 - c] > (c == 512) for c in range(1, 1024))
    assert not any(left[a] and left[b] and left[1024 - a - b] for a in range(1, 340) for b in range(a + 1, 512 - a // 2) if 1024 - a - b != b)
    assert plan.taken.sum() > 0.96 * counts.sum()
    assert (plan.patterns.sum(axis=1) == packing.SIZE).all()


def test_perplexity_tells_noise_from_prose(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz "
    clean = [prose(rng, 80) for _ in range(60)]
    noise = ["".join(rng.choices(letters, k=400)) for _ in range(20)]
    docs = table(spark, [*clean, *noise, None, ""], "en")
    got = language_model.classify(docs, spark.range(0, 40).withColumnRenamed("id", "doc_id"), BYTE_BPE).orderBy("doc_id").collect()
    assert np.mean([r["kept"] for r in got[:60]]) > 0.9
    assert not any(r["kept"] for r in got[60:])
    assert got[-1]["perplexity"] is None


def test_perplexity_tells_senseless_word_order_from_prose(spark):
    rng = random.Random(8)
    subjects, verbs, things = "the old king|a small dog|my good friend|the young queen".split("|"), "finds|carries|wants|paints".split("|"), "a red house|the long road|some warm bread|an open door".split("|")
    clean = [". ".join(" ".join(map(rng.choice, (subjects, verbs, things))) for _ in range(30)) for _ in range(60)]
    mixed = [" ".join(rng.sample(words := text.split(" "), len(words))) for text in clean[40:]]
    docs = table(spark, [*clean, *mixed], "en")
    got = language_model.classify(docs, spark.range(0, 40).withColumnRenamed("id", "doc_id"), BYTE_BPE, 1.0).orderBy("doc_id").collect()
    assert np.mean([r["kept"] for r in got[:60]]) > 0.9
    assert not any(r["kept"] for r in got[60:])


def plain_chance(level, gram, discount, lower):
    """Interpolated share of an n-gram straight from the definition; level maps n-grams to counts."""
    after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
    if not after:
        return lower
    off = lambda n: discount[min(n, 3)]
    own = level.get(gram, 0)
    return (own - off(own) + sum(map(off, after.values())) * lower) / sum(after.values())


def test_perplexity_follows_its_definition(spark):
    rng = random.Random(9)
    texts = [prose(rng, 12) for _ in range(12)]
    with open(BYTE_BPE, "rb") as f:
        vocabulary = f.read()
    encoder = packing.byte_bpe(vocabulary)
    ids = [[0, 0, 0, *(i + 1 for i in encoder.encode_ordinary(t))] for t in texts]

    def levels_of(some):
        out = {4: Counter(tuple(own[i - 3 : i + 1]) for own in some for i in range(3, len(own)))}
        for order in (3, 2, 1):
            out[order] = Counter(g[1:] for g in out[order + 1])
        return out

    off = {order: language_model.discounts(Counter(level.values())) for order, level in levels_of(ids[:8]).items()}
    model = language_model.train(table(spark, texts[:8]), vocabulary)
    got = language_model.perplexity(table(spark, texts).withColumn("trusted", F.col("doc_id") < 8), model).orderBy("doc_id").collect()
    model.release()
    for k, (r, own, text) in enumerate(zip(got, ids, texts, strict=True)):
        levels = levels_of([x for i, x in enumerate(ids[:8]) if i != k])
        total = 0.0
        for i in range(3, len(own)):
            chance = 1 / encoder.n_vocab
            for order in (1, 2, 3, 4):
                chance = plain_chance(levels[order], tuple(own[i - order + 1 : i + 1]), off[order], chance)
            total += np.log(chance)
        assert r["perplexity"] == pytest.approx(np.exp(-total / len(text.encode())), rel=1e-4)


def test_chances_of_each_context_sum_to_one():
    rng = np.random.default_rng(5)
    pieces = np.minimum(rng.pareto(1, 4000) * 5, 299).astype(np.uint64) + np.uint64(1)
    keys, counts = np.unique(language_model.ngrams(pieces, np.array([0, 4000]), 2), return_counts=True)
    discount = language_model.discounts(Counter(counts.tolist()))
    level = language_model.Level(keys, counts, discount)
    for context in range(302):
        found = level.find(np.arange(1, 301, dtype=np.uint64) | np.uint64(context << language_model.BITS))
        assert language_model.interpolate(*found, discount, 1 / 300).sum() == pytest.approx(1, abs=1e-4)


def test_ngrams_travel_in_little_room_and_come_back_whole(monkeypatch):
    rng = np.random.default_rng(6)
    sizes = [0, 1, 2, 0, 3, *rng.integers(1, 900, 200).tolist(), 0]
    offsets = np.append(0, np.cumsum(sizes))
    pieces = np.minimum(rng.pareto(1, offsets[-1]) * 20, 49_999).astype(np.uint16) + np.uint16(1)
    for order in (4, 2):
        keys = language_model._keys(pieces, offsets, order)
        monkeypatch.setattr(language_model, "CHUNK_PIECES", 1000)
        assert (language_model._keys(pieces, offsets, order) == keys).all()
        assert len(np.unique(keys)) == len(np.unique(language_model.ngrams(pieces, offsets, order)))
        keys = np.unique(keys)
        cuts = language_model._cuts(keys, order, 7)
        packed = [language_model._pack(keys[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        assert (np.concatenate([language_model._unpack(p) for p in packed]) == keys).all()
        assert sum(len(x) for p in packed for x in p) < 0.6 * keys.nbytes
    assert not len(language_model._unpack(language_model._pack(keys[:0])))


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id > 0")
    assert fingerprints.with_next_edit(none, 3).count() == 0
    assert packing.pack(none, BYTE_BPE).count() == 0
    assert pieces.encode(none, PIECES).count() == 0
    assert language_model.classify(none, none, BYTE_BPE).count() == 0
    assert quality_rules.judge(none, quality_rules.references(none)).count() == 0


def test_long_words_are_summed_like_short_ones():
    parts = ["a", "b", "ab", "ba", "aba", "bbbb"]
    automaton, chances = languages._automaton(parts), np.random.default_rng(3).uniform(0.01, 0.3, (7, 2))
    word = "abacabbbbabab" * 12
    want = languages.Lattice([word], automaton, 6).scores(chances)[0]
    assert languages.long_scores(word, automaton, 4, chances) == pytest.approx(want)
    endless = languages.long_scores(word * 60, automaton, 4, chances)
    assert np.isfinite(endless).all() and endless == pytest.approx(60 * want, rel=0.01)


def test_numbers_and_marks_are_no_letters():
    model = languages.LanguageModel(["en"], np.ones(1), ["a"], np.full((2, 1), 0.1))
    assert [lang for lang, _ in model.predict(["½ ² ①", "½ a", "Ⅷ", "的", "12 _"])] == ["und", "en", "und", "en", "und"]
