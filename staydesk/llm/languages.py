"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability is
the sum over all ways to cut it into pieces, which a forward pass over the word gives at once; a
text's is the product over its words. No piece crosses white space, so this equals the sum over all segmentations of the
whole text, and each distinct word is scored only once.

Where a language writes no spaces, such a word is a whole sentence; it is summed over just the same.

The piece probabilities are fitted by expectation maximisation on all words of a bounded sample, in which rare
languages have a larger share of their documents. Tasks count the expected uses of pieces, so the words are never gathered in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_ROWS = 6000  # about as many labelled documents are used to fit
LANGUAGE_ROWS = 1500  # but of each language at least so many, or all it has
TASK_WORDS = 20_000  # distinct words that one task fits
ROUNDS = 3
PART = 48  # words longer than so many characters are scored one by one, and fitted in parts of that length
MARK = "▁"  # begins a word in the vocabulary
STRAY = 1e-9  # probability of a character that no piece covers
WORDS_KEPT = 300_000  # distinct words whose scores a worker remembers
JUDGED_WORDS = 16  # a score is that of a text of at most so many words


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a sentencepiece vocabulary, without control and byte pieces."""
    m = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(m.get_piece_size())
    return [m.id_to_piece(i) for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


class Lattice:
    """All pieces in a list of words, ordered so that a forward pass is one step per end position."""

    def __init__(self, words: list[str], pieces: ahocorasick.Automaton, n_pieces: int):
        word, start, end, piece = [], [], [], []
        for w, text in enumerate(words):
            for e, (i, size) in pieces.iter(text):
                word.append(w)
                start.append(e + 1 - size)
                end.append(e + 1)
                piece.append(i)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        each = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        word, start, end, piece = (np.concatenate([np.array(a, np.int64), b]) for a, b in ((word, each), (start, at), (end, at + 1), (piece, np.full(len(each), n_pieces))))
        order = np.lexsort((word, end))
        self.word, self.start, self.piece = word[order], start[order], piece[order]
        self.lengths, self.longest = lengths, int(lengths.max(initial=0))
        self.steps = np.searchsorted(end[order], np.arange(1, self.longest + 2))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """alpha[position, word, language]: probability of each beginning of each word."""
        alpha = np.zeros((self.longest + 1, len(self.lengths), chances.shape[1]))
        alpha[0] = 1
        for e in range(1, self.longest + 1):
            a, b = self.steps[e - 1], self.steps[e]
            word = self.word[a:b]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            alpha[e, word[first]] = np.add.reduceat(alpha[self.start[a:b], word] * chances[self.piece[a:b]], first)
        return alpha

    def scores(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        return np.log(np.maximum(self.forward(chances)[self.lengths, np.arange(len(self.lengths))], 1e-300))

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each language has each word."""
        alpha = self.forward(chances)
        whole = np.maximum(alpha[self.lengths, np.arange(len(self.lengths))], 1e-300)
        beta = np.zeros_like(alpha)
        beta[self.lengths, np.arange(len(self.lengths))] = 1
        uses = np.zeros_like(chances)
        for e in range(self.longest, 0, -1):
            a, b = self.steps[e - 1], self.steps[e]
            word, start, piece = self.word[a:b], self.start[a:b], self.piece[a:b]
            onward = beta[e, word] * chances[piece]
            np.add.at(beta, (start, word), onward)
            np.add.at(uses, piece, alpha[start, word] * onward * counts[word] / whole[word])
        return uses


def long_scores(word: str, pieces: ahocorasick.Automaton, longest: int, chances: np.ndarray) -> np.ndarray:
    """What ``Lattice.scores`` gives, for one word of any length: probabilities are scaled up on the way, or they would vanish.

    longest: the length of the longest piece.
    """
    alpha, scale = np.zeros((len(word) + 1, chances.shape[1])), np.zeros(chances.shape[1])
    alpha[0], done = 1, 0

    def reach(end: int) -> None:
        """Let each position up to end also be reached by a stray character."""
        nonlocal scale, done
        for e in range(done + 1, end + 1):
            alpha[e] += alpha[e - 1] * chances[-1]
            if (e - 1) % 16 == 0:
                scale = scale + np.log(alpha[e - 1])
                alpha[max(0, e - longest) : e + 1] /= alpha[e - 1].copy()
        done = end

    for last, (i, size) in pieces.iter(word):
        reach(last)
        alpha[last + 1] += alpha[last + 1 - size] * chances[i]
    reach(len(word))
    return np.log(alpha[-1]) + scale


def split_words(text: str) -> list[str]:
    """Words of a text in lower case, each with its mark; long ones come in parts."""
    words = text.lower().split()
    if len(text) <= PART or len(max(words, key=len, default="")) < PART:
        return words
    return [w[i : i + PART] for w in words for i in range(0, len(w), PART)]


@dataclass
class LanguageModel:
    """Languages, their shares of the sample, the pieces, and each piece's probability by language."""

    languages: list[str]
    shares: np.ndarray
    pieces: list[str]
    chances: np.ndarray  # one more row than pieces: a stray character

    def __post_init__(self) -> None:
        self._automaton = None
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "shares": self.shares, "pieces": self.pieces, "chances": self.chances}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = _automaton(self.pieces)
        return self._automaton

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text."""
        texts = [t if t and any(map(str.isalpha, t)) else None for t in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        words = [t.lower().split() if t else [] for t in texts]
        if len(self._rows) > WORDS_KEPT:
            self._rows, self._scores = {}, self._scores[:0]
        fresh = {w for own in words for w in own if w not in self._rows}
        endless = [w for w in fresh if len(w) > PART]
        if endless:
            longest = max(map(len, self.pieces), default=1)
            self._rows.update(zip(endless, range(len(self._scores), len(self._scores) + len(endless)), strict=True))
            self._scores = np.concatenate([self._scores, [long_scores(MARK + w, self.automaton, longest, self.chances) for w in endless]])
        fresh = list(fresh.difference(endless))
        for i in range(0, len(fresh), 20_000):
            some = sorted(fresh[i : i + 20_000], key=len)
            for group in (some[: len(some) * 3 // 4], some[len(some) * 3 // 4 :]):
                if group:
                    self._rows.update(zip(group, range(len(self._scores), len(self._scores) + len(group)), strict=True))
                    self._scores = np.concatenate([self._scores, Lattice([MARK + w for w in group], self.automaton, len(self.pieces)).scores(self.chances)])
        out = []
        for own in words:
            if not own:
                out.append((UNKNOWN, 0.0))
                continue
            total = self._scores[np.fromiter(map(self._rows.__getitem__, own), np.int64, len(own))].sum(axis=0)
            size = sum(-(-len(w) // PART) for w in own)  # a long word weighs as several
            total = total * min(1.0, JUDGED_WORDS / size) + np.log(self.shares) / size
            best = int(np.argmax(total))
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def _automaton(pieces: list[str]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for i, p in enumerate(pieces):
        out.add_word(p, (i, len(p)))
    out.make_automaton()
    return out


def fit(labelled: DataFrame, pieces: list[str], sample_rows: int = SAMPLE_ROWS, language_rows: int = LANGUAGE_ROWS) -> LanguageModel:
    """Fit piece probabilities to a sample of labelled (columns doc_id, text, lang).

    Rows without text or lang are left out. The sample is chosen by a hash of doc_id and text and holds about
    sample_rows documents of all languages together, and more of those languages that would have fewer than language_rows.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), pieces, np.zeros((len(pieces) + 1, 0)))
    chosen_share = {lang: min(1.0, max(sample_rows / sum(sizes.values()), language_rows / n)) for lang, n in sizes.items()}
    below = F.create_map(*[F.lit(x) for lang, share in chosen_share.items() for x in (lang, int(share * (1 << 53)))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(1 << 53)) < F.try_element_at(below, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist(), strict=True):
                found.update((lang, w) for w in split_words(text))
        langs, words = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    counts = chosen.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {r["lang"]: r for r in counts.groupBy("lang").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    languages = sorted(totals)
    shares = np.array([totals[lang]["n"] / chosen_share[lang] for lang in languages])
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = STRAY
    model = LanguageModel(languages, shares / shares.sum(), pieces, chances)
    tasks = -(-sum(r["words"] for r in totals.values()) // TASK_WORDS)
    for _ in range(ROUNDS if languages else 0):
        uses = _expected_uses(counts.repartition(tasks), model)[:-1] + 0.01
        model.chances[:-1] = uses / uses.sum(axis=0)
    counts.unpersist()
    return model


def _expected_uses(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Expected uses of each piece in each language, from counts (lang, word, n)."""
    sent = counts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        uses = np.zeros_like(own.chances)
        for b in batches:
            langs = np.searchsorted(own.languages, b.column("lang").to_pylist())
            words, n = b.column("word").to_pylist(), b.column("n").to_numpy().astype(float)
            for k in np.unique(langs):
                at = np.flatnonzero(langs == k)
                uses[:, k] += Lattice([MARK + words[i] for i in at], own.automaton, len(own.pieces)).expected(own.chances[:, [k]], n[at, None])[:, 0]
        piece, lang = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])], names=["piece", "lang", "uses"])

    found = counts.mapInArrow(expect, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toArrow()
    out = np.zeros_like(model.chances)
    out[found.column("piece").to_numpy(), found.column("lang").to_numpy()] = found.column("uses").to_numpy()
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Without a letter, or with a null text, the language is UNKNOWN and the score 0. A model without languages
    gives that for every text. Columns of these names in docs are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                langs, scores = zip(*own.predict(part.column(at).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)
