"""SentencePiece encoding as a shortest path, and token counts without the tokens.

Both read the pieces of a sentencepiece vocabulary and work word by word. Where no piece goes on after a space
mark, or from letters to digits or other signs, the parts on both sides are independent. So texts are cut there, as far as
the vocabulary allows it, and each distinct part is solved once per task.

``Transducer`` composes a word with the pieces: a state is a position with the piece that ends there, an arc adds a
piece. An arc is free if byte-pair merging would leave its two pieces side by
side, and infinitely heavy if not. Merging is local in this sense: pieces stand in the encoding of a text exactly
when each neighbouring pair does on its own. So one path has finite weight, and it is the encoding. Characters
that no piece covers leave the path as bytes.

``PieceCounter`` takes the same pieces with their scores as a unigram model and finds only the number of pieces in
the best segmentation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARK = "▁"
WORDS_KEPT = 400_000  # distinct words that a task remembers
CUTS = (  # ways to cut a text, the finest first; small raised digits go with the signs
    re.compile(rf"{MARK}*(?:[^\W\d_¹²³]+|\d+|(?:[^\w{MARK}]|[_¹²³])+)|{MARK}+"),
    re.compile(f"{MARK}*[^{MARK}]+|{MARK}+"),
    re.compile("(?s:.+)"),
)


class Solved(dict):
    """Answers by question: each is solved once, as long as not too many are known."""

    def __init__(self, solve: Callable, most: int = WORDS_KEPT):
        super().__init__()
        self._solve, self._most = solve, most

    def __missing__(self, question: object) -> object:
        if len(self) >= self._most:
            self.clear()
        found = self[question] = self._solve(question)
        return found


class Vocabulary:
    """Text pieces with ids and scores, byte pieces, and the normaliser of a sentencepiece model."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m = self._model
        self.names = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        plain = [i for i in range(len(self.names)) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: m.get_score(i) for i in plain}
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in range(len(self.names)) if m.is_byte(i)}
        self.cut = next(c for c in CUTS if all(map(c.fullmatch, self.ids)))
        self.matches = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.matches.add_word(p, (len(p), p, i))
        self.matches.make_automaton()

    def words(self, text: str) -> list[str]:
        """The normalised text in parts that are encoded on their own."""
        return self.cut.findall(self._model.normalize(text))

    def bytes_of(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]


class Transducer:
    """Encodes words into ids and decodes ids into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.ids), default=1)
        self._free = Solved(self._side_by_side, 2 * WORDS_KEPT)
        self._bytes = [b"" for _ in vocabulary.names]
        for p, i in vocabulary.ids.items():
            self._bytes[i] = p.replace(MARK, " ").encode()
        for b, i in vocabulary.byte_ids.items():
            self._bytes[i] = bytes([b])

    def _side_by_side(self, pair: tuple[str, str]) -> bool:
        """Does merging the characters of both pieces end with these two?"""
        return self._merge("".join(pair)) == [p for p in pair if p]

    def _merge(self, text: str) -> list[str]:
        """Join the neighbours whose joint piece scores highest, the leftmost first, until none is left."""
        parts, score = list(text), self.vocabulary.scores.get
        joint = [score(a + b, -math.inf) for a, b in pairwise(parts)]  # of each part and the next
        while joint and (best := max(joint)) > -math.inf:
            i = joint.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            for k in range(max(0, i - 1), min(i + 1, len(joint))):
                joint[k] = score(parts[k] + parts[k + 1], -math.inf)
        return parts

    def encode(self, word: str) -> list[int]:
        """The ids on the only path of finite weight through the word; at each state the longest arc is tried first."""
        ids, free, reach = self.vocabulary.ids, self._free, self.vocabulary.matches.longest_prefix
        path: list[str] = []
        stuck = set()  # places from which no path leads on
        last, at, end = "", 0, max(1, reach(word[: self._longest]))
        while at < len(word):
            while end > at:
                piece = word[at:end]
                if (piece in ids or end == at + 1) and end not in stuck and free[last, piece]:
                    path.append(piece)
                    last, at = piece, end
                    end += max(1, reach(word[at : at + self._longest]))
                    break
                end -= 1
            else:
                if not path:  # only if the scores are not in the order in which pieces were merged
                    path = self._merge(word)
                    break
                stuck.add(at)
                end = at - 1
                at -= len(path.pop())
                last = path[-1] if path else ""
        out: list[int] = []
        for piece in path:
            out += [ids[piece]] if piece in ids else self.vocabulary.bytes_of(piece)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")[1:]


class PieceCounter:
    """Counts the pieces of a word's best unigram segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._unknown = min(vocabulary.scores.values(), default=0.0) - 10

    def count(self, word: str) -> int:
        """Pieces on the path of the highest total score; of equal ones, that whose last piece begins first.

        A character without a piece of its own may stand alone for as many pieces as it has bytes, at a
        score 10 below that of the worst piece.
        """
        scores, size = self.vocabulary.scores, len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for end, (length, piece, _) in self.vocabulary.matches.iter(word):
            ends[end + 1].append((length, scores[piece]))
        best, pieces = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            top, n = None, 0
            for length, score in sorted(ends[end], reverse=True):
                total = best[end - length] + score
                if top is None or total > top:
                    top, n = total, pieces[end - length] + 1
            if not ends[end] or min(ends[end])[0] > 1:
                total = best[end - 1] + self._unknown
                if top is None or total > top:
                    top, n = total, pieces[end - 1] + len(word[end - 1].encode())
            best[end], pieces[end] = top, n
        return pieces[size]


def _over_texts(docs: DataFrame, model_file: str, added: str, start: Callable[[Vocabulary], Callable[[str | None], tuple]]) -> DataFrame:
    """Add the columns that start's function gives for each text."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in added.split(", ")]
    docs = docs.drop(*names)
    at = docs.columns.index("text")
    types = docs.sparkSession.createDataFrame([], added).schema
    schema = StructType([*docs.schema.fields, *types.fields])
    arrow = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}
    kinds = [arrow[f.dataType.simpleString()] for f in types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = start(Vocabulary(model.value))
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                found = zip(*map(solve, part.column(at).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, k) for c, k in zip(found, kinds, strict=True))], names=schema.names)

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """docs with ``ids`` of each whole text, and ``restored``: whether decoding them gives the text again.

    A null text has null ids and restored; an empty one has no ids. A text with the space mark itself
    is not restored, since that reads as a space. Columns of these names in docs are replaced.
    """

    def start(vocabulary: Vocabulary) -> Callable[[str | None], tuple]:
        transducer = Transducer(vocabulary)
        known = Solved(lambda w: np.array(transducer.encode(w), np.int32).tobytes())

        def one(text: str | None) -> tuple:
            if text is None:
                return None, None
            ids = np.frombuffer(b"".join(map(known.__getitem__, vocabulary.words(text))), np.int32)
            return ids, transducer.decode(ids) == text

        return one

    return _over_texts(docs, model_file, "ids array<int>, restored boolean", start)


def count_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """docs with ``n_tokens``, the number of pieces in the best unigram segmentation of each whole text.

    Null and empty texts have none. A column of that name in docs is replaced.
    """

    def start(vocabulary: Vocabulary) -> Callable[[str | None], tuple]:
        known = Solved(PieceCounter(vocabulary).count)
        return lambda text: (sum(map(known.__getitem__, vocabulary.words(text))) if text else 0,)

    return _over_texts(docs, model_file, "n_tokens bigint", start)


def count_by_source(counted: DataFrame) -> DataFrame:
    """Documents and tokens of each source and language, from a result of count_pieces."""
    return counted.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").alias("tokens"))
