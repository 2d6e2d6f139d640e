"""Texts as pieces of a SentencePiece vocabulary, with the best few segmentations instead of one.

All ways to cut a word into pieces form a lattice. A forward pass finds the best score of every prefix.
These are exact distances for a search backwards from the end, which therefore meets the segmentations
in the order of their scores and stops after the wanted number.

No piece reaches across the start of a word, so a text's segmentations are combinations of its words'.
A worker remembers the words it has met.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import operator
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

#: Segmentations of each text.
BEST = 3
#: Words that a worker remembers.
REMEMBERED = 1_200_000
#: An unknown character scores this much less than the worst piece.
_UNKNOWN = 10.0
_SPACE = "▁"
Segmentation = tuple[float, tuple[int, ...]]
#: Pieces that take the place of others, by the start and end of those.
Changes = dict[tuple[int, int], tuple[int, ...]]
Encoded = tuple[np.ndarray, list[tuple[float, Changes]]]


class PieceModel:
    """The pieces and scores of a SentencePiece model, which must have byte pieces and no piece with an inner space."""

    _loaded: dict[str, PieceModel] = {}

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids if not special[i]}
        self.bytes = [model.piece_to_id(f"<0x{x:02X}>") for x in range(256)]
        #: Finds all pieces in a word: the length, score and id of each.
        self.finder = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            self.finder.add_word(piece, (len(piece), score, (i,)))
        self.finder.make_automaton()
        self.characters = {x for x in self.pieces if len(x) == 1}
        self.parts = self._parts()
        self.unknown = min(x for _, x in self.pieces.values() if x > -1e8) - _UNKNOWN
        self.written = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).encode() for i in ids]
        for value, i in enumerate(self.bytes):
            self.written[i] = bytes([value])
        self._forget()

    def _parts(self) -> re.Pattern:
        """Cuts a text into parts that no piece reaches across: where spaces begin, and between letters and signs."""
        signs = {x for piece in self.pieces for x in piece if not x.isalpha() and unicodedata.category(x)[0] != "M"} - {_SPACE, "\n"}
        some = "".join(map(re.escape, sorted(signs)))
        for pattern in (f"{_SPACE}*[^{_SPACE}\n{some}]+|{_SPACE}*[{some}]+|{_SPACE}+|\n", f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+"):
            if all(len(re.findall(pattern, piece)) == 1 for piece in self.pieces):
                return re.compile(pattern)
        raise ValueError("the model has pieces with a space inside")

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """The model of a file, shared by all tasks of a worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def lattice(self, word: str) -> Iterable[tuple[int, tuple[int, float, tuple[int, ...]]]]:
        """All pieces in a word by their last characters' places: the length, score and ids, last first, of each."""
        found = self.finder.iter(word)
        if self.characters.issuperset(word):
            return found
        unknown = [(at, (1, self.unknown, tuple(self.bytes[x] for x in reversed(sign.encode("utf-8", "replace"))))) for at, sign in enumerate(word) if sign not in self.characters]
        return sorted([*found, *unknown], key=operator.itemgetter(0))

    def segmentations(self, word: str, count: int) -> list[Segmentation]:
        """The ``count`` best ways to write a word in pieces, each with its score, best first; ties by the ids, from the last one on."""
        size = len(word)
        best, into = [0.0] + [float("-inf")] * size, [[] for _ in range(size + 1)]
        for last, (length, score, piece) in self.lattice(word):
            start, end = last + 1 - length, last + 1
            into[end].append((start, score, piece))
            best[end] = max(best[end], best[start] + score)
        # Each open entry has the score of the best whole that it leads to, negated; the ids, last
        # first, and score of the part after ``end``; and ``end``. As those scores are exact, no more entries are
        # kept than are wanted.
        entries, out = [(-best[size], (), 0.0, size)], []
        while entries and len(out) < count:
            total, ids, after, end = entries.pop(0)
            if not end:
                out.append((-total, ids[::-1]))
                continue
            room = count - len(out)
            for start, score, piece in into[end]:
                total = -(best[start] + score + after)
                if len(entries) < room or total <= entries[-1][0]:
                    bisect.insort(entries, (total, ids + piece, score + after, start))
                    del entries[room:]
        return out

    def encode(self, text: str, count: int = BEST) -> Encoded:
        """The pieces of a text's best segmentation, and the best ones in falling order of their scores.

        Each has its score and the pieces of the words in which it differs from the first, by the places
        of the first one's pieces for that word.
        """
        return self.encode_all([text], count)[0]

    def encode_all(self, texts: list[str], count: int = BEST) -> list[Encoded]:
        """``encode`` for many texts at a time."""
        words = [self.words(x) for x in texts]
        every = list(itertools.chain.from_iterable(words))
        if len(self.known) > REMEMBERED:
            self._forget()
        for word in set(every).difference(self.known):
            self._remember(word)
        at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        scores, losses, ends = (np.frombuffer(x, kind)[at + k] for x, kind, k in ((self.scores, float, 0), (self.losses, float, 0), (self.ends, np.int64, 1)))
        sizes = ends - np.frombuffer(self.ends, np.int64)[at]
        until = np.cumsum(sizes)
        ids = np.frombuffer(self.forms, np.int32)[np.arange(until[-1] if len(until) else 0) + np.repeat(ends - until, sizes)]
        out, start, first = [], 0, 0
        for some in words:
            stop = start + len(some)
            last = int(until[stop - 1]) if stop > start else first
            best = float(scores[start:stop].sum())
            # only the words that lose least by their second form can differ among the best few
            lost = losses[start:stop]
            least = np.argpartition(lost, count - 2)[: count - 1] if 1 < count <= len(lost) else np.arange(len(lost) if count > 1 else 0)
            places = sorted(x for x in least.tolist() if lost[x] < np.inf)
            (_, plain), *others = self._combined([some[x] for x in places], count)
            spans = [(int(until[start + x] - sizes[start + x]) - first, int(until[start + x]) - first) for x in places]
            changes = [(best - loss, {span: new for span, new, old in zip(spans, forms, plain, strict=True) if new != old}) for loss, forms in others]
            out.append((ids[first:last], [(best, {}), *changes]))
            start, first = stop, last
        return out

    def words(self, text: str) -> list[str]:
        """A text's parts that no piece reaches across, with signs for spaces, one of them in front."""
        return self.parts.findall(_SPACE + text.replace(" ", _SPACE)) if text else []

    def _forget(self) -> None:
        """Start anew with the known words: their places, and by place the scores, losses and ends of their forms."""
        self.known: dict[str, int] = {}
        self.scores, self.losses, self.ends, self.forms = array("d"), array("d"), array("q", [0]), array("i")

    def _remember(self, word: str) -> None:
        """Keep a word's best form, and what its second form scores less.

        The forward pass alone tells both. Only words that can differ among a text's best few are searched.
        """
        size = len(word)
        best, second, into = [0.0] + [float("-inf")] * size, [float("-inf")] * (size + 1), [(0, ())] * (size + 1)
        for last, (length, score, piece) in self.lattice(word):
            start, end = last + 1 - length, last + 1
            reached = best[start] + score
            if reached > best[end]:
                second[end] = max(best[end], second[start] + score)
                best[end], into[end] = reached, (start, piece)
            elif reached > second[end]:
                second[end] = reached
        if best[size] == second[size]:
            ids = self.segmentations(word, 1)[0][1]
        else:
            ids, end = [], size
            while end:
                end, piece = into[end]
                ids.extend(piece)
            ids.reverse()
        self.known[word] = len(self.known)
        self.scores.append(best[size])
        self.losses.append(best[size] - second[size])
        self.forms.extend(ids)
        self.ends.append(len(self.forms))

    def _combined(self, words: list[str], count: int) -> list[tuple[float, tuple]]:
        """The best combinations of the words' forms: what they lose against the best one, and the forms."""
        out: list[tuple[float, tuple]] = [(0.0, ())]
        for word in words:
            forms = self.segmentations(word, count)
            joined = [(loss + forms[0][0] - score, done + (ids,)) for loss, done in out for score, ids in forms]
            out = heapq.nsmallest(count, joined)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces stand for."""
        return self._read(self._written(ids.tolist()))

    def restores(self, found: Encoded, text: str) -> bool:
        """Whether each of the segmentations that were found for a text decodes to it."""
        best, forms = found
        first = self._written(best.tolist())
        for _, changes in forms:
            parts = first.copy()
            for (start, end), new in sorted(changes.items(), reverse=True):
                parts[start:end] = self._written(new)
            if self._read(parts) != text:
                return False
        return True

    def _written(self, ids: Iterable[int]) -> list[bytes]:
        return list(map(self.written.__getitem__, ids))

    def _read(self, parts: list[bytes]) -> str:
        return b"".join(parts).decode("utf-8", "replace").replace(_SPACE, " ")[1:]


def encode_texts(docs: DataFrame, model: str, count: int = BEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``count`` best segmentations of every text.

    Returns the id, ``ids`` and ``n_pieces`` of the best one, ``scores`` (of all, falling), ``others`` and
    ``restored``. ``others`` has an array for each segmentation after the best: in it, ``ids`` take the place
    of the best one's pieces from ``start`` up to ``end``, counted from 0, and all other pieces are the same.
    ``restored`` tells whether each segmentation decodes to the text, which fails only for texts that hold
    the sign for a space. A missing text counts as empty and has no pieces. Rows that repeat an id are kept, and other
    columns are ignored. ``model`` is the path of a SentencePiece model on every machine.
    """

    change = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel.load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [x or "" for x in part.column(1).to_pylist()]
                found = pieces.encode_all(texts, count)
                best = [ids for ids, _ in found]
                ends = np.cumsum([0, *map(len, best)])
                others = [[[(*span, new) for span, new in sorted(changes.items())] for _, changes in forms[1:]] for _, forms in found]
                restored = [pieces.restores(x, text) for x, text in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *best]))),
                     pa.array(np.diff(ends)), pa.array([[score for score, _ in forms] for _, forms in found], pa.list_(pa.float64())),
                     pa.array(others, pa.list_(pa.list_(change))), pa.array(restored)],
                    ["id", "ids", "n_pieces", "scores", "others", "restored"],
                )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    others = "array<array<struct<start: int, end: int, ids: array<int>>>>"
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, n_pieces bigint, scores array<double>, others {others}, restored boolean").withColumnRenamed("id", id_column)


def piece_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Segmentations of every text of the folder's ``documents`` table."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), piece_model_path())
