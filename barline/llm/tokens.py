"""Tokenising with the ``tokenizers`` library, one distinct word at a time.

Natural text repeats its words, and byte-pair tokenizers never merge across the start of a
run of white space. So a text whose words are parted by single blanks is cut there, each
distinct piece is encoded once by the library, and the ids of a batch are gathered from the
pieces by array indexing. Any other text goes to the library whole. Both give the same ids.
Plain words are encoded many at a time, and "word." takes the ids of "word" and of "." where the
tokenizer parts them.

A Python worker keeps its pieces from one task to the next. When they become too many, it
forgets those that it used least.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np

MAX_PIECES = 800_000
WORDS_AT_ONCE = 50
# Latin-1 letters only: none of them becomes more than a letter when a tokenizer normalises it.
WORD = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")


class _Pieces(dict):
    """Piece to number; unknown pieces get the next number and wait to be encoded."""

    def __init__(self, pieces: Iterable[str] = ()):
        super().__init__((p, i) for i, p in enumerate(pieces))
        self.waiting: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.waiting.append(piece)
        return number


class PieceTokenizer:
    """Token ids of texts under a tokenizer file, with a bounded memory of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.marks = {m: self.library.encode(m, add_special_tokens=False).ids[0]
                      for m in ".,;:!?" if self._parts(f"ab{m}", 2)}
        self.parts_stops = self._parts("ab. cd", 3)
        self.pieces = _Pieces()
        self.ids, self.used = np.zeros(1 << 20, np.int32), 0
        # Where in ``ids`` those of each piece begin, how many they are, and how often it occurred.
        self.begins, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _parts(self, text: str, count: int) -> bool:
        """Whether the tokenizer cuts a text into so many parts before it looks for tokens."""
        cutter = self.library.pre_tokenizer
        return cutter is not None and len(cutter.pre_tokenize_str(text)) == count

    def _forget(self) -> None:
        """Keep the half of the pieces that were used most."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:MAX_PIECES // 2])
        names = list(self.pieces)
        self.pieces = _Pieces(names[i] for i in keep)
        ids, sizes = self._gather(keep), self.sizes[keep]
        self.uses = self.uses[keep] // 2
        self.begins, self.sizes, self.used = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        self._store(np.arange(len(keep)), ids, sizes)

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of some pieces, one piece after the other."""
        sizes = self.sizes[numbers]
        shift = self.begins[numbers] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]

    def _store(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of some pieces, given one piece after the other."""
        more = np.zeros(len(self.pieces) - len(self.sizes), np.int64)
        self.begins, self.sizes = (np.concatenate((a, more)) for a in (self.begins, self.sizes))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.begins[numbers] = self.used + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.used += len(ids)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts one after the other, and how many each has."""
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words with a space before each. They are encoded in lines, with a full
        stop behind each word; no word holds the id of a full stop."""
        lines = ["".join(f" {w}." for w in words[i:i + WORDS_AT_ONCE])
                 for i in range(0, len(words), WORDS_AT_ONCE)]
        ids, _ = self._encode_each(lines)
        stops = ids == self.marks["."]
        return ids[~stops], np.diff(np.flatnonzero(stops), prepend=-1) - 1

    def _learn(self) -> None:
        """Encode the pieces that wait. A piece begins with its blank: a mark for the start
        of a text (none), a line feed, or else a space that is not stored."""
        waiting, first = self.pieces.waiting, len(self.sizes)
        # Flat lists, since a tuple for each piece would keep the garbage collector busy.
        marked, stems, marks, words, word_texts, others, other_texts = ([] for _ in range(7))
        for number, piece in enumerate(waiting, first):  # grows: unknown words of marked ones join
            if piece and piece[-1] in self.marks and WORD.fullmatch(piece, 0, len(piece) - 1):
                marked.append(number)
                stems.append(self.pieces[piece[:-1]])
                marks.append(self.marks[piece[-1]])
            elif self.parts_stops and WORD.fullmatch(piece):
                words.append(number)
                word_texts.append(piece)
            else:
                others.append(number)
                other_texts.append(piece[1:] if piece[0] == "\0" else
                                   piece if piece[0] == "\n" else " " + piece)
        if words:
            self._store(np.array(words), *self._encode_words(word_texts))
        if others:
            self._store(np.array(others), *self._encode_each(other_texts))
        if marked:
            sizes = self.sizes[stems] + 1
            last = np.zeros(int(sizes.sum()), bool)
            last[np.cumsum(sizes) - 1] = True
            ids = np.empty(len(last), np.int32)
            ids[last], ids[~last] = marks, self._gather(np.array(stems))
            self._store(np.array(marked), ids, sizes)
        waiting.clear()

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other (int32), and the ``len + 1`` places where
        each text's ids begin. ``end_id`` closes every text."""
        if len(self.pieces) > MAX_PIECES:
            self._forget()
        numbers, whole = [], []
        for text in texts:
            blanks = text.count(" ") + text.count("\n")
            if "\0" in text or len(text.split()) != blanks + 1:
                whole.append(self.library.encode(text, add_special_tokens=False).ids)
                numbers.append(None)
                continue
            parts = text.replace("\n", " \n").split(" ")
            parts[0] = "\0" + parts[0]
            numbers.append(np.fromiter(map(self.pieces.__getitem__, parts), np.int64, len(parts)))
        if self.pieces.waiting:
            self._learn()
        used = [part for part in numbers if part is not None]
        counts = np.bincount(np.concatenate(used), minlength=len(self.pieces)) if used else self.uses
        counts[:len(self.uses)] += self.uses if used else 0
        self.uses = counts
        rest, out = iter(whole), []
        closing = np.array([] if end_id is None else [end_id], np.int32)
        for part in numbers:
            if part is None:
                out.append(np.array(next(rest), np.int32))
            else:
                out.append(self._gather(part))
            out.append(closing)
        lengths = np.fromiter(map(len, out), np.int64, len(out)).reshape(-1, 2).sum(axis=1)
        starts = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
        return (np.concatenate(out) if out else np.zeros(0, np.int32)), starts


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this Python worker for a file."""
    return PieceTokenizer(path)
