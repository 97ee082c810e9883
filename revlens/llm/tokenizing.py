"""Whole texts to token ids with the ``tokenizers`` library, one distinct word at a time.

Byte-level BPE never merges across a space that precedes a visible character, so
the ids of a text are the ids of its space-led words in order. Natural text
repeats its words, hence each worker asks the library for a word once and joins
remembered ids afterwards, which is several times faster than encoding every
text afresh and gives the same ids.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Words a worker remembers, about 150 MB. Frequent words come early, so a full memory
#: is kept until as many unknown words have passed by as it holds; then it starts anew.
REMEMBERED_WORDS = 700_000

#: A space that does not start a word: white space or the end of the text follows.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
#: Marks after a word of letters only; they are always tokens of their own.
_END_MARKS = ".,;:!?|"


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies spell each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as the byte-level tokenizer file at ``path`` does without added special tokens."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        self._lib = Tokenizer.from_file(path)
        self._lib.no_truncation()
        self._lib.no_padding()
        self._merge = self._lib.model.tokenize
        self._letters = byte_letters()
        self._special = [t.content for t in self._lib.get_added_tokens_decoder().values()]
        self._remembered = remembered
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._passed = 0
        self.dtype = np.dtype("<u2" if self._lib.get_vocab_size() <= 1 << 16 else "<u4")
        self._width = self.dtype.itemsize

    def _whole(self, text: str) -> bytes:
        return np.array(self._lib.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _merged(self, word: str, lead: str) -> bytes:
        """The ids of ``lead`` and ``word``, which consists of letters and so is one piece for the merges."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        width = self._width
        return b"".join([t.id.to_bytes(width, "little") for t in self._merge(lead + spelled)])

    def _mark(self, marks: str) -> bytes:
        if marks not in self._marks:
            self._marks = self._marks if len(self._marks) < 10_000 else {}
            self._marks[marks] = self._whole(marks)
        return self._marks[marks]

    def _bare(self, word: str) -> bytes:
        """The ids of ``word`` where no space precedes it."""
        body = word.rstrip(_END_MARKS)
        if not body.isalpha():
            return self._whole(word)
        return self._merged(body, "") + (self._mark(word[len(body):]) if body != word else b"")

    def _word(self, word: str) -> bytes:
        """The ids of a space and ``word``, remembered while there is room."""
        body = word.rstrip(_END_MARKS)
        if body == word and word.isalpha():
            ids = self._merged(word, self._letters[32])
        elif body.isalpha():
            ids = (self._words.get(body) or self._word(body)) + self._mark(word[len(body):])
        elif len(lines := word.split()) == 2 and word == "\n".join(lines):  # a line ends between two words
            return (self._words.get(lines[0]) or self._word(lines[0])) + self._mark("\n") + self._bare(lines[1])
        else:
            ids = self._whole(f" {word}")
        if len(self._words) < self._remembered:
            self._words[word] = ids
        else:
            self._passed += 1
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for null or empty."""
        if not text:
            return np.empty(0, self.dtype)
        if any(s in text for s in self._special):  # these are cut out before words are
            return np.frombuffer(self._whole(text), self.dtype)
        if self._passed > self._remembered:
            self._words, self._passed = {}, 0
        first, *words = _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        parts = list(map(self._words.get, words))
        if None in parts:
            parts = [self._word(w) if p is None else p for w, p in zip(words, parts)]
        return np.frombuffer(self._bare(first) + b"".join(parts), self.dtype)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for ``path``."""
    return TextEncoder(path)
