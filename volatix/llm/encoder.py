"""Whole-text encoding with a ``tokenizers`` file that remembers the ids of words.

The library spends most of its time on words that it has met before. A text is
therefore cut only where no token can cross -- before a space that follows a
visible character, and between a letter and a punctuation mark -- and the ids
of each piece are kept. The ids joined are those of the whole text.
"""

from __future__ import annotations

import re
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

SPACE_RUN = re.compile(r"\s ")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
INSIDE_WORD = re.compile(r"(?<=[^\W\d_])(?=[!-/:-@\[-^`{-~])|(?<=\S)(?=\s)")
MARKS = frozenset(string.punctuation) - {"_"}
LONG_PIECE = 200


class _Remembered(dict):
    """Ids of texts as bytes; an unknown text is encoded on first use.

    ``age`` starts afresh but keeps what was there for one more turn, so
    frequent texts stay while those met once go.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.before: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.before.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= LONG_PIECE:
            self[text] = ids
        return ids

    def age(self) -> None:
        self.before = dict(self)
        self.clear()


class TextEncoder:
    """Encodes texts as arrays of unsigned 32-bit ids, as the library does without adding special tokens.

    A text that spells a special token itself is left to the library as a whole.
    At most twice ``remembered`` words are kept in memory, and as many pieces of
    the unusual ones.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 600_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.pieces = _Remembered(self._library_ids)
        self.words = _Remembered(self._word_ids)

    def _library_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """The ids of a space and ``word``. Most words are letters, with at
        most one punctuation mark behind, and need no search for cuts."""
        if word.isalpha():
            return self._library_ids(" " + word)
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        return b"".join([self.pieces[p] for p in INSIDE_WORD.split(" " + word)])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or empty text."""
        if not text:
            return np.empty(0, np.uint32)
        if any(token in text for token in self.special):
            return np.frombuffer(self._library_ids(text), np.uint32)
        if SPACE_RUN.search(text):
            first, *rest = BEFORE_SPACE.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        for memory in (self.words, self.pieces):
            if len(memory) > self.remembered:
                memory.age()
        ids = (self.pieces[first] if first else b"") + b"".join(map(self.words.__getitem__, rest))
        return np.frombuffer(ids, np.uint32)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder_of(tokenizer_file: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
