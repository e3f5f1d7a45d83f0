"""Token ids by a word-level BPE tokenizer, each distinct word encoded once.

The tokenizer drops white space and encodes the words and signs between it one by
one. So the ids of a text are those of its space-separated words in a row, and a
worker that remembers words has little left to encode.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

#: The word pattern of the tokenizer file, for lower-case Latin-1 text.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
#: The letters that stand for bytes which have no visible letter of their own: U+0100 and on, in order.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
#: What Python, but not the tokenizer, takes for white space, and the start of special tokens.
WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
#: Words that a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_500_000


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of space-separated words, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.parts = tokenizer.model.tokenize
        self.written = [n.to_bytes(4, "little") for n in range(tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            parts = WORD.findall(word.lower())
        else:
            try:
                parts = [part.encode().decode("latin-1").translate(BYTE_LETTERS) for part in WORD.findall(_latin(word))]
            except UnicodeEncodeError:
                return self.setdefault(word, self.whole(word))
        tokenize, written = self.parts, self.written
        ids = self[word] = b"".join([written[token.id] for part in parts for token in tokenize(part)])
        return ids

    def whole(self, text: str) -> bytes:
        """The ids of a text that the tokenizer encodes by itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _latin(word: str) -> str:
    """A word in lower case; an error if it has characters outside Latin-1."""
    word.encode("latin-1")
    return word.lower()


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        self.ids = WordIds(Tokenizer.from_file(path))

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if any(sign in text for sign in WHOLE):
            return self.ids.whole(text)
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        return b"".join(map(self.ids.__getitem__, text.split()))
