"""Token ids of whole texts, with the ids of each word kept for the next time it occurs."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

KEPT_WORDS = 200_000  # some 40 MB, which a worker keeps through later stages; beyond that the store starts anew

# Between a letter or digit and punctuation other than an apostrophe, every pattern of word_bpe parts the text.
_BEFORE_PUNCTUATION = re.compile(rb"(?<=[a-z0-9])(?=[!-&(-/:-@\[-`{-~])")
_LETTERS = re.compile("[a-zà-öø-ÿ]+")


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}


class WordTokens(dict):
    """Word -> its ids as little-endian bytes, for tokenizers that lower-case and drop white space.

    In such a vocabulary a text's ids are those of its words, one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # ``text`` looks after their strings
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special_strings = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        parts = _BEFORE_PUNCTUATION.sub(b" ", word).split(b" ")
        ids = b"".join(self[p] for p in parts) if len(parts) > 1 else self._ids(word.decode("utf-8"))
        self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):  # one piece for the model: the steps before it change nothing
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(written)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def text(self, text: str | None, special: bool = False) -> bytes:
        """All ids of a text. With ``special``, the strings of special tokens in it become those tokens, else they are ordinary text."""
        if special and text and len(parts := self.special_strings.split(text)) > 1:
            return b"".join(np.array([self.special[p]], self.dtype).tobytes() if k % 2 else self.text(p) for k, p in enumerate(parts))
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").lower().split()))


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """One store for each Python process, so that tasks go on with what earlier ones have learned."""
    return WordTokens(path)
