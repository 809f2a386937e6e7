"""Token ids of whole texts, with the work for repeated words done once."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, filterfalse
from string import punctuation
from unicodedata import is_normalized

#: Words whose ids a worker keeps between batches; beyond it they are encoded anew.
KEPT_WORDS = 400_000

#: The same where an entry is a plain word.
KEPT_PLAIN_WORDS = 1_000_000

#: White space to Python, but ordinary signs to tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")


def trim(cache: dict, size: int) -> None:
    """Forget the later half of a cache above ``size`` entries; frequent words came early."""
    if len(cache) > size:
        for word in list(cache)[size // 2 :]:
            del cache[word]


class WordCache(dict):
    """Ids of text pieces that encode independently, packed as little-endian 32-bit ids."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]):
        self.split, self.encode = split, encode

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        parts = [self.split(t) if t else [] for t in texts]
        new = list(set(filterfalse(self.__contains__, chain.from_iterable(parts))))
        self.update(zip(new, self.encode(new)))
        packed = [b"".join(map(self.__getitem__, p)) for p in parts]
        trim(self, KEPT_WORDS)
        return packed


class ByteSigns(dict):
    """For ``str.translate``: the signs by which a byte-level vocabulary writes each character's bytes."""

    def __init__(self):
        from tokenizers import pre_tokenizers

        self.written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.written(chr(code))[0][0]
        return self[code]


class WordEncoder(dict):
    """Packed ids by word, for a ``tokenizers`` vocabulary whose tokens never span white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.normalize, self.merge = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        self.signs = ByteSigns()

    def plain(self, word: str) -> str:
        """The word as the vocabulary normalises it; most words need no call for that."""
        if word.isascii():
            return word.lower()
        return word if word.islower() and is_normalized("NFC", word) else self.normalize(word)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if stem != word and self.plain(stem).isalpha():
            ids = self[stem] + self[word[len(stem) :]]  # letters and signs are encoded apart
        elif not (plain := self.plain(word)).isalpha():
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain != word:
            ids = self[plain]
        else:
            ids = _packed([token.id for token in self.merge(word if word.isascii() else word.translate(self.signs))])
        self[word] = ids
        return ids

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, packed as little-endian 32-bit numbers."""
        packed = []
        for text in texts:
            trim(self, KEPT_PLAIN_WORDS)
            words = [text] if text and SEPARATORS.search(text) else (text or "").split()
            packed.append(b"".join(map(self.__getitem__, words)))
        return packed


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one vocabulary file, kept by a worker from task to task."""
    return WordEncoder(path)
