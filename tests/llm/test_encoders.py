"""Encoders of whole texts against the libraries that define their ids."""

from __future__ import annotations

import numpy as np
import tiktoken

from logtide.llm.byte_pairs import PATTERN, byte_encoder, read_ranks
from logtide.llm.encoding import word_encoder
from logtide.llm.queries import tokenizer_file

#: Made-up texts: runs of one letter, words of many bytes, letters that change when lower-cased.
TEXTS = ["", "aaaa aaaaa", "a" * 3000, "abcab" * 200, "漢字" * 400, "tİ. Σς, DON'T", "word$$$ éa.", "\x1c1 ²½\n\n x"]


def test_byte_pairs_of_short_and_long_words():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    found = [np.frombuffer(ids, "<u4").tolist() for ids in byte_encoder(path)(TEXTS)]
    assert found == [known.encode_ordinary(text) for text in TEXTS]


def test_word_ids_with_signs_and_odd_letters():
    encoder = word_encoder(tokenizer_file("word_bpe_49k.json"))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(TEXTS)]
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
