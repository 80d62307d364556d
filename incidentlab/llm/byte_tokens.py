"""Byte views of public tokenizers: the ids of a text and the bytes of each id.

Both kinds see a text behind one space, so their tokens cover the same bytes.
A tokenizer is loaded once per Python worker from a file that every machine
has.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache
from typing import Callable

import numpy as np

#: Splits a text into the words that a byte-level vocabulary merges within.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the fast word splitter cannot step back over.
LONG_GAP = re.compile(r"\s{10000}")


@dataclass
class ByteTokens:
    """``encode`` turns texts into ids, ``spelling`` holds the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(token) for token in self.spelling], np.int64)

    def cover(self, text: str, ids: list[int]) -> bool:
        """Whether the tokens spell exactly the text behind its space."""
        return b"".join(map(self.spelling.__getitem__, ids)) == b" " + text.encode()


@cache
def load(path: str) -> ByteTokens:
    """Tokenizer of a file: ``.json`` for byte-level pairs, ``.model`` for pieces."""
    return _pieces(path) if path.endswith(".model") else _byte_pairs(path)


def _byte_pairs(path: str) -> ByteTokens:
    """Byte-level pair merges; special tokens in a text are ordinary characters.

    The ids of such a vocabulary follow the order of its merges, so they serve
    as ranks of a faster encoder. Only texts with very long gaps need the
    slower one, which gives the same ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte_of.get, word)): i
             for word, i in vocabulary.items() if byte_of.keys() >= set(word)}
    fast = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    spelling = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelling[i] = token

    def encode(texts: list[str]) -> list[list[int]]:
        return [_slow(path).encode(" " + text, add_special_tokens=False).ids if LONG_GAP.search(text)
                else fast.encode_ordinary(" " + text) for text in texts]

    return ByteTokens(encode, spelling)


@cache
def _slow(path: str):
    """Encoder that reads gaps of any length."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _pieces(path: str) -> ByteTokens:
    """Pieces with single bytes as fallback; the encoder adds the leading space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelling = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode()
                for i in range(model.get_piece_size())]
    return ByteTokens(lambda texts: model.encode(texts, num_threads=1), spelling)
