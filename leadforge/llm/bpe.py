"""Byte-level BPE encoding of whole texts, with a memory of words already encoded."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A space inside or at the end of a run of white space: there a text can't be encoded word by word.
RUN = re.compile(r"\s (?:\s|\Z)")
KNOWN_WORDS = 400_000


class ByteBpe:
    """Encoder for the byte-level vocabulary whose ranks lie in ``folder``.

    Gives the same ids as encoding the text in one piece without added special tokens.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.sizes = np.zeros(len(ranks) + 1, np.int64)  # bytes of each token
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes[-1] = len(END_OF_TEXT)
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        found = self.known[word] = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers."""
        if END_OF_TEXT in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        if RUN.search(text):
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        first, *words = text.split(" ")
        known, new = self.known.get, self._word
        start = array("I", self.encoding.encode_ordinary(first)).tobytes()
        return np.frombuffer(start + b"".join([known(word) or new(word) for word in words]), np.uint32)


@lru_cache(maxsize=1)
def load(folder: str) -> ByteBpe:
    """The encoder of ``folder``, built once per Python worker."""
    return ByteBpe(folder)
