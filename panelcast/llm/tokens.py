"""Byte-level BPE encoding of whole texts, fast enough for a full corpus pass.

The vocabulary comes from a ``tokenizers`` JSON file of a byte-level BPE model. Its split
pattern always starts a new piece at a space between two non-space characters, so a text
can be cut there and every word encoded once per worker: natural text repeats most of
its words. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import tiktoken

# Split pattern of byte-level BPE: contractions, words, numbers, other symbols, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to other white space, where cutting at spaces would change the pieces.
ENTANGLED = re.compile(r" \s|\s ")
# Words remembered by one worker (about 100 bytes each).
REMEMBERED = 250_000


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in such vocabulary files: printable bytes for themselves, then from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Ids, as little-endian unsigned 32-bit integers, of each word with a space before it."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(" " + word)
        return ids


class TextEncoder:
    """Encodes texts with the byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Strings of special tokens inside a text become those tokens, as that library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of_letter()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.core = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        bytes_of = ranks | {text.encode(): i for text, i in special.items()}
        self.widths = np.zeros(max(bytes_of.values()) + 1, np.int64)  # bytes of each token
        self.widths[list(bytes_of.values())] = [len(token) for token in bytes_of]
        self.words = _Words(self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self.core.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.special and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.apart.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if ENTANGLED.search(text):
            return self._whole(text)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return TextEncoder(path)
