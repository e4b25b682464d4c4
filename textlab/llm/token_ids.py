"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from functools import lru_cache

import tiktoken

# How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"

# A space amid other white space belongs to a longer token, so the text can't be cut there.
JOINED_BLANKS = re.compile(r" (?<=\s )\s")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """Tokens outside the merged vocabulary, such as the end of a text. They count as such where a text spells them out."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class TokenIds(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, remembering common words."""

    def __init__(self, folder: str, remembered: int = 150_000, longest: int = 48):
        super().__init__()
        self._encode = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=read_ranks(os.path.join(folder, RANKS)),
                                         special_tokens={}).encode_ordinary
        self.added = read_added_tokens(os.path.join(folder, TOKENIZER))
        self.spelt_out = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.remembered, self.longest = remembered, longest

    def _packed(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        packed = self._packed(" " + word)
        if len(word) <= self.longest:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, four bytes each."""
        if self.spelt_out and self.spelt_out.search(text):
            parts = self.spelt_out.split(text)  # every second one is an added token
            return b"".join(struct.pack("<I", self.added[part]) if i % 2 else self.encode(part)
                            for i, part in enumerate(parts))
        if JOINED_BLANKS.search(text):
            return self._packed(text)
        first, *words = text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def token_ids(folder: str) -> TokenIds:
    """One encoder per process and folder."""
    return TokenIds(folder)
