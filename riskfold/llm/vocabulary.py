"""Byte-level BPE with a given rank file, as every task uses it.

The rank file is small and of fixed size; the Spark driver reads it once and
ships its bytes with the tasks, so executors need no copy of it."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256

# How text is split before merging; the published pattern of this vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Without runs of white space the look-ahead never decides anything, and the
# pattern without it needs no backtracking.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"\s+(?!\S)|", "")
# Unicode white space, as a character class.
_SPACE = r"\t-\r\x20\x85\xa0" + "".join(rf"\u{c:04x}" for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_SPACE_RUN = re.compile(f"[{_SPACE}][{_SPACE}]")


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's bytes from ``tokenizer_dir``, by default the folder
    named by the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Bpe:
    """Encoder and decoder over the token ids of one rank file."""

    def __init__(self, ranks: bytes):
        table = {}
        for line in ranks.splitlines():
            token, rank = line.split()
            table[base64.b64decode(token)] = int(rank)
        special = {END_OF_TEXT: END_OF_TEXT_ID}
        self._any, self._single = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=special)
            for name, pattern in (("any", SPLIT), ("single", SPLIT_SINGLE_SPACED))
        )
        self.token_bytes: list[bytes] = [b""] * (END_OF_TEXT_ID + 1)
        for token, rank in table.items():
            self.token_bytes[rank] = token
        self.token_bytes[END_OF_TEXT_ID] = END_OF_TEXT.encode()
        self.token_length = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; the end-of-text mark becomes its own id."""
        codec = self._any if _SPACE_RUN.search(text) else self._single
        if END_OF_TEXT in text:
            return np.array(codec.encode(text, allowed_special="all"), dtype="<u4")
        return codec.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def bpe(ranks: bytes) -> Bpe:
    """One codec per Python worker and rank file."""
    return Bpe(ranks)
