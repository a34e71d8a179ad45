"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text into pieces before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of the tokenizer file at ``path``; special strings are plain text."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(shown[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


#: A space among other white space, which is merged with what stands before it.
_JOINED_SPACE = re.compile(r"\s (?!\S)")


class _Chunks(dict):
    """Ids, as bytes, of each word with the space before it; frequent ones are encoded once in a worker."""

    def __init__(self, encoding: tiktoken.Encoding, most: int = 400_000, longest: int = 40):
        self.encoding, self.most, self.longest = encoding, most, longest
        self.kind = np.dtype(np.uint16 if encoding.n_vocab <= 1 << 16 else np.uint32)

    def __missing__(self, chunk: str) -> bytes:
        ids = array(self.kind.char, self.encoding.encode_ordinary(chunk)).tobytes()
        if len(self) < self.most and len(chunk) <= self.longest:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def _chunks(path: str) -> _Chunks:
    return _Chunks(load_encoding(path))


def token_ids(text: str | None, path: str, end: int = 0) -> np.ndarray:
    """Ids of ``text`` (null: empty) followed by the id ``end``, as 16-bit numbers where they fit.

    No piece reaches over a space that follows a word, so the text is cut there.
    """
    known, text = _chunks(path), text or ""
    last = np.array([end], known.kind).tobytes()
    whole = "\0" in text or _JOINED_SPACE.search(text)
    chunks = [text] if whole else text.replace(" ", "\0 ").split("\0")
    return np.frombuffer(b"".join(map(known.__getitem__, chunks)) + last, known.kind)
