"""A byte-level BPE vocabulary file as ids, bytes and merges."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: Latin-1 ones as they are, the rest from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """``token[i]`` is the bytes of id i; ``merges[r]`` is the pair merged at rank r and the id that it makes."""

    token: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    special: dict[str, int]


@lru_cache(2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.json`` file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    byte_of, ids = printable_bytes(), model["model"]["vocab"]
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    token = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    byte_ids = [0] * 256
    for c, b in byte_of.items():
        byte_ids[b] = ids[c]
    return Vocabulary(token | {i: t.encode() for t, i in special.items()}, merges, byte_ids, special)
