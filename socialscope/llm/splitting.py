"""Splitting texts into the units that byte-level BPE encodes, with a small finite-state transducer.

The split pattern of the tokenizer (contractions, runs of letters, of digits, of other characters,
each with an optional leading space, and white space that leaves its last character to what follows)
is one deterministic machine over character classes. A transition says whether a unit starts at the
character just read, or at the one before it. Many texts are read as one stream, cut into chunks of
equal length. Each chunk yields its state map (entry state to exit state); a parallel prefix scan
composes the maps, which gives every chunk its real entry state, and a last pass writes the starts.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

#: Character classes. LETTER to ELL are letters; the named ones occur in contractions ('s 't 'm 'd 're 've 'll).
LETTER, SHORT, FIRST, EE, ELL, NUMBER, OTHER, QUOTE, SPACE, BLANK, END = range(11)
#: States: at a fresh start, inside a run, after one or more white-space characters, inside a contraction.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK, QUOTED, WANTS_E, WANTS_L = range(11)
HERE, BEFORE = 1, 2
CHUNK = 128


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where units start: HERE, BEFORE (one character earlier) or both."""
    letter = kind <= ELL
    fresh = {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: QUOTED, SPACE: ONE_SPACE, BLANK: ONE_BLANK, END: START}.get(kind, IN_LETTERS)
    if state == QUOTED:
        if kind == SHORT:
            return START, 0
        if kind in (FIRST, ELL):
            return (WANTS_E if kind == FIRST else WANTS_L), 0
        return (IN_OTHERS, 0) if kind in (OTHER, QUOTE) else (fresh, HERE)
    if state in (WANTS_E, WANTS_L):
        if kind == (EE if state == WANTS_E else ELL):
            return START, 0
        return fresh, BEFORE | (0 if letter else HERE)
    if kind == END:
        return START, HERE
    if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
        if kind in (SPACE, BLANK):
            return (MORE_SPACE if kind == SPACE else MORE_BLANK), 0
        split = BEFORE if state in (MORE_SPACE, MORE_BLANK) else 0
        if state in (ONE_SPACE, MORE_SPACE):
            return (IN_OTHERS if kind == QUOTE else fresh), split
        return fresh, split | HERE
    same = {IN_LETTERS: letter, IN_NUMBERS: kind == NUMBER, IN_OTHERS: kind in (OTHER, QUOTE)}.get(state, False)
    return (state, 0) if same else (fresh, HERE)


_TABLE = [_step(s, k) for s in range(11) for k in range(11)]
NEXT = np.array([s * 11 for s, _ in _TABLE], np.uint8)
STARTS = np.array([e for _, e in _TABLE], np.uint8)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of each code point, asked from the tokenizer library's own regular expressions."""
    points = np.r_[0:0xD800, 0xE000:0x40000].astype("<u4")  # later planes hold neither letters, numbers nor white space
    every = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        runs = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(every)
        for _, (start, end) in runs:
            classes[points[start:end]] = kind
    for characters, kind in (("stmd", SHORT), ("rv", FIRST), ("e", EE), ("l", ELL), ("'", QUOTE), (" ", SPACE)):
        classes[[ord(c) for c in characters]] = kind
    return classes


def unit_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each character, for a stream of classes."""
    n = -(-len(classes) // CHUNK)
    stream = np.full(n * CHUNK, END, np.uint8)
    stream[: len(classes)] = classes
    steps = np.ascontiguousarray(stream.reshape(n, CHUNK).T)
    maps = np.repeat(np.arange(0, 121, 11, dtype=np.uint8)[:, None], n, 1)
    for kinds in steps:
        maps = NEXT.take(maps + kinds, mode="clip")
    maps = np.ascontiguousarray(maps.T)
    reach = 1
    while reach < n:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach] // 11, 1)
        reach *= 2
    state = np.r_[np.uint8(START), maps[:-1, START]]
    told = np.empty((CHUNK, n), np.uint8)
    for i, kinds in enumerate(steps):
        at = state + kinds
        told[i], state = STARTS.take(at, mode="clip"), NEXT.take(at, mode="clip")
    told = told.T.ravel()
    starts = (told & HERE).astype(bool)
    starts[:-1] |= (told[1:] & BEFORE).astype(bool)
    return starts[: len(classes)]


def special_tokens(path: str) -> dict[str, int]:
    """Strings that the tokenizer file keeps whole, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def unit_offsets(texts: list[str], special: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in UTF-8, where its units begin and end, which are no mere separators, and how many each text has."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = character_classes()[points]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    classes[ends] = END
    inner = []
    for token in special:
        at = joined.find(token)
        while at >= 0:
            classes[at : at + len(token)] = END
            inner += range(at + 1, at + len(token))
            at = joined.find(token, at + len(token))
    starts = unit_starts(classes)
    starts[inner] = False
    at = np.flatnonzero(starts)
    data = joined.encode()
    offsets = at
    if len(data) > len(points):
        # In UTF-8 every byte but those of the form 10xxxxxx begins a character.
        offsets = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[at]
    last = np.searchsorted(at, ends)
    real = np.ones(len(at), bool)
    real[last] = False
    return data, np.append(offsets, len(data)), real, np.diff(last - np.arange(len(ends)), prepend=0)


def split_units(texts: list[str], special: list[str]) -> tuple[list[bytes], np.ndarray]:
    """All units of all texts in UTF-8, and how many each text has. A special string is one unit."""
    data, offsets, real, per_text = unit_offsets(texts, special)
    places = offsets.tolist()
    return [data[b:e] for b, e, r in zip(places, places[1:], real.tolist()) if r], per_text


def distinct_units(texts: list[str], special: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct units of all texts, the place of each text's units among them, and how many each text has."""
    data, offsets, real, per_text = unit_offsets(texts, special)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    units = pa.Array.from_buffers(pa.large_binary(), len(real), buffers).dictionary_encode()
    return units.dictionary.to_numpy(zero_copy_only=False).tolist(), units.indices.to_numpy()[real], per_text
