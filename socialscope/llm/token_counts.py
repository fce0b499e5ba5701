"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

BPE has the property that every prefix of a unit has one last token, and that a token may follow
another exactly if their bytes alone encode to the two. So a left-to-right machine can count tokens
without merging anything. Its state holds, for each place where an unfinished token may have started,
the bytes since then, the token before it, and how many tokens ago that was. A transition reads one
byte and is annotated with the change in the number of tokens. States and transitions are compiled
when a text first needs them and kept for the life of the Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.splitting import split_units
from socialscope.llm.vocabulary import Vocabulary, load_vocabulary

#: Compiled transitions, and counted units, that a worker keeps before it starts both tables anew.
MAX_TRANSITIONS, MAX_UNITS = 1_000_000, 400_000
_BIAS = 1 << 15


class CountingTransducer:
    """Counts the tokens of one unit (a word as the tokenizer splits them)."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special = set(vocabulary.special.values())
        self.token_of = {t: i for i, t in vocabulary.token.items() if i not in special}
        self.prefixes = {t[:n] for t in self.token_of for n in range(len(t))}
        self.ranks = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {made: (a, b, r) for r, (a, b, made) in enumerate(vocabulary.merges)}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: list[tuple] = [((b"", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[int, int] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The token's outermost parts on one side, each with the rank of the merge that takes it up."""
        if (token, side) not in self.edges:
            taken, parts, at = float("inf"), [], token
            while True:
                parts.append((at, taken))
                if at not in self.parts:
                    break
                *both, taken = self.parts[at]
                at = both[side]
            self.edges[token, side] = parts
        return self.edges[token, side]

    def may_follow(self, before: int | None, token: int) -> bool:
        """Whether no merge joins the two: each merge across the border would come after its parts are gone."""
        if before is None:
            return True
        if (before, token) not in self.follows:
            self.follows[before, token] = not any(
                (rank := self.ranks.get((x, y))) is not None and rank < x_taken and rank <= y_taken
                for x, x_taken in self.edge(before, 1)
                for y, y_taken in self.edge(token, 0)
            )
        return self.follows[before, token]

    def compile(self, state: int, byte: int) -> int:
        """Add a transition: the next state and the change in tokens, in one number."""
        grown = [(text + bytes([byte]), before, ago) for text, before, ago in self.states[state]]
        last, ago = next((t, ago) for text, before, ago in grown if (t := self.token_of.get(text)) is not None and self.may_follow(before, t))
        change = 1 - ago
        after = (*((text, before, n + change) for text, before, n in grown if text in self.prefixes), (b"", last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.transitions[state << 8 | byte] = packed = number << 16 | change + _BIAS
        return packed

    def count(self, unit: bytes) -> int:
        state = total = 0
        known = self.transitions.get
        for byte in unit:
            step = known(state << 8 | byte)
            if step is None:
                step = self.compile(state, byte)
            state = step >> 16
            total += (step & 0xFFFF) - _BIAS
        return total


class UnitCounts(dict):
    """Token counts of the units seen so far."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.machine = CountingTransducer(vocabulary)
        self.special = {t.encode(): 1 for t in vocabulary.special}
        self.update(self.special)

    def __missing__(self, unit: bytes) -> int:
        self[unit] = n = self.machine.count(unit)
        return n

    def trim(self) -> None:
        if len(self.machine.transitions) > MAX_TRANSITIONS:
            self.machine.clear()
        if len(self) > MAX_UNITS:
            self.clear()
            self.update(self.special)


@lru_cache(1)
def unit_counts(path: str) -> UnitCounts:
    return UnitCounts(load_vocabulary(path))


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """How many tokens each text has."""
    counts = unit_counts(path)
    counts.trim()
    units, per_text = split_units(texts, list(load_vocabulary(path).special))
    total = np.r_[0, np.cumsum(np.fromiter(map(counts.__getitem__, units), np.int64, len(units)))]
    return np.diff(total[np.r_[0, np.cumsum(per_text)]])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    A null or empty text has none of either. Every row gives a row, repeated ones too; columns other
    than the two named are ignored. ``tokenizer`` is a byte-level BPE file that all executors can read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(count_tokens(texts_of(part), tokenizer))], ["key", "n_tokens"])

    # The text's size is joined on as a number, so no text travels back from Python.
    rows = docs.select(F.struct(F.col(key).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, n_tokens long")
    return counted.select(F.col("key.id").alias(key), "key.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
