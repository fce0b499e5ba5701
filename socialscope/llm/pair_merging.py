"""BPE encoding with an index of pair occurrences, and decoding.

The units of a slice of texts that were not seen before are laid end to end. An index maps each
mergeable pair to all its positions there. Ranks are applied in ascending order, each to all its
positions at once; the pairs that a merge creates are added to the lists of their own ranks.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from socialscope.llm.batches import slices, texts_of
from socialscope.llm.splitting import distinct_units
from socialscope.llm.vocabulary import Vocabulary, load_vocabulary, printable_bytes

#: Encoded units that a worker keeps before it starts anew.
MAX_UNITS = 500_000
#: Text in one slice: larger slices share more of the work for each rank.
SLICE_BYTES = 3_000_000
_GONE = -1


class PairIndex:
    """The merges of a vocabulary, applied to many units together."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.merges = vocabulary.merges
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        keys = np.array([a << 32 | b for a, b, _ in vocabulary.merges], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = np.r_[keys[self.by_key], np.iinfo(np.int64).max]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.by_key[np.minimum(at, len(self.by_key) - 1)], -1)

    def encode(self, units: list[bytes]) -> list[bytes]:
        """Each unit's ids as little-endian 32-bit numbers."""
        data = b"".join(units)
        n = len(data)
        ends = np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))
        symbol = np.r_[self.byte_ids[np.frombuffer(data, np.uint8)], _GONE]  # the last place stands for "no neighbour"
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = n
        before[np.r_[0, ends[:-1]]] = n

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def add(left: np.ndarray) -> None:
            right = after[left]
            joined = (symbol[left] >= 0) & (symbol[right] >= 0)
            left = left[joined]
            rank = self.ranks(symbol[left], symbol[right[joined]])
            order = np.argsort(rank, kind="stable")
            order = order[np.searchsorted(rank[order], 0) :]
            if not len(order):
                return
            rank, left = rank[order], left[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, at in zip(rank[np.r_[0, cuts]].tolist(), np.split(left, cuts), strict=True):
                if r not in index:
                    heappush(waiting, r)
                index[r].append(at)

        add(np.arange(n))
        while waiting:
            rank = heappop(waiting)
            a, b, made = self.merges[rank]
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            right = after[at]
            live = (symbol[at] == a) & (symbol[right] == b)
            at, right = at[live], right[live]
            if a == b and len(at) > 1:  # in a run of equal symbols every second pair merges, from the left
                at, right = np.unique(at), np.sort(right)
                place = np.arange(len(at))
                first = np.r_[True, at[1:] != right[:-1]]
                keep = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
                at, right = at[keep], right[keep]
            if not len(at):
                continue
            symbol[at], symbol[right] = made, _GONE
            far = after[right]
            after[at] = far
            before[far] = at
            add(np.unique(np.r_[at, before[at]]))
        kept = symbol[:n] != _GONE
        ids = symbol[:n][kept].astype("<u4").tobytes()
        cuts = (4 * np.r_[0, np.cumsum(kept)[ends - 1]]).tolist()
        return [ids[s:e] for s, e in zip(cuts, cuts[1:])]


class UnitModel:
    """The tokenizers library's own BPE model, applied to one unit at a time: less work where only the ids are wanted."""

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path).model
        self.shown = np.empty(256, "<u4")
        for character, byte in printable_bytes().items():
            self.shown[byte] = ord(character)

    def encode(self, units: list[bytes]) -> list[bytes]:
        """Each unit's ids as little-endian 32-bit numbers."""
        shown = self.shown[np.frombuffer(b"".join(units), np.uint8)].tobytes().decode("utf-32-le")
        ends = np.cumsum(np.fromiter(map(len, units), np.int64, len(units))).tolist()
        ids, cuts = array("I"), [0]
        for begin, end in zip([0, *ends], ends):
            ids.extend([token.id for token in self.model.tokenize(shown[begin:end])])
            cuts.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return [data[b:e] for b, e in zip(cuts, cuts[1:])]


class Codec:
    """Encodes texts to ids and decodes ids to texts, keeping the units that it has seen."""

    def __init__(self, path: str, index: PairIndex | UnitModel | None = None) -> None:
        vocabulary = load_vocabulary(path)
        self.index = index or PairIndex(vocabulary)
        self.special = {t.encode(): np.array([i], "<u4").tobytes() for t, i in vocabulary.special.items()}
        self.names = list(vocabulary.special)
        self.units = dict(self.special)
        size = max(vocabulary.token) + 1
        self.token = [vocabulary.token.get(i, b"") for i in range(size)]
        self.decimal = [str(i) for i in range(size)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's begin and end."""
        units, places, per_text = distinct_units(texts, self.names)
        if len(self.units) > MAX_UNITS:
            self.units = dict(self.special)
        if new := [unit for unit in units if unit not in self.units]:
            self.units.update(zip(new, self.index.encode(new), strict=True))
        parts = list(map(self.units.__getitem__, units))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        size, begin = sizes[places], (np.cumsum(sizes) - sizes)[places]
        total = np.r_[0, np.cumsum(size)]
        ids = np.frombuffer(b"".join(parts), "<u4")[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, total[np.r_[0, np.cumsum(per_text)]]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def codec(path: str) -> Codec:
    return Codec(path)


@lru_cache(1)
def unit_codec(path: str) -> Codec:
    """A codec that leaves merging to the tokenizers library."""
    return Codec(path, UnitModel(path))


def encoded(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text, as an array column. A null or empty text has no ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            ids, cuts = codec(tokenizer).encode(texts_of(part))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(cuts.astype(np.int32), ids.astype(np.int32))], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text; returns digests of both results.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the decoded text
    in UTF-8. A null text counts as empty; every row gives a row; other columns are ignored.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for part in slices(batches, SLICE_BYTES):
            ids, cuts = own.encode(texts_of(part))
            coded, decoded = [], []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                one = ids[start:end].tolist()
                coded.append(sha256(",".join(map(own.decimal.__getitem__, one)).encode()).hexdigest())
                decoded.append(sha256(own.decode(one).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(cuts)), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
