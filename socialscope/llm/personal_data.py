"""Finding personal data: patterns with checks, and a network that adds what they miss.

The patterns' spans always count. A bidirectional LSTM with a CRF, trained on spans that the patterns
label in a sample of the documents, reads the text in overlapping windows. Each character takes the
tag of the window in which it lies most centrally, which joins the windows to one series of tags for
the whole text. A span of the network counts if it passes its kind's check and overlaps no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.llm.batches import lowest, slices, texts_of
from socialscope.llm.tagger import Tagger, character_groups

KINDS = ("email", "ip", "card", "phone")
#: Every kind's spans hold one of these characters, so a window without any has no span.
SIGNS = re.compile(r"[0-9@]")
WINDOW, STRIDE = 128, 64
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only saves trying every digit of a long number.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind: int, found: str) -> bool:
    """Whether a span of a kind is one: numbers have their lengths and check digit, address parts their range."""
    if KINDS[kind] == "email":
        return True
    if KINDS[kind] == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = "".join(c for c in found if "0" <= c <= "9")
    return 10 <= len(digits) <= 15 if KINDS[kind] == "phone" else 14 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """The spans of the patterns, leftmost and not overlapping within a kind, by start and kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = len(before.rstrip(_LOCAL)) + end
        match = _DOMAIN.match(text, at) if start < at else None
        end = match.end() if match else at + 1
        if match:
            found.append((start, 0, end))
        at = text.find("@", end)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(kind, m[0])]
    return sorted(found)


def window_starts(text: str) -> list[int]:
    """Starts of the windows, ``STRIDE`` apart, that hold a sign of personal data."""
    starts: dict[int, None] = {}
    for m in SIGNS.finditer(text):
        last = m.start() // STRIDE
        starts |= dict.fromkeys(s for s in ((last - 1) * STRIDE, last * STRIDE) if s >= 0)
    return list(starts)


def window_groups(text: str, starts: list[int]) -> np.ndarray:
    groups = np.zeros((len(starts), WINDOW), np.uint8)
    for row, start in zip(groups, starts, strict=True):
        own = character_groups(text[start : start + WINDOW])
        row[: len(own)] = own
    return groups


def learn(docs: DataFrame, most: int = 2_000, key: str = "doc_id", text: str = "text") -> Tagger | None:
    """A tagger trained on ``most`` documents with signs of personal data, chosen by a hash of their ids."""

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for order, own in zip(part.column(0).to_pylist(), texts_of(part), strict=True):
                spans, starts = pattern_spans(own), window_starts(own)
                tags = np.zeros((len(starts), WINDOW), np.uint8)
                for start, kind, end in spans:
                    for row, at in zip(tags, starts, strict=True):
                        row[max(0, start - at) : max(0, end - at)] = kind + 1
                # A few windows of each document, those with spans first.
                pick = sorted(range(len(starts)), key=lambda i: (-int(tags[i].any()), (order + i) % 7))[:4]
                groups = window_groups(own, [starts[i] for i in pick])
                rows += [(order, g.tobytes(), tags[i].tobytes()) for g, i in zip(groups, pick, strict=True)]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["order", "groups", "tags"])

    marked = docs.where(F.col(text).rlike("[0-9@]")).select(F.xxhash64(key).alias("order"), F.col(text).alias("text"))
    rows = lowest(marked, "order", most).mapInArrow(label, "order long, groups binary, tags binary").orderBy("order", "groups").limit(most).collect()
    if not rows:
        return None
    matrix = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), np.uint8).reshape(-1, WINDOW)
    return Tagger(len(KINDS) + 1).fit(matrix("groups"), matrix("tags").astype(np.int64))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The network's spans in each text."""
    starts = [window_starts(t) for t in texts]
    owners = [i for i, own in enumerate(starts) for _ in own]
    if not owners:
        return [[] for _ in texts]
    groups = np.concatenate([window_groups(t, own) for t, own in zip(texts, starts, strict=True)])
    tags = np.concatenate([tagger.decode(groups[i : i + 1024]) for i in range(0, len(groups), 1024)])
    tags[groups == 0] = 0
    found: list[list[Span]] = [[] for _ in texts]
    flat = [s for own in starts for s in own]
    # Characters in the middle half of a window are its own; the first window also owns the text's beginning.
    series: dict[int, dict[int, int]] = {}
    for row, owner, start in zip(tags, owners, flat, strict=True):
        low = 0 if start == 0 else STRIDE // 2
        for place in np.flatnonzero(row[low : WINDOW - STRIDE // 2]).tolist():
            series.setdefault(owner, {})[start + low + place] = int(row[low + place]) - 1
    for owner, own in series.items():
        places = sorted(own)
        begin = places[0]
        for at, after in zip(places, [*places[1:], -1], strict=True):
            if after != at + 1 or own[after] != own[at]:
                found[owner].append((begin, own[at], at + 1))
                begin = after
    return found


def all_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the network's."""
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    for text, extra in zip(texts, more, strict=True):
        base = pattern_spans(text)
        taken = [s for s in extra if SIGNS.search(text, s[0], s[2]) and passes(s[1], text[s[0] : s[2]])]
        yield base, sorted([*base, *(s for s in taken if all(s[2] <= b[0] or s[0] >= b[2] for b in base))])


def personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans of personal data in every whole text.

    Returns ``base`` (the patterns' spans) and ``spans`` (all), as arrays of kind, start and end in code points,
    end exclusive, and ``redacted``, the text with each span replaced by its kind in brackets. A null text has
    no spans and stays null. Every row gives a row; other columns are ignored.
    """
    item = "array<struct<kind:string,start:int,end:int>>"

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for part in slices(batches):
            texts = texts_of(part)
            base, spans = zip(*all_spans(texts, tagger), strict=True)
            clean = [redact(t, own) for t, own in zip(texts, spans, strict=True)]
            clean = [None if t is None else c for t, c in zip(part.column(1).to_pylist(), clean, strict=True)]
            columns = [part.column(0), pa.array(map(named, base), kind), pa.array(map(named, spans), kind), pa.array(clean, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "base", "spans", "redacted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(find, f"`{key}` {kind}, base {item}, spans {item}, redacted string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans, the whole stretch by the first's kind."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind]}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
