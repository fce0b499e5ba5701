"""Language identification by a convolutional network over bytes, trained and applied with numpy.

Filters of several widths slide over embedded bytes; each filter's largest response in a window of
fixed length feeds a softmax over the languages. A text is read in windows that cover all of it, and
its language is the one with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialscope.llm.batches import lowest, slices, texts_of

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 12, 8
UNKNOWN = "und"


class ByteNetwork:
    """Byte embedding, convolutions, maximum over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"embed": normal(256, EMBEDDING, scale=0.5)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = normal(w * EMBEDDING, FILTERS, scale=(2 / (w * EMBEDDING)) ** 0.5)
            self.weights[f"bias{w}"] = np.zeros(FILTERS, np.float32)
        self.weights["out"] = normal(len(WIDTHS) * FILTERS, len(languages), scale=0.1)
        self.weights["shift"] = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of embedded bytes as wide as the widest filter, and every filter's response to each.

        A narrower filter reads the first bytes of a run, so all filters are one matrix.
        """
        widest = max(WIDTHS) * EMBEDDING
        bank = np.concatenate([np.pad(self.weights[f"filter{w}"], ((0, widest - w * EMBEDDING), (0, 0))) for w in WIDTHS], 1)
        embedded = self.weights["embed"].take(windows, 0).reshape(len(windows), -1)
        runs = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(embedded, widest, axis=1)[:, ::EMBEDDING])
        return runs, (runs.reshape(-1, widest) @ bank).reshape(*runs.shape[:2], -1)

    def active(self, best: np.ndarray) -> np.ndarray:
        return np.maximum(best + np.concatenate([self.weights[f"bias{w}"] for w in WIDTHS]), 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = (windows[start : start + 256] for start in range(0, len(windows), 256))
        return np.concatenate([self.softmax(self.active(self.responses(part)[1].max(1))) for part in parts])

    def softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights["out"] + self.weights["shift"]
        powers = np.exp(logits - logits.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the cross-entropy."""
        runs, responses = self.responses(windows)
        places = responses.argmax(1)
        features = self.active(np.take_along_axis(responses, places[:, None], 1)[:, 0])
        error = self.softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"out": features.T @ error, "shift": error.sum(0), "embed": np.zeros_like(self.weights["embed"])}
        back = (error @ self.weights["out"].T) * (features > 0)
        rows = np.arange(len(windows))[:, None]
        for i, w in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            slopes[f"filter{w}"] = np.einsum("bf,bfd->df", back[:, own], runs[rows, places[:, own], : w * EMBEDDING])
            slopes[f"bias{w}"] = back[:, own].sum(0)
            flow = np.einsum("bf,df->bfd", back[:, own], self.weights[f"filter{w}"]).reshape(len(windows), FILTERS, w, EMBEDDING)
            for j in range(w):
                np.add.at(slopes["embed"], windows[rows, places[:, own] + j], flow[:, :, j])
        return slopes

    def fit(self, texts: list[str], labels: list[str], steps: int = 600, batch: int = 96, rate: float = 4e-3, seed: int = 7) -> ByteNetwork:
        """Adam over random cuts of the texts, half of them short, so that short texts are known too."""
        rng = np.random.default_rng(seed)
        data, owner = text_windows(texts)
        labels = np.array([self.languages.index(x) for x in labels])[owner]
        size = np.maximum((data != 0).sum(1), 1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(data), batch)
            length = np.where(rng.random(batch) < 0.5, WINDOW, rng.integers(6, 80, batch))
            start = (rng.random(batch) * np.maximum(size[pick] - length, 0)).astype(int)
            at = np.minimum(start[:, None] + np.arange(WINDOW), WINDOW - 1)
            windows = np.where(np.arange(WINDOW) < np.minimum(length, size[pick] - start)[:, None], data[pick[:, None], at], 0)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in self.gradients(windows, labels[pick]).items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] = (self.weights[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover all bytes of all texts, ended with zeros, and the text of each.

    Neighbours overlap by one byte less than the widest filter, so no run of bytes is missed.
    """
    data = [t.encode() for t in texts]
    size = np.fromiter(map(len, data), np.int64, len(data))
    stride = WINDOW - max(WIDTHS) + 1
    count = np.maximum(1, -(-(size - max(WIDTHS) + 1) // stride))
    owner = np.repeat(np.arange(len(texts)), count)
    inside = stride * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    stream = np.frombuffer(b"".join([*data, bytes(WINDOW)]), np.uint8)
    begin = (np.cumsum(size) - size)[owner] + inside
    windows = np.lib.stride_tricks.sliding_window_view(stream, WINDOW)[begin]
    return np.where(np.arange(WINDOW) < (size[owner] - inside)[:, None], windows, 0), owner


def training_cuts(labelled: DataFrame, most: int = 4000, key: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple[list[str], list[str]]:
    """Cuts of 250 characters from ``most`` labelled documents, chosen by a hash of their ids, with their languages."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.xxhash64(key).alias("order"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = lowest(known, "order", most)
    place = lambda i: 1 + F.pmod(F.xxhash64("order", F.lit(i)), F.greatest(F.length("text") - 250, F.lit(1)))
    cuts = known.select("order", "lang", *(F.substring("text", place(i).cast("int"), F.lit(250)).alias(f"cut{i}") for i in range(3)))
    rows = cuts.orderBy("order", "lang", "cut0").limit(most).collect()
    pairs = [(r[f"cut{i}"], r.lang) for r in rows for i in range(3)]
    return [t for t, _ in pairs], [x for _, x in pairs]


def train(labelled: DataFrame, most: int = 4000, **columns: str) -> ByteNetwork | None:
    """A network fitted to a bounded sample of labelled documents; None if there are none."""
    texts, labels = training_cuts(labelled, most, **columns)
    return ByteNetwork(sorted(set(labels))).fit(texts, labels) if texts else None


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text and its mean probability over the text's windows.

    A text that is null or has no letter, or any text when there is no network, is ``und`` with score 0.
    Every row gives a row; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2_000_000):
            windows, owner = text_windows(texts_of(part))
            chance = network.probabilities(windows)
            cuts = np.searchsorted(owner, np.arange(part.num_rows))
            mean = np.add.reduceat(chance, cuts, 0) / np.bincount(owner)[:, None]
            best = mean.argmax(1)
            known = part.column(2).to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(network.languages, object)[best], UNKNOWN)
            score = np.where(known, np.minimum(mean.max(1), 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)], [key, "lang_pred", "score"])

    if network is None:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(key, text, has_letter(text).alias("known")).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
