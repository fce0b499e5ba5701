"""Token counts, encoding and packing against the tokenizers library, on texts made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from socialscope.llm import packing, pair_merging, splitting, token_counts

PIECES = ["a", "aa", "the", "ing", " ", "  ", "\n", "é", "中", "'s", "'ll", "0", "==", "--", "ab", "tion", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    odd = ["", " ", "a" * 3001, "=-" * 700, "x<|endoftext|>y <|endoftext|><|endoftext|>"]
    return odd + ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(1500)]


def test_counts_and_ids_equal_the_library(path, texts):
    own = Tokenizer.from_file(path)
    want = [e.ids for e in own.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(texts, path).tolist() == [len(w) for w in want]
    ids, cuts = pair_merging.codec(path).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == want
    assert [pair_merging.codec(path).decode(w) for w in want] == texts


def test_the_unit_codec_gives_the_same_ids(path, texts):
    every = [*texts, "".join(map(chr, range(0x250))), "\u00ad\u3000 \U0001f600x"]
    found, want = pair_merging.unit_codec(path).encode(every), pair_merging.codec(path).encode(every)
    assert found[0].tolist() == want[0].tolist() and found[1].tolist() == want[1].tolist()


def test_repeated_units_are_looked_up_once(texts):
    every = [*texts, "a\0b \u4e2d\0", "\U0001f600 x"]
    units, places, per_text = splitting.distinct_units(every, ["<|endoftext|>"])
    want, counts = splitting.split_units(every, ["<|endoftext|>"])
    assert [units[p] for p in places] == want and per_text.tolist() == counts.tolist()
    assert len(units) == len(set(units)) < len(want) / 10


def test_packing_places_each_token_once(spark, path, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts[:300])] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = packing.pack(docs, path, window=256, most_open=2).collect()
    by_sequence, by_document = {}, {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    sizes = []
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        sizes.append(ends[-1])
    assert sorted(sizes)[1:] == [256] * (len(sizes) - 1)
    codec = pair_merging.codec(path)
    for i, t, _ in rows:
        want = np.append(codec.encode([t or ""])[0], 1).astype("<u4").tobytes()
        assert zlib.crc32(b"".join(p for _, p in sorted(by_document[i]))) == zlib.crc32(want)


def test_empty_tables(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(docs, path).count() == pair_merging.round_trip(docs, path).count() == packing.pack(docs, path).count() == 0
