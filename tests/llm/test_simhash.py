"""SimHash groups against all pairs, on small rows made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from socialscope.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    rows = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(b" ".join(row), 42) for row in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The first place that each print is linked with, directly or through others."""
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "ONE two", "one two three", "a b c a b c a b c"]
    for size in (5, 40, 400):
        base = [f"w{rng.randrange(90)}" for _ in range(size)]
        texts += [" ".join([*base[:i], "Other", *base[i + 1 :]]) for i in range(0, size, max(1, size // 12))]
    texts += texts[-3:]
    prints = [plain_fingerprint(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clashing = docs.withColumns({"print": F.lit(1), "key": F.lit("x"), "component_id": F.lit(2)})
    found = sorted(tuple(r) for r in simhash.near_copies(clashing).collect())
    assert found == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints), strict=True))]
    assert len(set(groups(prints))) < len(set(prints))


def test_repeated_and_null_ids(spark):
    rows = [(7, "a b c"), (7, "a b c"), (5, "x y z"), (None, "x y z"), (None, "only null")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("5", "5"), ("7", "7"), ("7", "7"), ("None", "5"), ("None", "None")]
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prints_three_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, len(other), dtype=np.uint64)
    pairs = [set(zip(*map(np.ndarray.tolist, simhash.keys(p)), strict=True)) for p in (prints, other)]
    assert {place for place, _ in pairs[0] & pairs[1]} == set(range(len(prints)))


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(1)
    chain = [0]
    while len(chain) < 120:  # each differs from the one before in three bits
        bits = rng.sample(range(24), 3)
        chain.append(chain[-1] ^ sum(1 << b for b in bits))
    prints = sorted(set(chain))
    links = simhash.print_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    own = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            own[a] = own[b] = min(own[a], own[b])
    assert set(own.values()) == {min(prints)}
    assert all(a in own and b in own for a, b in links)
