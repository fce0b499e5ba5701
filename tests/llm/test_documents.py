"""Operators on whole documents against brute force, on small rows made up for the test."""

import random
import re

import numpy as np
import pytest

from socialscope.llm import batches, language, likelihood, line_dedup, neighbours, personal_data, shingle_join, site_quality


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def jaccard(a, b):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split()) if w]
    return len(sets) == 2 and len(sets[0] & sets[1]) * 4 >= 3 * len(sets[0] | sets[1])


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "ONE", "one two"]
    for size in (8, 60, 70, 130, 400):
        base = words(rng, size).split()
        for edits in range(8):
            own = list(base)
            for _ in range(edits * size // 60):
                own[rng.randrange(size)] = "new"
            texts.append(" ".join(own[: rng.randint(size * 3 // 4, size)]))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(texts):
            for j, b in enumerate(texts[:i]):
                if a and b and jaccard(a.lower(), b.lower()):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", docs_n())
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 16])
def test_many_near_copies_meet_in_few_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(8)
    base = words(rng, 60).split()
    # The first differs from the base at its start, the others in one later place each: many of these link only among themselves.
    texts = [" ".join(["new"] * 5 + base[5:])] + [" ".join([*base[: 20 + i % 36], f"w{i}", *base[21 + i % 36 :]]) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made, plain = [], shingle_join.cross_pairs

    def counted(*args):
        pairs = plain(*args).cache()
        made.append(pairs.select("a", "b").distinct().count())
        return pairs

    monkeypatch.setattr(shingle_join, "cross_pairs", counted)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs).collect()}
    group = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(texts):
            for j, b in enumerate(texts[:i]):
                if group[i] != group[j] and jaccard(a, b):
                    group[i] = group[j] = min(group[i], group[j])
    assert found == dict(enumerate(group))
    assert sum(made) < 20 * len(texts)


def test_pairs_are_not_repeated_for_each_shared_signature(spark, monkeypatch):
    """Two groups of long texts that differ just too much to link, so that each pair across must be compared, once."""
    base = words(random.Random(11), 400).split()
    starts = [base[:57], [f"new{i}" for i in range(57)]]
    texts = [" ".join([*start, *base[57:], f"w{i}{start[0]}"]) for start in starts for i in range(40)]
    made, plain = [], shingle_join.cross_pairs

    def counted(*args):
        pairs = plain(*args).cache()
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(shingle_join, "cross_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in shingle_join.near_duplicates(docs).orderBy("doc_id").collect()] == [0] * 40 + [40] * 40
    assert 40 * 40 * 0.5 < sum(made) < 40 * 40 * 2


def docs_n():
    """A column whose name the operators use themselves."""
    from pyspark.sql import functions as F

    return F.lit("clash")


def test_passages_go_from_the_later_document(spark):
    rng = random.Random(5)
    passage, own = words(rng, 60), words(rng, 80)
    rows = [(1, f"{own}\n{passage}\nshort"), (2, f"short\n{passage}\n{own[::-1]}"), (3, passage), (4, None), (5, ""), (None, passage)]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: f"short\n{own[::-1]}", 3: "", 4: None, 5: "", None: passage}
    lines = [words(rng, 30) for _ in range(10)]
    rows = [(i, "\n".join(lines[j] for j in own)) for i, own in enumerate([[1, 2, 3, 4, 5], [9, 2, 3, 7, 4, 1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least, left in ((30, [9, 7]), (50, [9, 7, 4, 1])):
        found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs, least).collect()}
        assert found == {0: rows[0][1], 1: "\n".join(lines[j] for j in left)}


def left_by_brute_force(texts, least):
    """Each text without the lines of any run of ``least`` words that a text before it has too."""
    split, left = [t.split("\n") for t in texts], []
    for n, own in enumerate(split):
        runs = {tuple(x[i:j]) for x in split[:n] for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        gone = set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if tuple(own[i:j]) in runs and sum(len(x.split()) for x in own[i:j]) >= least:
                    gone.update(range(i, j))
        left.append("\n".join(x for i, x in enumerate(own) if i not in gone))
    return left


def without_passages(spark, texts, least=50):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.without_repeated_passages(docs, least).orderBy("doc_id").collect()]


def test_passages_with_recurring_lines_and_second_copies_go(spark):
    rng = random.Random(9)
    one, two, long = words(rng, 30), words(rng, 30), words(rng, 60)
    texts = [f"intro\n\n{one}\n\n{two}", f"{one}\n\n{two}", long, f"{long}\nown\n{long}"]
    assert without_passages(spark, texts) == [texts[0], "", long, "own"]
    lines = ["", "", "a", "b c", "d e f", "g h i j k"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(60)]
    assert without_passages(spark, texts, 9) == left_by_brute_force(texts, 9)


def test_passages_go_whose_lines_have_other_first_holders(spark):
    rng = random.Random(10)
    one, two = words(rng, 30), words(rng, 30)
    texts = [f"{one}\nfirst", f"second\n{two}", f"third\n{one}\n{two}", f"{one}\n{two}\nfourth"]
    assert without_passages(spark, texts) == [*texts[:3], "fourth"]


def test_pattern_spans_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(["a", "@", ".", "1", "255", "+", "-", " ", "b.c", "4111111111111111", "(", "9 9"], k=rng.randint(1, 14)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if personal_data.passes(k, m[0]))
        assert personal_data.pattern_spans(text) == want
    assert personal_data.redact("x a@b.c y", [(2, 0, 7)]) == "x [email] y"


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(500, None, "x"), (550, [0.0] * 16, "x"), (600, [float("nan")] * 16, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in neighbours.nearest(frame, frame.vec_id % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = {i: [j for j in np.argsort(-(unit @ unit[i]), kind="stable") if j != i][:5] for i in range(0, 300, 50)}
    assert found == want


def test_estimates_stay_within_their_bounds_and_rule_most_vectors_out():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    codes, own = neighbours.encode(vectors)
    assert codes.nbytes == len(vectors) * 48 * neighbours.BITS_EACH / 8
    true = vectors[:40] @ vectors.T
    off = np.abs(neighbours.estimates(codes, own, vectors[:40]) - true) > neighbours.error_bounds(own, 64 * codes.shape[1])
    assert off.mean() < 0.005
    kept = neighbours.candidates(codes, own, vectors, vectors[:40], 6)
    assert kept.mean() < 0.25 and np.take_along_axis(kept, np.argsort(-true)[:, :6], 1).all()


def test_neighbours_of_very_large_and_small_vectors(spark):
    rows = [(0, [1e200, 1e200]), (1, [1e-200, 1e-200]), (2, [1e300, 0.0]), (3, [-1e-310, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [(r.vec_id, round(r.score, 12)) for r in neighbours.nearest(frame, frame.vec_id == 0).orderBy("rank").collect()]
    assert found == [(1, 1.0), (2, round(0.5**0.5, 12)), (3, -round(0.5**0.5, 12))]


def test_samples_hold_the_lowest_hashes(spark):
    rows = spark.range(5000).selectExpr("xxhash64(id) as order")
    few = batches.lowest(rows, "order", 50)
    want = rows.orderBy("order").limit(50).collect()
    assert few.orderBy("order").limit(50).collect() == want and few.count() < 400


def test_repetition_counts(spark):
    text = "a b c x a b c\na b c x a b c\n\n#$ y"
    row = likelihood.with_repetition(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (16, 17, 2, 1, 14)


def test_classifiers_learn(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abc " if i % 2 else "xyz ", k=200)), "l" if i % 2 else "r") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs.where("doc_id >= 50"))).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[900] == found[901] == "und"
    junk = spark.createDataFrame([(i, "BUY!! NOW!! " * 30 if i % 4 == 0 else words(rng, 90)) for i in range(80)], "doc_id long, text string")
    labels = junk.selectExpr("doc_id", "int(doc_id % 4 != 0) as quality").where("doc_id < 40")
    kept = {r.doc_id for r in site_quality.site_quality(junk, labels, junk.doc_id % 3, junk.doc_id % 2).where("kept").collect()}
    assert kept == {i for i in range(80) if i % 4}


def test_quality_is_learned_from_words(spark):
    rng = random.Random(7)
    texts = [f"{words(rng, 40)} {'vile' if i % 4 == 0 else 'kind'} {words(rng, 40)}" for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 != 0) as quality").where("doc_id < 160")
    kept = {r.doc_id for r in site_quality.site_quality(docs, labels, docs.doc_id % 3, docs.doc_id % 2).where("kept").collect()}
    assert kept == {i for i in range(240) if i % 4}
