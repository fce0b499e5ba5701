"""Stages of the corpus pipeline on small rows made up for the test."""

import corpus_pipeline


def test_documents_stay_when_none_has_a_language_label(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "другие слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [rows[0], rows[3]]


def test_near_copies_are_dropped_row_by_row(spark):
    text, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(5, text), (5, other), (3, f"{text} more"), (7, third), (7, third), (8, None), (9, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").orderBy("doc_id").collect()]
    assert found == [(3, f"{text} more"), (5, other), (7, third), (8, None)]


def test_columns_may_have_any_name(spark):
    passage = "\n".join(" ".join(f"w{i}{j}" for j in range(30)) for i in range(2))
    names = ("row", "place", "id", "mark", "blocks", "_row", "_id", "_blocks", "removed_lines", "redacted", "text_", "start")
    rows = [(1, passage, *names), (2, f"{passage}\nmail a@b.org now", *names), (3, None, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", *names], name
    assert [tuple(r) for r in docs.orderBy("doc_id").collect()] == [rows[0], (2, "mail [email] now", *names), rows[2]]
