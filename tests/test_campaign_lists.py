"""Drawing mailing lists and a control group, from an audience made up for the test."""

from socialscope.operators.audience import running_total


def test_running_totals_go_on_across_runs(spark, monkeypatch):
    monkeypatch.setattr("socialscope.operators.audience.RUN", 4)
    rows = spark.createDataFrame([(i, i * i) for i in range(1, 15)], "n long, x long")
    found = {r.n: r.x for r in running_total(rows, ["x"], "n").collect()}
    assert found == {n: sum(i * i for i in range(1, n + 1)) for n in range(1, 15)}
