"""Audience extension in steps: runs that stop are taken up, and earlier ones stay."""

import os
import tempfile

import pytest

from socialscope.operators import audience as operators
from socialscope.plans import audience
from tests.compare import normalized
from tests.conftest import data_root


def test_stopped_run_goes_on_and_earlier_runs_stay(spark, monkeypatch):
    root, store = os.path.join(data_root(), "sf0.01"), tempfile.mkdtemp(prefix="audience-store-")
    early = "2017-12-05 00:00:00"
    first = audience.extend_audience(spark, root, as_of=early, store=store)
    expected = normalized(audience.extend_audience(spark, root, as_of=early).collect())
    assert expected and normalized(first.select(operators.AUDIENCE_COLUMNS).collect()) == expected

    attribute = operators.attribute_audience

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(operators, "attribute_audience", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        audience.extend_audience(spark, root, store=store)
    monkeypatch.setattr(operators, "attribute_audience", attribute)
    monkeypatch.setattr(operators, "score_groups", stop)  # a step that has finished is not done again
    found = audience.extend_audience(spark, root, store=store)
    monkeypatch.undo()
    assert normalized(found.collect()) == normalized(audience.extend_audience(spark, root).collect())

    runs = audience.audience_runs(spark, store)
    steps = sorted((r.run, r.step) for r in runs.steps().collect())
    names = ["audience", "group_sizes", "seed_members", "seed_subscriptions", "similar_groups", "similar_members"]
    assert steps == [(run, step) for run in (1, 2) for step in names] and runs.run == 3
    assert normalized(runs.read("audience", run=1).collect()) == expected
    assert runs.read("similar_groups", run=1).select("run_time").distinct().count() == 1
