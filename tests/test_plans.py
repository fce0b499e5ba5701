"""Plan checks: no job uses a Cartesian product, a nested-loop join or a Python UDF."""

import inspect
import os

import pytest

from socialscope.plans import audience, campaign, landing, membership, walls
from tests.conftest import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def jobs():
    found = {}
    for module in (audience, campaign, landing, membership, walls):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            required = [p for p in params.values() if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and [p.name for p in required] == ["spark", "root"]:
                found[name] = fn
    return found


JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operator(spark, name):
    df = JOBS[name](spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
