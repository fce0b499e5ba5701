"""Group overlap against a brute-force Jaccard index over every pair of groups."""

import itertools
import os

import pytest

from socialscope.operators.overlap import group_overlap
from socialscope.plans import membership
from tests.conftest import data_root


def brute_force(rows):
    sets = {}
    for g, u in rows:
        sets.setdefault(g, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def check(result, exact, t):
    got = {(r.group_a, r.group_b): r.jaccard for r in result.collect()}
    for pair, j in exact.items():
        if j >= 1.2 * t:
            assert pair in got, f"missing {pair} with J={j}"
        if j < 0.8 * t:
            assert pair not in got, f"reported {pair} with J={j}"
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.15 * exact[pair]


def test_made_up_groups(spark):
    rows = (
        [(1, u) for u in range(100)]
        + [(2, u) for u in range(50, 150)]  # J(1, 2) = 1/3
        + [(3, u) for u in range(0, 90)]  # J(1, 3) = 0.9
        + [(4, u) for u in range(1000, 1010)]  # disjoint
        + [(5, 7)]  # a one-member group inside group 1
    )
    members = spark.createDataFrame(rows, "group_id bigint, user_id bigint")
    for t in (0.3, 0.5):
        check(group_overlap(members, t), brute_force(rows), t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_groups(spark, folder):
    root = os.path.join(data_root(), folder)
    current = [(r.group_id, r.user_id) for r in membership.members_as_of(spark, root).collect()]
    check(membership.approx_group_overlap(spark, root), brute_force(current), 0.3)


@pytest.mark.parametrize(("shared", "own"), [(6, 3), (4, 3)])  # J = 0.5 and J = 0.4
def test_no_pair_of_small_groups_is_missed(spark, shared, own):
    size = shared + 2 * own
    pairs = spark.range(3000).selectExpr("id as pair", f"explode(sequence(0, {size - 1})) as u")
    sides = pairs.selectExpr("pair", f"pair * {size} + u as user_id", f"explode(array(0, 1)) as side", "u")
    members = sides.where(f"u < {shared} or (u - {shared}) % 2 = side").selectExpr("2 * pair + side as group_id", "user_id")
    assert group_overlap(members, 0.3).where("group_a % 2 = 0 and group_b = group_a + 1").count() == 3000


def test_recall_over_many_pairs_and_tiny_groups(spark):
    # Made-up groups: 40 pairs sharing half their members (J = 1/3 .. 1/2), tiny twins and singletons.
    rows = []
    for p in range(40):
        base = 100000 * (p + 1)
        size = 20 + 7 * p
        shared = size // 2 + p % 5
        rows += [(2 * p + 1, base + u) for u in range(size)]
        rows += [(2 * p + 2, base + u) for u in range(size - shared, 2 * size - shared)]
    rows += [(1001, 1), (1001, 2), (1002, 1), (1002, 2), (1003, 3), (1004, 4)]
    members = spark.createDataFrame(rows, "group_id bigint, user_id bigint")
    check(group_overlap(members, 0.3), brute_force(rows), 0.3)
