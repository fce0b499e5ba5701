"""Multi-round audience extension against a brute force over collected state."""

import os

import pytest

from socialscope.plans import audience, membership
from socialscope.plans.defaults import TARGET_GROUP
from tests.conftest import data_root


def brute_force(spark, root, top_n=10, rounds=3):
    subs, members = {}, {}
    for r in audience.subscriptions_as_of(spark, root).filter("is_group = 1").collect():
        subs.setdefault(r.subscribed_on, set()).add(r.user_id)
    for r in membership.members_as_of(spark, root).collect():
        members.setdefault(r.group_id, set()).add(r.user_id)
    latest = {}
    for r in audience.normalize_groups(spark, root).collect():
        if r.group_id not in latest or r.scan_ts > latest[r.group_id][0]:
            latest[r.group_id] = (r.scan_ts, r.members_count)
    sizes = {g: c for g, (_, c) in latest.items()}
    pool = {r.user_id for r in audience.seed_users(spark, root).collect()}
    selected, out = set(), []
    for rnd in range(1, rounds + 1):
        scored = []
        for g, users in subs.items():
            hits = len(users & pool)
            if g in selected or g == TARGET_GROUP or sizes.get(g, 0) <= 0 or hits == 0:
                continue
            scored.append((-hits / sizes[g], g))
        chosen = sorted(scored)[:top_n]
        if not chosen:
            break
        out += [(g, rnd, -k, len(pool)) for k, g in chosen]
        selected |= {g for _, g in chosen}
        for _, g in chosen:
            pool |= members.get(g, set())
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rounds_match_brute_force(spark, folder):
    root = os.path.join(data_root(), folder)
    got = sorted((r.group_id, r.round, r.k, r.pool_users) for r in audience.multi_hop_extension(spark, root).collect())
    want = brute_force(spark, root)
    assert [(g, r, p) for g, r, _, p in got] == [(g, r, p) for g, r, _, p in want]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(got, want))
    first = {(r.group_id, r.k) for r in audience.similar_groups(spark, root).collect()}
    assert {(g, k) for g, r, k, _ in got if r == 1} == first
