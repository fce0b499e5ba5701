"""Rings of accounts against a comparison of all pairs, on likes made up for the test."""

import random

from socialscope.operators import rings
from socialscope.operators.rings import coordinated_reactors


def by_all_pairs(liked, min_posts, t):
    users = {u: posts for u, posts in liked.items() if len(posts) >= min_posts}
    linked = {u: {v for v in users if v != u and len(users[u] & users[v]) >= t * len(users[u] | users[v])} for u in users}
    rings, found = {}, {}
    for user in sorted(users):
        waiting = [user] if linked[user] and user not in rings else []
        while waiting:
            u = waiting.pop()
            if u not in rings:
                rings[u] = user
                waiting += linked[u]
    for u, ring in rings.items():
        found[u] = (ring, sum(r == ring for r in rings.values()), len(users[u]), len(linked[u]))
    return found


def rows(liked):
    return [(1, u, 1, 7, post, post % 2) for u, posts in liked.items() for post in posts]


def test_rings_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    liked = {u: set(rng.sample(range(40), rng.randint(3, 12))) for u in range(1, 120)}
    liked |= {u: {1, 2, 3, 4, 5, 6} for u in range(200, 230)}  # one script
    liked |= {u: set(range(u, u + 8)) for u in range(300, 325)}  # a chain: only neighbours resemble each other
    other = [(0, 900, 1, 7, 1, 1), (1, 901, 0, 7, 1, 1)]  # a repost, and a like by a group
    columns = "is_like int, actor_id long, is_actor_a_user int, target_id long, target_post_id long, is_target_a_user int"
    reactions = spark.createDataFrame(rows(liked) + other, columns)
    for min_posts, t in ((5, 0.5), (3, 0.75)):
        found = {r.user_id: tuple(r)[1:] for r in coordinated_reactors(reactions, min_posts, t).collect()}
        assert found == by_all_pairs(liked, min_posts, t)


def test_no_rings(spark):
    columns = "is_like int, actor_id long, is_actor_a_user int, target_id long, target_post_id long, is_target_a_user int"
    assert coordinated_reactors(spark.createDataFrame([], columns)).count() == 0
    alone = spark.createDataFrame(rows({5: set(range(9)), 6: set(range(20, 29))}), columns)
    assert coordinated_reactors(alone).count() == 0


def test_only_sets_that_can_be_similar_are_compared(spark, monkeypatch):
    # Made up: all like post 0, every other post has two likes by users with nothing else in common.
    liked = [(user, [0, *(1 + min(user, other) * 60 + max(user, other) for other in range(60) if other != user)]) for user in range(60)]
    twins = [(100, [9000, 9001, 9002, 9003, 9004]), (101, [9000, 9001, 9002, 9003, 9005])]
    sets = spark.createDataFrame(liked + twins, "id long, posts array<long>")
    seen, real = [], rings.candidates
    monkeypatch.setattr(rings, "candidates", lambda *args: seen.append(real(*args)) or seen[0])
    assert [tuple(pair) for pair in rings.similar_sets(sets, 0.5, 5).collect()] == [(100, 101)]
    assert seen[0].count() < 60  # of 1,770 that share a rare post
