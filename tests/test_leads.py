"""Scores of campaign leads, on audiences made up for the test."""

import math
import random

from socialscope.operators import leads


def outcomes(spark, rows):
    return spark.createDataFrame(rows, "user_id long, best_k double, sum_k double, sent boolean, has_entered boolean")


def test_scores_are_calibrated_and_near_the_true_chances(spark):
    rng, rows = random.Random(4), []
    chance = lambda k, total: 1 / (1 + math.exp(2 - 6 * k - total))
    for user in range(4000):
        k = rng.randrange(1, 20) / 40
        total = k + rng.randrange(4) / 10
        rows.append((user, k, total, user % 4 > 0, rng.random() < chance(k, total)))
    found = leads.score_leads(outcomes(spark, rows)).collect()
    true = {user: chance(k, total) for user, k, total, *_ in rows}
    assert max(abs(r.score - true[r.user_id]) for r in found) < 0.12
    sent = [r for r in found if r.sent]
    assert abs(sum(r.score - r.entered for r in sent)) / len(sent) < 0.001
    assert all(r.entered is None for r in found if not r.sent)


def test_one_outcome_or_nothing_sent(spark):
    rows = [(i, i / 9, i / 5, True, True) for i in range(5)] + [(9, 0.3, 0.3, False, False)]
    assert min(r.score for r in leads.score_leads(outcomes(spark, rows)).collect()) > 0.98
    unsent = [(*row[:3], False, row[4]) for row in rows]
    assert {r.score for r in leads.score_leads(outcomes(spark, unsent)).collect()} == {None}


def test_the_audience_is_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = [(i, i % 7 / 9, i % 5 / 5, i % 3 > 0, i % 2 > 0) for i in range(90)]
    counted = spark.sparkContext.parallelize(rows).map(lambda row: seen.add(1) or row)
    assert leads.score_leads(outcomes(spark, counted)).count() == 90
    assert seen.value == 90
