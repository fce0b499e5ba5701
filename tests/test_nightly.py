"""The nightly run against the tables made from all pages at once, before and after it."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from socialscope.operators import changes, groups, posts, reactions, subscriptions
from socialscope.plans import nightly, stores
from tests.compare import normalized
from tests.conftest import data_root


def from_all_pages(pages):
    return {
        "member_log": changes.membership_changes(pages["member_pages"]),
        "subscriptions": subscriptions.subscriptions_as_of(pages["subscription_pages"]),
        "groups": groups.upsert_groups(groups.normalize_groups(pages["group_pages"])),
        "posts": posts.upsert_posts(pages["post_pages"]),
        "reactions": reactions.merge_reactions(pages["reaction_pages"]),
    }


def by_key(rows, key):
    return {tuple(r[c] for c in key): r.asDict() for r in rows.collect()}


def test_nightly_refresh(spark, monkeypatch):
    root, store = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="nightly-")
    pages = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in nightly.PAGES}
    early = {name: rows.filter("landed_at < timestamp_ntz'2017-12-01'") for name, rows in pages.items()}
    old, new = from_all_pages(early), from_all_pages(pages)
    want = []
    for name, key in nightly.KEYS.items():
        a, b = by_key(old[name], key), by_key(new[name], key)
        want.append((name, len(a), len(b), len(b.keys() - a.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()), len(a.keys() - b.keys())))

    # The first run stops before its last step; the second takes up what it merged.
    nightly.NightlyTables(spark, store).merge(early)
    with monkeypatch.context() as broken:
        broken.setattr(stores, "merge_wall_pages", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_refresh(spark, root, store=store)
    assert nightly.NightlyTables(spark, store).night() == 1
    assert sorted(map(tuple, nightly.nightly_refresh(spark, root, store=store).collect())) == sorted(want)
    stored = nightly.NightlyTables(spark, store).read(2)
    for name, rows in new.items():
        assert normalized(stored[name].select(rows.columns).collect()) == normalized(rows.collect()), name
    again = nightly.nightly_refresh(spark, root, store=store).select(F.sum(F.col("added") + F.col("changed") + F.col("removed")))
    assert again.first()[0] == 0
