"""Jobs that publish their tables below a store folder."""

import os
import tempfile

from socialscope.plans import audience, landing
from tests.compare import normalized
from tests.conftest import data_root


def published(spark, store, name):
    version = spark.read.parquet(f"{store}/_current").first()[0]
    return spark.read.parquet(f"{store}/{name}/v={version}")


def test_stores_of_landing_jobs(spark):
    root = os.path.join(data_root(), "odd")
    store = tempfile.mkdtemp(prefix="landing-store-")
    ids = landing.read_id_list(spark, f"{root}", store=f"{store}/ids")
    lines = spark.read.parquet(f"{root}/id_lines.parquet").count()
    assert ids.count() + published(spark, f"{store}/ids", "rejects").count() == lines
    posts = landing.wall_dump_posts(spark, root, store=f"{store}/dumps")
    assert normalized(posts.collect()) == normalized(landing.wall_dump_posts(spark, root).collect())
    rejects = published(spark, f"{store}/dumps", "rejects")
    assert rejects.filter("error_code IS NOT NULL").count() <= rejects.count()
    quarantine = landing.landing_quarantine(spark, root, store=f"{store}/quarantine")
    assert quarantine.count() == landing.landing_quarantine(spark, root).count()


def test_calendar_store_reports_exclusions(spark):
    root = os.path.join(data_root(), "sf0.01")
    store = tempfile.mkdtemp(prefix="calendar-store-")
    full = landing.plan_album_posts(spark, root).collect()
    first_key = full[0].attachments.removeprefix("photo")
    excluded = spark.createDataFrame([(first_key,), ("-1_1",)], "photo_key string")
    calendar = landing.plan_album_posts(spark, root, excluded=excluded, store=store).collect()
    assert len(calendar) == len(full) - sum(r.attachments == full[0].attachments for r in full)
    assert published(spark, store, "excluded").first().excluded == 1
    assert published(spark, store, "audit").count() >= 1


def test_groups_are_published(spark):
    root = os.path.join(data_root(), "sf0.01")
    store = tempfile.mkdtemp(prefix="groups-store-")
    assert audience.upsert_groups(spark, root, store=store).count() == audience.upsert_groups(spark, root).count()


def test_group_refresh_upserts_and_keeps_the_rest(spark):
    root = os.path.join(data_root(), "sf0.01")
    store = tempfile.mkdtemp(prefix="groups-store-")
    few = audience.refresh_groups(spark, root, n=5, store=store).collect()
    assert len(few) == 5 and {r.change for r in few} == {"insert"}
    everything = audience.refresh_groups(spark, root, store=store).collect()
    by_id = {r.group_id: r for r in everything}
    assert {r.group_id for r in few} <= set(by_id)
    assert all(by_id[r.group_id].change == "same" for r in few)
    assert len(everything) == audience.refresh_groups(spark, root).count()
    again = audience.refresh_groups(spark, root, n=3, store=store).collect()
    assert len(again) == len(everything)
    invalid = landing.landing_quarantine(spark, root).filter("table_name = 'group_pages'")
    assert spark.read.parquet(f"{store}/quarantine").count() == invalid.count()


def test_given_owner_limits_the_default_album(spark):
    root = os.path.join(data_root(), "sf0.1")
    owners = [r[0] for r in spark.read.parquet(f"{root}/photo_pages.parquet").select("scope_id").distinct().collect()]
    for owner in owners[:2]:
        assert all(r.photo_key.startswith(f"{owner}_") for r in landing.album_photos(spark, root, owner=owner).collect())
