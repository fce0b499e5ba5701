"""Round trips of the file sinks: payload shards and staged day partitions."""

import os
import tempfile

from pyspark.sql import functions as F

from socialscope.plans import landing, membership
from tests.conftest import data_root


def test_payload_shards_round_trip(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="shards-"), "dump")
    shards = landing.write_payload_shards(spark, root, size=10, path=out).collect()
    lines = spark.read.parquet(f"{root}/wall_dumps.parquet").orderBy("line_no").collect()
    assert [r.line_no for r in sorted(shards, key=lambda r: r.line_no)] == [r.line_no for r in lines]
    by_shard = {}
    for i, row in enumerate(lines, start=1):
        by_shard.setdefault(i // 10, []).append(row.line)
    assert by_shard[0] == [r.line for r in lines[:9]]
    for shard, expected in by_shard.items():
        folder = os.path.join(out, f"shard={shard}")
        files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in files)
        assert text.split("\n")[:-1] == expected


def test_staged_day_is_replaced_and_cleared(spark):
    root = os.path.join(data_root(), "sf0.01")
    store = tempfile.mkdtemp(prefix="stage-")
    raw = spark.read.parquet(f"{root}/member_pages.parquet")
    day = raw.agg(F.min(F.to_date("scan_ts"))).first()[0]
    first = membership.stage_member_batch(spark, root, day, store=store).count()
    again = membership.stage_member_batch(spark, root, day, store=store).count()
    assert first == again == membership.stage_member_batch(spark, root, day).count() > 0
    empty_day = "1999-01-01"
    os.makedirs(os.path.join(store, f"day={empty_day}"))
    assert membership.stage_member_batch(spark, root, empty_day, store=store).count() == 0
