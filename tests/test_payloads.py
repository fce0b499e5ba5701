"""Which payloads count as one complete JSON value of their table's shape."""

import pytest

from socialscope.sources import landed

# Made-up payloads, most of them deliberately broken.
PAYLOADS = {
    '{"users":[1],"count":1}': "object",
    ' \n\t{"users":[1],"count":1}\n': "object",
    "{}": "object",
    '[{"id":1}]': "array",
    "\n[]": "array",
    '{"users":[1],"count":1}xyz': None,
    '{"users":[1],"count":1}{"users":[2],"count":1}': None,
    '{"users":[1],"count":1},1]': None,
    "{'users':[1],'count':1}": None,
    '{"users":[1],"count":NaN}': None,
    '{"users":[1],"cou': None,
    '[{"id":1},': None,
    "[1],[2]": None,
    '"text"': None,
    "12": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize(("table", "shape"), [("member_pages", "object"), ("group_pages", "array")])
def test_only_complete_values_of_the_right_shape_are_valid(spark, table, shape):
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "payload string")
    found = {r.payload: r.valid for r in rows.select("payload", landed.is_valid_payload(table, rows.payload).alias("valid")).collect()}
    assert found == {p: kind == shape for p, kind in PAYLOADS.items()}


def test_parsers_pass_on_only_valid_payloads(spark):
    names = "scope_id long, scan_ts timestamp_ntz, landed_at timestamp_ntz, offset long, payload string"
    rows = spark.createDataFrame([(i, None, None, 0, p) for i, p in enumerate(PAYLOADS)], names)
    assert {r.scope_id for r in landed.valid_member_pages(rows).collect()} == {0, 1}
    assert [r.id for r in landed.group_entries(rows).collect()] == [1]
