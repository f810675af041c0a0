"""Listing validation, one-line landing and unpacking into bronze."""

from __future__ import annotations

import json

from feedlake.functions.columns import listing_status, one_line_json
from tests.tiny import page

# Response bodies made up for the tests, including deliberately broken ones.
BODIES = {
    "valid": '{"kind": "Listing", "data": {"children": [{"kind": "t3", "data": {"id": "a"}}]}}',
    "valid_empty": '{"data": {"children": []}}',
    "valid_padded": '  \n{"data": {"children": []}}\n ',
    "valid_multiline": '{\n "data": {\n  "children": [{"data": {"id": "b", "title": "x\\ny   z"}}]\n }\n}',
    "malformed_truncated": '{"data": {"chi',
    "malformed_html": "<html><body>502 Bad Gateway</body></html>",
    "malformed_empty": "",
    "not_listing_error": '{"message": "Too Many Requests", "error": 429}',
    "not_listing_null_children": '{"data": {"children": null}}',
    "not_listing_array": "[1, 2]",
    "not_listing_scalar": "null",
}


def test_listing_status(spark):
    df = spark.createDataFrame([(k, v) for k, v in BODIES.items()], "case string, body string")
    got = {r["case"]: r["s"] for r in df.select("case", listing_status("body").alias("s")).collect()}
    for case, status in got.items():
        expected = "valid" if case.startswith("valid") else case.split("_")[0] if case.startswith("malformed") else "not_listing"
        assert status == expected, case


def test_one_line_json_keeps_the_value(spark):
    df = spark.createDataFrame([(k, v) for k, v in BODIES.items() if k.startswith("valid")], "case string, body string")
    for r in df.select("body", one_line_json("body").alias("line")).collect():
        assert "\n" not in r["line"] and "\r" not in r["line"] and len(r["line"].splitlines()) == 1
        assert json.loads(r["line"]) == json.loads(r["body"])
