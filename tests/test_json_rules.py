"""Values of captured JSON bodies that are easy to misread. All bodies are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiltie.functions import json as J
from kiltie.operators.links import body_links


def test_values(spark):
    rows = [(0, '\n {"a": "12"}'), (1, '{"a": "-12"}'), (2, '{"a": "12\\n"}'), (3, '{"a": "15d"}'), (4, '{"a": 9.0}'),
            (5, '{"a": "1.5e1"}'), (6, "[1]"), (7, None), (8, "<html>")]
    v = J.parse(F.col("body"))
    got = {r[0]: tuple(r)[1:] for r in spark.createDataFrame(rows, "i int, body string").select(
        "i", J.is_object(F.col("body")), J.digit_integer(v, "$.a"), J.truncated_number(v, "$.a"),
        J.whole_number(v, "$.a"), J.count(v, "$.a")).collect()}
    assert [bool(got[i][0]) for i in range(9)] == [True] * 6 + [False] * 3
    assert [got[i][1] for i in range(6)] == [12, None, None, None, None, None]
    assert [got[i][2] for i in (0, 1, 3, 4, 5)] == [12, -12, None, 9, 15]
    assert got[4][3] == 9 and got[0][4] == 0


def test_anchor_written_with_references(spark):
    body = "&lt;&#97; href=&quot;https://imgur.com/abc&quot;&gt;x&lt;/a&gt;"
    df = spark.createDataFrame([("p", body)], "id string, selftext_html string")
    assert [r.url for r in body_links(df).collect()] == ["https://imgur.com/abc"]
