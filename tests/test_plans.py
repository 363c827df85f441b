"""Physical plans: what each job reads, where Python runs, and partition-count invariance."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from kiltie.operators import links as L
from kiltie.sources import records as R
from kiltie.sources import responses as S
from kiltie.store import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    names = ["submissions", "medias", "albums", "images", "searches", "products", "responses"]
    return dict(zip(names, tables(spark, sf001, *names)))


def test_filters_and_columns_reach_the_scan(stored):
    text = plan(L.submission_bodies(stored["submissions"]))
    assert "PushedFilters: [IsNotNull(selftext_html)]" in text
    assert read_schemas(text) == ["struct<id:string,selftext_html:string>"]
    text = plan(S.throttle_waits(stored["responses"]))
    assert "In(kind, [product,search])" in text
    assert all("body:binary" not in s for s in read_schemas(text))


def test_capture_log_bodies_are_parsed_once(stored):
    responses = stored["responses"]
    for df in (S.listing_pages(responses), S.throttle_timeline(responses)):
        schemas = read_schemas(plan(df))
        assert sum("body:binary" in s for s in schemas) <= 1, schemas
    assert len(read_schemas(plan(S.throttle_timeline(responses)))) == 1


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _body_exchanges(text: str) -> int:
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
    return sum(bool(re.search(r"\bbody#", i)) for i in inputs)


def test_download_bodies_cross_one_shuffle(spark, stored):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        payloads = S.image_payloads(stored["responses"]).select("url", "img")
        joined = stored["images"].select("id", "url").join(payloads, "url", "left")
        assert _body_exchanges(plan(joined)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _payload_exchanges(text: str) -> int:
    # A body travels as itself, as a parsed document, or as the kept value of a de-duplication.
    kept_bodies = set()
    for block in text.split("\n\n"):
        functions = re.search(r"Functions \[\d+\]: \[(.*)\]", block)
        results = re.search(r"Results \[\d+\]: \[(.*)\]", block)
        if functions and results:
            args = re.findall(r"partial_first\((\w+)#", functions.group(1))
            kept = re.findall(r"\bfirst#\d+", results.group(1))
            kept_bodies |= {k for a, k in zip(args, kept) if a in ("body", "_v")}
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
    return sum(bool(re.search(r"\b(body|_v)#", i)) or bool(kept_bodies & set(re.findall(r"first#\d+", i)))
               for i in inputs)


def test_record_bodies_cross_one_shuffle_per_kind(spark, stored):
    t = stored
    m, i, r = t["medias"], t["images"], t["responses"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _payload_exchanges(plan(R.album_records(m, i, r))) == 1
        assert _payload_exchanges(plan(R.album_images(m, i, r))) == 2
        assert _payload_exchanges(plan(R.standalone_images(m, i, r))) == 2
        assert _payload_exchanges(plan(R.product_records(t["searches"], t["products"], r))) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_stored_images_take_only_their_own_download_bodies(spark, stored):
    urls = S.image_payloads(stored["responses"]).select("url").orderBy("url").limit(60)
    bodies = S.download_bodies(stored["responses"], urls)
    # The few wanted downloads are broadcast to the log, so no unwanted body is sorted or shuffled.
    assert "BroadcastHashJoin" in plan(bodies) and "SortMergeJoin" not in plan(bodies)
    whole = S.image_payloads(stored["responses"]).where("ok").join(urls, "url", "left_semi").select("url", "img")
    assert _rows(bodies) == _rows(whole) != []


def test_album_bodies_are_parsed_once_for_albums_and_images(stored):
    albums = R.resolved_albums(stored["medias"], stored["images"], stored["responses"])
    assert sum("body:binary" in s for s in read_schemas(plan(albums))) == 1
    assert not {"_v", "body"} & set(albums.columns)
