"""Capture-log jobs against row-by-row Python models, on the stored test tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from kiltie import schemas
from kiltie.functions.html import list_item_texts
from kiltie.operators import links as L
from kiltie.plans import ingest as E
from kiltie.sources import records as R
from kiltie.sources import responses as S
from kiltie.store import Store, read_table
from tests import brute
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def same(df, expected):
    got = rows_of(df)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


@pytest.fixture(scope="module", params=SCALES)
def log(request, spark):
    root = data_dir(request.param)
    return read_table(spark, root, "responses"), brute.load(root, "responses")


def test_dedupe_responses(log):
    df, rows = log
    same(S.dedupe_responses(df), brute.dedupe(rows))


def test_response_outcomes(log):
    df, rows = log
    labels = S.response_outcomes(df)
    same(labels, brute.outcomes(rows).values())
    seen = {r[0] for r in labels.select("outcome").distinct().collect()}
    assert {"ok", "fatal", "skip", "partial"} <= seen


@pytest.mark.parametrize("kinds", [("search",), ("product",), ("album", "image_meta", "image_bytes"),
                                   ("image_bytes",), ("listing",)])
def test_labels_of_some_kinds_equal_the_whole_labelling(log, kinds):
    df, rows = log
    whole = [r for r in brute.outcomes(rows).values() if r[2] in kinds]
    same(S.response_outcomes(df, kinds), whole)


def test_throttle_waits(log):
    df, rows = log
    same(S.throttle_waits(df), brute.throttle_waits(rows))


def test_listing_pages(log):
    df, rows = log
    same(S.listing_pages(df), brute.listing_pages(rows))


def test_search_pages(log):
    df, rows = log
    same(S.search_pages(df), brute.search_pages(rows))


def test_listing_submissions(log):
    df, rows = log
    same(R.listing_submissions(df), brute.listing_submissions(rows))


def test_search_results(log):
    df, rows = log
    same(R.search_results(df), brute.search_results(rows))


def test_conform_records(log):
    df, rows = log
    same(R.conform_records(df), brute.conform_records(rows))


@pytest.mark.parametrize("scale", SCALES)
def test_first_wins_matches_sequential_inserts(spark, scale):
    root = data_dir(scale)
    responses = read_table(spark, root, "responses")
    stored = read_table(spark, root, "submissions")
    incoming = E.incoming_submissions(responses, kept_pages_only=False)
    accepted, refused = E.load_submissions(stored, incoming)

    cols = incoming.columns
    ordered = sorted((r.asDict() for r in incoming.collect()), key=lambda r: r["ingest_ord"])
    want, reasons = brute.first_wins([r.asDict() for r in stored.select("id", "permalink").collect()],
                                     ordered, ["id", "permalink"], schemas.REQUIRED["submissions"])
    same(accepted.select(*cols), [tuple(r[c] for c in cols) for r in want])
    want_refused = [(tuple(ordered[i]["ingest_ord"]), reason) for i, reason in reasons.items()]
    same(refused.select("ingest_ord", "reason"),
         [(list(o), reason) for o, reason in want_refused])
    assert accepted.count() + refused.count() == incoming.count()


@pytest.fixture(scope="module", params=SCALES)
def store_tables(request, spark):
    root = data_dir(request.param)
    names = ["medias", "images", "responses", "searches", "products"]
    return ({n: read_table(spark, root, n) for n in names},
            {n: brute.load(root, n) for n in names})


def test_link_rules_on_stored_media(store_tables):
    df, py = store_tables
    same(L.classify_links(df["medias"]),
         [(m["id"], m["url"], brute.is_imgur(m["url"]), brute.resource_type(m["url"]),
           brute.is_album(m["url"])) for m in py["medias"]])
    same(L.link_resource_ids(df["medias"]),
         [(m["id"], m["url"], brute.resource_id(m["url"])) for m in py["medias"]])
    same(L.canonical_urls(df["images"]),
         [(i["id"], i["url"], brute.canonical(i["url"])) for i in py["images"]])
    same(L.media_requests(df["medias"], df["images"]),
         brute.media_requests(py["medias"], py["images"]))


def test_image_payloads(store_tables):
    df, py = store_tables
    same(S.image_payloads(df["responses"]), brute.payloads(py["responses"]).values())


def test_album_and_image_records(store_tables):
    df, py = store_tables
    args = (df["medias"], df["images"], df["responses"])
    pargs = (py["medias"], py["images"], py["responses"])
    same(R.album_records(*args), brute.album_records(*pargs))
    same(R.album_images(*args), brute.album_images(*pargs))
    same(R.standalone_images(*args), brute.standalone_images(*pargs))


def test_product_records(store_tables):
    df, py = store_tables
    same(R.product_records(df["searches"], df["products"], df["responses"]),
         brute.product_records(py["searches"], py["products"], py["responses"], list_item_texts))


def test_throttle_timeline(log):
    df, rows = log
    kinds = {(r["run_id"], r["seq"]): r["kind"] for r in brute.exchanges(rows, "search", "product")}
    runs = {}
    for run, seq, wait in brute.throttle_waits(rows):
        key = (run, kinds[(run, seq)])
        n, waits, total, top = runs.get(key, (0, 0, 0.0, 0.0))
        runs[key] = (n + 1, waits + (wait > 0), total + max(wait, 0.0), max(top, wait, 0.0))
    same(S.throttle_timeline(df), [(k[0], k[1], *v) for k, v in runs.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_searches_and_media_ids(spark, scale):
    root = data_dir(scale)
    store = Store(spark, tempfile.mkdtemp(prefix="kiltie-searches-"), base=root)
    rows = brute.load(root, "responses")
    same(E.ingest_searches(store, store.table("responses")),
         brute.ingest_searches(rows, brute.load(root, "searches")))
    medias = read_table(spark, root, "medias")
    direct = L.direct_links(R.listing_submissions(read_table(spark, root, "responses"))) \
        .withColumn("ingest_ord", F.array(F.lit(0).cast("bigint"), "run_id", "seq",
                                          F.col("position").cast("bigint")))
    numbered = E.number_medias(direct, medias).select(
        "id", "run_id", "seq", "position", "submission_id", "url", "is_direct", "txt")
    same(numbered, brute.assign_media_ids(rows, brute.load(root, "medias")))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_submissions_and_products(spark, scale):
    root = data_dir(scale)
    store = Store(spark, tempfile.mkdtemp(prefix="kiltie-loads-"), base=root)
    rows = brute.load(root, "responses")
    kept = {(r[0], r[1]) for r in brute.listing_pages(rows)}
    names = ["run_id", "seq", "position"] + E.SUBMISSION_FIELDS + ["url"]
    incoming = [dict(zip(names, r)) for r in brute.listing_submissions(rows) if (r[0], r[1]) in kept]
    accepted, _ = brute.first_wins(brute.load(root, "submissions"), incoming, ["id", "permalink"],
                                   schemas.REQUIRED["submissions"])
    same(E.ingest_submissions(store, store.table("responses")),
         [tuple(a[c] for c in E.SUBMISSION_FIELDS) for a in accepted])

    products = brute.product_records(brute.load(root, "searches"), brute.load(root, "products"),
                                     rows, list_item_texts)
    same(E.ingest_products(store, store.table("responses")),
         [p for p in products if None not in p[:4]])
