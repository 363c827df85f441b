"""Link, HTML and brand rules on hand-made rows, and URL rules against urllib."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiltie.functions import html as H
from kiltie.functions import urls as U
from kiltie.functions.text import strip_legal_signs
from kiltie.operators import catalog as C
from kiltie.operators import links as L


def _medias(spark, urls):
    return spark.createDataFrame([(i, f"s{i}", u, False, None, [i]) for i, u in enumerate(urls)],
                                 "id long, submission_id string, url string, is_direct boolean, "
                                 "txt string, ingest_ord array<bigint>")


def test_media_host_suffix_rule(spark):
    urls = ["https://imgur.com/a/X", "https://i.imgur.com/X.jpg", "https://i.redd.it/x.png",
            "https://reddituploads.com/x", "https://notimgur.com/x", "https://reddit.com/r/x",
            "https://uploads.com/x", "https://I.IMGUR.COM/x", "https://imgur.com:443/x",
            "imgur.com/x", None]
    kept = {r.url for r in L.media_links(_medias(spark, urls)).collect()}
    assert kept == {"https://imgur.com/a/X", "https://i.imgur.com/X.jpg", "https://i.redd.it/x.png",
                    "https://reddituploads.com/x", "https://notimgur.com/x"}


def test_classify_and_resource_ids(spark):
    cases = {
        "https://imgur.com/a/X": ("album", True, "X"),
        "https://imgur.com/a/X/": ("album", True, "X"),
        "https://imgur.com/a/X#image.jpg": ("album", True, "X"),
        "https://imgur.com/a/X/image.jpg": ("album", True, "image"),
        "https://imgur.com/gallery/X": ("gallery", True, "X"),
        "https://imgur.com/X": ("image", False, "X"),
        "https://i.imgur.com/X.jpg": ("image", False, "X"),
        "https://imgur.com/unknown/X": (None, False, "X"),
        "https://i.redd.it/a/X": ("album", False, "X"),
        "https://imgur.com": (None, False, None),
        "https://imgur.com/x;p=1": ("image", False, "x"),
    }
    df = _medias(spark, list(cases))
    got = {r.url: (r.resource_type, r.is_album) for r in L.classify_links(df).collect()}
    ids = {r.url: r.resource_id for r in L.link_resource_ids(df).collect()}
    for url, (rtype, album, rid) in cases.items():
        assert got[url] == (rtype, album), url
        assert ids[url] == rid, url


def test_canonical_urls(spark):
    cases = {"https://i.imgur.com/X.jpg": "https://imgur.com/X.jpg",
             "https://m.imgur.com/a/X?x=1#f": "https://imgur.com/a/X?x=1#f",
             "https://mock-imgur.com/X": "https://mock-imgur.com/X",
             "https://i.redd.it/X": "https://i.redd.it/X",
             "https://imgur.com:443/X": "https://imgur.com:443/X"}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.c for r in df.select("url", U.canonical_url(F.col("url")).alias("c")).collect()}
    assert got == cases


_URL_CHARS = st.sampled_from(list("abcI.:/?#;-_09%@") + ["imgur.com", "redd.it", "//", "/a/",
                                                         "/gallery/"])


@settings(max_examples=150, deadline=None)
@given(st.lists(_URL_CHARS, max_size=12).map("".join))
def test_authority_and_path_follow_urlsplit(spark, tail):
    url = "https://" + tail
    parsed = urlsplit(url)
    row = spark.createDataFrame([(url,)], "url string").select(
        U.authority(F.col("url")).alias("a"), U.url_path(F.col("url")).alias("p")).first()
    assert row.a == parsed.netloc
    assert row.p == parsed.path


def test_body_links_vectors(spark):
    # Invented post bodies, escaped as stored: an album link, a plain page link,
    # an anchor without href, double-escaped text and an unclosed tag.
    body = ("&lt;p&gt;See &lt;a href=&quot;https://imgur.com/a/AbC&quot;&gt;my "
            "&lt;b&gt;boots&lt;/b&gt;&lt;/a&gt; and &lt;a name=&quot;x&quot;&gt;anchor&lt;/a&gt;"
            "&lt;a href=&quot;https://example.com/p&quot;&gt;page&lt;/a&gt;&lt;br&gt;"
            "&lt;a href=&quot;https://i.imgur.com/Z.jpg&quot;&gt;tan &amp;amp; oil"
            "&lt;/a&gt;&lt;p&gt;unclosed")
    df = spark.createDataFrame([("s1", body, [1]), ("s2", "", [2]), ("s3", None, [3]),
                                ("s4", "no links here", [4])],
                               "id string, selftext_html string, ingest_ord array<bigint>")
    got = [tuple(r) for r in L.body_links(df).orderBy("position").collect()]
    assert got == [("s1", 0, "https://imgur.com/a/AbC", False, "my boots"),
                   ("s1", 3, "https://i.imgur.com/Z.jpg", False, "tan & oil")]


def test_list_item_texts_skip_linked_children():
    html = ("<ul><li>Made by <a href='/b'>Acme</a> for Acme fans</li>"
            "<li><strong>Acme</strong> leather</li><li>plain<li>nested Acme</ul>")
    assert H.list_item_texts(html) == ["Made by ", " for Acme fans", "Acme", " leather",
                                       "plain", "nested Acme", "nested Acme"]
    assert H.list_item_texts(None) == []


def test_brand_fragment(spark):
    rows = [
        ("<ul><li><a href='x'>Acme</a></li><li>Acme boots™ rock</li></ul>", "Acme",
         "Acme boots rock"),
        ("<ul><li>first Acme</li><li>second Acme</li></ul>", "ACME", "first Acme"),
        ("<ul><li><strong>Acme</strong> shoes</li></ul>", "Acme", "Acme"),
        ("<ul><li>Acmes are not it</li></ul>", "Acme", None),
        ("<ul><li>Café works</li></ul>", "café", "Café works"),
        ("<ul><li>x (y) z</li></ul>", "(y)", None),
        ("", "Acme", None),
        ("<ul><li>Acme</li></ul>", None, None),
    ]
    df = spark.createDataFrame(rows, "d string, b string, want string")
    got = df.select(C.brand_fragment(F.col("d"), F.col("b")).alias("g"), "want").collect()
    for r in got:
        assert r.g == r.want, r


def test_brand_and_category_filters(spark):
    brands = ["Acme", "Acme Kids", "KIDS line", "Trail Boots", "Boots Co", "X Boots ",
              "Town Shoes", "Shoeİ"]
    rows = [(b, i, "n", "Shoes" if i % 2 else "shoes", "q", [i]) for i, b in enumerate(brands)]
    df = spark.createDataFrame(rows, "brand string, product_id long, product_name string, "
                                     "category string, search_query string, "
                                     "ingest_ord array<bigint>")
    kept = {r.brand for r in C.brand_filter(df).collect()}
    assert kept == {b for b in brands if not (
        "kids" in b.lower() or b.lower().endswith("boots") or b.lower().endswith("shoes"))}
    assert {r.category for r in C.category_filter(df).collect()} == {"Shoes"}


def test_first_per_product_orders_by_load_key(spark):
    rows = [("B", 1, "n", "Shoes", "q", [2, 0, 0]), ("A", 1, "n", "Shoes", "q", [10, 0, 0]),
            ("Z", 2, "n", "Shoes", "q", [1, 1]), ("A", 2, "n", "Shoes", "q", [1, 1])]
    df = spark.createDataFrame(rows, "brand string, product_id long, product_name string, "
                                     "category string, search_query string, "
                                     "ingest_ord array<bigint>")
    got = {r.product_id: r.brand for r in C.first_per_product(df).collect()}
    assert got == {1: "B", 2: "A"}


def test_strip_legal_signs(spark):
    df = spark.createDataFrame([("Acme® Boot™ © ",)], "s string")
    once = df.select(strip_legal_signs(F.col("s")).alias("s"))
    assert once.first().s == "Acme Boot  "
    assert once.select(strip_legal_signs(F.col("s")).alias("s")).first().s == "Acme Boot  "


def test_anchor_prefilter_is_a_superset():
    prefilter = re.compile(L._MAY_HOLD_ANCHOR)
    for body in ["&lt;a href='x'&gt;", "<A HREF='x'>", "&#60;a href", "&#x3C;a", "&LT;a"]:
        assert prefilter.search(body), body
