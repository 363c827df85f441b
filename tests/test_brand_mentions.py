"""Brand mentions against matching every brand with every text, and on hand-made rows."""

from __future__ import annotations

import re

import pytest

from kiltie.functions.html import text_runs
from kiltie.operators.mentions import brand_mentions
from kiltie.store import tables
from tests.conftest import data_dir

NAMES = ["submissions", "medias", "albums", "images", "products"]


def named(brand: str, text: str | None) -> bool:
    text = re.sub("[®©™]", "", text or "")
    return re.search(rf"\b{re.escape(brand)}\b", text, re.IGNORECASE) is not None


def every_pair(submissions, posts, brands):
    cleaned = {re.sub("[®©™]", "", b or "").strip().lower() for b in brands} - {""}
    out = set()
    for sid, title, body in submissions:
        runs = text_runs(body)
        for b in cleaned:
            hits = (named(b, title), any(named(b, r) for r in runs), named(b, posts.get(sid)))
            if any(hits):
                out.add((b, sid, *hits))
    return out


def result(t):
    rows = [tuple(r) for r in brand_mentions(*[t[n] for n in NAMES]).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_word_ends_tags_and_odd_brands(spark):
    t = dict(zip(NAMES, tables(spark, data_dir("sf0.001"), *NAMES)))
    posts = [("a", "Boots ACME™, worn", None),
             ("b", "acme co. is no mention", "&lt;p&gt;ac&lt;b&gt;me&lt;/b&gt; and boots&lt;br&gt;acme&lt;/p&gt;"),
             ("c", "acme co.x and one&two", "&lt;a title=&quot;acme&quot;&gt;macme&lt;/a&gt;"),
             ("d", "STRASSE straße İpek", "ac&lt;!-- note --&gt;me"),
             ("e", None, ""), ("f", "", None)]
    t["submissions"] = spark.createDataFrame(posts, "id string, title string, selftext_html string")
    brands = [" Acme® ", "boots acme", "acme co.", "&", "Straße", "ACME", "", None, "™", "a.*"]
    t["products"] = spark.createDataFrame([(b,) for b in brands], "brand string")
    assert result(t) == {
        ("acme", "a", True, False, False), ("boots acme", "a", True, False, False),
        ("acme", "b", True, True, False),
        ("acme", "c", True, False, False), ("acme co.", "c", True, False, False), ("&", "c", True, False, False),
        ("straße", "d", True, False, False), ("acme", "d", False, True, False)}
