"""Typed records from captured response bodies.

Each "for every item, fetch it" loop of a crawler becomes an equi-join between a
work list and the picked response of each URL (`picked_responses`). Bodies are
parsed to VARIANT once per use and fields are read with the strict typing of
`kiltie.functions.json`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.functions import json as J
from kiltie.functions.http import is_ok
from kiltie.functions.urls import canonical_url
from kiltie.operators.catalog import brand_fragment, pending_products
from kiltie.operators.links import media_requests
from kiltie.session import ship_package
from kiltie.sources.responses import (IMAGE_HOST_KINDS, exchanges, image_payloads,
                                      picked_responses, response_outcomes)

USABLE_METADATA = ("ok", "near_limit")
BLOCKING = ("fatal", "throttled")
PRODUCT_API = "https://api.zappos.com/Product/"


def _ok_bodies(responses: DataFrame, kind: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed bodies of successful exchanges. Copies stay in: callers drop them once bodies are narrow rows."""
    return (responses.where((F.col("kind") == kind) & is_ok(F.col("status")))
            .select("run_id", "seq", "url", "params", J.parse(F.col("body")).alias("_v"), *carry))


def _image_fields(v, prefix: str = "$") -> list:
    """The image-host fields of an album or image object, renamed to table columns."""
    return [J.text(v, f"{prefix}.id").alias("id"),
            J.text(v, f"{prefix}.title").alias("title"),
            J.text(v, f"{prefix}.description").alias("description"),
            J.whole_number(v, f"{prefix}.datetime").alias("uploaded_utc")]


def conform_records(responses: DataFrame) -> DataFrame:
    """Typed image records from successful image-metadata bodies.

    Declared fields are kept and renamed (datetime to uploaded_utc, type to
    mimetype, link to url); a missing, null or wrongly typed value is NULL, and
    whole numbers sent as text or with a zero fraction become integers.
    """
    v = F.col("_v")
    return _ok_bodies(responses, "image_meta").select(
        "run_id", "seq", *_image_fields(v, "$.data"),
        J.text(v, "$.data.type").alias("mimetype"), J.text(v, "$.data.link").alias("url"),
        J.whole_number(v, "$.data.views").alias("views")).dropDuplicates(["run_id", "seq"])


def listing_submissions(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One submission record per child of every successful listing page.

    The subreddit (the /r/NAME/ path segment) and the term (params['q']) come
    from the request and override the payload; num_comments becomes comments.
    `carry` names response columns to keep beside each record.
    """
    pages = _ok_bodies(responses, "listing", carry).select(
        "run_id", "seq",
        F.regexp_extract(F.col("url"), r"/r/([^/?#]+)", 1).alias("_sub"),
        F.try_element_at(F.col("params"), F.lit("q")).alias("search_query"),
        J.items(F.col("_v"), "$.data.children").alias("_children"), *carry)
    kids = pages.select("run_id", "seq", "_sub", "search_query", *carry,
                        F.posexplode("_children").alias("position", "_c"))
    c = F.col("_c")
    return kids.select(
        "run_id", "seq", F.col("position").cast("int").alias("position"),
        J.text(c, "$.data.id").alias("id"), J.text(c, "$.data.title").alias("title"),
        J.text(c, "$.data.author_fullname").alias("author_fullname"),
        J.text(c, "$.data.author").alias("author"),
        F.when(F.col("_sub") != "", F.col("_sub")).alias("subreddit"),
        J.text(c, "$.data.permalink").alias("permalink"),
        J.truncated_number(c, "$.data.created_utc").alias("created_utc"),
        J.text(c, "$.data.selftext_html").alias("selftext_html"),
        J.integer(c, "$.data.num_comments").alias("comments"),
        J.integer(c, "$.data.gilded").alias("gilded"),
        J.integer(c, "$.data.downs").alias("downs"),
        J.integer(c, "$.data.ups").alias("ups"),
        J.integer(c, "$.data.score").alias("score"),
        "search_query",
        J.text(c, "$.data.url").alias("url"), *carry).dropDuplicates(["run_id", "seq", "position"])


def search_results(responses: DataFrame) -> DataFrame:
    """One record per result of every successful search page; repeats stay."""
    pages = _ok_bodies(responses, "search").select(
        "run_id", "seq", F.try_element_at(F.col("params"), F.lit("term")).alias("search_query"),
        J.items(F.col("_v"), "$.results").alias("_results"))
    rows = pages.select("run_id", "seq", "search_query",
                        F.posexplode("_results").alias("position", "_r"))
    r = F.col("_r")
    return rows.select(
        "run_id", "seq", F.col("position").cast("int").alias("position"),
        J.text(r, "$.brandName").alias("brand"),
        J.digit_integer(r, "$.productId").alias("product_id"),
        J.text(r, "$.productName").alias("product_name"),
        J.text(r, "$.categoryFacet").alias("category"),
        "search_query").dropDuplicates(["run_id", "seq", "position"])


def outcome_labels(responses: DataFrame, kinds: tuple[str, ...] = ()) -> DataFrame:
    """(run_id, seq, outcome) of every exchange (of `kinds`); jobs compute it once and share it."""
    return response_outcomes(responses, kinds).select("run_id", "seq", "outcome")


def _labelled(responses: DataFrame, kind: str, labels: DataFrame | None = None) -> DataFrame:
    """(url, run_id, seq, outcome) of the picked response of each URL of `kind`.

    Picking and labelling read narrow columns only; `_with_bodies` attaches the
    body afterwards, so a body crosses one shuffle instead of one per join.
    """
    labels = labels if labels is not None else outcome_labels(responses, (kind,))
    heads = responses.select("run_id", "seq", "kind", "url", "status")
    return picked_responses(heads, kind).join(labels, ["run_id", "seq"]) \
        .select("url", "run_id", "seq", "outcome")


def _with_bodies(rows: DataFrame, responses: DataFrame, kind: str, how: str = "inner") -> DataFrame:
    """`rows` plus `_v`, the parsed body of the exchange (run_id, seq) each names."""
    bodies = exchanges(responses, kind).select("run_id", "seq", J.parse(F.col("body")).alias("_v"))
    return rows.join(bodies, ["run_id", "seq"], how)


def resolved_albums(medias: DataFrame, images: DataFrame, responses: DataFrame,
                    labels: DataFrame | None = None) -> DataFrame:
    """One album per pending album link whose lookup succeeded, with its images in `listed`.

    All typed fields are read here, so jobs that need both albums and their images
    materialise these narrow rows and parse each body once.
    """
    work = media_requests(medias, images).where(F.col("route") == "album") \
        .select("media_id", F.col("api_url").alias("url"))
    usable = _labelled(responses, "album", labels).where(F.col("outcome").isin(*USABLE_METADATA))
    chosen = work.join(usable.select("url", "run_id", "seq"), "url").drop("url")
    v = F.col("_v")
    listed = F.transform(J.items(v, "$.data.images"), lambda i: F.struct(
        *_image_fields(i), J.whole_number(i, "$.views").alias("views"),
        canonical_url(J.text(i, "$.link")).alias("url")))
    return _with_bodies(chosen, responses, "album").where(J.has_object(v, "$.data")).select(
        "media_id", *_image_fields(v, "$.data"), J.text(v, "$.data.link").alias("url"),
        J.whole_number(v, "$.data.views").alias("views"), listed.alias("listed"))


def listed_images(albums: DataFrame) -> DataFrame:
    """One image per element of each album of `resolved_albums`, without its download."""
    return albums.select("media_id", F.col("id").alias("album_id"),
                         F.posexplode("listed").alias("position", "_i")) \
        .select("media_id", "album_id", F.col("position").cast("int").alias("position"), "_i.*")


def with_downloads(listed: DataFrame, responses: DataFrame) -> DataFrame:
    """`listed` images with the type and bytes of their downloads, NULL where those failed."""
    payloads = image_payloads(responses).select("url", "mimetype", "img",
                                                F.lit(True).alias("_fetched"))
    return listed.join(payloads, "url", "left").select(
        *listed.columns, "mimetype", "img",
        F.coalesce("_fetched", F.lit(False)).alias("has_download"))


def album_records(medias: DataFrame, images: DataFrame, responses: DataFrame) -> DataFrame:
    """One album per pending album link whose album lookup succeeded."""
    return resolved_albums(medias, images, responses).drop("listed")


def album_images(medias: DataFrame, images: DataFrame, responses: DataFrame) -> DataFrame:
    """One image per element of each resolved album, with its download's type and bytes."""
    return with_downloads(listed_images(resolved_albums(medias, images, responses)), responses)


def standalone_images(medias: DataFrame, images: DataFrame, responses: DataFrame,
                      labels: DataFrame | None = None) -> DataFrame:
    """One image per pending non-album link: its id from the link, overlaid by metadata.

    `has_response` is false when a needed response is not captured yet, or one is
    fatal or throttled; such a media stays pending in the loader.
    """
    work = media_requests(medias, images).where(F.col("route").isin("image", "bytes"))
    labels = labels if labels is not None else outcome_labels(responses, IMAGE_HOST_KINDS)
    downloads = picked_responses(responses, "image_bytes").select("run_id", "seq", "url") \
        .join(labels, ["run_id", "seq"]) \
        .select(F.col("url").alias("bytes_url"), F.col("outcome").alias("_bytes_outcome"))
    payload = image_payloads(responses).select(F.col("url").alias("bytes_url"), "mimetype", "img")
    # Plain downloads have no metadata to look up, so they stay out of its joins.
    asked = work.where(F.col("route") == "image")
    meta = _labelled(responses, "image_meta", labels).withColumnRenamed("url", "api_url") \
        .join(asked.select("api_url"), "api_url", "left_semi")
    v, usable = F.col("_v"), F.col("outcome").isin(*USABLE_METADATA)
    fields = [*_image_fields(v, "$.data"), J.whole_number(v, "$.data.views").alias("views")]
    found = _with_bodies(meta, responses, "image_meta").select(
        "api_url", F.col("outcome").alias("_meta_outcome"), F.when(usable, F.struct(*fields)).alias("_f")) \
        .select("api_url", "_meta_outcome", "_f.*")
    described = asked.join(found, "api_url", "left") \
        .unionByName(work.where(F.col("route") == "bytes"), allowMissingColumns=True) \
        .withColumn("id", F.coalesce("id", "resource_id"))
    joined = described.join(downloads, "bytes_url", "left").join(payload, "bytes_url", "left")
    meta_missing = (F.col("route") == "image") & F.col("_meta_outcome").isNull()
    blocked = (F.coalesce(F.col("_meta_outcome").isin(*BLOCKING), F.lit(False))
               | F.coalesce(F.col("_bytes_outcome").isin(*BLOCKING), F.lit(False)))
    has_response = ~(meta_missing | F.col("_bytes_outcome").isNull() | blocked)
    return joined.select(
        "media_id", "id", F.lit(None).cast("string").alias("album_id"), "title", "description",
        "uploaded_utc", "views", F.col("bytes_url").alias("url"), "mimetype", "img",
        has_response.alias("has_response"))


def product_descriptions(responses: DataFrame) -> DataFrame:
    """(product_id, description): the brand-naming fragment of each captured product."""
    ship_package(responses.sparkSession)
    picked = picked_responses(responses, "product").where(is_ok(F.col("status"))) \
        .select("url", J.parse(F.col("body")).alias("_v"))
    first = F.try_element_at(J.items(F.col("_v"), "$.product"), F.lit(1))
    rows = picked.select(
        F.regexp_extract(F.col("url"), r"/Product/([0-9]+)", 1).alias("_id"),
        J.text(first, "$.description").alias("_html"), J.text(first, "$.brandName").alias("_brand"))
    return rows.select(F.when(F.col("_id") != "", F.col("_id").try_cast("bigint")).alias("product_id"),
                       brand_fragment(F.col("_html"), F.col("_brand")).alias("description"))


def product_rows(searches: DataFrame, products: DataFrame, responses: DataFrame,
                 labels: DataFrame | None = None) -> DataFrame:
    """Product records with the (run_id, seq) of the response each came from."""
    ship_package(responses.sparkSession)
    work = pending_products(searches, products).select(
        "product_id", F.concat(F.lit(PRODUCT_API), F.col("product_id").cast("string")).alias("url"))
    usable = _labelled(responses, "product", labels).where(F.col("outcome") == "ok") \
        .select("url", "run_id", "seq")
    first = F.try_element_at(J.items(F.col("_v"), "$.product"), F.lit(1))
    rows = _with_bodies(work.join(usable, "url"), responses, "product") \
        .select("product_id", "run_id", "seq", first.alias("_p")).where(F.col("_p").isNotNull())
    p = F.col("_p")
    html = J.text(p, "$.description")
    brand = J.text(p, "$.brandName")
    return rows.select(
        F.col("product_id").alias("id"), brand.alias("brand"),
        J.text(p, "$.productName").alias("name"),
        J.text(p, "$.defaultProductUrl").alias("default_url"),
        F.when(html.isNotNull(), brand_fragment(html, brand)).alias("description"),
        "run_id", "seq")


def product_records(searches: DataFrame, products: DataFrame, responses: DataFrame) -> DataFrame:
    """One product per pending product whose product response succeeded.

    Only the first element of the product array is used; the id is the one
    requested. 404 and 504 responses, other failures, an empty array and an
    uncaptured response give no row.
    """
    return product_rows(searches, products, responses).drop("run_id", "seq")
