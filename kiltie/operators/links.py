"""Media links: finding them, classifying them and turning them into requests.

Link rules are JVM regular expressions (see `kiltie.functions.urls`). The only
Python is `body_links`, which parses post bodies in Arrow batches; a JVM
pre-filter keeps bodies without any anchor out of the Python worker.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.functions import html as H
from kiltie.functions import urls as U
from kiltie.session import ship_package

ANCHOR_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("txt", T.StringType()),
]))

# An anchor can only start at '<a' once entities are decoded; in the stored
# (escaped) text '<' may be a named or numeric reference, and so may the 'a'.
_MAY_HOLD_ANCHOR = r"(?i)(<|&lt;?|&#0*60;?|&#x0*3c;?)[a&]"


def submission_bodies(submissions: DataFrame) -> DataFrame:
    """(id, selftext_html) of posts with a body; '' counts as a body."""
    return submissions.where(F.col("selftext_html").isNotNull()).select("id", "selftext_html")


def media_links(medias: DataFrame) -> DataFrame:
    """(id, url) of stored links whose host is an image host."""
    return medias.where(U.is_media_link(F.col("url"))).select("id", "url")


def classify_links(medias: DataFrame) -> DataFrame:
    """(id, url, is_imgur, resource_type, is_album) for every stored link."""
    url = F.col("url")
    return medias.select("id", "url", U.is_imgur(url).alias("is_imgur"),
                         U.resource_type(url).alias("resource_type"),
                         U.is_album(url).alias("is_album"))


def link_resource_ids(medias: DataFrame) -> DataFrame:
    """(id, url, resource_id) for every stored link."""
    return medias.select("id", "url", U.resource_id(F.col("url")).alias("resource_id"))


def canonical_urls(images: DataFrame) -> DataFrame:
    """(id, url, canonical_url): image-host subdomains rewritten to the bare host."""
    return images.select("id", "url", U.canonical_url(F.col("url")).alias("canonical_url"))


def pending_medias(medias: DataFrame, images: DataFrame) -> DataFrame:
    """(id, url) of media with no stored image row yet."""
    done = images.select(F.col("media_id").alias("id"))
    return medias.select("id", "url").join(done, "id", "left_anti")


def media_requests(medias: DataFrame, images: DataFrame) -> DataFrame:
    """(media_id, route, resource_id, api_url, bytes_url) for every pending media link.

    Albums and galleries need the album lookup; other image-host links need an
    image lookup and the download of their canonical URL; any other link needs
    its download only. Links without a path segment cannot be routed.
    """
    url = F.col("url")
    pending = pending_medias(medias, images).select(
        F.col("id").alias("media_id"), "url", U.is_album(url).alias("_album"),
        U.is_imgur(url).alias("_imgur"), U.resource_id(url).alias("resource_id"))
    route = (F.when(F.col("_album"), F.lit("album"))
             .when(F.col("_imgur"), F.lit("image")).otherwise(F.lit("bytes")))
    routed = pending.where(F.col("resource_id").isNotNull()).withColumn("route", route)
    bytes_url = (F.when(F.col("route") == "image", U.canonical_url(url))
                 .when(F.col("route") == "bytes", url))
    return routed.select("media_id", "route", "resource_id",
                         U.api_url(F.col("route"), F.col("resource_id")).alias("api_url"),
                         bytes_url.alias("bytes_url"))


@F.pandas_udf(ANCHOR_SCHEMA)
def _anchors(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: [
        {"position": p, "url": href, "txt": text} for p, href, text in H.anchors(body)])


def body_links(submissions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(submission_id, position, url, is_direct, txt) of image-host anchors in post bodies.

    `carry` names submission columns to keep beside each link.
    """
    ship_package(submissions.sparkSession)
    bodies = (submissions.where(F.col("selftext_html").isNotNull())
              .where(F.col("selftext_html").rlike(_MAY_HOLD_ANCHOR)))
    found = bodies.select(F.col("id").alias("submission_id"), *carry,
                          F.inline(_anchors(F.col("selftext_html"))))
    return found.where(U.is_media_link(F.col("url"))).select(
        "submission_id", "position", "url", F.lit(False).alias("is_direct"), "txt", *carry)


def direct_links(children: DataFrame) -> DataFrame:
    """Media rows for listing children whose own link points at an image host."""
    return children.where(U.is_media_link(F.col("url"))).select(
        "run_id", "seq", "position", F.col("id").alias("submission_id"), "url",
        F.lit(True).alias("is_direct"), F.lit(None).cast("string").alias("txt"))


# DuckDB statements of the same results, over views named like the tables.
SUBMISSION_BODIES_SQL = "select id, selftext_html from submissions where selftext_html is not null"
MEDIA_LINKS_SQL = """
select id, url from (
  select id, url,
         case when contains(url, '//') then regexp_extract(url, '(?s)^.*?//([^/?#]*)', 1) end
           as host
  from medias) m
where ends_with(host, 'imgur.com') or ends_with(host, 'redd.it')
   or ends_with(host, 'reddituploads.com')
"""
PENDING_MEDIAS_SQL = """
select id, url from medias m where not exists (select 1 from images i where i.media_id = m.id)
"""
