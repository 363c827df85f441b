"""Column expressions that take links apart.

All rules are plain regular expressions on the JVM, so they stay inside
whole-stage code generation and never throw on a malformed link (a link with a
space, an empty path or an odd port simply fails the test it is put to).

The authority is the text after the first '//' up to the next '/', '?' or '#'
(there is none without a '//'); the path is what follows it up to '?' or '#'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosts whose links point at images: the image host, the forum's image host and
# its older upload host. The test is a plain, case-sensitive suffix test.
MEDIA_HOST_SUFFIXES = ("imgur.com", "redd.it", "reddituploads.com")

# Image-host API endpoints for album and image metadata.
ALBUM_API = "https://api.imgur.com/3/album/"
IMAGE_API = "https://api.imgur.com/3/image/"
CANONICAL_HOST = "imgur.com"

_AUTHORITY = r"(?s)^.*?//([^/?#]*)"
_PATH_WITH_AUTHORITY = r"(?s)^.*?//[^/?#]*([^?#]*)"
_PATH_WITHOUT_AUTHORITY = r"(?s)^([^?#]*)"


def authority(url: Column) -> Column:
    """The link's authority (host, with any user part and port), NULL without '//'."""
    return F.when(url.contains("//"), F.regexp_extract(url, _AUTHORITY, 1))


def url_path(url: Column) -> Column:
    """The link's path: after the authority, up to '?' or '#'."""
    return F.when(url.contains("//"), F.regexp_extract(url, _PATH_WITH_AUTHORITY, 1)) \
        .otherwise(F.regexp_extract(url, _PATH_WITHOUT_AUTHORITY, 1))


def path_segments(url: Column) -> Column:
    """Non-empty path segments; ';' and what follows is cut from the last one."""
    segs = F.filter(F.split(url_path(url), "/"), lambda s: s != "")
    return F.transform(
        segs,
        lambda s, i: F.when(i == F.size(segs) - 1, F.regexp_replace(s, r"(?s);.*$", "")).otherwise(s),
    )


def is_media_link(url: Column, suffixes: tuple[str, ...] = MEDIA_HOST_SUFFIXES) -> Column:
    """True when the authority ends with one of the image-host suffixes."""
    host = authority(url)
    test = F.lit(False)
    for suffix in suffixes:
        test = test | host.endswith(suffix)
    return F.coalesce(test, F.lit(False))


def is_imgur(url: Column) -> Column:
    """True when the authority contains 'imgur' (case-sensitive)."""
    return F.coalesce(authority(url).contains("imgur"), F.lit(False))


def resource_type(url: Column) -> Column:
    """'image' for one segment; by the first of several: 'album', 'gallery', 'image'; else NULL."""
    segs = path_segments(url)
    first = F.try_element_at(segs, F.lit(1))
    return (F.when(F.size(segs) == 1, F.lit("image"))
            .when((F.size(segs) >= 2) & (first == "a"), F.lit("album"))
            .when((F.size(segs) >= 2) & (first == "gallery"), F.lit("gallery"))
            .when((F.size(segs) >= 2) & (first == "image"), F.lit("image")))


def is_album(url: Column) -> Column:
    """An image-host album or gallery link; never NULL."""
    return F.coalesce(is_imgur(url) & resource_type(url).isin("album", "gallery"), F.lit(False))


def resource_id(url: Column) -> Column:
    """The last segment without its final extension; NULL with no segment."""
    last = F.try_element_at(path_segments(url), F.lit(-1))
    return F.regexp_replace(last, r"(?s)^(.+)\.[^.]*$", "$1")


def canonical_url(url: Column) -> Column:
    """The link with an '*.imgur.com' authority rewritten to 'imgur.com'; others unchanged."""
    host = authority(url)
    rewrite = F.coalesce(host.rlike(r"(?s)(^|\.)imgur\.com$"), F.lit(False))
    return F.when(rewrite, F.regexp_replace(url, r"(?s)^(.*?//)[^/?#]*", "$1" + CANONICAL_HOST)) \
        .otherwise(url)


def api_url(route: Column, rid: Column) -> Column:
    """The metadata request for a routed link."""
    return (F.when(route == "album", F.concat(F.lit(ALBUM_API), rid))
            .when(route == "image", F.concat(F.lit(IMAGE_API), rid)))
