"""Table and payload schemas, required columns and unique keys.

The store keeps the raw capture log `responses`, six tables loaded from it and
`captions`, image captions as people wrote them. `ingest_ord` replaces insertion order: it is the load-order key
on which first-wins loading and ordered text concatenation depend.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, BIN, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                       T.BooleanType(), T.BinaryType(), T.TimestampType())
ORD = T.ArrayType(T.LongType())


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RESPONSES = _schema(
    ("run_id", L), ("seq", L), ("kind", S), ("url", S),
    ("params", T.MapType(S, S)), ("status", I), ("headers", T.MapType(S, S)),
    ("body", BIN), ("fetched_at", TS),
)

SUBMISSION_COLUMNS = _schema(
    ("id", S), ("title", S), ("author_fullname", S), ("author", S), ("subreddit", S),
    ("permalink", S), ("created_utc", L), ("selftext_html", S), ("comments", L),
    ("gilded", L), ("downs", L), ("ups", L), ("score", L), ("search_query", S),
)
SUBMISSIONS = T.StructType(SUBMISSION_COLUMNS.fields + [
    T.StructField("date_created", TS), T.StructField("ingest_ord", ORD)])

MEDIA_COLUMNS = _schema(("id", L), ("submission_id", S), ("url", S), ("is_direct", B), ("txt", S))
MEDIAS = T.StructType(MEDIA_COLUMNS.fields + [T.StructField("ingest_ord", ORD)])

ALBUM_COLUMNS = _schema(
    ("id", S), ("media_id", L), ("title", S), ("description", S), ("uploaded_utc", L),
    ("url", S), ("views", L),
)
ALBUMS = T.StructType(ALBUM_COLUMNS.fields + [
    T.StructField("date_created", TS), T.StructField("ingest_ord", ORD)])

IMAGE_COLUMNS = _schema(
    ("id", S), ("media_id", L), ("album_id", S), ("title", S), ("description", S),
    ("uploaded_utc", L), ("mimetype", S), ("url", S), ("views", L), ("img", BIN),
)
IMAGES = T.StructType(IMAGE_COLUMNS.fields + [
    T.StructField("date_created", TS), T.StructField("ingest_ord", ORD)])

SEARCH_COLUMNS = _schema(
    ("brand", S), ("product_id", L), ("product_name", S), ("category", S), ("search_query", S),
)
SEARCHES = T.StructType(SEARCH_COLUMNS.fields + [
    T.StructField("date_created", TS), T.StructField("ingest_ord", ORD)])

PRODUCT_COLUMNS = _schema(
    ("id", L), ("brand", S), ("name", S), ("default_url", S), ("description", S),
)
PRODUCTS = T.StructType(PRODUCT_COLUMNS.fields + [
    T.StructField("date_created", TS), T.StructField("ingest_ord", ORD)])

CAPTIONS = _schema(("caption_id", L), ("description", S))

TABLES = {
    "responses": RESPONSES,
    "submissions": SUBMISSIONS,
    "medias": MEDIAS,
    "albums": ALBUMS,
    "images": IMAGES,
    "searches": SEARCHES,
    "products": PRODUCTS,
    "captions": CAPTIONS,
}

# The tables the ingest jobs load, in load order.
STORED = ["submissions", "medias", "albums", "images", "searches", "products"]

# Columns a stored row may not leave NULL (besides the audit columns the loader stamps).
REQUIRED = {
    "submissions": ["id", "title", "author_fullname", "author", "subreddit", "permalink",
                    "created_utc", "comments", "gilded", "downs", "ups", "score", "search_query"],
    "medias": ["submission_id", "url", "is_direct"],
    "albums": ["id", "media_id", "uploaded_utc", "url", "views"],
    "images": ["id", "media_id", "url"],
    "searches": ["brand", "product_id", "product_name", "category", "search_query"],
    "products": ["id", "brand", "name", "default_url"],
}

# Unique keys. `medias` and `searches` have no natural key, so their load-order key
# is unique instead: a replayed batch then adds nothing.
UNIQUE_KEYS = {
    "submissions": [["id"], ["permalink"]],
    "medias": [["ingest_ord"]],
    "albums": [["id"]],
    "images": [["id"]],
    "searches": [["ingest_ord"]],
    "products": [["id"]],
}
