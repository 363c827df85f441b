"""The ingest jobs: captured responses into the six stored tables.

Each job reads the store and the capture log, computes the rows it adds with
the first-wins rules, materialises them once (so the plan never re-reads a
table it is appending to), appends them and returns them. Replaying a job on
the same responses adds nothing, because every loaded row carries its load
order key `ingest_ord` and rows whose key is already stored are dropped.

Order of work within the jobs follows the data's dependencies: submissions
before their media, albums before images (a media counts as resolved once it
has an image row), searches before products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie import schemas
from kiltie.operators.catalog import CATEGORIES
from kiltie.operators.links import body_links, direct_links, media_requests
from kiltie.operators.loading import first_wins, missing_required
from kiltie.plans.numbering import number_rows
from kiltie.session import cut_lineage
from kiltie.sources import records as R
from kiltie.sources.responses import (IMAGE_HOST_KINDS, download_bodies, listing_pages,
                                      search_pages)
from kiltie.store import Store

SUBMISSION_FIELDS = [f.name for f in schemas.SUBMISSION_COLUMNS.fields]
MEDIA_FIELDS = [f.name for f in schemas.MEDIA_COLUMNS.fields]
IMAGE_FIELDS = [f.name for f in schemas.IMAGE_COLUMNS.fields]
ALBUM_FIELDS = [f.name for f in schemas.ALBUM_COLUMNS.fields]
SEARCH_FIELDS = [f.name for f in schemas.SEARCH_COLUMNS.fields]
PRODUCT_FIELDS = [f.name for f in schemas.PRODUCT_COLUMNS.fields]


def _ord(*parts) -> F.Column:
    return F.array(*[F.lit(p) if isinstance(p, int) else F.col(p).cast("bigint") for p in parts])


def _stamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_created", F.current_timestamp())


def _new_by_ord(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return rows.join(stored.select("ingest_ord"), "ingest_ord", "left_anti")


def _max_id(medias: DataFrame) -> int:
    return int(medias.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def incoming_submissions(responses: DataFrame, kept_pages_only: bool = True) -> DataFrame:
    """Listing children as load candidates, with their load order key."""
    children = R.listing_submissions(responses)
    if kept_pages_only:
        children = children.join(listing_pages(responses).select("run_id", "seq"),
                                 ["run_id", "seq"], "left_semi")
    return children.withColumn("ingest_ord", _ord("run_id", "seq", "position"))


def load_submissions(stored: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, refused) candidates against stored submissions, keys id and permalink."""
    return first_wins(stored, incoming, ["id", "permalink"], schemas.REQUIRED["submissions"])


def number_medias(rows: DataFrame, medias: DataFrame) -> DataFrame:
    """New media rows (those whose ingest_ord is not stored) with ids above the stored maximum."""
    fresh = cut_lineage(_new_by_ord(rows, medias))
    return number_rows(fresh, "ingest_ord", start=_max_id(medias))


def ingest_submissions(store: Store, responses: DataFrame) -> DataFrame:
    """Listing pages into submissions, and each kept child's own media link into medias."""
    incoming = cut_lineage(incoming_submissions(responses))
    accepted, _ = load_submissions(store.table("submissions"), incoming)
    accepted = cut_lineage(accepted)
    direct = direct_links(incoming).where(~missing_required(schemas.REQUIRED["medias"])).withColumn(
        "ingest_ord", _ord(0, "run_id", "seq", "position"))
    new_medias = cut_lineage(number_medias(direct, store.table("medias")))
    store.append("submissions", _stamp(accepted))
    store.append("medias", new_medias)
    return accepted.select(*SUBMISSION_FIELDS)


def ingest_body_links(store: Store, submissions: DataFrame | None = None) -> DataFrame:
    """Image-host anchors of stored post bodies into medias with new increasing ids."""
    source = submissions if submissions is not None else store.table("submissions")
    links = body_links(source, carry=("ingest_ord",)).withColumn(
        "ingest_ord", F.concat(F.array(F.lit(1).cast("bigint")), F.col("ingest_ord"),
                               F.array(F.col("position").cast("bigint"))))
    new_medias = cut_lineage(number_medias(links, store.table("medias")))
    store.append("medias", new_medias)
    return new_medias.select(*MEDIA_FIELDS)


def _blocked_media(medias: DataFrame, images: DataFrame, responses: DataFrame,
                   labels: DataFrame, albums: DataFrame) -> DataFrame:
    """Media ids that must stay pending: a needed response is fatal, throttled or missing.

    `albums` are the resolved albums, whose images need their downloads.
    """
    picked = R.picked_responses(responses, "album", "image_meta", "image_bytes") \
        .select("kind", "url", "run_id", "seq").join(labels, ["run_id", "seq"])
    work = media_requests(medias, images)
    album_need = work.where(F.col("route") == "album") \
        .select("media_id", F.lit("album").alias("kind"), F.col("api_url").alias("url"))
    meta_need = work.where(F.col("route") == "image") \
        .select("media_id", F.lit("image_meta").alias("kind"), F.col("api_url").alias("url"))
    bytes_need = work.where(F.col("route").isin("image", "bytes")) \
        .select("media_id", F.lit("image_bytes").alias("kind"), F.col("bytes_url").alias("url"))
    listed = R.listed_images(albums) \
        .where(F.col("url").isNotNull()).select("media_id", F.lit("image_bytes").alias("kind"), "url")
    needs = album_need.unionByName(meta_need).unionByName(bytes_need).unionByName(listed)
    checked = needs.join(picked, ["kind", "url"], "left")
    bad = F.col("outcome").isNull() | F.col("outcome").isin(*R.BLOCKING)
    return checked.where(bad).select("media_id").distinct()


def media_candidates(store: Store, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(album rows, image metadata rows) offered for loading, blocked media left out."""
    medias, images = store.table("medias"), store.table("images")
    labels = cut_lineage(R.outcome_labels(responses, IMAGE_HOST_KINDS))
    albums = cut_lineage(R.resolved_albums(medias, images, responses, labels))
    blocked = cut_lineage(_blocked_media(medias, images, responses, labels, albums))
    album_rows = albums.drop("listed") \
        .join(blocked, "media_id", "left_anti").withColumn("ingest_ord", _ord(0, "media_id", 0))
    in_albums = R.with_downloads(R.listed_images(albums), responses) \
        .withColumn("ingest_ord", _ord(0, "media_id", "position"))
    standalone = R.standalone_images(medias, images, responses, labels) \
        .withColumn("ingest_ord", _ord(1, "media_id", 0))
    metadata = [c for c in IMAGE_FIELDS if c != "img"]
    image_rows = (in_albums.select(*metadata, "ingest_ord")
                  .unionByName(standalone.select(*metadata, "ingest_ord"))
                  .join(blocked, "media_id", "left_anti"))
    return album_rows, image_rows


def _load_media(store: Store, responses: DataFrame):
    album_rows, image_rows = media_candidates(store, responses)
    albums = first_wins(store.table("albums"), album_rows, ["id"], schemas.REQUIRED["albums"])
    images = first_wins(store.table("images").select("id"), image_rows, ["id"],
                        schemas.REQUIRED["images"])
    return albums, images


def ingest_media(store: Store, responses: DataFrame) -> DataFrame:
    """Pending media links into albums, then images; unresolved media stay pending.

    A media waiting for a response that is not captured, fatal or throttled
    yields nothing. An image listed without a link is refused alone. Image rows are
    deduplicated on their metadata; downloaded bytes are fetched for the accepted
    rows only and written once, to the store, from where they are returned.
    """
    (new_albums, _), (accepted, _) = _load_media(store, responses)
    new_albums = cut_lineage(new_albums)
    bodies = download_bodies(responses, accepted.select("url").distinct())
    store.append("albums", _stamp(new_albums))
    store.append("images", _stamp(accepted.join(bodies, "url", "left")))
    return store.own_table("images").join(accepted.select("id"), "id", "left_semi").select(*IMAGE_FIELDS)


def media_refusals(store: Store, responses: DataFrame) -> DataFrame:
    """(table_name, media_id, id, url, reason): album and image rows the media load refuses."""
    (_, albums), (_, images) = _load_media(store, responses)
    cols = ["media_id", "id", "url", "reason"]
    return (albums.select(F.lit("albums").alias("table_name"), *cols)
            .unionByName(images.select(F.lit("images").alias("table_name"), *cols)))


def ingest_searches(store: Store, responses: DataFrame) -> DataFrame:
    """Consumed search pages into searches, shoe and boot results only."""
    pages = search_pages(responses).select("run_id", "seq")
    results = R.search_results(responses).join(pages, ["run_id", "seq"], "left_semi") \
        .withColumn("ingest_ord", _ord("run_id", "seq", "position"))
    kept = results.where(F.col("category").isin(*CATEGORIES)).where(~missing_required(schemas.REQUIRED["searches"]))
    new_rows = cut_lineage(_new_by_ord(kept, store.table("searches")))
    store.append("searches", _stamp(new_rows))
    return new_rows.select(*SEARCH_FIELDS, "run_id", "seq", "position")


def ingest_products(store: Store, responses: DataFrame) -> DataFrame:
    """Captured product responses of pending products into products."""
    searches, products = store.table("searches"), store.table("products")
    rows = R.product_rows(searches, products, responses) \
        .withColumn("ingest_ord", _ord("run_id", "seq", 0))
    new_rows, _ = first_wins(products, rows.select(*PRODUCT_FIELDS, "ingest_ord"), ["id"],
                             schemas.REQUIRED["products"])
    new_rows = cut_lineage(new_rows)
    store.append("products", _stamp(new_rows))
    return new_rows.select(*PRODUCT_FIELDS)


def ingest_all(store: Store, responses: DataFrame) -> dict[str, int]:
    """All five jobs in dependency order; the number of rows each table gained."""
    before = {t: store.table(t).count() for t in schemas.STORED}
    ingest_submissions(store, responses)
    ingest_body_links(store)
    ingest_media(store, responses)
    ingest_searches(store, responses)
    ingest_products(store, responses)
    return {t: store.table(t).count() - before[t] for t in schemas.STORED}
