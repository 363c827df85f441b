"""Every job of the package as a function of (spark, root).

`root` is a folder holding the tables as `{name}.parquet`. Jobs that load
tables never write there: they write to a new store folder below the session's
checkpoint folder (`spark.checkpoint.dir`) layered over `root`, and return the
rows they added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiltie.operators import catalog as C
from kiltie.operators import links as L
from kiltie.operators.languages import caption_languages as count_languages
from kiltie.operators.mentions import brand_mentions as find_mentions
from kiltie.operators.popularity import current_popularity as latest_popularity
from kiltie.operators import views as V
from kiltie.plans import ingest as E
from kiltie.schemas import STORED
from kiltie.session import work_dir
from kiltie.sources import records as R
from kiltie.sources import responses as S
from kiltie.store import Store, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _store(spark: SparkSession, root: str, name: str) -> Store:
    return Store(spark, work_dir(spark, name), base=root)


def _smai(spark, root):
    return [_t(spark, root, n) for n in ("submissions", "medias", "albums", "images")]


# Roll-ups -------------------------------------------------------------------


# Reports --------------------------------------------------------------------


def brand_mentions(spark, root):
    return find_mentions(*_smai(spark, root), _t(spark, root, "products"))


def current_popularity(spark, root):
    return latest_popularity(_t(spark, root, "submissions"), _t(spark, root, "responses"))


def caption_languages(spark, root):
    return count_languages(_t(spark, root, "captions"))


def profile_report(spark, root):
    return V.profile_report(spark, *_smai(spark, root),
                            rollup_path=f"{work_dir(spark, 'profile')}/rollups.parquet")


def register_views(spark, root):
    V.register_views(spark, {n: _t(spark, root, n) for n in
                             ("submissions", "medias", "albums", "images", "searches",
                              "products")})
    return V.view_sizes(spark)


# Links ----------------------------------------------------------------------

def submission_bodies(spark, root):
    return L.submission_bodies(_t(spark, root, "submissions"))


def media_links(spark, root):
    return L.media_links(_t(spark, root, "medias"))


def direct_medias(spark, root):
    return L.direct_links(R.listing_submissions(_t(spark, root, "responses")))


def classify_links(spark, root):
    return L.classify_links(_t(spark, root, "medias"))


def link_resource_ids(spark, root):
    return L.link_resource_ids(_t(spark, root, "medias"))


def canonical_urls(spark, root):
    return L.canonical_urls(_t(spark, root, "images"))


def pending_medias(spark, root):
    return L.pending_medias(_t(spark, root, "medias"), _t(spark, root, "images"))


def media_requests(spark, root):
    return L.media_requests(_t(spark, root, "medias"), _t(spark, root, "images"))


def body_links(spark, root):
    return L.body_links(_t(spark, root, "submissions"))


# Catalog --------------------------------------------------------------------

def category_filter(spark, root):
    return C.category_filter(_t(spark, root, "searches"))


def brand_filter(spark, root):
    return C.brand_filter(_t(spark, root, "searches"))


def first_per_product(spark, root):
    return C.first_per_product(_t(spark, root, "searches"))


def pending_products(spark, root):
    return C.pending_products(_t(spark, root, "searches"), _t(spark, root, "products"))


def strip_legal_signs(spark, root):
    return C.strip_legal_signs(_t(spark, root, "products"))


def brand_descriptions(spark, root):
    return R.product_descriptions(_t(spark, root, "responses"))


# Capture log ----------------------------------------------------------------

def dedupe_responses(spark, root):
    return S.dedupe_responses(_t(spark, root, "responses"))


def response_outcomes(spark, root):
    return S.response_outcomes(_t(spark, root, "responses"))


def throttle_waits(spark, root):
    return S.throttle_waits(_t(spark, root, "responses"))


def listing_pages(spark, root):
    return S.listing_pages(_t(spark, root, "responses"))


def search_pages(spark, root):
    return S.search_pages(_t(spark, root, "responses"))


def image_payloads(spark, root):
    return S.image_payloads(_t(spark, root, "responses"))


def conform_records(spark, root):
    return R.conform_records(_t(spark, root, "responses"))


def listing_submissions(spark, root):
    return R.listing_submissions(_t(spark, root, "responses"))


def search_results(spark, root):
    return R.search_results(_t(spark, root, "responses"))


def album_records(spark, root):
    return R.album_records(_t(spark, root, "medias"), _t(spark, root, "images"),
                           _t(spark, root, "responses"))


def album_images(spark, root):
    return R.album_images(_t(spark, root, "medias"), _t(spark, root, "images"),
                          _t(spark, root, "responses"))


def standalone_images(spark, root):
    return R.standalone_images(_t(spark, root, "medias"), _t(spark, root, "images"),
                               _t(spark, root, "responses"))


def product_records(spark, root):
    return R.product_records(_t(spark, root, "searches"), _t(spark, root, "products"),
                             _t(spark, root, "responses"))


# Loading --------------------------------------------------------------------

def _submission_load(spark, root):
    incoming = E.incoming_submissions(_t(spark, root, "responses"), kept_pages_only=False)
    return E.load_submissions(_t(spark, root, "submissions"), incoming)


def insert_ignore_submissions(spark, root):
    """First-wins load of all listing children; accepted rows are appended to a store."""
    accepted, _ = _submission_load(spark, root)
    store = _store(spark, root, "insert-ignore")
    store.append("submissions", accepted.withColumn("date_created", F.current_timestamp()))
    order = F.col("ingest_ord")
    return store.own_table("submissions").select(
        order[0].alias("run_id"), order[1].alias("seq"), order[2].cast("int").alias("position"),
        *E.SUBMISSION_FIELDS)


def rejected_submissions(spark, root):
    """Listing children the first-wins load refused, written as a quarantine table."""
    _, refused = _submission_load(spark, root)
    path = f"{work_dir(spark, 'quarantine')}/rejected_submissions.parquet"
    refused.select("run_id", "seq", "position", "id", "permalink", "reason") \
        .write.parquet(path)
    return spark.read.parquet(path)


def assign_media_ids(spark, root):
    children = R.listing_submissions(_t(spark, root, "responses"))
    direct = L.direct_links(children).withColumn(
        "ingest_ord", F.array(F.lit(0).cast("bigint"), F.col("run_id"), F.col("seq"),
                              F.col("position").cast("bigint")))
    numbered = E.number_medias(direct, _t(spark, root, "medias"))
    return numbered.select("id", "run_id", "seq", "position", "submission_id", "url",
                           "is_direct", "txt")


def ingest_submissions(spark, root):
    store = _store(spark, root, "ingest-submissions")
    return E.ingest_submissions(store, store.table("responses"))


def ingest_body_links(spark, root):
    return E.ingest_body_links(_store(spark, root, "ingest-body-links"))


def ingest_media(spark, root):
    store = _store(spark, root, "ingest-media")
    return E.ingest_media(store, store.table("responses"))


def ingest_searches(spark, root):
    store = _store(spark, root, "ingest-searches")
    return E.ingest_searches(store, store.table("responses"))


def ingest_products(spark, root):
    store = _store(spark, root, "ingest-products")
    return E.ingest_products(store, store.table("responses"))


def media_refusals(spark, root):
    """Album and image rows the media load refuses, written as a quarantine table."""
    store = _store(spark, root, "media-refusals")
    path = f"{work_dir(spark, 'quarantine')}/media_refusals.parquet"
    E.media_refusals(store, store.table("responses")).write.parquet(path)
    return spark.read.parquet(path)


def throttle_timeline(spark, root):
    return S.throttle_timeline(_t(spark, root, "responses"))


def run_outcome_summary(spark, root):
    return S.run_outcome_summary(_t(spark, root, "responses"))


# Streaming ------------------------------------------------------------------
