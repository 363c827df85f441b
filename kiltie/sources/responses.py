"""The capture log: one row per HTTP exchange, and what each exchange means.

Every ingest job reads the `responses` table instead of calling the forum,
image-host and catalog APIs. A run is one crawl; `seq` is arrival order within
it. Rows repeating a (run_id, seq) are copies of one exchange.

Per-run decisions (where paging stopped, which pages a crawl consumed) are
per-run aggregates joined back to the pages, or ordered work over narrow
columns that is range partitioned so one huge run is split across many tasks
(`kiltie.plans.sequences`); no body travels through a per-run sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiltie.functions import json as J
from kiltie.functions.http import comparable_map, header, header_integer, is_ok
from kiltie.functions.urls import authority
from kiltie.plans.sequences import neighbours, running_totals
from kiltie.session import cut_lineage, saved

IMAGE_HOST_KINDS = ("album", "image_meta", "image_bytes")
CATALOG_KINDS = ("search", "product")


def exchanges(responses: DataFrame, *kinds: str) -> DataFrame:
    """One row per (run_id, seq), optionally of the given kinds only."""
    rows = responses.where(F.col("kind").isin(*kinds)) if kinds else responses
    return rows.dropDuplicates(["run_id", "seq"])


def _pick_order() -> list:
    ok = is_ok(F.col("status"))
    return [F.when(ok, 0).otherwise(1),
            F.when(ok, F.col("run_id")).otherwise(-F.col("run_id")),
            F.when(ok, F.col("seq")).otherwise(-F.col("seq"))]


def picked_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Whole rows of the response used for each (kind, url).

    The first successful response in arrival order, else the last one. This is a
    first-row-per-group window, which Spark limits on both sides of the shuffle,
    so a URL fetched many times sends one row per map task, not all of them.
    For one kind the window is partitioned by URL alone, so the joins on URL
    that follow reuse its shuffle and bodies cross the network once.
    """
    rows = responses.where(F.col("kind").isin(*kinds)) if kinds else responses
    keys = ["url"] if len(kinds) == 1 else ["kind", "url"]
    w = Window.partitionBy(*keys).orderBy(*_pick_order())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """(kind, url, run_id, seq, status) of the response picked for each (kind, url)."""
    return picked_responses(responses.select("kind", "url", "run_id", "seq", "status"))


def response_outcomes(responses: DataFrame, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Label every exchange with what its body means for the item it belongs to.

    With `kinds`, only exchanges of those kinds are returned. Only a catalog
    label looks at its neighbours in the run, so catalog kinds label the runs
    holding such an exchange (catalog paging never sorts the image-download
    runs), and other kinds are labelled row by row without any per-run order.

    Labels, first match wins: listing failures `stop` paging; a catalog 429 that
    is retried next with the same request is `retried`; product 404/504 are
    `skip`; other catalog failures are `fatal`; image-host 401/403 are `fatal`,
    an image-host 429 is `throttled`; a metadata response with three or fewer
    credits left is `near_limit` (its body is still used); a failed album is
    `skip`, a failed image lookup or download `partial`; the rest `ok`.
    """
    with_catalog = not kinds or any(k in CATALOG_KINDS for k in kinds)
    rows = exchanges(responses) if with_catalog else exchanges(responses, *kinds)
    if kinds and with_catalog:
        runs = responses.where(F.col("kind").isin(*kinds)).select("run_id").distinct()
        rows = rows.join(runs, "run_id", "left_semi")
    rows = rows.select(
        "run_id", "seq", "kind", "url", "status",
        comparable_map(F.col("params")).alias("_params"),
        F.least(header_integer(F.col("headers"), "x-ratelimit-userremaining"),
                header_integer(F.col("headers"), "x-ratelimit-clientremaining")).alias("_credits"))
    if with_catalog:
        rows = neighbours(rows, "run_id", ["seq"], ["url", "_params", "status"])
        same_next = ((F.col("next_url") == F.col("url")) & (F.col("next__params") == F.col("_params")))
        prev_429 = ((F.col("prev_status") == 429) & (F.col("prev_url") == F.col("url"))
                    & (F.col("prev__params") == F.col("_params")))
    else:
        same_next = prev_429 = F.lit(False)
    kind, status = F.col("kind"), F.col("status")
    ok = is_ok(status)
    catalog = kind.isin(*CATALOG_KINDS)
    image_host = kind.isin(*IMAGE_HOST_KINDS)
    outcome = (
        F.when((kind == "listing") & ~ok, "stop")
        .when(catalog & (status == 429) & F.coalesce(same_next, F.lit(False))
              & ~F.coalesce(prev_429, F.lit(False)), "retried")
        .when((kind == "product") & status.isin(404, 504), "skip")
        .when(catalog & ~ok, "fatal")
        .when(image_host & status.isin(401, 403), "fatal")
        .when(image_host & (status == 429)
              & F.coalesce(authority(F.col("url")).contains("imgur"), F.lit(False)), "throttled")
        .when(kind.isin("album", "image_meta") & ok
              & F.coalesce(F.col("_credits") <= 3, F.lit(False)), "near_limit")
        .when((kind == "album") & ~ok, "skip")
        .when(kind.isin("image_meta", "image_bytes") & ~ok, "partial")
        .otherwise("ok"))
    labelled = rows.select("run_id", "seq", "kind", "url", "status", outcome.alias("outcome"))
    return labelled.where(F.col("kind").isin(*kinds)) if kinds else labelled


def throttle_waits(responses: DataFrame) -> DataFrame:
    """(run_id, seq, wait_seconds): the pause a catalog response asks for before the next call."""
    return _waits(responses).select("run_id", "seq", "wait_seconds")


def _waits(responses: DataFrame) -> DataFrame:
    """(run_id, seq, kind, wait_seconds) of every catalog exchange."""
    h = F.col("headers")
    long_low = F.coalesce(header_integer(h, "x-ratelimit-long-rateremaining") <= 1, F.lit(False))
    short_low = F.coalesce(header_integer(h, "x-ratelimit-short-rateremaining") <= 1, F.lit(False))
    long_reset = F.coalesce(header_integer(h, "x-ratelimit-long-ratereset"), F.lit(0))
    short_reset = F.coalesce(header_integer(h, "x-ratelimit-short-ratereset"), F.lit(0))
    fetched_ms = F.unix_millis(F.col("fetched_at"))
    wait = (F.when(long_low, (long_reset - fetched_ms) / 1000.0)
            .when(short_low, (short_reset - fetched_ms) / 1000.0)
            .otherwise(F.lit(0.0)))
    return exchanges(responses, *CATALOG_KINDS).select(
        "run_id", "seq", "kind", wait.cast("double").alias("wait_seconds"))


def listing_pages(responses: DataFrame) -> DataFrame:
    """(run_id, seq, n_children, after) of the listing pages a paging crawl consumed.

    A run stops at its first page that failed or is not a JSON object, and after
    its first good page without a cursor. Both stop points are per-run minimums,
    so the plan is a partial aggregate plus a join of one row per run. Bodies are
    parsed once into five narrow columns, materialised, and both sides read those.
    """
    pages = responses.where(F.col("kind") == "listing").select(
        "run_id", "seq", "status", "body", J.parse(F.col("body")).alias("_v"))
    pages = cut_lineage(pages.select(
        "run_id", "seq",
        (is_ok(F.col("status")) & J.is_object(F.col("body"))).alias("_good"),
        F.try_variant_get("_v", "$.data.after", "string").alias("after"),
        J.count(F.col("_v"), "$.data.children").alias("n_children")).dropDuplicates(["run_id", "seq"]))
    stops = pages.groupBy("run_id").agg(
        F.min(F.when(~F.col("_good"), F.col("seq"))).alias("_first_bad"),
        F.min(F.when(F.col("_good") & F.col("after").isNull(), F.col("seq"))).alias("_last"))
    kept = pages.join(stops, "run_id").where(
        F.col("_good")
        & (F.col("_first_bad").isNull() | (F.col("seq") < F.col("_first_bad")))
        & (F.col("_last").isNull() | (F.col("seq") <= F.col("_last"))))
    return kept.select("run_id", "seq", "n_children", "after")


def search_pages(responses: DataFrame) -> DataFrame:
    """(run_id, seq, page_number, n_results, total) of the search pages a crawl consumed.

    Retried attempts are left out and a run with a fatal page yields nothing. The
    first page's total decides how many pages follow: a page is read while the
    pages before it hold fewer results than the total. The running count is a
    range-partitioned running total over narrow columns.
    """
    outcomes = response_outcomes(responses, ("search",))
    fatal_runs = outcomes.where(F.col("outcome") == "fatal").select("run_id").distinct()
    usable = outcomes.where(F.col("outcome") != "retried").select("run_id", "seq")
    counts = responses.where(F.col("kind") == "search").select(
        "run_id", "seq", J.parse(F.col("body")).alias("_v")).select(
        "run_id", "seq",
        J.count(F.col("_v"), "$.results").alias("n_results"),
        J.whole_number(F.col("_v"), "$.totalResultCount").alias("_total")).dropDuplicates(["run_id", "seq"])
    pages = cut_lineage(counts.join(usable, ["run_id", "seq"]).join(fatal_runs, "run_id", "left_anti"))
    totals = pages.groupBy("run_id").agg(F.min_by("_total", "seq").alias("total"))
    ranked = running_totals(pages, "run_id", ["seq"], ["n_results"]).join(totals, "run_id")
    kept = ranked.where((F.col("rank") == 1)
                        | (F.col("total").isNotNull() & (F.col("before_n_results") < F.col("total"))))
    return kept.select("run_id", "seq", F.col("rank").cast("int").alias("page_number"),
                       "n_results", "total")


def image_payloads(responses: DataFrame) -> DataFrame:
    """(url, ok, mimetype, img) per download URL; type and bytes only for a success."""
    picked = picked_responses(responses, "image_bytes")
    ok = is_ok(F.col("status"))
    return picked.select(
        "url", ok.alias("ok"),
        F.when(ok, header(F.col("headers"), "content-type")).alias("mimetype"),
        F.when(ok, F.col("body")).alias("img"))


def download_bodies(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """(url, img) of the successful downloads of `urls`, a table of distinct URLs.

    The response of each URL is picked on narrow columns. The picks are written
    first, so Spark knows their size: while it allows a broadcast, bodies are
    filtered where they are read and only the wanted ones cross a shuffle.
    """
    heads = responses.select("run_id", "seq", "kind", "url", "status")
    picked = picked_responses(heads, "image_bytes").where(is_ok(F.col("status")))
    wanted = saved(picked.join(urls, "url", "left_semi").select("run_id", "seq", "url"), "wanted_downloads")
    bodies = responses.where(F.col("kind") == "image_bytes").select("run_id", "seq", F.col("body").alias("img"))
    return bodies.join(wanted, ["run_id", "seq"]).dropDuplicates(["url"]).select("url", "img")


# DuckDB statements of the same results, over views named like the tables.
DEDUPE_RESPONSES_SQL = """
select kind, url, run_id, seq, status from (
  select kind, url, run_id, seq, status,
         row_number() over (
           partition by kind, url
           order by case when status < 400 then 0 else 1 end,
                    case when status < 400 then run_id else -run_id end,
                    case when status < 400 then seq else -seq end) as rn
  from responses) r
where rn = 1
"""


def throttle_timeline(responses: DataFrame) -> DataFrame:
    """(run_id, kind, n_responses, n_waits, total_wait_seconds, max_wait_seconds) per catalog run.

    Only positive waits count toward the total: a reset already in the past asks
    for no pause. It sizes how long a crawl of that shape spends throttled.
    """
    waits = _waits(responses)
    positive = F.greatest(F.col("wait_seconds"), F.lit(0.0))
    return waits.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("wait_seconds") > 0).alias("n_waits"),
        F.sum(positive).alias("total_wait_seconds"),
        F.max(positive).alias("max_wait_seconds"))


OUTCOMES = ("ok", "retried", "skip", "partial", "near_limit", "stop", "fatal", "throttled")
# Labels at which a crawler ends or pauses the run: where a resumed crawl starts again.
BLOCKING_OUTCOMES = ("stop", "fatal", "throttled")


def run_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per crawl run and kind: exchanges by outcome, time span, and where the run was blocked.

    (run_id, kind, n_exchanges, n_ok, n_retried, n_skip, n_partial, n_near_limit,
    n_stop, n_fatal, n_throttled, first_fetched, last_fetched, first_blocked_seq).
    Copies of an exchange count once; first_blocked_seq is the first exchange
    labelled stop, fatal or throttled, NULL when the run never was. The labels
    come from `response_outcomes`; the rest is one grouped aggregate, reduced on
    the map side, so a huge run costs one row per map task in the shuffle.
    """
    labels = response_outcomes(responses)
    times = exchanges(responses).select("run_id", "seq", "fetched_at")
    rows = labels.join(times, ["run_id", "seq"])
    outcome = F.col("outcome")
    return rows.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("n_exchanges"),
        *[F.count_if(outcome == o).alias(f"n_{o}") for o in OUTCOMES],
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min(F.when(outcome.isin(*BLOCKING_OUTCOMES), F.col("seq"))).alias("first_blocked_seq"))
