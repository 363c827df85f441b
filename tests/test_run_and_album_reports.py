"""Per-run outcome summaries and shared album links against row-by-row models."""

from __future__ import annotations

import datetime as dt

import pytest

from kiltie import schemas
from kiltie.sources import responses as S
from kiltie.store import read_table
from tests import brute
from tests.conftest import data_dir
from tests.test_capture_log import same

SCALES = ["sf0.01", "odd"]


def naive_utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None else None


def summary_model(rows):
    fetched = {(r["run_id"], r["seq"]): naive_utc(r["fetched_at"]) for r in brute.exchanges(rows)}
    groups = {}
    for run, seq, kind, _url, _status, label in brute.outcomes(rows).values():
        groups.setdefault((run, kind), []).append((seq, label, fetched[(run, seq)]))
    out = []
    for (run, kind), items in groups.items():
        labels = [label for _, label, _ in items]
        times = [t for _, _, t in items if t is not None]
        blocked = [seq for seq, label, _ in items if label in ("stop", "fatal", "throttled")]
        out.append((run, kind, len(items), *[labels.count(o) for o in S.OUTCOMES],
                    min(times) if times else None, max(times) if times else None,
                    min(blocked) if blocked else None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_run_outcome_summary(spark, scale):
    root = data_dir(scale)
    df = S.run_outcome_summary(read_table(spark, root, "responses"))
    same(df, summary_model(brute.load(root, "responses")))


def shared_model(medias, albums, images):
    done = {i["media_id"] for i in images}
    owner = {a["id"]: a["media_id"] for a in albums}
    groups = {}
    for m in medias:
        rid = brute.resource_id(m["url"])
        if brute.is_album(m["url"]) and rid is not None:
            groups.setdefault(rid, []).append(m)
    out = []
    for rid, ms in groups.items():
        if len(ms) < 2:
            continue
        stored = owner.get(rid)
        stranded = sum(1 for m in ms
                       if m["id"] not in done and stored is not None and m["id"] != stored)
        out.append((rid, len(ms), len({m["submission_id"] for m in ms}), stored, stranded))
    return out


def _frame(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows],
                                 schema)


def test_run_outcome_summary_on_hand_made_rows(spark):
    # Made-up exchanges: a catalog run with a retried 429 and a fatal 500, copied rows,
    # and a listing run that stops on a 503.
    t0 = dt.datetime(2021, 1, 1)
    rows = [
        (1, 1, "search", "https://api/s", {"term": "boots"}, 200, {}, b"{}", t0),
        (1, 2, "search", "https://api/s", {"term": "boots", "page": "2"}, 429, {}, b"", t0),
        (1, 3, "search", "https://api/s", {"term": "boots", "page": "2"}, 200, {}, b"{}",
         t0 + dt.timedelta(seconds=120)),
        (1, 3, "search", "https://api/s", {"term": "boots", "page": "2"}, 200, {}, b"{}",
         t0 + dt.timedelta(seconds=120)),
        (1, 4, "search", "https://api/s", {"term": "boots", "page": "3"}, 500, {}, b"", t0),
        (2, 1, "listing", "https://r/r/boots/search", {"q": "boots"}, 200, {}, b"{}", t0),
        (2, 2, "listing", "https://r/r/boots/search", {"q": "boots"}, 503, {}, b"", t0),
    ]
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    got = {(r["run_id"], r["kind"]): r.asDict() for r in S.run_outcome_summary(responses).collect()}
    catalog, listing = got[(1, "search")], got[(2, "listing")]
    assert (catalog["n_exchanges"], catalog["n_ok"], catalog["n_retried"], catalog["n_fatal"]) == (4, 2, 1, 1)
    assert catalog["first_blocked_seq"] == 4
    assert catalog["last_fetched"] == t0 + dt.timedelta(seconds=120)
    assert (listing["n_exchanges"], listing["n_ok"], listing["n_stop"]) == (2, 1, 1)
    assert listing["first_blocked_seq"] == 2
