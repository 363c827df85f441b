"""Plain-Python models of the capture-log jobs, row by row, for comparison.

These read the Parquet files with pyarrow and decode bodies with the standard
`json` module, one response at a time, the way a sequential crawler would.
"""

from __future__ import annotations

import datetime
import json
import math
import os
import re

import pyarrow.parquet as pq

INT64 = (-(1 << 63), (1 << 63) - 1)


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def exchanges(rows, *kinds):
    seen, out = set(), []
    for r in rows:
        if kinds and r["kind"] not in kinds:
            continue
        key = (r["run_id"], r["seq"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return sorted(out, key=lambda r: (r["run_id"], r["seq"]))


def ok(r) -> bool:
    return r["status"] is not None and r["status"] < 400


def decode(body):
    if body is None:
        return None
    try:
        return json.loads(bytes(body).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    return obj


def text(x):
    return x if isinstance(x, str) else None


def strict_int(x):
    if isinstance(x, int) and not isinstance(x, bool) and INT64[0] <= x <= INT64[1]:
        return x
    return None


def whole(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return strict_int(x)
    if isinstance(x, float):
        return int(x) if math.isfinite(x) and x == int(x) and INT64[0] <= x <= INT64[1] else None
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+(\.0+)?", x):
        return strict_int(int(x.split(".")[0]))
    return None


def digits(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return strict_int(x)
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
        return strict_int(int(x))
    return None


def truncated(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return strict_int(x)
    if isinstance(x, str):
        try:
            x = float(x)
        except ValueError:
            return None
    if isinstance(x, float) and math.isfinite(x):
        return strict_int(int(x))
    return None


def header(headers, name):
    for k, v in headers or []:
        if k.lower() == name:
            return v
    return None


def header_int(headers, name):
    v = header(headers, name)
    if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v.strip())
    return None


def pick(rows, kind):
    by_url = {}
    for r in exchanges(rows, kind):
        by_url.setdefault(r["url"], []).append(r)
    chosen = {}
    for url, rs in by_url.items():
        good = [r for r in rs if ok(r)]
        chosen[url] = good[0] if good else rs[-1]
    return chosen


def authority(url):
    if url is None or "//" not in url:
        return None
    m = re.match(r"(?s)^.*?//([^/?#]*)", url)
    return m.group(1)


def outcomes(rows):
    ex = exchanges(rows)
    by_run = {}
    for r in ex:
        by_run.setdefault(r["run_id"], []).append(r)
    out = {}
    for run, rs in by_run.items():
        for i, r in enumerate(rs):
            kind, st = r["kind"], r["status"]
            params = sorted((r["params"] or []))
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            prv = rs[i - 1] if i > 0 else None
            same_next = nxt is not None and nxt["url"] == r["url"] and sorted(nxt["params"] or []) == params
            prev_429 = (prv is not None and prv["status"] == 429 and prv["url"] == r["url"]
                        and sorted(prv["params"] or []) == params)
            credits = [c for c in (header_int(r["headers"], "x-ratelimit-userremaining"),
                                   header_int(r["headers"], "x-ratelimit-clientremaining"))
                       if c is not None]
            host = authority(r["url"]) or ""
            if kind == "listing" and not ok(r):
                label = "stop"
            elif kind in ("search", "product") and st == 429 and same_next and not prev_429:
                label = "retried"
            elif kind == "product" and st in (404, 504):
                label = "skip"
            elif kind in ("search", "product") and not ok(r):
                label = "fatal"
            elif kind in ("album", "image_meta", "image_bytes") and st in (401, 403):
                label = "fatal"
            elif kind in ("album", "image_meta", "image_bytes") and st == 429 and "imgur" in host:
                label = "throttled"
            elif kind in ("album", "image_meta") and ok(r) and credits and min(credits) <= 3:
                label = "near_limit"
            elif kind == "album" and not ok(r):
                label = "skip"
            elif kind in ("image_meta", "image_bytes") and not ok(r):
                label = "partial"
            else:
                label = "ok"
            out[(run, r["seq"])] = (run, r["seq"], kind, r["url"], st, label)
    return out


def listing_pages(rows):
    by_run = {}
    for r in exchanges(rows, "listing"):
        by_run.setdefault(r["run_id"], []).append(r)
    kept = []
    for run, rs in by_run.items():
        for r in rs:
            body = decode(r["body"])
            if not ok(r) or not isinstance(body, dict):
                break
            after = get(body, "data", "after")
            after = None if after is None else (after if isinstance(after, str) else json.dumps(after))
            children = get(body, "data", "children")
            kept.append((run, r["seq"], len(children) if isinstance(children, list) else 0, after))
            if after is None:
                break
    return kept


def search_pages(rows):
    labels = outcomes(rows)
    by_run = {}
    for r in exchanges(rows, "search"):
        by_run.setdefault(r["run_id"], []).append(r)
    kept = []
    for run, rs in by_run.items():
        if any(labels[(run, r["seq"])][5] == "fatal" for r in rs):
            continue
        rs = [r for r in rs if labels[(run, r["seq"])][5] != "retried"]
        seen, total = 0, None
        for i, r in enumerate(rs):
            body = decode(r["body"])
            results = get(body, "results")
            n = len(results) if isinstance(results, list) else 0
            if i == 0:
                total = digits(get(body, "totalResultCount"))
            elif total is None or seen >= total:
                break
            kept.append((run, r["seq"], i + 1, n, total))
            seen += n
    return kept


def listing_submissions(rows):
    out = []
    for r in exchanges(rows, "listing"):
        if not ok(r):
            continue
        children = get(decode(r["body"]), "data", "children")
        if not isinstance(children, list):
            continue
        m = re.search(r"/r/([^/?#]+)", r["url"] or "")
        sub = m.group(1) if m else None
        term = dict(r["params"] or []).get("q")
        for pos, c in enumerate(children):
            d = get(c, "data")
            g = (lambda k: get(d, k))
            out.append((r["run_id"], r["seq"], pos, text(g("id")), text(g("title")),
                        text(g("author_fullname")), text(g("author")), sub, text(g("permalink")),
                        truncated(g("created_utc")), text(g("selftext_html")),
                        strict_int(g("num_comments")), strict_int(g("gilded")),
                        strict_int(g("downs")), strict_int(g("ups")), strict_int(g("score")),
                        term, text(g("url"))))
    return out


def search_results(rows):
    out = []
    for r in exchanges(rows, "search"):
        if not ok(r):
            continue
        results = get(decode(r["body"]), "results")
        if not isinstance(results, list):
            continue
        term = dict(r["params"] or []).get("term")
        for pos, x in enumerate(results):
            out.append((r["run_id"], r["seq"], pos, text(get(x, "brandName")),
                        digits(get(x, "productId")), text(get(x, "productName")),
                        text(get(x, "categoryFacet")), term))
    return out


def conform_records(rows):
    out = []
    for r in exchanges(rows, "image_meta"):
        if not ok(r):
            continue
        d = get(decode(r["body"]), "data")
        out.append((r["run_id"], r["seq"], text(get(d, "id")), text(get(d, "title")),
                    text(get(d, "description")), whole(get(d, "datetime")),
                    text(get(d, "type")), text(get(d, "link")), whole(get(d, "views"))))
    return out


def throttle_waits(rows):
    out = []
    for r in exchanges(rows, "search", "product"):
        h = r["headers"]
        at = r["fetched_at"]
        epoch = datetime.datetime(1970, 1, 1, tzinfo=at.tzinfo) if at.tzinfo else datetime.datetime(1970, 1, 1)
        fetched = (at - epoch) // datetime.timedelta(milliseconds=1)
        low = {}
        for w in ("long", "short"):
            rem = header_int(h, f"x-ratelimit-{w}-rateremaining")
            low[w] = rem is not None and rem <= 1
        wait = 0.0
        for w in ("long", "short"):
            if low[w]:
                reset = header_int(h, f"x-ratelimit-{w}-ratereset") or 0
                wait = (reset - fetched) / 1000.0
                break
        out.append((r["run_id"], r["seq"], wait))
    return out


def dedupe(rows):
    kinds = sorted({r["kind"] for r in rows})
    out = []
    for k in kinds:
        for url, r in pick(rows, k).items():
            out.append((k, url, r["run_id"], r["seq"], r["status"]))
    return out


def first_wins(stored, incoming, keys, required):
    """Sequential inserts: (accepted rows, {row index: reason})."""
    taken = {k: {s[k] for s in stored} for k in keys}
    accepted, reasons = [], {}
    claimed = {k: set() for k in keys}
    for i, row in enumerate(incoming):
        if any(row[c] is None for c in required):
            reasons[i] = "missing_required"
            continue
        hit = next((k for k in keys if row[k] in taken[k]), None)
        if hit:
            reasons[i] = f"stored_{hit}"
            continue
        dup = next((k for k in keys if row[k] in claimed[k]), None)
        if dup:
            reasons[i] = f"duplicate_{dup}"
            continue
        for k in keys:
            claimed[k].add(row[k])
        accepted.append(row)
    return accepted, reasons


def url_path(url):
    if url is None:
        return None
    if "//" in url:
        m = re.match(r"(?s)^.*?//[^/?#]*([^?#]*)", url)
    else:
        m = re.match(r"(?s)^([^?#]*)", url)
    return m.group(1)


def segments(url):
    path = url_path(url)
    if path is None:
        return None
    segs = [s for s in path.split("/") if s]
    if segs:
        segs[-1] = segs[-1].split(";")[0]
    return segs


def is_imgur(url):
    return "imgur" in (authority(url) or "")


def resource_type(url):
    segs = segments(url)
    if not segs:
        return None
    if len(segs) == 1:
        return "image"
    return {"a": "album", "gallery": "gallery", "image": "image"}.get(segs[0])


def is_album(url):
    return is_imgur(url) and resource_type(url) in ("album", "gallery")


def resource_id(url):
    segs = segments(url)
    if not segs:
        return None
    m = re.match(r"(?s)^(.+)\.[^.]*$", segs[-1])
    return m.group(1) if m else segs[-1]


def canonical(url):
    host = authority(url)
    if host is None:
        return url
    labels = host.split(".")
    if labels[-2:] == ["imgur", "com"]:
        return re.sub(r"(?s)^(.*?//)[^/?#]*", lambda m: m.group(1) + "imgur.com", url, count=1)
    return url


def media_requests(medias, images):
    done = {i["media_id"] for i in images}
    out = []
    for m in medias:
        if m["id"] in done:
            continue
        url, rid = m["url"], resource_id(m["url"])
        if rid is None:
            continue
        if is_album(url):
            out.append((m["id"], "album", rid, "https://api.imgur.com/3/album/" + rid, None))
        elif is_imgur(url):
            out.append((m["id"], "image", rid, "https://api.imgur.com/3/image/" + rid,
                        canonical(url)))
        else:
            out.append((m["id"], "bytes", rid, None, url))
    return out


def payloads(rows):
    out = {}
    for url, r in pick(rows, "image_bytes").items():
        good = ok(r)
        out[url] = (url, good, header(r["headers"], "content-type") if good else None,
                    bytes(r["body"]) if good and r["body"] is not None else None)
    return out


def album_records(medias, images, rows, with_body=False):
    labels = outcomes(rows)
    picked = pick(rows, "album")
    out = []
    for media_id, route, _, api, _ in media_requests(medias, images):
        if route != "album" or api not in picked:
            continue
        r = picked[api]
        if labels[(r["run_id"], r["seq"])][5] not in ("ok", "near_limit"):
            continue
        d = get(decode(r["body"]), "data")
        if not isinstance(d, dict):
            continue
        rec = (media_id, text(d.get("id")), text(d.get("title")), text(d.get("description")),
               whole(d.get("datetime")), text(d.get("link")), whole(d.get("views")))
        out.append((rec, d) if with_body else rec)
    return out


def album_images(medias, images, rows):
    pay = payloads(rows)
    out = []
    for rec, d in album_records(medias, images, rows, with_body=True):
        listed = d.get("images")
        if not isinstance(listed, list):
            continue
        for pos, x in enumerate(listed):
            url = canonical(text(get(x, "link")))
            p = pay.get(url)
            out.append((rec[0], rec[1], pos, text(get(x, "id")), text(get(x, "title")),
                        text(get(x, "description")), whole(get(x, "datetime")),
                        whole(get(x, "views")), url, p[2] if p else None, p[3] if p else None,
                        p is not None))
    return out


def standalone_images(medias, images, rows):
    labels = outcomes(rows)
    meta = pick(rows, "image_meta")
    downloads = pick(rows, "image_bytes")
    pay = payloads(rows)
    out = []
    for media_id, route, rid, api, bytes_url in media_requests(medias, images):
        if route not in ("image", "bytes"):
            continue
        rec = {"id": rid, "title": None, "description": None, "uploaded_utc": None, "views": None}
        needed = []
        if route == "image":
            r = meta.get(api)
            needed.append(labels[(r["run_id"], r["seq"])][5] if r else None)
            if r and needed[-1] in ("ok", "near_limit"):
                d = get(decode(r["body"]), "data")
                fields = {"id": text(get(d, "id")), "title": text(get(d, "title")),
                          "description": text(get(d, "description")),
                          "uploaded_utc": whole(get(d, "datetime")), "views": whole(get(d, "views"))}
                rec.update({k: v for k, v in fields.items() if v is not None})
        r = downloads.get(bytes_url)
        needed.append(labels[(r["run_id"], r["seq"])][5] if r else None)
        has = all(n is not None and n not in ("fatal", "throttled") for n in needed)
        p = pay.get(bytes_url)
        out.append((media_id, rec["id"], None, rec["title"], rec["description"],
                    rec["uploaded_utc"], rec["views"], bytes_url, p[2] if p else None,
                    p[3] if p else None, has))
    return out


def brand_fragment(texts, description, brand):
    if not description or not brand:
        return None
    pattern = re.compile(r"\b" + re.escape(brand) + r"\b", re.I)
    for t in texts:
        t = t.replace("®", "").replace("©", "").replace("™", "")
        if pattern.search(t):
            return t
    return None


def pending_products(searches, products):
    stored = {p["id"] for p in products}
    best = {}
    for s in searches:
        low = (s["brand"] or "").lower()
        if "kids" in low or low.endswith("boots") or low.endswith("shoes"):
            continue
        key = (s["ingest_ord"], s["brand"], s["product_name"], s["category"], s["search_query"])
        cur = best.get(s["product_id"])
        if cur is None or key < cur[0]:
            best[s["product_id"]] = (key, s)
    return [s for pid, (_, s) in best.items() if pid not in stored]


def product_records(searches, products, rows, texts_of):
    labels = outcomes(rows)
    picked = pick(rows, "product")
    out = []
    for s in pending_products(searches, products):
        r = picked.get(f"https://api.zappos.com/Product/{s['product_id']}")
        if r is None or labels[(r["run_id"], r["seq"])][5] != "ok":
            continue
        items = get(decode(r["body"]), "product")
        if not isinstance(items, list) or not items:
            continue
        p = items[0]
        html, brand = text(get(p, "description")), text(get(p, "brandName"))
        out.append((s["product_id"], brand, text(get(p, "productName")),
                    text(get(p, "defaultProductUrl")),
                    None if html is None else brand_fragment(texts_of(html), html, brand)))
    return out


MEDIA_HOSTS = ("imgur.com", "redd.it", "reddituploads.com")


def is_media_link(url):
    host = authority(url)
    return host is not None and host.endswith(MEDIA_HOSTS)


def ingest_searches(rows, stored):
    pages = {(r[0], r[1]) for r in search_pages(rows)}
    seen = {tuple(s["ingest_ord"]) for s in stored}
    out = []
    for run, seq, pos, brand, pid, name, cat, term in search_results(rows):
        if (run, seq) not in pages or cat not in ("Shoes", "Boots"):
            continue
        if None in (brand, pid, name, cat, term) or (run, seq, pos) in seen:
            continue
        out.append((brand, pid, name, cat, term, run, seq, pos))
    return out


def assign_media_ids(rows, medias):
    seen = {tuple(m["ingest_ord"]) for m in medias}
    start = max((m["id"] for m in medias), default=0)
    fresh = sorted((r[0], r[1], r[2], r[3], r[17]) for r in listing_submissions(rows)
                   if is_media_link(r[17]) and (0, r[0], r[1], r[2]) not in seen)
    return [(start + i + 1, run, seq, pos, sid, url, True, None)
            for i, (run, seq, pos, sid, url) in enumerate(fresh)]


def outcome_counts(rows):
    labels = outcomes(rows)
    fetched = {}
    for r in rows:
        key = (r["run_id"], r["seq"])
        fetched[key] = min(fetched.get(key, r["fetched_at"]), r["fetched_at"])
    groups = {}
    for key, (_, _, kind, _, _, label) in labels.items():
        n, lo, hi = groups.get((kind, label), (0, None, None))
        at = fetched[key]
        groups[(kind, label)] = (n + 1, at if lo is None else min(lo, at), at if hi is None else max(hi, at))
    return [(k[0], k[1], n, lo, hi) for k, (n, lo, hi) in groups.items()]


def rollups(submissions, medias, albums, images):
    """{submission id: (albums, album views, images, caption text)} from the stored rows."""
    captions, stats, own_albums, posts = {}, {}, {}, {}
    for i in sorted(images, key=lambda r: (r["ingest_ord"], r["id"])):
        stats.setdefault(i["media_id"], []).append(i)
        if i["description"] is not None:
            captions.setdefault(i["media_id"], []).append(i["description"])
    for a in albums:
        own_albums.setdefault(a["media_id"], []).append(a)
        caption = "\n".join(captions.get(a["media_id"], []))
        if caption:
            body = f"{a['title'] or ''}\n{a['description'] or ''}".strip("\n")
            posts.setdefault(a["media_id"], []).append((body + "\n" if body else "") + caption.strip("\n"))
    out = {s["id"]: [None, None, None, []] for s in submissions}
    add = lambda a, b: b if a is None else a if b is None else a + b
    for m in sorted(medias, key=lambda r: r["id"]):
        if m["submission_id"] not in out:
            continue
        row, found = out[m["submission_id"]], stats.get(m["id"])
        for album in own_albums.get(m["id"], [None]):
            for post in sorted(posts.get(m["id"], [])) or [None]:
                row[0] = add(row[0], int(any(i["album_id"] is not None for i in found)) if found else None)
                row[1] = add(row[1], album["views"] if album else None)
                row[2] = add(row[2], len(found) if found else None)
                if post is not None:
                    row[3].append(post)
    return {k: (a, v, n, "\n\n".join(p).strip("\n") if p else None) for k, (a, v, n, p) in out.items()}
