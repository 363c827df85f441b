"""Main text of web pages, by comparing neighbouring pages of a site and by markup.

Pages are ordered by URL path within their host, and each is aligned with the
nearest ones before and after it, line by line (longest common subsequence). A
line that most of them share belongs to the site, not to the page. A neighbour
that shares nearly all of a page's text is a copy of it and has no say.

Elements that never hold an article, such as menus, adverts, forms and comments,
are set apart by their names. If the rest of a page has an `article` or `main`
element, the one with most of the unshared text is taken whole, for a paragraph
that two articles have in common is part of both. On other pages the shared lines
are deleted.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.plans.sequences import running_totals
from kiltie.session import saved, ship_package

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements set apart, and the words in class, id or role that say the same.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "iframe", "svg", "dialog", "menu", "object"}
# Never the article, however much text they hold.
NEVER = set("nav navbar navigation breadcrumb breadcrumbs ad ads advert adverts advertisement advertising sponsor sponsored cookie "
            "cookies consent comment comments reply replies respond".split())
ASIDE_NAMES = NEVER | set("promo promotion banner notice popup modal newsletter subscribe sidebar menu footer share sharing social "
                          "related complementary contentinfo".split())
# Beside such a word a name tells of the page's layout, as in `no-sidebar`.
LAYOUT = set("no not has with without hide hidden show is".split())
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
             "hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Which open elements a tag ends, and the elements beyond which it ends none.
SPECIAL = BLOCKS | ASIDE | {"td", "th", "caption"}
SCOPE = {"table", "td", "th", "caption", "object", "html"}
PARAGRAPH = ({"p"}, SCOPE | {"button"})
STARTS = {name: [PARAGRAPH] for name in (
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section summary table ul").split()} | {
    "li": [({"li"}, SPECIAL - {"address", "div", "p"}), PARAGRAPH],
    "dt": [({"dt", "dd"}, SPECIAL - {"address", "div", "p"}), PARAGRAPH],
    "dd": [({"dt", "dd"}, SPECIAL - {"address", "div", "p"}), PARAGRAPH],
    "td": [({"td", "th"}, {"table", "tr"})], "th": [({"td", "th"}, {"table", "tr"})], "tr": [({"tr"}, {"table"})]} | {
    name: [({"thead", "tbody", "tfoot"}, {"table"})] for name in ("thead", "tbody", "tfoot")}
ENDS = {name: {"table"} for name in ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption")} | {
    "li": SCOPE | {"ul", "ol"}, "p": PARAGRAPH[1], "body": set(), "html": set()}


class OpenElements:
    """Names of the elements open at a place in a page, also where HTML lets end tags be left out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.count: Counter[str] = Counter()

    def start(self, name: str) -> None:
        self.names.append(name)
        self.count[name] += 1

    def end(self, closing: bool, name: str) -> None:
        """End what a tag ends: by its name if it is an end tag, else by what can't hold it."""
        rules = [({name}, ENDS.get(name, SCOPE if name in SPECIAL else SPECIAL))] if closing else STARTS.get(name, ())
        for ended, beyond in rules:
            if not any(self.count[n] for n in ended):
                continue
            for k in range(len(self.names) - 1, -1, -1):
                if self.names[k] in ended:
                    self.count.subtract(self.names[k:])
                    del self.names[k:]
                    break
                if self.names[k] in beyond:
                    break


class Block(NamedTuple):
    """A block of text, the marked elements around it, and the elements set apart around it, outermost first."""

    text: str
    marks: int
    apart: tuple[int, ...]


MAIN, ARTICLE = 1, 2


def _set_apart(name: str, attributes: str, outside: bool) -> str | None:
    """What sets an element apart, if anything."""
    if name in ASIDE or name == "header" and outside:
        return name
    for found in NAMES.findall(attributes) if attributes else ():
        for label in "".join(found).lower().split():
            parts = re.split("[_-]+", label)
            if not LAYOUT.intersection(parts) and (own := ASIDE_NAMES.intersection(parts)):
                return min(own, key=lambda n: (n not in NEVER, n))
    return None


def page_blocks(page: str | None) -> tuple[list[Block], list[str]]:
    """The text blocks of a page, and what set apart each of its elements set apart.

    Such an element ends at its end tag, or where HTML implies its end: at a tag
    that it can't hold, or at the end of an element around it.
    """
    page = HIDDEN.sub(" ", page or "")
    blocks: list[Block] = []
    reasons: list[str] = []
    apart: list[tuple[int, int]] = []
    part: list[str] = []
    inside, at = OpenElements(), 0

    def flush() -> None:
        text = " ".join("".join(part).split())
        part.clear()
        if text:
            marks = MAIN * (inside.count["main"] > 0) + ARTICLE * (inside.count["article"] > 0)
            blocks.append(Block(text, marks, tuple(number for _, number in apart)))
    for tag in TAG.finditer(page):
        part.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        closing, name = bool(tag[1]), (tag[2] or "").lower()
        if name in BLOCKS or name in ASIDE:
            flush()
        inside.end(closing, name)
        while apart and len(inside.names) <= apart[-1][0]:
            flush()
            apart.pop()
        if closing or not name:
            continue
        holds = name not in VOID and not tag[3].endswith("/")
        if holds and name not in ("body", "html", "main"):
            reason = _set_apart(name, tag[3], not (inside.count["article"] or inside.count["main"]))
            if reason:
                flush()
                apart.append((len(inside.names), len(reasons)))
                reasons.append(reason)
        if holds:
            inside.start(name)
        if name in ("br", "td", "th"):
            part.append(" ")
    part.append(html.unescape(page[at:]))
    flush()
    return blocks, reasons


def own_blocks(blocks: list[Block], reasons: list[str]) -> list[bool]:
    """Whether each block lies outside the elements set apart.

    If no marked article is left, an element that holds one, or most of the text,
    was no aside after all; what it sets apart inside still is.
    """
    dropped = set(range(len(reasons)))
    while True:
        kept = [dropped.isdisjoint(b.apart) for b in blocks]
        if any(k and b.marks for k, b in zip(kept, blocks)):
            return kept
        held: Counter[int] = Counter()
        marked = set()
        for block in blocks:
            around = dropped.intersection(block.apart)
            if len(around) == 1 and reasons[own := around.pop()] not in NEVER:
                held[own] += len(block.text)
                if block.marks:
                    marked.add(own)
        total = sum(held.values()) + sum(len(b.text) for k, b in zip(kept, blocks) if k)
        best = max(held, key=lambda n: (n in marked, held[n]), default=None)
        if best is None or best not in marked and 2 * held[best] <= total:
            return kept
        dropped.remove(best)


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in `own` of a longest common subsequence of both lists."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends, chain = [], []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            length = bisect_left(ends, j)
            link = (i, chain[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chain.append(link)
            else:
                ends[length], chain[length] = j, link
    found, link = set(), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


#: Pages compared with each one, on either side.
REACH = 2
#: Consecutive pages of a host that one task compares at a time.
RUN = 64
#: A page of which a neighbour leaves less than this share of its text unshared is that neighbour's copy.
COPY = 0.1


def shared_by_site(pages: list[tuple[list[int], list[int]]], own: int) -> list[int]:
    """Positions of the lines that a page shares with at least half of its neighbours that aren't copies of it.

    `pages` are neighbours in order: hashes of their lines, and the lengths of those
    that may be text of the page, 0 for others. With one neighbour, that one decides.
    """
    lines, sizes = pages[own]
    votes: Counter[int] = Counter()
    voters = 0
    for k in range(max(0, own - REACH), min(len(pages), own + REACH + 1)):
        shared = shared_lines(lines, pages[k][0]) if k != own else set()
        left = sum(size for i, size in enumerate(sizes) if i not in shared)
        if k != own and left > COPY * sum(sizes):
            voters += 1
            votes.update(shared)
    return sorted(line for line, n in votes.items() if 2 * n >= voters)


def chosen_lines(lines: list[str], marks: list[int], shared: set[int]) -> list[str]:
    """The page's own lines: those of its article or main element, or else those that the site doesn't share."""
    def text(mark: int) -> tuple[int, int]:
        sizes = [(len(line), k not in shared) for k, line in enumerate(lines) if marks[k] & mark]
        return sum(n for n, new in sizes if new), sum(n for n, _ in sizes)
    article, main = text(ARTICLE), text(MAIN)
    if article[1] and 2 * article[0] >= main[0]:
        return [line for line, mark in zip(lines, marks) if mark & ARTICLE]
    if main[1]:
        return [line for line, mark in zip(lines, marks) if mark & MAIN]
    return [line for k, line in enumerate(lines) if k not in shared]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's lines as hashes, and the lengths of those outside elements set apart."""
    for batch in batches:
        lines, sizes = [], []
        for page in batch.column("html"):
            blocks, reasons = page_blocks(page.as_py())
            lines.append([int.from_bytes(hashlib.blake2b(b.text.encode(), digest_size=8).digest(), "little", signed=True)
                          for b in blocks])
            sizes.append([len(b.text) * k for b, k in zip(blocks, own_blocks(blocks, reasons))])
        yield pa.record_batch([*batch.columns[:3], pa.array(lines, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))],
                              names=["page_id", "host", "path", "lines", "sizes"])


def _compared(key: tuple, pages: pa.Table) -> pa.Table:
    """The shared lines of each page in a run of a host's pages, which comes with REACH more on either side."""
    pages = pages.sort_by("rank")
    rows = list(zip(pages.column("lines").to_pylist(), pages.column("sizes").to_pylist()))
    ids, shared, site = [], [], []
    for k, (page, rank) in enumerate(zip(pages.column("page_id").to_pylist(), pages.column("rank").to_pylist())):
        if (rank - 1) // RUN == key[1].as_py():
            found = set(shared_by_site(rows, k))
            kept = [i in found for i, size in enumerate(rows[k][1]) if size]
            ids.append(page)
            shared.append([i for i, own in enumerate(kept) if own])
            site.append(len(found))
    return pa.table({"page_id": pa.array(ids, pa.int64()), "shared": pa.array(shared, pa.list_(pa.int32())),
                     "n_shared": pa.array(site, pa.int64())})


def _own_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, marks = [], []
        for page in batch.column("html"):
            blocks, reasons = page_blocks(page.as_py())
            own = [b for b, k in zip(blocks, own_blocks(blocks, reasons)) if k]
            lines.append([b.text for b in own])
            marks.append([b.marks for b in own])
        yield pa.record_batch([*batch.columns[:2], pa.array(lines, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int8()))],
                              names=["page_id", "url", "lines", "marks"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(chosen_lines(row["lines"], row["marks"], set(row["shared"])))
                 for row in batch.select(["lines", "marks", "shared"]).to_pylist()]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array([len(t) for t in texts], pa.int64()), "n_shared": batch.column("n_shared")})


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page, and n_shared: its lines that the site's neighbouring pages share.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined in page order by an empty line. A page without text, or
    with NULL html, has an empty one. A page alone on its host shares no lines.
    Pages with a NULL url count as one host. `page_id` must be unique and not NULL.
    """
    ship_package(pages.sparkSession)
    place = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    outlines = saved(pages.select(
        "page_id", F.lower(F.regexp_extract(place, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(place, r"^[^/?#]*(.*)$", 1).alias("path"), "html").mapInArrow(
        _outlines, "page_id long, host string, path string, lines array<long>, sizes array<int>"), "outlines")
    near = [F.floor((F.col("rank") - 1 + d) / RUN) for d in (-REACH, 0, REACH)]
    runs = running_totals(outlines, "host", ["path", "page_id"], []).withColumn("run", F.explode(F.array_distinct(F.array(*near))))
    shared = runs.select("host", "run", "rank", "page_id", "lines", "sizes").groupBy("host", "run").applyInArrow(
        _compared, "page_id long, shared array<int>, n_shared long")
    read = pages.select("page_id", "url", "html").mapInArrow(
        _own_lines, "page_id long, url string, lines array<string>, marks array<tinyint>")
    return read.join(shared, "page_id").mapInArrow(_chosen, "page_id long, url string, text string, n_chars long, n_shared long")
