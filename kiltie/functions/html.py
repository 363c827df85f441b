"""Lenient HTML reading for post bodies and product descriptions.

These are the per-row helpers behind the Arrow-batched UDFs of the package.
They use the standard library's `html.parser` and keep a stack of open
elements, so void elements, unclosed tags and stray end tags never fail a row.
"""

from __future__ import annotations

import html
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
])


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children: list = []

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", [])
        self.stack = [self.root]
        self.in_order: list[Element] = []

    def handle_starttag(self, tag, attrs):
        node = Element(tag, attrs)
        self.stack[-1].children.append(node)
        self.in_order.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, attrs)
        self.stack[-1].children.append(node)
        self.in_order.append(node)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(markup: str) -> list[Element]:
    """Every element of `markup` in document order (the tree hangs off each element)."""
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.in_order


def anchors(escaped_body: str | None) -> list[tuple[int, str, str]]:
    """(position, href, text) for each anchor with an href in an entity-escaped body.

    The body is unescaped once and then parsed, and the parser decodes entities
    again, as the stored bodies are escaped HTML. Positions count every anchor in
    document order, including those without an href, which are left out.
    """
    if not escaped_body:
        return []
    found = []
    position = 0
    for element in parse(html.unescape(escaped_body)):
        if element.tag != "a":
            continue
        href = element.attrs.get("href")
        if href is not None:
            found.append((position, href, element.text()))
        position += 1
    return found


class _TextRuns(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.runs: list[list[str]] = [[]]

    def handle_starttag(self, tag, attrs):
        self.runs.append([])

    def handle_endtag(self, tag):
        self.runs.append([])

    def handle_data(self, data):
        self.runs[-1].append(data)


def text_runs(escaped_body: str | None) -> list[str]:
    """The texts between the tags of an entity-escaped body, in document order."""
    if not escaped_body:
        return []
    reader = _TextRuns()
    reader.feed(html.unescape(escaped_body))
    reader.close()
    return ["".join(run) for run in reader.runs if run]


def list_item_texts(description: str | None) -> list[str]:
    """Texts of the direct children of every <li>, in document order.

    A child is a text node or an element without an href attribute (linked
    children are skipped); an element's text is all of its descendant text.
    """
    if not description:
        return []
    texts = []
    for element in parse(description):
        if element.tag != "li":
            continue
        for child in element.children:
            if isinstance(child, str):
                texts.append(child)
            elif "href" not in child.attrs:
                texts.append(child.text())
    return texts
