"""Selector steps over raw HTML pages, as an Arrow-batched map over partitions.

Pages are not well-formed XML, so Spark's XML functions cannot read them.
Each partition's pages are parsed with the standard library's tolerant HTML
parser into a small element tree; selector steps pick elements, and each hit
becomes a row of plain text columns. All typing happens afterwards in Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, IntegerType, MapType, StringType, StructField,
                               StructType)

# Elements that never have children.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "texts")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.children, self.texts = [], []

    def text(self) -> str:
        parts, rest = [], [self]
        while rest:  # pages can nest deeper than Python calls
            item = rest.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                rest.extend(reversed(item.texts_and_children()))
        return " ".join(" ".join(parts).split())

    def texts_and_children(self):
        return self.texts


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, [(k, v or "") for k, v in attrs], self.cur)
        self.cur.children.append(node)
        self.cur.texts.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.texts.append(data)


def parse_html(html: str) -> _Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _matches(node: _Node, tag: str, attrs: dict | None) -> bool:
    if node.tag != tag:
        return False
    for k, v in (attrs or {}).items():
        have = node.attrs.get(k)
        if k == "class":
            if have is None or not set(v.split()) <= set(have.split()):
                return False
        elif have != v:
            return False
    return True


def _descendants(node: _Node, tag: str, attrs: dict | None):
    out = []
    stack = list(reversed(node.children))
    while stack:
        n = stack.pop()
        if _matches(n, tag, attrs):
            out.append(n)
        stack.extend(reversed(n.children))
    return out


def select(root: _Node, steps) -> list[_Node]:
    """Apply steps ``(tag, attrs, pick)``; ``pick`` is 'first', 'all' or an index."""
    current = [root]
    for tag, attrs, pick in steps:
        nxt, seen = [], set()
        for node in current:
            hits = _descendants(node, tag, attrs)
            if pick == "first":
                hits = hits[:1]
            elif isinstance(pick, int):
                hits = hits[pick:pick + 1]
            # an element inside nested lists is found from each of them, but is one hit
            nxt.extend(h for h in hits if id(h) not in seen)
            seen.update(map(id, hits))
        current = nxt
    return current


HIT_SCHEMA = StructType([
    StructField("page_id", StringType()), StructField("position", IntegerType()),
    StructField("tag", StringType()), StructField("text", StringType()),
    StructField("attrs", MapType(StringType(), StringType())),
    StructField("cells", ArrayType(StringType())),
    StructField("cell_links", ArrayType(StringType())),
])


def _hit_rows(page_id, html, steps):
    for i, node in enumerate(select(parse_html(html), steps)):
        cells = [c for c in node.children if c.tag == "td"]
        links = []
        for c in cells:
            a = _descendants(c, "a", None)
            links.append(a[0].text() if a else None)
        yield (page_id, i, node.tag, node.text(), dict(node.attrs),
               [c.text() for c in cells], links)


def extract_html_rows(pages: DataFrame, steps, id_col: str = "page_id", html_col: str = "html",
                      keep: list[str] = ()) -> DataFrame:
    """One row per selected element: position, text, attributes, cell texts and
    the first link text of each cell (NULL where a cell has no link), with the
    page's columns ``keep``."""
    steps, keep = [tuple(s) for s in steps], list(keep)
    schema = StructType(HIT_SCHEMA.fields + [pages.schema[c] for c in keep])

    def run(batches):
        for pdf in batches:
            rows = []
            for pid, html, *kept in zip(pdf[id_col].astype(str), pdf[html_col], *[pdf[c] for c in keep]):
                rows.extend((*hit, *kept) for hit in _hit_rows(pid, html, steps))
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return pages.select(id_col, html_col, *keep).mapInPandas(run, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
