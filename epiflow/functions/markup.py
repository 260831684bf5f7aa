"""Parsers for landed payloads that Spark's built-in functions cannot read faithfully.

* RSS 2.0 feeds: strict XML (a truncated or Atom body is "not a feed"), entities
  decoded, CDATA kept verbatim.
* Report pages: real-world HTML with unclosed tags, where an unclosed <p> stays
  open until its parent closes, and script, style and comments carry no text.
* CSV snapshot files: quoted fields with commas, line breaks and doubled quotes.

Each parser is a pure function of one payload and returns plain Python values; the
``*_udf`` wrappers run them over Arrow batches on the executors, a part at a time. All the surrounding
work (filters, explode, positions, joins, aggregation) stays in Spark.
"""

import csv
import io
import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..vocabulary import PAGE_SOURCE, SUMMARY_CHARS

PART_CHARS = 1 << 20  # of payloads parsed before their results are handed on


def _parser_udf(parse, kind):
    """Column function that applies ``parse`` to every payload. Results are handed on in parts, so a worker never holds
    those of a whole batch, which can have thousands of large payloads."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_kind = to_arrow_type(kind)
        for bodies in batches:
            found, size = [], 0
            for body in bodies:
                body = body.as_py()
                found.append(parse(body))
                size += len(body or "")
                if size >= PART_CHARS:
                    yield pa.array(found, arrow_kind)
                    found, size = [], 0
            if found:
                yield pa.array(found, arrow_kind)

    return F.arrow_udf(run, kind)


# ---------------------------------------------------------------------------- RSS

RSS_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("pub_date", T.StringType()),
])
RSS_ITEMS = T.ArrayType(RSS_ITEM)


def rss_items(body):
    """Items of a well-formed RSS 2.0 document in document order, or None when ``body``
    is not one. Each item maps title, description, link and pubDate to its element
    text ('' when absent) and records whether a title element exists."""
    if body is None:
        return None
    try:
        root = ElementTree.fromstring(body.encode("utf-8"), ElementTree.XMLParser(encoding="utf-8"))
    except (ElementTree.ParseError, ValueError):
        return None
    if root.tag != "rss":
        return None
    channel = root.find("channel")
    if channel is None:
        return None
    items = []
    for item in channel.findall("item"):
        def text(tag):
            el = item.find(tag)
            return None if el is None else "".join(el.itertext())
        title = text("title")
        items.append({
            "title": title or "",
            "has_title": title is not None,
            "description": text("description") or "",
            "link": text("link") or "",
            "pub_date": text("pubDate") or "",
        })
    return items


rss_items_udf = _parser_udf(rss_items, RSS_ITEMS)


# ----------------------------------------------------------------------- HTML page

REPORT_PAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("andes", T.BooleanType()),
    T.StructField("date", T.StringType()),
])

# Elements that never hold content, so their start tag does not open a scope.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
         "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image",
         "isindex", "menuitem", "nextid", "spacer"}
_NO_TEXT = {"script", "style"}


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag, self.attrs, self.children = tag, attrs, []

    def walk(self):
        """This element and those below it, in document order, however deep they lie."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, _Node))

    def text(self):
        """Every text node below, each stripped, joined with nothing."""
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    parts.append(s)
            elif node.tag not in _NO_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    """Tolerant tree builder: an end tag closes the innermost open element of that
    name and everything opened inside it; an end tag with no open element is ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _page_parts(body):
    """(title, date, all text pieces of the page in order, range of pieces of every p element). Paragraphs may lie
    in each other, so their texts are only put together where they are needed."""
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    title, date, pieces, paragraphs = None, None, [], []
    stack = [builder.root]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            if piece := node.strip():
                pieces.append(piece)
        elif isinstance(node, list):  # the end of a paragraph
            node.append(len(pieces))
        else:
            if node.tag == "h1" and title is None:
                title = node.text()
            elif node.tag == "p":
                paragraphs.append([len(pieces)])
                stack.append(paragraphs[-1])
            elif node.tag == "span" and date is None and "date" in (node.attrs.get("class") or "").lower():
                date = node.text()
            if node.tag not in _NO_TEXT:
                stack.extend(reversed(node.children))
    return title, date, pieces, paragraphs


def report_page(body):
    """(first h1 text or None, texts of all p elements joined by one space, text of the
    first span whose class contains 'date' in any case or None)."""
    if body is None:
        return None
    title, date, pieces, paragraphs = _page_parts(body)
    return {"title": title, "paragraphs": " ".join("".join(pieces[a:b]) for a, b in paragraphs), "date": date}


def page_summary(body, chars):
    """As ``report_page``, with only the first ``chars`` characters of the paragraphs and whether they mention the Andes.

    The work grows with the page even where thousands of paragraphs are never closed and each holds all that follow."""
    if body is None:
        return {}
    title, date, pieces, paragraphs = _page_parts(body)
    head, room = [], chars
    for start, end in paragraphs:
        if room <= 0:
            break
        for piece in [" "] * bool(head) + pieces[start:min(end, start + room)]:
            head.append(piece)
            room -= len(piece)
        head = head or [""]
    andes, read_to = False, 0
    for start, end in paragraphs:
        if start >= read_to:  # not inside one that was read
            andes = andes or "andes" in "".join(pieces[start:end]).lower()
            read_to = end
    return {"title": title, "summary": "".join(head)[:chars], "andes": andes, "date": date}


report_page_udf = _parser_udf(lambda body: page_summary(body, SUMMARY_CHARS[PAGE_SOURCE]), REPORT_PAGE)


# --------------------------------------------------------------------------- CSV

CSV_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("row_pos", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def csv_records(content):
    """(status, header, iterator of data records) of one CSV file's bytes.

    status is 'empty' for zero bytes, 'invalid_utf8' when the bytes are not UTF-8, else
    'loaded'. A leading byte-order mark is ignored and blank lines are skipped."""
    if content is None or len(content) == 0:
        return "empty", None, iter(())
    try:
        text = bytes(content).decode("utf-8-sig")
    except UnicodeDecodeError:
        return "invalid_utf8", None, iter(())
    csv.field_size_limit(sys.maxsize)
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    return "loaded", next(records, []), records


def _csv_frame(rows):
    frame = pd.DataFrame(rows, columns=[f.name for f in CSV_ROWS])
    frame["row_pos"] = frame["row_pos"].astype("Int64")
    return frame


def csv_file_rows(batches, rows=5000, chars=8 << 20):
    """mapInPandas body: one output row per data record, plus one row with a null
    row_pos for every file that has no data record (skipped or header-only).

    Records are handed on whenever ``rows`` of them or ``chars`` characters are read, so a large file is
    never held as rows."""
    held, size = [], 0
    for pdf in batches:
        for name, content in zip(pdf["file_name"], pdf["content"]):
            status, header, records = csv_records(content)
            pos = -1
            for pos, record in enumerate(records):
                held.append((name, status, header, pos, record))
                size += sum(map(len, record))
                if len(held) >= rows or size >= chars:
                    yield _csv_frame(held)
                    held, size = [], 0
            if pos < 0:
                held.append((name, status, header, None, None))
    if held:
        yield _csv_frame(held)
