"""Visible text of web pages, laid out as a reader sees it.

A small tree builder adds the end tags that authors leave out and drops what
a browser does not show. The renderer then writes the tree as plain text:
blocks start on lines of their own, headings and paragraphs stand apart,
lists get their markers, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from incidentlab.sources.tables import read_table

#: A comment, a declaration or a tag; quotes matter only where they begin the value of an attribute.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                     r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S)
_CLOSES_ITSELF = re.compile(r"(?:^|[\s\"'])/\Z")
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
_MAY_HIDE = re.compile(r"(?i)hidden|display")
_UNSEEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER = re.compile(r"\s*(\d{1,9})")
#: Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object"}
#: Elements that may stand in the head; anything else begins the body.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
UNSEEN = RAW - {"textarea"} | {"head", "select", "datalist", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks that an empty line sets apart, and blocks that only take lines of their own.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "header", "footer", "nav", "main", "aside",
                   "address", "form", "fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details",
                   "summary"}
#: A start tag ends open elements of these names, up to the nearest of the limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "colgroup", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
} | dict.fromkeys(("thead", "tbody", "tfoot", "colgroup", "caption"), (
    {"tr", "td", "th", "thead", "tbody", "tfoot", "colgroup", "caption"}, {"table"}))
#: Elements that give a table its rows.
TABLE_PARTS = {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}


class Element:
    """A tag with its attributes as written, and its children: texts and elements."""

    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: str = "") -> None:
        self.name, self.attributes, self.children = name, attributes, []

    def values(self) -> dict[str, str]:
        """Attributes by lower-case name; of repeated ones the first counts."""
        found = {}
        for name, *value in _ATTRIBUTE.findall(self.attributes):
            found.setdefault(name.lower(), unescape("".join(value)))
        return found

    def seen(self) -> bool:
        """Whether a browser shows the element."""
        if self.name in UNSEEN:
            return False
        if not _MAY_HIDE.search(self.attributes):
            return True
        values = self.values()
        return not ("hidden" in values or values.get("aria-hidden", "").strip().lower() == "true"
                    or _UNSEEN_STYLE.search(values.get("style", "")))


def parse(html: str) -> Element:
    """Tree of a page; end tags that are missing are implied, and stray ones ignored."""
    root = Element("html")
    path, place = [root], 0
    opened = Counter()  # elements in the path by name
    # Behind the last tag end only a comment can still be markup.
    last = html.find("<!--", html.rfind(">") + 1)
    last = len(html) if last >= 0 else html.rfind(">") + 1

    def enter(element: Element) -> None:
        path[-1].children.append(element)
        path.append(element)
        opened[element.name] += 1

    def leave(depth: int) -> None:
        opened.subtract(element.name for element in path[depth:])
        del path[depth:]

    def close(names: set[str], limits: set[str]) -> None:
        while any(opened[name] > 0 for name in names):
            depth = next(d for d in range(len(path) - 1, -1, -1) if path[d].name in names or path[d].name in limits)
            if path[depth].name in limits:
                return
            leave(depth)

    while found := _MARKUP.search(html, place, last):
        if found.start() > place:
            text = unescape(html[place:found.start()])
            if text.strip():
                close({"head"}, set())
            path[-1].children.append(text)
        place = found.end()
        name = (found[2] or "").lower()
        if name and not found[1] and name not in HEAD:
            close({"head"}, set())
        if not name or name in ("html", "body"):
            continue
        if found[1]:
            if opened[name] > 0:
                leave(next(d for d in range(len(path) - 1, 0, -1) if path[d].name == name))
            continue
        if name in IMPLIED:
            close(*IMPLIED[name])
        elif name in BLOCKS:
            close({"p"}, {"td", "th", "li", "table", "div"})
        if name in ("td", "th") and opened["table"] > 0 and next(
                e.name for e in reversed(path) if e.name in ("tr", "table")) == "table":
            enter(Element("tr"))
        element = Element(name, found[3])
        if name in VOID or name == "svg" and _CLOSES_ITSELF.search(found[3]):
            path[-1].children.append(element)
        elif name in RAW:
            path[-1].children.append(element)
            end = re.compile(rf"</{name}\s*>", re.I).search(html, place)
            if name == "textarea":
                element.children.append(unescape(html[place:end.start() if end else len(html)]))
            place = end.end() if end else len(html)
        else:
            enter(element)
    if html[place:].strip():
        close({"head"}, set())
    path[-1].children.append(unescape(html[place:]))
    return root


class _Page:
    """Lines written so far; ``gap`` is the number of line ends due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.marked = 0, False, False

    def write(self, text: str) -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.gap, self.space, self.marked = 0, False, False
        self.parts.append(text)

    def mark(self, marker: str) -> None:
        """List marker; the item's text follows on the same line, even if a block holds it."""
        self.write(marker)
        self.space = self.marked = True

    def flow(self, text: str) -> None:
        """Running text: white space between words counts as one space."""
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        self.space |= text[0].isspace()
        self.write(" ".join(words))
        self.space = text[-1].isspace()

    def part(self, gap: int) -> None:
        """Begin or end a block, or an inline element (gap 0)."""
        if gap and not self.marked:
            self.gap, self.space = max(self.gap, gap), False


def render(root: Element) -> str:
    """Plain text of a tree."""
    # Inner tables come first, so that a cell finds the lines of the tables in it.
    tables, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, Element) and node.seen():
            if node.name == "table":
                tables.append(node)
            todo.extend(reversed(node.children))
    laid: dict[Element, list[str]] = {}
    for table in reversed(tables):
        laid[table] = _table_lines(table, laid)
    return _render(root, laid)


def _render(root: Element, laid: dict[Element, list[str]]) -> str:
    """Plain text of a tree whose tables are laid out already."""
    page = _Page()
    # Elements wait on a stack rather than in nested calls, so depth has no limit.
    todo: list[tuple] = [("open", root, 0)]
    while todo:
        step, item, level = todo.pop()
        if step == "end":
            page.marked &= not item
            page.part(item)
        elif step == "mark":
            page.mark(item)
        elif isinstance(item, str):
            page.flow(item)
        elif item.name == "br":
            page.gap, page.space = page.gap + 1, False
        elif item.seen():
            gap = 0 if item.name not in BLOCKS else 2 if item.name in SPACED and not level else 1
            page.part(gap)
            if item.name == "table":
                for line in laid[item]:
                    page.part(1)
                    page.write(line)
            elif item.name == "pre":
                page.write("".join(_texts(item)).strip("\n"))
            else:
                inner = level + (item.name in ("ul", "ol"))
                todo.append(("end", gap, level))
                todo.extend(reversed(_steps(item, inner)))
                continue
            page.part(gap)
    return "".join(page.parts)


def _steps(item: Element, level: int) -> list[tuple]:
    """What to render for the children of an element; the items of a list get markers."""
    number = int((_NUMBER.match(item.values().get("start", "")) or (0, 1))[1])
    steps = []
    for child in item.children:
        if item.name in ("ul", "ol") and isinstance(child, Element) and child.name == "li":
            if not child.seen():
                continue
            indent = "  " * (level - 1)
            steps.append(("mark", indent + (f"{number}." if item.name == "ol" else "-"), level))
            number += 1
            steps += [("open", part, level) for part in child.children] + [("end", 1, level)]
        else:
            steps.append(("open", child, level))
    return steps


def _texts(item: Element):
    todo = [item]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            yield node
        elif node.name == "br":
            yield "\n"
        elif node.seen():
            todo.extend(reversed(node.children))


def _holds_parts(item: Element) -> bool:
    """Whether rows or cells of the table around an element lie inside it."""
    todo = [item]
    while todo:
        node = todo.pop()
        if node.name in TABLE_PARTS:
            return True
        if node.name != "table":
            todo.extend(child for child in node.children if isinstance(child, Element))
    return False


def _table_rows(table: Element) -> list[list[Element]]:
    """Cells of each row; a caption, and what stands between rows or cells, is a row of one cell."""
    rows: list[list[Element]] = []
    between = None
    todo: list = list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Element) and not node.seen():
            continue
        if isinstance(node, str) or not _holds_parts(node):
            if between is None:
                if isinstance(node, str) and not node.strip():
                    continue
                between = Element("div")
                rows.append([between])
            between.children.append(node)
            continue
        between = None
        if node.name == "caption":
            rows.append([node])
        elif node.name == "tr":
            cells, inner = [], list(reversed(node.children))
            loose = Element("div")
            while inner:
                part = inner.pop()
                if isinstance(part, Element) and not part.seen():
                    continue
                if isinstance(part, Element) and part.name in ("td", "th"):
                    cells.append(part)
                elif isinstance(part, Element) and _holds_parts(part):
                    inner.extend(reversed(part.children))
                else:
                    loose.children.append(part)
            rows += [[loose], cells]
        else:
            todo.extend(reversed(node.children))
    return rows


def _span(cell: Element, name: str, most: int) -> int:
    """Columns or rows that a cell covers, as browsers bound them."""
    number = _NUMBER.match(cell.values().get(name, "")) if name in cell.attributes.lower() else None
    return min(max(int(number[1]), 1), most) if number else 1


def _table_lines(table: Element, laid: dict[Element, list[str]]) -> list[str]:
    """Lines of a table with its cells side by side, each in the columns that it covers."""
    rows: list[list[tuple[int, int, list[str]]]] = []
    covered: dict[int, int] = {}  # rows for which a column still belongs to a cell further up
    for cells in _table_rows(table):
        row, column = [], 0
        for cell in cells:
            while covered.get(column, 0) > 0:
                column += 1
            wide, high = _span(cell, "colspan", 1000), _span(cell, "rowspan", 65534)
            row.append((column, wide, _render(cell, laid).split("\n")))
            covered |= {c: high for c in range(column, column + wide)} if high > 1 else {}
            column += wide
        if any(cell.name in ("td", "th") for cell in cells):
            covered = {c: n - 1 for c, n in covered.items() if n > 1}
        rows.append(row)
    widths: dict[int, int] = {}
    for row in rows:
        if len(row) > 1 or row and row[0][0]:
            for column, wide, text in row:
                if wide == 1:
                    widths[column] = max(widths.get(column, 0), *map(len, text))
    starts = [0, *accumulate(widths.get(c, 0) + 2 for c in range(max(widths, default=-1) + 1))]
    lines = []
    for row in rows:
        if any(any(text) for _, _, text in row):
            for parts in zip_longest(*(text for _, _, text in row), fillvalue=""):
                line = ""
                for (column, _, _), part in zip(row, parts):
                    if part:
                        # Two spaces stand between cells, even behind one that is wider than its columns.
                        start = starts[min(column, len(starts) - 1)]
                        line = line.ljust(max(start, len(line) + 2 if line else 0)) + part
                lines.append(line.rstrip())
    return lines


def visible_text(html: str | None) -> str | None:
    """Visible text of a page (null: null)."""
    return None if html is None else render(parse(html))


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    """Column function form of :func:`visible_text`."""
    return pa.array([visible_text(page.as_py()) for page in pages], pa.string())


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page: ``page_id, url, text``, a row per input row."""
    return read_table(spark, base_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
