"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the tags that HTML lets authors leave out, visibility rules
decide which elements show, and a renderer writes blocks on lines of their own, lists
with markers and tables with aligned columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from calibra.llm import words as w
from calibra.sources.tables import load

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements whose content is never shown.
HIDDEN = frozenset(
    "head script style title noscript iframe template object svg math canvas audio video datalist "
    "noembed noframes".split()
)
#: Elements that can stand in a head; any other, and text, begins the body.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements that stand on lines of their own; those in SPACED have an empty line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header "
    "hgroup hr legend li main nav search section summary tr caption menu center option".split()
)
#: An opening tag ends open elements of these names, up to the nearest element that contains them.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "td", "th"))
_PARTS = frozenset("thead tbody tfoot tr td th caption colgroup".split())
ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (_CELLS, frozenset(("table", "tr"))),
    "th": (_CELLS, frozenset(("table", "tr"))),
    "tr": (_ROWS, frozenset(("table",))),
    "thead": (_PARTS, frozenset(("table",))),
    "tbody": (_PARTS, frozenset(("table",))),
    "tfoot": (_PARTS, frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "body": (frozenset(("head",)), frozenset(("html",))),
}
#: Openings that end a paragraph, and the elements a paragraph search does not leave.
_ENDS_P = BLOCKS - {"html", "body", "li", "dd", "dt", "tr", "caption", "option"}
_SCOPE = frozenset("html table td th caption button object".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)"
    # quotes count only where a value begins
    r"(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+)>|<[!?/][^>]*>",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Lists and tables nested deeper than this are shown as plain blocks.
MAX_LAYOUT_DEPTH = 100
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    name: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)

    def attribute(self, name: str) -> str | None:
        for m in _ATTRIBUTE.finditer(self.attributes):
            if m[1].lower() == name:
                return html.unescape(m[2] or m[3] or m[4] or "")
        return None

    def visible(self) -> bool:
        if self.name in HIDDEN:
            return False
        if not self.attributes:
            return True
        return (
            self.attribute("hidden") is None
            and not _UNSEEN.search(self.attribute("style") or "")
            and not (self.name == "input" and (self.attribute("type") or "").lower() == "hidden")
        )


def parse(page: str) -> Element:
    """The element tree of a page, with left-out end tags supplied."""
    root = Element("html")
    stack, place = [root], 0
    opened: Counter[str] = Counter()  # saves searches through deep stacks

    def cut(depth: int) -> None:
        opened.subtract(e.name for e in stack[depth:])
        del stack[depth:]

    def close(names: frozenset[str], within: frozenset[str]) -> None:
        if not any(opened[name] for name in names):
            return None
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                cut(depth)
                return close(names, within)
            if stack[depth].name in within:
                return None
        return None

    def add_text(text: str) -> None:
        if text:
            if stack[-1].name == "head" and text.strip(" \t\n\r\f"):
                cut(len(stack) - 1)
            stack[-1].children.append(html.unescape(text))

    while m := _TOKEN.search(page, place):
        add_text(page[place : m.start()])
        place = m.end()
        name = (m["name"] or "").lower()
        if not name or name == "html":
            continue
        if m["close"]:
            for depth in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[depth].name == name:
                    cut(depth)
                    break
                if stack[depth].name in ("td", "th", "table") and name not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            cut(len(stack) - 1)
        if name in ENDS:
            close(*ENDS[name])
        if name in _ENDS_P:
            close(frozenset(("p",)), _SCOPE)
        element = Element(name, m["rest"])
        stack[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, place)
            if name == "textarea":
                element.children.append(html.unescape(page[place : end.start() if end else len(page)]))
            place = end.end() if end else len(page)
        elif name not in VOID and not (name in ("svg", "math") and m["rest"].endswith("/")):
            stack.append(element)
            opened[name] += 1
    add_text(page[place:])
    return root


class _Lines:
    """Text under way: words join with single spaces, blocks begin new lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.current: list[str] = []
        self.space = False

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *others = text.replace("\r\n", "\n").split("\n")
            self.current.append(first)
            for line in others:
                self.lines.append("".join(self.current))
                self.current = [line]
            return
        parts = _SPACE.sub(" ", text)
        if self.current and (self.space or parts[:1] == " ") and parts.strip(" "):
            self.current.append(" ")
        self.space = parts[-1:] == " " or (self.space and not parts.strip(" "))
        self.current.append(parts.strip(" "))

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.current).rstrip(" ")
        if line or always:
            self.lines.append(line)
        self.current, self.space = [], False

    def gap(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        while self.lines and not self.lines[0]:
            self.lines.pop(0)
        return self.lines


def _span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell covers, within the limits of HTML."""
    value = (cell.attribute(name) or "").strip()
    return min(int(value[:6]), most) if value.isascii() and value.isdecimal() else 1


def _table(table: Element, depth: int) -> list[str]:
    """Rows of a table as lines, with the columns aligned by padding."""
    before: list[str] = []
    rows: list[dict[int, list[str]]] = []  # the cells that begin in each column
    taken: dict[int, int] = {}  # the last row that a cell from above covers in a column
    column = 0
    todo = list(reversed(table.children))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            before += [_SPACE.sub(" ", part).strip(" ")] if part.strip() else []
        elif not part.visible():
            continue
        elif part.name in ("thead", "tbody", "tfoot"):
            todo += reversed(part.children)
        elif part.name == "tr":
            rows.append({})
            column = 0
            todo += reversed(part.children)
        elif part.name in _CELLS:
            if not rows:
                rows.append({})
            while taken.get(column, -1) >= len(rows) - 1:
                column += 1
            rows[-1][column] = _render(part, depth)
            width, height = max(1, _span(part, "colspan", 1000)), _span(part, "rowspan", 65534) or 65534
            if height > 1:
                taken |= dict.fromkeys(range(column, column + width), len(rows) + height - 2)
            column += width
        else:
            before += _render(part, depth)
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in row.items():
            widths[i] = max([widths.get(i, 0), *map(len, cell)])
    columns = sorted(widths)
    lines = before
    for row in rows:
        shown = columns[: bisect_right(columns, max(row, default=-1))]
        for k in range(max(map(len, row.values()), default=0)):
            cells = ((row[i][k] if i in row and k < len(row[i]) else "").ljust(widths[i]) for i in shown)
            lines.append("  ".join(cells).rstrip(" "))
    return lines


def _render(root: Element, depth: int = 0) -> list[str]:
    """The visible lines below an element that stands in ``depth`` lists and tables.

    An explicit stack bears any depth of nesting.
    """
    out = _Lines()
    todo: list[tuple[Element | str | None, Element, bool]] = [(c, root, False) for c in reversed(root.children)]
    while todo:
        node, parent, pre = todo.pop()
        if node is None:  # the end of a block
            out.gap() if parent.name in SPACED and not pre else out.end_line()
            continue
        if isinstance(node, str):
            out.write(node, keep=pre)
            continue
        if not node.visible():
            continue
        if node.name == "br":
            out.end_line(always=True)
        elif node.name == "img":
            out.write(node.attribute("alt") or "")
        elif node.name in ("table", "ul", "ol", "menu") and depth < MAX_LAYOUT_DEPTH:
            inner = (_table if node.name == "table" else _list)(node, depth + 1)
            nested = parent.name in ("li", "td", "th")
            out.end_line() if nested else out.gap()
            out.lines += inner
            if not nested:
                out.gap()
        elif node.name in BLOCKS or node.name in _CELLS:
            out.gap() if node.name in SPACED else out.end_line()
            todo.append((None, node, False))
            todo += [(c, node, pre or node.name == "pre") for c in reversed(node.children)]
        else:
            todo += [(c, node, pre) for c in reversed(node.children)]
    return out.finish()


def _list(element: Element, depth: int) -> list[str]:
    """Items with a marker, their further lines indented below the text."""
    lines: list[str] = []
    number = int(start) if (start := element.attribute("start") or "1").isdecimal() and len(start) < 10 else 1
    for child in element.children:
        if isinstance(child, str):
            lines += [_SPACE.sub(" ", child).strip(" ")] if child.strip() else []
        elif child.visible():
            marker = "" if child.name != "li" else f"{number}. " if element.name == "ol" else "- "
            number += child.name == "li"
            inner = _render(child if child.name == "li" else Element("div", "", [child]), depth)
            lines += [(" " * len(marker) if i else marker) + line for i, line in enumerate(inner)]
    return lines


def render(page: str | None) -> str:
    """Text that a reader of the page sees; empty for NULL and for pages without any."""
    return "\n".join(_render(parse(page or "")))


def extract_text(pages: DataFrame, source: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in the column ``result``.

    Rows stay as they are, repeated ones included; an input column named ``result`` is
    replaced. NULL and empty pages give an empty text. Broken markup is read as browsers
    do: unclosed elements end with their container, stray end tags are ignored.
    """
    measure = lambda column: {result: pa.array(map(render, column.to_pylist()), pa.string())}
    return w.add_measures(pages, source, f"{result} string", measure)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).drop("html")
