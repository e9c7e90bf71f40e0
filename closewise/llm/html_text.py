"""Visible text of web pages, laid out as a text browser would show it.

One pass reads the tags of a page and keeps the open elements.  End tags that
HTML lets authors leave out are implied: a new list item closes the last one, a
block closes an open paragraph, the first thing that cannot stand in the head
closes the head, and so on.  Text of elements that are not
shown (scripts, styles, the head, ``hidden`` or ``display:none``) is dropped and all
other text is kept, menus and footers too.

Blocks stand on lines of their own, with an empty line around paragraphs,
headings, lists and tables; white space is collapsed except in ``pre``.  List
items get a dash or their number and are indented by depth.  Table cells are
padded so that columns align.  Any input gives some text: broken markup is
read as far as it goes, and a null or empty page gives an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<(?:!--|[!?]|(/?)([A-Za-z][^\s/>]*+))")
TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")
NOT_SHOWN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noembed noframes iframe xmp".split())
NOT_SHOWN = frozenset("head script style template noembed noframes iframe datalist object audio video canvas svg "
                      "title noscript".split())
# Blocks with an empty line around them, and blocks that only begin a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
LINED = frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header html legend "
                  "li main nav option section summary tr caption center menu search".split())
BLOCKS = SPACED | LINED

# A start tag closes these open elements, looking no further out than the limits.
IMPLIED_END = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"), "tr": ("td th tr caption colgroup", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "thead": ("td th tr thead tbody tfoot caption colgroup", "table"),
    "tbody": ("td th tr thead tbody tfoot caption colgroup", "table"),
    "tfoot": ("td th tr thead tbody tfoot caption colgroup", "table"),
}
IMPLIED_END = {tag: (frozenset(closed.split()), frozenset(limit.split())) for tag, (closed, limit) in IMPLIED_END.items()}
PARAGRAPH_LIMIT = frozenset("td th table li caption button object".split())
# All that a head can hold; any other element, and any text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript template noframes".split())


class Lines:
    """Text under construction: whole lines, and the one being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.space = False
        self.gap = False

    def write(self, text: str, keep_space: bool) -> None:
        if keep_space:
            self.begin_block()
            first, *rest = text.split("\n")
            self.parts.append(first)
            for line in rest:
                self.lines.append("".join(self.parts))
                self.parts = [line]
            return
        words = SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if not words:
            return
        self.begin_block()
        if self.space and self.parts and not self.parts[-1].endswith((" ", "\n")):
            self.parts.append(" ")
        self.space = words[-1] == " "
        self.parts.append(words[:-1] if self.space else words)

    def begin_block(self) -> None:
        """Leave the empty line that stands before this text, if one is due."""
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False

    def end_line(self, gap: bool = False) -> None:
        if self.parts:
            self.lines.append("".join(self.parts).rstrip())
            self.parts = []
        self.space = False
        self.gap |= gap

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


@dataclass
class Element:
    """An open element, with what must be undone when it ends."""

    tag: str
    hidden: bool
    pre: bool
    lines: Lines
    number: int = 0
    rows: list = field(default_factory=list)
    # of a cell: the columns and rows it takes; of a table: the last row in which each column is taken from above
    span: tuple[int, int] = (1, 1)
    taken: dict = field(default_factory=dict)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)}


def _span(text: str | None, most: int) -> int:
    """A colspan or rowspan; anything but a positive number counts as 1."""
    return min(int(text), most) if text and text.isascii() and text.isdigit() and int(text) else 1


def add_cell(table: Element, text: str, columns: int, rows: int) -> None:
    """Put a cell into the table's last row, right of what stands there or reaches into it from above."""
    row, last = table.rows[-1], len(table.rows) - 1
    while table.taken.get(len(row), -1) >= last:
        row.append("")
    if rows > 1:
        table.taken.update(dict.fromkeys(range(len(row), len(row) + columns), last + rows - 1))
    row += [text] + [""] * (columns - 1)


def align(rows: list[list[str]]) -> list[str]:
    """Lines of a table whose columns are padded to their widest line."""
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            # a cell of running text would push every other line apart
            widths[k] = max([widths[k], *[len(line) for line in cell if len(line) <= 40]])
    out = []
    for row in cells:
        for n in range(max(len(cell) for cell in row)):
            line = [(cell[n] if n < len(cell) else "").ljust(widths[k]) for k, cell in enumerate(row)]
            out.append("  ".join(line).rstrip())
    return out


class Page:
    """Renders one page; ``open`` are the elements around the current place."""

    def __init__(self):
        self.open = [Element("", False, False, Lines())]
        self.count: Counter = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end("head")
        if tag in BLOCKS:
            self.close_within(frozenset(["p"]), PARAGRAPH_LIMIT)
        if tag in IMPLIED_END:
            self.close_within(*IMPLIED_END[tag])
        around = self.open[-1]
        hidden = around.hidden or tag in NOT_SHOWN
        found = _attributes(attributes) if attributes and not hidden else {}
        hidden = hidden or "hidden" in found or bool(NOT_SHOWN_STYLE.search(found.get("style", "")))
        if not hidden:
            if tag in BLOCKS:
                around.lines.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.depth() > 0))
            if tag == "br":
                around.lines.lines.append("".join(around.lines.parts).rstrip())
                around.lines.parts, around.lines.space = [], False
            elif tag == "img" and found.get("alt"):
                around.lines.write(unescape(found["alt"]), False)
            elif tag == "input" and found.get("type", "text").lower() != "hidden" and found.get("value"):
                around.lines.write(unescape(found["value"]), False)
            elif tag == "li":
                self.mark_item()
        if tag in VOID:
            return
        own = Lines() if tag in ("td", "th") and not hidden else around.lines
        self.open.append(Element(tag, hidden, around.pre or tag == "pre", own))
        if own is not around.lines and "span" in attributes.lower():
            # the limits that browsers set
            self.open[-1].span = _span(found.get("colspan"), 1000), _span(found.get("rowspan"), 65534)
        self.count[tag] += 1

    def depth(self) -> int:
        return self.count["ul"] + self.count["ol"] + self.count["menu"]

    def mark_item(self) -> None:
        """Write the item's dash or number, indented by the depth of its list."""
        around = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
        lines = self.open[-1].lines
        lines.begin_block()
        mark = "- "
        if around and around.tag == "ol":
            around.number += 1
            mark = f"{around.number}. "
        lines.parts.append("  " * (self.depth() - 1) + mark)

    def close_within(self, tags: frozenset, limit: frozenset) -> None:
        """End the open elements of ``tags``, with all inside them, up to an element of ``limit``."""
        found = 0
        for k in range(len(self.open) - 1 if any(self.count[t] for t in tags) else 0, 0, -1):
            if self.open[k].tag in limit:
                break
            if self.open[k].tag in tags:
                found = k
        while found and len(self.open) > found:
            self.end_last()

    def end(self, tag: str) -> None:
        """End the innermost element of this name; one outside the current table stays open."""
        for k in range(len(self.open) - 1 if self.count[tag] else 0, 0, -1):
            if self.open[k].tag == tag:
                while len(self.open) > k:
                    self.end_last()
                return
            if self.open[k].tag == "table" and tag not in ("body", "html"):
                return

    def end_last(self) -> None:
        element = self.open.pop()
        self.count[element.tag] -= 1
        around = self.open[-1]
        if element.hidden:
            return
        if element.tag in ("td", "th"):
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            text = element.lines.text()
            if table is None:
                around.lines.write(text, True)
                around.lines.end_line()
            else:
                if not table.rows or around.tag == "tr" and not around.number:
                    table.rows.append([])
                around.number += 1
                add_cell(table, text, *element.span)
        elif element.tag == "table":
            around.lines.end_line()
            lines = align(element.rows)
            if lines:
                around.lines.begin_block()
                around.lines.lines += lines
            around.lines.gap = True
        elif element.tag in BLOCKS:
            element.lines.end_line(element.tag in SPACED and not (element.tag in ("ul", "ol") and self.depth() > 0))

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", text):
            self.end("head")
        element = self.open[-1]
        if not element.hidden and text:
            element.lines.write(unescape(text) if "&" in text else text, element.pre)


def render(html: str | None) -> str:
    """The visible text of a page."""
    if not html:
        return ""
    page, at, quotes = Page(), 0, True
    while found := TAG.search(html, at):
        page.text(html[at:found.start()])
        at = found.end()
        if found[0] == "<!--":
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            continue
        # a quote that never ends spoils the rest of the page, where tags then end at the next >
        whole = TAG_END.match(html, at) if quotes else None
        quotes = bool(whole)
        end = whole.end() if whole else html.find(">", at) + 1
        if not end:
            at = found.start()
            break
        closing, tag, attributes = found[1], (found[2] or "").lower(), html[at:end - 1]
        at = end
        if not tag:
            continue
        if closing:
            page.end(tag)
            continue
        page.start(tag, attributes)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            page.text(html[at:end.start() if end else len(html)])
            at = end.start() if end else len(html)
    page.text(html[at:])
    while len(page.open) > 1:
        page.end_last()
    return page.open[0].lines.text()


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html`` in column ``out``."""

    def render_all(column: pa.Array) -> pa.Array:
        return pa.array([render(value.as_py()) for value in column], pa.string())

    return pages.withColumn(out, F.arrow_udf(render_all, "string")(F.col(html)))
