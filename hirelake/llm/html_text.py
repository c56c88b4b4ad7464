"""Visible text of HTML pages, laid out as a browser would lay it out.

``render`` reads a page once. Elements that authors may leave open are closed
where HTML implies it; what a browser doesn't show is skipped; each element is
laid out when it closes, from the parts its children left, so that depth costs
no recursion. Blocks start new lines, paragraphs and headings are set apart by
a blank line, list items carry markers and indentation, and the cells of a
table row stand side by side in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.style_rules import hidden_names, on_screen

VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title datalist object iframe audio video canvas".split())
# Not shown inside drawings and formulas. Drawings show text in some elements only.
UNSEEN_IN = {
    "svg": set("clippath defs desc filter marker mask metadata pattern symbol".split()),
    "math": set("annotation annotation-xml mphantom".split()),
}
_LABELS = {"text", "foreignobject"}
# Of these only the first child is shown.
_CHOICES = {"switch", "maction"}
# Start tags that end an open drawing or formula, unless they stand in an element that may hold HTML.
NOT_DRAWN = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_HOLD_HTML = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
# What can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks apart from their surroundings by one line break, and by a blank line.
LINES = set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption figure footer form header "
    "hgroup html legend li main nav optgroup option search section summary tbody td tfoot th thead tr".split()
)
SPACED = set("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
# A start tag closes these open elements, looking no further than the second set.
_CELLS, _ROWS = {"td", "th"}, {"tbody", "thead", "tfoot"}
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (_CELLS, {"table", "tr"}),
    "th": (_CELLS, {"table", "tr"}),
    "tr": (_CELLS | {"tr"}, {"table"} | _ROWS),
    **{tag: (_CELLS | _ROWS | {"tr", "caption"}, {"table"}) for tag in _ROWS},
    "body": ({"head"}, {"html"}),
}
PADDING, MAX_INDENT, MAX_SPAN = 40, 40, 1000
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Break(int):
    """At least so many line breaks."""


class _Indent(int):
    """Change of the indentation by so many columns."""


class _Fixed(str):
    """Text whose spaces and line breaks stand as they are."""


class _Marker(str):
    """A list marker, put before the next text."""


def _lay_out(parts: list) -> str:
    lines: list[str] = [""]
    breaks, indent, space, marker = 0, 0, False, ""

    def put(text: str) -> None:
        nonlocal breaks, space, marker
        if breaks and (len(lines) > 1 or lines[0]):
            lines.extend([""] * breaks)
        if not lines[-1]:
            pad = min(max(indent - len(marker), 0), MAX_INDENT)
            lines[-1] = " " * pad + marker
            marker = ""
        elif space:
            lines[-1] += " "
        lines[-1] += text
        breaks, space = 0, False

    # Strings of one line are gathered first: a long line is put once.
    for part in parts:
        if isinstance(part, _Break):
            breaks, space = max(breaks, part), False
        elif isinstance(part, _Indent):
            indent += part
        elif isinstance(part, _Marker):
            marker = str(part)
        elif isinstance(part, _Fixed):
            for i, line in enumerate(part.split("\n")):
                if i:
                    breaks += 1
                if line:
                    put(line)
        else:
            words = _SPACE.sub(" ", part)
            space = space or words.startswith(" ")
            if text := words.strip(" "):
                put(text)
                space = words.endswith(" ")
    return "\n".join(line.rstrip() for line in lines)


def _table(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of (cell text, columns spanned) with the columns aligned. A column
    is padded to its widest cell, up to PADDING characters."""
    widths: Counter = Counter()
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                widths[at] = max(widths[at], *(len(line) for line in text.split("\n")))
            at += span
    out = []
    for row in rows:
        cells = [text.split("\n") for text, _ in row]
        for i in range(max(map(len, cells), default=0)):
            line, at = "", 0
            for cell, (_, span) in zip(cells, row):
                width = sum(min(widths[c], PADDING) + 2 for c in range(at, at + span) if c in widths)
                line += (cell[i] if i < len(cell) else "").ljust(max(width - 2, 0)) + "  "
                at += span
            out.append(line.rstrip())
    return "\n".join(out)


def _append(above: _Element, parts: list, gap: int) -> None:
    """Add a closed element's parts to the element around it. Breaks that meet
    become one, and the longer list is extended, so deep nesting stays cheap."""
    if gap:
        for at, end in ((0, 0), (-1, len(parts) + 1)):
            if parts and isinstance(parts[at], _Break):
                parts[at] = _Break(max(gap, parts[at]))
            else:
                parts.insert(end, _Break(gap))
    if len(above.parts) < len(parts):
        parts[:0] = above.parts
        above.parts = parts
    else:
        above.parts += parts


class _Element:
    __slots__ = ("tag", "hidden", "parts", "rows", "attrs", "number", "invisible")

    def __init__(self, tag: str, attrs: dict, hidden: bool, invisible: bool):
        self.tag, self.attrs, self.hidden, self.invisible = tag, attrs, hidden, invisible
        self.parts: list = []
        self.rows: list = []
        self.number = int(attrs["start"]) if (attrs.get("start") or "").isdecimal() and len(attrs["start"]) < 10 else 1


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", {}, False, False)]
        self.open: Counter = Counter()
        self.unseen: set[tuple[str, str]] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _seen(self, tag: str, attrs: dict, above: _Element) -> tuple[bool, bool]:
        """Whether an element is left out with all it holds, and whether its own text is invisible."""
        style = attrs.get("style") or ""
        if self.open["svg"]:
            style += "".join(f";{name}:{attrs[name]}" for name in ("display", "visibility") if attrs.get(name))
        style = re.sub(r"\s", "", style).lower()
        names = {"", *("." + c for c in (attrs.get("class") or "").split()), "#" + (attrs.get("id") or "")}
        hidden = (
            above.hidden or tag in UNSEEN or "hidden" in attrs or "display:none" in style
            or any(self.open[kind] and tag in unseen for kind, unseen in UNSEEN_IN.items())
            or above.tag in _CHOICES and above.number > 1
            or tag == "dialog" and "open" not in attrs
            or above.tag == "details" and "open" not in above.attrs and tag != "summary"
            or any((t, n) in self.unseen for t in (tag, "*") for n in names)
        )
        invisible = "visibility:hidden" in style or above.invisible and "visibility:visible" not in style
        return hidden, invisible

    def handle_starttag(self, tag: str, attributes: list) -> None:
        attrs = dict(attributes)
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self._pop()
        if tag in NOT_DRAWN and (self.open["svg"] or self.open["math"]):
            self._close({"svg", "math"}, _HOLD_HTML)
        if tag in LINES or tag in SPACED:
            self._close({"p"}, {"table", "td", "th", "caption", "button", "object"})
        if tag in _CELLS | _ROWS | {"tr", "caption"} and not self.open["table"]:
            return  # means nothing outside a table
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in _CELLS and self.stack[-1].tag in {"table"} | _ROWS:
            self.handle_starttag("tr", [])
        above = self.stack[-1]
        hidden, invisible = self._seen(tag, attrs, above)
        if above.tag in _CHOICES:
            above.number += 1
        if tag == "br" and not hidden:
            above.parts.append(_Fixed("\n"))
        elif tag == "hr" and not hidden:
            above.parts.append(_Break(2))
        if tag not in VOID:
            self.stack.append(_Element(tag, attrs, hidden, invisible))
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "p" and not self.open["p"]:
            self.stack[-1].parts.append(_Break(2))
        elif self.open[tag]:
            self._close({tag}, {"table"} if tag in _CELLS | {"tr", "li", "p"} else set())

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._pop()
        top = self.stack[-1]
        if top.tag == "style":
            top.parts.append(data)
        elif top.tag == "details" and "open" not in top.attrs:
            return
        elif self.open["svg"] and not any(self.open[t] for t in _LABELS):
            return
        elif not top.hidden and not top.invisible:
            top.parts.append(_Fixed(data) if self.open["pre"] or self.open["textarea"] else data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost of ``tags`` that is open inside the nearest of ``within``."""
        if not any(self.open[t] for t in tags):
            return
        found = 0
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                found = i
                if len(tags) == 1:
                    break
            elif self.stack[i].tag in within:
                break
        while found and len(self.stack) > found:
            self._pop()

    def _around(self, tags: set[str]) -> _Element | None:
        """The nearest open element of ``tags`` within the innermost table."""
        for one in reversed(self.stack):
            if one.tag in tags:
                return one
            if one.tag == "table":
                break
        return None

    def _own_line(self, one: _Element) -> bool:
        """Whether a part of a drawing or formula stands apart: a label, a line of one, a row, a displayed formula."""
        if self.open["svg"] and (one.tag == "text" or one.tag == "tspan" and "x" in one.attrs):
            return True
        return one.tag == "mtr" or one.tag == "math" and one.attrs.get("display") == "block"

    def _pop(self) -> None:
        one = self.stack.pop()
        self.open[one.tag] -= 1
        above, tag, parts = self.stack[-1], one.tag, one.parts
        if tag == "style" and on_screen(one.attrs.get("media") or ""):
            self.unseen |= hidden_names("".join(parts))
        if one.hidden:
            return
        if tag in _CELLS and (row := self._around({"tr"})):
            span = one.attrs.get("colspan") or ""
            span = min(max(int(span), 1), MAX_SPAN) if span.isdecimal() and len(span) < 10 else 1
            row.rows.append((_lay_out(parts), span))
            return
        if tag in _ROWS | {"tr"} and (table := self._around({"table"} | _ROWS)):
            table.rows += [one.rows] if tag == "tr" else one.rows
            above.parts += parts
            return
        if tag == "table":
            parts += [_Break(1), _Fixed(_table(one.rows))]
        elif tag == "li":
            marker = "- "
            if above.tag == "ol":
                marker = f"{above.number}. "
                above.number += 1
            parts = [_Indent(len(marker)), _Marker(marker), *parts, _Indent(-len(marker))]
        elif tag in ("dd", "blockquote"):
            parts = [_Indent(2), *parts, _Indent(-2)]
        elif tag == "mtd":
            parts.append(" ")
        gap = 2 if tag in SPACED else 1 if tag in LINES or self._own_line(one) else 0
        if tag in ("ul", "ol", "menu") and self.open["li"]:
            gap = 1
        _append(above, parts, gap)

    def text(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._pop()
        return _lay_out(self.stack[0].parts)


def render(html: str | None) -> str | None:
    """The visible text of a page; NULL stays NULL, a page without any gives ''."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    return page.text()


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the page's visible text in
    ``out_col`` (an earlier column of that name is replaced). Whole pages are
    read, row by row; nothing is shuffled."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([render(h) for h in batch], dtype=object)

    kept = [c for c in pages.columns if c not in (html_col, out_col)]
    return pages.select(*kept, text_of(html_col).alias(out_col))
