"""Render the visible text of HTML pages the way a browser lays it out.

A tree builder closes elements that a page leaves open, as browsers do, and
drops what isn't shown. Rendering keeps blocks apart, marks list items, and
sets table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML element names by behaviour.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noembed", "noframes", "xmp"}
UNSEEN = {"script", "style", "title", "head", "template", "noscript", "noembed", "noframes", "datalist", "object",
          "iframe", "audio", "video", "canvas"}
#: What may stand in a page's head; anything else ends it.
IN_HEAD = {"head", "base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
#: Parts of drawings and formulas that only describe or define.
DEFINING = {"desc", "defs", "metadata", "symbol", "clippath", "mask", "pattern", "marker", "annotation", "annotation-xml"}
#: Elements that hold rows and cells, and what may stand in them; other content moves in front of the table.
GRID = {"table", "thead", "tbody", "tfoot", "tr"}
IN_GRID = {"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup", "col", "script", "style", "template"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "ul", "ol", "dl", "pre", "table", "figure", "hr"}
BLOCKS = PARAGRAPHS | {"html", "body", "div", "section", "article", "aside", "header", "footer", "nav", "main", "form",
                       "fieldset", "legend", "address", "li", "dt", "dd", "tr", "caption", "figcaption", "details",
                       "summary", "center", "option", "thead", "tbody", "tfoot", "td", "th"}
#: A start tag ends open elements of these names, up to the nearest enclosing one of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
}
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|style\s*=\s*["'][^"']*(?:display\s*:\s*none|visibility\s*:\s*hidden)""",
                     re.I)
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
_SPAN = re.compile(r"""colspan\s*=\s*["']?(\d+)""", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Tables inside more tables than this are laid out as plain blocks.
DEEPEST_TABLE = 20


class Element:
    """A node of the page: its name, attributes and children (elements or strings)."""

    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.children = name, attributes, []


def _hidden(attributes: str) -> bool:
    found = _HIDDEN.search(attributes)
    return bool(found and (found[0].lstrip()[:5].lower() == "style" or _HIDDEN.search(_QUOTED.sub("=", attributes))))


def _add(stack: list[Element], node: Element | str) -> None:
    """Put a node into the innermost open element, or in front of the table where it can't stand between cells."""
    here = stack[-1]
    stray = node.strip() if isinstance(node, str) else node.name not in IN_GRID
    if isinstance(node, str) and stray and here.name == "head":
        stack.pop()
        here = stack[-1]
    table = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == "table"), 0) if stray and here.name in GRID else 0
    if table:
        # An open table is its parent's last child.
        stack[table - 1].children.insert(-1, node)
    else:
        here.children.append(node)


def build_tree(html: str) -> Element:
    """Parse a page, ending elements where browsers would."""
    root = Element("html")
    stack, at = [root], 0
    while at < len(html):
        tag = _MARKUP.search(html, at)
        if not tag:
            _add(stack, unescape(html[at:]))
            break
        if tag.start() > at:
            _add(stack, unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            # An end tag doesn't reach out of its table or cell.
            if depth and not any(x.name in ("td", "th", "table") for x in stack[depth + 1:] if name not in GRID):
                del stack[depth:]
            elif name == "br":
                _add(stack, Element("br"))
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            stack.pop()
        if stack[-1].name in GRID:
            if name == "form":
                continue
            if name == "table":
                del stack[max(i for i, x in enumerate(stack) if x.name == "table"):]
        ends, within = IMPLIED_ENDS.get(name, (None, None))
        if name in BLOCKS and name not in ("td", "th", "tr"):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p":
                    del stack[i:]
                    break
                if stack[i].name in ("td", "th", "table", "li", "div"):
                    break
        if ends:
            low = None
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in within:
                    break
                if stack[i].name in ends:
                    low = i
            if low is not None:
                del stack[low:]
        if name in IN_GRID and name not in UNSEEN:
            # Stray elements between cells end where the grid goes on.
            grid = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in GRID or stack[i].name in ("td", "th")), 0)
            if grid and stack[grid].name in GRID:
                del stack[grid + 1:]
                if name in ("td", "th") and stack[-1].name != "tr":
                    row = Element("tr")
                    stack[-1].children.append(row)
                    stack.append(row)
        defining = name in DEFINING and any(x.name in ("svg", "math") for x in stack)
        element = Element(name, " hidden" if defining else tag[3])
        _add(stack, element)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            if name == "textarea":
                element.children.append(unescape(html[at:end.start() if end else len(html)]))
            at = html.find(">", end.start()) + 1 if end and html.find(">", end.start()) >= 0 else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            stack.append(element)
        elif name not in VOID and name in BLOCKS:
            stack.append(element)
    return root


class _Lines:
    """Text lines in the making: how many line breaks are due before the next word, and what leads it."""

    def __init__(self):
        self.done, self.line, self.space, self.gap, self.lead = [], "", False, 0, ""

    def end(self, gap: int) -> None:
        if self.line:
            self.done.append(self.line)
            self.line = ""
        self.space, self.gap = False, max(self.gap, gap)

    def text(self, text: str, indent: str) -> None:
        plain = _BLANKS.sub(" ", text)
        if not plain.strip(" "):
            self.space = self.space or bool(plain and self.line)
            return
        if not self.line:
            if self.gap > 1 and self.done:
                self.done.append("")
            self.gap, self.line, self.lead = 0, self.lead or indent, ""
            plain = plain.lstrip(" ")
        elif self.space and plain[0] != " ":
            self.line += " "
        elif self.space:
            plain = " " + plain.lstrip(" ")
        self.space = plain.endswith(" ")
        self.line += plain.rstrip(" ")

    def whole(self, lines: list[str], indent: str) -> None:
        """Lines whose spacing is kept as it is."""
        self.end(0)
        if lines:
            if self.gap > 1 and self.done:
                self.done.append("")
            self.done.extend((self.lead or indent if k == 0 else indent) + x for k, x in enumerate(lines))
            self.gap, self.lead = 0, ""


def _plain(element: Element) -> str:
    parts, todo = [], [element]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.name == "br":
            parts.append("\n")
        elif node.name not in UNSEEN and not _hidden(node.attributes):
            todo.extend(reversed(node.children))
    return "".join(parts)


def _table(table: Element, depth: int) -> list[str]:
    """A table's lines: the caption, then each row with cells padded to their column's width."""
    lines, rows, todo = [], [], list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str) or node.name in UNSEEN or _hidden(node.attributes):
            continue
        if node.name in ("thead", "tbody", "tfoot"):
            todo.extend(reversed(node.children))
        elif node.name == "tr":
            row = []
            for cell in node.children:
                if isinstance(cell, Element) and cell.name in ("td", "th"):
                    hidden = _hidden(cell.attributes)
                    if not hidden:
                        row.append([x for x in render(cell, depth + 1).split("\n") if x])
                        span = _SPAN.search(cell.attributes)
                        row.extend([[]] * (min(int(span[1][:4]), 1000) - 1 if span else 0))
            rows.append(row)
        else:
            lines.extend(x for x in render(node, depth + 1).split("\n") if x)
    widths = [max((len(x) for row in rows if k < len(row) for x in row[k]), default=0)
              for k in range(max(map(len, rows), default=0))]
    for row in rows:
        for k in range(max((len(cell) for cell in row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths, strict=False)]
            lines.append("  ".join(cells).rstrip())
    return lines


def render(root: Element, depth: int = 0) -> str:
    """The text of an element as lines, an empty line between paragraphs."""
    out = _Lines()
    todo: list[tuple] = [(x, "", None) for x in reversed(root.children)]
    while todo:
        node, indent, numbers = todo.pop()
        if isinstance(node, str):
            out.text(node, indent)
            continue
        if isinstance(node, int):
            out.end(node)
            continue
        name = node.name
        if name in UNSEEN or _hidden(node.attributes):
            continue
        if name == "br":
            if out.line:
                out.end(1)
            elif out.done:
                out.gap = 2
            continue
        if name == "input" or name == "img":
            continue
        gap = (2 if name in PARAGRAPHS and not (name in ("ul", "ol") and indent) else 1) if name in BLOCKS or name == "text" else 0
        if gap:
            out.end(gap)
        if name == "table" and depth < DEEPEST_TABLE:
            out.whole(_table(node, depth), indent)
        elif name in ("pre", "textarea"):
            text = _plain(node).expandtabs().strip("\n")
            out.whole([x.rstrip() for x in text.split("\n")] if text.strip() else [], indent)
        else:
            inner, counter = indent, numbers
            if name in ("ul", "ol", "menu"):
                counter = [0] if name == "ol" else None
            elif name == "li":
                if numbers is not None:
                    numbers[0] += 1
                mark = "- " if numbers is None else f"{numbers[0]}. "
                out.lead, inner = indent + mark, indent + " " * len(mark)
            elif name in ("dd", "blockquote"):
                inner = indent + "  "
            if gap:
                todo.append((gap, "", None))
            todo.extend((x, inner, counter) for x in reversed(node.children))
            continue
        if gap:
            out.end(gap)
    out.end(0)
    return "\n".join(out.done)


def page_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages have none."""
    return render(build_tree(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages(html, ...)`` with its visible text in place of ``html``, as column ``text``.

    Null pages give empty texts; an existing column ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(page_text, na_action=None)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return pages.select(*kept, visible("html").alias("text"))
