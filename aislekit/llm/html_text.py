"""Visible text of web pages, laid out as a browser would.

A tree builder opens and closes elements as browsers do when tags are missing
(a new paragraph, list item, row or cell ends the former one), leaves out what
is not shown, and lays out the rest: blocks on lines of their own, paragraphs
with an empty line between them, list items with marks and indentation, table
cells in aligned columns, preformatted text as it is.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from aislekit.llm.workers import tidy

#: Elements whose content is never shown, and elements without content.
UNSEEN = frozenset("head script style template noscript iframe object canvas audio video datalist title".split())
#: Elements that a page's head may hold; any other tag, or text, ends it.
HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
#: Parts of drawings and formulas that are never shown, parts that hold HTML again, and HTML tags that end an open drawing or formula.
UNDRAWN = frozenset("title desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
EMBEDS_HTML = frozenset("foreignobject mi mo mn ms mtext".split())
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small "
                         "span strong strike sub sup table tt u ul var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new line, and those with an empty line around them.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hgroup hr html legend li main menu nav ol p pre search section summary table ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Open elements that a start tag ends, and the elements beyond which it doesn't look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "tbody": ({"tbody", "thead", "tfoot", "tr"}, {"table"}), "thead": ({"tbody", "thead", "tfoot", "tr"}, {"table"}),
        "tfoot": ({"tbody", "thead", "tfoot", "tr"}, {"table"}), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
        "select": ({"select"}, set()), "textarea": ({"select"}, set()), "input": ({"select"}, set()), "body": ({"head"}, set())}
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)", re.I)
#: Comments and conditional parts of a style sheet, and its rules.
_UNUSED_STYLE = re.compile(r"/\*.*?\*/|@[^{};]*+(?:;|\{(?:[^{}]*+\{[^{}]*+\})*+[^{}]*+\})", re.S)
_RULE = re.compile(r"([^{}]*+)\{([^{}]*+)\}")
_NAME = re.compile(r"[.#][\w-]+")
#: Columns and rows that a table cell can take.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Stands for the columns that a cell takes besides its first one; it can't be part of a cell's text.
SPANNED = "\f"
_BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    hidden: bool = False
    #: Whether its own text is seen; inner elements can differ.
    visible: bool = True
    number: int = 0
    #: "svg", "text" (of a drawing) or "math", or empty for HTML.
    inside: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    #: Of a row, the text, columns and rows of each cell.
    cells: list[tuple[str, int, int]] = field(default_factory=list)
    #: Of a group of rows, the columns that cells of earlier rows reach into, with the number of rows left.
    reached: dict[int, int] = field(default_factory=dict)


class TreeBuilder(HTMLParser):
    """Builds elements from tags; text lies between them as strings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        #: Where the open elements of each tag lie.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.unseen: set[str] = set()

    def _last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end(self, place: int) -> None:
        """Close the open element at a place and all inside it."""
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag == "style":
                self._read_style("".join(c for c in element.children if isinstance(c, str)))

    def _read_style(self, sheet: str) -> None:
        """Note the classes and ids that a style sheet hides."""
        for selectors, rule in _RULE.findall(_UNUSED_STYLE.sub("", sheet)):
            if _NO_DISPLAY.search(rule):
                self.unseen |= {name for s in selectors.split(",") if _NAME.fullmatch(name := s.strip())}

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Close the outermost of ``tags`` that lies inside the last open one of ``until``."""
        limit = self._last(until)
        inner = [own[k] for t in tags if (k := bisect_right(own := self.places[t], limit)) < len(own)]
        if inner:
            self._end(min(inner))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_DRAWING:
            while self.open[-1].inside:
                self._end(len(self.open) - 1)
        if tag in ENDS:
            self._close(*ENDS[tag])
        if self.open[-1].tag == "head" and tag not in HEAD:
            self._end(len(self.open) - 1)
        if tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "li", "button"})
        named = dict(attrs)
        style = named.get("style") or ""
        hidden = tag in UNSEEN or "hidden" in named or bool(_NO_DISPLAY.search(style)) or (tag == "dialog" and "open" not in named)
        hidden |= bool(self.unseen) and not self.unseen.isdisjoint([f"#{named.get('id')}", *(f".{c}" for c in (named.get("class") or "").split())])
        said = _VISIBILITY.search(style)
        visible = said[1].lower() not in ("hidden", "collapse") if said and said[1].lower() != "inherit" else self.open[-1].visible
        inside = self.open[-1].inside
        hidden |= bool(inside) and tag in UNDRAWN
        if tag in ("svg", "math"):
            inside = tag
        elif inside:
            inside = "" if tag in EMBEDS_HTML else "text" if tag == "text" and inside == "svg" else inside
        element = Element(tag, hidden, visible, inside=inside, attributes=named if tag in ("select", "option", "details", "td", "th") else {})
        if tag == "ol":
            start = named.get("start") or "1"
            element.number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only drawings, formulas and their parts can be closed in their start tag."""
        within = self.open[-1].inside
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and (self.open[-1].inside or (within and tag in EMBEDS_HTML)):
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Element("br"))
            return
        crosses_cells = tag in ("table", "tr", "tbody", "thead", "tfoot", "body")
        if self.places[tag] and (crosses_cells or self.places[tag][-1] >= self._last({"table", "td", "th"})):
            self._end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._end(len(self.open) - 1)
        if self.open[-1].inside != "svg":
            self.open[-1].children.append(data)


def shown_options(select: Element) -> Element:
    """What a closed list shows, its chosen option or else the first that can be chosen; an open list shows all."""
    groups = [c for c in select.children if isinstance(c, Element)]
    options = [o for g in groups for o in ([g] if g.tag == "option" else g.children) if isinstance(o, Element) and o.tag == "option" and not o.hidden]
    size = select.attributes.get("size") or ""
    if "multiple" in select.attributes or (re.fullmatch("[0-9]{1,9}", size) and int(size) > 1):
        return Element("div", children=[Element("div", children=_label(o)) for o in options])
    chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    return Element("span", children=_label(chosen[0]) if chosen else [])


def _label(option: Element) -> list:
    label = option.attributes.get("label")
    return [label] if label else option.children


class Layout:
    """Lines of text with pending line breaks, as one block of a page."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, data: str, kept: bool) -> None:
        if kept:
            first, *more = data.split("\n")
            self.line.append(first)
            for part in more:
                self.end_line(force=True)
                self.line.append(part)
            return
        data = _BLANKS.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, force: bool = False) -> None:
        text = "".join(self.line).rstrip()
        self.line = []
        if text or force:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines.append(text)

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines += lines


def laid_out(element: Element) -> list[str]:
    """The lines of an element.  Open elements lie on a stack, so depth is no limit."""
    root = Layout()
    stack: list[tuple[Element, Iterator, Layout, bool]] = [(element, iter(element.children), root, False)]
    while stack:
        current, children, out, kept = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if current.tag in BLOCKS or current.tag in ("tr", "td", "th", "caption") or current.inside == current.tag == "text":
                out.end_line()
            if stack:
                _leave(current, out, stack[-1])
            continue
        if isinstance(child, str):
            if current.visible and (current.tag not in ("table", "tbody", "thead", "tfoot", "tr") or child.strip()):
                out.text(child, kept)
        elif child.hidden:
            continue
        elif child.tag == "select":
            shown = shown_options(child)
            if shown.tag in BLOCKS:
                out.end_line()
            stack.append((shown, iter(shown.children), out, False))
        elif child.tag == "br":
            out.end_line(force=True)
        elif child.tag in ("li", "table", "tr", "td", "th", "ul", "ol", "dd", "blockquote"):
            if child.tag not in ("td", "th"):
                out.end_line()
            stack.append((child, iter(child.children), Layout(), False))
        else:
            if child.tag in BLOCKS or child.inside == child.tag == "text":
                out.end_line()
                out.blank |= child.tag in SPACED
            if child.tag == "textarea" and child.children and isinstance(child.children[0], str):
                child.children[0] = child.children[0].removeprefix("\n")
            shown = child.children if child.tag != "details" or "open" in child.attributes else [c for c in child.children if isinstance(c, Element) and c.tag == "summary"][:1]
            stack.append((child, iter(shown), out, kept or child.tag in ("pre", "textarea")))
    root.end_line()
    return root.lines


def _leave(element: Element, own: Layout, above: tuple[Element, Iterator, Layout, bool]) -> None:
    """Put the finished lines of an element into those of its parent."""
    parent, _, out, _ = above
    tag = element.tag
    if own is out:
        if tag in BLOCKS:
            out.blank |= tag in SPACED
    elif tag == "li":
        mark = "- "
        if parent.tag == "ol":
            mark, parent.number = f"{parent.number}. ", parent.number + 1
        out.add([(mark if k == 0 else " " * len(mark)) + line if line or k == 0 else line for k, line in enumerate(own.lines or [""])])
    elif tag in ("td", "th"):
        text = " ".join(filter(None, own.lines)).replace("\t", " ").replace(SPANNED, " ")
        if parent.tag != "tr":
            out.lines.append(text)
            return
        parent.cells.append((text, _span(element, "colspan", MOST_COLUMNS), _span(element, "rowspan", MOST_ROWS)))
    elif tag == "tr":
        out.lines += own.lines
        out.lines.append("\t".join(_row(element.cells, parent)) + "\t")
    elif tag == "table":
        out.blank = True
        out.add(aligned(own.lines))
        out.blank = True
    else:
        nested = tag in ("ul", "ol") and parent.tag == "li"
        out.blank |= not nested and tag != "dd"
        out.add([f"  {line}" if line and tag in ("dd", "blockquote") else line for line in own.lines])
        out.blank |= not nested and tag != "dd"


def _span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes."""
    value = (cell.attributes.get(name) or "").strip()
    return min(max(int(value), 1), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def _row(cells: list[tuple[str, int, int]], group: Element) -> list[str]:
    """The text of each column of a row; ``group`` holds the rows around it."""
    row: list[str] = []
    reached: dict[int, int] = {}
    for text, wide, tall in cells:
        while len(row) in group.reached:
            row.append("")
        if tall > 1:
            reached |= dict.fromkeys(range(len(row), len(row) + wide), tall - 1)
        row += [text] + [SPANNED] * (wide - 1)
    group.reached = {column: left - 1 for column, left in group.reached.items() if left > 1} | reached
    return row


def _cells(row: list[str]) -> list[tuple[int, str, int]]:
    """First column, text and number of columns of each cell."""
    first = [k for k, text in enumerate(row) if text != SPANNED]
    return [(k, row[k], end - k) for k, end in zip(first, [*first[1:], len(row)])]


def aligned(lines: list[str]) -> list[str]:
    """Rows (columns that end in tabs) with columns of equal width; other lines as they are."""
    rows = [_cells(line[:-1].split("\t")) if line.endswith("\t") else [(0, line, 1)] for line in lines]
    widths: dict[int, int] = defaultdict(int)

    def room(first: int, count: int) -> int:
        return sum(widths[k] + 2 for k in range(first, first + count)) - 2

    several = [row for row in rows if len(row) > 1 or row[0][2] > 1]
    for row in several:
        for first, text, count in row:
            if count == 1:
                widths[first] = max(widths[first], len(text))
    for row in several:
        for first, text, count in row:
            if count > 1:
                widths[first + count - 1] += max(0, len(text) - room(first, count))
    laid = ["  ".join(text.ljust(room(first, count)) for first, text, count in row).rstrip() if len(row) > 1 else row[0][1] for row in rows]
    return [line for line in laid if line]


def visible_text(html: str) -> str:
    """The text that a reader of the page sees."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(laid_out(builder.root)).strip("\n")


def page_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The id and visible ``text`` of each page.

    Null and empty pages, and pages that show nothing, have an empty text;
    markup errors are mended, never raised; repeated rows are kept; other
    columns are ignored."""
    picked = pages.select(pages[id_column].alias("id"), pages[html_column].alias("html"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(v.as_py() or "") for v in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts], names=[id_column, "text"])

    return picked.mapInArrow(tidy(render), f"`{id_column}` {picked.schema['id'].dataType.simpleString()}, text string")
