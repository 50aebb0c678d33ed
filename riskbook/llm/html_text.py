"""Render web pages as the text that a reader would see.

A page is read once, front to back, with a stack of open elements. End tags
that HTML lets authors omit are implied, hidden elements are skipped with all
they hold, and what is left keeps its layout: blocks start on new lines,
paragraphs and headings stand apart, list items get markers and indents, and
table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
import textwrap
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = set("head title script style template noscript datalist object iframe audio video canvas".split())
#: Parts of drawings and formulas that are not drawn where they stand, and HTML tags that end an open drawing or formula.
NOT_DRAWN = set("title desc metadata defs symbol annotation annotation-xml".split())
NOT_IN_DRAWING = set("b blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu meta ol p pre ruby s "
                     "small span strong strike sub sup table tt u ul var".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template"}
#: What may stand in a head; anything else ends it.
IN_HEAD = set("title script style template noscript base link meta".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = APART | set("address article aside body center dd details dialog div dt fieldset figcaption footer form header "
                    "html legend li main menu nav optgroup option section summary tr caption".split())
#: Elements that a start tag closes when it finds them open, and those that shield them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
          "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
          **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}))}
#: Longer lines of a cell that has another to its right go on in the cell's next line.
CELL_LINE = 1000
_TAG = re.compile(r"""<(?:!--(?P<comment>)|[!?]|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>"""
                  r"""|/?(?P<loose>[a-zA-Z]))""")
_INTEGER = re.compile(r"\s*([+-]?\d{1,9})")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""", re.A)
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)


def attributes(rest: str) -> dict[str, str]:
    """Names, in lower case, and values of a start tag's attributes; of a repeated one, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _number(text: str | None, otherwise: int) -> int:
    found = _INTEGER.match(text or "")
    return int(found[1]) if found else otherwise


class Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.indent = self.marker = ""
        self.apart = False

    def add(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            first, *more = text.split("\n")
            self._append(first)
            for part in more:
                self.end_line(always=True)
                self._append(part)
            return
        text = re.sub(r"[ \t\n\f\r]+", " ", text)
        self._append(text[1:] if text[:1] == " " and self.line[-1:] in ("", " ") else text)

    def _append(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.apart and self.lines and self.lines[-1]:
                self.lines.append("")
            self.apart = False
            text, self.marker = (self.marker or self.indent) + text, ""
        self.line += text

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, apart: bool) -> None:
        self.end_line()
        self.apart = self.apart or apart

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


class Table:
    """Rows of cells; a cell that spans rows keeps its columns free in the rows below."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.taken: dict[int, int] = {}  # columns that cells from above still cover, with the number of rows

    def new_row(self) -> None:
        self._pass_row()
        self.rows.append([])

    def _pass_row(self) -> None:
        done = len(self.rows[-1]) if self.rows else 0
        self.taken = {i: n - (i >= done) for i, n in self.taken.items() if n > (i >= done)}

    def new_group(self) -> None:
        """A head, body or foot begins, where no cell reaches into."""
        self.taken = {}

    def add(self, text: str, columns: int, rows: int) -> None:
        row = self.rows[-1]
        while self.taken.get(len(row), 0):
            self.taken[len(row)] -= 1
            row.append("")
        if rows > 1:
            self.taken.update(dict.fromkeys(range(len(row), len(row) + columns), rows - 1))
        row += [text] + [""] * (columns - 1)

    def lines(self) -> list[str]:
        """The rows with their columns aligned; the last text of a row may run past its column."""
        widths: dict[int, int] = defaultdict(int)
        split = []
        for row in self.rows:
            last = max((i for i, cell in enumerate(row) if cell), default=0)
            cells = [cell.split("\n") for cell in row[:last + 1]]
            for i, cell in enumerate(cells[:-1]):
                if max(map(len, cell)) > CELL_LINE:
                    cells[i] = cell = [part for line in cell for part in textwrap.wrap(line, CELL_LINE) or [""]]
                widths[i] = max(widths[i], *map(len, cell))
            split.append(cells)
        return ["  ".join((cell[k] if k < len(cell) else "").ljust(widths[i] if i < len(row) - 1 else 0)
                          for i, cell in enumerate(row)).rstrip()
                for row in split for k in range(max(map(len, row), default=0))]


class Page:
    """Open elements of a page and the text rendered so far."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open: list[tuple[str, object, bool]] = []  # tag, what its end restores, and whether it is of a drawing or formula
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of each tag are
        self.hidden = self.pre = 0
        self.unseen = False  # by visibility, which elements further in can set again
        self.lists: list[int | None] = []
        self.tables: list[Table] = []

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def end_head(self) -> None:
        """Imply the end of an open head."""
        if self.open and self.open[-1][0] == "head":
            self.end_to(len(self.open) - 1)

    def start(self, tag: str, rest: str) -> bool:
        """Open an element; false if it cannot hold anything."""
        if tag not in IN_HEAD:
            self.end_head()
        if tag in NOT_IN_DRAWING and self.open and self.open[-1][2]:
            self.end_to(next((i + 1 for i in range(len(self.open) - 1, -1, -1) if not self.open[i][2]), 0))
        drawn = bool(self.open and self.open[-1][2])
        closed, shields = CLOSES.get(tag, ({"p"}, {"td", "th", "table", "button"}) if tag in BLOCK else ((), ()))
        if closed and not drawn:
            shield = self.innermost(shields)
            while (place := self.innermost(closed)) > shield:
                self.end_to(place)
        if tag == "br" and not self.hidden and not self.unseen:
            self.flow.end_line(always=True)
        if tag in VOID or ((drawn or tag in ("svg", "math")) and rest.endswith("/")):
            return False
        has = attributes(rest) if rest else {}
        hides = (tag in HIDDEN or (drawn and tag in NOT_DRAWN) or "hidden" in has or (tag == "dialog" and "open" not in has)
                 or bool(_NOT_SHOWN.search(has.get("style", ""))))
        self.hidden += hides
        inside = tag in ("svg", "math") or (drawn and tag != "foreignobject")
        before = self.unseen
        if seen := _VISIBILITY.findall(has.get("style", "")):
            self.unseen = seen[-1].lower() != "visible"
        self.places[tag].append(len(self.open))
        self.open.append((tag, (hides, before, self._enter(tag, has, inside) if not self.hidden else None), inside))
        return True

    def _enter(self, tag: str, has: dict[str, str], drawn: bool) -> object:
        if drawn:
            if tag == "text":  # a label with a place of its own
                self.flow.block(False)
            return None
        if tag in BLOCK:
            self.flow.block(tag in APART and not (self.lists and tag in ("ul", "ol")))
        if tag in ("ul", "ol", "menu"):
            self.lists.append(_number(has.get("start"), 1) - 1 if tag == "ol" else None)
        elif tag == "li":
            before, depth = self.flow.indent, "  " * max(len(self.lists) - 1, 0)
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] = _number(has.get("value"), self.lists[-1] + 1)
            mark = f"{self.lists[-1]}. " if self.lists and self.lists[-1] is not None else "- "
            self.flow.marker, self.flow.indent = depth + mark, depth + " " * len(mark)
            return before
        elif tag == "table":
            self.tables.append(Table())
        elif tag in ("thead", "tbody", "tfoot") and self.tables:
            self.tables[-1].new_group()
        elif tag == "tr" and self.tables:
            self.tables[-1].new_row()
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].new_row()
            outer, self.flow = (self.flow, self.lists), Flow()
            self.lists = []
            # The limits are those of HTML; no rows stands for all that follow.
            columns, rows = _number(has.get("colspan"), 1), _number(has.get("rowspan"), 1)
            return outer, min(max(columns, 1), 1000), min(rows, 65534) if rows > 0 else 65534 if rows == 0 else 1
        self.pre += tag in ("pre", "textarea")
        return None

    def end(self, tag: str) -> None:
        place = self.innermost((tag,))
        if place >= 0 and (tag in ("table", "tr", "tbody", "thead", "tfoot", "body", "html")
                           or self.innermost(("td", "th", "table")) <= place):
            self.end_to(place)

    def end_to(self, place: int) -> None:
        """Close the open elements from the innermost to the one at ``place``."""
        while len(self.open) > place:
            tag, (hides, unseen, entered), drawn = self.open.pop()
            self.places[tag].pop()
            if not self.hidden and not drawn:
                self._leave(tag, entered)
            elif not self.hidden and tag == "text":
                self.flow.block(False)
            self.hidden -= hides
            self.unseen = unseen

    def _leave(self, tag: str, entered: object) -> None:
        if tag in ("td", "th") and entered:
            (outer, lists), columns, rows = entered
            self.tables[-1].add(self.flow.text(), columns, rows)
            self.flow, self.lists = outer, lists
        elif tag == "table" and self.tables:
            for line in self.tables.pop().lines():
                self.flow.add(line, keep_spaces=True)
                self.flow.end_line()
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "li":
            self.flow.end_line()
            self.flow.indent, self.flow.marker = entered, ""
        self.pre -= tag in ("pre", "textarea")
        if tag in BLOCK:
            self.flow.block(tag in APART and not (self.lists and tag in ("ul", "ol")))

    def text(self, text: str) -> None:
        if text.strip(" \t\n\f\r"):
            self.end_head()
        if text and not self.hidden and not self.unseen:
            self.flow.add(html.unescape(text), keep_spaces=self.pre > 0)


def visible_text(page: str) -> str:
    """All visible text of an HTML page, laid out in lines; broken or cut markup is never an error."""
    out, at = Page(), 0
    while tag := _TAG.search(page, at):
        out.text(page[at:tag.start()])
        name = (tag["name"] or "").lower()
        if tag["comment"] is not None or not name:  # a comment, a declaration, or a tag with an open quote
            close = "-->" if tag["comment"] is not None else ">"
            end = page.find(close, tag.start() + 2)
            at = end + len(close) if end >= 0 else len(page)
            continue
        at = tag.end()
        if tag["end"]:
            out.end(name)
            continue
        if out.start(name, tag["rest"]) and name in RAW:
            close = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
            end = close.start() if close else len(page)
            if name == "textarea":
                out.text(page[at:end].removeprefix("\n"))
            at = end
    out.text(page[at:])
    out.end_to(0)
    return out.flow.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    Null and empty pages give an empty text, rows that repeat give equal rows.
    """
    def render(batches):
        for batch in batches:
            texts = [visible_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.selectExpr("CAST(page_id AS bigint) AS page_id", "url", "html").mapInArrow(
        render, "page_id long, url string, text string")
