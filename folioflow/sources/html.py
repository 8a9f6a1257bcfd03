"""HTML reading for landed account elements and saved account pages.

Pages are ordinary (not well-formed) HTML with entities such as ``&nbsp;``, so
they are read with the standard library's ``html.parser`` inside
``mapInPandas``: each task parses its own documents, one pass per document,
and returns plain columns that Spark expressions take from there.  Only the
selected columns cross into Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.session import pickle_by_value

# Python tasks receive this module's code with the task, so executors need
# no installed copy of the package.
pickle_by_value(__name__)

# Element ids on the account page and the dataset each one holds.
PAGE_ELEMENTS = {
    "market-data": "marketdata",
    "current-data": "summarydata",
    "transaction-list": "transactions",
    "interest": "interest",
    "loan-control": "loandetails",
}

# Elements that never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


#: Columns that a cell can span, as in browsers; larger numbers count as this one.
MAX_SPAN = 1000
#: A number's first five digits are enough to tell that it is larger.
_SPAN = re.compile(r"\s*0*([0-9]{1,5})[0-9]*\s*")


class _PageParser(HTMLParser):
    """Reads odd markup such as ``<![if x]>`` as a comment, as browsers do."""

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


class _FirstTable(_PageParser):
    """Collects the rows of the first ``<table>`` of a document.

    Each row is a list of ``(is_header, text, colspan)`` cells.  Rows of tables
    nested inside the first table are ignored.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0
        self.rows: list[list[tuple[bool, str, int]]] = []
        self._row: list[tuple[bool, str, int]] | None = None
        self._cell: list[str] | None = None
        self._cell_head = False
        self._cell_span = 1

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                self.found = True
                self.depth = 1
            elif self.depth:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            span = 1
            for k, v in attrs:
                if k == "colspan" and (digits := _SPAN.fullmatch(v or "")):
                    span = min(max(1, int(digits[1])), MAX_SPAN)
            self._cell = []
            self._cell_head = tag == "th"
            self._cell_span = span

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and not self.done:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append((self._cell_head, "".join(self._cell), self._cell_span))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None


def _clean(text: str) -> str | None:
    text = text.strip()
    return text or None


def read_first_table(body: str) -> tuple[bool, list[list[tuple[bool, str | None, int]]]]:
    """Whether ``body`` has a table, and the first table's rows of ``(is_header, text, colspan)``."""
    parser = _FirstTable()
    parser.feed(body or "")
    parser.close()
    parser._close_row()
    rows = [[(h, _clean(t), s) for h, t, s in row] for row in parser.rows]
    return parser.found, rows


def _expand(row, width: int) -> list[str | None]:
    """A row's cells by column, the first ``width`` of them."""
    out: list[str | None] = []
    for _, text, span in row:
        out.extend([text] * min(span, width - len(out)))
    return out


#: Columns of a document that its parsed table keeps.
DOCUMENT_COLUMNS = ["portfolio_id", "object_key", "dataset", "doc_id", "file_date"]
PARSED_SCHEMA = (
    "portfolio_id bigint, object_key string, dataset string, doc_id bigint, file_date date, has_table boolean, "
    "header array<string>, rows array<array<string>>, error string"
)


def _table_of(body: str, headerless: bool) -> tuple[bool, list[str], list[list[str | None]]]:
    """Whether a document has a table, the table's header and its data rows."""
    found, table = read_first_table(body)
    if headerless or not table:
        return found, [], [_expand(row, MAX_SPAN) for row in table]
    head = [text or "" for is_head, text, _ in table[0] if is_head]
    return found, head, [_expand(row, len(head)) for row in table[1:]]


def few_at_once(batches: Iterator[pd.DataFrame], size: int = 200) -> Iterator[pd.DataFrame]:
    """Documents in frames of ``size``: what is read from them takes many times the room of their text."""
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start : start + size]


def _parse_partition(batches: Iterator[pd.DataFrame], headerless: frozenset) -> Iterator[pd.DataFrame]:
    for pdf in few_at_once(batches):
        parsed = []
        for dataset, body in zip(pdf["dataset"], pdf["body"]):
            try:
                parsed.append((*_table_of(body, dataset in headerless), None))
            except Exception as error:  # one document must not stop the others
                parsed.append((False, [], [], f"{type(error).__name__}: {error}"))
        has, headers, rows, errors = ([p[i] for p in parsed] for i in range(4))
        yield pdf[DOCUMENT_COLUMNS].assign(has_table=has, header=headers, rows=rows, error=pd.Series(errors, pdf.index, dtype="object"))


def parse_tables(docs: DataFrame, headerless=("summarydata",)) -> DataFrame:
    """Parse the first table of each document's ``body``.

    Returns the document's columns but for the body, and ``has_table``,
    ``header``, ``rows`` and ``error``.  For most
    datasets the first row's ``th`` texts name the columns and every later row
    is data; documents of a ``headerless`` dataset have data rows only.  Cells
    spanning ``n`` columns repeat their text ``n`` times, as far as the header
    goes; blank cells are NULL.  A document that cannot be read has no table
    here, and ``error`` says why.
    """
    slim = docs.select(*DOCUMENT_COLUMNS, "body")
    skip = frozenset(headerless)
    return slim.mapInPandas(lambda it: _parse_partition(it, skip), PARSED_SCHEMA)


class _ElementFinder(_PageParser):
    """Finds the first element with each wanted ``id`` and its extent in the page."""

    def __init__(self, page: str, wanted) -> None:
        super().__init__(convert_charrefs=True)
        self.page = page
        self.wanted = set(wanted)
        self.found: dict[str, tuple[int, int]] = {}
        self._line_starts = [0]
        while end := page.find("\n", self._line_starts[-1]) + 1:
            self._line_starts.append(end)
        self._open: list[list] = []

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in VOID_TAGS:
            return
        for entry in self._open:
            if entry[1] == tag:
                entry[2] += 1
        element_id = next((v for k, v in attrs if k == "id"), None)
        opened = {entry[0] for entry in self._open}
        if element_id in self.wanted and element_id not in self.found and element_id not in opened:
            self._open.append([element_id, tag, 1, start])

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        if not self._open:
            return
        start = self._offset()
        end = self.page.find(">", start)
        end = len(self.page) if end < 0 else end + 1
        still = []
        for entry in self._open:
            if entry[1] == tag:
                entry[2] -= 1
                if entry[2] == 0:
                    if entry[0] not in self.found:
                        self.found[entry[0]] = (entry[3], end)
                    continue
            still.append(entry)
        self._open = still


def find_elements(page: str, ids) -> dict[str, str]:
    """Outer HTML of the first element with each id in ``ids``, exactly as in ``page``.

    Ids inside scripts or comments are not elements and never match; an
    element without an end tag is not returned.
    """
    finder = _ElementFinder(page or "", ids)
    finder.feed(page or "")
    finder.close()
    return {k: page[s:e] for k, (s, e) in finder.found.items()}


ELEMENT_SCHEMA = (
    "page_id bigint, portfolio_id bigint, captured_at timestamp, element_id string, outer_html string"
)


def _elements_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        idx, ids, outers = [], [], []
        for i, html in enumerate(pdf["html"]):
            for element_id, outer in find_elements(html, PAGE_ELEMENTS).items():
                idx.append(i)
                ids.append(element_id)
                outers.append(outer)
        picked = pdf.iloc[idx][["page_id", "portfolio_id", "captured_at"]].reset_index(drop=True)
        picked["element_id"] = pd.Series(ids, dtype="object")
        picked["outer_html"] = pd.Series(outers, dtype="object")
        yield picked


def extract_page_elements(saved_pages: DataFrame) -> DataFrame:
    """The five account elements of every saved page, found by exact id, as outer HTML."""
    found = saved_pages.select("page_id", "portfolio_id", "captured_at", "html").mapInPandas(
        _elements_partition, ELEMENT_SCHEMA
    )
    dataset = F.create_map(*[x for k, v in PAGE_ELEMENTS.items() for x in (F.lit(k), F.lit(v))])
    return found.select(
        "page_id",
        "portfolio_id",
        "element_id",
        dataset[F.col("element_id")].alias("dataset"),
        "captured_at",
        "outer_html",
    )
