"""Stored web pages: links, readable text and repeated-element records.

HTML is parsed with the standard library's ``html.parser`` inside
``mapInPandas``: Spark spreads the pages over tasks and ships them to Python
in Arrow batches; each page is parsed once, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

HTML_SPACE = " \t\n\r\f"
SKIPPED_PREFIXES = ("#", "javascript:", "mailto:")


class _LinkParser(HTMLParser):
    """Collects href values of <a> start tags; comments and script/style text are not tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value or "")
                    break

    handle_startendtag = handle_starttag


def page_link_list(url: str | None, html: str | None) -> list[tuple[str, int]]:
    """(absolute link, index of its first occurrence among the kept links)."""
    parser = _LinkParser()
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:  # a malformed page yields the links found before the error
        pass
    out: dict[str, int] = {}
    kept = 0
    for raw in parser.hrefs:
        value = raw.strip(HTML_SPACE)
        if not value or value.lower().startswith(SKIPPED_PREFIXES):
            continue
        try:
            absolute = urljoin(url or "", value)
        except ValueError:  # such as http://[bad
            continue
        out.setdefault(absolute, kept)
        kept += 1
    return list(out.items())


def page_links(pages: DataFrame) -> DataFrame:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(pid, link, pos)
                    for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"])
                    for link, pos in page_link_list(url, html)]
            yield pd.DataFrame(rows, columns=["page_id", "link", "position"])

    return pages.select("page_id", "url", "html").mapInPandas(
        links, "page_id long, link string, position int")


BLOCK_TAGS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "article", "section",
              "header", "footer", "nav", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags that a page's head may hold; any other tag ends a head that was left open.
HEAD_TAGS = {"title", "meta", "link", "script", "style", "base", "noscript", "template"}
#: Tags without content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _TextParser(HTMLParser):
    """Readable text: headings as '#' lines, list items as '- ' lines, paragraphs apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.skip = 0
        self.head = False

    def handle_starttag(self, tag, attrs):
        self.head = tag == "head" or self.head and tag in HEAD_TAGS
        if tag in ("script", "style"):
            self.skip += 1
        elif tag in BLOCK_TAGS:
            self.parts.append("\n")
            if tag[0] == "h" and tag[1:].isdigit():
                self.parts.append("#" * int(tag[1:]) + " ")
            elif tag == "li":
                self.parts.append("- ")

    def handle_endtag(self, tag):
        if tag == "head":
            self.head = False
        elif tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag in BLOCK_TAGS:
            self.parts.append("\n")

    def handle_data(self, data):
        if not (self.skip or self.head):
            self.parts.append(data)


def page_text_of(html: str | None) -> str:
    parser = _TextParser()
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:
        pass
    lines = [" ".join(line.split()) for line in "".join(parser.parts).split("\n")]
    return "\n".join(line for line in lines if line)


def page_text(pages: DataFrame) -> DataFrame:
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"page_id": pdf["page_id"],
                                "text": [page_text_of(h) for h in pdf["html"]]})

    return pages.select("page_id", "html").mapInPandas(texts, "page_id long, text string")


class _RecordParser(HTMLParser):
    """Rows from repeated elements: each element matching (tag, class) opens a record;
    fields are (tag, class, attribute or None for text) rules for it and what is inside."""

    def __init__(self, record: tuple[str, str | None], fields: dict[str, list[tuple]]) -> None:
        super().__init__(convert_charrefs=True)
        self.record, self.fields = record, fields
        self.records: list[dict] = []
        self.depth = 0
        self.current: dict | None = None
        self.capture: list[tuple[str, int]] = []

    @staticmethod
    def _matches(tag, attrs, rule_tag, rule_class):
        classes = (dict(attrs).get("class") or "").split()
        return tag == rule_tag and (rule_class is None or rule_class in classes)

    def handle_starttag(self, tag, attrs):
        if self.current is None:
            if self._matches(tag, attrs, *self.record):
                self.current, self.depth, self.capture = {}, 1, []
                self._fill(tag, attrs)
            return
        self.depth += tag not in VOID_TAGS
        self._fill(tag, attrs)

    def _fill(self, tag, attrs):
        for name, rules in self.fields.items():
            if self.current.get(name) is not None:
                continue
            for r_tag, r_class, r_attr in rules:
                if self._matches(tag, attrs, r_tag, r_class):
                    if r_attr:
                        value = dict(attrs).get(r_attr)
                        if value is not None:
                            self.current[name] = value.strip(HTML_SPACE)
                            break
                    else:
                        self.current[name] = ""
                        self.capture.append((name, self.depth))
                        break

    def handle_endtag(self, tag):
        if self.current is None or tag in VOID_TAGS:
            return
        self.capture = [(n, d) for n, d in self.capture if d < self.depth]
        self.depth -= 1
        if self.depth == 0:
            rec = {k: (" ".join(v.split()) or None) if isinstance(v, str) else v
                   for k, v in self.current.items()}
            self.records.append(rec)
            self.current = None

    def handle_data(self, data):
        for name, _ in self.capture:
            self.current[name] = self.current.get(name, "") + data


def extract_records(pages: DataFrame, record: tuple[str, str | None],
                    fields: dict[str, list[tuple[str, str | None, str | None]]]) -> DataFrame:
    """One row per repeated element; each field takes the first rule that matches (fallbacks)."""
    names = list(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                parser = _RecordParser(record, fields)
                try:
                    parser.feed(html or "")
                    parser.close()
                except Exception:
                    pass
                for i, rec in enumerate(parser.records):
                    rows.append([pid, i] + [rec.get(n) for n in names])
            yield pd.DataFrame(rows, columns=["page_id", "record"] + names)

    schema = "page_id long, record int, " + ", ".join(f"{n} string" for n in names)
    return pages.select("page_id", "html").mapInPandas(run, schema)
