"""A small element tree of an HTML page, with lookups by tag and class word."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

from quarry.functions.parsing import EDGE_SPACE
from quarry.operators.web import VOID_TAGS

#: An element that may be left open ends where the next of its kind starts, unless a new list or table lies between.
LEFT_OPEN = {"li": ("li", {"ul", "ol"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"}),
             "p": ("p", {"div", "li", "td", "section"}), "option": ("option", {"select"})}


class Element:
    """A tag with its attributes and what lies in it: elements and pieces of text, in page order."""

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes = tag, attributes
        self.inside: list[Element | str] = []

    def elements(self) -> Iterator[Element]:
        """All elements inside, in page order."""
        rest = [*reversed(self.inside)]
        while rest:
            part = rest.pop()
            if isinstance(part, Element):
                yield part
                rest.extend(reversed(part.inside))

    def all(self, rule: str) -> Iterator[Element]:
        """Elements inside that fit ``tag`` or ``tag.word``, where the word is one of its classes."""
        tag, _, word = rule.partition(".")
        return (e for e in self.elements() if e.tag == tag and (not word or word in e.attributes.get("class", "").split()))

    def first(self, *rules: str) -> Element | None:
        """The first element that fits the first rule that fits any."""
        return next((e for rule in rules for e in self.all(rule)), None)

    def text(self, *rules: str) -> str | None:
        """Text of the first element that fits, without line breaks, tabs and blanks at its ends; None without one."""
        found = self.first(*rules) if rules else self
        if found is None:
            return None
        pieces, rest = [], [*reversed(found.inside)]
        while rest:
            part = rest.pop()
            if isinstance(part, str):
                pieces.append(part)
            else:
                rest.extend(reversed(part.inside))
        return "".join(pieces).translate({9: None, 10: None, 13: None}).strip(EDGE_SPACE)

    def value(self, rule: str, name: str) -> str | None:
        """An attribute of the first element that fits."""
        found = self.first(rule)
        return None if found is None or name not in found.attributes else found.attributes[name].strip(EDGE_SPACE)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if tag in LEFT_OPEN:
            kinds, fences = LEFT_OPEN[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in fences:
                    break
                if self.open[depth].tag in kinds.split():
                    del self.open[depth:]
                    break
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].inside.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        self.open[-1].inside.append(data)


def page_tree(html: str | None) -> Element:
    """The page as a tree; comments are left out, end tags without a start are ignored."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
